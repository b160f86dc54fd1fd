"""BagMinHash signatures of multisets (Ertl, 2018). Per-slot collision probability equals weighted Jaccard similarity.

Weights are discretised to integer counts. Each unit of an element's weight is a unit-rate Poisson process whose
points map to random signature slots, and each slot keeps its minimum arrival time. Units are not simulated one by
one: a range of units is one higher-rate process, split in half only while its next point could update the signature.
Random draws are seeded only by the element and the range, so a unit yields the same points in every bag containing it.
"""

from typing import NamedTuple, Self

import numpy as np

from isohyet.llm.text import GOLDEN_GAMMA, mix64, positions_in_groups

_STEP = np.uint64(GOLDEN_GAMMA)
_MAX_BURST = 64


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes. Each covers ``rate`` units, of which its bag contains the lowest ``held``."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    rate: np.ndarray
    held: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return self._make(column[mask] for column in self)


def compute_signatures(
    bags: list[tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Return one row of ``size`` values per bag. A bag pairs one or more distinct 64-bit elements with their counts."""
    elements, counts = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(
        np.arange(len(bags)), [len(bag_counts) for _, bag_counts in bags]
    )
    signatures = np.full((len(bags), size), np.inf)

    # Fill the signatures from every element's first unit, so that most of the higher ranges can be pruned.
    seeds = mix64(elements)
    _update_signatures(signatures, bag_ids, seeds, _exponential_variates(seeds))
    ranges = _dyadic_ranges(bag_ids[counts > 1], seeds[counts > 1], counts[counts > 1])
    while len(ranges.bag):
        ranges = ranges.where(
            (ranges.held > 0) & (ranges.time < signatures.max(axis=1)[ranges.bag])
        )
        units = ranges.where(ranges.rate == 1)
        _update_signatures(signatures, units.bag, units.seed, units.time)
        ranges = _split_ranges(ranges.where(ranges.rate > 1))
    # Cast to float32 to hide last-bit differences in logarithm results across processors.
    return signatures.astype(np.float32)


def _exponential_variates(seeds: np.ndarray) -> np.ndarray:
    """Generate standard exponential variates from the upper bits of the seeds."""
    return -np.log(((seeds >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _dyadic_ranges(
    bag_ids: np.ndarray, seeds: np.ndarray, counts: np.ndarray
) -> _PoissonProcesses:
    """Create processes for the ranges (1, 2], (2, 4], (4, 8] and so on, until each count is covered."""
    element_idx, exponent = positions_in_groups(np.frexp(counts - 1)[1])
    rate = 1 << exponent
    seed = mix64(seeds[element_idx] ^ rate.astype(np.uint64))
    return _PoissonProcesses(
        bag_ids[element_idx],
        seed,
        _exponential_variates(seed) / rate,
        rate,
        counts[element_idx] - rate,
    )


def _split_ranges(ranges: _PoissonProcesses) -> _PoissonProcesses:
    """Split each range in half. One half, chosen uniformly, inherits the current point; the other draws a later one."""
    rate = ranges.rate // 2
    halves = []
    for side in (0, 1):
        seed = mix64(ranges.seed + np.uint64(1 + side))
        time = ranges.time + np.where(
            ranges.seed & np.uint64(1) == side, 0, _exponential_variates(seed) / rate
        )
        halves.append(
            _PoissonProcesses(ranges.bag, seed, time, rate, ranges.held - side * rate)
        )
    return _PoissonProcesses._make(map(np.concatenate, zip(*halves)))


def _update_signatures(
    signatures: np.ndarray, bag_ids: np.ndarray, seeds: np.ndarray, time: np.ndarray
) -> None:
    """Update ``signatures`` in place with unit-process points from ``time`` onward, until none can lower a slot."""
    size, n_drawn = signatures.shape[1], 0
    while len(bag_ids):
        burst_size = min(max(n_drawn // 2, 1), _MAX_BURST)
        draws = mix64(
            seeds
            + np.arange(n_drawn + 1, n_drawn + burst_size + 1, dtype=np.uint64)[:, None]
            * _STEP
        )
        arrival_times = np.cumsum(
            np.vstack([time, _exponential_variates(draws)]), axis=0
        )
        slots = (
            ((draws & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        ).view(np.int64)
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * size + slots).ravel(),
            arrival_times[:-1].ravel(),
        )
        active = arrival_times[-1] < signatures.max(axis=1)[bag_ids]
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        time = arrival_times[-1][active]
        n_drawn = n_drawn + burst_size
