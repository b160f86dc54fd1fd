"""Two-stage suffix sorting of one shard, based on Itoh and Tanaka (1999).

Suffixes are sorted by their first ``depth`` bytes only, which is enough to find duplicates of that length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increase from 0 to 1 creates an S-type suffix, from which the preceding L-type suffixes are induced. Insert it
# between texts too, so that a run of one byte spanning many texts is not induced one suffix at a time.
SEPARATOR = b"\0\1"

_COMPARISON_BATCH_SIZE = 4096


class SuffixArray:
    """Sorts the suffixes of ``text`` that begin at ``starts`` into ``order``. Each needs at least ``depth`` bytes."""

    def __init__(self, text: bytes, starts: np.ndarray, depth: int):
        self._bytes = np.frombuffer(text + SEPARATOR + bytes(depth), np.uint8)
        self._prefixes = np.lib.stride_tricks.sliding_window_view(self._bytes, depth)
        is_requested = np.zeros(len(text) + 1, bool)
        is_requested[starts] = True
        is_s_type = self._smaller_than_successor(len(is_requested))
        is_included = _with_successors(is_requested, is_s_type)
        s_suffixes = self._sort_directly(np.flatnonzero(is_included & is_s_type))
        order = self._induce(s_suffixes, is_included & ~is_s_type)
        self.order: np.ndarray = order[is_requested[order]]

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) array for ``order``, capped at ``depth``. The first entry is 0."""
        depth = self._prefixes.shape[1]
        lengths = np.zeros(len(self.order), np.int32)
        for batch_start in range(1, len(self.order), _COMPARISON_BATCH_SIZE):
            prefixes = self._prefixes[
                self.order[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
            ]
            differs = prefixes[1:] != prefixes[:-1]
            first_diff = differs.argmax(axis=1)
            lengths[batch_start : batch_start + _COMPARISON_BATCH_SIZE] = np.where(
                (first_diff > 0) | differs[:, 0], first_diff, depth
            )
        return lengths

    def _smaller_than_successor(self, count: int) -> np.ndarray:
        """Flag S-type suffixes, which sort before the next suffix because their first byte change is an increase."""
        changes = np.flatnonzero(self._bytes[:count] != self._bytes[1 : count + 1])
        return np.repeat(
            self._bytes[changes] < self._bytes[changes + 1],
            np.diff(changes, prepend=-1),
        )

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        prefixes = pa.py_buffer(self._prefixes[suffixes].ravel())
        strings = pa.Array.from_buffers(
            pa.binary(self._prefixes.shape[1]), len(suffixes), [None, prefixes]
        )
        return suffixes[pc.sort_indices(strings).to_numpy()]

    def _induce(self, s_suffixes: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Induce the order of the L-type suffixes from the sorted S-type suffixes.

        Scans the first-byte buckets in ascending order, appending each suffix's L-type predecessor to that
        predecessor's bucket. A bucket holds its L-type suffixes in insertion order, then its S-type suffixes.
        """
        l_counts = np.bincount(self._bytes[: len(is_l_type)][is_l_type], minlength=256)
        bucket_sizes = l_counts + np.bincount(self._bytes[s_suffixes], minlength=256)
        bucket_ends = np.cumsum(bucket_sizes)
        next_free = bucket_ends - bucket_sizes
        order = np.empty(bucket_ends[-1], np.int64)
        order[
            np.arange(len(s_suffixes)) + np.cumsum(l_counts)[self._bytes[s_suffixes]]
        ] = s_suffixes
        cursor = 0
        for bucket in np.flatnonzero(bucket_sizes):
            while cursor < bucket_ends[bucket]:
                stop = (
                    next_free[bucket]
                    if cursor < next_free[bucket]
                    else bucket_ends[bucket]
                )
                predecessors = order[cursor:stop] - 1
                predecessors = predecessors[is_l_type[predecessors]]
                predecessors = predecessors[
                    np.argsort(self._bytes[predecessors], kind="stable")
                ]
                target_buckets = self._bytes[predecessors]
                insert_counts = np.bincount(target_buckets, minlength=256)
                next_free += insert_counts
                order[
                    (next_free - np.cumsum(insert_counts))[target_buckets]
                    + np.arange(len(predecessors))
                ] = predecessors
                cursor = stop
        return order


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask to each requested suffix's successors up to the next S-type suffix, as induced sorting needs."""
    is_included = is_requested.copy()
    pending = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(pending):
        is_included[pending] = True
        pending = pending[~is_s_type[pending]] + 1
        pending = pending[~is_included[pending]]
    return is_included
