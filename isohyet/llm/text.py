"""Normalisation, hashing and span helpers for one text. Texts are UTF-8 bytes; words are split on ASCII whitespace."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import regex
import xxhash

GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_NON_ASCII_PUNCTUATION = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def normalise_text(text: bytes) -> bytes:
    """Apply NFKC normalisation and case folding, and replace everything but letters, marks and digits with spaces."""
    if not text.isascii():
        normalised = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_PUNCTUATION.sub(" ", normalised).encode()
    return text.lower().translate(_PUNCTUATION_TO_SPACE)


def normalised_words(text: bytes) -> list[bytes]:
    return normalise_text(text).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` codes, or an empty array if there are too few codes."""
    for level, step in enumerate(_doubling_steps(width)):
        codes = (
            codes[:-step] * np.uint64(pow(GOLDEN_GAMMA, 1 << level, 1 << 64))
            + codes[step:]
        )
    return codes * np.uint64(GOLDEN_GAMMA)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` items, each combining two windows that may overlap."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_in_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and offset within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def cut_out(text: bytes, starts: list[int], stops: list[int]) -> bytes:
    """Remove the given byte spans from ``text``. The spans must be in ascending order."""
    return b"".join(
        text[prev_stop:next_start]
        for prev_stop, next_start in zip([0, *stops], [*starts, len(text)])
    )
