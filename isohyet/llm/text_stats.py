"""Document-level text counts and the derived ratios used by quality rules and models."""

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.llm.frames import make_row_udf, to_utf8
from isohyet.llm.text import hash_words, run_starts, window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3

# Lead bytes of non-ASCII characters. These characters are counted as caseless letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(128) if chr(byte) not in string.whitespace
    )
    + _UTF8_LEAD_BYTES,
    "n_symbols": SYMBOLS.encode(),
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!",
    "n_stops": b".?",
}
_IS_IN_CLASS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)


class TextCounts(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_punctuation: int
    n_exclamations: int
    n_stops: int
    n_short_words: int
    n_lines: int
    n_dup_lines: int
    n_distinct_words: int
    n_top_word: int
    n_doubled_words: int
    n_repeat_words: int


def count_text(body: bytes) -> TextCounts:
    words = body.split()
    lines = [line for line in body.split(b"\n") if line.strip()]
    word_hashes = hash_words(words)
    frequencies = np.diff(run_starts(np.sort(word_hashes)), append=len(word_hashes))
    class_counts = _IS_IN_CLASS @ np.bincount(
        np.frombuffer(body, np.uint8), minlength=256
    )
    return TextCounts(
        n_words=len(words),
        n_short_words=np.count_nonzero(
            np.fromiter(map(len, words), np.int64, len(words)) <= SHORT_WORD_BYTES
        ),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_distinct_words=len(frequencies),
        n_top_word=frequencies.max(initial=0),
        n_doubled_words=np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        n_repeat_words=_count_repeated_window_words(word_hashes),
        **dict(zip(_BYTE_CLASSES, class_counts.tolist())),
    )


def _count_repeated_window_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW_WORDS)
    sorted_hashes = np.sort(ngram_hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return REPEAT_WINDOW_WORDS + np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum()


def text_counts(text: Column | str = "text") -> Column:
    """Return the text's ``TextCounts`` as a struct column. All counts are 0 for null or empty text."""
    return make_row_udf(
        count_text, ", ".join(f"{name} long" for name in TextCounts._fields)
    )(to_utf8(text))


def derive_statistics(counts: Column) -> dict[str, Column]:
    """Derive language-independent, non-null statistics from a text's counts, keyed by name."""
    n_words = F.greatest(counts.n_words, F.lit(1))
    n_chars = F.greatest(counts.word_chars, F.lit(1))
    n_lines = F.greatest(counts.n_lines, F.lit(1))
    return {
        "words": counts.n_words.cast("double"),
        "word_length": counts.word_chars / n_words,
        "words_per_line": counts.n_words / n_lines,
        "symbols_per_word": counts.n_symbols / n_words,
        "exclamations_per_word": counts.n_exclamations / n_words,
        "stops_per_word": counts.n_stops / n_words,
        "letter_share": counts.n_letters / n_chars,
        "capital_share": counts.n_capitals / F.greatest(counts.n_letters, F.lit(1)),
        "digit_share": counts.n_digits / n_chars,
        "punctuation_share": counts.n_punctuation / n_chars,
        "short_word_share": counts.n_short_words / n_words,
        "dup_line_share": counts.n_dup_lines / n_lines,
        "top_word_share": F.greatest(counts.n_top_word - 1, F.lit(0)) / n_words,
        "doubled_word_share": counts.n_doubled_words / n_words,
        "repeat_word_share": counts.n_repeat_words / n_words,
        # Vocabulary size grows as a power of text length (Heaps' law), so the exponent is comparable across lengths.
        "variety": F.log(counts.n_distinct_words + 2) / F.log(counts.n_words + 2),
    }
