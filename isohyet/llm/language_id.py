"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and are stored slot
by slot, so one lookup returns a bitmask of all languages that contain an n-gram.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.llm.frames import make_row_udf, to_utf8, with_derived_columns
from isohyet.llm.text import normalise_text, mix64, window_hashes
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# N-gram lengths, log2 of the slots per filter, and the number of hash functions (each a slice of one 64-bit hash).
ORDERS, SLOT_BITS, HASHES = (2, 4), 20, 3

_BLOCK_CHARS = 1 << 20
_DIGITS_TO_SPACE = bytes.maketrans(b"0123456789", b" " * 10)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages``, which are sorted by amount of training text, largest first.

    ``masks[i, slot]`` packs the slot's bits for the ``i``-th group of eight languages.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the fraction (0 to 1) of the text's n-grams found in that language.

        Ties go to the language with more training text. The result is ``und`` with a score of 0 if the text is null
        or has no letters, or if no languages were fitted.
        """

        def derive_columns(prediction: Column) -> dict[str, Column]:
            return {"lang_pred": prediction.language, "score": prediction.score}

        return with_derived_columns(
            docs,
            make_row_udf(self._best, "language string, score double")(to_utf8()),
            derive_columns,
        )

    def shares(self, body: bytes) -> np.ndarray:
        """Return the fraction of the text's n-grams found in each language, corrected for false positives."""
        histograms = np.zeros((len(self.masks), 256), np.int64)
        n_ngrams = 0
        for ngrams in _hash_ngrams(body):
            slots = _bloom_slots(ngrams)
            n_ngrams = n_ngrams + len(ngrams)
            for histogram, masks in zip(histograms, self.masks):
                histogram += np.bincount(
                    np.bitwise_and.reduce(masks.take(slots)), minlength=256
                )
        hit_rates = (histograms @ _BITS_OF_BYTE).ravel()[: len(self.languages)] / max(
            n_ngrams, 1
        )
        return np.maximum(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates), 0
        )

    def _best(self, body: bytes) -> tuple[str, float]:
        if not self.languages or not any(
            map(str.isalpha, body.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        scores = self.shares(body)
        return self.languages[scores.argmax()], scores.max()


def fit_language_filters(
    docs: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.1
) -> LanguageFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Each language keeps the n-grams with a relative frequency of at least ``min_share``, so at most ``1 / min_share``
    of them. An n-gram that is over ``1 / min_ratio`` times as frequent in another language is assumed to come from
    a quotation and is dropped.
    """
    labelled = docs.where("lang IS NOT NULL").select("lang", to_utf8().alias("body"))
    with ScratchFolder(docs.sparkSession) as scratch:
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, n long"
        )
        counts = scratch.keep(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = scratch.keep(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        languages = [
            row.lang
            for row in totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        frequent = counts.join(F.broadcast(totals), "lang").withColumn(
            "share", F.expr("n / total")
        )
        frequent = frequent.where(F.col("share") >= min_share)
        ratios = frequent.withColumn(
            "ratio", F.col("share") / F.max("share").over(Window.partitionBy("gram"))
        )
        ngrams = (
            ratios.where(F.col("ratio") >= min_ratio)
            .groupBy("lang")
            .agg(F.collect_list("gram").alias("grams"))
        )
        filters = map_records(
            ngrams, _build_bloom_filter, "lang string, bits binary"
        ).collect()

    masks = np.zeros((math.ceil(len(languages) / 8), 1 << SLOT_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed_bits in filters:
        index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[index // 8] |= bits << (7 - index % 8)
        fp_rates[index] = (np.count_nonzero(bits) / (len(bits) + 1)) ** HASHES
    return LanguageFilters(languages, masks, fp_rates)


def _hash_ngrams(body: bytes) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes in bounded blocks, keeping only letters and one space around each word."""
    chars = np.frombuffer(
        f" {normalise_text(body).translate(_DIGITS_TO_SPACE).decode()} ".encode(
            "utf-32-le"
        ),
        "<u4",
    )
    is_letter = chars != ord(" ")
    chars = chars[np.append(True, is_letter[1:] | is_letter[:-1])]
    for start in range(0, len(chars), _BLOCK_CHARS):
        for order in ORDERS:
            yield window_hashes(
                chars[start : start + _BLOCK_CHARS + order - 1].astype(np.uint64), order
            )


def _bloom_slots(ngrams: np.ndarray) -> np.ndarray:
    shifts = np.arange(HASHES)[:, None] * SLOT_BITS
    return (mix64(ngrams).view(np.int64) >> shifts) & ((1 << SLOT_BITS) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers: dict[str, list[np.ndarray]] = defaultdict(list)

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, blocks = buffers.popitem()
            ngrams, counts = np.unique(
                np.concatenate(blocks).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )

    n_buffered = 0
    for batch in batches:
        for language, body in zip(batch["lang"].to_pylist(), batch["body"]):
            for ngrams in _hash_ngrams(body.as_py()):
                buffers[language].append(ngrams)
                if (n_buffered := n_buffered + len(ngrams)) >= 4 * _BLOCK_CHARS:
                    yield from flush_counts()
                    n_buffered = 0
    yield from flush_counts()


def _build_bloom_filter(language: Record) -> list[Record]:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[_bloom_slots(language["grams"].view(np.uint64))] = True
    return [{"lang": language["lang"], "bits": np.packbits(bits).tobytes()}]
