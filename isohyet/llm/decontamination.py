"""Benchmark decontamination using greedy string tiling (Wise, 1993), which also detects items with reordered parts.

Tokens are case-insensitive alphanumeric runs, or single characters in scripts written without spaces.
A *seed* is the hash of a token n-gram, where n is the item's minimum tile length. Every tile contains a seed, so
only document-item pairs that share enough seeds are compared.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.llm.frames import select_doc_bodies, make_row_udf, to_utf8, join_results
from isohyet.llm.text import (
    GOLDEN_GAMMA,
    normalise_text,
    hash_words,
    merge_spans,
    positions_in_groups,
    window_hashes,
)
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

MIN_MATCH_TOKENS = 5
MIN_COVERAGE = 0.6
# Very short items such as "Yes" or "New York" would match many clean documents.
MIN_ITEM_TOKENS = 3

# Scripts without spaces between words. In the first group a character is a syllable or a word; in the second it is a
# letter, and _LETTERS_PER_TOKEN letters count as one token.
_SYLLABIC = r"\p{Han}\p{Hiragana}\p{Katakana}"
_ALPHABETIC = r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
_LETTERS_PER_TOKEN = 3
_UNSPACED = regex.compile(rf"[{_SYLLABIC}{_ALPHABETIC}]\p{{M}}*")
_UNSPACED_LETTER = regex.compile(rf"[{_ALPHABETIC}]")
# Every character in those scripts has a UTF-8 lead byte above this range.
_NARROW_BYTES = bytes(range(0xE0))

# The Bloom filter is capped at 2^27 bits (16 MB). A larger benchmark only sends more false positives to the join.
_MAX_FILTER_LOG2 = 27
_FILTER_BITS_PER_SEED = 1024
# Bit offsets used to derive the Bloom filter slots from a seed.
_SLOT_SHIFTS = (5, 37)
_ITEM_BATCH_SIZE = 1024
_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_item: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item's tokens.

    ``benchmark`` has a nullable integer ``item_id`` and a ``text``. Tiles are matching runs of at least ``min_match``
    tokens that do not overlap in either text. Shorter items must match in full; null items and those with fewer than
    ``min_item`` tokens never match. Duplicate rows in either input count once. ``coverage`` is the fraction matched.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )

    def match_items(doc: Record) -> Iterator[Record]:
        get_index = cache(partial(_IndexedText, tokenize(doc["body"])))
        for item in doc["items"]:
            tiles = get_index(item["width"]).tiles(tokens := tokenize(item["item"]))
            if (
                coverage := sum(length for _, _, length in tiles) / len(tokens)
            ) >= min_coverage:
                yield {
                    "doc_id": doc["doc_id"],
                    "item_id": item["item_id"],
                    "coverage": coverage,
                    "tiles": tiles,
                }

    def get_seed_width(item: bytes) -> int | None:
        tokens = tokenize(item)
        n_letters = (
            0
            if item.isascii()
            else sum(bool(_UNSPACED_LETTER.match(token.decode())) for token in tokens)
        )
        scale = _LETTERS_PER_TOKEN if 2 * n_letters > len(tokens) else 1
        return (
            min(scale * min_match, len(tokens))
            if len(tokens) >= max(scale * min_item, 1)
            else None
        )

    spark = docs.sparkSession
    with ScratchFolder(spark) as scratch:
        items = benchmark.select("item_id", to_utf8().alias("item")).distinct()
        item_columns = {
            "item_key": F.xxhash64("item_id", "item"),
            "width": make_row_udf(get_seed_width, "int")("item"),
        }
        items = scratch.keep(items.withColumns(item_columns).dropna(subset="width"))
        item_seeds = scratch.keep(_build_item_seeds(items, min_coverage, scratch))
        candidate_docs = scratch.keep(
            _filter_candidate_texts(select_doc_bodies(docs), item_seeds)
        )
        doc_seeds = candidate_docs.selectExpr("doc_id", "explode(seeds) AS seed")
        seed_matches = salted_join(
            doc_seeds, item_seeds, ["seed"], "doc_id", scratch
        ).groupBy("doc_id", "item_key")
        pairs = seed_matches.agg(
            (F.sum("reach") >= F.min("needed")).alias("may_match")
        ).where("may_match")
        pairs = salted_join(scratch.keep(pairs), items, ["item_key"], "doc_id", scratch)
        # Batch the items so that a document containing a whole benchmark is read once per batch, not once per item.
        batch_id = F.floor(
            F.row_number().over(Window.partitionBy("doc_id").orderBy("item_key"))
            / _ITEM_BATCH_SIZE
        )
        grouped = pairs.withColumn("batch", batch_id).groupBy("doc_id", "batch")
        item_batches = scratch.keep(
            grouped.agg(
                F.collect_list(F.struct("item_id", "item", "width")).alias("items")
            )
        )
        candidates = candidate_docs.drop("seeds").join(item_batches, "doc_id")
        leaks = map_records(
            candidates,
            match_items,
            f"doc_id long, item_id long, coverage double, tiles {_TILES_SCHEMA}",
        )
        return ScratchFolder(spark).keep(leaks.distinct())


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_item: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Add ``contaminated``, the leaked item count ``n_items``, and the best match's ``item_id`` and ``coverage``.

    See ``find_leaks``. Ties go to the lowest item id. Clean rows, including those with no text or id, get a null
    ``item_id`` and a coverage of 0.
    """
    leaks = find_leaks(docs, benchmark, min_match, min_coverage, min_item)
    best_item = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
        "item_id"
    )
    summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_item, F.max("coverage").alias("coverage")
    )

    def build_result_columns(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak.isNotNull(),
            "n_items": F.coalesce(leak.n_items, F.lit(0)),
            "item_id": leak.item_id,
            "coverage": F.coalesce(leak.coverage, F.lit(0.0)),
        }

    return join_results(
        docs, ScratchFolder(docs.sparkSession).keep(summary), build_result_columns
    )


def tokenize(text: bytes) -> list[bytes]:
    normalised = normalise_text(text)
    if normalised.translate(None, _NARROW_BYTES):
        normalised = _UNSPACED.sub(r" \g<0> ", normalised.decode()).encode()
    return normalised.split()


def _seeds(tokens: list[bytes], min_match: int) -> np.ndarray:
    return window_hashes(hash_words(tokens), min_match).view(np.int64)


def _build_item_seeds(
    items: DataFrame, min_coverage: float, scratch: ScratchFolder
) -> DataFrame:
    """Return each item's seeds, with how many tokens each can cover (``reach``) and how many must match (``needed``).

    A template shared by many items would join all of them to every document containing it. To avoid this, an item's
    most frequent seeds are assumed to match and excluded from the join, provided they cannot reach the threshold alone.
    """

    def add_seeds(item: Record) -> list[Record]:
        return [{**item, "seeds": _seeds(tokenize(item["item"]), item["width"])}]

    def prune_frequent_seeds(item: Record) -> Iterator[Record]:
        order = np.lexsort((item["places"], -item["uses"]))
        width = item["width"]
        assumed_covered = np.zeros(len(order) + width - 1, bool)
        needed = int(min_coverage * len(assumed_covered))
        n_skipped = 0
        for position, frequency in zip(item["places"][order], item["uses"][order]):
            gain = width - int(assumed_covered[position : position + width].sum())
            if frequency == 1 or gain >= needed:
                break
            assumed_covered[position : position + width] = True
            needed, n_skipped = needed - gain, n_skipped + 1
        for seed, count in zip(
            *np.unique(item["seeds"][order[n_skipped:]], return_counts=True)
        ):
            yield {
                "item_key": item["item_key"],
                "width": width,
                "seed": seed,
                "reach": count * width,
                "needed": needed,
            }

    seed_arrays = map_records(
        items, add_seeds, "item_key long, width int, seeds array<long>"
    )
    seeds = scratch.keep(
        seed_arrays.selectExpr(
            "item_key", "width", "posexplode(seeds) AS (place, seed)"
        )
    )
    aggregations = [
        F.collect_list(name).alias(f"{name}s") for name in ("place", "seed", "use")
    ]
    with_frequency = seeds.join(
        seeds.groupBy("seed").agg(F.count("*").alias("use")), "seed"
    )
    by_item = with_frequency.groupBy("item_key", "width").agg(*aggregations)
    return map_records(
        by_item,
        prune_frequent_seeds,
        "item_key long, width int, seed long, reach long, needed long",
    )


def _filter_candidate_texts(texts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep the texts with ``seeds`` that pass a Bloom filter of the item seeds, so that no other text is shuffled."""
    n_seeds, widths = item_seeds.agg(F.count("*"), F.collect_set("width")).first()
    n_slots = 1 << min(
        max((n_seeds * _FILTER_BITS_PER_SEED).bit_length(), 6), _MAX_FILTER_LOG2
    )
    seed_slots = F.array(
        *(F.shiftright("seed", shift).bitwiseAND(n_slots - 1) for shift in _SLOT_SHIFTS)
    )
    slots = item_seeds.select(F.explode(seed_slots).alias("slot"))
    words = (
        slots.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bits = np.zeros(n_slots // 64, np.int64)
    bits[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bits = texts.sparkSession.sparkContext.broadcast(bits)

    def apply_bloom_filter(doc: Record) -> Iterator[Record]:
        hashes = hash_words(tokenize(doc["body"]))
        seeds = np.concatenate(
            [hashes[:0], *(window_hashes(hashes, width) for width in widths)]
        ).view(np.int64)
        for shift in _SLOT_SHIFTS:
            slots = (seeds >> shift) & (n_slots - 1)
            seeds = seeds[(broadcast_bits.value[slots >> 6] >> (slots & 63)) & 1 == 1]
        if len(seeds):
            yield {**doc, "seeds": np.unique(seeds)}

    return map_records(
        texts, apply_bloom_filter, "doc_id long, body binary, seeds array<long>"
    )


class _IndexedText:
    """A document with a sorted seed index, so an item is tiled only against passages that share a seed with it."""

    def __init__(self, tokens: list[bytes], min_match: int):
        seeds = _seeds(tokens, min_match)
        self._tokens = tokens
        self._min_match = min_match
        self._places = np.argsort(seeds)
        self._seeds = seeds[self._places]

    def tiles(self, item: list[bytes]) -> list[tuple[int, int, int]]:
        seeds = np.unique(_seeds(item, self._min_match))
        left, right = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        seed_indices, offsets = positions_in_groups(right - left)
        starts = self._places[left[seed_indices] + offsets]
        spans = zip(*merge_spans(starts, starts + self._min_match))
        # Separate the passages with an empty sentinel token, which never occurs in an item.
        positions = [position for span in spans for position in (*range(*span), None)]
        passages = [
            b"" if position is None else self._tokens[position]
            for position in positions
        ]
        return [
            (start, positions[i], length)
            for start, i, length in greedy_tiles(item, passages, self._min_match)
        ]


def greedy_tiles(
    item: list[bytes], doc: list[bytes], min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest unmarked common run, and return each as (item start, doc start, length).

    Ties go to the earliest position in the item, then in the document.
    """
    item_kr = _KarpRabin(item)
    doc_kr = _KarpRabin(doc)

    def first_match(length: int) -> tuple[int, int] | None:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_kr.unmarked(
            length
        ), doc_kr.unmarked(length)
        for i in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
            item_start = int(item_starts[i])
            for doc_start in doc_starts[doc_hashes == item_hashes[i]].tolist():
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    return item_start, doc_start
        return None

    tiles, length = [], min(len(item), len(doc))
    while length >= min_match and first_match(min_match):
        if not first_match(length):
            length = (
                min_match
                - 1
                + bisect_left(
                    range(min_match, length), True, key=lambda n: not first_match(n)
                )
            )
        item_start, doc_start = first_match(length)
        item_kr.mark(item_start, length)
        doc_kr.mark(doc_start, length)
        tiles.append((item_start, doc_start, length))
    return tiles


class _KarpRabin:
    """Rolling hash over a token sequence, modulo 2^64. Hashes a run of any length in constant time."""

    def __init__(self, tokens: list[bytes]):
        powers = np.cumprod(np.full(len(tokens), GOLDEN_GAMMA, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(tokens), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(hash_words(tokens) * powers))
        self._marked_before = np.zeros(len(tokens) + 1, np.int64)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all runs of this length that do not overlap a tile."""
        starts = np.flatnonzero(
            self._marked_before[length:] == self._marked_before[:-length]
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts],
        )

    def mark(self, start: int, length: int) -> None:
        self._marked_before[start:] += np.minimum(
            np.arange(len(self._marked_before) - start), length
        )
