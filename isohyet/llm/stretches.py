"""Partition a corpus so that identical text windows are co-located, for exact substring search.

Each window is keyed by its *minimizer*: the lowest hash among the shorter k-grams (anchors) inside it. Identical
windows get the same key, and adjacent windows usually do, so they are shuffled together as a *stretch* (a super k-mer
in Li et al., "Memory Efficient Minimum Substring Partitioning", 2013). Keys are counted before any text is shuffled,
and stretches with a unique key are pruned, since they cannot contain a duplicate. Hashes are used only for
partitioning, so a collision adds work but never changes a result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import Columns, hint_shuffle_join, map_shards, select_doc_bodies
from isohyet.llm.text import (
    hash_words,
    merge_spans,
    run_starts,
    window_hashes,
    window_minima,
)
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

# A key with more stretches than this is treated as a hot key and salted.
KEY_ROWS = 2048

_MAX_STRETCH_WINDOWS = 256
_BLOCK_WINDOWS = 1 << 15
_RECORD_STRETCHES = 1 << 14
_POSITION_MASK = np.uint64(0xFFFFFF)
# Number of extra passes after the one with the longest anchor. Each salted pass leaves one in 256 of a window's copies.
_FINAL_PASSES = 4
_SPANS_SCHEMA = "doc_id long, start long, stop long, is_repeat boolean"

# Finds the spans in a shard of stretches.
Search = Callable[[pa.Table], Columns]


class ByteSequence:
    """A text as a sequence of bytes."""

    def __init__(self, body: bytes):
        self._body = body
        self.codes = np.frombuffer(body, np.uint8)

    def cut(self, start: int, stop: int) -> bytes:
        return self._body[start:stop]


class WordSequence:
    """A text as a sequence of words. Slices join their words with single spaces."""

    def __init__(self, body: bytes):
        self._words = body.split()
        self.codes = hash_words(self._words)

    def cut(self, start: int, stop: int) -> bytes:
        return b" ".join(self._words[start:stop])


@dataclass(frozen=True)
class WindowConfig:
    """Settings for comparing windows of ``width`` consecutive units across documents, and optionally within them."""

    units: type[ByteSequence] | type[WordSequence]
    width: int
    within_documents: bool

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a window needs at least one unit")

    @property
    def anchors(self) -> list[int]:
        """Anchor lengths in ascending order. Longer anchors are more selective but produce shorter stretches."""
        return sorted(
            {math.ceil(self.width * fraction) for fraction in (1 / 3, 5 / 8, 7 / 8, 1)}
        )


def search_stretches(
    docs: DataFrame,
    windows: WindowConfig,
    search: Search,
    shard_rows: int,
    scratch: ScratchFolder,
    key_rows: int = KEY_ROWS,
) -> DataFrame:
    """Apply ``search`` to shards of all stretches that may contain a duplicate window, and union the resulting spans.

    A stretch has a ``key``, ``doc_id``, ``start`` offset in units, text ``body``, and the ``first_doc`` and
    ``last_doc`` known to contain that body, which default to its own document. Its shard is enough to determine
    whether one of its windows occurs in an earlier document or position and, if not, in a later document. A span has
    ``doc_id``, ``start``, ``stop`` and ``is_repeat``.

    Hot keys, those with more than ``key_rows`` stretches, are salted by body and document. Later copies are searched
    in their salted shard, and the rest are deferred to the next pass. Keys that are still hot are rekeyed with
    progressively longer anchors. Any remaining skew can only come from the rows of a single document.
    """
    stretches = _find_shared_stretches(docs, windows, scratch)
    span_dfs = []
    for anchor in [None, *windows.anchors[1:], *[None] * _FINAL_PASSES]:
        key_counts = stretches.groupBy("key").agg(
            F.count("*").alias("count"), F.expr("min(doc_id) < max(doc_id) AS mixed")
        )
        key_counts = key_counts.where((F.col("count") > key_rows) & F.col("mixed"))
        hot_keys = scratch.keep(
            key_counts.select(
                "key", "count", F.ceil(F.col("count") * 8 / key_rows).alias("n_salts")
            )
        )
        if hot_keys.isEmpty():
            break
        salted_key_expr = "IF(n_salts IS NULL, key, xxhash64(body, pmod(xxhash64(doc_id), n_salts))) AS key"
        hot_key_expr = "IF(n_salts IS NULL, NULL, key) AS crowded_key"
        with_salts = salted_join(
            stretches, hot_keys, ["key"], "doc_id", scratch, "left"
        )
        salted = with_salts.selectExpr(
            hot_key_expr, salted_key_expr, "* EXCEPT (key, n_salts)"
        )
        process_shard = partial(
            _search_or_defer, search=search, windows=windows, anchor=anchor
        )
        results = scratch.keep(
            map_shards(
                salted,
                process_shard,
                f"{_SPANS_SCHEMA}, key long, last_doc long, body binary",
                shard_rows,
            )
        )
        span_dfs.append(results.where("key IS NULL").drop("key", "last_doc", "body"))
        stretches = results.where("key IS NOT NULL").selectExpr(
            "* EXCEPT (stop, is_repeat)", "doc_id AS first_doc"
        )
    span_dfs.append(
        map_shards(stretches, lambda shard: [search(shard)], _SPANS_SCHEMA, shard_rows)
    )
    return reduce(DataFrame.unionByName, span_dfs)


def _find_shared_stretches(
    docs: DataFrame, windows: WindowConfig, scratch: ScratchFolder
) -> DataFrame:
    texts = select_doc_bodies(docs)

    def list_distinct_keys(doc: Record) -> list[Record]:
        keys = np.sort(
            _minimizers(
                windows.units(doc["body"]).codes, windows.width, windows.anchors[0]
            )[1]
        )
        return [{"doc_id": doc["doc_id"], "keys": keys[run_starts(keys)]}]

    # Find keys unique to one document, rather than shared keys, to avoid a join on hot keys.
    unshared_keys = (
        map_records(texts, list_distinct_keys, "doc_id long, keys array<long>")
        .selectExpr("doc_id", "posexplode(keys) AS (rank, key)")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_docs"),
            F.min("doc_id").alias("doc_id"),
            F.min("rank").alias("rank"),
        )
        .where("n_docs = 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("lone_ranks"))
    )

    def extract_shared_stretches(doc: Record) -> Iterator[Record]:
        units = windows.units(doc["body"])
        bounds, keys = _minimizers(units.codes, windows.width, windows.anchors[0])
        _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_shared = np.ones(len(counts), bool)
        if (unshared_ranks := doc["lone_ranks"]) is not None:
            is_shared[unshared_ranks[unshared_ranks < len(counts)]] = False
        if windows.within_documents:
            is_shared |= counts > 1
        for batch in _emit_stretches(
            units, windows.width, bounds, keys, is_shared[ranks]
        ):
            yield {"doc_id": doc["doc_id"], **batch}

    joined = texts.join(
        hint_shuffle_join(scratch.keep(unshared_keys)), "doc_id", "left"
    )
    batches = map_records(
        joined,
        extract_shared_stretches,
        "doc_id long, key array<long>, start array<long>, body array<binary>",
    )
    doc_range_exprs = "doc_id AS first_doc", "doc_id AS last_doc"
    return scratch.keep(batches).selectExpr(
        "doc_id", *doc_range_exprs, "inline(arrays_zip(key, start, body))"
    )


def _minimizers(
    codes: np.ndarray, width: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of the runs of windows that share a minimizer, and each run's key."""
    n_windows = max(len(codes) - width + 1, 0)
    starts, keys = [], [np.empty(0, np.uint64)]
    for block_start in range(0, n_windows, _BLOCK_WINDOWS):
        hashes = window_hashes(
            codes[block_start : block_start + _BLOCK_WINDOWS + width - 1].astype(
                np.uint64
            ),
            anchor,
        )
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = window_minima(indexed_hashes, width - anchor + 1)
        run_offsets = run_starts(minima)
        starts.append(run_offsets + block_start)
        keys.append(hashes[minima[run_offsets] & _POSITION_MASK])
    return np.concatenate([*starts, [n_windows]]), np.concatenate(keys).view(np.int64)


def _emit_stretches(
    units: ByteSequence | WordSequence,
    width: int,
    bounds: np.ndarray,
    keys: np.ndarray,
    keep_mask: np.ndarray,
) -> Iterator[Record]:
    # In periodic text the anchor position changes every period but the key does not, so merge such runs.
    chunk_ids = bounds[:-1] // _MAX_STRETCH_WINDOWS
    is_boundary = np.ones(len(bounds), bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    bounds = bounds[is_boundary]
    keys = keys[is_boundary[:-1]]
    selected = np.flatnonzero(keep_mask[is_boundary[:-1]])
    for batch_start in range(0, len(selected), _RECORD_STRETCHES):
        indices = selected[batch_start : batch_start + _RECORD_STRETCHES]
        bodies = map(
            units.cut,
            bounds[indices].tolist(),
            (bounds[indices + 1] + width - 1).tolist(),
        )
        yield {"key": keys[indices], "start": bounds[indices], "body": list(bodies)}


def _search_or_defer(
    shard: pa.Table, search: Search, windows: WindowConfig, anchor: int | None
) -> Iterator[Columns]:
    """Search the shard, and defer each salted body's first occurrence to the next pass, rekeyed if ``anchor`` is set."""
    is_salted = pc.is_valid(shard["crowded_key"])
    if len(salted := shard.filter(is_salted)):
        salted = salted.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        aggregations = [("doc_id", "first"), ("start", "first"), ("last_doc", "max")]
        body_stats = salted.group_by("body", use_threads=False).aggregate(aggregations)
        body_stats = body_stats.take(pc.index_in(salted["body"], body_stats["body"]))
        doc_range_cols = {
            "first_doc": body_stats["doc_id_first"],
            "last_doc": body_stats["last_doc_max"],
        }
        salted = pa.table(
            dict(zip(salted.column_names, salted.columns)) | doc_range_cols,
            salted.schema,
        )
        is_first_doc = pc.equal(salted["doc_id"], salted["first_doc"])
        if windows.within_documents:
            # Search the earliest copy here too, so that later copies in the same document are detected as duplicates.
            deferred = salted.filter(
                pc.and_(
                    is_first_doc, pc.equal(salted["start"], body_stats["start_first"])
                )
            )
        else:
            deferred, salted = salted.filter(is_first_doc), salted.filter(
                pc.invert(is_first_doc)
            )
        deferred_cols = {
            name: deferred[name].combine_chunks()
            for name in ("doc_id", "last_doc", "start", "body")
        }
        deferred_cols["key"] = deferred["crowded_key"].combine_chunks()
        yield _resplit_stretches(deferred, windows, anchor) if anchor else deferred_cols
        shard = pa.concat_tables([shard.filter(pc.invert(is_salted)), salted])
    if len(shard):
        yield search(shard)


def _resplit_stretches(
    stretches: pa.Table, windows: WindowConfig, anchor: int
) -> Columns:
    parent_rows, keys, starts, bodies = [], [], [], []
    for row, (start, body) in enumerate(
        zip(stretches["start"].to_pylist(), stretches["body"].to_pylist())
    ):
        units = windows.units(body)
        bounds, minimizers = _minimizers(units.codes, windows.width, anchor)
        for batch in _emit_stretches(
            units, windows.width, bounds, minimizers, np.ones(len(minimizers), bool)
        ):
            parent_rows += [row] * len(batch["key"])
            keys.append(batch["key"])
            starts.append(batch["start"] + start)
            bodies += batch["body"]
    parent_cols = {
        name: stretches[name].to_numpy()[parent_rows] for name in ("doc_id", "last_doc")
    }
    return {
        **parent_cols,
        "key": np.concatenate(keys),
        "start": np.concatenate(starts),
        "body": bodies,
    }


def merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``stop``) spans into ``starts`` and ``stops`` arrays per ``doc_id``."""

    def merge_doc_spans(doc: Record) -> list[Record]:
        starts, stops = merge_spans(doc["starts"], doc["stops"])
        return [{"doc_id": doc["doc_id"], "starts": starts, "stops": stops}]

    aggregations = F.collect_list("start").alias("starts"), F.collect_list(
        "stop"
    ).alias("stops")
    spans_by_doc = spans.repartition("doc_id").groupBy("doc_id").agg(*aggregations)
    return map_records(
        spans_by_doc,
        merge_doc_spans,
        "doc_id long, starts array<long>, stops array<long>",
    )
