"""Exact substring deduplication with suffix arrays, one per shard of the corpus (see ``stretches``).

Suffixes with the same prefix are adjacent in their shard's array. All but the earliest occurrence are duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import (
    Columns,
    hint_shuffle_join,
    make_row_udf,
    to_utf8,
    join_results,
)
from isohyet.llm.stretches import (
    KEY_ROWS,
    ByteSequence,
    WindowConfig,
    search_stretches,
    merge_spans_by_document,
)
from isohyet.llm.suffix_array import SEPARATOR, SuffixArray
from isohyet.llm.text import cut_out, merge_spans, positions_in_groups
from isohyet.sources.workspace import ScratchFolder

MIN_REPEAT_BYTES = 100

_SHARD_STRETCHES = 4096
_OFFSET_BITS = 32


def remove_repeated_bytes(
    docs: DataFrame, width: int = MIN_REPEAT_BYTES, key_rows: int = KEY_ROWS
) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one; substrings never cross
    documents. Adds ``removed``, the merged duplicate spans as (``start``, ``stop``), and ``kept``, the remaining bytes.
    ``kept`` is binary, since a span may end inside a character. Rows with the same id are not deduplicated against
    each other, and nothing is removed from a row with a null id. Null text is treated as empty.
    """
    windows = WindowConfig(ByteSequence, width, within_documents=True)
    search = partial(_search_shard, width=width)
    with ScratchFolder(docs.sparkSession) as scratch:
        duplicate_spans = search_stretches(
            docs, windows, search, _SHARD_STRETCHES, scratch, key_rows
        )
        merged_spans = hint_shuffle_join(
            ScratchFolder(docs.sparkSession).keep(
                merge_spans_by_document(duplicate_spans)
            )
        )

    def build_output_columns(doc_spans: Column) -> dict[str, Column]:
        starts, stops = (
            F.coalesce(offsets, F.array().cast("array<long>"))
            for offsets in (doc_spans.starts, doc_spans.stops)
        )
        removed = F.arrays_zip(starts.alias("start"), stops.alias("stop"))
        return {
            "kept": make_row_udf(cut_out, "binary")(to_utf8(), starts, stops),
            "removed": removed,
        }

    return join_results(docs, merged_spans, build_output_columns)


def _search_shard(shard: pa.Table, width: int) -> Columns:
    sizes = pc.binary_length(shard["body"]).to_numpy()
    rows, window_offsets = positions_in_groups(sizes - width + 1)
    starts = (np.cumsum(sizes) - sizes)[rows] + len(SEPARATOR) * rows + window_offsets
    suffix_array = SuffixArray(SEPARATOR.join(shard["body"].to_pylist()), starts, width)
    window_indices = np.empty(starts[-1] + 1, np.int32)
    window_indices[starts] = np.arange(len(starts))
    order = window_indices[suffix_array.order]

    # Pack each corpus position into one sortable integer: the document's rank in the shard, then the offset.
    doc_ids, ranks = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    positions = (
        ((ranks << _OFFSET_BITS) + shard["start"].to_numpy())[rows] + window_offsets
    )[order]
    group_starts = np.flatnonzero(suffix_array.common_prefixes() < width)
    first_positions = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(order)),
    )

    duplicate_positions = positions[positions > first_positions]
    span_starts, span_stops = merge_spans(
        duplicate_positions, duplicate_positions + width
    )
    ranks, offsets = np.divmod(span_starts, 1 << _OFFSET_BITS)
    return {
        "doc_id": doc_ids[ranks],
        "start": offsets,
        "stop": offsets + span_stops - span_starts,
    }
