"""Packing documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from isohyet.llm.encoding import ID_BYTES, Tokenizer, pack_ids
from isohyet.llm.frames import hint_shuffle_join, to_utf8
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.sources.workspace import ScratchFolder

# Target pieces per packing shard. Each shard leaves a few partially filled sequences, so larger shards waste less.
SHARD_PIECES = 32_768

_NEW_BIN_PENALTY = 1e15
_BATCH_PIECES = 1024
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Encode each text, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece may be shorter, and the rest are full length.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` in its document, ``length``, ``ids``
    (little-endian uint32), ``sequence_id``, and ``offset`` in that sequence. An empty or null text yields just the
    end token. Every input row is packed, so duplicate rows and null ids are preserved.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for a token")

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["body"])
        ):
            ids += pack_ids([end_id])
            stops = range(len(ids) // ID_BYTES, 0, -capacity)[::-1]
            for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
                yield doc_id, piece_index, start, stop - start, ids[
                    start * ID_BYTES : stop * ID_BYTES
                ]

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            chain.from_iterable(map(split_batch, batches)), _BATCH_PIECES
        ):
            yield pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                ("doc_id", "ascending"),
                ("piece_id", "ascending"),
            ]
        )
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        piece_ids = shard["piece_id"]
        return pa.table(
            {
                "piece_id": piece_ids,
                "sequence_id": piece_ids.take(bin_ids),
                "offset": offsets,
            }
        )

    scratch = ScratchFolder(docs.sparkSession)
    texts = docs.select("doc_id", to_utf8().alias("body"))
    pieces = texts.mapInArrow(split_partition, from_arrow_schema(_PIECES_SCHEMA))
    pieces = scratch.keep(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )

    # A sequence's id is the id of its first piece. Full-length pieces need no packing. The rest are hash-partitioned
    # into pseudo-random shards, and the packer receives their lengths but not their tokens.
    full = pieces.where(F.col("length") == capacity).selectExpr(
        "*", "piece_id AS sequence_id", "0L AS offset"
    )
    short = pieces.where(F.col("length") < capacity)
    shard = F.pmod(
        F.xxhash64("piece_id"), F.lit(max(math.ceil(short.count() / shard_pieces), 1))
    )
    lengths = repartition_for_parallelism(
        short.select("piece_id", "doc_id", "length", shard.alias("shard")), "shard"
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "piece_id long, sequence_id long, offset long"
    )
    return (
        short.join(hint_shuffle_join(scratch.keep(assignments)), "piece_id")
        .unionByName(full)
        .drop("piece_id")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign items to bins in order, greedily minimising the sum of squared open-bin counts over all gap sizes.

    A bin's gap is its remaining capacity. Ties go to the tightest fit. A new bin is opened only if no open bin has
    room: with finite input, a bin opened just to balance the counts may never be filled. Returns each item's bin id
    (the index of the bin's first item) and its offset in that bin.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a bin at each gap size. Full bins are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = _NEW_BIN_PENALTY, 0
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        old_gap = new_gap + length
        bin_ids.append(bins_by_gap[old_gap].pop() if old_gap < capacity else item_index)
        offsets.append(capacity - old_gap)
        bins_by_gap[new_gap].append(bin_ids[-1])
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else np.inf
                ), 2 * count + 1
    return bin_ids, offsets
