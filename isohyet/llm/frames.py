"""DataFrame helpers for passing texts and groups of rows to Python in Arrow batches."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from isohyet.llm.text import run_starts

Columns = dict[str, Any]

HASH_JOIN = "shuffle_hash"

_DIGEST_BATCH_SIZE = 8192


def to_utf8(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_doc_bodies(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 text as ``body``, dropping rows with a null id."""
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), to_utf8().alias("body")
    )


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row, materialising one text at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    return F.arrow_udf(run, spark_type).asNondeterministic()


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that is not in the DataFrame, regardless of case."""
    return "_" * (1 + max(map(len, df.columns)))


def with_derived_columns(
    df: DataFrame, record: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute an expensive ``record`` once per row and add the columns derived from it."""
    temp_name = unused_column_name(df)
    return (
        df.withColumn(temp_name, record)
        .withColumns(derive(F.col(temp_name)))
        .drop(temp_name)
    )


def packed(df: DataFrame, *names: str, without: Collection[str] = ()) -> DataFrame:
    """Select the named columns and pack the input into a ``given`` struct to avoid clashes with temporary columns."""
    input_struct = F.struct("*").dropFields(*without) if without else F.struct("*")
    return df.select(*names, input_struct.alias("given"))


def restore_input_columns(df: DataFrame) -> DataFrame:
    """Unpack the ``given`` struct. Other columns replace fields of the same name, or are appended after the fields."""
    added = {name.lower(): F.col(name) for name in df.columns if name != "given"}
    input_names = df.schema["given"].dataType.names
    unpacked = [
        added.pop(name.lower(), df["given"][name].alias(name)) for name in input_names
    ]
    return df.select(*unpacked, *added.values())


def group_starts(keys: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal keys. Nulls compare equal."""
    return run_starts(keys.dictionary_encode(null_encoding="encode").indices.to_numpy())


def sha256_by_key(df: DataFrame, key: str, order_by: str, line: Column) -> DataFrame:
    """Return the ``sha256`` of each key's newline-joined lines. Lines are streamed, so no group is held in memory."""
    lines = (
        df.select(key, order_by, to_utf8(line).alias("line"))
        .repartition(key)
        .sortWithinPartitions(key, order_by)
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_lines = (
            pair
            for batch in batches
            for pair in zip(batch[key].to_pylist(), batch["line"].to_pylist())
        )
        digests = (
            (group_key, hash_group(group))
            for group_key, group in groupby(keyed_lines, lambda pair: pair[0])
        )
        return (
            pa.record_batch(list(zip(*chunk)), arrow_schema)
            for chunk in batched(digests, _DIGEST_BATCH_SIZE)
        )

    def hash_group(group: Iterator[tuple[Any, bytes]]) -> str:
        digest = hashlib.sha256(next(group)[1])
        for _, next_line in group:
            digest.update(b"\n" + next_line)
        return digest.hexdigest()

    schema = StructType().add(key, df.schema[key].dataType).add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)
    return lines.mapInArrow(hash_partition, schema)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with texts, avoiding a broadcast or a sort of the texts."""
    return df.hint(HASH_JOIN)


def join_results(
    docs: DataFrame, results: DataFrame, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Left-join ``results`` on ``doc_id`` and add columns derived from each result struct (null when unmatched)."""
    temp_name = unused_column_name(docs)
    records = results.select(
        "doc_id", F.struct(*results.drop("doc_id").columns).alias(temp_name)
    )
    return (
        docs.join(records, "doc_id", "left")
        .withColumns(derive(F.col(temp_name)))
        .drop(temp_name)
    )


def map_shards(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    shard_rows: int,
) -> DataFrame:
    """Repartition by the integer ``key`` and apply ``func`` to shards of about ``shard_rows`` rows, never splitting a key.

    A task holds one shard at a time regardless of partition size, and small groups are batched into one call. Columns
    missing from a result are filled with nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in (
            columns
            for shard in _iter_shards(batches, shard_rows)
            for columns in func(shard)
        ):
            if n_rows := max(map(len, columns.values())):
                nulls = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield pa.RecordBatch.from_pydict(nulls | columns, arrow_schema)

    return (
        df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, schema)
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        offset = 0
        key_starts = run_starts(table["key"].to_numpy())
        while (index := np.searchsorted(key_starts, offset + shard_rows)) < len(
            key_starts
        ):
            yield table[offset : key_starts[index]]
            offset = key_starts[index]
        pending = table[offset:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
