"""Run Python functions in Spark tasks, on rows that each represent a file, a download or a block of pixels."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

OUTPUT_BATCH_BYTES = 16 << 20
_RECORD_OVERHEAD_BYTES = 1 << 10


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: str | StructType
) -> DataFrame:
    """Flat-map each row to rows of ``schema`` using ``func``. Fields missing from a result are null.

    Numeric arrays are passed and returned as NumPy arrays. Output is emitted in size-limited batches, so
    one input row can produce far more data than fits in memory.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in (
            result
            for batch in batches
            for record in _iter_records(batch)
            for result in func(record)
        ):
            buffer.append(result)
            buffer_bytes += _RECORD_OVERHEAD_BYTES + sum(
                map(_estimate_bytes, result.values())
            )
            if buffer_bytes >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*map(_values, batch.columns)))


def _values(array: pa.Array) -> list:
    element_type = getattr(array.type, "value_type", None)
    if element_type is None or not (
        pa.types.is_floating(element_type) or pa.types.is_integer(element_type)
    ):
        return array.to_pylist()
    flat_values = array.values.to_numpy(zero_copy_only=False)
    offsets = array.offsets.to_pylist()
    spans = zip(offsets, offsets[1:], array.is_valid().to_pylist())
    return [
        flat_values[start:end] if is_valid else None for start, end, is_valid in spans
    ]


def _estimate_bytes(value: Any) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, list):
        return len(value) * _estimate_bytes(value[0]) if value else 0
    return len(value) if isinstance(value, (bytes, str)) else 0
