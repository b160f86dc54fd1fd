"""Salted joins for skewed keys, where the other side may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.sources.workspace import ScratchFolder

# A hot key has more than 1 / MAX_HOT_KEYS of the rows. This bounds the number of hot keys, so they can be broadcast.
MAX_HOT_KEYS = 65_536
# Keys with at most this many rows are not worth salting.
MIN_HOT_ROWS = 4096


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    scratch: ScratchFolder,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to ``table``, salting hot keys to spread their rows across tasks.

    The salt is a hash of the ``salt_by`` column, and the matching rows of ``table`` are replicated for each salt
    value. If ``table`` has one row per key, it may supply per-key row counts in a ``count`` column, which is dropped
    from the result; otherwise they are computed from ``df``. ``hint`` is a join strategy hint for ``table``.
    """
    keys, count = list(keys), F.col("count")
    if "count" in table.columns:
        frequent_keys = table.where(count > MIN_HOT_ROWS)
        table = table.drop("count")
    else:
        frequent_keys = scratch.keep(
            df.groupBy(keys).count().where(count > MIN_HOT_ROWS)
        )

    if n_rows := frequent_keys.agg(F.sum(count)).first()[0]:
        required_salts = F.ceil(count / max(n_rows / MAX_HOT_KEYS, MIN_HOT_ROWS))
        hot_keys = F.broadcast(
            frequent_keys.where(required_salts > 1).select(
                *keys, required_salts.alias("_salt")
            )
        )
        n_salts = F.coalesce("_salt", F.lit(1))
        df = df.join(hot_keys, keys, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
        )
        replicated = table.join(hot_keys, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        # Materialize the table so Spark knows its size and can still broadcast it if it is small.
        table = scratch.keep(replicated)
        keys = [*keys, "_salt"]
    return df.join(table.hint(hint) if hint else table, keys, how).drop("_salt")
