"""Helpers for partitioning, broadcasting and selecting rows per group."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs

# Maximum number of key rows to broadcast, assuming roughly 100 bytes per row.
BROADCAST_ROW_LIMIT = 500_000

# Target number of similarly sized rows per sort or aggregation task.
ROWS_PER_TASK = 1_000_000


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    spark = df.sparkSession
    if spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    # The cluster may still be scaling up, so its current core count is only a lower bound.
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would otherwise pack into few tasks."""
    return df.repartition(get_parallelism(df), *keys)


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Estimate the partition count for sorting or grouping ``n_rows`` rows, keeping the rows per task bounded.

    Spark sizes tasks by compressed bytes, but a cell is 10 to 50 times larger in memory.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK),
    )


def broadcast_if_small(
    keys: DataFrame, at_most: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Broadcast a narrow DataFrame if its maximum row count ``at_most`` is within ``limit``; otherwise add no hint.

    Spark learns the size of a derived DataFrame only after it has begun to shuffle the other side of the
    join, which is too late when that side is the whole store.
    """
    return F.broadcast(keys) if at_most <= limit else keys


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``obs_date`` values to the driver. This is safe because dates have low cardinality."""
    return df.agg(F.collect_set("obs_date")).first()[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    Spark inlines a derived column's expression into every predicate on it, but not through a generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def keep_max_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep each group's last row by ``order``. Map-side aggregation cuts hot keys to one shuffled row per task."""
    return _deduplicate_by(df, keys, order, "max_by")


def keep_min_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep each group's first row by ``order``."""
    return _deduplicate_by(df, keys, order, "min_by")


def _deduplicate_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    deduplicated = df.groupBy(*keys).agg(
        *exprs(
            f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order)})) AS chosen"
        )
    )
    return deduplicated.selectExpr(*keys, "chosen.*")


def collect_first_n(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Collect the first ``limit`` values of ``value_col`` per group into an array column of the same name.

    Spark applies the rank limit in every task before the shuffle, so no task receives all rows of a hot key.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    aggs = exprs(
        f"sort_array(collect_list(struct(place, {value_col}))).{value_col} AS {value_col}"
    )
    return ranked.where(f"place <= {limit}").groupBy(*keys).agg(*aggs)
