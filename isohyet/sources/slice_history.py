"""Log of slice write attempts. It has a row per series and day, so it grows with the store.

Loads append their attempts to ``SLICES``. Compaction moves them into ``HISTORY``, a Parquet table partitioned by
variable and year. Only the affected partitions are rewritten, and lookups by day prune partitions by year.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import is_in_days
from isohyet.schemas import SLICE_KEYS, VARIABLE_KEYS
from isohyet.sources.batches import Batch, BatchLog, Table, drop_superseded_rows
from isohyet.sources.blocks import get_partition_paths

SLICE_COLUMNS = "dataset_id STRING, scene STRING, var_name STRING, obs_date DATE"

# Every slice that a batch attempted to write. ``outcome`` is written, failed (with a ``message``)
# or missing (as reported by the source).
SLICES = Table(
    "slices",
    f"{SLICE_COLUMNS}, outcome STRING, origin_id BIGINT, landed_at TIMESTAMP_NTZ, message STRING",
    sort_by=("obs_date",),
    day="obs_date",
)

_VARIABLE_YEAR_KEY = [*VARIABLE_KEYS, "year"]

HISTORY = Table(
    "history",
    f"{SLICES.columns}, year INT",
    tuple(_VARIABLE_YEAR_KEY),
    sort_by=("obs_date",),
)
CURRENT_YEARS = Table(
    "current_years", "dataset_id STRING, var_name STRING, year INT, written_by INT"
)


def read_attempts(log: BatchLog, days: Collection[date] | None = None) -> DataFrame:
    """Read attempts, optionally filtered to ``days``, with the ``batch`` that created or last compacted each."""
    recent = log.read(SLICES, days=days)
    if not log.snapshot_number(CURRENT_YEARS):
        return recent
    partitions = log.read(CURRENT_YEARS)
    if days is None:
        return recent.unionByName(_read_history_partitions(log, partitions))
    history = _read_history_partitions(
        log, partitions.where(F.col("year").isin({day.year for day in days}))
    )
    return recent.unionByName(history.where(is_in_days("obs_date", days)))


def compact_attempts(batch: Batch) -> None:
    """Compact recent attempts into the history table. A successful write supersedes a slice's earlier attempts."""
    recent = batch.log.read(SLICES)
    partitions = batch.log.read(CURRENT_YEARS).drop("batch")
    affected_keys = recent.select(
        *VARIABLE_KEYS, F.year("obs_date").alias("year")
    ).distinct()
    attempts = recent.unionByName(
        _read_history_partitions(
            batch.log, partitions.join(affected_keys, _VARIABLE_YEAR_KEY, "left_semi")
        )
    )
    merged = drop_superseded_rows(
        attempts, recent.where("outcome = 'written'"), SLICE_KEYS
    ).withColumn("year", F.year("obs_date"))
    # Rebalance so that small partitions are written as one file and large ones are split across tasks.
    batch.append({HISTORY: merged.hint("rebalance", *_VARIABLE_YEAR_KEY)})
    rewritten = affected_keys.withColumn("written_by", F.lit(batch.number))
    current_partitions = partitions.join(
        affected_keys, _VARIABLE_YEAR_KEY, "left_anti"
    ).unionByName(rewritten)
    batch.replace(
        {SLICES: batch.log.read_folders(SLICES, []), CURRENT_YEARS: current_partitions}
    )


def _read_history_partitions(log: BatchLog, partitions: DataFrame) -> DataFrame:
    """Read the history partitions referenced by the given ``CURRENT_YEARS`` rows.

    The row count of ``partitions`` is bounded by the number of configured variables and calendar years.
    """
    paths = get_partition_paths(partitions, ["written_by", *_VARIABLE_YEAR_KEY])
    return log.read_folders(HISTORY, paths).fillna("", VARIABLE_KEYS).drop("year")
