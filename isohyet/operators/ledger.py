"""Ledgers track, per series, which days have been written and which were missing from the source.

A day in either list is *processed* and is not requested again. A *gap* is an unprocessed day between the
first and last written days. Ledgers have one row per series, so the logic uses array operations
within a row and never shuffles a per-day table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, exprs
from isohyet.functions.days import day_range, day_runs, runs_to_days, runs_excluding
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.schemas import SERIES_KEYS

DAY_LIST_COLUMNS = ["written_days", "missing_days"]


def with_ledger(series: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Add ``written_days`` and ``missing_days`` to each series, defaulting to empty arrays if it has no ledger."""
    joined = series.join(
        ledgers.select(*SERIES_KEYS, *DAY_LIST_COLUMNS), SERIES_KEYS, "left"
    )
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in DAY_LIST_COLUMNS}
    )


def unprocessed_ranges(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the contiguous ranges from ``start_date`` to ``end_date`` that are neither written nor missing."""
    return runs_excluding(
        F.sort_array(F.concat(*DAY_LIST_COLUMNS)), start_date, end_date
    )


def lateness(as_of: date) -> Column:
    """Return how many days ``last_written`` lags the latest date expected from the source, ignoring any end date."""
    return F.datediff(F.date_sub(F.lit(as_of), "lag_days"), "last_written")


def with_coverage(ledgers: DataFrame) -> DataFrame:
    """Add the written date range, the counts of written, missing and gap days, and ``gap_runs``."""

    def rank_in_missing_sql(date_col: str) -> str:
        return f"array_position(sort_array(array_append(missing_days, {date_col})), {date_col})"

    n_missing_in_span_sql = f"{rank_in_missing_sql('last_written')} - {rank_in_missing_sql('first_written')}"
    with_counts = ledgers.selectExpr(
        "*",
        "bigint(size(written_days)) AS n_written",
        "bigint(size(missing_days)) AS n_missing",
        "array_min(written_days) AS first_written",
        "array_max(written_days) AS last_written",
        f"coalesce(datediff(last_written, first_written) + 1 - n_written - ({n_missing_in_span_sql}), 0) AS n_gaps",
    )
    gap_runs = F.when(
        F.col("n_gaps") > 0, unprocessed_ranges("first_written", "last_written")
    ).otherwise(F.array())
    return with_counts.withColumn("gap_runs", gap_runs)


def coverage(ledgers: DataFrame) -> DataFrame:
    """Return coverage metrics for every series with at least one processed day."""
    metrics = with_coverage(ledgers).select(
        *SERIES_KEYS,
        "n_written",
        "n_missing",
        "first_written",
        "last_written",
        "n_gaps",
    )
    return metrics.where("n_written + n_missing > 0")


def find_coverage_gaps(ledgers: DataFrame) -> DataFrame:
    """Return one row per series and gap day."""
    return with_coverage(ledgers).select(
        *SERIES_KEYS, F.explode(runs_to_days("gap_runs")).alias("obs_date")
    )


def get_coverage_ranges(ledgers: DataFrame) -> DataFrame:
    """Split each series' written date range into contiguous runs of written, missing and gap days."""
    spans = with_coverage(repartition_for_parallelism(ledgers, *SERIES_KEYS))
    missing_in_span = F.array_intersect(
        "missing_days", day_range("first_written", "last_written")
    )
    with_runs = spans.withColumn("missing_days", missing_in_span).withColumns(
        {
            "written": day_runs("written_days"),
            "missing": day_runs("missing_days"),
            "gap": F.col("gap_runs"),
        }
    )
    by_status = with_runs.unpivot(
        SERIES_KEYS, ["written", "missing", "gap"], "status", "runs"
    )
    return by_status.selectExpr(
        *SERIES_KEYS, "status", "posexplode(runs) AS (place, run)"
    ).selectExpr(
        *SERIES_KEYS,
        "run.*",
        "status",
        "datediff(run.run_end, run.run_start) + 1 AS n_days",
        "place + 1 AS run_no",
    )


def explode_ledger_days(ledgers: DataFrame) -> DataFrame:
    """Return one row per processed day, with its ``status``: written or missing."""
    by_status = ledgers.selectExpr(
        *SERIES_KEYS,
        "stack(2, 'written', written_days, 'missing', missing_days) AS (status, days)",
    )
    return by_status.selectExpr(*SERIES_KEYS, "explode(days) AS obs_date", "status")


def build_from_days(days: DataFrame) -> DataFrame:
    """Build ledgers from (series, ``obs_date``, ``status``) rows, ignoring duplicates. Written overrides missing."""
    day_set_aggs = (
        f"collect_set(obs_date) FILTER (WHERE status = '{status}')"
        for status in ("written", "missing")
    )
    return _aggregate_day_lists(days, *day_set_aggs)


def merge(ledger_versions: DataFrame) -> DataFrame:
    """Merge each series' few ledger rows into one. Written overrides missing; order and duplicates do not matter."""
    return _aggregate_day_lists(
        ledger_versions,
        *(
            f"array_distinct(flatten(collect_list({name})))"
            for name in DAY_LIST_COLUMNS
        ),
    )


def _aggregate_day_lists(
    df: DataFrame, written_sql: str, missing_sql: str
) -> DataFrame:
    return df.groupBy(*SERIES_KEYS).agg(
        *exprs(
            f"sort_array({written_sql}) AS written_days",
            f"sort_array(array_except({missing_sql}, {written_sql})) AS missing_days",
        )
    )


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every day in ``after`` with its ``status`` and ``status_before`` (null if it is not in ``before``)."""
    joined = with_ledger(
        after.selectExpr(
            *SERIES_KEYS, "written_days AS written", "missing_days AS missing"
        ),
        before,
    )
    by_status = joined.selectExpr(
        "*", "stack(2, 'written', written, 'missing', missing) AS (status, days)"
    )
    by_transition = by_status.selectExpr(
        *SERIES_KEYS,
        "status",
        """stack(3, 'written', array_intersect(days, written_days),
                    'missing', array_intersect(days, missing_days),
                    NULL, array_except(days, concat(written_days, missing_days))) AS (status_before, days)""",
    )
    return by_transition.selectExpr(
        *SERIES_KEYS, "explode(days) AS obs_date", "status", "status_before"
    )
