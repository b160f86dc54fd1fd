"""Functions for date arrays and runs (ranges of consecutive dates).

Date arrays are bounded in size by the calendar, so set operations on them need no shuffle.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, to_column

# Length of the ISO date prefix that identifies each period type: 2024-01-15, 2024-01, 2024.
PERIOD_WIDTHS = {"day": 10, "month": 7, "year": 4}


def day_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return all dates in the inclusive range, or an empty array if the bounds are reversed or either is null."""
    return F.when(
        to_column(start_date) <= to_column(end_date), F.sequence(start_date, end_date)
    ).otherwise(F.array())


def is_in_days(date_expr: str, days: Collection[date]) -> Column:
    """Check whether a SQL date expression is in ``days``. Faster to build than ``isin`` for thousands of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{date_expr} IN ({date_literals})" if days else "false")


def last_published_day(as_of: date | ColumnOrName) -> Column:
    """Return the latest date a dataset's source has published by ``as_of``, based on ``lag_days`` and ``end_date``."""
    as_of = F.lit(as_of) if isinstance(as_of, date) else as_of
    return F.least(F.date_sub(as_of, "lag_days"), "end_date")


def runs_excluding(
    days: ColumnOrName, start_date: ColumnOrName, end_date: ColumnOrName
) -> Column:
    """Subtract ``days`` (sorted ascending) from a date range and return an array of (run_start, run_end).

    Runs are far cheaper to store, join and shuffle than individual dates: forty pending years fit in a single run.
    """

    def build_gap_run(prev_day: Column, next_day: Column) -> Column:
        start = F.greatest(F.date_add(prev_day, 1), start_date)
        end = F.least(F.date_sub(next_day, 1), end_date)
        return F.when(
            start <= end, F.struct(start.alias("run_start"), end.alias("run_end"))
        )

    return F.array_compact(
        F.zip_with(F.concat(F.expr("array(date(NULL))"), days), days, build_gap_run)
    )


def day_runs(days: ColumnOrName) -> Column:
    """Group an ascending date array into runs of consecutive dates, oldest first."""
    starts = F.array_except(days, F.transform(days, lambda day: F.date_add(day, 1)))
    ends = F.array_except(days, F.transform(days, lambda day: F.date_sub(day, 1)))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("run_start"), end.alias("run_end")),
    )


def runs_to_days(runs: str) -> Column:
    """Expand an array of runs into an array of dates."""
    return F.expr(
        f"flatten(transform({runs}, run -> sequence(run.run_start, run.run_end)))"
    )


def count_days(runs: str) -> Column:
    """Count the days in an array of runs."""
    return F.expr(
        f"aggregate({runs}, 0, (n, run) -> n + datediff(run.run_end, run.run_start) + 1)"
    )


def runs_contain(runs: str, date_expr: str = "obs_date") -> Column:
    """Check whether the date falls within any of the runs."""
    return F.expr(
        f"exists({runs}, run -> {date_expr} >= run.run_start AND {date_expr} <= run.run_end)"
    )


def describe_runs(runs: ColumnOrName, limit: int = 3) -> Column:
    """Format the first ``limit`` runs as text, with an ellipsis if truncated. Return null if there are no runs."""

    def format_run(run: Column) -> Column:
        return F.concat_ws(
            " → ",
            run["run_start"],
            F.when(run["run_end"] > run["run_start"], run["run_end"]),
        )

    summary = F.array_join(F.transform(F.slice(runs, 1, limit), format_run), ", ")
    return F.when(F.size(runs) > limit, F.concat(summary, F.lit("…"))).when(
        F.size(runs) > 0, summary
    )


def period_starts(runs: str, period: str = "period") -> Column:
    """Return the start date of each ``day``, ``month`` or ``year`` that overlaps the runs, in ascending order."""
    starts_sql = f"""
        CASE {period} WHEN 'month' THEN sequence(trunc(run.run_start, 'MM'), run.run_end, INTERVAL 1 MONTH)
                      WHEN 'year' THEN sequence(trunc(run.run_start, 'YY'), run.run_end, INTERVAL 1 YEAR)
                      ELSE sequence(run.run_start, run.run_end) END
    """
    return F.expr(f"array_distinct(flatten(transform({runs}, run -> {starts_sql})))")


def period_label(day: ColumnOrName, period: ColumnOrName) -> Column:
    """Return the ISO label of the ``day``, ``month`` or ``year`` containing the date."""
    prefix_lengths = F.create_map(
        *(F.lit(item) for entry in PERIOD_WIDTHS.items() for item in entry)
    )
    return F.left(to_column(day).cast("string"), prefix_lengths[to_column(period)])
