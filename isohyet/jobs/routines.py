"""Maintenance jobs for existing cubes: daily refresh, yearly backfill and repair."""

import hashlib
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.jobs.cube_sync import CubeLoader, CubeRun
from isohyet.jobs.feeds import FieldFeed, GribFeed, QueueFeed
from isohyet.operators import audit, ledger
from isohyet.operators.settings import get_dataset_settings
from isohyet.plans.cubes import DAILY_FILES_LOOKBACK_DAYS, DEFAULT_LOOKBACK_DAYS
from isohyet.plans.requests import RunRequest, select_scenes
from isohyet.schemas import CUBE_KEYS, SERIES_KEYS
from isohyet.sources.batches import Table

REPAIR_REQUESTS = Table(
    "repair_requests",
    """
    dataset_id STRING, scene STRING, var_name STRING,
    reason STRING, first_day DATE, final_day DATE, source_override STRING
    """,
)


def refresh(
    loader: CubeLoader, request: RunRequest, lookback_days: int | None = None
) -> CubeRun:
    """Run the scheduled update of existing cubes over the ``lookback_days`` days before the request's date."""
    if lookback_days is None:
        is_daily = not isinstance(loader.feed, FieldFeed | GribFeed | QueueFeed)
        lookback_days = DAILY_FILES_LOOKBACK_DAYS if is_daily else DEFAULT_LOOKBACK_DAYS
    refresh_request = replace(
        request, first_day=request.as_of - timedelta(days=lookback_days)
    )
    return loader.run(
        refresh_request,
        cubes_only=loader.store.grids(),
        label=f"refresh {request.as_of}",
    )


def backfill(
    loader: CubeLoader, request: RunRequest, name: str | None = None
) -> DataFrame:
    """Load the existing cubes one calendar year at a time, oldest first, and return a summary per cube and year.

    A cube is skipped after its first year with a failure. Rerunning the same request, or any request with
    the same ``name``, resumes with the unfinished years; a new name starts over and retries failures.
    """
    full_request = replace(request, from_start=True)
    label = f"backfill {name or hashlib.sha256(repr((full_request, loader.feed.name)).encode()).hexdigest()[:12]}"

    def read_history() -> DataFrame:
        return (
            loader.store.runs()
            .where(F.col("label") == label)
            .withColumn("run_year", F.year("first_day"))
        )

    selection = loader.feed.select(full_request, loader.datasets)
    scenes = select_scenes(full_request, loader.scenes)
    years = {
        year
        for row in selection.rows
        for year in range(row.range_start.year, row.range_end.year + 1)
    }
    completed_years = {
        row.run_year for row in read_history().select("run_year").distinct().collect()
    }
    existing_cubes = loader.store.grids()
    for year in sorted(years - completed_years):
        year_selection = selection.limited_to(date(year, 1, 1), date(year, 12, 31))
        active_cubes = existing_cubes.join(
            read_history().where("n_failed > 0"), CUBE_KEYS, "left_anti"
        )
        loader.load(
            year_selection,
            year_selection.series(scenes, active_cubes),
            full_request,
            label,
        )
    return read_history()


def repair(
    loader: CubeLoader, request: RunRequest, backfill_empty: bool = False
) -> DataFrame:
    """Audit the existing cubes, load the days flagged by the audit, and audit again.

    Returns each series' gaps and lateness before and after, with outcome counts for the attempted days. Series with
    no data need a full backfill and are skipped unless ``backfill_empty`` is set.
    """
    store = loader.store
    full_request = replace(request, from_start=True)
    selection = loader.feed.select(full_request, loader.datasets)
    series = selection.series(select_scenes(full_request, loader.scenes), store.grids())

    def get_audit_metrics(suffix: str) -> DataFrame:
        series_with_ledger = ledger.with_ledger(series, store.ledgers()).join(
            get_dataset_settings(selection.datasets, "lag_days"), "dataset_id"
        )
        metrics = F.col("n_gaps").alias(f"gaps_{suffix}"), ledger.lateness(
            request.as_of
        ).alias(f"lateness_{suffix}")
        return ledger.with_coverage(series_with_ledger).select(*SERIES_KEYS, *metrics)

    metrics_before = get_audit_metrics("before").where(
        f"lateness_before IS NOT NULL OR {backfill_empty}"
    )
    repair_requests = audit.repair_requests(
        store.ledgers(),
        selection.datasets,
        request.as_of,
        store.grids().select(*CUBE_KEYS),
    )
    with store.log.batch() as batch:
        batch.append(
            {
                REPAIR_REQUESTS: repair_requests.join(
                    metrics_before, SERIES_KEYS, "left_semi"
                )
            }
        )

    # The days between a series' two requests are already resolved, so merging both into one range loads no extra days.
    requests_by_series = (
        batch.appended(REPAIR_REQUESTS)
        .join(series, SERIES_KEYS)
        .groupBy(*series.drop("range_start", "range_end").columns)
    )
    ranges = requests_by_series.agg(
        *exprs(
            "min(greatest(first_day, range_start)) AS range_start",
            "max(least(final_day, range_end)) AS range_end",
        )
    )
    run = loader.load(
        selection, ranges.where("range_start <= range_end"), full_request, "repair"
    )

    count_exprs = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')"
        for outcome in ("written", "missing", "failed")
    }
    outcome_counts = (
        run.outcomes()
        .groupBy(*SERIES_KEYS)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
    )
    return (
        metrics_before.join(outcome_counts, SERIES_KEYS, "left")
        .fillna(0, list(count_exprs))
        .join(get_audit_metrics("after"), SERIES_KEYS)
    )
