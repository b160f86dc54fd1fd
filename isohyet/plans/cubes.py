"""Plan pending work for cubes: dry runs and lookback checks for late-arriving data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import (
    count_days,
    day_range,
    last_published_day,
    period_starts,
)
from isohyet.functions.keys import granule_key
from isohyet.operators import ledger
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.rasters import IS_VALID, join_scene_windows
from isohyet.operators.settings import (
    IS_SERVED_BY_MIRROR,
    get_variable_lookup,
    get_scene_boxes,
    source_period,
)
from isohyet.plans.requests import RunRequest
from isohyet.schemas import (
    CUBE_KEYS,
    GEOMETRY_COLUMNS,
    SERIES_KEYS,
    SLICE_KEYS,
    VARIABLE_DAY_KEYS,
)

PREVIEW_LIMIT = 8

# Lookback windows for late-arriving data in scheduled runs: one for daily files, one for all other sources.
DAILY_FILES_LOOKBACK_DAYS = 70
DEFAULT_LOOKBACK_DAYS = 16


def get_days_to_skip(ledgers: DataFrame, request: RunRequest) -> DataFrame:
    """Return the ledger entries to skip: none when overwriting, and excluding missing days when retrying them."""
    to_skip = ledgers.where(F.lit(not request.overwrite))
    return (
        to_skip.withColumn("missing_days", F.array())
        if request.retry_missing
        else to_skip
    )


def with_pending_runs(
    series: DataFrame, ledgers: DataFrame, overwrite: Column | bool = False
) -> DataFrame:
    """Add ``pending_runs``: unprocessed days from ``range_start`` to ``range_end``, or all days when overwriting."""
    full_range = F.expr("array(struct(range_start AS run_start, range_end AS run_end))")
    pending = F.when(F.lit(overwrite), full_range).otherwise(
        ledger.unprocessed_ranges("range_start", "range_end")
    )
    return (
        ledger.with_ledger(series, ledgers)
        .withColumn("pending_runs", pending)
        .drop(*ledger.DAY_LIST_COLUMNS)
    )


def explode_requested_scenes(requested_vars: DataFrame) -> DataFrame:
    """Explode each requested variable into one row per distinct scene in its request."""
    return requested_vars.selectExpr(
        "* EXCEPT (scene_names)", "explode(array_distinct(scene_names)) AS scene"
    )


def plan_runs(
    requested_series: DataFrame, ledgers: DataFrame, period: Column | None = None
) -> DataFrame:
    """Build a dry-run plan with pending day counts, granule counts and a key preview per request and scene.

    ``period`` sets the batching period for a custom source.
    """
    source = F.expr("coalesce(source_override, source_kind)")
    series = repartition_for_parallelism(
        requested_series, "request_id", "scene"
    ).withColumn("period", source_period(source) if period is None else period)
    starts = F.when(
        (source != "mirror") | F.expr(IS_SERVED_BY_MIRROR),
        period_starts("pending_runs"),
    ).otherwise(F.array())
    batched = with_pending_runs(series, ledgers, F.col("is_overwrite")).withColumn(
        "starts", starts
    )
    keys = F.transform(
        F.slice("starts", 1, PREVIEW_LIMIT), lambda start: granule_key(start, "period")
    )
    per_variable = batched.select(
        *exprs(
            "request_id",
            "scene",
            "place",
            "datediff(range_end, range_start) + 1 AS n_days",
        ),
        count_days("pending_runs").alias("n_pending"),
        F.size("starts").alias("n_granules"),
        keys.alias("keys"),
    )
    return per_variable.groupBy("request_id", "scene").agg(
        *exprs(
            "int(count(*)) AS n_vars",
            "max(n_days) AS n_days",
            "sum(n_pending) AS n_pending",
            "sum(n_granules) AS n_granules",
            f"slice(flatten(sort_array(collect_list(struct(place, keys))).keys), 1, {PREVIEW_LIMIT}) AS preview",
        )
    )


def find_unsupported_variables(requested_vars: DataFrame) -> DataFrame:
    """Return the variables requested from the mirror that it does not support, with the ``reason``."""
    unsupported = requested_vars.where(
        f"source_override = 'mirror' AND NOT {IS_SERVED_BY_MIRROR}"
    )
    return unsupported.selectExpr(
        "request_id",
        "var_name",
        "IF(route = 'error', 'unsupported_statistic', 'not_in_mirror') AS reason",
    )


def find_late_days(
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    ledgers: DataFrame,
    rasters: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return unwritten days in the lookback window, flagging those marked missing and those whose data has landed."""
    lookback = F.when(
        F.col("source_kind") == "daily_files", DAILY_FILES_LOOKBACK_DAYS
    ).otherwise(DEFAULT_LOOKBACK_DAYS)
    recent_days = day_range(
        F.greatest(F.date_sub(F.lit(as_of), lookback), "start_date"),
        last_published_day(as_of),
    )
    earliest = as_of - timedelta(
        days=max(DAILY_FILES_LOOKBACK_DAYS, DEFAULT_LOOKBACK_DAYS)
    )
    valid_rasters = (
        rasters.where(F.col("obs_date") >= earliest)
        .where(IS_VALID)
        .select("raster_id", *VARIABLE_DAY_KEYS, *GEOMETRY_COLUMNS)
    )
    landed = (
        join_scene_windows(valid_rasters, get_scene_boxes(scenes))
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_set("obs_date").alias("landed_days"))
    )
    series = (
        grids.select(*CUBE_KEYS)
        .join(scenes, "scene", "left_semi")
        .join(get_variable_lookup(datasets), "dataset_id")
    )
    series_status = ledger.with_ledger(series, ledgers).join(
        landed, SERIES_KEYS, "left"
    )
    return series_status.withColumn(
        "obs_date", F.explode(F.array_except(recent_days, "written_days"))
    ).selectExpr(
        *SLICE_KEYS,
        "array_contains(missing_days, obs_date) AS was_missing",
        "coalesce(array_contains(landed_days, obs_date), false) AS has_landed",
    )
