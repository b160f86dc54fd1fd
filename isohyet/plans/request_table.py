"""Validate and resolve a table of run requests in a single pass."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import GLOBE, Box
from isohyet.operators.settings import (
    SOURCE_PERIODS,
    get_variable_lookup,
    get_dataset_settings,
)
from isohyet.plans.requests import RunRequest, clamp_range, select_variables
from isohyet.schemas import VARIABLE_KEYS

IS_TILE_REQUEST = "out_format <=> 'tiles'"
IS_CUBE_REQUEST = "coalesce(out_format, 'cube') = 'cube'"

# The requested variables, deduplicated in their original order. Defaults to all configured variables.
_REQUESTED_VARS_SQL = "IF(size(var_names) > 0, array_distinct(var_names), configured)"


def check_requests(
    requests: DataFrame,
    datasets: DataFrame,
    scenes: DataFrame | None,
    sources: Collection[str] = tuple(SOURCE_PERIODS),
) -> DataFrame:
    """Add each request's ``verdict``, date range and ``asked_vars``. An invalid request does not affect the others.

    Scene names are not validated if ``scenes`` is None. Tile requests do not require scene names.
    """
    settings = get_dataset_settings(
        datasets, "start_date", "end_date", "lag_days", "vars.var_name AS configured"
    )
    enriched = requests.join(settings, "dataset_id", "left")
    if scenes is None:
        enriched = enriched.withColumn("has_unknown_scene", F.lit(False))
    else:
        unmatched = requests.selectExpr(
            "request_id", "explode(scene_names) AS scene"
        ).join(scenes, "scene", "left_anti")
        flagged = unmatched.selectExpr(
            "request_id", "true AS has_unknown_scene"
        ).distinct()
        enriched = enriched.join(flagged, "request_id", "left")
    with_ranges = enriched.withColumns(
        {
            **clamp_range(F.col("run_date"), F.col("first_day"), F.col("final_day")),
            "has_unknown_source": ~F.col("source_override").isin(list(sources)),
        }
    )
    verdict = f"""
        CASE WHEN configured IS NULL THEN 'unknown_dataset'
             WHEN has_unknown_source THEN 'unknown_source'
             WHEN NOT {IS_TILE_REQUEST} AND (scene_names IS NULL OR size(scene_names) = 0) THEN 'no_scene'
             WHEN NOT {IS_TILE_REQUEST} AND has_unknown_scene THEN 'unknown_scene'
             WHEN size(array_except(var_names, configured)) > 0 THEN 'unknown_variable'
             WHEN range_start > range_end THEN 'empty_range'
             ELSE 'ok' END
    """
    return with_ranges.selectExpr(
        *requests.columns,
        f"{verdict} AS verdict",
        "range_start",
        "range_end",
        f"{_REQUESTED_VARS_SQL} AS asked_vars",
    )


def describe_verdicts(checked_requests: DataFrame) -> DataFrame:
    """Return each request's validation result, with the date range and sorted variables for valid requests."""
    return checked_requests.selectExpr(
        "request_id",
        "verdict",
        "IF(verdict = 'ok', range_start, NULL) AS range_start",
        "IF(verdict = 'ok', range_end, NULL) AS range_end",
        "IF(verdict = 'ok', sort_array(asked_vars), NULL) AS resolved_vars",
    )


def get_rejected_requests(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the ``reason``."""
    return checked_requests.where("verdict != 'ok'").selectExpr(
        "request_id", "verdict AS reason"
    )


def explode_requested_variables(
    checked_requests: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Explode valid requests into one row per variable, with its settings and position in the request (``place``)."""
    options = [
        "scene_names",
        "bbox",
        "is_overwrite",
        "source_override",
        "range_start",
        "range_end",
    ]
    requested_vars = checked_requests.where("verdict = 'ok'").selectExpr(
        "request_id",
        "dataset_id",
        *options,
        "posexplode(asked_vars) AS (place, var_name)",
    )
    return requested_vars.join(get_variable_lookup(datasets), VARIABLE_KEYS)


def to_requested_variables(request: RunRequest, datasets: DataFrame) -> DataFrame:
    """Convert a single request to the :func:`explode_requested_variables` format, with ``request_id`` 0."""
    var_names = list(request.variables)
    position = (
        F.array_position(F.lit(var_names), F.col("var_name"))
        if var_names
        else F.col("var_no")
    )
    return select_variables(request, datasets).variables.withColumns(
        {
            "request_id": F.lit(0).cast("bigint"),
            "place": position,
            "bbox": Box.fixed(request.bbox or GLOBE).as_struct(),
            "is_overwrite": F.lit(request.overwrite),
            "source_override": F.lit(request.source).cast("string"),
        }
    )


def route_mirror_requests(
    requests: DataFrame, datasets: DataFrame, fields: DataFrame
) -> DataFrame:
    """Resolve the route, source field and latest available time for each variable requested from the mirror."""
    configured_vars = get_dataset_settings(datasets, "vars.var_name AS configured")
    mirror_requests = requests.where("source_override = 'mirror'").join(
        configured_vars, "dataset_id"
    )
    requested = mirror_requests.selectExpr(
        "request_id", "dataset_id", f"explode({_REQUESTED_VARS_SQL}) AS var_name"
    )
    routed = requested.join(
        get_variable_lookup(datasets), VARIABLE_KEYS, "left"
    ).selectExpr(
        "request_id",
        *VARIABLE_KEYS,
        "coalesce(route, 'unknown') AS route",
        "CASE route WHEN 'daily' THEN daily_field WHEN 'hourly' THEN hourly_field END AS field_name",
        "IF(route = 'hourly', hourly_statistic, NULL) AS daily_rule",
    )
    latest_times = fields.groupBy(
        "dataset_id", F.col("cadence").alias("route"), "field_name"
    ).agg(F.max("valid_time").alias("held_until"))
    with_availability = routed.join(
        latest_times, ["dataset_id", "route", "field_name"], "left"
    )
    return with_availability.select(
        "request_id", "var_name", "route", "field_name", "daily_rule", "held_until"
    )
