"""Views of the dataset settings and the scene map.

The settings are a small configuration table that does not grow with the data, and the only table that is
broadcast unconditionally. The scenes table does grow, so it is left to Spark's broadcast threshold.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, to_column
from isohyet.functions.tiles import checked_tile_size

# The period covered by one download from each built-in source.
SOURCE_PERIODS = {
    "daily_files": "day",
    "queue": "month",
    "mirror": "year",
    "analysis": "month",
    "reforecast": "month",
}

# Prefer an existing daily field to aggregating an hourly one.
_MIRROR_ROUTE_SQL = """
    CASE WHEN daily_field IS NOT NULL THEN 'daily'
         WHEN hourly_field IS NULL THEN 'skipped'
         WHEN hourly_statistic IN ('max', 'mean', 'sum') THEN 'hourly'
         ELSE 'error' END
"""
IS_SERVED_BY_MIRROR = "route IN ('daily', 'hourly')"

# Constraints the rest of the library relies on, as SQL predicates mapped to their error messages.
_DATASET_RULES = {
    "count(*) OVER (PARTITION BY dataset_id) = 1": "is listed twice",
    "count(*) OVER (PARTITION BY product, edition) = 1": "shares its product and edition with another dataset",
    "concat(dataset_id, product, edition, source_kind, start_date, lag_days) IS NOT NULL": "lacks a required setting",
    "size(vars) > 0 AND size(array_distinct(array_compact(vars.var_name))) = size(vars)": "needs distinct variables",
    "NOT contains(concat_ws('', product, edition, vars.var_name), '/')": "has a slash in a name",
    "tile_size_deg IS NULL OR (tile_size_deg > 0 AND try_mod(180, tile_size_deg) = 0)": "has an unusable tile size",
}
_SCENE_RULES = {
    "count(*) OVER (PARTITION BY scene) = 1": "is listed twice",
    "concat(scene, scene_num, scene_kind) IS NOT NULL": "lacks a required setting",
    "-180 <= west AND west < east AND east <= 180 AND south < north": "has an unusable box",
}


def find_config_errors(datasets: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return one row per validation rule that a dataset or scene violates, with the error message in ``mistake``."""

    def find_violations(
        settings: DataFrame, id_column: str, rules: Mapping[str, str]
    ) -> DataFrame:
        error_exprs = (
            f"IF({rule}, NULL, concat_ws(' ', {id_column}, '{message}'))"
            for rule, message in rules.items()
        )
        errors = settings.selectExpr(f"array({', '.join(error_exprs)}) AS mistakes")
        return errors.selectExpr("explode(array_compact(mistakes)) AS mistake")

    return (
        find_violations(datasets, "dataset_id", _DATASET_RULES)
        .union(find_violations(scenes, "scene", _SCENE_RULES))
        .distinct()
    )


def get_dataset_settings(datasets: DataFrame, *columns: str) -> DataFrame:
    """Return a broadcast lookup of ``dataset_id`` and ``columns``. ``tile_size`` is the validated size in degrees."""
    if "tile_size" in columns:
        datasets = datasets.withColumn("tile_size", checked_tile_size())
    return F.broadcast(datasets.selectExpr("dataset_id", *columns))


def explode_variables(datasets: DataFrame) -> DataFrame:
    """Return one row per variable, with all variable-level and dataset-level settings.

    ``var_no`` is the variable's index in the dataset's list and ``route`` says how the mirror would serve it.
    """
    exploded = datasets.selectExpr("*", "posexplode(vars) AS (var_no, variable)")
    return exploded.selectExpr("* EXCEPT (variable)", "variable.*").selectExpr(
        "*", f"{_MIRROR_ROUTE_SQL} AS route"
    )


def get_variable_lookup(datasets: DataFrame) -> DataFrame:
    """Return the result of :func:`explode_variables` as a broadcast lookup."""
    return F.broadcast(explode_variables(datasets))


def source_period(source: ColumnOrName) -> Column:
    """Return a source's delivery period: ``day``, ``month`` or ``year``. Custom sources default to ``day``."""
    periods = F.create_map(
        *(F.lit(item) for entry in SOURCE_PERIODS.items() for item in entry)
    )
    return F.coalesce(periods[to_column(source)], F.lit("day"))


def get_scene_boxes(scenes: DataFrame) -> DataFrame:
    """Return each ``scene`` with its ``box``, a struct that avoids name collisions with raster columns."""
    return scenes.selectExpr("scene", "struct(west, south, east, north) AS box")


def explode_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Repeat each row once per row of ``settings``, using a small scalar subquery to avoid a join or shuffle."""
    settings_array = settings.coalesce(1).agg(F.collect_list(F.struct("*"))).scalar()
    return df.withColumn("_settings", settings_array).selectExpr(
        "* EXCEPT (_settings)", "inline(_settings)"
    )
