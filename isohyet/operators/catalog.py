"""Catalog of the store's contents by series, variable and dataset. Only metadata is read."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.keys import cube_location
from isohyet.operators import ledger
from isohyet.operators.audit import INCOMPLETE_AFTER_DAYS, discover_cubes
from isohyet.operators.settings import get_variable_lookup
from isohyet.schemas import CUBE_KEYS, SERIES_KEYS, VARIABLE_KEYS

COVERAGE_COLUMNS = ["first_written", "last_written", "n_days", "n_gaps", "status"]


def _get_non_empty_series(
    ledgers: DataFrame, datasets: DataFrame, scenes: DataFrame
) -> DataFrame:
    written_series = ledgers.where("size(written_days) > 0").join(
        get_variable_lookup(datasets), VARIABLE_KEYS
    )
    return (
        ledger.with_coverage(written_series)
        .drop(*ledger.DAY_LIST_COLUMNS, "gap_days")
        .join(scenes.drop("description"), "scene")
    )


def _is_complete(as_of: date) -> Column:
    return (F.col("n_gaps") == 0) & (ledger.lateness(as_of) <= INCOMPLETE_AFTER_DAYS)


def _format_plain_decimal(name: str) -> Column:
    """Format a double column with the fewest digits that round-trip, without scientific notation."""
    return F.regexp_replace(F.format_string("%.40f", name), r"(\.\d+?)0*$", "$1")


def get_grid_resolution(
    grids: DataFrame, scenes: DataFrame, decimals: int
) -> DataFrame:
    """Return ``resolution_deg`` per dataset: the first latitude step of the first cube (in scene order) with one."""
    lat_steps = (
        grids.where("size(lats) > 1")
        .selectExpr(*CUBE_KEYS, "abs(lats[0] - lats[1]) AS step")
        .join(scenes, "scene")
    )
    resolution_expr = (
        f"bround(min_by(step, struct(scene_num, scene)), {decimals}) AS resolution_deg"
    )
    return lat_steps.groupBy("dataset_id").agg(F.expr(resolution_expr))


def build_series_catalog(
    ledgers: DataFrame,
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per non-empty series, with its location, coverage and completeness status."""
    series = _get_non_empty_series(ledgers, datasets, scenes).join(
        grids, CUBE_KEYS, "left_semi"
    )
    return series.join(
        get_grid_resolution(grids, scenes, decimals=3), "dataset_id", "left"
    ).select(
        *SERIES_KEYS,
        "edition",
        F.expr("nullif(units, '') AS units"),
        F.concat_ws(
            ",", *map(_format_plain_decimal, ("west", "south", "east", "north"))
        ).alias("bbox"),
        *exprs(
            "resolution_deg",
            "first_written",
            "last_written",
            "n_written AS n_days",
            "n_gaps",
        ),
        F.when(_is_complete(as_of), "complete").otherwise("partial").alias("status"),
        cube_location().alias("location"),
    )


def build_nested_catalog(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Nest the series catalog by dataset, scene and variable, with one record per cube regardless of catalog size.

    Each record has the dataset settings and one ``scene`` with its ``variables`` (null if the dataset has no data).
    """
    per_scene = catalog.groupBy(*CUBE_KEYS, "resolution_deg", "bbox", "location").agg(
        F.expr(
            f"map_from_entries(sort_array(collect_list(struct(var_name, struct({', '.join(COVERAGE_COLUMNS)}))))) AS variables"
        )
    )
    scene_expr = (
        "struct(scene AS name, bbox, location, resolution_deg, variables) AS scene"
    )
    scene_records = per_scene.selectExpr("dataset_id", scene_expr)
    settings = datasets.selectExpr(
        "dataset_id",
        "edition",
        "description",
        "source_kind AS source",
        "struct(start_date, end_date) AS configured_range",
        "map_from_arrays(vars.var_name, vars.units) AS units",
    )
    return settings.join(scene_records, "dataset_id", "left")


def summarize_variable_coverage(
    ledgers: DataFrame,
    datasets: DataFrame,
    scenes: DataFrame,
    grids: DataFrame,
    as_of: date,
) -> DataFrame:
    """Count the complete, partial and empty scenes for each configured variable.

    Empty scenes are counted by subtraction to avoid a cross join of variables and scenes. An index
    scene (e.g. open ocean) is expected only for datasets that have a cube for it.
    """
    cubes = grids.selectExpr(*CUBE_KEYS, "true AS has_cube")
    series = (
        _get_non_empty_series(ledgers, datasets, scenes)
        .join(cubes, CUBE_KEYS, "left")
        .withColumn("ok", _is_complete(as_of))
    )
    variable_stats = series.groupBy(*VARIABLE_KEYS).agg(
        *exprs(
            "count_if(ok) AS n_ok",
            "count_if(NOT ok) AS n_partial",
            "count_if(scene_kind != 'index' OR has_cube) AS n_expected_and_filled",
            "min(first_written) AS first_written",
            "max(last_written) AS last_written",
        )
    )
    index_cube_counts = (
        cubes.join(scenes.where("scene_kind = 'index'"), "scene")
        .groupBy("dataset_id")
        .agg(F.expr("count(*) AS n_index"))
    )
    coverage = (
        datasets.selectExpr("dataset_id", "explode(vars.var_name) AS var_name")
        .withColumn(
            "n_land", scenes.agg(F.expr("count_if(scene_kind != 'index')")).scalar()
        )
        .join(variable_stats, VARIABLE_KEYS, "left")
        .join(index_cube_counts, "dataset_id", "left")
        .join(get_grid_resolution(grids, scenes, decimals=2), "dataset_id", "left")
        .fillna(0, ["n_ok", "n_partial", "n_expected_and_filled", "n_index"])
    )
    return coverage.selectExpr(
        *VARIABLE_KEYS,
        "n_ok",
        "n_partial",
        "n_land + n_index - n_expected_and_filled AS n_empty",
        """CASE WHEN n_partial + n_empty = 0 THEN 'complete'
                WHEN n_ok + n_partial > 0 THEN 'in_progress'
                ELSE 'pending' END AS status""",
        "first_written",
        "last_written",
        "resolution_deg",
    )


def get_dataset_spans(
    ledgers: DataFrame, datasets: DataFrame, scenes: DataFrame, grids: DataFrame
) -> DataFrame:
    """Return, for each dataset, the number of scenes in its ledgers and the coverage of its non-empty series."""
    scene_counts = (
        discover_cubes(ledgers)
        .groupBy("dataset_id")
        .agg(F.expr("count(*) AS n_discovered"))
    )
    series = _get_non_empty_series(ledgers, datasets, scenes).join(
        grids, CUBE_KEYS, "left_semi"
    )
    spans = series.groupBy("dataset_id").agg(
        *exprs(
            "count(*) AS n_series",
            "sum(n_written) AS n_slices",
            "min(first_written) AS first_written",
            "max(last_written) AS last_written",
            "sort_array(collect_set(struct(scene_num, scene))).scene AS scene_names",
        )
    )
    joined = (
        datasets.select("dataset_id")
        .join(scene_counts, "dataset_id", "left")
        .join(spans, "dataset_id", "left")
    )
    return joined.fillna(0).withColumn(
        "scene_names", F.expr("coalesce(scene_names, array())")
    )
