"""Map-level operations: scene mosaics, scene averages, wind speed and direction, and regridding."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.cells import Variable, pivot_series, filter_variables
from isohyet.functions import exprs
from isohyet.functions.geo import nearest_on_axis
from isohyet.functions.values import has_data, nan_to_null
from isohyet.operators.pruning import Cells, read_cells_in_range
from isohyet.schemas import CELL_KEYS, CUBE_KEYS, SLICE_KEYS, VARIABLE_KEYS

# Cell area shrinks towards the poles, so each cell is weighted by the cosine of its latitude.
AREA_MEAN_SQL = "try_divide(sum(val * cos(radians(lat))), sum(cos(radians(lat))) FILTER (WHERE val IS NOT NULL))"


def day_map(cells: Cells, scenes: DataFrame, day: date) -> DataFrame:
    """Build a mosaic for one day, with one row per variable and cell.

    Where scenes overlap, non-null values take precedence, and ties are broken by scene order.
    """
    candidates = (
        read_cells_in_range(cells, first_day=day, final_day=day)
        .withColumn("val", nan_to_null())
        .join(scenes.select("scene", "scene_num"), "scene")
    )
    deduped = candidates.groupBy(*VARIABLE_KEYS, *CELL_KEYS).agg(
        *exprs(
            "min(struct(val IS NULL, scene_num, scene, val)) AS winner",
            "count(*) AS n_scenes",
        )
    )
    return deduped.selectExpr(
        *VARIABLE_KEYS, *CELL_KEYS, "winner.val", "winner.scene", "n_scenes"
    )


def scene_means(cells: DataFrame) -> DataFrame:
    """Compute each slice's cell counts, area-weighted mean, minimum and maximum."""
    return (
        cells.withColumn("val", nan_to_null())
        .groupBy(*SLICE_KEYS)
        .agg(
            *exprs(
                "count(*) AS n_cells",
                "count(val) AS n_valid",
                f"{AREA_MEAN_SQL} AS area_mean",
                "min(val) AS val_min",
                "max(val) AS val_max",
            )
        )
    )


def wind(cells: Cells, eastward: str, northward: str) -> DataFrame:
    """Compute wind speed and direction where both components have data.

    The direction is where the wind blows from, in degrees clockwise from north.
    """
    var_name = F.col("var_name")
    keys = [*CUBE_KEYS, "obs_date", *CELL_KEYS]
    components = read_cells_in_range(cells, var_name.isin(eastward, northward)).where(
        has_data()
    )
    vectors = pivot_series(
        components, keys, u=var_name == eastward, v=var_name == northward
    )
    return vectors.selectExpr(
        *keys,
        "sqrt(double(u) * u + double(v) * v) AS speed",
        "IF(speed > 0, (degrees(atan2(-u, -v)) + 360) % 360, NULL) AS from_deg",
    )


def regrid(
    cells: Cells, grids: DataFrame, fine: Variable, coarse: Variable
) -> DataFrame:
    """Average fine-grid values by nearest coarse cell in the same scene, returning ``fine_mean`` and ``coarse_val``.

    The nearest coarse coordinate is computed once per axis entry, so each value needs two lookups and no search.
    """
    fine_axes = grids.where(F.col("dataset_id") == fine.dataset_id)
    coarse_axes = grids.where(F.col("dataset_id") == coarse.dataset_id)
    remapped = filter_variables(cells, fine)
    for coord, axis in (("lat", "lats"), ("lon", "lons")):
        axis_entries = fine_axes.select("scene", F.explode(axis).alias(coord)).join(
            coarse_axes.select("scene", axis), "scene"
        )
        lookup = axis_entries.select(
            "scene", coord, nearest_on_axis(axis, coord).alias("target")
        )
        remapped = (
            remapped.join(lookup, ["scene", coord])
            .drop(coord)
            .withColumnRenamed("target", coord)
        )
    join_keys = ["scene", "obs_date", *CELL_KEYS]
    means = remapped.groupBy(*join_keys).agg(
        *exprs("count(*) AS n_fine", "avg(val) AS fine_mean")
    )
    return means.join(
        filter_variables(cells, coarse).selectExpr(
            *join_keys, "double(val) AS coarse_val"
        ),
        join_keys,
        "left",
    )
