"""Splice a closed archive and its live successor, which uses a different grid, into one time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import nearest_on_axis
from isohyet.functions.values import has_data
from isohyet.operators.pruning import Cells, read_cells_in_range
from isohyet.schemas import CELL_KEYS

_CELL_DAY_KEYS = ["scene", "var_name", "obs_date", *CELL_KEYS]


def splice(
    cells: Cells,
    grids: DataFrame,
    live_id: str,
    archive_id: str,
    variables: Sequence[str],
) -> DataFrame:
    """Return each live cell's values, falling back to the nearest archive cell in its scene where data is missing.

    Values are unchanged, and ``dataset_id``, ``source_lat`` and ``source_lon`` record their provenance. Nearest
    neighbours are computed once per axis coordinate, and the datasets are compared only where their dates overlap.
    """
    live_axes, archive_axes = (
        grids.where(F.col("dataset_id") == dataset_id)
        for dataset_id in (live_id, archive_id)
    )
    values = read_cells_in_range(
        cells,
        F.col("dataset_id").isin(live_id, archive_id)
        & F.col("var_name").isin(list(variables)),
    )
    is_live = F.col("dataset_id") == live_id
    day = F.col("obs_date")
    live_start, archive_end = values.agg(
        F.min(F.when(is_live, day)), F.max(F.when(~is_live, day))
    ).first()

    source_values = values.where(has_data()).withColumns(
        {f"source_{coord}": F.col(coord) for coord in CELL_KEYS}
    )
    live_values = source_values.where(is_live).join(
        archive_axes.select("scene"), "scene", "left_semi"
    )
    archive_values = source_values.where(~is_live).drop(*CELL_KEYS)
    for coord, axis in zip(CELL_KEYS, ("lats", "lons")):
        live_coords = live_axes.select("scene", F.explode(axis).alias(coord)).join(
            archive_axes, "scene"
        )
        coord_mapping = live_coords.select(
            "scene", coord, nearest_on_axis(axis, coord).alias(f"source_{coord}")
        )
        archive_values = archive_values.join(
            coord_mapping, ["scene", f"source_{coord}"]
        )

    if live_start and archive_end and live_start <= archive_end:
        gap_fills = archive_values.where(day >= live_start).join(
            live_values.where(day <= archive_end), _CELL_DAY_KEYS, "left_anti"
        )
        archive_values = archive_values.where(day < live_start).unionByName(gap_fills)
    return live_values.unionByName(archive_values).select(
        *_CELL_DAY_KEYS, "val", "dataset_id", "source_lat", "source_lon"
    )
