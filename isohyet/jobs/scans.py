"""Read requested data directly from a registered source or a folder, without storing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import GLOBE, Box
from isohyet.operators import rasters
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.settings import get_variable_lookup, get_scene_boxes
from isohyet.plans.cubes import explode_requested_scenes
from isohyet.plans.request_table import (
    IS_CUBE_REQUEST,
    explode_requested_variables,
    check_requests,
)
from isohyet.plans.requests import (
    RequestError,
    RunRequest,
    clamp_range,
    select_variables,
)
from isohyet.schemas import SERIES_KEYS, SLICE_KEYS, VARIABLE_KEYS
from isohyet.sources import adapters
from isohyet.sources.data_source import read_source
from isohyet.sources.gridded import GridSource
from isohyet.sources.raster_folder import RasterFolder
from isohyet.sources.results import save_result
from isohyet.sources.workspace import ScratchFolder


def scan_requests(
    source_name: str,
    requests: DataFrame,
    datasets: DataFrame,
    scenes: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the cells of every slice in the source that matches a runnable cube request.

    Granules shared by several requests are fetched once. Raises ``OSError`` if any granule fails, since a
    read, unlike a load, has no ledger to track pending days.
    """
    requested_series = explode_requested_scenes(
        explode_requested_variables(
            check_requests(requests.where(IS_CUBE_REQUEST), datasets, scenes), datasets
        )
    )
    ranges = repartition_for_parallelism(
        requested_series.select(*SERIES_KEYS, "range_start", "range_end").distinct()
    )
    requested_slices = ranges.join(get_scene_boxes(scenes), "scene").selectExpr(
        "*", "explode(sequence(range_start, range_end)) AS obs_date"
    )
    scan = adapters.scan(
        adapters.find(source_name), requested_slices, datasets, scratch
    )
    if failure := scan.granules.where("outcome = 'error'").first():
        raise OSError(f"{failure.key}: {failure.message}")
    latest = rasters.get_latest_rasters(
        rasters.join_scene_windows(
            scan.rasters.drop("pixels"), get_scene_boxes(scenes)
        ),
        SLICE_KEYS,
    )
    selected = scratch.keep(latest.join(requested_slices, SLICE_KEYS, "left_semi"))
    windows = rasters.extract_windows(
        rasters.with_sentinel(scan.rasters, datasets), selected, selected.count()
    )
    return rasters.explode_to_cells(
        windows.select("*", *rasters.window_axes()), SLICE_KEYS
    )


def scan_folder(
    folder: RasterFolder,
    requests: DataFrame,
    datasets: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each pixel matching a request's bounding box, variables and published days, with its request count.

    Unreadable files are saved as ``unreadable_files``, with the reason.
    """
    variable_filter = (
        "coalesce(array_size(var_names), 0) = 0 OR array_contains(var_names, var_name)"
    )
    requested_variables = requests.join(
        get_variable_lookup(datasets), "dataset_id"
    ).where(variable_filter)
    with_ranges = requested_variables.withColumns(
        clamp_range(*map(F.col, ("run_date", "first_day", "final_day")))
    )
    reads = with_ranges.selectExpr(
        *VARIABLE_KEYS,
        "range_start AS first_day",
        "range_end AS final_day",
        "bbox AS box",
        "nodata",
    )
    scan = folder.scan(reads)
    save_result(scan.unreadable, "unreadable_files", out_dir)
    return scan.cells


def read_grid_source(name: str, request: RunRequest, datasets: DataFrame) -> DataFrame:
    """Read the named grid source, filtered to the request's variables, date range and bounding box."""
    source = adapters.REGISTERED.get(name)
    selection = select_variables(request, datasets)
    if not isinstance(source, GridSource):
        raise RequestError(f"no grid source is registered as {name!r}")
    is_requested = selection.among("var_name") & F.col("obs_date").between(
        *selection.span(request.as_of)
    )
    in_bbox = Box.fixed(request.bbox or GLOBE).holds()
    return read_source(
        name, source, selection.datasets, request.as_of, is_requested & in_bbox
    )
