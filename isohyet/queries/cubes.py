"""Queries to create, evolve, rechunk and read cubes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import cubes
from isohyet.operators.pruning import filter_blocks_in_range
from isohyet.plans.requests import RunRequest, filter_by_request
from isohyet.queries.defaults import AS_OF, RECENT_DAYS_REQUEST
from isohyet.schemas import CUBE_KEYS
from isohyet.sources.cube_store import CubeStore
from isohyet.sources.tables import Data, Tables
from isohyet.sources.workspace import new_scratch_path


def create_cubes(
    spark: SparkSession, data: Data, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Initialize a store with an empty cube for every dataset and scene that has a raster, and return the grids."""
    tables = Tables.of(spark, data)
    store = CubeStore(spark, out_dir or new_scratch_path(spark, "cubes"))
    store.put_grids(
        cubes.create_grids_from_rasters(
            tables.day_rasters, tables.datasets, tables.scenes, as_of
        )
    )
    return store.grids().select(
        *CUBE_KEYS,
        "sample_id",
        "lats",
        "lons",
        "axis_start",
        "axis_end",
        "var_names",
        "var_units",
    )


def evolve_cubes(
    spark: SparkSession, data: Data, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Extend time axes where needed, add newly configured variables, and return the changes to each cube."""
    tables = Tables.of(spark, data)
    store = CubeStore(
        spark, out_dir or new_scratch_path(spark, "cubes"), grids=tables.cube_stores
    )
    original_grids = store.grids()
    store.put_grids(
        cubes.evolve_grids(original_grids, tables.datasets, as_of).where("changed")
    )
    return cubes.diff_grids(original_grids, store.grids())


def rechunk_for_series(
    spark: SparkSession,
    data: Data,
    sizes: Mapping[str, cubes.BlockSize] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rechunk the store for long point time series, using per-dataset block ``sizes``, and summarize each block."""
    tables = Tables.of(spark, data)
    store = CubeStore(
        spark,
        out_dir or new_scratch_path(spark, "cubes"),
        tables.cube_stores,
        tables.cube_cells,
    )
    return cubes.describe_blocks(store.rechunk(sizes))


def dense_cube_read(
    spark: SparkSession, data: Data, request: RunRequest = RECENT_DAYS_REQUEST
) -> DataFrame:
    """Read the requested cubes, variables, dates and bounding box as a dense grid, with nulls for unwritten cells."""
    tables = Tables.of(spark, data)
    bounds = (request.first_day, request.final_day, request.bbox)
    if store := tables.store:
        loaded = cubes.filter_date_range(
            filter_by_request(store.loaded(), request),
            request.first_day,
            request.final_day,
        )
        cells = store.cells(
            filter_blocks_in_range(filter_by_request(store.blocks(), request), *bounds),
            loaded,
        )
    else:
        cells = tables.cube_cells
    return filter_by_request(
        cubes.read_dense(
            filter_by_request(cells, request),
            filter_by_request(tables.cube_stores, request),
            *bounds,
        ),
        request,
    )
