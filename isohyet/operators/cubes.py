"""Cube metadata (*grids*: a cube's axes and variables) and operators for reading and partitioning cube cells.

Cells are stored sparsely, so creating a cube, extending its time axis or adding a variable writes
metadata only. A slot without a row reads as no data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import day_range, last_published_day
from isohyet.functions.values import nan_to_null
from isohyet.operators.layout import (
    broadcast_if_small,
    keep_min_by,
    repartition_for_parallelism,
    estimate_num_partitions,
)
from isohyet.operators.rasters import (
    IS_VALID,
    TOLERANCE_SQL,
    WINDOW_COLUMNS,
    join_scene_windows,
    window_axes,
)
from isohyet.operators.settings import get_dataset_settings, get_scene_boxes
from isohyet.operators.spatial import crop_centres
from isohyet.schemas import (
    CELL_KEYS,
    CUBE_KEYS,
    GEOMETRY_COLUMNS,
    SERIES_KEYS,
    SLICE_KEYS,
    VARIABLE_KEYS,
)

# Number of days an open-ended time axis extends past the last required date.
HEADROOM_DAYS = 365

ATTRIBUTE_COLUMNS = ["product", "edition", "description"]

# SQL for the ID of the 5-degree tile containing a cell. Loads store it with every value and sort by it.
AREA_BUCKET_SQL = "int(floor(lat / 5) * 1000 + floor(lon / 5))"

BLOCK_KEYS = [*VARIABLE_KEYS, "scene", "time_block", "lat_block", "lon_block"]

# A cube is *small* if it fits in one block and has at most SMALL_CUBE_CELLS cells. To avoid small files, a dataset's
# small cubes are hashed into buckets (the ``shelf`` column) of about SHELF_CELLS cells, whose blocks are stored together.
SMALL_CUBE_CELLS, SHELF_CELLS = 1024, 4096


@dataclass(frozen=True)
class BlockSize:
    """Dimensions of a series' storage block, in days, grid rows and grid columns."""

    days: int = 365
    lats: int = 128
    lons: int = 128

    def __post_init__(self) -> None:
        if min(self.days, self.lats, self.lons) < 1:
            raise ValueError(f"block sizes must be positive, got {self}")


def get_sample_axes(windows: DataFrame) -> DataFrame:
    """Return each cube's ``lats`` and ``lons`` from its earliest raster window, with the raster ID as ``sample_id``."""
    samples = keep_min_by(
        windows.select(
            *CUBE_KEYS, "obs_date", "raster_id", *GEOMETRY_COLUMNS, *WINDOW_COLUMNS
        ),
        CUBE_KEYS,
        ["obs_date", "raster_id"],
    )
    return samples.select(
        *CUBE_KEYS, F.col("raster_id").alias("sample_id"), *window_axes()
    )


def get_first_axes(windows: DataFrame, order_col: str) -> DataFrame:
    """Return each cube's axes from its first window by ``order_col``, with the source file ID as ``sample_id``."""
    samples = windows.where("lats IS NOT NULL").select(
        *CUBE_KEYS, order_col, "origin_id", "lats", "lons"
    )
    return keep_min_by(samples, CUBE_KEYS, [order_col, "origin_id"]).selectExpr(
        *CUBE_KEYS, "origin_id AS sample_id", "lats", "lons"
    )


def align_to_axes(
    windows: DataFrame, grids: DataFrame, new_axes: DataFrame
) -> DataFrame:
    """Replace each window's ``lats`` and ``lons`` with its cube's. ``fits`` flags a match within tolerance."""

    def axis_matches_sql(axis: str) -> str:
        within_tolerance = f"abs(own - stored) <= {TOLERANCE_SQL}"
        return f"size(own_{axis}) = size({axis}) AND array_min(zip_with(own_{axis}, {axis}, (own, stored) -> {within_tolerance}))"

    axes = grids.select(*CUBE_KEYS, "lats", "lons").unionByName(
        new_axes.drop("sample_id")
    )
    joined = windows.withColumnsRenamed({"lats": "own_lats", "lons": "own_lons"}).join(
        axes, CUBE_KEYS, "left"
    )
    fits_sql = (
        f"({axis_matches_sql('lats')} AND {axis_matches_sql('lons')}) IS TRUE AS fits"
    )
    return joined.selectExpr("* EXCEPT (own_lats, own_lons)", fits_sql)


def infer_axes_from_cells(cells: DataFrame) -> DataFrame:
    """Infer each cube's ``lats`` and ``lons`` from the distinct coordinates of its cells."""
    return cells.groupBy(*CUBE_KEYS).agg(
        *exprs(
            "sort_array(collect_set(lat), false) AS lats",
            "sort_array(collect_set(lon)) AS lons",
            "bigint(NULL) AS sample_id",
        )
    )


def create_grids(axes: DataFrame, datasets: DataFrame, as_of: date) -> DataFrame:
    """Create grids for new cubes from their spatial axes and the dataset's full time axis and variable list."""
    settings = get_dataset_settings(
        datasets,
        "start_date AS axis_start",
        f"coalesce(end_date, DATE '{as_of}' + {HEADROOM_DAYS}) AS axis_end",
        "vars.var_name AS var_names",
        "transform(vars, variable -> coalesce(variable.units, '')) AS var_units",
        *ATTRIBUTE_COLUMNS,
    )
    return axes.join(settings, "dataset_id")


def create_grids_from_rasters(
    rasters: DataFrame, datasets: DataFrame, scenes: DataFrame, as_of: date
) -> DataFrame:
    """Create a grid for every dataset and scene that a valid raster overlaps."""
    valid_rasters = rasters.where(IS_VALID).select(
        "dataset_id", "obs_date", "raster_id", *GEOMETRY_COLUMNS
    )
    return create_grids(
        get_sample_axes(join_scene_windows(valid_rasters, get_scene_boxes(scenes))),
        datasets,
        as_of,
    )


def extend_grids(grids: DataFrame, datasets: DataFrame) -> DataFrame:
    """Extend each grid to cover its ``needed_vars`` and the dates ``needed_start`` to ``needed_end``.

    Grids never shrink, and null requirements are ignored. Adds ``days_added`` (at the end of the
    time axis), ``added_vars`` and ``changed``.
    """
    units_sql = "map_from_arrays(vars.var_name, vars.units) AS units_of"
    with_settings = grids.drop("var_units", *ATTRIBUTE_COLUMNS).join(
        get_dataset_settings(datasets, units_sql, *ATTRIBUTE_COLUMNS),
        "dataset_id",
        "left",
    )
    with_additions = with_settings.selectExpr(
        "*",
        f"IF(needed_end > axis_end, datediff(needed_end, axis_end) + {HEADROOM_DAYS}, 0) AS days_added",
        "coalesce(array_except(needed_vars, var_names), array()) AS added_vars",
    )
    return with_additions.selectExpr(
        "* EXCEPT (axis_start, axis_end, var_names, units_of, needed_vars, needed_start, needed_end)",
        "least(axis_start, needed_start) AS axis_start",
        "axis_end + days_added AS axis_end",
        "concat(var_names, added_vars) AS var_names",
        "transform(concat(var_names, added_vars), name -> coalesce(units_of[name], '')) AS var_units",
        "days_added > 0 OR size(added_vars) > 0 OR coalesce(needed_start < axis_start, false) AS changed",
    )


def ensure_grids_for_slices(
    slices: DataFrame, grids: DataFrame, datasets: DataFrame, as_of: date
) -> DataFrame:
    """Return a grid per cube in ``slices`` that covers them (including ``lats`` and ``lons``) and its existing grid."""
    coordinates_sql = "inline(arrays_zip(lats, lons)) AS (lat, lon)"
    affected_grids = grids.join(slices, CUBE_KEYS, "left_semi")
    axes = infer_axes_from_cells(
        slices.selectExpr(*CUBE_KEYS, coordinates_sql).unionByName(
            affected_grids.selectExpr(*CUBE_KEYS, coordinates_sql)
        )
    )
    existing_series = affected_grids.selectExpr(
        *CUBE_KEYS, "explode(var_names) AS var_name", "axis_start", "axis_end"
    )
    axis_bounds = existing_series.selectExpr(
        *SERIES_KEYS, "explode(array(axis_start, axis_end)) AS obs_date"
    )
    required_days = axis_bounds.unionByName(slices.select(*SLICE_KEYS))
    return extend_grids(
        create_grids(axes, datasets, as_of).join(
            get_grid_requirements(required_days), CUBE_KEYS
        ),
        datasets,
    )


def get_grid_requirements(slices: DataFrame) -> DataFrame:
    """Return the variables and date range each cube needs for ``slices``, as input to :func:`extend_grids`."""
    return slices.groupBy(*CUBE_KEYS).agg(
        *exprs(
            "sort_array(collect_set(var_name)) AS needed_vars",
            "min(obs_date) AS needed_start",
            "max(obs_date) AS needed_end",
        )
    )


def evolve_grids(grids: DataFrame, datasets: DataFrame, as_of: date) -> DataFrame:
    """Extend every grid to all configured variables and all days published by ``as_of``."""
    requirements = get_dataset_settings(
        datasets.withColumn("needed_end", last_published_day(as_of)),
        "vars.var_name AS needed_vars",
        "date(NULL) AS needed_start",
        "needed_end",
    )
    return extend_grids(grids.join(requirements, "dataset_id", "left"), datasets)


def diff_grids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days and variables added to each cube, and its resulting size in slots."""
    previous = before.selectExpr(
        *CUBE_KEYS, "axis_end AS earlier_end", "var_names AS earlier_vars"
    )
    return after.join(previous, CUBE_KEYS).selectExpr(
        *CUBE_KEYS,
        "axis_end",
        "datediff(axis_end, earlier_end) AS days_added",
        "var_names",
        "array_except(var_names, earlier_vars) AS added_vars",
        "greatest(datediff(axis_end, axis_start) + 1L, 0) * size(lats) * size(lons) * size(var_names) AS n_slots",
    )


def validate_slices(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Validate ``cells`` against their grids, returning one row per slice. Both flags are null if there is no cube.

    ``on_grid``: all coordinates are on the axes. ``has_slot``: the date is on the time axis and the variable exists.
    """
    used_coordinates = cells.groupBy(*SLICE_KEYS).agg(
        *exprs("collect_set(lat) AS used_lats", "collect_set(lon) AS used_lons")
    )
    return used_coordinates.join(grids, CUBE_KEYS, "left").selectExpr(
        *SLICE_KEYS,
        "array_size(array_except(used_lats, lats)) + array_size(array_except(used_lons, lons)) = 0 AS on_grid",
        "obs_date BETWEEN axis_start AND axis_end AND array_contains(var_names, var_name) AS has_slot",
    )


def with_axis_indices(
    cells: DataFrame, grids: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each cell's axis indices ``iy`` and ``ix``. The lookup tables scale with axis length, not cell count."""
    lat_indices = grids.selectExpr(*CUBE_KEYS, "posexplode(lats) AS (iy, lat)")
    lon_indices = grids.selectExpr(*CUBE_KEYS, "posexplode(lons) AS (ix, lon)")
    return cells.join(lat_indices, [*CUBE_KEYS, "lat"], how).join(
        lon_indices, [*CUBE_KEYS, "lon"], how
    )


def build_dense_slices(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Return each slice with its cube's axes and dense ``vals``, row-major from the north-west; null for no data."""
    slices = (
        with_axis_indices(cells, grids)
        .groupBy(*SLICE_KEYS)
        .agg(F.expr("collect_list(struct(iy, ix, val)) AS cells"))
    )
    present_sql = "transform(cells, cell -> struct(cell.iy * size(lons) + cell.ix AS position, cell.val)) AS present"
    missing_positions_sql = (
        "array_except(sequence(0, size(lats) * size(lons) - 1), present.position)"
    )
    padding_sql = f"transform({missing_positions_sql}, hole -> struct(hole AS position, float(NULL) AS val))"
    sparse_slices = slices.join(grids, CUBE_KEYS).selectExpr(
        *SLICE_KEYS, "lats", "lons", present_sql
    )
    return sparse_slices.selectExpr(
        "* EXCEPT (present)", f"sort_array(concat(present, {padding_sql})).val AS vals"
    )


def filter_date_range(
    cells: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to rows from ``start_date`` to ``end_date`` inclusive. None leaves that side unbounded."""
    filtered = cells.where(F.col("obs_date") >= start_date) if start_date else cells
    return filtered.where(F.col("obs_date") <= end_date) if end_date else filtered


def read_dense(
    cells: DataFrame,
    grids: DataFrame,
    start_date: date | None,
    end_date: date | None,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Return every cube slot within a date range and an inclusive bounding box, with null where nothing is stored."""
    days = day_range(
        F.greatest("axis_start", F.lit(start_date)),
        F.least("axis_end", F.lit(end_date)),
    )
    # Repartition the grid rows before exploding the other dimensions, so a large cube is not built by a single task.
    grid_rows = repartition_for_parallelism(
        grids.select(
            *CUBE_KEYS,
            "var_names",
            "lons",
            days.alias("days"),
            F.posexplode("lats").alias("iy", "lat"),
        )
    )
    slots = (
        grid_rows.selectExpr("*", "explode(var_names) AS var_name")
        .selectExpr("*", "posexplode(lons) AS (ix, lon)")
        .selectExpr(*SERIES_KEYS, "iy", "ix", *CELL_KEYS, "explode(days) AS obs_date")
    )
    stored_cells = crop_centres(filter_date_range(cells, start_date, end_date), bounds)
    dense_cells = crop_centres(slots, bounds).join(
        stored_cells, [*SLICE_KEYS, *CELL_KEYS], "left"
    )
    return dense_cells.select(
        *SLICE_KEYS, "iy", "ix", *CELL_KEYS, nan_to_null().alias("val")
    )


def collect_cell_values() -> Column:
    """Return an aggregate that collects a slice's values into ``vals``, in row-major order from the north-west."""
    return F.expr("sort_array(collect_list(struct(-lat, lon, val))).val AS vals")


def cell_total_aggs() -> list[Column]:
    """Return the aggregates ``n_cells`` over all cells, and ``n_valid`` and ``val_sum`` over cells with data."""
    return [
        F.count("*").alias("n_cells"),
        F.count(nan_to_null()).alias("n_valid"),
        F.sum(nan_to_null()).alias("val_sum"),
    ]


def _block_dim_size(dim: str, block_sizes: Mapping[str, BlockSize]) -> Column:
    size = F.lit(getattr(BlockSize(), dim))
    for dataset_id, block_size in block_sizes.items():
        size = F.when(
            F.col("dataset_id") == dataset_id, getattr(block_size, dim)
        ).otherwise(size)
    return size


def _block_index(
    position_sql: str, dim: str, block_sizes: Mapping[str, BlockSize]
) -> Column:
    return F.floor(F.expr(position_sql) / _block_dim_size(dim, block_sizes)).cast("int")


def _time_block(block_sizes: Mapping[str, BlockSize]) -> Column:
    return _block_index(
        "coalesce(datediff(obs_date, axis_start), unix_date(obs_date))",
        "days",
        block_sizes,
    )


def with_time_block(
    df: DataFrame, grids: DataFrame, block_sizes: Mapping[str, BlockSize]
) -> DataFrame:
    """Add the ``time_block`` index of each row's date, relative to the start of its cube's time axis."""
    with_axis_start = df.join(grids.select(*CUBE_KEYS, "axis_start"), CUBE_KEYS, "left")
    return with_axis_start.withColumn("time_block", _time_block(block_sizes)).drop(
        "axis_start"
    )


def _with_shelf(grids: DataFrame, block_sizes: Mapping[str, BlockSize]) -> DataFrame:
    """Add ``shelf``, the name of each small cube's hash bucket; null for other cubes."""
    n_cells = F.size("lats").cast("bigint") * F.size("lons")
    fits_one_block = (F.size("lats") <= _block_dim_size("lats", block_sizes)) & (
        F.size("lons") <= _block_dim_size("lons", block_sizes)
    )
    is_small = fits_one_block & n_cells.between(1, SMALL_CUBE_CELLS)
    bucket_counts = (
        grids.where(is_small)
        .groupBy("dataset_id")
        .agg(F.ceil(F.sum(n_cells) / SHELF_CELLS).alias("n_shelves"))
    )
    bucket_name = F.when(
        is_small, F.expr("concat('shelf-', pmod(xxhash64(scene), n_shelves))")
    )
    return grids.join(F.broadcast(bucket_counts), "dataset_id", "left").withColumn(
        "shelf", bucket_name
    )


def cluster_for_series(
    cells: DataFrame,
    grids: DataFrame,
    block_sizes: Mapping[str, BlockSize] | None = None,
) -> DataFrame:
    """Assign each cell its block and ``shelf``, and sort so that a point's time series is contiguous in each block.

    ``block_sizes`` overrides the block size per dataset. Rows are repartitioned by block, with the partition count
    based on the row count, so a large series is distributed and no block is split. Each block is sorted by cell, so
    Parquet statistics let a point read skip the rest of it. No row is dropped, even if it is off its cube's axes.
    """
    block_sizes, axes = block_sizes or {}, {"lats": "lat", "lons": "lon"}
    # Look up only coordinates past an axis's first block. There are few of them, so the cells are shuffled just once.
    lookup_size_aggs = (
        F.sum(F.greatest(F.size(axis) - _block_dim_size(axis, block_sizes), F.lit(0)))
        for axis in axes
    )
    n_cubes, *lookup_sizes = grids.agg(F.count("*"), *lookup_size_aggs).first()
    layouts = _with_shelf(grids, block_sizes).select(*CUBE_KEYS, "axis_start", "shelf")
    joined = cells.join(
        broadcast_if_small(layouts, n_cubes), CUBE_KEYS, "left"
    ).withColumn("time_block", _time_block(block_sizes))
    for (axis, coord_col), lookup_size in zip(axes.items(), lookup_sizes):
        positions = grids.selectExpr(
            *CUBE_KEYS, f"posexplode({axis}) AS (position, {coord_col})"
        )
        block_index = _block_index("position", axis, block_sizes)
        block_lookup = positions.where(block_index > 0).select(
            *CUBE_KEYS, coord_col, block_index.alias(f"{coord_col}_block")
        )
        joined = joined.join(
            broadcast_if_small(block_lookup, lookup_size or 0),
            [*CUBE_KEYS, coord_col],
            "left",
        )
    cells_with_blocks = joined.select(*cells.columns, *BLOCK_KEYS[-3:], "shelf").fillna(
        0, BLOCK_KEYS[-2:]
    )
    partition_keys = [*VARIABLE_KEYS, F.coalesce("shelf", "scene"), *BLOCK_KEYS[-3:]]
    repartitioned = cells_with_blocks.repartition(
        estimate_num_partitions(cells, cells.count()), *partition_keys
    )
    return repartitioned.sortWithinPartitions(
        *partition_keys, "scene", *CELL_KEYS, "obs_date"
    )


def describe_blocks(cells_with_blocks: DataFrame) -> DataFrame:
    """Return one row per block with its totals and date range."""
    return cells_with_blocks.groupBy(*SERIES_KEYS, *BLOCK_KEYS[-3:]).agg(
        *cell_total_aggs(),
        *exprs("min(obs_date) AS first_date", "max(obs_date) AS last_date"),
    )
