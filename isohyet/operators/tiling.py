"""Split rasters and cell tables into tiles on the fixed grid.

An extracted tile is a small raster: geometry, ``sentinel`` and ``pixels``. Its size is bounded by the tile size
and the resolution, regardless of the size of the source.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.geo import GLOBE, Box
from isohyet.functions.tiles import tile_edges, tile_floor, tile_id
from isohyet.functions.values import has_data, mask_nodata
from isohyet.operators.layout import (
    broadcast_if_small,
    keep_max_by,
    repartition_for_parallelism,
)
from isohyet.operators.rasters import (
    RECENCY_ORDER,
    IS_VALID,
    get_latest_rasters,
    raster_extent,
)
from isohyet.operators.settings import get_dataset_settings
from isohyet.schemas import CELL_KEYS, GEOMETRY_COLUMNS, TILE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources.tasks import Record, map_records

CORNER_COLUMNS = ["tile_south", "tile_west"]
NORTH_WEST_ORDER = ["northing", "westing"]

_NAN = "float('NaN')"


def explode_box_to_tiles(df: DataFrame, box: Box) -> DataFrame:
    """Return one row per tile of ``tile_size`` that overlaps the box, with its ``tile_south`` and ``tile_west``."""
    tile_rows = df.withColumn("tile_south", F.explode(tile_edges(box.south, box.north)))
    return tile_rows.withColumn("tile_west", F.explode(tile_edges(box.west, box.east)))


def tile_box() -> Box:
    """Return the bounding box of the row's tile."""
    return Box(
        *exprs(
            "tile_west", "tile_south", "tile_west + tile_size", "tile_south + tile_size"
        )
    )


def get_latest_raster_per_tile(rasters: DataFrame) -> DataFrame:
    """Return the latest overlapping raster for each variable, day and tile, without reading pixels."""
    headers = rasters.select(
        *VARIABLE_DAY_KEYS, *RECENCY_ORDER, *GEOMETRY_COLUMNS, "tile_size"
    )
    raster_tiles = explode_box_to_tiles(headers, raster_extent()).drop(
        *GEOMETRY_COLUMNS
    )
    return get_latest_rasters(
        raster_tiles, [*VARIABLE_DAY_KEYS, "tile_size", *CORNER_COLUMNS]
    ).withColumn("tile_id", tile_id())


def extract_padded_tiles(
    rasters: DataFrame, requested_tiles: DataFrame, n_wanted: int | None = None
) -> DataFrame:
    """Extract each requested tile at full size from the raster identified by its ``raster_id``.

    The tile is snapped to the nearest whole pixel of the raster's grid. Pixels outside the raster are
    padded with the sentinel, or with 0 if there is none. Tiles of invalid rasters have null ``pixels``.
    If ``n_wanted`` is given and small, the requests are broadcast so no raster is shuffled.
    """
    tiles_per_raster = requested_tiles.groupBy("raster_id").agg(
        F.expr("collect_list(struct(tile_id, tile_south, tile_west)) AS tiles")
    )
    tile_lookup = (
        tiles_per_raster
        if n_wanted is None
        else broadcast_if_small(tiles_per_raster, n_wanted)
    )
    with_windows = rasters.join(tile_lookup, "raster_id").selectExpr(
        "*",
        "int(rint(tile_size / px_deg)) AS side",
        "coalesce(sentinel, 0F) AS filler",
        """transform(tiles, tile -> struct(
               tile.tile_id AS tile_id,
               int(rint((north - (tile.tile_south + tile_size)) / px_deg)) AS top,
               int(rint((tile.tile_west - west) / px_deg)) AS left)) AS windows""",
    )
    start_col = "greatest(w.left, 0)"
    stop_col = "least(w.left + side, n_cols)"
    tile_row_sql = f"""
        IF(r < 0 OR r >= n_rows OR {start_col} >= {stop_col},
           array_repeat(filler, side),
           concat(array_repeat(filler, {start_col} - w.left),
                  slice(pixels, r * n_cols + {start_col} + 1, {stop_col} - {start_col}),
                  array_repeat(filler, w.left + side - {stop_col})))
    """
    # Extract all of a raster's tiles before exploding, so no row carries a copy of the full raster.
    extract_sql = f"""
        inline(transform(windows, w -> struct(
            w.tile_id AS tile_id,
            west + w.left * px_deg AS west,
            north - w.top * px_deg AS north,
            IF({IS_VALID}, flatten(transform(sequence(w.top, w.top + side - 1), r -> {tile_row_sql})), NULL) AS pixels)))
    """
    extracted = with_windows.selectExpr(
        *VARIABLE_DAY_KEYS,
        *RECENCY_ORDER,
        "px_deg",
        "side AS n_rows",
        "side AS n_cols",
        "sentinel",
        extract_sql,
    )
    return repartition_for_parallelism(extracted, *TILE_KEYS).dropDuplicates(TILE_KEYS)


def snap_to_pixels(cells: DataFrame, px_deg: float) -> DataFrame:
    """Snap cells to the nearest multiple of ``px_deg``. ``NORTH_WEST_ORDER`` orders them by original position."""
    centres = {name: F.floor(F.col(name) / px_deg + 0.5) * px_deg for name in CELL_KEYS}
    return cells.withColumns(
        {**dict(zip(NORTH_WEST_ORDER, (F.col("lat"), -F.col("lon")))), **centres}
    )


def snap_and_deduplicate(cells: DataFrame, px_deg: float) -> DataFrame:
    """Apply :func:`snap_to_pixels` and deduplicate, keeping the northernmost, then westernmost, cell per pixel."""
    return keep_max_by(
        snap_to_pixels(cells, px_deg),
        [*VARIABLE_DAY_KEYS, *CELL_KEYS],
        NORTH_WEST_ORDER,
    ).drop(*NORTH_WEST_ORDER)


def assign_cells_to_tiles(cells: DataFrame, px_deg: float) -> DataFrame:
    """Assign each cell to every tile within global bounds that its pixel overlaps (up to four, at a corner)."""
    return explode_box_to_tiles(cells, Box.footprint(px_deg).within(Box.fixed(GLOBE)))


def cut_clipped(tile_cells: DataFrame, px_deg: float) -> DataFrame:
    """Assemble each tile's distinct cells into a raster clipped to their extent. Missing cells are NaN."""
    grouped = tile_cells.groupBy(*VARIABLE_DAY_KEYS, *CORNER_COLUMNS).agg(
        *exprs(
            "collect_list(struct(lat, lon, val)) AS cells",
            "max(lat) AS top",
            "min(lon) AS left",
            f"int(rint((max(lat) - min(lat)) / {px_deg}D)) + 1 AS n_rows",
            f"int(rint((max(lon) - min(lon)) / {px_deg}D)) + 1 AS n_cols",
        )
    )
    position = f"int(rint((top - cell.lat) / {px_deg}D) * n_cols + rint((cell.lon - left) / {px_deg}D))"
    present_pixels = f"transform(cells, cell -> struct({position} AS position, coalesce(cell.val, {_NAN}) AS val)) AS present"
    missing_positions = (
        "array_except(sequence(0, n_rows * n_cols - 1), present.position)"
    )
    missing_pixels = f"transform({missing_positions}, hole -> struct(hole AS position, {_NAN} AS val))"
    return grouped.select(
        "*", F.expr(present_pixels), tile_id().alias("tile_id")
    ).selectExpr(
        *TILE_KEYS,
        f"left - {px_deg / 2}D AS west",
        f"top + {px_deg / 2}D AS north",
        f"{px_deg}D AS px_deg",
        "n_rows",
        "n_cols",
        f"{_NAN} AS sentinel",
        f"sort_array(concat(present, {missing_pixels})).val AS pixels",
    )


def is_empty() -> Column:
    """Return whether every pixel is the sentinel (NaN if there is no numeric one). Null for a tile without pixels."""
    nodata = f"coalesce(sentinel, {_NAN})"
    return F.expr(f"array_min(pixels) = {nodata} AND array_max(pixels) = {nodata}")


def masked_pixels() -> Column:
    """Return the tile's pixels with sentinel and NaN values replaced by null."""
    return F.transform("pixels", lambda pixel: mask_nodata(pixel))


def with_pixel_totals(tiles: DataFrame) -> DataFrame:
    """Add ``n_valid`` and ``val_sum`` over the pixels with data; the sum is null if there are none."""
    return tiles.withColumn("valid", F.array_compact(masked_pixels())).selectExpr(
        "* EXCEPT (valid)",
        "bigint(array_size(valid)) AS n_valid",
        "IF(n_valid > 0, aggregate(valid, 0D, (total, val) -> total + val), NULL) AS val_sum",
    )


def build_raster_overviews(valid_rasters: DataFrame, smallest: int = 1) -> DataFrame:
    """Build :func:`overviews` for every tile from its latest raster. Pixels outside the raster are nodata."""
    rasters = valid_rasters.withColumn(
        "sentinel", F.expr(f"coalesce(sentinel, {_NAN})")
    )
    return overviews(
        extract_padded_tiles(rasters, get_latest_raster_per_tile(rasters)), smallest
    )


def overviews(tiles: DataFrame, smallest: int = 1) -> DataFrame:
    """Build each tile's overview pyramid: one row per level, downsampling by two until no side exceeds ``smallest``.

    Each pixel is the mean of the valid pixels in its 2x2 source block, or NaN if there are none.
    """
    if smallest < 1:
        raise ValueError("the smallest level needs at least one pixel")

    def generate_levels(tile: Record) -> Iterator[Record]:
        level = (
            tile["pixels"].reshape(tile["n_rows"], tile["n_cols"]).astype(np.float64)
        )
        if tile["sentinel"] is not None:
            level[level == tile["sentinel"]] = np.nan
        level_no = 0
        while max(level.shape) > smallest:
            level = _downsample_by_two(level)
            level_no = level_no + 1
            yield {
                **tile,
                "level_no": level_no,
                "n_rows": len(level),
                "n_cols": level.shape[1],
                "pixels": level.ravel(),
            }

    schema = """
        dataset_id STRING, var_name STRING, obs_date DATE, tile_id STRING,
        level_no INT, n_rows INT, n_cols INT, pixels ARRAY<DOUBLE>
    """
    return map_records(
        repartition_for_parallelism(
            tiles.select(*TILE_KEYS, "n_rows", "n_cols", "sentinel", "pixels"),
            *TILE_KEYS,
        ),
        generate_levels,
        schema,
    )


def _downsample_by_two(level: np.ndarray) -> np.ndarray:
    n_rows, n_cols = level.shape
    valid_mask = ~np.isnan(level)
    layers = np.zeros((2, n_rows + n_rows % 2, n_cols + n_cols % 2))
    np.copyto(layers[0, :n_rows, :n_cols], level, where=valid_mask)
    layers[1, :n_rows, :n_cols] = valid_mask
    row_pair_sums = layers[:, ::2] + layers[:, 1::2]
    totals, counts = row_pair_sums[:, :, ::2] + row_pair_sums[:, :, 1::2]
    return np.divide(
        totals, counts, out=np.full(totals.shape, np.nan), where=counts > 0
    )


def explode_overview_pixels(levels: DataFrame) -> DataFrame:
    """Return one row per overview pixel, excluding nodata."""
    pixels = levels.selectExpr("*", "posexplode(pixels) AS (position, val)").where(
        "NOT isnan(val)"
    )
    return pixels.selectExpr(
        *TILE_KEYS,
        "level_no",
        "int(position DIV n_cols) AS iy",
        "position % n_cols AS ix",
        "val",
    )


def build_tiles_from_cubes(
    cells: DataFrame, datasets: DataFrame, scenes: DataFrame
) -> DataFrame:
    """Group stored values into one record per variable, day and tile, with an array of its ``cells``.

    Overlapping cells are deduplicated by keeping the first in scene order. Both steps share one shuffle by tile.
    """
    valid_cells = cells.where(has_data()).join(
        get_dataset_settings(datasets, "tile_size"), "dataset_id"
    )
    tile_cells = valid_cells.join(
        scenes.select("scene", "scene_num"), "scene"
    ).withColumns({"tile_south": tile_floor("lat"), "tile_west": tile_floor("lon")})
    group_keys = [*VARIABLE_DAY_KEYS, *CORNER_COLUMNS]
    # Spark compares the first sort key fastest, so lead with a numeric hash that is nearly unique per tile.
    partitioned = tile_cells.withColumn(
        "tile_hash", F.xxhash64(*group_keys)
    ).repartition("tile_hash")
    rank = F.row_number().over(
        Window.partitionBy("tile_hash", *CELL_KEYS, *group_keys).orderBy(
            "scene_num", "scene"
        )
    )
    deduplicated = partitioned.withColumn("rank", rank).where("rank = 1")
    tiles = deduplicated.groupBy("tile_hash", *group_keys).agg(
        F.expr("collect_list(struct(lat, lon, val, scene)) AS cells")
    )
    return tiles.select(*VARIABLE_DAY_KEYS, tile_id().alias("tile_id"), "cells")


def describe_cube_tiles(tiles: DataFrame) -> DataFrame:
    """Return cell and scene counts and the min, max and sum of each record from :func:`build_tiles_from_cubes`."""
    return tiles.selectExpr(
        *TILE_KEYS,
        "bigint(size(cells.val)) AS n_cells",
        "bigint(size(array_distinct(cells.scene))) AS n_scenes",
        "array_min(cells.val) AS val_min",
        "array_max(cells.val) AS val_max",
        "aggregate(cells.val, 0D, (total, val) -> total + val) AS val_sum",
    )
