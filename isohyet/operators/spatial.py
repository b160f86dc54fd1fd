"""Spatial filters, and spatial joins implemented as equi-joins on grid buckets.

In both joins, each row on the large side gets exactly one bucket, and areas are exploded to every bucket
that could contain a match. This avoids replicating the large side and produces no duplicate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import Box, wrap_longitude
from isohyet.operators.layout import with_columns_evaluated_once
from isohyet.operators.settings import get_scene_boxes

BUCKET_DEG = 2.0

# Large buckets give few distinct join keys, so use one salt per SALT_AREA square degrees, up to MAX_SALTS.
SALT_AREA, MAX_SALTS = 256, 256


def crop_centres(
    cells: DataFrame, bounds: Sequence[float] | None, lon_360: bool = False
) -> DataFrame:
    """Keep the cells whose centre lies within ``bounds`` (inclusive), or all cells if it is None.

    For sources with 0 to 360 longitudes, the box is shifted instead of the data to preserve predicate
    pushdown. A box that crosses longitude 0 then selects from both ends of the range.
    """
    if bounds is None:
        return cells
    west, south, east, north = bounds
    in_bounds = Box.fixed(bounds).holds()
    if lon_360:
        is_eastern = F.col("lon") < 180
        in_bounds = (in_bounds & is_eastern) | (
            Box.fixed((west + 360, south, east + 360, north)).holds() & ~is_eastern
        )
    return cells.where(in_bounds)


def clip_footprints(cells: DataFrame, box: Box, px_deg: float) -> DataFrame:
    """Keep the cells whose pixel overlaps the box, even if their centre lies outside it."""
    return cells.where(Box.footprint(px_deg).overlaps(box))


def join_cells_to_boxes(
    cells: DataFrame, areas: DataFrame, px_deg: float = 0.0, on: Sequence[str] = ()
) -> DataFrame:
    """Join each cell to every area whose ``box`` contains its centre or, given ``px_deg``, overlaps its pixel."""
    bucket_size = F.lit(BUCKET_DEG)
    margin = F.lit(px_deg / 2)
    box = Box.of("box")
    bucketed_cells = cells.withColumns(
        {
            "_x": _bucket_index(F.col("lon"), bucket_size),
            "_y": _bucket_index(F.col("lat"), bucket_size),
        }
    )
    buffered_box = Box(
        box.west - margin, box.south - margin, box.east + margin, box.north + margin
    )
    pairs = bucketed_cells.join(
        _explode_to_buckets(areas, buffered_box, bucket_size, bucket_size),
        [*on, "_x", "_y"],
    ).drop("_x", "_y")
    return clip_footprints(pairs, box, px_deg) if px_deg else pairs.where(box.holds())


def join_sheets_to_candidate_boxes(
    rasters: DataFrame,
    extent: Box,
    id_column: str,
    areas: DataFrame,
    box: Box,
    on: Sequence[str] = (),
    min_bucket_deg: float = BUCKET_DEG,
) -> DataFrame:
    """Join each raster to the areas it may intersect; the caller must apply the exact spatial predicate.

    Rasters range from a few pixels to the whole globe, so no single bucket size fits. Each uses the smallest
    power-of-two size that is at least its own size and ``min_bucket_deg``, is bucketed by its south-west corner
    and is salted by ``id_column``. Areas are replicated for each bucket size in use and each of its salts.
    """
    dimensions = {"_dx": extent.east - extent.west, "_dy": extent.north - extent.south}
    with_sizes = with_columns_evaluated_once(
        rasters,
        **{
            name: _bucket_size(length, min_bucket_deg)
            for name, length in dimensions.items()
        },
    )
    dx = F.col("_dx")
    dy = F.col("_dy")
    n_salts = F.expr(f"least(ceil(_dx * _dy / {SALT_AREA}), {MAX_SALTS})")
    salt = F.pmod(F.xxhash64(id_column), n_salts)
    bucketed_rasters = with_sizes.withColumns(
        {
            "_x": _bucket_index(extent.west, dx),
            "_y": _bucket_index(extent.south, dy),
            "_salt": salt,
        }
    )
    sizes_in_use = with_sizes.agg(F.collect_set(F.struct(dx, dy))).scalar()
    areas_per_size = areas.withColumn("_sizes", sizes_in_use).selectExpr(
        "* EXCEPT (_sizes)", "inline(_sizes)"
    )
    bucketed_areas = _explode_to_buckets(
        areas_per_size, Box(box.west - dx, box.south - dy, box.east, box.north), dx, dy
    )
    salted_areas = bucketed_areas.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    bucket_keys = ["_dx", "_dy", "_x", "_y", "_salt"]
    return bucketed_rasters.join(salted_areas, [*on, *bucket_keys]).drop(*bucket_keys)


def map_cells_to_scenes(
    fields: DataFrame, scenes: DataFrame, px_deg: float
) -> DataFrame:
    """Map each distinct source cell to every scene that its pixel overlaps.

    ``centre_inside`` is false where clipping by footprint keeps a cell that cropping by centre drops, and
    ``area_share`` is the fraction of the pixel inside the scene.
    """
    cells = fields.select("dataset_id", "lat", wrap_longitude().alias("lon")).distinct()
    lat = F.col("lat")
    lon = F.col("lon")
    half_px = px_deg / 2
    box = Box.of("box")
    intersection = Box(
        lon - half_px, lat - half_px, lon + half_px, lat + half_px
    ).within(box)
    area_share = (
        (intersection.east - intersection.west)
        * (intersection.north - intersection.south)
        / px_deg**2
    )
    return join_cells_to_boxes(cells, get_scene_boxes(scenes), px_deg).select(
        "dataset_id",
        "scene",
        "lat",
        "lon",
        box.holds().alias("centre_inside"),
        area_share.alias("area_share"),
    )


def _bucket_index(degrees: Column, bucket_size: Column) -> Column:
    """Return a coordinate's bucket index, clamping to [-360, 360] degrees to bound the number of buckets per box."""
    return F.floor(
        F.greatest(F.least(degrees, F.lit(360.0)), F.lit(-360.0)) / bucket_size
    )


def _bucket_size(length: Column, min_bucket_deg: float) -> Column:
    return F.pow(2.0, F.ceil(F.log2(F.greatest(length, F.lit(min_bucket_deg)))))


def _explode_to_buckets(
    areas: DataFrame, box: Box, dx: Column, dy: Column
) -> DataFrame:
    x_buckets = areas.withColumn(
        "_x",
        F.explode(F.sequence(_bucket_index(box.west, dx), _bucket_index(box.east, dx))),
    )
    return x_buckets.withColumn(
        "_y",
        F.explode(
            F.sequence(_bucket_index(box.south, dy), _bucket_index(box.north, dy))
        ),
    )
