"""Operators for daily rasters: one row per delivered raster, with pixels in row-major order from the north-west.

Pixels stay packed in an array for as long as possible. Rasters are joined, selected and validated on
their geometry alone, and only the requested windows are exploded into cell rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.geo import EDGE_TOLERANCE, Box
from isohyet.functions.values import choose_sentinel, mask_nodata
from isohyet.operators import layout
from isohyet.operators.layout import broadcast_if_small, keep_max_by
from isohyet.operators.settings import get_dataset_settings, get_scene_boxes
from isohyet.operators.spatial import join_sheets_to_candidate_boxes
from isohyet.schemas import (
    CUBE_KEYS,
    GEOMETRY_COLUMNS,
    SERIES_KEYS,
    SLICE_KEYS,
    VARIABLE_DAY_KEYS,
)

# Order deliveries for the same day by arrival time, breaking ties by id.
RECENCY_ORDER = ["landed_at", "raster_id"]

IS_VALID = "pixels IS NOT NULL AND size(pixels) = CAST(n_rows AS BIGINT) * n_cols"

# Tolerances, in degrees, for an approximate and an exact match to a ``stored`` coordinate.
TOLERANCE_SQL = "1e-6 + 1e-5 * abs(stored)"
EXACT_TOLERANCE = 1e-9

WINDOW_COLUMNS = ["first_row", "first_col", "n_lats", "n_lons"]
WINDOW_GROUP_PIXELS = 512

IS_ALIGNED = "verdict IN ('exact', 'snapped')"

# The centre of row or column ``i`` of a window.
_WINDOW_LAT_SQL = "north - (first_row + i + 0.5D) * px_deg"
_WINDOW_LON_SQL = "west + (first_col + i + 0.5D) * px_deg"


def raster_extent() -> Box:
    """Return the raster's bounding box, shrunk by the edge tolerance."""
    return Box(
        *exprs(
            f"west + {EDGE_TOLERANCE} * px_deg",
            f"north - (n_rows - {EDGE_TOLERANCE}) * px_deg",
            f"west + (n_cols - {EDGE_TOLERANCE}) * px_deg",
            f"north - {EDGE_TOLERANCE} * px_deg",
        )
    )


def filter_by_bounds(rasters: DataFrame, bounds: Sequence[float] | None) -> DataFrame:
    """Keep the rasters that overlap ``bounds``, or all if None. Predicates on the stored corner are pushed down."""
    if bounds is None:
        return rasters
    box = Box.fixed(bounds)
    return rasters.where(
        (F.col("west") < box.east)
        & (F.col("north") > box.south)
        & raster_extent().overlaps(box)
    )


def with_sentinel(rasters: DataFrame, datasets: DataFrame, *settings: str) -> DataFrame:
    """Keep the rasters of known datasets, adding the nodata ``sentinel`` and any other requested settings."""
    joined = rasters.join(
        get_dataset_settings(datasets, "nodata", *settings), "dataset_id"
    )
    return joined.withColumn("sentinel", choose_sentinel()).drop("nodata", "nodata_tag")


def with_window(rasters: DataFrame) -> DataFrame:
    """Replace ``box`` with the pixel window that overlaps it: ``first_row``, ``first_col``, ``n_lats``, ``n_lons``."""

    def start_index(degrees: str, length: str) -> str:
        return f"int(least({length}, greatest(0, floor(({degrees}) / px_deg + {EDGE_TOLERANCE}))))"

    def stop_index(degrees: str, length: str) -> str:
        return f"int(least({length}, greatest(0, ceil(({degrees}) / px_deg - {EDGE_TOLERANCE}))))"

    return rasters.selectExpr(
        "* EXCEPT (box)",
        f"{start_index('north - box.north', 'n_rows')} AS first_row",
        f"{start_index('box.west - west', 'n_cols')} AS first_col",
        f"{stop_index('north - box.south', 'n_rows')} - first_row AS n_lats",
        f"{stop_index('box.east - west', 'n_cols')} - first_col AS n_lons",
    )


def join_scene_windows(
    rasters: DataFrame, boxes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each raster to every scene it overlaps and add the pixel window. A raster is read once for all scenes."""
    extent, box = raster_extent(), Box.of("box")
    return with_window(
        join_sheets_to_candidate_boxes(
            rasters, extent, "raster_id", boxes, box, on
        ).where(extent.overlaps(box))
    )


def _window_pixels(window: str) -> str:
    row_slice = f"slice(pixels, ({window}.first_row + i) * n_cols + {window}.first_col + 1, {window}.n_lons)"
    return f"flatten(transform(sequence(0, {window}.n_lats - 1), i -> {row_slice}))"


def extract_windows(
    rasters: DataFrame, windows: DataFrame, n_windows: int
) -> DataFrame:
    """Extract each window's ``pixels`` from its raster. For invalid rasters, ``sound`` is false and ``pixels`` is null.

    If ``n_windows`` is small, the windows are broadcast so no raster is shuffled; duplicates are dropped after
    extraction. Neighbouring windows are extracted together to avoid copying a raster once per scene.
    """
    bucket_keys = exprs(
        f"first_row DIV {WINDOW_GROUP_PIXELS}", f"first_col DIV {WINDOW_GROUP_PIXELS}"
    )
    grouped = windows.groupBy("raster_id", *bucket_keys).agg(
        F.expr(f"collect_list(struct(scene, {', '.join(WINDOW_COLUMNS)})) AS windows")
    )
    extract_sql = f"inline(transform(windows, w -> struct(w AS window, IF(sound, {_window_pixels('w')}, NULL) AS pixels)))"
    joined = rasters.join(
        broadcast_if_small(grouped.select("raster_id", "windows"), n_windows),
        "raster_id",
    )
    flagged = joined.selectExpr("*", f"{IS_VALID} AS sound")
    extracted = flagged.selectExpr(
        "* EXCEPT (pixels, windows)", extract_sql
    ).selectExpr("* EXCEPT (window)", "window.*")
    return extracted.dropDuplicates(["raster_id", "scene"])


def split_into_blocks(valid_rasters: DataFrame, block_size: int) -> DataFrame:
    """Split valid rasters into windows of at most ``block_size`` pixels per side, each with its own ``pixels``."""
    shape_sql = f"least({block_size}, n_rows - r) AS n_lats, least({block_size}, n_cols - c) AS n_lons"
    row_sql = f"transform(sequence(0, n_cols - 1, {block_size}), c -> struct(r AS first_row, c AS first_col, {shape_sql}))"
    windows_sql = (
        f"flatten(transform(sequence(0, n_rows - 1, {block_size}), r -> {row_sql}))"
    )
    extract_sql = f"inline(transform({windows_sql}, w -> struct(w AS window, {_window_pixels('w')} AS pixels)))"
    return valid_rasters.selectExpr("* EXCEPT (pixels)", extract_sql).selectExpr(
        "* EXCEPT (window)", "window.*"
    )


def window_extent() -> Box:
    """Return the window's bounding box."""
    return Box(
        *exprs(
            "west + first_col * px_deg",
            "north - (first_row + n_lats) * px_deg",
            "west + (first_col + n_lons) * px_deg",
            "north - first_row * px_deg",
        )
    )


def get_latest_rasters(rasters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently delivered raster per key, which also removes duplicate rows."""
    return keep_max_by(rasters, keys, RECENCY_ORDER)


def window_axes() -> list[Column]:
    """Return the centres of a window's rows and columns: ``lats`` descending and ``lons`` ascending."""
    return exprs(
        f"transform(sequence(0, n_lats - 1), i -> {_WINDOW_LAT_SQL}) AS lats",
        f"transform(sequence(0, n_lons - 1), i -> {_WINDOW_LON_SQL}) AS lons",
    )


def classify_alignment(windows: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each window to its cube's ``lats`` and ``lons``, and classify its grid alignment in ``verdict``.

    The verdict is broken, wrong_size, off_grid, snapped (within tolerance) or exact.
    """

    def exceeds_tolerance(tolerance: str) -> str:
        axes = {"lats": _WINDOW_LAT_SQL, "lons": _WINDOW_LON_SQL}
        return " OR ".join(
            f"array_max(transform({axis}, (stored, i) -> abs({centre} - stored) > {tolerance}))"
            for axis, centre in axes.items()
        )

    verdict_sql = f"""
        CASE WHEN NOT sound THEN 'broken'
             WHEN n_lats != size(lats) OR n_lons != size(lons) THEN 'wrong_size'
             WHEN NOT ({exceeds_tolerance(str(EXACT_TOLERANCE))}) THEN 'exact'
             WHEN {exceeds_tolerance(TOLERANCE_SQL)} THEN 'off_grid'
             ELSE 'snapped' END
    """
    return windows.join(grids.select(*CUBE_KEYS, "lats", "lons"), CUBE_KEYS).selectExpr(
        "*", f"{verdict_sql} AS verdict"
    )


def explode_to_cells(slices: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``pixels`` into one row per cell, with coordinates from ``lats`` and ``lons`` and nodata masked."""
    pixels = slices.selectExpr(
        *keep_columns,
        "lats",
        "lons",
        "sentinel",
        "posexplode(pixels) AS (position, pixel)",
    )
    coordinates = exprs(
        "lats[int(position DIV size(lons))] AS lat",
        "lons[position % size(lons)] AS lon",
    )
    return pixels.select(*keep_columns, *coordinates, mask_nodata("pixel").alias("val"))


def pixel_count() -> Column:
    """Return an aggregate expression for the total number of pixels across all rows."""
    return F.expr("coalesce(sum(array_size(pixels)), 0)")


def prepare_cells_for_write(slices: DataFrame, n_pixels: int) -> DataFrame:
    """Explode slices into cells with their ``origin_id``. ``n_pixels`` is an upper bound on the total pixel count.

    The store sorts each task's output, so a large load is repartitioned first, while its pixels are still packed.
    Consecutive days of a series are colocated in chunks of about a quarter of a task.
    """
    if n_pixels > layout.ROWS_PER_TASK:
        date_chunk = F.expr(
            f"bigint(unix_date(obs_date)) * size(pixels) * 4 DIV {layout.ROWS_PER_TASK}"
        )
        slices = slices.repartition(
            layout.estimate_num_partitions(slices, n_pixels), *SERIES_KEYS, date_chunk
        )
    return explode_to_cells(slices, [*SLICE_KEYS, "origin_id"])


def standardize(rasters: DataFrame, datasets: DataFrame) -> DataFrame:
    """Convert the valid rasters of known datasets to cell rows, normalizing nodata to null."""
    valid_rasters = (
        with_sentinel(rasters.where(IS_VALID), datasets)
        .drop("landed_at")
        .dropDuplicates(["raster_id"])
    )
    coordinates = exprs(
        "north - (position DIV n_cols + 0.5D) * px_deg AS lat",
        "west + (position % n_cols + 0.5D) * px_deg AS lon",
    )
    pixels = valid_rasters.selectExpr("*", "posexplode(pixels) AS (position, pixel)")
    return pixels.select(
        "raster_id", *coordinates, *VARIABLE_DAY_KEYS, mask_nodata("pixel").alias("val")
    )


def find_unusable(rasters: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the rasters that :func:`standardize` rejects, each with its ``reason``."""
    reason_sql = f"CASE WHEN product IS NULL THEN 'unknown_dataset' WHEN NOT ({IS_VALID}) THEN 'broken' END AS reason"
    joined = rasters.join(
        get_dataset_settings(datasets, "product"), "dataset_id", "left"
    )
    return (
        joined.selectExpr("raster_id", *VARIABLE_DAY_KEYS, reason_sql)
        .where("reason IS NOT NULL")
        .distinct()
    )


def check_alignment(
    rasters: DataFrame, scenes: DataFrame, grids: DataFrame
) -> DataFrame:
    """Check each raster's alignment with every existing cube it would be written to, without shuffling pixels."""
    headers = rasters.selectExpr(
        "raster_id", "dataset_id", *GEOMETRY_COLUMNS, f"{IS_VALID} AS sound"
    )
    classified = classify_alignment(
        join_scene_windows(headers, get_scene_boxes(scenes)).distinct(), grids
    )
    return classified.select(
        "raster_id", "scene", "dataset_id", "n_lats", "n_lons", "verdict"
    )


def _pair_consecutive_versions(rasters: DataFrame) -> DataFrame:
    """Pair each ``later_id`` with the ``previous_id`` delivered just before it for the same variable, day and geometry.

    Deliveries are ordered within their arrival hour, then linked across hours. This avoids skewing a single
    task when a faulty source redelivers the same raster many times.
    """
    version_keys = [*VARIABLE_DAY_KEYS, *GEOMETRY_COLUMNS]
    hour_keys = [*version_keys, "landed_hour"]
    landed_hour = "unix_date(date(landed_at)) * 24 + hour(landed_at) AS landed_hour"
    headers = rasters.selectExpr(*version_keys, *RECENCY_ORDER, landed_hour).distinct()
    latest_per_hour = headers.groupBy(*hour_keys).agg(
        F.max_by("raster_id", F.struct(*RECENCY_ORDER)).alias("last_id")
    )
    previous_hour_last_id = F.lag("last_id").over(
        Window.partitionBy(*version_keys).orderBy("landed_hour")
    )
    previous_id_in_hour = F.lag("raster_id").over(
        Window.partitionBy(*hour_keys).orderBy(*RECENCY_ORDER)
    )
    linked = headers.withColumn("same_hour", previous_id_in_hour).join(
        latest_per_hour.withColumn("hour_before", previous_hour_last_id), hour_keys
    )
    return linked.selectExpr(
        "raster_id AS later_id", "coalesce(same_hour, hour_before) AS previous_id"
    ).dropna()


def diff_revisions(rasters: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize pixel changes between consecutive deliveries for the same variable, day and geometry.

    Versions are paired by their headers. Only the pixels of rasters that are in a pair are shuffled.
    """
    valid_rasters = with_sentinel(rasters.where(IS_VALID), datasets)
    pair_members = _pair_consecutive_versions(valid_rasters).selectExpr(
        "*", "explode(array(later_id, previous_id)) AS raster_id"
    )
    versions = (
        valid_rasters.join(
            broadcast_if_small(pair_members, at_most=2 * rasters.count()), "raster_id"
        )
        .groupBy("later_id", "previous_id")
        .agg(
            *exprs(
                "first(struct(pixels, sentinel)) FILTER (WHERE raster_id = later_id) AS later",
                "first(struct(pixels, sentinel)) FILTER (WHERE raster_id = previous_id) AS earlier",
            )
        )
    )
    compared = versions.selectExpr(
        "*", "posexplode(later.pixels) AS (position, pixel)"
    ).select(
        F.col("later_id").alias("raster_id"),
        "previous_id",
        mask_nodata("pixel", "later.sentinel").alias("after"),
        mask_nodata(F.expr("earlier.pixels[position]"), "earlier.sentinel").alias(
            "before"
        ),
    )
    return compared.groupBy("raster_id", "previous_id").agg(
        *exprs(
            "count_if(after IS NOT NULL AND before IS NULL) AS n_gained",
            "count_if(after IS NULL AND before IS NOT NULL) AS n_lost",
            "count_if(after != before) AS n_changed",
            "max(abs(double(after) - double(before))) AS max_change",
        )
    )
