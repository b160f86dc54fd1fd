"""Queries for planning tile runs, publishing tiles and reading the tile archive."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.feeds import (
    FORECAST_FEEDS,
    GeoTiffFeed,
    GribFeed,
    MirrorFeed,
    QueueFeed,
    RasterFeed,
    forecast_requests,
)
from isohyet.jobs.tile_sync import TileRun, compare_states, sync_tiles
from isohyet.operators import archive, tiling
from isohyet.operators.rasters import IS_VALID, with_sentinel
from isohyet.plans import tiles as tile_plans
from isohyet.plans.request_table import (
    IS_TILE_REQUEST,
    explode_requested_variables,
    check_requests,
    get_rejected_requests,
)
from isohyet.plans.requests import RunRequest, filter_by_request
from isohyet.queries.defaults import AS_OF, FULL_BACKFILL_REQUEST
from isohyet.schemas import TILE_KEYS
from isohyet.sources import grib, payloads
from isohyet.sources.origins import Origin, RecordedOrigin
from isohyet.sources.results import save_result
from isohyet.sources.tables import Data, Tables
from isohyet.sources.tile_archive import TileArchive
from isohyet.sources.workspace import new_scratch_path


def _archive(tables: Tables, out_dir: str | None) -> TileArchive:
    return TileArchive(
        tables.spark,
        out_dir or new_scratch_path(tables.spark, "tiles"),
        tables.archive_objects,
    )


def sync_tiles_padded(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the daily rasters as tiles padded to full size and return each tile's outcome and stored pixels."""
    tables = Tables.of(spark, data)
    run = sync_tiles(
        _archive(tables, out_dir),
        RasterFeed(tables.day_rasters, any_dataset=True),
        tables.datasets,
        request,
    )
    return run.tiles().select(
        *TILE_KEYS,
        "outcome",
        "west",
        "north",
        "n_cols",
        tiling.masked_pixels().alias("pixels")
    )


def sync_tiles_clipped(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mirror's daily fields as unpadded tiles and return each tile's outcome, totals and bounds."""
    tables = Tables.of(spark, data)
    run = sync_tiles(
        _archive(tables, out_dir),
        MirrorFeed(tables.mirror_fields, ["daily"]),
        tables.datasets,
        request,
    )
    return _summarize_tiles(run)


def sync_tiles_from_forecasts(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
    pixel_sizes: Mapping[str, float] | None = None,
) -> DataFrame:
    """Publish daily forecast means as unpadded tiles and return each tile's outcome, totals and bounds.

    Tiles use the source's native resolution unless ``pixel_sizes`` maps the dataset ID to a pixel size in degrees.
    """
    tables = Tables.of(spark, data)
    tile_archive = _archive(tables, out_dir)

    def publish_dataset(source_kind: str, dataset_request: RunRequest) -> DataFrame:
        feed = FORECAST_FEEDS[source_kind](tables.forecast_fields)
        configured_feed = replace(
            feed,
            px_deg=(pixel_sizes or {}).get(dataset_request.dataset_id, feed.px_deg),
        )
        return _summarize_tiles(
            sync_tiles(tile_archive, configured_feed, tables.datasets, dataset_request)
        )

    return reduce(
        DataFrame.unionByName,
        [
            publish_dataset(*args)
            for args in forecast_requests(request, tables.datasets)
        ],
    )


def sync_tiles_from_queue(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the queued service's responses as unpadded tiles and return each requested tile's outcome and totals."""
    tables = Tables.of(spark, data)
    feed = QueueFeed(tables.granule_fetches, tables.scenes)
    run = sync_tiles(_archive(tables, out_dir), feed, tables.datasets, request)
    return _summarize_tiles(run).drop("west", "south", "east", "north")


def fetch_and_publish_tiles(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
    origin: Origin | None = None,
    decoder: payloads.Decoder = payloads.read_geotiff,
) -> DataFrame:
    """Download the daily files for pending tiles, from the recorded origin by default, and publish the tiles.

    Returns the outcome, source file ID, download attempt count and pixels of each tile that a listed file overlaps.
    """
    tables = Tables.of(spark, data)
    feed = GeoTiffFeed(origin or RecordedOrigin.of(tables, request.workers), decoder)
    run = sync_tiles(_archive(tables, out_dir), feed, tables.datasets, request)
    tiles = (
        run.tiles()
        .withColumnRenamed("raster_id", "file_id")
        .withColumn("pixels", tiling.masked_pixels())
    )
    tiles_with_attempts = tiles.join(
        run.downloads().select("file_id", "n_attempts"), "file_id", "left"
    )
    return tiles_with_attempts.selectExpr(
        *TILE_KEYS,
        "outcome",
        "file_id",
        "coalesce(n_attempts, 0) AS attempts",
        "pixels"
    )


def fetch_and_publish_forecast_tiles(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
    origin: Origin | None = None,
    decoder: grib.Decoder = grib.read_messages,
) -> DataFrame:
    """Download the monthly forecast files for pending tiles and publish their daily means as unpadded tiles.

    Returns each completed tile's outcome, totals and bounds. Missing days and errors are in the archive's summaries.
    """
    tables = Tables.of(spark, data)
    tile_archive, origin = _archive(tables, out_dir), origin or RecordedOrigin.of(
        tables, request.workers
    )

    def publish_dataset(source_kind: str, dataset_request: RunRequest) -> DataFrame:
        feed = GribFeed(
            origin, name=source_kind, codes=tables.grib_codes, decoder=decoder
        )
        return _summarize_tiles(
            sync_tiles(tile_archive, feed, tables.datasets, dataset_request)
        )

    return reduce(
        DataFrame.unionByName,
        [
            publish_dataset(*args)
            for args in forecast_requests(request, tables.datasets)
        ],
    )


def _summarize_tiles(run: TileRun) -> DataFrame:
    bounds = [
        "west",
        "north - n_rows * px_deg AS south",
        "west + n_cols * px_deg AS east",
        "north",
    ]
    return tiling.with_pixel_totals(run.tiles()).selectExpr(
        *TILE_KEYS, "outcome", "n_valid", "val_sum", *bounds
    )


def overwrite_tiles(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
) -> DataFrame:
    """Regenerate all tiles from the latest rasters and return each tile's state before and after."""
    tables = Tables.of(spark, data)
    tile_archive = _archive(tables, out_dir)
    feed = RasterFeed(tables.day_rasters, any_dataset=True)
    listing_before = tile_archive.listing()
    run = sync_tiles(
        tile_archive, feed, tables.datasets, replace(request, overwrite=True)
    )
    return compare_states(listing_before, tile_archive.listing(), run, tables.datasets)


def plan_tile_runs(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Dry-run every tile request. Rejected requests are saved as ``skipped_requests``."""
    tables = Tables.of(spark, data)
    checked_requests = check_requests(
        tables.run_requests.where(IS_TILE_REQUEST), tables.datasets, scenes=None
    )
    save_result(get_rejected_requests(checked_requests), "skipped_requests", out_dir)
    return tile_plans.plan_runs(
        explode_requested_variables(checked_requests, tables.datasets),
        tables.datasets,
        tables.archive_objects,
    )


def verify_tiles(
    spark: SparkSession, data: Data, request: RunRequest = FULL_BACKFILL_REQUEST
) -> DataFrame:
    """Summarize archived tiles and dates per variable, including dates with fewer tiles than expected."""
    tables = Tables.of(spark, data)
    return filter_by_request(
        archive.summarize_tile_inventory(tables.archive_objects, tables.datasets),
        request,
    )


def short_tile_days(
    spark: SparkSession, data: Data, request: RunRequest = FULL_BACKFILL_REQUEST
) -> DataFrame:
    """List dates whose archived tile count is below the variable's maximum daily count."""
    tables = Tables.of(spark, data)
    return (
        filter_by_request(
            archive.count_tiles_per_day(tables.archive_objects, tables.datasets),
            request,
        )
        .where("is_short")
        .drop("is_short")
    )


def scan_tile_archive(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Parse the archive listing into a table of tiles. Invalid tile keys are saved as ``malformed_keys``."""
    tables = Tables.of(spark, data)
    save_result(
        archive.find_malformed_tile_keys(tables.archive_objects, tables.datasets),
        "malformed_keys",
        out_dir,
    )
    return archive.scan_tiles(tables.archive_objects, tables.datasets)


def pending_tiles(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """List the tiles not yet generated for daily-file datasets over the land scenes."""
    tables = Tables.of(spark, data)
    daily_file_datasets = tables.datasets.where("source_kind = 'daily_files'")
    land_scenes = tables.scenes.where("scene_kind != 'index'")
    return tile_plans.pending_tiles(
        daily_file_datasets, land_scenes, tables.archive_objects, as_of
    )


def merge_empty_markers(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Merge the versions of each empty-tile marker, write the result and flag entries that also have archived tiles."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "tiles")
    merged_markers = save_result(
        archive.merge_markers(tables.archive_objects, tables.datasets),
        "merged_markers",
        out_dir,
    )
    _archive(tables, out_dir).save_markers(
        merged_markers.where("size(tile_ids) > 0"), tables.datasets
    )
    return merged_markers


def bbox_tiles(spark: SparkSession, data: Data) -> DataFrame:
    """List the tiles covering each requested bounding box, in order."""
    tables = Tables.of(spark, data)
    return tile_plans.get_request_tiles(tables.run_requests, tables.datasets)


def site_tiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the tile containing each site and its number of published days."""
    tables = Tables.of(spark, data)
    return archive.locate_sites(tables.sites, tables.archive_objects, tables.datasets)


def tile_overviews(
    spark: SparkSession, data: Data, smallest: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Build each tile's pyramid down to ``smallest`` pixels per side, save it as ``overviews`` and return its pixels."""
    tables = Tables.of(spark, data)
    valid_rasters = with_sentinel(
        tables.day_rasters.where(IS_VALID), tables.datasets, "tile_size"
    )
    return tiling.explode_overview_pixels(
        save_result(
            tiling.build_raster_overviews(valid_rasters, smallest), "overviews", out_dir
        )
    )


def cubes_to_tiles(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Convert the stored cubes to tiles, save them as ``cube_tiles`` and summarize each tile."""
    tables = Tables.of(spark, data)
    tiles = tiling.build_tiles_from_cubes(
        tables.cube_cells, tables.datasets, tables.scenes
    )
    return tiling.describe_cube_tiles(save_result(tiles, "cube_tiles", out_dir))
