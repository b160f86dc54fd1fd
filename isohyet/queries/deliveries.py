"""Queries for downloading, staging, standardizing and validating source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.jobs.feeds import FORECAST_FEEDS
from isohyet.jobs.forecast_files import decode_for_scenes
from isohyet.jobs.scans import read_grid_source
from isohyet.operators import daily, rasters, spatial
from isohyet.operators.settings import explode_variables
from isohyet.plans.cubes import get_days_to_skip, with_pending_runs
from isohyet.plans.downloads import (
    build_file_manifest,
    filter_files_by_scenes,
    find_candidate_files,
)
from isohyet.plans.requests import (
    RunRequest,
    clamp_range,
    restrict_datasets_to_request,
    select_scenes,
    select_variables,
)
from isohyet.queries.defaults import FULL_BACKFILL_REQUEST
from isohyet.schemas import CELL_KEYS, FORECAST_FIELD_KEYS, VARIABLE_KEYS
from isohyet.sources import grib
from isohyet.sources.batches import BatchLog
from isohyet.sources.data_source import profile_days
from isohyet.sources.download import RunDownloadFolder, with_checksums
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.origins import Origin, RecordedOrigin
from isohyet.sources.results import save_result
from isohyet.sources.staging import stage_fetches
from isohyet.sources.tables import Data, Tables
from isohyet.sources.workspace import new_scratch_path

_EARLIEST = date(1600, 1, 1)
_LATEST = date(9999, 1, 1)


def download_granules(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
    origin: Origin | None = None,
) -> DataFrame:
    """Download pending files for existing cubes into ``files`` and return each file's outcome, size and checksum.

    Requests to queued sources run sequentially, and reruns skip files that are already downloaded. Error details are
    saved in ``outcomes``. ``origin`` controls retries and backoff, and defaults to the origin in the data folder.
    """
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "downloads")
    origin = origin or RecordedOrigin.of(tables, request.workers)
    selection = select_variables(request, tables.datasets)
    series = selection.series(select_scenes(request, tables.scenes), tables.cube_stores)
    pending = with_pending_runs(series, get_days_to_skip(tables.ledgers, request))
    candidates = find_candidate_files(
        origin.files(selection.variables, *selection.span(request.as_of)), pending
    )
    manifest = build_file_manifest(
        candidates.join(selection.settings("source_kind"), VARIABLE_KEYS),
        F.col("source_kind"),
    )
    folder = ObjectFolder(spark, f"{out_dir}/files")
    fetch_results = save_result(
        origin.fetch(save_result(manifest, "manifest", out_dir), folder),
        "outcomes",
        out_dir,
    )
    output_columns = (
        "file_id",
        "dataset_id",
        "url",
        "outcome",
        "n_attempts AS attempts",
        "n_bytes",
        "sha256",
    )
    return with_checksums(fetch_results, folder).selectExpr(*output_columns)


def decode_forecast_files(
    spark: SparkSession,
    data: Data,
    request: RunRequest = FULL_BACKFILL_REQUEST,
    out_dir: str | None = None,
    origin: Origin | None = None,
    decoder: grib.Decoder = grib.read_messages,
) -> DataFrame:
    """Download monthly GRIB2 files and return their configured fields as rows, clipped to the requested scenes.

    Listed files are downloaded even if their dates are not considered published. Missing, failed and unreadable files
    are saved as ``failures``. Fields missing from readable files are saved as ``absent_fields``.
    """
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "forecast-files")
    origin = origin or RecordedOrigin.of(tables, request.workers)
    scenes = select_scenes(request, tables.scenes)
    datasets = restrict_datasets_to_request(tables.datasets, request).where(
        F.col("source_kind").isin(*FORECAST_FEEDS)
    )
    published_range = clamp_range(
        F.lit(request.as_of), F.col("start_date"), F.col("end_date")
    )
    variables = explode_variables(datasets).withColumns(published_range)
    listed_files = origin.files(
        variables, request.first_day or _EARLIEST, request.final_day or _LATEST
    )
    settings = F.broadcast(
        variables.select(*VARIABLE_KEYS, "source_file", "source_kind")
    )
    required_files = save_result(
        filter_files_by_scenes(listed_files, scenes).join(settings, VARIABLE_KEYS),
        "manifest",
        out_dir,
    )

    batch_log = BatchLog(spark, out_dir)
    with RunDownloadFolder(
        batch_log, request.keep_downloads
    ) as downloads, batch_log.batch():
        manifest = build_file_manifest(required_files, F.col("source_kind"))
        folder = downloads.files()
        fetch_results = save_result(
            origin.fetch(manifest, folder, downloads.earlier()), "outcomes", out_dir
        )
        files = fetch_results.where("outcome = 'ok'").join(
            required_files.select("file_id", "source_file").distinct(), "file_id"
        )
        decoded = decode_for_scenes(
            files, folder, datasets, tables.grib_codes, scenes, out_dir, decoder
        )
        file_ids = fetch_results.select("file_id", "object_key")
        verdict_expr = "CASE outcome WHEN 'ok' THEN 'unreadable' WHEN 'error' THEN 'failed' ELSE outcome END AS verdict"
        failed_files = fetch_results.join(decoded.failures, "object_key", "left").where(
            "outcome != 'ok' OR error IS NOT NULL"
        )
        failures = failed_files.selectExpr(
            "file_id",
            "object_key",
            "url",
            verdict_expr,
            "coalesce(error_text, error) AS reason",
        )
        save_result(failures, "failures", out_dir)
        save_result(
            file_ids.join(decoded.absent_fields, "object_key").drop("object_key"),
            "absent_fields",
            out_dir,
        )
    rows = decoded.wrapped_rows.join(file_ids, "object_key")
    return rows.select(
        "file_id", *FORECAST_FIELD_KEYS, "cycle_time", "step_hours", *CELL_KEYS, "val"
    )


def profile_source(
    spark: SparkSession,
    data: Data,
    source: str = "",
    request: RunRequest = FULL_BACKFILL_REQUEST,
) -> DataFrame:
    """Profile a registered grid ``source`` by variable and day, to help choose its daily aggregation before loading."""
    return profile_days(
        read_grid_source(source, request, Tables.of(spark, data).datasets)
    )


def stage_downloads(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Extract every download into ``files`` and return each fetch's outcome. Reasons are saved in ``staged``."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "staging")
    staged = stage_fetches(
        tables.granule_fetches, tables.datasets, ObjectFolder(spark, f"{out_dir}/files")
    )
    return save_result(staged.distinct(), "staged", out_dir).select(
        "fetch_id", "outcome", "n_bytes", "sha256"
    )


def standardize_rasters(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Convert source rasters to cell rows. Rejected rasters are saved as ``unusable_rasters`` with the reason."""
    tables = Tables.of(spark, data)
    save_result(
        rasters.find_unusable(tables.day_rasters, tables.datasets),
        "unusable_rasters",
        out_dir,
    )
    return rasters.standardize(tables.day_rasters, tables.datasets)


def check_grid_alignment(spark: SparkSession, data: Data) -> DataFrame:
    """Check each source raster's alignment with the stored grid of each of its target cubes."""
    tables = Tables.of(spark, data)
    return rasters.check_alignment(
        tables.day_rasters, tables.scenes, tables.cube_stores
    )


def raster_revisions(spark: SparkSession, data: Data) -> DataFrame:
    """Return the differences between consecutive revisions of each daily raster."""
    tables = Tables.of(spark, data)
    return rasters.diff_revisions(tables.day_rasters, tables.datasets)


def scene_cell_map(spark: SparkSession, data: Data) -> DataFrame:
    """Map each mirror cell to every scene it intersects."""
    tables = Tables.of(spark, data)
    return spatial.map_cells_to_scenes(
        tables.mirror_fields, tables.scenes, daily.MIRROR_PIXEL_SIZE_DEG
    )


def hour_completeness(spark: SparkSession, data: Data) -> DataFrame:
    """Check which days of each hourly field have all 24 hours."""
    return daily.check_hour_completeness(Tables.of(spark, data).mirror_fields)


def daily_statistics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the daily maximum, mean and sum per hourly field and cell."""
    return daily.daily_statistics(Tables.of(spark, data).mirror_fields)


def check_daily_against_hourly(
    spark: SparkSession, data: Data, tolerance: float = 0.01
) -> DataFrame:
    """Compare daily means derived from hourly fields with the source's published daily values."""
    return daily.compare_with_published(Tables.of(spark, data).mirror_fields, tolerance)


def flatten_forecasts(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten forecast cycles and steps into one time series per field and cell."""
    return daily.flatten_forecasts(Tables.of(spark, data).forecast_fields)
