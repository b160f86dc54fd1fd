"""Queries that run each streaming job by replaying a table's full history as landing files."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import cubes, ledger, tiling
from isohyet.schemas import SLICE_KEYS, TILE_KEYS
from isohyet.sources.batches import BatchLog
from isohyet.sources.cube_store import CubeStore
from isohyet.sources.tables import Data, Tables
from isohyet.sources.tile_archive import TileArchive
from isohyet.sources.workspace import new_scratch_path
from isohyet.streaming.fetches import LedgerUpdateJob, SourceHealthJob
from isohyet.streaming.hourly import DailyAggregationJob
from isohyet.streaming.landing import StreamJob, replay_table
from isohyet.streaming.rasters import CubeUpdateJob, TilePublishingJob, TriggerAlertJob

DEFAULT_NUM_BATCHES = 3


def _run_replay_stream(
    job: StreamJob, table: DataFrame, batches: int, out_dir: str
) -> None:
    job.start(
        replay_table(table, f"{out_dir}/landing", batches), f"{out_dir}/progress"
    ).awaitTermination()


def stream_cube_updates(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the rasters into empty cubes and summarize each slice of the final store."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "cube-stream")
    store = CubeStore(spark, f"{out_dir}/store", grids=tables.cube_stores)
    _run_replay_stream(
        CubeUpdateJob(store, tables.datasets, tables.scenes),
        tables.day_rasters,
        batches,
        out_dir,
    )
    return (
        store.cells()
        .withColumnRenamed("origin_id", "raster_id")
        .groupBy(*SLICE_KEYS, "raster_id")
        .agg(*cubes.cell_total_aggs())
    )


def stream_tile_publishing(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the rasters into an empty tile archive and summarize each tile from its final file."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "tile-stream")
    archive = TileArchive(spark, f"{out_dir}/archive")
    _run_replay_stream(
        TilePublishingJob(archive, tables.datasets),
        tables.day_rasters,
        batches,
        out_dir,
    )
    return tiling.with_pixel_totals(archive.read(archive.tiles())).selectExpr(
        *TILE_KEYS,
        "raster_id",
        "IF(outcome = 'uploaded', 'published', 'empty') AS tile_state",
        "coalesce(n_valid, 0) AS n_valid",
        "val_sum",
    )


def stream_daily_values(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the mirror's hourly rows and return the emitted daily aggregates."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "daily-stream")
    job = DailyAggregationJob(BatchLog(spark, f"{out_dir}/tables"), tables.datasets)
    _run_replay_stream(job, tables.mirror_fields, batches, out_dir)
    return job.values()


def stream_ledger_updates(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the download log into the ledgers and return the coverage of each series."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "ledger-stream")
    store = CubeStore(spark, f"{out_dir}/store", ledgers=tables.ledgers)
    _run_replay_stream(
        LedgerUpdateJob(store), tables.granule_fetches.drop("payload"), batches, out_dir
    )
    return ledger.coverage(store.ledgers())


def stream_trigger_alerts(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Evaluate site triggers against the raster stream and return the alerts raised."""
    tables = Tables.of(spark, data)
    out_dir = out_dir or new_scratch_path(spark, "alert-stream")
    job = TriggerAlertJob(
        BatchLog(spark, f"{out_dir}/tables"), tables.datasets, tables.sites
    )
    _run_replay_stream(job, tables.day_rasters, batches, out_dir)
    return job.alerts().select("site_id", "raster_id", "obs_date", "val")


def stream_source_health(
    spark: SparkSession,
    data: Data,
    batches: int = DEFAULT_NUM_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream the download log and return hourly health metrics for each dataset."""
    out_dir = out_dir or new_scratch_path(spark, "health-stream")
    job = SourceHealthJob(BatchLog(spark, f"{out_dir}/tables"))
    _run_replay_stream(job, Tables.of(spark, data).granule_fetches, batches, out_dir)
    return job.figures()
