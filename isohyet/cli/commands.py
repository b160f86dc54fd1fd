"""CLI command implementations."""

import json
import sys
from argparse import Namespace
from dataclasses import fields, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.analytics.boxes import zone_series
from isohyet.analytics.sites import point_series
from isohyet.cli.arguments import build_query_arguments
from isohyet.functions import ColumnOrName
from isohyet.functions.geo import Box
from isohyet.jobs import feeds, routines
from isohyet.jobs.cube_sync import CubeLoader
from isohyet.jobs.forecast_files import decode_for_scenes, require_codes
from isohyet.jobs.ingest import ingest
from isohyet.jobs.scans import read_grid_source
from isohyet.jobs.summary import RunSummary
from isohyet.jobs.tile_sync import sync_tiles
from isohyet.operators import audit
from isohyet.operators.cubes import describe_blocks, filter_date_range
from isohyet.operators.fetches import MESSAGE_LIMIT
from isohyet.operators.normalize import union_daily_maps, standardize_cells
from isohyet.operators.settings import (
    explode_variables,
    find_config_errors,
    explode_settings,
)
from isohyet.plans import cubes as cube_plans
from isohyet.plans import downloads
from isohyet.plans import tiles as tile_plans
from isohyet.plans.request_table import to_requested_variables
from isohyet.plans.requests import (
    RequestError,
    RunRequest,
    restrict_datasets_to_request,
    select_datasets_to_audit,
    filter_by_request,
    select_scenes,
    select_variables,
)
from isohyet.queries import find_query
from isohyet.queries.audits import catalog_export, catalog_rollup
from isohyet.queries.tiles import verify_tiles
from isohyet.schemas import SERIES_KEYS
from isohyet.sources import grib
from isohyet.sources.batches import BatchLog
from isohyet.sources.cube_store import CubeStore
from isohyet.sources.documents import export_ledgers, import_ledgers
from isohyet.sources.download import HTTP_WORKERS, to_fetch_log, download
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.origins import Origin, RecordedOrigin
from isohyet.sources.payloads import read_geotiff
from isohyet.sources.raster_folder import RasterFolder
from isohyet.sources.results import result_location, save_result
from isohyet.sources.tables import Tables
from isohyet.sources.tile_archive import TileArchive
from isohyet.sources.workspace import Folder
from isohyet.streaming.fetches import LedgerUpdateJob, SourceHealthJob
from isohyet.streaming.hourly import DailyAggregationJob
from isohyet.streaming.landing import read_landing
from isohyet.streaming.rasters import CubeUpdateJob, TilePublishingJob, TriggerAlertJob

# Schema of the landing files for each streaming job.
STREAM_INPUTS = {
    "cubes": schemas.DAY_RASTERS,
    "tiles": schemas.DAY_RASTERS,
    "alerts": schemas.DAY_RASTERS,
    "daily": schemas.MIRROR_FIELDS,
    "ledgers": schemas.GRANULE_FETCHES,
    "health": schemas.GRANULE_FETCHES,
}

# Sources of daily and forecast files: the configured URLs, the URLs listed in ``origin_files``, the payloads recorded
# in that table, or none, when ``day_rasters`` and ``forecast_fields`` already contain all delivered data.
ORIGINS = {
    "web": lambda tables, workers: Origin(workers=workers),
    "listed": lambda tables, workers: Origin(tables.origin_files, workers),
    "recorded": lambda tables, workers: RecordedOrigin.of(tables, workers),
    "tables": lambda tables, workers: None,
}


class Commands:
    """One public method per CLI command. Each returns its exit code, or ``None`` on success."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark, self.options = spark, options
        self.root = options.store or f"{options.data}/store"
        self.tables = Tables(
            spark,
            options.data,
            **{name: spark.read.parquet(path) for name, path in options.tables},
        )
        self.request = RunRequest(
            **{
                f.name: getattr(options, f.name)
                for f in fields(RunRequest)
                if f.name in options
            }
        )

    def init(self) -> None:
        """Validate the JSON config and create the data folder from it. Existing tables are left unchanged."""
        read_json = (
            self.spark.read.option("multiLine", True).option("mode", "FAILFAST").json
        )
        self.tables.datasets = read_json(self.options.datasets_json, schemas.DATASETS)
        self.tables.scenes = read_json(self.options.scenes_json, schemas.SCENES)
        if self.options.codes_json:
            self.tables.grib_codes = read_json(
                self.options.codes_json, schemas.GRIB_CODES
            )
        config_errors = find_config_errors(self.tables.datasets, self.tables.scenes)
        if error_rows := config_errors.orderBy("mistake").take(MESSAGE_LIMIT):
            raise RequestError("; ".join(row.mistake for row in error_rows))
        _print_json({"created": self.tables.create_missing()})

    def datasets(self) -> None:
        """List the configured datasets."""
        columns = [
            "dataset_id",
            "edition",
            "source_kind",
            "start_date",
            "end_date",
            "vars.var_name AS variables",
            "description",
        ]
        self._show("datasets", self.tables.datasets.selectExpr(*columns), "dataset_id")

    def scenes(self) -> None:
        """List the scenes."""
        self._show("scenes", self.tables.scenes, "scene_num", "scene")

    def plan(self) -> None:
        """Show what a run would do, without fetching or changing anything."""
        feed = self._feed()
        requested_variables = to_requested_variables(self.request, self.tables.datasets)
        if self.options.format == "tiles":
            self._show(
                "plan",
                tile_plans.plan_runs(
                    requested_variables, self.tables.datasets, self._archive.listing()
                ),
            )
            return
        period = (
            F.lit(feed.source.period)
            if isinstance(feed, feeds.AdapterFeed | feeds.GridFeed)
            else None
        )
        series = explode_settings(
            self._scenes_to_run().select("scene"), requested_variables
        )
        ledgers = cube_plans.get_days_to_skip(self._store.ledgers(), self.request)
        self._show("plan", cube_plans.plan_runs(series, ledgers, period), "scene")
        self._show(
            "unserved",
            cube_plans.find_unsupported_variables(requested_variables),
            "var_name",
        )

    def run(self) -> int:
        """Load all pending data in the date range, into cubes or as tiles."""
        if self.options.format == "tiles":
            return _report(
                sync_tiles(
                    self._archive, self._feed(), self.tables.datasets, self.request
                ).summary()
            )
        return self._after_load(
            _report(self._loader(self._scenes_to_run()).run(self.request).summary())
        )

    def refresh(self) -> int:
        """Run the scheduled daily update of the existing cubes."""
        result = routines.refresh(
            self._loader(self.tables.scenes), self.request, self.options.look_back
        )
        return self._after_load(_report(result.summary()))

    def backfill(self) -> int:
        """Backfill the existing cubes year by year, oldest first."""
        yearly_results = routines.backfill(
            self._loader(self.tables.scenes), self.request, self.options.name
        )
        self._show("backfill", yearly_results, "scene", "run_year")
        return self._after_load(int(not yearly_results.where("n_failed > 0").isEmpty()))

    def repair(self) -> int:
        """Load the days flagged by an audit, then rerun the audit."""
        results = routines.repair(
            self._loader(self.tables.scenes), self.request, self.options.backfill_empty
        )
        self._show("repair", results, *SERIES_KEYS)
        return self._after_load(int(not results.where("n_failed > 0").isEmpty()))

    def verify(self) -> None:
        """Audit coverage, and list the requests that would repair it."""
        datasets = select_datasets_to_audit(self.request, self.tables.datasets)
        request = self.request
        self._check_names()
        if self.options.format == "tiles":
            self._show(
                "verify",
                verify_tiles(self.spark, self._current(), request),
                "dataset_id",
                "var_name",
            )
            return
        requested_scenes = select_scenes(request, self.tables.scenes).select("scene")
        cubes = (
            explode_settings(requested_scenes, datasets.select("dataset_id"))
            if request.scenes
            else None
        )
        for name, check in (
            ("verify", audit.audit_series),
            ("repair_requests", audit.repair_requests),
        ):
            self._show(
                name,
                filter_by_request(
                    check(self._store.ledgers(), datasets, request.as_of, cubes),
                    request,
                ),
                *SERIES_KEYS,
            )

    def catalog(self) -> None:
        """Summarize coverage per dataset and variable."""
        self._check_names()
        self._show(
            "catalog",
            filter_by_request(
                catalog_rollup(self.spark, self._current(), self.request), self.request
            ),
            "dataset_id",
            "var_name",
        )
        if self.options.export:
            catalog_export(
                self.spark, self._current(), self.request.as_of, self.options.export
            )

    def runs(self) -> None:
        """List the summaries of past runs, newest first."""
        history = (
            self._archive.runs()
            if self.options.format == "tiles"
            else self._store.runs()
        )
        self._show("runs", filter_by_request(history, self.request), F.desc("batch"))

    def ledgers(self) -> None:
        """Export the ledgers as one JSON document per series, or import and merge such documents."""
        folder = ObjectFolder(self.spark, self.options.folder)
        if self.options.direction == "export":
            _print_json(
                {
                    "documents": export_ledgers(
                        self._store.ledgers(), self.tables.datasets, folder
                    )
                }
            )
        else:
            self._store.record(import_ledgers(self.tables.datasets, folder))

    def download(self) -> int:
        """Download all pending files for the existing cubes or the requested scenes."""
        manifest = downloads.build_download_manifest(
            *self._backlog_inputs(), self.options.queue_url
        )
        fetched = download(manifest, self._downloads, workers=self.options.workers)
        outcomes = save_result(fetched, "download_outcomes", self.root)
        self._show(
            "download",
            outcomes.groupBy("dataset_id", "outcome").count(),
            "dataset_id",
            "outcome",
        )
        if self.options.queue_url:
            save_result(
                to_fetch_log(outcomes, manifest, self._downloads),
                "granule_fetches",
                self.root,
            )
            _print_json(
                {
                    "granule_fetches": result_location(
                        self.spark, "granule_fetches", self.root
                    )
                }
            )
        return int(not outcomes.where("outcome = 'error'").isEmpty())

    def decode(self) -> int:
        """Decode the downloaded monthly forecast files into a table of forecast fields, if all are readable."""
        datasets, *other_inputs = self._backlog_inputs()
        codes = self.tables.grib_codes
        require_codes(explode_variables(datasets), codes)
        files = downloads.forecast_files(datasets, *other_inputs)
        decoder = self.options.decoder or grib.read_messages
        decoded = decode_for_scenes(
            files,
            self._downloads,
            datasets,
            codes,
            self.tables.scenes,
            self.root,
            decoder,
        )
        # Loads treat data absent from this table as missing at the source, so never write a partial result.
        if not decoded.failures.isEmpty():
            self._show("decode_failures", decoded.failures, "object_key")
            return 1
        save_result(decoded.rows.drop("object_key"), "forecast_fields", self.root)
        _print_json(
            {
                "forecast_fields": result_location(
                    self.spark, "forecast_fields", self.root
                )
            }
        )
        return 0

    def ingest(self) -> int:
        """Ingest the files stored in the download log into the cubes."""
        tables = self.tables
        quarantined = ingest(
            self._store,
            tables.granule_fetches,
            tables.datasets,
            tables.scenes,
            self.options.source_kind,
            self.request.as_of,
            self.options.decoder,
        )
        self._show("quarantine", quarantined, "origin_id")
        return int(not quarantined.isEmpty())

    def put(self) -> None:
        """Upsert daily maps from other tools into one series of an existing cube, normalizing their column names."""
        series = self._one_series()
        (nodata,) = (
            filter_by_request(self.tables.datasets, self.request)
            .select("nodata")
            .first()
        )
        bounds = self._scenes_to_run().select(*Box._fields).first()
        daily_maps = {
            day: standardize_cells(
                self.spark.read.parquet(path), self.options.px_deg, bounds, nodata
            )
            for day, path in self.options.maps
        }
        try:
            self._store.upsert(union_daily_maps(daily_maps).withColumns(series))
        except ValueError as error:
            raise RequestError(str(error)) from error

    def compact(self) -> None:
        """Merge recent loads into the affected blocks, and list the superseded folders."""
        for folder in self._store.compact():
            _print_json({"replaced": folder})

    def rechunk(self) -> None:
        """Rewrite the whole store in blocks optimized for long point series, and compact the tile listing."""
        self._archive.compact()
        self._show(
            "blocks",
            describe_blocks(self._store.rechunk(dict(self.options.block))),
            *SERIES_KEYS,
        )

    def relist(self) -> None:
        """Rebuild the tile archive's listing from its files."""
        self._archive.relist(self.tables.datasets)
        _print_json({"objects": self._archive.listing().count()})

    def series(self) -> None:
        """Print one variable's time series at the cell nearest a point, or for all cells in a bounding box."""
        request = self.request
        options = self.options
        store = self._store
        period = {
            name: F.lit(getattr(request, name)).cast("date")
            for name in ("first_day", "final_day")
        }
        requested_series = (
            self.spark.range(1).toDF("site_id").withColumns(self._one_series() | period)
        )
        if request.bbox:
            zone = requested_series.withColumn(
                "box", Box.fixed(request.bbox).as_struct()
            )
            history = zone_series(zone, store.grids(), store)
        elif None in (options.lat, options.lon):
            raise RequestError("give --lat and --lon, or --bbox")
        else:
            site = requested_series.withColumns(
                {"lat": F.lit(options.lat), "lon": F.lit(options.lon)}
            )
            history = point_series(site, store.grids(), store)
        self._show("series", history.drop("site_id"), "obs_date")

    def scan(self) -> int:
        """Print pixels from a plain folder of daily raster files for the requested variables, dates and bounding box."""
        request, options = self.request, self.options
        if not (request.variables and request.first_day):
            raise RequestError("name the variables and a start")
        try:
            decoder = options.decoder or read_geotiff
            folder = RasterFolder(
                self.spark,
                options.folder,
                options.layout,
                decoder,
                var_name=request.variables[0],
            )
        except ValueError as error:
            raise RequestError(str(error)) from error
        date_range = request.first_day, request.final_day or request.as_of
        dataset_folder = replace(folder, dataset_id=request.dataset_id or "")
        cells, unreadable = dataset_folder.read(
            request.variables, *date_range, request.bbox, options.nodata
        )
        self._show("scan", cells, "var_name", "obs_date", F.desc("lat"), "lon")
        self._show("unreadable_files", unreadable, "path")
        return int(not unreadable.isEmpty())

    def peek(self) -> None:
        """Preview a registered grid source for the requested variables, dates and bounding box, without loading it."""
        samples = read_grid_source(
            self.options.name, self.request, self.tables.datasets
        )
        self._show("peek", samples, "var_name", "valid_time", F.desc("lat"), "lon")

    def stream(self) -> None:
        """Run a streaming job on a landing folder, resuming from its last checkpoint."""
        name, tables = self.options.job, self.tables
        batch_log = BatchLog(self.spark, f"{self.root}/streams/{name}")
        job = {
            "cubes": lambda: CubeUpdateJob(
                self._store, tables.datasets, tables.scenes, self.options.compact_after
            ),
            "tiles": lambda: TilePublishingJob(self._archive, tables.datasets),
            "alerts": lambda: TriggerAlertJob(batch_log, tables.datasets, tables.sites),
            "daily": lambda: DailyAggregationJob(batch_log, tables.datasets),
            "ledgers": lambda: LedgerUpdateJob(self._store),
            "health": lambda: SourceHealthJob(batch_log),
        }[name]()
        input_stream = read_landing(
            self.spark, self.options.landing, STREAM_INPUTS[name]
        )
        job.start(
            input_stream, f"{self.root}/progress/{name}", self.options.interval
        ).awaitTermination()

    def query(self) -> None:
        """Run a named query on the current state of the store, for the requested dataset, variables, scenes and dates."""
        self._check_names()
        query = find_query(self.options.name)
        request = replace(self.request, from_start=True)
        tables = self._current()
        if "sites.parquet" in Folder(self.spark, tables.folder).names():
            tables.sites = filter_by_request(tables.sites, request)
        arguments = build_query_arguments(query, request, dict(self.options.settings))
        result = filter_by_request(query(self.spark, tables, **arguments), request)
        if "obs_date" in result.columns:
            result = filter_date_range(result, request.first_day, request.final_day)
        self._show(self.options.name, result)

    @cached_property
    def _store(self) -> CubeStore:
        return CubeStore.over(self.tables, f"{self.root}/cubes")

    @cached_property
    def _archive(self) -> TileArchive:
        return TileArchive(
            self.spark, f"{self.root}/tiles", self.tables.archive_objects
        )

    @cached_property
    def _downloads(self) -> ObjectFolder:
        return ObjectFolder(self.spark, f"{self.root}/downloads")

    def _current(self) -> Tables:
        current_tables = self._store.as_tables(self.tables)
        current_tables.archive_objects = self._archive.listing()
        return current_tables

    def _backlog_inputs(self) -> tuple:
        """Return download plan inputs for the requested variables and dates, over the selected scenes or existing cubes."""
        self._check_names()
        datasets = restrict_datasets_to_request(self.tables.datasets, self.request)
        scenes = self.tables.scenes
        cubes = self._store.grids()
        if self.request.scenes or self.options.all_scenes:
            scenes = self._scenes_to_run()
            cubes = explode_settings(
                scenes.select("scene"), datasets.select("dataset_id")
            )
        return datasets, scenes, cubes, self._store.ledgers(), self.request.as_of

    def _after_load(self, exit_code: int) -> int:
        """Compact the store if compaction is due, and return the load's exit code."""
        for folder in self._store.compact_if_due(self.options.compact_after):
            _print_json({"replaced": folder})
        return exit_code

    def _check_names(self) -> None:
        select_variables(
            RunRequest(
                self.request.as_of, self.request.dataset_id, self.request.variables
            ),
            self.tables.datasets,
        )
        select_scenes(self.request, self.tables.scenes)

    def _one_series(self) -> dict[str, Column]:
        request = self.request
        if not (
            request.dataset_id and len(request.variables) == len(request.scenes) == 1
        ):
            raise RequestError("name one dataset, one variable and one scene")
        self._check_names()
        return dict(
            zip(
                SERIES_KEYS,
                map(F.lit, (request.dataset_id, *request.scenes, *request.variables)),
            )
        )

    def _scenes_to_run(self) -> DataFrame:
        if not (self.request.scenes or self.options.all_scenes):
            raise RequestError("name a scene with --scene, or pass --all-scenes")
        return select_scenes(self.request, self.tables.scenes)

    def _loader(self, scenes: DataFrame) -> CubeLoader:
        return CubeLoader(self._store, self._feed(), self.tables.datasets, scenes)

    def _feed(self) -> feeds.Feed:
        origin = ORIGINS[self.options.origin](
            self.tables, self.request.workers or HTTP_WORKERS
        )
        if origin and self.options.retry_wait is not None:
            origin = replace(
                origin, retries=origin.retries.waiting(self.options.retry_wait)
            )
        return feeds.feed_for(self.request, self.tables, origin, self.options.decoder)

    def _show(self, name: str, result: DataFrame, *order_by: ColumnOrName) -> None:
        if self.options.save:
            result = save_result(result, name, self.options.save)
        rows = (result.orderBy(*order_by) if order_by else result).take(
            self.options.show + 1
        )
        for row in rows[: self.options.show]:
            _print_json(row.asDict(recursive=True))
        if len(rows) > self.options.show:
            print("isohyet: there are more rows; use --show or --save", file=sys.stderr)


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str, ensure_ascii=False))


def _report(summary: RunSummary) -> int:
    _print_json({**summary.counts, "messages": summary.messages})
    return summary.exit_code
