"""Feeds that download their files during the run: daily GeoTIFFs and monthly GRIB2 forecasts.

A date is marked missing only when the origin confirms it, with a 404 or a complete file that lacks the date.
Dates whose file fails to download or decode are errors, and dates with no matching file are not attempted. Both
stay pending. Slices and tiles are planned first, so only the files needed for pending work are requested.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import day_range
from isohyet.functions.geo import Box
from isohyet.jobs.feeds.base import (
    Demand,
    Feed,
    SliceDelivery,
    TileDelivery,
    existing_tile_outcomes,
)
from isohyet.jobs.feeds.fields import FORECAST_FEEDS, ForecastFeed, deliver_tiles
from isohyet.operators import cubes, tiling
from isohyet.operators.layout import keep_max_by, repartition_for_parallelism
from isohyet.operators.rasters import (
    explode_to_cells,
    prepare_cells_for_write,
    pixel_count,
)
from isohyet.operators.settings import get_dataset_settings
from isohyet.plans.downloads import build_file_manifest, select_file_per_slice
from isohyet.schemas import (
    FORECAST_FIELD_KEYS,
    SERIES_KEYS,
    SLICE_KEYS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources import grib
from isohyet.sources.origins import Origin
from isohyet.sources.payloads import (
    DECODED_SCHEMA,
    DailyMaps,
    Decoder,
    to_image,
    clip,
    cut_tile,
    read_geotiff,
)
from isohyet.sources.staging import decompress_payload
from isohyet.sources.tasks import Record, describe_error, map_records
from isohyet.sources.tile_archive import ABSENT_DAYS, DOWNLOADS

_CUT_TILES_SCHEMA = """
    dataset_id STRING, var_name STRING, obs_date DATE, tile_id STRING, raster_id BIGINT, landed_at TIMESTAMP_NTZ,
    west DOUBLE, north DOUBLE, px_deg DOUBLE, px_height DOUBLE, n_rows INT, n_cols INT,
    sentinel FLOAT, pixels ARRAY<FLOAT>, message STRING
"""
_FILE_DAY_KEYS = [*VARIABLE_DAY_KEYS, "file_id"]
_FILE_VARIABLE_KEYS = ["object_key", *VARIABLE_KEYS]


@dataclass(frozen=True)
class FileFeed(Feed):
    """Base feed that downloads each required file once and shares it across the variables and scenes that need it."""

    origin: Origin
    names_missing_days = True

    @abstractmethod
    def read(
        self, demand: Demand, downloaded: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        """Decode the files of the ``downloaded`` slices.

        Each returned slice has the columns ``error`` (its file's error), ``is_absent`` (the file lacks its date)
        and ``fits`` (its cells match the cube's axes).
        """

    def slices(
        self, demand: Demand, pending_series: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        pending = demand.scratch.keep(
            select_file_per_slice(self._files(demand), pending_series)
        )
        attempted = _with_outcomes(pending, self._fetch(demand, pending))
        delivery = self.read(demand, attempted.where("outcome = 'ok'"), grids)
        reason_sql = """CASE WHEN outcome != 'ok' THEN error_text
                         WHEN error IS NOT NULL THEN error
                         WHEN (is_absent OR fits) IS NOT TRUE THEN 'its cells do not match the axes of the cube' END"""
        slices = (
            attempted.join(delivery.slices, SLICE_KEYS, "left")
            .withColumn("reason", F.expr(reason_sql))
            .selectExpr(
                *SLICE_KEYS,
                "IF(reason IS NOT NULL, 'failed', IF(outcome = 'missing' OR is_absent, 'missing', 'written')) AS outcome",
                "file_id AS origin_id",
                "NULL AS landed_at",
                "concat(url, ': ', reason) AS message",
            )
        )
        return delivery._replace(slices=slices)

    def _files(self, demand: Demand) -> DataFrame:
        return self.origin.files(
            demand.selection.variables, demand.first_day, demand.final_day
        )

    def _tile_files(self, demand: Demand) -> DataFrame:
        """Pair each requested tile with every overlapping file listed for its date."""
        files = self._files(demand).join(
            get_dataset_settings(demand.selection.datasets, "tile_size"), "dataset_id"
        )
        file_days = files.withColumn(
            "obs_date", F.explode(day_range("first_day", "final_day"))
        )
        tiles = demand.tiles_within(
            demand.selection.within_range(file_days), Box.of("extent")
        )
        return tiles.select(
            *TILE_KEYS, *tiling.CORNER_COLUMNS, "tile_size", "file_id", "url"
        )

    def _fetch(self, demand: Demand, pending: DataFrame) -> DataFrame:
        """Download the files referenced by ``pending`` and return each file's ``object_key`` and ``outcome``."""
        manifest = build_file_manifest(pending, F.lit(self.name))
        downloads = demand.downloads
        return demand.scratch.keep(
            self.origin.fetch(manifest, downloads.files(), downloads.earlier())
        )


def _with_outcomes(pending: DataFrame, fetch_results: DataFrame) -> DataFrame:
    return pending.join(
        fetch_results.select("file_id", "object_key", "outcome", "error_text"),
        "file_id",
    )


@dataclass(frozen=True)
class GeoTiffFeed(FileFeed):
    """Feed for daily GeoTIFFs, clipped to each scene by pixel footprint. Set ``decoder`` to read other formats."""

    decoder: Decoder = read_geotiff
    name = "daily_files"

    @property
    def problem(self) -> str:
        return f"IF(url_template IS NULL AND {self.origin.listing is None}, 'no url_template is configured', NULL)"

    def read(
        self, demand: Demand, downloaded: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        decode = self._file_decoder(demand)

        def clip_to_scenes(file: Record) -> Iterator[Record]:
            metadata = {name: file[name] for name in VARIABLE_DAY_KEYS} | {
                "origin_id": file["file_id"]
            }
            try:
                image = decode(file)
            except Exception as error:
                yield from (
                    {**metadata, **crop, "reason": describe_error(error)}
                    for crop in file["crops"]
                )
            else:
                yield from (
                    {**metadata, **crop, **window}
                    for crop in file["crops"]
                    for window in clip(image, crop["box"])
                )

        crops = F.expr("collect_list(struct(scene, box)) AS crops")
        files = self._configured(
            demand, downloaded.groupBy(*_FILE_DAY_KEYS, "object_key").agg(crops)
        )
        windows, n_pixels = demand.scratch.keep_measured(
            map_records(files, clip_to_scenes, DECODED_SCHEMA), pixel_count()
        )
        new_axes = cubes.get_first_axes(demand.without_cube(windows, grids), "obs_date")
        aligned = cubes.align_to_axes(windows, grids, new_axes)
        slices = aligned.selectExpr(
            *SLICE_KEYS, "reason AS error", "false AS is_absent", "fits"
        )
        return SliceDelivery(
            slices, prepare_cells_for_write(aligned.where("fits"), n_pixels), new_axes
        )

    def tiles(self, demand: Demand, tile_states: DataFrame) -> TileDelivery:
        """Extract each tile at full size from the overlapping file with the highest ``file_id``.

        Tiles are extracted in the same task that decodes the file.
        """
        decode = self._file_decoder(demand)

        def extract_tiles(file: Record) -> Iterator[Record]:
            metadata = {name: file[name] for name in VARIABLE_DAY_KEYS} | {
                "raster_id": file["file_id"]
            }
            try:
                image = to_image(decode(file), file["obs_date"])
            except Exception as error:
                image, metadata["message"] = (
                    None,
                    f"{file['url']}: {describe_error(error)}",
                )
            for tile in file["tiles"]:
                raster = (
                    cut_tile(
                        image, tile["tile_south"], tile["tile_west"], tile["tile_size"]
                    )
                    if image
                    else {}
                )
                yield {**metadata, **tile, **raster}

        tile_files = keep_max_by(self._tile_files(demand), TILE_KEYS, ["file_id"])
        tiles_with_state = demand.scratch.keep(
            tile_files.join(tile_states, TILE_KEYS, "left")
        )
        fetch_results = self._fetch(demand, tiles_with_state.where("state IS NULL"))
        attempted = _with_outcomes(
            tiles_with_state.where("state IS NULL"), fetch_results
        )
        raster_id_sql = "file_id AS raster_id"
        tiles = F.collect_list(
            F.struct("tile_id", *tiling.CORNER_COLUMNS, "tile_size")
        ).alias("tiles")
        files = (
            attempted.where("outcome = 'ok'")
            .groupBy(*_FILE_DAY_KEYS, "object_key", "url")
            .agg(tiles)
        )
        message_sql = "concat(url, ': ', error_text) AS message"
        unavailable = attempted.where("outcome != 'ok'").selectExpr(
            *TILE_KEYS, "outcome", raster_id_sql, message_sql
        )
        skipped = unavailable.unionByName(
            existing_tile_outcomes(tiles_with_state, raster_id_sql),
            allowMissingColumns=True,
        )
        return TileDelivery(
            map_records(
                self._configured(demand, files), extract_tiles, _CUT_TILES_SCHEMA
            ),
            skipped,
            {DOWNLOADS: fetch_results},
        )

    def _file_decoder(self, demand: Demand) -> Callable[[Record], DailyMaps]:
        """Return a function that runs on executors to decode the downloaded file for a row from ``_configured``."""
        folder = demand.downloads.files()
        decoder = self.decoder

        def decode(file: Record) -> DailyMaps:
            return decoder(
                decompress_payload(folder.get(file["object_key"]), file["gzipped"]),
                [file["obs_date"]],
                file["nodata"],
            )

        return decode

    @staticmethod
    def _configured(demand: Demand, files: DataFrame) -> DataFrame:
        return repartition_for_parallelism(
            files.join(demand.selection.settings("gzipped", "nodata"), VARIABLE_KEYS),
            "file_id",
        )


@dataclass(frozen=True, kw_only=True)
class GribFeed(FileFeed):
    """Feed for monthly GRIB2 files. ``name`` is the source kind (analysis or reforecast); ``codes`` identifies fields.

    Set ``decoder`` to read other packings or formats. ``px_deg`` overrides the source kind's default tile pixel size.
    """

    name: str
    codes: DataFrame
    decoder: grib.Decoder = grib.read_messages
    px_deg: float | None = None

    @property
    def problem(self) -> str:
        missing_url_sql = f"base_url IS NULL AND {self.origin.listing is None}"
        return f"coalesce({ForecastFeed.problem}, IF({missing_url_sql}, 'no base_url is configured', NULL))"

    def read(
        self, demand: Demand, downloaded: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        forecast_feed = FORECAST_FEEDS[self.name]
        decoded = self._decode(demand, downloaded)
        messages = self._messages(demand, decoded)
        file_series_keys = ["object_key", *SERIES_KEYS]

        pending = downloaded.selectExpr(
            "object_key", *SLICE_KEYS, "file_id AS origin_id"
        )
        windows = messages.join(pending.drop("obs_date").distinct(), file_series_keys)
        new_axes = cubes.get_first_axes(
            demand.without_cube(windows, grids), "cycle_time"
        )
        aligned = cubes.align_to_axes(windows, grids, new_axes)
        samples = explode_to_cells(
            aligned.where("fits"),
            [*SERIES_KEYS, "origin_id", "cycle_time", "step_hours"],
        )
        daily_means = forecast_feed.daily_means(
            windows, samples, [*SERIES_KEYS, "origin_id"]
        )
        pending_means = daily_means.join(
            pending, [*SLICE_KEYS, "origin_id"], "left_semi"
        )

        available_days = forecast_feed.days(
            messages.where("scene IS NULL"), _FILE_VARIABLE_KEYS
        ).withColumn("sent", F.lit(True))
        slices = (
            self._with_errors(demand, pending, decoded)
            .join(available_days, [*_FILE_VARIABLE_KEYS, "obs_date"], "left")
            .join(
                aligned.groupBy(*file_series_keys).agg(
                    F.bool_and("fits").alias("fits")
                ),
                file_series_keys,
                "left",
            )
        )
        return SliceDelivery(
            slices.selectExpr(
                *SLICE_KEYS, "error", "sent IS NULL AS is_absent", "fits"
            ),
            pending_means,
            new_axes,
        )

    def tiles(self, demand: Demand, tile_states: DataFrame) -> TileDelivery:
        """Download and crop files for pending tiles only, skipping dates that a file is known to lack."""
        forecast_feed = FORECAST_FEEDS[self.name]
        px_deg = self.px_deg or forecast_feed.px_deg
        known_absent_days = demand.absent_days.selectExpr(
            *_FILE_DAY_KEYS, "true AS lacks_day"
        )
        tile_files = (
            self._tile_files(demand)
            .join(known_absent_days, _FILE_DAY_KEYS, "left")
            .distinct()
        )
        tiles_with_state = demand.scratch.keep(
            tile_files.join(tile_states, TILE_KEYS, "left")
        )
        pending = tiles_with_state.where("state IS NULL AND lacks_day IS NULL")
        fetch_results = self._fetch(demand, pending)
        attempted = _with_outcomes(pending, fetch_results)

        # Crop each file once per variable, using the variable name as the crop's scene name.
        crop_cols = F.col("var_name").alias("scene"), tiling.tile_box().around().grown(
            px_deg
        ).as_struct().alias("box")
        decoded = self._decode(
            demand,
            attempted.where("outcome = 'ok'")
            .groupBy(*_FILE_VARIABLE_KEYS)
            .agg(*crop_cols),
        )
        messages = self._messages(demand, decoded).join(
            fetch_results.select("object_key", "file_id"), "object_key"
        )
        windows = messages.where("scene = var_name")
        group_keys = [*VARIABLE_KEYS, "file_id"]
        daily_means = forecast_feed.daily_means(
            windows,
            explode_to_cells(windows, [*group_keys, "cycle_time", "step_hours"]),
            group_keys,
        )

        available_days = forecast_feed.days(
            messages.where("scene IS NULL"), group_keys
        ).withColumn("sent", F.lit(True))
        attempt_results = (
            self._with_errors(demand, attempted, decoded)
            .join(available_days, _FILE_DAY_KEYS, "left")
            .selectExpr(
                "*",
                "concat(url, ': ', IF(outcome = 'ok', error, error_text)) AS message",
            )
        )
        skipped = tiles_with_state.where("state IS NULL AND lacks_day")
        tile_results = demand.scratch.keep(
            attempt_results.unionByName(skipped, allowMissingColumns=True)
        )
        new_absent_days = (
            tile_results.where("outcome = 'ok' AND message IS NULL AND sent IS NULL")
            .select(*_FILE_DAY_KEYS)
            .distinct()
        )
        cells, tiles = (
            df.withColumnRenamed("file_id", "origin_id")
            for df in (daily_means, tile_results)
        )
        delivery = deliver_tiles(
            cells,
            tiles,
            existing_tile_outcomes(tiles_with_state).distinct(),
            px_deg,
            demand,
        )
        return delivery._replace(
            records={DOWNLOADS: fetch_results, ABSENT_DAYS: new_absent_days}
        )

    @staticmethod
    def _messages(demand: Demand, decoded: DataFrame) -> DataFrame:
        fields = demand.selection.settings("source_file", "file_field")
        return grib.drop_failed_files(decoded).join(fields, FORECAST_FIELD_KEYS)

    def _with_errors(
        self, demand: Demand, df: DataFrame, decoded: DataFrame
    ) -> DataFrame:
        """Add an ``error`` column that is set when the row's file is unreadable or lacks the row's variable."""
        available_fields = (
            self._messages(demand, decoded)
            .selectExpr(*_FILE_VARIABLE_KEYS, "true AS has_field")
            .distinct()
        )
        decode_errors = decoded.select("object_key", "error").dropna()
        joined = df.join(decode_errors, "object_key", "left").join(
            available_fields, _FILE_VARIABLE_KEYS, "left"
        )
        return joined.withColumn(
            "error",
            F.expr("coalesce(error, IF(has_field, NULL, 'the file lacks the field'))"),
        )

    def _decode(self, demand: Demand, downloaded: DataFrame) -> DataFrame:
        source_file_keys = ["dataset_id", "source_file"]
        with_source_file = downloaded.join(
            demand.selection.settings("source_file"), VARIABLE_KEYS
        )
        files = with_source_file.groupBy("object_key", *source_file_keys).agg(
            F.expr("collect_set(struct(scene, box)) AS crops")
        )
        files_with_codes = files.join(
            grib.get_required_codes(self.codes, demand.selection.variables),
            source_file_keys,
            "left",
        )
        last_step = FORECAST_FEEDS[self.name].last_step
        return demand.scratch.keep(
            grib.decode_files(
                files_with_codes, demand.downloads.files(), last_step, self.decoder
            )
        )
