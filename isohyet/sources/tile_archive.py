"""Archive of GeoTIFF tiles and empty-tile markers, stored under deterministic keys and tracked in a listing table.

The listing is the source of truth. Files are written before they are listed, so an interrupted run
leaves only unlisted files, which the next run rewrites.
"""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isohyet import schemas
from isohyet.functions import exprs
from isohyet.functions.keys import MARKER_FOLDER, marker_key, tile_key
from isohyet.operators import archive, tiling
from isohyet.operators.layout import keep_max_by, repartition_for_parallelism
from isohyet.operators.settings import get_variable_lookup, get_dataset_settings
from isohyet.schemas import (
    GEOMETRY_COLUMNS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources import download, geotiff
from isohyet.sources.batches import Batch, BatchLog, Table
from isohyet.sources.objects import ObjectFolder, list_objects, write_documents
from isohyet.sources.tasks import Record, map_records

# Only markers are looked up by day.
_MARKER_DAY_EXPR = "try_cast(regexp_replace(right(object_key, 13), '(....)(..)(..)[.]json', '$1-$2-$3') AS DATE)"
LISTING = Table(
    "listing", f"{schemas.ARCHIVE_OBJECTS}, withdrawn BOOLEAN", day=_MARKER_DAY_EXPR
)

# Outcome per batch and tile: uploaded, empty, existing, missing, or error (with a ``message``).
OUTCOMES = Table(
    "outcomes",
    """
    dataset_id STRING, var_name STRING, obs_date DATE, tile_id STRING, outcome STRING,
    raster_id BIGINT, landed_at TIMESTAMP_NTZ, object_key STRING, size_bytes BIGINT, message STRING
    """,
    day="obs_date",
)

QUARANTINE = Table(
    "quarantine",
    "dataset_id STRING, var_name STRING, obs_date DATE, raster_id BIGINT, reason STRING",
)

# Files that each run requested from its origin, with the download outcome.
DOWNLOADS = Table("downloads", download.DOWNLOADS_SCHEMA)

# Days known to be missing from a complete monthly file. The file is not downloaded again for these days.
ABSENT_DAYS = Table(
    "absent_days", "dataset_id STRING, var_name STRING, obs_date DATE, file_id BIGINT"
)

# One summary per run and variable. Counts are in tiles, or in days when an entire day is missing or fails at the source.
RUNS = Table(
    "runs",
    """
    source STRING, dataset_id STRING, var_name STRING, first_day DATE, final_day DATE,
    n_uploaded BIGINT, n_existing BIGINT, n_empty BIGINT, n_missing BIGINT, n_errors BIGINT,
    messages ARRAY<STRING>, finished_at TIMESTAMP_NTZ, duration_s DOUBLE
    """,
)

_RASTER_SCHEMA = "west DOUBLE, north DOUBLE, px_deg DOUBLE, n_rows INT, n_cols INT, sentinel FLOAT, pixels ARRAY<FLOAT>"


class TileArchive:
    """Stores files under ``root/objects`` and tables under ``root/tables``, extending an optional base ``listing``."""

    def __init__(
        self, spark: SparkSession, root: str, listing: DataFrame | None = None
    ):
        self.spark = spark
        self.files = ObjectFolder(spark, f"{root}/objects")
        self.log = BatchLog(spark, f"{root}/tables")
        self._listing = listing

    def listing(self) -> DataFrame:
        """Return the archive's objects. A write by this library supersedes all earlier versions of the same key."""
        versions = self.log.read(LISTING, self._listing, replace_by=["object_key"])
        return versions.where("withdrawn IS NOT TRUE").drop("withdrawn", "batch")

    def cuts(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the tile extraction history: every uploaded or empty outcome, with its source raster."""
        return self.log.read(OUTCOMES, days=days).where(
            "outcome IN ('uploaded', 'empty')"
        )

    def tiles(self) -> DataFrame:
        """Return the latest extraction record for each tile."""
        return keep_max_by(self.cuts(), TILE_KEYS, ["batch"])

    def quarantine(self) -> DataFrame:
        return self.log.read(QUARANTINE).drop("batch").distinct()

    def runs(self) -> DataFrame:
        return self.log.read(RUNS)

    def upload(self, tiles: DataFrame, datasets: DataFrame, replace: bool) -> DataFrame:
        """Upload non-empty tiles and return every tile's outcome. Files are written when the result is evaluated.

        With ``replace``, the existing file of a now-empty tile is overwritten with the empty raster, so direct
        reads by key cannot return stale values. Files are never deleted. A tile with null pixels is reported as an
        error and may supply its own ``message``. Tiles with non-square pixels must supply ``px_height``.
        """
        outcome = (
            F.when(F.isnull("pixels"), "error")
            .when(tiling.is_empty(), "empty")
            .otherwise("uploaded")
        )
        settings = get_variable_lookup(datasets).select(
            *VARIABLE_KEYS, "product", "edition", "units"
        )
        classified = tiles.join(settings, VARIABLE_KEYS).withColumns(
            {"outcome": outcome, "object_key": tile_key()}
        )
        defaults = {
            "px_height": "px_deg",
            "message": "concat('raster ', raster_id, ' is broken')",
        }
        default_exprs = (
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in tiles.columns
        )
        upload_tasks = classified.selectExpr("*", *default_exprs).selectExpr(
            *TILE_KEYS,
            *GEOMETRY_COLUMNS,
            "px_height",
            "outcome",
            "object_key",
            "raster_id",
            "landed_at",
            "edition",
            "units",
            "sentinel",
            f"IF(outcome = 'uploaded' OR {replace}, pixels, NULL) AS pixels",
            "IF(outcome = 'error', message, NULL) AS message",
        )
        files = self.files

        def write_tile(tile: Record) -> Iterator[Record]:
            is_stale = (
                replace
                and tile["outcome"] == "empty"
                and files.size(tile["object_key"]) is not None
            )
            if tile["outcome"] == "uploaded" or is_stale:
                tile["size_bytes"] = files.put(tile["object_key"], _encode_tile(tile))
            yield {**tile, "pixels": None}

        return map_records(
            repartition_for_parallelism(upload_tasks, *TILE_KEYS),
            write_tile,
            OUTCOMES.schema,
        )

    def listing_changes(
        self,
        batch: Batch,
        datasets: DataFrame,
        replace: bool,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return new listing rows for a batch's outcomes. Changed markers are written when the result is evaluated.

        Pass the batch's ``days`` to avoid reading markers for other dates.
        """
        extracted = batch.appended(OUTCOMES).where("outcome IN ('uploaded', 'empty')")
        tile_entries = extracted.where(
            f"object_key IS NOT NULL AND (outcome = 'uploaded' OR {replace})"
        ).selectExpr(
            "object_key",
            "size_bytes",
            f"{schemas.UTC_NOW_SQL} AS modified_at",
            "outcome = 'empty' AS withdrawn",
        )
        listing = self.log.read(
            LISTING, self._listing, replace_by=["object_key"], days=days
        )
        marker_versions = archive.parse_marker_versions(listing, datasets).join(
            extracted, VARIABLE_DAY_KEYS, "left_semi"
        )
        listed = marker_versions.selectExpr(
            *VARIABLE_DAY_KEYS, "explode(tile_ids) AS tile_id", "'listed' AS outcome"
        )
        agg_exprs = (
            f"collect_set(tile_id) FILTER (WHERE outcome = '{name}') AS {name}"
            for name in ("listed", "empty", "uploaded")
        )
        merged = (
            extracted.select(*TILE_KEYS, "outcome")
            .unionByName(listed)
            .groupBy(*VARIABLE_DAY_KEYS)
            .agg(*exprs(*agg_exprs))
        )
        markers = merged.withColumn(
            "tile_ids",
            F.expr("sort_array(array_except(concat(listed, empty), uploaded))"),
        )
        marker_entries = self.write_markers(
            markers.where("tile_ids != sort_array(listed)"), datasets
        )
        return tile_entries.unionByName(marker_entries, allowMissingColumns=True)

    def write_markers(self, markers: DataFrame, datasets: DataFrame) -> DataFrame:
        """Return listing rows that, when evaluated, write a marker with the ``tile_ids`` of each variable and day."""
        with_settings = markers.join(
            get_dataset_settings(datasets, "product", "edition"), "dataset_id"
        )
        return write_documents(
            with_settings.select(
                marker_key().alias("object_key"),
                F.to_json("tile_ids").alias("json_text"),
            ),
            self.files,
        )

    def save_markers(self, markers: DataFrame, datasets: DataFrame) -> None:
        """Write markers and upsert their listing entries."""
        with self.log.batch() as batch:
            batch.append(
                {
                    LISTING: self.write_markers(markers, datasets).withColumn(
                        "withdrawn", F.lit(False)
                    )
                }
            )

    def compact(self) -> None:
        """Compact the listing's batches into one table and reduce the outcomes to the latest extraction per tile."""
        listing = self.log.read(LISTING, self._listing, replace_by=["object_key"])
        with self.log.batch() as batch:
            batch.replace({LISTING: listing, OUTCOMES: self.tiles()})

    def relist(self, datasets: DataFrame) -> None:
        """Rebuild the listing from the files under the root, e.g. to register tiles written by another tool."""
        folder_expr = (
            f"explode(array_append(vars.var_name, '{MARKER_FOLDER}')) AS folder"
        )
        prefixes = datasets.selectExpr("product", "edition", folder_expr).selectExpr(
            "concat_ws('/', product, edition, folder) AS prefix"
        )
        tombstones = (
            self.log.read(LISTING, replace_by=["object_key"])
            .where("withdrawn")
            .drop("batch")
        )
        active_objects = list_objects(prefixes, self.files).join(
            tombstones, "object_key", "left_anti"
        )
        with self.log.batch() as batch:
            batch.replace(
                {
                    LISTING: active_objects.unionByName(
                        tombstones, allowMissingColumns=True
                    )
                }
            )

    def rasters(self, datasets: DataFrame) -> DataFrame:
        """Read the published tiles as standard daily rasters, usable as input for building cells or cubes."""
        published = archive.scan_tiles(self.listing(), datasets).selectExpr(
            *TILE_KEYS,
            "object_key",
            "'uploaded' AS outcome",
            "xxhash64(object_key) AS raster_id",
            "modified_at AS landed_at",
        )
        return (
            self.read(published)
            .withColumnRenamed("sentinel", "nodata_tag")
            .to(StructType.fromDDL(schemas.DAY_RASTERS))
        )

    def read(self, outcomes: DataFrame) -> DataFrame:
        """Return each tile's outcome, with geometry, ``sentinel`` and ``pixels`` read from file for uploaded tiles."""
        files = self.files
        passthrough_columns = [*TILE_KEYS, "outcome", "raster_id", "landed_at"]

        def read_tile(tile: Record) -> Iterator[Record]:
            yield (
                {**tile, **_decode(files.get(tile["object_key"]))}
                if tile["outcome"] == "uploaded"
                else tile
            )

        schema = StructType(
            [
                *(OUTCOMES.schema[name] for name in passthrough_columns),
                *StructType.fromDDL(_RASTER_SCHEMA),
            ]
        )
        return map_records(
            repartition_for_parallelism(
                outcomes.select("object_key", *passthrough_columns), "object_key"
            ),
            read_tile,
            schema,
        )


def _encode_tile(tile: Record) -> bytes:
    values = tile["pixels"].reshape(tile["n_rows"], tile["n_cols"])
    tags = {
        "dataset": tile["dataset_id"],
        "edition": tile["edition"],
        "variable": tile["var_name"],
        "date": tile["obs_date"],
        "tile": tile["tile_id"],
        "units": tile["units"] or "",
    }
    return geotiff.encode(
        geotiff.Image(
            values,
            tile["west"],
            tile["north"],
            tile["px_deg"],
            tile["px_height"],
            tile["sentinel"],
        ),
        tags,
    )


def _decode(content: bytes) -> Record:
    image = geotiff.decode(content)
    geometry = dict(
        zip(GEOMETRY_COLUMNS, (image.west, image.north, image.dx, *image.values.shape))
    )
    return {**geometry, "sentinel": image.nodata, "pixels": image.values.ravel()}
