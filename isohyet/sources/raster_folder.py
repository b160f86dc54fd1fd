"""Query a directory of daily raster files by bounding box and date range, without a store or download log.

The variable and date are parsed from each path, so irrelevant files are pruned without being opened. Each matching
file is decoded once for all read requests and clipped to their combined bounds before any pixels reach Spark.
Spark's file reader keeps the full listing on the driver, so large directories are listed and read in tasks instead.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import is_in_days
from isohyet.functions.geo import EDGE_TOLERANCE, GLOBE, Box
from isohyet.functions.values import mask_nodata
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.spatial import join_sheets_to_candidate_boxes
from isohyet.schemas import VARIABLE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources.objects import ObjectFolder, list_data_files
from isohyet.sources.payloads import Decoder, clip, read_geotiff
from isohyet.sources.staging import decompress_payload
from isohyet.sources.tasks import Record, describe_error, map_records
from isohyet.sources.workspace import Folder, ScratchFolder

DEFAULT_LAYOUT = "{var_name}/**/*{year}?{month}?{day}*"

# Regex for each placeholder and wildcard in a layout template.
_LAYOUT_PATTERNS = {
    "{dataset_id}": "([^/]+?)",
    "{var_name}": "([^/]+?)",
    "{file_id}": "(-?[0-9]+)",
    "{year}": "([0-9]{4})",
    "{month}": "(0[1-9]|1[0-2])",
    "{day}": "([0-3][0-9])",
    "**/": "(?:[^/]+/)*",
    "*": "[^/]*?",
    "?": "[-._]?",
}

# Maximum block side (pixels) and minimum bucket size (degrees) for the spatial join of files to read requests.
BLOCK_PIXELS, _BUCKET_DEG = 256, 16.0

# Directories with more files than this are not listed on the driver.
MAX_DRIVER_FILES = 1000

_FILE_COLUMNS = ["path", "file_id", *VARIABLE_DAY_KEYS]

_BLOCKS_SCHEMA = """
    path STRING, file_id BIGINT, dataset_id STRING, var_name STRING, obs_date DATE, block_no INT, reason STRING,
    lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, dy DOUBLE, dx DOUBLE, sentinel FLOAT, pixels ARRAY<FLOAT>
"""


class FolderScan(NamedTuple):
    """Scan result: the decoded ``cells``, and the ``unreadable`` files with their path and failure reason."""

    cells: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class RasterFolder:
    """Reader for files under ``root`` whose relative path matches ``layout``. ``.gz`` files are decompressed.

    The layout must contain ``{year}``, ``{month}`` and ``{day}``. ``{dataset_id}``, ``{var_name}`` and the numeric
    ``{file_id}`` are optional, and default to the configured dataset, the configured variable and a hash of the path.
    ``*`` matches any part of a name, ``**/`` any number of directories, and ``?`` an optional dash, dot or underscore.
    """

    spark: SparkSession
    root: str
    layout: str = DEFAULT_LAYOUT
    decoder: Decoder = read_geotiff
    dataset_id: str = ""
    var_name: str = ""

    def __post_init__(self) -> None:
        if not all(
            placeholder in self.layout for placeholder in ("{year}", "{month}", "{day}")
        ):
            raise ValueError("a layout needs {year}, {month} and {day}")

    def read(
        self,
        variables: Sequence[str],
        first_day: date,
        final_day: date,
        bounds: Sequence[float] | None = None,
        nodata: float | None = None,
    ) -> FolderScan:
        """Read the pixels that overlap ``bounds`` (global by default) for the given variables and date range."""
        requests = self.spark.range(1).select(
            F.lit(self.dataset_id).alias("dataset_id"),
            F.explode(F.lit(sorted(set(variables))).cast("array<string>")).alias(
                "var_name"
            ),
            F.lit(first_day).alias("first_day"),
            F.lit(final_day).alias("final_day"),
            Box.fixed(bounds or GLOBE).as_struct().alias("box"),
            F.lit(nodata).cast("double").alias("nodata"),
        )
        scan = self.scan(requests)
        return scan._replace(cells=scan.cells.drop("n_reads"))

    def scan(self, requests: DataFrame) -> FolderScan:
        """Return one row per file and requested pixel, with the number of matching requests in ``n_reads``.

        Each request has a variable, ``first_day``, ``final_day`` and ``box``, and selects the overlapping pixels.
        NaN and the nodata value are treated as missing. If the variable's ``nodata`` is null, the file's own is used.
        """
        scratch = ScratchFolder(self.spark)
        valid_requests = requests.where(
            "first_day <= final_day AND box.west < box.east AND box.south < box.north"
        )
        request_counts = scratch.keep(
            valid_requests.groupBy(
                *VARIABLE_KEYS, "first_day", "final_day", "box", "nodata"
            ).count()
        )
        daily_bounds = scratch.keep(_get_daily_bounds(request_counts))
        blocks, empty_files = self._open_in_tasks(
            daily_bounds, scratch
        ) or self._open_with_spark(daily_bounds, scratch)
        failures = blocks.where("reason IS NOT NULL").select(*_FILE_COLUMNS, "reason")
        unreadable = failures.unionByName(
            empty_files.select(
                *_FILE_COLUMNS, F.lit("the file is empty").alias("reason")
            )
        )
        return FolderScan(
            _extract_requested_cells(
                blocks.where("pixels IS NOT NULL"), request_counts
            ),
            unreadable,
        )

    def _open_in_tasks(
        self, daily_bounds: DataFrame, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame] | None:
        """Read matching files in tasks and return (blocks, empty files), or None to fall back to Spark's reader."""
        try:
            folder = ObjectFolder(self.spark, self.root)
            folder.size("_SUCCESS")
        except (OSError, pa.ArrowException):
            # Only Spark has the connector or the credentials for this file system.
            return None
        listing, n_files = list_data_files(self.spark, folder, scratch)
        if n_files <= MAX_DRIVER_FILES:
            return None
        matched_files = listing.select(
            "size_bytes", *self._identity(F.col("path"))
        ).join(F.broadcast(daily_bounds), VARIABLE_DAY_KEYS)
        blocks = _decode(
            repartition_for_parallelism(matched_files.where("size_bytes > 0"), "path"),
            self.decoder,
            folder,
        )
        return scratch.keep(blocks), matched_files.where("size_bytes = 0")

    def _open_with_spark(
        self, daily_bounds: DataFrame, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Read matching files with Spark's ``binaryFile`` source and return (blocks, empty files)."""
        file_filter = _build_listing_filter(daily_bounds)
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(str(self.root))
        )
        # The predicate depends only on the path, so Spark pushes it down to the file listing.
        files = listing.select(
            "content", *self._identity(self._below_root("_metadata.file_path"))
        ).where(file_filter)
        blocks = scratch.keep(
            _decode(
                files.join(F.broadcast(daily_bounds), VARIABLE_DAY_KEYS), self.decoder
            )
        )

        # Spark's scan silently skips empty files, so recover them from the listing.
        paths = self.spark.createDataFrame(
            pa.table({"uri": pa.array(listing.inputFiles(), pa.string())})
        )
        matched_files = paths.select(*self._identity(self._below_root("uri"))).where(
            file_filter
        )
        return blocks, matched_files.join(blocks, "path", "left_anti")

    def _below_root(self, uri: str) -> Column:
        depth = len(re.findall("[^/]+", Folder(self.spark, self.root).uri))
        return F.url_decode(
            F.replace(
                F.regexp_replace(uri, f"^(?:[^/]+/+){{{depth}}}", ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )

    def _identity(self, path: Column) -> list[Column]:
        """Return the relative ``path`` and the columns parsed from it. The date is null if the layout doesn't match."""
        tokens = re.split(
            f"({'|'.join(map(re.escape, _LAYOUT_PATTERNS))})", self.layout
        )
        pattern = "".join(
            _LAYOUT_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        names = [
            token[1:-1]
            for token in tokens
            if token in _LAYOUT_PATTERNS and token.startswith("{")
        ]
        parsed = {
            name: F.regexp_extract(path, rf"^{pattern}\z", group)
            for group, name in enumerate(names, 1)
        }
        return [
            path.alias("path"),
            (
                parsed["file_id"].try_cast("bigint")
                if "file_id" in parsed
                else F.xxhash64(path)
            ).alias("file_id"),
            *(
                parsed.get(name, F.lit(getattr(self, name))).alias(name)
                for name in VARIABLE_KEYS
            ),
            F.concat_ws("-", parsed["year"], parsed["month"], parsed["day"])
            .try_cast("date")
            .alias("obs_date"),
        ]


def _get_daily_bounds(requests: DataFrame) -> DataFrame:
    """Return the bounding box of all requests per variable and day.

    The result size is bounded by the number of configured variables and calendar days.
    """
    aggs = Box.of("box").around().as_struct().alias("box"), F.max("nodata").alias(
        "nodata"
    )
    periods = repartition_for_parallelism(
        requests.groupBy(*VARIABLE_KEYS, "first_day", "final_day").agg(*aggs)
    )
    days = periods.withColumn(
        "obs_date", F.explode(F.sequence("first_day", "final_day"))
    )
    return days.groupBy(*VARIABLE_DAY_KEYS).agg(*aggs)


def _build_listing_filter(daily_bounds: DataFrame) -> Column:
    predicates = (
        (F.col("dataset_id") == dataset_id)
        & (F.col("var_name") == var_name)
        & is_in_days("obs_date", days)
        for dataset_id, var_name, days in daily_bounds.groupBy(*VARIABLE_KEYS)
        .agg(F.collect_list("obs_date"))
        .collect()
    )
    return reduce(or_, predicates, F.lit(False))


def _decode(
    files: DataFrame, decoder: Decoder, folder: ObjectFolder | None = None
) -> DataFrame:
    """Decode each file, clip it to its ``box`` and split the pixels into blocks.

    Each file first emits one metadata row, which includes a ``reason`` if the file is unreadable.
    Bytes are read from ``folder`` if given, otherwise from the ``content`` column.
    """

    def read_file(file: Record) -> Iterator[Record]:
        metadata = {name: file[name] for name in _FILE_COLUMNS}
        content = folder.get(file["path"]) if folder else file["content"]
        try:
            decoded = decoder(
                decompress_payload(content, file["path"].endswith(".gz")),
                [file["obs_date"]],
                file["nodata"],
            )
            windows = [
                window for window in clip(decoded, file["box"]) if "pixels" in window
            ]
        except Exception as error:
            # Decoders may be third-party code, so any exception must mark the file unreadable and not fail the scan.
            yield {**metadata, "reason": describe_error(error)}
            return
        yield metadata
        for window in windows:
            lats = window["lats"]
            lons = window["lons"]
            resolution = {"dy": decoded.dy, "dx": decoded.dx}
            values = window["pixels"].reshape(len(lats), len(lons))
            axis_slices = (
                [
                    slice(start, start + BLOCK_PIXELS)
                    for start in range(0, n, BLOCK_PIXELS)
                ]
                for n in values.shape
            )
            for block_no, (rows, columns) in enumerate(product(*axis_slices)):
                block = {
                    "lats": lats[rows],
                    "lons": lons[columns],
                    "pixels": values[rows, columns].ravel(),
                }
                yield {
                    **metadata,
                    **resolution,
                    **block,
                    "block_no": block_no,
                    "sentinel": decoded.sentinel,
                }

    return map_records(files, read_file, _BLOCKS_SCHEMA).withColumn(
        "block_id", F.xxhash64("path", "block_no")
    )


def _extract_requested_cells(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    # Force a sort-merge join to prevent a broadcast: pixel data is much larger in memory than on disk.
    matched_blocks = blocks.join(
        _count_reads_per_pixel(blocks, requests).hint("merge"), ["file_id", "block_id"]
    )
    pixels = matched_blocks.selectExpr(
        "*", "posexplode(counts) AS (position, n_reads)"
    ).where("n_reads > 0")
    coordinates = exprs(
        "lats[int(position DIV size(lons))] AS lat",
        "lons[position % size(lons)] AS lon",
    )
    value = mask_nodata(F.expr("pixels[position]")).alias("val")
    return pixels.select("file_id", *VARIABLE_DAY_KEYS, *coordinates, value, "n_reads")


def _count_reads_per_pixel(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return per-pixel request ``counts`` for each requested block.

    Uses a 2D difference array to avoid joining pixels to requests. Each request emits deltas at the four corners of
    its window, the deltas are partially aggregated before the shuffle, and a 2D prefix sum turns them into counts.
    """
    half_dy, half_dx = (
        f"{size_col} * {0.5 - EDGE_TOLERANCE}D" for size_col in ("dy", "dx")
    )
    edges = (
        f"lons[0] - {half_dx}",
        f"element_at(lats, -1) - {half_dy}",
        f"element_at(lons, -1) + {half_dx}",
        f"lats[0] + {half_dy}",
    )
    extent, bbox = Box(*exprs(*edges)), Box.of("box")
    headers = blocks.drop("pixels").withColumn("month", F.trunc("obs_date", "MM"))
    monthly_requests = requests.selectExpr(
        "*",
        "explode(sequence(trunc(first_day, 'MM'), final_day, INTERVAL 1 MONTH)) AS month",
    )
    # Force a sort-merge join: Spark's size estimate for the requests ignores the explode by month and bucket.
    candidates = join_sheets_to_candidate_boxes(
        headers,
        extent,
        "block_id",
        monthly_requests.hint("merge"),
        bbox,
        [*VARIABLE_KEYS, "month"],
        _BUCKET_DEG,
    )
    block_keys = ["file_id", "block_id", "n_rows", "n_cols"]
    windows = candidates.where(
        extent.overlaps(bbox) & F.expr("obs_date BETWEEN first_day AND final_day")
    ).selectExpr(
        "*",
        "size(lats) AS n_rows",
        "size(lons) AS n_cols",
        f"size(filter(lats, lat -> lat - {half_dy} >= box.north)) AS top",
        f"size(filter(lats, lat -> lat + {half_dy} > box.south)) AS bottom",
        f"size(filter(lons, lon -> lon + {half_dx} <= box.west)) AS left",
        f"size(filter(lons, lon -> lon - {half_dx} < box.east)) AS right",
    )
    corners_sql = "stack(4, top, left, count, top, right, -count, bottom, left, -count, bottom, right, count) AS (r, c, n)"
    deltas = (
        windows.selectExpr(*block_keys, corners_sql)
        .groupBy(*block_keys, "r", "c")
        .agg(F.sum("n").alias("n"))
    )
    block_deltas = deltas.groupBy(*block_keys).agg(
        *(F.collect_list(name).alias(name) for name in ("r", "c", "n"))
    )

    def compute_prefix_sums(block: Record) -> list[Record]:
        diff_array = np.zeros((block["n_rows"] + 1, block["n_cols"] + 1), np.int64)
        diff_array[block["r"], block["c"]] = block["n"]
        return [
            {
                **block,
                "counts": diff_array.cumsum(axis=0).cumsum(axis=1)[:-1, :-1].ravel(),
            }
        ]

    return map_records(
        block_deltas,
        compute_prefix_sums,
        "file_id BIGINT, block_id BIGINT, counts ARRAY<BIGINT>",
    )
