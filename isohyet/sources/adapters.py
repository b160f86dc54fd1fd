"""User-defined sources.

A source defines how days are batched into granules and converts one granule into daily rasters (sheets). Spark does
the rest: it builds the granules, runs :meth:`Source.fetch` in its tasks, and feeds the sheets to the same jobs
as any other rasters. Once registered, a source can be selected by name in any run.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.functions import exprs
from isohyet.functions.days import PERIOD_WIDTHS
from isohyet.functions.keys import granule_key, source_url
from isohyet.operators.layout import keep_min_by
from isohyet.operators.settings import SOURCE_PERIODS, get_variable_lookup
from isohyet.schemas import GEOMETRY_COLUMNS, VARIABLE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources import geotiff
from isohyet.sources.download import (
    HTTP_WORKERS,
    RetryPolicy,
    Transport,
    repartition_by_service,
    open_url,
)
from isohyet.sources.staging import decompress_payload
from isohyet.sources.tasks import Record, describe_error, map_records
from isohyet.sources.workspace import ScratchFolder

_GRANULE_KEYS = ["key", *VARIABLE_KEYS]

_RESPONSE_SCHEMA = f"""
    {schemas.DAY_RASTERS}, key STRING, part STRING, sheet_no INT,
    days ARRAY<DATE>, bounds ARRAY<DOUBLE>, url STRING, is_serial BOOLEAN, outcome STRING, message STRING
"""


class Granule(NamedTuple):
    """One download unit, with its (west, south, east, north) bounds and the variable and dataset ``settings``.

    Grid sources also receive the requested ``boxes`` within those bounds, and multipart sources the ``part`` to fetch.
    """

    key: str
    days: list[date]
    bounds: tuple[float, float, float, float]
    url: str | None
    settings: Mapping[str, Any]
    boxes: Sequence[tuple[float, float, float, float]] = ()
    part: str | None = None

    @classmethod
    def over(
        cls,
        key: str,
        days: list[date],
        boxes: Sequence[tuple],
        url: str | None,
        settings: Mapping,
    ) -> Self:
        wests, souths, easts, norths = zip(*boxes)
        return cls(
            key,
            days,
            (min(wests), min(souths), max(easts), max(norths)),
            url,
            settings,
            boxes,
        )


class Sheet(NamedTuple):
    """One day's raster, with ``values`` indexed by row and column from the north-west corner.

    Where sheets overlap, the later ``landed_at`` takes precedence; by default, that is the sheet yielded last.
    """

    obs_date: date
    values: np.ndarray
    west: float
    north: float
    px_deg: float
    nodata_tag: float | None = None
    landed_at: datetime | None = None
    raster_id: int | None = None


class Source:
    """Base class for sources. Subclass it and call :func:`register`. Instances are serialized to Spark tasks."""

    # Time span of one granule: a day, a month or a year.
    period = "day"

    # Fetch concurrency: one granule at a time if ``serial``, else ``workers`` at a time if set, else the whole cluster.
    serial = False
    workers: int | None = None

    def fetch(self, granule: Granule) -> Iterable[Sheet]:
        """Return the granule's sheets. Raise ``FileNotFoundError`` if there are none; other errors leave it pending."""
        raise NotImplementedError

    def check(self) -> None:
        """Raise ``ValueError`` if the source's attributes are invalid."""
        if self.period not in PERIOD_WIDTHS:
            raise ValueError(
                f"a source's period must be one of {', '.join(PERIOD_WIDTHS)}"
            )


class MultipartSource(Source):
    """A source that splits a granule into parts, such as files, so that no single task has to read all of it.

    :meth:`fetch` is called once per part, identified by ``granule.part``. If any part fails, the granule fails.
    Parts are unordered, so overlapping sheets from different parts need an explicit ``landed_at``.
    """

    def parts(self, granule: Granule) -> Iterable[str]:
        """Return the distinct names of the granule's parts. Raise ``FileNotFoundError`` if there are none."""
        raise NotImplementedError


@dataclass(frozen=True)
class WebGeoTiff(Source):
    """Daily GeoTIFF files, fetched directly from each variable's ``url_template``."""

    transport: Transport = open_url
    retry: RetryPolicy = RetryPolicy()
    workers: int | None = HTTP_WORKERS

    def fetch(self, granule: Granule) -> Iterator[Sheet]:
        if granule.url is None:
            raise ValueError("the variable has no url_template")
        payload = self.retry.run(lambda: b"".join(self.transport(granule.url, None)))
        image = geotiff.decode(decompress_payload(payload, granule.settings["gzipped"]))
        if not np.isclose(image.dx, image.dy):
            raise ValueError("pixels are not square")
        yield Sheet(
            granule.days[0],
            image.values,
            image.west,
            image.north,
            image.dx,
            image.nodata,
        )


REGISTERED: dict[str, Source] = {"web_geotiff": WebGeoTiff()}


def register(name: str, source: Source) -> None:
    """Make a source available to runs under ``name``."""
    if name in SOURCE_PERIODS:
        raise ValueError(f"{name!r} is the name of a built-in source")
    source.check()
    REGISTERED[name] = source


def find(name: str) -> Source:
    if name not in REGISTERED:
        raise LookupError(f"no source is registered as {name!r}")
    return REGISTERED[name]


class ScanResult(NamedTuple):
    """The output of a scan: ``rasters`` in the standard schema, and one row per granule with its ``outcome``."""

    rasters: DataFrame
    granules: DataFrame

    def failed_days(self) -> DataFrame:
        failed = self.granules.where("outcome = 'error'")
        return failed.selectExpr(*VARIABLE_KEYS, "explode(days) AS obs_date", "message")


def scan(
    source: Source,
    requested: DataFrame,
    datasets: DataFrame,
    scratch: ScratchFolder,
    workers: int | None = None,
) -> ScanResult:
    """Fetch rasters for the ``requested`` rows, each of which specifies a variable, ``obs_date`` and ``box``.

    Each granule is fetched once, using the bounding box of all rows that request it. Its outcome is ok, missing or
    error; the sheets of a granule that fails midway are discarded.
    """
    started_at = datetime.now(UTC).replace(tzinfo=None)
    variables = get_variable_lookup(datasets)
    bbox_aggs = exprs(
        "min(west) AS west",
        "min(south) AS south",
        "max(east) AS east",
        "max(north) AS north",
    )
    daily_bounds = (
        requested.select(*VARIABLE_DAY_KEYS, "box.*")
        .groupBy(*VARIABLE_DAY_KEYS)
        .agg(*bbox_aggs)
        .join(variables, VARIABLE_KEYS)
    )
    granules = (
        daily_bounds.groupBy(
            *VARIABLE_KEYS, granule_key("obs_date", F.lit(source.period)).alias("key")
        )
        .agg(F.expr("sort_array(collect_list(obs_date)) AS days"), *bbox_aggs)
        .withColumn("bounds", F.array("west", "south", "east", "north"))
    )
    granule_requests = granules.join(variables, VARIABLE_KEYS).withColumns(
        {
            "url": source_url(F.expr("days[0]")),
            "is_serial": F.lit(source.serial),
            "part": F.expr("string(NULL)"),
        }
    )

    def run_requests(
        requests: DataFrame, handler: Callable[[Granule], Iterable[Record]]
    ) -> DataFrame:
        keyed_requests = requests.withColumn("request", F.concat_ws("/", "key", "part"))
        return scratch.keep(
            _fetch_responses(
                repartition_by_service(
                    keyed_requests, "request", F.lit(""), workers or source.workers
                ),
                handler,
            )
        )

    def fetch_rasters(granule: Granule) -> Iterator[Record]:
        for sheet_no, sheet in enumerate(source.fetch(granule)):
            if sheet.obs_date in granule.days:
                yield {
                    "sheet_no": sheet_no,
                    **_to_cropped_raster(sheet, granule.bounds),
                }

    if isinstance(source, MultipartSource):
        listings = run_requests(
            granule_requests,
            lambda granule: ({"part": part} for part in source.parts(granule)),
        )
        listed_granules = listings.where("outcome = 'ok'").select(
            *_GRANULE_KEYS, "days", "bounds", "url", "is_serial"
        )
        parts = listed_granules.join(
            listings.where("outcome IS NULL").select(*_GRANULE_KEYS, "part"),
            _GRANULE_KEYS,
        )
        responses = run_requests(parts.join(variables, VARIABLE_KEYS), fetch_rasters)
        # Keep each granule's worst outcome. This relies on alphabetical order: error < missing < ok.
        outcomes = keep_min_by(
            _select_outcomes(listings.unionByName(responses)),
            _GRANULE_KEYS,
            ["outcome", "message"],
        )
    else:
        responses = run_requests(granule_requests, fetch_rasters)
        outcomes = _select_outcomes(responses)
    # Safe to broadcast: the granule count is bounded by the configured variables and the date range.
    unsuccessful_keys = F.broadcast(
        outcomes.where("outcome != 'ok'").select(*_GRANULE_KEYS)
    )
    sheets = responses.where("outcome IS NULL").join(
        unsuccessful_keys, _GRANULE_KEYS, "left_anti"
    )
    raster_id = (
        "coalesce(raster_id, xxhash64(dataset_id, key, sheet_no, part)) AS raster_id"
    )
    landed_at = f"coalesce(landed_at, TIMESTAMP_NTZ '{started_at}' + sheet_no * INTERVAL 1 MICROSECOND) AS landed_at"
    return ScanResult(
        sheets.selectExpr(
            raster_id,
            *VARIABLE_DAY_KEYS,
            landed_at,
            *GEOMETRY_COLUMNS,
            "nodata_tag",
            "pixels",
        ),
        outcomes,
    )


def _fetch_responses(
    requests: DataFrame, handler: Callable[[Granule], Iterable[Record]]
) -> DataFrame:
    """Return the rows that ``handler`` yields for each granule or part, then a status row with its ``outcome``."""

    def process_request(row: Record) -> Iterator[Record]:
        granule = Granule(
            row["key"],
            row["days"],
            tuple(row["bounds"].tolist()),
            row["url"],
            row,
            part=row["part"],
        )
        key_fields = {name: row[name] for name in (*_GRANULE_KEYS, "part")}
        status_row = {
            name: row[name]
            for name in (*key_fields, "days", "bounds", "url", "is_serial")
        } | {"outcome": "ok"}
        try:
            yield from (key_fields | record for record in handler(granule))
        except Exception as error:
            # Sources are user code, so any exception must fail only the granule, not the run. A part that disappears
            # after being listed makes the granule incomplete, which counts as an error rather than as missing.
            is_missing = isinstance(error, FileNotFoundError) and granule.part is None
            status_row |= (
                {"outcome": "missing"}
                if is_missing
                else {"outcome": "error", "message": describe_error(error)}
            )
        yield status_row

    return map_records(requests, process_request, _RESPONSE_SCHEMA)


def _select_outcomes(answers: DataFrame) -> DataFrame:
    return answers.where("outcome IS NOT NULL").select(
        *_GRANULE_KEYS, "days", "outcome", "message"
    )


def _to_cropped_raster(sheet: Sheet, bounds: Sequence[float]) -> Record:
    """Crop a sheet to the bounds plus a one-pixel margin, to avoid storing a whole global file for one scene."""
    west, south, east, north = bounds

    def get_pixel_slice(start_deg: float, end_deg: float, length: int) -> slice:
        start = min(max(math.floor(start_deg / sheet.px_deg) - 1, 0), length - 1)
        # Tile snapping rounds half to even, so crop an even number of pixels to preserve the alignment.
        return slice(
            start - start % 2, max(math.ceil(end_deg / sheet.px_deg) + 1, start + 1)
        )

    row_slice = get_pixel_slice(
        sheet.north - north, sheet.north - south, sheet.values.shape[0]
    )
    col_slice = get_pixel_slice(
        west - sheet.west, east - sheet.west, sheet.values.shape[1]
    )
    values = sheet.values[row_slice, col_slice].astype(np.float32)
    n_rows, n_cols = values.shape
    origin = {
        "west": sheet.west + col_slice.start * sheet.px_deg,
        "north": sheet.north - row_slice.start * sheet.px_deg,
    }
    cropped = sheet._replace(values=None, **origin)
    return {
        **cropped._asdict(),
        "n_rows": n_rows,
        "n_cols": n_cols,
        "pixels": values.ravel(),
    }
