"""User-defined sources on any grid and at any time step.

A :class:`~isohyet.sources.adapters.Source` returns daily rasters of square pixels, while a :class:`GridSource` returns
fields with their own coordinates and timestamps. Spark plans the granules, fetches them in tasks, and aggregates the
fields to daily values. Coordinates are preserved, except that longitudes are wrapped to [-180, 180).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.keys import granule_key, source_url
from isohyet.functions.values import mask_nodata
from isohyet.operators.settings import get_variable_lookup, get_dataset_settings
from isohyet.schemas import CELL_KEYS, VARIABLE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources.adapters import Granule, Source
from isohyet.sources.download import repartition_by_service
from isohyet.sources.tasks import Record, describe_error, map_records
from isohyet.sources.workspace import ScratchFolder

STATISTICS = ("max", "min", "mean", "sum")

# Maximum number of cells per row when passing a field to Spark.
CELLS_PER_ROW = 1 << 16

_FETCHED_SCHEMA = """
    origin_id BIGINT, dataset_id STRING, var_name STRING, region BIGINT, obs_date DATE,
    lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, vals ARRAY<FLOAT>, sent BOOLEAN, message STRING
"""


class Field(NamedTuple):
    """Values at one UTC timestamp: a 2D ``lats`` by ``lons`` array, or a 1D array with a coordinate pair per value.

    Coordinates may be irregularly spaced and unsorted. NaN and the dataset's sentinel are treated as nodata.
    """

    valid_time: datetime
    values: np.ndarray
    lats: np.ndarray
    lons: np.ndarray


class GridSource(Source):
    """Base class for gridded sources. Subclass it and call :func:`~isohyet.sources.adapters.register`."""

    # Daily aggregate function for each cell. Nodata is ignored, and a day with no valid values is nodata.
    statistic = "mean"
    # Whether timestamps mark the end of their interval, so that midnight belongs to the previous day.
    stamped_at_end = False
    # Days with fewer distinct timestamps than this are treated as missing.
    min_times = 1

    # If set, boxes are grouped into separate granules by the grid square of this size containing their south-west corner.
    region_deg: float | None = None
    # Pixel size of this source's map tiles. Each cell is snapped to the nearest pixel.
    px_deg: float | None = None

    def fetch(self, granule: Granule) -> Iterable[Field]:
        """Return fields covering the granule's ``days`` and ``boxes``, unique by time and cell. Extra data is ignored.

        Raise ``FileNotFoundError`` if the source has no data for the granule; other errors leave the days pending.
        """
        raise NotImplementedError

    def check(self) -> None:
        super().check()
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"a source's statistic must be one of {', '.join(STATISTICS)}"
            )


class DailyScan(NamedTuple):
    """The result of scanning a source. ``origin_id`` identifies the granule in both DataFrames.

    ``days`` has one row per requested variable, day and ``region``, with a ``sent`` flag and any error ``message``.
    """

    cells: DataFrame
    days: DataFrame


def get_region_id(source: GridSource) -> Column:
    """Return the ID of the request region for a row's ``box``."""
    size = source.region_deg
    return F.expr(
        f"xxhash64(floor(box.west / {size}), floor(box.south / {size}))"
        if size
        else "0L"
    )


def fetch_samples(source: GridSource, granule: Granule) -> Iterator[Record]:
    """Yield samples on the granule's days and near its boxes, as bounded chunks of flat ``lats``, ``lons``, ``vals``."""
    wests, souths, easts, norths = np.sort(granule.boxes, axis=0).T

    def is_in_any_interval(
        axis: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(lower_bounds, axis, "right") > np.searchsorted(
            upper_bounds, axis, "left"
        )

    for field in source.fetch(granule):
        day = (field.valid_time - timedelta(microseconds=source.stamped_at_end)).date()
        if day not in granule.days:
            continue
        lats, lons, values = (
            np.asarray(field.lats, float),
            np.asarray(field.lons, float),
            np.asarray(field.values),
        )
        if (
            values.shape != (len(lats), len(lons))
            and not values.shape == lats.shape == lons.shape
        ):
            raise ValueError(
                f"a field of shape {values.shape} does not fit its coordinates"
            )
        lats, lons = (
            lats[:, None] if values.ndim > lats.ndim else lats
        ), lons - np.floor((lons + 180) / 360) * 360
        spatial_mask = is_in_any_interval(lats, souths, norths) & is_in_any_interval(
            lons, wests, easts
        )
        lats, lons, values = (
            np.broadcast_to(array, values.shape)[spatial_mask]
            for array in (lats, lons, values)
        )
        for start in range(0, len(values), CELLS_PER_ROW):
            chunk = slice(start, start + CELLS_PER_ROW)
            cells = {
                "lats": lats[chunk],
                "lons": lons[chunk],
                "vals": values[chunk].astype(np.float32),
            }
            yield {"obs_date": day, "valid_time": field.valid_time, **cells}


def scan_days(
    source: GridSource,
    requests: DataFrame,
    datasets: DataFrame,
    scratch: ScratchFolder,
    workers: int | None = None,
) -> DailyScan:
    """Fetch data for ``requests`` (variable, ``obs_date``, ``box`` and ``region``) and aggregate it to daily values.

    Each granule is fetched once, however many requests need it. Partial results from a failed granule are discarded.
    """
    variables = get_variable_lookup(datasets)
    enriched_df = requests.join(get_dataset_settings(datasets, "product"), "dataset_id")
    granules = enriched_df.groupBy(
        *VARIABLE_KEYS,
        "region",
        granule_key("obs_date", F.lit(source.period)).alias("key"),
    ).agg(
        *exprs(
            "sort_array(collect_set(obs_date)) AS days",
            "sort_array(collect_set(box)) AS boxes",
        )
    )
    metadata_columns = {
        "origin_id": F.xxhash64("dataset_id", "key", "region"),
        "url": source_url(F.expr("days[0]")),
    }
    manifest = (
        scratch.keep(granules)
        .join(variables, VARIABLE_KEYS)
        .withColumns({**metadata_columns, "is_serial": F.lit(source.serial)})
    )

    def fetch_granule(row: Record) -> Iterator[Record]:
        granule = Granule.over(
            row["key"],
            row["days"],
            [tuple(box.values()) for box in row["boxes"]],
            row["url"],
            row,
        )
        key_values = {key: row[key] for key in ("origin_id", *VARIABLE_KEYS, "region")}
        times_by_day = defaultdict(set)
        error_message = None
        try:
            for samples in fetch_samples(source, granule):
                times_by_day[samples["obs_date"]].add(samples["valid_time"])
                yield key_values | samples
        except Exception as error:
            # Sources are user code, so any exception must fail only this granule, not the whole run.
            error_message = (
                None
                if isinstance(error, FileNotFoundError)
                else f"{granule.key}: {describe_error(error)}"
            )
            times_by_day.clear()
        for day in granule.days:
            yield key_values | {
                "obs_date": day,
                "sent": len(times_by_day[day]) >= max(source.min_times, 1),
                "message": error_message,
            }

    partitioned_df = repartition_by_service(
        manifest, "origin_id", F.lit(""), workers or source.workers
    )
    fetched_df = scratch.keep(
        map_records(partitioned_df, fetch_granule, _FETCHED_SCHEMA)
    )
    granule_day_keys = ["origin_id", *VARIABLE_DAY_KEYS, "region"]
    days = scratch.keep(
        fetched_df.where("sent IS NOT NULL").select(
            *granule_day_keys, "sent", "message"
        )
    )
    fields = fetched_df.join(days.where("sent"), ["origin_id", "obs_date"], "left_semi")
    samples = fields.join(
        get_dataset_settings(datasets, "float(nodata) AS sentinel"), "dataset_id"
    ).selectExpr(
        *granule_day_keys,
        "sentinel",
        "inline(arrays_zip(lats, lons, vals)) AS (lat, lon, val)",
    )
    daily_value = (
        F.call_function(source.statistic, mask_nodata("val")).cast("float").alias("val")
    )
    return DailyScan(
        samples.groupBy(*granule_day_keys, *CELL_KEYS).agg(daily_value), days
    )
