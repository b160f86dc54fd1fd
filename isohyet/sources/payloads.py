"""Decode downloaded GeoTIFF and NetCDF files into daily slices of their scene.

Payloads are staged as files. Each task decodes its files and clips them to the scene before returning any
values to Spark. Unreadable files are reported with a reason and do not fail the job.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from isohyet.functions.geo import EDGE_TOLERANCE
from isohyet.operators.fetches import IS_SUCCESS
from isohyet.operators.layout import keep_max_by
from isohyet.operators.settings import get_dataset_settings
from isohyet.schemas import SERIES_KEYS, SLICE_KEYS
from isohyet.sources import geotiff, netcdf
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.staging import stage_fetches
from isohyet.sources.tasks import Record, describe_error, map_records

QUEUE_PX_DEG = 0.25

# One row per file and day. ``status`` is written (has pixels), missing, unreadable or outside (does not overlap
# the scene). The last two include a ``reason``.
DECODED_SCHEMA = """
    dataset_id STRING, scene STRING, var_name STRING, obs_date DATE, origin_id BIGINT, landed_at TIMESTAMP_NTZ,
    status STRING, reason STRING, lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, sentinel FLOAT, pixels ARRAY<FLOAT>
"""


class DailyMaps(NamedTuple):
    """A file's rasters keyed by day (None if an expected day is missing), with pixel centres and sizes."""

    maps: dict[date, np.ndarray | None]
    lats: np.ndarray
    lons: np.ndarray
    dy: float
    dx: float
    sentinel: float | None = None


# Takes the file content, requested days and configured nodata value. Any exception marks the file as unreadable.
Decoder = Callable[[bytes, list[date], float | None], DailyMaps]


def read_geotiff(
    content: bytes, asked_days: list[date], nodata: float | None
) -> DailyMaps:
    """Decode a daily GeoTIFF as the raster for the first requested day."""
    image = geotiff.decode(content)
    rows, columns = (np.arange(length) + 0.5 for length in image.values.shape)
    lats = image.north - rows * image.dy
    lons = image.west + columns * image.dx
    sentinel = image.nodata if nodata is None else nodata
    return DailyMaps(
        {asked_days[0]: image.values}, lats, lons, image.dy, image.dx, sentinel
    )


def read_netcdf(
    content: bytes, asked_days: list[date], nodata: float | None
) -> DailyMaps:
    """Decode a monthly NetCDF response from the queue.

    The file may contain more or fewer days than requested and has no nodata sentinel.
    """
    field = netcdf.decode(content)
    rasters = {
        day: field.values[field.days.index(day)] if day in field.days else None
        for day in asked_days
    }
    lons = field.lons - np.floor((field.lons + 180) / 360) * 360
    return DailyMaps(rasters, field.lats, lons, QUEUE_PX_DEG, QUEUE_PX_DEG)


def with_alignment_check(decoder: Decoder) -> Decoder:
    """Wrap a decoder to reject files with any coordinate that is not a multiple of the pixel size."""

    def decode(
        content: bytes, asked_days: list[date], nodata: float | None
    ) -> DailyMaps:
        decoded = decoder(content, asked_days, nodata)
        if (decoded.lats % decoded.dy).any() or (decoded.lons % decoded.dx).any():
            raise ValueError("its coordinates are not multiples of the pixel size")
        return decoded

    return decode


DECODERS: dict[str, Decoder] = {"daily_files": read_geotiff, "queue": read_netcdf}


def _find_overlapping_indices(
    centres: np.ndarray, pixel_size: float, low: float, high: float
) -> np.ndarray:
    """Return the indices of pixels that overlap ``low`` to ``high``, sorted and deduplicated by centre."""
    sorted_centres, indices = np.unique(centres, return_index=True)
    half_size = pixel_size * (0.5 - EDGE_TOLERANCE)
    return indices[
        (sorted_centres + half_size > low) & (sorted_centres - half_size < high)
    ]


def clip(decoded: DailyMaps, bbox: Record) -> Iterator[Record]:
    """Clip each day's raster to the bounding box, with pixels in row-major order from the north-west."""
    rows = _find_overlapping_indices(
        decoded.lats, decoded.dy, bbox["south"], bbox["north"]
    )[::-1]
    columns = _find_overlapping_indices(
        decoded.lons, decoded.dx, bbox["west"], bbox["east"]
    )
    window = {
        "lats": decoded.lats[rows],
        "lons": decoded.lons[columns],
        "sentinel": decoded.sentinel,
    }
    for day, values in decoded.maps.items():
        if values is None:
            yield {"obs_date": day, "status": "missing"}
        elif rows.size and columns.size:
            pixels = (
                values[rows[:, None], columns].astype(np.float32, copy=False).ravel()
            )
            yield {"obs_date": day, "status": "written", "pixels": pixels, **window}
        else:
            yield {
                "obs_date": day,
                "status": "outside",
                "reason": "the file does not overlap its scene",
            }


def to_image(decoded: DailyMaps, day: date) -> geotiff.Image:
    """Convert one day's raster to a row-major image with a north-west origin. Assumes a regular grid."""
    if decoded.maps.get(day) is None:
        raise ValueError(f"the file does not hold {day}")
    rows = np.argsort(-decoded.lats)
    columns = np.argsort(decoded.lons)
    # Round away the floating-point error introduced by converting the corner to a pixel centre.
    west = round(float(decoded.lons.min()) - decoded.dx / 2, 12)
    north = round(float(decoded.lats.max()) + decoded.dy / 2, 12)
    values = decoded.maps[day][rows[:, None], columns].astype(np.float32, copy=False)
    return geotiff.Image(values, west, north, decoded.dx, decoded.dy, decoded.sentinel)


def cut_tile(image: geotiff.Image, south: int, west: int, tile_deg: int) -> Record:
    """Extract a full-size tile snapped to the nearest pixel, padded with the nodata value (0 if unset).

    Returns a tile with a single NaN pixel if it does not overlap the image.
    """
    height, width = image.values.shape
    top = round((image.north - south - tile_deg) / image.dy)
    left = round((west - image.west) / image.dx)
    n_rows = round(tile_deg / image.dy)
    n_cols = round(tile_deg / image.dx)
    sentinel = image.nodata
    axes = (
        (image.north - south, height, image.dy),
        (west + tile_deg - image.west, width, image.dx),
    )
    overlaps = all(
        EDGE_TOLERANCE * px < end_offset < tile_deg + (n - EDGE_TOLERANCE) * px
        for end_offset, n, px in axes
    )
    if overlaps and n_rows and n_cols:
        values = np.full(
            (n_rows, n_cols), 0 if sentinel is None else sentinel, np.float32
        )
        window = image.values[
            max(top, 0) : max(top + n_rows, 0), max(left, 0) : max(left + n_cols, 0)
        ]
        values[max(-top, 0) :, max(-left, 0) :][
            : window.shape[0], : window.shape[1]
        ] = window
    else:
        values = np.full((1, 1), np.nan, np.float32)
        sentinel = None
    corner = {
        "west": image.west + left * image.dx,
        "north": image.north - top * image.dy,
    }
    shape = {
        "px_deg": image.dx,
        "px_height": image.dy,
        "n_rows": values.shape[0],
        "n_cols": values.shape[1],
    }
    return {**corner, **shape, "sentinel": sentinel, "pixels": values.ravel()}


def decode_downloads(
    fetches: DataFrame, datasets: DataFrame, staging: ObjectFolder, decoder: Decoder
) -> DataFrame:
    """Stage successful fetches and decode each file into daily slices clipped to its fetch's ``box``."""
    successful_fetches = fetches.where(f"{IS_SUCCESS} AND payload IS NOT NULL")

    def decode_slices(file: Record) -> Iterable[Record]:
        try:
            if file["outcome"] != "ok":
                raise ValueError(file["reason"])
            return [
                *clip(
                    decoder(
                        staging.get(file["object_key"]),
                        file["asked_days"],
                        file["nodata"],
                    ),
                    file["box"],
                )
            ]
        except Exception as error:
            return [
                {
                    "obs_date": file["asked_days"][0],
                    "status": "unreadable",
                    "reason": describe_error(error),
                }
            ]

    def read_file(file: Record) -> Iterator[Record]:
        metadata = {
            **file,
            "origin_id": file["fetch_id"],
            "landed_at": file["finished_at"],
        }
        return ({**metadata, **daily_slice} for daily_slice in decode_slices(file))

    with_nodata = successful_fetches.join(
        get_dataset_settings(datasets, "nodata"), "dataset_id"
    )
    staged = stage_fetches(
        with_nodata,
        datasets,
        staging,
        keep=[*SERIES_KEYS, "asked_days", "finished_at", "box", "nodata"],
    )
    return map_records(staged, read_file, DECODED_SCHEMA)


def get_latest_slices(decoded: DataFrame) -> DataFrame:
    """Deduplicate written slices, keeping the most recently landed version of each."""
    return keep_max_by(
        decoded.where("status = 'written'"), SLICE_KEYS, ["landed_at", "origin_id"]
    )
