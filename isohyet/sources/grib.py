"""Decode forecast fields from monthly GRIB2 files (WMO FM 92).

Supports regular, variable-resolution and Gaussian latitude/longitude grids, with simple, complex or IEEE packing
and an optional bitmap. Unsupported formats are reported as per-file errors.
"""

import math
import struct
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import datetime
from fractions import Fraction
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.rasters import explode_to_cells
from isohyet.schemas import FORECAST_FIELD_KEYS
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.tasks import Record, describe_error, map_records

# The ``grib_codes`` columns that identify a field in a message.
FIELD_CODE_COLUMNS = [
    "discipline",
    "category",
    "param_number",
    "level_type",
    "level_value",
]

# Section numbers, template numbers, and the hours in each unit of forecast time.
IDENTIFICATION = 1
GRID = 3
PRODUCT = 4
PACKING = 5
BITMAP = 6
DATA = 7
EVEN_GRID, LISTED_GRID, GAUSSIAN_GRID = 0, 4, 40
SIMPLE_PACKING = 0
COMPLEX_PACKING = 2
DIFFERENCE_PACKING = 3
IEEE_PACKING = 4
BITMAP_GIVEN = 0
BITMAP_AS_BEFORE = 254
NO_BITMAP = 255
SCAN_NORTHWARD_FLAG = 0x40
HOURS_PER_UNIT = {1: 1, 2: 24, 10: 3, 11: 6, 12: 12}

# Decimal precision of coordinates. Wrapping a longitude introduces floating-point error beyond this precision.
DECIMALS = 6

DECODED_SCHEMA = """
    object_key STRING, dataset_id STRING, source_file STRING, file_field STRING, cycle_time TIMESTAMP_NTZ,
    step_hours INT, scene STRING, lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>, sentinel FLOAT, pixels ARRAY<FLOAT>,
    error STRING
"""


class Message(NamedTuple):
    """A single GRIB field. ``unpack`` returns its values on the ``lats`` by ``lons`` grid, with NaN for nodata."""

    code: tuple
    cycle_time: datetime
    step_hours: int
    lats: np.ndarray
    lons: np.ndarray
    unpack: Callable[[], np.ndarray]


# Reads an open file's messages, or at least those with the given codes. Any error marks the whole file as failed.
Decoder = Callable[[BinaryIO, Collection[tuple]], Iterable[Message]]


def read_messages(stream: BinaryIO, codes: Collection[tuple]) -> Iterator[Message]:
    """Yield the messages matching ``codes``. This is the default decoder."""
    grid = None
    for discipline, sections in _fields(stream):
        category, param_number, time_unit, steps, level_type, scale, scaled_level = (
            struct.unpack_from(">BB6xBIBBI", sections[PRODUCT], 9)
        )
        code = (
            discipline,
            category,
            param_number,
            level_type,
            _decode_sign_magnitude(scaled_level, 32)
            / Fraction(10) ** _decode_sign_magnitude(scale, 8),
        )
        if code in codes:
            if grid != sections[GRID]:
                lats, lons = _decode_axes(grid := sections[GRID])
            cycle = datetime(*struct.unpack_from(">H5B", sections[IDENTIFICATION], 12))
            unpack = partial(_values, dict(sections), len(lats) * len(lons))
            yield Message(
                code, cycle, steps * HOURS_PER_UNIT[time_unit], lats, lons, unpack
            )


def get_required_codes(codes: DataFrame, variables: DataFrame) -> DataFrame:
    """Return a broadcast lookup of the field ``codes`` that the variables require, per dataset and source file."""
    grouped_codes = codes.join(variables, FORECAST_FIELD_KEYS, "left_semi").groupBy(
        "dataset_id", "source_file"
    )
    return F.broadcast(
        grouped_codes.agg(
            F.collect_set(F.struct("file_field", *FIELD_CODE_COLUMNS)).alias("codes")
        )
    )


def decode_files(
    files: DataFrame,
    folder: ObjectFolder,
    max_step_hours: float = math.inf,
    decoder: Decoder = read_messages,
) -> DataFrame:
    """Stream each file's messages in a single pass and crop the requested fields to each of its ``crops``.

    ``files`` has ``object_key``, ``dataset_id``, ``source_file``, ``codes``, and ``crops``, a list of ``scene`` and
    ``box``. Each requested message yields one row with a null scene, plus one per box containing a cell centre, with
    pixels ordered from the north-west. Messages are deduplicated. Other fields and steps after ``max_step_hours`` are
    not unpacked. A file that cannot be fully read yields a row with ``error`` set.
    """

    def decode_file(record: Record) -> Iterator[Record]:
        metadata = {
            name: record[name] for name in ("object_key", "dataset_id", "source_file")
        }
        fields_by_code = {}
        for code in record["codes"] or ():
            fields_by_code.setdefault(
                tuple(code[name] for name in FIELD_CODE_COLUMNS), []
            ).append(code["file_field"])
        try:
            with folder.open(record["object_key"]) as stream:
                rows = _decode_cropped_fields(
                    stream, fields_by_code, record["crops"], max_step_hours, decoder
                )
                yield from ({**metadata, **row} for row in rows)
        except Exception as error:
            yield {**metadata, "error": describe_error(error)}

    return map_records(
        repartition_for_parallelism(files, "object_key"), decode_file, DECODED_SCHEMA
    )


def drop_failed_files(decoded_df: DataFrame) -> DataFrame:
    """Drop all rows from files that failed to decode, including rows decoded before the error."""
    return decoded_df.join(
        decoded_df.where("error IS NOT NULL").select("object_key"),
        "object_key",
        "left_anti",
    )


def to_forecast_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode successfully decoded files to one row per cropped cell, restoring GRIB's 0 to 360 longitudes."""
    cells = explode_to_cells(
        drop_failed_files(decoded_df),
        ["object_key", *FORECAST_FIELD_KEYS, "cycle_time", "step_hours"],
    )
    return cells.withColumn("lon", F.expr("IF(lon < 0, lon + 360, lon)"))


def _decode_cropped_fields(
    stream: BinaryIO,
    fields_by_code: Mapping[tuple, list[str]],
    crops: list[Record],
    max_step_hours: float = math.inf,
    decoder: Decoder = read_messages,
) -> Iterator[Record]:
    axes, seen = (None, None), set()
    for code, cycle, step, lats, lons, unpack in decoder(stream, fields_by_code.keys()):
        if code not in fields_by_code or (code, cycle, step) in seen:
            continue
        seen.add((code, cycle, step))
        if not all(map(np.array_equal, axes, axes := (lats, lons))):
            windows = [
                _get_crop_window(lats, np.where(lons >= 180, lons - 360, lons), crop)
                for crop in crops
            ]
        messages = [
            {"file_field": name, "cycle_time": cycle, "step_hours": step}
            for name in fields_by_code[code]
        ]
        yield from messages
        if step <= max_step_hours:
            values = np.asarray(unpack(), np.float32).reshape(len(lats) * len(lons))
            cropped = (
                {**window, "pixels": values[indices]}
                for indices, window in windows
                if indices.size
            )
            yield from (
                {**message, **window} for window in cropped for message in messages
            )


def _fields(stream: BinaryIO) -> Iterator[tuple[int, dict[int, bytes]]]:
    """Yield the discipline and sections of each field. A message may contain several fields that share sections."""
    while header := stream.read(16):
        magic, discipline, edition, length = struct.unpack(">4s2xBBQ", header)
        if (magic, edition) != (b"GRIB", 2) or not 16 < length < 1 << 31:
            raise ValueError("not a GRIB2 message")
        body = stream.read(length - 16)
        if len(body) != length - 16 or not body.endswith(b"7777"):
            raise ValueError("GRIB2 message cut short")
        sections, offset = {}, 0
        while offset < len(body) - 4:
            size, section_number = struct.unpack_from(">IB", body, offset)
            if size < 5:
                raise ValueError("damaged GRIB2 section")
            if (section_number, body[offset + 5]) != (BITMAP, BITMAP_AS_BEFORE):
                sections[section_number] = body[offset : offset + size]
            offset += size
            if section_number == DATA:
                yield discipline, sections
    if not stream.tell():
        raise ValueError("empty file")


def _decode_sign_magnitude[T: (int, np.ndarray)](value: T, n_bits: int) -> T:
    """Decode a signed integer from GRIB's sign-magnitude representation."""
    is_negative, magnitude = divmod(value, 1 << n_bits - 1)
    return magnitude * (1 - 2 * is_negative)


def _decode_axes(grid: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the row latitudes and column longitudes from a grid definition section."""
    template, n_lons, n_lats = struct.unpack_from(">H16xII", grid, 12)
    if template == LISTED_GRID:
        coords = _decode_sign_magnitude(
            np.frombuffer(grid, ">u4", n_lons + n_lats, 48).astype(np.int64), 32
        )
        scan_mode = grid[47]
        lons = coords[:n_lons]
        lats = coords[n_lons:]
    elif template in (EVEN_GRID, GAUSSIAN_GRID):
        *corners, n_parallels, scan_mode = struct.unpack_from(">IIxII4xIB", grid, 46)
        first_lat, first_lon, last_lat, last_lon = (
            _decode_sign_magnitude(corner, 32) for corner in corners
        )
        lons = np.linspace(
            first_lon, first_lon + (last_lon - first_lon) % 360e6, n_lons
        )
        lats = np.linspace(first_lat, last_lat, n_lats)
        if template == GAUSSIAN_GRID:
            gaussian_lats = 1e6 * np.degrees(
                np.arcsin(np.polynomial.legendre.leggauss(2 * n_parallels)[0])
            )
            lats = gaussian_lats[
                np.abs(lats[:, None] - gaussian_lats).argmin(axis=1)
            ].round()
    else:
        raise ValueError(f"grid template {template} is not supported")
    if scan_mode & ~SCAN_NORTHWARD_FLAG:
        raise ValueError(f"scanning mode {scan_mode} is not supported")
    return lats.round() / 1e6, lons.round() % 360e6 / 1e6


def _get_crop_window(
    lats: np.ndarray, lons: np.ndarray, crop: Record
) -> tuple[np.ndarray, Record]:
    """Return the flat indices (row-major from the north-west) and axes of the points in an inclusive bounding box."""

    def get_indices_between(
        axis: np.ndarray, low_key: str, high_key: str
    ) -> np.ndarray:
        order = np.argsort(axis)
        rounded_coords = axis[order].round(DECIMALS)
        return order[
            (rounded_coords >= crop["box"][low_key])
            & (rounded_coords <= crop["box"][high_key])
        ]

    rows = get_indices_between(lats, "south", "north")[::-1]
    columns = get_indices_between(lons, "west", "east")
    indices = (rows[:, None] * len(lons) + columns).ravel()
    return indices, {"scene": crop["scene"], "lats": lats[rows], "lons": lons[columns]}


def _values(sections: dict[int, bytes], n_points: int) -> np.ndarray:
    """Unpack the field's value at every grid point, with NaN for points masked by the bitmap."""
    values = np.full(n_points, np.nan, np.float32)
    valid_mask = np.ones(n_points, bool)
    if sections[BITMAP][5] == BITMAP_GIVEN:
        valid_mask = np.unpackbits(np.frombuffer(sections[BITMAP], np.uint8, offset=6))[
            :n_points
        ].astype(bool)
    elif sections[BITMAP][5] != NO_BITMAP:
        raise ValueError("predefined bitmaps are not supported")

    packing = sections[PACKING]
    data = sections[DATA][5:]
    (template,) = struct.unpack_from(">H", packing, 9)
    if template == IEEE_PACKING:
        values[valid_mask] = np.frombuffer(data, {1: ">f4", 2: ">f8"}[packing[11]])
        return values
    if template not in (SIMPLE_PACKING, COMPLEX_PACKING, DIFFERENCE_PACKING):
        raise ValueError(f"packing template {template} is not supported")
    reference_value, binary_scale, decimal_scale, bit_width = struct.unpack_from(
        ">fHHB", packing, 11
    )
    reader = _BitReader(data)
    widths = np.full(valid_mask.sum(), bit_width)
    packed = (
        reader.take(widths)
        if template == SIMPLE_PACKING
        else _decode_complex_packing(packing, reader, template)
    )
    values[valid_mask] = (
        reference_value + packed * 2.0 ** _decode_sign_magnitude(binary_scale, 16)
    ) / 10.0 ** _decode_sign_magnitude(decimal_scale, 16)
    return values


class _BitReader:
    """Reads sequences of bit-packed unsigned integers of up to 56 bits. Each sequence starts on a byte boundary."""

    def __init__(self, data: bytes):
        self._words = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=1)
        self._position = 0

    def take(self, widths: np.ndarray) -> np.ndarray:
        bit_offsets = 8 * self._position + np.cumsum(widths) - widths
        self._position += (int(widths.sum()) + 7) // 8
        if self._position >= len(self._words) or widths.max(initial=0) > 56:
            raise ValueError("GRIB2 data do not fit their description")
        return (
            self._words[bit_offsets // 8].astype(np.int64)
            >> (64 - bit_offsets % 8 - widths)
            & (1 << widths) - 1
        )


def _decode_complex_packing(
    packing: bytes, reader: _BitReader, template: int
) -> np.ndarray:
    """Decode groups of values or spatial differences, each with its own reference value and bit width."""
    reference_bits, missing_value_mode, n_groups, *group_params = struct.unpack_from(
        ">B2xB8xIBBIBIB", packing, 19
    )
    min_width, width_bits, min_length, length_increment, last_length, length_bits = (
        group_params
    )
    if missing_value_mode:
        raise ValueError("missing values within groups are not supported")
    order, octets = packing[47:49] if template == DIFFERENCE_PACKING else (0, 0)
    descriptors = reader.take(np.full(order + 1, 8 * octets))
    references, widths, lengths = (
        reader.take(np.full(n_groups, n_bits))
        for n_bits in (reference_bits, width_bits, length_bits)
    )
    lengths = min_length + length_increment * lengths
    lengths[-1:] = last_length
    (count,) = struct.unpack_from(">I", packing, 5)
    if not n_groups:
        return np.zeros(count, np.int64)
    if lengths.sum() != count:
        raise ValueError("GRIB2 groups do not add up")
    packed = np.repeat(references, lengths) + reader.take(
        np.repeat(min_width + widths, lengths)
    )
    if order:
        packed = packed[order:] + _decode_sign_magnitude(descriptors[-1], 8 * octets)
        for level in reversed(range(order)):
            packed = np.cumsum(
                np.append(np.diff(descriptors[:order], level)[0], packed)
            )
    return packed[:count]
