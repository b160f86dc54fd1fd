"""Encode and decode single-band float32 GeoTIFF files with uncompressed or DEFLATE strips (TIFF 6.0, GeoTIFF 1.1).

Unsupported formats raise ``ValueError``.
"""

import math
import struct
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from xml.sax.saxutils import escape

import numpy as np

# TIFF, GeoTIFF and GDAL tag numbers.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
BANDS = 277
ROWS_PER_STRIP = 278
STRIP_SIZES = 279
PREDICTOR = 317
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
METADATA = 42112
NODATA = 42113

# TIFF field types, with their ``struct`` codes.
TEXT, SHORT, LONG, DOUBLE = 2, 3, 4, 12
TYPE_CODES = {TEXT: "s", SHORT: "H", LONG: "I", DOUBLE: "d"}

BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
UNCOMPRESSED, DEFLATE, OLD_DEFLATE = 1, 8, 32946
IEEE_FLOAT = 3

# The GeoTIFF key directory for geographic coordinates, PixelIsArea and EPSG:4326.
WGS84_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)


class Image(NamedTuple):
    """A raster: row-major pixels starting at the north-west, the outer north-west corner, and the pixel size."""

    values: np.ndarray
    west: float
    north: float
    dx: float
    dy: float
    nodata: float | None = None


def encode(image: Image, metadata: Mapping[str, object] | None = None) -> bytes:
    """Encode an image as a compressed GeoTIFF. The output is deterministic for a given image and metadata."""
    height, width = image.values.shape
    strip = zlib.compress(image.values.astype("<f4").tobytes())
    items = "".join(
        f'<Item name="{name}">{escape(str(value))}</Item>'
        for name, value in (metadata or {}).items()
    )
    tags = {
        WIDTH: (LONG, [width]),
        HEIGHT: (LONG, [height]),
        BITS: (SHORT, [32]),
        COMPRESSION: (SHORT, [DEFLATE]),
        PHOTOMETRIC: (SHORT, [1]),
        STRIP_OFFSETS: (LONG, [8]),
        BANDS: (SHORT, [1]),
        ROWS_PER_STRIP: (LONG, [height]),
        STRIP_SIZES: (LONG, [len(strip)]),
        SAMPLE_FORMAT: (SHORT, [IEEE_FLOAT]),
        PIXEL_SCALE: (DOUBLE, [image.dx, image.dy, 0]),
        TIE_POINT: (DOUBLE, [0, 0, 0, image.west, image.north, 0]),
        GEO_KEYS: (SHORT, WGS84_KEYS),
        METADATA: (TEXT, f"<GDALMetadata>{items}</GDALMetadata>\0".encode()),
    }
    if image.nodata is not None:
        tags[NODATA] = (TEXT, f"{float(image.nodata)!r}\0".encode())

    body = _pad_to_even_length(strip)
    directory = struct.pack("<H", len(tags))
    for tag, (field_type, values) in tags.items():
        packed = (
            values
            if field_type == TEXT
            else struct.pack(f"<{len(values)}{TYPE_CODES[field_type]}", *values)
        )
        if len(packed) > 4:
            packed, body = struct.pack("<I", 8 + len(body)), body + _pad_to_even_length(
                packed
            )
        directory += struct.pack("<HHI4s", tag, field_type, len(values), packed)
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + directory + bytes(4)


def decode(content: bytes) -> Image:
    """Decode the first image in a GeoTIFF file."""
    byte_order = BYTE_ORDERS.get(content[:4])
    if byte_order is None:
        raise ValueError("not a TIFF file")
    try:
        tags = _read_tags(content, byte_order)
        (dx, dy, _), (column, row, _, x, y, *_) = tags[PIXEL_SCALE], tags[TIE_POINT]
        if not (dx > 0 and dy > 0 and math.isfinite(dx + dy + x + y + column + row)):
            raise ValueError("TIFF file with an unusable georeference")
        nodata = float(tags[NODATA][0].rstrip(b"\0")) if NODATA in tags else None
        return Image(
            _read_pixels(content, byte_order, tags),
            x - column * dx,
            y + row * dy,
            dx,
            dy,
            nodata,
        )
    except KeyError as error:
        raise ValueError(f"TIFF file without tag {error}") from error
    except (struct.error, zlib.error, IndexError, TypeError, AttributeError) as error:
        raise ValueError(f"damaged TIFF file: {error}") from error


def _pad_to_even_length(content: bytes) -> bytes:
    return content + bytes(len(content) % 2)


def _read_tags(content: bytes, byte_order: str) -> dict[int, tuple]:
    (ifd_offset,) = struct.unpack_from(f"{byte_order}I", content, 4)
    (n_tags,) = struct.unpack_from(f"{byte_order}H", content, ifd_offset)
    tags = {}
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_tags, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            f"{byte_order}HHII", content, entry_offset
        )
        if field_type in TYPE_CODES:
            fmt = f"{byte_order}{count}{TYPE_CODES[field_type]}"
            tags[tag] = struct.unpack_from(
                fmt,
                content,
                value_offset if struct.calcsize(fmt) > 4 else entry_offset + 8,
            )
    return tags


def _read_pixels(content: bytes, byte_order: str, tags: dict[int, tuple]) -> np.ndarray:
    bands, bits, sample_format, predictor, compression = (
        tags.get(tag, [1])[0]
        for tag in (BANDS, BITS, SAMPLE_FORMAT, PREDICTOR, COMPRESSION)
    )
    if (bands, bits, sample_format, predictor) != (
        1,
        32,
        IEEE_FLOAT,
        1,
    ) or compression not in (UNCOMPRESSED, DEFLATE, OLD_DEFLATE):
        raise ValueError(
            "only one float32 band in plain or DEFLATE strips is supported"
        )
    strips = [
        content[start : start + size]
        for start, size in zip(tags[STRIP_OFFSETS], tags[STRIP_SIZES])
    ]
    raw = b"".join(
        strips if compression == UNCOMPRESSED else map(zlib.decompress, strips)
    )
    height, width = tags[HEIGHT][0], tags[WIDTH][0]
    if not 0 < 4 * height * width <= len(raw):
        raise ValueError("TIFF file with too few pixels")
    return (
        np.frombuffer(raw, f"{byte_order}f4", height * width)
        .astype(np.float32)
        .reshape(height, width)
    )
