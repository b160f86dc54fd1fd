"""Synthetic source file builders, implemented from the format specifications independently of the library."""

import io
import struct
import zipfile
import zlib
from datetime import date, datetime

import numpy as np


def tiff(
    rows,
    west=0.0,
    north=1.0,
    scale=(0.5, 0.5),
    order="<",
    deflate=False,
    nodata=None,
    tie_pixel=(0, 0),
    bits=32,
) -> bytes:
    """Build a GeoTIFF with one strip per row and the tags stored before the pixel data."""
    strips = [np.array(row, f"{order}f4").tobytes() for row in rows]
    strips = [zlib.compress(strip) for strip in strips] if deflate else strips
    data_offset = 1024
    tags = {
        256: ("H", [len(rows[0])]),
        257: ("H", [len(rows)]),
        258: ("H", [bits]),
        259: ("H", [8 if deflate else 1]),
        273: (
            "I",
            [data_offset + sum(map(len, strips[:n])) for n in range(len(strips))],
        ),
        278: ("H", [1]),
        279: ("I", [len(strip) for strip in strips]),
        339: ("H", [3]),
        33550: ("d", [*scale, 0]),
        33922: ("d", [*tie_pixel, 0, west, north, 0]),
        **({} if nodata is None else {42113: ("B", list(f"{nodata}\0".encode()))}),
    }
    ifd = struct.pack(f"{order}H", len(tags))
    overflow = b""
    overflow_offset = 14 + 12 * len(tags)
    for tag, (type_code, values) in tags.items():
        packed = struct.pack(f"{order}{len(values)}{type_code}", *values)
        if len(packed) > 4:
            packed, overflow = (
                struct.pack(f"{order}I", overflow_offset + len(overflow)),
                overflow + packed,
            )
        ifd += struct.pack(
            f"{order}HHI4s",
            tag,
            {"B": 2, "H": 3, "I": 4, "d": 12}[type_code],
            len(values),
            packed,
        )
    header = (b"II" if order == "<" else b"MM") + struct.pack(f"{order}HI", 42, 8)
    return (header + ifd + bytes(4) + overflow).ljust(data_offset, b"\0") + b"".join(
        strips
    )


def netcdf(
    days, lats, lons, values, names=("time", "lat", "lon"), kind=">f4", attributes=None
) -> bytes:
    """Build a NetCDF file with a scalar, three coordinates, the data field and a second field readers must ignore."""
    type_codes = {"|S1": 2, ">i2": 3, ">i4": 4, ">f4": 5, ">f8": 6}

    def pad(content: bytes) -> bytes:
        return content + bytes(-len(content) % 4)

    def encode_list(tag: int, items: dict[str, bytes]) -> bytes:
        entries = (
            struct.pack(">I", len(name)) + pad(name.encode()) + item
            for name, item in items.items()
        )
        return struct.pack(">II", tag if items else 0, len(items)) + b"".join(entries)

    field = np.array(values, kind).reshape(len(days), len(lats), len(lons))
    units = {"units": np.frombuffer(b"days since 1970-01-01", "S1")}
    variables = {
        "member": ([], np.array(0, ">i4"), {}),
        names[0]: (
            [0],
            np.array([(day - date(1970, 1, 1)).days for day in days], ">i4"),
            units,
        ),
        names[1]: ([1], np.array(lats, ">f8"), {}),
        names[2]: ([2], np.array(lons, ">f8"), {}),
        "field": ([0, 1, 2], field, attributes or {}),
        "other": ([0, 1, 2], np.zeros_like(field), {}),
    }

    def build_header(offset: int) -> bytes:
        var_defs = {}
        for name, (dimensions, data, attrs) in variables.items():
            attrs = {
                key: struct.pack(">II", type_codes[value.dtype.str], value.size)
                + pad(value.tobytes())
                for key, value in attrs.items()
            }
            size = len(pad(data.tobytes()))
            shape = struct.pack(
                f">{len(dimensions) + 1}I", len(dimensions), *dimensions
            )
            var_defs[name] = (
                shape
                + encode_list(12, attrs)
                + struct.pack(">III", type_codes[data.dtype.str], size, offset)
            )
            offset += size
        dim_lengths = {
            name: struct.pack(">I", length) for name, length in zip(names, field.shape)
        }
        return (
            b"CDF\x01"
            + bytes(4)
            + encode_list(10, dim_lengths)
            + encode_list(12, {})
            + encode_list(11, var_defs)
        )

    return build_header(len(build_header(0))) + b"".join(
        pad(data.tobytes()) for _, data, _ in variables.values()
    )


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def make_grib(
    fields: dict[tuple, list],
    lats,
    lons,
    cycle: datetime,
    step=0,
    gaussian=0,
    packing=0,
) -> bytes:
    """Build one GRIB2 message containing all ``fields``, using 11-bit simple packing at 0.1 precision.

    Fields are keyed by (discipline, category, number, level type, level). None values are masked by the bitmap.
    """

    def encode_section(number: int, body: bytes) -> bytes:
        return struct.pack(">IB", len(body) + 5, number) + body

    def encode_angle(degrees: float) -> int:
        return round(abs(degrees) * 1e6) | (degrees < 0) << 31

    corners = (
        encode_angle(lats[0]),
        encode_angle(lons[0]),
        48,
        encode_angle(lats[-1]),
        encode_angle(lons[-1]),
    )
    shape = len(lats) * len(lons), 40 if gaussian else 0, len(lons), len(lats)
    body = encode_section(1, struct.pack(">7xH5B2x", *cycle.timetuple()[:6]))
    body += encode_section(
        3,
        struct.pack(
            ">xI2xH16xII8xIIBII4xIB",
            *shape,
            *corners,
            gaussian,
            0x40 * (lats[0] < lats[-1]),
        ),
    )
    for (_, category, number, *level), values in fields.items():
        scaled_values = [round(value * 10) for value in values if value is not None]
        bit_string = "".join(
            f"{value - min(scaled_values):011b}" for value in scaled_values
        )
        body += encode_section(
            4, struct.pack(">4xBB6xBIBxI6x", category, number, 1, step, *level)
        )
        body += encode_section(
            5,
            struct.pack(
                ">IHfHHBx", len(scaled_values), packing, min(scaled_values), 0, 1, 11
            ),
        )
        body += encode_section(
            6,
            (
                b"\0" + np.packbits([value is not None for value in values]).tobytes()
                if None in values
                else b"\xff"
            ),
        )
        body += encode_section(
            7, np.packbits([int(bit) for bit in bit_string]).tobytes()
        )
    return struct.pack(">4s2xBBQ", b"GRIB", 0, 2, len(body) + 20) + body + b"7777"
