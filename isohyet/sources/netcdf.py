"""Decode daily gridded data from classic NetCDF files with fixed-size dimensions.

Unsupported files raise ``ValueError``; there is no best-effort parsing.
"""

import math
import re
from collections.abc import Callable
from datetime import date
from typing import Any, NamedTuple

import numpy as np

from isohyet.operators.normalize import (
    LATITUDE_NAMES,
    LONGITUDE_NAMES,
    TIME_NAMES,
    find_first_present,
)

# NumPy dtypes for the classic format's type codes, and for file offsets in CDF-1 and CDF-2.
VALUE_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
OFFSET_TYPES = {b"CDF\x01": ">u4", b"CDF\x02": ">u8"}

SECONDS_PER_UNIT = {"days": 86400, "hours": 3600, "minutes": 60, "seconds": 1}
DEFAULT_TIME_UNITS = "days since 1970-01-01"


class Field(NamedTuple):
    """Gridded ``values`` indexed by (day, latitude, longitude), with coordinates as stored in the file."""

    days: list[date]
    lats: np.ndarray
    lons: np.ndarray
    values: np.ndarray


class _Variable(NamedTuple):
    dimensions: list[str]
    attributes: dict[str, np.ndarray]
    values: np.ndarray


def decode(content: bytes) -> Field:
    """Decode the first variable in the file that has both spatial dimensions."""
    if content[:4] not in OFFSET_TYPES:
        raise ValueError("not a classic NetCDF file")
    try:
        variables = _HeaderReader(content).variables()
        time, lat, lon = (
            _find_coordinate(variables, names)
            for names in (TIME_NAMES, LATITUDE_NAMES, LONGITUDE_NAMES)
        )
        axes = [coordinate.dimensions[0] for coordinate in (time, lat, lon)]
        data_vars = [
            variable
            for variable in variables.values()
            if set(axes[1:]) <= set(variable.dimensions)
        ]
        if not data_vars:
            raise ValueError("no variable has both spatial dimensions")
        values = data_vars[0].values.transpose(
            [data_vars[0].dimensions.index(axis) for axis in axes]
        )
        return Field(
            _days(time),
            lat.values.astype(float),
            lon.values.astype(float),
            _unpack(values, data_vars[0].attributes),
        )
    except (LookupError, OverflowError, ValueError) as error:
        raise ValueError(f"unreadable NetCDF file: {error}") from error


def _find_coordinate(
    variables: dict[str, _Variable], candidate_names: tuple[str, ...]
) -> _Variable:
    name = find_first_present(candidate_names, variables)
    if name is None:
        raise ValueError(f"no coordinate named {' or '.join(candidate_names)}")
    return variables[name]


def _days(time: _Variable) -> list[date]:
    units = (
        time.attributes["units"].tobytes().decode()
        if "units" in time.attributes
        else DEFAULT_TIME_UNITS
    )
    units_match = re.match(r"(\w+) since (\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d)?)", units)
    if units_match is None:
        raise ValueError(f"unknown time units {units!r}")
    elapsed = (time.values.astype(float) * SECONDS_PER_UNIT[units_match[1]]).astype(
        "timedelta64[s]"
    )
    return (
        (np.datetime64(units_match[2], "s") + elapsed).astype("datetime64[D]").tolist()
    )


def _unpack(values: np.ndarray, attributes: dict[str, np.ndarray]) -> np.ndarray:
    """Convert to float32. Fill value masking, scale and offset apply only to integer (packed) data."""
    if values.dtype.kind == "i":
        scaled = values * attributes.get("scale_factor", 1.0) + attributes.get(
            "add_offset", 0.0
        )
        values = np.where(
            np.isin(values, attributes.get("_FillValue", [])), np.nan, scaled
        )
    return values.astype(np.float32)


class _HeaderReader:
    """Sequential parser for the NetCDF header, whose fields are big-endian and padded to four bytes."""

    def __init__(self, content: bytes):
        self.content, self.position = content, 8

    def variables(self) -> dict[str, _Variable]:
        dim_sizes = list(self._named(self._number).items())
        self._named(self._attribute)
        return self._named(lambda: self._variable(dim_sizes))

    def _take(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self.content, dtype, count, self.position)
        self.position += values.nbytes + -values.nbytes % 4
        return values

    def _number(self, dtype: str = ">u4") -> int:
        return int(self._take(dtype, 1)[0])

    def _named(self, read_item: Callable[[], Any]) -> dict[str, Any]:
        _, count = self._take(">u4", 2)
        return {
            self._take("S1", self._number()).tobytes().decode(): read_item()
            for _ in range(count)
        }

    def _attribute(self) -> np.ndarray:
        return self._take(VALUE_TYPES[self._number()], self._number())

    def _variable(self, dim_sizes: list[tuple[str, int]]) -> _Variable:
        dimensions = dict(
            dim_sizes[dim_id] for dim_id in self._take(">u4", self._number())
        )
        attributes = self._named(self._attribute)
        type_code, _ = self._take(">u4", 2)
        offset = self._number(OFFSET_TYPES[self.content[:4]])
        shape = tuple(dimensions.values())
        if 0 in shape:
            raise ValueError("record dimensions are not supported")
        values = np.frombuffer(
            self.content, VALUE_TYPES[type_code], math.prod(shape), offset
        ).reshape(shape)
        return _Variable(list(dimensions), attributes, values)
