"""Functions for bounding boxes, longitudes and grid axes. All coordinates are in decimal degrees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, to_column

GLOBE = (-180.0, -90.0, 180.0, 90.0)

# In pixels. Sizes such as 0.05° are inexact in floating point, so edges within this tolerance are treated as equal.
EDGE_TOLERANCE = 1e-9


class Box(NamedTuple):
    """A longitude/latitude bounding box whose edges are columns. It never wraps across the antimeridian."""

    west: Column
    south: Column
    east: Column
    north: Column

    @classmethod
    def of(cls, struct_col: str) -> Box:
        """Create a box from a struct column."""
        return cls(*(F.col(f"{struct_col}.{edge}") for edge in cls._fields))

    @classmethod
    def fixed(cls, bounds: Sequence[float]) -> Box:
        """Create a box of literals from (west, south, east, north)."""
        return cls(*(F.lit(float(edge)) for edge in bounds))

    @classmethod
    def footprint(
        cls, px_deg: float, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
    ) -> Box:
        """Return the footprint of a square pixel of size ``px_deg`` centred on the point."""
        lat = to_column(lat)
        lon = to_column(lon)
        half_size = px_deg * (0.5 - EDGE_TOLERANCE)
        return cls(lon - half_size, lat - half_size, lon + half_size, lat + half_size)

    def overlaps(self, other: Box) -> Column:
        """Check whether the boxes share any area. Boxes that only touch do not overlap."""
        lon_overlaps = (self.west < other.east) & (other.west < self.east)
        return lon_overlaps & (self.south < other.north) & (other.south < self.north)

    def holds(self, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
        """Check whether the box contains the point, edges included."""
        return to_column(lat).between(self.south, self.north) & to_column(lon).between(
            self.west, self.east
        )

    def within(self, other: Box) -> Box:
        """Return the intersection with ``other``. It has zero area or inverted edges if the boxes do not overlap."""
        return Box(
            F.greatest(self.west, other.west),
            F.greatest(self.south, other.south),
            F.least(self.east, other.east),
            F.least(self.north, other.north),
        )

    def grown(self, degrees: float) -> Box:
        return Box(
            self.west - degrees,
            self.south - degrees,
            self.east + degrees,
            self.north + degrees,
        )

    def around(self) -> Box:
        """Aggregate a group's boxes into their minimum bounding box."""
        return Box(
            F.min(self.west), F.min(self.south), F.max(self.east), F.max(self.north)
        )

    def as_struct(self) -> Column:
        return F.struct(*(edge.alias(name) for name, edge in self._asdict().items()))


def wrap_longitude(lon: ColumnOrName = "lon") -> Column:
    """Wrap a longitude to [-180, 180). In-range values are preserved exactly, so they are safe as join keys."""
    lon = to_column(lon)
    return lon - F.floor((lon + 180) / 360) * 360


def nearest_on_axis(axis: ColumnOrName, target: ColumnOrName) -> Column:
    """Return the ``axis`` coordinate nearest to ``target``, with no distance limit. Ties go to the larger one."""
    target = to_column(target)

    def find_nearest_neighbour(sorted_coords: Column) -> Column:
        position = F.array_position(sorted_coords, target).cast("int")
        below = F.get(sorted_coords, position - 2)
        above = F.get(sorted_coords, position)
        return F.when(above - target > target - below, below).otherwise(
            F.coalesce(above, below)
        )

    # Use a single-element transform so the sorted array is evaluated once instead of at every reference.
    return F.transform(
        F.array(F.sort_array(F.array_append(axis, target))), find_nearest_neighbour
    )[0]
