"""Functions for the fixed tile grid.

Tiles are squares aligned to multiples of the tile size and identified by their south-west corner.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, to_column
from isohyet.functions.geo import GLOBE, Box

DEFAULT_TILE_SIZE = 10

# Hemisphere and whole degrees for latitude, then for longitude, e.g. s20w080.
TILE_ID_PATTERN = "[ns][0-9]{2}[ew][0-9]{3}"
TILE_ID_FORMAT = "%s%02d%s%03d"


def checked_tile_size(configured_size: ColumnOrName = "tile_size_deg") -> Column:
    """The tile size in degrees. The query fails if it is not a positive divisor of 180."""
    size = F.coalesce(configured_size, F.lit(DEFAULT_TILE_SIZE))
    error_message = F.format_string(
        "tile size must be a positive divisor of 180, got %d", size
    )
    return F.when((size > 0) & (F.try_mod(F.lit(180), size) == 0), size).otherwise(
        F.raise_error(error_message)
    )


def tile_floor(degrees: ColumnOrName, size: ColumnOrName = "tile_size") -> Column:
    """Round a coordinate down to a tile edge."""
    return F.floor(to_column(degrees) / to_column(size)) * to_column(size)


def tile_ceiling(degrees: ColumnOrName, size: ColumnOrName = "tile_size") -> Column:
    """Round a coordinate up to a tile edge."""
    return F.ceil(to_column(degrees) / to_column(size)) * to_column(size)


def tile_id(
    south: ColumnOrName = "tile_south", west: ColumnOrName = "tile_west"
) -> Column:
    """Build a tile ID from its south-west corner. Zero is treated as north and east."""
    south, west = to_column(south), to_column(west)
    north_south = F.when(south < 0, "s").otherwise("n")
    east_west = F.when(west < 0, "w").otherwise("e")
    return F.format_string(
        TILE_ID_FORMAT, north_south, F.abs(south), east_west, F.abs(west)
    )


def tile_at(
    lat: ColumnOrName = "lat",
    lon: ColumnOrName = "lon",
    size: ColumnOrName = "tile_size",
) -> Column:
    """Return the ID of the tile containing a point. A point on an edge belongs to the tile north or east of it."""
    return tile_id(tile_floor(lat, size), tile_floor(lon, size))


def tile_bounds(
    id_col: ColumnOrName = "tile_id", size: ColumnOrName = "tile_size"
) -> Box:
    """Parse a tile ID into its bounding box. A malformed ID fails the query; coordinate ranges are not validated."""
    id_col = to_column(id_col)
    error = F.raise_error(F.concat(F.lit("malformed tile id: "), id_col))
    signed_id = F.when(
        id_col.rlike(rf"^{TILE_ID_PATTERN}\z"), F.translate(id_col, "nsew", "+-+-")
    ).otherwise(error)
    south = F.substring(signed_id, 1, 3).cast("int")
    west = F.substring(signed_id, 4, 4).cast("int")
    return Box(west, south, west + to_column(size), south + to_column(size))


def snap_box(box: Box, size: ColumnOrName = "tile_size") -> Box:
    """Snap a box outward to tile edges and clamp it to the global extent. Null edges default to the global extent."""
    lower = (tile_floor(edge, size) for edge in (box.west, box.south))
    upper = (tile_ceiling(edge, size) for edge in (box.east, box.north))
    return Box(*lower, *upper).within(Box.fixed(GLOBE))


def tile_edges(low: Column, high: Column, size: ColumnOrName = "tile_size") -> Column:
    """Return the lower edges of the tiles that overlap ``low`` to ``high`` along one axis, in ascending order."""
    first = tile_floor(low, size)
    last = tile_ceiling(high, size) - to_column(size)
    return F.when(
        low < high, F.sequence(first.cast("int"), last.cast("int"), size)
    ).otherwise(F.array())
