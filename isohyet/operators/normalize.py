"""Normalize external cell tables with varying column names and conventions to the library's schema."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from isohyet.functions.geo import Box, wrap_longitude
from isohyet.functions.values import mask_nodata
from isohyet.operators.spatial import clip_footprints

# Coordinate column names used by sources, in order of precedence.
LATITUDE_NAMES = ("latitude", "lat", "y")
LONGITUDE_NAMES = ("longitude", "lon", "x")
TIME_NAMES = ("valid_time", "time")


def find_first_present(
    candidates: Sequence[str], available: Iterable[str]
) -> str | None:
    available = set(available)
    return next((name for name in candidates if name in available), None)


def resolve_layout(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """Rename and cast to ``lat``, ``lon``, ``val`` and, if there is a time column, ``valid_time``; drop the rest.

    ``value_col`` is the measurement column. It defaults to the first non-coordinate column of a fractional type.
    """
    coordinate_cols = {*LATITUDE_NAMES, *LONGITUDE_NAMES, *TIME_NAMES}
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    column_mapping = {
        "valid_time": find_first_present(TIME_NAMES, df.columns),
        "lat": find_first_present(LATITUDE_NAMES, df.columns),
        "lon": find_first_present(LONGITUDE_NAMES, df.columns),
        "val": value_col
        or next(
            (name for name in fractional_cols if name not in coordinate_cols), None
        ),
    }
    missing_cols = [
        target for target in ("lat", "lon", "val") if column_mapping[target] is None
    ]
    if missing_cols:
        raise ValueError(f"no column for {', '.join(missing_cols)} among {df.columns}")
    types = {
        "valid_time": "timestamp_ntz",
        "lat": "double",
        "lon": "double",
        "val": "float",
    }
    return df.select(
        *(
            df[source].cast(types[target]).alias(target)
            for target, source in column_mapping.items()
            if source
        )
    )


def standardize_cells(
    df: DataFrame,
    px_deg: float,
    bounds: Sequence[float] | None = None,
    nodata: float | None = None,
) -> DataFrame:
    """Standardize column names, wrap longitudes to [-180, 180), null out nodata and keep pixels overlapping ``bounds``."""
    masked_val = mask_nodata("val", F.lit(nodata).cast("float"))
    cells = resolve_layout(df).withColumns({"lon": wrap_longitude(), "val": masked_val})
    return (
        cells if bounds is None else clip_footprints(cells, Box.fixed(bounds), px_deg)
    )


def union_daily_maps(cells_by_date: Mapping[date, DataFrame]) -> DataFrame:
    """Add ``obs_date`` to each day's cells and union them. The dates need not be sorted or contiguous."""
    return reduce(
        DataFrame.unionByName,
        (
            cells.withColumn("obs_date", F.lit(day))
            for day, cells in cells_by_date.items()
        ),
    )
