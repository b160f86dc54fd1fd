"""Missing value handling. Sources use null, NaN or a nodata sentinel; the library uses null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName, to_column


def has_data(val: ColumnOrName = "val") -> Column:
    """Check whether a value is neither null nor NaN."""
    return F.isnotnull(val) & ~F.isnan(val)


def nan_to_null(val: ColumnOrName = "val") -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(val, F.lit(None))


def choose_sentinel(
    dataset_nodata: ColumnOrName = "nodata", file_nodata: ColumnOrName = "nodata_tag"
) -> Column:
    """Return the dataset's nodata sentinel, falling back to the file's, as a 32-bit float to compare with pixels."""
    return F.coalesce(dataset_nodata, file_nodata).cast("float")


def mask_nodata(val: ColumnOrName, sentinel: ColumnOrName = "sentinel") -> Column:
    """Replace a pixel value with null if it is NaN or equals the nodata sentinel."""
    return F.when(~to_column(val).eqNullSafe(to_column(sentinel)), nan_to_null(val))
