"""Functions that build archive object keys and source file URLs.

Each function expects the DataFrame to have the columns named in its pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isohyet.functions import ColumnOrName
from isohyet.functions.days import period_label

MARKER_FOLDER = "_empty"
LEDGER_FOLDER = "_ledger"

DAILY_FILE_KINDS = ("daily_files", "web_geotiff")

# Maps each placeholder in a daily file's URL template to its date format pattern.
URL_PLACEHOLDERS = {"{year}": "yyyy", "{month:02d}": "MM", "{day:02d}": "dd"}

# URL formats of monthly forecast files, by source kind. Arguments: base URL, year, year and month, source file.
MONTHLY_FILE_URLS = {
    "analysis": "%1$s/%2$s/%3$s/%4$s.gdas.%3$s.grib2",
    "reforecast": "%1$s/%2$s/%4$s.gdas.%3$s.grb2",
}


def tile_key() -> Column:
    """Build the object key of a tile.

    Pattern: ``{product}/{edition}/{var_name}/{tile_id}/{product}_{var_name}_{obs_date}_{tile_id}.tif``
    """
    file_name = F.expr(
        "concat_ws('_', product, var_name, date_format(obs_date, 'yyyyMMdd'), tile_id) || '.tif'"
    )
    return F.concat_ws("/", "product", "edition", "var_name", "tile_id", file_name)


def marker_key() -> Column:
    """Build the object key of the marker file that lists a day's empty tiles.

    Pattern: ``{product}/{edition}/_empty/{var_name}/{obs_date}.json``
    """
    file_name = F.expr("date_format(obs_date, 'yyyyMMdd') || '.json'")
    return F.concat_ws(
        "/", "product", "edition", F.lit(MARKER_FOLDER), "var_name", file_name
    )


def ledger_key() -> Column:
    """Build the object key of a ledger: ``{product}/{edition}/_ledger/{scene}/{var_name}.json``."""
    return F.concat_ws(
        "/",
        "product",
        "edition",
        F.lit(LEDGER_FOLDER),
        "scene",
        F.expr("var_name || '.json'"),
    )


def cube_location() -> Column:
    """Build the location a cube is published under: ``{product}/{edition}/{scene}``."""
    return F.concat_ws("/", "product", "edition", "scene")


def granule_key(day: ColumnOrName, period: ColumnOrName) -> Column:
    """Build the key of the granule (download unit) containing the date: ``{product}:{var_name}:{period}``."""
    return F.concat_ws(":", "product", "var_name", period_label(day, period))


def source_url(day: ColumnOrName = "obs_date") -> Column:
    """Build the source file URL for a variable and date. Return null for queued sources or incomplete settings."""
    daily_url = F.col("url_template")
    for placeholder, pattern in URL_PLACEHOLDERS.items():
        daily_url = F.replace(
            daily_url, F.lit(placeholder), F.date_format(day, pattern)
        )
    url = F.when(F.col("source_kind").isin(*DAILY_FILE_KINDS), daily_url)
    format_args = [
        "base_url",
        F.date_format(day, "yyyy"),
        F.date_format(day, "yyyyMM"),
        "source_file",
    ]
    is_configured = F.expr("base_url IS NOT NULL AND source_file IS NOT NULL")
    for kind, url_format in MONTHLY_FILE_URLS.items():
        url = url.when(
            (F.col("source_kind") == kind) & is_configured,
            F.format_string(url_format, *format_args),
        )
    return url
