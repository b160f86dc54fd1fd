"""Parse the tile archive's object listing into DataFrames of published tiles and known empty tiles.

No file is written for empty tiles (e.g. open ocean). Instead, one *marker* file per variable and day lists them so
that later runs skip them. Objects that are neither tiles nor markers are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.keys import MARKER_FOLDER, tile_key
from isohyet.functions.tiles import TILE_ID_PATTERN, tile_at, tile_bounds
from isohyet.operators.layout import with_columns_evaluated_once
from isohyet.operators.settings import get_dataset_settings
from isohyet.schemas import TILE_KEYS, VARIABLE_KEYS, VARIABLE_DAY_KEYS

MAX_INCOMPLETE_DATES_SHOWN = 10

_TILE_KEY_PATTERN = (
    rf"^([^/]++)/[^/]++/([^/]++)/({TILE_ID_PATTERN})/\1_\2_([0-9]{{8}})_\3\.tif\z"
)
_MARKER_KEY_PATTERN = (
    rf"^([^/]++)/([^/]++)/{MARKER_FOLDER}/([^/]++)/([0-9]{{8}})\.json\z"
)
_IS_WELL_FORMED = "obs_date IS NOT NULL AND dataset_id IS NOT NULL"

# Strictly match a JSON array of strings. Spark's parser alone would also accept numbers and single quotes.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_STRING_ARRAY = rf"^{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_STRING}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE})*+)?\]{_JSON_WHITESPACE}\z"


def _parse_keys(objects: DataFrame, datasets: DataFrame, key_pattern: str) -> DataFrame:
    """Resolve each object's dataset and parse ``obs_date`` from group 4 of ``key_pattern`` (null if no valid date)."""
    with_digits = with_columns_evaluated_once(
        objects, digits=F.regexp_extract("object_key", key_pattern, 4)
    )
    date_expr = "try_cast(concat_ws('-', left(digits, 4), substr(digits, 5, 2), right(digits, 2)) AS DATE)"
    return _with_dataset_id(
        with_columns_evaluated_once(
            with_digits, obs_date=F.expr(f"IF(digits >= '0001', {date_expr}, NULL)")
        ),
        datasets,
    )


def _with_dataset_id(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Split each key into ``parts`` and look up ``dataset_id`` by product and edition (null if unknown)."""
    with_parts = with_columns_evaluated_once(objects, parts=F.split("object_key", "/"))
    with_join_keys = with_parts.selectExpr(
        "*", "parts[0] AS product", "get(parts, 1) AS edition"
    )
    return with_join_keys.join(
        get_dataset_settings(datasets, "product", "edition"),
        ["product", "edition"],
        "left",
    )


def parse_tile_versions(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return every object version that has a well-formed tile key, with the fields parsed from that key."""
    tiles = _parse_keys(
        objects.where("endswith(object_key, '.tif')"), datasets, _TILE_KEY_PATTERN
    ).where(_IS_WELL_FORMED)
    parsed_tiles = tiles.selectExpr(
        "*", "get(parts, 2) AS var_name", "get(parts, 3) AS tile_id"
    )
    return parsed_tiles.select("object_key", *TILE_KEYS, "modified_at", "size_bytes")


def find_malformed_tile_keys(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return keys that look like rasters but are not valid tile keys for a known dataset."""
    rasters = _parse_keys(
        objects.where("contains(lower(object_key), '.tif')"),
        datasets,
        _TILE_KEY_PATTERN,
    )
    return rasters.where(f"NOT ({_IS_WELL_FORMED})").select("object_key").distinct()


def scan_tiles(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one row per published tile, with its bounds and the metadata of its latest version."""
    versions = (
        parse_tile_versions(objects, datasets)
        .groupBy("object_key", *TILE_KEYS, "modified_at")
        .agg(F.expr("max(size_bytes) AS size"))
    )
    tiles = versions.groupBy("object_key", *TILE_KEYS).agg(
        *exprs(
            "count(*) AS n_saves",
            "max(modified_at) AS modified_at",
            "max_by(size, modified_at) AS size_bytes",
        )
    )
    with_bounds = tiles.join(
        get_dataset_settings(datasets, "tile_size"), "dataset_id"
    ).withColumn("bounds", tile_bounds().as_struct())
    return with_bounds.select(
        "object_key", *TILE_KEYS, "bounds.*", "n_saves", "modified_at", "size_bytes"
    )


def count_objects_per_variable(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count the distinct keys under each variable's prefix as ``n_objects``, including malformed ones."""
    variable_objects = (
        _with_dataset_id(objects, datasets)
        .where("size(parts) > 3")
        .selectExpr("dataset_id", "get(parts, 2) AS var_name", "object_key")
    )
    return (
        variable_objects.distinct()
        .groupBy(*VARIABLE_KEYS)
        .agg(F.expr("count(*) AS n_objects"))
    )


def parse_marker_versions(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return every marker version with its ``tile_ids`` (null if the content is not a JSON array of strings)."""
    markers = _parse_keys(
        objects.where("endswith(object_key, '.json')"), datasets, _MARKER_KEY_PATTERN
    ).where(_IS_WELL_FORMED)
    tile_ids = F.when(
        F.col("json_text").rlike(_JSON_STRING_ARRAY),
        F.from_json("json_text", "ARRAY<STRING>"),
    )
    return with_columns_evaluated_once(markers, tile_ids=tile_ids).selectExpr(
        "dataset_id", "get(parts, 3) AS var_name", "obs_date", "tile_ids"
    )


def settled_tiles(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Union the ``archived`` tiles with the tiles marked as empty. The result may contain duplicates."""
    archived_tiles = parse_tile_versions(objects, datasets).selectExpr(
        *TILE_KEYS, "true AS archived"
    )
    empty_tiles = parse_marker_versions(objects, datasets).selectExpr(
        *VARIABLE_DAY_KEYS, "explode(tile_ids) AS tile_id", "false AS archived"
    )
    return archived_tiles.unionByName(empty_tiles)


def get_tile_states(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the ``state`` of each processed tile: published if it is archived, otherwise empty."""
    return (
        settled_tiles(objects, datasets)
        .groupBy(*TILE_KEYS)
        .agg(F.expr("IF(bool_or(archived), 'published', 'empty') AS state"))
    )


def merge_markers(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Union the tile ids across each marker's versions. ``stale_ids`` are tiles that are marked empty but archived."""
    entries = parse_marker_versions(objects, datasets).selectExpr(
        "*", "explode_outer(tile_ids) AS tile_id"
    )
    marked_tiles = entries.selectExpr(
        *TILE_KEYS, "tile_ids IS NULL AS bad_save"
    ).distinct()
    archived_tiles = (
        parse_tile_versions(objects, datasets)
        .selectExpr(*TILE_KEYS, "true AS archived")
        .distinct()
    )
    return (
        marked_tiles.join(archived_tiles, TILE_KEYS, "left")
        .groupBy(*VARIABLE_DAY_KEYS)
        .agg(
            *exprs(
                "sort_array(collect_set(tile_id)) AS tile_ids",
                "sort_array(collect_set(tile_id) FILTER (WHERE archived)) AS stale_ids",
                "bool_or(bad_save) AS had_bad_save",
            )
        )
    )


def count_tiles_per_day(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return ``n_tiles`` for each day with tiles. ``is_short`` flags days below the variable's maximum daily count."""
    daily_counts = (
        parse_tile_versions(objects, datasets)
        .select(*TILE_KEYS)
        .distinct()
        .groupBy(*VARIABLE_DAY_KEYS)
        .agg(F.expr("count(*) AS n_tiles"))
    )
    max_tiles = F.max("n_tiles").over(Window.partitionBy(*VARIABLE_KEYS))
    return daily_counts.withColumn("usual_tiles", max_tiles).selectExpr(
        "*", "n_tiles < usual_tiles AS is_short"
    )


def summarize_tile_inventory(objects: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize tile counts, date coverage and the earliest incomplete dates for each configured variable."""
    variable_stats = (
        count_tiles_per_day(objects, datasets)
        .groupBy(*VARIABLE_KEYS)
        .agg(
            *exprs(
                "sum(n_tiles) AS n_tiles",
                "count(*) AS n_dates",
                "min(obs_date) AS first_date",
                "max(obs_date) AS last_date",
                "min(n_tiles) AS min_tiles",
                "max(n_tiles) AS max_tiles",
                "count_if(is_short) AS n_short",
                f"slice(sort_array(collect_list(obs_date) FILTER (WHERE is_short)), 1, {MAX_INCOMPLETE_DATES_SHOWN}) AS short_dates",
            )
        )
    )
    variables = datasets.selectExpr("dataset_id", "explode(vars.var_name) AS var_name")
    inventory = variables.join(variable_stats, VARIABLE_KEYS, "left").fillna(
        0, ["n_tiles", "n_dates", "n_short"]
    )
    return inventory.withColumn("short_dates", F.expr("coalesce(short_dates, array())"))


def locate_sites(
    sites: DataFrame, objects: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return each site's tile, with the number of published days and the latest key in the site's date range.

    Dates are aggregated per tile before the join to avoid row fan-out when many sites share a tile.
    """
    valid_sites = sites.dropna(subset=["lat", "lon"]).join(
        get_dataset_settings(datasets, "product", "edition", "tile_size"), "dataset_id"
    )
    published_days = (
        parse_tile_versions(objects, datasets)
        .groupBy(*VARIABLE_KEYS, "tile_id")
        .agg(F.collect_set("obs_date").alias("days"))
    )
    in_period = (
        "day -> day BETWEEN coalesce(first_day, day) AND coalesce(final_day, day)"
    )
    site_tiles = (
        valid_sites.withColumn("tile_id", tile_at())
        .join(published_days, [*VARIABLE_KEYS, "tile_id"], "left")
        .withColumn("days", F.expr(f"filter(coalesce(days, array()), {in_period})"))
        .selectExpr(
            "*", "bigint(size(days)) AS n_published", "array_max(days) AS obs_date"
        )
    )
    return site_tiles.select(
        "site_id",
        "tile_id",
        "n_published",
        F.when(F.col("n_published") > 0, tile_key()).alias("latest_key"),
    )
