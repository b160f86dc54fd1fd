"""Table schemas and their key columns.

A *cube* is the history of one dataset over one scene (a named bounding box), a *series* is one variable
of a cube, a *slice* is a series on one day and a *cell* is a pixel centre. Timestamps are stored in UTC
without a time zone, so results do not depend on the session's time zone.
"""

CUBE_KEYS = ["dataset_id", "scene"]
SERIES_KEYS = [*CUBE_KEYS, "var_name"]
SLICE_KEYS = [*SERIES_KEYS, "obs_date"]
CELL_KEYS = ["lat", "lon"]
VARIABLE_KEYS = ["dataset_id", "var_name"]
VARIABLE_DAY_KEYS = [*VARIABLE_KEYS, "obs_date"]
TILE_KEYS = [*VARIABLE_DAY_KEYS, "tile_id"]
MIRROR_FIELD_KEYS = ["dataset_id", "field_name"]
FORECAST_FIELD_KEYS = ["dataset_id", "source_file", "file_field"]
GEOMETRY_COLUMNS = ["west", "north", "px_deg", "n_rows", "n_cols"]

# The current UTC time as TIMESTAMP_NTZ, matching how all timestamps are stored.
UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"

DATASETS = """
    dataset_id STRING, product STRING, edition STRING, description STRING, source_kind STRING,
    start_date DATE, end_date DATE, lag_days INT, nodata DOUBLE, tile_size_deg INT,
    base_url STRING, mirror_url STRING,
    vars ARRAY<STRUCT<
        var_name: STRING, units: STRING, url_template: STRING, gzipped: BOOLEAN,
        queue_field: STRING, queue_statistic: STRING,
        daily_field: STRING, hourly_field: STRING, hourly_statistic: STRING,
        source_file: STRING, file_field: STRING>>
"""

SCENES = """
    scene STRING, scene_num BIGINT, scene_kind STRING,
    west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE, description STRING
"""

CUBE_STORES = """
    dataset_id STRING, scene STRING, lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>,
    axis_start DATE, axis_end DATE, var_names ARRAY<STRING>
"""

CUBE_CELLS = "dataset_id STRING, scene STRING, var_name STRING, obs_date DATE, lat DOUBLE, lon DOUBLE, val FLOAT"

LEDGERS = "dataset_id STRING, scene STRING, var_name STRING, written_days ARRAY<DATE>, missing_days ARRAY<DATE>"

DAY_RASTERS = """
    raster_id BIGINT, dataset_id STRING, var_name STRING, obs_date DATE, landed_at TIMESTAMP_NTZ,
    west DOUBLE, north DOUBLE, px_deg DOUBLE, n_rows INT, n_cols INT, nodata_tag DOUBLE, pixels ARRAY<FLOAT>
"""

MIRROR_FIELDS = """
    dataset_id STRING, cadence STRING, field_name STRING, valid_time TIMESTAMP_NTZ,
    lat DOUBLE, lon DOUBLE, val FLOAT
"""

FORECAST_FIELDS = """
    dataset_id STRING, source_file STRING, file_field STRING, cycle_time TIMESTAMP_NTZ, step_hours INT,
    lat DOUBLE, lon DOUBLE, val FLOAT
"""

ARCHIVE_OBJECTS = (
    "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, json_text STRING"
)

RUN_REQUESTS = """
    request_id BIGINT, run_date DATE, dataset_id STRING, out_format STRING,
    scene_names ARRAY<STRING>, var_names ARRAY<STRING>, first_day DATE, final_day DATE,
    bbox STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>,
    is_overwrite BOOLEAN, source_override STRING
"""

GRANULE_FETCHES = """
    fetch_id BIGINT, run_id BIGINT, dataset_id STRING, scene STRING, var_name STRING,
    asked_days ARRAY<DATE>, got_days ARRAY<DATE>, http_status INT, error_text STRING,
    finished_at TIMESTAMP_NTZ, payload BINARY
"""

SITES = """
    site_id BIGINT, dataset_id STRING, scene STRING, var_name STRING, lat DOUBLE, lon DOUBLE,
    first_day DATE, final_day DATE, threshold DOUBLE
"""

ORIGIN_FILES = """
    file_id BIGINT, dataset_id STRING, url STRING, content_name STRING, first_day DATE, final_day DATE,
    west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE, payload BINARY
"""

ORIGIN_ANSWERS = "file_id BIGINT, attempt INT, http_status INT, cut_after BIGINT"

GRIB_CODES = """
    dataset_id STRING, source_file STRING, file_field STRING,
    discipline INT, category INT, param_number INT, level_type INT, level_value INT
"""
