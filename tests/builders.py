"""Row builders for the input tables, with defaults for fields a test does not set. All data is synthetic."""

from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet.sources.tables import Tables

NAN = float("nan")


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def days(*numbers: int) -> list[date]:
    return [day(number) for number in numbers]


def hour(hour_offset: int) -> datetime:
    """Return the timestamp ``hour_offset`` hours after the start of day 1."""
    return datetime(2024, 1, 1) + timedelta(hours=hour_offset)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    arrow_schema = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, schema in Tables.schemas().items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), _arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


_DEFAULT_SERIES = {"dataset_id": "drizzle", "scene": "vale", "var_name": "rain"}


def dataset(*variables: dict, **overrides) -> dict:
    defaults = {
        "dataset_id": "drizzle",
        "product": "drizzle",
        "edition": "v1",
        "description": "Test rain",
    }
    source = {
        "source_kind": "daily_files",
        "start_date": day(1),
        "lag_days": 0,
        "tile_size_deg": 1,
    }
    return {
        **defaults,
        **source,
        "vars": list(variables) or [{"var_name": "rain", "units": "mm"}],
        **overrides,
    }


def scene(name: str = "vale", box: tuple = (0, 0, 1, 1), **other) -> dict:
    bounds = dict(zip(("west", "south", "east", "north"), box))
    return {
        "scene": name,
        "scene_num": 1,
        "scene_kind": "country",
        "description": "",
        **bounds,
        **other,
    }


def grid(**other) -> dict:
    """Build a cube grid row matching the default raster and scene."""
    axes = {
        "lats": [0.75, 0.25],
        "lons": [0.25, 0.75],
        "axis_start": day(1),
        "axis_end": day(10),
    }
    return {**_DEFAULT_SERIES, **axes, "var_names": ["rain"], **other}


def make_cell(
    day_number: int, val: float | None, lat: float = 0.75, lon: float = 0.25, **other
) -> dict:
    return {
        **_DEFAULT_SERIES,
        "obs_date": day(day_number),
        "lat": lat,
        "lon": lon,
        "val": val,
        **other,
    }


def ledger(written: tuple = (), missing: tuple = (), **other) -> dict:
    return {
        **_DEFAULT_SERIES,
        "written_days": days(*written),
        "missing_days": days(*missing),
        **other,
    }


def make_raster(
    raster_id: int, day_number: int, pixels: list | tuple | None = (1, 2, 3, 4), **other
) -> dict:
    """Build a 2x2 raster row covering the default scene. ``landed_at`` increases with ``raster_id``."""
    geometry = {"west": 0, "north": 1, "px_deg": 0.5, "n_rows": 2, "n_cols": 2}
    metadata = {
        "raster_id": raster_id,
        "obs_date": day(day_number),
        "landed_at": hour(raster_id),
    }
    return {**_DEFAULT_SERIES, **metadata, **geometry, "pixels": pixels, **other}


def hourly(
    hour_offset: int, val: float | None, lat: float = 0.25, lon: float = 0.25, **other
) -> dict:
    field = {"dataset_id": "drizzle", "cadence": "hourly", "field_name": "fall"}
    return {
        **field,
        "valid_time": hour(hour_offset),
        "lat": lat,
        "lon": lon,
        "val": val,
        **other,
    }


def make_forecast(
    cycle: int,
    step: int,
    val: float | None,
    lat: float = 0.25,
    lon: float = 0.25,
    **other,
) -> dict:
    field = {"dataset_id": "drizzle", "source_file": "wet", "file_field": "fall"}
    return {
        **field,
        "cycle_time": hour(cycle),
        "step_hours": step,
        "lat": lat,
        "lon": lon,
        "val": val,
        **other,
    }


def fetch(
    fetch_id: int, requested_days: tuple = (1,), status: int | None = 200, **other
) -> dict:
    outcome = {
        "asked_days": days(*requested_days),
        "got_days": days(*requested_days),
        "http_status": status,
    }
    return {
        **_DEFAULT_SERIES,
        "fetch_id": fetch_id,
        "run_id": 1,
        "finished_at": hour(fetch_id),
        **outcome,
        **other,
    }


def make_site(site_id: int, lat: float | None, lon: float | None, **other) -> dict:
    return {**_DEFAULT_SERIES, "site_id": site_id, "lat": lat, "lon": lon, **other}


def make_archive_object(key: str, json_text: str | None = None, **other) -> dict:
    return {
        "object_key": key,
        "size_bytes": 1,
        "modified_at": hour(0),
        "json_text": json_text,
        **other,
    }


def tile_key(day_number: int, tile: str = "n00e000") -> str:
    return f"drizzle/v1/rain/{tile}/drizzle_rain_{day(day_number):%Y%m%d}_{tile}.tif"
