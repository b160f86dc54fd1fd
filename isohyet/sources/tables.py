"""Input tables of a data folder, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet import schemas
from isohyet.operators.pruning import BlockStore, Cells
from isohyet.sources.workspace import Folder


class _ParquetTable:
    """Descriptor that lazily reads ``<folder>/<attribute name>.parquet`` on first access."""

    def __init__(self, schema: str):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, tables: Tables, owner: type) -> DataFrame:
        df = tables.spark.read.schema(self.schema).parquet(
            f"{tables.folder}/{self.name}.parquet"
        )
        setattr(tables, self.name, df)
        return df


class Tables:
    """Lazily loaded input tables. Only those a job uses must exist. Keyword arguments override individual tables."""

    datasets = _ParquetTable(schemas.DATASETS)
    scenes = _ParquetTable(schemas.SCENES)
    cube_stores = _ParquetTable(schemas.CUBE_STORES)
    cube_cells = _ParquetTable(schemas.CUBE_CELLS)
    ledgers = _ParquetTable(schemas.LEDGERS)
    day_rasters = _ParquetTable(schemas.DAY_RASTERS)
    mirror_fields = _ParquetTable(schemas.MIRROR_FIELDS)
    forecast_fields = _ParquetTable(schemas.FORECAST_FIELDS)
    archive_objects = _ParquetTable(schemas.ARCHIVE_OBJECTS)
    run_requests = _ParquetTable(schemas.RUN_REQUESTS)
    granule_fetches = _ParquetTable(schemas.GRANULE_FETCHES)
    sites = _ParquetTable(schemas.SITES)
    origin_files = _ParquetTable(schemas.ORIGIN_FILES)
    origin_answers = _ParquetTable(schemas.ORIGIN_ANSWERS)
    grib_codes = _ParquetTable(schemas.GRIB_CODES)

    # The block store backing ``cube_cells``, or None if it is a plain table.
    store: BlockStore | None = None

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = str(folder)
        for name, df in overrides.items():
            if name not in self.schemas():
                raise TypeError(f"unknown table {name!r}")
            setattr(self, name, df)

    @property
    def cells_to_prune(self) -> Cells:
        """The cell source that allows the most file pruning when filtering by variable, date or location."""
        return self.store or self.cube_cells

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Tables:
        return data if isinstance(data, Tables) else cls(spark, data)

    @classmethod
    def schemas(cls) -> dict[str, str]:
        """Return a mapping of table name to schema."""
        return {
            name: table.schema
            for name, table in vars(Tables).items()
            if isinstance(table, _ParquetTable)
        }

    def create_missing(self) -> list[str]:
        """Create the tables missing from the folder, empty unless overridden, and return their names."""
        existing_names = Folder(self.spark, self.folder).names()
        missing = {
            name: schema
            for name, schema in self.schemas().items()
            if f"{name}.parquet" not in existing_names
        }
        for name, schema in missing.items():
            df = vars(self).get(name, self.spark.range(0))
            df.to(StructType.fromDDL(schema)).write.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return list(missing)


# A data folder path or a ``Tables`` instance.
Data = str | Tables
