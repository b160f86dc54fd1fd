"""Expose a user-defined grid source as a Spark data source so it can be queried without loading it first.

Each granule is one partition. Filters on dataset, variable, date and coordinates are pushed down, so only the
matching granules, days and bounding box are requested from the source.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby
from operator import eq, ge, gt, le, lt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from isohyet.functions import exprs
from isohyet.functions.days import PERIOD_WIDTHS, day_range, last_published_day
from isohyet.functions.geo import GLOBE
from isohyet.functions.keys import source_url
from isohyet.operators.settings import explode_variables
from isohyet.schemas import VARIABLE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources.adapters import Granule
from isohyet.sources.gridded import GridSource, fetch_samples
from isohyet.sources.tasks import Record

SAMPLES_SCHEMA = pa.schema(
    {
        "dataset_id": pa.string(),
        "var_name": pa.string(),
        "obs_date": pa.date32(),
        "valid_time": pa.timestamp("us"),
        "lat": pa.float64(),
        "lon": pa.float64(),
        "val": pa.float32(),
    }
)

_LOWER_BOUND_OPERATORS = {
    api.EqualTo: eq,
    api.GreaterThan: gt,
    api.GreaterThanOrEqual: ge,
}
_UPPER_BOUND_OPERATORS = {api.EqualTo: eq, api.LessThan: lt, api.LessThanOrEqual: le}


def read_source(
    name: str,
    source: GridSource,
    datasets: DataFrame,
    as_of: date,
    where: Column | str = "true",
) -> DataFrame:
    """Return the samples matching ``where``, one row per timestamp and cell, for the days published by ``as_of``.

    The read is lazy, and only ``where`` is pushed down to limit what is fetched. A missing granule produces no rows;
    any other error fails the read. As side effects, this registers the format ``name`` and enables filter pushdown
    for Python data sources on the session.
    """
    days = day_range("start_date", last_published_day(as_of))
    variables_df = explode_variables(datasets).withColumn(
        "urls", F.transform(days, lambda day: source_url(day))
    )
    variables = variables_df.drop("vars").toArrow().to_pylist()

    class GridDataSource(api.DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return from_arrow_schema(SAMPLES_SCHEMA, prefer_timestamp_ntz=True)

        def reader(self, schema: StructType) -> api.DataSourceReader:
            return _Reader(source, variables)

    spark = datasets.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GridDataSource)
    filtered_df = (
        spark.read.format(name).load().where(F.col("obs_date") <= as_of).where(where)
    )
    # Spark shares one set of pushed filters across all uses of a loaded Python source, so two branches with different
    # filters would lose rows. This non-deterministic predicate blocks pushdown of any downstream filter.
    return filtered_df.where(F.spark_partition_id() >= 0)


def profile_days(samples: DataFrame) -> DataFrame:
    """Compute timestamp and value counts, the value range and the bounding box for each variable and day."""
    range_aggs = "min(val) AS val_min", "max(val) AS val_max"
    bbox_aggs = (
        "min(lon) AS west",
        "min(lat) AS south",
        "max(lon) AS east",
        "max(lat) AS north",
    )
    count_aggs = (
        "count(DISTINCT valid_time) AS n_times",
        "count(*) AS n_values",
        "count(val) AS n_valid",
    )
    return samples.groupBy(*VARIABLE_DAY_KEYS).agg(
        *exprs(*count_aggs, *range_aggs, *bbox_aggs)
    )


@dataclass
class _Reader(api.DataSourceReader):
    source: GridSource
    # Each variable's settings, with the URL of each published day in ``urls``.
    variables: Sequence[Record]
    filters: Sequence[api.Filter] = ()

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Store the supported filters and return all filters for Spark to reapply, as a source may send extra rows."""
        self.filters = [
            predicate
            for predicate in filters
            if type(predicate)
            in (api.In, *_LOWER_BOUND_OPERATORS, *_UPPER_BOUND_OPERATORS)
        ]
        return filters

    def partitions(self) -> list[api.InputPartition]:
        """Plan one partition per granule, capped by the source's limit on concurrent requests."""
        granules = list(self._granules())
        n_partitions = (
            1
            if self.source.serial
            else max(min(len(granules), self.source.workers or math.inf), 1)
        )
        return [
            api.InputPartition(granules[partition_id::n_partitions])
            for partition_id in range(n_partitions)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        for granule in partition.value:
            try:
                yield from (
                    _to_record_batch(granule, samples)
                    for samples in fetch_samples(self.source, granule)
                )
            except FileNotFoundError:
                continue

    def _granules(self) -> Iterator[Granule]:
        (west, east), (south, north) = self._limits("lon", *GLOBE[::2]), self._limits(
            "lat", *GLOBE[1::2]
        )
        for variable in self.variables:
            if (
                west > east
                or south > north
                or not all(self._admits(name, variable[name]) for name in VARIABLE_KEYS)
            ):
                continue
            settings = {
                name: value for name, value in variable.items() if name != "urls"
            }
            urls = {
                variable["start_date"] + timedelta(days=n): url
                for n, url in enumerate(variable["urls"])
            }
            matching_days = (day for day in urls if self._admits("obs_date", day))
            for period, (first_day, *other_days) in groupby(
                matching_days, lambda day: str(day)[: PERIOD_WIDTHS[self.source.period]]
            ):
                key = f"{variable['product']}:{variable['var_name']}:{period}"
                yield Granule.over(
                    key,
                    [first_day, *other_days],
                    [(west, south, east, north)],
                    urls[first_day],
                    settings,
                )

    def _admits(self, column: str, value: object) -> bool:
        operators = (
            _LOWER_BOUND_OPERATORS
            | _UPPER_BOUND_OPERATORS
            | {api.In: lambda item, allowed: item in allowed}
        )
        return all(
            operators[type(predicate)](value, predicate.value)
            for predicate in self.filters
            if predicate.attribute == (column,)
        )

    def _limits(self, column: str, low: float, high: float) -> tuple[float, float]:
        for predicate in (
            predicate for predicate in self.filters if predicate.attribute == (column,)
        ):
            values = (
                [value for value in predicate.value if value is not None]
                if type(predicate) is api.In
                else [predicate.value]
            )
            if type(predicate) in (api.In, *_LOWER_BOUND_OPERATORS):
                low = max(low, min(values, default=math.inf))
            if type(predicate) in (api.In, *_UPPER_BOUND_OPERATORS):
                high = min(high, max(values, default=-math.inf))
        return low, high


def _to_record_batch(granule: Granule, samples: Record) -> pa.RecordBatch:
    values = samples["vals"]
    record = {**granule.settings, **samples}
    constant_columns = [
        pa.repeat(pa.scalar(record[field.name], field.type), len(values))
        for field in list(SAMPLES_SCHEMA)[:-3]
    ]
    masked_values = pa.array(
        values, mask=(values != values) | (values == granule.settings["nodata"])
    )
    return pa.record_batch(
        [*constant_columns, samples["lats"], samples["lons"], masked_values],
        SAMPLES_SCHEMA,
    )
