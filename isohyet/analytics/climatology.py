"""Monthly totals, normals and anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.analytics.cells import LOCATION_KEYS, month_start
from isohyet.analytics.maps import AREA_MEAN_SQL
from isohyet.functions import exprs
from isohyet.functions.values import has_data, nan_to_null
from isohyet.schemas import CELL_KEYS, SERIES_KEYS

JOULES_PER_KWH = 3.6e6

# Minimum number of days with data required to compute a monthly mean.
MIN_DAYS_PER_MONTH = 20


def monthly_irradiation(solar: DataFrame) -> DataFrame:
    """Sum daily J/m^2 into kWh/m^2 per cell and month. Negative values are packing noise and are clipped to 0."""
    months = solar.withColumn("val", nan_to_null()).groupBy(
        *LOCATION_KEYS, month_start()
    )
    totals = months.agg(
        *exprs(
            "int(count(val)) AS n_days",
            f"sum(greatest(val, 0F)) / {JOULES_PER_KWH}D AS kwh_m2",
        )
    )
    return totals.selectExpr(
        "*", "n_days = dayofmonth(last_day(month_start)) AS is_complete"
    )


def monthly_means(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``month_mean`` and ``n_days`` per ``keys`` and month, dropping months with too few days of data."""
    months = (
        cells.where(has_data())
        .groupBy(*keys, month_start())
        .agg(*exprs("int(count(*)) AS n_days", "avg(val) AS month_mean"))
    )
    return months.where(f"n_days >= {MIN_DAYS_PER_MONTH}")


def monthly_anomalies(cells: DataFrame) -> DataFrame:
    """Compute each cell's monthly anomaly from its calendar-month normal, or null if only one year has data."""
    month_window = Window.partitionBy(*SERIES_KEYS, *CELL_KEYS, F.month("month_start"))
    normals = monthly_means(cells, [*SERIES_KEYS, *CELL_KEYS]).withColumns(
        {
            "n_years": F.count("*").over(month_window).cast("int"),
            "month_normal": F.avg("month_mean").over(month_window),
        }
    )
    return normals.selectExpr(
        "*", "IF(n_years > 1, month_mean - month_normal, NULL) AS anomaly"
    )


def region_index(values: DataFrame) -> DataFrame:
    """Compute the area-weighted mean, its anomaly and the centred three-month mean anomaly per scene and month."""
    months = values.groupBy("scene", month_start()).agg(
        *exprs(
            f"{AREA_MEAN_SQL} AS area_mean",
            "bit_count(bit_or(shiftleft(1L, dayofmonth(obs_date)))) AS n_days",
        )
    )
    # After aggregation each scene has only one row per month, so both windows can share one shuffle by scene.
    valid_months = (
        months.where(f"n_days >= {MIN_DAYS_PER_MONTH}")
        .drop("n_days")
        .repartition("scene")
    )
    month_window = Window.partitionBy("scene", F.month("month_start"))
    anomaly = F.when(
        F.count("*").over(month_window) > 1,
        F.col("area_mean") - F.avg("area_mean").over(month_window),
    )
    rolling_window = (
        Window.partitionBy("scene")
        .orderBy(F.expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-1, 1)
    )
    rolling_mean = F.when(
        F.count("anomaly").over(rolling_window) == 3,
        F.avg("anomaly").over(rolling_window),
    )
    return valid_months.withColumn("anomaly", anomaly).withColumn(
        "running_anomaly", rolling_mean
    )
