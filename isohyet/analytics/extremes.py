"""Extremes and spells in each cell's time series. Inputs are the non-missing rows of a single variable."""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isohyet.analytics.cells import LOCATION_KEYS, WET_DAY_MM
from isohyet.functions import exprs
from isohyet.operators.layout import estimate_num_partitions

EULER_GAMMA = 0.5772156649

_HASHED_LOCATION_KEYS = ["cell_hash", *LOCATION_KEYS]


def _repartition_by_cell(values: DataFrame) -> DataFrame:
    """Repartition once by a hash of the cell, using enough partitions to keep each sort small.

    The coordinates are floating point, so keying on them directly would make Spark shuffle again between steps.
    """
    hashed = values.withColumn("cell_hash", F.xxhash64(*LOCATION_KEYS))
    return hashed.repartition(
        estimate_num_partitions(values, values.count()), "cell_hash"
    )


def _cell_date_window() -> WindowSpec:
    return Window.partitionBy(*_HASHED_LOCATION_KEYS).orderBy("obs_date")


def _with_run_id(days: DataFrame) -> DataFrame:
    """Add a ``run`` column that identifies each sequence of consecutive days within a cell (gaps and islands)."""
    return days.withColumn(
        "run", F.date_sub("obs_date", F.row_number().over(_cell_date_window()))
    )


def rain_extremes(rain: DataFrame) -> DataFrame:
    """Compute the wet-day count, total rainfall, and maximum 1-day and 5-day rainfall per cell and year.

    A 5-day total requires five consecutive days of data and belongs to the year in which it ends.
    """
    lagged_values = [
        F.lag("val", offset).over(_cell_date_window()) for offset in range(1, 5)
    ]
    is_consecutive = F.lag("obs_date", 4).over(_cell_date_window()) == F.date_sub(
        "obs_date", 4
    )
    days = _repartition_by_cell(rain).withColumn(
        "five_days",
        F.when(is_consecutive, sum(lagged_values, F.col("val").cast("double"))),
    )
    annual_stats = days.groupBy(
        *_HASHED_LOCATION_KEYS, F.expr("year(obs_date) AS obs_year")
    ).agg(
        *exprs(
            "int(count(*)) AS n_days",
            f"int(count_if(val >= {WET_DAY_MM}D)) AS wet_days",
            "sum(val) AS total_mm",
            "max(val) AS max_1day",
            "max(five_days) AS max_5day",
        )
    )
    return annual_stats.drop("cell_hash")


def dry_spells(rain: DataFrame, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` dry days. A missing day ends a spell with ``ended_by_rain`` set to false."""
    has_next_day = (
        F.lead("obs_date")
        .over(_cell_date_window())
        .eqNullSafe(F.date_add("obs_date", 1))
    )
    dry_days = (
        _repartition_by_cell(rain)
        .withColumn("next_is_known", has_next_day)
        .where(f"val < {WET_DAY_MM}D")
    )
    spells = (
        _with_run_id(dry_days)
        .groupBy(*_HASHED_LOCATION_KEYS, "run")
        .agg(
            *exprs(
                "min(obs_date) AS spell_start",
                "max(obs_date) AS spell_end",
                "int(count(*)) AS n_days",
                "bool_and(next_is_known) AS ended_by_rain",
            )
        )
    )
    return spells.where(f"n_days >= {min_days}").drop("cell_hash", "run")


def heat_waves(
    temperature: DataFrame,
    min_days: int = 3,
    percentile: int = 90,
    min_history: int = 365,
) -> DataFrame:
    """Find runs of at least ``min_days`` days above the cell's exact temperature ``percentile``.

    Cells with fewer than ``min_history`` days of data are skipped.
    """
    histories = (
        _repartition_by_cell(temperature)
        .groupBy(*_HASHED_LOCATION_KEYS)
        .agg(F.expr("collect_list(struct(obs_date, val)) AS days"))
    )
    thresholds = histories.where(f"size(days) >= {min_history}").selectExpr(
        "*",
        f"element_at(sort_array(days.val), int((size(days) * {percentile} + 99) DIV 100)) AS hot_limit",
    )
    hot_days = thresholds.selectExpr(
        *_HASHED_LOCATION_KEYS, "hot_limit", "inline(days)"
    ).where("val > hot_limit")
    waves = (
        _with_run_id(hot_days)
        .groupBy(*_HASHED_LOCATION_KEYS, "run")
        .agg(
            *exprs(
                "min(obs_date) AS wave_start",
                "int(count(*)) AS n_days",
                "max(hot_limit) AS hot_limit",
                "max(val) AS peak_val",
                "sum(double(val) - hot_limit) AS degree_days",
            )
        )
    )
    return waves.where(f"n_days >= {min_days}").drop("cell_hash", "run")


def return_levels(
    rain: DataFrame,
    periods: tuple[int, ...] = (10, 50),
    min_days: int = 300,
    min_years: int = 3,
) -> DataFrame:
    """Compute the return level for each period from a method-of-moments Gumbel fit to each cell's annual maxima."""
    annual_maxima = rain.groupBy(*LOCATION_KEYS, F.year("obs_date")).agg(
        *exprs("count(*) AS n_days", "max(val) AS wettest")
    )
    fitted = (
        annual_maxima.where(f"n_days >= {min_days}")
        .groupBy(*LOCATION_KEYS)
        .agg(
            *exprs(
                "int(count(*)) AS n_years",
                "avg(wettest) AS mean",
                f"stddev_samp(wettest) * {math.sqrt(6) / math.pi}D AS scale_mm",
            )
        )
    )
    levels_sql = (
        f"location_mm + scale_mm * {-math.log(-math.log(1 - 1 / period))}D AS level_{period}y"
        for period in periods
    )
    return fitted.where(f"n_years >= {min_years}").selectExpr(
        *LOCATION_KEYS,
        "n_years",
        f"mean - {EULER_GAMMA}D * scale_mm AS location_mm",
        "scale_mm",
        *levels_sql,
    )
