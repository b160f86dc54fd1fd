"""Approximate quantiles and distinct counts using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.cells import month_start
from isohyet.functions import exprs
from isohyet.functions.values import has_data
from isohyet.schemas import CELL_KEYS, SERIES_KEYS, VARIABLE_KEYS

# Guarantees a relative rank error of at most 1/1000 for per-cell quantiles.
CELL_ACCURACY = 1000

# KLL sketches of this size take about 10 kB and have a rank error within 0.35% at 99% confidence.
KLL_WIDTH = 800

# HyperLogLog sketches with 2^15 buckets have a standard error of 0.6%.
HLL_BITS = 15


def cell_quantiles(cells: DataFrame) -> DataFrame:
    """Estimate each cell's median, 90th and 99th percentiles. Each estimate is a value observed in that cell."""
    by_cell = cells.where(has_data()).groupBy(*SERIES_KEYS, *CELL_KEYS)
    quantiles = by_cell.agg(
        *exprs(
            "count(*) AS n_days",
            f"percentile_approx(val, array(0.5, 0.9, 0.99), {CELL_ACCURACY}) AS p",
        )
    )
    return quantiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def monthly_summaries(cells: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum, and a mergeable KLL ``sketch``, per series and month."""
    return (
        cells.where(has_data())
        .groupBy(*SERIES_KEYS, month_start())
        .agg(
            *exprs(
                "count(*) AS n_values",
                "min(val) AS val_min",
                "max(val) AS val_max",
                f"kll_sketch_agg_float(val, {KLL_WIDTH}) AS sketch",
            )
        )
    )


def value_profiles(summaries: DataFrame) -> DataFrame:
    """Merge summaries into quantiles per series (extent ``scene``) and per variable (extent ``all``)."""
    merge_exprs = exprs(
        "sum(n_values) AS n_values",
        "min(val_min) AS val_min",
        "max(val_max) AS val_max",
        f"kll_merge_agg_float(sketch, {KLL_WIDTH}) AS sketch",
    )
    per_series = summaries.groupBy(*SERIES_KEYS).agg(*merge_exprs)
    per_variable = (
        per_series.groupBy(*VARIABLE_KEYS)
        .agg(*merge_exprs)
        .selectExpr("*", "'all' AS extent", "'' AS scene")
    )
    combined = per_series.withColumn("extent", F.lit("scene")).unionByName(per_variable)
    return combined.selectExpr(
        "*", "kll_sketch_get_quantile_float(sketch, array(0.05D, 0.5D, 0.95D)) AS p"
    ).selectExpr(
        *VARIABLE_KEYS,
        "extent",
        "scene",
        "n_values",
        "val_min",
        "val_max",
        "double(p[0]) AS p05",
        "double(p[1]) AS p50",
        "double(p[2]) AS p95",
    )


def _estimate_distinct(columns: str) -> str:
    return f"least(count(*), hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {HLL_BITS})))"


def distinct_coverage(cells: DataFrame) -> DataFrame:
    """Count stored values and estimate distinct cells and cell-days, per variable and year."""
    return (
        cells.where(has_data())
        .groupBy(*VARIABLE_KEYS, F.expr("year(obs_date) AS obs_year"))
        .agg(
            *exprs(
                "count(*) AS n_values",
                f"{_estimate_distinct('lat, lon')} AS distinct_cells",
                f"{_estimate_distinct('obs_date, lat, lon')} AS distinct_cell_days",
            )
        )
    )
