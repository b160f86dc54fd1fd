"""Approximate summaries and fitted models. Fitted parameters are saved, and results are computed from the saved copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.analytics import (
    climatology,
    drought,
    editions,
    extremes,
    sketches,
    trends,
    zones,
)
from isohyet.analytics.cells import LOCATION_KEYS, Variable, filter_variables
from isohyet.queries.defaults import (
    AS_OF,
    HIGH_TEMPERATURE,
    MEAN_TEMPERATURE,
    NEW_EDITION_RAIN,
    RAIN,
)
from isohyet.sources.results import save_result
from isohyet.sources.tables import Data, Tables
from isohyet.sources.workspace import new_scratch_path

TEMPERATURES = (HIGH_TEMPERATURE, MEAN_TEMPERATURE)
TREND_ORIGIN = date(2022, 1, 1)


def cell_quantiles_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate quantiles of each cell's history, for setting trigger thresholds."""
    return sketches.cell_quantiles(Tables.of(spark, data).cube_cells)


def value_profiles_approx(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Save ``monthly_summaries`` of each series and merge them into quantiles per scene and per variable."""
    summaries = sketches.monthly_summaries(Tables.of(spark, data).cube_cells)
    return sketches.value_profiles(save_result(summaries, "monthly_summaries", out_dir))


def distinct_coverage_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the store's distinct cell and cell-day counts to measure duplication across scenes."""
    return sketches.distinct_coverage(Tables.of(spark, data).cube_cells)


def climate_zones(
    spark: SparkSession,
    data: Data,
    variable: Variable = RAIN,
    n_zones: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster cells by their annual rainfall cycle, saving ``profiles`` and ``zone_means``."""
    out_dir = out_dir or new_scratch_path(spark, "zones")
    profiles = zones.yearly_profiles(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable)
    )
    zone_assignments, zone_means = zones.cluster_zones(
        save_result(profiles, "profiles", out_dir), n_zones
    )
    save_result(zone_means, "zone_means", out_dir)
    return zone_assignments


def edition_bias_model(
    spark: SparkSession,
    data: Data,
    old: Variable = RAIN,
    new: Variable = NEW_EDITION_RAIN,
    test_from: date = date(2024, 12, 15),
    out_dir: str | None = None,
) -> DataFrame:
    """Fit per-cell linear bias corrections between editions, save ``corrections`` and score them on held-out days."""
    pairs = editions.pair_editions(Tables.of(spark, data).cells_to_prune, old, new)
    model = save_result(
        editions.fit_correction(pairs, before=test_from), "corrections", out_dir
    )
    return editions.score_correction(model, pairs, since=test_from)


def seasonal_trend_model(
    spark: SparkSession,
    data: Data,
    variables: tuple[Variable, ...] = TEMPERATURES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit each cell's trend and annual cycle, save them as ``trends`` and return them with the fit error."""
    model = trends.fit_seasonal_trend(
        filter_variables(Tables.of(spark, data).cells_to_prune, *variables),
        TREND_ORIGIN,
    )
    return save_result(model, "trends", out_dir).drop("cos_term", "sin_term")


def detrended_history(
    spark: SparkSession,
    data: Data,
    variables: tuple[Variable, ...] = TEMPERATURES,
    as_of: date = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Detrend long temperature series to the climate at ``as_of``, so earlier years do not bias trigger pricing."""
    cells = filter_variables(Tables.of(spark, data).cells_to_prune, *variables)
    return trends.detrend(
        cells,
        save_result(trends.fit_seasonal_trend(cells, TREND_ORIGIN), "trends", out_dir),
        TREND_ORIGIN,
        as_of,
    )


def drought_index(
    spark: SparkSession,
    data: Data,
    variable: Variable = RAIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a monthly drought index per cell, saving ``month_means`` and their gamma fits as ``pools``."""
    out_dir = out_dir or new_scratch_path(spark, "drought")
    monthly_means = climatology.monthly_means(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable), LOCATION_KEYS
    )
    monthly_means = save_result(monthly_means, "month_means", out_dir)
    return drought.score_months(
        monthly_means,
        save_result(drought.fit_gamma_distributions(monthly_means), "pools", out_dir),
    )


def rain_return_levels(
    spark: SparkSession, data: Data, variable: Variable = RAIN
) -> DataFrame:
    """Estimate the 10-year and 50-year return levels of daily rainfall for each cell."""
    return extremes.return_levels(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable)
    )
