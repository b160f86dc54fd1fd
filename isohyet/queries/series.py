"""Point series, triggers, maps, climatologies and extremes from the stored cubes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.analytics import (
    boxes,
    climatology,
    editions,
    events,
    extremes,
    gap_fill,
    maps,
    sites,
    splicing,
)
from isohyet.analytics.cells import Variable, filter_variables
from isohyet.operators.pruning import read_cells_in_range
from isohyet.queries.defaults import (
    HIGH_TEMPERATURE,
    MEAN_TEMPERATURE,
    NEW_EDITION_RAIN,
    RAIN,
    REANALYSIS_RAIN,
    SOLAR_RADIATION,
)
from isohyet.schemas import CELL_KEYS
from isohyet.sources.results import save_result
from isohyet.sources.tables import Data, Tables
from isohyet.sources.workspace import ScratchFolder

MM_PER_METRE = 1000


def point_series(spark: SparkSession, data: Data) -> DataFrame:
    """Return the daily time series of the cell nearest each site."""
    tables = Tables.of(spark, data)
    return sites.point_series(tables.sites, tables.cube_stores, tables.cells_to_prune)


def zone_series(spark: SparkSession, data: Data, reach_deg: float = 0.25) -> DataFrame:
    """Return the daily time series of the cells within ``reach_deg`` of each site, as small grids."""
    tables = Tables.of(spark, data)
    return boxes.zone_series(
        boxes.build_site_zones(tables.sites, reach_deg),
        tables.cube_stores,
        tables.cells_to_prune,
    )


def point_totals_from_hourly(spark: SparkSession, data: Data) -> DataFrame:
    """Compute daily rainfall or radiation totals at each site directly from hourly accumulations."""
    tables = Tables.of(spark, data)
    return sites.totals_from_hourly(
        tables.sites, tables.datasets, tables.scenes, tables.mirror_fields
    )


def site_triggers(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate each site's trigger over its configured period."""
    tables = Tables.of(spark, data)
    return sites.evaluate_triggers(
        tables.sites, tables.cube_stores, tables.cells_to_prune
    )


def trigger_history(spark: SparkSession, data: Data) -> DataFrame:
    """Backtest each site's trigger for every year of its history."""
    tables = Tables.of(spark, data)
    return sites.trigger_history(
        tables.sites, tables.cube_stores, tables.cells_to_prune
    )


def day_map(
    spark: SparkSession, data: Data, day: date = date(2024, 12, 20)
) -> DataFrame:
    """Mosaic all scenes into one map per variable for ``day``, deduplicating overlapping cells."""
    tables = Tables.of(spark, data)
    return maps.day_map(tables.cells_to_prune, tables.scenes, day)


def scene_daily_means(spark: SparkSession, data: Data) -> DataFrame:
    """Compute area-weighted daily means over each cube's scene."""
    return maps.scene_means(Tables.of(spark, data).cube_cells)


def wind_speed_direction(
    spark: SparkSession, data: Data, eastward: str = "wind_u", northward: str = "wind_v"
) -> DataFrame:
    """Compute daily wind speed and direction from the eastward and northward components."""
    return maps.wind(Tables.of(spark, data).cells_to_prune, eastward, northward)


def splice_wind_history(
    spark: SparkSession,
    data: Data,
    live: str = "boreal",
    closed: str = "boreal-past",
    eastward: str = "wind_u",
    northward: str = "wind_v",
) -> DataFrame:
    """Extend each cell's daily wind series in the ``live`` dataset with history from the ``closed`` archive."""
    tables = Tables.of(spark, data)
    return splicing.splice(
        tables.cells_to_prune, tables.cube_stores, live, closed, [eastward, northward]
    )


def regrid_rain_to_reanalysis(
    spark: SparkSession,
    data: Data,
    fine: Variable = RAIN,
    coarse: Variable = REANALYSIS_RAIN,
) -> DataFrame:
    """Average fine-grid rainfall (mm) onto the reanalysis grid, alongside reanalysis rainfall converted from metres."""
    tables = Tables.of(spark, data)
    return maps.regrid(
        tables.cells_to_prune, tables.cube_stores, fine, coarse
    ).selectExpr(
        "scene",
        "obs_date",
        *CELL_KEYS,
        "n_fine",
        "fine_mean AS fine_mm",
        f"coarse_val * {MM_PER_METRE} AS coarse_mm",
    )


def monthly_irradiation(
    spark: SparkSession, data: Data, variable: Variable = SOLAR_RADIATION
) -> DataFrame:
    """Compute monthly solar irradiation in kWh per square metre for each cell."""
    return climatology.monthly_irradiation(
        read_cells_in_range(Tables.of(spark, data).cells_to_prune, variable.matches())
    )


def monthly_anomalies(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly means, normals and anomalies per series and cell."""
    return climatology.monthly_anomalies(Tables.of(spark, data).cube_cells)


def index_region_anomaly(
    spark: SparkSession, data: Data, variable: Variable = MEAN_TEMPERATURE
) -> DataFrame:
    """Compute the three-month rolling temperature anomaly for each index scene."""
    tables = Tables.of(spark, data)
    index_scene_cells = filter_variables(tables.cells_to_prune, variable).join(
        tables.scenes.where("scene_kind = 'index'"), "scene", "left_semi"
    )
    return climatology.region_index(index_scene_cells)


def rain_extremes(
    spark: SparkSession, data: Data, variable: Variable = RAIN
) -> DataFrame:
    """Compute total, maximum one-day and maximum five-day rainfall per cell and year."""
    return extremes.rain_extremes(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable)
    )


def dry_spells(spark: SparkSession, data: Data, variable: Variable = RAIN) -> DataFrame:
    """Find dry spells of at least seven days for each cell."""
    return extremes.dry_spells(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable)
    )


def heat_waves(
    spark: SparkSession, data: Data, variable: Variable = HIGH_TEMPERATURE
) -> DataFrame:
    """Find heat waves for each cell, using the cell's own history as the baseline."""
    return extremes.heat_waves(
        filter_variables(Tables.of(spark, data).cells_to_prune, variable)
    )


def compare_editions(
    spark: SparkSession,
    data: Data,
    old: Variable = RAIN,
    new: Variable = NEW_EDITION_RAIN,
) -> DataFrame:
    """Compare the old and new editions of a rainfall product per scene and month."""
    return editions.compare(
        editions.pair_editions(Tables.of(spark, data).cells_to_prune, old, new)
    )


def rain_events(
    spark: SparkSession,
    data: Data,
    variable: Variable = RAIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Detect heavy rain events as connected components across cells and days, and save them as ``events``."""
    tables = Tables.of(spark, data)
    with ScratchFolder(spark) as scratch:
        detected_events = events.detect_rain_events(
            filter_variables(tables.cells_to_prune, variable),
            tables.cube_stores,
            scratch,
        )
        return save_result(detected_events, "events", out_dir)


def fill_nodata_cells(
    spark: SparkSession,
    data: Data,
    variable: Variable = RAIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Iteratively fill rainfall in cloud gaps and offshore cells from their neighbours, and save it as ``filled``."""
    tables = Tables.of(spark, data)
    grids = tables.cube_stores.where(F.col("dataset_id") == variable.dataset_id)
    with ScratchFolder(spark) as scratch:
        filled_cells = gap_fill.fill_missing_cells(
            filter_variables(tables.cells_to_prune, variable), grids, scratch
        )
        result = filled_cells.selectExpr(
            "scene", "obs_date", *CELL_KEYS, "ring AS fill_round", "val"
        )
        return save_result(result, "filled", out_dir)
