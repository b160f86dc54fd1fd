"""Time series and parametric triggers for point sites.

Each site maps to its nearest cell, determined independently per axis. The store is pruned to the blocks that contain a
site's cell and dates, and those blocks are filtered to the required cells without a shuffle. Sites are salted to avoid
skew when many share one cell, and that cell's history is replicated to each of their salt buckets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import day_range
from isohyet.functions.geo import EDGE_TOLERANCE, Box, nearest_on_axis
from isohyet.functions.values import has_data, mask_nodata
from isohyet.operators import daily
from isohyet.operators.layout import broadcast_if_small, repartition_for_parallelism
from isohyet.operators.pruning import Cells, read_candidate_cells
from isohyet.operators.rasters import (
    IS_VALID,
    split_into_blocks,
    window_extent,
    with_sentinel,
)
from isohyet.operators.settings import get_variable_lookup, get_scene_boxes
from isohyet.operators.spatial import (
    join_cells_to_boxes,
    join_sheets_to_candidate_boxes,
)
from isohyet.schemas import (
    CELL_KEYS,
    CUBE_KEYS,
    MIRROR_FIELD_KEYS,
    SERIES_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)

NUM_SALT_BUCKETS = 256

# Maximum block side in pixels. Rasters are split before the join to sites, so a global raster spreads across many tasks.
ALERT_BLOCK_PIXELS = 128

# An integer cell index replaces the coordinates in the key, so that all later steps can reuse one shuffle.
_SALTED_CELL_KEYS = ["salt", "cell_no", *SERIES_KEYS]
_IN_PERIOD = (
    "obs_date BETWEEN coalesce(first_day, obs_date) AND coalesce(final_day, obs_date)"
)


def snap_to_axes(sites: DataFrame) -> DataFrame:
    """Snap each site that has coordinates to the nearest of its ``lats`` and ``lons``, and add a cell index and salt."""
    snapped_coords = {
        "lat": nearest_on_axis("lats", "lat"),
        "lon": nearest_on_axis("lons", "lon"),
    }
    cell_no = (
        "array_position(lats, lat) * size(lons) + array_position(lons, lon) AS cell_no"
    )
    snapped = sites.dropna(subset=CELL_KEYS).withColumns(snapped_coords)
    return snapped.selectExpr(
        "* EXCEPT (lats, lons)",
        cell_no,
        f"pmod(hash(site_id), {NUM_SALT_BUCKETS}) AS salt",
    )


def _select_site_values(snapped_sites: DataFrame, cells: Cells) -> DataFrame:
    """Return the values of each salted cell over the date range spanning all of its sites' periods."""
    join_keys = [*SERIES_KEYS, *CELL_KEYS]
    cells, n_sites = read_candidate_cells(cells, snapped_sites)
    periods = snapped_sites.groupBy(*_SALTED_CELL_KEYS, *CELL_KEYS).agg(
        *exprs(
            "IF(count(first_day) = count(*), min(first_day), NULL) AS first_day",
            "IF(count(final_day) = count(*), max(final_day), NULL) AS final_day",
        )
    )
    values = (
        cells.where(has_data())
        .join(broadcast_if_small(periods, at_most=n_sites), join_keys)
        .where(_IN_PERIOD)
    )
    return repartition_for_parallelism(
        values.select(*_SALTED_CELL_KEYS, "obs_date", "val"), *_SALTED_CELL_KEYS
    )


def point_series(sites: DataFrame, grids: DataFrame, cells: Cells) -> DataFrame:
    """Return each site's value for every day of its period on the cube's time axis, with nulls for missing values."""
    snapped_sites = snap_to_axes(
        sites.join(grids, CUBE_KEYS).where("array_contains(var_names, var_name)")
    )
    histories = (
        _select_site_values(snapped_sites, cells)
        .groupBy(*_SALTED_CELL_KEYS)
        .agg(F.expr("collect_list(struct(obs_date, val)) AS history"))
    )
    periods = snapped_sites.selectExpr(
        "*",
        "greatest(first_day, axis_start) AS start",
        "least(final_day, axis_end) AS stop",
    )
    joined = (
        repartition_for_parallelism(periods, *_SALTED_CELL_KEYS)
        .join(histories, _SALTED_CELL_KEYS, "left")
        .withColumns(
            {
                "stored": F.expr(
                    "filter(coalesce(history, array()), entry -> entry.obs_date BETWEEN start AND stop)"
                ),
                "days": day_range("start", "stop"),
            }
        )
    )
    missing_entries = "transform(array_except(days, stored.obs_date), day -> struct(day AS obs_date, float(NULL) AS val))"
    rows = joined.selectExpr(
        "site_id", *CELL_KEYS, f"inline(concat(stored, {missing_entries}))"
    )
    return rows.selectExpr(
        "site_id", "obs_date", "lat AS cell_lat", "lon AS cell_lon", "val"
    )


def _locate_threshold_sites(sites: DataFrame, grids: DataFrame) -> DataFrame:
    return snap_to_axes(
        sites.where("threshold IS NOT NULL").join(
            grids.select(*CUBE_KEYS, "lats", "lons"), CUBE_KEYS
        )
    )


def evaluate_triggers(sites: DataFrame, grids: DataFrame, cells: Cells) -> DataFrame:
    """Compute each site's threshold exceedance count, total excess and peak value over its period."""
    snapped_sites = _locate_threshold_sites(sites, grids)
    site_days = (
        _select_site_values(snapped_sites, cells)
        .join(snapped_sites, _SALTED_CELL_KEYS)
        .where(_IN_PERIOD)
    )
    trigger_stats = site_days.groupBy("site_id").agg(
        *exprs(
            "count(*) AS n_days",
            "count_if(val > threshold) AS n_triggers",
            "min(obs_date) FILTER (WHERE val > threshold) AS first_trigger",
            "sum(greatest(val - threshold, 0)) AS excess_sum",
            "max(val) AS peak_val",
            "min(struct(-val, obs_date)).obs_date AS peak_date",
        )
    )
    return (
        snapped_sites.select("site_id")
        .join(trigger_stats, "site_id", "left")
        .fillna(0, ["n_days", "n_triggers", "excess_sum"])
    )


def trigger_history(sites: DataFrame, grids: DataFrame, cells: Cells) -> DataFrame:
    """Count trigger days and events per site and year over the cell's full history, and rank the years.

    An event is a run of consecutive trigger days.
    """
    snapped_sites = _locate_threshold_sites(
        sites.withColumns(
            dict.fromkeys(["first_day", "final_day"], F.expr("date(NULL)"))
        ),
        grids,
    )
    cell_window = Window.partitionBy(*_SALTED_CELL_KEYS).orderBy("obs_date")
    prev_day_value = F.when(
        F.lag("obs_date").over(cell_window) == F.date_sub("obs_date", 1),
        F.lag("val").over(cell_window),
    )
    site_days = (
        _select_site_values(snapped_sites, cells)
        .withColumn("day_before", prev_day_value)
        .join(snapped_sites, _SALTED_CELL_KEYS)
    )
    yearly_stats = site_days.groupBy(
        "site_id", F.expr("year(obs_date) AS obs_year")
    ).agg(
        *exprs(
            "count(*) AS n_days",
            "count_if(val > threshold) AS n_triggers",
            "count_if(val > threshold AND (day_before > threshold) IS NOT TRUE) AS n_events",
        )
    )
    return yearly_stats.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY site_id ORDER BY n_triggers DESC, obs_year) AS year_rank",
    )


def totals_from_hourly(
    sites: DataFrame, datasets: DataFrame, scenes: DataFrame, fields: DataFrame
) -> DataFrame:
    """Sum hourly accumulations into daily totals for each site, using the nearest cell within its scene."""
    accumulated_variables = (
        get_variable_lookup(datasets)
        .where("hourly_statistic = 'sum'")
        .selectExpr(*VARIABLE_KEYS, "hourly_field AS field_name")
    )
    hourly = daily.select_mirror_rows(fields, "hourly").join(
        accumulated_variables, MIRROR_FIELD_KEYS, "left_semi"
    )
    join_keys = [*MIRROR_FIELD_KEYS, *CELL_KEYS]
    scene_cells = join_cells_to_boxes(
        hourly.select(*join_keys).distinct(), get_scene_boxes(scenes)
    )
    axes = scene_cells.groupBy(*MIRROR_FIELD_KEYS, "scene").agg(
        *exprs("collect_set(lat) AS lats", "collect_set(lon) AS lons")
    )
    snapped_sites = snap_to_axes(
        sites.join(accumulated_variables, VARIABLE_KEYS).join(
            axes, [*MIRROR_FIELD_KEYS, "scene"]
        )
    )

    n_sites = sites.count()
    site_hourly = hourly.join(
        broadcast_if_small(snapped_sites.select(*join_keys), n_sites),
        join_keys,
        "left_semi",
    )
    daily_stats = daily.aggregate_hourly_by_day(hourly, site_hourly).where(
        daily.counts(daily.HOUR_ENDING_SPAN)
    )
    sums = daily_stats.selectExpr(
        *join_keys, "obs_date", f"float({daily.HOUR_ENDING_SPAN.sum}) AS day_sum"
    )
    # Partition by day as well as by cell, so the join fan-out of a cell with many sites is spread across tasks.
    rows = (
        repartition_for_parallelism(sums, *join_keys, "obs_date")
        .join(broadcast_if_small(snapped_sites, n_sites), join_keys)
        .where(_IN_PERIOD)
    )
    return rows.selectExpr(
        "site_id", "obs_date", "lat AS cell_lat", "lon AS cell_lon", "day_sum"
    )


def threshold_alerts(
    rasters: DataFrame, datasets: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return an alert for each site and valid raster record where the site's pixel exceeds its threshold.

    Pixel bounds are inclusive on the south and west edges.
    """
    monitored_sites = sites.dropna(subset=[*CELL_KEYS, "threshold"]).drop("scene")
    blocks = split_into_blocks(
        with_sentinel(rasters.where(IS_VALID), datasets), ALERT_BLOCK_PIXELS
    )
    candidates = join_sheets_to_candidate_boxes(
        blocks,
        window_extent(),
        "raster_id",
        monitored_sites,
        Box.footprint(px_deg=1e-6),
        on=VARIABLE_KEYS,
    )
    indexed = candidates.where(_IN_PERIOD).selectExpr(
        "*",
        f"ceil((north - lat) / px_deg - {EDGE_TOLERANCE}) - 1 - first_row AS r",
        f"floor((lon - west) / px_deg + {EDGE_TOLERANCE}) - first_col AS c",
    )
    pixel = F.expr(
        "IF(r BETWEEN 0 AND n_lats - 1 AND c BETWEEN 0 AND n_lons - 1, get(pixels, int(r * n_lons + c)), NULL)"
    )
    alerts = indexed.withColumn("val", mask_nodata(pixel)).where("val > threshold")
    return alerts.select("site_id", "raster_id", *VARIABLE_DAY_KEYS, "val")
