"""Time series for zones. A zone is a bounding box within one series, read as a small grid per day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.geo import Box
from isohyet.functions.values import has_data
from isohyet.operators.cubes import AREA_BUCKET_SQL
from isohyet.operators.layout import (
    BROADCAST_ROW_LIMIT,
    repartition_for_parallelism,
    estimate_num_partitions,
)
from isohyet.operators.pruning import Cells, read_candidate_cells
from isohyet.schemas import CELL_KEYS, CUBE_KEYS, SERIES_KEYS
from isohyet.sources.workspace import ScratchFolder

# Keys that uniquely identify a set of cells, regardless of the exact bounding box that selected it.
_WINDOW_KEYS = [*SERIES_KEYS, "first_row", "first_col", "n_rows", "n_cols"]

# Values are shuffled in *spans* of SPAN_DAYS days, or fewer if a zone's span would exceed SPAN_VALUES values.
SPAN_DAYS, SPAN_VALUES = 32, 1 << 20

# Approximate number of packed values that take the same space as one row.
_VALUES_PER_ROW = 16


def build_site_zones(sites: DataFrame, buffer_deg: float) -> DataFrame:
    """Replace each site's coordinates with a ``box`` extending ``buffer_deg`` degrees from it along both axes."""
    lat, lon = F.col("lat"), F.col("lon")
    bounds = {
        "west": lon - buffer_deg,
        "south": lat - buffer_deg,
        "east": lon + buffer_deg,
        "north": lat + buffer_deg,
    }
    return sites.withColumn(
        "box", F.struct(*(bound.alias(name) for name, bound in bounds.items()))
    ).drop(*CELL_KEYS)


def zone_series(zones: DataFrame, grids: DataFrame, cells: Cells) -> DataFrame:
    """Return the ``vals`` of the cells in each zone's ``box`` (bounds inclusive), per ``site_id`` and day.

    Each zone's period is clipped to the time axis. Values are in row-major order from the north-west cell
    (``first_lat``, ``first_lon``) and are null where data is missing. Zones that cover the same cells are assembled
    once, one span of days at a time. Spans are exploded into daily rows only after the last shuffle, which avoids
    shuffling a row per site and day or per zone value.
    """
    stats_sql = (
        "max(n_rows * n_cols)",
        "sum((datediff(final_day, first_day) + 1L) * n_rows * n_cols)",
    )
    located, max_cells, n_values = ScratchFolder(zones.sparkSession).keep_measured(
        _locate_zones(zones, grids), *exprs(*stats_sql)
    )
    n_days = max(min(SPAN_DAYS, SPAN_VALUES // (max_cells or 1)), 1)
    first_span = _span_index_sql("first_day", n_days)
    final_span = _span_index_sql("final_day", n_days)

    windows = (
        repartition_for_parallelism(located, *_WINDOW_KEYS)
        .groupBy(*_WINDOW_KEYS, "lats", "lons")
        .agg(*_period_bounds())
    )
    window_cells = (
        windows.selectExpr("*", "posexplode(lats) AS (iy, lat)")
        .selectExpr("*", "posexplode(lons) AS (ix, lon)")
        .selectExpr(
            *_WINDOW_KEYS,
            *CELL_KEYS,
            "first_day",
            "final_day",
            "iy * n_cols + ix AS position",
        )
    )
    candidates, _ = read_candidate_cells(cells, window_cells)
    histories = _build_cell_histories(
        _prefilter_values(candidates.where(has_data()), located), n_days
    )
    # Force a sort-merge join: Spark estimates the exploded cells at the size of the zones and would broadcast them.
    joined = histories.join(
        window_cells.hint("merge"), [*SERIES_KEYS, *CELL_KEYS]
    ).where(f"span BETWEEN {first_span} AND {final_span}")

    keys = [*_WINDOW_KEYS, "span"]
    n_partitions = estimate_num_partitions(located, (n_values or 0) // _VALUES_PER_ROW)
    spans = joined.repartition(n_partitions, *keys).groupBy(*keys)
    collected = spans.agg(F.expr("collect_list(struct(position, history)) AS present"))
    missing_positions_sql = (
        "array_except(sequence(0, n_rows * n_cols - 1), present.position)"
    )
    padding_sql = f"transform({missing_positions_sql}, hole -> struct(hole AS position, CAST(NULL AS ARRAY<FLOAT>) AS history))"
    padded = collected.selectExpr(
        *keys, f"sort_array(concat(present, {padding_sql})).history AS histories"
    )

    site_spans = repartition_for_parallelism(located, "site_id").selectExpr(
        "*", f"explode(sequence({first_span}, {final_span})) AS span"
    )
    start_sql = f"date_from_unix_date(span * {n_days})"
    offsets_sql = f"sequence(greatest(datediff(first_day, {start_sql}), 0), least(datediff(final_day, {start_sql}), {n_days - 1}))"
    vals_sql = "coalesce(transform(histories, history -> history[i]), array_repeat(float(NULL), n_rows * n_cols))"
    daily_sql = f"inline(transform({offsets_sql}, i -> struct({start_sql} + i AS obs_date, {vals_sql} AS vals)))"
    daily_rows = (
        site_spans.repartition(n_partitions, *keys)
        .join(padded.hint("merge"), keys, "left")
        .selectExpr("*", daily_sql)
    )
    return daily_rows.select(
        "site_id", "obs_date", "first_lat", "first_lon", "n_cols", "vals"
    )


def _locate_zones(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Clip each zone to its cube's axes, dropping zones that cover no cells or no days."""
    clipped = (
        zones.join(grids, CUBE_KEYS)
        .where("array_contains(var_names, var_name)")
        .selectExpr(
            "site_id",
            *SERIES_KEYS,
            "box",
            "greatest(first_day, axis_start) AS first_day",
            "least(final_day, axis_end) AS final_day",
            "lats AS all_lats",
            "lons AS all_lons",
            "filter(lats, lat -> lat >= box.south AND lat <= box.north) AS lats",
            "filter(lons, lon -> lon >= box.west AND lon <= box.east) AS lons",
        )
    )
    shape_sql = (
        "get(lats, 0) AS first_lat",
        "get(lons, 0) AS first_lon",
        "size(lats) AS n_rows",
        "size(lons) AS n_cols",
    )
    origin_sql = (
        "array_position(all_lats, first_lat) AS first_row",
        "array_position(all_lons, first_lon) AS first_col",
    )
    located = clipped.selectExpr(
        "* EXCEPT (all_lats, all_lons)", *shape_sql, *origin_sql
    )
    return located.where("n_rows > 0 AND n_cols > 0 AND first_day <= final_day")


def _period_bounds() -> list[Column]:
    return exprs("min(first_day) AS first_day", "max(final_day) AS final_day")


def _span_index_sql(day: str, n_days: int) -> str:
    return f"int(floor(unix_date({day}) / {n_days}))"


def _prefilter_values(values: DataFrame, located: DataFrame) -> DataFrame:
    """Reduce the shuffle by dropping values outside the overall bounding box and period of each series' zones.

    The filter is skipped if there are too many series to broadcast their bounds.
    """
    bounds = located.groupBy(*SERIES_KEYS).agg(
        Box.of("box").around().as_struct().alias("box"), *_period_bounds()
    )
    if bounds.count() > BROADCAST_ROW_LIMIT:
        return values
    in_bounds = Box.of("box").holds() & F.expr(
        "obs_date BETWEEN first_day AND final_day"
    )
    return values.join(F.broadcast(bounds), SERIES_KEYS).where(in_bounds)


def _build_cell_histories(values: DataFrame, n_days: int) -> DataFrame:
    """Build a ``history`` array for each cell and ``span`` with data: one entry per day, null for missing days."""
    with_span = values.selectExpr(
        *SERIES_KEYS,
        *CELL_KEYS,
        "val",
        f"{_span_index_sql('obs_date', n_days)} AS span",
        f"pmod(unix_date(obs_date), {n_days}) AS day_no",
    )
    # Co-locate neighbouring cells for better shuffle compression. The hash key only speeds up sorting.
    partition_keys = [*SERIES_KEYS, "span", "area"]
    partitioned = with_span.withColumn("area", F.expr(AREA_BUCKET_SQL)).repartition(
        estimate_num_partitions(values, values.count()), *partition_keys
    )
    cells = partitioned.groupBy(
        F.xxhash64(*partition_keys, *CELL_KEYS), *partition_keys, *CELL_KEYS
    )
    collected = cells.agg(
        *exprs("collect_list(day_no) AS day_nos", "collect_list(val) AS vals")
    )
    history_sql = f"transform(sequence(0, {n_days - 1}), i -> get(vals, int(array_position(day_nos, i)) - 1)) AS history"
    return collected.selectExpr(*SERIES_KEYS, *CELL_KEYS, "span", history_sql)
