"""Plan pending work for the tile archive. A tile is *settled* for a day once it is archived or marked as empty."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import day_range, last_published_day
from isohyet.functions.geo import Box
from isohyet.functions.keys import tile_key
from isohyet.functions.tiles import checked_tile_size, snap_box, tile_edges, tile_id
from isohyet.operators import archive
from isohyet.operators.layout import (
    with_columns_evaluated_once,
    repartition_for_parallelism,
)
from isohyet.operators.settings import (
    get_variable_lookup,
    get_dataset_settings,
    explode_settings,
    get_scene_boxes,
)
from isohyet.operators.tiling import CORNER_COLUMNS, explode_box_to_tiles
from isohyet.plans.request_table import IS_TILE_REQUEST
from isohyet.schemas import TILE_KEYS, VARIABLE_KEYS


def _with_tile_grid(requests: DataFrame) -> DataFrame:
    """Add ``snapped`` (``bbox`` snapped to the tile grid) and its tiles' lower edges, ``souths`` and ``wests``."""
    snapped = with_columns_evaluated_once(
        requests, snapped=snap_box(Box.of("bbox")).as_struct()
    )
    box = Box.of("snapped")
    return with_columns_evaluated_once(
        snapped,
        souths=tile_edges(box.south, box.north),
        wests=tile_edges(box.west, box.east),
    )


def get_request_tiles(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each tile request's tiles, numbered by row (south to north) and then by column (west to east)."""
    tile_requests = requests.where(IS_TILE_REQUEST).join(
        get_dataset_settings(datasets, "tile_size"), "dataset_id"
    )
    tile_rows = _with_tile_grid(tile_requests).selectExpr(
        "request_id", "snapped", "wests", "posexplode(souths) AS (row_no, tile_south)"
    )
    tiles = repartition_for_parallelism(tile_rows, "request_id", "row_no").selectExpr(
        "*", "posexplode(wests) AS (column_no, tile_west)"
    )
    return tiles.withColumn("tile_id", tile_id()).selectExpr(
        "request_id",
        "tile_id",
        "row_no * size(wests) + column_no + 1 AS tile_no",
        "tile_west",
        "tile_south",
        "CAST(array(snapped.*) AS ARRAY<INT>) AS snapped",
    )


def pending_tiles(
    datasets: DataFrame, scenes: DataFrame, objects: DataFrame, as_of: date
) -> DataFrame:
    """Return the unsettled tiles covering ``scenes`` for every published day, with their destination object keys.

    ``whole_day`` flags days with no settled tiles, which an archive inventory alone cannot detect. Pending days are
    computed as an array difference per tile, so the exploded rows stay in their partition and are never shuffled.
    """
    tile_sizes = datasets.select(checked_tile_size().alias("tile_size")).distinct()
    scene_tiles = (
        explode_box_to_tiles(
            explode_settings(get_scene_boxes(scenes), tile_sizes), Box.of("box")
        )
        .select("tile_size", *CORNER_COLUMNS)
        .distinct()
    )
    variables = get_variable_lookup(datasets).withColumn(
        "tile_size", checked_tile_size()
    )
    join_keys = [*VARIABLE_KEYS, "tile_id"]
    expected = scene_tiles.select("tile_size", tile_id().alias("tile_id")).join(
        variables, "tile_size"
    )
    settled = (
        archive.settled_tiles(objects, datasets)
        .groupBy(*join_keys)
        .agg(F.collect_set("obs_date").alias("settled_days"))
    )
    tiles = repartition_for_parallelism(
        expected.join(settled, join_keys, "left"), "tile_id", "var_name"
    )
    started_days = tiles.selectExpr(
        *VARIABLE_KEYS, "explode(settled_days) AS obs_date", "true AS is_begun"
    ).distinct()
    pending_days = F.array_except(
        day_range("start_date", last_published_day(as_of)),
        F.expr("coalesce(settled_days, array())"),
    )
    # Safe to broadcast: started_days has at most one row per configured variable and day.
    pending = tiles.withColumn("obs_date", F.explode(pending_days)).join(
        F.broadcast(started_days), [*VARIABLE_KEYS, "obs_date"], "left"
    )
    return pending.select(
        *TILE_KEYS,
        tile_key().alias("object_key"),
        F.expr("is_begun IS NULL AS whole_day"),
    )


def plan_runs(
    requested_vars: DataFrame, datasets: DataFrame, objects: DataFrame
) -> DataFrame:
    """Build a dry-run plan with counts of expected tiles, existing objects and pending variable-days per request."""
    gridded = _with_tile_grid(
        requested_vars.withColumn("tile_size", checked_tile_size())
    ).selectExpr(
        "request_id",
        *VARIABLE_KEYS,
        "is_overwrite",
        "range_start",
        "range_end",
        "tile_size",
        "snapped",
        "bigint(size(souths) * size(wests)) AS n_tiles",
        "datediff(range_end, range_start) + 1 AS n_days",
    )
    finished = _count_finished_days(
        gridded.where("NOT is_overwrite"), archive.settled_tiles(objects, datasets)
    )
    with_counts = gridded.join(finished, ["request_id", "var_name"], "left").join(
        archive.count_objects_per_variable(objects, datasets), VARIABLE_KEYS, "left"
    )
    return (
        with_counts.fillna(0, ["n_finished", "n_objects"])
        .groupBy("request_id", "n_tiles")
        .agg(
            *exprs(
                "sum(n_days * n_tiles) AS n_expected",
                "sum(IF(is_overwrite, 0, n_objects)) AS n_existing",
                "sum(IF(n_tiles = 0, 0, n_days - n_finished)) AS n_pending",
            )
        )
    )


def _count_finished_days(requested_vars: DataFrame, settled: DataFrame) -> DataFrame:
    """Compute ``n_finished`` per request and variable: the days in range on which every tile in the box is settled.

    Each tile-month is encoded as a bitmask of settled days, so a box's finished days are the bitwise AND of its
    tiles' masks. This is computed once for requests that share a box. Boxes with more tiles than the month's
    total settled tile count are pruned before being exploded into tiles.
    """
    month_keys = [*VARIABLE_KEYS, "month"]
    tile_months = settled.groupBy(
        *VARIABLE_KEYS, "tile_id", F.trunc("obs_date", "month").alias("month")
    ).agg(F.expr("bit_or(shiftleft(1L, dayofmonth(obs_date) - 1)) AS days"))
    tile_counts = tile_months.groupBy(*month_keys).agg(
        F.expr("count_if(days != 0) AS n_settled")
    )
    requested_months = requested_vars.selectExpr(
        "*",
        "explode(sequence(trunc(range_start, 'MM'), range_end, INTERVAL 1 MONTH)) AS month",
    )
    box_keys = [*month_keys, "tile_size", "snapped", "n_tiles"]
    boxes = (
        requested_months.select(*box_keys)
        .distinct()
        .join(tile_counts, month_keys)
        .where("n_tiles <= n_settled")
    )
    matched_tiles = (
        explode_box_to_tiles(boxes, Box.of("snapped"))
        .withColumn("tile_id", tile_id())
        .join(tile_months, [*month_keys, "tile_id"])
    )
    complete_boxes = (
        matched_tiles.groupBy(*box_keys)
        .agg(*exprs("count(*) AS n_found", "bit_and(days) AS days"))
        .where("n_found = n_tiles")
    )
    from_start_mask = "shiftleft(-1L, greatest(datediff(range_start, month), 0))"
    after_end_mask = "shiftleft(-1L, least(datediff(range_end, month) + 1, 31))"
    finished_count = F.expr(
        f"sum(bit_count(days & {from_start_mask} & ~{after_end_mask})) AS n_finished"
    )
    return (
        requested_months.join(complete_boxes, box_keys)
        .groupBy("request_id", "var_name")
        .agg(finished_count)
    )
