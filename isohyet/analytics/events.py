"""Detect heavy rain events as connected components across cells and days.

A scene's history is split into blocks of bounded size, and each block's local components (the ``part`` column)
are labelled in memory. Only edges that cross block boundaries go into the distributed connected components
step, so an event can span the entire scene and its full history.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.operators.components import connected_components
from isohyet.operators.cubes import with_axis_indices
from isohyet.schemas import CUBE_KEYS
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

# A slot is one cell on one day, encoded as day * DAY_STRIDE + row * ROW + column.
# Slots therefore sort by date, then north to south, then west to east.
AXIS_BITS = 20
ROW = 1 << AXIS_BITS
DAY_STRIDE = ROW * ROW


def _day_index_sql(slot: str) -> str:
    return f"int(shiftright({slot}, {2 * AXIS_BITS}))"


def _iy_sql(slot: str) -> str:
    return f"int(pmod(shiftright({slot}, {AXIS_BITS}), {ROW}))"


def _ix_sql(slot: str) -> str:
    return f"int(pmod({slot}, {ROW}))"


def detect_rain_events(
    rain: DataFrame,
    grids: DataFrame,
    scratch: ScratchFolder,
    threshold_mm: float = 10.0,
    block_side: int = 64,
    block_slots: int = 1 << 18,
) -> DataFrame:
    """Return one row per event: a connected component of heavy-rain slots adjacent in latitude, longitude or time."""
    block_days_sql = f"""
        IF(greatest(size(lats), size(lons)) >= {ROW},
           raise_error(concat('the cube of ', scene, ' has an axis of {ROW} or more cells')),
           greatest({block_slots} DIV (least(size(lats), {block_side}) * least(size(lons), {block_side})), 1))
    """
    heavy_rain = with_axis_indices(
        rain.where(F.col("val") >= threshold_mm), grids
    ).join(grids.selectExpr(*CUBE_KEYS, f"{block_days_sql} AS block_days"), CUBE_KEYS)
    block_keys = exprs(
        "floor(unix_date(obs_date) / block_days)",
        f"iy DIV {block_side}",
        f"ix DIV {block_side}",
    )
    slot_sql = f"unix_date(obs_date) * {DAY_STRIDE}L + iy * {ROW}L + ix AS slot"
    blocks = heavy_rain.groupBy(*CUBE_KEYS, "block_days", *block_keys).agg(
        F.expr(f"collect_list(struct({slot_sql}, val)) AS heavy")
    )
    schema = """
        dataset_id STRING, scene STRING, block_days BIGINT, slot ARRAY<BIGINT>, val ARRAY<FLOAT>, part ARRAY<BIGINT>
    """
    labelled = map_records(
        blocks.selectExpr(*CUBE_KEYS, "block_days", "heavy.slot", "heavy.val"),
        _label_block,
        schema,
    )
    slots = scratch.keep(
        labelled.selectExpr(
            *CUBE_KEYS, "block_days", "inline(arrays_zip(slot, val, part))"
        )
    )

    components = connected_components(
        _find_cross_block_edges(slots, block_side), CUBE_KEYS, scratch
    )
    event_slots = slots.join(
        components.withColumnRenamed("node", "part"), [*CUBE_KEYS, "part"], "left"
    )
    cell_stats = event_slots.groupBy(
        *CUBE_KEYS,
        *exprs("coalesce(root, part) AS event", f"pmod(slot, {DAY_STRIDE}L)"),
    ).agg(
        *exprs(
            "count(*) AS n_slots",
            "max(slot) AS last_slot",
            "sum(val) AS total_mm",
            "max(val) AS peak_mm",
        )
    )
    events = cell_stats.groupBy(*CUBE_KEYS, "event").agg(
        *exprs(
            "max(last_slot) AS last_slot",
            "sum(n_slots) AS n_slots",
            "count(*) AS n_cells",
        ),
        *exprs("sum(total_mm) AS total_mm", "max(peak_mm) AS peak_mm"),
    )
    return events.join(grids, CUBE_KEYS).selectExpr(
        "scene",
        f"date_from_unix_date({_day_index_sql('event')}) AS first_date",
        f"lats[{_iy_sql('event')}] AS lat",
        f"lons[{_ix_sql('event')}] AS lon",
        f"date_from_unix_date({_day_index_sql('last_slot')}) AS last_date",
        "n_slots",
        "n_cells",
        "total_mm",
        "peak_mm",
    )


def _label_block(block: Record) -> Iterator[Record]:
    """Set each slot's ``part`` to the lowest slot in its connected component within the block."""
    order = np.argsort(block["slot"])
    slots = block["slot"][order]
    neighbours = slots[:, None] + np.array([1, ROW, DAY_STRIDE])
    neighbour_indices = np.searchsorted(slots, neighbours).clip(max=len(slots) - 1)
    has_edge = slots[neighbour_indices] == neighbours
    src = np.nonzero(has_edge)[0]
    dst = neighbour_indices[has_edge]
    roots = np.arange(len(slots))
    while src.size:
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    yield {**block, "slot": slots, "val": block["val"][order], "part": slots[roots]}


def _find_cross_block_edges(slots: DataFrame, block_side: int) -> DataFrame:
    """Return edges between local components that touch across a block boundary. Only boundary slots are joined."""
    axes = [
        (_day_index_sql, "block_days", DAY_STRIDE),
        (_iy_sql, block_side, ROW),
        (_ix_sql, block_side, 1),
    ]
    neighbours_sql = ", ".join(
        f"IF(pmod({index_sql('slot')} + 1, {size}) = 0, slot + {stride}L, NULL)"
        for index_sql, size, stride in axes
    )
    outgoing = slots.selectExpr(
        *CUBE_KEYS, "part AS a", f"explode(array({neighbours_sql})) AS slot"
    ).where("slot IS NOT NULL")
    incoming = slots.where(
        " OR ".join(
            f"pmod({index_sql('slot')}, {size}) = 0" for index_sql, size, _ in axes
        )
    )
    return outgoing.join(
        incoming.selectExpr(*CUBE_KEYS, "part AS b", "slot"), [*CUBE_KEYS, "slot"]
    )
