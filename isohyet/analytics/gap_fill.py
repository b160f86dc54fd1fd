"""Fill a slice's missing cells from their neighbours, expanding breadth-first from the stored values.

Ring r contains the cells r steps from the nearest stored value, and each depends only on cells within r steps.
A slice can therefore be split into blocks with overlapping margins, and one pass computes ``margin`` rings
exactly. The next pass needs only the last two rings: the last supplies the values, and the one before marks
visited cells so that the fill only moves outward.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.cubes import with_axis_indices
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.schemas import CUBE_KEYS, SERIES_KEYS, SLICE_KEYS
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

_FILLED_SCHEMA = """
    dataset_id STRING, scene STRING, var_name STRING, obs_date DATE, n_lats INT, n_lons INT,
    iy ARRAY<INT>, ix ARRAY<INT>, ring ARRAY<INT>, val ARRAY<DOUBLE>
"""


def fill_missing_cells(
    values: DataFrame,
    grids: DataFrame,
    scratch: ScratchFolder,
    block_side: int = 256,
    margin: int = 64,
) -> DataFrame:
    """Return one row per filled cell, with its ``ring`` and the mean ``val`` of its neighbours in the previous ring.

    ``values`` contains the non-missing rows, and ``grids`` describes their cubes.
    """
    if margin < 2:
        raise ValueError("a pass must fill at least two rings")
    grid_sizes = grids.selectExpr(
        *CUBE_KEYS, "size(lats) AS n_lats", "size(lons) AS n_lons"
    )
    (max_rings,) = grid_sizes.selectExpr(
        "coalesce(max(n_lats + n_lons - 2), 0)"
    ).first()
    seeds = with_axis_indices(values, grids).join(grid_sizes, CUBE_KEYS)
    pass_results = []
    rings_done = 0
    while True:
        filled = _fill_pass(seeds, block_side, margin).withColumn(
            "ring", F.col("ring") + rings_done
        )
        rings_done += margin
        pass_results.append(filled if rings_done >= max_rings else scratch.keep(filled))
        if (
            rings_done >= max_rings
            or pass_results[-1].where(f"ring = {rings_done}").isEmpty()
        ):
            break
        seeds = (
            pass_results[-1]
            .where(f"ring >= {rings_done - 1}")
            .withColumn("val", F.expr(f"IF(ring = {rings_done}, val, double('NaN'))"))
        )
    with_axes = reduce(DataFrame.unionByName, pass_results).join(grids, CUBE_KEYS)
    return with_axes.selectExpr(
        *SLICE_KEYS, "lats[iy] AS lat", "lons[ix] AS lon", "ring", "val"
    )


def _fill_pass(seeds: DataFrame, side: int, margin: int) -> DataFrame:
    def overlapping_blocks_sql(position: str, length: str) -> str:
        first = f"greatest({position} - {margin}, 0)"
        last = f"least({position} + {margin}, {length} - 1)"
        return f"explode(sequence({first} - {first} % {side}, {last}, {side}))"

    def padded_size_sql(origin: str, length: str) -> str:
        return f"(least({origin} + {side + margin}, {length}) - greatest({origin} - {margin}, 0))"

    block_keys = ["obs_date", "top", "left", *SERIES_KEYS, "n_lats", "n_lons"]
    replicated = seeds.selectExpr(
        "*", f"{overlapping_blocks_sql('iy', 'n_lats')} AS top"
    ).selectExpr("*", f"{overlapping_blocks_sql('ix', 'n_lons')} AS left")
    blocks = (
        repartition_for_parallelism(replicated, *block_keys)
        .groupBy(*block_keys)
        .agg(F.expr("collect_list(struct(iy, ix, double(val) AS val)) AS seeds"))
    )
    incomplete_blocks = blocks.where(
        f"size(seeds) < {padded_size_sql('top', 'n_lats')} * {padded_size_sql('left', 'n_lons')}"
    )
    filled = map_records(
        incomplete_blocks.selectExpr(*block_keys, "seeds.iy", "seeds.ix", "seeds.val"),
        partial(_fill_block, side, margin),
        _FILLED_SCHEMA,
    )
    return filled.selectExpr(
        *SLICE_KEYS, "n_lats", "n_lons", "inline(arrays_zip(iy, ix, ring, val))"
    )


def _fill_block(side: int, margin: int, block: Record) -> Iterator[Record]:
    """Fill up to ``margin`` rings over the block and its margin, and yield only the filled cells inside the block.

    A one-cell border that is never filled keeps neighbour lookups in bounds.
    """
    top = max(block["top"] - margin, 0) - 1
    left = max(block["left"] - margin, 0) - 1
    height = min(block["top"] + side + margin, block["n_lats"]) + 1 - top
    width = min(block["left"] + side + margin, block["n_lons"]) + 1 - left
    is_missing = np.zeros((height, width), bool)
    is_missing[1:-1, 1:-1] = True
    is_missing = is_missing.ravel()
    values = np.full(height * width, np.nan)
    rings = np.zeros(height * width, np.int32)
    seeds = (block["iy"] - top) * width + block["ix"] - left
    values[seeds], is_missing[seeds] = block["val"], False

    frontier = seeds[~np.isnan(block["val"])]
    offsets = np.array([-width, -1, 1, width])
    for ring in range(1, margin + 1):
        neighbours = (frontier[:, None] + offsets).ravel()
        frontier = np.unique(neighbours[is_missing[neighbours]])
        if not frontier.size:
            break
        neighbour_values = values[frontier[:, None] + offsets]
        has_value = ~np.isnan(neighbour_values)
        values[frontier] = neighbour_values.sum(
            axis=1, where=has_value
        ) / has_value.sum(axis=1)
        rings[frontier], is_missing[frontier] = ring, False

    filled = np.flatnonzero(rings).astype(np.int32)
    iy = filled // width + top
    ix = filled % width + left
    in_block = (iy - iy % side == block["top"]) & (ix - ix % side == block["left"])
    yield {
        **block,
        "iy": iy[in_block],
        "ix": ix[in_block],
        "ring": rings[filled[in_block]],
        "val": values[filled[in_block]],
    }
