"""Feed for registered sources with an arbitrary grid and time step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import runs_to_days, runs_contain
from isohyet.jobs.feeds.base import (
    Demand,
    Feed,
    SliceDelivery,
    TileDelivery,
    existing_tile_outcomes,
)
from isohyet.jobs.feeds.fields import deliver_cells, deliver_tiles
from isohyet.operators import tiling
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.operators.spatial import join_cells_to_boxes
from isohyet.plans.requests import RequestError
from isohyet.schemas import (
    CELL_KEYS,
    SERIES_KEYS,
    SLICE_KEYS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources.gridded import GridSource, get_region_id, scan_days

_REGION_DAY_KEYS = [*VARIABLE_DAY_KEYS, "region"]


@dataclass(frozen=True)
class GridFeed(Feed):
    """Feed that reads only the pending dates and boxes. A scene includes the cells whose centre lies in its box."""

    name: str
    source: GridSource
    workers: int | None = None
    any_dataset = True

    def slices(
        self, demand: Demand, pending_series: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        pending_series = pending_series.withColumn("region", get_region_id(self.source))
        pending_slices = repartition_for_parallelism(
            pending_series, *SERIES_KEYS
        ).select("*", F.explode(runs_to_days("pending_runs")).alias("obs_date"))
        scan = scan_days(
            self.source,
            pending_slices,
            demand.selection.datasets,
            demand.scratch,
            self.workers,
        )
        pending_cells = join_cells_to_boxes(
            scan.cells, pending_series, on=[*VARIABLE_KEYS, "region"]
        ).where(runs_contain("pending_runs"))
        delivery = deliver_cells(
            pending_cells.select(*SLICE_KEYS, *CELL_KEYS, "val", "origin_id"),
            grids,
            demand,
        )
        errors = pending_slices.join(
            scan.days.where("message IS NOT NULL"), _REGION_DAY_KEYS
        )
        failed = errors.selectExpr(*SLICE_KEYS, "'failed' AS outcome", "message")
        return delivery._replace(
            slices=delivery.slices.unionByName(failed, allowMissingColumns=True)
        )

    def tiles(self, demand: Demand, tile_states: DataFrame) -> TileDelivery:
        if not (px_deg := self.source.px_deg):
            raise RequestError(
                f"the source {self.name} sets no px_deg, so it cannot be cut into tiles"
            )
        tiles_with_state = demand.all_tiles().join(tile_states, TILE_KEYS, "left")
        tiles_with_box = tiles_with_state.where("state IS NULL").withColumn(
            "box", tiling.tile_box().grown(px_deg).as_struct()
        )
        pending_tiles = demand.scratch.keep(
            tiles_with_box.withColumn("region", get_region_id(self.source))
        )
        scan = scan_days(
            self.source,
            pending_tiles,
            demand.selection.datasets,
            demand.scratch,
            self.workers,
        )
        return deliver_tiles(
            scan.cells,
            pending_tiles.join(scan.days, _REGION_DAY_KEYS),
            existing_tile_outcomes(tiles_with_state),
            px_deg,
            demand,
        )
