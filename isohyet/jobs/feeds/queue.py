"""Feed for a queued service that returns one NetCDF file per series and month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import runs_contain
from isohyet.functions.geo import Box
from isohyet.functions.tiles import snap_box
from isohyet.jobs.feeds.base import (
    Demand,
    Feed,
    SliceDelivery,
    TileDelivery,
    existing_tile_outcomes,
)
from isohyet.jobs.feeds.fields import assemble_tiles, deliver_cells
from isohyet.operators import tiling
from isohyet.operators.fetches import IS_SUCCESS, IS_FAILED, IS_NOT_FOUND
from isohyet.operators.layout import keep_max_by
from isohyet.operators.rasters import explode_to_cells
from isohyet.operators.settings import get_dataset_settings, get_scene_boxes
from isohyet.schemas import (
    CELL_KEYS,
    SERIES_KEYS,
    SLICE_KEYS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.payloads import (
    QUEUE_PX_DEG,
    Decoder,
    decode_downloads,
    get_latest_slices,
    with_alignment_check,
    read_netcdf,
)
from isohyet.sources.tile_archive import QUARANTINE


@dataclass(frozen=True)
class QueueFeed(Feed):
    """Feed that reads the queued service's responses from the fetches table.

    A day can only be resolved by a response. If all its requests failed or were unreadable, it is reported as an
    error; if it was never requested, it is skipped. In both cases the day stays pending.
    """

    fetches: DataFrame
    scenes: DataFrame
    decoder: Decoder = read_netcdf
    name = "queue"
    names_missing_days = True

    def _demanded(self, demand: Demand) -> DataFrame:
        in_range = (F.array_max("asked_days") >= demand.first_day) & (
            F.array_min("asked_days") <= demand.final_day
        )
        selected = self.fetches.where(in_range).join(
            demand.selection.settings(), VARIABLE_KEYS, "left_semi"
        )
        return selected.join(get_scene_boxes(self.scenes), "scene")

    @staticmethod
    def _decoded(demand: Demand, fetches: DataFrame, decoder: Decoder) -> DataFrame:
        staging = ObjectFolder(fetches.sparkSession, f"{demand.scratch.uri}/staging")
        return demand.scratch.keep(
            decode_downloads(fetches, demand.selection.datasets, staging, decoder)
        )

    def slices(
        self, demand: Demand, work: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        fetches = self._demanded(demand)
        status_expr = f"IF({IS_NOT_FOUND}, 'missing', 'asked') AS status"
        days = fetches.selectExpr(
            "fetch_id", *SERIES_KEYS, "explode(asked_days) AS obs_date", status_expr
        ).join(work, SERIES_KEYS)
        requested = demand.scratch.keep(
            days.where(runs_contain("pending_runs")).select(
                "fetch_id", *SLICE_KEYS, "status"
            )
        )
        decoded = self._decoded(
            demand, fetches.join(requested, "fetch_id", "left_semi"), self.decoder
        )
        pending = (
            get_latest_slices(decoded)
            .join(work, SERIES_KEYS)
            .where(runs_contain("pending_runs"))
        )
        delivery = deliver_cells(
            explode_to_cells(pending, [*SLICE_KEYS, "origin_id"]), grids, demand
        )
        by_slice = (
            requested.drop("fetch_id")
            .unionByName(decoded.select(*SLICE_KEYS, "status"))
            .groupBy(*SLICE_KEYS)
        )
        status_flags = by_slice.agg(
            *exprs(
                "bool_or(status = 'written') AS sent",
                "bool_or(status = 'missing') AS lacking",
            )
        )
        undelivered = (
            status_flags.where("NOT sent")
            .join(work, SERIES_KEYS)
            .where(runs_contain("pending_runs"))
        )
        outcomes = undelivered.selectExpr(
            *SLICE_KEYS,
            "IF(lacking, 'missing', 'failed') AS outcome",
            "IF(lacking, NULL, 'no readable answer') AS message",
        )
        return delivery._replace(
            slices=delivery.slices.unionByName(outcomes, allowMissingColumns=True)
        )

    def tiles(self, demand: Demand, settled: DataFrame) -> TileDelivery:
        """Build the tiles covering each fetch's scene by merging the raster windows from the responses.

        Each cell takes its value from the latest response. A tile with no cells is missing if any of its fetches
        returned a readable response or a 404, and an error otherwise. Only responses for pending tiles are decoded.
        """
        with_tile_size = self._demanded(demand).join(
            get_dataset_settings(demand.selection.datasets, "tile_size"), "dataset_id"
        )
        snapped_box = snap_box(Box.of("box")).as_struct()
        fetches = with_tile_size.where(
            f"NOT ({IS_SUCCESS} AND payload IS NULL)"
        ).withColumn("box", snapped_box)
        failure_expr = f"IF({IS_FAILED}, concat_ws(' ', 'download failed:', http_status, error_text), NULL) AS failure"
        fetch_metadata = fetches.selectExpr(
            "fetch_id", *VARIABLE_KEYS, "asked_days", "box", "tile_size", failure_expr
        )
        fetch_metadata = demand.scratch.keep(fetch_metadata.distinct())

        corner_keys = [*VARIABLE_DAY_KEYS, *tiling.CORNER_COLUMNS]
        days = demand.selection.within_range(
            fetch_metadata.withColumn("obs_date", F.explode("asked_days"))
        )
        requested = demand.tiles_within(days, Box.of("box")).select(
            "fetch_id", *corner_keys, "tile_id"
        )
        tiles_with_state = demand.scratch.keep(
            requested.join(settled, TILE_KEYS, "left")
        )
        pending = tiles_with_state.where("state IS NULL")
        decoded = self._decoded(
            demand,
            fetches.join(pending, "fetch_id", "left_semi"),
            with_alignment_check(self.decoder),
        )

        unreadable = decoded.where("status = 'unreadable'").selectExpr(
            "origin_id AS fetch_id", "reason"
        )
        with_decode_errors = fetch_metadata.join(
            unreadable.distinct(), "fetch_id", "left"
        )
        fetch_results = with_decode_errors.withColumn(
            "reason", F.coalesce("failure", "reason")
        )
        by_tile = pending.join(
            fetch_results.select("fetch_id", "reason"), "fetch_id"
        ).groupBy(*corner_keys, "tile_id")
        message_expr = F.expr(
            "IF(bool_or(reason IS NULL), NULL, max_by(reason, fetch_id)) AS message"
        )
        pending_tiles = demand.scratch.keep(by_tile.agg(message_expr))

        windows = decoded.join(
            fetch_metadata.selectExpr("fetch_id AS origin_id", "box", "tile_size"),
            "origin_id",
        )
        cells = explode_to_cells(
            windows, [*VARIABLE_DAY_KEYS, "landed_at", "origin_id", "box", "tile_size"]
        )
        tile_cells = (
            tiling.assign_cells_to_tiles(cells, QUEUE_PX_DEG)
            .where(tiling.tile_box().overlaps(Box.of("box")))
            .drop("box")
        )
        latest = keep_max_by(
            tile_cells.join(pending_tiles, corner_keys, "left_semi"),
            [*corner_keys, *CELL_KEYS],
            ["landed_at", "origin_id"],
        )
        assembled_tiles = demand.scratch.keep(assemble_tiles(latest, QUEUE_PX_DEG))

        outcome_expr = "IF(message IS NULL, 'missing', 'error') AS outcome"
        tiles_without_cells = pending_tiles.join(
            assembled_tiles, TILE_KEYS, "left_anti"
        ).selectExpr(*TILE_KEYS, outcome_expr, "message")
        quarantine_candidates = fetch_results.selectExpr(
            *VARIABLE_KEYS,
            "asked_days[0] AS obs_date",
            "fetch_id AS raster_id",
            "reason",
        )
        skipped_outcomes = tiles_without_cells.unionByName(
            existing_tile_outcomes(tiles_with_state).distinct(),
            allowMissingColumns=True,
        )
        return TileDelivery(
            assembled_tiles,
            skipped_outcomes,
            {QUARANTINE: quarantine_candidates.dropna()},
        )
