"""Feeds that read full rasters from a table of daily rasters or from a registered source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.days import runs_to_days, is_in_days, runs_contain
from isohyet.functions.values import choose_sentinel
from isohyet.jobs.feeds.base import (
    PENDING_AGGREGATES,
    Demand,
    Feed,
    SliceDelivery,
    TileDelivery,
    existing_tile_outcomes,
)
from isohyet.operators import cubes, rasters, tiling
from isohyet.operators.settings import get_dataset_settings
from isohyet.schemas import (
    SERIES_KEYS,
    SLICE_KEYS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources import adapters


@dataclass(frozen=True)
class RasterFeed(Feed):
    """Feed of daily rasters that uses the latest overlapping raster for each scene or tile and day.

    With ``any_dataset``, a run also includes rasters of datasets configured for other sources.
    """

    day_rasters: DataFrame
    any_dataset: bool = False
    name = "daily_files"

    def _demanded(self, demand: Demand, bounds: Sequence[float] | None) -> DataFrame:
        is_selected = demand.selection.among
        selected = demand.on_days(
            self.day_rasters.where(is_selected("dataset_id") & is_selected("var_name"))
        )
        with_sentinel = selected.withColumn(
            "sentinel", choose_sentinel(demand.selection.nodata)
        ).drop("nodata_tag")
        return rasters.filter_by_bounds(with_sentinel, bounds)

    def slices(
        self, demand: Demand, work: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        source_rasters = self._demanded(demand, demand.bounds)
        scratch = demand.scratch
        windows = rasters.join_scene_windows(
            source_rasters, work, on=VARIABLE_KEYS
        ).where(runs_contain("pending_runs"))
        latest = rasters.get_latest_rasters(
            windows.select(
                *SLICE_KEYS, *rasters.RECENCY_ORDER, *rasters.WINDOW_COLUMNS
            ),
            SLICE_KEYS,
        )
        extracted = rasters.extract_windows(
            source_rasters, *scratch.keep_measured(latest, F.count("*"))
        )
        materialized, n_pixels = scratch.keep_measured(extracted, rasters.pixel_count())

        new_axes = cubes.get_sample_axes(
            demand.without_cube(materialized.where("sound"), grids)
        )
        new_axes = scratch.keep(new_axes) if demand.creates_cubes else new_axes
        classified = rasters.classify_alignment(
            materialized, grids.select(*new_axes.columns).unionByName(new_axes)
        )
        aligned = classified.where(rasters.IS_ALIGNED).withColumnRenamed(
            "raster_id", "origin_id"
        )
        return SliceDelivery(
            slice_outcomes(classified),
            rasters.prepare_cells_for_write(aligned, n_pixels),
            new_axes,
        )

    def tiles(self, demand: Demand, settled: DataFrame) -> TileDelivery:
        in_range = demand.selection.within_range(
            self._demanded(demand, demand.tile_reach())
        )
        source_rasters = in_range.join(
            get_dataset_settings(demand.selection.datasets, "tile_size"), "dataset_id"
        )
        tiles_with_state = demand.on_tiles(
            tiling.get_latest_raster_per_tile(source_rasters)
        ).join(settled, TILE_KEYS, "left")
        materialized, pending_days, n_pending = demand.scratch.keep_measured(
            tiles_with_state, *exprs(*PENDING_AGGREGATES)
        )
        extracted = tiling.extract_padded_tiles(
            source_rasters.where(is_in_days("obs_date", pending_days)),
            materialized.where("state IS NULL"),
            n_pending,
        )
        return TileDelivery(extracted, existing_tile_outcomes(materialized))


def slice_outcomes(classified_windows: DataFrame) -> DataFrame:
    """Return a written or failed outcome for each classified raster window, with the reason for any failure."""
    return classified_windows.selectExpr(
        *SLICE_KEYS,
        f"IF({rasters.IS_ALIGNED}, 'written', 'failed') AS outcome",
        "raster_id AS origin_id",
        "landed_at",
        f"IF({rasters.IS_ALIGNED}, NULL, concat('raster ', raster_id, ': ', verdict)) AS message",
    )


@dataclass(frozen=True)
class AdapterFeed(Feed):
    """Feed that fetches rasters on demand from a registered source and processes them like any other rasters."""

    name: str
    source: adapters.Source
    workers: int | None = None
    any_dataset = True

    def slices(
        self, demand: Demand, work: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        pending = work.select(
            *SERIES_KEYS,
            "box",
            F.explode(runs_to_days("pending_runs")).alias("obs_date"),
        )
        scan = adapters.scan(
            self.source,
            pending,
            demand.selection.datasets,
            demand.scratch,
            self.workers,
        )
        delivery = RasterFeed(scan.rasters).slices(demand, work, grids)
        failed = pending.join(scan.failed_days(), VARIABLE_DAY_KEYS).selectExpr(
            *SLICE_KEYS, "'failed' AS outcome", "message"
        )
        return delivery._replace(
            slices=delivery.slices.unionByName(failed, allowMissingColumns=True)
        )

    def tiles(self, demand: Demand, settled: DataFrame) -> TileDelivery:
        tiles_with_state = (
            demand.all_tiles()
            .withColumn("box", tiling.tile_box().as_struct())
            .join(settled, TILE_KEYS, "left")
        )
        pending = tiles_with_state.where("state IS NULL")
        scan = adapters.scan(
            self.source,
            pending,
            demand.selection.datasets,
            demand.scratch,
            self.workers,
        )
        source_rasters = rasters.with_sentinel(
            scan.rasters, demand.selection.datasets, "tile_size"
        )
        candidate_tiles = pending.join(
            source_rasters, VARIABLE_DAY_KEYS, "left_semi"
        ).select(*TILE_KEYS)
        tile_rasters = candidate_tiles.join(
            tiling.get_latest_raster_per_tile(source_rasters), TILE_KEYS, "left"
        )

        # A granule has the source's full coverage, so tiles outside its rasters are empty and are not requested again.
        uncovered = tile_rasters.where("raster_id IS NULL").selectExpr(
            *TILE_KEYS, "'empty' AS outcome"
        )
        errors = scan.failed_days().withColumn("outcome", F.lit("error"))
        skipped_outcomes = (
            existing_tile_outcomes(tiles_with_state)
            .unionByName(uncovered)
            .unionByName(errors, allowMissingColumns=True)
        )
        return TileDelivery(
            tiling.extract_padded_tiles(
                source_rasters, tile_rasters.where("raster_id IS NOT NULL")
            ),
            skipped_outcomes,
        )
