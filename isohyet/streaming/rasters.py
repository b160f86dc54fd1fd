"""Update cubes and map tiles and raise alerts from a stream of incoming rasters.

Each job uses its output table as state. A raster is applied only if it is newer than the stored one, so results
are unaffected by arrival order, batch boundaries, duplicates and restarts. The tables are partitioned by day,
so a micro-batch reads only the partitions for its own dates, even immediately after a restart.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.analytics.sites import threshold_alerts
from isohyet.jobs.feeds.sheets import slice_outcomes
from isohyet.operators import cubes, ledger, rasters, tiling
from isohyet.operators.layout import collect_distinct_dates
from isohyet.operators.settings import get_variable_lookup, get_scene_boxes
from isohyet.schemas import (
    CUBE_KEYS,
    GEOMETRY_COLUMNS,
    SLICE_KEYS,
    TILE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources import cube_store, tile_archive
from isohyet.sources.batches import BatchLog, Table
from isohyet.sources.workspace import ScratchFolder
from isohyet.streaming.landing import StreamJob

ALERTS = Table(
    "alerts",
    "site_id BIGINT, raster_id BIGINT, dataset_id STRING, var_name STRING, obs_date DATE, val FLOAT",
    day="obs_date",
)


def _configured(batch_df: DataFrame, datasets: DataFrame, *settings: str) -> DataFrame:
    configured_rasters = batch_df.join(
        get_variable_lookup(datasets), VARIABLE_KEYS, "left_semi"
    )
    return rasters.with_sentinel(configured_rasters, datasets, *settings)


def _get_invalid_rasters(raster_df: DataFrame) -> DataFrame:
    return raster_df.where(f"NOT ({rasters.IS_VALID})").selectExpr(
        *VARIABLE_DAY_KEYS, "raster_id", "'broken' AS reason"
    )


def _drop_stale_records(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    existing_versions = existing.selectExpr(
        *(f"{key} AS _{key}" for key in keys), "struct(landed_at, raster_id) AS _age"
    )
    stale_condition = " AND ".join(
        [*(f"{key} = _{key}" for key in keys), "struct(landed_at, raster_id) <= _age"]
    )
    return candidates.join(existing_versions, F.expr(stale_condition), "left_anti")


@dataclass(frozen=True)
class CubeUpdateJob(StreamJob):
    """Upserts each slice of the existing cubes from the latest raster aligned with the cube's grid.

    If the stream is the store's only writer, it can compact the store every ``compact_after`` loads to keep reads fast.
    """

    store: cube_store.CubeStore
    datasets: DataFrame
    scenes: DataFrame
    compact_after: int | None = None

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch, quarantine invalid or misaligned rasters, and then update the ledgers."""
        grids = self.store.grids()
        raster_df = _configured(batch_df, self.datasets)
        days = collect_distinct_dates(batch_df)
        written_slices = self.store.slices(days).where("outcome = 'written'")
        existing = written_slices.withColumnRenamed("origin_id", "raster_id")
        with ScratchFolder(self.store.spark) as scratch, self.store.log.batch(
            days
        ) as batch:
            classified = scratch.keep(self._judge(raster_df, grids))
            aligned = classified.where(rasters.IS_ALIGNED)
            updates = scratch.keep(
                _drop_stale_records(
                    rasters.get_latest_rasters(aligned, SLICE_KEYS),
                    existing,
                    SLICE_KEYS,
                )
            )
            n_windows, n_pixels = updates.selectExpr(
                "count(*)", "coalesce(sum(bigint(n_lats) * n_lons), 0)"
            ).first()
            windows = rasters.extract_windows(
                raster_df, updates, n_windows
            ).withColumnRenamed("raster_id", "origin_id")
            extended_grids = cubes.extend_grids(
                grids.join(cubes.get_grid_requirements(aligned), CUBE_KEYS),
                self.datasets,
            ).where("changed")
            # Grids rarely change, so skip empty appends that every later micro-batch would have to read.
            if not extended_grids.isEmpty():
                batch.append({cube_store.GRIDS: extended_grids})
            misaligned = classified.where(f"NOT {rasters.IS_ALIGNED}").selectExpr(
                *SLICE_KEYS, "raster_id", "verdict AS reason"
            )
            rejected = misaligned.unionByName(
                _get_invalid_rasters(raster_df), allowMissingColumns=True
            )
            batch.append(
                {
                    cube_store.CELLS: rasters.prepare_cells_for_write(
                        windows.join(grids, CUBE_KEYS), n_pixels
                    ),
                    cube_store.SLICES: slice_outcomes(updates),
                    cube_store.QUARANTINE: rejected.withColumnRenamed(
                        "raster_id", "origin_id"
                    ),
                }
            )
            day_statuses = slice_outcomes(updates).withColumnRenamed(
                "outcome", "status"
            )
            batch.append({cube_store.LEDGER: ledger.build_from_days(day_statuses)})
        self.store.compact_if_due(self.compact_after)

    def _judge(self, raster_df: DataFrame, grids: DataFrame) -> DataFrame:
        """Return each valid raster's window on every cube it overlaps, with its grid alignment status."""
        headers = raster_df.where(rasters.IS_VALID).selectExpr(
            *VARIABLE_DAY_KEYS,
            *GEOMETRY_COLUMNS,
            *rasters.RECENCY_ORDER,
            "true AS sound",
        )
        windows = rasters.join_scene_windows(headers, get_scene_boxes(self.scenes))
        return rasters.classify_alignment(windows, grids).select(
            *SLICE_KEYS, *rasters.RECENCY_ORDER, *rasters.WINDOW_COLUMNS, "verdict"
        )


@dataclass(frozen=True)
class TilePublishingJob(StreamJob):
    """Extracts each tile from the latest valid overlapping raster. A tile is published or marked empty, never both."""

    archive: tile_archive.TileArchive
    datasets: DataFrame

    def apply(self, batch_df: DataFrame) -> None:
        """Publish one micro-batch, quarantine invalid rasters, and then update the markers and the listing."""
        raster_df = _configured(batch_df, self.datasets, "tile_size")
        valid_rasters = raster_df.where(rasters.IS_VALID)
        days = collect_distinct_dates(batch_df)
        existing = self.archive.cuts(days)
        with ScratchFolder(self.archive.spark) as scratch, self.archive.log.batch(
            days
        ) as batch:
            updates = scratch.keep(
                _drop_stale_records(
                    tiling.get_latest_raster_per_tile(valid_rasters),
                    existing,
                    TILE_KEYS,
                )
            )
            outcomes = self.archive.upload(
                tiling.extract_padded_tiles(valid_rasters, updates, updates.count()),
                self.datasets,
                replace=True,
            )
            batch.append(
                {
                    tile_archive.OUTCOMES: outcomes,
                    tile_archive.QUARANTINE: _get_invalid_rasters(raster_df),
                }
            )
            changes = self.archive.listing_changes(
                batch, self.datasets, replace=True, days=days
            )
            batch.append({tile_archive.LISTING: changes})


@dataclass(frozen=True)
class TriggerAlertJob(StreamJob):
    """Raises one alert per site and raster when the pixel value at the site exceeds the site's threshold."""

    log: BatchLog
    datasets: DataFrame
    sites: DataFrame

    def apply(self, batch_df: DataFrame) -> None:
        """Append one micro-batch's alerts, deduplicated against existing alerts."""
        candidates = threshold_alerts(batch_df, self.datasets, self.sites).distinct()
        days = collect_distinct_dates(batch_df)
        existing = self.log.read(ALERTS, days=days)
        with self.log.batch(days) as batch:
            batch.append(
                {
                    ALERTS: candidates.join(
                        existing, ["site_id", "raster_id"], "left_anti"
                    )
                }
            )

    def alerts(self) -> DataFrame:
        return self.log.read(ALERTS).drop("batch")
