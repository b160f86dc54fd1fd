"""The feed interface and its request and result types."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import day_range, is_in_days
from isohyet.functions.geo import GLOBE, Box
from isohyet.functions.tiles import checked_tile_size, snap_box, tile_id
from isohyet.operators import tiling
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.plans.requests import (
    RequestError,
    RunRequest,
    VariableSelection,
    select_variables,
)
from isohyet.schemas import CUBE_KEYS, TILE_KEYS, VARIABLE_KEYS
from isohyet.sources.batches import Table
from isohyet.sources.download import RunDownloadFolder
from isohyet.sources.workspace import ScratchFolder

# Aggregates over pending tiles (null state): their distinct dates and the tile count.
PENDING_AGGREGATES = (
    "collect_set(IF(state IS NULL, obs_date, NULL))",
    "count(IF(state IS NULL, 1, NULL))",
)


@dataclass(frozen=True)
class Demand:
    """The overall scope of the data that a job requests from a feed.

    ``bounds`` is (west, south, east, north), or None for no spatial filter. ``months`` restricts the date range to
    the months starting on the given dates, or is None for all months. ``downloads`` stores the files that a feed
    fetches. ``absent_days`` lists dates known to be missing from files, which must not trigger another download.
    """

    selection: VariableSelection
    first_day: date
    final_day: date
    bounds: Sequence[float] | None
    scratch: ScratchFolder
    months: Sequence[date] | None = None
    creates_cubes: bool = False
    downloads: RunDownloadFolder | None = None
    absent_days: DataFrame | None = None

    def all_tiles(self) -> DataFrame:
        """Return every tile that overlaps the bounds, for each selected variable and date."""
        variables = self.selection.variables.withColumn(
            "tile_size", checked_tile_size()
        )
        days = variables.select(
            *VARIABLE_KEYS,
            "tile_size",
            F.explode(day_range("range_start", "range_end")).alias("obs_date"),
        )
        return self.tiles_within(days, Box.fixed(GLOBE))

    def tiles_within(self, df: DataFrame, box: Box) -> DataFrame:
        """Explode each row into one row per tile that overlaps both its box and the requested bounds."""
        area = box.within(snap_box(Box.fixed(self.bounds))) if self.bounds else box
        return tiling.explode_box_to_tiles(
            repartition_for_parallelism(df), area
        ).withColumn("tile_id", tile_id())

    def tile_reach(self, px_deg: float = 0.0) -> Sequence[float] | None:
        """Return the requested bounds, padded to contain every pixel centre of the tiles they overlap."""
        if not self.bounds:
            return None
        padding, (west, south, east, north) = (
            px_deg + self.selection.largest_tile_size,
            self.bounds,
        )
        return west - padding, south - padding, east + padding, north + padding

    def without_cube(self, df: DataFrame, grids: DataFrame) -> DataFrame:
        """Filter to rows whose cube has yet to be created. If the job creates no cubes, Spark prunes this branch."""
        return df.where(F.lit(self.creates_cubes)).join(grids, CUBE_KEYS, "left_anti")

    def on_days(self, df: DataFrame) -> DataFrame:
        """Filter ``obs_date`` to the requested range and months, using literal predicates to enable file pruning."""
        in_range = df.where(F.col("obs_date").between(self.first_day, self.final_day))
        return (
            in_range
            if self.months is None
            else in_range.where(is_in_days("trunc(obs_date, 'MM')", self.months))
        )

    def on_tiles(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose tile overlaps the bounds."""
        return (
            df.where(tiling.tile_box().overlaps(snap_box(Box.fixed(self.bounds))))
            if self.bounds
            else df
        )


class SliceDelivery(NamedTuple):
    """The result of loading slices from a feed.

    Contains the outcomes (written or failed) of the pending slices found at the source, the cells of the
    written slices, and the axes for cubes that do not exist yet.
    """

    slices: DataFrame
    cells: DataFrame
    new_axes: DataFrame


class TileDelivery(NamedTuple):
    """The result of loading tiles: extracted tiles, outcomes of the tiles not extracted, and rows for other tables."""

    cut: DataFrame
    uncut: DataFrame
    records: Mapping[Table, DataFrame] = {}


class Feed(ABC):
    """The interface that jobs use to read from a source."""

    name: str

    # By default, a pending date that the feed does not return is treated as missing at the source. If this is set,
    # the feed marks missing slices explicitly, and any dates it omits are treated as not attempted.
    names_missing_days = False

    # SQL expression over a variable's settings: the reason this source cannot load it, or null.
    problem = "NULL"

    # Whether the feed supports datasets of any source kind, e.g. a mirror.
    any_dataset = False

    # SQL predicate over a variable's settings: whether this source provides the variable.
    serves = "true"

    def select(self, request: RunRequest, datasets: DataFrame) -> VariableSelection:
        """Select the requested variables to load: those of the named dataset, or else those configured for this feed.

        Rejects requests meant for another source, because this feed would record their dates as missing.
        """
        if request.source not in (None, self.name):
            raise RequestError(
                f"this job reads the source {self.name}, not {request.source}"
            )
        source_filter = (
            "true"
            if request.dataset_id or self.any_dataset
            else f"source_kind = '{self.name}'"
        )
        selection = select_variables(
            request, datasets, f"{source_filter} AND {self.serves}", self.problem
        )
        other_kinds = {row.source_kind for row in selection.rows} - {self.name}
        if other_kinds and not (request.source or self.any_dataset):
            raise RequestError(
                f"{request.dataset_id} is fed by the source {other_kinds.pop()}, not {self.name}"
            )
        return selection

    @abstractmethod
    def slices(
        self, demand: Demand, pending_series: DataFrame, grids: DataFrame
    ) -> SliceDelivery:
        """Load the ``pending_runs`` of each pending series, clipped to its ``box`` and aligned to ``grids``."""

    @abstractmethod
    def tiles(self, demand: Demand, tile_states: DataFrame) -> TileDelivery:
        """Load the requested tiles. Tiles with a ``state`` in ``tile_states`` are skipped and reported as existing."""


def existing_tile_outcomes(tiles: DataFrame, *columns: str) -> DataFrame:
    """Return an ``existing`` outcome for each tile that already has a ``state``."""
    return tiles.where("state IS NOT NULL").selectExpr(
        *TILE_KEYS, "'existing' AS outcome", *columns
    )
