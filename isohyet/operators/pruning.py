"""Prune store reads to the requested cells and date ranges.

A *request* row specifies a series, a cell and a date range from ``first_day`` to ``final_day`` (null is unbounded).
A store reads only the blocks that match a request and the recent loads that wrote a requested slice. Literal
predicates are also pushed down to the file scan, which prunes any table and the row groups within its files.
"""

import math
from collections.abc import Collection, Sequence
from datetime import date
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.functions.geo import Box
from isohyet.operators.cubes import AREA_BUCKET_SQL, filter_date_range
from isohyet.operators.spatial import join_cells_to_boxes, crop_centres
from isohyet.schemas import CELL_KEYS, SERIES_KEYS, VARIABLE_KEYS

# Above this many scenes, or values of one column, use a range predicate instead of an IN list.
MAX_IN_LIST_SIZE = 4096
# Maximum number of per-scene date predicates. Beyond this, scenes are batched to limit the scan's generated code size.
MAX_PREDICATE_TERMS = 16


class BlockStore(Protocol):
    def blocks(self) -> DataFrame:
        """Return one row per block, with its series, bounding ``box``, ``first_date`` and ``last_date``."""

    def loaded(self) -> DataFrame:
        """Return one row per slice that is not yet in a block."""

    def cells(
        self, blocks: DataFrame | None = None, loaded: DataFrame | None = None
    ) -> DataFrame:
        """Read values from the given blocks, the loads that wrote the given slices, and any base table."""


Cells = DataFrame | BlockStore


def prune_blocks(blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the blocks that cover a requested cell within its date range. A block appears once per match."""
    pairs = join_cells_to_boxes(
        requests.select(*SERIES_KEYS, *CELL_KEYS, "first_day", "final_day").distinct(),
        blocks,
        on=SERIES_KEYS,
    )
    return pairs.where(
        "(first_day > last_date OR final_day < first_date) IS NOT TRUE"
    ).select(*blocks.columns)


def prune_slices(slices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the slices whose date falls in a range requested for their series."""
    start = f"coalesce(first_day, {_sql_literal(date.min)})"
    stop = f"coalesce(final_day, {_sql_literal(date.max)})"
    # Keep the longest range per start date, so each series' list is bounded by the number of dates, not requests.
    longest_periods = requests.groupBy(*SERIES_KEYS, F.expr(f"{start} AS start")).agg(
        F.expr(f"max({stop}) AS stop")
    )
    periods = longest_periods.groupBy(*SERIES_KEYS).agg(
        F.expr("collect_list(struct(start, stop)) AS periods")
    )
    is_requested = "exists(periods, period -> obs_date >= period.start AND obs_date <= period.stop)"
    return slices.join(periods, SERIES_KEYS).where(is_requested).select(*slices.columns)


def filter_blocks_in_range(
    blocks: DataFrame,
    first_day: date | None,
    final_day: date | None,
    bounds: Sequence[float] | None,
) -> DataFrame:
    """Return the blocks that intersect a date range and a closed bounding box. None means unbounded."""
    is_disjoint = (F.col("last_date") < F.lit(first_day)) | (
        F.col("first_date") > F.lit(final_day)
    )
    if bounds:
        intersection = Box.of("box").within(Box.fixed(bounds))
        is_disjoint |= (intersection.west > intersection.east) | (
            intersection.south > intersection.north
        )
    return blocks.where(~F.coalesce(is_disjoint, F.lit(False)))


def read_cells_in_range(
    cells: Cells,
    series_filter: Column | str = "true",
    first_day: date | None = None,
    final_day: date | None = None,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Read the values in a date range and closed bounding box for series whose keys match ``series_filter``.

    A store lists only the matching blocks and loads, so the cost of reading one day or one variable does not depend
    on how many others are stored.
    """
    if not isinstance(cells, DataFrame):
        blocks = filter_blocks_in_range(
            cells.blocks().where(series_filter), first_day, final_day, bounds
        )
        loaded = filter_date_range(
            cells.loaded().where(series_filter), first_day, final_day
        )
        # Without bounds, read whole periods: there are far fewer period directories than block directories.
        cells = cells.cells(
            blocks if bounds else blocks.drop("lat_block", "lon_block"), loaded
        )
    return crop_centres(
        filter_date_range(cells.where(series_filter), first_day, final_day), bounds
    )


def read_candidate_cells(cells: Cells, requests: DataFrame) -> tuple[DataFrame, int]:
    """Return a small superset of the requested values, and the row count of ``requests``."""
    scenes = _collect_scene_extents(requests)

    def build_in_predicates(*columns: str) -> str:
        return " AND ".join(
            _in_predicate(
                column, {value for scene in scenes for value in scene[column]}
            )
            for column in columns
        )

    scene_names = [scene.scene for scene in scenes]
    series_filter = (
        build_in_predicates(*VARIABLE_KEYS)
        if None in scene_names
        else f"{build_in_predicates(*VARIABLE_KEYS)} AND {_in_predicate('scene', scene_names)}"
    )
    if not isinstance(cells, DataFrame):
        blocks = cells.blocks().where(series_filter)
        loaded = cells.loaded().where(series_filter)
        cells = cells.cells(
            prune_blocks(blocks, requests), prune_slices(loaded, requests)
        )
    period_filters = map(
        _scene_period_predicate,
        batched(scenes, max(math.ceil(len(scenes) / MAX_PREDICATE_TERMS), 1)),
    )
    candidates = cells.where(
        f"{series_filter} AND {build_in_predicates(*CELL_KEYS)} AND ({' OR '.join(['false', *period_filters])})"
    )
    if "area" in cells.columns:
        # Only rows from loads have an area bucket.
        candidates = candidates.where(f"area IS NULL OR {build_in_predicates('area')}")
    return candidates, sum(scene.n_wanted for scene in scenes)


def _collect_scene_extents(requests: DataFrame) -> list[Row]:
    """Collect each scene's requested extent, sorted by scene. With too many scenes, return one with a null scene."""
    aggregates = exprs(
        "count(*) AS n_wanted",
        *(
            f"collect_set({column}) AS {column}"
            for column in (*VARIABLE_KEYS, *CELL_KEYS)
        ),
        f"collect_set({AREA_BUCKET_SQL}) AS area",
        "IF(count(first_day) = count(*), min(first_day), NULL) AS earliest",
        "IF(count(final_day) = count(*), max(final_day), NULL) AS latest",
    )
    scenes = (
        requests.groupBy("scene")
        .agg(*aggregates)
        .orderBy("scene")
        .take(MAX_IN_LIST_SIZE + 1)
    )
    return (
        scenes
        if len(scenes) <= MAX_IN_LIST_SIZE
        else requests.select(F.lit(None).alias("scene"), *aggregates).collect()
    )


def _sql_literal(value: str | float | date) -> str:
    """Format a SQL literal. Predicates are built as SQL text so thousands of values reach the JVM in one call."""
    formatters = {
        str: lambda text: f"string(X'{text.encode().hex()}')",
        float: "{!r}D".format,
        date: "DATE '{}'".format,
    }
    return formatters.get(type(value), str)(value)


def _between_predicate(
    column: str, low: str | float | date | None, high: str | float | date | None
) -> str:
    conditions = (
        f"{column} {op} {_sql_literal(value)}"
        for op, value in ((">=", low), ("<=", high))
        if value is not None
    )
    return " AND ".join(["true", *conditions])


def _in_predicate(column: str, values: Collection[str] | Collection[float]) -> str:
    if len(values) > MAX_IN_LIST_SIZE:
        return _between_predicate(column, min(values), max(values))
    return (
        f"{column} IN ({', '.join(map(_sql_literal, sorted(values)))})"
        if values
        else "false"
    )


def _scene_period_predicate(scenes: Sequence[Row]) -> str:
    """Build a predicate matching a sorted batch of scenes and the date range that spans their requests."""
    start_dates = [scene.earliest for scene in scenes]
    end_dates = [scene.latest for scene in scenes]
    date_filter = _between_predicate(
        "obs_date",
        None if None in start_dates else min(start_dates),
        None if None in end_dates else max(end_dates),
    )
    return f"({_between_predicate('scene', scenes[0].scene, scenes[-1].scene)} AND {date_filter})"
