"""Publish a source as daily map tiles, skipping already processed tiles and recording the empty ones."""

import time
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.functions import exprs
from isohyet.jobs.feeds import Demand, Feed
from isohyet.jobs.summary import RunSummary, total
from isohyet.operators.archive import get_tile_states
from isohyet.operators.fetches import MESSAGE_LIMIT
from isohyet.plans.requests import RunRequest, VariableSelection
from isohyet.schemas import TILE_KEYS, VARIABLE_KEYS, VARIABLE_DAY_KEYS
from isohyet.sources.batches import Batch
from isohyet.sources.download import RunDownloadFolder
from isohyet.sources.tile_archive import (
    ABSENT_DAYS,
    DOWNLOADS,
    LISTING,
    OUTCOMES,
    RUNS,
    TileArchive,
)
from isohyet.sources.workspace import ScratchFolder


@dataclass(frozen=True)
class TileRun:
    """A completed run. All results are read back from the archive."""

    archive: TileArchive
    batch: Batch

    def outcomes(self) -> DataFrame:
        """Return each tile's outcome: uploaded, existing, empty, missing or error. Day-level errors have no tile ID."""
        return self.batch.appended(OUTCOMES)

    def tiles(self) -> DataFrame:
        """Return each tile's outcome, with the stored raster for uploaded tiles."""
        return self.archive.read(self.outcomes().where("tile_id IS NOT NULL"))

    def downloads(self) -> DataFrame:
        """Return the files that the run requested from its origin, each with its outcome and request count."""
        return (
            self.archive.log.read(DOWNLOADS)
            .where(F.col("batch") == self.batch.number)
            .drop("batch")
        )

    def summary(self) -> RunSummary:
        return total(
            self.batch.appended(RUNS),
            {
                name: f"n_{name}"
                for name in ("uploaded", "existing", "empty", "missing", "errors")
            },
        )


def sync_tiles(
    archive: TileArchive, feed: Feed, datasets: DataFrame, request: RunRequest
) -> TileRun:
    """Generate and publish tiles for the request's variables, date range and bounding box.

    With ``overwrite``, already processed tiles are regenerated and their state is replaced: a tile that now has data
    is removed from its empty marker, and one that is now empty is removed from the listing and marked empty. Both
    ``overwrite`` and ``retry_missing`` also refetch monthly files for the days previously missing from them.
    """
    start_time = time.monotonic()
    selection = feed.select(request, datasets)
    datasets = selection.datasets
    first_day, final_day = selection.span(request.as_of)
    prefixes = (
        set()
        if request.overwrite
        else {f"{row.product}/{row.edition}/" for row in selection.rows}
    )
    matches_prefix = reduce(
        or_,
        (F.col("object_key").startswith(prefix) for prefix in sorted(prefixes)),
        F.lit(False),
    )
    tile_states = get_tile_states(archive.listing().where(matches_prefix), datasets)
    absent_days = archive.log.read(ABSENT_DAYS).where(
        F.lit(not (request.overwrite or request.retry_missing))
    )
    downloads = RunDownloadFolder(archive.log, request.keep_downloads)
    with ScratchFolder(
        archive.spark
    ) as scratch, downloads, archive.log.batch() as batch:
        demand = Demand(
            selection,
            first_day,
            final_day,
            request.bbox,
            scratch,
            downloads=downloads,
            absent_days=absent_days,
        )
        delivery = feed.tiles(
            demand, tile_states.where(F.col("obs_date").between(first_day, final_day))
        )
        uploaded = archive.upload(delivery.cut, datasets, request.overwrite)
        outcomes = uploaded.unionByName(delivery.uncut, allowMissingColumns=True)
        outcomes = outcomes.unionByName(
            _unsupported_day_errors(selection), allowMissingColumns=True
        )
        batch.append({OUTCOMES: outcomes, **delivery.records})

        run_metadata = {
            "source": F.lit(feed.name),
            "duration_s": F.lit(time.monotonic() - start_time),
        }
        summaries = _variable_summaries(
            batch.appended(OUTCOMES), selection, feed.names_missing_days
        ).withColumns(run_metadata)
        batch.append(
            {
                LISTING: archive.listing_changes(batch, datasets, request.overwrite),
                RUNS: summaries,
            }
        )
    return TileRun(archive, batch)


def _unsupported_day_errors(selection: VariableSelection) -> DataFrame:
    """Return one error row per day for each variable whose configuration the source does not support."""
    days_expr = "explode(sequence(range_start, range_end)) AS obs_date"
    unsupported = selection.variables.where("problem IS NOT NULL")
    return unsupported.selectExpr(
        *VARIABLE_KEYS, days_expr, "'error' AS outcome", "problem AS message"
    )


def _variable_summaries(
    outcomes: DataFrame, selection: VariableSelection, reports_missing_days: bool
) -> DataFrame:
    counters = {
        f"n_{outcome}": outcome
        for outcome in ("uploaded", "existing", "empty", "missing")
    }
    counters["n_errors"] = "error"
    per_day = outcomes.groupBy(*VARIABLE_DAY_KEYS).agg(
        *exprs(
            *(
                f"count_if(outcome = '{outcome}') AS {name}"
                for name, outcome in counters.items()
            )
        ),
        F.expr(
            "collect_set(concat(dataset_id, ':', var_name, ':', obs_date, ': ', message)) AS messages"
        ),
    )
    first_messages = f"slice(sort_array(messages), 1, {MESSAGE_LIMIT})"
    per_variable = per_day.groupBy(*VARIABLE_KEYS).agg(
        *exprs("count(*) AS n_days", *(f"sum({name}) AS {name}" for name in counters)),
        F.expr(
            f"slice(sort_array(flatten(collect_list({first_messages}))), 1, {MESSAGE_LIMIT}) AS messages"
        ),
    )
    ranges = selection.variables.selectExpr(
        *VARIABLE_KEYS, "range_start AS first_day", "range_end AS final_day"
    )
    return (
        ranges.join(per_variable, VARIABLE_KEYS, "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (messages, n_missing)",
            (
                "n_missing"
                if reports_missing_days
                else "datediff(final_day, first_day) + 1 - n_days AS n_missing"
            ),
            "coalesce(messages, array()) AS messages",
            f"{schemas.UTC_NOW_SQL} AS finished_at",
        )
    )


def compare_states(
    before: DataFrame, after: DataFrame, run: TileRun, datasets: DataFrame
) -> DataFrame:
    """Return configured variables' tile states before and after a run, with the raster ID of regenerated tiles."""
    states_after = get_tile_states(after, datasets).withColumnRenamed(
        "state", "state_after"
    )
    states_before = get_tile_states(before, datasets).withColumnRenamed(
        "state", "state_before"
    )
    regenerated = (
        run.outcomes()
        .where("outcome IN ('uploaded', 'empty')")
        .select(*TILE_KEYS, "raster_id")
    )
    configured = states_after.join(
        datasets.selectExpr("dataset_id", "explode(vars.var_name) AS var_name"),
        VARIABLE_KEYS,
        "left_semi",
    )
    return (
        configured.join(states_before, TILE_KEYS, "left")
        .join(regenerated, TILE_KEYS, "left")
        .select(*TILE_KEYS, "state_before", "state_after", "raster_id")
    )
