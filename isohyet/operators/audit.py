"""Cube audits: gap and freshness checks, repair requests, and reconciliation of ledgers with stored values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.days import describe_runs
from isohyet.operators import ledger
from isohyet.operators.cubes import cell_total_aggs
from isohyet.operators.settings import get_variable_lookup
from isohyet.schemas import CUBE_KEYS, SERIES_KEYS, SLICE_KEYS

# Days of lag behind the source after which a series counts as late or as an unfinished backfill, respectively.
LATE_AFTER_DAYS = 3
INCOMPLETE_AFTER_DAYS = 90

_STATUS = f"""
    CASE WHEN n_written = 0 THEN 'no_data'
         WHEN lateness > {INCOMPLETE_AFTER_DAYS} THEN 'incomplete'
         WHEN lateness > {LATE_AFTER_DAYS} THEN 'late'
         ELSE 'current' END
"""


def discover_cubes(ledgers: DataFrame) -> DataFrame:
    """Return the distinct (dataset, scene) pairs that have any ledger."""
    return ledgers.select(*CUBE_KEYS).distinct()


def _with_audit_status(
    ledgers: DataFrame, datasets: DataFrame, as_of: date, cubes: DataFrame | None
) -> DataFrame:
    cubes = discover_cubes(ledgers) if cubes is None else cubes
    expected_series = cubes.join(get_variable_lookup(datasets), "dataset_id")
    coverage = ledger.with_coverage(ledger.with_ledger(expected_series, ledgers))
    return coverage.withColumn("lateness", ledger.lateness(as_of)).withColumn(
        "status", F.expr(_STATUS)
    )


def audit_series(
    ledgers: DataFrame, datasets: DataFrame, as_of: date, cubes: DataFrame | None = None
) -> DataFrame:
    """Audit every configured variable of ``cubes`` (default: all cubes with a ledger) without reading cell values."""
    audited = _with_audit_status(ledgers, datasets, as_of, cubes)
    metric_columns = [
        "status",
        "first_written",
        "last_written",
        "n_written",
        "n_missing",
        "n_gaps",
        "lateness",
    ]
    return audited.select(
        *SERIES_KEYS, *metric_columns, describe_runs("gap_runs").alias("gap_text")
    )


def repair_requests(
    ledgers: DataFrame, datasets: DataFrame, as_of: date, cubes: DataFrame | None = None
) -> DataFrame:
    """Build up to two requests per series: one spanning its gaps, and one to catch up or backfill from the start.

    Long date ranges use the mirror if one is configured. Catch-up requests for series that are only late do not,
    because the mirror lags the source.
    """
    candidate_requests = _with_audit_status(ledgers, datasets, as_of, cubes).selectExpr(
        *SERIES_KEYS,
        "mirror_url",
        """stack(2, IF(n_gaps > 0, 'gaps', NULL), array_min(gap_runs.run_start), array_max(gap_runs.run_end),
                    nullif(status, 'current'), coalesce(last_written + 1, start_date), NULL)
           AS (reason, first_day, final_day)""",
    )
    return candidate_requests.where("reason IS NOT NULL").selectExpr(
        "* EXCEPT (mirror_url)",
        "IF(mirror_url IS NOT NULL AND reason != 'late', 'mirror', NULL) AS source_override",
    )


def check_ledgers(cells: DataFrame, grids: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return slices that are inconsistent with the ledger, have missing cells, or have no valid values."""
    slice_counts = cells.groupBy(*SLICE_KEYS).agg(*cell_total_aggs())
    joined = slice_counts.join(
        ledger.explode_ledger_days(ledgers), SLICE_KEYS, "full"
    ).fillna(0, ["n_cells", "n_valid"])
    finding_expr = """
        CASE WHEN n_cells = 0 THEN IF(status = 'written', 'lost_data', NULL)
             WHEN status = 'missing' THEN 'marked_missing'
             WHEN status IS NULL THEN 'unrecorded'
             WHEN n_cells < grid_cells THEN 'short'
             WHEN n_valid = 0 THEN 'blank' END
    """
    with_grid_size = joined.join(
        grids.selectExpr(*CUBE_KEYS, "bigint(size(lats)) * size(lons) AS grid_cells"),
        CUBE_KEYS,
        "left",
    )
    return with_grid_size.selectExpr(
        *SLICE_KEYS, f"{finding_expr} AS finding", "n_cells", "n_valid"
    ).where("finding IS NOT NULL")
