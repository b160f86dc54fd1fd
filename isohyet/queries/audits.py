"""Queries for ledgers, audits and the catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.history import RunHistory
from isohyet.operators import audit, catalog, fetches, ledger, overlaps
from isohyet.operators.settings import get_variable_lookup
from isohyet.plans.requests import (
    RunRequest,
    select_datasets_to_audit,
    filter_by_request,
)
from isohyet.queries.defaults import AS_OF, FULL_BACKFILL_REQUEST
from isohyet.schemas import CUBE_KEYS
from isohyet.sources import documents
from isohyet.sources.cube_store import CubeStore
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.tables import Data, Tables
from isohyet.sources.workspace import new_scratch_path


def verify_cubes(
    spark: SparkSession, data: Data, request: RunRequest = FULL_BACKFILL_REQUEST
) -> DataFrame:
    """Audit each series for gaps and freshness using only the ledgers."""
    tables = Tables.of(spark, data)
    datasets = select_datasets_to_audit(request, tables.datasets)
    return filter_by_request(
        audit.audit_series(tables.ledgers, datasets, request.as_of), request
    )


def repair_requests(
    spark: SparkSession, data: Data, request: RunRequest = FULL_BACKFILL_REQUEST
) -> DataFrame:
    """Build run requests to repair the issues found by :func:`verify_cubes`."""
    tables = Tables.of(spark, data)
    datasets = select_datasets_to_audit(request, tables.datasets)
    return filter_by_request(
        audit.repair_requests(tables.ledgers, datasets, request.as_of), request
    )


def coverage_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Return each series' history as contiguous ranges of written, missing and gap days."""
    return ledger.get_coverage_ranges(Tables.of(spark, data).ledgers)


def coverage_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Return the days within each series' written date range that are neither written nor missing at the source."""
    return ledger.find_coverage_gaps(Tables.of(spark, data).ledgers)


def catalog_rollup(
    spark: SparkSession, data: Data, request: RunRequest = FULL_BACKFILL_REQUEST
) -> DataFrame:
    """Summarize coverage with one row per dataset and variable."""
    tables = Tables.of(spark, data)
    datasets = select_datasets_to_audit(request, tables.datasets)
    return catalog.summarize_variable_coverage(
        tables.ledgers, datasets, tables.scenes, tables.cube_stores, request.as_of
    )


def catalog_export(
    spark: SparkSession, data: Data, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Publish the catalog as CSV and nested JSON, and return the CSV rows."""
    tables = Tables.of(spark, data)
    published = documents.PublishedCatalog(
        spark, out_dir or new_scratch_path(spark, "catalog")
    )
    published.publish(
        catalog.build_series_catalog(
            tables.ledgers, tables.datasets, tables.scenes, tables.cube_stores, as_of
        ),
        tables.datasets,
    )
    return published.flat()


def dataset_spans(spark: SparkSession, data: Data) -> DataFrame:
    """Return each dataset's overall date range and the scenes in its store."""
    tables = Tables.of(spark, data)
    return catalog.get_dataset_spans(
        tables.ledgers, tables.datasets, tables.scenes, tables.cube_stores
    )


def merge_ledgers(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Merge the download log into the ledgers, and return each day's status before and after the merge."""
    tables = Tables.of(spark, data)
    store = CubeStore(
        spark, out_dir or new_scratch_path(spark, "ledgers"), ledgers=tables.ledgers
    )
    store.rewrite_ledgers(fetches.settled_days(tables.granule_fetches))
    return ledger.diff_ledgers(tables.ledgers, store.ledgers())


def ledger_documents(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the ledgers through JSON documents for every series that has or is expected to have a ledger."""
    tables = Tables.of(spark, data)
    folder = ObjectFolder(spark, out_dir or new_scratch_path(spark, "ledger-documents"))
    documents.export_ledgers(tables.ledgers, tables.datasets, folder)
    expected = tables.cube_stores.select(*CUBE_KEYS).join(
        get_variable_lookup(tables.datasets), "dataset_id"
    )
    return documents.import_ledgers(tables.datasets, folder, expected)


def run_summaries(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Append each run's summary to the run history, and return the history."""
    history = RunHistory(spark, out_dir or new_scratch_path(spark, "run-history"))
    history.append(fetches.summarize_runs(Tables.of(spark, data).granule_fetches))
    return history.runs()


def retry_backlog(spark: SparkSession, data: Data) -> DataFrame:
    """Return the days for which every download attempt has failed."""
    tables = Tables.of(spark, data)
    return fetches.get_retry_backlog(tables.granule_fetches, tables.ledgers)


def check_ledgers_against_cubes(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile the ledgers against the stored values and return the mismatched slices."""
    tables = Tables.of(spark, data)
    return audit.check_ledgers(tables.cube_cells, tables.cube_stores, tables.ledgers)


def check_scene_overlaps(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether overlapping scenes store the same values for their shared cells."""
    return overlaps.check_overlaps(Tables.of(spark, data).cube_cells)
