"""Run request validation, dry runs and download planning for a full backfill."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isohyet.plans import cubes, downloads, request_table
from isohyet.queries.defaults import AS_OF
from isohyet.sources.results import save_result
from isohyet.sources.tables import Data, Tables


def validate_requests(spark: SparkSession, data: Data) -> DataFrame:
    """Return each request's validation result, with the date range and variables of valid requests."""
    tables = Tables.of(spark, data)
    return request_table.describe_verdicts(
        request_table.check_requests(
            tables.run_requests, tables.datasets, tables.scenes
        )
    )


def route_mirror_variables(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve how each variable requested from the mirror is sourced."""
    tables = Tables.of(spark, data)
    return request_table.route_mirror_requests(
        tables.run_requests, tables.datasets, tables.mirror_fields
    )


def plan_cube_runs(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Dry-run every cube request. Invalid requests and variables missing from the mirror are saved as ``skipped``."""
    tables = Tables.of(spark, data)
    cube_requests = tables.run_requests.where(request_table.IS_CUBE_REQUEST)
    checked_requests = request_table.check_requests(
        cube_requests, tables.datasets, tables.scenes
    )
    requested_vars = request_table.explode_requested_variables(
        checked_requests, tables.datasets
    )
    rejected_requests = request_table.get_rejected_requests(checked_requests)
    save_result(
        cubes.find_unsupported_variables(requested_vars).unionByName(
            rejected_requests, allowMissingColumns=True
        ),
        "skipped",
        out_dir,
    )
    return cubes.plan_runs(
        cubes.explode_requested_scenes(requested_vars), tables.ledgers
    )


def granule_manifest(
    spark: SparkSession, data: Data, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Batch the pending days of all cubes into download granules and save them as ``manifest``."""
    tables = Tables.of(spark, data)
    return save_result(
        downloads.build_granule_manifest(
            tables.datasets, tables.cube_stores, tables.ledgers, as_of
        ),
        "manifest",
        out_dir,
    )


def source_urls(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """List the distinct source files required for a full backfill."""
    tables = Tables.of(spark, data)
    return downloads.source_urls(
        tables.datasets, tables.cube_stores, tables.ledgers, as_of
    )


def shared_source_files(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Plan one decode per monthly forecast file, shared by all pending variables and scenes that need it."""
    tables = Tables.of(spark, data)
    return downloads.plan_shared_source_files(
        tables.datasets, tables.scenes, tables.cube_stores, tables.ledgers, as_of
    )


def queue_request_payloads(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """Build the queued service's JSON request payload for each pending series and month."""
    tables = Tables.of(spark, data)
    return downloads.build_queue_requests(
        tables.datasets, tables.scenes, tables.cube_stores, tables.ledgers, as_of
    )


def late_day_requests(
    spark: SparkSession, data: Data, as_of: date = AS_OF
) -> DataFrame:
    """List recent unwritten days to retry, flagging those whose data has since arrived."""
    tables = Tables.of(spark, data)
    return cubes.find_late_days(
        tables.datasets,
        tables.scenes,
        tables.cube_stores,
        tables.ledgers,
        tables.day_rasters,
        as_of,
    )
