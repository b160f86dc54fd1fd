"""Derive ledgers, run summaries, the retry backlog and health metrics from the log of download attempts."""

from pyspark.sql import DataFrame

from isohyet.functions import exprs
from isohyet.operators import ledger
from isohyet.operators.layout import collect_first_n
from isohyet.schemas import SERIES_KEYS, SLICE_KEYS

MESSAGE_LIMIT = 20

IS_SUCCESS = "http_status <=> 200"
IS_NOT_FOUND = "http_status <=> 404"
IS_FAILED = f"NOT ({IS_SUCCESS} OR {IS_NOT_FOUND})"

_DELIVERED_DAYS_SQL = f"IF({IS_SUCCESS} AND got_days IS NOT NULL, array_intersect(asked_days, got_days), array())"


def settled_days(fetches: DataFrame) -> DataFrame:
    """Build ledgers from the fetch log.

    A requested day is written if the source returned it, and missing if the response omitted it or the file
    was not found. Failed fetches are ignored, so their days stay pending.
    """
    requested_days = fetches.where(f"NOT ({IS_FAILED})").selectExpr(
        "*", "explode(asked_days) AS obs_date"
    )
    status_sql = f"IF({IS_SUCCESS} AND array_contains(got_days, obs_date), 'written', 'missing') AS status"
    return ledger.build_from_days(requested_days.selectExpr(*SLICE_KEYS, status_sql))


def summarize_runs(fetches: DataFrame) -> DataFrame:
    """Return one row per run with written and missing day counts, error count, first error messages and exit code."""
    deduplicated = fetches.selectExpr(
        "run_id",
        "fetch_id",
        "finished_at",
        "http_status",
        "size(asked_days) AS n_asked",
        f"size({_DELIVERED_DAYS_SQL}) AS n_delivered",
        f"IF({IS_FAILED}, concat(var_name, ':', array_min(asked_days), ': ', coalesce(error_text, '')), NULL) AS messages",
    ).distinct()
    counts = deduplicated.groupBy("run_id").agg(
        *exprs(
            "count(*) AS n_granules",
            "sum(n_delivered) AS days_written",
            f"sum(IF({IS_SUCCESS}, n_asked - n_delivered, 0)) AS days_undelivered",
            f"count_if({IS_NOT_FOUND}) AS granules_not_found",
            f"sum(IF({IS_NOT_FOUND}, n_asked, 0)) AS days_not_found",
            "count(messages) AS n_errors",
            "max(finished_at) AS finished_at",
        )
    )
    messages = collect_first_n(
        deduplicated.where(IS_FAILED),
        ["run_id"],
        ["finished_at", "fetch_id"],
        "messages",
        MESSAGE_LIMIT,
    )
    return counts.join(messages, "run_id", "left").selectExpr(
        "* EXCEPT (messages, finished_at)",
        "coalesce(messages, array()) AS messages",
        "int(n_errors > 0) AS exit_code",
        "finished_at",
    )


def get_retry_backlog(fetches: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return the unprocessed days for which every download attempt failed, with the latest error."""
    attempts = fetches.selectExpr(
        *SERIES_KEYS,
        "fetch_id",
        "finished_at",
        "http_status",
        "error_text",
        "asked_days",
    )
    requested_days = attempts.distinct().selectExpr(
        "*", "explode(asked_days) AS obs_date"
    )
    attempts_per_day = requested_days.groupBy(*SLICE_KEYS).agg(
        *exprs(
            f"bool_and({IS_FAILED}) AS only_failed",
            "count(*) AS n_attempts",
            "min(finished_at) AS first_failed_at",
            "max(struct(finished_at, fetch_id, http_status, error_text)) AS last",
        )
    )
    failed_days = ledger.with_ledger(attempts_per_day.where("only_failed"), ledgers)
    is_processed = "array_contains(written_days, obs_date) OR array_contains(missing_days, obs_date)"
    return failed_days.where(f"NOT ({is_processed})").selectExpr(
        *SLICE_KEYS,
        "n_attempts",
        "first_failed_at",
        "last.http_status AS last_status",
        "last.error_text AS last_error",
    )


def summarize_hourly_health(fetches: DataFrame) -> DataFrame:
    """Count fetches by outcome and sum payload bytes per dataset and clock hour. ``fetches`` may be a stream."""
    deduplicated = fetches.selectExpr(
        "fetch_id",
        "dataset_id",
        "CAST(date(finished_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(finished_at)) AS hour_start",
        "http_status",
        "coalesce(length(payload), 0) AS n_bytes",
    ).dropDuplicates(["fetch_id"])
    return deduplicated.groupBy("dataset_id", "hour_start").agg(
        *exprs(
            f"count_if({IS_SUCCESS}) AS n_answered",
            f"count_if({IS_NOT_FOUND}) AS n_not_found",
            f"count_if({IS_FAILED}) AS n_failed",
            "count_if(http_status = 429) AS n_throttled",
            "sum(n_bytes) AS payload_bytes",
        )
    )
