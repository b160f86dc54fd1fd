"""The history of download runs."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.sources.batches import BatchLog, Table

DOWNLOAD_RUNS = Table(
    "download_runs",
    """
    run_id BIGINT, n_granules BIGINT, days_written BIGINT, days_undelivered BIGINT, granules_not_found BIGINT,
    days_not_found BIGINT, n_errors BIGINT, messages ARRAY<STRING>, exit_code INT, finished_at TIMESTAMP_NTZ
    """,
)


class RunHistory:
    """An append-only table of run summaries. Reads deduplicate by ``run_id``, keeping the latest summary."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def append(self, summaries: DataFrame) -> None:
        with self.log.batch() as batch:
            batch.append({DOWNLOAD_RUNS: summaries})

    def runs(self) -> DataFrame:
        return self.log.read(DOWNLOAD_RUNS, replace_by=["run_id"]).drop("batch")
