"""Update ledgers and source health metrics from a stream of download outcomes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.operators import fetches
from isohyet.sources.batches import BatchLog, Table
from isohyet.sources.cube_store import CubeStore
from isohyet.streaming.landing import ROCKSDB_STATE_CONFIG, StreamJob

HEALTH = Table(
    "source_health",
    """
    dataset_id STRING, hour_start TIMESTAMP_NTZ,
    n_answered BIGINT, n_not_found BIGINT, n_failed BIGINT, n_throttled BIGINT, payload_bytes BIGINT
    """,
)


@dataclass(frozen=True)
class LedgerUpdateJob(StreamJob):
    """Merges definitive download outcomes into a store's ledgers. The merge is order-independent and idempotent."""

    store: CubeStore

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("payload", "error_text")

    def apply(self, batch_df: DataFrame) -> None:
        self.store.record(fetches.settled_days(batch_df))


@dataclass(frozen=True)
class SourceHealthJob(StreamJob):
    """Counts answered, not-found and failed requests per dataset and hour.

    Duplicates can arrive arbitrarily late, so every fetch ID is retained in the state store for deduplication.
    """

    log: BatchLog
    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def prepare(self, stream: DataFrame) -> DataFrame:
        return fetches.summarize_hourly_health(stream)

    def apply(self, batch_df: DataFrame) -> None:
        with self.log.batch() as batch:
            batch.append({HEALTH: batch_df})

    def figures(self) -> DataFrame:
        """Return the latest metrics for each dataset and hour."""
        return self.log.read(HEALTH, replace_by=["dataset_id", "hour_start"]).drop(
            "batch"
        )
