"""Read Parquet files from a landing folder as a stream and run streaming jobs on it."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isohyet.sources.workspace import Folder, session_settings

# Store state off-heap with changelog checkpointing, so a micro-batch's cost depends only on the keys it touches.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a landing folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


def replay_table(df: DataFrame, landing_dir: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored table, unchanged, as a stream of approximately ``n_batches`` micro-batches.

    Rows are written to ``landing_dir`` unless a previous replay already wrote them, in which case that stream resumes.
    """
    spark = df.sparkSession
    if "_SUCCESS" not in Folder(spark, landing_dir).names():
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            landing_dir, mode="append"
        )
    n_files = sum(
        name.startswith("part-") for name in Folder(spark, landing_dir).names()
    )
    return read_landing(spark, landing_dir, df.schema, math.ceil(n_files / n_batches))


class StreamJob(ABC):
    """Base class for jobs that write a stream to their tables using ``foreachBatch``."""

    output_mode = "append"

    # Session configuration applied when starting the query.
    settings: Mapping[str, str] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, if any."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint``.

        Without a trigger ``interval`` such as "5 minutes", the query processes all available data and then stops.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(checkpoint))
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(stream.sparkSession, self.settings):
            return (
                writer.foreachBatch(lambda batch_df, _: self.apply(batch_df))
                .trigger(**trigger)
                .start()
            )
