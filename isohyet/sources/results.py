"""Versioned storage for reports and models, alongside a job's other output."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.sources.batches import BatchLog
from isohyet.sources.workspace import new_scratch_path, save


def save_result(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Save ``df`` as a new version of ``out_dir/name`` and read it back. Previous versions are preserved."""
    spark = df.sparkSession
    log = BatchLog(spark, f"{out_dir or new_scratch_path(spark, 'results')}/{name}")
    with log.batch() as batch:
        return save(df, f"{log.root}/edition-{batch.number}")


def result_location(spark: SparkSession, name: str, out_dir: str) -> str:
    """Return the path of the latest committed version of a saved result."""
    log = BatchLog(spark, f"{out_dir}/{name}")
    return f"{log.root}/edition-{max(log.committed())}"


def read_result(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    return spark.read.parquet(result_location(spark, name, out_dir))
