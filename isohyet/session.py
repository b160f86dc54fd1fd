"""Spark session builder and default settings for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot scene, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cell takes about two bytes on disk, so even small files have enough rows to split across several tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Load jobs run many small plans repeatedly, so cache their generated code and keep explain output short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Spark's default page size suits a few large tasks. A load's many small tasks would waste time zeroing the pages.
    "spark.buffer.pageSize": "2m",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("isohyet").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
