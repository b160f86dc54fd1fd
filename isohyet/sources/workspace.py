"""Helpers for folders and intermediate results on the cluster's shared file system.

Intermediate results are materialized as tables under ``spark.checkpoint.dir``. They survive executor loss,
truncate lineage, and give Spark accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Thread-local Spark property that holds the parent folder for new scratch folders.
_PARENT_SCRATCH_KEY = "isohyet.scratch.parent"


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's own connector and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._as_path(str(path))
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(location)
        self.uri: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._location):
            return []
        # Join the paths in the JVM, since each Py4J call costs more than listing a hundred files.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        joined = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return [
            path.rpartition("/")[2]
            for path in joined.split(f",{self.uri.partition(':')[0]}:/")
            if path
        ]

    def holds(self, name: str) -> bool:
        return self._system.exists(self._as_path(self._location, name))

    def claim(self, name: str) -> bool:
        """Create an empty marker file. Return True if this call created it, or False if it already exists."""
        marker = self._as_path(self._location, name)
        try:
            self._system.create(marker, False).close()
        except Py4JJavaError:
            if self._system.exists(marker):
                return False
            raise
        return True


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isohyet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    # A row may hold an entire raster, and by default Parquet buffers 100 rows before checking the page size.
    df.write.option("parquet.page.size.row.check.min", 1).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ManagedFolder(Folder):
    """A folder named ``prefix`` plus a generated UUID. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)


class ScratchFolder(ManagedFolder):
    """A new shared folder for one job's intermediate results.

    When used as a context manager, the folder is deleted on exit. Otherwise it is retained so that
    the caller can read the results later.
    """

    def __init__(self, spark: SparkSession):
        parent = spark.sparkContext.getLocalProperty(
            _PARENT_SCRATCH_KEY
        ) or shared_root(spark).rstrip("/")
        super().__init__(spark, f"{parent}/scratch-")
        self._numbers = itertools.count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame. Later actions read the saved table, so upstream shuffle files are cleaned up."""
        with session_settings(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return save(df, f"{self.uri}/{next(self._numbers)}")

    def keep_measured(
        self, df: DataFrame, *metrics: Column, condition: str = "true"
    ) -> tuple:
        """Materialize rows matching ``condition`` and return them, followed by ``metrics`` observed over all rows."""
        observation = Observation()
        aliased_metrics = (
            metric.alias(f"figure_{i}") for i, metric in enumerate(metrics)
        )
        materialized = self.keep(
            df.observe(observation, *aliased_metrics).where(condition)
        )
        metric_values = observation.get
        return materialized, *(
            metric_values[f"figure_{i}"] for i in range(len(metrics))
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Place scratch folders created in this block under a temporary parent folder that is deleted on exit."""
    sc = spark.sparkContext
    previous_parent = sc.getLocalProperty(_PARENT_SCRATCH_KEY)
    with ScratchFolder(spark) as parent:
        sc.setLocalProperty(_PARENT_SCRATCH_KEY, parent.uri)
        try:
            yield
        finally:
            sc.setLocalProperty(_PARENT_SCRATCH_KEY, previous_parent)
