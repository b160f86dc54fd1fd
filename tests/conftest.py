import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from isohyet.session import build_session
from isohyet.sources.batches import Batch, Table
from isohyet.sources.tables import Tables
from tests.builders import make_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with DST and a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        # The suite runs thousands of tiny jobs, so fast JVM startup matters more than JIT optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    # Every scan and write broadcasts about a thousand Hadoop defaults. Local files need none of them, so clear them.
    session._jvm.org.apache.hadoop.mapred.JobConf()
    session._jsc.hadoopConfiguration().clear()
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that builds ``Tables`` from lists of rows. Omitted tables are empty."""

    def make_tables(**rows: list[dict]) -> Tables:
        dfs = {
            name: make_df(spark, schema, rows.pop(name, []))
            for name, schema in Tables.schemas().items()
        }
        return Tables(spark, tmp_path / "unused", **dfs, **rows)

    return make_tables


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that allows ``after`` writes to a table, then interrupts the job before the next."""

    @contextmanager
    def inject_write_failure(table: Table, after: int = 0):
        original_append = Batch.append
        write_counter = count()

        def append_or_raise(batch, changes):
            if table in changes and next(write_counter) == after:
                raise InterruptedError("stopped by the test")
            original_append(batch, changes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Batch, "append", append_or_raise)
            yield

    return inject_write_failure
