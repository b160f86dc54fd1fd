"""Parquet tables that are updated together atomically, in numbered batches.

A job writes its rows to ``<table>/batch=N`` and then creates the commit marker ``_batches/N.done``. Readers see only
committed batches, so a job that fails midway has no visible effect and can safely be rerun. Files are never
rewritten or deleted: a table is replaced by writing ``<table>/snapshot=N``, which supersedes all earlier data.

Streams produce many batches and look up rows by day, so they partition by day first, as
``<table>/since=<snapshot>/day=D/batch=N``. Only one stream may write to a table at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isohyet.functions.days import is_in_days
from isohyet.operators.layout import repartition_for_parallelism
from isohyet.sources.workspace import Folder

# Readers skip row groups based on their statistics, so smaller row groups let point reads skip more data.
ROW_GROUP_BYTES = 8 << 20

# Check up to this many day partitions for existence individually; above that, list the parent folder instead.
_MAX_PROBED_DAYS = 32


@dataclass(frozen=True)
class Table:
    """The name, schema and partition columns of one table.

    The other fields hold SQL expressions: ``derived`` for columns computed on write, ``sort_by`` for the row order
    within a file, and ``day`` for a row's date if the table is read by day.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    derived: tuple[tuple[str, str], ...] = ()
    sort_by: tuple[str, ...] = ()
    day: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def stamped_schema(self) -> StructType:
        """The read schema, which adds the number of the batch that wrote each row."""
        return StructType.fromDDL(f"{self.columns}, batch INT")


@dataclass
class _TableSnapshot:
    """The snapshot and batches that make up a table, as of the first ``n_seen`` committed batches."""

    n_seen: int = 0
    snapshot: int = 0
    batches: list[int] = field(default_factory=list)


class BatchLog:
    """The commit log for the tables under one root folder.

    Each folder is listed once, on first use. After that, only the markers of uncommitted and newer batches are checked,
    so the per-batch cost of a long-running job stays constant as the log grows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._markers = Folder(spark, f"{self.root}/_batches")
        self._next: int | None = None
        self._open: set[int] = set()
        self._finished: list[int] = []
        self._contents: dict[str, _TableSnapshot] = defaultdict(_TableSnapshot)

    def committed(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        self._catch_up()
        return sorted(self._finished)

    @contextmanager
    def batch(self, days: Collection[date] | None = None) -> Iterator[Batch]:
        """Open the next batch, and commit it when the block exits without an exception.

        Streams pass the batch's ``days``; rows are then partitioned by day in the tables that define ``day``.
        """
        self._catch_up()
        batch_number = self._next
        while not self._markers.claim(f"{batch_number}.started"):
            batch_number += 1
        yield Batch(self, batch_number, days)
        self._markers.claim(f"{batch_number}.done")

    def read(
        self,
        table: Table,
        base: DataFrame | None = None,
        replace_by: Sequence[str] = (),
        days: Collection[date] | None = None,
        keep_base: bool = False,
        batches: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's rows with their ``batch`` number.

        ``base`` holds older rows and counts as batch 0; a snapshot supersedes it unless ``keep_base`` is set.
        ``replace_by`` gives the upsert key: rows replace all rows of earlier batches with the same key. ``days``
        filters the rows and prunes streamed partitions, so those of other days are neither listed nor opened.
        ``batches`` prunes the folders of the other :meth:`recent_batches` in the same way.
        """
        snapshot_number = self.snapshot_number(table)
        recent = self.recent(table, days, batches)
        dfs = (
            []
            if base is None or (snapshot_number and not keep_base)
            else [_with_batch_number(base, table, 0)]
        )
        if snapshot_number:
            snapshot = self.spark.read.schema(table.schema).parquet(
                f"{self.root}/{table.name}/snapshot={snapshot_number}"
            )
            dfs.append(_with_batch_number(snapshot, table, snapshot_number))
        dfs = [
            *(dfs or [self.read_folders(table, [])]),
            *([] if recent is None else [recent]),
        ]
        df = reduce(DataFrame.unionByName, dfs)
        if days is not None:
            df = df.where(is_in_days(table.day, days))
        if replace_by and dfs[1:]:
            df = drop_superseded_rows(
                df, reduce(DataFrame.unionByName, dfs[1:]), replace_by
            )
        return df

    def snapshot_number(self, table: Table) -> int:
        """Return the batch number of the table's latest snapshot, or 0 if there is none."""
        return self._contents_of(table).snapshot

    def has_changed(self, table: Table) -> bool:
        """Return whether any batch has written to the table. Only valid for tables that are not read by day."""
        state = self._contents_of(table)
        return bool(state.snapshot or state.batches)

    def recent_batches(self, table: Table) -> list[int]:
        """Return the batches since the last snapshot that have their own folder in the table, in ascending order."""
        state = self._contents_of(table)
        return sorted(number for number in state.batches if number > state.snapshot)

    def recent(
        self,
        table: Table,
        days: Collection[date] | None = None,
        batches: Collection[int] | None = None,
    ) -> DataFrame | None:
        """Return the rows appended since the last snapshot, or None if no batch has appended any."""
        folders = [
            f"batch={number}"
            for number in self.recent_batches(table)
            if batches is None or number in batches
        ]
        dfs = [self.read_folders(table, folders)] if folders else []
        if (streamed := self.streamed(table, days)) is not None:
            dfs.append(
                streamed.where(
                    (F.col("batch") < self._next)
                    & ~F.col("batch").isin(list(self._open))
                )
            )
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def streamed(self, table: Table, days: Collection[date] | None) -> DataFrame | None:
        """Read the day-partitioned rows for ``days`` (all days if None), including those of uncommitted batches."""
        if not table.day:
            return None
        folder = Folder(self.spark, self.folder_of_days(table))
        if days is None:
            paths = [folder.uri] if folder.holds(".") else []
        else:
            exists = (
                folder.holds
                if len(days) <= _MAX_PROBED_DAYS
                else set(folder.names()).__contains__
            )
            paths = [f"{folder.uri}/day={day}" for day in days if exists(f"day={day}")]
        return self._read_paths(table, folder.uri, paths) if paths else None

    def folder_of_days(self, table: Table) -> str:
        return f"{self.root}/{table.name}/since={self.snapshot_number(table)}"

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given batch or partition folders of a table, even if they are uncommitted or superseded."""
        if not folders:
            return _with_batch_number(self.spark.range(0).limit(0), table, 0)
        root = f"{self.root}/{table.name}"
        # The closing brace is the only glob character that Spark leaves unescaped in partition names.
        return self._read_paths(
            table, root, [f"{root}/{folder}".replace("}", r"\}") for folder in folders]
        )

    def _read_paths(self, table: Table, root: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.stamped_schema).option("basePath", root)
        return reader.parquet(*paths).to(table.stamped_schema)

    def _catch_up(self) -> None:
        if self._next is None:
            marker_names = self._markers.names()
            self._finished = _numbers(marker_names, r"(\d+)\.done")
            self._open = set(_numbers(marker_names, r"(\d+)\.started")).difference(
                self._finished
            )
            self._next = 1 + max([*self._finished, *self._open], default=0)
        while self._markers.holds(f"{self._next}.started"):
            self._open.add(self._next)
            self._next += 1
        newly_committed = [
            number
            for number in sorted(self._open)
            if self._markers.holds(f"{number}.done")
        ]
        self._open.difference_update(newly_committed)
        self._finished += newly_committed

    def _contents_of(self, table: Table) -> _TableSnapshot:
        self._catch_up()
        state = self._contents[table.name]
        if new_batches := self._finished[state.n_seen :]:
            folder = Folder(self.spark, f"{self.root}/{table.name}")
            exists = folder.holds if state.n_seen else set(folder.names()).__contains__
            state.snapshot = max(
                [
                    state.snapshot,
                    *(number for number in new_batches if exists(f"snapshot={number}")),
                ]
            )
            state.batches += [
                number for number in new_batches if exists(f"batch={number}")
            ]
            state.n_seen += len(new_batches)
        return state


@dataclass(frozen=True)
class Batch:
    """An in-progress set of changes that are committed together."""

    log: BatchLog
    number: int
    days: Collection[date] | None = None

    def append(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append rows to tables. The writes run concurrently, and the call blocks until all have finished."""
        self._write_all(dfs_by_table, "batch")

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Replace tables with new snapshots. No other job may write to them concurrently."""
        self._write_all(dfs_by_table, "snapshot")

    def appended(self, table: Table) -> DataFrame:
        """Read back the rows that this batch has appended to a table."""
        if not self._is_by_day(table):
            return self.log.read_folders(table, [f"batch={self.number}"]).drop("batch")
        streamed = self.log.streamed(table, self.days)
        df = self.log.read_folders(table, []) if streamed is None else streamed
        return df.where(F.col("batch") == self.number).drop("batch")

    def _is_by_day(self, table: Table) -> bool:
        return self.days is not None and table.day is not None

    def _write_all(self, dfs_by_table: Mapping[Table, DataFrame], kind: str) -> None:
        day_partition_roots = {
            table: self.log.folder_of_days(table)
            for table in dfs_by_table
            if self._is_by_day(table)
        }

        def write_table(table: Table, df: DataFrame) -> None:
            df = df.withColumns({name: F.expr(expr) for name, expr in table.derived})
            missing_columns = set(table.schema.names) - set(df.columns)
            if missing_columns:
                raise ValueError(
                    f"rows for {table.name} lack the columns {sorted(missing_columns)}"
                )
            output = df.to(table.schema)
            if table in day_partition_roots:
                partitioned = repartition_for_parallelism(
                    output.selectExpr(
                        "*", f"{table.day} AS day", f"{self.number} AS batch"
                    ),
                    "day",
                )
                partitioned.write.partitionBy("day", "batch").parquet(
                    day_partition_roots[table], mode="append"
                )
                return
            if table.sort_by:
                output = output.sortWithinPartitions(
                    *table.partition_by, *map(F.expr, table.sort_by)
                )
            writer = output.write.partitionBy(list(table.partition_by)).option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
            writer.parquet(f"{self.log.root}/{table.name}/{kind}={self.number}")

        with ThreadPoolExecutor(len(dfs_by_table)) as pool:
            # Each thread gets its own copy of the caller's job group, so cancelling the caller cancels every write.
            futures = [
                pool.submit(
                    inheritable_thread_target(self.log.spark)(write_table), *item
                )
                for item in dfs_by_table.items()
            ]
        for future in futures:
            future.result()


def _with_batch_number(df: DataFrame, table: Table, batch_number: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_number} AS batch").to(table.stamped_schema)


def _numbers(names: Sequence[str], pattern: str) -> list[int]:
    """Parse the numbers from the names that match ``pattern``, in ascending order. Other files are ignored."""
    return sorted(
        int(match[1]) for name in names if (match := re.fullmatch(pattern, name))
    )


def drop_superseded_rows(
    df: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose ``keys`` appear in a later batch of ``updates``."""
    update_keys = updates.selectExpr(
        *(f"{name} AS _{name}" for name in (*keys, "batch"))
    )
    join_condition = " AND ".join(
        [*(f"{key} = _{key}" for key in keys), "batch < _batch"]
    )
    return df.join(update_keys, F.expr(join_condition), "left_anti")
