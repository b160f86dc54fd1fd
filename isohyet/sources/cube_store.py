"""The cube store: grids, cells and ledgers as Parquet tables that are updated together atomically.

A load appends its slices as new files, and a slice in a later batch fully supersedes all earlier versions
of that slice. The cost of a load therefore depends only on its own slices, not the store size, and it cannot corrupt
existing data. :meth:`CubeStore.compact` merges the loads into blocks optimized for point reads, rewriting
only the affected periods. :meth:`CubeStore.rechunk` rewrites everything, including the data from the base table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import astuple
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isohyet import schemas
from isohyet.operators import cubes, ledger
from isohyet.operators.layout import BROADCAST_ROW_LIMIT, broadcast_if_small
from isohyet.schemas import (
    CELL_KEYS,
    CUBE_KEYS,
    SLICE_KEYS,
    VARIABLE_KEYS,
    VARIABLE_DAY_KEYS,
)
from isohyet.sources.batches import BatchLog, Table, drop_superseded_rows
from isohyet.sources.blocks import (
    BLOCK_PARTITION_COLUMNS,
    BLOCK_SIZES,
    BLOCKS,
    CURRENT_BLOCKS,
    PERIOD_PARTITION_COLUMNS,
    to_storage_keys,
    exclude_blocks_in_periods,
    get_partition_paths,
    list_blocks,
    read_blocks,
    find_affected_periods,
)
from isohyet.sources.slice_history import (
    SLICE_COLUMNS,
    SLICES,
    compact_attempts,
    read_attempts,
)
from isohyet.sources.tables import Tables

# ``sample_id`` identifies the raster that a cube's axes were inferred from, if any.
GRIDS = Table(
    "grids",
    f"""
    {schemas.CUBE_STORES},
    var_units ARRAY<STRING>, product STRING, edition STRING, description STRING, sample_id BIGINT
    """,
)
LEDGER = Table("ledger", schemas.LEDGERS)

# The values loaded since the last compaction. ``origin_id`` identifies a value's source raster or download, if any.
# Files are sorted by location and year, so point and bounding-box reads skip most of the data.
CELLS = Table(
    "cells",
    f"{schemas.CUBE_CELLS}, origin_id BIGINT, area INT",
    tuple(VARIABLE_KEYS),
    derived=(("area", cubes.AREA_BUCKET_SQL),),
    sort_by=("area", "scene", "year(obs_date)", "lat", "lon", "obs_date"),
)
_VALUE_COLUMNS = [*SLICE_KEYS, *CELL_KEYS, "val", "origin_id"]

# Quarantined inputs, with the ``reason``. ``scene`` is null if the input is not valid for any scene.
QUARANTINE = Table("quarantine", f"{SLICE_COLUMNS}, origin_id BIGINT, reason STRING")

# One summary row per run and cube.
RUNS = Table(
    "runs",
    """
    label STRING, source STRING, dataset_id STRING, scene STRING, first_day DATE, final_day DATE,
    n_skipped BIGINT, n_written BIGINT, n_missing BIGINT, n_failed BIGINT, messages ARRAY<STRING>,
    finished_at TIMESTAMP_NTZ, duration_s DOUBLE
    """,
)


class CubeStore:
    """The store under ``root``. Existing ``grids``, ``cells`` and ``ledgers`` serve as read-only base tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grids: DataFrame | None = None,
        cells: DataFrame | None = None,
        ledgers: DataFrame | None = None,
    ):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self._grids = grids
        self._cells = cells
        self._ledgers = ledgers

    @classmethod
    def over(cls, tables: Tables, root: str) -> CubeStore:
        """Create a store that uses a data folder's cubes and ledgers as its base tables."""
        return cls(
            tables.spark, root, tables.cube_stores, tables.cube_cells, tables.ledgers
        )

    def as_tables(self, tables: Tables) -> Tables:
        """Return a queryable view of ``tables`` backed by this store's current cubes and ledgers."""
        return _StoreBackedTables(tables, self)

    def grids(self) -> DataFrame:
        """Return the axes and variables of each cube."""
        return self.log.read(
            GRIDS, self._grids, replace_by=CUBE_KEYS, keep_base=True
        ).drop("batch")

    def ledgers(self) -> DataFrame:
        """Return the completed days of each series."""
        entries = self.log.read(LEDGER, self._ledgers, keep_base=True)
        return (
            ledger.merge(entries)
            if self.log.has_changed(LEDGER)
            else entries.drop("batch")
        )

    def blocks(self) -> DataFrame:
        """Return the manifest of compacted blocks, each with its bounding box and date range."""
        return self.log.read(CURRENT_BLOCKS).drop("batch")

    def loaded(self) -> DataFrame:
        """Return the slices written since the last compaction, each with the ``batch`` that holds its values."""
        attempts = self.log.recent(SLICES)
        return (
            self.log.read_folders(SLICES, [])
            if attempts is None
            else attempts.where("outcome = 'written'")
        )

    def cell_versions(
        self, blocks: DataFrame | None = None, loaded_slices: DataFrame | None = None
    ) -> DataFrame:
        """Return cell values, including those superseded since the last compaction.

        Each row has the ``batch`` that wrote or retained it. If ``blocks`` is given, blocks that share no file with
        them are pruned, and are neither listed nor opened. Without a ``lon_block`` column, its rows select whole
        periods. If ``loaded_slices`` is given, loads that contain none of those slices are pruned too.
        """
        batches = None
        if loaded_slices is not None and self.log.recent_batches(CELLS):
            batches = set(loaded_slices.agg(F.collect_set("batch")).first()[0])
        versions = self.log.read(
            CELLS, self._base_cells(), keep_base=True, batches=batches
        )
        if not (compaction_batch := self.log.snapshot_number(CURRENT_BLOCKS)):
            return versions
        blocks = to_storage_keys(
            self.blocks().select(*PERIOD_PARTITION_COLUMNS, "shelf")
            if blocks is None
            else blocks
        )
        partition_paths = get_partition_paths(
            blocks,
            (
                BLOCK_PARTITION_COLUMNS
                if "lon_block" in blocks.columns
                else PERIOD_PARTITION_COLUMNS
            ),
        )
        compacted = read_blocks(self.log, partition_paths).selectExpr(
            *_VALUE_COLUMNS, f"{compaction_batch} AS batch"
        )
        return versions.unionByName(compacted, allowMissingColumns=True)

    def cells(
        self,
        blocks: DataFrame | None = None,
        loaded_slices: DataFrame | None = None,
        broadcast_limit: int = BROADCAST_ROW_LIMIT,
    ) -> DataFrame:
        """Return the rows of :meth:`cell_versions` that have not been superseded."""
        versions = self.cell_versions(blocks, loaded_slices)
        recent_attempts = self.log.recent(SLICES)
        if self._base_cells() is None or not self.log.snapshot_number(SLICES):
            return _drop_superseded_values(versions, recent_attempts, broadcast_limit)
        # Only the base table still contains slices that were superseded before the last compaction.
        base_cells = _drop_superseded_values(
            versions.where("batch = 0"), self.slices(), broadcast_limit
        )
        return base_cells.unionByName(
            _drop_superseded_values(
                versions.where("batch > 0"), recent_attempts, broadcast_limit
            )
        )

    def slices(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the slice write attempts for ``days`` (all days if None), each with its origin or failure reason."""
        return read_attempts(self.log, days)

    def quarantine(self) -> DataFrame:
        """Return the quarantined inputs, deduplicated."""
        return self.log.read(QUARANTINE).drop("batch").distinct()

    def runs(self) -> DataFrame:
        return self.log.read(RUNS)

    def put_grids(self, grids: DataFrame) -> None:
        """Create cubes or update their metadata. No values are written."""
        with self.log.batch() as batch:
            batch.append({GRIDS: grids})

    def record(self, ledgers: DataFrame) -> None:
        """Merge completed days into the ledgers."""
        with self.log.batch() as batch:
            batch.append({LEDGER: ledgers})

    def rewrite_ledgers(self, extra_ledgers: DataFrame | None = None) -> None:
        """Rewrite the ledgers as a single merged snapshot, including ``extra_ledgers`` if given."""
        current = self.ledgers()
        with self.log.batch() as batch:
            batch.replace(
                {
                    LEDGER: (
                        current
                        if extra_ledgers is None
                        else ledger.merge(current.unionByName(extra_ledgers))
                    )
                }
            )

    def upsert(self, cells: DataFrame) -> None:
        """Insert or replace every slice present in ``cells`` and record it as written. Days may arrive in any order.

        Raises ``ValueError`` without committing if any row does not match its cube's axes or variables.
        """
        with self.log.batch() as batch:
            batch.append(
                {
                    CELLS: cells.selectExpr(
                        *SLICE_KEYS,
                        "lat",
                        "lon",
                        "nanvl(val, NULL) AS val",
                        "NULL AS origin_id",
                    )
                }
            )
            validated = cubes.validate_slices(batch.appended(CELLS), self.grids())
            invalid_slice = (
                validated.where("NOT coalesce(on_grid AND has_slot, false)")
                .select(*SLICE_KEYS)
                .first()
            )
            if invalid_slice:
                raise ValueError(
                    f"the slice {', '.join(map(str, invalid_slice))} does not fit its cube"
                )
            slices = validated.selectExpr(
                *SLICE_KEYS,
                "'written' AS outcome",
                "NULL AS origin_id",
                "NULL AS landed_at",
                "NULL AS message",
            )
            batch.append({SLICES: slices})
            batch.append(
                {
                    LEDGER: ledger.build_from_days(
                        batch.appended(SLICES).withColumnRenamed("outcome", "status")
                    )
                }
            )

    def compact(self) -> list[str]:
        """Merge the loads since the last compaction into their blocks, and return the superseded block folders.

        Only the periods that contain a loaded slice, plus any in the same ``shelf``, are read and rewritten. The slice
        history is rewritten only for the variables and years with new attempts. The grids, the ledgers and the block
        manifest are rewritten in full. Superseded folders are no longer read; deleting them is left to their owner.
        """
        if max(self.log.committed(), default=0) == self.log.snapshot_number(
            CURRENT_BLOCKS
        ):
            return []
        block_sizes = {
            dataset_id: cubes.BlockSize(*dims)
            for dataset_id, *dims, _ in self.log.read(BLOCK_SIZES).collect()
        }
        attempts = self.log.read(SLICES).where(
            F.col("batch") > self.log.snapshot_number(SLICES)
        )
        loaded_slices = attempts.where("outcome = 'written'")
        blocks = self.blocks()
        affected_periods = find_affected_periods(
            blocks, loaded_slices, self.grids(), block_sizes
        )
        superseded_paths = get_partition_paths(
            affected_periods, PERIOD_PARTITION_COLUMNS
        )
        versions = read_blocks(self.log, superseded_paths).unionByName(
            self.log.read(CELLS), allowMissingColumns=True
        )
        current_cells = drop_superseded_rows(
            versions, broadcast_if_small(loaded_slices, attempts.count()), SLICE_KEYS
        )
        self._write_blocks(
            current_cells,
            block_sizes,
            exclude_blocks_in_periods(blocks, affected_periods),
            {},
        )
        return [f"{self.log.root}/{BLOCKS.name}/{path}" for path in superseded_paths]

    def compact_if_due(self, min_loads: int | None) -> list[str]:
        """Run :meth:`compact` if at least ``min_loads`` loads are uncompacted. None disables compaction."""
        return (
            self.compact()
            if min_loads is not None
            and len(self.log.recent_batches(CELLS)) >= min_loads
            else []
        )

    def rechunk(
        self, block_sizes: Mapping[str, cubes.BlockSize] | None = None
    ) -> DataFrame:
        """Rewrite all cells into blocks and return them with their block indices. Later compactions reuse the sizes."""
        size_rows = [
            (dataset_id, *astuple(size))
            for dataset_id, size in (block_sizes or {}).items()
        ]
        settings = {
            BLOCK_SIZES: self.spark.createDataFrame(
                size_rows, BLOCK_SIZES.schema
            ).coalesce(1)
        }
        return self._write_blocks(
            self.cells(), block_sizes or {}, self.blocks().limit(0), settings
        )

    def _base_cells(self) -> DataFrame | None:
        """Return the base table's cells, or None once a rechunk has merged them into blocks."""
        return None if self.log.snapshot_number(BLOCK_SIZES) else self._cells

    def _write_blocks(
        self,
        cells: DataFrame,
        block_sizes: Mapping[str, cubes.BlockSize],
        unchanged_blocks: DataFrame,
        settings: Mapping[Table, DataFrame],
    ) -> DataFrame:
        """Write ``cells`` as blocks that, with ``unchanged_blocks``, supersede all loads, and compact load metadata."""
        snapshots = {
            CELLS: self.log.read_folders(CELLS, []),
            GRIDS: self.log.read(GRIDS, replace_by=CUBE_KEYS),
            LEDGER: ledger.merge(self.log.read(LEDGER)),
        }
        with self.log.batch() as batch:
            batch.append(
                {
                    BLOCKS: to_storage_keys(
                        cubes.cluster_for_series(
                            cells.select(*_VALUE_COLUMNS), self.grids(), block_sizes
                        )
                    )
                }
            )
            block_cells = read_blocks(self.log, [f"batch={batch.number}"])
            current_blocks = unchanged_blocks.unionByName(
                list_blocks(block_cells, batch.number)
            )
            batch.replace({**snapshots, **settings, CURRENT_BLOCKS: current_blocks})
            compact_attempts(batch)
        return block_cells


def _drop_superseded_values(
    versions: DataFrame, attempts: DataFrame | None, broadcast_limit: int
) -> DataFrame:
    """Drop the values whose slice was rewritten by a later attempt.

    If ``attempts`` is small enough to broadcast, rows are filtered during the scan. Otherwise, only the rows whose
    variable and day have a later write are shuffled for the anti join.
    """
    if attempts is None:
        return versions
    loaded_slices = attempts.where("outcome = 'written'")
    if attempts.count() <= broadcast_limit:
        return drop_superseded_rows(versions, F.broadcast(loaded_slices), SLICE_KEYS)
    # Safe to broadcast: at most one row per configured variable and day.
    latest_batches = F.broadcast(
        loaded_slices.groupBy(*VARIABLE_DAY_KEYS).agg(
            F.max("batch").alias("last_batch")
        )
    )
    joined = versions.join(latest_batches, VARIABLE_DAY_KEYS, "left")
    current = joined.where("(batch < last_batch) IS NOT TRUE")
    possibly_superseded = joined.where("batch < last_batch")
    return current.unionByName(
        drop_superseded_rows(possibly_superseded, loaded_slices, SLICE_KEYS)
    ).select(*versions.columns)


class _StoreBackedTables(Tables):
    """Tables whose cubes and ledgers come from a store. Its files are listed only if a query needs a full scan."""

    def __init__(self, tables: Tables, store: CubeStore):
        vars(self).update(
            {
                name: value
                for name, value in vars(tables).items()
                if name != "cube_cells"
            }
        )
        self.store = store
        self.cube_stores = store.grids().to(StructType.fromDDL(schemas.CUBE_STORES))
        self.ledgers = store.ledgers()

    @cached_property
    def cube_cells(self) -> DataFrame:
        return self.store.cells().to(StructType.fromDDL(schemas.CUBE_CELLS))
