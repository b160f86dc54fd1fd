"""Tests for the cube store and its underlying batch log and shared folders."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isohyet import CubeStore, schemas
from isohyet.operators import cubes
from isohyet.sources.batches import Batch, BatchLog, Table
from isohyet.sources.results import read_result, save_result
from isohyet.sources.workspace import (
    Folder,
    ScratchFolder,
    shared_root,
    temporary_results,
)
from tests.builders import (
    NAN,
    make_cell,
    dataset,
    day,
    days,
    make_df,
    grid,
    ledger,
    collect_sorted_rows,
)

NOTES = Table("notes", "key STRING, text STRING")


@pytest.fixture
def store(tables, tmp_path):
    data = tables(
        cube_stores=[grid()],
        cube_cells=[make_cell(1, 1), make_cell(1, 2, lon=0.75)],
        ledgers=[ledger((1,), (3,))],
    )
    return CubeStore.over(data, tmp_path / "store")


def put(store, *cells):
    store.upsert(make_df(store.spark, schemas.CUBE_CELLS, list(cells)))


def collect_corner_series(store):
    dense_df = cubes.read_dense(store.cells(), store.grids(), day(-5), day(5))
    return [
        val
        for _, val in collect_sorted_rows(
            dense_df.where("iy = 0 AND ix = 0 AND var_name = 'rain'"), "obs_date", "val"
        )
    ]


def test_upsert_accepts_out_of_order_days_and_gaps_read_as_null(store):
    put(store, make_cell(5, 50), make_cell(3, 30))
    put(store, make_cell(2, NAN))
    assert collect_corner_series(store) == [1, None, 30, None, 50]
    assert collect_sorted_rows(store.ledgers(), "written_days", "missing_days") == [
        (days(1, 2, 3, 5), [])
    ]


def test_upsert_replaces_entire_slice_with_or_without_broadcast(store):
    put(store, make_cell(1, 7), make_cell(2, 8), make_cell(4, 4))
    put(store, make_cell(2, 9, lat=0.25))
    expected = [(day(1), 0.75, 7), (day(2), 0.25, 9), (day(4), 0.75, 4)]
    assert collect_sorted_rows(store.cells(), "obs_date", "lat", "val") == expected
    assert (
        collect_sorted_rows(store.cells(broadcast_limit=0), "obs_date", "lat", "val")
        == expected
    )


@pytest.mark.parametrize(
    "change",
    [{"lon": 1.25}, {"obs_date": day(11)}, {"var_name": "snow"}, {"scene": "x"}],
)
def test_upsert_rejects_row_outside_cube_and_leaves_store_unchanged(store, change):
    with pytest.raises(ValueError, match="does not fit its cube"):
        put(store, make_cell(1, 99), make_cell(2, 0, **change))
    assert collect_sorted_rows(store.cells(), "val") == [(1,), (2,)]


def test_grid_evolution_preserves_data_and_is_idempotent(store, tables):
    datasets_df = tables(
        datasets=[dataset({"var_name": "sun", "units": "J"}, {"var_name": "rain"})]
    ).datasets
    store.put_grids(cubes.evolve_grids(store.grids(), datasets_df, day(20)))
    assert (
        cubes.evolve_grids(store.grids(), datasets_df, day(20))
        .where("changed")
        .isEmpty()
    )
    metadata = collect_sorted_rows(
        store.grids(), "axis_end", "var_names", "var_units", "edition"
    )
    assert metadata == [(day(385), ["rain", "sun"], ["", "J"], "v1")]
    put(store, make_cell(20, 5, var_name="sun"))
    assert collect_corner_series(store) == [1, None, None, None, None]
    assert collect_sorted_rows(store.ledgers(), "var_name", "written_days") == [
        ("rain", days(1)),
        ("sun", days(20)),
    ]


def test_rechunk_preserves_values_and_later_upserts_replace_slices(store, tmp_path):
    put(store, *(make_cell(n, n, lon=lon) for n in (4, 2, 3) for lon in (0.75, 0.25)))
    rows_before = collect_sorted_rows(store.cells(), "obs_date", "lon", "val")
    blocks_df = cubes.describe_blocks(
        store.rechunk({"drizzle": cubes.BlockSize(days=3, lats=2, lons=1)})
    )
    assert collect_sorted_rows(blocks_df, "time_block", "lon_block", "n_cells") == [
        (0, 0, 3),
        (0, 1, 3),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert collect_sorted_rows(store.cells(), "obs_date", "lon", "val") == rows_before
    files = list(tmp_path.glob("store/blocks/**/*.parquet"))
    assert files
    for file in files:
        sort_keys = [
            (row["lon"], row["obs_date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
    put(store, make_cell(2, 0))
    assert collect_corner_series(store) == [1, 0, 3, 4, None]


@pytest.mark.parametrize("rechunked", [False, True])
def test_compaction_merges_batches_and_skips_unaffected_periods(
    spark, store, tmp_path, rechunked
):
    store.compact()
    if rechunked:
        store.rechunk({"drizzle": cubes.BlockSize(days=1)})
    put(store, make_cell(2, 20), make_cell(4, 4))
    put(store, make_cell(2, 2))
    store.compact()
    last_batch = store.log.committed()[-1]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/store/blocks/batch={last_batch}"), "val"
    ) == [(2,), (4,)]
    input_partitions = set(
        re.findall(r"\w+/batch=\d+", " ".join(store.cells().inputFiles()))
    )
    assert input_partitions == {
        f"blocks/batch={last_batch}",
        "blocks/batch=1" if rechunked else f"history/batch={last_batch}",
    }
    assert collect_corner_series(store) == [1, 2, None, 4, None]
    assert collect_sorted_rows(store.ledgers(), "written_days", "missing_days") == [
        (days(1, 2, 4), days(3))
    ]

    put(store, make_cell(1, 10), make_cell(4, 40))
    store.compact()
    assert collect_sorted_rows(store.cells(), "val") == [(2,), (10,), (40,)]
    reopened = CubeStore(spark, tmp_path / "store")
    assert collect_sorted_rows(reopened.slices(days(2, 4)), "obs_date", "batch") == [
        (day(2), last_batch + 2),
        (day(4), last_batch + 2),
    ]


def test_compaction_is_atomic_and_leaves_no_stale_slices_after_time_axis_shift(
    store, monkeypatch
):
    put(store, make_cell(2, 20), make_cell(3, 30), make_cell(4, 40))
    store.rechunk({"drizzle": cubes.BlockSize(days=2)})
    store.put_grids(store.grids().withColumn("axis_start", F.lit(day(-4))))
    put(store, make_cell(3, 3, lat=0.25), make_cell(4, 4))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Batch, "replace")
        store.compact()
    expected = [(day(1), 1), (day(1), 2), (day(2), 20), (day(3), 3), (day(4), 4)]
    assert collect_sorted_rows(store.cells(), "obs_date", "val") == expected
    assert len(store.compact()) == 1
    assert collect_sorted_rows(store.cells(), "obs_date", "val") == expected


def test_blocks_support_arbitrary_scene_names(spark, tmp_path):
    names = ["", "007", "Vale ", "a/b=c%20*", "{x,y}]", 'o, "é":?']
    store = CubeStore(
        spark,
        tmp_path,
        make_df(spark, schemas.CUBE_STORES, [grid(scene=name) for name in names]),
    )
    for day_number in (1, 2):
        put(store, *(make_cell(day_number, day_number, scene=name) for name in names))
        store.compact()
    expected = [(name, day_number) for name in sorted(names) for day_number in (1, 2)]
    assert (
        collect_sorted_rows(store.cells(), "scene", "val")
        == collect_sorted_rows(store.cells(store.blocks()), "scene", "val")
        == expected
    )


def test_interrupted_replace_preserves_existing_rows(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    with log.batch() as batch:
        batch.append({NOTES: make_df(spark, NOTES.columns, [("a", "kept")])})
    with pytest.raises(KeyboardInterrupt), log.batch() as batch:
        batch.replace({NOTES: make_df(spark, NOTES.columns, [("a", "lost")])})
        raise KeyboardInterrupt
    assert (
        collect_sorted_rows(log.read(NOTES))
        == collect_sorted_rows(BatchLog(spark, tmp_path).read(NOTES))
        == [("a", "kept", 1)]
    )


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    with pytest.raises(KeyboardInterrupt), log.batch() as batch:
        batch.append({NOTES: make_df(spark, NOTES.columns, [("a", "lost")])})
        raise KeyboardInterrupt
    with log.batch() as batch:
        batch.append({NOTES: make_df(spark, NOTES.columns, [("a", "kept")])})
    for folder in ("notes", "_batches"):
        (tmp_path / folder / "stray.txt").touch()
    base_df = make_df(spark, NOTES.columns, [("a", "old"), ("b", "old")])
    assert collect_sorted_rows(log.read(NOTES, base_df, replace_by=["key"])) == [
        ("a", "kept", 2),
        ("b", "old", 0),
    ]


def test_batch_log_caches_folder_listing_and_detects_concurrent_commits(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, tmp_path)
    other_log = BatchLog(spark, tmp_path)
    note_df = make_df(spark, NOTES.columns, [("a", "b")])
    with other_log.batch() as batch:
        batch.append({NOTES: note_df})
    assert log.read(NOTES).count() == 1
    monkeypatch.delattr(Folder, "names")
    with other_log.batch() as slow_batch:
        slow_batch.append({NOTES: note_df})
        with log.batch() as fast_batch:
            fast_batch.append({NOTES: note_df})
        assert collect_sorted_rows(log.read(NOTES), "batch") == [(1,), (3,)]
    assert collect_sorted_rows(log.read(NOTES), "batch") == [(1,), (2,), (3,)]


def test_folder_lists_names_with_commas_and_spaces(spark, tmp_path):
    names = ["a, b", "c,", "{d}"]
    for name in names:
        (tmp_path / name).touch()
    assert sorted(Folder(spark, tmp_path).names()) == names


def test_concurrent_batches_get_unique_numbers(spark, tmp_path):
    with BatchLog(spark, tmp_path).batch() as first, BatchLog(
        spark, tmp_path
    ).batch() as second:
        assert (first.number, second.number) == (1, 2)


def test_append_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="text"), BatchLog(
        spark, tmp_path
    ).batch() as batch:
        batch.append({NOTES: make_df(spark, "key STRING", [("a",)])})


def test_save_result_overwrites_existing_result(spark, tmp_path):
    for size in (3, 1):
        save_result(spark.range(size), "numbers", tmp_path)
    assert collect_sorted_rows(read_result(spark, "numbers", tmp_path)) == [(0,)]


def test_scratch_folder_uses_shared_root_and_deletes_only_its_own_files(spark):
    other_df = ScratchFolder(spark).keep(spark.range(2))
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.uri.startswith(Folder(spark, shared_root(spark)).uri)
    assert (scratch.names(), other_df.count()) == ([], 2)


def test_temporary_results_cleans_up_only_results_created_in_context(spark):
    existing_df = ScratchFolder(spark).keep(spark.range(2))
    with temporary_results(spark):
        assert (inner_scratch := ScratchFolder(spark)).keep(spark.range(3)).count() == 3
    assert (
        inner_scratch.names(),
        existing_df.count(),
        ScratchFolder(spark).uri.count("/scratch-"),
    ) == ([], 2, 1)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
