"""Tests for which slice history partitions are rewritten by compaction and listed by a date lookup."""

import re

import pytest

from isohyet import CubeStore, schemas
from isohyet.sources.batches import BatchLog
from isohyet.sources.slice_history import SLICES, compact_attempts, read_attempts
from tests.builders import make_cell, day, days, make_df, grid, collect_sorted_rows


def attempt(day_number: int, outcome: str = "written", **overrides) -> dict:
    return make_cell(day_number, None, outcome=outcome, **overrides)


def load(log: BatchLog, *attempts: dict) -> None:
    with log.batch() as batch:
        batch.append({SLICES: make_df(log.spark, SLICES.columns, list(attempts))})


def compact(log: BatchLog) -> None:
    with log.batch() as batch:
        compact_attempts(batch)


def list_scanned_partitions(df) -> list[tuple[str, ...]]:
    return sorted(
        re.findall(
            r"/history/batch=(\d+)/\S*/var_name=(\w+)/year=(\d+)/",
            " ".join(df.inputFiles()),
        )
    )


def test_compaction_and_lookup_touch_only_relevant_partitions(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    load(log, attempt(0), attempt(1, "failed"), attempt(2), attempt(1, var_name="sun"))
    compact(log)
    load(log, attempt(1), attempt(2, "failed"))
    compact(log)

    attempts_df = read_attempts(BatchLog(spark, tmp_path))
    assert list_scanned_partitions(attempts_df) == [
        ("2", "rain", "2023"),
        ("2", "sun", "2024"),
        ("4", "rain", "2024"),
    ]
    assert collect_sorted_rows(attempts_df, "var_name", "obs_date", "outcome") == [
        ("rain", day(0), "written"),
        ("rain", day(1), "written"),
        ("rain", day(2), "failed"),
        ("rain", day(2), "written"),
        ("sun", day(1), "written"),
    ]
    assert list_scanned_partitions(read_attempts(log, days(0))) == [
        ("2", "rain", "2023")
    ]
    assert [
        read_attempts(log, days(*day_numbers)).count()
        for day_numbers in [(1,), (0, 2), (400,), ()]
    ] == [2, 3, 0, 0]


def test_single_table_history_migrates_atomically_with_unusual_variable_names(
    spark, tmp_path
):
    log = BatchLog(spark, tmp_path)
    var_names = ["", "007", "a/b=c%20*", "{x,y}]"]
    with log.batch() as batch:
        batch.replace(
            {
                SLICES: make_df(
                    spark,
                    SLICES.columns,
                    [attempt(1, var_name=name) for name in var_names],
                )
            }
        )
    with pytest.raises(KeyboardInterrupt), log.batch() as batch:
        compact_attempts(batch)
        raise KeyboardInterrupt
    assert collect_sorted_rows(read_attempts(log), "var_name", "batch") == [
        (name, 1) for name in var_names
    ]
    compact(log)
    assert collect_sorted_rows(read_attempts(log), "var_name", "batch") == [
        (name, 3) for name in var_names
    ]


def test_upserted_slice_survives_compaction_of_another_year(spark, tables, tmp_path):
    data = tables(
        cube_stores=[grid(axis_start=day(0))],
        cube_cells=[make_cell(0, 1, lon=0.75), make_cell(1, 2), make_cell(2, 3)],
    )
    store = CubeStore.over(data, tmp_path / "store")
    for updated_cell in (make_cell(0, 10), make_cell(1, 20)):
        store.upsert(make_df(spark, schemas.CUBE_CELLS, [updated_cell]))
        store.compact()
    assert list_scanned_partitions(store.slices()) == [
        ("2", "rain", "2023"),
        ("4", "rain", "2024"),
    ]
    assert collect_sorted_rows(store.cells(), "obs_date", "val") == [
        (day(0), 10),
        (day(1), 20),
        (day(2), 3),
    ]
