"""Tests for scoping an audit with a request and for reporting skipped requests in dry runs."""

from dataclasses import replace

from isohyet import RunRequest
from isohyet.queries.audits import verify_cubes
from isohyet.queries.planning import plan_cube_runs
from isohyet.queries.tiles import plan_tile_runs
from isohyet.sources.results import read_result
from tests.builders import dataset, day, ledger, collect_sorted_rows, scene


def test_ended_dataset_is_late_unless_respect_end_is_set(spark, tables):
    data = tables(
        datasets=[dataset(end_date=day(5))],
        ledgers=[ledger((5,)), ledger((1,), scene="hill")],
    )
    request = RunRequest(day(200), scenes=["vale"])
    assert collect_sorted_rows(
        verify_cubes(spark, data, request), "status", "lateness"
    ) == [("incomplete", 195)]
    respect_end_df = verify_cubes(spark, data, replace(request, respect_end=True))
    assert collect_sorted_rows(respect_end_df, "status", "lateness") == [("current", 0)]


def test_dry_runs_save_skipped_requests_with_reason(spark, tables, tmp_path):
    overrides = [
        {},
        {"scene_names": ["moor"]},
        {"source_override": "mirror"},
        {"out_format": "tiles", "first_day": day(9)},
    ]
    defaults = {
        "run_date": day(5),
        "dataset_id": "drizzle",
        "scene_names": ["vale"],
        "is_overwrite": False,
    }
    requests = [
        {"request_id": n, **defaults, **override}
        for n, override in enumerate(overrides)
    ]
    data = tables(datasets=[dataset()], scenes=[scene()], run_requests=requests)

    assert collect_sorted_rows(
        plan_cube_runs(spark, data, tmp_path), "request_id", "n_granules"
    ) == [(0, 1), (2, 0)]
    assert collect_sorted_rows(read_result(spark, "skipped", tmp_path)) == [
        (1, None, "unknown_scene"),
        (2, "rain", "not_in_mirror"),
    ]
    assert plan_tile_runs(spark, data, tmp_path).isEmpty()
    assert collect_sorted_rows(read_result(spark, "skipped_requests", tmp_path)) == [
        (3, "empty_range")
    ]
