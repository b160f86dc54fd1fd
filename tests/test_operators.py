"""Tests for operators against hand-computed or brute-force expected results."""

import random
from datetime import date

import pytest

from isohyet.functions.geo import Box
from isohyet.operators import (
    audit,
    catalog,
    daily,
    fetches,
    normalize,
    rasters,
    spatial,
    tiling,
)
from isohyet.operators import ledger as ledgers
from isohyet.operators.components import connected_components
from isohyet.operators.settings import get_scene_boxes
from isohyet.sources.workspace import ScratchFolder
from tests.builders import (
    NAN,
    dataset,
    day,
    days,
    fetch,
    make_forecast,
    make_df,
    grid,
    hourly,
    ledger,
    make_raster,
    collect_sorted_rows,
    scene,
)


def test_only_daily_sum_includes_next_midnight(tables):
    statistics_df = daily.daily_statistics(
        tables(mirror_fields=[hourly(h, h) for h in range(25)] * 2).mirror_fields
    )
    assert collect_sorted_rows(
        statistics_df, "obs_date", "day_max", "day_mean", "day_sum"
    ) == [(day(1), 23, 11.5, 300)]


def test_nodata_cell_sums_to_zero_when_other_cells_cover_full_day(tables):
    fields_df = tables(
        mirror_fields=[hourly(h, 1) for h in range(25)] + [hourly(5, NAN, lon=359.5)]
    ).mirror_fields
    assert collect_sorted_rows(
        daily.daily_statistics(fields_df), "lon", "day_mean", "day_sum"
    ) == [(-0.5, None, 0), (0.25, 1, 24)]


def test_analysis_means_include_partial_days_and_fill_gaps_with_null(tables):
    rows = [
        make_forecast(0, 0, 10),
        make_forecast(6, 0, 20),
        make_forecast(6, 0, 20),
        make_forecast(6, 3, 99),
        make_forecast(48, 0, 1),
    ]
    means_df = daily.compute_analysis_means(
        tables(forecast_fields=rows).forecast_fields
    )
    assert collect_sorted_rows(means_df, "obs_date", "val") == [
        (day(1), 15),
        (day(2), None),
        (day(3), 1),
    ]


def test_reforecast_daily_mean_requires_all_cycles(tables):
    rows = [
        make_forecast(cycle, step, cycle + step)
        for cycle in range(0, 42, 6)
        for step in range(1, 7)
    ]
    means_df = daily.compute_reforecast_means(
        tables(forecast_fields=rows).forecast_fields
    )
    assert collect_sorted_rows(means_df, "obs_date", "val") == [(day(1), 12.5)]


def test_clip_footprints_keeps_edge_pixel_that_crop_centres_drops(spark):
    cells_df = make_df(
        spark, "lat DOUBLE, lon DOUBLE", [(5, 10), (5, 10.25), (5, 10.5)]
    )
    assert collect_sorted_rows(
        spatial.crop_centres(cells_df, (0, 0, 10, 10)), "lon"
    ) == [(10,)]
    assert collect_sorted_rows(
        spatial.clip_footprints(cells_df, Box.fixed((0, 0, 10, 10)), 1), "lon"
    ) == [(10,), (10.25,)]


def test_crop_centres_wraps_across_prime_meridian_for_360_degree_source(spark):
    cells_df = make_df(
        spark, "lat DOUBLE, lon DOUBLE", [(0, lon) for lon in (0, 1, 2, 180, 358, 359)]
    )
    assert collect_sorted_rows(
        spatial.crop_centres(cells_df, (-1, 0, 1, 1), lon_360=True), "lon"
    ) == [(0,), (1,), (359,)]


def test_standardize_cells_normalizes_column_names_longitudes_and_nodata(spark):
    rows = [(0, 1, 359, -9, 5), (0, 1, 1, 2, 5), (0, 1, 90, 3, 5)]
    raw_df = make_df(spark, "member INT, y DOUBLE, x DOUBLE, t DOUBLE, u DOUBLE", rows)
    cells_df = normalize.standardize_cells(
        raw_df, px_deg=1, bounds=(-5, 0, 5, 5), nodata=-9
    )
    union_df = normalize.union_daily_maps(
        {day(2): cells_df, day(1): cells_df.where("lon > 0")}
    )
    assert union_df.columns == ["lat", "lon", "val", "obs_date"]
    assert collect_sorted_rows(union_df) == [
        (1, -1, None, day(2)),
        (1, 1, 2, day(1)),
        (1, 1, 2, day(2)),
    ]
    with pytest.raises(ValueError, match="no column for lon"):
        normalize.resolve_layout(raw_df.drop("x"))


def test_rasters_of_varying_sizes_join_exactly_the_overlapping_scenes(tables):
    rng, boxes, raster_rows = random.Random(3), [], []
    for n in range(80):
        x, y = rng.randint(-180, 90), rng.randint(-90, 70)
        boxes.append((x, y, x + rng.choice([0.5, 3, 90]), y + rng.choice([0.5, 20])))
        dimensions = {
            "px_deg": 1,
            "n_rows": rng.choice([1, 4, 90]),
            "n_cols": rng.choice([2, 17, 180]),
        }
        raster_rows.append(
            make_raster(
                n, 1, west=rng.randint(-180, 0), north=rng.randint(0, 90), **dimensions
            )
        )
    expected = [
        (raster["raster_id"], str(n))
        for raster in raster_rows
        for n, (west, south, east, north) in enumerate(boxes)
        if west - raster["n_cols"] < raster["west"] < east
        and south < raster["north"] < north + raster["n_rows"]
    ]
    data = tables(
        day_rasters=raster_rows,
        scenes=[scene(str(n), box) for n, box in enumerate(boxes)],
    )
    windows_df = rasters.join_scene_windows(
        data.day_rasters, get_scene_boxes(data.scenes)
    )
    assert collect_sorted_rows(windows_df, "raster_id", "scene") == sorted(expected)


def test_pixel_size_rounding_error_adds_no_extra_pixels_or_tiles(tables):
    global_raster = make_raster(
        1, 1, None, west=-180, north=50, px_deg=0.05, n_rows=2000, n_cols=7200
    )
    data = tables(
        datasets=[dataset(tile_size_deg=10)],
        day_rasters=[global_raster],
        scenes=[scene(box=(-90.15, -20.35, -68.1, 1.3))],
    )
    windows_df = rasters.join_scene_windows(
        data.day_rasters, get_scene_boxes(data.scenes)
    )
    assert collect_sorted_rows(windows_df, "n_lats", "n_lons") == [(433, 441)]
    assert (
        tiling.get_latest_raster_per_tile(
            rasters.with_sentinel(data.day_rasters, data.datasets, "tile_size")
        ).count()
        == 360
    )


def test_empty_tile_detection(spark):
    cases = [
        (-9, [-9, -9]),
        (-9, [NAN, NAN]),
        (None, [NAN, NAN]),
        (NAN, [NAN]),
        (None, [0, 0]),
        (-9, [-9, 1]),
    ]
    is_empty_df = make_df(spark, "sentinel FLOAT, pixels ARRAY<FLOAT>", cases).select(
        tiling.is_empty()
    )
    assert [row[0] for row in is_empty_df.collect()] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]


def test_overviews_average_previous_level_and_stop_at_minimum_size(tables):
    raster = make_raster(
        1, 1, [1, 3, 10, NAN, 5, 20, 7, 9, 30], px_deg=1 / 3, n_rows=3, n_cols=3
    )
    data = tables(datasets=[dataset()], day_rasters=[raster])
    rasters_df = rasters.with_sentinel(data.day_rasters, data.datasets, "tile_size")
    assert collect_sorted_rows(
        tiling.build_raster_overviews(rasters_df), "level_no", "pixels"
    ) == [(1, [3, 15, 8, 30]), (2, [14])]
    assert collect_sorted_rows(
        tiling.build_raster_overviews(rasters_df, smallest=2), "level_no"
    ) == [(1,)]


def test_written_overrides_missing_in_either_order_and_failed_fetches_are_ignored(
    tables,
):
    fetch_log = [
        fetch(1, (1,), 404),
        fetch(2, (1, 2, 3), got_days=days(1, 2, 9)),
        fetch(3, (2,), 404),
        fetch(4, (4,), 500),
    ]
    settled_days_df = fetches.settled_days(
        tables(granule_fetches=fetch_log).granule_fetches
    )
    assert collect_sorted_rows(settled_days_df, *ledgers.DAY_LIST_COLUMNS) == [
        (days(1, 2), days(3))
    ]


def test_coverage_gaps_are_limited_to_written_date_range(tables):
    gaps_df = ledgers.find_coverage_gaps(
        tables(ledgers=[ledger(written=(2, 3, 7), missing=(4, 10))]).ledgers
    )
    assert collect_sorted_rows(gaps_df, "obs_date") == [(day(5),), (day(6),)]


def test_lateness_threshold_is_three_days_for_audit_and_ninety_for_catalog(tables):
    as_of = date(2024, 6, 30)
    last_written = {"03": 173, "04": 172, "90": 86, "91": 85}
    data = tables(
        datasets=[dataset(lag_days=6)],
        scenes=[scene(name, (-0.00001, 0, 1, 12.5)) for name in last_written],
        cube_stores=[grid(scene=name) for name in last_written],
        ledgers=[
            ledger((last_day,), scene=name) for name, last_day in last_written.items()
        ],
    )
    audit_rows = collect_sorted_rows(
        audit.audit_series(data.ledgers, data.datasets, as_of), "lateness", "status"
    )
    assert audit_rows == [(3, "current"), (4, "late"), (90, "late"), (91, "incomplete")]
    catalog_df = catalog.build_series_catalog(
        data.ledgers, data.datasets, data.scenes, data.cube_stores, as_of
    )
    catalog_rows = catalog_df.orderBy("scene").collect()
    assert [row.status for row in catalog_rows] == [
        "complete",
        "complete",
        "complete",
        "partial",
    ]
    assert catalog_rows[0].bbox == "-0.00001,0.0,1.0,12.5"


def test_connected_components_handles_long_shuffled_chain_and_separate_graph(spark):
    chain = random.Random(5).sample(range(40), 40)
    edge_rows = [("x", a, b) for a, b in zip(chain, chain[1:])] + [
        ("y", 7, 5),
        ("y", 9, 9),
    ]
    edges_df = make_df(spark, "graph STRING, a BIGINT, b BIGINT", edge_rows)
    with ScratchFolder(spark) as scratch:
        components = collect_sorted_rows(
            connected_components(edges_df, ["graph"], scratch)
        )
    assert components == [("x", node, 0) for node in range(1, 40)] + [("y", 7, 5)]


def test_unusable_rasters_are_reported_once_with_reason(tables):
    raster_rows = [
        make_raster(1, 1),
        make_raster(2, 1, None),
        make_raster(2, 1, None),
        make_raster(3, 1, dataset_id="x"),
    ]
    data = tables(datasets=[dataset()], day_rasters=raster_rows)
    report_df = rasters.find_unusable(data.day_rasters, data.datasets)
    assert collect_sorted_rows(report_df, "raster_id", "reason") == [
        (2, "broken"),
        (3, "unknown_dataset"),
    ]
