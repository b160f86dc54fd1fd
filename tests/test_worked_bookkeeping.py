"""Audit and metadata tests with small inputs and hand-computed results, covering ties, boundaries and missing data."""

from isohyet.queries import audits, deliveries, planning, tiles
from tests.builders import (
    NAN,
    make_cell,
    dataset,
    day,
    days,
    fetch,
    make_forecast,
    grid,
    hour,
    hourly,
    ledger,
    make_raster,
    collect_sorted_rows,
    make_archive_object,
    scene,
    make_site,
    tile_key,
)


def test_overlapping_scenes_match_if_both_lack_data_and_differ_if_only_one_does(
    spark, tables
):
    values_by_scene = {
        "Vale": [1, None, 2, 5],
        "hill": [1, NAN, NAN, 8, 9],
        "moor": [NAN],
    }
    cells = [
        make_cell(n, value, scene=name)
        for name, daily_values in values_by_scene.items()
        for n, value in enumerate(daily_values, 1)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            audits.check_scene_overlaps(spark, tables(cube_cells=cells))
        )
    ] == [
        ("Vale", "hill", 4, 2, day(3), 3),
        ("Vale", "moor", 1, 1, day(1), None),
        ("hill", "moor", 1, 1, day(1), None),
    ]


def test_derived_means_are_compared_only_on_complete_days(spark, tables):
    rows = (
        [hourly(n, NAN if n == 5 else 2) for n in range(47)]
        + [hourly(0, 6, lon=0.5)] * 2
        + [hourly(1, 8, lon=0.5)]
    )
    rows += [
        hourly(n, value, lon=lon, cadence="daily")
        for n, value, lon in ((0, 2, 0.25), (0, 8, 0.5), (24, 2, 0.25))
    ]
    comparison_df = deliveries.check_daily_against_hourly(
        spark, tables(mirror_fields=rows)
    )
    assert collect_sorted_rows(comparison_df) == [
        ("drizzle", "fall", day(1), 2, 0.5, 1, 1)
    ]


def test_ledger_audit_reports_first_matching_finding_per_slice(spark, tables):
    cells = [make_cell(2, NAN), make_cell(3, 1), make_cell(4, None)]
    cells += [
        make_cell(n, value, lon=lon)
        for n, value in ((5, NAN), (6, 1))
        for lon in (0.25, 0.75)
    ]
    data = tables(
        cube_cells=cells,
        cube_stores=[grid(lats=[0.75])],
        ledgers=[ledger((1, 4, 5, 6), (2, 7))],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(audits.check_ledgers_against_cubes(spark, data))
    ] == [
        (day(1), "lost_data", 0, 0),
        (day(2), "marked_missing", 1, 0),
        (day(3), "unrecorded", 1, 1),
        (day(4), "short", 1, 0),
        (day(5), "blank", 2, 0),
    ]


def test_revisions_use_arrival_order_and_per_raster_nodata_value(spark, tables):
    first = make_raster(9, 1, [-1, 2, 3, 4], nodata_tag=-1, landed_at=hour(0))
    second = make_raster(2, 1, [-1, NAN, 3, 7])
    other_rasters = [
        make_raster(3, 1, [NAN] * 4, landed_at=hour(2)),
        make_raster(1, 1, [1]),
        make_raster(4, 1, west=1),
        make_raster(5, 2),
    ]
    data = tables(
        datasets=[dataset()], day_rasters=[first, second, second, *other_rasters]
    )
    assert collect_sorted_rows(deliveries.raster_revisions(spark, data)) == [
        (2, 9, 1, 1, 1, 3),
        (3, 2, 0, 3, 0, None),
    ]


def test_midnight_starts_calendar_day_and_ends_hour_ending_day(spark, tables):
    rows = [hourly(n, None, lon=0.25 * (n % 2)) for n in range(24)] * 2
    assert [
        row[2:]
        for row in collect_sorted_rows(
            deliveries.hour_completeness(spark, tables(mirror_fields=rows))
        )
    ] == [
        (0, day(1), 24, True, []),
        (1, day(0), 1, False, [hour(n) for n in range(-23, 0)]),
        (1, day(1), 23, False, [hour(24)]),
    ]


def test_analysis_overrides_forecast_for_same_valid_time_even_when_nan(spark, tables):
    rows = [
        make_forecast(0, 6, 1, lon=180),
        make_forecast(6, 0, NAN, lon=180),
        make_forecast(6, 2, 3, lon=180),
    ] * 2
    flattened_df = deliveries.flatten_forecasts(spark, tables(forecast_fields=rows))
    assert [row[3:] for row in collect_sorted_rows(flattened_df)] == [
        (hour(6), 0.25, -180, 0, None),
        (hour(8), 0.25, -180, 2, 3),
    ]


def test_cells_map_to_scenes_by_pixel_overlap_across_prime_meridian(spark, tables):
    rows = [hourly(0, None, 0, lon) for lon in (359.5, 359.75, 0, 0.25)]
    data = tables(mirror_fields=rows, scenes=[scene(box=(-0.375, 0, 0.1875, 1))])
    actual = collect_sorted_rows(
        deliveries.scene_cell_map(spark, data), "lon", "centre_inside", "area_share"
    )
    assert actual == [(-0.25, True, 0.5), (0, True, 0.5), (0.25, False, 0.125)]


def test_retry_backlog_contains_days_where_all_fetches_failed(spark, tables):
    early_failure = fetch(1, (1, 2, 3, 4, 5), 503, error_text="busy")
    tied_failure = fetch(5, (1,), 500, error_text="down")
    fetch_log = [
        early_failure,
        early_failure,
        fetch(0, (2,)),
        fetch(3, (3,), 404),
        tied_failure,
        fetch(6, (1,), None, finished_at=hour(5)),
    ]
    backlog_df = audits.retry_backlog(
        spark, tables(granule_fetches=fetch_log, ledgers=[ledger((), (4,))])
    )
    expected = [(day(1), 3, hour(1), None, None), (day(5), 1, hour(1), 503, "busy")]
    assert [row[3:] for row in collect_sorted_rows(backlog_df)] == expected


def test_cubes_to_tiles_assigns_edge_cells_north_and_east_and_uses_first_scene_with_data(
    spark, tables
):
    south_west_cell = make_cell(1, 7, -0.5, -1)
    cells = [
        make_cell(1, 1, 0, 0),
        make_cell(1, 9, 0, 0, scene="hill"),
        make_cell(1, NAN),
        make_cell(1, 4, scene="hill"),
        south_west_cell,
    ]
    data = tables(
        cube_cells=cells,
        datasets=[dataset()],
        scenes=[scene(), scene("hill", scene_num=2)],
    )
    tiles_df = tiles.cubes_to_tiles(spark, data)
    assert [row[3:] for row in collect_sorted_rows(tiles_df)] == [
        ("n00e000", 2, 2, 1, 4, 5),
        ("s01w001", 1, 1, 7, 7, 7),
    ]


def test_site_tiles_counts_published_days_within_site_date_range(spark, tables):
    listing = [make_archive_object(tile_key(n, "s10w010")) for n in (1, 2, 2, 3)]
    sites = [
        make_site(1, -0.3, -0.2, final_day=day(2)),
        make_site(2, 0, 180),
        make_site(3, None, 0),
        make_site(4, 0, 0, dataset_id="x"),
    ]
    data = tables(
        sites=sites, datasets=[dataset(tile_size_deg=None)], archive_objects=listing
    )
    site_tiles_df = tiles.site_tiles(spark, data)
    assert collect_sorted_rows(site_tiles_df) == [
        (1, "s10w010", 2, tile_key(2, "s10w010")),
        (2, "n00e180", 0, None),
    ]


def test_tile_is_pending_unless_archived_or_listed_in_valid_marker(spark, tables):
    # The marker JSON for day 3 is deliberately truncated.
    marker_contents = ((1, '["n00e001"]'), (3, '["n00e000"'))
    markers = [
        make_archive_object(f"drizzle/v1/_empty/rain/2024010{n}.json", content)
        for n, content in marker_contents
    ]
    scenes = [
        scene(),
        scene("hill", (0.5, 0, 2, 1)),
        scene("sea", (5, 5, 6, 6), scene_kind="index"),
    ]
    listing = [
        make_archive_object(tile_key(1)),
        make_archive_object(tile_key(2)),
        *markers,
    ]
    data = tables(datasets=[dataset()], scenes=scenes, archive_objects=listing)
    pending = collect_sorted_rows(
        tiles.pending_tiles(spark, data, day(3)), "object_key", "whole_day"
    )
    assert pending == [
        (tile_key(3), True),
        (tile_key(2, "n00e001"), False),
        (tile_key(3, "n00e001"), True),
    ]


def test_short_tile_days_compares_distinct_tile_count_to_max_daily_count(spark, tables):
    malformed_key = tile_key(2, "n0e1")
    listing = [
        make_archive_object(key)
        for key in (
            tile_key(1),
            tile_key(1, "n00e001"),
            tile_key(2),
            tile_key(2),
            malformed_key,
        )
    ]
    incomplete_days_df = tiles.short_tile_days(
        spark, tables(datasets=[dataset()], archive_objects=listing)
    )
    assert collect_sorted_rows(incomplete_days_df) == [
        ("drizzle", "rain", day(2), 1, 2)
    ]


def test_late_day_requests_include_missing_days_and_flag_days_with_valid_raster(
    spark, tables
):
    data = tables(
        datasets=[dataset(lag_days=67)],
        scenes=[scene()],
        cube_stores=[grid()],
        ledgers=[ledger((31,), (32,))],
        day_rasters=[
            make_raster(1, 30, west=1),
            make_raster(2, 32),
            make_raster(2, 32),
            make_raster(3, 33, [1]),
        ],
    )
    late_days = [
        row[3:]
        for row in collect_sorted_rows(
            planning.late_day_requests(spark, data, day(100))
        )
    ]
    assert late_days == [
        (day(30), False, False),
        (day(32), True, True),
        (day(33), False, False),
    ]


def test_dataset_spans_cover_only_series_with_data_but_count_all_discovered_scenes(
    spark, tables
):
    ledgers = [
        ledger((2, 3)),
        ledger((5,), scene="hill"),
        ledger((1,), var_name="old"),
        ledger((9,), scene="unknown"),
    ]
    data = tables(
        datasets=[dataset(), dataset(dataset_id="idle")],
        scenes=[scene(), scene("hill", scene_num=2), scene("moor")],
        cube_stores=[grid(scene=name) for name in ("vale", "hill", "moor", "unknown")],
        ledgers=[*ledgers, ledger((), (7,), scene="moor")],
    )
    expected = [
        ("drizzle", 4, 2, 3, day(2), day(5), ["vale", "hill"]),
        ("idle", 0, 0, 0, None, None, []),
    ]
    assert collect_sorted_rows(audits.dataset_spans(spark, data)) == expected


def test_coverage_ranges_cover_exactly_the_written_span_without_overlap(spark, tables):
    data = tables(
        ledgers=[ledger((2, 3, 8), (1, 5, 6, 9)), ledger((), (1,), scene="hill")]
    )
    last_range = (8, 8, "written", 1, 2)
    ranges = [
        (2, 3, "written", 2, 1),
        (4, 4, "gap", 1, 1),
        (5, 6, "missing", 2, 1),
        (7, 7, "gap", 1, 2),
        last_range,
    ]
    expected = [(day(start), day(end), *rest) for start, end, *rest in ranges]
    assert [
        row[3:] for row in collect_sorted_rows(audits.coverage_ranges(spark, data))
    ] == expected


def test_granules_are_yearly_for_mirror_and_use_source_period_otherwise(spark, tables):
    variables = {"var_name": "a", "daily_field": "f"}, {
        "var_name": "b",
        "hourly_field": "f",
        "hourly_statistic": "min",
    }
    queue_dataset = dataset(
        *variables,
        dataset_id="q",
        product="q",
        source_kind="queue",
        mirror_url="m",
        start_date=day(31),
    )
    data = tables(
        datasets=[dataset(start_date=day(30)), queue_dataset],
        cube_stores=[grid(), grid(dataset_id="q")],
        ledgers=[ledger((30,), (32,))],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(planning.granule_manifest(spark, data, day(33)))
    ] == [
        ("drizzle:rain:2024-01-31", "daily_files", days(31)),
        ("drizzle:rain:2024-02-02", "daily_files", days(33)),
        ("q:a:2024", "mirror", days(31, 32, 33)),
        ("q:b:2024-01", "queue", days(31)),
        ("q:b:2024-02", "queue", days(32, 33)),
    ]


def test_requested_variables_use_first_matching_mirror_route(spark, tables):
    hourly_sum_config = {"hourly_field": "fall", "hourly_statistic": "sum"}
    routes = {
        "a": {"daily_field": "fall", **hourly_sum_config},
        "b": hourly_sum_config,
        "c": {"hourly_field": "fall"},
        "d": {},
    }
    requests = [(1, "mirror", []), (2, "mirror", ["A", "A"]), (3, "Mirror", None)]
    data = tables(
        datasets=[
            dataset(*({"var_name": name, **route} for name, route in routes.items()))
        ],
        run_requests=[
            {
                "request_id": n,
                "dataset_id": "drizzle",
                "source_override": source,
                "var_names": names,
            }
            for n, source, names in requests
        ],
        mirror_fields=[hourly(1, 1), hourly(7, NAN)],
    )
    assert collect_sorted_rows(planning.route_mirror_variables(spark, data)) == [
        (1, "a", "daily", "fall", None, None),
        (1, "b", "hourly", "fall", "sum", hour(7)),
        (1, "c", "error", None, None, None),
        (1, "d", "skipped", None, None, None),
        (2, "A", "unknown", None, None, None),
    ]
