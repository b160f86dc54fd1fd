"""Analytics tests with small inputs and hand-computed results, covering ties, boundaries and missing data."""

import math
from datetime import date, timedelta

from isohyet.analytics.cells import Variable
from isohyet.queries import models, series
from tests.builders import (
    NAN,
    make_cell,
    dataset,
    day,
    grid,
    hourly,
    collect_sorted_rows,
    scene,
    make_site,
)
from tests.compare import assert_same_rows

RAIN = Variable("drizzle", "rain")
NEW = Variable("drizzle", "gauge")


def make_daily_series(
    start_day_num: int, *values: float | None, **overrides
) -> list[dict]:
    return [
        make_cell(day_num, value, **overrides)
        for day_num, value in enumerate(values, start_day_num)
    ]


def make_constant_series(
    start: date, n_days: int, value: float, **overrides
) -> list[dict]:
    return [
        make_cell(0, value, obs_date=start + timedelta(days=n), **overrides)
        for n in range(n_days)
    ]


def test_heat_waves_require_three_days_strictly_above_per_cell_threshold(spark, tables):
    temperatures = [31, 33, 32, 30, 35, 35, NAN, 35, 35, 30]
    cells = make_daily_series(1, *temperatures, *[30] * 356) + make_daily_series(
        1, *temperatures, *[30] * 355, lon=0.75
    )
    heat_waves_df = series.heat_waves(spark, tables(cube_cells=cells), RAIN)
    assert collect_sorted_rows(heat_waves_df) == [
        ("vale", 0.75, 0.25, day(1), 3, 30, 33, 6)
    ]


def test_dry_spells_cross_year_boundary_and_end_on_rain_or_missing_data(spark, tables):
    cells = make_daily_series(-2, *[0.5] * 7, 1, *[0] * 6, None, *[0] * 8, NAN, 5)
    dry_spells_df = series.dry_spells(spark, tables(cube_cells=cells), RAIN).drop(
        "scene", "lat", "lon"
    )
    assert collect_sorted_rows(dry_spells_df) == [
        (day(-2), day(4), 7, True),
        (day(13), day(20), 8, False),
    ]


def test_five_day_total_is_assigned_to_year_of_window_end(spark, tables):
    cells = make_daily_series(-1, 10, 1, 0.5, 2, 3, NAN, 50)
    extremes_df = series.rain_extremes(spark, tables(cube_cells=cells), RAIN).drop(
        "scene", "lat", "lon"
    )
    assert collect_sorted_rows(extremes_df) == [
        (2023, 2, 2, 11, 10, None),
        (2024, 4, 3, 55.5, 50, 16.5),
    ]


def test_return_levels_exclude_years_with_insufficient_data(spark, tables):
    year_specs = {2020: (300, 10), 2021: (300, 20), 2022: (300, 30), 2023: (299, 99)}
    cells = [
        row
        for year, (n, value) in year_specs.items()
        for row in make_constant_series(date(year, 1, 1), n, value)
    ]
    cells += [{**row, "lon": 0.75, "val": 7} for row in cells] + [
        {**row, "lon": 1.25} for row in cells[1:]
    ]
    return_levels_df = models.rain_return_levels(
        spark, tables(cube_cells=cells), RAIN
    ).drop("scene", "lat")
    assert_same_rows(
        collect_sorted_rows(return_levels_df),
        [
            (0.25, 3, 15.4994679, 7.7969680, 33.0455100, 45.9227594),
            (0.75, 3, 7, 0, 7, 7),
        ],
    )


def test_anomalies_weight_years_equally_and_exclude_months_with_insufficient_data(
    spark, tables
):
    month_specs = {
        (2021, 1): (20, 1),
        (2022, 1): (31, 4),
        (2023, 1): (19, 99),
        (2022, 2): (28, 5),
    }
    cells = [
        row
        for month, (n, value) in month_specs.items()
        for row in make_constant_series(date(*month, 1), n, value)
    ]
    anomalies_df = series.monthly_anomalies(
        spark,
        tables(cube_cells=cells + make_constant_series(date(2023, 1, 20), 2, NAN)),
    )
    assert [row[5:] for row in collect_sorted_rows(anomalies_df)] == [
        (date(2021, 1, 1), 20, 1, 2, 2.5, -1.5),
        (date(2022, 1, 1), 31, 4, 2, 2.5, 1.5),
        (date(2022, 2, 1), 28, 5, 1, 5, None),
    ]


def test_irradiation_clamps_negative_values_to_zero_and_handles_leap_years(
    spark, tables
):
    cells = [
        make_cell(1, NAN),
        *make_daily_series(32, -9e6, *[1.8e6] * 28),
        *make_daily_series(61, *[3.6e6] * 30, None),
    ]
    monthly_df = series.monthly_irradiation(spark, tables(cube_cells=cells), RAIN).drop(
        "scene", "lat", "lon"
    )
    assert collect_sorted_rows(monthly_df) == [
        (day(1), 0, 0, False),
        (day(32), 29, 14, True),
        (day(61), 30, 30, False),
    ]


def test_ocean_index_is_latitude_weighted_and_requires_three_months(spark, tables):
    means = {
        (2022, 1): 10,
        (2022, 2): 10,
        (2022, 3): 10,
        (2023, 1): 12,
        (2023, 2): 14,
        (2023, 3): 22,
        (2023, 4): 9,
    }
    # Cells at 60 degrees latitude have half the weight of cells on the equator.
    cells = [
        row
        for month, mean in means.items()
        for lat, offset in ((0, -1), (60, 2))
        for row in make_constant_series(date(*month, 1), 20, mean + offset, lat=lat)
    ]
    scenes = [scene(scene_kind="index"), scene("hill")]
    data = tables(
        cube_cells=cells + make_constant_series(day(1), 25, 1, scene="hill"),
        scenes=scenes,
    )
    anomalies = [-1.0, -2.0, -6.0, 1.0, 2.0, 6.0, None]
    rolling_means = [None, -3.0, None, None, 3.0, None, None]
    monthly_stats = zip(means, anomalies, rolling_means)
    expected = [
        ("vale", date(*month, 1), float(means[month]), *rest)
        for month, *rest in monthly_stats
    ]
    assert_same_rows(
        collect_sorted_rows(series.index_region_anomaly(spark, data, RAIN)), expected
    )


def test_editions_are_compared_only_where_both_have_data(spark, tables):
    cells = (
        make_daily_series(1, 1, 2, NAN, 5)
        + make_daily_series(1, 0, 9, 3, var_name="gauge")
        + [make_cell(4, 5, lon=0.75, var_name="gauge")]
    )
    comparison_df = series.compare_editions(spark, tables(cube_cells=cells), RAIN, NEW)
    assert collect_sorted_rows(comparison_df) == [("vale", day(1), 2, 3, 5, 1)]


def test_bias_model_trains_on_days_before_test_period_and_never_predicts_negative_rain(
    spark, tables
):
    old_values = [*range(2, 22), 0, 10]
    new_values = [*(2 * x - 4 for x in range(2, 22)), 1, 17]
    cells = make_daily_series(1, *old_values) + make_daily_series(
        1, *new_values, var_name="gauge"
    )
    cells += make_daily_series(1, *[3] * 22, lon=0.75) + make_daily_series(
        1, *new_values, lon=0.75, var_name="gauge"
    )
    model_df = models.edition_bias_model(
        spark, tables(cube_cells=cells), RAIN, NEW, test_from=day(21)
    )
    assert_same_rows(
        collect_sorted_rows(model_df),
        [("vale", 0.75, 0.25, 20, 2, 2.0, -4.0, 5.0, 1.0)],
    )


def test_wind_direction_uses_meteorological_convention(spark, tables):
    cells = make_daily_series(
        1, 0, -3, 0, 2, 0, 1, 1, var_name="wind_u"
    ) + make_daily_series(1, -2, 0, 4, 2, 0, NAN, var_name="wind_v")
    other_dataset_cell = make_cell(7, 1, var_name="wind_v", dataset_id="x")
    wind_df = series.wind_speed_direction(
        spark, tables(cube_cells=[*cells, other_dataset_cell])
    )
    expected_values = [
        (2.0, 0.0),
        (3.0, 90.0),
        (4.0, 180.0),
        (math.sqrt(8), 225.0),
        (0.0, None),
    ]
    expected_rows = [(day(n), *row) for n, row in enumerate(expected_values, 1)]
    assert_same_rows(
        collect_sorted_rows(wind_df, "obs_date", "speed", "from_deg"), expected_rows
    )


def test_regrid_breaks_ties_toward_larger_coarse_coordinate(spark, tables):
    fine_cells = [
        make_cell(1, 2, 0.5, 0.5),
        make_cell(1, 4, 9, 9),
        make_cell(1, 7, 0.4, 0.5),
        make_cell(1, NAN, 0.1, 0.1),
    ]
    coarse_cells = [
        make_cell(1, 0.5, 0.75, 0.75, dataset_id="coarse"),
        make_cell(1, NAN, 0.25, 0.75, dataset_id="coarse"),
    ]
    grids = [
        grid(lats=[9, 0.5, 0.4, 0.1], lons=[0.1, 0.5, 9]),
        grid(dataset_id="coarse"),
    ]
    data = tables(cube_cells=fine_cells + coarse_cells, cube_stores=grids)
    regridded_df = series.regrid_rain_to_reanalysis(
        spark, data, RAIN, Variable("coarse", "rain")
    )
    assert [row[2:] for row in collect_sorted_rows(regridded_df)] == [
        (0.25, 0.75, 1, 7, None),
        (0.75, 0.75, 2, 3, 500),
    ]


def test_day_map_ranks_by_data_presence_then_scene_order_then_name(spark, tables):
    values_by_lon = {
        0.25: {"z": NAN, "b": 2, "a": 3},
        0.75: {"z": 4, "a": 5, "unknown": 6},
        1.25: {"b": None, "z": NAN},
    }
    cells = [
        make_cell(1, value, lon=lon, scene=name)
        for lon, values_by_scene in values_by_lon.items()
        for name, value in values_by_scene.items()
    ]
    data = tables(
        cube_cells=[*cells, make_cell(2, 9, scene="z")],
        scenes=[scene("z", scene_num=0), scene("a"), scene("b")],
    )
    actual = collect_sorted_rows(
        series.day_map(spark, data, day(1)), "lon", "val", "scene", "n_scenes"
    )
    assert actual == [(0.25, 3, "a", 3), (0.75, 4, "z", 2), (1.25, None, "z", 2)]


def test_site_triggers_use_strict_threshold_and_report_earliest_peak(spark, tables):
    sites = [
        make_site(1, 0.5, 0, threshold=5, first_day=day(2)),
        make_site(2, 0.5, 0, threshold=5, first_day=day(3), final_day=day(2)),
        make_site(3, 0.5, 0),
        make_site(4, None, 0, threshold=0),
    ]
    data = tables(
        sites=sites,
        cube_stores=[grid()],
        cube_cells=make_daily_series(1, 99, 5, 8, NAN, 8, 6),
    )
    expected = [(1, 4, 3, day(3), 7, 8, day(3)), (2, 0, 0, None, 0, None, None)]
    assert collect_sorted_rows(series.site_triggers(spark, data)) == expected


def test_trigger_history_assigns_events_to_start_year_and_breaks_ties_by_earlier_year(
    spark, tables
):
    sites = [make_site(1, 0.7, 0.2, threshold=5, final_day=day(-9))]
    data = tables(
        sites=sites,
        cube_stores=[grid()],
        cube_cells=make_daily_series(-2, 9, NAN, 9, 9, 5, 9),
    )
    assert collect_sorted_rows(series.trigger_history(spark, data)) == [
        (1, 2023, 2, 2, 2, 1),
        (1, 2024, 3, 2, 1, 2),
    ]


def test_point_totals_use_hour_ending_days_and_nearest_cell_in_scene(spark, tables):
    dataset_config = dataset(
        {"var_name": "rain", "hourly_field": "fall", "hourly_statistic": "sum"}
    )
    rows = [
        hourly(n, NAN if n == 3 else n, lon=359.75) for n in range(31) if n != 2
    ] * 2
    rows += [hourly(2, 50, lon=359.5), hourly(2, 60, lon=0.25)]
    sites = [
        make_site(1, 0, -0.375),
        make_site(2, 0, 5),
        make_site(3, 0, -0.5),
        make_site(4, 0, -0.5, first_day=day(2)),
    ]
    data = tables(
        datasets=[dataset_config],
        scenes=[scene(box=(-0.5, 0, 0, 1))],
        sites=sites,
        mirror_fields=rows,
    )
    totals = collect_sorted_rows(series.point_totals_from_hourly(spark, data))
    assert totals == [
        (1, day(1), 0.25, -0.25, 295),
        (2, day(1), 0.25, -0.25, 295),
        (3, day(1), 0.25, -0.5, 50),
    ]


def test_zone_series_uses_inclusive_bounds_and_fills_missing_cells_with_null(
    spark, tables
):
    sites = [
        make_site(1, 0.5, 0.5, first_day=day(9)),
        make_site(2, 0.5, 0.5, first_day=day(10), final_day=day(99)),
        make_site(3, 0.25, 0.6, first_day=day(9), final_day=day(9)),
        make_site(4, 5, 5),
        make_site(5, None, 0.5),
        make_site(6, 0.5, 0.5, first_day=day(3), final_day=day(2)),
        make_site(7, 0.5, 0.5, var_name="snow"),
    ]
    cells = [
        make_cell(9, 1),
        make_cell(9, NAN, lon=0.75),
        make_cell(9, 4, 0.25, 0.75),
        make_cell(8, 7),
    ]
    assert collect_sorted_rows(
        series.zone_series(
            spark, tables(sites=sites, cube_stores=[grid()], cube_cells=cells)
        )
    ) == [
        (1, day(9), 0.75, 0.25, 2, [1, None, None, 4]),
        (1, day(10), 0.75, 0.25, 2, [None] * 4),
        (2, day(10), 0.75, 0.25, 2, [None] * 4),
        (3, day(9), 0.25, 0.75, 1, [4]),
    ]
