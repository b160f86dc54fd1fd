"""Tests for analytics with no SQL equivalent, using brute-force references or documented error bounds."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import product
from operator import itemgetter
from statistics import NormalDist, fmean, variance

import numpy as np
import pytest

from isohyet.analytics import drought, events, gap_fill, sketches, trends, zones
from isohyet.functions.values import has_data
from isohyet.queries import models, series
from isohyet.queries.defaults import AS_OF, RAIN
from isohyet.sources.results import read_result
from isohyet.sources.workspace import ScratchFolder
from tests.builders import (
    NAN,
    make_cell,
    day,
    make_df,
    grid,
    read_table,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows

LATS = [9.0, 7.0, 6.5, 4.0, 3.0, 2.0, 1.0, 0.5, 0.0]
LONS = [0.0, 1.0, 1.5, 3.0, 4.0, 5.0, 8.0]
QUADRATURE = np.polynomial.legendre.leggauss(400)

series_cell_key = itemgetter("dataset_id", "scene", "var_name", "lat", "lon")
place = itemgetter("scene", "lat", "lon")


def with_data(cells):
    return [
        row for row in cells if row["val"] is not None and not math.isnan(row["val"])
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def stored(medium_data):
    return with_data(read_table(medium_data, "cube_cells"))


@pytest.fixture(scope="module")
def rain(stored):
    return [row for row in stored if (row["dataset_id"], row["var_name"]) == RAIN]


@pytest.fixture(scope="module")
def rain_grids(medium_data):
    return {
        row["scene"]: row
        for row in read_table(medium_data, "cube_stores")
        if row["dataset_id"] == RAIN.dataset_id
    }


def reference_events(cells, grids):
    heavy_rain_cells = {}
    for row in cells:
        scene, lat, lon = place(row)
        if row["val"] >= 10:
            position = grids[scene]["lats"].index(lat), grids[scene]["lons"].index(lon)
            heavy_rain_cells[scene, row["obs_date"].toordinal(), *position] = row
    for start in sorted(heavy_rain_cells):
        component, stack = [], [start]
        while stack:
            scene, t, y, x = cell_key = stack.pop()
            if cell_key in heavy_rain_cells:
                component.append(heavy_rain_cells.pop(cell_key))
                for step in (-1, 1):
                    stack += [
                        (scene, t + step, y, x),
                        (scene, t, y + step, x),
                        (scene, t, y, x + step),
                    ]
        if component:
            first = component[0]
            values = [row["val"] for row in component]
            extent = (
                max(row["obs_date"] for row in component),
                len(component),
                len(set(map(place, component))),
            )
            yield first["scene"], first["obs_date"], first["lat"], first[
                "lon"
            ], *extent, sum(values), max(values)


def reference_gap_fill(cells, grids):
    for (scene, obs_date), rows in group_rows(
        cells, itemgetter("scene", "obs_date")
    ).items():
        lats, lons = grids[scene]["lats"], grids[scene]["lons"]
        values = {
            (lats.index(row["lat"]), lons.index(row["lon"])): row["val"] for row in rows
        }
        iteration = 0
        while len(values) < len(lats) * len(lons):
            prev_values, iteration = dict(values), iteration + 1
            for y, x in set(product(range(len(lats)), range(len(lons)))) - set(
                prev_values
            ):
                if neighbours := prev_values.keys() & {
                    (y - 1, x),
                    (y + 1, x),
                    (y, x - 1),
                    (y, x + 1),
                }:
                    values[y, x] = fmean(
                        prev_values[neighbour] for neighbour in neighbours
                    )
                    yield scene, obs_date, lats[y], lons[x], iteration, values[y, x]


def test_rain_events_match_reference_on_sample_data(
    spark, medium_data, rain, rain_grids
):
    assert_same_rows(
        collect_sorted_rows(series.rain_events(spark, medium_data)),
        list(reference_events(rain, rain_grids)),
    )


def test_events_are_merged_across_block_boundaries(spark, tables):
    random_choice = random.Random(2).choice
    grids = {
        scene: grid(scene=scene, lats=LATS, lons=LONS) for scene in ("vale", "hill")
    }
    days_around_epoch = range(-19726, -19717)
    cell_keys = product(grids, days_around_epoch, LATS, LONS)
    cells = [
        make_cell(
            n, random_choice([None, NAN, 0.0, 9.5, 10.0, 25.0]), y, x, scene=scene
        )
        for scene, n, y, x in cell_keys
    ]
    data = tables(cube_cells=cells, cube_stores=list(grids.values()))
    with ScratchFolder(spark) as scratch:
        valid_df = data.cube_cells.where(has_data())
        events_df = events.detect_rain_events(
            valid_df, data.cube_stores, scratch, block_side=2, block_slots=8
        )
        assert_same_rows(
            collect_sorted_rows(events_df),
            list(reference_events(with_data(cells), grids)),
        )


def test_gap_fill_matches_reference_on_sample_data(
    spark, medium_data, rain, rain_grids
):
    assert_same_rows(
        collect_sorted_rows(series.fill_nodata_cells(spark, medium_data)),
        list(reference_gap_fill(rain, rain_grids)),
    )


@pytest.mark.parametrize(("block_side", "margin"), [(3, 2), (2, 5)])
def test_gap_fill_is_exact_across_blocks_and_passes(spark, tables, block_side, margin):
    rng = random.Random(4)
    cube = grid(lats=LATS, lons=LONS)
    all_coords = list(product(LATS, LONS))
    cells = [
        make_cell(n, rng.randint(0, 50), y, x)
        for n in range(1, 9)
        for y, x in rng.sample(all_coords, n)
    ]
    cells += [make_cell(9, 5, 9, 0), make_cell(9, NAN, 0, 8), make_cell(10, None, 9, 0)]
    data = tables(cube_cells=cells, cube_stores=[cube])
    with ScratchFolder(spark) as scratch:
        valid_df = data.cube_cells.where(has_data())
        filled_df = gap_fill.fill_missing_cells(
            valid_df, data.cube_stores, scratch, block_side, margin
        )
        expected = list(reference_gap_fill(with_data(cells), {"vale": cube}))
        assert_same_rows(
            collect_sorted_rows(filled_df.drop("dataset_id", "var_name")), expected
        )


def test_summaries_skip_nodata_and_count_shared_cells_once(tables):
    cells = [
        make_cell(n, val, scene=scene)
        for n, val in enumerate([7, None, NAN], 1)
        for scene in ("vale", "hill")
    ]
    cells_df = tables(
        cube_cells=[*cells, make_cell(1, NAN, var_name="snow")]
    ).cube_cells
    assert (
        collect_sorted_rows(sketches.cell_quantiles(cells_df), "n_days", "p50", "p99")
        == [(1, 7, 7)] * 2
    )
    assert collect_sorted_rows(sketches.distinct_coverage(cells_df)) == [
        ("drizzle", "rain", 2024, 2, 1, 1)
    ]
    profiles_df = sketches.value_profiles(sketches.monthly_summaries(cells_df))
    assert collect_sorted_rows(profiles_df, "scene", "n_values", "p05") == [
        ("", 2, 7),
        ("hill", 1, 7),
        ("vale", 1, 7),
    ]


def test_cell_quantiles_are_observed_values_within_rank_error(
    spark, medium_data, stored
):
    values_by_cell = {
        key: sorted(row["val"] for row in rows)
        for key, rows in group_rows(stored, series_cell_key).items()
    }
    for row in models.cell_quantiles_approx(spark, medium_data).collect():
        values = values_by_cell.pop(series_cell_key(row))
        assert row.n_days == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )
    assert not values_by_cell


def test_value_profiles_use_compact_sketches_and_stay_within_rank_error(
    spark, medium_data, stored, tmp_path
):
    groups = group_rows(
        stored, lambda row: (row["dataset_id"], row["var_name"], "scene", row["scene"])
    )
    groups |= group_rows(
        stored, lambda row: (row["dataset_id"], row["var_name"], "all", "")
    )
    for row in models.value_profiles_approx(spark, medium_data, tmp_path).collect():
        values = np.array([cell["val"] for cell in groups.pop(row[:4])])
        assert (row.n_values, row.val_min, row.val_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.val_min <= row.p05 <= row.p50 <= row.p95 <= row.val_max
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values < estimate).sum() <= (quantile + 0.02) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.02) * len(values) - 1
    assert not groups
    assert (
        read_result(spark, "monthly_summaries", tmp_path)
        .where("length(sketch) > 12000")
        .isEmpty()
    )


def test_distinct_coverage_is_within_five_percent(spark, medium_data, stored):
    cells_by_year = group_rows(
        stored, lambda row: (row["dataset_id"], row["var_name"], row["obs_date"].year)
    )
    for row in models.distinct_coverage_approx(spark, medium_data).collect():
        cell_days = [
            (cell["obs_date"], cell["lat"], cell["lon"])
            for cell in cells_by_year.pop(row[:3])
        ]
        assert row.n_values == len(cell_days)
        assert row.distinct_cells == pytest.approx(
            len({cell_day[1:] for cell_day in cell_days}), rel=0.05, abs=2
        )
        assert row.distinct_cell_days == pytest.approx(
            len(set(cell_days)), rel=0.05, abs=2
        )
    assert not cells_by_year


def test_climate_zones_are_a_fixed_point_of_k_means(spark, medium_data, rain, tmp_path):
    assignments = models.climate_zones(spark, medium_data, out_dir=tmp_path).collect()
    expected = []
    for key, rows in group_rows(rain, place).items():
        rows_by_month = group_rows(rows, lambda row: row["obs_date"].month)
        if len(rows_by_month) == 12:
            expected.append(
                (
                    *key,
                    [
                        fmean(row["val"] for row in rows_by_month[month])
                        for month in range(1, 13)
                    ],
                )
            )
    assert_same_rows([row[:4] for row in assignments], expected)

    profiles = np.array([row.profile for row in assignments])
    labels = np.array([row.zone_no for row in assignments])
    centroids = np.array([profiles[labels == zone].mean(axis=0) for zone in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances.argmin(axis=1).tolist() == labels.tolist()
    np.testing.assert_allclose(
        [row.distance for row in assignments], distances.min(axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        [
            profile
            for _, profile in collect_sorted_rows(
                read_result(spark, "zone_means", tmp_path)
            )
        ],
        centroids,
    )


def test_small_distinct_cluster_is_found_regardless_of_partitioning(spark):
    true_labels = [0, 1, 2] * 10_000 + [3] * 8
    noise = np.random.default_rng(1).normal(scale=0.3, size=(len(true_labels), 12))
    rows = [
        (label, row + (2, 6, 10, 45)[label]) for label, row in zip(true_labels, noise)
    ]
    profiles_df = ScratchFolder(spark).keep(
        make_df(spark, "truth INT, profile ARRAY<DOUBLE>", rows)
    )
    for partitioned_df in (profiles_df.coalesce(1), profiles_df.repartition(7)):
        assert (
            zones.cluster_zones(partitioned_df)[0].where("zone_no != truth").isEmpty()
        )


def test_clustering_raises_when_not_converged(spark):
    profiles_df = make_df(
        spark, "profile ARRAY<DOUBLE>", [([level] * 12,) for level in range(20)]
    )
    with pytest.raises(RuntimeError, match="not settled"):
        zones.cluster_zones(profiles_df, n_zones=2, max_steps=1)


def test_empty_cluster_is_reinitialised(spark, monkeypatch):
    monkeypatch.setattr(
        zones, "_seed", lambda points, n_zones: np.array([[0.0] * 12, [900.0] * 12])
    )
    profiles_df = make_df(
        spark, "profile ARRAY<DOUBLE>", [([level] * 12,) for level in (1, 2, 30)]
    )
    assert collect_sorted_rows(
        zones.cluster_zones(profiles_df, n_zones=2)[0], "profile[0]", "zone_no"
    ) == [(1, 0), (2, 0), (30, 1)]


@pytest.mark.parametrize(
    ("levels", "expected"), [([], []), ([5, 1, 5], [(0, 0), (1, 0), (1, 0)])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, levels, expected):
    assignments_df, _ = zones.cluster_zones(
        make_df(spark, "profile ARRAY<DOUBLE>", [([level] * 12,) for level in levels])
    )
    assert collect_sorted_rows(assignments_df, "zone_no", "distance") == expected


def test_seasonal_trends_and_detrended_values_match_least_squares(
    spark, medium_data, stored
):
    fits, detrended = [], []
    for key, rows in group_rows(stored, series_cell_key).items():
        if (key[0], key[2]) in models.TEMPERATURES and len(rows) >= 730:
            t = (
                np.array([(row["obs_date"] - models.TREND_ORIGIN).days for row in rows])
                / 365.25
            )
            y = np.array([row["val"] for row in rows])
            design_matrix = np.column_stack(
                [np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            intercept, slope, cos_coef, sin_coef = coefficients = np.linalg.lstsq(
                design_matrix, y
            )[0]
            residuals = y - design_matrix @ coefficients
            fits.append(
                (
                    *key,
                    len(rows),
                    intercept,
                    slope,
                    math.hypot(cos_coef, sin_coef),
                    math.sqrt((residuals**2).mean()),
                )
            )
            for row, residual in zip(rows, residuals):
                years_ago = (AS_OF - row["obs_date"]).days / 365.25
                detrended.append(
                    (*key, row["obs_date"], row["val"] + slope * years_ago, residual)
                )
    assert fits
    assert_same_rows(
        collect_sorted_rows(models.seasonal_trend_model(spark, medium_data)), fits
    )
    columns = [
        "dataset_id",
        "scene",
        "var_name",
        "lat",
        "lon",
        "obs_date",
        "detrended",
        "residual",
    ]
    assert_same_rows(
        collect_sorted_rows(models.detrended_history(spark, medium_data), *columns),
        detrended,
    )


def test_recovers_known_trend_and_excludes_short_series(tables):
    def compute_value(n):
        t = (n - 1) / 365.25
        return (
            280
            + 0.5 * t
            + 3 * math.cos(2 * math.pi * t)
            - 4 * math.sin(2 * math.pi * t)
        )

    cells = [make_cell(n, compute_value(n)) for n in range(-700, 760, 2)] + [
        make_cell(n, 1, lon=0.75) for n in range(729)
    ]
    (fit,) = trends.fit_seasonal_trend(
        tables(cube_cells=cells).cube_cells, origin=day(1)
    ).collect()
    assert fit[5:] == pytest.approx((730, 280, 0.5, 3, -4, 5, 0), abs=1e-4)


def gamma_by_quadrature(shape, x):
    """Compute the gamma CDF by integrating over log(x), where the density is smooth for every shape."""
    if x <= 0:
        return 0.0
    nodes, weights = QUADRATURE
    high = math.log(x)
    low = min(high, math.log(shape)) - 40 / shape - 10 / math.sqrt(shape)
    u = (high - low) / 2 * nodes + (high + low) / 2
    return float(
        weights @ np.exp(shape * u - np.exp(u) - math.lgamma(shape)) * (high - low) / 2
    )


@pytest.mark.parametrize("shape", [0.1, 1, 7.5, 900, 9e5, 2e6])
def test_gamma_cdf_matches_quadrature(shape):
    x = np.array(
        [
            -1,
            0,
            shape / 1e3,
            *(shape + math.sqrt(shape) * np.array([-3, -0.2, 0, 1, 3, 12])),
        ]
    )
    expected = [gamma_by_quadrature(shape, value) for value in x]
    np.testing.assert_allclose(
        drought.gamma_cdf(np.full(len(x), float(shape)), x), expected, atol=2e-8
    )


def test_drought_index_matches_reference_on_sample_data(spark, medium_data, rain):
    rows_by_month = group_rows(
        rain, lambda row: (*place(row), row["obs_date"].replace(day=1))
    )
    monthly_means = [
        (*key, fmean(row["val"] for row in rows))
        for key, rows in rows_by_month.items()
        if len(rows) >= 20
    ]
    expected = []
    for group in group_rows(
        monthly_means, lambda record: (record[0], record[3].month)
    ).values():
        wet_means = [record[4] for record in group if record[4] > 0]
        if (
            len({record[3].year for record in group}) >= 2
            and len(wet_means) >= 10
            and len(set(wet_means)) > 1
        ):
            dry_fraction = 1 - len(wet_means) / len(group)
            scale = variance(wet_means) / fmean(wet_means)
            for record in group:
                probability = dry_fraction + (1 - dry_fraction) * gamma_by_quadrature(
                    fmean(wet_means) / scale, record[4] / scale
                )
                clipped = min(max(probability, 0.001), 0.999)
                expected.append((*record, clipped, NormalDist().inv_cdf(clipped)))
    assert expected
    assert_same_rows(
        collect_sorted_rows(models.drought_index(spark, medium_data)), expected
    )


def test_gamma_fit_requires_two_years_and_ten_wet_months_with_nonzero_variance(spark):
    means_by_scene = {
        "fit": [0] * 10 + [1, 3] * 5,
        "few": [0] * 10 + [1, 2, 3] * 3,
        "equal": [2] * 12,
    }
    rows = [
        (scene, 0, n, date(2023 + n % 2, 3, 1), mean)
        for scene in means_by_scene
        for n, mean in enumerate(means_by_scene[scene])
    ]
    rows += [("one_year", 0, n, date(2023, 3, 1), n) for n in range(15)]
    monthly_df = make_df(
        spark,
        "scene STRING, lat DOUBLE, lon DOUBLE, month_start DATE, month_mean DOUBLE",
        rows,
    )
    fits_df = drought.fit_gamma_distributions(monthly_df)
    assert_same_rows(collect_sorted_rows(fits_df), [("fit", 3, 0.5, 3.6, 5 / 9)])
    dry_months_df = drought.score_months(monthly_df, fits_df).where("month_mean = 0")
    assert set(collect_sorted_rows(dry_months_df, "probability", "drought_score")) == {
        (0.5, 0)
    }


def test_normal_quantile_is_accurate_within_probability_limits():
    probabilities = np.linspace(*drought.PROBABILITY_LIMITS, 1999)
    np.testing.assert_allclose(
        drought.normal_quantile(probabilities),
        list(map(NormalDist().inv_cdf, probabilities)),
        atol=1e-9,
    )


def test_event_detection_rejects_axis_that_overflows_cell_index(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(events, "ROW", 2)
    data = tables(cube_stores=[grid()], cube_cells=[make_cell(1, 50)])
    with pytest.raises(Exception, match="has an axis of 2 or more cells"):
        events.detect_rain_events(
            data.cube_cells, data.cube_stores, ScratchFolder(spark)
        )
