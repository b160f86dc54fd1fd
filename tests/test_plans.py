"""Tests for the physical plan properties that determine whether a query scales to a large store."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from isohyet import CubeStore, RunRequest, Tables
from isohyet.analytics.cells import Variable
from isohyet.analytics.sites import point_series
from isohyet.operators import layout, rasters, tiling
from isohyet.operators.layout import broadcast_if_small
from isohyet.operators.pruning import read_candidate_cells
from isohyet.queries import load_duckdb_sql, find_query
from isohyet.sources import batches
from isohyet.sources.cube_store import CELLS
from tests.builders import make_cell, day, collect_sorted_rows, make_site
from tests.compare import assert_same_table, run_sql
from tests.scans import collect_scan_metrics

READ_ONLY_QUERIES = """
    bbox_tiles catalog_rollup check_grid_alignment check_scene_overlaps daily_statistics day_map dense_cube_read
    late_day_requests pending_tiles point_series point_totals_from_hourly raster_revisions regrid_rain_to_reanalysis
    scene_cell_map site_tiles site_triggers source_urls trigger_history verify_cubes verify_tiles zone_series
""".split()


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_pushed_filters(df) -> str:
    return " ".join(re.findall(r"PushedFilters: .*", explain_plan(df)))


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that Spark plans as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_uses_only_equi_joins_and_no_python_udfs(
    spark, small_data, large_tables, name
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|InArrow",
        explain_plan(find_query(name)(spark, small_data)),
    )


@pytest.mark.parametrize(
    "name", ["check_grid_alignment", "scene_cell_map", "regrid_rain_to_reanalysis"]
)
def test_large_table_joins_work_without_broadcast(
    spark, small_data, large_tables, name
):
    result_df = find_query(name)(spark, small_data)
    assert "Broadcast" not in explain_plan(result_df)
    assert_same_table(result_df, run_sql(load_duckdb_sql(name), small_data))


def test_keys_are_broadcast_only_up_to_the_limit(spark, large_tables):
    for max_rows, expected in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(5), max_rows, limit=10), "id"
        )
        assert ("Broadcast" in explain_plan(joined_df)) == expected


@pytest.mark.parametrize(
    "name", ["dry_spells", "rain_extremes", "scene_daily_means", "wind_speed_direction"]
)
def test_cells_are_shuffled_once(spark, small_data, name):
    assert count_shuffles(find_query(name)(spark, small_data)) == 1


@pytest.mark.parametrize("name", ["dry_spells", "rain_extremes", "heat_waves"])
def test_sort_partition_count_scales_with_input_size(spark, tables, monkeypatch, name):
    cells = [
        make_cell(n, n % 100 // 95 * 5, lon=column + 0.5)
        for n in range(400)
        for column in range(10)
    ]
    query_args = spark, tables(cube_cells=cells), Variable("drizzle", "rain")
    expected = collect_sorted_rows(find_query(name)(*query_args))
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    result_df = find_query(name)(*query_args)
    assert count_shuffles(result_df) == 1 and result_df.rdd.getNumPartitions() >= 40
    assert collect_sorted_rows(result_df) == expected != []


def test_date_and_variable_filters_are_pushed_down(spark, small_data):
    assert "GreaterThanOrEqual(obs_date,2024-12-20)" in get_pushed_filters(
        find_query("day_map")(spark, small_data)
    )
    assert "EqualTo(var_name,rain)" in get_pushed_filters(
        find_query("dry_spells")(spark, small_data)
    )


def test_single_point_query_pushes_down_cell_filters(spark, small_data):
    data = Tables(spark, small_data)
    site_df = (
        data.sites.dropna()
        .join(data.cube_cells, ["dataset_id", "scene", "var_name"], "left_semi")
        .limit(1)
    )
    filters = get_pushed_filters(
        point_series(site_df, data.cube_stores, data.cube_cells)
    )
    assert all(f"EqualTo({name}," in filters for name in ("scene", "lat", "lon"))


def test_multi_site_read_prunes_by_spatial_block_and_year(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "ROW_GROUP_BYTES", 16 << 10)
    # Four years of 400 cells in 16 spatial blocks. The input is deliberately not clustered by block.
    cells_df = spark.range(0, 400 * 1461, numPartitions=1).selectExpr(
        "'drizzle' AS dataset_id",
        "'vale' AS scene",
        "'rain' AS var_name",
        "DATE '2021-01-01' + int(id DIV 400) AS obs_date",
        "id % 20 + 0.5D AS lat",
        "id DIV 20 % 20 + 0.5D AS lon",
        "float(id) AS val",
        "id AS origin_id",
    )
    store = CubeStore(spark, tmp_path)
    with store.log.batch() as batch:
        batch.append({CELLS: cells_df})
    corner_sites = [
        make_site(n, corner + n % 5, corner + n // 5, first_day=day(1))
        for corner in (0.5, 15.5)
        for n in range(25)
    ]
    candidates_df, n_sites = read_candidate_cells(
        store.cells(), tables(sites=corner_sites).sites
    )
    assert (n_sites, candidates_df.count()) == (50, 50 * 366)
    assert collect_scan_metrics(candidates_df, "val").n_rows < 1.5 * 50 * 366


def test_dense_read_pushes_down_cube_bbox_and_date_filters(spark, small_data):
    request = RunRequest(
        day(9), "mizzle", ["rain"], ["vale"], day(1), day(2), bbox=(1, 2, 3, 4)
    )
    filters = get_pushed_filters(
        find_query("dense_cube_read")(spark, small_data, request)
    )
    for expected in (
        "(scene,vale)",
        "(var_name,rain)",
        "(lon,1.0)",
        "(lat,4.0)",
        "(obs_date,2024-01-02)",
    ):
        assert expected in filters


def test_windows_are_extracted_before_pixels_are_shuffled(
    spark, small_data, large_tables
):
    window_exprs = (f"1 AS {name}" for name in rasters.WINDOW_COLUMNS)
    windows_df = spark.range(3).selectExpr(
        "id AS raster_id", "'vale' AS scene", *window_exprs
    )
    plan = explain_plan(
        rasters.extract_windows(
            Tables(spark, small_data).day_rasters, windows_df, n_windows=3
        )
    )
    pixel_shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*pixels.*|.*first#.*)", plan
    )
    assert len(pixel_shuffles) == 1 and "scene#" in pixel_shuffles[0]


def test_tiles_are_extracted_before_pixels_are_shuffled(
    spark, small_data, large_tables
):
    tiles_df = spark.range(3).selectExpr(
        "id AS raster_id", "'n00e000' AS tile_id", "0 AS tile_south", "0 AS tile_west"
    )
    rasters_df = Tables(spark, small_data).day_rasters.selectExpr(
        "*", "1 AS tile_size", "0F AS sentinel"
    )
    plan = explain_plan(tiling.extract_padded_tiles(rasters_df, tiles_df, n_wanted=3))
    pixel_shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*pixels.*|.*first#.*)", plan
    )
    assert len(pixel_shuffles) == 1 and "tile_id#" in pixel_shuffles[0]
