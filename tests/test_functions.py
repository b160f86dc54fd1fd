"""Tests for column expressions against known expected values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isohyet.functions import days as day_lists
from isohyet.functions import geo, keys, tiles, values
from isohyet.operators.tiling import explode_box_to_tiles
from tests.builders import NAN, day, days, make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def make_tiles_df(spark, bounds, tile_size):
    return explode_box_to_tiles(
        spark.range(1).withColumn("tile_size", F.lit(tile_size)), geo.Box.fixed(bounds)
    )


def test_boundary_point_maps_to_north_or_east_tile(spark):
    points = [(-33.4, -70.6), (0.2, 0.3), (-0.3, -0.2), (-20, -80), (90, 180)]
    tile_ids = evaluate(
        spark, "lat DOUBLE, lon DOUBLE", points, tiles.tile_at(size=F.lit(10))
    )
    assert tile_ids == ["s40w080", "n00e000", "s10w010", "s20w080", "n90e180"]


def test_snap_box_expands_outward_and_clamps_to_global_bounds(spark):
    boxes = [
        ((-13, -7, 4, 12),),
        ((-80, -20, -70, -10),),
        ((-185, -95, 181, 91),),
        (None,),
    ]
    schema = "box STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>"
    snapped = evaluate(
        spark, schema, boxes, tiles.snap_box(geo.Box.of("box"), F.lit(10)).as_struct()
    )
    assert snapped == [(-20, -10, 10, 20), (-80, -20, -70, -10), geo.GLOBE, geo.GLOBE]


@pytest.mark.parametrize(
    ("bounds", "size", "count"),
    [
        ((-13, -7, 4, 12), 10, 9),
        ((-80, -20, -70, -10), 10, 1),
        ((5, 5, 5, 9), 10, 0),
        (geo.GLOBE, 10, 648),
        (geo.GLOBE, 20, 180),
    ],
)
def test_box_explodes_to_expected_tile_count(spark, bounds, size, count):
    assert make_tiles_df(spark, bounds, size).count() == count


def test_tile_id_round_trips_to_tile_bounds(spark):
    tiles_df = make_tiles_df(spark, geo.GLOBE, 10).withColumn(
        "tile_id", tiles.tile_id()
    )
    for row in tiles_df.withColumn("bounds", tiles.tile_bounds().as_struct()).collect():
        assert row.bounds == (
            row.tile_west,
            row.tile_south,
            row.tile_west + 10,
            row.tile_south + 10,
        )


@pytest.mark.parametrize("name", ["s20w80", "S20W080", "s20w080\n", "xs20w080"])
def test_rejects_malformed_tile_id(spark, name):
    with pytest.raises(PySparkException, match="malformed tile id"):
        evaluate(
            spark, "tile_id STRING", [(name,)], tiles.tile_bounds(size=F.lit(10)).west
        )


@pytest.mark.parametrize("size", [0, -10, 7])
def test_tile_size_must_be_positive_divisor_of_180(spark, size):
    with pytest.raises(PySparkException, match="positive divisor of 180"):
        evaluate(spark, "tile_size_deg INT", [(size,)], tiles.checked_tile_size())


def test_longitudes_wrap_and_in_range_values_are_preserved_exactly(spark):
    lons = [(0,), (180,), (282.5,), (359.75,), (0.1,), (-179.9,)]
    assert evaluate(spark, "lon DOUBLE", lons, geo.wrap_longitude()) == [
        0,
        -180,
        -77.5,
        -0.25,
        0.1,
        -179.9,
    ]


def test_nearest_on_axis_breaks_ties_toward_larger_value(spark):
    cases = [([2, 1, 0], target) for target in (0.5, 1, 1.4, -50, 50)] + [([7], 0)]
    nearest = evaluate(
        spark,
        "axis ARRAY<DOUBLE>, target DOUBLE",
        cases,
        geo.nearest_on_axis("axis", "target"),
    )
    assert nearest == [1, 1, 1, 0, 2, 7]


def test_configured_nodata_overrides_tag_and_is_compared_as_float(spark):
    pixels = [
        (-99, -99, -1),
        (-1, -99, -1),
        (NAN, None, None),
        (-1, None, -1),
        (-0.1, -0.1, None),
        (3, None, NAN),
    ]
    masked = values.mask_nodata("val", values.choose_sentinel())
    schema = "val FLOAT, nodata DOUBLE, nodata_tag DOUBLE"
    assert evaluate(spark, schema, pixels, masked) == [None, -1, None, None, None, 3]


def test_day_range_is_empty_for_reversed_or_null_bounds(spark):
    ranges = [(day(1), day(3)), (day(3), day(1)), (None, day(1))]
    assert evaluate(spark, "a DATE, b DATE", ranges, day_lists.day_range("a", "b")) == [
        days(1, 2, 3),
        [],
        [],
    ]


def test_runs_excluding_covers_range_minus_excluded_days(spark):
    exclusion_cases = [
        [n for n in range(8) if bitmask >> n & 1] for bitmask in range(256)
    ]
    excluded_df = make_df(
        spark,
        "removed ARRAY<DATE>",
        [(days(*excluded_days),) for excluded_days in exclusion_cases],
    )
    runs_df = excluded_df.select(
        day_lists.runs_excluding("removed", F.lit(day(2)), F.lit(day(6))).alias("runs")
    )
    remaining_df = runs_df.select(
        "runs",
        day_lists.runs_to_days("runs").alias("days"),
        day_lists.count_days("runs").alias("n"),
    )
    for excluded_days, row in zip(
        exclusion_cases,
        remaining_df.withColumn("again", day_lists.day_runs("days")).collect(),
    ):
        assert row.days == days(*(n for n in range(2, 7) if n not in excluded_days))
        assert (row.n, row.again) == (len(row.days), row.runs)


def test_describe_runs_truncates_after_three_runs(spark):
    description_expr = day_lists.describe_runs(day_lists.day_runs("days"))
    descriptions = evaluate(
        spark,
        "days ARRAY<DATE>",
        [([],), (days(1, 2, 4),), (days(1, 3, 5, 7),)],
        description_expr,
    )
    assert descriptions == [
        None,
        "2024-01-01 → 2024-01-02, 2024-01-04",
        "2024-01-01, 2024-01-03, 2024-01-05…",
    ]


def test_source_urls(spark):
    source_kinds = ["daily_files", "analysis", "reforecast", "queue"]
    settings = [
        (kind, "f/{year}/{year}.{month:02d}.{day:02d}", "b", "wind", date(2024, 3, 7))
        for kind in source_kinds
    ]
    schema = "source_kind STRING, url_template STRING, base_url STRING, source_file STRING, obs_date DATE"
    urls = evaluate(spark, schema, settings, keys.source_url())
    assert urls == [
        "f/2024/2024.03.07",
        "b/2024/202403/wind.gdas.202403.grib2",
        "b/2024/wind.gdas.202403.grb2",
        None,
    ]
