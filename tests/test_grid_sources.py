"""Tests for loading, tiling and querying a custom source with irregular latitudes and sub-daily timestamps."""

import json
from dataclasses import replace
from datetime import datetime, time
from functools import partial

import numpy as np
import pytest

from isohyet import CubeStore, RequestError, RunRequest, TileArchive, sync_tiles
from isohyet.jobs.feeds import registered_feed
from isohyet.sources import adapters
from isohyet.sources.cube_store import LEDGER
from isohyet.sources.data_source import read_source
from isohyet.sources.gridded import Field, GridSource
from tests.builders import dataset, day, days, collect_sorted_rows, scene

LATS = [0.1, 0.35, 0.9, 40.0]
LONS = [0.5, 10.5, 359.5]
SETTINGS = dataset(
    {"var_name": "rain", "units": "mm"},
    {"var_name": "hail"},
    start_date=day(29),
    nodata=-0.1,
)
SCENES = [
    scene(box=(-0.5, 0.1, 0.5, 1)),
    scene("hill", (10, 39, 11, 41)),
    scene("sea", (2, 2, 3, 3)),
]
REQUEST = RunRequest(day(61), "drizzle", ["rain"], from_start=True, source="radar")


@pytest.fixture
def radar(monkeypatch, tmp_path):
    """Provide a factory that registers a fake source and returns a function to read and clear its fetch log.

    Each value is its hour plus its row index, except in the fixed first row. The source ignores bounding boxes,
    yields only midnight on 31 January, fails partway through the February fetch and has no data for March.
    """
    fetch_log_path = tmp_path / "calls"
    lats = LATS
    lons = LONS

    class Radar(GridSource):
        period = "month"

        def fetch(self, granule):
            with fetch_log_path.open("a") as log:
                print(
                    json.dumps(
                        [
                            granule.key,
                            [obs_date.day for obs_date in granule.days],
                            granule.boxes,
                        ]
                    ),
                    file=log,
                )
            if granule.days[0].month == 3:
                raise FileNotFoundError
            for obs_date in granule.days:
                for hour in range(0, 1 if obs_date.day == 31 else 24, 8):
                    values = np.add.outer(np.arange(4.0) + hour, np.zeros(3))
                    values[0] = np.nan, 0, -0.1
                    yield Field(
                        datetime.combine(obs_date, time(hour)), values, lats, lons
                    )
            if granule.days[0].month == 2:
                raise KeyError("made up")

    def drain_fetch_log() -> list:
        lines = fetch_log_path.read_text().splitlines()
        fetch_log_path.write_text("")
        return sorted(map(json.loads, lines))

    def register(**attributes):
        adapters.register("radar", type("Radar", (Radar,), attributes)())
        fetch_log_path.touch()
        return drain_fetch_log

    monkeypatch.setattr(adapters, "REGISTERED", dict(adapters.REGISTERED))
    return register


def test_source_is_tiled_and_completed_tiles_are_not_refetched(
    spark, tables, tmp_path, radar
):
    drain_fetch_log = radar(px_deg=0.5)
    datasets_df = tables(datasets=[SETTINGS]).datasets
    archive = TileArchive(spark, tmp_path / "tiles")
    request = replace(REQUEST, final_day=day(29), bbox=(0, 0, 2, 1))
    tiles_df = sync_tiles(
        archive, registered_feed("radar"), datasets_df, request
    ).tiles()
    expected = [
        ("n00e000", "uploaded", 1.25, [10, 9, np.nan]),
        ("n00e001", "empty", None, None),
    ]
    np.testing.assert_equal(
        collect_sorted_rows(tiles_df, "tile_id", "outcome", "north", "pixels"), expected
    )
    assert len(drain_fetch_log()) == 1
    assert (
        sync_tiles(archive, registered_feed("radar"), datasets_df, request)
        .summary()
        .counts["existing"]
        == 2
    )
    assert drain_fetch_log() == []
    radar()
    with pytest.raises(RequestError, match="px_deg"):
        sync_tiles(archive, registered_feed("radar"), datasets_df, request)


def test_filters_are_pushed_down_to_source(tables, radar):
    drain_fetch_log = radar()
    datasets_df = tables(datasets=[SETTINGS]).datasets
    read_radar = partial(
        read_source, "radar", adapters.find("radar"), datasets_df, day(61)
    )
    predicate = (
        "var_name = 'hail' AND obs_date IN (DATE '2024-01-30', DATE '2024-03-01')"
    )
    filtered_df = read_radar(f"{predicate} AND lat < 0.9 AND lat >= 0 AND lon = -0.5")
    assert drain_fetch_log() == []
    assert collect_sorted_rows(filtered_df, "hour(valid_time)", "lat", "val") == [
        row
        for hour in (0, 8, 16)
        for row in ((hour, 0.1, None), (hour, 0.35, hour + 1))
    ]
    expected_boxes = [[-0.5, 0, -0.5, 0.9]]
    assert drain_fetch_log() == [
        ["drizzle:hail:2024-01", [30], expected_boxes],
        ["drizzle:hail:2024-03", [1], expected_boxes],
    ]

    january_df = read_radar("obs_date <= '2024-01-31'")
    partition_counts_df = (
        january_df.selectExpr("var_name", "spark_partition_id() AS task")
        .groupBy("var_name", "task")
        .count()
    )
    assert collect_sorted_rows(partition_counts_df) == [
        ("hail", 1, 7 * 12),
        ("rain", 0, 7 * 12),
    ]
    union_df = january_df.where("var_name = 'hail' AND lat > 1").union(
        january_df.where("obs_date = '2024-01-31'")
    )
    assert (
        union_df.count() == 7 * 3 + 2 * 12
        and read_radar("lat > 50 AND lat < 40").count() == 0
    )
    with pytest.raises(Exception, match="made up"):
        read_radar().count()


def test_serial_source_is_read_in_single_partition(tables, radar):
    radar(serial=True)
    samples_df = read_source(
        "radar", adapters.find("radar"), tables(datasets=[SETTINGS]).datasets, day(31)
    )
    assert collect_sorted_rows(
        samples_df.selectExpr("var_name", "spark_partition_id()").distinct()
    ) == [("hail", 0), ("rain", 0)]


def test_rejects_unknown_statistic(radar):
    with pytest.raises(ValueError, match="statistic"):
        radar(statistic="median")
