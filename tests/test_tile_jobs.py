"""Tests for tile sync jobs: archive contents, reruns and recovery from interruptions."""

import json
from dataclasses import replace

import numpy as np
import pytest

from isohyet import RunRequest, TileArchive, sync_tiles
from isohyet.jobs.feeds import QueueFeed, RasterFeed
from isohyet.operators import tiling
from isohyet.operators.archive import merge_markers, get_tile_states
from isohyet.operators.rasters import standardize
from isohyet.queries import tiles
from isohyet.sources import geotiff
from isohyet.sources.payloads import read_netcdf
from isohyet.sources.results import read_result
from isohyet.sources.tile_archive import LISTING
from tests import files
from tests.builders import (
    NAN,
    dataset,
    day,
    days,
    fetch,
    make_forecast,
    hourly,
    make_raster,
    collect_sorted_rows,
    make_archive_object,
    scene,
    tile_key,
)

TWO_DAY_REQUEST = RunRequest(day(2), "drizzle", from_start=True)
EMPTY_MARKER_KEY = "drizzle/v1/_empty/rain/20240101.json"


def key(tile_id: str) -> str:
    return f"drizzle/v1/rain/{tile_id}/drizzle_rain_20240101_{tile_id}.tif"


def strip(raster_id, pixels):
    """Build a single-row raster of half-degree pixels extending east from longitude 0.5."""
    return make_raster(
        raster_id, 1, pixels, west=0.5, n_rows=1, n_cols=len(pixels), nodata_tag=-9
    )


@pytest.fixture
def publish(spark, tables, tmp_path):
    def run_sync(*rasters, request=TWO_DAY_REQUEST, listing=()):
        data = tables(
            datasets=[dataset()],
            day_rasters=list(rasters),
            archive_objects=list(listing),
        )
        archive = TileArchive(spark, tmp_path, data.archive_objects)
        return sync_tiles(archive, RasterFeed(data.day_rasters), data.datasets, request)

    return run_sync


def test_interrupted_sync_resumes_and_rerun_uploads_nothing(
    publish, stop_before, tmp_path
):
    rasters = strip(1, [7, -9, -9, 8]), make_raster(2, 1, None, west=9)
    listing = make_archive_object(key("n00e002")), make_archive_object(
        EMPTY_MARKER_KEY, '["n50e050"]'
    )
    with stop_before(LISTING):
        publish(*rasters, listing=listing)
    summary = publish(*rasters, listing=listing).summary()
    assert summary.counts == {
        "uploaded": 1,
        "existing": 1,
        "empty": 1,
        "missing": 1,
        "errors": 1,
    }
    assert (summary.messages, summary.exit_code) == (
        ["drizzle:rain:2024-01-01: raster 2 is broken"],
        1,
    )

    objects_dir = tmp_path / "objects"
    assert {
        str(file.relative_to(objects_dir))
        for file in objects_dir.rglob("*")
        if file.is_file()
    } == {key("n00e000"), EMPTY_MARKER_KEY}
    assert json.loads((objects_dir / EMPTY_MARKER_KEY).read_text()) == [
        "n00e001",
        "n50e050",
    ]
    content = (objects_dir / key("n00e000")).read_bytes()
    image = geotiff.decode(content)
    assert (image.values.tolist(), *image[1:]) == (
        [[-9, 7], [-9, -9]],
        0,
        1,
        0.5,
        0.5,
        -9,
    )
    tags = {
        "dataset": "drizzle",
        "edition": "v1",
        "variable": "rain",
        "date": day(1),
        "tile": "n00e000",
        "units": "mm",
    }
    for name, value in tags.items():
        assert f'<Item name="{name}">{value}</Item>'.encode() in content

    rerun_summary = publish(*rasters, listing=listing).summary()
    assert rerun_summary.counts == {
        "uploaded": 0,
        "existing": 3,
        "empty": 0,
        "missing": 1,
        "errors": 1,
    }


def test_overwrite_leaves_no_stale_tiles_or_markers(publish, tables, tmp_path):
    publish(strip(1, [7, -9]))
    archive = publish(
        strip(1, [7, -9]),
        strip(2, [-9, 8]),
        request=replace(TWO_DAY_REQUEST, overwrite=True),
    ).archive
    datasets = tables(datasets=[dataset()]).datasets
    assert collect_sorted_rows(
        merge_markers(archive.listing(), datasets), "tile_ids", "stale_ids"
    ) == [(["n00e000"], [])]
    assert (
        geotiff.decode((tmp_path / "objects" / key("n00e000")).read_bytes()).values
        == -9
    ).all()
    for run_maintenance in (archive.compact, lambda: archive.relist(datasets)):
        run_maintenance()
        states = collect_sorted_rows(
            get_tile_states(archive.listing(), datasets), "tile_id", "state"
        )
        assert states == [("n00e000", "empty"), ("n00e001", "published")]
    assert collect_sorted_rows(archive.cuts(), "tile_id", "raster_id") == [
        ("n00e000", 2),
        ("n00e001", 2),
    ]


def test_bbox_tiles_round_trip_to_source_raster(publish, tables):
    raster = make_raster(
        1, 1, list(range(24)), west=-1.5, north=1, n_rows=4, n_cols=6, nodata_tag=-9
    )
    archive = publish(
        raster, request=replace(TWO_DAY_REQUEST, bbox=(-5, -5, 0.1, 5))
    ).archive
    data = tables(datasets=[dataset()], day_rasters=[raster])
    reassembled_df = standardize(archive.rasters(data.datasets), data.datasets).dropna()
    original_df = standardize(data.day_rasters, data.datasets).where("lon < 1")
    assert collect_sorted_rows(
        reassembled_df, "lat", "lon", "val"
    ) == collect_sorted_rows(original_df, "lat", "lon", "val")


def test_forecast_cells_snap_to_nearest_pixel_and_collisions_keep_northernmost(
    spark, tables
):
    dataset_config = dataset(
        {"var_name": "rain", "source_file": "wet", "file_field": "fall"},
        source_kind="analysis",
    )
    rows = [
        make_forecast(0, 0, 2, 0.3, 0.5),
        make_forecast(6, 0, 4, 0.3, 0.5),
        make_forecast(0, 0, 50, 0.2, 0.5),
        make_forecast(0, 1, 60),
    ]
    rows += [
        make_forecast(0, 0, 70, 0.3, 0.55),
        make_forecast(0, 0, 5, 0.7, 359.9),
        make_forecast(0, 0, NAN, 5.5, 0.5),
    ]
    data = tables(datasets=[dataset_config], forecast_fields=rows * 2)
    published_df = tiles.sync_tiles_from_forecasts(
        spark, data, pixel_sizes={"drizzle": 0.25}
    )
    assert [row[3:] for row in collect_sorted_rows(published_df)] == [
        ("n00e000", "uploaded", 2, 8, -0.125, 0.125, 0.625, 0.875),
        ("n00w001", "uploaded", 1, 5, -0.125, 0.625, 0.125, 0.875),
        ("n05e000", "empty", *[None] * 6),
    ]


def test_queue_sync_merges_responses_and_distinguishes_errors_from_missing_data(
    spark, tables, tmp_path
):
    wide_payload = files.netcdf(
        days(1, 2, 7), [0.5], [0.5, 0.75, 1.5], [1, 2, 30, NAN, NAN, 40, 7, 7, 7]
    )
    fetch_log = [
        fetch(1, (1, 2, 3, 7), payload=wide_payload),
        fetch(2, (1,), payload=files.netcdf(days(1), [0.5], [0.25, 0.5], [10, NAN])),
        fetch(3, (1, 5), 503),
        fetch(4, (4,), 404),
        fetch(5, (6,), payload=files.netcdf(days(6), [0.4], [0.5], [1])),
        fetch(6, (8,)),
        fetch(7, (1,), 404, scene="hill"),
    ]
    scenes = [scene(box=(0, 0, 0.5, 1)), scene("hill", (1, 0, 2, 1))]
    data = tables(
        datasets=[dataset(source_kind="queue")],
        scenes=scenes,
        granule_fetches=fetch_log * 2,
        archive_objects=[make_archive_object(tile_key(7))],
    )
    other_outcomes = zip(
        days(2, 3, 4, 5, 6, 7),
        ("empty", "missing", "missing", "error", "error", "existing"),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            tiles.sync_tiles_from_queue(spark, data, out_dir=tmp_path)
        )
    ] == [
        (day(1), "n00e000", "uploaded", 2, 12),
        (day(1), "n00e001", "missing", None, None),
        *((date, "n00e000", outcome, None, None) for date, outcome in other_outcomes),
    ]
    tiles.sync_tiles_from_queue(spark, data, out_dir=tmp_path)
    archive = TileArchive(spark, tmp_path)
    counts = collect_sorted_rows(
        archive.runs(),
        "batch",
        "n_uploaded",
        "n_existing",
        "n_empty",
        "n_missing",
        "n_errors",
    )
    assert counts == [(1, 1, 1, 1, 3, 2), (2, 0, 3, 0, 3, 2)]
    assert collect_sorted_rows(archive.quarantine(), "raster_id") == [(3,), (5,)]


def test_queue_rerun_does_not_decode_already_processed_payloads(
    spark, tables, tmp_path
):
    call_log_path = tmp_path / "calls"

    def read_netcdf_spy(content, requested_days, nodata):
        with call_log_path.open("a") as file:
            print(*requested_days, file=file)
        return read_netcdf(content, requested_days, nodata)

    for last_day_num in (1, 2):
        fetch_log = [
            fetch(n, (n,), payload=files.netcdf(days(n), [0.5], [0.5], [n]))
            for n in range(1, last_day_num + 1)
        ]
        data = tables(
            datasets=[dataset(source_kind="queue")],
            scenes=[scene()],
            granule_fetches=fetch_log,
        )
        feed = QueueFeed(data.granule_fetches, data.scenes, read_netcdf_spy)
        counts = (
            sync_tiles(
                TileArchive(spark, tmp_path), feed, data.datasets, TWO_DAY_REQUEST
            )
            .summary()
            .counts
        )
        assert (counts["uploaded"], counts["existing"]) == (1, last_day_num - 1)
    assert call_log_path.read_text().split() == ["2024-01-01", "2024-01-02"]


def test_clipped_rerun_does_not_rebuild_tiles(spark, tables, tmp_path, monkeypatch):
    dataset_config = dataset({"var_name": "rain", "daily_field": "fall"})
    data = tables(
        datasets=[dataset_config], mirror_fields=[hourly(0, 1, cadence="daily")]
    )
    cell_counts = []

    def cut_clipped_spy(cells, px_deg, cut_clipped=tiling.cut_clipped):
        cell_counts.append(cells.count())
        return cut_clipped(cells, px_deg)

    monkeypatch.setattr(tiling, "cut_clipped", cut_clipped_spy)
    for _ in range(2):
        tiles.sync_tiles_clipped(spark, data, out_dir=tmp_path)
    assert cell_counts == [1, 0]


def test_merged_markers_are_written_unless_empty(spark, tables, tmp_path):
    markers = [
        make_archive_object(EMPTY_MARKER_KEY, '["b"]'),
        make_archive_object(EMPTY_MARKER_KEY, '["a", "b"]'),
        make_archive_object(EMPTY_MARKER_KEY.replace("0101", "0102"), "[]"),
    ]
    tiles.merge_empty_markers(
        spark, tables(datasets=[dataset()], archive_objects=markers), tmp_path
    )
    assert [
        json.loads(file.read_text()) for file in tmp_path.glob("objects/**/*.json")
    ] == [["a", "b"]]


def test_archive_scan_reports_malformed_tile_keys(spark, tables, tmp_path):
    malformed_keys = [key("n00e000").replace("0101", "0230"), key("n0e0")]
    data = tables(
        datasets=[dataset()],
        archive_objects=[
            make_archive_object(object_key)
            for object_key in (key("n00e000"), EMPTY_MARKER_KEY, *malformed_keys)
        ],
    )
    assert tiles.scan_tile_archive(spark, data, tmp_path).count() == 1
    assert collect_sorted_rows(read_result(spark, "malformed_keys", tmp_path)) == [
        (object_key,) for object_key in malformed_keys
    ]
