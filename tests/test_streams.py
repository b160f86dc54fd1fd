"""Tests for streaming restarts and replays. Full-table results are compared against SQL elsewhere."""

import pytest

from isohyet import CubeStore, TileArchive, schemas
from isohyet.analytics.sites import threshold_alerts
from isohyet.operators.archive import settled_tiles
from isohyet.queries import streams
from isohyet.sources.batches import BatchLog
from isohyet.sources.cube_store import LEDGER
from isohyet.sources.workspace import session_settings
from isohyet.streaming.fetches import HEALTH, SourceHealthJob
from isohyet.streaming.hourly import DailyAggregationJob
from isohyet.streaming.landing import read_landing
from isohyet.streaming.rasters import CubeUpdateJob, TilePublishingJob, TriggerAlertJob
from tests.builders import (
    NAN,
    dataset,
    day,
    days,
    fetch,
    make_df,
    grid,
    hour,
    hourly,
    make_raster,
    collect_sorted_rows,
    scene,
    make_site,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that lands rows as one file and runs the job from its checkpoint until it has caught up."""

    def write_and_process(job, schema, rows):
        make_df(spark, schema, rows).coalesce(1).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        query = job.start(
            read_landing(spark, tmp_path / "landing", schema), tmp_path / "progress"
        )
        query.awaitTermination()
        return query

    return write_and_process


def test_cube_update_keeps_latest_valid_raster_after_crash_and_late_data(
    tables, tmp_path, land, stop_before
):
    data = tables(datasets=[dataset()], scenes=[scene()], cube_stores=[grid()])
    store = CubeStore.over(data, tmp_path / "store")
    job = CubeUpdateJob(store, data.datasets, data.scenes)
    with stop_before(LEDGER):
        land(job, schemas.DAY_RASTERS, [make_raster(5, 1)])
    assert store.cells().isEmpty()

    late_rasters = [
        make_raster(5, 1),
        make_raster(4, 1),
        make_raster(6, 1, None),
        make_raster(7, 1, west=0.25),
        make_raster(1, -400),
    ]
    land(job, schemas.DAY_RASTERS, late_rasters)
    assert collect_sorted_rows(
        store.cells().groupBy("obs_date", "origin_id").count()
    ) == [(day(-400), 1, 4), (day(1), 5, 4)]
    assert store.slices().count() == 2
    assert collect_sorted_rows(store.ledgers(), "written_days") == [(days(-400, 1),)]
    assert collect_sorted_rows(store.grids(), "axis_start") == [(day(-400),)]
    assert collect_sorted_rows(store.quarantine(), "origin_id", "reason") == [
        (6, "broken"),
        (7, "off_grid"),
    ]


def test_cube_update_ignores_stale_raster_after_compaction(tables, tmp_path, land):
    data = tables(datasets=[dataset()], scenes=[scene()], cube_stores=[grid()])
    store = CubeStore.over(data, tmp_path / "store")
    land(
        CubeUpdateJob(store, data.datasets, data.scenes, compact_after=1),
        schemas.DAY_RASTERS,
        [make_raster(5, 1)],
    )
    assert store.blocks().count() == 1
    stale_and_new_rasters = [make_raster(4, 1), make_raster(6, 2)]
    land(
        CubeUpdateJob(store, data.datasets, data.scenes, compact_after=2),
        schemas.DAY_RASTERS,
        stale_and_new_rasters,
    )
    assert collect_sorted_rows(store.loaded(), "origin_id") == [(6,)]
    current_df = store.cells(store.blocks(), store.loaded())
    assert collect_sorted_rows(current_df.groupBy("obs_date", "origin_id").count()) == [
        (day(1), 5, 4),
        (day(2), 6, 4),
    ]


def test_revision_swaps_published_and_empty_tiles_and_replay_is_idempotent(
    spark, tables, tmp_path, land
):
    datasets = tables(datasets=[dataset()]).datasets
    archive = TileArchive(spark, tmp_path / "archive")
    original, revised = (
        make_raster(n, 1, pixels, px_deg=1, n_rows=1)
        for n, pixels in enumerate([[1, NAN], [NAN, 2]])
    )
    for batch in ([original], [revised, make_raster(9, 1, None)], [original, revised]):
        land(TilePublishingJob(archive, datasets), schemas.DAY_RASTERS, batch)
    tile_states = collect_sorted_rows(
        settled_tiles(archive.listing(), datasets), "tile_id", "archived"
    )
    assert tile_states == [("n00e000", False), ("n00e001", True)]
    assert archive.cuts().count() == 4
    assert collect_sorted_rows(archive.quarantine(), "raster_id") == [(9,)]


def test_complete_day_is_emitted_once_and_removed_from_state(
    spark, tables, tmp_path, land
):
    dataset_config = dataset(
        {"var_name": "rain", "hourly_field": "fall", "hourly_statistic": "sum"}
    )
    job = DailyAggregationJob(
        BatchLog(spark, tmp_path / "tables"), tables(datasets=[dataset_config]).datasets
    )
    land(job, schemas.MIRROR_FIELDS, [hourly(h, h) for h in range(2, 26)] * 2)
    assert job.values().isEmpty()
    for hours in ([1], range(1, 25), [7]):
        land(job, schemas.MIRROR_FIELDS, [hourly(h, h) for h in hours])
        assert collect_sorted_rows(job.values(), "obs_date", "val") == [(day(1), 300)]
        assert collect_sorted_rows(
            job.open_days(tmp_path / "progress"), "obs_date", "n_hours"
        ) == [(day(2), 1)]


def test_state_evicts_complete_months_and_does_not_rewrite_unchanged_months(
    spark, tables, tmp_path, land
):
    dataset_config = dataset(
        {"var_name": "rain", "hourly_field": "fall", "hourly_statistic": "max"}
    )
    job = DailyAggregationJob(
        BatchLog(spark, tmp_path / "tables"), tables(datasets=[dataset_config]).datasets
    )
    january_hours = range(744)
    for hours, expected_total, expected_updated in (
        ([5, 800], 2, 2),
        ([1500], 3, 1),
        (january_hours, 2, 0),
        (january_hours, 2, 0),
    ):
        (state_metrics,) = land(
            job, schemas.MIRROR_FIELDS, [hourly(h, h) for h in hours]
        ).lastProgress["stateOperators"]
        assert (state_metrics["numRowsTotal"], state_metrics["numRowsUpdated"]) == (
            expected_total,
            expected_updated,
        )
    assert collect_sorted_rows(job.values(), "obs_date", "val") == [
        (day(n), 24 * n - 1) for n in range(1, 32)
    ]


@pytest.mark.parametrize("kind", ["cubes", "tiles", "alerts", "daily"])
def test_restarted_stream_does_not_read_other_day_partitions(
    spark, tables, tmp_path, land, kind
):
    dataset_config = dataset(
        {"var_name": "rain", "hourly_field": "fall", "hourly_statistic": "max"}
    )
    data = tables(
        datasets=[dataset_config],
        scenes=[scene()],
        cube_stores=[grid()],
        sites=[make_site(1, 0.5, 0.5, threshold=0)],
    )
    root = tmp_path / "tables"
    for day_num in (1, 2):
        job = {
            "cubes": CubeUpdateJob(
                CubeStore.over(data, root), data.datasets, data.scenes
            ),
            "tiles": TilePublishingJob(TileArchive(spark, tmp_path), data.datasets),
            "alerts": TriggerAlertJob(BatchLog(spark, root), data.datasets, data.sites),
            "daily": DailyAggregationJob(BatchLog(spark, root), data.datasets),
        }[kind]
        # Corrupt the output of earlier batches so that any attempt to read it fails.
        for file in root.rglob("*.parquet"):
            file.write_bytes(b"damaged")
        if kind == "daily":
            land(
                job,
                schemas.MIRROR_FIELDS,
                [hourly(24 * day_num - h, 1) for h in range(1, 25)],
            )
        else:
            land(
                job,
                schemas.DAY_RASTERS,
                [
                    make_raster(day_num, day_num),
                    make_raster(-day_num, day_num, [NAN] * 4, west=5),
                ],
            )
        assert list(
            root.glob(f"*/since=0/day={day(day_num)}/batch={day_num}/*.parquet")
        )


def test_alerts_for_one_global_raster_are_spread_across_partitions(spark, tables):
    global_raster = make_raster(
        1, 1, list(range(360 * 720)), west=-180, north=90, n_rows=360, n_cols=720
    )
    sites = [
        make_site(n, n % 180 - 90, 7 * n % 360 - 180, threshold=-1) for n in range(500)
    ]
    data = tables(datasets=[dataset()], sites=sites, day_rasters=[global_raster])
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, large_table_conf):
        alerts_df = threshold_alerts(data.day_rasters, data.datasets, data.sites)
        alerts = collect_sorted_rows(
            alerts_df, "site_id", "val", "spark_partition_id()"
        )
    expected = [
        (row["site_id"], (2 * (90 - row["lat"]) - 1) * 720 + 2 * (row["lon"] + 180))
        for row in sites
    ]
    assert [row[:2] for row in alerts] == expected
    assert len({partition_id for _, _, partition_id in alerts}) >= 5


def test_alert_is_emitted_once_per_site_and_raster(spark, tables, tmp_path, land):
    sites = [
        make_site(1, 0.5, 0.5, threshold=1),
        make_site(2, 0, 0, threshold=3),
        make_site(3, 1, 0, threshold=0),
    ]
    data = tables(datasets=[dataset()], sites=sites)
    job = TriggerAlertJob(
        BatchLog(spark, tmp_path / "tables"), data.datasets, data.sites
    )
    for batch in (
        [make_raster(1, 1)],
        [make_raster(1, 1), make_raster(2, 1, [9, 0, 9, 9])],
    ):
        land(job, schemas.DAY_RASTERS, batch)
    assert collect_sorted_rows(job.alerts(), "site_id", "raster_id", "val") == [
        (1, 1, 2),
        (2, 2, 9),
    ]


def test_fetch_is_counted_once_after_crash_and_late_duplicate(
    spark, tmp_path, land, stop_before
):
    job = SourceHealthJob(BatchLog(spark, tmp_path / "tables"))
    with stop_before(HEALTH):
        land(job, schemas.GRANULE_FETCHES, [fetch(1, payload=b"abc")])
    land(
        job,
        schemas.GRANULE_FETCHES,
        [fetch(1, payload=b"abc"), fetch(2, status=429, finished_at=hour(1))],
    )
    assert collect_sorted_rows(
        job.figures(), "n_answered", "n_failed", "n_throttled", "payload_bytes"
    ) == [(1, 1, 1, 3)]
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()


def test_table_replay_runs_in_multiple_batches_and_resumes_after_interruption(
    spark, small_data, tmp_path, stop_before
):
    with stop_before(LEDGER, after=1):
        streams.stream_ledger_updates(spark, small_data, out_dir=tmp_path)
    resumed_df = streams.stream_ledger_updates(spark, small_data, out_dir=tmp_path)
    assert (
        len(BatchLog(spark, tmp_path / "store").committed())
        == streams.DEFAULT_NUM_BATCHES
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        streams.stream_ledger_updates(spark, small_data, batches=1)
    )
