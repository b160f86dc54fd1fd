"""Tests for downloads, staging, user-defined sources and shared documents. Origins are local files or stubs."""

import gzip
import hashlib
import json
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark import TaskContext
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isohyet import CubeStore, RunRequest, TileArchive, sync_tiles
from isohyet.jobs.feeds import AdapterFeed
from isohyet.jobs.scans import scan_requests
from isohyet.queries import audits
from isohyet.queries.deliveries import stage_downloads
from isohyet.sources import adapters, documents
from isohyet.sources.download import RetryPolicy, download
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.workspace import ScratchFolder
from tests import files
from tests.builders import (
    dataset,
    day,
    days,
    fetch,
    make_df,
    grid,
    ledger,
    collect_sorted_rows,
    scene,
)

MANIFEST_SCHEMA = (
    "url STRING, object_key STRING, is_serial BOOLEAN, request_json STRING"
)


def read_files(folder):
    return {
        file.name: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }


def test_download_is_cached_and_not_refetched(spark, tmp_path):
    (tmp_path / "origin").write_bytes(b"made up")
    manifest_rows = [
        ((tmp_path / name).as_uri(), f"x/{name}.gz", False)
        for name in ("origin", "absent")
    ]
    outcomes_df = download(
        make_df(spark, MANIFEST_SCHEMA, manifest_rows),
        ObjectFolder(spark, tmp_path / "kept"),
    )
    assert collect_sorted_rows(outcomes_df, "outcome", "n_attempts", "n_bytes") == [
        ("missing", 1, None),
        ("ok", 1, 7),
    ]
    assert collect_sorted_rows(outcomes_df, "outcome", "n_attempts", "n_bytes") == [
        ("missing", 1, None),
        ("ok", 0, 7),
    ]
    assert read_files(tmp_path / "kept") == {"origin.gz": b"made up"}


def test_retries_only_transient_failures_and_discards_partial_files(spark, tmp_path):
    requested_urls = []

    def fake_fetch(url, request_json):
        requested_urls.append(url)
        if url.isdigit():
            raise HTTPError(url, int(url), "made up", None, None)
        yield b"first half, "
        if url == "cut" or requested_urls.count(url) < 2:
            raise ConnectionResetError
        yield b"second half"

    expected = [
        ("403", "error", 1),
        ("429", "error", 3),
        ("503", "error", 3),
        ("cut", "error", 3),
        ("flaky", "ok", 2),
    ]
    manifest_df = make_df(
        spark, MANIFEST_SCHEMA, [(name, name, False) for name, _, _ in expected]
    )
    outcomes_df = download(
        manifest_df,
        ObjectFolder(spark, tmp_path),
        fake_fetch,
        RetryPolicy(attempts=3, first_wait=0),
    )
    assert collect_sorted_rows(outcomes_df, "url", "outcome", "n_attempts") == expected
    assert read_files(tmp_path) == {"flaky": b"first half, second half"}


def test_serial_hosts_get_one_partition_and_other_hosts_one_per_worker(spark, tmp_path):
    hosts = ["queue-a", "queue-b", "web-a", "web-b"] * 30
    manifest_df = make_df(
        spark,
        MANIFEST_SCHEMA,
        [(f"https://{host}/", str(n), "queue" in host) for n, host in enumerate(hosts)],
    )
    outcomes_df = download(
        manifest_df,
        ObjectFolder(spark, tmp_path),
        lambda url, request: [b"x"],
        workers=2,
    )
    url_partitions = collect_sorted_rows(
        outcomes_df.select("url", F.spark_partition_id()).distinct()
    )
    assert [url[8:-1] for url, _ in url_partitions] == [
        "queue-a",
        "queue-b",
        "web-a",
        "web-a",
        "web-b",
        "web-b",
    ]
    assert len({partition_id for _, partition_id in url_partitions}) == min(
        6, max(spark.sparkContext.defaultParallelism, 2)
    )


@pytest.mark.parametrize("key", ["../outside", "/outside", "a//b"])
def test_object_folder_rejects_path_traversal(spark, tmp_path, key):
    with pytest.raises(ValueError, match="plain relative key"):
        ObjectFolder(spark, tmp_path / "inside").put(key, b"x")


def test_object_store_put_uses_single_upload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("isohyet.sources.objects.OBJECT_STORES", ("local",))
    assert ObjectFolder(spark, tmp_path).put("tile.gz", b"made up") == 7
    assert read_files(tmp_path) == {"tile.gz": b"made up"}


def test_staging_classifies_downloads_and_is_idempotent(spark, tables, tmp_path):
    content = b"made up"
    fetches = [
        fetch(0, payload=content),
        fetch(1, payload=gzip.compress(content), var_name="packed"),
        fetch(
            2,
            payload=files.make_zip({"a.txt": b"", "b.nc": content}),
            dataset_id="unknown",
        ),
        fetch(3, payload=content, var_name="packed"),
        fetch(4, payload=files.make_zip({"a.txt": b""})),
        fetch(5, payload=b""),
        fetch(6, status=None, payload=content),
        fetch(7, status=404, payload=content),
        fetch(8),
    ]
    data = tables(
        datasets=[dataset({"var_name": "packed", "gzipped": True})],
        granule_fetches=fetches * 2,
    )
    expected = [(n, "ok", 7, hashlib.sha256(content).hexdigest()) for n in range(3)]
    expected += [
        (n, outcome, None, None)
        for n, outcome in enumerate(["error"] * 4 + ["missing", "not_kept"], 3)
    ]
    mtimes = []
    for _ in range(2):
        assert collect_sorted_rows(stage_downloads(spark, data, tmp_path)) == expected
        mtimes.append(
            {file: file.stat().st_mtime_ns for file in tmp_path.glob("files/*/*")}
        )
    assert read_files(tmp_path / "files") == dict.fromkeys("012", content)
    assert mtimes[0] == mtimes[1]


@pytest.fixture
def monthly_source(monkeypatch, tmp_path):
    """Register a source that yields January's last two requested days, fails mid-fetch for February and lacks March."""
    call_log = tmp_path / "calls"

    class MonthlySource(adapters.Source):
        period, serial = "month", True

        def fetch(self, granule):
            with call_log.open("a") as file:
                print(granule.key, *granule.bounds, file=file)
            if granule.days[0].month == 3:
                raise FileNotFoundError
            for value in (0, granule.days[0].month):
                yield from (
                    adapters.Sheet(obs_date, np.full((1, 2), value), 0, 1, 1)
                    for obs_date in granule.days[-2:]
                )
            if granule.days[0].month == 2:
                raise KeyError("made up")

    monkeypatch.setattr(adapters, "REGISTERED", dict(adapters.REGISTERED))
    adapters.register("monthly", MonthlySource())
    return call_log


def test_scan_requests_reads_directly_from_registered_source(
    spark, tables, monthly_source
):
    def read_cells(*run_days):
        defaults = {"dataset_id": "drizzle", "scene_names": ["vale"]}
        requests = [{"request_id": n, "run_date": day(n), **defaults} for n in run_days]
        data = tables(
            datasets=[dataset()], scenes=[scene(), scene("hill")], run_requests=requests
        )
        with ScratchFolder(spark) as scratch:
            cells_df = scan_requests(
                "monthly", data.run_requests, data.datasets, data.scenes, scratch
            )
            return collect_sorted_rows(cells_df, "scene", "obs_date", "lon", "val")

    assert read_cells(5, 61) == [("vale", day(5), 0.5, 1)]
    with pytest.raises(OSError, match="drizzle:rain:2024-02"):
        read_cells(40)


def test_register_rejects_built_in_source_name():
    with pytest.raises(ValueError, match="built-in"):
        adapters.register("mirror", adapters.WebGeoTiff())


def test_tiles_outside_file_extent_are_marked_empty_and_not_refetched(
    spark, tables, tmp_path
):
    (tmp_path / "01.gz").write_bytes(gzip.compress(files.tiff([[1, 2], [3, 4]])))
    config = dataset(
        {
            "var_name": "rain",
            "url_template": f"{tmp_path.as_uri()}/{{day:02d}}.gz",
            "gzipped": True,
        }
    )
    datasets_df = tables(datasets=[config]).datasets
    request = RunRequest(day(1), "drizzle", bbox=(0, 0, 3, 1))
    archive = TileArchive(spark, tmp_path / "tiles")
    feed = AdapterFeed("web_geotiff", adapters.find("web_geotiff"))
    first_run = sync_tiles(archive, feed, datasets_df, request).summary()
    assert first_run.counts == {
        "uploaded": 1,
        "existing": 0,
        "empty": 2,
        "missing": 0,
        "errors": 0,
    }
    (tmp_path / "01.gz").write_bytes(b"deliberately unreadable, were it fetched again")
    second_run = sync_tiles(archive, feed, datasets_df, request).summary()
    assert second_run.counts == {
        "uploaded": 0,
        "existing": 3,
        "empty": 0,
        "missing": 0,
        "errors": 0,
    }


def test_ledger_export_lists_written_and_missing_days_and_import_rejects_corrupt_json(
    spark, tables, tmp_path
):
    data = tables(datasets=[dataset()], ledgers=[ledger((1, 2))])
    folder = ObjectFolder(spark, tmp_path)
    assert documents.export_ledgers(data.ledgers, data.datasets, folder) == 1
    ledger_path = tmp_path / "drizzle/v1/_ledger/vale/rain.json"
    assert json.loads(ledger_path.read_text()) == {
        "written": ["2024-01-01", "2024-01-02"],
        "missing": [],
    }
    # Truncate the JSON: the import must fail rather than read it as an empty ledger.
    ledger_path.write_text(ledger_path.read_text()[:-9])
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        documents.import_ledgers(data.datasets, folder).collect()


def test_republishing_overwrites_flat_and_nested_catalogs(spark, tables, tmp_path):
    scene_names = ["vale", "hill", "moor"]
    for written_days in ((1,), (1, 3)):
        data = tables(
            datasets=[dataset(), dataset(dataset_id="unused", edition="v2")],
            scenes=[scene(name) for name in scene_names],
            cube_stores=[grid(scene=name) for name in scene_names],
            ledgers=[ledger(written_days, scene=name) for name in scene_names],
        )
        audits.catalog_export(spark, data, day(5), tmp_path)
    catalog = documents.PublishedCatalog(spark, tmp_path)
    assert collect_sorted_rows(catalog.flat(), "n_days", "n_gaps") == [(2, 1)] * 3

    *used, unused = (
        json.loads(text) for (text,) in collect_sorted_rows(catalog.nested())
    )
    written_range = {"first_written": "2024-01-01", "last_written": "2024-01-03"}
    assert [record["scene"]["name"] for record in used] == sorted(scene_names)
    assert (
        all(record.keys() == unused.keys() for record in used)
        and unused["scene"] is None
    )
    assert used[0]["scene"]["variables"] == {
        "rain": {**written_range, "n_days": 2, "n_gaps": 1, "status": "partial"}
    }
    assert {
        "description": "Test rain",
        "source": "daily_files",
        "units": {"rain": "mm"},
    }.items() <= unused.items()
    assert unused["configured_range"] == {"start_date": "2024-01-01", "end_date": None}


def test_run_history_accumulates_runs_and_keeps_latest_summary(spark, tables, tmp_path):
    audits.run_summaries(
        spark, tables(granule_fetches=[fetch(1), fetch(2, run_id=2)]), tmp_path
    )
    updated_data = tables(
        granule_fetches=[fetch(2, run_id=2), fetch(3, status=500, run_id=2)]
    )
    history_df = audits.run_summaries(spark, updated_data, tmp_path)
    assert collect_sorted_rows(history_df, "run_id", "n_granules", "exit_code") == [
        (1, 1, 0),
        (2, 2, 1),
    ]


def test_multipart_granule_is_fetched_in_parallel_and_fails_if_any_part_fails(
    spark, tables
):
    class FakeMultipartSource(adapters.MultipartSource):
        """Test source with 20 files for January, one of 20 missing for February, and none for March."""

        period = "month"

        def parts(self, granule):
            if granule.days[0].month == 3:
                raise FileNotFoundError
            return map(str, range(20))

        def fetch(self, granule):
            if (granule.days[0].month, granule.part) == (2, "7"):
                raise FileNotFoundError("gone")
            values = np.array([[int(granule.part), TaskContext.get().partitionId()]])
            yield adapters.Sheet(granule.days[0], values, 0, 1, 1)

    data = tables(datasets=[dataset()])
    base_df = make_df(
        spark,
        "dataset_id STRING, var_name STRING, obs_date DATE",
        [("drizzle", "rain", day(1))],
    )
    bbox_expr = "struct(0D AS west, 0D AS south, 2D AS east, 1D AS north) AS box"
    dates_expr = "explode(array(obs_date, obs_date + 31, obs_date + 60)) AS obs_date"
    with ScratchFolder(spark) as scratch:
        requests_df = base_df.selectExpr(
            "dataset_id", "var_name", bbox_expr, dates_expr
        )
        scan = adapters.scan(
            FakeMultipartSource(), requests_df, data.datasets, scratch, workers=4
        )
        outcomes = [
            row[1:]
            for row in collect_sorted_rows(scan.granules, "key", "outcome", "message")
        ]
        parts, partition_ids, raster_ids = zip(
            *collect_sorted_rows(scan.rasters, "pixels[0]", "pixels[1]", "raster_id")
        )
    assert outcomes == [
        ("ok", None),
        ("error", "FileNotFoundError: gone"),
        ("missing", None),
    ]
    assert (parts, len(set(partition_ids)), len(set(raster_ids))) == (
        tuple(range(20)),
        4,
        20,
    )
