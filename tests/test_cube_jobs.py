"""Tests for cube load jobs: stored output and behaviour on reruns and interruptions."""

import gzip
from dataclasses import replace

import numpy as np
import pytest

from isohyet import CubeStore, RunRequest
from isohyet.jobs.ingest import ingest
from isohyet.sources.cube_store import LEDGER
from tests import files
from tests.builders import (
    NAN,
    dataset,
    day,
    days,
    fetch,
    hour,
    read_table,
    collect_sorted_rows,
    scene,
)

FIRST_WEEK_REQUEST = RunRequest(day(7), "drizzle", from_start=True)

QUEUE_CELLS = [
    *[
        (day(1), 0.25, -0.25, 2),
        (day(1), 0.25, 0, 0),
        (day(1), 0.5, -0.25, 5),
        (day(1), 0.5, 0, 3),
    ],
    *[
        (day(2), 0.25, -0.25, 30),
        (day(2), 0.25, 0, 40),
        (day(2), 0.5, -0.25, None),
        (day(2), 0.5, 0, 20),
    ],
]


def collect_ledger_days(store):
    return collect_sorted_rows(store.ledgers(), "written_days", "missing_days")


def test_ingests_latest_valid_geotiff_and_quarantines_corrupt_files(
    spark, tables, tmp_path
):
    wide_tiff = files.tiff(
        [[9, 1, -9], [9, NAN, 4]], west=-0.5, order=">", deflate=True, nodata=-9
    )
    valid_payloads = [gzip.compress(files.tiff([[0, 0]])), gzip.compress(wide_tiff)]
    # Deliberately corrupted payloads.
    corrupt_payloads = [
        gzip.compress(wide_tiff[:-3]),
        gzip.compress(wide_tiff)[:-9],
        b"",
    ]
    fetch_log = [
        fetch(n, (2, 3), payload=payload, finished_at=hour(0))
        for n, payload in enumerate(valid_payloads + corrupt_payloads)
    ]
    data = tables(
        datasets=[dataset({"var_name": "rain", "gzipped": True})],
        scenes=[scene()],
        granule_fetches=fetch_log * 2,
    )
    store = CubeStore(spark, tmp_path)
    expected = [
        (0.25, 0.25, None),
        (0.25, 0.75, 4),
        (0.75, 0.25, 1),
        (0.75, 0.75, None),
    ]
    for _ in range(2):
        ingest(
            store,
            data.granule_fetches,
            data.datasets,
            data.scenes,
            "daily_files",
            day(7),
        )
        cells = collect_sorted_rows(
            store.cells(), "obs_date", "origin_id", "lat", "lon", "val"
        )
        assert cells == [(day(2), 1, *cell) for cell in expected]
    assert collect_sorted_rows(
        store.quarantine(), "origin_id", "reason IS NOT NULL"
    ) == [(2, True), (3, True), (4, True)]
    assert collect_sorted_rows(store.grids(), "lats", "lons") == [
        ([0.75, 0.25], [0.25, 0.75])
    ]


def make_queue_tables():
    wrapped_lon_netcdf = files.netcdf(
        days(1, 2, 9),
        [0.25, 0.5],
        [0, 180, 359.75],
        np.arange(18),
        names=("valid_time", "y", "x"),
    )
    revised_netcdf = files.netcdf(days(2), [0.5, 0.25], [-0.25, 0], [NAN, 20, 30, 40])
    fetch_log = [
        fetch(
            1,
            (1, 2, 3),
            payload=files.make_zip(
                {"notes.txt": b"", "a.nc": wrapped_lon_netcdf, "b.nc": b""}
            ),
        ),
        fetch(2, (2,), payload=revised_netcdf),
        # Deliberately truncated payload.
        fetch(3, (2, 4), payload=revised_netcdf[:-2]),
        fetch(4, (5,), 404),
    ]
    dataset_config = dataset(source_kind="queue", nodata=0)
    return {
        "datasets": [dataset_config],
        "scenes": [scene(box=(-0.2, 0, 0.125, 1))],
        "granule_fetches": fetch_log,
    }
