"""End-to-end fetch and load tests, using recorded or stubbed origins and synthetic files."""

import hashlib
import json
from dataclasses import replace
from itertools import product

import numpy as np

from isohyet import CubeStore, RunRequest, TileArchive
from isohyet.queries import deliveries, tiles
from isohyet.sources import geotiff, grib
from isohyet.sources.cube_store import LEDGER
from isohyet.sources.results import read_result
from isohyet.sources.tile_archive import DOWNLOADS, LISTING
from tests import files
from tests.builders import (
    NAN,
    dataset,
    day,
    days,
    grid,
    hour,
    read_table,
    collect_sorted_rows,
    make_archive_object,
    scene,
)

JANUARY_REQUEST = RunRequest(day(31), from_start=True)
TILE_IDS = ["n00e000", "n00e001"]
WIND = (0, 2, 2, 103, 10)
JET = (0, 2, 2, 100, 25000)


def listed(
    file_id: int,
    start_day: int,
    payload: bytes | None,
    end_day: int | None = None,
    **overrides,
) -> dict:
    url = f"https://files.example/{file_id}"
    metadata = {
        "file_id": file_id,
        "dataset_id": "drizzle",
        "content_name": "rain",
        "url": url,
    }
    bbox = {"west": 0, "south": 0, "east": 2, "north": 1}
    return {
        **metadata,
        "first_day": day(start_day),
        "final_day": day(end_day or start_day),
        **bbox,
        "payload": payload,
        **overrides,
    }


def answers(file_id: int, *statuses: int | str | None) -> list[dict]:
    truncated_response = {"http_status": 200, "cut_after": 9}
    return [
        {
            "file_id": file_id,
            "attempt": attempt,
            **(truncated_response if status == "cut" else {"http_status": status}),
        }
        for attempt, status in enumerate(statuses, 1)
    ]


def make_geotiff(value: float, **options) -> bytes:
    return files.tiff([[value, -9, 5, 5], [NAN, 4, 5, 5]], nodata=-9, **options)


def count_downloads_per_run(root) -> list[int]:
    """Return the sorted counts of downloaded files left on disk by each run."""
    return sorted(
        sum(path.is_file() for path in folder.rglob("*"))
        for folder in root.glob("**/downloads/after-*")
    )


def test_tiles_are_planned_before_fetching_and_rerun_fetches_only_pending_files(
    spark, tables, tmp_path
):
    listing = [
        listed(1, 1, make_geotiff(1)),
        listed(2, 2, make_geotiff(2), east=3),
        listed(3, 3, None, east=1),
    ]
    listing += [
        listed(4, 4, make_geotiff(4)[:-3], east=1),
        listed(5, 5, make_geotiff(0), east=1),
        listed(6, 5, make_geotiff(5), east=1),
    ]
    listing += [
        listed(7, 6, files.tiff([[7]], west=0.25, scale=(0.5, 1)), east=1),
        listed(8, 40, make_geotiff(8)),
    ]
    empty_markers = [
        make_archive_object(
            f"drizzle/v1/_empty/rain/2024010{n + 1}.json", json.dumps(TILE_IDS[n:])
        )
        for n in (0, 1)
    ]
    responses = (
        answers(1, 500) + answers(2, 403, "cut") + answers(6, 503, 503, 503, None)
    )
    data = tables(
        datasets=[dataset()],
        origin_files=listing * 2,
        origin_answers=responses,
        archive_objects=empty_markers,
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            tiles.fetch_and_publish_tiles(spark, data, JANUARY_REQUEST, tmp_path)
        )
    ] == [
        (day(1), "n00e000", "existing", 1, 0, None),
        (day(1), "n00e001", "existing", 1, 0, None),
        (day(2), "n00e000", "uploaded", 2, 3, [2, None, None, 4]),
        (day(2), "n00e001", "existing", 2, 3, None),
        (day(2), "n00e002", "empty", 2, 3, None),
        (day(3), "n00e000", "missing", 3, 1, None),
        (day(4), "n00e000", "error", 4, 1, None),
        (day(5), "n00e000", "error", 6, 4, None),
        (day(6), "n00e000", "uploaded", 7, 1, [7, 0]),
    ]
    (non_square_pixel_file,) = tmp_path.glob("objects/**/*20240106*.tif")
    assert geotiff.decode(non_square_pixel_file.read_bytes())[1:5] == (0.25, 1, 0.5, 1)

    tiles.fetch_and_publish_tiles(spark, data, JANUARY_REQUEST, tmp_path)
    archive = TileArchive(spark, tmp_path)
    counters = ("n_uploaded", "n_existing", "n_empty", "n_missing", "n_errors")
    assert collect_sorted_rows(archive.runs(), *counters, "size(messages)") == [
        (0, 6, 0, 1, 2, 2),
        (2, 3, 1, 1, 2, 2),
    ]
    assert collect_sorted_rows(
        archive.log.read(DOWNLOADS).where("batch = 2"), "file_id"
    ) == [(3,), (4,), (6,)]
    assert count_downloads_per_run(tmp_path) == []


def make_forecast_tables(
    tables, source_kind: str, listing: list[dict], responses: list[dict] = ()
):
    variables = [
        {"var_name": name, "source_file": "wind", "file_field": f"{name}w"}
        for name in "uv"
    ]
    code = dict(
        zip(
            ("discipline", "category", "param_number", "level_type", "level_value"),
            WIND,
        )
    )
    return tables(
        datasets=[dataset(*variables, source_kind=source_kind)],
        scenes=[scene(box=(-0.5, 0, 0.5, 1)), scene("hill", (0.2, 0, 0.3, 1))],
        cube_stores=[grid(lats=[1.0, 0.25], lons=[-0.5, 0.5]), grid(scene="hill")],
        grib_codes=[
            {"dataset_id": "drizzle", "source_file": "wind", "file_field": "uw", **code}
        ],
        origin_files=[{**file, "content_name": "wind"} for file in listing],
        origin_answers=list(responses),
    )


def message(cycle: int, step: int, value: float | None, code: tuple = WIND) -> bytes:
    return files.make_grib(
        {code: [value, 1, 9, None, 1, 9]},
        [0.25, 1],
        [359.5, 0.5, 1.5],
        hour(cycle),
        step,
    )


def test_forecast_tile_rerun_skips_downloads_unless_retry_missing_is_set(
    spark, tables, tmp_path
):
    data = make_forecast_tables(
        tables,
        "analysis",
        [listed(1, 1, message(0, 0, 2) + message(6, 0, 4), 2, west=-1, east=3)],
    )
    request = replace(JANUARY_REQUEST, variables=["u"])
    first_run_df = tiles.fetch_and_publish_forecast_tiles(
        spark, data, request, tmp_path
    )
    assert collect_sorted_rows(
        first_run_df, "tile_id", "outcome", "n_valid", "val_sum"
    ) == [
        ("n00e000", "uploaded", 2, 2),
        ("n00e001", "uploaded", 2, 18),
        ("n00e002", "empty", None, None),
        ("n00w001", "uploaded", 1, 3),
    ]
    for rerun_request in (request, replace(request, retry_missing=True)):
        tiles.fetch_and_publish_forecast_tiles(spark, data, rerun_request, tmp_path)
    archive = TileArchive(spark, tmp_path)
    assert collect_sorted_rows(archive.runs(), "batch", "n_existing", "n_missing") == [
        (1, 0, 1),
        (2, 4, 1),
        (3, 4, 1),
    ]
    assert collect_sorted_rows(archive.log.read(DOWNLOADS), "batch", "n_attempts") == [
        (1, 1),
        (3, 1),
    ]
    assert count_downloads_per_run(tmp_path) == []


def test_tile_is_not_published_if_any_source_file_fails(spark, tables):
    listing = [listed(1, 1, message(0, 0, 2)), listed(2, 1, message(0, 0, 2), west=1.5)]
    data = make_forecast_tables(tables, "analysis", listing, answers(2, 403))
    published_df = tiles.fetch_and_publish_forecast_tiles(
        spark, data, replace(JANUARY_REQUEST, variables=["u"])
    )
    assert collect_sorted_rows(published_df, "tile_id", "outcome") == [
        ("n00e000", "uploaded")
    ]


def test_decoding_with_custom_decoder_reports_failed_files_and_absent_fields(
    spark, tables, tmp_path
):
    code, cycle = WIND, hour(6)

    def decode_text(stream, codes):
        """Decode a test format that contains a single number."""
        value = float(stream.read())
        yield grib.Message(
            code,
            cycle,
            2,
            np.array([0.5]),
            np.array([359.7, 7.0]),
            lambda: [[value, 0]],
        )

    listing = [
        listed(1, 1, b"1"),
        listed(2, 999, b"2"),
        listed(3, 1, b"x"),
        listed(4, 1, None),
        listed(5, 1, b"5"),
    ]
    data = make_forecast_tables(
        tables, "analysis", [*listing, listed(6, 1, b"6", west=0.5)], answers(5, 403)
    )
    decoded_df = deliveries.decode_forecast_files(
        spark, data, out_dir=tmp_path, decoder=decode_text
    )
    assert collect_sorted_rows(decoded_df) == [
        (n, "drizzle", "wind", "uw", hour(6), 2, 0.5, -0.3, n) for n in (1, 2)
    ]
    failures_df, absent_fields_df = (
        read_result(spark, name, tmp_path) for name in ("failures", "absent_fields")
    )
    assert collect_sorted_rows(failures_df, "file_id", "verdict") == [
        (3, "unreadable"),
        (4, "missing"),
        (5, "failed"),
    ]
    assert collect_sorted_rows(absent_fields_df, "file_id", "file_field") == [
        (1, "vw"),
        (2, "vw"),
    ]
    assert count_downloads_per_run(tmp_path) == []


def test_sample_file_downloads_are_atomic(spark, small_data, tmp_path):
    payloads = {
        file["file_id"]: file["payload"]
        for file in read_table(small_data, "origin_files")
    }
    responses = {
        (row["file_id"], row["attempt"]): row
        for row in read_table(small_data, "origin_answers")
    }
    source_kinds = {
        row["dataset_id"]: row["source_kind"]
        for row in read_table(small_data, "datasets")
    }
    listing = read_table(small_data, "origin_files")
    daily_file_ids = {
        file["file_id"]
        for file in listing
        if source_kinds.get(file["dataset_id"]) == "daily_files"
    }

    def get_expected_outcome(file_id: int) -> tuple[str, int]:
        for attempt in range(1, 5 if file_id in daily_file_ids else 8):
            response = responses.get(
                (file_id, attempt), {"http_status": 200, "cut_after": None}
            )
            status = response["http_status"]
            if status == 404 or (status == 200 and payloads[file_id] is None):
                return "missing", attempt
            if status == 200 and response["cut_after"] is None:
                return "ok", attempt
            if file_id not in daily_file_ids and status not in (
                None,
                200,
                408,
                429,
                *range(500, 600),
            ):
                break
        return "error", attempt

    outcomes = deliveries.download_granules(
        spark, small_data, out_dir=tmp_path
    ).collect()
    assert {row.outcome for row in outcomes} == {"ok", "missing", "error"}
    assert all(
        (row.outcome, row.attempts) == get_expected_outcome(row.file_id)
        for row in outcomes
    )
    downloaded = {
        int(file.name): file.read_bytes()
        for file in (tmp_path / "files").rglob("*")
        if file.is_file()
    }
    assert downloaded == {
        row.file_id: payloads[row.file_id] for row in outcomes if row.outcome == "ok"
    }
    sizes_and_checksums = {
        file_id: (len(content), hashlib.sha256(content).hexdigest())
        for file_id, content in downloaded.items()
    }
    assert all(
        (row.n_bytes, row.sha256) == sizes_and_checksums.get(row.file_id, (None, None))
        for row in outcomes
    )
    rerun_df = deliveries.download_granules(spark, small_data, out_dir=tmp_path)
    assert collect_sorted_rows(rerun_df.where("attempts = 0"), "file_id") == [
        (file_id,) for file_id in sorted(downloaded)
    ]


def test_sample_forecast_files_decode_to_plausible_values_or_are_reported_as_failures(
    spark, medium_data, tmp_path
):
    decoded_df = deliveries.decode_forecast_files(spark, medium_data, out_dir=tmp_path)
    in_range_expr = "IF(file_field = 'ta', val BETWEEN 220 AND 330, abs(val) < 40)"
    range_checks_df = (
        decoded_df.dropna().selectExpr("file_field", in_range_expr).distinct()
    )
    assert collect_sorted_rows(range_checks_df) == [
        ("ta", True),
        ("uw", True),
        ("vw", True),
    ]
    assert decoded_df.count() == decoded_df.drop("val").distinct().count()
    failed_file_ids = {
        int(row.object_key.split("/")[1])
        for row in read_result(spark, "failures", tmp_path).collect()
    }
    assert failed_file_ids and not failed_file_ids & {
        row.file_id for row in decoded_df.select("file_id").distinct().collect()
    }
