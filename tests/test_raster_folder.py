"""Tests for reading daily raster folders: synthetic files, and sample files checked against a Python reference."""

import gzip
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from isohyet import Tables
from isohyet.jobs.scans import scan_folder
from isohyet.sources import geotiff, raster_folder
from isohyet.sources.payloads import DailyMaps, read_geotiff
from isohyet.sources.raster_folder import RasterFolder
from isohyet.sources.results import read_result
from tests import files
from tests.builders import NAN, day, make_df, read_table, collect_sorted_rows
from tests.scans import collect_scan_metrics

READS_SCHEMA = """
    dataset_id STRING, var_name STRING, first_day DATE, final_day DATE,
    box STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>, nodata DOUBLE
"""


def write_files(root, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_opens_only_files_in_requested_date_range(spark, tmp_path, monkeypatch):
    tiffs = {n: files.tiff([[n, -9, 5], [NAN, 4, 5]], nodata=-9) for n in range(1, 10)}
    contents = {
        f"{name}/2024/v2.{day(n):%Y.%m.%d}.tif": tiffs[n]
        for n in (1, 2, 8, 9)
        for name in ("rain", "hail")
    }
    # Two valid files with other naming patterns, two deliberately corrupt files, and two without a valid date.
    contents |= {
        "rain/a b+é%20 20240103.tif.gz": gzip.compress(tiffs[3]),
        "rain/x/y/2024-01-04.tif": tiffs[4],
    }
    contents |= {
        "rain/20240105.tif": tiffs[5][:-3],
        "rain/20240106.tif": b"",
        "rain/20240139.tif": b"x",
        "note": b"x",
    }
    decode_inputs, decode = [], raster_folder._decode
    monkeypatch.setattr(
        raster_folder,
        "_decode",
        lambda df, reader: decode_inputs.append(df) or decode(df, reader),
    )

    folder = RasterFolder(spark, write_files(tmp_path / "my maps", contents))
    cells_df, unreadable_df = folder.read(
        ["rain"], day(2), day(7), bounds=(0, 0.5, 0.51, 9)
    )
    assert collect_sorted_rows(cells_df, "obs_date", "lat", "lon", "val") == [
        row
        for n in (2, 3, 4)
        for row in ((day(n), 0.75, 0.25, n), (day(n), 0.75, 0.75, None))
    ]
    assert collect_sorted_rows(unreadable_df, "path", "reason") == [
        ("rain/20240105.tif", "ValueError: TIFF file with too few pixels"),
        ("rain/20240106.tif", "the file is empty"),
    ]
    assert collect_scan_metrics(decode_inputs[0], "content").n_files == 4


def test_counts_reads_per_pixel_across_blocks_with_custom_decoder(
    spark, tmp_path, monkeypatch
):
    def decode_digits(content, asked_days, nodata):
        """Decode a test format: rows of digits, ordered south to north, on unevenly spaced latitudes."""
        values = np.array([list(map(int, line)) for line in content.decode().split()])
        return DailyMaps(
            {asked_days[0]: values},
            np.array([0.5, 1.5, 4.5]),
            np.arange(3) + 0.5,
            1,
            1,
            nodata,
        )

    monkeypatch.setattr(raster_folder, "BLOCK_PIXELS", 2)
    root = write_files(
        tmp_path, {"31-01-2024.txt": b"123 456 789", "01-02-2024.txt": b"not digits"}
    )
    bboxes = [(0, 0, 3, 5)] * 2 + [
        (1, 1, 2.1, 4),
        (-9, 4.9, 0.1, 9),
        (0, 2, 3, 4),
        (1, 0, 1, 5),
    ]
    reads_df = make_df(
        spark,
        READS_SCHEMA,
        [("", "snow", day(20), day(40), bbox, 9) for bbox in bboxes],
    )
    cells_df, unreadable_df = RasterFolder(
        spark, root, "{day}-{month}-{year}.txt", decode_digits, var_name="snow"
    ).scan(reads_df)
    assert [
        row[2:] for row in collect_sorted_rows(cells_df, "lat", "lon", "val", "n_reads")
    ] == list(zip([1, 2, 3, 4, 5, 6, 7, 8, None], [2, 2, 2, 2, 3, 3, 3, 2, 2]))
    assert collect_sorted_rows(unreadable_df, "obs_date") == [(day(32),)]


def test_rejects_layout_without_date(spark):
    with pytest.raises(ValueError, match="layout"):
        RasterFolder(spark, "anywhere", "{var_name}/*.tif")


def test_scan_folder_matches_reference_on_sample_requests(spark, medium_data, tmp_path):
    daily_datasets = [
        row
        for row in read_table(medium_data, "datasets")
        if row["source_kind"] == "daily_files"
    ]
    variables = {
        (row["dataset_id"], var["var_name"]): row | var
        for row in daily_datasets
        for var in row["vars"]
    }
    requests = [row for row in read_table(medium_data, "run_requests") if row["bbox"]]
    contents = {}
    read_counts = Counter()
    corrupt_files = set()
    for file in {
        file["file_id"]: file for file in read_table(medium_data, "origin_files")
    }.values():
        var_key = (file["dataset_id"], file["content_name"])
        date = file["first_day"]
        if not (variable := variables.get(var_key)) or file["payload"] is None:
            continue
        contents[
            f"{'/'.join(var_key)}/{date}_{file['file_id']}.tif{'.gz' * bool(variable['gzipped'])}"
        ] = file["payload"]
        for request in requests:
            last_published = request["run_date"] - timedelta(days=variable["lag_days"])
            end = min(
                filter(
                    None, (request["final_day"], last_published, variable["end_date"])
                )
            )
            is_requested = request["dataset_id"] == var_key[0] and var_key[1] in (
                request["var_names"] or var_key
            )
            west, south, east, north = request["bbox"].values()
            in_range = (
                max(request["first_day"] or end, variable["start_date"]) <= date <= end
            )
            if not (is_requested and in_range and west < east and south < north):
                continue
            try:
                image = geotiff.decode(
                    gzip.decompress(file["payload"])
                    if variable["gzipped"]
                    else file["payload"]
                )
            except Exception:
                corrupt_files.add((file["file_id"],))
                continue
            sentinel = np.float32(
                image.nodata if variable["nodata"] is None else variable["nodata"]
            )
            for (row, column), value in np.ndenumerate(image.values):
                lat = image.north - (row + 0.5) * image.dy
                lon = image.west + (column + 0.5) * image.dx
                if (
                    max(south - lat, lat - north) < image.dy / 2
                    and max(west - lon, lon - east) < image.dx / 2
                ):
                    value = (
                        None if np.isnan(value) or value == sentinel else float(value)
                    )
                    read_counts[file["file_id"], *var_key, date, lat, lon, value] += 1

    layout = "{dataset_id}/{var_name}/{year}-{month}-{day}_{file_id}.tif*"
    tables = Tables(spark, medium_data)
    folder = RasterFolder(spark, write_files(tmp_path / "files", contents), layout)
    cells_df = scan_folder(folder, tables.run_requests, tables.datasets, tmp_path)
    assert read_counts and collect_sorted_rows(cells_df) == sorted(
        (*pixel, n_reads) for pixel, n_reads in read_counts.items()
    )
    assert collect_sorted_rows(
        read_result(spark, "unreadable_files", tmp_path), "file_id"
    ) == sorted(corrupt_files)


def test_large_folder_avoids_driver_listing_and_matches_small_folder(
    spark, tmp_path, monkeypatch
):
    tiff = files.tiff([[1, -9], [NAN, 4]], nodata=-9)
    contents = {f"rain/2024/{n}/{day(n)}.tif": tiff for n in (1, 2, 9)}
    # One file name with special characters, two deliberately corrupt files, and three hidden files.
    contents |= {
        "rain/a b+é%20 20240103.tif.gz": gzip.compress(tiff),
        "rain/20240105.tif": tiff[:-3],
    }
    contents |= {
        "rain/20240106.tif": b"",
        "rain/_old/20240102.tif": tiff,
        "rain/.20240102.tif": tiff,
    }
    contents |= {"rain/20240102.tif._COPYING_": tiff}
    decode_log = tmp_path / "decoded"

    def decode_and_log(content, asked_days, nodata):
        with decode_log.open("a") as file:
            print(asked_days[0].day, file=file)
        return read_geotiff(content, asked_days, nodata)

    root = write_files(tmp_path / "my maps", contents)
    expected = [
        collect_sorted_rows(df)
        for df in RasterFolder(spark, root).read(["rain"], day(2), day(7))
    ]
    assert list(map(len, expected)) == [8, 2]

    write_files(
        tmp_path / "my maps", {f"rain/older/{day(-n)}.tif": tiff for n in range(1200)}
    )
    monkeypatch.delattr(type(spark.read), "load")
    large_folder_dfs = RasterFolder(spark, root, decoder=decode_and_log).read(
        ["rain"], day(2), day(7)
    )
    assert [collect_sorted_rows(df) for df in large_folder_dfs] == expected
    assert sorted(decode_log.read_text().split()) == ["2", "3", "5"]
