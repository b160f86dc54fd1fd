"""Check zone series and jobs whose inputs SQL cannot decode against plain Python references on the sample tables."""

import gzip
import io
import math
from collections import defaultdict
from datetime import timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from isohyet import Tables
from isohyet.operators.archive import get_tile_states
from isohyet.queries import deliveries, series, tiles
from isohyet.queries.defaults import AS_OF
from isohyet.schemas import SERIES_KEYS, TILE_KEYS
from isohyet.sources import geotiff, grib, netcdf
from isohyet.sources.staging import decompress_payload
from tests.builders import read_table, collect_sorted_rows
from tests.compare import assert_same_rows


def date_range(start, end):
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def boxes_overlap(a, b):
    return (
        a["west"] < b["east"]
        and b["west"] < a["east"]
        and a["south"] < b["north"]
        and b["south"] < a["north"]
    )


def footprint(lat, lon, size):
    return {
        "west": lon - size / 2,
        "east": lon + size / 2,
        "south": lat - size / 2,
        "north": lat + size / 2,
    }


def get_covering_tiles(bbox, size):
    def get_tile_edges(min_key, max_key, limit):
        return range(
            math.floor(max(bbox[min_key], -limit) / size) * size,
            math.ceil(min(bbox[max_key], limit)),
            size,
        )

    corners = product(
        get_tile_edges("south", "north", 90), get_tile_edges("west", "east", 180)
    )
    return {
        f"{'ns'[south < 0]}{abs(south):02d}{'ew'[west < 0]}{abs(west):03d}"
        for south, west in corners
    }


def with_data(values):
    return [
        float(value) for value in values if value is not None and not math.isnan(value)
    ]


def mean(values):
    return (
        float(np.float32(fmean(valid_values)))
        if (valid_values := with_data(values))
        else None
    )


def count_and_sum(values):
    return len(valid_values := with_data(values)), (
        sum(valid_values) if valid_values else None
    )


def matches_cube_axes(lats, lons, cube):
    axis_pairs = (lats, cube["lats"]), (lons, cube["lons"])
    return all(
        len(axis) == len(stored) and np.allclose(axis, stored, 1e-5, 1e-6)
        for axis, stored in axis_pairs
    )


def get_forecast_steps_by_day(source_kind, cycle_steps):
    """Map each day covered by a forecast field to its (cycle, step) pairs."""
    by_day = defaultdict(list)
    for cycle, step in cycle_steps:
        if source_kind == "reforecast" or step == 0:
            by_day[
                (cycle + timedelta(hours=step - (source_kind == "reforecast"))).date()
            ].append((cycle, step))
    if source_kind == "reforecast":
        return {day: steps for day, steps in by_day.items() if len(steps) == 24}
    months = [
        [other for other in by_day if other.replace(day=1) == day.replace(day=1)]
        for day in by_day
    ]
    return {
        day: by_day[day]
        for month in months
        for day in date_range(min(month), max(month))
    }


class Sample:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.scenes = {row["scene"]: row for row in self["scenes"]}

    def __getitem__(self, name):
        return read_table(self.folder, name)

    def variables(self, *source_kinds):
        for config in self["datasets"]:
            end = min(
                AS_OF - timedelta(days=config["lag_days"]), config["end_date"] or AS_OF
            )
            derived = {
                "published": set(date_range(config["start_date"], end)),
                "size": config["tile_size_deg"] or 10,
            }
            if config["source_kind"] in source_kinds:
                yield from (
                    {**config, **variable, **derived} for variable in config["vars"]
                )

    def served(self, *source_kinds):
        """Map each pending slice covered by a source file to its (variable, cube, file)."""
        completed = {
            (row["dataset_id"], row["scene"], row["var_name"], day)
            for row in self["ledgers"]
            for day in row["written_days"] + row["missing_days"]
        }
        slice_sources = {}
        origin_files = sorted(self["origin_files"], key=lambda file: file["file_id"])
        for variable, cube, file in product(
            self.variables(*source_kinds), self["cube_stores"], origin_files
        ):
            content_name = variable[
                "var_name" if source_kinds == ("daily_files",) else "source_file"
            ]
            if {cube["dataset_id"], file["dataset_id"]} != {
                variable["dataset_id"]
            } or file["content_name"] != content_name:
                continue
            if cube["scene"] in self.scenes and boxes_overlap(
                file, self.scenes[cube["scene"]]
            ):
                for day in variable["published"].intersection(
                    date_range(file["first_day"], file["final_day"])
                ):
                    slice_sources[
                        cube["dataset_id"], cube["scene"], variable["var_name"], day
                    ] = (variable, cube, file)
        return {
            key: value for key, value in slice_sources.items() if key not in completed
        }

    def endings(self, max_attempts, is_terminal):
        """Return the terminal HTTP status of each file's download attempts."""
        responses = {
            (row["file_id"], row["attempt"]): row for row in self["origin_answers"]
        }
        statuses = defaultdict(int)
        for file, attempt in product(self["origin_files"], range(max_attempts, 0, -1)):
            response = responses.get(
                (file["file_id"], attempt), {"http_status": 200, "cut_after": None}
            )
            status = response["http_status"]
            if status == 200:
                status = (
                    404
                    if file["payload"] is None
                    else 200 if response["cut_after"] is None else None
                )
            if is_terminal(status):
                statuses[file["file_id"]] = status
        return statuses

    def settled_tiles(self):
        tables = Tables(self.spark, self.folder)
        return set(
            collect_sorted_rows(
                get_tile_states(tables.archive_objects, tables.datasets), *TILE_KEYS
            )
        )


@pytest.fixture
def sample(spark, medium_data):
    return Sample(spark, medium_data)


def test_fetched_tiles_match_reference(spark, large_data):
    sample = Sample(spark, large_data)
    responses = {
        (row["file_id"], row["attempt"]): row for row in sample["origin_answers"]
    }
    tile_sources = {}
    origin_files = sorted(sample["origin_files"], key=lambda file: file["file_id"])
    existing = sample.settled_tiles()
    for variable, file in product(sample.variables("daily_files"), origin_files):
        var_key = variable["dataset_id"], variable["var_name"]
        if (file["dataset_id"], file["content_name"]) == var_key and file[
            "first_day"
        ] in variable["published"]:
            for tile in get_covering_tiles(file, variable["size"]):
                tile_sources[*var_key, file["first_day"], tile] = variable, file
    pending_file_ids = {
        file["file_id"]
        for key, (_, file) in tile_sources.items()
        if key not in existing
    }

    def simulate_download(file):
        for attempt in range(1, 5):
            response = responses.get(
                (file["file_id"], attempt), {"http_status": 200, "cut_after": None}
            )
            status = (
                404
                if response["http_status"] == 200 and file["payload"] is None
                else response["http_status"]
            )
            if status == 404 or (status == 200 and response["cut_after"] is None):
                return status, attempt
        return None, attempt

    def extract_tile(tile, variable, payload):
        try:
            image = geotiff.decode(
                gzip.decompress(payload) if variable["gzipped"] else payload
            )
        except Exception:
            return "error", None
        south = int(tile[1:3]) * (1 if tile[0] == "n" else -1)
        west = int(tile[4:]) * (1 if tile[3] == "e" else -1)
        size = variable["size"]
        nodata = image.nodata if variable["nodata"] is None else variable["nodata"]
        top = round((image.north - south - size) / image.dy)
        left = round((west - image.west) / image.dx)
        source_pixels = dict(np.ndenumerate(image.values))
        fill_value = np.float32(0 if nodata is None else nodata)
        indices = product(
            range(top, top + round(size / image.dy)),
            range(left, left + round(size / image.dx)),
        )
        pixels = np.array([source_pixels.get(index, fill_value) for index in indices])
        sentinel = np.float32(nodata)
        height, width = np.multiply(image.values.shape, (image.dy, image.dx))
        extent = {
            "west": image.west,
            "east": image.west + width,
            "south": image.north - height,
            "north": image.north,
        }
        if (
            tile not in get_covering_tiles(extent, size)
            or (np.isnan(pixels) if np.isnan(sentinel) else pixels == sentinel).all()
        ):
            return "empty", None
        return "uploaded", [
            None if np.isnan(pixel) or pixel == sentinel else float(pixel)
            for pixel in pixels
        ]

    expected = []
    for key, (variable, file) in tile_sources.items():
        status, attempts = (
            simulate_download(file)
            if file["file_id"] in pending_file_ids
            else (None, 0)
        )
        outcome, pixels = (
            "existing" if key in existing else "missing" if status == 404 else "error"
        ), None
        if key not in existing and status == 200:
            outcome, pixels = extract_tile(key[3], variable, file["payload"])
        expected.append((*key, outcome, file["file_id"], attempts, pixels))
    assert {row[4] for row in expected} == {
        "existing",
        "missing",
        "error",
        "empty",
        "uploaded",
    }
    assert_same_rows(
        collect_sorted_rows(tiles.fetch_and_publish_tiles(spark, sample.folder)),
        expected,
    )


def test_downloads_every_file_covering_a_pending_slice(spark, sample):
    ledger_days = {
        tuple(map(row.get, SERIES_KEYS)): row["written_days"] + row["missing_days"]
        for row in sample["ledgers"]
    }
    variables = sample.variables("daily_files", "queue", "analysis", "reforecast")
    expected = set()
    for variable, cube, file in product(
        variables, sample["cube_stores"], sample["origin_files"]
    ):
        content_name = variable[
            (
                "var_name"
                if variable["source_kind"] in ("daily_files", "queue")
                else "source_file"
            )
        ]
        if {cube["dataset_id"], file["dataset_id"]} == {
            variable["dataset_id"]
        } and file["content_name"] == content_name:
            completed = ledger_days.get(
                (cube["dataset_id"], cube["scene"], variable["var_name"]), ()
            )
            pending = variable["published"].intersection(
                date_range(file["first_day"], file["final_day"])
            ) - set(completed)
            if (
                pending
                and cube["scene"] in sample.scenes
                and boxes_overlap(file, sample.scenes[cube["scene"]])
            ):
                expected.add((file["file_id"], file["dataset_id"], file["url"]))
    downloads_df = deliveries.download_granules(spark, sample.folder)
    assert collect_sorted_rows(downloads_df, "file_id", "dataset_id", "url") == sorted(
        expected
    )


def test_decoded_forecast_files_match_reference(spark, sample):
    statuses = sample.endings(
        7, lambda status: status not in (None, 408, 429, *range(500, 600))
    )
    expected = {}
    codes = {
        tuple(row.values())[:3]: tuple(row[name] for name in grib.FIELD_CODE_COLUMNS)
        for row in sample["grib_codes"]
    }
    bboxes = sample.scenes.values()
    for variable, file in product(
        sample.variables("analysis", "reforecast"), sample["origin_files"]
    ):
        field_key = (
            variable["dataset_id"],
            variable["source_file"],
            variable["file_field"],
        )
        is_needed = (file["dataset_id"], file["content_name"]) == field_key[:2] and any(
            boxes_overlap(file, bbox) for bbox in bboxes
        )
        try:
            payload = (
                file["payload"]
                if is_needed and statuses[file["file_id"]] == 200
                else b""
            )
            messages = [
                (*msg[1:5], msg.unpack())
                for msg in grib.read_messages(io.BytesIO(payload), [codes[field_key]])
            ]
        except Exception:
            continue
        for cycle, step, lats, lons, values in messages:
            for (lat, lon), value in zip(
                product(lats, np.round((lons + 180) % 360 - 180, 6)), values
            ):
                if any(
                    bbox["south"] <= lat <= bbox["north"]
                    and bbox["west"] <= lon <= bbox["east"]
                    for bbox in bboxes
                ):
                    expected[
                        file["file_id"], *field_key, cycle, step, float(lat), float(lon)
                    ] = mean([value])
    decoded_df = deliveries.decode_forecast_files(spark, sample.folder)
    assert expected and collect_sorted_rows(decoded_df) == sorted(
        (*key, value) for key, value in expected.items()
    )


def test_forecast_tiles_match_reference(spark, sample):
    fields = defaultdict(lambda: defaultdict(dict))
    existing = sample.settled_tiles()
    expected = []
    for row in sample["forecast_fields"]:
        grids = fields[row["dataset_id"], row["source_file"], row["file_field"]]
        grids[row["cycle_time"], row["step_hours"]][
            row["lat"], row["lon"] - 360 * (row["lon"] >= 180)
        ] = row["val"]
    for variable in sample.variables("analysis", "reforecast"):
        kind = variable["source_kind"]
        grids = fields[
            variable["dataset_id"], variable["source_file"], variable["file_field"]
        ]
        cell_size, steps_by_day = {"analysis": 0.28125, "reforecast": 0.375}[
            kind
        ], get_forecast_steps_by_day(kind, grids)
        for day in steps_by_day.keys() & variable["published"]:
            month_days = [
                other
                for other in steps_by_day
                if other.replace(day=1) == day.replace(day=1)
            ]
            steps = [
                step
                for other in (month_days if kind == "analysis" else [day])
                for step in steps_by_day[other]
            ]
            pixels_by_tile = defaultdict(dict)
            for lat, lon in sorted(
                {cell for step in steps for cell in grids[step]},
                key=lambda c: (c[0], -c[1]),
            ):
                pixel = (
                    round(lat / cell_size) * cell_size,
                    round(lon / cell_size) * cell_size,
                )
                for tile in get_covering_tiles(
                    footprint(*pixel, cell_size), variable["size"]
                ):
                    pixels_by_tile[tile][pixel] = mean(
                        grids[step].get((lat, lon)) for step in steps_by_day[day]
                    )
            for tile, pixels in pixels_by_tile.items():
                key, (lats, lons) = (
                    variable["dataset_id"],
                    variable["var_name"],
                    day,
                    tile,
                ), zip(*pixels)
                if key in existing or not with_data(pixels.values()):
                    expected.append(
                        (*key, "existing" if key in existing else "empty", *[None] * 6)
                    )
                else:
                    bounds = (
                        min(lons) - cell_size / 2,
                        min(lats) - cell_size / 2,
                        max(lons) + cell_size / 2,
                        max(lats) + cell_size / 2,
                    )
                    expected.append(
                        (*key, "uploaded", *count_and_sum(pixels.values()), *bounds)
                    )
    assert_same_rows(
        collect_sorted_rows(tiles.sync_tiles_from_forecasts(spark, sample.folder)),
        expected,
    )


def test_queue_tiles_match_reference(spark, sample):
    variables = {
        (variable["dataset_id"], variable["var_name"]): variable
        for variable in sample.variables("queue")
    }
    is_resolved = defaultdict(bool)
    cells = defaultdict(dict)
    existing = sample.settled_tiles()
    for row in sorted(
        sample["granule_fetches"], key=lambda row: (row["finished_at"], row["fetch_id"])
    ):
        var_key = (row["dataset_id"], row["var_name"])
        status = row["http_status"]
        if (
            var_key not in variables
            or row["scene"] not in sample.scenes
            or (status == 200 and row["payload"] is None)
        ):
            continue
        try:
            field = netcdf.decode(
                decompress_payload(
                    row["payload"] if status == 200 else b"", gzipped=False
                )
            )
        except ValueError:
            field = None
        is_valid = bool(field) and all(
            (4 * coord).is_integer() for coord in (*field.lats, *field.lons)
        )
        tile_size = variables[var_key]["size"]
        requested_tiles = get_covering_tiles(sample.scenes[row["scene"]], tile_size)
        for day in variables[var_key]["published"].intersection(row["asked_days"]):
            for tile in requested_tiles:
                is_resolved[*var_key, day, tile] |= is_valid or status == 404
            if is_valid and day in field.days:
                points = product(field.lats, (field.lons + 180) % 360 - 180)
                for point, value in zip(
                    points, field.values[field.days.index(day)].ravel()
                ):
                    for tile in requested_tiles & get_covering_tiles(
                        footprint(*point, 0.25), tile_size
                    ):
                        cells[*var_key, day, tile][point] = value

    def get_outcome(key):
        if key in existing:
            return "existing", None, None
        if with_data(cells[key].values()):
            return "uploaded", *count_and_sum(cells[key].values())
        return (
            "empty" if cells[key] else "missing" if is_resolved[key] else "error",
            None,
            None,
        )

    expected = [(*key, *get_outcome(key)) for key in is_resolved]
    assert_same_rows(
        collect_sorted_rows(tiles.sync_tiles_from_queue(spark, sample.folder)), expected
    )


def test_zone_series_matches_reference(spark, small_data):
    cubes = {
        (cube["dataset_id"], cube["scene"]): cube
        for cube in read_table(small_data, "cube_stores")
    }
    key_cols = "dataset_id", "scene", "var_name", "obs_date", "lat", "lon"
    cell_values = {
        tuple(map(row.get, key_cols)): mean([row["val"]])
        for row in read_table(small_data, "cube_cells")
    }
    expected = []
    for site in read_table(small_data, "sites"):
        series_key = tuple(map(site.get, key_cols[:3]))
        if (
            not (cube := cubes.get(series_key[:2]))
            or series_key[2] not in cube["var_names"]
            or None in (site["lat"], site["lon"])
        ):
            continue
        lats, lons = (
            [x for x in cube[f"{axis}s"] if site[axis] - 0.25 <= x <= site[axis] + 0.25]
            for axis in key_cols[4:]
        )
        start, end = cube["axis_start"], cube["axis_end"]
        for day in date_range(
            max(site["first_day"] or start, start), min(site["final_day"] or end, end)
        ):
            if vals := [
                cell_values.get((*series_key, day, *point))
                for point in product(lats, lons)
            ]:
                expected.append(
                    (site["site_id"], day, lats[0], lons[0], len(lons), vals)
                )
    assert sorted(
        map(tuple, series.zone_series(spark, small_data).collect())
    ) == sorted(expected)
