"""A small synthetic dataset dense in edge cases: ties, boundary values, duplicates, gaps and unmatched keys."""

import math
import random
from datetime import date, datetime, time, timedelta
from itertools import product

from tests.builders import NAN, dataset, scene

TODAY = date(2025, 1, 15)

SCENES = [
    scene("origin", (-0.75, -0.5, 0.5, 0.75), scene_num=2),
    scene("Origin ", (-0.25, -0.25, 1.0, 0.6), scene_num=2),
    scene('o, "é"', (-0.5, -1.0, 0.125, 0.25), scene_num=1, scene_kind="index"),
    scene("_date_line", (-180, 89.5, -179.5, 90), scene_num=3),
    scene("far", (179.5, -0.5, 180, 0.25), scene_num=4, scene_kind="index"),
]
SCENE_NAMES = [row["scene"] for row in SCENES]

_QUEUE_SETTINGS = {"queue_field": "field", "queue_statistic": "daily_mean"}
_WIND_VARIABLES = [
    {"var_name": f"wind_{name}", "source_file": "wind", "file_field": name}
    for name in "uv"
]
DATASETS = [
    dataset(
        {
            "var_name": "rain",
            "units": "mm",
            "url_template": "https://a.example/{year}/{year}{month:02d}{day:02d}",
        },
        dataset_id="mizzle",
        product="miz_zle",
        start_date=date(2024, 12, 20),
        lag_days=4,
        nodata=-0.1,
    ),
    dataset(
        {
            "var_name": "rain_gauge",
            "units": "",
            "url_template": "https://b.example/{year}",
        },
        {"var_name": "rain"},
        dataset_id="mizzle-v2",
        product="miz_zle",
        edition="v2",
        start_date=date(2024, 12, 29),
        tile_size_deg=4,
    ),
    dataset(
        {"var_name": "temp_high"},
        dataset_id="embra",
        product="em",
        start_date=date(2024, 9, 1),
        end_date=date(2024, 12, 31),
    ),
    dataset(
        {
            "var_name": "temp_mean",
            "daily_field": "t",
            "hourly_field": "t",
            "hourly_statistic": "mean",
            **_QUEUE_SETTINGS,
        },
        {
            "var_name": "rain_sum",
            "hourly_field": "p",
            "hourly_statistic": "sum",
            **_QUEUE_SETTINGS,
        },
        {"var_name": "solar_sum", "hourly_field": "t", "hourly_statistic": "sum"},
        {
            "var_name": "peak",
            "hourly_field": "p",
            "hourly_statistic": "max",
            "queue_field": "field",
        },
        {"var_name": "low", "hourly_field": "t", "hourly_statistic": "min"},
        {"var_name": "no_statistic", "hourly_field": "t"},
        {"var_name": "no_field", "hourly_statistic": "sum", **_QUEUE_SETTINGS},
        {"var_name": "not_held", "daily_field": "s"},
        dataset_id="aerum",
        product="ae",
        source_kind="queue",
        start_date=date(2024, 11, 15),
        tile_size_deg=20,
        mirror_url="https://mirror.example",
    ),
    dataset(
        *_WIND_VARIABLES,
        {"var_name": "unfiled"},
        dataset_id="boreal",
        product="bo",
        source_kind="analysis",
        base_url="https://c.example",
    ),
    dataset(
        *_WIND_VARIABLES,
        dataset_id="boreal-past",
        product="pa",
        source_kind="reforecast",
        tile_size_deg=None,
        end_date=date(2025, 1, 1),
    ),
]
VARIABLES = [
    (row, variable["var_name"]) for row in DATASETS for variable in row["vars"]
]

# A mix of valid and deliberately malformed marker payloads.
MARKER_TEXTS = [
    *[
        '["n00e000"]',
        ' [ "s01w001" , "n00w001","x\\u00e9\\"" ] ',
        '["s00w000", "n00e000", "n00e000"]',
        "[]",
    ],
    *[
        None,
        "",
        '["n00e000"',
        '["n00e000", 1]',
        '["n00e000", null]',
        "['n00e000']",
        '{"a": "b"}',
        '["s01e000"] x',
    ],
]


def _pixel_centres(low: float, high: float, step: float, offset: float) -> list[float]:
    candidates = (
        index * step + offset
        for index in range(math.floor(low / step) - 1, math.ceil(high / step) + 2)
    )
    return [
        centre
        for centre in candidates
        if centre + step / 2 > low and centre - step / 2 < high
    ]


class EdgeCaseTables:
    """Seeded test data generator. Each table method returns the rows for the table of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self._grids = self._make_grids()

    def all(self) -> dict[str, list[dict]]:
        generated_tables = (
            "cube_cells",
            "ledgers",
            "day_rasters",
            "mirror_fields",
            "forecast_fields",
            "archive_objects",
            "run_requests",
            "granule_fetches",
            "sites",
        )
        return {
            "datasets": DATASETS,
            "scenes": SCENES,
            "cube_stores": self._grids,
            **{name: getattr(self, name)() for name in generated_tables},
        }

    def _some(self, items, fraction: float) -> list:
        return [item for item in items if self.random.random() < fraction]

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._some(rows, 0.2)
        return self.random.sample(rows, len(rows))

    def _recent(self, min_days_ago: int = 0, max_days_ago: int = 30) -> date:
        return TODAY - timedelta(days=self.random.randint(min_days_ago, max_days_ago))

    def _value(self) -> float | None:
        return (
            self.pick([None, NAN])
            if self.random.random() < 0.08
            else self.pick([0, 0, 0, 0, 0, 0.5, 1, 10, -2, self.random.uniform(0, 30)])
        )

    def _make_grids(self) -> list[dict]:
        grids = []
        for settings, scene_row in product(
            [*DATASETS, dataset(dataset_id="stray")], [*SCENES, scene("nowhere")]
        ):
            step, offset = (
                (0.5, 0.25) if settings["source_kind"] == "daily_files" else (0.25, 0)
            )
            jitter = 0 if scene_row in SCENES[:2] else self.pick([0, 2**-22, 2**-10])
            lons = [
                lon + jitter
                for lon in _pixel_centres(
                    scene_row["west"], scene_row["east"], step, offset
                )
            ]
            var_names = [variable["var_name"] for variable in settings["vars"]]
            axes = {
                "lats": _pixel_centres(
                    scene_row["south"], scene_row["north"], step, offset
                )[::-1],
                "lons": lons,
            }
            date_range = {
                "axis_start": date(2022, 1, 1),
                "axis_end": self.pick([date(2024, 12, 30), TODAY, TODAY]),
            }
            grids.append(
                {
                    **settings,
                    **scene_row,
                    **axes,
                    **date_range,
                    "var_names": var_names[:3],
                }
            )
        return [
            grid
            for grid in grids
            if grid["scene"] in SCENE_NAMES[:3:2] or self.random.random() < 0.6
        ]

    def cube_cells(self) -> list[dict]:
        rows = []
        for grid in self._grids:
            for var_name in grid["var_names"]:
                has_long_history = grid["scene"] == SCENE_NAMES[2] and var_name in (
                    "rain",
                    "temp_high",
                    "temp_mean",
                )
                n_days = (
                    1090
                    if has_long_history
                    else 90 if grid["scene"] == "origin" else 32
                )
                obs_dates = self._some(
                    (
                        grid["axis_end"] - timedelta(days=offset)
                        for offset in range(n_days)
                    ),
                    0.97,
                )
                cell_keys = self._some(
                    product(obs_dates, grid["lats"][:3], grid["lons"][:3]), 0.99
                )
                rows += [
                    {
                        **grid,
                        "var_name": var_name,
                        "obs_date": obs_date,
                        "lat": lat,
                        "lon": lon,
                        "val": self._value(),
                    }
                    for obs_date, lat, lon in cell_keys
                ]
        return rows

    def ledgers(self) -> list[dict]:
        rows = []
        for (settings, var_name), scene_name in self._some(
            product(
                [*VARIABLES, (DATASETS[0], "old"), (dataset(), "rain")],
                [*SCENE_NAMES, "nowhere"],
            ),
            0.6,
        ):
            lag = self.pick([0, 3, 4, 8, 16, 90, 91, 95])
            dates = self._some(
                (
                    TODAY - timedelta(days=offset)
                    for offset in range(lag + 25, lag - 1, -1)
                ),
                self.pick([0, 0.5, 1]),
            )
            missing = self._some(dates, self.pick([0, 0.2, 1]))
            coverage = {
                "written_days": [day for day in dates if day not in missing],
                "missing_days": missing,
            }
            rows.append(
                {**settings, "scene": scene_name, "var_name": var_name, **coverage}
            )
        return rows

    def day_rasters(self) -> list[dict]:
        geometries = [(-1, 1, 0.5, 4, 4)] * 4 + [
            (-1 + 2**-21, 1, 0.5, 4, 4),
            (-0.75, 1.25, 0.5, 4, 3),
            (0.5, 1, 0.375, 3, 2),
            (-180, 90, 0.5, 2, 2),
        ]
        rows = []
        for raster_id in range(160):
            settings, var_name = self.pick(
                [
                    *VARIABLES[:4] * 4,
                    VARIABLES[4],
                    (DATASETS[0], "old"),
                    (dataset(dataset_id="stray"), "rain"),
                ]
            )
            geometry = dict(
                zip(
                    ("west", "north", "px_deg", "n_rows", "n_cols"),
                    self.pick(geometries),
                )
            )
            value_pool = self.pick(
                [[NAN], [-0.1], [0], *[[NAN, -0.1, 0, 1.5, 7, 20]] * 5]
            )
            pixels = self.random.choices(
                value_pool, k=geometry["n_rows"] * geometry["n_cols"]
            )
            metadata = {
                "obs_date": self._recent(*self.pick([(13, 17), (13, 17), (2, 30)])),
                "landed_at": datetime.combine(self._recent(0, 4), time(6)),
            }
            content = {
                "nodata_tag": self.pick([None, NAN, 0, -0.1]),
                "pixels": self.pick([None, pixels[1:], *[pixels] * 18]),
            }
            rows.append(
                {
                    **settings,
                    "raster_id": raster_id,
                    "var_name": var_name,
                    **geometry,
                    **metadata,
                    **content,
                }
            )
        return self._with_repeats(rows)

    def _samples(self, timesteps: list[dict]) -> list[dict]:
        cells = [*product([0.5, 0.25, 0], [359.75, 0, 0.5]), (90, 180), (0, 179.75)]
        rows = [
            {
                **timestep,
                "lat": lat,
                "lon": lon,
                "val": None if lat == 90 else self._value(),
            }
            for timestep in timesteps
            for lat, lon in cells
        ]
        return self._with_repeats(self._some(rows, 0.985))

    def mirror_fields(self) -> list[dict]:
        start, timesteps = datetime(2024, 12, 28), []
        for cadence, field_name, step in (
            ("hourly", "t", 1),
            ("hourly", "p", 1),
            ("daily", "t", 24),
        ):
            field = {
                "dataset_id": "aerum",
                "cadence": cadence,
                "field_name": field_name,
            }
            timesteps += [
                {**field, "valid_time": start + timedelta(hours=h)}
                for h in self._some(range(0, 145, step), 0.99)
            ]
        return self._samples(timesteps)

    def forecast_fields(self) -> list[dict]:
        timesteps = []
        for field_name, cycle, step in product("uv", range(0, 144, 6), range(7)):
            timestep = {
                "source_file": "wind",
                "file_field": field_name,
                "cycle_time": datetime(2024, 12, 28) + timedelta(hours=cycle),
                "step_hours": step,
            }
            timesteps += self._some(
                [{**timestep, "dataset_id": "boreal"}], 0.4 * (step in (0, 6))
            )
            timesteps += self._some(
                [{**timestep, "dataset_id": "boreal-past"}], 0.98 if step else 0.15
            )
        return self._samples(timesteps)

    def archive_objects(self) -> list[dict]:
        keys = {
            "miz_zle/v1/rain": None,
            "miz_zle/v1/rain/": None,
            "miz_zle": None,
            "": None,
        }
        tiles = [
            "n00e000",
            "s01w001",
            "n00w001",
            "s01e000",
            "s00w000",
            "n0e000",
            "N00E000",
            "n95e999",
        ]
        datestamps = [f"{self._recent(12, 18):%Y%m%d}" for _ in range(8)] + [
            "20250230",
            "00000101",
            "2025011",
        ]
        rows = []
        for (settings, name), datestamp in product(
            [*VARIABLES[:5], (DATASETS[0], "old")], datestamps
        ):
            prefix, stem = (
                f"{settings['product']}/{settings['edition']}",
                f"{settings['product']}_{name}_{datestamp}",
            )
            for tile in self._some(tiles, 0.4):
                suffix = self.pick(
                    [*[f"{tile}.tif"] * 8, "n01e001.tif", f"{tile}.tif.tmp"]
                )
                keys[f"{prefix}/{name}/{tile}/{stem}_{suffix}"] = None
            rows += [
                {
                    "object_key": f"{prefix}/_empty/{name}/{datestamp}.json",
                    "json_text": text,
                }
                for text in self._some(MARKER_TEXTS, 0.1)
            ]
        rows += [{"object_key": key} for key in self._with_repeats(list(keys))]
        return self._with_repeats(
            [
                {
                    **row,
                    "size_bytes": self.pick([1, 2]),
                    "modified_at": datetime(2025, 1, self.pick([1, 2])),
                }
                for row in rows
            ]
        )

    def run_requests(self) -> list[dict]:
        bboxes = [
            (0.2, 0.2, 0.4, 0.4),
            (0, 0, 1, 1),
            (-0.5, 0, 0.5, 1),
            (1, 0, 1, 1),
            (5, 5, -5, -5),
            (0.7, 0.7, 0.3, 0.3),
            (170, 80, 200, 99),
            (190, 0, 200, 1),
        ]
        rows = []
        for request_id in range(150):
            settings = self.pick([*DATASETS, DATASETS[0], dataset()])
            var_names = [variable["var_name"] for variable in settings["vars"]]
            rows.append(
                {
                    **settings,
                    "request_id": request_id,
                    "run_date": self._recent(0, 12),
                    "out_format": self.pick([None, "cube", "tiles", "tiles"]),
                    "scene_names": self.pick(
                        [
                            None,
                            [],
                            ["origin", "Origin"],
                            *[self.random.choices(SCENE_NAMES, k=3)] * 9,
                        ]
                    ),
                    "var_names": self.pick(
                        [None, [], ["Rain"], *[self.random.choices(var_names, k=3)] * 4]
                    ),
                    "first_day": self.pick(
                        [None, date(1900, 1, 1), self._recent(12, 20)]
                    ),
                    "final_day": self.pick(
                        [None, date(2100, 1, 1), self._recent(10, 16)]
                    ),
                    "bbox": (
                        dict(zip(("west", "south", "east", "north"), self.pick(bboxes)))
                        if request_id % 40
                        else None
                    ),
                    "is_overwrite": self.random.random() < 0.2,
                    "source_override": self.pick(
                        [*[None] * 4, "mirror", "mirror", "queue", "Mirror"]
                    ),
                }
            )
        return rows

    def _series(self) -> dict:
        settings, name = self.pick(
            [*VARIABLES[:7], (DATASETS[0], "old"), (dataset(), "rain")]
        )
        return {
            "dataset_id": settings["dataset_id"],
            "scene": self.pick([*SCENE_NAMES, "nowhere"]),
            "var_name": name,
        }

    def granule_fetches(self) -> list[dict]:
        rows = []
        for fetch_id in range(200):
            requested_days = sorted({self._recent() for _ in range(5)})
            rows.append(
                {
                    **self._series(),
                    "fetch_id": fetch_id,
                    "run_id": self.pick([0, 0, 0, 1, fetch_id]),
                    "asked_days": requested_days,
                    "got_days": self.pick(
                        [
                            None,
                            [],
                            requested_days,
                            [*requested_days[1:], date(2020, 1, 1)],
                        ]
                    ),
                    "http_status": self.pick([200, 200, 404, 429, 500, None]),
                    "error_text": self.pick([None, "", " timed out\n"]),
                    # Hour 0 falls in a DST gap in the test session's time zone.
                    "finished_at": datetime(
                        2024, 9, 8, self.pick([0, 1]), self.pick([0, 59])
                    ),
                    "payload": self.pick([None, b"", b"\xff\xfe"]),
                }
            )
        return self._with_repeats(rows)

    def sites(self) -> list[dict]:
        coordinates = [-0.5, -0.125, 0, 0, 0.125, 0.3, 0.5, 1]
        return [
            {
                **self._series(),
                "site_id": site_id,
                "lat": self.pick([*coordinates, 90, None]),
                "lon": self.pick([*coordinates, 180, -180, None]),
                "first_day": self.pick([None, self._recent(12, 40)]),
                "final_day": self.pick([None, self._recent(0, 18)]),
                "threshold": self.pick([None, -1, 0.5, 1.5, 10]),
            }
            for site_id in range(150)
        ]
