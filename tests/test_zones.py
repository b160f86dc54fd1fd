"""Tests for long time series over overlapping zones, using a synthetic cube of 3x3 cells."""

from itertools import product

import pytest

from isohyet.analytics import boxes
from isohyet.queries import series
from isohyet.sources.workspace import session_settings
from tests.builders import make_cell, day, grid, collect_sorted_rows, make_site
from tests.scans import count_shuffled_rows

AXIS = [0.25, 0.75, 1.25]

# 320 days spanning the Unix epoch (1970-01-01), to cover negative epoch days.
NUMBERS = range(-19800, -19480)


@pytest.fixture
def zones(tables):
    """Return input tables and expected rows for four zones. One cell, some days and the final months have no data."""
    cell_keys = product(NUMBERS[:250], AXIS, AXIS)
    cell_values = {
        cell_key: float(n)
        for n, cell_key in enumerate(cell_keys)
        if n % 7 and cell_key[1:] != (0.25, 0.25)
    }
    centres = list(product((0.5, 1.0), repeat=2))
    data = tables(
        sites=[
            make_site(n, *centre, first_day=day(NUMBERS[n]))
            for n, centre in enumerate(centres)
        ],
        cube_stores=[
            grid(
                lats=AXIS[::-1],
                lons=AXIS,
                axis_start=day(NUMBERS[0]),
                axis_end=day(NUMBERS[-1]),
            )
        ],
        cube_cells=[
            make_cell(day_num, val, lat, lon)
            for (day_num, lat, lon), val in cell_values.items()
        ],
    )
    offsets = list(product((0.25, -0.25), (-0.25, 0.25)))
    return data, [
        (
            n,
            day(day_num),
            lat + 0.25,
            lon - 0.25,
            2,
            [cell_values.get((day_num, lat + dy, lon + dx)) for dy, dx in offsets],
        )
        for n, (lat, lon) in enumerate(centres)
        for day_num in NUMBERS[n:]
    ]


def test_overlapping_zones_do_not_multiply_shuffled_rows(spark, zones):
    data, expected = zones
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = series.zone_series(spark, data)
        assert count_shuffled_rows(result_df) < 1.25 * data.cube_cells.count()
        assert collect_sorted_rows(result_df) == expected


def test_zone_series_is_unchanged_with_shorter_spans_and_no_broadcast(
    spark, zones, monkeypatch
):
    data, expected = zones
    monkeypatch.setattr(boxes, "SPAN_VALUES", 12)
    monkeypatch.setattr(boxes, "BROADCAST_ROW_LIMIT", 0)
    assert collect_sorted_rows(series.zone_series(spark, data)) == expected
