"""Tests for file format encoding and decoding, using synthetic files."""

import contextlib
import gzip
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from isohyet import RequestError
from isohyet.jobs.forecast_files import decode_for_scenes, require_codes
from isohyet.operators.settings import explode_variables
from isohyet.sources import geotiff, grib, netcdf
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.staging import decompress_payload
from tests import files
from tests.builders import NAN, dataset, days, make_df, hour, collect_sorted_rows, scene

SAMPLES = {
    "tiff": (geotiff.decode, files.tiff([[1, 2], [3, 4]], deflate=True, nodata=-1)),
    "netcdf": (netcdf.decode, files.netcdf(days(1, 2), [1, 0], [5], [1, 2, 3, 4])),
    "gzip": (
        lambda content: decompress_payload(content, gzipped=True),
        gzip.compress(b"made up" * 9, mtime=0),
    ),
    "zip": (
        lambda content: decompress_payload(b"PK" + content[2:], gzipped=False),
        files.make_zip({"a.nc": b"made up" * 9}),
    ),
}


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    values=arrays(np.float32, array_shapes(min_dims=2, max_dims=2)),
    corner=st.floats(-180, 180),
    size=st.floats(0.001, 1),
    nodata=st.none() | st.floats(width=32),
)
def test_geotiff_round_trip_is_lossless(values, corner, size, nodata):
    image = geotiff.Image(values, corner, corner / 2, size, size / 2, nodata)
    decoded = geotiff.decode(geotiff.encode(image, {"units": "<°C>"}))
    assert decoded[1:5] == image[1:5]
    np.testing.assert_equal((decoded.values, decoded.nodata), (values, nodata))


@pytest.mark.parametrize("order", ["<", ">"])
@pytest.mark.parametrize("deflate", [False, True])
def test_decodes_multi_strip_geotiff_in_either_byte_order(order, deflate):
    content = files.tiff(
        [[1, 2, 3], [4, 5, 6]],
        10,
        20,
        (0.5, 0.25),
        order,
        deflate,
        "nan",
        tie_pixel=(2, 1),
    )
    np.testing.assert_equal(
        tuple(geotiff.decode(content)),
        ([[1, 2, 3], [4, 5, 6]], 9, 20.25, 0.5, 0.25, NAN),
    )


def test_rejects_unsupported_pixel_type():
    with pytest.raises(ValueError, match="float32"):
        geotiff.decode(files.tiff([[1, 2]], bits=16))


def test_packed_netcdf_values_are_unpacked():
    packing = {
        "scale_factor": np.array([0.5], ">f8"),
        "add_offset": np.array([100], ">f8"),
        "_FillValue": np.array([-1], ">i2"),
    }
    field = netcdf.decode(
        files.netcdf(
            days(1), [0], [0, 1, 2], [4, -1, 0], kind=">i2", attributes=packing
        )
    )
    np.testing.assert_equal((field.days, field.values), (days(1), [[[102, NAN, 100]]]))


@pytest.mark.parametrize("kind", SAMPLES)
def test_rejects_file_truncated_at_any_offset(kind):
    decode, content = SAMPLES[kind]
    for length in range(len(content)):
        with pytest.raises(ValueError):
            decode(content[:length])


@pytest.mark.parametrize("kind", SAMPLES)
def test_single_byte_corruption_raises_only_value_error(kind):
    decode, content = SAMPLES[kind]
    for offset in range(len(content)):
        for byte in (0, 2, 3, 12, 0x7F, 0xFF):
            with contextlib.suppress(ValueError), np.errstate(all="ignore"):
                decode(content[:offset] + bytes([byte]) + content[offset + 1 :])


def test_grib_decoding_filters_to_requested_fields_and_scenes(spark, tables, tmp_path):
    u_wind_code = (0, 2, 2, 103, 10)
    v_wind_code = (0, 2, 3, 103, 10)
    jet_code = (0, 2, 2, 100, 25000)
    wind_fields = {
        u_wind_code: [-1.5, 2, 3, 4, 5, 6],
        jet_code: [9] * 6,
        v_wind_code: [None, 20, 30.5, 40, None, 60],
    }
    regular_grib = files.make_grib(wind_fields, [-1, 1], [359, 0, 1], hour(6), step=3)
    contents = {
        "regular": regular_grib,
        "gaussian": files.make_grib(
            {u_wind_code: [7, 8]}, [35.264, -35.264], [0], hour(0), gaussian=1
        ),
        # Deliberately unreadable: one file is truncated, the other uses unsupported packing.
        "cut": files.make_grib({u_wind_code: [1]}, [0], [0], hour(12))
        + regular_grib[:-5],
        "jpeg": files.make_grib({u_wind_code: [1]}, [0], [0], hour(18), packing=40),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    data = tables(
        datasets=[
            dataset(
                *(
                    {"var_name": name, "source_file": "wind", "file_field": name}
                    for name in ("uw", "vw")
                )
            )
        ],
        scenes=[scene(box=(-1, -1, 0, 0)), scene("hill", (0, 30, 1, 40))],
        grib_codes=[
            ("drizzle", "wind", name, *code)
            for name, code in (
                ("uw", u_wind_code),
                ("vw", v_wind_code),
                ("jet", jet_code),
            )
        ],
    )
    keys = [("drizzle", "wind", name) for name in (*contents, "absent")]
    listing_df = make_df(
        spark, "dataset_id STRING, source_file STRING, object_key STRING", keys
    )
    folder = ObjectFolder(spark, tmp_path)
    decoded = decode_for_scenes(
        listing_df, folder, data.datasets, data.grib_codes, data.scenes, tmp_path
    )
    assert collect_sorted_rows(
        decoded.rows.drop("object_key", "dataset_id", "source_file")
    ) == [
        ("uw", hour(0), 0, 35.26439, 0, 7),
        ("uw", hour(6), 3, -1, 0, 2),
        ("uw", hour(6), 3, -1, 359, -1.5),
        ("vw", hour(6), 3, -1, 0, 20),
        ("vw", hour(6), 3, -1, 359, None),
    ]
    assert collect_sorted_rows(decoded.failures, "object_key") == [
        ("absent",),
        ("cut",),
        ("jpeg",),
    ]
    with pytest.raises(RequestError, match="drizzle/wind/vw"):
        require_codes(
            explode_variables(data.datasets),
            data.grib_codes.where("file_field != 'vw'"),
        )


@pytest.mark.parametrize(
    ("order", "leading", "expected"),
    [
        (0, b"", [5, 6, 8, 2, 2]),
        (1, b"\x14\x83", [20, 23, 28, 27, 26]),
        (2, b"\x14\x16\x83", [20, 22, 29, 35, 40]),
    ],
)
def test_complex_packing_decodes_to_hand_computed_values(order, leading, expected):
    # Two groups with bases 5 and 2 and bit widths 2 and 0. The first has offsets 0, 1 and 3; the second has two values.
    bases = 0b101_010_00
    widths = 0b10_00_0000
    lengths = 0b1_0_000000
    offsets = 0b00_01_11_00
    template = 3 if order else 2
    packing_section = struct.pack(
        ">5xIHfHHB11xIBBIBIBBB",
        5,
        template,
        100,
        1,
        0x8001,
        3,
        2,
        0,
        2,
        1,
        2,
        2,
        1,
        order,
        1,
    )
    data_section = bytes(5) + leading + bytes([bases, widths, lengths, offsets])
    values = grib._values(
        {
            grib.PACKING: packing_section,
            grib.BITMAP: bytes(5) + b"\xff",
            grib.DATA: data_section,
        },
        5,
    )
    assert values.tolist() == [(100 + 2 * packed) * 10 for packed in expected]
