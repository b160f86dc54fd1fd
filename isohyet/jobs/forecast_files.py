"""Decode downloaded monthly forecast files into forecast rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.geo import wrap_longitude
from isohyet.operators.settings import explode_variables, get_scene_boxes
from isohyet.operators.spatial import join_cells_to_boxes
from isohyet.plans.requests import RequestError
from isohyet.schemas import CELL_KEYS, FORECAST_FIELD_KEYS
from isohyet.sources import grib
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.results import save_result


class DecodedForecasts(NamedTuple):
    """Forecast ``rows``, unreadable files with their ``error``, and fields missing from the readable files.

    Longitudes run from 0 to 360 as in the files, and from -180 to 180 in ``wrapped_rows``.
    """

    rows: DataFrame
    wrapped_rows: DataFrame
    failures: DataFrame
    absent_fields: DataFrame


def require_codes(variables: DataFrame, codes: DataFrame) -> None:
    """Raise ``RequestError`` if a configured forecast field is missing from ``codes``, before any file is read."""
    unmapped = (
        variables.select(*FORECAST_FIELD_KEYS)
        .dropna()
        .join(codes, FORECAST_FIELD_KEYS, "left_anti")
        .distinct()
        .collect()
    )
    if unmapped:
        raise RequestError(
            f"grib_codes lacks the fields {', '.join(sorted(map('/'.join, unmapped)))}"
        )


def decode_for_scenes(
    files: DataFrame,
    folder: ObjectFolder,
    datasets: DataFrame,
    codes: DataFrame,
    scenes: DataFrame,
    out_dir: str,
    decoder: grib.Decoder = grib.read_messages,
) -> DecodedForecasts:
    """Decode the configured fields of ``files`` (``dataset_id``, ``source_file``, ``object_key``) within the scenes.

    Each file is read once for all the variables that share it, and ``codes`` gives each field's parameter and level.
    Fields are cropped to the bounding box of all scenes during decoding, then filtered to the individual scenes.
    """
    variables = explode_variables(datasets)
    file_keys = ["dataset_id", "source_file"]
    bbox_expr = "struct(min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north)"
    crops = scenes.selectExpr(
        f"IF(count(*) > 0, array(struct('' AS scene, {bbox_expr} AS box)), array())"
    ).scalar()
    required_codes = grib.get_required_codes(codes, variables)
    files_with_codes = files.select(*file_keys, "object_key").join(
        required_codes, file_keys, "left"
    )
    windows = grib.decode_files(
        files_with_codes.withColumn("crops", crops), folder, decoder=decoder
    )
    decoded = save_result(windows, "decoded", out_dir)

    rows = grib.to_forecast_rows(decoded)
    lon_columns = {
        "stored_lon": F.col("lon"),
        "lon": F.round(wrap_longitude(), grib.DECIMALS),
    }
    points = join_cells_to_boxes(
        rows.select(*CELL_KEYS).distinct().withColumns(lon_columns),
        get_scene_boxes(scenes),
    )
    scene_cells = points.selectExpr(
        "lat", "stored_lon AS lon", "lon AS wrapped_lon"
    ).distinct()
    failures = decoded.where("error IS NOT NULL").select("object_key", "error")
    fields = F.broadcast(variables.select(*FORECAST_FIELD_KEYS).dropna().distinct())
    expected_fields = (
        files_with_codes.drop("codes")
        .join(failures, "object_key", "left_anti")
        .join(fields, file_keys)
    )
    absent_fields = expected_fields.join(
        decoded, ["object_key", "file_field"], "left_anti"
    )
    scene_rows = rows.join(scene_cells, CELL_KEYS)
    unwrapped_rows, wrapped_rows = (
        scene_rows.withColumn("lon", F.col(lon)).select(*rows.columns)
        for lon in ("lon", "wrapped_lon")
    )
    return DecodedForecasts(unwrapped_rows, wrapped_rows, failures, absent_fields)
