"""Build cubes from downloaded GeoTIFF and NetCDF files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators import cubes, ledger
from isohyet.operators.rasters import prepare_cells_for_write, pixel_count
from isohyet.operators.settings import get_variable_lookup, get_scene_boxes
from isohyet.schemas import SLICE_KEYS, VARIABLE_KEYS
from isohyet.sources.cube_store import (
    CELLS,
    GRIDS,
    LEDGER,
    QUARANTINE,
    SLICES,
    CubeStore,
)
from isohyet.sources.objects import ObjectFolder
from isohyet.sources.payloads import (
    DECODERS,
    Decoder,
    decode_downloads,
    get_latest_slices,
)
from isohyet.sources.workspace import ScratchFolder


def ingest(
    store: CubeStore,
    fetches: DataFrame,
    datasets: DataFrame,
    scenes: DataFrame,
    source_kind: str,
    as_of: date,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Write all downloaded slices of one source kind, using the latest download for each slice.

    Intended for building a store from files: ledgers are not checked, and each cube's axes are extended to cover
    its files. To load only pending days onto fixed axes, use a feed.
    Returns the files that were quarantined.
    """
    variables = get_variable_lookup(datasets).where(F.col("source_kind") == source_kind)
    staging = ObjectFolder(store.spark, f"{store.log.root}/staging")
    source_fetches = fetches.join(variables, VARIABLE_KEYS, "left_semi").join(
        get_scene_boxes(scenes), "scene"
    )
    files = decode_downloads(
        source_fetches, datasets, staging, decoder or DECODERS[source_kind]
    )
    with ScratchFolder(store.spark) as scratch, store.log.batch() as batch:
        decoded, n_pixels = scratch.keep_measured(files, pixel_count())
        slice_metadata = get_latest_slices(
            decoded.select(*SLICE_KEYS, "origin_id", "landed_at", "status")
        )
        batch.append(
            {
                GRIDS: cubes.ensure_grids_for_slices(
                    decoded.where("status = 'written'"), store.grids(), datasets, as_of
                ),
                CELLS: prepare_cells_for_write(get_latest_slices(decoded), n_pixels),
                SLICES: slice_metadata.selectExpr(
                    "*", "status AS outcome", "NULL AS message"
                ),
                QUARANTINE: decoded.where("reason IS NOT NULL"),
            }
        )
        written = batch.appended(SLICES).selectExpr(*SLICE_KEYS, "outcome AS status")
        missing = decoded.where("status = 'missing'").select(*SLICE_KEYS, "status")
        batch.append({LEDGER: ledger.build_from_days(written.unionByName(missing))})
    return batch.appended(QUARANTINE).distinct()
