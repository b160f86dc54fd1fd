"""The cube store's compacted layout: one Parquet partition per block of a series, and a manifest of current blocks.

Reads look up their blocks in the manifest and pass only those folders to Spark, so nothing else is listed or opened.
The blocks of one series and ``time_block`` form a *period*. A period is always written in full, to a new folder.

Small cubes in the same bucket (``shelf``) share a partition per variable and ``time_block``, so the file count scales
with data volume, not the number of scenes. A shared partition uses the shelf name as its scene and -1 for both spatial
block indices, and each row stores its own scene in ``member``. It is also always written in full.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet import schemas
from isohyet.functions import exprs
from isohyet.operators import cubes
from isohyet.schemas import CELL_KEYS, SERIES_KEYS
from isohyet.sources.batches import BatchLog, Table

_BLOCK_INDEX_SCHEMA = "time_block INT, lat_block INT, lon_block INT"

BLOCKS = Table(
    "blocks",
    f"{schemas.CUBE_CELLS}, origin_id BIGINT, member STRING, {_BLOCK_INDEX_SCHEMA}",
    tuple(cubes.BLOCK_KEYS),
    sort_by=("member", *CELL_KEYS, "obs_date"),
)
CURRENT_BLOCKS = Table(
    "current_blocks",
    f"""
    dataset_id STRING, scene STRING, var_name STRING, {_BLOCK_INDEX_SCHEMA}, shelf STRING, written_by INT,
    box STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>, first_date DATE, last_date DATE
    """,
    sort_by=tuple(cubes.BLOCK_KEYS),
)
BLOCK_SIZES = Table("block_sizes", "dataset_id STRING, days INT, lats INT, lons INT")

PERIOD_PARTITION_COLUMNS = ["written_by", *cubes.BLOCK_KEYS[:-2]]
BLOCK_PARTITION_COLUMNS = ["written_by", *cubes.BLOCK_KEYS]

# The characters that Spark escapes in partition folder names, and its placeholder for an empty partition value.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_storage_keys(df: DataFrame) -> DataFrame:
    """Map the scene and indices of cells, blocks or periods to partition values, which differ if ``shelf`` is set."""
    index_exprs = {
        name: f"IF(shelf IS NULL, {name}, -1)"
        for name in cubes.BLOCK_KEYS[-2:]
        if name in df.columns
    }
    scene_exprs = {
        "member": "IF(shelf IS NULL, NULL, scene)",
        "scene": "coalesce(shelf, scene)",
    }
    return df.withColumns(
        {name: F.expr(expr) for name, expr in (scene_exprs | index_exprs).items()}
    ).drop("shelf")


def _from_storage_keys(df: DataFrame) -> DataFrame:
    """Invert :func:`to_storage_keys`. Shared partitions are scanned separately so that scene filters push down."""
    logical_keys = {
        "shelf": F.col("scene"),
        "scene": F.col("member"),
        "lat_block": F.lit(0),
        "lon_block": F.lit(0),
    }
    shared_rows = df.where("lat_block < 0").withColumns(logical_keys)
    return (
        df.where("lat_block >= 0")
        .unionByName(shared_rows, allowMissingColumns=True)
        .drop("member")
    )


def list_blocks(block_cells: DataFrame, batch_number: int) -> DataFrame:
    """Build the ``CURRENT_BLOCKS`` rows for the cells that a batch has written."""
    bbox_agg = "struct(min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north) AS box"
    date_aggs = "min(obs_date) AS first_date", "max(obs_date) AS last_date"
    extents = block_cells.groupBy(*cubes.BLOCK_KEYS, "shelf").agg(
        *exprs(bbox_agg, *date_aggs)
    )
    return extents.withColumn("written_by", F.lit(batch_number))


def find_affected_periods(
    blocks: DataFrame,
    slices: DataFrame,
    grids: DataFrame,
    block_sizes: Mapping[str, cubes.BlockSize],
) -> DataFrame:
    """Return the storage keys of the periods that contain ``slices``, or did before their cube's time axis shifted."""
    grouped_slices = cubes.with_time_block(slices, grids, block_sizes).groupBy(
        *SERIES_KEYS
    )
    per_series = grouped_slices.agg(
        *exprs("collect_set(time_block) AS numbers", "collect_set(obs_date) AS days")
    )
    is_affected = "array_contains(numbers, time_block) OR exists(days, day -> day >= first_date AND day <= last_date)"
    return (
        to_storage_keys(blocks.join(per_series, SERIES_KEYS).where(is_affected))
        .select(*PERIOD_PARTITION_COLUMNS)
        .distinct()
    )


def exclude_blocks_in_periods(blocks: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the blocks that are not stored under the partitions of the given periods."""
    return _from_storage_keys(
        to_storage_keys(blocks).join(periods, PERIOD_PARTITION_COLUMNS, "left_anti")
    )


def get_partition_paths(
    blocks: DataFrame, partition_columns: Sequence[str]
) -> list[str]:
    """Return the partition paths of the given blocks or periods.

    Collecting them is safe: there are fewer paths than files, which the driver lists anyway.
    """

    def format_segment(column: str, value: object) -> str:
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        return f"{'batch' if column == 'written_by' else column}={escaped or _HIVE_DEFAULT_PARTITION}"

    return sorted(
        "/".join(map(format_segment, partition_columns, row))
        for row in blocks.select(*partition_columns).distinct().collect()
    )


def read_blocks(log: BatchLog, partition_paths: Sequence[str]) -> DataFrame:
    return _from_storage_keys(
        log.read_folders(BLOCKS, partition_paths).fillna("", SERIES_KEYS)
    )
