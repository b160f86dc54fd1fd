"""Check that overlapping scenes store the same values for the cells they share.

To avoid a per-slot self-join, each scene's cell values are packed into fixed-length date chunks before the shuffle.
Each chunk is then reduced to a *pattern*: which scenes cover which days, plus their values only if they conflict on
some day. Cells on which the overlapping scenes agree share one pattern, so scene pairs are generated once per
overlap and chunk, with extra pairs only where there is a difference to report.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.operators.slots import Span, fill_slots
from isohyet.schemas import CELL_KEYS, VARIABLE_KEYS

CHUNK_SPAN = Span(range(24))


def check_overlaps(cells: DataFrame) -> DataFrame:
    """Return shared and mismatched slot counts, first mismatch date and max difference per variable and scene pair."""
    pairs = _get_scene_pairs(_count_overlap_patterns(cells))
    # Pairs from a chunk with a conflict explode to one row per day. Other pairs keep one row with a null ``slot``.
    daily_pairs = pairs.selectExpr("*", "posexplode_outer(vals_a) AS (slot, val_a)")
    compared = daily_pairs.selectExpr("*", "vals_b[slot] AS val_b")
    return compared.groupBy(*VARIABLE_KEYS, "scene_a", "scene_b").agg(
        *exprs(
            "sum(n_cells * n_days) FILTER (WHERE coalesce(slot, 0) = 0) AS n_shared",
            "sum(IF(val_a != val_b, n_cells, 0)) AS n_differ",
            "min(first_day + slot) FILTER (WHERE val_a != val_b) AS first_differ",
            "max(greatest(nanvl(abs(double(val_a) - val_b), NULL), IF(both_have_data, 0D, NULL))) AS max_diff",
        )
    )


def _count_overlap_patterns(cells: DataFrame) -> DataFrame:
    """Count the cells per distinct pattern, for chunks covered by more than one scene."""
    chunk_keys = [*CELL_KEYS, *VARIABLE_KEYS, "first_day"]
    # Encode nodata as NaN so that it compares equal to itself and null only means a missing row.
    daily_cells = cells.selectExpr(
        "* EXCEPT (val)",
        "coalesce(val, float('NaN')) AS val",
        f"pmod(unix_date(obs_date), {len(CHUNK_SPAN.slots)}) AS slot",
        "obs_date - slot AS first_day",
    )
    scene_struct = f"struct(scene, seen, with_data, array({', '.join(CHUNK_SPAN.columns)}) AS vals)"
    has_conflict = " OR ".join(
        f"min({name}) != max({name})" for name in CHUNK_SPAN.columns
    )
    # A single shuffle on the chunk hash serves both to drop the many single-scene chunks and to group the rest.
    packed = fill_slots(daily_cells, [*chunk_keys, "scene"], CHUNK_SPAN).withColumn(
        "stretch_hash", F.xxhash64(*chunk_keys)
    )
    shared_chunks = (
        packed.repartition("stretch_hash")
        .withColumn(
            "n_scenes",
            F.count("*").over(Window.partitionBy("stretch_hash", *chunk_keys)),
        )
        .where("n_scenes > 1")
        .groupBy("stretch_hash", *chunk_keys)
        .agg(
            *exprs(
                f"sort_array(collect_list({scene_struct})) AS held",
                f"{has_conflict} AS in_dispute",
            )
        )
    )
    pattern_columns = [
        "held.scene AS scenes",
        "held.seen",
        "held.with_data",
        "IF(in_dispute, held.vals, NULL) AS vals",
    ]
    patterns = shared_chunks.selectExpr(*VARIABLE_KEYS, "first_day", *pattern_columns)
    return patterns.groupBy(*patterns.columns).agg(F.expr("count(*) AS n_cells"))


def _get_scene_pairs(patterns: DataFrame) -> DataFrame:
    """Return the scene pairs in each pattern that share at least one day."""
    first_scenes = patterns.selectExpr(
        "*", "explode(sequence(0, size(scenes) - 2)) AS a"
    )
    pairs = first_scenes.selectExpr(
        "*", "explode(sequence(a + 1, size(scenes) - 1)) AS b"
    )
    return pairs.where("(seen[a] & seen[b]) != 0").selectExpr(
        *VARIABLE_KEYS,
        "first_day",
        "n_cells",
        "scenes[a] AS scene_a",
        "scenes[b] AS scene_b",
        "vals[a] AS vals_a",
        "vals[b] AS vals_b",
        "bit_count(seen[a] & seen[b]) AS n_days",
        "(with_data[a] & with_data[b]) != 0 AS both_have_data",
    )
