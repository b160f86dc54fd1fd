"""Exact candidate filtering for set similarity joins, using prefix, positional and length filters (Xiao et al., 2008).

Each set is ordered by ascending element frequency. The overlap of two sets is bounded by the suffixes starting at their
first common element, so similar sets must share a rare element. Pages built from the same template share only the most
frequent elements, and never become candidates unless the template alone makes them similar.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.llm.frames import HASH_JOIN
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.workspace import ScratchFolder


def build_prefix_groups(
    sets_df: DataFrame, threshold: float, scratch: ScratchFolder
) -> DataFrame:
    """Build candidate groups covering every pair of sets with different roots and Jaccard similarity >= ``threshold``.

    ``sets_df`` has ``doc_id``, its distinct ``elements``, and the ``root`` of its current cluster. Each group is keyed
    by ``hub``, its smallest set, and has one row for every other ``doc_id``, with the set size as ``weight``.
    ``leads`` is always true for the smaller of two similar members, so pairs where neither leads can be skipped.
    """
    doc_cols = ["doc_id", "root", "weight"]
    exploded = sets_df.selectExpr(
        "doc_id",
        "root",
        "bigint(size(elements)) AS weight",
        "explode(elements) AS element",
    )
    shared_elements = (
        exploded.groupBy("element")
        .count()
        .where("count > 1")
        .withColumn("holders", F.col("count"))
    )
    with_counts = salted_join(
        exploded, scratch.keep(shared_elements), ["element"], "doc_id", scratch
    )
    sorted_sets = with_counts.groupBy(*doc_cols).agg(
        F.expr("sort_array(collect_list(struct(holders, element)), false) AS order")
    )
    with_positions = sorted_sets.selectExpr(
        *doc_cols, "posexplode(order.element) AS (n_commoner, element)"
    )
    prefixes = with_positions.withColumn(
        "rest", F.expr("least(n_commoner + 1, weight)")
    ).where(_can_reach_threshold_sql(threshold, "rest"))

    # Similar sets are at most one size class apart, so they share a bucket in the smaller set's class.
    size_class = f"floor(ln(weight) / {math.log(1.001 / threshold)!r}D)"
    entries = scratch.keep(
        prefixes.selectExpr("*", "explode(array(0, 1)) AS below").selectExpr(
            *doc_cols,
            "rest",
            f"xxhash64(element, {size_class} - below) AS bucket",
            f"below = 0 AND {_can_reach_threshold_sql(threshold, 'weight')} AS leads",
        )
    )
    buckets = entries.groupBy("bucket").agg(
        *exprs(
            "min(struct(weight, doc_id)) FILTER (WHERE leads) AS smallest",
            "min(root) != max(root) AS is_mixed",
            "count(*) AS count",
        )
    )
    hubs = scratch.keep(
        buckets.where("smallest IS NOT NULL AND is_mixed").drop("is_mixed")
    )
    members = salted_join(
        entries, hubs, ["bucket"], "doc_id", scratch, hint=HASH_JOIN
    ).where(
        f"doc_id != smallest.doc_id AND weight >= smallest.weight AND {_can_reach_threshold_sql(threshold, 'smallest.weight')}"
    )
    return members.groupBy(*exprs("smallest.doc_id AS hub", "doc_id", "weight")).agg(
        F.bool_or("leads").alias("leads")
    )


def _can_reach_threshold_sql(threshold: float, other_size_col: str) -> str:
    """Return a SQL predicate for whether an overlap of ``rest`` elements with another set reaches ``threshold``."""
    return f"rest / (weight + {other_size_col} - rest) >= {float(threshold)!r}D"
