"""Tests that salted joins match unsalted joins and mitigate key skew without broadcast joins or AQE."""

import pytest
from pyspark.sql import functions as F

from isohyet.operators import hot_keys
from isohyet.operators.components import connected_components
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.workspace import ScratchFolder, session_settings
from tests.builders import make_df, collect_sorted_rows

NO_BROADCAST_OR_AQE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 2)
    keys = ["hot"] * 9 + ["unknown"] * 5 + [None] * 5 + ["rare"]
    skewed_df = make_df(
        spark, "id long, key string", [*enumerate(keys), (0, "hot"), (None, "hot")]
    )
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("rare", 3), ("unused", 4), (None, 5)],
    )
    with ScratchFolder(spark) as scratch:
        assert collect_sorted_rows(
            salted_join(skewed_df, lookup_df, ["key"], "id", scratch, how)
        ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("left_out", [[], ["count"]])
def test_salted_join_distributes_hot_key_across_partitions(spark, left_out):
    skewed_df = spark.range(400_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    with ScratchFolder(spark) as scratch, session_settings(
        spark, NO_BROADCAST_OR_AQE_CONFIG
    ):
        lookup_df = scratch.keep(skewed_df.groupBy("key").count().drop(*left_out))
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", scratch)
        partition_counts = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert joined_df.columns == ["key", "id"]
    assert sum(partition_counts) == 400_000 and max(partition_counts) < 100_000


def test_connected_components_handles_hot_root_node(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 2)
    edges_df = make_df(
        spark,
        "a long, b long",
        [(1, 2), (2, 3), *((3, leaf) for leaf in range(4, 30)), (40, 41)],
    )
    with ScratchFolder(spark) as scratch:
        assert collect_sorted_rows(connected_components(edges_df, [], scratch)) == [
            *((node, 1) for node in range(2, 30)),
            (41, 40),
        ]
