"""Test the ID pre-filter that lets non-matching documents bypass a join."""

import pytest

from isohyet.llm import id_filter
from isohyet.llm.id_filter import IdTable
from isohyet.sources.workspace import ScratchFolder

EVERY = range(-10_000, 10_000)
LISTED = range(-10_000, 10_000, 10)


def collect_doc_ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.collect())


@pytest.mark.parametrize(
    "max_words, most_suspects", [(id_filter.MAX_WORDS, 0.13), (100, 0.5), (10, 1)]
)
def test_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(id_filter, "MAX_WORDS", max_words)
    docs = spark.range(EVERY.start, EVERY.stop).selectExpr(
        "int(id) AS doc_id", "'a' AS word", "'b' AS bits"
    )
    with ScratchFolder(spark) as scratch:
        table = IdTable(
            spark.range(LISTED.start, LISTED.stop, LISTED.step).toDF("doc_id"), scratch
        )
        candidates_df, unmatched_df = table.split(docs)
        assert candidates_df.dtypes == unmatched_df.dtypes == docs.dtypes
        assert (
            "hashpartitioning"
            not in unmatched_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_doc_ids(candidates_df.union(unmatched_df)) == list(EVERY)
        assert candidates_df.count() <= most_suspects * len(EVERY)
        assert collect_doc_ids(table.concerned(docs)) == list(LISTED)


def test_empty_id_table_matches_no_documents(spark):
    docs = spark.range(5).selectExpr("nullif(id, 0) AS doc_id")
    with ScratchFolder(spark) as scratch:
        candidates_df, unmatched_df = IdTable(
            scratch.keep(docs.limit(0)).distinct(), scratch
        ).split(docs)
        assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


@pytest.mark.parametrize(
    "max_rows, strategy", [(100, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_large_id_table_falls_back_to_spillable_sort_merge_join(
    spark, monkeypatch, max_rows, strategy
):
    monkeypatch.setattr(id_filter, "MAX_HASHED_ROWS", max_rows)
    with ScratchFolder(spark) as scratch:
        matched_df = IdTable(spark.range(100).toDF("doc_id"), scratch).concerned(
            spark.range(90, 200).toDF("doc_id")
        )
        assert strategy in matched_df._jdf.queryExecution().executedPlan().toString()
        assert collect_doc_ids(matched_df) == list(range(90, 100))
