"""Test the pipeline on documents with injected defects, and every query and stage on edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from isohyet.llm import queries
from isohyet.llm.decontamination import flag_contaminated
from isohyet.llm.encoding import Tokenizer
from isohyet.llm.language_id import fit_language_filters
from isohyet.llm.near_dedup import cluster_near_duplicates
from isohyet.llm.phrase_dedup import remove_repeated_phrases
from isohyet.llm.quality_rules import score_quality
from isohyet.llm.rule_ensemble import RuleEnsemble
from isohyet.llm.suffix_dedup import remove_repeated_bytes
from isohyet.llm.token_cache import count_tokens
from isohyet.llm.toxicity import ToxicityModel
from isohyet.sources import workspace
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.substring_dedup,
    queries.quality_rules,
    queries.token_counts,
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.minhash_near_dedup,
    queries.quality_classifier,
    queries.language_id,
    queries.toxicity,
    queries.fill_in_middle,
]
CONFLICTING_COLUMNS = dict.fromkeys(
    [
        "score",
        "n_words",
        "class_id",
        "is_duplicate",
        "contaminated",
        "body",
        "given",
        "_",
    ],
    "mine",
)
ITEM = generate_prose(1, 30, "bb")
PASSAGE = generate_prose(2, 60, "bb")
INJECTED_DOCS = {
    200: generate_prose(0, 150),
    201: generate_prose(1, 150) + " more",
    202: f"{generate_prose(202, 100)} {PASSAGE}",
    203: f"{PASSAGE}\n{generate_prose(203, 100)}",
    204: f"{generate_prose(204, 100)} {ITEM}",
    205: " ".join(generate_prose(3, 150).split()[:60]),
    206: generate_low_quality_text(206),
}


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    texts = (
        {n: generate_prose(n, 150) for n in range(40)}
        | {n: generate_low_quality_text(n) for n in range(100, 130)}
        | INJECTED_DOCS
    )
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 300),
        (5, texts[5]),
        (None, generate_prose(6, 150)),
        (None, None),
    ]
    docs = [
        {"doc_id": n, "text": text, "lang": "aa" if n else None, **CONFLICTING_COLUMNS}
        for n, text in rows
    ]
    labels = [
        {"doc_id": n, "quality": int(n < 100), "toxic": int(n >= 100)}
        for n in texts
        if n < 200
    ]
    benchmark = [{"item_id": 1, "text": ITEM}] * 2 + [{}]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        docs,
        [*labels, *labels[:9], {}, {"doc_id": 300}],
        benchmark,
    )


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


def test_each_stage_consumes_previous_stage_output(spark, odd_data, tmp_path):
    packed_df = corpus_pipeline.run(spark, odd_data, str(tmp_path))
    input_df = queries.read_table(spark, odd_data, "documents")
    stages = [
        input_df,
        *(
            spark.read.parquet(str(tmp_path / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    id_counts = [
        Counter(
            n for (n,) in collect_sorted_rows(stage.where("doc_id < 300"), "doc_id")
        )
        for stage in stages
    ]
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [[*range(100, 130), 206], [5, 200, 201], [205], [204]]

    assert all(stage.dtypes == input_df.dtypes for stage in stages)
    assert set(collect_sorted_rows(stages[-1], *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS.values())
    }
    output_by_id = collect_by_doc_id(
        stages[-1].where("doc_id < 300"), "text", "n_chars"
    )
    assert output_by_id[203] == (
        generate_prose(203, 100),
        len(generate_prose(203, 100)),
    )
    assert [output_by_id[n][0] for n in (6, 202)] == [
        generate_prose(6, 150),
        INJECTED_DOCS[202],
    ]
    assert (generate_prose(6, 150),) in collect_sorted_rows(
        stages[-1].where("doc_id IS NULL"), "text"
    )
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stages[-1], "doc_id")


def test_resumes_from_failed_packing_stage_and_cleans_up_scratch(
    spark, odd_data, tmp_path, monkeypatch
):
    started_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        workspace, "shared_root", lambda session: str(tmp_path / "shared")
    )

    def instrument_stage(name, stage):
        def run(*args):
            started_stages.append(name)
            should_fail = len(started_stages) == len(stage_names)
            return stage(*args).where(
                "raise_error('stopped by the test') IS NULL" if should_fail else "true"
            )

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, odd_data, str(tmp_path))
    resumed_rows, rerun_rows = (
        collect_sorted_rows(corpus_pipeline.run(spark, odd_data, str(tmp_path)))
        for _ in range(2)
    )
    assert (
        started_stages == [*stage_names, stage_names[-1]]
        and resumed_rows
        and resumed_rows == rerun_rows
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_checkpoints_are_not_reused_for_different_input(
    spark, odd_data, empty_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda spark, docs, folder: docs) for name in "ab"],
    )
    row_counts = [
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).count()
        for data_dir in (odd_data, empty_data)
    ]
    assert row_counts[0] > row_counts[1] == 0


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_row_and_same_result_for_duplicates(
    spark, odd_data, query
):
    rows = collect_sorted_rows(query(spark, odd_data).drop("held_out", "is_duplicate"))
    assert [row[:1] for row in rows] == collect_sorted_rows(
        queries.read_table(spark, odd_data, "documents"), "doc_id"
    )
    first, second = (row for row in rows if row[0] == 5)
    assert first == second
    null_text_result, empty_text_result = (
        row[1:] for row in rows if row[0] in (300, 301)
    )
    assert null_text_result == empty_text_result


def test_every_row_is_packed(spark, odd_data):
    first_pieces_df = queries.best_fit_packing(spark, odd_data).where("piece = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        queries.read_table(spark, odd_data, "documents"), "doc_id"
    )


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.best_fit_packing, corpus_pipeline.run]
)
def test_empty_input_returns_empty_results(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_operators_preserve_extra_columns_and_rows_with_null_or_duplicate_ids(
    spark, tmp_path
):
    text = generate_prose(1, 40)
    schema = (
        "doc_id long, text string, body string, key string, starts string, score string"
    )
    docs = make_df(
        spark, schema, [(n, text, "b", "k", "s", "old") for n in (1, 1, None)]
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, text)])
    column_names = (
        "lang lang_pred given counts votes n_words n_bytes digest count".split()
    )
    conflicting_df = docs.selectExpr("*", *(f"'aa' AS {name}" for name in column_names))
    tokenizer = Tokenizer(spark, queries.TOKENIZER_FILE)
    cases = [
        (remove_repeated_phrases(docs), "n_removed", [0, 0, 0]),
        (remove_repeated_bytes(docs), "size(removed)", [0, 0, 0]),
        (cluster_near_duplicates(docs), "is_duplicate", [False] * 3),
        (flag_contaminated(docs, benchmark_df), "contaminated", [False, True, True]),
        (RuleEnsemble(0.0, {}).score(docs), "score", [0.5] * 3),
        (ToxicityModel(0.0, {}).score(docs), "score", [0.5] * 3),
        (
            fit_language_filters(conflicting_df).identify(conflicting_df),
            "lang_pred || int(score)",
            ["aa1"] * 3,
        ),
        (
            score_quality(conflicting_df)[0],
            "n_words || given || counts",
            ["40aaaa"] * 3,
        ),
        (
            count_tokens(conflicting_df, tokenizer, tmp_path),
            "n_bytes || digest || count",
            [f"{len(text)}aaaa"] * 3,
        ),
    ]
    for result_df, column, values in cases:
        expected = [
            (n, text, "b", "k", "s", value) for n, value in zip((None, 1, 1), values)
        ]
        assert (
            collect_sorted_rows(
                result_df, "doc_id", "text", "body", "key", "starts", column
            )
            == expected
        )
