"""Tests for the training behaviour and held-out accuracy of the quality, language and toxicity models."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from isohyet.llm import queries
from isohyet.llm.fitting import sample_labelled_docs, sigmoid
from isohyet.llm.language_id import HASHES, LanguageFilters, fit_language_filters
from isohyet.llm.quality_rules import REJECT, fit_label_model, score_quality
from isohyet.llm.rule_ensemble import fit_quality_classifier, fit_rule_ensemble, holds
from isohyet.llm.toxicity import fit_toxicity_classifier
from isohyet.sources.workspace import ScratchFolder
from tests.builders import make_df, read_table, collect_sorted_rows
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, label int"


def held_out_positive_rates(df, data_dir: str, label_col: str) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each true label."""
    labelled_df = df.where("held_out").join(
        queries.read_table(df.sparkSession, data_dir, "labels"), "doc_id"
    )
    return dict(labelled_df.groupBy(label_col).avg("predicted").collect())


def test_quality_counts_match_duckdb(spark, small_data, tmp_path):
    threshold_text = "a b c d e f g h i " * 2 + generate_prose(1, 42)
    boundary_texts = [
        "x\n \nx\n \nx\r\nx",
        threshold_text,
        "w " * 8,
        "w " * 9,
        generate_prose(1, 19),
        generate_prose(1, 20),
    ]
    edge_case_docs = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS + boundary_texts)
    ]
    data_dir = write_corpus(
        tmp_path, read_table(small_data, "documents") + edge_case_docs
    )
    result = queries.quality_rules(spark, data_dir)
    assert_same_table(
        result.drop("kept", "p_good"),
        run_sql(queries.duckdb_sql("quality_counts"), data_dir),
    )
    assert result.where("base_failed AND kept").isEmpty()


def test_label_model_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.8])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.75])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 4)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.01)


def test_single_failed_rule_does_not_reject_document(spark):
    good_texts = [generate_prose(n, 200) for n in range(60)] + [
        generate_prose(60, 200).upper()
    ]
    scored_df, _ = score_quality(
        documents(
            spark,
            good_texts + [generate_low_quality_text(n) for n in range(15)] + [None],
        )
    )
    predictions = collect_by_doc_id(scored_df, "is_good", "votes")
    assert {doc_id for doc_id, (is_good, _) in predictions.items() if is_good} == set(
        range(61)
    )
    assert REJECT in predictions[60][1]


def test_clean_corpus_has_no_rejected_documents(spark):
    scored_df, _ = score_quality(
        documents(
            spark,
            [generate_prose(n, 30 + 9 * n, "aa" if n % 4 else "bb") for n in range(80)],
        )
    )
    assert scored_df.where("NOT is_good").isEmpty()


def test_quality_rules_match_unseen_labels(spark, medium_data):
    scored_df = queries.quality_rules(spark, medium_data).join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    )
    base_passed_df = scored_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    keep_rates = dict(base_passed_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.02


def test_rule_ensemble_learns_sparse_conjunction_and_spark_scores_match(spark):
    features = dict(zip("abc", np.random.default_rng(0).random((3, 1500))))
    labels = ((features["a"] > 0.4) & (features["b"] <= 0.7)).astype(int)
    model = fit_rule_ensemble(
        {name: column[:1000] for name, column in features.items()},
        labels[:1000],
        penalty=2,
    )
    scores = sigmoid(
        model.intercept
        + sum(weight * holds(rule, features) for rule, weight in model.weights.items())
    )
    assert ((scores >= 0.5) == labels)[1000:].mean() > 0.98
    assert len(model.weights) <= 10 and " and " in str(model)
    features_df = make_df(
        spark, "a double, b double, c double", list(zip(*features.values()))
    )
    scored_df = features_df.select(
        model.expression({name: features_df[name] for name in features})
    )
    assert [score for (score,) in scored_df.collect()] == pytest.approx(scores)


def test_predicts_quality_for_held_out_documents(spark, medium_data):
    rates = held_out_positive_rates(
        queries.quality_classifier(spark, medium_data), medium_data, "quality"
    )
    assert rates[1] > 0.97 and rates[0] < 0.1


def test_predicts_toxicity_for_held_out_documents(spark, large_data):
    rates = held_out_positive_rates(
        queries.toxicity(spark, large_data), large_data, "toxic"
    )
    assert rates[1] > 0.9 and rates[0] < 0.01


@pytest.mark.parametrize(
    "query, remainder, divisor",
    [
        (queries.quality_classifier, 0, 5),
        (queries.language_id, 0, 5),
        (queries.toxicity, 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_data, tmp_path, query, remainder, divisor
):
    docs, labels = read_table(small_data, "documents"), read_table(small_data, "labels")
    held_out_ids = {
        row["doc_id"]
        for row in docs
        if zlib.crc32(b"%d" % row["doc_id"]) % divisor == remainder
    }
    docs = [
        {**row, "lang": "xx"} if row["doc_id"] in held_out_ids else row for row in docs
    ]
    labels = [
        {**row, "quality": 0, "toxic": 1} if row["doc_id"] in held_out_ids else row
        for row in labels
    ]
    baseline_rows = collect_sorted_rows(query(spark, small_data))
    assert (
        collect_sorted_rows(
            query(spark, write_corpus(tmp_path, docs[::-1], labels[::-1]))
        )
        == baseline_rows
    )
    assert {row[0] for row in baseline_rows if row[1]} == held_out_ids


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, ["text"] * 400)
    edge_case_labels = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (999, 1), (3, 1)]
    labels = make_df(
        spark, LABELS_SCHEMA, edge_case_labels + [(n, n % 2) for n in range(3, 400)]
    )
    with ScratchFolder(spark) as scratch:
        assert collect_sorted_rows(
            sample_labelled_docs(docs, labels, 1000, scratch), "doc_id"
        ) == [(n,) for n in range(3, 400)]
        sample = collect_sorted_rows(sample_labelled_docs(docs, labels, 20, scratch))
        assert len(sample) == 20
        assert sample == collect_sorted_rows(
            sample_labelled_docs(
                docs.repartition(3), labels.repartition(5), 20, scratch
            )
        )


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_classifier])
def test_single_class_training_gives_constant_score(spark, fit):
    docs = documents(spark, [generate_prose(n, 30) for n in range(9)] + [None])
    scores = collect_by_doc_id(
        fit(docs, make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(9)])).score(
            docs
        ),
        "score",
    )
    assert list(scores.values()) == pytest.approx([0.95] * 10)


def test_identity_term_swapping_removes_bias_on_neutral_mentions(spark):
    # Deliberately biased synthetic training data: one identity term appears only in toxic examples.
    insults = ["vile", "rotten", "foul"]
    toxic = [
        f"{generate_prose(n, 6)} muslim people are {insults[n % 3]}." for n in range(45)
    ]
    toxic += [
        f"{generate_prose(n, 6)} those people are {insults[n % 3]}."
        for n in range(45, 54)
    ]
    clean = [
        f"{generate_prose(n, 6)} {('christian', 'those')[n % 2]} people are here."
        for n in range(60, 200)
    ]
    docs = documents(spark, toxic + clean)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
    )
    eval_docs = documents(
        spark,
        [
            "My muslim neighbour bakes.",
            "My christian neighbour bakes.",
            "Hindu people are vile.",
        ],
    )
    baseline_scores, paired_scores = (
        collect_by_doc_id(
            fit_toxicity_classifier(docs, labels, pairing=pairing).score(eval_docs),
            "score",
        )
        for pairing in (0, 1)
    )
    assert baseline_scores[0] > 10 * baseline_scores[1]
    assert (
        paired_scores[0] == pytest.approx(paired_scores[1], rel=0.05)
        and paired_scores[0] < 0.05
    )
    assert paired_scores[2] > 0.9


def test_learns_large_toxic_vocabulary(spark):
    # 4,000 synthetic insults, each appearing in three training texts and one held-out text.
    insults = [f"x{n:04d}" for n in range(4000)]
    rng = random.Random(0)
    toxic = [
        f"{generate_prose(rng.randrange(99), 8)} {insult}"
        for insult in insults
        for _ in range(3)
    ]
    clean = [generate_prose(n % 99, 9) for n in range(3 * len(toxic))]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(toxic + clean))],
    )
    model = fit_toxicity_classifier(
        documents(spark, toxic + clean), labels, max_rows=len(toxic + clean)
    )
    assert len(model.weights) >= len(insults)
    eval_texts = [
        f"{generate_prose(100 + n, 8)} {insult}" for n, insult in enumerate(insults)
    ] + [generate_prose(-n, 9) for n in range(500)]
    flagged_df = model.score(documents(spark, eval_texts)).where(
        f"score >= {queries.MIN_TOXICITY_SCORE}"
    )
    true_positives, false_positives = flagged_df.selectExpr(
        "count_if(doc_id < 4000)", "count_if(doc_id >= 4000)"
    ).first()
    assert true_positives >= 0.9 * len(insults) and false_positives == 0


def test_identifies_languages_with_multi_byte_masks(spark):
    alphabets = {
        f"x{n}": "".join(chr(0x4E00 + 20 * n + k) for k in range(20)) for n in range(8)
    }
    train_rows = [
        (generate_prose(n, 300, lang), lang) for n, lang in product(range(5), SYLLABLES)
    ]
    train_rows += [(text, lang) for lang, text in alphabets.items()] + [
        (None, "aa"),
        (generate_prose(0, 50, "cc"), None),
    ]
    filters = fit_language_filters(
        make_df(spark, "text string, lang string", train_rows)
    )
    excerpts = {lang: text[3:9] for lang, text in alphabets.items()}
    texts = {lang: generate_prose(99, 4, lang).upper() for lang in SYLLABLES} | excerpts
    docs = documents(spark, [*texts.values(), None, "", "12 ² ...", "ω"])
    result = collect_by_doc_id(filters.identify(docs), "lang_pred", "score")
    assert [result[n][0] for n in range(len(texts))] == list(texts)
    assert all(0.5 < result[n][1] <= 1 for n in range(len(texts)))
    assert [result[len(texts) + n] for n in range(4)] == [("und", 0)] * 3 + [
        (filters.languages[0], 0)
    ]


def test_language_scores_correct_for_saturated_bloom_filter_false_positives(spark):
    sparse_filters = fit_language_filters(
        make_df(spark, "text string, lang string", [(generate_prose(0, 6), "aa")])
    )
    saturated_masks = (
        np.random.default_rng(0).random(sparse_filters.masks.shape) < 0.95
    ).astype(np.uint8) << 6
    masks = sparse_filters.masks | saturated_masks
    text = generate_prose(1, 3000).encode()
    assert (
        LanguageFilters(["aa", "noise"], masks, np.zeros(2)).shares(text).argmax() == 1
    )
    assert (
        LanguageFilters(["aa", "noise"], masks, np.array([0, 0.95**HASHES]))
        .shares(text)
        .argmax()
        == 0
    )


def test_predicts_language_for_held_out_documents(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    held_out_df = (
        queries.language_id(spark, medium_data).where("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
