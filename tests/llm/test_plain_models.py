"""Test the quality, language and toxicity models against pure-Python reference implementations."""

import math
import string
import unicodedata
from collections import Counter

import pytest

from isohyet.llm import queries
from isohyet.llm.language_id import fit_language_filters
from isohyet.llm.quality_rules import RULES, score_quality
from isohyet.llm.rule_ensemble import fit_quality_classifier
from isohyet.llm.toxicity import fit_toxicity_classifier
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_low_quality_text,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, label int"
GOOD = [generate_prose(n, 30 + 5 * n) for n in range(30)]
BAD = [generate_low_quality_text(n) for n in range(12)]
TEXTS = [*GOOD, *BAD, "x\n \nx\nx y", *EDGE_CASE_TEXTS]
COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def logistic(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def measures(text: str | None) -> dict[str, float]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.strip(string.whitespace)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_words, n_chars, n_lines = (max(len(items), 1) for items in (words, chars, lines))

    def count_chars(charset: str) -> int:
        return sum(map(chars.count, charset))

    n_letters = count_chars(string.ascii_letters) + sum(c > "\x7f" for c in chars)
    n_dup_lines = len(lines) - len(set(lines))
    return dict(
        zip(
            COUNT_COLUMNS,
            (
                len(words),
                len(chars),
                count_chars("#*$%&|<>"),
                n_dup_lines,
                len(repeated),
            ),
        )
    ) | {
        "words": len(words),
        "word_length": len(chars) / n_words,
        "words_per_line": len(words) / n_lines,
        "symbols_per_word": count_chars("#*$%&|<>") / n_words,
        "exclamations_per_word": count_chars("!") / n_words,
        "stops_per_word": count_chars(".?") / n_words,
        "letter_share": n_letters / n_chars,
        "capital_share": count_chars(string.ascii_uppercase) / max(n_letters, 1),
        "digit_share": count_chars(string.digits) / n_chars,
        "punctuation_share": count_chars(string.punctuation) / n_chars,
        "short_word_share": sum(len(word.encode()) <= 3 for word in words) / n_words,
        "dup_line_share": n_dup_lines / n_lines,
        "top_word_share": (max(Counter(words).values(), default=1) - 1) / n_words,
        "doubled_word_share": sum(a == b for a, b in zip(words, words[1:])) / n_words,
        "repeat_word_share": len(repeated) / n_words,
        "variety": math.log(len(set(words)) + 2) / math.log(len(words) + 2),
    }


def test_quality_counts_votes_and_posteriors_match_reference(spark):
    def compute_vote(rule, stats) -> int:
        severity = (stats[rule.statistic] - rule.good) / (rule.bad - rule.good)
        return ((severity <= 0) - (severity >= 1)) * bool(stats["n_words"])

    def estimate_accuracy(rule_index: int, label: int, weights: list[float]) -> float:
        cast_votes = [
            (row[rule_index], weight)
            for row, weight in zip(votes, weights)
            if row[rule_index]
        ]
        return (sum(weight for vote, weight in cast_votes if vote == label) + 8) / (
            sum(weight for _, weight in cast_votes) + 10
        )

    doc_stats = list(map(measures, TEXTS))
    votes = [[compute_vote(rule, stats) for rule in RULES] for stats in doc_stats]
    p_good = [0.5 ** row.count(-1) for row in votes]
    for _ in range(200):
        prior, p_bad = (sum(p_good) + 8) / (len(p_good) + 10), [1 - p for p in p_good]
        accuracies = [
            (estimate_accuracy(i, 1, p_good), estimate_accuracy(i, -1, p_bad))
            for i in range(len(RULES))
        ]
        likelihood_ratios = [
            {1: max(a / (1 - b), 1), 0: 1, -1: min((1 - a) / b, 1)}
            for a, b in accuracies
        ]
        p_good = [
            1
            / (
                1
                + (1 - prior) / prior / math.prod(map(dict.get, likelihood_ratios, row))
            )
            for row in votes
        ]

    scored_df, _ = score_quality(documents(spark, TEXTS))
    rows = zip(doc_stats, votes, p_good)
    expected = [
        (*map(stats.get, COUNT_COLUMNS), row, pytest.approx(p, abs=1e-6))
        for stats, row, p in rows
    ]
    assert collect_by_doc_id(scored_df, *COUNT_COLUMNS, "votes", "p_good") == dict(
        enumerate(expected)
    )


def test_quality_classifier_sums_weights_of_matching_rules(spark):
    docs = documents(spark, TEXTS)
    labels = [(n, int(n < len(GOOD))) for n in range(len(GOOD + BAD))]
    model = fit_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))

    def score(stats: dict[str, float]) -> float:
        matched_rules = (
            rule
            for rule in model.weights
            if all(
                (stats[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        return logistic(model.intercept + sum(map(model.weights.get, matched_rules)))

    expected = {doc_id: score(measures(text)) for doc_id, text in enumerate(TEXTS)}
    assert collect_by_doc_id(model.score(docs), "score") == pytest.approx(expected)
    assert [(doc_id, round(expected[doc_id])) for doc_id, _ in labels] == labels


def test_language_id_matches_exact_ngram_set_reference(spark):
    def extract_ngrams(text: str) -> list[str]:
        normalised = unicodedata.normalize("NFKC", text).casefold()
        letters = "".join(
            char if unicodedata.category(char)[0] in "LM" else " "
            for char in normalised
        )
        padded = f" {' '.join(letters.split())} "
        return [
            padded[start : start + n]
            for n in (2, 4)
            for start in range(len(padded) - n + 1)
        ]

    training = {
        lang: generate_prose(0, 400, lang) + " " + generate_prose(1, 3, "aa")
        for lang in SYLLABLES
    }
    counts = sorted(
        ((Counter(extract_ngrams(text)), lang) for lang, text in training.items()),
        key=lambda c: -c[0].total(),
    )
    ngrams_by_lang = {
        lang: {
            ngram
            for ngram, n in lang_counts.items()
            if all(
                n / lang_counts.total() >= 0.1 * c[ngram] / c.total() for c, _ in counts
            )
        }
        for lang_counts, lang in counts
    }

    def identify(text: str) -> tuple:
        if not any(map(str.isalpha, text)):
            return "und", 0
        ngrams = extract_ngrams(text)
        scores = {
            lang: sum(ngram in ngrams_by_lang[lang] for ngram in ngrams) / len(ngrams)
            for lang in ngrams_by_lang
        }
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()), abs=1e-6
        )

    texts = [
        f"{generate_prose(n, 9, a)} {generate_prose(n, n, b)}"
        for n in (2, 30)
        for a in SYLLABLES
        for b in SYLLABLES
    ] + EDGE_CASE_TEXTS
    filters = fit_language_filters(
        make_df(spark, "lang string, text string", list(training.items()))
    )
    expected = {doc_id: identify(text or "") for doc_id, text in enumerate(texts)}
    assert (
        collect_by_doc_id(
            filters.identify(documents(spark, texts)), "lang_pred", "score"
        )
        == expected
    )


def test_toxicity_weights_minimise_loss_with_counterfactual_logit_pairing(spark):
    # Synthetic sentences of varying length. Words are too short to be stemmed, and "elves" is mostly in toxic examples.
    toxic = [["elves", "so", ("vile", "foul")[n % 2], *["so"] * n] for n in range(24)]
    clean = [
        ["elves" if n < 2 else "imps", "so", "kind", *["so"] * n] for n in range(36)
    ]
    docs = documents(spark, [" ".join(words) for words in toxic + clean])
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < len(toxic))) for n in range(60)]
    )
    model = fit_toxicity_classifier(
        docs, labels_df, ["elves imps"], pairing=0.02, penalty=0.5
    )
    fitted = {"": model.intercept} | {
        word.decode(): weight for word, weight in model.weights.items()
    }
    assert fitted.keys() == {"", "elves", "vile", "foul"}

    def logit(words: list[str], weights: dict[str, float]) -> float:
        scale = 300 / (len(words) + 100)
        return weights[""] + sum(
            weights.get(word, 0) * math.sqrt(n * scale)
            for word, n in Counter(words).items()
        )

    def loss(weights: dict[str, float]) -> float:
        total = 0
        for sign, texts in ((1, toxic), (-1, clean)):
            for words in texts:
                counterfactual = [
                    {"elves": "imps", "imps": "elves"}.get(word, word) for word in words
                ]
                total -= (
                    math.log(logistic(sign * logit(words, weights))) / len(texts) / 2
                )
                total += (
                    0.02
                    * (logit(words, weights) - logit(counterfactual, weights)) ** 2
                    / 60
                )
        for word in weights.keys() - {""}:
            precision = sum(word in words for words in toxic) / (
                sum(word in words for words in toxic + clean) + 2
            )
            total += 0.5 / 60 / precision**3 * (weights[word] + weights[word] ** 2 / 2)
        return total

    assert all(
        loss(fitted) < loss(fitted | {name: fitted[name] + step})
        for name in fitted
        for step in (-0.003, 0.003)
    )
    expected = {
        doc_id: logistic(logit(words, fitted))
        for doc_id, words in enumerate(toxic + clean)
    }
    assert collect_by_doc_id(model.score(docs), "score") == pytest.approx(expected)


@pytest.mark.parametrize(
    "threshold", [queries.MIN_QUALITY_SCORE, queries.MIN_TOXICITY_SCORE]
)
def test_prediction_threshold_is_inclusive(spark, threshold):
    scored_df = make_df(
        spark,
        "doc_id long, score double",
        [(0, math.nextafter(threshold, 0)), (1, threshold)],
    )
    assert collect_by_doc_id(
        queries._select_predictions(scored_df, (0, 5), threshold), "predicted"
    ) == {0: 0, 1: 1}
