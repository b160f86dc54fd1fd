"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns that the identity term itself is toxic.
To counter this, each labelled sentence with an identity term is paired with a copy in which the term is swapped, and
training penalises any score difference. The model is sparse logistic regression on word and stem densities.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.fitting import (
    sample_labelled_docs,
    lasso,
    log_odds,
    logistic_loss,
    probability,
)
from isohyet.llm.frames import make_row_udf, to_utf8
from isohyet.llm.text import normalised_words
from isohyet.sources.tasks import Record, map_records
from isohyet.sources.workspace import ScratchFolder

MAX_TRAINING_ROWS = 20_000

# Neutral terms for demographic groups. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european latino hispanic arab indigenous",
    "american mexican chinese indian nigerian german french russian turkish",
    "americans mexicans indians africans asians europeans arabs immigrants refugees",
    "gay lesbian bisexual straight queer transgender trans nonbinary homosexual heterosexual",
    "man woman boy girl",
    "men women boys girls",
    "male female",
    "deaf blind disabled autistic elderly young",
)

_SENTENCE_END = re.compile(rb"[.!?\n]")
# A stem is a fixed-length byte prefix, shared by a word's inflections.
_STEM_BYTES = 6
# Counts are scaled to a text of _TYPICAL_WORDS words, as if each text had _SMOOTHING_WORDS neutral words added.
_TYPICAL_WORDS, _SMOOTHING_WORDS = 300, 100
# Minimum G-test statistic for a feature to be selected.
_MIN_EVIDENCE = 6.0
_VECTOR_SCHEMA = "numbers array<int>, densities array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the toxicity logit is the intercept plus the weighted sum of word and stem densities.

    Weights are non-negative, so benign words cannot cancel out toxic ones.
    """

    intercept: float
    weights: dict[bytes, float]

    def logit(self, body: bytes) -> float:
        densities = _feature_values(normalised_words(body), self.weights)
        return self.intercept + math.fsum(
            self.weights[feature] * value for feature, value in densities.items()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. It depends only on the text and is lowest for null or empty text."""
        return docs.withColumn(
            "score", probability(make_row_udf(self.logit, "double")(to_utf8()))
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 1.0,
    penalty: float = 0.05,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit to ``labels`` (``doc_id``, ``label``) on at most ``max_rows`` documents, using all significant features.

    ``pairing`` weights the mean squared logit difference over all swaps that change a feature. ``penalty`` is the
    regularisation strength: the reduction in total log loss required per unit of weight. Class weights are
    balanced. Null and conflicting labels are ignored, and rows are deduplicated. With fewer than two classes, every
    text is scored at the smoothed positive rate.
    """
    groups = [normalised_words(line.encode()) for line in identity_terms]
    swaps = {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }
    with ScratchFolder(docs.sparkSession) as scratch:
        sample = sample_labelled_docs(docs, labels, max_rows, scratch)
        sample = scratch.keep(
            sample.groupBy("doc_id", "label").agg(F.min("body").alias("body"))
        )
        n_rows, n_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_rows):
            return ToxicityModel(log_odds(n_toxic, n_rows), {})
        precisions = _select_toxic_features(sample, n_rows, n_toxic)
        feature_index = {feature: index for index, feature in enumerate(precisions)}

        def extract_features(doc: Record) -> list[Record]:
            return [
                {
                    **doc,
                    **_to_sparse_vector(
                        _feature_values(normalised_words(doc["body"]), feature_index),
                        feature_index,
                    ),
                    "body": None,
                }
            ]

        train_table = (
            map_records(
                sample, extract_features, f"doc_id long, label int, {_VECTOR_SCHEMA}"
            )
            .toArrow()
            .sort_by("doc_id")
        )
        row_indices, col_indices, moments = _mean_outer_product(
            _counterfactual_deltas(sample, swaps, feature_index)
        )

    targets = train_table["label"].to_numpy()
    feature_matrix = _SparseMatrix(train_table, len(feature_index))
    sample_weights = np.where(targets == 1, 0.5 / n_toxic, 0.5 / (n_rows - n_toxic))
    # Features that also occur in non-toxic texts are penalised more. The L2 term spreads weight over correlated ones.
    penalties = penalty / n_rows / np.array(list(precisions.values())) ** 3

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        intercept, weights = parameters[0], parameters[1:]
        loss, logit_grads = logistic_loss(
            intercept + feature_matrix.by_row(weights), targets, sample_weights
        )
        half_pairing_grad = pairing * np.bincount(
            row_indices, moments * weights[col_indices], len(weights)
        )
        gradient = (
            feature_matrix.by_feature(logit_grads)
            + 2 * half_pairing_grad
            + penalties * weights
        )
        return (
            loss + weights @ half_pairing_grad + penalties @ weights**2 / 2,
            np.append(logit_grads.sum(), gradient),
        )

    intercept, *weights = lasso(
        objective, np.append(0, penalties), np.append(-np.inf, np.zeros(len(penalties)))
    ).tolist()
    return ToxicityModel(
        intercept,
        {feature: weight for feature, weight in zip(feature_index, weights) if weight},
    )


def _features(words: list[bytes]) -> list[bytes]:
    return words + [
        word[:_STEM_BYTES] + b"*" for word in words if len(word) >= _STEM_BYTES
    ]


def _feature_values(
    words: list[bytes], vocabulary: Mapping[bytes, float]
) -> dict[bytes, float]:
    """Return the square root of each known feature's scaled count, so distinct insults outweigh repeats of one."""
    scale = _TYPICAL_WORDS / (len(words) + _SMOOTHING_WORDS)
    counts = Counter(filter(vocabulary.__contains__, _features(words)))
    return {feature: math.sqrt(count * scale) for feature, count in counts.items()}


def _to_sparse_vector(
    densities: dict[bytes, float], feature_index: dict[bytes, int]
) -> Record:
    nonzero_features = sorted(feature for feature, value in densities.items() if value)
    return {
        "numbers": [feature_index[feature] for feature in nonzero_features],
        "densities": [densities[name] for name in nonzero_features],
    }


def _select_toxic_features(
    sample: DataFrame, n_rows: int, n_toxic: int
) -> dict[bytes, float]:
    """Return all features significantly associated with the toxic class, mapped to their smoothed precision."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counters = Counter(), Counter()
            for label, body in zip(batch["label"].to_pylist(), batch["body"]):
                counters[label].update(set(_features(normalised_words(body.as_py()))))
            features = list(counters[0].keys() | counters[1].keys())
            clean, toxic = (
                pa.array([counter[feature] for feature in features], pa.int64())
                for counter in counters
            )
            yield pa.record_batch(
                {
                    "feature": pa.array(features, pa.binary()),
                    "clean": clean,
                    "toxic": toxic,
                }
            )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "feature binary, clean long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = (toxic + clean) / n_rows
    precision = toxic / (toxic + clean + 2)
    g_statistic = sum(
        g_test_term(observed, total * rate)
        + g_test_term(total - observed, total * (1 - rate))
        for observed, total in ((toxic, n_toxic), (clean, n_rows - n_toxic))
    )
    significant = counts.where(
        (toxic > F.greatest(n_toxic * rate, F.lit(1))) & (g_statistic >= _MIN_EVIDENCE)
    )
    return dict(
        sorted(
            (bytes(feature), value)
            for feature, value in significant.select("feature", precision).collect()
        )
    )


def _counterfactual_deltas(
    sample: DataFrame, swaps: dict[bytes, list[bytes]], feature_index: dict[bytes, int]
) -> DataFrame:
    """Swap the identity terms in each sentence and return the non-zero feature deltas as sparse vectors."""

    def swap_terms(doc: Record) -> Iterator[Record]:
        if swaps.keys().isdisjoint(normalised_words(doc["body"])):
            return
        for sentence in _SENTENCE_END.split(doc["body"]):
            words, sentence_hash = normalised_words(sentence), xxhash.xxh3_64_intdigest(
                b"%d %b" % (doc["doc_id"], sentence)
            )
            swapped = [
                swaps[word][sentence_hash % len(swaps[word])] if word in swaps else word
                for word in words
            ]
            before, after = _feature_values(words, feature_index), _feature_values(
                swapped, feature_index
            )
            if before != after:
                yield _to_sparse_vector(
                    {
                        name: after.get(name, 0) - before.get(name, 0)
                        for name in before | after
                    },
                    feature_index,
                )

    return map_records(sample, swap_terms, _VECTOR_SCHEMA)


def _mean_outer_product(deltas: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean outer product of the deltas in COO format: row indices, column indices and values.

    The mean squared logit difference is the quadratic form of this matrix in the weights. Only identity terms and
    their stems can change, so their count bounds the matrix size regardless of the number of swaps.
    """
    explode_expr = "posexplode(arrays_zip(numbers, densities))"
    pairs = deltas.selectExpr("*", f"{explode_expr} AS (i, a)").selectExpr(
        "i", "a", f"{explode_expr} AS (j, b)"
    )
    # Sum as decimals so the result does not depend on row order.
    total = F.expr(
        "double(sum(CAST(double(a.densities) * b.densities AS DECIMAL(24, 12))))"
    )
    grouped = pairs.groupBy(F.expr("a.numbers AS first"), F.expr("b.numbers AS second"))
    table = grouped.agg(total, F.expr("count_if(i + j = 0)")).toArrow()
    sorted_table = table.sort_by([("first", "ascending"), ("second", "ascending")])
    row_indices, col_indices, totals, delta_counts = (
        column.to_numpy() for column in sorted_table.columns
    )
    return row_indices, col_indices, totals / max(delta_counts.sum(), 1)


class _SparseMatrix:
    """A sparse matrix in COO format, built from rows of feature indices (``numbers``) and values (``densities``)."""

    def __init__(self, table: pa.Table, n_features: int):
        self._rows = pc.list_parent_indices(table["numbers"]).to_numpy()
        self._features, self._values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("numbers", "densities")
        )
        self._n_rows = len(table)
        self._n_features = n_features

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of per-feature weights."""
        return np.bincount(
            self._rows, self._values * weights[self._features], self._n_rows
        )

    def by_feature(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector of per-row weights."""
        return np.bincount(
            self._features, self._values * weights[self._rows], self._n_features
        )
