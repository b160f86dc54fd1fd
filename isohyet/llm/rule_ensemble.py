"""A RuleFit quality classifier: a sparse ensemble of weighted rules (Friedman and Popescu, 2008).

Boosted trees generate candidate conjunctions over text statistics, and a lasso selects a small subset. Scoring is a
single Spark column expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.fitting import (
    sample_labelled_docs,
    lasso,
    log_odds,
    logistic_loss,
    probability,
    sigmoid,
)
from isohyet.llm.frames import with_derived_columns
from isohyet.llm.text_stats import derive_statistics, text_counts
from isohyet.sources.workspace import ScratchFolder

MAX_TRAINING_ROWS = 20_000

_TREES = 40
_DEPTH = 3
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.2
_ROW_SHARE, _STATISTIC_SHARE = 0.7, 0.5


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds[T: (Column, np.ndarray)](rule: Rule, features: dict[str, T]) -> T:
    """Evaluate whether all conditions of ``rule`` are met, on either NumPy arrays or Spark columns."""
    return reduce(
        and_,
        (
            features[name] > threshold if is_above else features[name] <= threshold
            for name, is_above, threshold in rule
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the matching rules' weights. Print it to list the rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. It depends only on the text; null text is treated as empty."""
        return with_derived_columns(
            docs,
            text_counts(),
            lambda counts: {"score": self.expression(derive_statistics(counts))},
        )

    def expression(self, features: dict[str, Column]) -> Column:
        terms = (
            F.when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return probability(sum(terms, F.lit(self.intercept)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) on the text statistics of at most ``max_rows`` documents.

    ``penalty`` is the L1 regularisation strength, relative to the log loss summed over rows. Null and conflicting
    labels are ignored, and duplicate rows count once. With fewer than two classes, every text scores the smoothed
    positive rate.
    """
    features = derive_statistics(F.col("counts"))
    with ScratchFolder(docs.sparkSession) as scratch:
        sample = sample_labelled_docs(docs, labels, max_rows, scratch)
        with_counts = sample.select(
            "doc_id", "label", text_counts(F.col("body").cast("string")).alias("counts")
        )
        train_df = (
            with_counts.groupBy("doc_id", "label")
            .agg(F.min("counts").alias("counts"))
            .withColumns(features)
        )
        table = train_df.drop("counts").toArrow().sort_by("doc_id")
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in features},
        table["label"].to_numpy(),
        penalty,
    )


def fit_rule_ensemble(
    features: dict[str, np.ndarray], labels: np.ndarray, penalty: float
) -> RuleEnsemble:
    base_logit = log_odds(labels.sum(), len(labels))
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates = sorted(
        set(_tree_paths(features, labels, base_logit)),
        key=lambda rule: (len(rule), rule),
        reverse=True,
    )
    rules = list(
        {
            np.packbits(holds(rule, features)).tobytes(): rule for rule in candidates
        }.values()
    )
    if not rules:
        return RuleEnsemble(base_logit, {})

    matrix = np.column_stack(
        [
            labels == 1,
            np.ones(len(labels), bool),
            *(holds(rule, features) for rule in rules),
        ]
    )
    _, unique_indices, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True
    )
    targets = matrix[unique_indices, 0]
    design_matrix = matrix[unique_indices, 1:].astype(float)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = logistic_loss(
            design_matrix @ weights, targets, counts / len(labels)
        )
        return loss, gradients @ design_matrix

    # Penalise longer rules slightly more, so that the simpler rule is preferred when both fit equally well.
    penalties = (
        np.array([0, *(0.9 + 0.1 * len(rule) for rule in rules)])
        * penalty
        / len(labels)
    )
    intercept, *weights = lasso(objective, penalties).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _tree_paths(
    features: dict[str, np.ndarray], labels: np.ndarray, base_logit: float
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), base_logit)
    for _ in range(_TREES):
        probs = sigmoid(logits)
        residuals = labels - probs
        is_sampled = rng.random(len(labels)) < _ROW_SHARE
        sampled_features = {
            name: column
            for name, column in features.items()
            if rng.random() < _STATISTIC_SHARE
        }
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & is_sampled)
            if len(path) < _DEPTH and (
                split := _best_split(sampled_features, residuals, rows)
            ):
                for is_above in (False, True):
                    rule = tuple(
                        sorted([*path, Condition(split[0], is_above, split[1])])
                    )
                    nodes.append((rule, holds(rule, features)))
                    yield rule
            else:
                logits[node_mask] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (probs[rows] @ (1 - probs[rows]) + 1)
                )


def _best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and midpoint threshold that most reduce residual variance, or None if no valid split does."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    n_left = np.arange(1, len(rows))
    is_valid_split = np.minimum(n_left, len(rows) - n_left) >= _MIN_LEAF_ROWS
    best_split, best_gain = None, 1e-9
    for name, column in features.items():
        order = np.argsort(column[rows], kind="stable")
        sorted_values = column[rows[order]]
        gains = (
            np.cumsum(centred[order])[:-1] ** 2
            * len(rows)
            / (n_left * (len(rows) - n_left))
        )
        gains *= is_valid_split & (sorted_values[1:] > sorted_values[:-1])
        if gains[idx := gains.argmax()] > best_gain:
            best_split = (name, float(sorted_values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split
