"""Shared classifier training utilities: bounded sampling of labelled rows and sparse logistic regression."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.frames import select_doc_bodies
from isohyet.operators.layout import broadcast_if_small
from isohyet.sources.workspace import ScratchFolder

# A smooth convex function of the weights that returns its value and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HASH_BUCKETS = 1 << 40


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Return ``doc_id``, ``body`` and ``label`` for the ``max_rows`` labelled documents with the lowest id hashes.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels (including null) and documents with conflicting
    labels are excluded. The sample does not depend on row order or partitioning.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.where("label = highest").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    eligible = scratch.keep(
        eligible.select(
            "doc_id",
            "label",
            F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_BUCKETS)).alias("draw"),
        )
    )
    # Pre-filter with a loose threshold so the final sort does not receive the top rows of every partition.
    candidates = eligible.where(
        F.col("draw") / _HASH_BUCKETS <= (2 * max_rows + 100) / max(eligible.count(), 1)
    )
    sample = scratch.keep(
        candidates.orderBy("draw", "doc_id").limit(max_rows).drop("draw")
    )
    return select_doc_bodies(docs).join(broadcast_if_small(sample, max_rows), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def log_odds(positives: float, total: float) -> float:
    """Return the log odds with add-0.5 smoothing, so the result is finite, and 0 when there are no observations."""
    return float(np.log((positives + 0.5) / (total - positives + 0.5)))


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted log loss and its gradient with respect to the logits."""
    return sample_weights @ (
        np.logaddexp(0, logits) - labels * logits
    ), sample_weights * (sigmoid(logits) - labels)


def lasso(
    objective: Objective,
    penalties: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    max_iter: int = 2000,
) -> np.ndarray:
    """Minimise ``objective(w) + penalties @ abs(w)`` over ``w >= lower_bound`` by accelerated proximal gradient descent.

    Stops when the weights converge, or after ``max_iter`` iterations.
    """
    weights = lookahead = np.zeros(len(penalties))
    step_size, momentum = 1.0, 1.0
    for _ in range(max_iter):
        loss, gradient = objective(lookahead)
        while True:
            trial = lookahead - step_size * gradient
            new_weights = np.maximum(
                np.sign(trial) * np.maximum(np.abs(trial) - step_size * penalties, 0),
                lower_bound,
            )
            delta = new_weights - lookahead
            if (
                objective(new_weights)[0]
                <= loss + gradient @ delta + delta @ delta / (2 * step_size) + 1e-12
            ):
                break
            step_size /= 2
        if np.abs(delta).max() < 1e-6 * step_size:
            return new_weights
        if delta @ (new_weights - weights) < 0:
            momentum = 1.0
        new_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        lookahead = new_weights + (momentum - 1) / new_momentum * (
            new_weights - weights
        )
        weights = new_weights
        momentum = new_momentum
        step_size = step_size * 1.05
    return weights
