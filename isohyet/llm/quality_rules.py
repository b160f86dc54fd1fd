"""Quality scoring with weak supervision: rules vote or abstain, and their accuracy is estimated from their agreement.

Uses the Dawid and Skene (1979) label model, fitted without labels by expectation-maximisation. It needs only the
frequency of each vote pattern, which Spark aggregates over all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.llm.fitting import probability, sigmoid
from isohyet.llm.frames import restore_input_columns, packed
from isohyet.llm.text_stats import derive_statistics, text_counts
from isohyet.sources.workspace import ScratchFolder

KEEP, ABSTAIN, REJECT = 1, 0, -1
# Limits the number of distinct vote patterns to 3^12, or 531,441.
MAX_RULES = 12

# The prior assumes that rules are mostly right and texts mostly good, with a pseudo-count of ten documents.
_PRIOR_RATE, _PRIOR_DOCS = 0.8, 10
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class Rule:
    """A labelling function on one statistic: keep at ``good`` or better, reject at ``bad`` or worse, else abstain."""

    statistic: str
    good: float
    bad: float

    def vote(self, features: dict[str, Column]) -> Column:
        severity = (features[self.statistic] - self.good) / (self.bad - self.good)
        return (
            F.when(severity <= 0, KEEP).when(severity >= 1, REJECT).otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols_per_word", good=0.02, bad=0.1),
    Rule("letter_share", good=0.93, bad=0.87),
    Rule("capital_share", good=0.15, bad=0.5),
    Rule("word_length", good=6.5, bad=10),
    Rule("short_word_share", good=0.15, bad=0.03),
    Rule("dup_line_share", good=0.1, bad=0.5),
    Rule("top_word_share", good=0.1, bad=0.2),
    Rule("doubled_word_share", good=0.05, bad=0.2),
    Rule("repeat_word_share", good=0.1, bad=0.5),
    Rule("variety", good=0.87, bad=0.8),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document, and each rule's log-odds weights for keep and reject votes."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_bad
        # A rule that does no better than chance is ignored, not inverted.
        keep_weights = np.maximum(np.log(tpr / (1 - tnr)), 0)
        reject_weights = np.minimum(np.log((1 - tpr) / tnr), 0)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            keep_weights,
            reject_weights,
        )

    def posterior(self, votes: Column) -> Column:
        prior, keep_weights, reject_weights = self.evidence()
        terms = (
            F.when(votes[i] == KEEP, keep_weight)
            .when(votes[i] == REJECT, reject_weight)
            .otherwise(0.0)
            for i, (keep_weight, reject_weight) in enumerate(
                zip(keep_weights.tolist(), reject_weights.tolist())
            )
        )
        return probability(sum(terms, F.lit(prior)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to vote patterns weighted by ``counts``, initialising EM from each pattern's reject count."""
    keeps = (votes == KEEP).astype(float)
    rejects = (votes == REJECT).astype(float)

    def smoothed_rate(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (hits + _PRIOR_RATE * _PRIOR_DOCS) / (total + _PRIOR_DOCS)

    p_good = 0.5 ** rejects.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        tpr = smoothed_rate(n_good @ keeps, n_good @ (keeps + rejects))
        tnr = smoothed_rate(n_bad @ rejects, n_bad @ (keeps + rejects))
        model = LabelModel(smoothed_rate(n_good.sum(), counts.sum()), tpr, tnr)
        prior, keep_weights, reject_weights = model.evidence()
        prev_p_good = p_good
        p_good = sigmoid(prior + keeps @ keep_weights + rejects @ reject_weights)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> tuple[DataFrame, LabelModel]:
    """Add the text counts, the rules' ``votes``, the posterior ``p_good``, and ``is_good``.

    Also returns the model, fitted on all rows, including duplicates and null ids. All rules abstain on a text
    without words, which is never good; any other text is good if ``p_good >= min_probability``.
    Rows are materialised once before fitting, so set ``keep_text=False`` if the text is not needed in the output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    packed_docs = packed(docs, "text", without=() if keep_text else ["text"])
    with_counts = ScratchFolder(docs.sparkSession).keep(
        packed_docs.select("given", text_counts().alias("counts"))
    )
    features = derive_statistics(F.col("counts"))
    has_words = F.col("counts.n_words") > 0
    votes = F.array(
        *(F.when(has_words, rule.vote(features)).otherwise(ABSTAIN) for rule in rules)
    )
    with_votes = with_counts.select("given", "counts.*", votes.alias("votes"))

    patterns = with_votes.groupBy("votes").count().orderBy("votes").toArrow()
    vote_matrix = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    model = fit_label_model(vote_matrix, patterns["count"].to_numpy())
    scored = with_votes.withColumn("p_good", model.posterior(F.col("votes")))
    is_good = (F.col("n_words") > 0) & (F.col("p_good") >= min_probability)
    return restore_input_columns(scored.withColumn("is_good", is_good)), model
