"""Summary totals that a completed run reports to its caller."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from isohyet.operators.fetches import MESSAGE_LIMIT


@dataclass(frozen=True)
class RunSummary:
    """Named counters, including ``errors``, and the first few error messages."""

    counts: Mapping[str, int]
    messages: list[str]

    @property
    def exit_code(self) -> int:
        return int(self.counts["errors"] > 0)


def total(runs: DataFrame, counters: Mapping[str, str]) -> RunSummary:
    """Aggregate a run's saved summary rows. ``counters`` maps each counter's name to its column."""
    counts = runs.selectExpr(
        *(f"coalesce(sum({column}), 0) AS {name}" for name, column in counters.items())
    ).first()
    first_messages = (
        runs.selectExpr("explode(messages) AS message")
        .orderBy("message")
        .limit(MESSAGE_LIMIT)
    )
    return RunSummary(
        counts.asDict(), [row.message for row in first_messages.collect()]
    )
