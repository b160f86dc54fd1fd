"""Helpers for filtering and pivoting stored cell values."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.values import has_data
from isohyet.operators.pruning import Cells, read_cells_in_range
from isohyet.schemas import CELL_KEYS

# Keys that identify a cell within a scene. A cell shared by two scenes has a separate time series in each.
LOCATION_KEYS = ["scene", *CELL_KEYS]

# Minimum rainfall for a wet day. Days below this threshold are dry.
WET_DAY_MM = 1.0


class Variable(NamedTuple):
    dataset_id: str
    var_name: str

    def matches(self) -> Column:
        return (F.col("dataset_id") == self.dataset_id) & (
            F.col("var_name") == self.var_name
        )


def filter_variables(cells: Cells, first: Variable, *others: Variable) -> DataFrame:
    """Return the non-missing rows of the given variables. Reads from a store skip listing other variables' blocks."""
    predicate = first.matches()
    for variable in others:
        predicate |= variable.matches()
    return read_cells_in_range(cells, predicate).where(has_data())


def pivot_series(df: DataFrame, keys: list[str], **predicates: Column) -> DataFrame:
    """Group by ``keys`` and pivot ``val`` into one column per named predicate, dropping rows where any is null.

    This pairs series with one scan and one shuffle, where a join would take two of each.
    """
    pivoted = df.groupBy(*keys).agg(
        *(
            F.max(F.when(predicate, F.col("val"))).alias(name)
            for name, predicate in predicates.items()
        )
    )
    return pivoted.dropna(subset=list(predicates))


def month_start() -> Column:
    return F.expr("trunc(obs_date, 'MM') AS month_start")
