"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size, not with its diameter. Each step is a min aggregation and a join.
Edges pointing at the root of a large component are salted so they never all land in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions import exprs
from isohyet.operators.hot_keys import salted_join
from isohyet.sources.workspace import ScratchFolder


def connected_components(
    edges: DataFrame, graph_keys: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has the endpoint columns ``a`` and ``b``, plus ``graph_keys``, which identify independent graphs.
    """
    directed_edges = scratch.keep(
        edges.where("a != b")
        .selectExpr(*graph_keys, "greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(directed_edges, graph_keys):
        directed_edges = scratch.keep(
            _small_star(_large_star(directed_edges, graph_keys, scratch), graph_keys)
        )
    return directed_edges.selectExpr(*graph_keys, "high AS node", "low AS root")


def _find_min_neighbours(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "high").agg(F.min("low").alias("lowest"))


def _large_star(
    edges: DataFrame, graph_keys: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges, graph_keys).withColumnRenamed(
        "high", "low"
    )
    joined = salted_join(
        edges, min_neighbours, [*graph_keys, "low"], "high", scratch, "left"
    )
    return joined.selectExpr(*graph_keys, "high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, graph_keys), [*graph_keys, "high"])
    return joined.selectExpr(
        *graph_keys, "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    endpoints = edges.selectExpr(
        *graph_keys, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees = endpoints.groupBy(*graph_keys, "node").agg(
        *exprs("bool_or(is_high) AS is_leaf", "count(*) AS degree")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()
