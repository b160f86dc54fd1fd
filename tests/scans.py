"""Helpers for reading file scan and shuffle metrics from a query's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class ScanMetrics(NamedTuple):
    n_files: int
    n_rows: int


def collect_scan_metrics(df: DataFrame, column: str) -> ScanMetrics:
    """Execute ``df`` and sum the file and row counts of the scans that read ``column``."""
    df.collect()
    scans = {
        node.id(): node
        for node in _find_plan_nodes(
            df._jdf.queryExecution().executedPlan(), "FileSourceScanExec"
        )
    }
    scan_metrics = [
        node.metrics()
        for node in scans.values()
        if column in list(node.schema().fieldNames())
    ]
    return ScanMetrics(
        *(
            sum(metrics.apply(name).value() for metrics in scan_metrics)
            for name in ("numFiles", "numOutputRows")
        )
    )


def _find_plan_nodes(node, target_type: str) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == target_type:
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _find_plan_nodes(node.executedPlan(), target_type)
    elif node_type.endswith("QueryStageExec"):
        yield from _find_plan_nodes(node.plan(), target_type)
    for index in range(node.children().size()):
        yield from _find_plan_nodes(node.children().apply(index), target_type)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    shuffles = {
        node.id(): node for node in _find_plan_nodes(plan, "ShuffleExchangeExec")
    }
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in shuffles.values()
    )
