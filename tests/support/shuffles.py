"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, key_column: str) -> int:
    """Run the query and count the rows written by shuffles whose keys include ``key_column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
        and f"{key_column}#" in node.outputPartitioning().toString()
    )


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
