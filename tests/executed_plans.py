"""Helpers for inspecting Spark physical plans and shuffle statistics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

# Disable automatic broadcast joins so that shuffles are partitioned as they would be for large tables.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_shuffle_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of every shuffle under a node of an executed plan."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffle_sizes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_sizes(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_sizes(node.children().apply(index))
