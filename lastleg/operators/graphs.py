"""Connected components and shortest paths over edge lists with ``source`` and ``target`` columns.

Both run to convergence with no iteration limit and materialize each step to shared storage.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lastleg.session import get_shuffle_partitions
from lastleg.sources.scratch import IterativeMaterializer, materialize

# Number of hops to extend paths by between materializations.
HOPS_PER_STEP = 4

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, treating edges as undirected.

    Each combination of ``group_keys`` values forms a separate graph. All columns must be non-null.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step relabels a node with the
    lowest-hash node among itself and its neighbours, then drops self-loops. The graph never grows,
    and is fully contracted in a logarithmic number of steps even if it is one long chain.
    """
    materializer = IterativeMaterializer()
    labels = None
    current_edges, _ = materializer.step(_to_undirected_edges(edges, group_keys))
    for step in count():
        source, target = (
            struct(
                xxhash64(lit(step), endpoint).alias("draw"), col(endpoint).alias("name")
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        # In the first step every node must take a neighbour's label, which merges all leaves of a hub at once.
        candidate = (
            least(source, target)
            if step
            else when(col("node") == col("source"), target).otherwise(source)
        )
        endpoints = current_edges.withColumn("node", explode(array(*_ENDPOINT_COLUMNS)))
        step_labels = materialize(
            endpoints.groupBy(*group_keys, "node").agg(
                F.min(candidate)["name"].alias("component")
            )
        )
        labels = (
            step_labels
            if labels is None
            else _relabel_nodes(labels, "component", step_labels, group_keys)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(current_edges, "source", step_labels, group_keys),
            "target",
            step_labels,
            group_keys,
        )
        current_edges, edge_count = materializer.step(
            _to_undirected_edges(contracted.filter("source != target"), group_keys)
        )
        if not edge_count:
            return labels.select(*group_keys, "node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from each ``source`` to every other reachable ``target``.

    Edges must be directed and unique, with non-negative costs. Runs Bellman-Ford from all sources at once,
    extending only the paths improved by the previous hop. Paths are partitioned by source, so several hops
    run without an intermediate shuffle as long as the edges are small enough for Spark to broadcast.
    """
    edges = edges.filter("source != target").select(*_ENDPOINT_COLUMNS, "cost")
    self_loops = edges.select("target", "target", lit(0)).distinct()
    hops = materialize(
        edges.union(self_loops)
        .toDF("target", "next", "hop_cost")
        .withColumn("improved", lit(True))
    )
    paths = edges.withColumn("improved", lit(True))
    materializer = IterativeMaterializer()
    while True:
        paths = paths.repartition(get_shuffle_partitions(edges.sparkSession), "source")
        for _ in range(HOPS_PER_STEP):
            paths = _extend_paths(paths, hops)
        observation = Observation()
        paths, _ = materializer.step(
            paths.observe(observation, count_if("improved").alias("improved"))
        )
        if not observation.get["improved"]:
            return paths.drop("improved")


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    """Run one relaxation step. Existing paths are retained as unmatched rows or through a zero-cost self-loop."""
    new_target = coalesce("next", "target")
    previous_cost = F.min("known")
    best_cost = F.min("offer")
    return (
        paths.join(hops, ["target", "improved"], "left")
        .select(
            "source",
            new_target.alias("target"),
            when(new_target == col("target"), col("cost")).alias("known"),
            (col("cost") + coalesce("hop_cost", lit(0))).alias("offer"),
        )
        .filter("source != target")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(
            best_cost.alias("cost"),
            (previous_cost.isNull() | (best_cost < previous_cost)).alias("improved"),
        )
    )


def _to_undirected_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.select(
        *group_keys,
        least(*_ENDPOINT_COLUMNS).alias("source"),
        greatest(*_ENDPOINT_COLUMNS).alias("target")
    ).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    new_labels = labels.select(
        *group_keys, col("node").alias(column), col("component").alias("_name")
    )
    return (
        df.join(new_labels, [*group_keys, column], "left")
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )
