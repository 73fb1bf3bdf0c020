"""Compact a sparse de Bruijn graph using Spark joins. The graph's edges are the anchor k-mers of a corpus.

1. Drop edges that are traversed only once, since they cannot be part of a repeat.
2. Merge an edge with its successor if every walk through either one traverses both.
3. Join these degrees back to the walks. This compacts non-branching paths of any length in a single pass, because a
   walk that enters a path follows it to the end. Each walk retains its source coordinates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead, struct, when, xxhash64

from lastleg.llm.rows import ROW_KEY, stored

# Split paths at one in this many edges, chosen by hash, so copies of a long document are spread across many tasks.
_EDGES_PER_PATH = 32


def compacted_paths(walks: DataFrame) -> DataFrame:
    """Return each traversal of a repeated path: the row key, ``first`` window, ``windows`` count and ``path`` id."""
    repeated_edges = stored(
        walks.groupBy("edge").count().filter("count > 1").select("edge")
    )
    # Duplicate rows share a row key, so deduplicate them here and process each only once.
    steps = walks.join(repeated_edges, "edge", "left_semi").dropDuplicates(
        [*ROW_KEY, "first"]
    )
    walk_window = Window.partitionBy(*ROW_KEY).orderBy("first")
    end = col("first") + col("windows")
    neighbours = {
        "before": when(
            lag(end).over(walk_window) == col("first"), lag("edge").over(walk_window)
        ),
        "after": when(
            lead("first").over(walk_window) == end, lead("edge").over(walk_window)
        ),
    }
    steps = stored(steps.withColumns(neighbours))

    def has_unique_neighbour(side: str) -> Column:
        return (count(side) == count("*")) & (F.min(side) == F.max(side))

    degrees = steps.groupBy("edge").agg(
        *(has_unique_neighbour(side).alias(f"one_{side}") for side in neighbours)
    )
    extends_path = (
        col("one_before")
        & lag("one_after").over(walk_window)
        & (xxhash64("edge") % _EDGES_PER_PATH != 0)
    )
    path_head = last(
        when(~col("glued"), struct("first", "edge")), ignorenulls=True
    ).over(walk_window)
    steps_with_head = (
        steps.join(stored(degrees), "edge")
        .withColumn("glued", extends_path)
        .withColumn("head", path_head)
    )
    by_path = steps_with_head.groupBy(
        *ROW_KEY, "head.first", col("head.edge").alias("path")
    )
    return by_path.agg(F.sum("windows").alias("windows"))
