"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
uses a bounded-size histogram to locate the few narrow bins containing the target ranks, and sorts
only the distinct values in those bins.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    struct,
    when,
)

# Each bin has a relative width of 0.07%, so 64-bit integers need at most 130,000 bins.
BINS_PER_DOUBLING = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the keys, ``value_count`` and a column for each named quantile.

    Quantile q is interpolated linearly at position q * (n - 1) of the group's sorted values. Values
    must be integers; nulls are ignored.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).alias("_value"))
        .agg(count("*").alias("_copies"))
        .select(
            struct(*keys).alias("_group"),
            _bin_index(col("_value")).alias("_bin"),
            "_value",
            "_copies",
        )
    )
    positions = {
        name: (col("value_count") - 1) * float(q) for name, q in quantiles.items()
    }

    group_window = Window.partitionBy("_group").orderBy("_bin")
    histogram = (
        value_counts.groupBy("_group", "_bin")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window) - col("_size"),
                "value_count": F.sum("_size").over(
                    group_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    contains_rank = (
        (ceil(position) >= col("_below"))
        & (floor(position) < col("_below") + col("_size"))
        for position in positions.values()
    )
    bin_window = Window.partitionBy("_group", "_bin").orderBy("_value")
    ranked = value_counts.join(
        histogram.filter(reduce(operator.or_, contains_rank)), ["_group", "_bin"]
    ).withColumn("_up_to", col("_below") + F.sum("_copies").over(bin_window))
    return (
        ranked.groupBy("_group", "value_count")
        .agg(
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            )
        )
        .select("_group.*", "value_count", *quantiles)
    )


def _bin_index(value: Column) -> Column:
    magnitude = floor(log2(F.abs(value.cast("double")) + 1) * BINS_PER_DOUBLING)
    # A nullable bin would add a null filter to one side of the join and prevent shuffle reuse.
    return coalesce(when(value < 0, -magnitude).otherwise(magnitude), lit(0))


def _interpolate(position: Column) -> Column:
    lower = F.min(when(col("_up_to") > floor(position), col("_value"))).cast("double")
    upper = F.min(when(col("_up_to") > ceil(position), col("_value"))).cast("double")
    return lower + (upper - lower) * (position - floor(position))
