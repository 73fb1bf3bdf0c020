"""Approximate equal-frequency range bucketing and running totals over any sortable column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lastleg.sources.scratch import materialize

# Each column is split into 2**RANGE_BITS ranges, with boundaries estimated from a fixed-size sample.
RANGE_BITS = 10
SAMPLE_ROWS = 20_000


def with_range_ids(
    df: DataFrame, columns: Mapping[str, str], row_count: int
) -> DataFrame:
    """Add a range ID column for each entry in ``columns``, which maps output names to input columns.

    IDs are non-decreasing in the input value, and nulls get 0. ``row_count`` determines the sampling fraction.
    """
    sample = df.select(*columns.values()).sample(
        min(1.0, SAMPLE_ROWS / max(row_count, 1)), seed=0
    )
    range_count = 2**RANGE_BITS

    def select_boundaries(values: str) -> Column:
        range_ids = sequence(lit(0), lit(range_count - 1))
        return transform(
            range_ids,
            lambda index: get(values, (index / range_count * size(values)).cast("int")),
        )

    sorted_sample = sample.agg(
        *(
            sort_array(collect_list(column)).alias(name)
            for name, column in columns.items()
        )
    )
    boundaries = sorted_sample.select(
        struct(*(select_boundaries(name).alias(name) for name in columns))
    )
    df = df.withColumns(
        {"_boundaries": boundaries.scalar(), **dict.fromkeys(columns, lit(0))}
    )

    def build_search_step(name: str, stride: int) -> Column:
        candidate = col(name) + stride
        return when(
            get(f"_boundaries.{name}", candidate) < col(columns[name]), candidate
        ).otherwise(col(name))

    # Unroll the binary search so that it stays within whole-stage codegen.
    for bit in reversed(range(RANGE_BITS)):
        df = df.withColumns({name: build_search_step(name, 2**bit) for name in columns})
    return df.drop("_boundaries")


def with_running_totals(
    df: DataFrame, order_by: str, totals: Mapping[str, str], row_count: int
) -> DataFrame:
    """Add running totals ordered by ``order_by``, including ties. ``totals`` maps output names to input columns.

    Each range is summed in its own window partition, then offset by the total of all preceding ranges.
    """
    bucketed = materialize(with_range_ids(df, {"_range": order_by}, row_count))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucketed.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    offsets = offsets.withColumns(
        {name: coalesce(F.sum(name).over(preceding_window), lit(0)) for name in totals}
    )
    range_window = Window.partitionBy("_range").orderBy(order_by)
    return (
        bucketed.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: col(name) + F.sum(column).over(range_window)
                for name, column in totals.items()
            }
        )
        .drop("_range")
    )
