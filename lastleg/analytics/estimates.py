"""Approximate statistics from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from lastleg.functions.times import HOUR, week_start
from lastleg.vocabulary import EVENT_TIME

# HyperLogLog with 2**13 registers: at most 8 KB, with a standard error near 1%.
REGISTER_BITS = 13

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.1% of the row count.
MAX_TRACKED_VALUES = 4096

# Number of intermediate groups in which per-task frequent-items sketches are combined before the final merge.
MERGE_GROUPS = 256


def reach_summaries(events: DataFrame) -> DataFrame:
    """Compute the event count and HLL sketches of shipments and customers per carrier and event week."""
    return events.groupBy("carrier_id", week_start(EVENT_TIME).alias("week")).agg(
        count("*").alias("event_count"),
        _distinct_sketch("shipment_id").alias("shipments"),
        _distinct_sketch("customer_id").alias("customers"),
    )


def estimate_weekly_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct shipments and customers per carrier and week. A null week holds the carrier's total."""
    return sketches.groupingSets(
        [["carrier_id", "week"], ["carrier_id"]], "carrier_id", "week"
    ).agg(
        F.sum("event_count").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("shipments")).alias("approx_shipments"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_transit_quantiles(transits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 transit hours per carrier and service level."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "transit", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return transits.groupBy("carrier_id", "service_level").agg(
        count("*").alias("shipment_count"),
        *(
            (estimates[index] / HOUR).alias(f"p{percentile}_hours")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the values of the given string columns that occur in at least ``share`` of the rows, in a single scan.

    Values slightly below the threshold may also be reported, but none below half of it.
    """
    max_items_tracked = max(MAX_TRACKED_VALUES, round(32 / share))
    unpivoted = df.select(
        *columns, (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).unpivot("merge_group", list(columns), "key_column", "key_value")
    partial_sketches = unpivoted.groupBy("key_column", "merge_group").agg(
        call_function(
            "approx_top_k_accumulate", col("key_value"), lit(max_items_tracked)
        ).alias("summary"),
        count("*").alias("row_count"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        call_function(
            "approx_top_k_combine", col("summary"), lit(max_items_tracked)
        ).alias("summary"),
        F.sum("row_count").alias("row_count"),
    )
    # At most 2 / share values can reach half the threshold, so this k includes all of them.
    top_k = call_function(
        "approx_top_k_estimate", col("summary"), lit(round(2 / share))
    )
    return (
        merged_sketches.select(
            "key_column", "row_count", inline(top_k).alias("key_value", "approx_count")
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_count") >= 0.75 * share * col("row_count"))
        )
        .drop("row_count")
    )


def _distinct_sketch(column: str) -> Column:
    # Hash values first so that empty strings, which the sketch would otherwise skip, are counted.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), REGISTER_BITS
    )
