"""Late-arriving data analysis: the ingestion lag of clean events and how many a watermark would drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from lastleg.functions.statuses import has_status
from lastleg.functions.times import MINUTE, micros_between
from lastleg.operators.joins import join_lookup
from lastleg.operators.quantiles import exact_quantiles
from lastleg.operators.sequences import max_before
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import DELIVERED, EVENT_TIME, INGESTED_AT

# An event is late if it trails the maximum event time of earlier loads by more than this threshold.
LATENESS_MINUTES = 30


def late_event_audit(
    events: DataFrame, threshold_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute each carrier's median ingestion lag and the number of events a lateness threshold would drop."""
    lag = micros_between(EVENT_TIME, INGESTED_AT).alias("lag")
    is_late = _is_late(threshold_minutes).alias("is_late")
    # Materialize a narrow projection for the counts and medians to share, so events are not re-read and cleaned for each.
    arrivals = materialize(
        _with_prior_max_event_time(events).select("carrier_id", "status", lag, is_late)
    )
    counts = arrivals.groupBy("carrier_id").agg(*_late_counts(col("is_late")))
    medians = exact_quantiles(arrivals, ["carrier_id"], "lag", {"median": 0.5})
    median_minutes = medians.select(
        "carrier_id", (col("median") / MINUTE).alias("median_lag_minutes")
    )
    return join_lookup(counts, median_minutes, ["carrier_id"])


def count_late_events_by_threshold(
    events: DataFrame, thresholds_minutes: Sequence[int]
) -> DataFrame:
    """Count the events each lateness threshold would drop, and how many of them are deliveries."""
    threshold_counts = (
        struct(
            lit(threshold).alias("limit_minutes"), *_late_counts(_is_late(threshold))
        )
        for threshold in thresholds_minutes
    )
    return (
        _with_prior_max_event_time(events)
        .agg(array(*threshold_counts).alias("losses"))
        .select(inline("losses"))
        .withColumn("late_share", try_divide("late_count", "event_count"))
    )


def _with_prior_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``newest``, the maximum event time across strictly earlier loads (null for the first load)."""
    loads = events.groupBy(INGESTED_AT).agg(F.max(EVENT_TIME).alias("newest"))
    return events.join(
        materialize(max_before(loads, INGESTED_AT, "newest")), INGESTED_AT
    )


def _is_late(threshold_minutes: int) -> Column:
    return micros_between(EVENT_TIME, "newest") > threshold_minutes * MINUTE


def _late_counts(is_late: Column) -> list[Column]:
    return [
        count("*").alias("event_count"),
        count_if(is_late).alias("late_count"),
        count_if(is_late & has_status(DELIVERED)).alias("late_delivered_count"),
    ]
