"""Carrier delivery performance metrics by week, region, attempt and customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    rank,
    struct,
    try_divide,
    when,
)

from lastleg.analytics.cleaning import EVENT_KEY, first_copy
from lastleg.analytics.sla import OVERDUE, hours_until_sla, sla_status
from lastleg.functions.precedence import latest_event
from lastleg.functions.statuses import first_time_of, has_status, is_active, is_outcome
from lastleg.functions.times import WEEK, instant, period_number, week_start
from lastleg.vocabulary import DELIVERED, EVENT_TIME, FAILED_DELIVERY, PROMISED_TIME

WEEKLY_KEY = ("week", "carrier_id", "service_level")
OUTCOME_COUNTS = ("delivered_count", "failed_count")


def count_weekly_outcomes(events: DataFrame) -> DataFrame:
    """Count deliveries and failures per event week, carrier and service level. Counts are additive across loads."""
    attempts = events.filter(is_outcome()).withColumn("week", week_start(EVENT_TIME))
    return attempts.groupBy(*WEEKLY_KEY).agg(*_outcome_counts())


def with_success_rate(outcomes: DataFrame) -> DataFrame:
    """Add ``total_completed`` and ``delivery_success_rate``, a percentage rounded to two decimals."""
    # The published rate divides before multiplying, in floating point, so 23/160 is just under 14.375% and gives 14.37.
    percent = col("delivered_count") / _completed() * 100
    return outcomes.withColumns(
        {"total_completed": _completed(), "delivery_success_rate": F.round(percent, 2)}
    )


def carrier_performance(events: DataFrame) -> DataFrame:
    """Compute the weekly delivery success rate per carrier and service level. Counts events, not shipments."""
    return with_success_rate(count_weekly_outcomes(events))


def redelivery_impact(events: DataFrame) -> DataFrame:
    """Compare the weekly metrics before and after deduplicating events.

    Deduplication keeps the first copy of each event, as in :func:`~lastleg.analytics.cleaning.dedup_events`.
    """
    value_cols = (
        "shipment_id",
        "carrier_id",
        "status",
        "origin_city",
        "destination_city",
        "service_level",
    )
    deduped = (
        events.groupBy(*EVENT_KEY)
        .agg(first_copy(value_cols).alias("first"))
        .select(EVENT_TIME, "first.*")
    )

    def compute_metrics(df: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "total_completed": f"{prefix}_completed",
            "delivery_success_rate": f"{prefix}_rate",
        }
        return carrier_performance(df).drop(*OUTCOME_COUNTS).withColumnsRenamed(renames)

    metrics = compute_metrics(events, "reported").unionByName(
        compute_metrics(deduped, "distinct"), allowMissingColumns=True
    )
    return (
        metrics.groupBy(*WEEKLY_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in metrics.columns
                if name not in WEEKLY_KEY
            )
        )
        .fillna(0, ["reported_completed", "distinct_completed"])
    )


def compute_weekly_trend(outcomes: DataFrame) -> DataFrame:
    """Compute the weekly, previous-week and rolling four-week success rates, and rank carriers by the weekly rate."""
    trend_window = Window.partitionBy("carrier_id", "service_level").orderBy(
        "week_number"
    )
    rank_window = Window.partitionBy("week", "service_level").orderBy(
        desc("success_share")
    )

    def rolling_share(start: int, end: int) -> Column:
        frame = trend_window.rangeBetween(start, end)
        return F.sum("delivered_count").over(frame) / F.sum(_completed()).over(frame)

    return (
        outcomes.withColumn("week_number", period_number("week", WEEK))
        .select(
            *WEEKLY_KEY,
            (col("delivered_count") / _completed()).alias("success_share"),
            rolling_share(-1, -1).alias("previous_share"),
            rolling_share(-3, 0).alias("four_week_share"),
        )
        .withColumn("carrier_rank", rank().over(rank_window))
    )


def build_regional_rollup(events: DataFrame) -> DataFrame:
    """Roll up delivery success by region and carrier, by region, and overall. ``grain`` identifies the level."""
    all_regions = grouping("region") == 1
    all_carriers = grouping("carrier_id") == 1
    grain = when(all_regions, "total").when(all_carriers, "region").otherwise("carrier")
    return (
        events.filter(is_outcome())
        .rollup("region", "carrier_id")
        .agg(
            grain.alias("grain"),
            *_outcome_counts(),
            count_distinct("shipment_id").alias("shipment_count"),
        )
        .select("grain", "region", "carrier_id", *OUTCOME_COUNTS, "shipment_count")
        .withColumn("success_share", col("delivered_count") / _completed())
    )


def summarize_on_time_delivery(events: DataFrame) -> DataFrame:
    """Count shipments delivered by their earliest promised time, per delivery week, carrier and service level."""
    shipments = events.groupBy("shipment_id").agg(
        latest_event("service_level").alias("latest"),
        first_time_of(DELIVERED).alias("delivered_at"),
        F.min(PROMISED_TIME).alias("deadline"),
    )
    on_time = col("delivered_at") <= col("deadline")
    return (
        shipments.filter(col("delivered_at").isNotNull())
        .select(
            week_start("delivered_at").alias("week"),
            "latest.carrier_id",
            "latest.service_level",
            "*",
        )
        .groupBy(*WEEKLY_KEY)
        .agg(
            count("*").alias("delivered_count"),
            count_if(on_time).alias("on_time_count"),
            count_if(~on_time).alias("late_count"),
            try_divide(count_if(on_time), count(on_time)).alias("on_time_share"),
        )
    )


def summarize_first_attempt_success(events: DataFrame) -> DataFrame:
    """Count each carrier's shipments delivered on the first attempt, on a later attempt, or not at all.

    A shipment's outcomes with the same timestamp count as one attempt, which succeeds if any of them is a delivery.
    """
    attempts = events.groupBy(
        "shipment_id", when(is_outcome(), col(EVENT_TIME)).alias("attempted_at")
    ).agg(
        latest_event("carrier_id").alias("latest"),
        first_time_of(DELIVERED).alias("delivered_at"),
    )
    shipments = attempts.groupBy("shipment_id").agg(
        F.max("latest")["carrier_id"].alias("carrier_id"),
        count("attempted_at").alias("attempts"),
        (F.min("delivered_at") == F.min("attempted_at")).alias("first_try"),
    )
    return (
        shipments.filter("attempts > 0")
        .groupBy("carrier_id")
        .agg(
            count("*").alias("shipment_count"),
            F.sum("attempts").alias("attempt_count"),
            count_if("first_try").alias("first_try_count"),
            count_if(~col("first_try")).alias("later_count"),
            count_if(col("first_try").isNull()).alias("undelivered_count"),
        )
    )


def build_customer_scorecard(
    state: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each customer's shipment counts and highest-volume carrier, evaluating SLAs at ``as_of``."""
    per_carrier = state.groupBy("customer_id", "carrier_id").agg(
        count("*").alias("shipment_count"),
        *_outcome_counts(),
        count_if(is_active()).alias("active_count"),
        count_if(sla_status(hours_until_sla(instant(as_of))) == OVERDUE).alias(
            "overdue_count"
        ),
    )
    carrier_sort_key = when(
        col("carrier_id").isNotNull(), struct(-col("shipment_count"), "carrier_id")
    )
    return per_carrier.groupBy("customer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in per_carrier.columns
            if name.endswith("_count")
        ),
        F.min(carrier_sort_key)["carrier_id"].alias("main_carrier"),
    )


def _outcome_counts() -> list[Column]:
    return [
        count_if(has_status(status)).alias(name)
        for status, name in zip(
            (DELIVERED, FAILED_DELIVERY), OUTCOME_COUNTS, strict=True
        )
    ]


def _completed() -> Column:
    return col("delivered_count") + col("failed_count")
