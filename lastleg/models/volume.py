"""Seven-day forecast of daily new shipments per carrier."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_from_unix_date,
    floor,
    get,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    when,
)

from lastleg.functions.statuses import has_status
from lastleg.functions.times import DAY, period_number, to_micros
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import CREATED, EVENT_TIME

# Exponential decay factor: each past week's weight relative to the following week.
WEEKLY_DECAY = 0.6

# Shipment count at which a carrier's own weekday pattern has the same weight as the global pattern.
COMMON_PATTERN_WEIGHT = 2_000

# Longer gaps mean the carrier was out of service, or its earlier volume was misdated by a clock reset.
MAX_GAP_DAYS = 28

_WEEKDAYS = range(7)


def daily_volume_forecast(events: DataFrame, start: datetime) -> DataFrame:
    """Return each carrier's ``forecast_count`` and ``actual_count`` so far for the seven days from ``start``.

    A carrier's weekly level is an exponentially weighted average over all its days in service. It is
    distributed using the carrier's weekday pattern, blended with the global pattern to avoid
    overfitting the noise in a small carrier's history.
    """
    start_day = to_micros(start) // DAY
    day, volume = col("day"), col("volume")
    weight = when(day < 0, F.pow(WEEKLY_DECAY, floor((-day - 1) / 7))).otherwise(0)
    # Each day with volume also accounts for the zero-volume days that follow it.
    next_day = least(
        lead(day).over(Window.partitionBy("carrier_id").orderBy(day)), lit(0)
    )
    in_service_until = when(
        (next_day < 0) & (next_day - day > MAX_GAP_DAYS), day + 1
    ).otherwise(next_day)
    carrier_stats = materialize(
        events.filter(has_status(CREATED) & col("carrier_id").isNotNull())
        .groupBy(
            "carrier_id", (period_number(EVENT_TIME, DAY) - start_day).alias("day")
        )
        .agg(count_distinct("shipment_id").alias("volume"))
        .withColumn(
            "weeks",
            when(
                day < 0,
                _weighted_weeks_since(day) - _weighted_weeks_since(in_service_until),
            ),
        )
        .groupBy("carrier_id")
        .agg(
            F.sum("weeks").alias("weeks"),
            F.min(day).alias("first_day"),
            _sum_by_weekday(pmod(day, 7), weight * volume).alias("past"),
            _sum_by_weekday(day, volume).alias("actual"),
        )
        .filter("first_day < 0")
        .withColumn("past_total", sum(col("past")[i] for i in _WEEKDAYS))
    )

    global_pattern = carrier_stats.agg(
        array(
            *(
                (F.sum(col("past")[i]) + 1) / (F.sum("past_total") + 7)
                for i in _WEEKDAYS
            )
        )
    )
    weekly_level = col("past_total") / col("weeks")
    blended_volume = get("past", day) + COMMON_PATTERN_WEIGHT * get(
        global_pattern.scalar(), day
    )
    return carrier_stats.select(
        "*", posexplode("actual").alias("day", "actual_count")
    ).select(
        "carrier_id",
        date_from_unix_date(day + start_day).alias("forecast_date"),
        "actual_count",
        (
            weekly_level * blended_volume / (col("past_total") + COMMON_PATTERN_WEIGHT)
        ).alias("forecast_count"),
    )


def _weighted_weeks_since(day: Column) -> Column:
    """Return the decay-weighted number of weeks from ``day`` to the forecast start."""
    oldest_weight = F.pow(WEEKLY_DECAY, floor(-day / 7))
    return (1 - oldest_weight) / (1 - WEEKLY_DECAY) + oldest_weight * (-day % 7) / 7


def _sum_by_weekday(weekday: Column, value: Column) -> Column:
    return array(*(F.sum(when(weekday == i, value).otherwise(0)) for i in _WEEKDAYS))
