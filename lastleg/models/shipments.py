"""Shipment-level predictions made at pickup, at dispatch or in transit.

Each model trains on earlier shipments and scores later ones. Features come only from scans at or
before the prediction point.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    cos,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    sequence,
    sin,
    struct,
    transform,
    trim,
    when,
)

from lastleg.analytics.bookings import STANDARD_HOURS
from lastleg.analytics.sla import missed_deadline
from lastleg.functions.statuses import first_time_of, has_status, is_outcome
from lastleg.functions.times import (
    HOUR,
    hours_between,
    instant,
    period_number,
    plus_hours,
)
from lastleg.models.linear import predict_value, predict_probability
from lastleg.operators.joins import join_lookup
from lastleg.vocabulary import (
    CREATED,
    DELIVERED,
    EVENT_TIME,
    FAILED_DELIVERY,
    INGESTED_AT,
    KNOWN_STATUSES,
    OUT_FOR_DELIVERY,
    PICKED_UP,
    PROMISED_TIME,
)

# Values above these limits indicate a clock reset or a weight reported in grams.
MAX_PLAUSIBLE_HOURS = 60 * 24
MAX_PLAUSIBLE_KG = 100

# Hours between training snapshots for the open-shipment risk model. This interval covers every hour of the day.
PAST_CLOCK_HOURS = 5

_SCAN_COLUMNS = (
    "carrier_id",
    "service_level",
    "origin_city",
    "destination_city",
    "weight_kg",
    PROMISED_TIME,
)


def predict_late_delivery(
    events: DataFrame, split_time: datetime, as_of: datetime | None = None
) -> DataFrame:
    """Predict ``late_probability`` at pickup, with a ``late`` label based on the first promised delivery time.

    Only shipments due by ``as_of`` are used, since the label is not yet known for the rest.
    """
    due_shipments = _aggregate_shipment_outcomes(events).filter(
        col("deadline") <= instant(as_of)
    )
    return _predict_lateness(due_shipments, _is_scanned_before(split_time)).select(
        "shipment_id", "late", "late_probability"
    )


def predict_open_shipment_risk(
    events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Predict ``late_probability`` for every shipment that is picked up, undelivered and not yet due at ``as_of``.

    The model trains on point-in-time snapshots of shipments that are already due, taken while they were still open.
    Features include the hours to the deadline, the latest status and the hours since that status was reached. Only
    events ingested by ``as_of`` are used.
    """
    now = instant(as_of)
    snapshot_time = col("moment")
    ingested_events = events.filter(col(INGESTED_AT) <= now)
    scan = struct(INGESTED_AT, EVENT_TIME, "status")
    first_ingested = {
        status: F.min(when(has_status(status), scan)) for status in KNOWN_STATUSES
    }
    shipments = ingested_events.groupBy("shipment_id").agg(
        *_deadline_and_outcome_aggs(),
        array(*first_ingested.values()).alias("arrivals"),
        greatest(first_ingested[CREATED], first_ingested[PICKED_UP])[INGESTED_AT].alias(
            "open_from"
        ),
        first_ingested[DELIVERED][INGESTED_AT].alias("open_until"),
    )

    def count_intervals_since(time_column: str) -> Column:
        return floor(hours_between(time_column, now) / PAST_CLOCK_HOURS)

    is_due = col("deadline") <= now
    steps = when(
        is_due,
        sequence(count_intervals_since("deadline"), count_intervals_since("open_from")),
    ).otherwise(lit([0]))
    snapshots = shipments.filter("open_from < deadline").withColumn(
        "steps", explode(steps)
    )
    snapshots = snapshots.withColumn(
        "moment", plus_hours(now, -PAST_CLOCK_HOURS * col("steps"))
    )
    ingested_scans = F.filter(
        "arrivals", lambda scan: scan[INGESTED_AT] <= snapshot_time
    )
    latest_scan = array_max(
        transform(ingested_scans, lambda scan: scan.dropFields(INGESTED_AT))
    )
    log_hours_left, log_hours_in_status = (
        log2(1 + _clamp(hours, 0, MAX_PLAUSIBLE_HOURS))
        for hours in (
            hours_between(snapshot_time, "deadline"),
            hours_between(latest_scan[EVENT_TIME], snapshot_time),
        )
    )
    examples = _build_examples(
        snapshots.filter(snapshot_time < least("deadline", "open_until")),
        is_due,
        [col("deadline"), missed_deadline().alias("late")],
        time_left=_to_double_or_zero(log_hours_left),
        silence=_to_double_or_zero(log_hours_in_status),
        status_and_time_left=concat_ws(
            " ", latest_scan["status"], floor(2 * log_hours_left)
        ),
        status_and_silence=concat_ws(
            " ", latest_scan["status"], floor(2 * log_hours_in_status)
        ),
    )
    scored = predict_probability(examples, col("late"))
    return scored.select(
        "shipment_id", "deadline", col("prediction").alias("late_probability")
    )


def predict_delivery_time(events: DataFrame, split_time: datetime) -> DataFrame:
    """Return ``predicted_hours`` and ``actual_hours`` from pickup to delivery.

    The duration is modelled on a log scale because carrier and service level effects are multiplicative.
    """
    transit_hours = hours_between(f"scan.{EVENT_TIME}", "delivered_at")
    hours = col("actual_hours")
    delivered = (
        _aggregate_shipment_outcomes(events)
        .withColumn("actual_hours", transit_hours)
        .filter(hours >= 0)
    )
    examples = _build_examples(delivered, _is_scanned_before(split_time), [hours])
    scored = predict_value(
        examples,
        when(hours <= MAX_PLAUSIBLE_HOURS, log1p(hours)),
        math.log1p(STANDARD_HOURS),
    )
    predicted_hours = _clamp(expm1("prediction"), 0, MAX_PLAUSIBLE_HOURS)
    return scored.select("shipment_id", hours, predicted_hours.alias("predicted_hours"))


def predict_failed_attempt(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict ``failure_probability`` at first dispatch, with a ``failed`` label for the attempt that followed."""
    dispatches = (
        events.filter(has_status(CREATED, OUT_FOR_DELIVERY))
        .groupBy("shipment_id")
        .agg(
            _first_scan(OUT_FOR_DELIVERY).alias("scan"),
            _first_scan(CREATED).alias("creation"),
        )
    )
    dispatched_at = col(f"scan.{EVENT_TIME}")
    hour_angle = pmod(period_number(dispatched_at, HOUR), lit(24)) * (2 * math.pi / 24)
    time_features = {"night": cos(hour_angle), "morning": sin(hour_angle)}
    unlabelled_examples = _build_examples(
        dispatches,
        _is_scanned_before(split_time),
        [dispatched_at.alias("dispatched_at")],
        **time_features,
    )
    # On timestamp ties, DELIVERED sorts before FAILED_DELIVERY.
    examples = (
        join_lookup(
            events.filter(is_outcome()), unlabelled_examples, ["shipment_id"], "inner"
        )
        .filter(col(EVENT_TIME) >= col("dispatched_at"))
        .groupBy("shipment_id")
        .agg(
            F.min(struct(EVENT_TIME, "status", "is_training", "inputs")).alias(
                "attempt"
            )
        )
        .select("shipment_id", "attempt.*")
        .withColumn("failed", has_status(FAILED_DELIVERY))
    )
    scored = predict_probability(examples, col("failed"))
    return scored.select(
        "shipment_id", "failed", col("prediction").alias("failure_probability")
    )


def _aggregate_shipment_outcomes(events: DataFrame) -> DataFrame:
    return (
        events.filter(has_status(CREATED, PICKED_UP, DELIVERED))
        .groupBy("shipment_id")
        .agg(*_deadline_and_outcome_aggs())
    )


def _deadline_and_outcome_aggs() -> list[Column]:
    """Build aggregates for the pickup ``scan`` (prediction point), ``creation``, ``deadline`` and ``delivered_at``."""
    return [
        _first_scan(PICKED_UP).alias("scan"),
        _first_scan(CREATED).alias("creation"),
        F.min(when(has_status(CREATED), col(PROMISED_TIME))).alias("deadline"),
        first_time_of(DELIVERED).alias("delivered_at"),
    ]


def _predict_lateness(shipments: DataFrame, is_training: Column) -> DataFrame:
    hours_left = hours_between(
        f"scan.{EVENT_TIME}", _value_known_at_scan(PROMISED_TIME)
    )
    time_left = _to_double_or_zero(
        log2(_clamp(hours_left, 1, MAX_PLAUSIBLE_HOURS) / STANDARD_HOURS)
    )
    passthrough_columns = [col("deadline"), missed_deadline().alias("late")]
    examples = _build_examples(
        shipments, is_training, passthrough_columns, time_left=time_left
    )
    return predict_probability(examples, col("late")).withColumnRenamed(
        "prediction", "late_probability"
    )


def _is_scanned_before(split_time: datetime) -> Column:
    return col(f"scan.{EVENT_TIME}") < instant(split_time)


def _first_scan(status: str) -> Column:
    """Build an aggregate for the earliest scan with the given status, breaking ties by earliest ingestion."""
    return F.min(
        when(has_status(status), struct(EVENT_TIME, INGESTED_AT, *_SCAN_COLUMNS))
    )


def _value_known_at_scan(column: str) -> Column:
    """Return a field of ``scan``, falling back to the creation event if it occurred at or before the scan."""
    created_before = col(f"creation.{EVENT_TIME}") <= col(f"scan.{EVENT_TIME}")
    return coalesce(f"scan.{column}", when(created_before, col(f"creation.{column}")))


def _build_examples(
    shipments: DataFrame,
    is_training: Column,
    passthrough_columns: list[Column],
    **extra_features: Column,
) -> DataFrame:
    origin = _value_known_at_scan("origin_city")
    destination = _value_known_at_scan("destination_city")
    weight = _value_known_at_scan("weight_kg")
    categorical_features = {
        "carrier": _value_known_at_scan("carrier_id"),
        "service": _value_known_at_scan("service_level"),
        "destination": destination,
        "lane": concat_ws(" to ", origin, destination),
        "is_local": origin == destination,
    }
    weight_kg = when(weight > MAX_PLAUSIBLE_KG, weight / 1000).otherwise(weight)
    inputs = struct(
        *(
            lower(trim(value.cast("string"))).alias(name)
            for name, value in categorical_features.items()
        ),
        _to_double_or_zero(_clamp(weight_kg, 0, MAX_PLAUSIBLE_KG) / 10).alias("weight"),
        *(value.alias(name) for name, value in extra_features.items()),
    )
    return shipments.filter(col("scan").isNotNull()).select(
        "shipment_id",
        *passthrough_columns,
        is_training.alias("is_training"),
        inputs.alias("inputs"),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(0.0))
