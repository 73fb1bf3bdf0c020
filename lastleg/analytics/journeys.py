"""Shipment journey analytics: milestones, status intervals, transitions, handoffs and promised-time revisions.

Most functions take *timelines*: clean events deduplicated to one per shipment and event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    timestamp_seconds,
    unix_seconds,
    when,
)

from lastleg.functions.precedence import latest_event
from lastleg.functions.statuses import first_time_of, has_status
from lastleg.functions.times import HOUR, micros_between
from lastleg.operators.joins import join_lookup
from lastleg.operators.quantiles import exact_quantiles
from lastleg.operators.sequences import runs, with_previous
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import (
    DELIVERED,
    EVENT_TIME,
    FAILED_DELIVERY,
    KNOWN_STATUSES,
    PROMISED_TIME,
    UNKNOWN,
)

# The happy-path status sequence.
PLANNED_STATUSES = KNOWN_STATUSES[: KNOWN_STATUSES.index(DELIVERED) + 1]

_SHIPMENT_KEY = ["shipment_id"]


def build_shipment_timelines(
    events: DataFrame, last_column: str = PROMISED_TIME
) -> DataFrame:
    """Return one event per shipment and event time, with the state columns up to ``last_column``."""
    return (
        events.groupBy(EVENT_TIME, "shipment_id")
        .agg(
            latest_event(last_column)
            .dropFields(EVENT_TIME, "seniority", "event_id")
            .alias("winner")
        )
        .select("shipment_id", EVENT_TIME, "winner.*")
    )


def milestones(events: DataFrame) -> DataFrame:
    """Return when each shipment first reached each planned status, its failed attempt count and its last event time."""
    return events.groupBy("shipment_id").agg(
        *(
            first_time_of(status).alias(f"{status.lower()}_at")
            for status in PLANNED_STATUSES
        ),
        count_distinct(when(has_status(FAILED_DELIVERY), col(EVENT_TIME))).alias(
            "failed_attempts"
        ),
        F.max(EVENT_TIME).alias("last_event_at"),
    )


def build_status_intervals(timelines: DataFrame) -> DataFrame:
    """Build contiguous status intervals (SCD Type 2) per shipment. The current interval has a null ``valid_to``."""
    return runs(timelines, _SHIPMENT_KEY, EVENT_TIME, "status").select(
        "shipment_id",
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "status",
        col("run_length").alias("scan_count"),
    )


def summarize_status_transitions(timelines: DataFrame) -> DataFrame:
    """Compute the count and the median and maximum duration of each status transition per carrier."""
    transition_key = ["carrier_id", "from_status", "to_status"]
    transitions = _steps(timelines, "carrier_id", "status").select(
        "previous.carrier_id",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
        "gap",
    )
    return exact_quantiles(
        transitions, transition_key, "gap", {"median": 0.5, "longest": 1}
    ).select(
        *transition_key,
        col("value_count").alias("transition_count"),
        (col("median") / HOUR).alias("median_hours"),
        (col("longest") / HOUR).alias("max_hours"),
    )


def sequence_violations(timelines: DataFrame) -> DataFrame:
    """Find scans that follow a delivery, move backward or skip a stage. Any status may follow a failed attempt."""
    previous_status = col("previous.status")
    current_status = col("status")
    ordinal_delta = _status_ordinal(current_status) - _status_ordinal(previous_status)
    violation = (
        when(
            previous_status == DELIVERED,
            when(current_status != DELIVERED, "AFTER_DELIVERY"),
        )
        .when(previous_status == FAILED_DELIVERY, None)
        .when(ordinal_delta < 0, "BACKWARD")
        .when(ordinal_delta > 1, "SKIPPED")
    )
    return (
        with_previous(
            timelines.filter(current_status != UNKNOWN),
            _SHIPMENT_KEY,
            EVENT_TIME,
            ["status"],
        )
        .select(
            "shipment_id",
            col(EVENT_TIME).alias("event_time"),
            "carrier_id",
            previous_status.alias("previous_status"),
            "status",
            violation.alias("violation"),
        )
        .filter(col("violation").isNotNull())
    )


def carrier_handoffs(timelines: DataFrame) -> DataFrame:
    """Compute handoff and shipment counts and the median handoff duration per directed carrier pair."""
    carrier_pair = ["from_carrier", "to_carrier"]
    handoffs = materialize(
        _steps(timelines.filter(col("carrier_id").isNotNull()), "carrier_id")
        .select("previous.carrier_id", "carrier_id", "shipment_id", "gap")
        .toDF(*carrier_pair, "shipment_id", "gap")
        .filter("from_carrier != to_carrier")
    )
    shipment_counts = handoffs.groupBy(*carrier_pair).agg(
        count_distinct("shipment_id").alias("shipment_count")
    )
    return join_lookup(
        exact_quantiles(handoffs, carrier_pair, "gap", {"median": 0.5}),
        shipment_counts,
        carrier_pair,
    ).select(
        *carrier_pair,
        col("value_count").alias("handoff_count"),
        "shipment_count",
        (col("median") / HOUR).alias("median_gap_hours"),
    )


def promise_revisions(timelines: DataFrame) -> DataFrame:
    """Return shipments whose promised time changed (at second precision), with the revision count and net slip."""
    promised_times = timelines.select(
        "shipment_id", EVENT_TIME, unix_seconds(PROMISED_TIME).alias("promise")
    ).dropna()
    # The first revision's previous value is the original promised time, and the last revision holds the final one.
    first_promise = min_by("previous.promise", EVENT_TIME)
    last_promise = max_by("promise", EVENT_TIME)
    return (
        with_previous(promised_times, _SHIPMENT_KEY, EVENT_TIME, ["promise"])
        .filter(col("promise") != col("previous.promise"))
        .groupBy("shipment_id")
        .agg(
            timestamp_seconds(first_promise).alias("first_promise"),
            timestamp_seconds(last_promise).alias("last_promise"),
            count("*").alias("revision_count"),
            (last_promise - first_promise).alias("slip_seconds"),
        )
    )


def _steps(timelines: DataFrame, *columns: str) -> DataFrame:
    """Return events that have a ``previous`` event, with the ``gap`` between the two in microseconds."""
    lagged = with_previous(timelines, _SHIPMENT_KEY, EVENT_TIME, [EVENT_TIME, *columns])
    return lagged.filter(col("previous").isNotNull()).withColumn(
        "gap", micros_between(f"previous.{EVENT_TIME}", EVENT_TIME)
    )


def _status_ordinal(status: Column) -> Column:
    """Return a known status's 1-based position in the journey. A failed attempt ranks last, tied with delivery."""
    planned_position = array_position(lit(list(PLANNED_STATUSES)), status)
    return when(status == FAILED_DELIVERY, len(PLANNED_STATUSES)).otherwise(
        planned_position
    )
