"""Booking SLAs and reconciliation of bookings against scan events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, struct, when

from lastleg.analytics.journeys import PLANNED_STATUSES
from lastleg.functions.statuses import first_time_of
from lastleg.functions.times import hours_between, plus_hours
from lastleg.operators.joins import join_lookup

# Hours from booking creation to promised delivery, and between consecutive planned scans.
EXPRESS_HOURS = 24
STANDARD_HOURS = 48
HOURS_PER_STEP = 3


def compute_promised_delivery(bookings: DataFrame) -> DataFrame:
    """Compute each booking's promised time. Service levels not exactly matching ``express`` default to standard."""
    sla_hours = when(col("service_level") == "express", EXPRESS_HOURS).otherwise(
        STANDARD_HOURS
    )
    return bookings.select(
        "booking_id",
        "shipment_id",
        "service_level",
        "created_at",
        sla_hours.alias("sla_hours"),
        plus_hours("created_at", sla_hours).alias("promised_at"),
    )


def compare_planned_and_actual_scans(
    bookings: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare each booking's five planned scans with the first actual scan of the same status.

    Skips bookings with a null ``created_at``. Joins to one row per shipment before exploding to keep the shuffle small.
    """
    scans = events.groupBy("shipment_id").agg(
        array(*map(first_time_of, PLANNED_STATUSES)).alias("scanned_at")
    )
    planned_at = plus_hours("created_at", col("step") * HOURS_PER_STEP)
    actual_at = get("scanned_at", "step")
    return (
        join_lookup(
            bookings.filter(col("created_at").isNotNull()), scans, ["shipment_id"]
        )
        .select("*", posexplode(lit(list(PLANNED_STATUSES))).alias("step", "status"))
        .select(
            "booking_id",
            "step",
            "shipment_id",
            "status",
            planned_at.alias("planned_at"),
            actual_at.alias("actual_at"),
            hours_between(planned_at, actual_at).alias("delay_hours"),
        )
    )


def reconcile_bookings(bookings: DataFrame, state: DataFrame) -> DataFrame:
    """Classify each shipment against its latest booking as NOT_BOOKED, NEVER_SCANNED, DIFFERS or AGREES."""
    terms = struct("service_level", "destination_city").alias("terms")
    latest_bookings = (
        bookings.filter(col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            count("*").alias("booking_count"),
            F.max(struct("created_at", "booking_id", terms)).alias("last"),
        )
    )
    outcome = (
        when(col("last").isNull(), "NOT_BOOKED")
        .when(col("terms").isNull(), "NEVER_SCANNED")
        .when(col("terms") == col("last.terms"), "AGREES")
        .otherwise("DIFFERS")
    )
    return (
        latest_bookings.join(
            state.select("shipment_id", "status", terms), "shipment_id", "full"
        )
        .select(
            "shipment_id",
            "booking_count",
            "last.booking_id",
            "status",
            outcome.alias("outcome"),
        )
        .fillna(0, "booking_count")
    )
