"""Jobs that analyze the shipment lifecycle, from booking through tracking scans."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics import bookings, journeys
from lastleg.analytics.outcome_odds import compute_delivery_probabilities
from lastleg.plans import inputs
from lastleg.vocabulary import PROMISED_TIME


def promised_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each booking's promised delivery time."""
    return bookings.compute_promised_delivery(inputs.read_bookings(spark, data_dir))


def expand_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each booking into its planned scans, and compare them with the actual scans."""
    return bookings.compare_planned_and_actual_scans(
        inputs.read_bookings(spark, data_dir), inputs.read_events(spark, data_dir)
    )


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that were never scanned, were never booked, or do not match their booking."""
    state = inputs.current_state(spark, data_dir, "destination_city")
    return bookings.reconcile_bookings(inputs.read_bookings(spark, data_dir), state)


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each shipment first reached each status."""
    return journeys.milestones(inputs.read_events(spark, data_dir))


def status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the event history into validity intervals for point-in-time lookups of shipment status."""
    return journeys.build_status_intervals(_load_tracks(spark, data_dir, "status"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and their durations per carrier."""
    return journeys.summarize_status_transitions(
        _load_tracks(spark, data_dir, "status")
    )


def sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scans that violate the expected status order and may make the current state incorrect."""
    return journeys.sequence_violations(_load_tracks(spark, data_dir, "status"))


def carrier_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of shipment handoffs between carriers."""
    return journeys.carrier_handoffs(_load_tracks(spark, data_dir, "carrier_id"))


def promise_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose promised time was revised, which hides their delay from the SLA monitor."""
    return journeys.promise_revisions(_load_tracks(spark, data_dir, PROMISED_TIME))


def delivery_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery for each carrier and shipment status."""
    return compute_delivery_probabilities(_load_tracks(spark, data_dir, "status"))


def _load_tracks(spark: SparkSession, data_dir: str, last_column: str) -> DataFrame:
    return journeys.build_shipment_timelines(
        inputs.read_events(spark, data_dir), last_column
    )
