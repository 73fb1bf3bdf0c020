"""Jobs that audit the data quality of the event feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics import estimates, lateness, quality
from lastleg.models.feed_health import detect_feed_anomalies
from lastleg.plans import inputs
from lastleg.plans.inputs import REPORT_CLOCK

CANDIDATE_LIMITS_MINUTES = (5, 30, 2 * 60, 6 * 60, 24 * 60, 3 * 24 * 60, 7 * 24 * 60)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the critical columns before and after cleaning."""
    if warehouse := inputs.find_warehouse(spark, data_dir):
        return quality.audit_stored_nulls(
            warehouse.bronze.read(), warehouse.clean.read()
        )
    return quality.null_audit(inputs.read_raw_events(spark, data_dir))


def unknown_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with an unrecognized status, by carrier and spelling."""
    return quality.audit_unknown_statuses(inputs.read_raw_events(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event ids, distinguishing redelivered events from conflicting payloads."""
    return quality.find_duplicate_event_ids(inputs.read_raw_events(spark, data_dir))


def layer_row_counts(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Reconcile row and key counts across layers. Warehouse tables are counted as stored, ignoring ``clock``."""
    if warehouse := inputs.find_warehouse(spark, data_dir):
        layers = (
            warehouse.bronze,
            warehouse.clean,
            warehouse.state,
            warehouse.sla_monitor,
        )
        return quality.count_stored_rows(*(table.read() for table in layers))
    return quality.layer_row_counts(inputs.read_raw_events(spark, data_dir), clock)


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rejected, incomplete and duplicate events to their source files."""
    return quality.source_file_quality(inputs.read_raw_events(spark, data_dir))


def late_event_audit(
    spark: SparkSession, data_dir: str, limit_minutes: int = lateness.LATENESS_MINUTES
) -> DataFrame:
    """Measure event lateness per carrier, and count the events that a lateness threshold would drop."""
    return lateness.late_event_audit(inputs.read_events(spark, data_dir), limit_minutes)


def lateness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped at lateness thresholds from five minutes to a week, to help choose a watermark delay."""
    return lateness.count_late_events_by_threshold(
        inputs.read_events(spark, data_dir), CANDIDATE_LIMITS_MINUTES
    )


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List city spelling variants, which split one lane into several, with their canonical spellings."""
    return quality.find_city_spelling_variants(inputs.read_raw_events(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: shipment ids, customers and cities that account for a large share of the feed."""
    columns = ("shipment_id", "customer_id", "destination_city")
    return estimates.find_heavy_hitters(
        inputs.read_raw_events(spark, data_dir), columns, share
    )


def carrier_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour of each carrier's feed against its baseline, and flag outages and anomalies."""
    return detect_feed_anomalies(inputs.read_raw_events(spark, data_dir))
