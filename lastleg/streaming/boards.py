"""Running counts over event-time windows for live operations dashboards.

There is no watermark, so a late event updates its window regardless of age. State remains
small because it grows with the number of hours and carriers, not the number of events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from lastleg.functions.statuses import has_status, is_outcome
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import KeyedTable
from lastleg.sources.tables import BatchId
from lastleg.streaming.runner import consume, run_available_batches
from lastleg.vocabulary import EVENT_TIME, FAILED_DELIVERY

# A window is flagged as a spike when both its failure count and its failure rate reach these thresholds.
SPIKE_MIN_FAILURES = 3
SPIKE_FAILURE_RATE = 0.25


def stream_hourly_statuses(events_df: DataFrame, folder: Location) -> KeyedTable:
    """Maintain a table of clean event counts per hour, carrier and status."""
    counts_df = (
        events_df.groupBy(window(EVENT_TIME, "1 hour"), "carrier_id", "status")
        .agg(count("*").alias("event_count"))
        .select(
            col("window.start").alias("window_start"),
            "carrier_id",
            "status",
            "event_count",
        )
    )
    return _upsert_aggregates(
        counts_df, ["window_start", "carrier_id", "status"], folder
    )


def stream_failure_spikes(events_df: DataFrame, folder: Location) -> KeyedTable:
    """Maintain a table of attempts and failures per carrier over six-hour windows that slide hourly."""
    failed = col("failed_count")
    total = col("total_completed")
    counts_df = (
        events_df.filter(is_outcome())
        .groupBy(window(EVENT_TIME, "6 hours", "1 hour"), "carrier_id")
        .agg(
            count("*").alias("total_completed"),
            count_if(has_status(FAILED_DELIVERY)).alias("failed_count"),
        )
        .select(col("window.start").alias("window_start"), "carrier_id", total, failed)
        .withColumn(
            "spike",
            (failed >= SPIKE_MIN_FAILURES) & (failed >= SPIKE_FAILURE_RATE * total),
        )
    )
    return _upsert_aggregates(counts_df, ["window_start", "carrier_id"], folder)


def _upsert_aggregates(
    counts_df: DataFrame, keys: list[str], folder: Location
) -> KeyedTable:
    """Upsert the aggregates that changed in each micro-batch."""
    table = KeyedTable(folder / "board", counts_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_taken(batch_id):
            consume(batch_df)
        table.upsert(batch_df, batch_id)

    run_available_batches(counts_df, folder / "progress", upsert_batch, "update")
    return table
