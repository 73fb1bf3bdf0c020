"""Jobs that clean and deduplicate raw events."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics import cleaning
from lastleg.analytics.cleaning import CLEAN_COLUMNS
from lastleg.plans import inputs
from lastleg.sources.scratch import resolve_output_folder
from lastleg.sources.tables import Table
from lastleg.streaming.clean import stream_backlog, stream_clean_events
from lastleg.vocabulary import EVENT_TIME, INGESTED_AT, SOURCE_FILE


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the entire bronze table in one batch."""
    return inputs.read_events(spark, data_dir).select(*CLEAN_COLUMNS)


def clean_events_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new bronze rows into the clean table and return its contents."""
    folder = resolve_output_folder(spark, output_dir) / "clean_events"
    raw_events = inputs.read_raw_event_stream(
        spark, data_dir, folder / "progress", whole=True
    )
    table = Table(folder / "table", cleaning.clean_events(raw_events).schema)
    stream_clean_events(raw_events, table, folder / "progress")
    return table.read().select(*CLEAN_COLUMNS)


def clean_stream_bounded(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate events in arrival order with bounded state, without splitting a load across batches.

    Unless ``batch_rows`` is given, the batch size scales with the backlog, up to a fixed limit.
    """
    folder = resolve_output_folder(spark, output_dir) / "first_copies"
    raw_events = inputs.read_raw_event_stream(
        spark, data_dir, folder / "arrivals", whole=True
    )
    table = Table(folder / "table", cleaning.clean_events(raw_events).schema)
    stream_backlog(raw_events, table, folder, batch_rows)
    return table.read().select(
        "event_id", EVENT_TIME, "shipment_id", "carrier_id", "status"
    )


def rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze rows rejected by cleaning, keeping all columns, and list them with rejection reasons."""
    quarantine = Table(resolve_output_folder(spark, output_dir) / "rejected_events")
    quarantine.replace(
        cleaning.rejected_events(inputs.read_raw_events(spark, data_dir, whole=True))
    )
    return quarantine.read().select(
        "event_id",
        "shipment_id",
        "carrier_id",
        "status",
        "event_timestamp",
        SOURCE_FILE,
        INGESTED_AT,
        "reason",
    )


def dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated clean events, keeping each event's first arrival."""
    table = Table(resolve_output_folder(spark, output_dir) / "distinct_events")
    table.replace(
        cleaning.dedup_events(
            cleaning.clean_events(inputs.read_raw_events(spark, data_dir, whole=True))
        )
    )
    return table.read().select(*CLEAN_COLUMNS, "copy_count")
