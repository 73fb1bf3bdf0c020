"""Validation, normalization and deduplication of raw events, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from lastleg.functions.statuses import normalize_status
from lastleg.functions.times import is_valid_time, parse_loose_time, parse_time
from lastleg.vocabulary import (
    EVENT_FIELDS,
    EVENT_TIME,
    INGESTED_AT,
    PROMISED_TIME,
    SOURCE_FILE,
    RAW_TIMESTAMP_COLUMNS,
)

# Standard columns of a clean event. Carriers may extend the schema with extra fields.
CLEAN_COLUMNS = (
    *(name for name in EVENT_FIELDS if name not in RAW_TIMESTAMP_COLUMNS),
    SOURCE_FILE,
    INGESTED_AT,
    EVENT_TIME,
    PROMISED_TIME,
)

# Deduplication key. Feeds arrive nearly sorted by its first column.
EVENT_KEY = (EVENT_TIME, "event_id")


def with_region(events: DataFrame) -> DataFrame:
    """Add a null ``region`` column if no source file has supplied that field yet."""
    return (
        events
        if "region" in events.columns
        else events.withColumn("region", lit(None).cast("string"))
    )


def has_required_fields() -> Column:
    """Check that a raw event has the fields that cannot be recovered: both ids and a valid event time."""
    return _has_ids() & is_valid_time(col("event_timestamp"))


def clean_events(
    raw_events: DataFrame, event_time_override: Column | None = None
) -> DataFrame:
    """Filter to valid events, parse their timestamps and normalize their status.

    Other columns pass through unchanged. Duplicate and late events are kept. If given, ``event_time_override``
    replaces the strictly parsed event time.
    """
    session_tz = raw_events.sparkSession.conf.get("spark.sql.session.timeZone")
    # Unlike a plain column, a generator is not re-evaluated by the filter on it, and it lets the
    # caller's cheaper filters (e.g. on status) run first.
    event_time = explode(
        array(
            parse_time(col("event_timestamp"), session_tz)
            if event_time_override is None
            else event_time_override
        )
    )
    return (
        raw_events.filter(_has_ids())
        .withColumn(EVENT_TIME, event_time)
        .filter(col(EVENT_TIME).isNotNull())
        .withColumn(PROMISED_TIME, parse_time(col("estimated_delivery_ts"), session_tz))
        .withColumn("status", normalize_status(col("status")))
        .drop(*RAW_TIMESTAMP_COLUMNS)
    )


def rejected_events(raw_events: DataFrame) -> DataFrame:
    """Return the full rows dropped by :func:`clean_events`, each with the first matching rejection ``reason``."""
    reason = (
        when(col("shipment_id").isNull(), "NO_SHIPMENT_ID")
        .when(col("event_id").isNull(), "NO_EVENT_ID")
        .when(col("event_timestamp").isNull(), "NO_EVENT_TIME")
        .otherwise("BAD_EVENT_TIME")
    )
    return raw_events.filter(~has_required_fields()).withColumn("reason", reason)


def repair_event_time() -> Column:
    """Leniently parse the event time of rows rejected only for their timestamp format. Other rows get null."""
    return when(
        col("reason") == "BAD_EVENT_TIME", parse_loose_time(col("event_timestamp"))
    )


def first_copy(columns: Sequence[str]) -> Column:
    """Return an aggregate that takes ``columns`` from the earliest ingested duplicate, breaking ties by greatest value."""
    return F.max(struct((-unix_micros(INGESTED_AT)).alias("_seniority"), *columns))


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the full row chosen by :func:`first_copy` and adding a ``copy_count``.

    Partial aggregation combines duplicates before the shuffle, so heavily duplicated events do not cause skew.
    """
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in events.columns
        if name not in CLEAN_COLUMNS
    ]
    value_columns = [name for name in CLEAN_COLUMNS if name not in EVENT_KEY]
    return (
        with_region(events)
        .groupBy(*EVENT_KEY)
        .agg(
            first_copy([*value_columns, *extra_columns]).alias("_first"),
            count("*").alias("copy_count"),
        )
        .select(*EVENT_KEY, "_first.*", "copy_count")
        .select(*CLEAN_COLUMNS, *extra_columns, "copy_count")
    )


def _has_ids() -> Column:
    return col("shipment_id").isNotNull() & col("event_id").isNotNull()
