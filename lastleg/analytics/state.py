"""Current shipment state: one row per shipment, derived from its latest event."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct, when, xxhash64

from lastleg.functions.precedence import (
    LAST_STATE_COLUMN,
    latest_event,
    get_state_columns,
)
from lastleg.functions.statuses import has_status, is_active
from lastleg.functions.times import hours_between, instant, plus_hours
from lastleg.vocabulary import CREATED, EVENT_TIME, LAST_UPDATED, STATE_VALUES

INSERTED = "inserted"
UPDATED = "updated"
IGNORED = "ignored"
UNTOUCHED = "untouched"


def get_latest_per_shipment(
    events: DataFrame, last_column: str = LAST_STATE_COLUMN
) -> DataFrame:
    """Derive each shipment's state from its latest clean event. All values come from that event, including nulls.

    Pass ``last_column`` to select the state columns up to and including it and avoid reading the rest.
    """
    latest = events.groupBy("shipment_id").agg(
        latest_event(last_column).alias("latest")
    )
    return latest.select(
        "shipment_id", *(f"latest.{name}" for name in get_state_columns(last_column))
    )


def get_state_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each shipment's state at ``as_of`` by event time, including late-arriving events."""
    return get_latest_per_shipment(events.filter(col(EVENT_TIME) <= instant(as_of)))


def merge_latest(
    target: DataFrame, source: DataFrame, updated_at: datetime | None = None
) -> DataFrame:
    """Upsert state rows into a state table and label each shipment with its ``merge_action``.

    A target row is replaced only by a source row with a strictly later event time, so the merge is
    idempotent. ``_last_updated`` changes only for inserted or updated rows.
    """
    target_row = col("stored")
    source_row = col("offered")
    last_updated = instant(updated_at).alias(LAST_UPDATED)
    joined = target.select(
        "shipment_id", struct(*STATE_VALUES, LAST_UPDATED).alias("stored")
    ).join(
        source.select(
            "shipment_id", struct(*STATE_VALUES, last_updated).alias("offered")
        ),
        "shipment_id",
        "full",
    )
    action = (
        when(target_row.isNull(), INSERTED)
        .when(source_row.isNull(), UNTOUCHED)
        .when(source_row[EVENT_TIME] > target_row[EVENT_TIME], UPDATED)
        .otherwise(IGNORED)
    )
    return (
        joined.withColumn("merge_action", action)
        .withColumn(
            "merged",
            when(col("merge_action").isin(INSERTED, UPDATED), source_row).otherwise(
                target_row
            ),
        )
        .select("shipment_id", "merged.*", "merge_action")
    )


def find_state_mismatches(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Compare the stored state with the state derived from events, classifying each mismatch in ``finding``.

    A merge fixes MISSING and STALE rows. The rest need manual review: NO_EVENTS (no event history),
    UNDATED (null event time), AHEAD (later than every event) and CONFLICT (same time as the latest
    event but different values).
    """
    stored_row = col("held")
    derived_row = col("latest")
    finding = (
        when(stored_row.isNull(), "MISSING")
        .when(derived_row.isNull(), "NO_EVENTS")
        .when(stored_row[EVENT_TIME].isNull(), "UNDATED")
        .when(stored_row[EVENT_TIME] < derived_row[EVENT_TIME], "STALE")
        .when(stored_row[EVENT_TIME] > derived_row[EVENT_TIME], "AHEAD")
        .otherwise("CONFLICT")
    )
    return (
        stored.select("shipment_id", struct(*STATE_VALUES).alias("held"))
        .join(
            derived.select("shipment_id", struct(*STATE_VALUES).alias("latest")),
            "shipment_id",
            "full",
        )
        .filter(~stored_row.eqNullSafe(derived_row))
        .select(
            "shipment_id",
            finding.alias("finding"),
            finding.isin("MISSING", "STALE").alias("mended_by_merge"),
            stored_row["status"].alias("stored_status"),
            derived_row["status"].alias("latest_status"),
            stored_row[EVENT_TIME].alias("stored_event_time"),
            derived_row[EVENT_TIME].alias("latest_event_time"),
        )
    )


def get_state_changes(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
    """Return the shipments that were inserted, or whose event time changed, between two state snapshots."""

    def select_prefixed(state: DataFrame, prefix: str) -> DataFrame:
        return state.select(
            "shipment_id",
            col("status").alias(f"{prefix}_status"),
            col("carrier_id").alias(f"{prefix}_carrier_id"),
            col(EVENT_TIME).alias(f"{prefix}_event_time"),
        )

    is_new = col("existed").isNull()
    return (
        select_prefixed(new_state, "new")
        .join(
            select_prefixed(old_state, "old").withColumn("existed", lit(True)),
            "shipment_id",
            "left",
        )
        .filter(is_new | ~col("new_event_time").eqNullSafe(col("old_event_time")))
        .select(
            "shipment_id",
            when(is_new, INSERTED).otherwise(UPDATED).alias("change_type"),
            *(
                f"{prefix}_{name}"
                for name in ("status", "carrier_id", "event_time")
                for prefix in ("old", "new")
            ),
        )
    )


def filter_active_shipments(state: DataFrame) -> DataFrame:
    """Return the shipments whose latest event is neither a delivery nor a failed attempt."""
    return state.filter(is_active())


def status_distribution(state: DataFrame) -> DataFrame:
    """Count shipments by status, largest count first."""
    counts = state.groupBy("status").agg(count("*").alias("shipment_count"))
    return counts.orderBy(desc("shipment_count"), "status")


def sample_shipment(state: DataFrame, seed: int, status: str = CREATED) -> DataFrame:
    """Sample one shipment with ``status`` by a seeded hash of its ID, so the result is independent of partitioning."""
    return (
        state.filter(has_status(status))
        .orderBy(xxhash64(lit(seed), "shipment_id"), "shipment_id")
        .limit(1)
    )


def find_stalled_shipments(
    state: DataFrame, as_of: datetime | None = None, threshold_hours: int = 24
) -> DataFrame:
    """Return active shipments whose last scan is more than ``threshold_hours`` before ``as_of``."""
    now = instant(as_of)
    return (
        filter_active_shipments(state)
        .filter(col(EVENT_TIME) < plus_hours(now, -threshold_hours))
        .select(
            "shipment_id",
            "carrier_id",
            "status",
            "destination_city",
            col(EVENT_TIME).alias("last_event_at"),
            hours_between(EVENT_TIME, now).alias("silent_hours"),
        )
    )
