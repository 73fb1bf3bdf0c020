"""SLA breaches, detected as the stream's event time passes each promised delivery time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from lastleg.analytics.sla import missed_deadline
from lastleg.functions.statuses import first_time_of
from lastleg.sources.compaction import compact_when_due
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import DELETED, KeyedTable
from lastleg.sources.scratch import cached
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.runner import run_available_batches
from lastleg.vocabulary import DELIVERED, EVENT_TIME, PROMISED_TIME

_COLUMNS = "shipment_id string, deadline timestamp, delivered_at timestamp"
_TIMES = ("deadline", "delivered_at")


def stream_breaches(events_df: DataFrame, folder: Location) -> KeyedTable:
    """Maintain a table of shipments that were not delivered by their earliest promised time.

    Stream time is the maximum event time seen so far. A ledger table stores each shipment's deadline and
    first delivery, so a breach is retracted when a late event shows an on-time delivery. A sorted index of
    open deadlines lets a breach be detected even for a shipment with no further events. Each batch looks
    up only its own shipments and those whose deadline has just passed. All tables are derived from the
    ledger as it was before the batch, and the ledger is committed last, which makes retries idempotent.
    """
    schema = StructType.fromDDL(_COLUMNS)
    breaches = KeyedTable(folder / "breaches", schema, ["shipment_id"])
    ledger = KeyedTable(folder / "ledger", schema, ["shipment_id"])
    deadline_index = Table(folder / "agenda", schema[:2], order="deadline")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(_aggregate_shipment_updates(batch_df)) as updates_df:
            (max_event_time,) = updates_df.agg(unix_micros(F.max("newest"))).first()
            if max_event_time is None:
                return
            previous_time = ledger.head().metrics.get("stream_time", max_event_time)
            stream_time = max(previous_time, max_event_time)
            due_df = (
                deadline_index.read()
                .filter(
                    _is_past_deadline(stream_time) & ~_is_past_deadline(previous_time)
                )
                .select("shipment_id")
                .distinct()
            )
            affected_df = (
                updates_df.join(due_df, "shipment_id", "full")
                if stream_time > previous_time
                else updates_df
            )
            with ledger.rows_for(affected_df) as ledger_df, cached(
                _merge_ledger_entries(affected_df, ledger_df, previous_time)
            ) as merged_df:
                is_breached = _is_breached(stream_time)
                changes_df = merged_df.filter(
                    is_breached | col("was_breached")
                ).withColumn(DELETED, ~is_breached)
                breaches.upsert(changes_df.drop("was_breached"), batch_id)
                open_deadlines_df = merged_df.filter(
                    ~_is_past_deadline(stream_time) & missed_deadline()
                ).select("shipment_id", "deadline")
                deadline_index.append(open_deadlines_df, batch_id)
                ledger.upsert(
                    merged_df.drop("was_breached"),
                    batch_id,
                    lambda: {"stream_time": stream_time},
                )
        compact_when_due(deadline_index, ["deadline"])

    run_available_batches(
        events_df.select("shipment_id", "status", EVENT_TIME, PROMISED_TIME),
        folder / "progress",
        process_batch,
    )
    return breaches


def _aggregate_shipment_updates(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("shipment_id").agg(
        F.min(PROMISED_TIME).alias("new_deadline"),
        first_time_of(DELIVERED).alias("new_delivered_at"),
        F.max(EVENT_TIME).alias("newest"),
    )


def _merge_ledger_entries(
    updates_df: DataFrame, ledger_df: DataFrame, stream_time: int
) -> DataFrame:
    return updates_df.join(ledger_df, "shipment_id", "left").select(
        "shipment_id",
        _is_breached(stream_time).alias("was_breached"),
        *(least(name, f"new_{name}").alias(name) for name in _TIMES),
    )


def _is_breached(stream_time: int) -> Column:
    return _is_past_deadline(stream_time) & missed_deadline()


def _is_past_deadline(stream_time: int) -> Column:
    return col("deadline") < timestamp_micros(lit(stream_time))
