"""Match each out-for-delivery scan with the first outcome that follows it.

A stream-stream join would pair every dispatch of a shipment with each of its outcomes, and would
need a watermark. Instead, both are stored in tables and unioned into one timeline, which avoids the
fan-out and lets either side arrive first, however late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, struct, when
from pyspark.sql.types import StructType

from lastleg.functions.statuses import has_status, is_outcome
from lastleg.functions.times import HOUR, micros_between, period_number
from lastleg.operators.joins import prefilter_by_keys, build_time_range_filter
from lastleg.operators.sequences import min_from_now
from lastleg.sources.compaction import compact_when_due
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import KeyedTable
from lastleg.sources.scratch import cached
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.runner import run_available_batches
from lastleg.vocabulary import EVENT_TIME, OUT_FOR_DELIVERY

WAIT_HOURS = 12

_MATCH_COLUMNS = (
    "shipment_id string, dispatched_at timestamp, outcome string, outcome_at timestamp"
)
_OUTCOME_COLUMNS = "shipment_id string, time timestamp, result struct<outcome_at: timestamp, outcome: string>"


def stream_dispatch_outcomes(
    events: DataFrame, folder: Location, wait_hours: int = WAIT_HOURS
) -> KeyedTable:
    """Maintain a table of all dispatches, each with its earliest outcome within ``wait_hours``, if any."""
    max_wait = wait_hours * HOUR
    key_columns = ["shipment_id", "dispatched_at"]
    matches = KeyedTable(
        folder / "matches",
        StructType.fromDDL(_MATCH_COLUMNS),
        key_columns,
        order="dispatched_at",
    )
    outcomes = Table(
        folder / "outcomes", StructType.fromDDL(_OUTCOME_COLUMNS), order="time"
    )

    def process_batch(scans: DataFrame, batch_id: BatchId) -> None:
        def time_range_filter(time_column: str) -> Column:
            return build_time_range_filter(
                updates, "time", max_wait, (time_column, time_column)
            )

        with (
            cached(_build_timeline(scans)) as updates,
            matches.rows_for(
                updates, ["shipment_id"], lambda: time_range_filter("dispatched_at")
            ) as stored_matches,
        ):
            if matches.head().number:
                stored_timeline = _filter_near_updates(
                    _build_stored_timeline(
                        stored_matches,
                        outcomes.read().filter(time_range_filter("time")),
                    ),
                    updates,
                    max_wait,
                )
            else:
                stored_timeline = _build_stored_timeline(
                    stored_matches, outcomes.read()
                ).limit(0)
            matches.upsert(
                _find_changed_matches(updates, stored_timeline, max_wait), batch_id
            )
            outcomes.append(
                updates.filter(col("result").isNotNull()).drop("dispatched"), batch_id
            )
        compact_when_due(outcomes, ["time"])

    scans = events.filter(has_status(OUT_FOR_DELIVERY) | is_outcome()).select(
        "shipment_id", EVENT_TIME, "status"
    )
    run_available_batches(scans, folder / "progress", process_batch)
    return matches


def _build_timeline(scans: DataFrame) -> DataFrame:
    """Aggregate scans into a dispatch flag and a result per shipment and timestamp. DELIVERED wins ties."""
    result = when(
        is_outcome(),
        struct(col(EVENT_TIME).alias("outcome_at"), col("status").alias("outcome")),
    )
    return scans.groupBy(col(EVENT_TIME).alias("time"), "shipment_id").agg(
        bool_or(has_status(OUT_FOR_DELIVERY)).alias("dispatched"),
        F.min(result).alias("result"),
    )


def _build_stored_timeline(stored_matches: DataFrame, outcomes: DataFrame) -> DataFrame:
    dispatches = stored_matches.select(
        "shipment_id",
        col("dispatched_at").alias("time"),
        lit(True).alias("dispatched"),
        struct("outcome_at", "outcome").alias("stored"),
    )
    return dispatches.unionByName(outcomes, allowMissingColumns=True)


def _filter_near_updates(
    timeline: DataFrame, updates: DataFrame, max_wait: int
) -> DataFrame:
    """Keep the timeline rows that may be within ``max_wait`` of an update to the same shipment.

    Filtering by time as well as by key avoids reprocessing the history of a placeholder ID that appears in every batch.
    """
    period = period_number("time", max_wait)
    join_keys = updates.select(
        "shipment_id", explode(sequence(period - 1, period + 1)).alias("period")
    )
    return prefilter_by_keys(timeline.withColumn("period", period), join_keys).drop(
        "period"
    )


def _find_changed_matches(
    updates: DataFrame, stored_timeline: DataFrame, max_wait: int
) -> DataFrame:
    """Return the dispatches that are new or now have an outcome that supersedes the stored one."""
    timelines = (
        updates.unionByName(stored_timeline, allowMissingColumns=True)
        .groupBy("time", "shipment_id")
        .agg(
            bool_or("dispatched").alias("dispatched"),
            *(F.min(name).alias(name) for name in ("result", "stored")),
        )
    )
    candidate = col("result")
    stored = col("stored")
    return (
        min_from_now(timelines, ["shipment_id"], "time", "result", col("dispatched"))
        .withColumn(
            "result",
            when(micros_between("time", "result.outcome_at") <= max_wait, candidate),
        )
        .filter(
            stored.isNull()
            | (
                candidate.isNotNull()
                & (stored["outcome"].isNull() | (candidate < stored))
            )
        )
        .select(
            "shipment_id",
            col("time").alias("dispatched_at"),
            "result.outcome",
            "result.outcome_at",
        )
    )
