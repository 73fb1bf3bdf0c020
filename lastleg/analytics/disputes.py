"""Batch current-state and point-in-time lookups for disputed shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from lastleg.functions.precedence import sortable_event
from lastleg.operators.joins import join_lookup, prefilter_by_keys
from lastleg.operators.sequences import max_so_far
from lastleg.vocabulary import EVENT_TIME, INGESTED_AT, STATE_VALUES

# Bitemporal views, mapped to the timestamp column at which an event takes effect in each.
_TIMELINE_COLUMNS = {"known": INGESTED_AT, "actual": EVENT_TIME}


def shipment_lookup(disputes: DataFrame, state: DataFrame) -> DataFrame:
    """Join each dispute to its shipment's current state, flagging matches in ``found``."""
    dispute_keys = disputes.select("dispute_id", "shipment_id")
    joined = join_lookup(
        dispute_keys, state.withColumn("found", lit(True)), ["shipment_id"]
    )
    return joined.select(
        "dispute_id",
        "shipment_id",
        col("found").isNotNull().alias("found"),
        *STATE_VALUES,
    )


def build_dispute_evidence(disputes: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each dispute to the latest event that had been ingested and the latest that had occurred.

    Disputes and events are unioned into one timeline per shipment and view, and the latest event is
    forward-filled. The cost per shipment scales with the sum of its disputes and events, not their product.
    """
    disputed_ids = disputes.select("shipment_id")
    event_points = join_lookup(
        prefilter_by_keys(events, disputed_ids),
        disputed_ids.distinct(),
        ["shipment_id"],
        "left_semi",
    ).select(
        "shipment_id",
        sortable_event("status").alias("event"),
        _explode_timelines(_TIMELINE_COLUMNS),
        lit(False).alias("asked"),
    )
    dispute_points = disputes.dropna(subset=["shipment_id", "disputed_at"]).select(
        "shipment_id",
        _explode_timelines(dict.fromkeys(_TIMELINE_COLUMNS, "disputed_at")),
        lit(True).alias("asked"),
    )
    timelines = (
        event_points.unionByName(dispute_points, allowMissingColumns=True)
        .groupBy("shipment_id", "view", "time")
        .agg(F.max("event").alias("event"), F.max("asked").alias("asked"))
    )
    evidence = (
        max_so_far(timelines, ["shipment_id", "view"], "time", "event", col("asked"))
        .groupBy("shipment_id", col("time").alias("disputed_at"))
        .agg(
            *(
                F.max(when(col("view") == view, col("event"))).alias(view)
                for view in _TIMELINE_COLUMNS
            )
        )
    )
    return join_lookup(disputes, evidence, ["shipment_id", "disputed_at"]).select(
        "dispute_id",
        "shipment_id",
        "disputed_at",
        *(
            col(f"{view}.{field}").alias(f"{view}_{suffix}")
            for view in _TIMELINE_COLUMNS
            for field, suffix in (("status", "status"), (EVENT_TIME, "event_time"))
        ),
    )


def _explode_timelines(time_columns: dict[str, str]) -> Column:
    entries = (
        struct(lit(view).alias("view"), col(column).alias("time"))
        for view, column in time_columns.items()
    )
    return inline(array(*entries))
