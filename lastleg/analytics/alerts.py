"""SLA alert transitions: when shipments become at risk, overdue or resolved."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    timestamp_micros,
    when,
)

from lastleg.analytics.sla import (
    hours_until_sla,
    sla_monitor,
    sla_status,
    sla_transition_times,
)
from lastleg.functions.precedence import latest_event
from lastleg.functions.statuses import is_active
from lastleg.functions.times import instant
from lastleg.operators.sequences import (
    transform_timelines,
    max_so_far,
    min_from_now,
    with_previous,
)
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import EVENT_TIME, INGESTED_AT, PROMISED_TIME

RESOLVED = "RESOLVED"

ALERT_COLUMNS = (
    "alerted_at timestamp, shipment_id string, alert string, previous_alert string, hours_until_sla double, "
    f"carrier_id string, customer_id string, destination_city string, {PROMISED_TIME} timestamp"
)

_CONTEXT_COLUMNS = ("carrier_id", "customer_id", "destination_city", PROMISED_TIME)
_SHIPMENT_KEY = ["shipment_id"]


def get_alert_changes_at(
    state: DataFrame, open_alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the changes between the previously sent ``open_alerts`` and the SLA monitor at ``as_of``.

    A resolution carries over the carrier, customer, city and promised time of the alert it closes.
    """
    previous = open_alerts.select(
        "shipment_id", struct("alert", _context_struct()).alias("previous")
    )
    monitor = sla_monitor(state, as_of).withColumnRenamed("sla_status", "alert")
    current = monitor.select(
        "shipment_id", "alert", "hours_until_sla", _context_struct()
    )
    return _build_notifications(
        _filter_changed_alerts(
            current.join(previous, "shipment_id", "full")
        ).withColumn("time", instant(as_of))
    )


def get_alert_changes_per_load(
    events: DataFrame,
    open_alerts: DataFrame,
    last_check: datetime | None,
    as_of: datetime,
) -> DataFrame:
    """Return the :func:`get_alert_changes_at` results for each load of clean events since ``last_check`` and at ``as_of``.

    State is not rebuilt per load. A shipment's alert can only change at a check that has new events for it, or at
    the first check after it crosses an at-risk or overdue threshold, so only those checks are added to its timeline.
    """
    events = events.filter(col(INGESTED_AT) <= instant(as_of))
    is_new = col("time") > instant(last_check) if last_check else lit(True)
    loads = events.groupBy("shipment_id", col(INGESTED_AT).alias("from"))
    # Event time and seniority are enough to order events across loads, so the other tie-breakers can be dropped.
    known_state = struct(
        *(
            f"latest.{name}"
            for name in (EVENT_TIME, "seniority", "status", *_CONTEXT_COLUMNS)
        )
    ).alias("known")
    updates = materialize(
        loads.agg(latest_event().alias("latest")).select(
            "shipment_id", "from", known_state
        )
    )
    checks = updates.select(col("from").alias("time")).union(
        events.sparkSession.range(1).select(instant(as_of))
    )
    checks = materialize(checks.filter(is_new).distinct())

    promised_times = (
        updates.filter(is_active("known.status"))
        .select("shipment_id", f"known.{PROMISED_TIME}")
        .dropna()
        .distinct()
    )
    transition_time = explode(
        array(*map(timestamp_micros, sla_transition_times(PROMISED_TIME)))
    )
    deadline_checks = _with_next_check(
        materialize(promised_times).select(
            "shipment_id", transition_time.alias("from")
        ),
        checks,
    )

    # Each new load counts as a check. Older loads all become visible at the first new check.
    visible_at = greatest("from", checks.agg(F.min("time")).scalar())
    sent_alerts = open_alerts.select(
        "shipment_id", col("alerted_at").alias("time"), _alert_struct().alias("told")
    )
    occasions = (
        updates.select("shipment_id", visible_at.alias("time"), "known")
        .unionByName(
            materialize(deadline_checks.drop("from")), allowMissingColumns=True
        )
        .unionByName(sent_alerts, allowMissingColumns=True)
    )
    return _build_notifications(
        transform_timelines(occasions, _SHIPMENT_KEY, _detect_alert_transitions).filter(
            is_new
        )
    )


def _detect_alert_transitions(occasions: DataFrame, slices: Sequence[int]) -> DataFrame:
    """Return the checks at which a shipment's alert changes, each with the ``previous`` transition."""
    time_points = occasions.groupBy("shipment_id", "time").agg(
        F.max("known").alias("known"), F.max("told").alias("told")
    )
    states = max_so_far(time_points, _SHIPMENT_KEY, "time", "known", lit(True), slices)
    hours_remaining = hours_until_sla(col("time"))
    timelines = (
        states.select("shipment_id", "time", "told", "known.*")
        .withColumns(
            {"alert": sla_status(hours_remaining), "hours_until_sla": hours_remaining}
        )
        .withColumn("judgement", coalesce("told", _alert_struct()))
        .select("shipment_id", "time", "judgement.*")
    )
    changes = _filter_changed_alerts(
        with_previous(timelines, _SHIPMENT_KEY, "time", ["alert"], slices)
    )
    return with_previous(changes, _SHIPMENT_KEY, "time", ["alert", "context"], slices)


def _with_next_check(occasions: DataFrame, checks: DataFrame) -> DataFrame:
    """Add the ``time`` of the first check at or after ``from``, dropping rows with no such check."""
    timeline = occasions.select("from").unionByName(
        checks.withColumn("from", col("time")), allowMissingColumns=True
    )
    next_checks = min_from_now(
        timeline.groupBy("from").agg(F.min("time").alias("time")),
        [],
        "from",
        "time",
        lit(True),
    )
    return occasions.join(materialize(next_checks.dropna()), "from")


def _context_struct() -> Column:
    return struct(*_CONTEXT_COLUMNS).alias("context")


def _alert_struct() -> Column:
    return struct("alert", "hours_until_sla", _context_struct())


def _filter_changed_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(~col("alert").eqNullSafe(col("previous.alert")))


def _build_notifications(changes: DataFrame) -> DataFrame:
    is_open = col("alert").isNotNull()
    return changes.withColumn(
        "context", when(is_open, col("context")).otherwise(col("previous.context"))
    ).select(
        col("time").alias("alerted_at"),
        "shipment_id",
        coalesce("alert", lit(RESOLVED)).alias("alert"),
        col("previous.alert").alias("previous_alert"),
        when(is_open, col("hours_until_sla")).alias("hours_until_sla"),
        "context.*",
    )
