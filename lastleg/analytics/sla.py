"""SLA monitoring for shipments that are near or past their promised delivery time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from lastleg.functions.precedence import latest_event
from lastleg.functions.statuses import first_time_of, is_active
from lastleg.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_divide,
    instant,
    period_number,
    plus_hours,
)
from lastleg.operators.joins import join_lookup, prefilter_by_keys
from lastleg.sources.scratch import materialize
from lastleg.vocabulary import (
    DELIVERED,
    EVENT_TIME,
    INGESTED_AT,
    LAST_UPDATED,
    PROMISED_TIME,
)

AT_RISK, OVERDUE = "AT_RISK", "OVERDUE"

# A shipment becomes at risk this many hours before its promised time.
WARNING_HOURS = 4

# State columns included in the monitor output.
_MONITOR_STATE_COLUMNS = (
    "shipment_id",
    "carrier_id",
    "status",
    "service_level",
    "destination_city",
    "customer_id",
    PROMISED_TIME,
)

# Hours are rounded to two decimals before comparison, so differences up to this size are lost.
_ROUNDING_MARGIN_MICROS = 17 * SECOND


def hours_until_sla(now: Column) -> Column:
    """Return the hours from ``now`` to the promised time (both truncated to seconds), rounded to two decimals."""
    return F.round(
        (unix_seconds(PROMISED_TIME) - unix_seconds(now)) / (HOUR // SECOND), 2
    )


def sla_status(hours: Column) -> Column:
    """Classify an active shipment as OVERDUE or AT_RISK by its hours remaining. Null if neither applies."""
    return when(
        is_active(), when(hours < 0, OVERDUE).when(hours <= WARNING_HOURS, AT_RISK)
    )


def sla_transition_times(promised_time_col: str) -> tuple[Column, Column]:
    """Return the epoch microseconds at which an active shipment's :func:`sla_status` becomes AT_RISK and OVERDUE."""
    deadline = unix_seconds(promised_time_col) * SECOND
    return (
        deadline - WARNING_HOURS * HOUR - _ROUNDING_MARGIN_MICROS,
        deadline + _ROUNDING_MARGIN_MICROS + SECOND,
    )


def sla_monitor(state: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return active shipments that are overdue or at risk at ``as_of`` (default: now). The result is unsorted."""
    now = instant(as_of)
    hours = hours_until_sla(now)
    audit_cols = [name for name in state.columns if name == LAST_UPDATED]
    # The promised-time predicate is implied by the second filter, but only the former can be pushed down to Parquet.
    return (
        state.filter(
            is_active() & (col(PROMISED_TIME) < plus_hours(now, WARNING_HOURS + 1))
        )
        .filter(hours <= WARNING_HOURS)
        .select(
            *_MONITOR_STATE_COLUMNS,
            hours.alias("hours_until_sla"),
            sla_status(hours).alias("sla_status"),
            *audit_cols,
        )
    )


def count_by_sla_status(monitor: DataFrame, *group_cols: str) -> DataFrame:
    """Count monitored shipments by ``group_cols`` and ``sla_status``, largest count first."""
    counts = monitor.groupBy(*group_cols, "sla_status").agg(
        count("*").alias("shipment_count")
    )
    return counts.orderBy(desc("shipment_count"), *group_cols, "sla_status")


def filter_due_within(monitor: DataFrame, hours: float) -> DataFrame:
    """Return monitored shipments that are not yet overdue but are due within ``hours``, soonest first."""
    return monitor.filter(col("hours_until_sla").between(0, hours)).orderBy(
        "hours_until_sla", "shipment_id"
    )


def most_urgent(monitor: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` monitored shipments with the least time remaining, numbered by ``urgency_rank``."""
    sort_cols = ("hours_until_sla", "shipment_id")
    rank = row_number().over(Window.orderBy(*sort_cols))
    return (
        monitor.orderBy(*sort_cols).limit(limit).select(rank.alias("urgency_rank"), "*")
    )


def build_monitor_report(monitor: DataFrame, state: DataFrame) -> DataFrame:
    """Enrich stored monitor rows with group counts and current shipment state, most urgent first.

    A row is ``outdated`` if its state row has been updated or deleted since the monitor was written.
    """
    current_state = state.select(
        "shipment_id",
        col("status").alias("current_status"),
        col(EVENT_TIME).alias("current_event_time"),
        col(LAST_UPDATED).alias("current_stamp"),
    )
    report = monitor.join(
        prefilter_by_keys(current_state, monitor.select("shipment_id")),
        "shipment_id",
        "left",
    )
    for name, group_cols in {
        "status_count": ["sla_status"],
        "carrier_count": ["sla_status", "carrier_id"],
    }.items():
        report = join_lookup(
            report, monitor.groupBy(*group_cols).agg(count("*").alias(name)), group_cols
        )
    return report.select(
        *(
            "shipment_id",
            "carrier_id",
            "status",
            "hours_until_sla",
            "sla_status",
            "status_count",
            "carrier_count",
        ),
        col("hours_until_sla").between(0, 1).alias("expiring"),
        "current_status",
        "current_event_time",
        (~col(LAST_UPDATED).eqNullSafe(col("current_stamp"))).alias("outdated"),
    ).orderBy("hours_until_sla", "shipment_id")


def backfill_daily_sla_counts(events: DataFrame, snapshot_hour: int = 12) -> DataFrame:
    """Backfill point-in-time counts of active, at-risk and overdue shipments per day and carrier.

    Instead of rebuilding the state for each day, every interval a shipment spends in a category emits +1
    on its first day and -1 after its last, and a running sum of these deltas gives the daily counts.
    The cost therefore scales with the number of events, not shipments times days.
    """
    metrics = ("active_count", "warned_count", "overdue_count")
    transition_times = sla_transition_times(f"known.{PROMISED_TIME}")
    start_days = (
        col("since"),
        *(_first_snapshot_day(micros, snapshot_hour) for micros in transition_times),
    )

    def build_delta(day: Column, metric: str, change: int) -> Column:
        return struct(
            day.alias("day"), lit(metric).alias("count"), lit(change).alias("change")
        )

    # A zero delta preserves the last load day in the small aggregated result, even if no shipment is active.
    deltas = [build_delta(col("load_day"), "loaded", 0)]
    for metric, start_day in zip(metrics, start_days, strict=True):
        in_category = is_active("known.status") & (
            start_day < coalesce("until", start_day + 1)
        )
        deltas.append(
            when(in_category, build_delta(greatest(start_day, col("since")), metric, 1))
        )
        deltas.append(when(in_category, build_delta(col("until"), metric, -1)))
    changes = materialize(
        _build_daily_state_intervals(events, snapshot_hour)
        .select("known.carrier_id", inline(array(*deltas)))
        .filter(col("day").isNotNull())
        .groupBy("carrier_id", "day")
        .agg(
            bool_or(col("count") == "loaded").alias("loaded"),
            *(
                F.sum(when(col("count") == metric, col("change")).otherwise(0)).alias(
                    metric
                )
                for metric in metrics
            ),
        )
    )

    last_load_day = changes.filter("loaded").agg(F.max("day")).scalar()
    window = Window.partitionBy("carrier_id").orderBy("day")
    return (
        changes.withColumns(
            {
                "next_day": lead("day").over(window),
                **{name: F.sum(name).over(window) for name in metrics},
            }
        )
        .withColumn("through", least(col("next_day") - 1, last_load_day))
        .filter("active_count > 0 AND day <= through")
        .withColumn("day", explode(sequence("day", "through")))
        .select(
            date_from_unix_date(col("day").cast("int")).alias("monitor_date"),
            "carrier_id",
            "active_count",
            (col("warned_count") - col("overdue_count")).alias("at_risk_count"),
            "overdue_count",
        )
    )


def backtest_alerts(
    events: DataFrame, as_of: datetime | None, lead_hours: Sequence[int]
) -> DataFrame:
    """Compare the alerts each lead time would have raised with the actual SLA breaches up to ``as_of``.

    A shipment counts as warned if it was already ingested and still active that many hours before its deadline.
    Events are pre-aggregated to one row per shipment and load to bound the window partition size.
    """
    per_load = events.groupBy("shipment_id", INGESTED_AT).agg(
        latest_event("status").alias("latest"),
        F.min(PROMISED_TIME).alias("promised"),
        first_time_of(DELIVERED).alias("delivered_at"),
    )

    def status_at_lead_time(hours: int) -> Column:
        latest_known = F.max(
            when(col(INGESTED_AT) <= plus_hours("deadline", -hours), col("latest"))
        )
        return struct(
            lit(hours).alias("lead_hours"), latest_known["status"].alias("status")
        )

    alert_outcomes = (
        per_load.withColumn(
            "deadline", F.min("promised").over(Window.partitionBy("shipment_id"))
        )
        .filter(col("deadline") <= instant(as_of))
        .groupBy("shipment_id", "deadline")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            array(*map(status_at_lead_time, lead_hours)).alias("warnings"),
        )
        .select(missed_deadline().alias("breached"), inline("warnings"))
        .withColumn("warned", is_active().eqNullSafe(True))
    )
    all_lead_times = events.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(lead_hours))).alias("lead_hours")
    )
    warned = col("warned")
    breached = col("breached")
    return (
        alert_outcomes.unionByName(all_lead_times, allowMissingColumns=True)
        .groupBy("lead_hours")
        .agg(
            count_if(warned & breached).alias("caught_count"),
            count_if(warned & ~breached).alias("false_alarm_count"),
            count_if(~warned & breached).alias("missed_count"),
            count_if(~warned & ~breached).alias("quiet_count"),
        )
    )


def missed_deadline() -> Column:
    """Return true unless ``delivered_at`` is at or before ``deadline``. Never null."""
    return ~(col("delivered_at") <= col("deadline")).eqNullSafe(True)


def _first_snapshot_day(micros: Column, snapshot_hour: int) -> Column:
    """Return the epoch day of the first daily snapshot at or after ``micros``."""
    return floor_divide(micros + (DAY - 1 - snapshot_hour * HOUR), DAY)


def _build_daily_state_intervals(events: DataFrame, snapshot_hour: int) -> DataFrame:
    """Return each shipment's latest ``known`` event over [``since``, ``until``), one row per day with new events."""
    window = Window.partitionBy("shipment_id").orderBy("since")
    return (
        events.groupBy(
            "shipment_id",
            _first_snapshot_day(unix_micros(INGESTED_AT), snapshot_hour).alias("since"),
        )
        .agg(
            latest_event(PROMISED_TIME).alias("latest"),
            F.max(period_number(INGESTED_AT, DAY)).alias("load_day"),
        )
        .withColumns(
            {"known": F.max("latest").over(window), "until": lead("since").over(window)}
        )
    )
