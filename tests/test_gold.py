"""Tests for the gold layer: the SLA monitor, weekly carrier performance and SLA alerts."""

import time
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lastleg.analytics.performance import carrier_performance
from lastleg.analytics.sla import sla_monitor
from lastleg.analytics.state import get_latest_per_shipment
from lastleg.gold import MonitorTable, PerformanceTable
from lastleg.operators import sequences
from lastleg.plans.sla import live_sla_alerts
from lastleg.plans.sql import get_equivalent_sql
from lastleg.sources.compaction import compact
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.alerts import SlaAlerts
from lastleg.vocabulary import LAST_UPDATED, PROMISED_TIME
from tests.comparison import assert_matches_sql, assert_same_rows, to_rows
from tests.samples import (
    NOON,
    START,
    to_arrow_table,
    at,
    clean,
    event,
    format_timestamp,
)


def make_state_df(spark, promised_times: dict[str, datetime | None], **statuses: str):
    rows = [
        {
            "shipment_id": shipment_id,
            "status": statuses.get(shipment_id, "IN_TRANSIT"),
            PROMISED_TIME: promised_time,
            LAST_UPDATED: START,
        }
        for shipment_id, promised_time in promised_times.items()
    ]
    return spark.createDataFrame(to_arrow_table("stored_state", rows))


def test_hours_are_rounded_before_sla_classification(spark):
    offsets_seconds = [-18, -17.5, -17, 0, 14417.9, 14418]
    state_df = make_state_df(
        spark,
        {str(offset): NOON + timedelta(seconds=offset) for offset in offsets_seconds},
    )
    assert_same_rows(
        sla_monitor(state_df, NOON).select(
            "shipment_id", "hours_until_sla", "sla_status"
        ),
        [
            ("-18", -0.01, "OVERDUE"),
            ("-17.5", -0.01, "OVERDUE"),
            ("-17", 0.0, "AT_RISK"),
            ("0", 0.0, "AT_RISK"),
            ("14417.9", 4.0, "AT_RISK"),
        ],
    )


def test_monitor_is_sorted_by_urgency_and_defaults_to_current_time(
    spark, folder, tmp_path
):
    now = datetime.now(UTC)
    hours_until_sla = {
        "soon": 2,
        "overdue": -3,
        "far": 9,
        "done": -5,
        "failed": -5,
        "unknown": 1,
    }
    promised_times = {
        shipment_id: now + timedelta(hours=hours)
        for shipment_id, hours in hours_until_sla.items()
    }
    state_df = make_state_df(
        spark,
        {**promised_times, "open": None},
        done="DELIVERED",
        failed="FAILED_DELIVERY",
        unknown="UNKNOWN",
    )
    table = MonitorTable(folder)
    assert table.rebuild(state_df) == 3
    stored = pq.read_table(tmp_path / table.head().parts[0].folder)
    assert stored["shipment_id"].to_pylist() == ["overdue", "unknown", "soon"]
    assert to_rows(stored.select([LAST_UPDATED])) == [(START,)] * 3
    assert table.rebuild(state_df, START) == table.read().count() == 0


def test_success_rate_uses_float_division_before_rounding(spark):
    events = [event(status="delivered")] * 23 + [event(status="failed_delivery")] * 137
    assert to_rows(
        carrier_performance(clean(spark, events)).select("delivery_success_rate")
    ) == [(14.37,)]


def test_incremental_refresh_is_idempotent_and_writes_only_affected_rows(spark, folder):
    initial_events = [
        event(status="delivered", hours=hours, carrier_id=None) for hours in (0, 200)
    ]
    new_events = [
        event(status="failed_delivery", hours=hours, carrier_id=None)
        for hours in (1, 400)
    ]
    table = PerformanceTable(folder)
    table.rebuild(clean(spark, initial_events))
    for _ in range(2):
        table.add(clean(spark, new_events), BatchId("loads", 1))
    assert (table.head().number, table.head().metrics["rows_written"]) == (2, 2)
    assert_same_rows(
        table.read(), carrier_performance(clean(spark, initial_events + new_events))
    )


def test_weekly_table_syncs_after_appends_compactions_and_restores(spark, folder):
    events_table = Table(folder / "clean")
    weekly_table = PerformanceTable(folder / "weekly")

    def sync_and_verify() -> str:
        weekly_table.follow(events_table)
        assert_same_rows(weekly_table.read(), carrier_performance(events_table.read()))
        return weekly_table.head().operation

    events_table.append(clean(spark, [event(status="delivered")]))
    assert sync_and_verify() == "replace"
    events_table.append(clean(spark, [event(status="failed_delivery")]))
    compact(events_table)
    events_table.append(clean(spark, [event(status="delivered", hours=200)]))
    assert sync_and_verify() == sync_and_verify() == "upsert"
    events_table.restore(2)
    assert sync_and_verify() == "replace"


def test_emits_one_alert_per_sla_status_change(spark, folder):
    alerts = SlaAlerts(folder)
    initial_df = make_state_df(
        spark, {"late": at(10), "saved": at(10), "postponed": at(10)}
    )
    updated_df = make_state_df(
        spark, {"late": at(10), "saved": at(10), "postponed": at(30)}, saved="DELIVERED"
    )
    for state_df, hour in [
        (initial_df, 7),
        (initial_df, 8),
        (updated_df, 11),
        (initial_df, 9),
        (updated_df, 12),
        (updated_df, 27),
    ]:
        alerts.check(state_df, at(hour))
    assert_same_rows(
        alerts.outbox.read().select(
            "alerted_at", "shipment_id", "previous_alert", "alert"
        ),
        [
            *(
                (at(7), shipment_id, None, "AT_RISK")
                for shipment_id in ("late", "saved", "postponed")
            ),
            (at(11), "late", "AT_RISK", "OVERDUE"),
            (at(11), "saved", "AT_RISK", "RESOLVED"),
            (at(11), "postponed", "AT_RISK", "RESOLVED"),
            (at(27), "postponed", None, "AT_RISK"),
        ],
    )


def test_catch_up_emits_same_alerts_as_checking_after_each_load(spark, folder):
    def make_ingested_event(hour: int, *args, **fields) -> dict:
        return event(*args, hours=hour, _ingested_at=at(hour), **fields)

    events = [
        *(
            make_ingested_event(1, shipment_id)
            for shipment_id in ("late", "saved", "postponed")
        ),
        make_ingested_event(45, "other", "delivered"),
        make_ingested_event(46, "saved", "delivered"),
        make_ingested_event(
            46,
            "postponed",
            "in_transit",
            estimated_delivery_ts=format_timestamp(at(60)),
        ),
        make_ingested_event(49, "other", "delivered"),
    ]
    alerts = SlaAlerts(folder)
    for hour in (47, 57, 57):
        alerts.catch_up(clean(spark, events), at(hour))
    alerts.check(get_latest_per_shipment(clean(spark, events)), at(61))
    alerts.catch_up(clean(spark, events), None)
    assert_same_rows(
        alerts.outbox.read().select(
            "alerted_at", "shipment_id", "previous_alert", "alert"
        ),
        [
            *(
                (at(45), shipment_id, None, "AT_RISK")
                for shipment_id in ("late", "saved", "postponed")
            ),
            *(
                (at(46), shipment_id, "AT_RISK", "RESOLVED")
                for shipment_id in ("saved", "postponed")
            ),
            (at(49), "late", "AT_RISK", "OVERDUE"),
            (at(57), "postponed", None, "AT_RISK"),
            (at(61), "postponed", "AT_RISK", "OVERDUE"),
        ],
    )


def test_alerts_are_unchanged_when_large_timelines_are_sliced(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_UNSLICED_ROWS", 12)
    data_dir = datasets["awkward"]
    assert_matches_sql(
        live_sla_alerts(spark, data_dir),
        get_equivalent_sql("live_sla_alerts"),
        data_dir,
    )


def test_next_check_recovers_from_failed_outbox_commit(spark, folder, monkeypatch):
    state_df = make_state_df(spark, {"late": at(10)})
    failing_alerts = SlaAlerts(folder)

    def fail_commit(*_):
        raise OSError("storage is away")

    monkeypatch.setattr(failing_alerts.outbox, "commit", fail_commit)
    with pytest.raises(OSError, match="storage is away"):
        failing_alerts.check(state_df, at(7))
    alerts = SlaAlerts(folder)
    alerts.check(state_df, at(11))
    assert_same_rows(
        alerts.outbox.read().select("alerted_at", "alert"),
        [(at(7), "AT_RISK"), (at(11), "OVERDUE")],
    )


def test_watch_uses_wall_clock_time(spark, folder):
    alerts = SlaAlerts(folder)
    state_df = make_state_df(spark, {"late": START})
    query = alerts.watch(lambda: state_df, every_seconds=1)
    try:
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert to_rows(alerts.outbox.read().select("shipment_id", "alert")) == [
        ("late", "OVERDUE")
    ]
    assert alerts.outbox.head().number == 1
