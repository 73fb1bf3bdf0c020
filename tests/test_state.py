"""Test that batch queries and the state table both keep the latest event per shipment."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, year

from lastleg.analytics.cleaning import dedup_events
from lastleg.analytics.state import (
    get_latest_per_shipment,
    merge_latest,
    sample_shipment,
)
from lastleg.sources import keyed_tables
from lastleg.streaming.state import StateTable, build_weekly_history
from lastleg.vocabulary import EVENT_TIME, LAST_UPDATED, STATE_SCHEMA
from tests.comparison import assert_same_rows, to_rows
from tests.samples import START, to_arrow_table, at, make_edge_case_events, clean, event


def get_status_by_shipment(state_df) -> dict[str, str]:
    rows = to_rows(state_df.select("shipment_id", "status"))
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@pytest.fixture
def older_state(spark):
    event_times = {
        "stale": at(1),
        "tied": at(5),
        "ahead": at(9),
        "undated": None,
        "silent": at(1),
    }
    rows = [
        {
            "shipment_id": shipment_id,
            "status": "CREATED",
            "weight_kg": 9.0,
            EVENT_TIME: time,
            LAST_UPDATED: START,
        }
        for shipment_id, time in event_times.items()
    ]
    return spark.createDataFrame(to_arrow_table("stored_state", rows))


@pytest.fixture
def deliveries(spark):
    shipment_ids = ("stale", "tied", "ahead", "undated", "new")
    return clean(
        spark,
        [
            event(shipment_id, "delivered", 5, weight_kg=None)
            for shipment_id in shipment_ids
        ],
    )


def test_ties_break_by_earliest_ingestion_then_max_id_then_max_values(spark):
    events = [
        event("time", "delivered", 1),
        event("time", "created", 2, _ingested_at=at(99)),
        event("load", "created", 1, event_id="a", _ingested_at=at(1)),
        event("load", "delivered", 1, event_id="z", _ingested_at=at(2)),
        event("id", "created", 1, event_id="z"),
        event("id", "delivered", 1, event_id="a"),
        event("values", "created", 1, event_id="a", carrier_id=""),
        event("values", "delivered", 1, event_id="a", carrier_id=None),
    ]
    assert set(
        get_status_by_shipment(get_latest_per_shipment(clean(spark, events))).values()
    ) == {"CREATED"}


def test_merge_upserts_whole_rows_and_timestamps_only_changed_rows(
    older_state, deliveries
):
    merged_df = merge_latest(older_state, get_latest_per_shipment(deliveries), at(77))
    assert_same_rows(
        merged_df.select("shipment_id", "merge_action", "weight_kg", LAST_UPDATED),
        [
            ("new", "inserted", None, at(77)),
            ("stale", "updated", None, at(77)),
            *(
                (shipment_id, "ignored", 9.0, START)
                for shipment_id in ("tied", "ahead", "undated")
            ),
            ("silent", "untouched", 9.0, START),
        ],
    )
    remerged_df = merge_latest(merged_df, get_latest_per_shipment(deliveries), at(88))
    assert_same_rows(remerged_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_state_table_merge_upserts_latest_events_idempotently(
    folder, older_state, deliveries
):
    state = StateTable(folder)
    state.replace(older_state)
    state.merge(deliveries)
    assert state.read().columns == STATE_SCHEMA.names
    upserted_df = state.read().filter(year(LAST_UPDATED) > START.year)
    assert get_status_by_shipment(upserted_df) == {
        "new": "DELIVERED",
        "stale": "DELIVERED",
    }

    state.merge(deliveries)
    assert_same_rows(state.read(3), state.read(2))
    state.merge(deliveries.limit(0))
    assert_same_rows(
        state.merge_history().drop("committed_at"),
        [(2, 5, 1, 1, 3, 6), (3, 5, 0, 0, 5, 6)],
    )


@pytest.mark.parametrize("rows_to_narrow", [1, keyed_tables.MIN_ROWS_TO_NARROW])
def test_state_is_independent_of_batch_boundaries(
    spark, folder, monkeypatch, rows_to_narrow
):
    monkeypatch.setattr(keyed_tables, "MIN_ROWS_TO_NARROW", rows_to_narrow)
    events = make_edge_case_events()
    random.Random(rows_to_narrow).shuffle(events)
    state = StateTable(folder)
    for batch in (events[:900], events[900:930], events[800:]):
        state.merge(clean(spark, batch))
    assert_same_rows(
        state.read().drop(LAST_UPDATED), get_latest_per_shipment(clean(spark, events))
    )


def test_backfill_produces_same_versions_as_weekly_merges(spark, folder, older_state):
    events = make_edge_case_events() + [
        event(shipment_id, "delivered", hours, _ingested_at=at(200 * load_index))
        for shipment_id in ("stale", "tied", "ahead", "undated")
        for load_index, hours in enumerate([5, 7, 6])
    ]
    events.append(event("ahead", "created", 0, _ingested_at=at(2000)))
    events_by_week = defaultdict(list)
    for row in events:
        events_by_week[row["_ingested_at"].isocalendar().week].append(row)

    merged = StateTable(folder / "merged")
    backfilled = StateTable(folder / "backfilled")
    merged.replace(older_state)
    for week in sorted(events_by_week):
        merged.merge(clean(spark, events_by_week[week]))
    backfilled.replace(older_state)
    backfilled.merge_weekly(clean(spark, events_by_week[1] + events_by_week[2]))
    for _ in range(2):
        backfilled.merge_weekly(clean(spark, events))

    assert_same_rows(
        backfilled.merge_history().drop("committed_at"),
        merged.merge_history().drop("committed_at"),
    )
    for version in (3, 5, None):
        assert_same_rows(
            backfilled.read(version).drop(LAST_UPDATED),
            merged.read(version).drop(LAST_UPDATED),
        )


def test_weekly_history_includes_late_events_and_keeps_one_version_per_week(
    spark, folder
):
    monday = event("s1", "created", 1, _ingested_at=at(2))
    friday = event("s1", "delivered", 99, _ingested_at=at(100))
    next_week = event("s2", _ingested_at=at(200))
    late_event = event("s3", _ingested_at=at(2))
    build_weekly_history(clean(spark, [monday]), folder)
    resumed = build_weekly_history(clean(spark, [monday, friday]), folder)
    assert (
        build_weekly_history(
            clean(spark, [monday, friday, next_week]), folder
        ).folder.path
        == resumed.folder.path
    )
    state = build_weekly_history(
        clean(spark, [monday, friday, next_week, late_event]), folder
    )
    assert get_status_by_shipment(state.read(1)) == {"s1": "DELIVERED", "s3": "CREATED"}
    assert_same_rows(
        state.merge_history().select("committed_at", "event_count"),
        [(at(100), 3), (at(200), 1)],
    )


def test_sample_shipment_is_deterministic_per_seed(spark):
    shipments = [
        ("a", "CREATED"),
        ("b", "CREATED"),
        ("c", "CREATED"),
        ("d", "DELIVERED"),
    ]
    state_df = spark.createDataFrame(
        to_arrow_table(
            "stored_state", [{"shipment_id": s, "status": t} for s, t in shipments]
        )
    )
    sampled_ids = [
        sample_shipment(state_df, seed).first().shipment_id for seed in range(15)
    ]
    assert set(sampled_ids) == {"a", "b", "c"}
    assert (
        sample_shipment(state_df.repartition(3), seed=4).first().shipment_id
        == sampled_ids[4]
    )


def test_dedup_events_handles_missing_and_extra_columns(spark):
    duplicates = [
        event(event_id="e", weight_kg=1.0),
        event(event_id="e", weight_kg=2.0, _ingested_at=at(1)),
    ]
    events = (
        clean(spark, duplicates)
        .drop("region")
        .withColumn("depot.code", col("weight_kg") * 10)
    )
    assert to_rows(
        dedup_events(events).select("weight_kg", "`depot.code`", "copy_count")
    ) == [(1.0, 10.0, 2)]
