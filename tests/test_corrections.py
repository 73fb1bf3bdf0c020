"""Tests for file withdrawal, replay of rejected events and dry-run loads. All events are synthetic."""

import pytest
from pyspark.sql.functions import col

from lastleg.corrections import replay_rejected, withdraw_files
from lastleg.functions.times import parse_loose_time
from lastleg.plans import get_all_jobs, inputs
from lastleg.plans.recovery import try_out_loads
from lastleg.vocabulary import EVENT_TIME, LAST_UPDATED, PROCESSED_AT, SOURCE_FILE
from lastleg.warehouse import Warehouse
from tests.comparison import assert_same_rows, to_rows
from tests.failures import failing_commits, retry_until_success
from tests.samples import NOON, at, event, make_raw_df


def load(warehouse: Warehouse, events: list[dict]) -> Warehouse:
    warehouse.bronze.append(make_raw_df(warehouse.folder.spark, events))
    warehouse.run(warehouse.folder / "no landing", NOON)
    return warehouse


def versions(warehouse: Warehouse) -> list[int]:
    return [
        table.head().number
        for table in (*warehouse.tables.values(), warehouse.quarantine)
    ]


def test_withdrawal_reverts_file_from_all_tables(spark, folder):
    good_events = [
        event("reverted", "created", 0),
        event("unchanged", "delivered", 1),
        event("untouched"),
    ]
    bad_events = [event("reverted", "delivered", 5), good_events[1], event("deleted")]
    bad_events = [{**row, SOURCE_FILE: "wrong.json"} for row in bad_events]
    later_events = [event("reverted", "picked_up", 2)]
    warehouse = load(Warehouse(folder / "corrected"), good_events + bad_events)
    bad_files_df = make_raw_df(spark, bad_events)
    assert_same_rows(
        withdraw_files(warehouse, bad_files_df, NOON).select(
            "shipment_id", "state_action", "new_status"
        ),
        [
            ("reverted", "reverted", "CREATED"),
            ("unchanged", "unchanged", "DELIVERED"),
            ("deleted", "deleted", None),
        ],
    )
    versions_before = versions(warehouse)
    assert (
        withdraw_files(warehouse, bad_files_df, NOON).isEmpty()
        and versions(warehouse) == versions_before
    )

    load(warehouse, later_events)
    for name, expected_table in load(
        Warehouse(folder / "never wrong"), good_events + later_events
    ).tables.items():
        assert_same_rows(
            *(
                table.read().drop(LAST_UPDATED, PROCESSED_AT)
                for table in (warehouse.tables[name], expected_table)
            )
        )
    assert get_all_jobs()["clean_events_stream"](
        spark, warehouse.folder.path
    ).count() == len(good_events + later_events)


def test_replay_recovers_repairable_events_exactly_once_despite_commit_failures(folder):
    rejected_events = [
        event("later", "delivered", event_timestamp="2024-01-01 03:00:00+01:00"),
        event(
            "tied", "delivered", event_id="z", event_timestamp="2024-01-01T00:00:00Z"
        ),
        event("hopeless", event_timestamp="2024-02-30T00:00:00"),
        event(None, event_timestamp="2024-01-01T00:00:00"),
    ]
    warehouse = load(
        Warehouse(folder), [event("later"), event("tied"), *rejected_events]
    )
    with failing_commits():
        retry_until_success(lambda: replay_rejected(Warehouse(folder), NOON), tries=20)
    versions_before = versions(warehouse)
    assert (
        replay_rejected(warehouse, NOON).isEmpty()
        and versions(warehouse) == versions_before
    )

    assert warehouse.clean.read().count() == 4
    state_df = warehouse.state.read().select("shipment_id", "status", EVENT_TIME)
    assert_same_rows(
        state_df, [("later", "DELIVERED", at(2)), ("tied", "CREATED", at(0))]
    )
    assert to_rows(warehouse.sla_monitor.read().select("shipment_id")) == [("tied",)]
    assert to_rows(warehouse.carrier_performance.read().select("delivered_count")) == [
        (2,)
    ]
    assert_same_rows(
        warehouse.quarantine.read().select("reason"),
        [("BAD_EVENT_TIME",), ("NO_SHIPMENT_ID",)],
    )


def test_lenient_parsing_accepts_only_recoverable_timestamps(spark):
    expected = {
        "2024-01-01 01:00:00": at(1),
        "2024-01-01T01:00:00.000000999Z": at(1),
        "2024-01-01T00:00:00-18:00": at(18),
        **dict.fromkeys(
            [
                "2024-01-01T00:00:00+18:01",
                "2024-01-01T00:00:00+01:60",
                "2024-01-01T00:00:00+0100",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01T24:00:00",
                "2024-01-01T00:00:00.",
                "2024-01-01T00:00:00\n",
                "2024-01-01",
                None,
            ]
        ),
    }
    parsed_df = spark.createDataFrame(zip(expected), "text string").select(
        "text", parse_loose_time(col("text"))
    )
    assert dict(to_rows(parsed_df)) == expected


def test_dry_run_merges_into_copy_and_detects_duplicate_shipments(spark, datasets):
    state_df = inputs.stored_state(spark, datasets["sf0.001"])
    batches = [
        make_raw_df(spark, [event("new", status, hours)])
        for status, hours in (("delivered", 5), ("in_transit", 1))
    ]
    assert to_rows(
        try_out_loads(state_df, batches).filter("shipment_id = 'new'").select("status")
    ) == [("DELIVERED",)]
    with pytest.raises(ValueError, match="has 2 rows"):
        try_out_loads(state_df.union(state_df), [make_raw_df(spark, [])])
