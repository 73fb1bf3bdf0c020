"""Tests for loading landing files through the warehouse layers. All events and malformed lines are synthetic."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, get_json_object, lit, substring_index

from lastleg.plans import get_all_jobs
from lastleg.sources.folders import Location
from lastleg.sources.tables import Table, VersionUnavailableError
from lastleg.vocabulary import (
    INGESTED_AT,
    LAST_UPDATED,
    PROCESSED_AT,
    RESCUED_LINE,
    SOURCE_FILE,
)
from lastleg.warehouse import Sandbox, Warehouse
from tests.comparison import assert_same_rows, to_records, to_rows
from tests.failures import failing_commits, retry_until_success
from tests.samples import NOON, at, event, write_landing_file, write_dataset


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def landing(spark, inbox) -> Location:
    return Location(spark, inbox)


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse")


def test_only_newer_events_update_shipment_state(inbox, landing, warehouse):
    steps = [
        ("created", 0, "CREATED"),
        ("delivered", 1, "DELIVERED"),
        ("in_transit", -5, "DELIVERED"),
    ]
    for status, hours, expected in steps:
        write_landing_file(inbox, event("s1", status, hours))
        warehouse.catch_up(landing)
        assert to_rows(warehouse.state.read().select("shipment_id", "status")) == [
            ("s1", expected)
        ]


def test_each_file_is_ingested_once_with_lineage(inbox, landing, warehouse):
    record = event()
    first_file = write_landing_file(inbox, record, "", " \t", record)
    first_run = warehouse.ingest(landing).replace(tzinfo=None)
    backdated_file = write_landing_file(inbox, record)
    os.utime(backdated_file, (10**9, 10**9))
    second_run = Warehouse(warehouse.folder).ingest(landing).replace(tzinfo=None)
    warehouse.ingest(landing)

    assert warehouse.bronze.head().number == 2
    assert_same_rows(
        warehouse.bronze.read().select(
            substring_index(SOURCE_FILE, "/", -1), INGESTED_AT
        ),
        [
            (first_file.name, first_run),
            (first_file.name, first_run),
            (backdated_file.name, second_run),
        ],
    )


def test_schema_evolves_in_bronze_and_clean_without_reloading(
    inbox, landing, warehouse
):
    write_landing_file(inbox, event("old"))
    warehouse.catch_up(landing)
    initial_parts = warehouse.bronze.head().parts
    assert "region" not in warehouse.clean.read().columns

    write_landing_file(
        inbox,
        event("new", region="North", attempt=2, sealed=True, box={"size": [1, 2]}),
    )
    warehouse.catch_up(landing)
    assert warehouse.bronze.head().parts[:1] == initial_parts
    for table in (warehouse.bronze, warehouse.clean):
        df = table.read().select(
            "shipment_id",
            "region",
            "attempt",
            "sealed",
            get_json_object("box", "$.size[1]"),
        )
        assert_same_rows(
            df, [("old", None, None, None, None), ("new", "North", 2, True, "2")]
        )
    assert warehouse.clean.read().filter(col(PROCESSED_AT).isNull()).isEmpty()


def test_values_violating_schema_hints_are_rescued(inbox, landing, folder):
    warehouse = Warehouse(folder / "warehouse", hints={"attempt": "bigint"})
    write_landing_file(inbox, event("fine", attempt=1, event_id=70001, weight_kg=3))
    warehouse.ingest(landing)
    bad_lines = [
        json.dumps(event("weight", weight_kg="2.5")),
        json.dumps(event("type", attempt="second")),
        '{"cut',
    ]
    write_landing_file(inbox, *bad_lines)
    warehouse.ingest(landing)
    assert_same_rows(
        warehouse.bronze.read().select(
            "shipment_id", col("event_id") == "70001", "weight_kg", RESCUED_LINE
        ),
        [
            ("fine", True, 3.0, None),
            ("weight", False, None, bad_lines[0]),
            ("type", False, 1.5, bad_lines[1]),
            (None, None, None, bad_lines[2]),
        ],
    )


def test_schema_hint_sets_type_of_new_field(inbox, landing, folder):
    write_landing_file(inbox, event(temperature=4))
    warehouse = Warehouse(folder / "warehouse", hints={"temperature": "double"})
    warehouse.ingest(landing)
    assert warehouse.bronze.read().select("temperature").dtypes == [
        ("temperature", "double")
    ]
    with pytest.raises(ValueError, match="cannot hint"):
        Warehouse(folder, hints={"temperature": "celsius"})


def test_unsafe_field_names_do_not_overwrite_columns(inbox, landing, warehouse):
    unsafe_fields = {
        "Status": "a",
        "a.b": "b",
        "a b": "c",
        INGESTED_AT: "d",
        "": "e",
        "line_text": "f",
        "`": "g",
    }
    write_landing_file(inbox, event("s1", "delivered", **unsafe_fields))
    warehouse.catch_up(landing)
    (row,) = to_records(warehouse.clean.read())
    assert row["status"] == "DELIVERED" and row[INGESTED_AT].year > 2024
    assert set(unsafe_fields.values()) <= set(row.values())


def test_record_with_thousands_of_fields_loads_through_all_layers(
    inbox, landing, warehouse
):
    write_landing_file(inbox, event(**{f"scan_{i}": i for i in range(2001)}))
    warehouse.run(landing, NOON)
    assert to_rows(warehouse.clean.read().select("scan_2000")) == [(2000,)]
    assert warehouse.sla_monitor.read().count() == 1


@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_type_widening_is_independent_of_batch_size(
    inbox, landing, folder, batch_bytes
):
    write_landing_file(
        inbox, event("first", temperature=4, depot=17, customs=None, sealed=True)
    )
    write_landing_file(
        inbox, event("second", temperature=4.5, depot="D-9", customs=7, sealed=1.5)
    )
    warehouse = Warehouse(folder / "warehouse", batch_bytes)
    warehouse.catch_up(landing)
    warehouse.compact()
    for table in (warehouse.bronze, warehouse.clean):
        df = table.read().select(
            "temperature", "depot", "customs", "sealed", RESCUED_LINE
        )
        assert [dtype for _, dtype in df.dtypes] == [
            "double",
            "string",
            "bigint",
            "string",
            "string",
        ]
        assert_same_rows(
            df, [(4.0, "17", None, "true", None), (4.5, "D-9", 7, "1.5", None)]
        )


def test_backlog_is_processed_in_batches(inbox, landing, folder):
    for hours in range(3):
        write_landing_file(
            inbox,
            event(
                "s1",
                ("created", "delivered", "in_transit")[hours],
                hours,
                **{f"field{hours}": hours},
            ),
        )
    warehouse = Warehouse(folder / "warehouse", batch_bytes=1)
    warehouse.catch_up(landing)
    assert warehouse.bronze.head().number == warehouse.state.head().number == 3
    assert_same_rows(
        warehouse.clean.read().select(coalesce("field0", "field1", "field2")),
        [(0,), (1,), (2,)],
    )
    assert to_rows(warehouse.state.read().select("status")) == [("IN_TRANSIT",)]


def test_commit_failures_cause_no_data_loss_or_duplicates(inbox, landing, warehouse):
    write_landing_file(inbox, event("s1", "created", 0), event("s2", "created", 0))
    warehouse.catch_up(landing)
    write_landing_file(inbox, event("s1", "delivered", 1, region="North"), "not json")
    with failing_commits() as attempts:
        retry_until_success(lambda: Warehouse(warehouse.folder).catch_up(landing))
    assert list(attempts.values()) == [2, 2, 2]
    assert_same_rows(
        warehouse.clean.read().select("shipment_id", "region"),
        [("s1", None), ("s2", None), ("s1", "North")],
    )
    assert warehouse.bronze.read().count() == 4
    assert_same_rows(
        warehouse.state.merge_history().select("event_count", "updated_count"),
        [(2, 0), (1, 1)],
    )


def test_streams_resume_after_compaction_and_expiry(inbox, landing, warehouse):
    write_landing_file(
        inbox, event("s1", "created", 0), event("s2", "failed_delivery", 0)
    )
    warehouse.run(landing, NOON, incremental=True)
    warehouse.compact()
    for table in (warehouse.bronze, warehouse.clean, warehouse.state):
        assert table.expire(keep=1).removed
    write_landing_file(inbox, event("s2", "delivered", 1))
    warehouse.run(landing, NOON, incremental=True)

    assert_same_rows(
        warehouse.state.merge_history().select("event_count"), [(2,), (1,)]
    )
    assert to_rows(
        warehouse.carrier_performance.read().select("delivery_success_rate")
    ) == [(50.0,)]
    expected_counts = {
        "bronze": 3,
        "clean": 3,
        "state": 2,
        "sla_monitor": 1,
        "carrier_performance": 1,
    }
    assert dict(to_rows(warehouse.row_counts())) == expected_counts


def test_stream_raises_when_required_versions_have_expired(
    spark, inbox, landing, warehouse, tmp_path
):
    def run_hourly_status_stream(name: str):
        return get_all_jobs()["hourly_status_stream"](
            spark, warehouse.folder.path, str(tmp_path / name)
        )

    for name in ("lagging", "current"):
        write_landing_file(inbox, event(carrier_id=name))
        warehouse.catch_up(landing)
        run_hourly_status_stream(name)
    warehouse.compact()
    warehouse.clean.expire(keep=1)
    assert run_hourly_status_stream("current").count() == 2
    for name in ("lagging", "new"):
        with pytest.raises(VersionUnavailableError, match="has expired"):
            run_hourly_status_stream(name)


def test_warehouse_jobs_report_stored_data(spark, inbox, landing, warehouse, folder):
    def run_job(name: str, **options):
        return get_all_jobs()[name](spark, warehouse.folder.path, **options)

    write_landing_file(inbox, *(event(f"s{i}") for i in range(40)))
    warehouse.run(landing, at(47))
    dispute = {"dispute_id": 1, "shipment_id": "s1", "disputed_at": at(1)}
    write_dataset(Path(warehouse.folder.path), {"shipment_disputes": [dispute]})
    run_job("sla_monitor", output_dir=folder.path)
    timestamped_tables = (Table(folder / "sla_monitor"), warehouse.state)
    assert_same_rows(
        *(
            table.read().select("shipment_id", LAST_UPDATED)
            for table in timestamped_tables
        )
    )
    assert to_rows(run_job("sla_status_counts")) == [("AT_RISK", 40)]
    assert to_rows(run_job("sla_status_counts", clock=NOON)) == [("OVERDUE", 40)]
    assert {
        row["num_files"]
        for row in to_records(run_job("file_skipping_report"))
        if row["stage"] == "before"
    } == {1}
    assert {finding_count for *_, finding_count in to_rows(warehouse.check())} == {0}

    state_df = warehouse.state.read()
    warehouse.state.replace(
        state_df.union(state_df.filter("shipment_id = 's2'")).withColumn(
            "status", lit("PLANTED")
        )
    )
    warehouse.clean.append(
        warehouse.clean.read().limit(1).withColumn("event_id", lit(None).cast("string"))
    )
    assert ("state", 41, 40, 1) in to_rows(run_job("layer_row_counts"))
    assert ("clean", 41, 1, 0, 0, 0) in to_rows(run_job("null_audit"))
    assert to_rows(run_job("shipment_lookup").select("status")) == [("PLANTED",)]
    findings_df = warehouse.check().filter("finding_count > 0")
    assert_same_rows(findings_df, [("CLEAN_SURPLUS", 41, 1), ("STATE_REPEATED", 41, 1)])


def test_sql_time_travel_reads_multiple_versions_in_one_statement(
    inbox, landing, warehouse
):
    for hours, status in enumerate(["created", "delivered"]):
        write_landing_file(inbox, event("s1", status, hours))
        warehouse.catch_up(landing)
    statement = """
        SELECT a.status, b.status, 'state VERSION AS OF 9' -- state VERSION AS OF 9
        FROM State version as of 1 a JOIN state TIMESTAMP AS OF '2999-01-01' b USING (shipment_id)"""
    assert to_rows(warehouse.sql(statement).toDF("a", "b", "c")) == [
        ("CREATED", "DELIVERED", "state VERSION AS OF 9")
    ]
    warehouse.state.expire(keep=1)
    with pytest.raises(VersionUnavailableError, match="has expired"):
        warehouse.sql(statement)


def test_compaction_runs_only_at_append_threshold(
    inbox, landing, warehouse, monkeypatch
):
    monkeypatch.setattr("lastleg.sources.compaction.APPENDS_PER_COMPACTION", 2)
    for expected in ("append", "compact", "append"):
        write_landing_file(inbox, event())
        warehouse.ingest(landing)
        warehouse.compact_when_due()
        assert warehouse.bronze.head().operation == expected


def test_jobs_return_same_results_for_warehouse_and_dataset(
    spark, inbox, landing, warehouse, tmp_path
):
    write_landing_file(
        inbox,
        event("s1", "created", 0),
        event("s1", "delivered", 1),
        event("s2", "???", 2),
        event(None),
    )
    warehouse.catch_up(landing)
    warehouse.bronze.read().write.parquet(
        str(tmp_path / "dataset/shipment_events.parquet")
    )
    jobs = get_all_jobs()
    for name in (
        "clean_events",
        "clean_events_stream",
        "rejected_events",
        "most_urgent",
        "hourly_status_stream",
    ):
        assert_same_rows(
            jobs[name](spark, warehouse.folder.path),
            jobs[name](spark, str(tmp_path / "dataset")),
        )
    assert jobs["stored_state_audit"](spark, warehouse.folder.path).isEmpty()


def test_reset_clears_files_schema_and_checkpoints_without_affecting_other_sandboxes(
    spark,
):
    sandbox = Sandbox(spark)
    other_sandbox = Sandbox(spark)
    (other_sandbox.landing / "feed.json").create_text("kept")
    (sandbox.landing / "feed.json").create_text(json.dumps(event("before", depot=4)))
    sandbox.warehouse.catch_up(sandbox.landing)
    sandbox.reset()
    (sandbox.landing / "feed.json").create_text(json.dumps(event("after")))
    sandbox.warehouse.catch_up(sandbox.landing)

    assert to_rows(sandbox.warehouse.state.read().select("shipment_id")) == [("after",)]
    assert "depot" not in sandbox.warehouse.schemas.load()
    assert (other_sandbox.landing / "feed.json").read_text() == "kept"
