"""Test that streaming results match batch results regardless of batch boundaries, ordering and failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lastleg.plans import get_all_jobs, inputs
from lastleg.plans.sql import get_equivalent_sql
from lastleg.sources import keyed_tables, replay
from lastleg.sources.folders import Location
from lastleg.sources.tables import Table
from lastleg.streaming.clean import stream_deduplicated_events
from tests.comparison import assert_matches_sql, assert_same_rows, to_rows, run_sql
from tests.failures import failing_commits, retry_until_success
from tests.samples import (
    at,
    make_edge_case_tables,
    event,
    make_raw_df,
    format_timestamp,
    write_dataset,
)

JOBS = get_all_jobs()
STREAMING_JOBS = [name for name in JOBS if name.endswith("_stream")]


@pytest.fixture(scope="module")
def after_three_loads(spark, tmp_path_factory):
    """Return the data directory and each stream's result after three out-of-order loads, one with failing commits."""
    data_dir = tmp_path_factory.mktemp("growing")
    output_dir = tmp_path_factory.mktemp("streams")
    tables = make_edge_case_tables()
    events = tables["shipment_events"]
    random.Random(11).shuffle(events)
    events.sort(key=lambda row: row["_ingested_at"] > at(600))
    write_dataset(data_dir, {"stored_state": tables["stored_state"]})

    def run_job(name: str):
        return JOBS[name](spark.newSession(), str(data_dir), str(output_dir))

    with ThreadPoolExecutor(
        len(STREAMING_JOBS)
    ) as pool, pytest.MonkeyPatch.context() as monkeypatch:
        write_dataset(data_dir, {"shipment_events": events[:600]})
        list(pool.map(run_job, STREAMING_JOBS))
        write_dataset(data_dir, {"shipment_events": events[900:]})
        with failing_commits():
            list(
                pool.map(
                    lambda name: retry_until_success(lambda: run_job(name)),
                    STREAMING_JOBS,
                )
            )
        write_dataset(data_dir, {"shipment_events": events[600:900]})
        monkeypatch.setattr(keyed_tables, "MIN_ROWS_TO_NARROW", 1)
        return str(data_dir), dict(
            zip(STREAMING_JOBS, pool.map(run_job, STREAMING_JOBS), strict=True)
        )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_matches_batch_result(after_three_loads, job):
    data_dir, results = after_three_loads
    assert_matches_sql(results[job], get_equivalent_sql(job), data_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends events to the source, resumes a job and returns its output."""

    def append_and_run(job: str, *events: dict):
        data_dir = write_dataset(tmp_path / "data", {"shipment_events": list(events)})
        return JOBS[job](spark, data_dir, str(tmp_path / "output"))

    return append_and_run


def test_inactive_shipment_breaches_sla_and_late_arriving_delivery_retracts_breach(
    feed,
):
    job = "sla_breach_stream"
    assert feed(
        job,
        event("silent", "created", 0),
        event("clock", hours=48, estimated_delivery_ts=None),
    ).isEmpty()
    assert to_rows(feed(job, event("clock", hours=49, estimated_delivery_ts=None))) == [
        ("silent", at(48), None)
    ]
    assert feed(job, event("silent", "delivered", 48)).isEmpty()
    earlier_eta_event = event(
        "silent", "picked_up", 1, estimated_delivery_ts=format_timestamp(at(24))
    )
    assert to_rows(feed(job, earlier_eta_event)) == [("silent", at(24), at(48))]


def test_late_scan_merges_two_delivery_rounds(feed):
    job = "delivery_rounds_stream"
    columns = ("round_start", "round_end", "event_count", "delivered_count")
    assert (
        feed(job, event("a", "out_for_delivery", 0), event("b", "delivered", 1)).count()
        == 2
    )
    assert to_rows(feed(job, event("c", "failed_delivery", 0.5)).select(*columns)) == [
        (at(0), at(1), 3, 1)
    ]


def test_outcome_matches_dispatch_regardless_of_arrival_order(feed):
    job = "dispatch_outcome_stream"
    feed(job, event("early", "failed_delivery", 23), event("slow", "delivered", 23.5))
    initial_df = feed(
        job,
        *(
            event(shipment_id, "out_for_delivery", 11)
            for shipment_id in ("early", "slow")
        ),
    )
    assert_same_rows(
        initial_df,
        [("early", at(11), "FAILED_DELIVERY", at(23)), ("slow", at(11), None, None)],
    )
    updated_df = feed(
        job, event("early", "delivered", 23), event("slow", "failed_delivery", 11)
    )
    assert_same_rows(
        updated_df,
        [
            ("early", at(11), "DELIVERED", at(23)),
            ("slow", at(11), "FAILED_DELIVERY", at(11)),
        ],
    )


def test_watermark_dedup_drops_duplicates_and_late_events_and_evicts_old_state(
    spark, folder, tmp_path
):
    table = Table(folder / "table")
    checkpoint = folder / "progress"

    def append_and_run(**hours_by_event_id: float) -> None:
        events = [
            event(event_id=event_id, hours=hour)
            for event_id, hour in hours_by_event_id.items()
        ]
        data_dir = write_dataset(tmp_path / "data", {"shipment_events": events * 2})
        retry_until_success(
            lambda: stream_deduplicated_events(
                inputs.read_raw_event_stream(spark, data_dir, checkpoint),
                table,
                checkpoint,
            )
        )

    append_and_run(old=-500_000, recent=9.75, newest=10)
    with failing_commits():
        append_and_run(old=-500_000, recent=9.75, too_late=9.25, just_in_time=9.5)
    expected_ids = ["old", "recent", "newest", "just_in_time"]
    assert_same_rows(
        table.read().select("event_id"), [(event_id,) for event_id in expected_ids]
    )
    state_df = spark.read.format("statestore").load(checkpoint.path)
    assert_same_rows(
        state_df.select("key.event_id"),
        [(event_id,) for event_id in expected_ids if event_id != "old"],
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_watermark_dedup_emits_each_on_time_event_once(
    spark, datasets, folder, dataset
):
    input_sql = f"""
        SELECT event_id, event_timestamp_parsed, shipment_id, carrier_id, status, behind > 30 * 60e6 AS is_late
        FROM ({get_equivalent_sql("events_behind")})"""
    input_rows = to_rows(run_sql(input_sql, datasets[dataset]))
    output_rows = to_rows(
        JOBS["clean_stream_bounded"](spark, datasets[dataset], output_dir=folder.path)
    )
    event_keys = {row[:2] for row in output_rows}
    assert len(event_keys) == len(output_rows)
    assert event_keys >= {row[:2] for row in input_rows if not row[-1]}
    assert set(output_rows) <= {row[:-1] for row in input_rows}

    eviction_cutoff = max(row[1] for row in input_rows) - timedelta(
        minutes=30, milliseconds=2
    )
    state_df = spark.read.format("statestore").load(f"{folder}/first_copies/progress")
    assert set(to_rows(state_df.select("key.event_id"))) <= {
        row[:1] for row in input_rows if row[1] >= eviction_cutoff
    }
    assert Table(folder / "first_copies/table").head().number > len(input_rows) // 5_000


def hourly_loads(hours: range, events_per_load: int) -> list[dict]:
    """Build events ingested one hour after their event time, each with a duplicate ingested an hour later."""
    return [
        event(event_id=f"{hour}-{i}", hours=hour, _ingested_at=at(hour + delay))
        for hour in hours
        for i in range(events_per_load)
        for delay in (1, 2)
    ]


def test_large_backlog_runs_in_few_batches_of_one_streaming_query(
    spark, folder, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "data", {"shipment_events": hourly_loads(range(60), 500)}
    )
    with mock.patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=DataStreamWriter.start
    ) as mock_start:
        deduped_df = JOBS["clean_stream_bounded"](
            spark, data_dir, output_dir=folder.path
        )
    assert (
        deduped_df.count() == deduped_df.select("event_id").distinct().count() == 30_000
    )
    assert Table(folder / "first_copies/table").head().number == 9
    checkpoint = f"{folder}/first_copies/progress"
    assert [
        call.kwargs["checkpointLocation"] for call in mock_start.call_args_list
    ].count(checkpoint) == 1
    assert spark.read.format("statestore").load(checkpoint).count() == 500
    assert (folder / "first_copies/feed").names() == []


def test_batch_size_is_bounded_for_any_backlog_size():
    batch_sizes = [
        replay.rows_per_batch(row_count)
        for row_count in (0, 40_000, 400_000, 10**8, 10**12)
    ]
    assert batch_sizes == [5_000, 5_000, 50_000, 2_000_000, 2_000_000]


@pytest.mark.parametrize("fatal_batch", [0, 4])
def test_backlog_resumes_after_failure_without_data_loss_or_duplicates(
    spark, folder, tmp_path, fatal_batch
):
    events = hourly_loads(range(6), 2)
    original_commit = Table.commit
    late_event = event(event_id="too_late", hours=0, _ingested_at=at(6))
    data_dir = write_dataset(
        tmp_path / "data", {"shipment_events": [*events, late_event]}
    )

    def run_job():
        return JOBS["clean_stream_bounded"](
            spark, data_dir, batch_rows=1, output_dir=folder.path
        )

    def commit_or_fail(table, base, *args):
        if base.number == fatal_batch:
            raise OSError("storage is away")
        return original_commit(table, base, *args)

    with mock.patch.object(Table, "commit", commit_or_fail), pytest.raises(
        OSError, match="storage is away"
    ):
        run_job()
    assert_same_rows(
        run_job().select("event_id"), list({(row["event_id"],) for row in events})
    )


def test_clean_stream_propagates_new_source_column(spark, feed, tmp_path):
    feed("clean_events_stream", event("old"))
    evolved_df = make_raw_df(spark, [event("new")]).withColumn("depot", lit(4))
    evolved_df.write.mode("append").parquet(
        str(tmp_path / "data/shipment_events.parquet")
    )
    feed("clean_events_stream")
    result_df = Table(Location(spark, tmp_path / "output/clean_events/table")).read()
    assert_same_rows(
        result_df.select("shipment_id", "depot"), [("old", None), ("new", 4)]
    )
