"""Recovery simulations that replay real data with a crash, reset or compaction between two runs."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lastleg.analytics.cleaning import clean_events
from lastleg.analytics.quality import repeated_keys
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF, REPORT_CLOCK
from lastleg.sources.compaction import compact
from lastleg.sources.replay import replay_files, replay_loads
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.clean import stream_clean_events
from lastleg.streaming.runner import run_available_batches
from lastleg.streaming.state import StateTable
from lastleg.vocabulary import EVENT_TIME, STATE_COLUMNS
from lastleg.warehouse import CLEAN_CLUSTERING, Sandbox, Warehouse


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately."""


class _FailingStateTable(StateTable):
    """State table that injects a worst-case failure: after the state write but before the checkpoint commit."""

    def merge(self, events: DataFrame, batch_id: BatchId | None = None) -> None:
        super().merge(events, batch_id)
        raise _SimulatedFailure("stopping on purpose to rehearse recovery")


def resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Simulate a crash after a state write, restart with more files, and return the state with event counts."""
    sandbox = Sandbox(spark)
    file_replay = replay_files(inputs.read_landed_lines(spark, data_dir), cutoff)

    file_replay.deliver(sandbox.landing)
    failing_warehouse = Warehouse(sandbox.warehouse.folder)
    failing_warehouse.state = _FailingStateTable(failing_warehouse.state.folder)
    with suppress(_SimulatedFailure):
        failing_warehouse.catch_up(sandbox.landing)

    file_replay.deliver(sandbox.landing)
    sandbox.warehouse.catch_up(sandbox.landing)
    event_counts = (
        sandbox.warehouse.clean.read()
        .groupBy("shipment_id")
        .agg(count("*").alias("event_count"))
    )
    return (
        sandbox.warehouse.state.read()
        .select(*STATE_COLUMNS)
        .join(event_counts, "shipment_id", "left")
    )


def reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    clock: datetime | None = REPORT_CLOCK,
) -> DataFrame:
    """Load the files up to the cutoff, reset the sandbox, load the remaining files, and count rows per layer."""
    sandbox = Sandbox(spark)
    file_replay = replay_files(inputs.read_landed_lines(spark, data_dir), cutoff)
    file_replay.deliver(sandbox.landing)
    sandbox.run(clock)
    sandbox.reset()
    file_replay.deliver(sandbox.landing)
    sandbox.run(clock)
    return sandbox.warehouse.row_counts()


def compaction_between_runs(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compact the clean table between two runs, and count the rows its downstream consumer received per shipment."""
    folder = create_scratch_folder(spark, "rehearsal")
    warehouse = Warehouse(folder)

    def count_by_shipment(events: DataFrame) -> DataFrame:
        return events.groupBy("shipment_id").count()

    def merge_and_count(events: DataFrame, batch_id: BatchId) -> None:
        warehouse.state.merge(events, batch_id)
        counts_table.append(count_by_shipment(events), batch_id)

    def run_pipeline(raw_events: DataFrame) -> None:
        stream_clean_events(raw_events, warehouse.clean, folder / "progress/clean")
        checkpoint = folder / "progress/state"
        run_available_batches(
            warehouse.clean.read_stream(checkpoint, warehouse.batch_bytes),
            checkpoint,
            merge_and_count,
        )

    counts_table = Table(
        folder / "receipts", count_by_shipment(warehouse.clean.read()).schema
    )
    loads = replay_loads(inputs.read_raw_events(spark, data_dir), [cutoff])
    run_pipeline(next(loads))
    compact(warehouse.clean, CLEAN_CLUSTERING)
    run_pipeline(next(loads))

    received_counts = (
        counts_table.read()
        .groupBy("shipment_id")
        .agg(F.sum("count").alias("events_received"))
    )
    return (
        warehouse.state.read()
        .select("shipment_id", "status", EVENT_TIME)
        .join(received_counts, "shipment_id", "left")
    )


def try_out_loads(stored_state: DataFrame, loads: Iterable[DataFrame]) -> DataFrame:
    """Clean each load of raw events, merge it into a copy of ``stored_state``, and return the final state.

    Raises ``ValueError`` if any load leaves the copy with more than one row for a shipment.
    """
    state = StateTable(create_scratch_folder(stored_state.sparkSession, "rehearsal"))
    state.replace(stored_state)
    for load_number, raw_events in enumerate(loads, start=1):
        state.merge(clean_events(raw_events))
        if duplicate := repeated_keys(state.read(), "shipment_id").first():
            raise ValueError(
                f"after load {load_number}, shipment {duplicate.shipment_id!r} has {duplicate.row_count} rows"
            )
    return state.read().select(*STATE_COLUMNS)
