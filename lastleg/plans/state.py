"""Jobs that build or query the current state of shipments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics import disputes, state
from lastleg.operators.joins import prefilter_by_keys
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF, REPORT_CLOCK
from lastleg.sources.scratch import resolve_output_folder
from lastleg.streaming.state import StateTable, stream_current_state
from lastleg.vocabulary import LAST_UPDATED


def latest_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's current state from the full event history in one batch."""
    return state.get_latest_per_shipment(inputs.read_events(spark, data_dir))


def merge_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all events into the stored state, write the result, and return it with each shipment's merge action."""
    target = inputs.stored_state(spark, data_dir)
    source = latest_per_shipment(spark, data_dir)
    table = StateTable(resolve_output_folder(spark, output_dir) / "merged_state")
    return table.replace_annotated(
        state.merge_latest(target, source), "merge_action"
    ).drop(LAST_UPDATED)


def current_state_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the event stream into a state table initialized from the stored state, and return that table."""
    folder = resolve_output_folder(spark, output_dir) / "current_state"
    table = StateTable(folder / "table")
    if table.head().number == 0:
        table.replace(inputs.stored_state(spark, data_dir))
    stream_current_state(
        inputs.read_event_stream(spark, data_dir, folder), table, folder / "progress"
    )
    return table.read().drop(LAST_UPDATED)


def stored_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipments whose stored state does not match the event history, and whether a merge would fix each."""
    return state.find_state_mismatches(
        inputs.stored_state(spark, data_dir), latest_per_shipment(spark, data_dir)
    )


def state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = CUTOFF
) -> DataFrame:
    """Reconstruct each shipment's actual state as of a past timestamp."""
    return state.get_state_as_of(inputs.read_events(spark, data_dir), moment)


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shipments that are still active."""
    return state.filter_active_shipments(inputs.current_state(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by their current status."""
    return state.status_distribution(inputs.current_state(spark, data_dir, "status"))


def sample_shipment(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one newly created shipment for a spot check."""
    return state.sample_shipment(inputs.current_state(spark, data_dir), seed)


def stalled_shipments(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    limit_hours: int = 24,
) -> DataFrame:
    """List the active shipments with no tracking scan in the last ``limit_hours`` hours."""
    return state.find_stalled_shipments(
        inputs.current_state(spark, data_dir, "destination_city"), clock, limit_hours
    )


def shipment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every disputed shipment."""
    disputes_df = inputs.read_disputes(spark, data_dir)
    if warehouse := inputs.find_warehouse(spark, data_dir):
        return disputes.shipment_lookup(
            disputes_df,
            prefilter_by_keys(
                warehouse.state.read(), disputes_df.select("shipment_id")
            ),
        )
    events = prefilter_by_keys(
        inputs.read_events(spark, data_dir), disputes_df.select("shipment_id")
    )
    return disputes.shipment_lookup(disputes_df, state.get_latest_per_shipment(events))


def dispute_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dispute, return the shipment state known at the disputed time alongside its actual state."""
    return disputes.build_dispute_evidence(
        inputs.read_disputes(spark, data_dir), inputs.read_events(spark, data_dir)
    )
