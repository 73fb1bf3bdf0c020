"""Streaming jobs for operational monitoring. Each resumes from its checkpoint when given the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.plans import inputs
from lastleg.sources.scratch import resolve_output_folder
from lastleg.streaming.boards import stream_failure_spikes, stream_hourly_statuses
from lastleg.streaming.delivery_rounds import stream_delivery_rounds
from lastleg.streaming.dispatches import stream_dispatch_outcomes


def hourly_status_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running event counts per hour, carrier and status."""
    folder = resolve_output_folder(spark, output_dir) / "hourly_statuses"
    return stream_hourly_statuses(
        inputs.read_event_stream(spark, data_dir, folder), folder
    ).read()


def failure_spike_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each carrier's failed delivery attempts in sliding windows, and flag spikes."""
    folder = resolve_output_folder(spark, output_dir) / "failure_spikes"
    return stream_failure_spikes(
        inputs.read_event_stream(spark, data_dir, folder), folder
    ).read()


def delivery_rounds_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize last-mile scans into delivery rounds per carrier and city."""
    folder = resolve_output_folder(spark, output_dir) / "delivery_rounds"
    return stream_delivery_rounds(
        inputs.read_event_stream(spark, data_dir, folder), folder
    ).read()


def dispatch_outcome_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match dispatches to their outcomes, keeping unmatched dispatches in the result."""
    folder = resolve_output_folder(spark, output_dir) / "dispatch_outcomes"
    return stream_dispatch_outcomes(
        inputs.read_event_stream(spark, data_dir, folder), folder
    ).read()
