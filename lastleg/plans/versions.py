"""Time travel and versioning jobs for the state table. Each first loads the event history as one version per week."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lastleg.analytics.state import get_state_changes
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF
from lastleg.sources.scratch import resolve_output_folder
from lastleg.sources.time_travel import run_sql
from lastleg.streaming.state import StateTable, build_weekly_history
from lastleg.vocabulary import STATE_COLUMNS

DISPUTED_STATES_SQL = """
SELECT dispute_id, shipment_id,
    v.status AS version_status, v.event_timestamp_parsed AS version_event_time,
    m.status AS moment_status, m.event_timestamp_parsed AS moment_event_time,
    c.status AS current_status, c.event_timestamp_parsed AS current_event_time
FROM shipment_disputes
LEFT JOIN state VERSION AS OF 3 v USING (shipment_id)
LEFT JOIN state TIMESTAMP AS OF '2024-01-15 09:00:00' m USING (shipment_id)
LEFT JOIN state c USING (shipment_id)
"""


def state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List what each commit changed."""
    return _build_weekly_versions(spark, data_dir, output_dir).merge_history()


def state_at_version(
    spark: SparkSession, data_dir: str, version: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Read the state as of a version. Return no rows if that version was never committed."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    return table.read(version if version <= table.head().number else 0).select(
        *STATE_COLUMNS
    )


def state_at_timestamp(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the committed state as of a timestamp."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    version = table.version_at(moment)
    return table.read(version).select(_version_column(version), *STATE_COLUMNS)


def state_version_changes(
    spark: SparkSession, data_dir: str, version: int = 3, output_dir: str | None = None
) -> DataFrame:
    """List the shipments that changed since a version. Return no rows if that version was never committed."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    return get_state_changes(
        table.read(min(version, table.head().number)), table.read()
    )


def sql_over_versions(
    spark: SparkSession,
    data_dir: str,
    statement: str = DISPUTED_STATES_SQL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run SQL over the disputes and any versions of the state. The default query compares past and current states."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    inputs.read_disputes(spark, data_dir).createOrReplaceTempView("shipment_disputes")
    return run_sql(spark, {"state": table}, statement, future_is_empty=True)


def restore_version(
    spark: SparkSession, data_dir: str, version: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Roll the state back to a version, capped at the latest one, and return the restored state."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    restored = table.restore(min(version, table.head().number))
    return table.read().select(_version_column(restored.number), *STATE_COLUMNS)


def expire_versions(
    spark: SparkSession, data_dir: str, keep: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Expire all but the latest ``keep`` versions, and count the rows in each version that is still readable."""
    table = _build_weekly_versions(spark, data_dir, output_dir)
    table.expire(keep)
    row_counts = (
        table.read(version).agg(_version_column(version), count("*").alias("row_count"))
        for version in table.readable_versions()
    )
    versions = table.history().join(
        reduce(DataFrame.unionByName, row_counts), "version", "left"
    )
    return versions.select(
        "version", col("row_count").isNotNull().alias("kept"), "row_count"
    )


def _build_weekly_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StateTable:
    return build_weekly_history(
        inputs.read_events(spark, data_dir),
        resolve_output_folder(spark, output_dir) / "weekly_state",
    )


def _version_column(version: int) -> Column:
    return lit(version).cast("bigint").alias("version")
