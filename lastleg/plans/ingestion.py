"""Jobs that ingest landed files and inspect their schema and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, lit

from lastleg.analytics import landed_lines
from lastleg.analytics.cleaning import with_region
from lastleg.functions.times import instant
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF, REPORT_CLOCK
from lastleg.sources.datasets import ensure_min_partitions
from lastleg.sources.event_schema import SchemaStore
from lastleg.sources.replay import extract_batch_id, replay_files
from lastleg.sources.scratch import resolve_output_folder
from lastleg.sources.tables import Table
from lastleg.vocabulary import EVENT_FIELDS, INGESTED_AT, LAST_UPDATED, SOURCE_FILE
from lastleg.warehouse import Sandbox


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archived files into a bronze table, and return each event with its source file's batch id."""
    sandbox = Sandbox(spark)
    replay_files(inputs.read_landed_lines(spark, data_dir)).deliver(sandbox.landing)
    sandbox.warehouse.ingest(sandbox.landing)
    bronze_df = with_region(sandbox.warehouse.bronze.read())
    return bronze_df.select(
        *EVENT_FIELDS, extract_batch_id(SOURCE_FILE).alias("batch_id")
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Ingest at the cutoff, after all files have landed, and again with no new files; count rows per file and run."""
    sandbox = Sandbox(spark)
    file_replay = replay_files(inputs.read_landed_lines(spark, data_dir), cutoff)
    run_timestamps = []
    for _ in range(3):
        file_replay.deliver(sandbox.landing)
        run_timestamps.append(sandbox.warehouse.ingest(sandbox.landing))

    run_no = array_position(
        array(*map(instant, run_timestamps)), col(INGESTED_AT)
    ).cast("int")
    return (
        sandbox.warehouse.bronze.read()
        .groupBy(
            extract_batch_id(SOURCE_FILE).alias("batch_id"), run_no.alias("run_no")
        )
        .agg(count("*").alias("row_count"))
    )


def ingest_schema_evolution(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Ingest in two runs split at the cutoff, and count bronze and clean rows by the newly added ``region`` column."""
    sandbox = Sandbox(spark)
    file_replay = replay_files(inputs.read_landed_lines(spark, data_dir), cutoff)
    for _ in range(2):
        file_replay.deliver(sandbox.landing)
        sandbox.warehouse.ingest(sandbox.landing)
        sandbox.warehouse.clean_new_events()

    def read_regions(layer: str) -> DataFrame:
        return with_region(sandbox.warehouse.tables[layer].read()).select(
            lit(layer).alias("layer"), "region"
        )

    return (
        read_regions("bronze")
        .union(read_regions("clean"))
        .groupBy("layer", "region")
        .agg(count("*").alias("row_count"))
    )


def run_all_layers(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Process all archived files through bronze, clean, state and both gold tables, and return the SLA monitor."""
    sandbox = Sandbox(spark)
    replay_files(inputs.read_landed_lines(spark, data_dir)).deliver(sandbox.landing)
    sandbox.run(clock)
    return sandbox.warehouse.sla_monitor.read().drop(LAST_UPDATED)


def resolve_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of all landed lines, apply the type hints, store it, and list its fields."""
    schema_store = SchemaStore(resolve_output_folder(spark, output_dir) / "schema")
    schema_store.widen(ensure_min_partitions(inputs.read_landed_lines(spark, data_dir)))
    return schema_store.describe()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field appeared in the landed files, and with which data types."""
    return landed_lines.summarize_schema_drift(
        ensure_min_partitions(inputs.read_landed_lines(spark, data_dir))
    )


def malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine landed lines that cannot be fully parsed, so that their producers can correct them."""
    quarantine = Table(resolve_output_folder(spark, output_dir) / "malformed_lines")
    quarantine.replace(
        landed_lines.malformed_lines(
            ensure_min_partitions(inputs.read_landed_lines(spark, data_dir))
        )
    )
    return quarantine.read().select("batch_id", "line_no", "problem", "line_text")
