"""The bronze, silver and gold tables of one deployment, and the pipeline that populates them."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructField, StructType

from lastleg.analytics.cleaning import rejected_events
from lastleg.analytics.quality import run_stored_table_checks
from lastleg.gold import MonitorTable, PerformanceTable
from lastleg.sources.compaction import compact, compact_when_due
from lastleg.sources.datasets import BATCH_BYTES
from lastleg.sources.event_schema import TYPE_HINTS, SchemaStore
from lastleg.sources.event_tables import EventTable
from lastleg.sources.folders import Location
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.tables import Table
from lastleg.sources.time_travel import run_sql
from lastleg.streaming.clean import stream_clean_events
from lastleg.streaming.ingest import ingest_files
from lastleg.streaming.runner import run_available_batches
from lastleg.streaming.state import StateTable, stream_current_state
from lastleg.vocabulary import BRONZE_SCHEMA, CLEAN_SCHEMA, EVENT_TIME, SOURCE_FILE

TABLE_NAMES = ("bronze", "clean", "state", "sla_monitor", "carrier_performance")

# Clustering columns for compaction, chosen to match common lookup filters.
CLEAN_CLUSTERING = ("shipment_id", EVENT_TIME)
STATE_CLUSTERING = ("shipment_id", "status")

_BRONZE_PATH = "bronze/shipment_events"
_QUARANTINE_SCHEMA = StructType([*BRONZE_SCHEMA, StructField("reason", StringType())])


class Warehouse:
    """All tables, the stored schema and every stage's checkpoint under one root folder.

    Missing tables are treated as empty. Each stage processes only data added since its last run, blocks
    until it has caught up, and raises on failure. A failed run is safe to retry.

    ``hints`` specify the types of fields that carriers are about to add, which are otherwise inferred.
    """

    def __init__(
        self,
        folder: Location,
        batch_bytes: int | None = BATCH_BYTES,
        hints: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.batch_bytes = batch_bytes
        self.schemas = SchemaStore(
            folder / "bronze/schema", {**TYPE_HINTS, **(hints or {})}
        )
        self.withdrawn_files = Table(
            folder / "bronze/withdrawn_files", StructType([BRONZE_SCHEMA[SOURCE_FILE]])
        )
        shared_args = (self.schemas, self.withdrawn_files)
        self.bronze = EventTable(folder / _BRONZE_PATH, BRONZE_SCHEMA, *shared_args)
        self.clean = EventTable(
            folder / "silver/shipment_events_clean", CLEAN_SCHEMA, *shared_args
        )
        self.quarantine = EventTable(
            folder / "silver/rejected_events", _QUARANTINE_SCHEMA, *shared_args
        )
        self.state = StateTable(folder / "silver/shipment_current_state")
        self.sla_monitor = MonitorTable(folder / "gold/sla_monitor")
        self.carrier_performance = PerformanceTable(folder / "gold/carrier_performance")

    @staticmethod
    def exists(folder: Location) -> bool:
        """Return whether files have ever been ingested into a warehouse at ``folder``."""
        return (folder / _BRONZE_PATH).exists()

    @property
    def tables(self) -> dict[str, Table]:
        """The tables by name, in pipeline order."""
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def run(
        self, landing: Location, as_of: datetime | None = None, incremental: bool = True
    ) -> None:
        """Process new files in the landing folder through all layers, including both gold tables.

        Without ``incremental``, the weekly carrier table is rebuilt from the full history, which gives the same rows.
        """
        self.catch_up(landing)
        if incremental:
            self.refresh_gold(as_of)
        else:
            self.sla_monitor.rebuild(self.state.read(), as_of)
            self.carrier_performance.rebuild(self.clean.read())

    def refresh_gold(self, as_of: datetime | None = None) -> None:
        """Refresh both gold tables from the state and clean tables."""
        self.sla_monitor.follow(self.state, as_of)
        self.carrier_performance.follow(self.clean)

    def catch_up(self, landing: Location) -> None:
        """Process new files in the landing folder through the bronze, clean and state tables."""
        self.ingest(landing)
        self.clean_new_events()
        self.merge_new_events()

    def ingest(self, landing: Location) -> datetime:
        """Append new files to the bronze table, and return the ``_ingested_at`` of their rows."""
        return ingest_files(
            landing,
            self.schemas,
            self.bronze,
            self.folder / "progress/ingest",
            self.batch_bytes,
        )

    def clean_new_events(self) -> None:
        """Append new valid bronze rows to the clean table."""
        checkpoint = self.folder / "progress/clean"
        stream_clean_events(
            self.bronze.read_stream(checkpoint, self.batch_bytes),
            self.clean,
            checkpoint,
        )

    def quarantine_new_rejects(self) -> None:
        """Append new bronze rows rejected by cleaning to the quarantine table, with their rejection reasons."""
        checkpoint = self.folder / "progress/quarantine"
        run_available_batches(
            rejected_events(self.bronze.read_stream(checkpoint, self.batch_bytes)),
            checkpoint,
            self.quarantine.append,
        )

    def merge_new_events(self) -> None:
        """Merge the new clean events into the state table."""
        checkpoint = self.folder / "progress/state"
        stream_current_state(
            self.clean.read_stream(checkpoint, self.batch_bytes), self.state, checkpoint
        )

    def compact(self, target_file_bytes: int | None = None, full: bool = False) -> None:
        """Compact the tables that accumulate small files. Compaction is transparent to the pipeline stages."""
        for table, cluster_columns in (
            (self.bronze, ()),
            (self.clean, CLEAN_CLUSTERING),
            (self.state, STATE_CLUSTERING),
        ):
            compact(table, cluster_columns, target_file_bytes, full)

    def compact_when_due(self) -> None:
        """Compact both event tables once enough loads have accumulated. The state table caps its own part count."""
        compact_when_due(self.bronze)
        compact_when_due(self.clean, CLEAN_CLUSTERING)

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each ``layer``, computed from its data files."""
        counts = (
            table.read().agg(lit(name).alias("layer"), count("*").alias("row_count"))
            for name, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, counts)

    def check(self) -> DataFrame:
        """Count missing and duplicate loads, duplicate shipments and stale aggregates in the stored tables."""
        tables = (self.bronze, self.clean, self.state, self.carrier_performance)
        return run_stored_table_checks(*(table.read() for table in tables))

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL over the tables, their past versions and their histories; see :func:`run_sql`."""
        return run_sql(
            self.folder.spark, {**self.tables, "quarantine": self.quarantine}, statement
        )


class Sandbox:
    """A landing folder and a warehouse in scratch space, which can be reset for a clean restart."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "sandbox")
        self.landing = self._folder / "landing"
        self.warehouse = Warehouse(self._folder)

    def run(self, as_of: datetime | None = None) -> None:
        """Process new files in the landing folder through all layers."""
        self.warehouse.run(self.landing, as_of)

    def reset(self) -> None:
        """Delete files, schema, checkpoints and tables together. A partial reset would lose or duplicate rows."""
        self._folder.discard()
        self.warehouse = Warehouse(self._folder)
