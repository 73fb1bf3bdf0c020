"""Writers for the gold tables used by the operations team."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from lastleg.analytics.performance import (
    OUTCOME_COUNTS,
    WEEKLY_KEY,
    carrier_performance,
    count_weekly_outcomes,
    with_success_rate,
)
from lastleg.analytics.sla import sla_monitor
from lastleg.functions.times import to_micros
from lastleg.operators.joins import join_lookup
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import KeyedTable
from lastleg.sources.tables import BatchId, Table
from lastleg.vocabulary import LAST_UPDATED, PROMISED_TIME

MONITOR_ORDER = ("hours_until_sla", "shipment_id")

_MONITOR_COLUMNS = (
    "shipment_id string, carrier_id string, status string, service_level string, destination_city string, "
    f"customer_id string, {PROMISED_TIME} timestamp, hours_until_sla double, sla_status string, "
    f"{LAST_UPDATED} timestamp"
)
_PERFORMANCE_COLUMNS = (
    "week timestamp, carrier_id string, service_level string, "
    "delivered_count bigint, failed_count bigint, total_completed bigint, delivery_success_rate double"
)
_CLEAN_VERSION_KEY = "clean_version"


class MonitorTable(Table):
    """Shipments that were overdue or at risk as of the last rebuild, most urgent first."""

    def __init__(self, folder: Location):
        super().__init__(folder, StructType.fromDDL(_MONITOR_COLUMNS))

    def follow(self, state_table: Table, as_of: datetime | None = None) -> None:
        """Rebuild from the state table, unless already built for its current version and the same ``as_of`` time."""
        as_of = as_of or datetime.now(UTC)
        source = {"state_version": state_table.head().number, "clock": to_micros(as_of)}
        if not source.items() <= self.head().metrics.items():
            self.replace(
                sla_monitor(state_table.read(source["state_version"]), as_of).orderBy(
                    *MONITOR_ORDER
                ),
                source,
            )

    def rebuild(self, state_df: DataFrame, as_of: datetime | None = None) -> int:
        """Overwrite the table as of the given time, defaulting to now, and return the number of rows written."""
        return self.replace(
            sla_monitor(state_df, as_of).orderBy(*MONITOR_ORDER)
        ).stored_rows


class PerformanceTable(KeyedTable):
    """Weekly delivery success per carrier and service level."""

    def __init__(self, folder: Location):
        super().__init__(folder, StructType.fromDDL(_PERFORMANCE_COLUMNS), WEEKLY_KEY)

    def rebuild(self, events: DataFrame) -> int:
        """Recompute the table from all clean events and return the number of rows written."""
        return self.replace(
            carrier_performance(events).orderBy(*WEEKLY_KEY)
        ).stored_rows

    def add(self, events: DataFrame, batch_id: BatchId) -> None:
        """Idempotently add a batch of new clean events to the counts. Only the affected rows are upserted."""
        self._count_in(events, batch_id, {})

    def follow(self, clean_table: Table) -> None:
        """Refresh incrementally from the rows appended to the clean table since the last call.

        Falls back to a full rebuild when that is not possible, such as after either table is restored.
        """
        head = clean_table.head().number
        processed_version = self.head().metrics.get(_CLEAN_VERSION_KEY)
        if processed_version == head:
            return
        new_events = (
            None
            if processed_version is None
            else clean_table.appended_since(processed_version)
        )
        if new_events is None:
            self.replace(
                carrier_performance(clean_table.read(head)).orderBy(*WEEKLY_KEY),
                {_CLEAN_VERSION_KEY: head},
            )
        else:
            self._count_in(new_events, None, {_CLEAN_VERSION_KEY: head})

    def _count_in(
        self, events: DataFrame, batch_id: BatchId | None, metrics: dict[str, int]
    ) -> None:
        counts = count_weekly_outcomes(events)
        with self.rows_for(counts) as stored:
            joined = join_lookup(
                counts,
                stored.select(*WEEKLY_KEY, struct(*OUTCOME_COUNTS).alias("stored")),
                WEEKLY_KEY,
            )
            totals = {
                name: col(name) + coalesce(f"stored.{name}", lit(0))
                for name in OUTCOME_COUNTS
            }
            self.upsert(
                with_success_rate(joined.withColumns(totals).drop("stored")),
                batch_id,
                metrics.copy,
            )
