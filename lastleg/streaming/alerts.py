"""SLA alerts for operations, emitted whenever a shipment becomes at risk, overdue or resolved."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lastleg.analytics.alerts import (
    ALERT_COLUMNS,
    RESOLVED,
    get_alert_changes_at,
    get_alert_changes_per_load,
)
from lastleg.functions.times import from_micros, to_micros
from lastleg.sources.compaction import compact_when_due
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import DELETED, KeyedTable
from lastleg.sources.tables import BatchId, Table

_CHECKS = "checks"


class SlaAlerts:
    """Compares the SLA monitor with the open alerts and records each change exactly once.

    Alerts are appended to ``outbox``, which a sender consumes as a stream. A shipment is
    resolved when it leaves the monitor because of a delivery attempt or a later promised time.
    """

    def __init__(self, folder: Location):
        schema = StructType.fromDDL(ALERT_COLUMNS)
        self.folder = folder
        self.outbox = Table(folder / "outbox", schema)
        self.open_alerts = KeyedTable(folder / "open", schema, ["shipment_id"])
        self._findings = Table(folder / "findings", schema)

    def check(self, state_df: DataFrame, as_of: datetime | None = None) -> None:
        """Emit alert changes at ``as_of`` (default: now). Skipped if the time has not advanced since the last check."""
        self._notify(
            lambda open_alerts_df, _, now: get_alert_changes_at(
                state_df, open_alerts_df, now
            ),
            as_of,
        )

    def catch_up(self, events_df: DataFrame, as_of: datetime | None = None) -> None:
        """Backfill alerts as if :meth:`check` had run after every load since the last check, and at ``as_of``."""
        self._notify(
            lambda open_alerts_df, last_check, now: get_alert_changes_per_load(
                events_df, open_alerts_df, last_check, now
            ),
            as_of,
        )

    def watch(
        self, get_state: Callable[[], DataFrame], every_seconds: int = 60
    ) -> StreamingQuery:
        """Run periodic wall-clock checks, even without new events, until the returned query is stopped."""
        ticks_df = self.folder.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        writer = ticks_df.writeStream.foreachBatch(
            lambda _batch_df, _batch_id: self.check(get_state())
        )
        return writer.trigger(processingTime=f"{every_seconds} seconds").start(
            checkpointLocation=f"{self.folder}/ticks"
        )

    def _notify(
        self,
        find_changes: Callable[[DataFrame, datetime | None, datetime], DataFrame],
        as_of: datetime | None,
    ) -> None:
        now = to_micros(as_of or datetime.now(UTC))
        last_check = self._publish_findings()
        if last_check is None or last_check < now:
            alerts_df = find_changes(
                self.open_alerts.read(),
                None if last_check is None else from_micros(last_check),
                from_micros(now),
            )
            self._findings.replace(alerts_df, {"checked_at": now})
            self._publish_findings()
            self._findings.expire(keep=1)

    def _publish_findings(self) -> int | None:
        """Idempotently publish the last check's alerts and return its timestamp. This recovers an interrupted check."""
        head = self._findings.head()
        if head.stored_rows:
            batch_id = BatchId(_CHECKS, head.metrics["checked_at"])
            alerts_df = self._findings.read()
            self.outbox.append(alerts_df, batch_id)
            latest_df = (
                alerts_df.groupBy("shipment_id")
                .agg(F.max(struct("*")).alias("alert"))
                .select("alert.*")
            )
            self.open_alerts.upsert(
                latest_df.withColumn(DELETED, col("alert") == RESOLVED), batch_id
            )
            compact_when_due(self.outbox)
        return head.metrics.get("checked_at")
