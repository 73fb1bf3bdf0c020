"""Jobs that monitor delivery SLAs.

When run against a warehouse, the summary jobs read the last written gold monitor table unless ``clock`` is passed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lastleg.analytics import sla
from lastleg.functions.times import instant
from lastleg.gold import MONITOR_ORDER, MonitorTable
from lastleg.plans import inputs
from lastleg.plans.inputs import CUTOFF, REPORT_CLOCK
from lastleg.sources.scratch import resolve_output_folder, create_scratch_folder
from lastleg.streaming.alerts import SlaAlerts
from lastleg.streaming.breaches import stream_breaches
from lastleg.vocabulary import INGESTED_AT, LAST_UPDATED
from lastleg.warehouse import Warehouse


def sla_monitor(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the gold table of active shipments that are overdue or due within four hours."""
    table = MonitorTable(resolve_output_folder(spark, output_dir) / "sla_monitor")
    if warehouse := inputs.find_warehouse(spark, data_dir):
        table.rebuild(warehouse.state.read(), clock)
    else:
        table.rebuild(
            inputs.current_state(spark, data_dir).withColumn(LAST_UPDATED, instant()),
            clock,
        )
    return table.read().drop(LAST_UPDATED).orderBy(*MONITOR_ORDER)


def sla_status_counts(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Count overdue and at-risk shipments by SLA status."""
    return sla.count_by_sla_status(_build_sla_monitor(spark, data_dir, clock))


def carrier_risk_counts(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Count overdue and at-risk shipments per carrier."""
    return sla.count_by_sla_status(
        _build_sla_monitor(spark, data_dir, clock), "carrier_id"
    )


def expiring_next_hour(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """List the active shipments that are due within the next hour."""
    return sla.filter_due_within(_build_sla_monitor(spark, data_dir, clock), hours=1)


def most_urgent(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    count: int = 5,
) -> DataFrame:
    """Return the shipments that are most overdue or closest to their promised delivery time."""
    return sla.most_urgent(_build_sla_monitor(spark, data_dir, clock), count)


def stored_monitor_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Report on the last written monitor table and flag the rows that newer events have made stale.

    A plain dataset has no stored tables, so its monitor is built at the cutoff and later events update only its state.
    """
    if not (warehouse := inputs.find_warehouse(spark, data_dir)):
        warehouse = Warehouse(create_scratch_folder(spark, "report"))
        events = inputs.read_events(spark, data_dir)
        warehouse.state.merge(events.filter(col(INGESTED_AT) <= instant(cutoff)))
        warehouse.sla_monitor.follow(warehouse.state, cutoff)
        warehouse.state.merge(events.filter(col(INGESTED_AT) > instant(cutoff)))
    return sla.build_monitor_report(
        warehouse.sla_monitor.read(), warehouse.state.read()
    )


def sla_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's per-carrier counts as of noon on each past day."""
    return sla.backfill_daily_sla_counts(inputs.read_events(spark, data_dir))


def sla_alert_backtest(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Measure how well alerts with lead times of 1, 2, 4 and 8 hours predict actual SLA breaches."""
    return sla.backtest_alerts(
        inputs.read_events(spark, data_dir), clock, lead_hours=(1, 2, 4, 8)
    )


def sla_breach_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of shipments that are undelivered when the stream advances past their deadline."""
    folder = resolve_output_folder(spark, output_dir) / "sla_breaches"
    return stream_breaches(
        inputs.read_event_stream(spark, data_dir, folder), folder
    ).read()


def live_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one alert each time a shipment becomes at risk, overdue or resolved, and return all alerts so far.

    The monitor is evaluated after every load since the last run, and at ``clock``. On a live feed,
    ``SlaAlerts.watch`` continues from that point using wall-clock time.
    """
    alerts = SlaAlerts(resolve_output_folder(spark, output_dir) / "sla_alerts")
    alerts.catch_up(inputs.read_events(spark, data_dir), clock)
    return alerts.outbox.read()


def _build_sla_monitor(
    spark: SparkSession, data_dir: str, clock: datetime | None
) -> DataFrame:
    warehouse = inputs.find_warehouse(spark, data_dir)
    if warehouse and clock is REPORT_CLOCK and warehouse.sla_monitor.head().number:
        return warehouse.sla_monitor.read().drop(LAST_UPDATED)
    return sla.sla_monitor(inputs.current_state(spark, data_dir), clock)
