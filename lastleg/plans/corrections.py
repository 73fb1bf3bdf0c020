"""Jobs that dry-run corrections on a copy of the events. The corresponding commands modify a real warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg import corrections
from lastleg.functions.times import DAY, period_number, to_micros
from lastleg.plans import inputs
from lastleg.plans.inputs import REPORT_CLOCK
from lastleg.sources.scratch import resolve_output_folder
from lastleg.sources.tables import BatchId
from lastleg.vocabulary import INGESTED_AT
from lastleg.warehouse import Warehouse

RETRACTION_DAY = datetime(2024, 1, 24, tzinfo=UTC)


def retract_source_files(
    spark: SparkSession,
    data_dir: str,
    day: datetime = RETRACTION_DAY,
    clock: datetime | None = REPORT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Retract the files ingested on a given UTC day from every layer, and report the impact on each shipment."""
    warehouse = _build_warehouse(spark, data_dir, clock, output_dir)
    events_to_retract = warehouse.bronze.read().filter(
        period_number(INGESTED_AT, DAY) == to_micros(day) // DAY
    )
    return corrections.withdraw_files(warehouse, events_to_retract, clock)


def replay_rejected_events(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Reprocess events rejected only for their timestamp format, and report the impact on each shipment."""
    return corrections.replay_rejected(
        _build_warehouse(spark, data_dir, clock, output_dir), clock
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, clock: datetime | None, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(resolve_output_folder(spark, output_dir) / "warehouse")
    warehouse.bronze.append(
        inputs.read_raw_events(spark, data_dir, whole=True), BatchId("copy", 0)
    )
    if not warehouse.carrier_performance.head().number:
        warehouse.clean_new_events()
        warehouse.merge_new_events()
        warehouse.refresh_gold(clock)
    return warehouse
