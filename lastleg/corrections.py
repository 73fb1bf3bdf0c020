"""Warehouse data corrections: withdraw incorrectly loaded files and replay rejected events.

Both operations are safe to retry after a failure and modify no tables if there is nothing left to do.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lastleg.analytics.cleaning import clean_events, repair_event_time
from lastleg.analytics.state import IGNORED, INSERTED, UPDATED
from lastleg.functions.times import instant
from lastleg.operators.joins import prefilter_by_keys
from lastleg.sources.scratch import materialize, materialize_counted
from lastleg.sources.tables import BatchId
from lastleg.streaming.state import StateTable
from lastleg.vocabulary import (
    EVENT_TIME,
    PROCESSED_AT,
    PROMISED_TIME,
    SOURCE_FILE,
    STATE_VALUES,
)
from lastleg.warehouse import Warehouse

_REPLAYS = "replays"


def withdraw_files(
    warehouse: Warehouse, files: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Back out the given ``_source_file`` values from every table, as if the files had never been loaded.

    Returns the shipments that lose clean events, each with its ``removed_count``, its old and new state, and
    the ``state_action``: deleted, reverted or unchanged. Earlier table versions retain the rows until they expire.
    """
    files = materialize(files.select(SOURCE_FILE).distinct())
    newly_withdrawn = files.subtract(warehouse.withdrawn_files.read())
    if not newly_withdrawn.isEmpty():
        warehouse.withdrawn_files.append(newly_withdrawn)

    # Update the state first, while the clean table still identifies the affected shipments.
    events = warehouse.clean.read()
    old_version = warehouse.state.head().number
    affected, count = materialize_counted(
        _count_per_shipment(
            events.join(files, SOURCE_FILE, "left_semi"), "removed_count"
        )
    )
    if count:
        warehouse.state.rederive(
            affected.select("shipment_id"), events.join(files, SOURCE_FILE, "left_anti")
        )
    for table in (warehouse.clean, warehouse.quarantine, warehouse.bronze):
        table.remove(files)
    warehouse.refresh_gold(as_of)

    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("reverted")
    )
    return _with_old_and_new_state(affected, warehouse.state, old_version).select(
        "shipment_id",
        "removed_count",
        action.alias("state_action"),
        *_status_and_time("old"),
        *_status_and_time("new"),
    )


def replay_rejected(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Repair events quarantined only for their timestamp format and move them into all downstream tables.

    Returns the affected shipments, each with its ``repaired_count``, its resulting state, and the
    ``merge_action``. A repaired event replaces a shipment's state only if its event time is strictly later.
    """
    quarantine = warehouse.quarantine
    # The batch ID is the quarantine version being read, so an interrupted replay must finish before that version advances.
    if not warehouse.clean.has_taken(BatchId(_REPLAYS, quarantine.head().number)):
        warehouse.quarantine_new_rejects()
    batch_id = BatchId(_REPLAYS, quarantine.head().number)
    rejected = quarantine.read_as_stored()
    repaired = (
        clean_events(rejected, repair_event_time())
        .drop("reason")
        .withColumn(PROCESSED_AT, instant())
    )
    old_version = warehouse.state.head().number
    affected, count = materialize_counted(
        _count_per_shipment(repaired, "repaired_count")
    )
    if count:
        warehouse.clean.append(repaired, batch_id)
        warehouse.state.merge(repaired, batch_id, only_later=True)
        quarantine.replace(rejected.filter(repair_event_time().isNull()))
    warehouse.refresh_gold(as_of)

    is_later = col(f"new.{EVENT_TIME}") > col(f"old.{EVENT_TIME}")
    action = (
        when(col("old").isNull(), INSERTED).when(is_later, UPDATED).otherwise(IGNORED)
    )
    state_cols = (
        f"new.{name}" for name in ("carrier_id", "status", EVENT_TIME, PROMISED_TIME)
    )
    return _with_old_and_new_state(affected, warehouse.state, old_version).select(
        "shipment_id", "repaired_count", action.alias("merge_action"), *state_cols
    )


def _count_per_shipment(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy("shipment_id").agg(F.count("*").alias(count_col))


def _with_old_and_new_state(
    shipments: DataFrame, state: StateTable, old_version: int
) -> DataFrame:
    """Add each shipment's state as two structs: ``old`` from ``old_version`` and ``new`` from the latest version."""
    keys = shipments.select("shipment_id")
    for name, snapshot in (("old", state.read(old_version)), ("new", state.read())):
        state_values = prefilter_by_keys(snapshot, keys).select(
            "shipment_id", struct(*STATE_VALUES).alias(name)
        )
        shipments = shipments.join(state_values, "shipment_id", "left")
    return shipments


def _status_and_time(prefix: str) -> tuple[Column, Column]:
    return col(f"{prefix}.status").alias(f"{prefix}_status"), col(
        f"{prefix}.{EVENT_TIME}"
    ).alias(f"{prefix}_event_time")
