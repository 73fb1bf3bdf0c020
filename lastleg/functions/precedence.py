"""The canonical ordering used to select a shipment's latest event.

The event with the greatest event time is selected. Ties are broken by earliest ingestion time, then
greatest event id, then greatest state values in table column order, with nulls lowest. This is a
total order, so results do not depend on partitioning, batch boundaries or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from lastleg.vocabulary import EVENT_TIME, INGESTED_AT, STATE_VALUES

LAST_STATE_COLUMN = STATE_VALUES[-1]


def get_state_columns(last_column: str = LAST_STATE_COLUMN) -> list[str]:
    """Return the state column names up to and including ``last_column``. The event time is always included."""
    selected_columns = {
        EVENT_TIME,
        *STATE_VALUES[: STATE_VALUES.index(last_column) + 1],
    }
    return [name for name in STATE_VALUES if name in selected_columns]


def sortable_event(last_column: str = LAST_STATE_COLUMN) -> Column:
    """Return the event as a struct that sorts by precedence, with the latest event greatest.

    The struct holds the columns from :func:`get_state_columns` up to ``last_column``. Later columns
    could only break ties between events that match on these, so they need not be read or shuffled.
    """
    value_columns = (
        name for name in get_state_columns(last_column) if name != EVENT_TIME
    )
    return struct(
        EVENT_TIME,
        (-unix_micros(INGESTED_AT)).alias("seniority"),
        "event_id",
        *value_columns
    )


def latest_event(last_column: str = LAST_STATE_COLUMN) -> Column:
    """Aggregate to the latest :func:`sortable_event`. Each task shuffles at most one event per group."""
    return F.max(sortable_event(last_column))
