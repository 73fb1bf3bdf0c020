"""Column expressions for shipment event statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, upper, when

from lastleg.vocabulary import (
    DELIVERED,
    EVENT_TIME,
    FAILED_DELIVERY,
    KNOWN_STATUSES,
    UNKNOWN,
)


def normalize_status(raw_status: Column) -> Column:
    """Trim and uppercase a carrier's status, mapping unrecognized values to UNKNOWN."""
    normalized = upper(trim(raw_status))
    return when(normalized.isin(*KNOWN_STATUSES), normalized).otherwise(UNKNOWN)


def has_status(*statuses: str) -> Column:
    """Return whether the row's status is one of ``statuses``."""
    return col("status").isin(*statuses)


def is_outcome(status: str = "status") -> Column:
    """Return whether the given status column indicates a successful or failed delivery attempt."""
    return col(status).isin(DELIVERED, FAILED_DELIVERY)


def is_active(status: str = "status") -> Column:
    """Return whether the given status column indicates a shipment in progress. UNKNOWN counts as active."""
    return ~is_outcome(status)


def first_time_of(status: str) -> Column:
    """Aggregate to the earliest event time with the given status."""
    return F.min(when(has_status(status), col(EVENT_TIME)))
