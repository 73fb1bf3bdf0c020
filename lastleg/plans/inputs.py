"""Input table readers and default reporting timestamps for jobs.

The data folder is either a dataset of plain Parquet tables or a warehouse. For a dataset, clean events
and the current state are derived on the fly. For a warehouse, they are read from stored tables.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lastleg.analytics.cleaning import clean_events, with_region
from lastleg.analytics.state import get_latest_per_shipment
from lastleg.functions.precedence import LAST_STATE_COLUMN, get_state_columns
from lastleg.sources.datasets import BATCH_BYTES, read_input, stream_input
from lastleg.sources.folders import Location
from lastleg.vocabulary import BRONZE_SCHEMA, STATE_SCHEMA
from lastleg.warehouse import Warehouse

# Fixed default timestamps keep job results reproducible. Each can be overridden by a job parameter.
REPORT_CLOCK = datetime(2024, 1, 30, 12, tzinfo=UTC)
CUTOFF = datetime(2024, 1, 15, 9, tzinfo=UTC)
TRAINING_END = datetime(2024, 1, 22, tzinfo=UTC)

# Explicit schemas avoid reading every file's footer, and columns missing from older files are read as null.
_EVENTS_SCHEMA = StructType([*BRONZE_SCHEMA, StructField("region", StringType())])
_LINES_SCHEMA = "batch_id bigint, line_no bigint, landed_at timestamp, line_text string"
_BOOKINGS_SCHEMA = "booking_id bigint, shipment_id string, service_level string, destination_city string, created_at timestamp"
_DISPUTES_SCHEMA = "dispute_id bigint, shipment_id string, disputed_at timestamp"


def read_raw_events(
    spark: SparkSession, data_dir: str, whole: bool = False
) -> DataFrame:
    """Read all raw ingested rows from the bronze table. Set ``whole`` to include columns added by schema evolution."""
    if warehouse := find_warehouse(spark, data_dir):
        return with_region(warehouse.bronze.read())
    return with_region(
        read_input(
            spark, data_dir, "shipment_events", None if whole else _EVENTS_SCHEMA
        )
    )


def read_raw_event_stream(
    spark: SparkSession, data_dir: str, checkpoint: Location, whole: bool = False
) -> DataFrame:
    """Read the bronze table as a stream for the consumer that uses ``checkpoint``."""
    if warehouse := find_warehouse(spark, data_dir):
        return with_region(warehouse.bronze.read_stream(checkpoint, BATCH_BYTES))
    return with_region(
        stream_input(
            spark, data_dir, "shipment_events", None if whole else _EVENTS_SCHEMA
        )
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean events."""
    if warehouse := find_warehouse(spark, data_dir):
        return with_region(warehouse.clean.read())
    return clean_events(read_raw_events(spark, data_dir))


def read_event_stream(
    spark: SparkSession, data_dir: str, job_folder: Location
) -> DataFrame:
    """Read the clean events as a stream for the job checkpointed in the ``progress`` subfolder of ``job_folder``."""
    checkpoint = job_folder / "progress"
    if warehouse := find_warehouse(spark, data_dir):
        return with_region(warehouse.clean.read_stream(checkpoint, BATCH_BYTES))
    return clean_events(read_raw_event_stream(spark, data_dir, checkpoint))


def current_state(
    spark: SparkSession, data_dir: str, last_column: str = LAST_STATE_COLUMN
) -> DataFrame:
    """Return each shipment's latest event, with the state columns up to and including ``last_column``."""
    if warehouse := find_warehouse(spark, data_dir):
        return warehouse.state.read().select(
            "shipment_id", *get_state_columns(last_column)
        )
    return get_latest_per_shipment(read_events(spark, data_dir), last_column)


def stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state table written by a previous load, used as the starting point for merges."""
    if warehouse := find_warehouse(spark, data_dir):
        return warehouse.state.read()
    return read_input(spark, data_dir, "stored_state", STATE_SCHEMA)


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landed files, with one row per line. Each batch_id identifies a file."""
    return read_input(spark, data_dir, "landing_lines", _LINES_SCHEMA)


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bookings, which describe shipments at creation, before any scan."""
    return read_input(spark, data_dir, "shipment_bookings", _BOOKINGS_SCHEMA)


def read_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disputes, each of which requests a point-in-time lookup of a shipment."""
    return read_input(spark, data_dir, "shipment_disputes", _DISPUTES_SCHEMA)


def find_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    """Return the warehouse at ``data_dir``, or None if the folder is not a warehouse."""
    folder = Location(spark, data_dir)
    return Warehouse(folder) if Warehouse.exists(folder) else None
