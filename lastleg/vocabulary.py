"""Statuses, column names and table schemas shared by all layers."""

from pyspark.sql.types import (
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Statuses reported by carriers, in shipment lifecycle order.
CREATED = "CREATED"
PICKED_UP = "PICKED_UP"
IN_TRANSIT = "IN_TRANSIT"
OUT_FOR_DELIVERY = "OUT_FOR_DELIVERY"
DELIVERED = "DELIVERED"
FAILED_DELIVERY = "FAILED_DELIVERY"
KNOWN_STATUSES = (
    CREATED,
    PICKED_UP,
    IN_TRANSIT,
    OUT_FOR_DELIVERY,
    DELIVERED,
    FAILED_DELIVERY,
)
UNKNOWN = "UNKNOWN"

EVENT_TIME = "event_timestamp_parsed"
PROMISED_TIME = "estimated_delivery_ts_parsed"

# Lineage columns added by the pipeline layers.
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
RESCUED_LINE = "_rescued_line"
PROCESSED_AT = "_processed_at"
LAST_UPDATED = "_last_updated"

# Raw event fields, as sent by carriers.
EVENT_FIELDS = (
    "event_id",
    "shipment_id",
    "carrier_id",
    "status",
    "event_timestamp",
    "origin_city",
    "destination_city",
    "service_level",
    "estimated_delivery_ts",
    "weight_kg",
    "customer_id",
    "region",
)

# Initial bronze schema. Schema evolution adds other columns, including region, once a file contains them.
BRONZE_SCHEMA = StructType(
    [
        *(
            StructField(name, FloatType() if name == "weight_kg" else StringType())
            for name in EVENT_FIELDS[:-1]
        ),
        StructField(SOURCE_FILE, StringType()),
        StructField(INGESTED_AT, TimestampType()),
    ]
)

# Initial schema of the clean table. Parsed timestamps replace the two raw timestamp strings.
RAW_TIMESTAMP_COLUMNS = ("event_timestamp", "estimated_delivery_ts")
CLEAN_SCHEMA = StructType(
    [
        *(
            column
            for column in BRONZE_SCHEMA
            if column.name not in RAW_TIMESTAMP_COLUMNS
        ),
        *(
            StructField(name, TimestampType())
            for name in (EVENT_TIME, PROMISED_TIME, PROCESSED_AT)
        ),
    ]
)

# Fixed schema of the current-state table.
STATE_SCHEMA = StructType(
    [
        StructField("shipment_id", StringType()),
        StructField("carrier_id", StringType()),
        StructField("status", StringType()),
        StructField("service_level", StringType()),
        StructField("origin_city", StringType()),
        StructField("destination_city", StringType()),
        StructField(EVENT_TIME, TimestampType()),
        StructField(PROMISED_TIME, TimestampType()),
        StructField("weight_kg", FloatType()),
        StructField("customer_id", StringType()),
        StructField(LAST_UPDATED, TimestampType()),
    ]
)

# State columns copied from the source event, with and without the primary key.
STATE_COLUMNS = tuple(name for name in STATE_SCHEMA.names if name != LAST_UPDATED)
STATE_VALUES = STATE_COLUMNS[1:]
