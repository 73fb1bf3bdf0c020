"""Test data builders. All IDs, cities and malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lastleg.analytics.cleaning import clean_events
from lastleg.vocabulary import EVENT_FIELDS, KNOWN_STATUSES, STATE_SCHEMA

START = datetime(2024, 1, 1)
NOON = datetime(2024, 1, 30, 12)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TYPES = {
    "weight_kg": pa.float32(),
    **dict.fromkeys(["batch_id", "line_no", "booking_id", "dispute_id"], pa.int64()),
    **dict.fromkeys(
        ["_ingested_at", "landed_at", "created_at", "disputed_at", "_last_updated"],
        _TIMESTAMP_TYPE,
    ),
    **dict.fromkeys(
        ["event_timestamp_parsed", "estimated_delivery_ts_parsed"], _TIMESTAMP_TYPE
    ),
}
_SHIPMENT_ATTRIBUTES = [
    "customer_id",
    "service_level",
    "origin_city",
    "destination_city",
    "weight_kg",
]
_COLUMNS = {
    "shipment_events": [*EVENT_FIELDS, "_source_file", "_ingested_at"],
    "landing_lines": ["batch_id", "line_no", "landed_at", "line_text"],
    "stored_state": STATE_SCHEMA.names,
    "shipment_bookings": [
        "booking_id",
        "shipment_id",
        *_SHIPMENT_ATTRIBUTES,
        "created_at",
    ],
    "shipment_disputes": ["dispute_id", "shipment_id", "disputed_at", "remark"],
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of 2024."""
    return START + timedelta(hours=hours)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="microseconds")


def event(
    shipment_id: str | None = "s1",
    status: str | None = "created",
    hours: float = 0,
    **fields,
) -> dict:
    """Build a raw carrier event. Estimated delivery defaults to two days after ``START``."""
    return {
        "event_id": uuid4().hex,
        "shipment_id": shipment_id,
        "carrier_id": "swift",
        "status": status,
        "event_timestamp": format_timestamp(at(hours)),
        "origin_city": "Ash",
        "destination_city": "Birch",
        "service_level": "standard",
        "estimated_delivery_ts": format_timestamp(at(48)),
        "weight_kg": 1.5,
        "customer_id": "c1",
        **fields,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Events get default lineage values."""
    lineage = {"_source_file": "feed.json", "_ingested_at": START}
    schema = pa.schema(
        [(column, _TYPES.get(column, pa.string())) for column in _COLUMNS[table_name]]
    )
    return pa.Table.from_pylist([{**lineage, **row} for row in rows], schema)


def make_raw_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table("shipment_events", events))


def clean(spark: SparkSession, events: list[dict]) -> DataFrame:
    return clean_events(make_raw_df(spark, events))


def write_dataset(path: Path, tables: dict[str, list[dict]]) -> str:
    """Append rows to a dataset directory, writing one new Parquet file per table."""
    for name, rows in tables.items():
        (path / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            path / f"{name}.parquet" / f"{uuid4().hex}.parquet",
        )
    return str(path)


def write_landing_file(path: Path, *lines: dict | str) -> Path:
    """Write a new JSON Lines file to a landing directory."""
    path.mkdir(exist_ok=True)
    file_path = path / f"{uuid4().hex}.json"
    file_path.write_text(
        "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ),
        encoding="utf-8",
    )
    return file_path


def as_utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=UTC)


def make_edge_case_events(seed: int = 1, count: int = 1500) -> list[dict]:
    """Generate events with low-cardinality fields so that ties, boundary values and missing values are frequent."""
    rng = random.Random(seed)
    choice = rng.choice
    # The last two cities sort differently by code point than by UTF-16 code unit.
    cities = [
        "Ash",
        "ash",
        "Ash ",
        "Birch",
        "Cedar",
        "Élm",
        "Élm",
        "",
        None,
        "～",
        "\U0001f4e6",
    ]
    statuses = [
        *KNOWN_STATUSES,
        *(status.lower() for status in KNOWN_STATUSES),
        " Delivered ",
        "\tdelivered",
        "",
        None,
    ]
    invalid_timestamps = [
        None,
        "",
        "pending",
        "2024-02-30T00:00:00.0",
        "2024-01-05T10:00:00",
        "2024-01-05T10:00:00.1Z",
    ]
    time_offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, 0.000001, 60, 1800, 1800.000001)
    ]
    delivery_offset_seconds = [
        -18,
        -17.5,
        -17,
        0,
        3617.9,
        3618,
        14410,
        14417.9,
        14418,
        90000,
    ]

    events = []
    while len(events) < count:
        shipment_no = rng.randrange(130)
        is_hot_key = rng.random() < 1 / 3
        day = at(24 * (rng.randrange(29) if is_hot_key else shipment_no % 30))
        event_time = (
            day + timedelta(hours=choice([0, 9, 12, 12, 21])) + choice(time_offsets)
        )
        if is_hot_key and rng.random() < 0.5:
            event_time = at(345) + timedelta(seconds=rng.randrange(-900, 900, 10))
        if rng.random() < 0.01:
            event_time = choice(
                [datetime(2001, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 5)]
            )
        estimated_delivery = day + timedelta(
            hours=choice([12, 36]), seconds=choice(delivery_offset_seconds)
        )
        ingested_at = day + timedelta(hours=choice([8, 9, 12, 12, 24, 170]))
        row = {
            "event_id": choice([f"e{rng.randrange(600)}"] * 30 + ["", None]),
            "shipment_id": (
                "00000000-000"
                if is_hot_key
                else choice([f"s{shipment_no}"] * 30 + [f"S{shipment_no}", "", None])
            ),
            "carrier_id": choice(
                ["swift", "swift", "SWIFT", "slow", f"local{shipment_no % 7}", None]
            ),
            "status": choice(statuses),
            "event_timestamp": choice(
                [format_timestamp(event_time)] * 90 + invalid_timestamps
            ),
            "origin_city": choice(cities),
            "destination_city": choice(cities),
            "service_level": choice(["express", "standard", "Express", None]),
            "estimated_delivery_ts": choice(
                [format_timestamp(estimated_delivery)] * 20 + invalid_timestamps
            ),
            "weight_kg": choice([0.5, 2.25, -1.0, 30000.0, float("nan"), None]),
            "customer_id": choice(["c1", "c2", f"c{shipment_no}", "", None]),
            "region": choice(["North", "north", "South", None]),
            "_source_file": f"/landing/{rng.randrange(25)}.json",
            "_ingested_at": ingested_at,
        }
        events.append(row)
        duplicate_overrides = [
            {},
            {"_ingested_at": ingested_at + timedelta(days=8)},
            {"status": choice(statuses)},
            {"weight_kg": None},
        ]
        events.extend(
            {**row, **choice(duplicate_overrides)}
            for _ in range(choice([0, 0, 0, 1, 2]))
        )
    return events


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all five input tables from :func:`make_edge_case_events`."""
    rng = random.Random(2)
    choice = rng.choice
    events = make_edge_case_events()
    parsed_events = [
        {**row, "time": datetime.fromisoformat(row["event_timestamp"])}
        for row in events
        if len(row["event_timestamp"] or "") == 26
    ]
    latest_by_shipment = {
        row["shipment_id"] or "gone": row
        for row in sorted(parsed_events, key=lambda row: row["time"])
    }

    def sample_nearby_timestamp(row: dict) -> datetime | None:
        return choice(
            [
                None,
                row["_ingested_at"],
                *(row["time"] + timedelta(hours=hours) for hours in (-30, 0, 0, 5)),
            ]
        )

    return {
        "shipment_events": events,
        "landing_lines": _make_edge_case_lines(rng),
        "stored_state": [
            {
                **row,
                "shipment_id": shipment_id,
                "status": choice(["CREATED", "CREATED", "DELIVERED", None]),
                "event_timestamp_parsed": sample_nearby_timestamp(row),
                "estimated_delivery_ts_parsed": sample_nearby_timestamp(row),
                "_last_updated": START,
            }
            for shipment_id, row in latest_by_shipment.items()
            if rng.random() < 0.6
        ],
        "shipment_bookings": [
            {
                **row,
                "booking_id": booking_id,
                "created_at": sample_nearby_timestamp(row),
                **choice([{}, {}, {"shipment_id": f"b{booking_id}"}]),
            }
            for booking_id, row in enumerate(
                [
                    *rng.sample(parsed_events, 150),
                    *list(latest_by_shipment.values())[::3],
                ]
            )
        ],
        "shipment_disputes": [
            {
                "dispute_id": dispute_id,
                "shipment_id": choice([row["shipment_id"]] * 9 + ["nobody"]),
                "disputed_at": sample_nearby_timestamp(row),
            }
            for dispute_id, row in enumerate(rng.sample(parsed_events, 300))
        ],
    }


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    malformed_lines = [
        "",
        " \t",
        "timeout",
        '{"event_id": "cut',
        '[{"event_id": "e"}]',
        "null",
        "{}",
        '{"a": 1} {"a": 2}',
    ]
    schema_drift_overrides = [
        {},
        {"event_id": 7000000000001},
        {"weight_kg": "2.5"},
        {"weight_kg": 3},
        {"attempt": 1, "sealed": True, "remark": None},
        {"depot": 4, "temperature": 2},
        {"depot": "D4", "temperature": 2.0},
        {"parcel": {"size": [1, 2]}, "tags": ["a"], "huge": 2**63},
        {"Status": "shouting", "a.b": 'quote": "inside', "_ingested_at": "never"},
    ]
    lines = []
    for i, row in enumerate(make_edge_case_events(seed=3, count=500)):
        batch = i % 9
        fields = {
            name: row[name]
            for name in EVENT_FIELDS
            if row[name] == row[name] and rng.random() > 0.03
        }
        if batch < 4:
            fields.pop("region", None)
        fields.update(rng.choice(schema_drift_overrides[: 4 if batch < 4 else None]))
        text = (
            rng.choice(malformed_lines)
            if rng.random() < 0.1
            else json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        )
        landed_at = at(345 + 24 * (batch - 3) + rng.choice([0, 0, 5]))
        lines.append(
            {
                "batch_id": batch - 1,
                "line_no": i // 9 + 1,
                "landed_at": landed_at,
                "line_text": text,
            }
        )
    return [
        *lines,
        {"batch_id": 99, "line_no": 1, "landed_at": at(0), "line_text": " "},
    ]
