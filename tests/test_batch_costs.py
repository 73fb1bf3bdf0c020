"""Small micro-batches read only a fraction of a stream's stored data, regardless of history size."""

from collections.abc import Callable

import pytest
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    lit,
    md5,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from lastleg.plans import get_all_jobs
from lastleg.session import overridden
from lastleg.vocabulary import INGESTED_AT
from tests.samples import event, write_dataset

NUM_SHIPMENTS = 400_000
NUM_DAYS = 400


def measure_bytes_read(spark, action: Callable[[], object]) -> int:
    """Return the bytes `action` reads from the local file system. Disables vectored reads, which are not counted."""
    statistics = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    bytes_before = statistics.getLong("bytesRead")
    with overridden(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return statistics.getLong("bytesRead") - bytes_before


@pytest.fixture(scope="module")
def history(spark):
    """Synthetic shipments spanning over a year, each with a dispatch and a failed delivery one hour later."""
    shipment_index = floor(col("id") / 2)
    is_attempt = col("id") % 2 == 1
    event_seconds = (
        1_704_067_200
        - pmod(xxhash64(shipment_index), lit(NUM_DAYS * 86_400))
        + 3600 * (col("id") % 2)
    )

    def format_epoch(seconds):
        return date_format(timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss.S")

    columns = {
        **{
            name: lit(value)
            for name, value in event(region="North", _source_file="feed.json").items()
        },
        "shipment_id": md5(shipment_index.cast("string")),
        "destination_city": (shipment_index % 200).cast("string"),
        "status": when(is_attempt, "failed_delivery").otherwise("out_for_delivery"),
        "event_timestamp": format_epoch(event_seconds),
        "estimated_delivery_ts": format_epoch(event_seconds + 86_400),
        "weight_kg": lit(1.5).cast("float"),
        INGESTED_AT: timestamp_seconds(event_seconds - event_seconds % 3600),
    }
    return spark.range(2 * NUM_SHIPMENTS).withColumns(columns).drop("id")


@pytest.mark.parametrize(
    "job",
    [
        "current_state_stream",
        "sla_breach_stream",
        "dispatch_outcome_stream",
        "delivery_rounds_stream",
    ],
)
def test_small_batch_reads_fraction_of_stored_bytes(spark, tmp_path, history, job):
    data_dir = write_dataset(tmp_path / "data", {"stored_state": []})
    history.write.parquet(f"{data_dir}/shipment_events.parquet")
    # Each seek fills a 64 KB buffer, so lookups have a fixed per-file overhead that is negligible on full-size files.
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        get_all_jobs()[job](spark, data_dir, str(tmp_path / "output"))

    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "output").rglob("*.parquet")
    )
    existing_id = history.first().shipment_id
    new_events = [
        event(existing_id, "delivered", 1.001),
        event(existing_id, "out_for_delivery", -2400),
    ]
    write_dataset(tmp_path / "data", {"shipment_events": new_events})
    assert (
        0
        < measure_bytes_read(
            spark,
            lambda: get_all_jobs()[job](spark, data_dir, str(tmp_path / "output")),
        )
        < 0.2 * stored_bytes
    )
