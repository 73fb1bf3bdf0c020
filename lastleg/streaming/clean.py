"""Silver layer: clean raw events and optionally deduplicate them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct

from lastleg.analytics.cleaning import EVENT_KEY, clean_events
from lastleg.analytics.lateness import LATENESS_MINUTES
from lastleg.functions.times import plus_hours
from lastleg.session import get_shuffle_partitions
from lastleg.sources.folders import Location
from lastleg.sources.replay import replay_in_batches
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.runner import consume, run_available_batches
from lastleg.vocabulary import EVENT_TIME, PROCESSED_AT

# The watermark starts at the Unix epoch. Shift event times past it so that no event in the first batch is late.
_WATERMARK_OFFSET_HOURS = 2000 * 366 * 24

# Every batch commits every state partition, so cap them at one per core, or at this many if there are fewer cores.
_STATE_PARTITIONS = 12

_BOUNDED_STATE_SETTINGS = {
    # The state holds a full batch of events, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Evicted events would otherwise remain in 64 MB of memory per partition, and on disk for 100 batches.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # With a single stateful operator, the watermark applies from the next batch instead of the one after.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def stream_clean_events(raw_df: DataFrame, table: Table, checkpoint: Location) -> None:
    """Append every valid event from a raw stream to a table, including late events and duplicates."""
    run_available_batches(_clean_with_processed_at(raw_df), checkpoint, table.append)


def stream_deduplicated_events(
    raw_df: DataFrame,
    table: Table,
    checkpoint: Location,
    lateness_minutes: int = LATENESS_MINUTES,
    refill: Callable[[], object] | None = None,
) -> None:
    """Deduplicate and append valid events, keeping state only for those within the allowed lateness.

    Bounded state has a trade-off: a row more than ``lateness_minutes`` behind the maximum event time
    of earlier batches is dropped, even if it is not a duplicate. Each batch evicts state behind the
    watermark set by the previous one. A final no-data batch does the last eviction once ``refill``,
    which is called after each batch, adds no more data to the stream.

    This uses an aggregation because ``dropDuplicates`` would shuffle every duplicate of an event to
    one task. An event is new if its first and last occurrences were processed in the same batch.
    """
    aggregated_df = (
        _clean_with_processed_at(raw_df)
        .select(*EVENT_KEY, PROCESSED_AT, struct("*").alias("event"))
        .withColumn(EVENT_TIME, plus_hours(EVENT_TIME, _WATERMARK_OFFSET_HOURS))
        # Spark also drops rows exactly at the watermark, so add 1 ms to keep rows exactly at the lateness limit.
        .withWatermark(EVENT_TIME, f"{lateness_minutes} minutes 1 millisecond")
        .groupBy(*EVENT_KEY)
        .agg(
            first("event").alias("event"),
            (F.min(PROCESSED_AT) == F.max(PROCESSED_AT)).alias("is_new"),
        )
    )

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.has_taken(batch_id):
            consume(batch_df)
        table.append(batch_df, batch_id)

    spark = raw_df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(_STATE_PARTITIONS, spark.sparkContext.defaultParallelism),
    )
    settings = {
        **_BOUNDED_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    run_available_batches(
        aggregated_df.filter("is_new").select("event.*"),
        checkpoint,
        append_batch,
        "update",
        settings,
        refill,
    )


def stream_backlog(
    raw_df: DataFrame, table: Table, folder: Location, batch_rows: int | None = None
) -> None:
    """Like :func:`stream_deduplicated_events`, for a stream whose files contain many loads in any order.

    New rows are replayed in ingestion order in batches of whole loads, each with at most ``batch_rows`` rows
    excluding its last load. By default the batch size scales with the backlog, up to a fixed maximum. A single query
    processes all batches, so the state is loaded once. Progress through ``raw_df`` is checkpointed in ``arrivals``,
    and the deduplication state in ``progress``.
    """

    def replay_backlog(backlog_df: DataFrame, _: BatchId) -> None:
        # Replaying rows after a failure is safe: those already processed are dropped as duplicates or as late data.
        with replay_in_batches(backlog_df, batch_rows, folder / "feed") as (
            stream_df,
            publish_next_batch,
        ):
            stream_deduplicated_events(
                stream_df, table, folder / "progress", refill=publish_next_batch
            )

    run_available_batches(raw_df, folder / "arrivals", replay_backlog)


def _clean_with_processed_at(raw_df: DataFrame) -> DataFrame:
    return clean_events(raw_df).withColumn(PROCESSED_AT, current_timestamp())
