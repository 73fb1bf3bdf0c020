"""Replay an archived feed into a folder, unchanged and one load at a time.

Used to test restarts, schema changes and resets against real traffic before they happen in production.
The archive is read once. Each load is then published atomically by a rename within scratch space.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, regexp_extract

from lastleg.functions.times import instant
from lastleg.operators.joins import join_lookup
from lastleg.operators.ranges import with_running_totals
from lastleg.session import overridden, get_shuffle_partitions
from lastleg.sources.datasets import build_file_stream_reader
from lastleg.sources.folders import Location, OwnedFolder
from lastleg.sources.scratch import (
    materialize,
    materialize_counted,
    create_scratch_folder,
    split_into_files,
    write_parquet,
)
from lastleg.vocabulary import INGESTED_AT

# Longer files are split into chunks so that no single task writes a large share of the feed.
LINES_PER_CHUNK = 10_000

# Each batch has a fixed overhead, so a backlog is split into about this many batches, within the size bounds below.
# The maximum size bounds the streaming state regardless of the size of the backlog.
BATCHES_PER_BACKLOG = 8
MIN_BATCH_ROWS = 5_000
MAX_BATCH_ROWS = 2_000_000

# A reader may still need the batch just published and the one it is committing (up to two after a failure).
_BATCHES_IN_USE = 3

_LOAD_COLUMN = "_load"


class Replay:
    """Loads staged in scratch space, numbered from 0."""

    def __init__(self, scratch: OwnedFolder):
        self.folder = scratch / "waiting"
        self._numbers = count()

    def deliver(self, target: Location) -> None:
        """Publish the next load under ``target``. An empty load creates no subfolder."""
        load_number = next(self._numbers)
        load_folder = self.folder / f"{_LOAD_COLUMN}={load_number}"
        target.make_folder()
        if load_folder.exists():
            load_folder.publish_as(target / f"load-{load_number}")


def replay_files(lines_df: DataFrame, cutoff: datetime | None = None) -> Replay:
    """Rebuild one JSON Lines file per batch_id from archived lines.

    With a cutoff, files that had started landing by then form the first load and the rest form the second.
    """
    spark = lines_df.sparkSession
    load_number = lit(0)
    if cutoff:
        files_df = materialize(
            lines_df.groupBy("batch_id").agg(
                F.min("landed_at").alias("first_landed_at")
            )
        )
        lines_df = join_lookup(lines_df, files_df, ["batch_id"])
        load_number = (col("first_landed_at") > instant(cutoff)).cast("int")
    replay = Replay(create_scratch_folder(spark, "replay"))
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    (
        lines_df.withColumn(_LOAD_COLUMN, load_number)
        .repartition(get_shuffle_partitions(spark), "batch_id", chunk_id)
        .sortWithinPartitions(_LOAD_COLUMN, "batch_id", "line_no")
        .select(_LOAD_COLUMN, "batch_id", "line_text")
        .write.partitionBy(_LOAD_COLUMN, "batch_id")
        .text(replay.folder.path)
    )
    return replay


def extract_batch_id(source_file: str) -> Column:
    """Extract the batch_id from the path of a file written by :func:`replay_files`."""
    return regexp_extract(source_file, r"/batch_id=(-?\d+)/[^/]*$", 1).cast("bigint")


def replay_loads(rows: DataFrame, cutoffs: Sequence[datetime]) -> Iterator[DataFrame]:
    """Yield a streaming DataFrame once per cutoff, and once more for the remaining rows.

    Before each yield, the rows ingested by that cutoff are added to the source folder. A reader
    that reuses its checkpoint receives every row exactly once, with one batch per load.
    """
    spark = rows.sparkSession
    scratch = create_scratch_folder(spark, "replay")
    replay, feed = Replay(scratch), scratch / "feed"
    load_number = sum(
        ((col(INGESTED_AT) > instant(cutoff)).cast("int") for cutoff in cutoffs), lit(0)
    )
    with split_into_files(
        rows, spark.sparkContext.defaultParallelism * (len(cutoffs) + 1)
    ):
        write_parquet(
            rows.withColumn(_LOAD_COLUMN, load_number),
            replay.folder,
            partition_by=(_LOAD_COLUMN,),
        )
    for _ in range(len(cutoffs) + 1):
        replay.deliver(feed)
        yield build_file_stream_reader(spark, None).schema(rows.schema).parquet(
            feed.path
        )


def rows_per_batch(backlog_rows: int) -> int:
    """Return the batch size for processing a backlog with the given row count."""
    return min(
        MAX_BATCH_ROWS,
        max(MIN_BATCH_ROWS, math.ceil(backlog_rows / BATCHES_PER_BACKLOG)),
    )


@contextmanager
def replay_in_batches(
    rows: DataFrame, batch_rows: int | None, feed: Location
) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
    """Replay rows into ``feed`` in batches of whole loads while the context is open.

    Yields the feed's stream, with the first batch published, and a callback that the reader calls after each batch to
    publish the next. A batch ends with the load that brings it to ``batch_rows`` (default: :func:`rows_per_batch`).
    If the block raises, the files of the latest batches are retained, since the reader's checkpoint may reference them.
    """
    spark = rows.sparkSession
    loads_df, load_count = materialize_counted(rows.groupBy(INGESTED_AT).count())
    if batch_rows is None:
        batch_rows = rows_per_batch(loads_df.agg(F.sum("count")).first()[0] or 0)
    running_totals_df = with_running_totals(
        loads_df, INGESTED_AT, {"so_far": "count"}, load_count
    )
    batches_df = materialize(
        running_totals_df.select(
            INGESTED_AT, expr(f"(so_far - count) div {batch_rows}").alias(_LOAD_COLUMN)
        )
    )
    staging_folder = OwnedFolder(feed, "_waiting")
    # A large batch in a single file would be read by a single task.
    rows_per_file = max(
        MIN_BATCH_ROWS, math.ceil(batch_rows / spark.sparkContext.defaultParallelism)
    )
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        write_parquet(
            join_lookup(rows, batches_df, [INGESTED_AT]),
            staging_folder,
            partition_by=(_LOAD_COLUMN,),
        )
    pending_batches = deque(
        sorted(
            int(name.removeprefix(f"{_LOAD_COLUMN}="))
            for name in staging_folder.names()
        )
    )
    published_folders: deque[OwnedFolder] = deque()

    def publish_next_batch() -> None:
        if pending_batches:
            published_folders.append(OwnedFolder(feed, "batch"))
            (staging_folder / f"{_LOAD_COLUMN}={pending_batches.popleft()}").publish_as(
                published_folders[-1]
            )
        if len(published_folders) > _BATCHES_IN_USE:
            published_folders.popleft().discard()

    publish_next_batch()
    yield build_file_stream_reader(feed.spark, None).schema(rows.schema).parquet(
        feed.path
    ), publish_next_batch
    for folder in (*published_folders, staging_folder):
        folder.discard()
