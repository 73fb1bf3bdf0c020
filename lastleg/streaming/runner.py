"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lastleg.session import overridden
from lastleg.sources.folders import Location
from lastleg.sources.tables import BatchId

BatchHandler = Callable[[DataFrame, BatchId], object]


def run_available_batches(
    stream: DataFrame,
    checkpoint: Location,
    handler: BatchHandler,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
    after_batch: Callable[[], object] | None = None,
) -> None:
    """Pass all data that arrived since the last run to ``handler`` in micro-batches, then return.

    After a failure, Spark replays the unfinished batch with the same :class:`BatchId`, so tables that
    already committed it can skip it. If ``handler`` raises, the query stops and the error is re-raised.

    ``after_batch`` is called after each batch. Data it adds to the source becomes the next batch of the same run.
    """
    writer_id = _get_writer_id(checkpoint)
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        try:
            handler(batch_df, BatchId(writer_id, batch_number))
            if after_batch:
                after_batch()
        except Exception as error:
            errors.append(error)
            raise

    trigger = {"processingTime": "0 seconds"} if after_batch else {"availableNow": True}
    stream_writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with overridden(stream.sparkSession, settings or {}):
        query = stream_writer.start(checkpointLocation=checkpoint.path)
    try:
        if after_batch:
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    f"the stream at {checkpoint} was stopped before it had caught up"
                )
        else:
            query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]


def consume(df: DataFrame) -> None:
    """Evaluate a batch and discard its rows. Stateful streams require this even for skipped batches."""
    df.write.format("noop").mode("append").save()


def _get_writer_id(checkpoint: Location) -> str:
    """Get or create a writer ID scoped to the checkpoint, since a new checkpoint restarts batch numbering."""
    id_file = checkpoint / "writer"
    if not id_file.exists():
        id_file.create_text(uuid4().hex)
    return id_file.read_text()
