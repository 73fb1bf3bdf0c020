"""Bronze layer: ingest each JSON Lines file in the landing folder exactly once."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastleg.functions.json_lines import is_blank
from lastleg.functions.times import instant
from lastleg.sources.datasets import (
    BATCH_BYTES,
    build_file_stream_reader,
    small_text_file_settings,
)
from lastleg.sources.event_schema import SchemaStore, parse_lines
from lastleg.sources.folders import Location
from lastleg.sources.tables import BatchId, Table
from lastleg.streaming.runner import run_available_batches
from lastleg.vocabulary import INGESTED_AT, SOURCE_FILE


def ingest_files(
    landing: Location,
    schema_store: SchemaStore,
    bronze: Table,
    checkpoint: Location,
    batch_bytes: int | None = BATCH_BYTES,
) -> datetime:
    """Append a row for every non-blank line of the new files, and return this run's ``_ingested_at``.

    The files are streamed as text, and each batch evolves the stored schema before it is parsed. As
    a result, new fields need no restart, no file is parsed with an outdated schema, and ingested
    files are never reread.
    """
    started_at = datetime.now(UTC)

    def ingest_batch(new_lines: DataFrame, batch_id: BatchId) -> None:
        events = parse_lines(new_lines, schema_store.widen(new_lines))
        bronze.append(events.withColumn(INGESTED_AT, instant(started_at)), batch_id)

    landing.make_folder()
    with small_text_file_settings(landing.spark):
        lines = (
            build_file_stream_reader(landing.spark, batch_bytes)
            .text(landing.path, lineSep="\n")
            .select(
                col("value").alias("line_text"),
                col("_metadata.file_path").alias(SOURCE_FILE),
            )
            .filter(~is_blank(col("line_text")))
        )
        run_available_batches(lines, checkpoint, ingest_batch)
    return started_at
