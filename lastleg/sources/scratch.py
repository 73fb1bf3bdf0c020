"""Working space for one application, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lastleg.session import overridden
from lastleg.sources.folders import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARQUET_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoids a sort in tasks that write to only one or two partition folders.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Location(spark, f"file:{Path(tempfile.gettempdir()).as_posix()}")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Return a new, empty folder that is deleted when the application exits."""
    folder = OwnedFolder(get_shared_folder(spark), f"lastleg-{label}")
    folder.discard_on_exit()
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the job's output folder, falling back to a scratch folder if no path is given."""
    return Location(spark, path) if path else create_scratch_folder(spark, "job")


def write_parquet(
    rows: DataFrame, folder: Location, partition_by: tuple[str, ...] = ()
) -> int:
    """Write rows into a folder that does not exist yet, and count them on the way."""
    observation = Observation()
    with overridden(rows.sparkSession, _PARQUET_SETTINGS):
        observed_df = rows.observe(observation, count("*").alias("rows"))
        observed_df.write.options(**_NO_SUCCESS_FILE).partitionBy(
            *partition_by
        ).parquet(folder.path)
    return observation.get["rows"]


def split_into_files(rows: DataFrame, num_files: int) -> AbstractContextManager[None]:
    """Temporarily cap records per file to split rows into about ``num_files`` or more, in order and with no shuffle."""
    return overridden(
        rows.sparkSession,
        {"spark.sql.files.maxRecordsPerFile": str(rows.count() // num_files + 1)},
    )


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return _materialize_to(create_scratch_folder(rows.sparkSession, "step"), rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back, so they are computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives Spark an accurate
    size to compare against the broadcast threshold.
    """
    return materialize_counted(rows)[0]


class IterativeMaterializer:
    """Materializes successive steps, deleting each once the next step (its only reader) is written."""

    def __init__(self):
        self._last: OwnedFolder | None = None

    def step(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize the next step and return its DataFrame and row count."""
        folder = create_scratch_folder(rows.sparkSession, "step")
        result = _materialize_to(folder, rows)
        if self._last:
            self._last.discard()
        self._last = folder
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on the executors while the context is open. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to(folder: Location, rows: DataFrame) -> tuple[DataFrame, int]:
    row_count = write_parquet(rows, folder / "rows")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows"),
        row_count,
    )
