"""Readers for the input tables in a dataset folder. Each is a Parquet file or folder named ``<name>.parquet``."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lastleg.session import overridden
from lastleg.sources.folders import Location

# Approximate input size per micro-batch when processing a backlog, so a failure reprocesses only one batch.
BATCH_BYTES = 256 * 2**30


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an input table with the given schema, defaulting to the merged schema of all its files."""
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    # All timestamps are UTC, even in files that do not mark them as such.
    with overridden(spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}):
        return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Like :func:`read_input`, but stream the table in place. New files are picked up in later micro-batches."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    reader = build_file_stream_reader(spark, BATCH_BYTES).option(
        "recursiveFileLookup", False
    )
    # The file stream source accepts only folders and globs, so match a single file with a glob.
    path = f"{data_dir}/{{{name}}}.parquet" if location.is_file() else location.path
    return reader.schema(schema or read_input(spark, data_dir, name).schema).parquet(
        path
    )


def build_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Build a recursive stream reader that reads each file once, in a single batch unless ``batch_bytes`` is set."""
    # By default Spark silently skips a new file whose modification time is a week behind the others.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def read_checkpointed_files(checkpoint: Location) -> DataFrame:
    """Return the ``path`` of every file recorded in a file stream's checkpoint."""
    source_log = checkpoint / "sources/0"
    return (
        checkpoint.spark.read.schema("path string")
        .json([source_log.path] if source_log.exists() else [])
        .dropna()
    )


def small_text_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small text files."""
    settings = {
        # List files with one task per core instead of one per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Opening a file is cheap compared to parsing it, so balance tasks by bytes rather than file count.
        "spark.sql.files.openCostInBytes": "128KB",
    }
    return overridden(spark, settings)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
