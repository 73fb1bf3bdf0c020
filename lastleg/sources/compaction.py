"""File statistics and small-file compaction for tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lastleg.operators.clustering import cluster
from lastleg.sources.keyed_tables import KeyedTable
from lastleg.sources.tables import Part, Table, Version

TARGET_FILE_BYTES = 128 * 2**20

# Small tables are still split into this many files for parallelism, subject to a minimum file size.
# The minimum is lower for clustered tables, because data skipping needs multiple files to be effective.
MIN_FILES = 16
MIN_FILE_BYTES = 16 * 2**20
MIN_CLUSTERED_FILE_BYTES = 64 * 2**10

# Number of appends since the last compaction that triggers the next one.
APPENDS_PER_COMPACTION = 100


def get_file_statistics(
    table: Table, columns: Sequence[str] = (), version: int | None = None
) -> DataFrame:
    """Return one row per data file: path, size_bytes, row_count, and ``min_``/``max_`` values for ``columns``."""
    snapshot = table.version(version)
    min_exprs = [F.min(column).alias(f"min_{column}") for column in columns]
    max_exprs = [F.max(column).alias(f"max_{column}") for column in columns]
    return (
        table.scan(snapshot.parts, snapshot.schema)
        .groupBy(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_size").alias("size_bytes"),
        )
        .agg(count("*").alias("row_count"), *min_exprs, *max_exprs)
    )


def get_table_detail(table: Table, version: int | None = None) -> DataFrame:
    """Return a single row with the total row_count, num_files and size_bytes of a version's data files."""
    return get_file_statistics(table, version=version).agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        count("*").alias("num_files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
    )


def compact(
    table: Table,
    cluster_by: Sequence[str] = (),
    target_file_bytes: int | None = None,
    full: bool = False,
) -> Version:
    """Rewrite small files into files near the target size, optionally clustered, and commit a new version.

    Unless ``full`` is set, parts that already have large enough files and the requested clustering are
    skipped, so the cost of routine compaction scales with new data rather than table size. A keyed table
    with pending changes is always fully rewritten.
    """
    head, cluster_by = table.head(), list(cluster_by)
    usage_by_folder = {
        part.folder: (table.folder / part.folder).usage() for part in head.parts
    }
    target_bytes = target_file_bytes or _default_file_bytes(
        sum(usage.size_bytes for usage in usage_by_folder.values()), cluster_by
    )

    def is_optimized(part: Part) -> bool:
        num_files, size_bytes = usage_by_folder[part.folder]
        return 2 * size_bytes >= num_files * target_bytes and (
            not cluster_by or part.clustered_by == cluster_by
        )

    rewrite_all = full or (isinstance(table, KeyedTable) and len(head.parts) > 1)
    retained_parts = (
        [] if rewrite_all else [part for part in head.parts if is_optimized(part)]
    )
    parts_to_rewrite = [part for part in head.parts if part not in retained_parts]
    already_compacted = (
        len(parts_to_rewrite) == 1 and parts_to_rewrite[0].clustered_by == cluster_by
    )
    if not parts_to_rewrite or (already_compacted and not full):
        return head

    df = table.read_parts(parts_to_rewrite, head.schema)
    num_files = max(
        1,
        math.ceil(
            sum(usage_by_folder[part.folder].size_bytes for part in parts_to_rewrite)
            / target_bytes
        ),
    )
    row_count = sum(part.rows for part in parts_to_rewrite)
    compacted_df = (
        cluster(df, cluster_by, num_files, row_count)
        if cluster_by
        else df.coalesce(num_files)
    )
    new_part = table.write_part(compacted_df)._replace(clustered_by=cluster_by)
    metrics = {"rows_written": new_part.rows, "parts_replaced": len(parts_to_rewrite)}
    return table.commit(
        head, "compact", [*retained_parts, new_part], head.schema, metrics=metrics
    )


def compact_when_due(table: Table, cluster_by: Sequence[str] = ()) -> None:
    """Compact the table if it has reached the append threshold. Long-running writers call this after each append."""
    if (
        sum(part.clustered_by is None for part in table.head().parts)
        >= APPENDS_PER_COMPACTION
    ):
        compact(table, cluster_by)


def _default_file_bytes(table_bytes: int, cluster_by: Sequence[str]) -> int:
    min_bytes = MIN_CLUSTERED_FILE_BYTES if cluster_by else MIN_FILE_BYTES
    return min(TARGET_FILE_BYTES, max(min_bytes, math.ceil(table_bytes / MIN_FILES)))
