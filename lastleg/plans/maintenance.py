"""Jobs that compact and cluster tables, and measure the improvement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_seconds

from lastleg.analytics.cleaning import CLEAN_COLUMNS
from lastleg.analytics.file_skipping import count_files_per_lookup
from lastleg.functions.times import week_start
from lastleg.plans import inputs
from lastleg.session import get_shuffle_partitions
from lastleg.sources import compaction
from lastleg.sources.scratch import materialize, create_scratch_folder, split_into_files
from lastleg.sources.tables import Table
from lastleg.vocabulary import INGESTED_AT
from lastleg.warehouse import CLEAN_CLUSTERING, STATE_CLUSTERING

# Files per shuffle partition in a fragmented table, and the minimum total file count.
FRAGMENTS_PER_PARTITION = 4
MIN_FRAGMENTS = 32


def table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from weekly appends, and report file metrics before and after compaction."""
    events = inputs.read_events(spark, data_dir)
    table = Table(create_scratch_folder(spark, "clean-events"), events.schema)
    table.append_series(events, unix_seconds(week_start(INGESTED_AT)))
    detail_before = compaction.get_table_detail(table).select(
        lit("before").alias("stage"), "*"
    )
    compaction.compact(table)
    return detail_before.union(
        compaction.get_table_detail(table).select(lit("after"), "*")
    )


def compact_clean_events(
    spark: SparkSession, data_dir: str, target_file_bytes: int | None = None
) -> DataFrame:
    """Compact a fragmented clean table, clustering by shipment and event time, and return its contents."""
    table = _build_fragmented_events_table(spark, data_dir)
    compaction.compact(table, CLEAN_CLUSTERING, target_file_bytes)
    return table.read().select(*CLEAN_COLUMNS)


def cluster_current_state(
    spark: SparkSession, data_dir: str, target_file_bytes: int | None = None
) -> DataFrame:
    """Compact a fragmented state table, clustering by shipment and status, and return its contents."""
    table = Table(create_scratch_folder(spark, "fragments"))
    table.append(
        inputs.current_state(spark, data_dir).repartition(
            _fragment_count(spark), "shipment_id"
        )
    )
    compaction.compact(table, STATE_CLUSTERING, target_file_bytes)
    return table.read()


def file_skipping_report(
    spark: SparkSession, data_dir: str, target_file_bytes: int | None = None
) -> DataFrame:
    """Count the files scanned for dispute lookups by shipment and by time, before and after clustering.

    For a warehouse, "before" describes the clean table's actual files. Only a copy is clustered.
    """
    table = _build_fragmented_events_table(spark, data_dir)
    warehouse = inputs.find_warehouse(spark, data_dir)
    stats_before = compaction.get_file_statistics(
        warehouse.clean if warehouse else table, CLEAN_CLUSTERING
    )
    compaction.compact(table, CLEAN_CLUSTERING, target_file_bytes)
    stats_after = compaction.get_file_statistics(table, CLEAN_CLUSTERING)
    layouts = {"before": materialize(stats_before), "after": materialize(stats_after)}
    return count_files_per_lookup(layouts, inputs.read_disputes(spark, data_dir))


def _build_fragmented_events_table(spark: SparkSession, data_dir: str) -> Table:
    """Write the clean events as many small files in bronze table order, simulating frequent loads."""
    table = Table(create_scratch_folder(spark, "fragments"))
    with split_into_files(
        inputs.read_raw_events(spark, data_dir), _fragment_count(spark)
    ):
        table.append(inputs.read_events(spark, data_dir))
    return table


def _fragment_count(spark: SparkSession) -> int:
    return max(MIN_FRAGMENTS, FRAGMENTS_PER_PARTITION * get_shuffle_partitions(spark))
