"""Data skipping analysis: how many files a lookup must read, based on per-file min/max statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lastleg.functions.times import plus_hours
from lastleg.operators.ranges import with_running_totals
from lastleg.sources.scratch import materialize_counted
from lastleg.vocabulary import EVENT_TIME

# Recommend clustering when the average lookup reads more than this fraction of a layout's files.
MAX_SCANNED_FILE_RATIO = 0.5


def count_files_per_lookup(
    layouts: Mapping[str, DataFrame], disputes: DataFrame, window_hours: int = 1
) -> DataFrame:
    """Count the files that dispute lookups cannot skip, per layout and lookup type.

    ``layouts`` maps each stage to its file statistics. Each dispute produces one lookup by shipment and one for
    the ``window_hours`` before the dispute time. A sweep line avoids joining lookups to files: lookups and file
    bounds are sorted together, and running totals count the file ranges that cover each point.
    """
    boundary_types = [
        f"{boundary}_{stage}" for stage in layouts for boundary in ("begun", "ended")
    ]
    point_dfs = [
        _build_sweep_points(disputes, col("shipment_id"), col("disputed_at"), "lookups")
    ]
    for stage, file_stats in layouts.items():
        end_time = plus_hours(f"max_{EVENT_TIME}", window_hours)
        point_dfs.append(
            _build_sweep_points(
                file_stats,
                col("min_shipment_id"),
                col(f"min_{EVENT_TIME}"),
                f"begun_{stage}",
            )
        )
        point_dfs.append(
            _build_sweep_points(
                file_stats, col("max_shipment_id"), end_time, f"ended_{stage}"
            )
        )
    points, point_count = materialize_counted(
        reduce(DataFrame.unionByName, point_dfs)
        .groupBy("point")
        .agg(
            *(
                count_if(col("mark") == point_type).alias(point_type)
                for point_type in ("lookups", *boundary_types)
            )
        )
    )

    def summarize_stage(stage: str) -> Column:
        files_read = (
            col(f"all_begun_{stage}")
            - col(f"all_ended_{stage}")
            + col(f"ended_{stage}")
        )
        return struct(
            lit(stage).alias("stage"),
            F.sum("lookups").alias("lookup_count"),
            F.sum(f"begun_{stage}").alias("num_files"),
            try_divide(F.sum(files_read * col("lookups")), F.sum("lookups")).alias(
                "mean_files_read"
            ),
            F.max(when(col("lookups") > 0, files_read)).alias("max_files_read"),
        )

    return (
        with_running_totals(
            points,
            "point",
            {f"all_{boundary}": boundary for boundary in boundary_types},
            point_count,
        )
        .groupBy("point.lookup_by")
        .agg(array(*map(summarize_stage, layouts)).alias("stages"))
        .select("lookup_by", inline("stages"))
        .withColumn("share_read", try_divide("mean_files_read", "num_files"))
        .withColumn(
            "should_cluster",
            (col("mean_files_read") > 1) & (col("share_read") > MAX_SCANNED_FILE_RATIO),
        )
    )


def _build_sweep_points(
    df: DataFrame, shipment_id: Column, timestamp: Column, point_type: str
) -> DataFrame:
    """Emit a sweep point on the shipment axis and one on the time axis for each row. The axes sort separately."""

    def build_point(axis: str, id_value: Column, time_value: Column) -> Column:
        return struct(
            lit(axis).alias("lookup_by"),
            id_value.alias("shipment_id"),
            time_value.alias("time"),
        )

    points = array(
        when(shipment_id.isNotNull(), build_point("shipment", shipment_id, lit(None))),
        when(timestamp.isNotNull(), build_point("time", lit(None), timestamp)),
    )
    return df.select(
        explode(points).alias("point"), lit(point_type).alias("mark")
    ).filter(col("point").isNotNull())
