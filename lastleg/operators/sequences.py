"""Skew-resistant window operations over each key's time-ordered rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task, and a placeholder id can
account for a third of a table. These operators apply windows over progressively larger time slices
(buckets), ending with the full timeline. Each window receives at most two rows per slice of the
previous level, and the smallest slices hold a limited number of distinct microsecond timestamps.
Window size is therefore independent of data volume, even during bursts. Results are exact as long
as each slice length divides the next.

Each level shuffles all rows once or twice. :func:`transform_timelines` avoids that cost for keys with few rows.

All operators require at most one row per key and timestamp, and non-null timestamps.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from lastleg.functions.times import MINUTE, SECOND, period_number
from lastleg.operators.joins import join_lookup, null_safe_join_condition
from lastleg.sources.scratch import materialize_counted

SLICE_LENGTHS = (SECOND // 50, 5 * MINUTE)

# A window over a timeline of up to this many rows costs no more than one over a full slice.
MAX_UNSLICED_ROWS = 20_000

_SLICE_COLUMNS = ("_slice", "_settled_in")


def transform_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Sequence[int]], DataFrame],
) -> DataFrame:
    """Apply ``transform``, a chain of these operators taking a DataFrame and slice lengths, to each key's timeline.

    Only hot keys are sliced. All other rows are shuffled once, by key, for the whole chain. The input is scanned up to
    three times, so it should be read from storage.
    """
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_length"))
    hot_keys, hot_key_count = materialize_counted(
        key_counts.filter(col("_length") > MAX_UNSLICED_ROWS).select(*keys)
    )
    if not hot_key_count:
        return transform(rows.repartition(*keys), ())
    # Broadcast the hot keys: there is at most one per MAX_UNSLICED_ROWS rows, and a shuffle join would send each to one task.
    regular_df, skewed_df = (
        rows.join(
            broadcast(hot_keys), null_safe_join_condition(rows, hot_keys, keys), how
        )
        for how in ("left_anti", "left_semi")
    )
    return transform(regular_df.repartition(*keys), ()).unionByName(
        transform(skewed_df, SLICE_LENGTHS)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    slices: Sequence[int] = SLICE_LENGTHS,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row."""
    row_struct = struct(*columns)
    ordered_window = Window.partitionBy(*keys, *_SLICE_COLUMNS).orderBy(time)
    linked_df = rows.withColumns({"previous": lit(None), "_next_time": lit(None)})
    is_resolved = col("previous").isNotNull() & col("_next_time").isNotNull()
    lag_lead_columns = {
        "previous": coalesce("previous", lag(row_struct).over(ordered_window)),
        "_next_time": coalesce("_next_time", lead(time).over(ordered_window)),
    }
    for level in range(len(slices) + 1):
        linked_df = linked_df.withColumns(
            _slice_partition_columns(time, slices, level, is_resolved)
        ).withColumns(lag_lead_columns)
    return linked_df.drop("_next_time", *_SLICE_COLUMNS)


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    slices: Sequence[int] = SLICE_LENGTHS,
) -> DataFrame:
    """Run-length encode each key's timeline by collapsing consecutive rows with the same value.

    Returns the keys, the value, ``run_start``, ``run_end`` (the next run's start, null for the last
    run) and ``run_length`` in rows.
    """
    runs_df = rows.select(*keys, value, col(time).alias("run_start")).withColumns(
        {"run_end": lit(None), "run_length": lit(1), "_follows": lit(False)}
    )
    ordered_window = Window.partitionBy(*keys, *_SLICE_COLUMNS).orderBy("run_start")
    is_resolved = col("_follows") & col("run_end").isNotNull()
    has_previous = lag("run_start").over(ordered_window).isNotNull()
    boundary_columns = {
        "_starts_run": col("_follows")
        | ~col(value).eqNullSafe(lag(value).over(ordered_window)),
        "_follows": col("_follows") | has_previous,
        "run_end": coalesce("run_end", lead("run_start").over(ordered_window)),
    }
    for level in range(len(slices) + 1):
        runs_df = (
            runs_df.withColumns(
                _slice_partition_columns("run_start", slices, level, is_resolved)
            )
            .withColumns(boundary_columns)
            .withColumn("_run", count_if("_starts_run").over(ordered_window))
            .groupBy(*keys, *_SLICE_COLUMNS, "_run", value)
            .agg(
                F.min("run_start").alias("run_start"),
                max_by("run_end", "run_start").alias("run_end"),
                F.sum("run_length").alias("run_length"),
                every("_follows").alias("_follows"),
            )
        )
    return runs_df.drop("_run", "_follows", *_SLICE_COLUMNS)


def max_so_far(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    wanted: Column,
    slices: Sequence[int] = SLICE_LENGTHS,
) -> DataFrame:
    """Return rows matching ``wanted``, with ``value`` replaced by the key's maximum at or before each row's time.

    On a union of lookup rows and fact rows, this performs an as-of join without generating row pairs.
    """
    return _with_running_aggregate(
        rows, keys, time, value, wanted, slices, backward=False
    )


def min_from_now(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    wanted: Column,
    slices: Sequence[int] = SLICE_LENGTHS,
) -> DataFrame:
    """Return rows matching ``wanted``, with ``value`` replaced by the key's minimum at or after each row's time."""
    return _with_running_aggregate(
        rows, keys, time, value, wanted, slices, backward=True
    )


def max_before(
    rows: DataFrame, time: str, value: str, slice_length: int = SLICE_LENGTHS[-1]
) -> DataFrame:
    """Replace ``value`` with its maximum over all strictly earlier rows, treating the input as a single timeline."""

    def preceding_max(column: str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    sliced_df = rows.withColumn("_slice", period_number(time, slice_length))
    slice_max_df = sliced_df.groupBy("_slice").agg(F.max(value).alias("_carried"))
    prefix_max_df = slice_max_df.withColumn(
        "_carried", preceding_max("_carried", Window.orderBy("_slice"))
    )
    local_max_df = sliced_df.withColumn(
        value, preceding_max(value, Window.partitionBy("_slice").orderBy(time))
    )
    return (
        join_lookup(local_max_df, prefix_max_df, ["_slice"])
        .withColumn(value, greatest(value, "_carried"))
        .select(*rows.columns)
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    wanted: Column,
    slices: Sequence[int],
    backward: bool,
) -> DataFrame:
    sort_order, aggregate, combine = (
        (desc(time), F.min, least) if backward else (asc(time), F.max, greatest)
    )
    slice_window = Window.partitionBy(*keys, *_SLICE_COLUMNS)
    ordered_window = slice_window.orderBy(sort_order)
    prefix_aggregate = aggregate(value).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    row_level = col("_level")

    # Up-sweep: each slice's last row carries the slice aggregate to the next level and records its prefix aggregate there.
    upsweep_df = rows.withColumns(
        {"_wanted": wanted, "_needed": wanted, "_level": lit(0)}
    )
    for level in range(len(slices) + 1):
        is_active = row_level == level
        prefix_column = f"_before_{level}"
        level_columns = {
            prefix_column: when(is_active, prefix_aggregate),
            "_needed": F.max("_needed").over(ordered_window),
            "_level": row_level
            + (is_active & lead(time).over(ordered_window).isNull()).cast("int"),
        }
        upsweep_df = upsweep_df.withColumns(
            _slice_partition_columns(time, slices, level, ~is_active)
        ).withColumns(level_columns)
        upsweep_df = upsweep_df.withColumn(value, combine(value, prefix_column)).filter(
            col("_wanted") | (row_level > 0)
        )

    # Down-sweep: propagate that prefix aggregate to the other rows of the slice.
    downsweep_df = upsweep_df.filter("_needed")
    for level in reversed(range(len(slices))):
        combined_prefix = combine(
            f"_before_{level}", aggregate(f"_before_{level + 1}").over(slice_window)
        )
        downsweep_df = downsweep_df.withColumns(
            _slice_partition_columns(time, slices, level, row_level < level)
        )
        downsweep_df = downsweep_df.withColumn(f"_before_{level}", combined_prefix)
    return (
        downsweep_df.withColumn(value, combine(value, "_before_0"))
        .filter("_wanted")
        .select(*rows.columns)
    )


def _slice_partition_columns(
    time: str, slices: Sequence[int], level: int, is_resolved: Column
) -> dict[str, Column]:
    """Return the window partition columns for a level. Resolved rows stay partitioned by the smallest slice."""
    return {
        "_slice": period_number(time, slices[level]) if level < len(slices) else lit(0),
        "_settled_in": (
            when(is_resolved, period_number(time, slices[0])) if slices else lit(0)
        ),
    }
