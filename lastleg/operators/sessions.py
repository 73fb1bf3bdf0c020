"""Sessionization: group each key's activity into sessions separated by an inactivity gap."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lastleg.functions.times import micros_between, period_number


def build_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    span_columns: tuple[str, str],
    gap_micros: int,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate rows into one partial session per key and time bucket of ``gap_micros``.

    Rows in the same bucket always share a session, so a plain aggregation can reduce the data volume.
    ``span_columns`` names the output columns for each partial session's first and last timestamp.
    """
    start, end = span_columns
    return (
        df.groupBy(*keys, period_number(time_column, gap_micros).alias("_period"))
        .agg(
            F.min(time_column).alias(start),
            F.max(time_column).alias(end),
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        .drop("_period")
    )


def merge_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    span_columns: tuple[str, str],
    gap_micros: int,
    count_columns: Sequence[str],
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_micros`` apart, summing their counts.

    The output is also valid input, so stored sessions can be merged with new partial sessions. A key
    has about one partial session per ``gap_micros``, regardless of the number of source rows.
    """
    start, end = span_columns
    ordered_window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_after_pause", micros_between(previous_max_end, start) > gap_micros
        )
        .withColumn("_session", count_if("_after_pause").over(ordered_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in count_columns)
        )
        .drop("_session")
    )
