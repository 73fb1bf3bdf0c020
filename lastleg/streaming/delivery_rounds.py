"""Delivery rounds: last-mile scans sessionized by carrier and city using an inactivity gap.

Spark's session windows require a watermark, or else retain and emit every session in each batch. This
module accepts arbitrarily late scans, and each batch writes only the rounds that it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from lastleg.functions.statuses import has_status
from lastleg.functions.times import MINUTE
from lastleg.operators.joins import build_time_range_filter
from lastleg.operators.sessions import merge_sessions, build_partial_sessions
from lastleg.sources.folders import Location
from lastleg.sources.keyed_tables import DELETED, KeyedTable
from lastleg.sources.scratch import cached
from lastleg.sources.tables import BatchId
from lastleg.streaming.runner import run_available_batches
from lastleg.vocabulary import DELIVERED, EVENT_TIME, FAILED_DELIVERY, OUT_FOR_DELIVERY

SESSION_GAP_MINUTES = 30

_AREA_COLUMNS = ["carrier_id", "destination_city"]
_SPAN_COLUMNS = ("round_start", "round_end")
_KEY_COLUMNS = [*_AREA_COLUMNS, "round_start"]
_COUNT_COLUMNS = ["event_count", "delivered_count"]


def stream_delivery_rounds(
    events_df: DataFrame, folder: Location, gap_minutes: int = SESSION_GAP_MINUTES
) -> KeyedTable:
    """Maintain a table with one row per delivery round. A late scan may extend a round or merge two."""
    gap = gap_minutes * MINUTE
    scans_df = (
        events_df.filter(has_status(OUT_FOR_DELIVERY, DELIVERED, FAILED_DELIVERY))
        .select(*_AREA_COLUMNS, EVENT_TIME, has_status(DELIVERED).alias("delivered"))
        .dropna(subset=_AREA_COLUMNS)
    )
    table = KeyedTable(
        folder / "rounds",
        _pieces(scans_df, gap).schema,
        _KEY_COLUMNS,
        order="round_start",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        partial_sessions_df = _pieces(batch_df, gap)
        # A partial session spans at most one gap and merges only with rounds within one more. round_end never decreases.
        candidate_lookup = table.rows_for(
            partial_sessions_df,
            _AREA_COLUMNS,
            lambda: build_time_range_filter(
                partial_sessions_df, "round_start", 2 * gap, _SPAN_COLUMNS
            ),
        )
        with candidate_lookup as candidates_df, cached(candidates_df) as stored_df:
            merged_df = merge_sessions(
                stored_df.unionByName(partial_sessions_df),
                _AREA_COLUMNS,
                _SPAN_COLUMNS,
                gap,
                _COUNT_COLUMNS,
            )
            table.upsert(_diff_rounds(stored_df, merged_df), batch_id)

    run_available_batches(scans_df, folder / "progress", upsert_batch)
    return table


def _pieces(scans_df: DataFrame, gap: int) -> DataFrame:
    aggregations = dict(
        zip(_COUNT_COLUMNS, (count("*"), count_if("delivered")), strict=True)
    )
    return build_partial_sessions(
        scans_df, _AREA_COLUMNS, EVENT_TIME, _SPAN_COLUMNS, gap, aggregations
    )


def _diff_rounds(stored_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return rounds that are new or gained scans, plus tombstones for those merged into another round."""
    previous_df = stored_df.select(
        *_KEY_COLUMNS, struct("event_count", "round_end").alias("stored")
    )
    return (
        merged_df.join(previous_df, _KEY_COLUMNS, "full")
        .filter(~col("event_count").eqNullSafe(col("stored.event_count")))
        .withColumns(
            {
                DELETED: col("event_count").isNull(),
                "round_end": coalesce("round_end", "stored.round_end"),
            }
        )
        .drop("stored")
    )
