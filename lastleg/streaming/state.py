"""Silver layer: merge batches of clean events into the current-state table."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lastleg.analytics.state import IGNORED, INSERTED, UPDATED
from lastleg.functions.precedence import latest_event, sortable_event
from lastleg.functions.times import from_micros, instant, week_start
from lastleg.operators.joins import prefilter_by_keys
from lastleg.sources.folders import Journal, Location
from lastleg.sources.keyed_tables import DELETED, KeyedTable, UpsertMetadata
from lastleg.sources.scratch import cached
from lastleg.sources.tables import BatchId
from lastleg.streaming.runner import run_available_batches
from lastleg.vocabulary import (
    EVENT_TIME,
    INGESTED_AT,
    LAST_UPDATED,
    STATE_SCHEMA,
    STATE_VALUES,
)

# Identify a row's source event. Hidden from readers; they make tie-breaking independent of batch boundaries.
_LINEAGE_FIELDS = (
    StructField("event_id", StringType()),
    StructField(INGESTED_AT, TimestampType()),
)
_STORED_SCHEMA = StructType([*STATE_SCHEMA, *_LINEAGE_FIELDS])

_ACTIONS = (INSERTED, UPDATED, IGNORED)
_METRIC_NAMES = ("event_count", *(f"{action}_count" for action in _ACTIONS))
_WEEKLY_WRITER = "weekly-loads"


class HistoryChangedError(ValueError):
    """Raised when weeks already merged into a state table have gained or lost events."""


class StateTable(KeyedTable):
    """One row per shipment, taken from its latest event. Use ``replace`` to import an existing state."""

    def __init__(self, folder: Location):
        super().__init__(folder, _STORED_SCHEMA, ["shipment_id"])

    def read(self, version: int | None = None) -> DataFrame:
        return super().read(version).select(*STATE_SCHEMA.names)

    def merge(
        self,
        events: DataFrame,
        batch_id: BatchId | None = None,
        only_later: bool = False,
    ) -> None:
        """Upsert clean events in one commit, skipping empty input. Merging the same events again changes no rows.

        With ``only_later``, the stored row is always kept when event times are equal.
        """
        if self.head().includes(batch_id) or events.isEmpty():
            return
        candidates = _select_merge_candidates(events)
        observation = Observation()

        def get_metrics() -> dict[str, int]:
            counts = observation.get
            return {**counts, "row_count": self._row_count() + counts["inserted_count"]}

        with self.rows_for(candidates) as current:
            if only_later:
                current = current.withColumn(INGESTED_AT, lit(None).cast("timestamp"))
            classified = _with_merge_action(candidates, current).observe(
                observation, *_metric_aggs()
            )
            self.upsert(_filter_changed_rows(classified), batch_id, get_metrics)

    def rederive(self, shipments: DataFrame, events: DataFrame) -> None:
        """Reset ``shipments`` to their latest row in ``events``, even if older, and delete those with no events."""
        stored = col("stored")
        candidate = col("offered")
        with self.rows_for(shipments) as current:
            existing = current.select(
                "shipment_id", sortable_event().alias("stored"), LAST_UPDATED
            )
            candidates = shipments.join(
                _select_merge_candidates(prefilter_by_keys(events, shipments)),
                "shipment_id",
                "left",
            )
            changed = candidates.join(existing, "shipment_id", "left").filter(
                ~stored.eqNullSafe(candidate)
            )
            # Preserve the last-updated timestamp if the row is only re-sourced from a duplicate of its event.
            values_unchanged = stored.dropFields(
                "seniority", "event_id"
            ) == candidate.dropFields("seniority", "event_id")
            last_updated = when(values_unchanged, col(LAST_UPDATED)).otherwise(
                instant()
            )
            self.upsert(
                changed.select(
                    "shipment_id",
                    *_candidate_columns(last_updated),
                    candidate.isNull().alias(DELETED),
                )
            )

    def merge_weekly(self, events: DataFrame) -> None:
        """Backfill clean events with one commit per ingestion week, timestamped with that week's last load.

        This produces the same versions as calling :meth:`merge` once per week. However, each week's
        candidate is compared with the shipment's earlier candidates in a single pass, so neither the
        history nor the state is reread for every week.

        Later calls add only new weeks. If the event counts of already merged weeks have changed, this raises
        :class:`HistoryChangedError` and commits nothing.
        """
        events = events.withColumn("week", unix_seconds(week_start(INGESTED_AT)))
        if (last_merged_week := self.head().progress.get(_WEEKLY_WRITER)) is not None:
            committed_counts = (
                self.history().select("metrics.week", "metrics.event_count").dropna()
            )
            if set(committed_counts.collect()) != set(
                events.filter(col("week") <= last_merged_week)
                .groupBy("week")
                .count()
                .collect()
            ):
                raise HistoryChangedError(
                    f"the events of weeks that {self.folder} has taken have changed"
                )
            events = events.filter(col("week") > last_merged_week)
        candidates = _select_merge_candidates(events, "week")
        prior_weeks = (
            Window.partitionBy("shipment_id")
            .orderBy("week")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_candidate = F.max("offered").over(prior_weeks)
        with self.rows_for(candidates) as current, cached(
            _with_merge_action(candidates, current, prior_candidate)
        ) as classified:
            weekly_stats = classified.groupBy("week").agg(
                unix_micros(F.max("last_load")).alias("last_load"), *_metric_aggs()
            )
            metadata_by_week, row_count = {}, self._row_count()
            for stats in sorted(weekly_stats.collect()):
                row_count += stats.inserted_count
                metrics = {
                    **{name: stats[name] for name in ("week", *_METRIC_NAMES)},
                    "row_count": row_count,
                }
                metadata_by_week[stats.week] = UpsertMetadata(
                    BatchId(_WEEKLY_WRITER, stats.week),
                    metrics,
                    from_micros(stats.last_load),
                )
            self.upsert_series(
                _filter_changed_rows(classified, "week"), "week", metadata_by_week
            )

    def merge_history(self) -> DataFrame:
        """Return one row per merge with its event count, shipment counts by action, and resulting row count."""
        merges = self.history().filter(col("metrics.event_count").isNotNull())
        return merges.select(
            "version",
            "committed_at",
            *(f"metrics.{name}" for name in (*_METRIC_NAMES, "row_count")),
        )

    def _row_count(self) -> int:
        head = self.head()
        if "row_count" in head.metrics:
            return head.metrics["row_count"]
        return head.stored_rows if len(head.parts) <= 1 else self.read().count()


def build_weekly_history(events: DataFrame, folder: Location) -> StateTable:
    """Build a state table with exactly one version per ingestion week, resuming an earlier build if possible.

    Versions are immutable, so if events arrive for an already committed week, regardless of their load time,
    the history is rebuilt as a new edition. The previous edition is retained for existing readers.
    """
    editions = Journal(folder / "editions")
    edition_number = editions.newest_number()
    try:
        (table := StateTable(folder / f"edition-{edition_number}")).merge_weekly(events)
    except HistoryChangedError as error:
        editions.write(edition_number + 1, {"reason": str(error)})
        (table := StateTable(folder / f"edition-{edition_number + 1}")).merge_weekly(
            events
        )
    return table


def stream_current_state(
    events: DataFrame, state: StateTable, checkpoint: Location
) -> None:
    """Merge a stream of clean events into the state table, with one commit per batch."""
    run_available_batches(events, checkpoint, state.merge)


def _select_merge_candidates(events: DataFrame, *group_columns: str) -> DataFrame:
    """Select the latest event per shipment and ``group_columns`` as the merge candidate."""
    return events.groupBy("shipment_id", *group_columns).agg(
        latest_event().alias("offered"),
        count("*").alias("event_count"),
        F.max(INGESTED_AT).alias("last_load"),
    )


def _with_merge_action(
    candidates: DataFrame, current: DataFrame, prior_candidate: Column | None = None
) -> DataFrame:
    """Convert candidates to state rows, deriving each ``action`` from the stored row and prior candidates."""
    stored = col("stored")
    candidate = col("offered")
    is_new = stored.isNull()
    # A row without lineage is replaced only by a strictly later event, and never if its event time is null.
    should_upsert = (
        is_new
        | (candidate[EVENT_TIME] > stored[EVENT_TIME])
        | (stored["seniority"].isNotNull() & (candidate > stored))
    )
    if prior_candidate is not None:
        is_first = prior_candidate.isNull()
        is_new = is_new & is_first
        should_upsert = should_upsert & (is_first | (candidate > prior_candidate))
    return candidates.join(
        current.select("shipment_id", sortable_event().alias("stored")),
        "shipment_id",
        "left",
    ).select(
        *(name for name in candidates.columns if name != "offered"),
        *_candidate_columns(instant()),
        when(is_new, INSERTED)
        .when(should_upsert, UPDATED)
        .otherwise(IGNORED)
        .alias("action"),
    )


def _candidate_columns(last_updated: Column) -> list[Column]:
    values = (col(f"offered.{name}") for name in (*STATE_VALUES, "event_id"))
    return [
        *values,
        timestamp_micros(-col("offered.seniority")).alias(INGESTED_AT),
        last_updated.alias(LAST_UPDATED),
    ]


def _filter_changed_rows(classified: DataFrame, *extra_columns: str) -> DataFrame:
    return classified.filter(col("action") != IGNORED).select(
        *_STORED_SCHEMA.names, *extra_columns
    )


def _metric_aggs() -> list[Column]:
    counts = (
        count_if(col("action") == action).alias(f"{action}_count")
        for action in _ACTIONS
    )
    return [F.sum("event_count").alias("event_count"), *counts]
