"""Tables with one row per key, where an upsert writes only the rows that change.

The first part is the base, and each later part holds the changes of one commit. Reading joins
them. Only when the changes have grown large are they folded into a new base, so what a batch
writes follows its own size and not the table's. Files are sorted, so that what it reads does too.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    desc_nulls_last,
    lit,
    row_number,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from lastleg.operators.joins import (
    MAX_FILTER_KEYS,
    prefilter_by_keys,
    null_safe_join_condition,
)
from lastleg.sources.folders import Location
from lastleg.sources.scratch import cached
from lastleg.sources.tables import BatchId, Part, Table, Version, merge_schemas

# An upserted row in which this optional column is true removes its key.
DELETED = "_deleted"
_CHANGED_IN = "_changed_in"
_METADATA_FIELDS = (
    StructField(DELETED, BooleanType()),
    StructField(_CHANGED_IN, LongType()),
)

# More parts of changes than this are combined into one.
MAX_CHANGE_PARTS = 24

# Changes are folded into the base once they are this many, and at least half as many as its rows.
MIN_ROWS_TO_FOLD = 1_000_000

# Filtering by a batch's keys pays only for a table of at least this size.
MIN_ROWS_TO_NARROW = 100_000

# Up to this many keys are handed to the Parquet reader, which then skips the pages without them.
MAX_PUSHDOWN_KEYS = 5_000


class UpsertMetadata(NamedTuple):
    """What the history says about one upsert."""

    batch: BatchId | None
    metrics: Mapping[str, int]
    committed_at: datetime | None = None


class KeyedTable(Table):
    """A versioned table with at most one row per key. Null is a key value like any other.

    Upserted rows are stored in the ``order`` of the column by which batches look them up, by default the first key.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        order: str | None = None,
    ):
        super().__init__(folder, schema, order or keys[0])
        self.keys = tuple(keys)

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """The base rows that no change overrides, and the newest changes. Filters reach the base's files."""
        base = self._live(self._with_bookkeeping(parts[:1], schema))
        if len(parts) <= 1:
            return base
        changes = self._with_bookkeeping(parts[1:], schema)
        untouched = base.join(
            changes, null_safe_join_condition(base, changes, self.keys), "left_anti"
        )
        return untouched.unionByName(
            self._live(self._newest(changes) if len(parts) > 2 else changes)
        )

    @contextmanager
    def rows_for(
        self,
        news: DataFrame,
        keys: Sequence[str] | None = None,
        within: Callable[[], Column] | None = None,
    ) -> Iterator[DataFrame]:
        """The current rows that agree with ``news`` in some or all key columns, and possibly others.

        A large table is filtered where it is scanned, so that a small batch reads and shuffles little of it. The news
        are then needed again, and stay cached for the length of the block. ``within`` may give a further condition for
        the scan, which must hold for every later row of a key once it holds for one.
        """
        head, keys = self.head(), keys or self.keys
        rows = self._with_bookkeeping(
            head.parts, merge_schemas(head.schema, self._empty.schema)
        )

        def current(rows: DataFrame) -> DataFrame:
            return self._live(self._newest(rows) if len(head.parts) > 1 else rows)

        if head.stored_rows < MIN_ROWS_TO_NARROW:
            yield current(rows if head.stored_rows else rows.limit(0))
            return
        with cached(news):
            if within:
                rows = rows.filter(within())
            if self.order in keys:
                rows = rows.filter(_build_pushdown_filter(news.select(self.order)))
            # Counting the keys takes a job, which pays only where a useless filter would be tried on very many rows.
            distinct = approx_count_distinct(xxhash64(*keys))
            key_count = (
                news.agg(distinct).first()[0]
                if head.stored_rows > MAX_FILTER_KEYS
                else None
            )
            yield current(prefilter_by_keys(rows, news.select(*keys), key_count))

    def remove(self, unwanted: DataFrame) -> Version:
        raise TypeError(
            f"removing a change could bring an older row back; upsert with {DELETED}"
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> Version:
        raise TypeError("appending could repeat a key; use upsert")

    def append_series(self, rows: DataFrame, load: Column) -> Version:
        raise TypeError("appending could repeat a key; use upsert_series")

    def upsert(
        self,
        changes: DataFrame,
        batch: BatchId | None = None,
        metrics: Callable[[], Mapping[str, int]] = dict,
    ) -> Version:
        """Insert or overwrite rows, given at most once per key. A batch that the table has is skipped.

        ``metrics`` is called once the changes are written, and its figures go into the history.
        """
        head = self.head()
        if head.includes(batch):
            return head
        schema = merge_schemas(head.schema, changes.drop(DELETED).schema)
        written = self._write_sorted(
            changes.withColumn(_CHANGED_IN, lit(head.number + 1).cast("long"))
        )
        return self._commit_changes(
            head, written, schema, UpsertMetadata(batch, metrics())
        )

    def upsert_series(
        self, changes: DataFrame, by: str, loads: Mapping[int, UpsertMetadata]
    ) -> Version:
        """Commit several upserts in order, from a single write. Column ``by`` says which load a row is in."""
        head = self.head()
        if not loads:
            return head
        schema = merge_schemas(head.schema, changes.drop(DELETED, by).schema)
        number = head.number + array_position(lit(list(loads)), col(by))
        written = self.write_parts(
            changes.withColumn(_CHANGED_IN, number).drop(by), col(_CHANGED_IN)
        )
        for load in loads.values():
            head = self._commit_changes(
                head, written.get(head.number + 1), schema, load
            )
        return head

    def _commit_changes(
        self,
        head: Version,
        written: Part | None,
        schema: StructType,
        load: UpsertMetadata,
    ) -> Version:
        count = written.rows if written else 0
        parts = self._tidied([*head.parts, written], schema) if count else head.parts
        if written and written not in parts:
            self._written.pop(written.folder).discard()
        metrics = {"rows_written": count, **load.metrics}
        return self.commit(
            head, "upsert", parts, schema, load.batch, metrics, load.committed_at
        )

    def _tidied(self, parts: Sequence[Part], schema: StructType) -> Sequence[Part]:
        base, *changes = parts
        if sum(part.rows for part in changes) >= max(MIN_ROWS_TO_FOLD, base.rows / 2):
            return [self._write_sorted(self.read_parts(parts, schema))]
        if len(changes) > MAX_CHANGE_PARTS:
            return [
                base,
                self._write_sorted(
                    self._newest(self._with_bookkeeping(changes, schema))
                ),
            ]
        return parts

    def _detach(self, kept: range) -> None:
        """Give the oldest kept version a base of its own, without the rows that it and earlier ones have overwritten.

        Records of versions never change, so the expiry's record says which parts the new base stands for.
        """
        oldest, *later = map(self._load, kept)
        folders = [part.folder for part in oldest.parts]
        others = (
            version.parts
            for version in later
            if version.parts[: len(folders)] != oldest.parts
        )
        if len(folders) < 2 or any(
            part.folder in folders for parts in others for part in parts
        ):
            return
        base = self._write_sorted(self.read_parts(oldest.parts, oldest.schema))
        in_use = [
            each
            for each in self._last_expiry().get("bases", [])
            if each["through"] >= kept.start
        ]
        self._record_expiry(
            bases=[
                *in_use,
                {"base": base._asdict(), "stands_for": folders, "through": kept[-1]},
            ]
        )

    def _load(self, number: int) -> Version:
        version = super()._load(number)
        for each in (
            self._last_expiry().get("bases", []) if len(version.parts) > 1 else ()
        ):
            count = len(each["stands_for"])
            if [part.folder for part in version.parts[:count]] == each["stands_for"]:
                version = replace(
                    version, parts=(Part(**each["base"]), *version.parts[count:])
                )
        return version

    def _with_bookkeeping(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        return self.scan(parts, StructType([*schema, *_METADATA_FIELDS]))

    def _newest(self, rows: DataFrame) -> DataFrame:
        # A key has at most one row per part, so no window is larger than the number of parts.
        newest_first = Window.partitionBy(*self.keys).orderBy(
            desc_nulls_last(_CHANGED_IN)
        )
        return (
            rows.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    @staticmethod
    def _live(rows: DataFrame) -> DataFrame:
        return rows.filter(~col(DELETED).eqNullSafe(True)).drop(DELETED, _CHANGED_IN)


def _build_pushdown_filter(values: DataFrame) -> Column:
    """A condition that a column's values meet. With many, few pages could be skipped, and every row meets it."""
    column = col(values.columns[0])
    listed = [row[0] for row in values.distinct().take(MAX_PUSHDOWN_KEYS + 1)]
    if len(listed) > MAX_PUSHDOWN_KEYS or not isinstance(
        values.schema[0].dataType, StringType
    ):
        return lit(True)
    return column.isin([value for value in listed if value is not None]) | (
        column.isNull() & lit(None in listed)
    )
