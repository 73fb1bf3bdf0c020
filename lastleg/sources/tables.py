"""Versioned Parquet tables.

Every write goes to its own folder, called a *part*. A version is a small commit record that lists the
table's parts, and is created only after they are fully written. Readers therefore get snapshot
isolation, incomplete writes are never visible, and old versions stay readable::

    versions/   one commit record per version
    appended/   parts that add rows; the only folder that streams read
    parts/      all other parts, such as compaction output

A table supports one writer at a time. Like Spark's checkpoints, it requires atomic renames.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, regexp_extract, timestamp_micros
from pyspark.sql.types import StructType

from lastleg.functions.times import instant, to_micros
from lastleg.session import overridden
from lastleg.sources.datasets import build_file_stream_reader, read_checkpointed_files
from lastleg.sources.folders import Journal, Location, OwnedFolder
from lastleg.sources.scratch import write_parquet

_LOAD_COLUMN = "_load"

# Keep pages small: a lookup reads entire pages, plus the full dictionary of each dictionary-encoded column.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.dictionary.page.size": "16384",
}

_log = logging.getLogger(__name__)


class VersionUnavailableError(LookupError):
    """The requested version has expired or was never committed."""


class BatchId(NamedTuple):
    """Identifies a batch by its writer and an increasing sequence number, making writes idempotent."""

    writer: str
    number: int


class Part(NamedTuple):
    """A folder of Parquet files, relative to its table. ``clustered_by`` is set by compaction only."""

    folder: str
    rows: int
    clustered_by: list[str] | None = None


class ExpirationResult(NamedTuple):
    """Folders that no readable version references: those deleted, and those left for their owner to delete."""

    removed: list[str]
    left: list[str]


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit, including the latest batch committed by each writer."""

    number: int
    schema: StructType
    parts: Sequence[Part] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    metrics: Mapping[str, int] = field(default_factory=dict)
    operation: str = "create"

    @property
    def stored_rows(self) -> int:
        return sum(part.rows for part in self.parts)

    def includes(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.progress.get(batch_id.writer, batch_id.number - 1)
            >= batch_id.number
        )


class Table:
    """A table that supports appends and overwrites. Before its first commit it is at the empty version 0.

    If ``order`` is set, each appended file is sorted by that column so that filters on it skip most pages.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | None = None,
        order: str | None = None,
    ):
        self.folder = folder
        self.order = order
        self.spark = folder.spark
        self._empty = Version(0, schema or StructType())
        self._versions = Journal(folder / "versions")
        self._expiries = Journal(folder / "expiries")
        self._written: dict[str, OwnedFolder] = {}

    def head(self) -> Version:
        """Return the latest version."""
        return self._load(self._versions.newest_number())

    def version(self, number: int | None = None) -> Version:
        """Return the given version (default: latest), raising an error if it is not readable."""
        if number is None:
            return self.head()
        readable = self.readable_versions()
        if number not in readable:
            reason = "has expired" if 0 <= number < readable.start else "does not exist"
            raise VersionUnavailableError(
                f"version {number} of {self.folder} {reason}; versions {readable[0]} to {readable[-1]} can be read"
            )
        return self._load(number)

    def readable_versions(self) -> range:
        """Return the range of version numbers that have not expired."""
        return range(
            self._last_expiry()["oldest_kept"], self._versions.newest_number() + 1
        )

    def version_at(self, timestamp: datetime) -> int:
        """Return the number of the latest version committed at or before ``timestamp``."""
        return (
            self.history()
            .filter(col("committed_at") <= instant(timestamp))
            .agg(F.max("version"))
            .first()[0]
            or 0
        )

    def history(self) -> DataFrame:
        """Return one row per commit: version, committed_at, operation and a map of metrics."""
        commits_df = self._versions.as_rows(
            "version bigint, committed_at bigint, operation string, metrics map<string,bigint>"
        )
        return commits_df.withColumn("committed_at", timestamp_micros("committed_at"))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at a version (default: latest). Later commits do not affect the result."""
        snapshot = self.version(version)
        return self.read_parts(snapshot.parts, snapshot.schema)

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the given parts as a logical table."""
        return self.scan(parts, schema)

    def scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        """Read the rows physically stored in the given parts. Columns missing from a part are null."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part.folder}" for part in parts)
        )

    def read_stream(
        self, checkpoint: Location, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the appended rows with the current schema, for the reader that uses ``checkpoint``.

        Compacted parts are not streamed. If expiration has deleted appended parts that this reader has not
        processed, this raises an error rather than silently skipping their rows.
        """
        if self._expiries.newest_number():
            released_df = self._expiries.as_rows("released array<string>").select(
                explode("released").alias("part")
            )
            processed_df = read_checkpointed_files(checkpoint).select(
                _extract_part_path(col("path"))
            )
            for (part,) in (
                released_df.filter(col("part").startswith("appended/"))
                .subtract(processed_df)
                .toLocalIterator()
            ):
                if not (self.folder / part).exists():
                    raise VersionUnavailableError(
                        f"the stream at {checkpoint} has not read {self.folder}/{part}, which has expired; "
                        "copy the table's rows to a new table and stream that"
                    )
        appended_folder = self.folder / "appended"
        appended_folder.make_folder()
        return (
            build_file_stream_reader(self.spark, batch_bytes)
            .schema(self.head().schema)
            .parquet(appended_folder.path)
        )

    def appended_since(self, number: int) -> DataFrame | None:
        """Return the rows appended after a version, or None if it has expired or rows also changed in other ways."""
        readable = self.readable_versions()
        if number not in readable:
            return None
        later_versions = [self._load(n) for n in range(number + 1, readable.stop)]
        if any(
            version.operation not in ("append", "compact") for version in later_versions
        ):
            return None
        return self.scan(
            [
                version.parts[-1]
                for version in later_versions
                if version.operation == "append"
            ],
            self.head().schema,
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> Version:
        """Append rows, adding any new columns to the schema. An already committed batch is skipped.

        A batch always maps to the same folder. If a run failed between publishing and committing it,
        streams may have read it already, so the retry commits that folder instead of writing a duplicate.
        """
        head = self.head()
        if head.includes(batch_id):
            return head
        schema = merge_schemas(head.schema, df.schema)
        part_path = _append_folder_path(batch_id)
        if (self.folder / part_path).exists():
            part = Part(part_path, self.scan([Part(part_path, 0)], schema).count())
        else:
            part = self._publish(self._write_sorted(df), part_path)
        return self.commit(
            head,
            "append",
            [*head.parts, part],
            schema,
            batch_id,
            {"rows_written": part.rows},
        )

    def append_series(self, df: DataFrame, load_col: Column) -> Version:
        """Append rows in a single pass, with one commit per integer value of ``load_col``, in ascending order."""
        head = self.head()
        schema = merge_schemas(head.schema, df.schema)
        for staged_part in self.write_parts(df, load_col).values():
            part = self._publish(staged_part, _append_folder_path(None))
            head = self.commit(
                head,
                "append",
                [*head.parts, part],
                schema,
                metrics={"rows_written": part.rows},
            )
        return head

    def has_taken(self, batch_id: BatchId) -> bool:
        """Return whether a batch is already committed or published, so a retry would not evaluate its input."""
        return (
            self.head().includes(batch_id)
            or (self.folder / _append_folder_path(batch_id)).exists()
        )

    def replace(
        self, df: DataFrame, metrics: Mapping[str, int] | None = None
    ) -> Version:
        """Overwrite all rows and the schema. ``metrics`` are recorded in the history."""
        head = self.head()
        part = self.write_part(df)
        return self.commit(
            head,
            "replace",
            [part],
            df.schema,
            metrics={"rows_written": part.rows, **(metrics or {})},
        )

    def replace_annotated(self, df: DataFrame, *hidden_cols: str) -> DataFrame:
        """Overwrite all rows and return them as written, including ``hidden_cols``, which the table schema omits."""
        head, part = self.head(), self.write_part(df)
        self.commit(
            head,
            "replace",
            [part],
            df.drop(*hidden_cols).schema,
            metrics={"rows_written": part.rows},
        )
        return self.scan([part], df.schema)

    def remove(self, keys_df: DataFrame) -> Version:
        """Delete any rows that match ``keys_df`` on all its columns. Only the affected parts are rewritten."""
        head = self.head()
        key_locations_df = self.scan(head.parts, head.schema).select(
            *keys_df.columns, _extract_part_path(col("_metadata.file_path"))
        )
        matched_df = key_locations_df.join(keys_df, keys_df.columns, "left_semi")
        affected_folders = {
            row.part for row in matched_df.select("part").distinct().collect()
        }
        if not affected_folders:
            return head
        affected_parts = [
            part for part in head.parts if part.folder in affected_folders
        ]
        rewritten_part = self.write_part(
            self.scan(affected_parts, head.schema).join(
                keys_df, keys_df.columns, "left_anti"
            )
        )
        metrics = {
            "rows_written": rewritten_part.rows,
            "rows_removed": sum(part.rows for part in affected_parts)
            - rewritten_part.rows,
        }
        unchanged_parts = [part for part in head.parts if part not in affected_parts]
        return self.commit(
            head,
            "remove",
            [*unchanged_parts, rewritten_part],
            head.schema,
            metrics=metrics,
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version as a new commit. No data is copied and no stream is rewound."""
        snapshot = self.version(number)
        return self.commit(
            self.head(),
            "restore",
            snapshot.parts,
            snapshot.schema,
            metrics={"restored_version": number},
        )

    def expire(self, keep: int) -> ExpirationResult:
        """Expire all but the latest ``keep`` versions and release the parts that are no longer referenced.

        Only parts written by this instance are deleted. Those from other runs, including failed ones, are
        returned for their owner to delete. Let streams catch up first: a stream that needs a deleted part fails.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        readable = self.readable_versions()
        retained_versions = readable[-keep:]
        if retained_versions.start > readable.start:
            self._record_expiry(oldest_kept=retained_versions.start)
        self._detach(retained_versions)
        if unreferenced_paths := self._unneeded_folders(retained_versions):
            self._record_expiry(released=unreferenced_paths)

        result = ExpirationResult([], [])
        for part_path in unreferenced_paths:
            if owned_folder := self._written.pop(part_path, None):
                owned_folder.discard()
                result.removed.append(owned_folder.path)
            else:
                result.left.append(f"{self.folder}/{part_path}")
        return result

    def write_part(self, df: DataFrame) -> Part:
        """Write a part. It is not visible to readers until a commit references it."""
        part_path, folder = self._new_part()
        return Part(part_path, write_parquet(df, folder))

    def write_parts(self, df: DataFrame, load_col: Column) -> dict[int, Part]:
        """Write one part per integer value of ``load_col`` in a single pass, and return them in ascending order."""
        staging_folder = OwnedFolder(self.folder / "parts", "draft")
        numbered_df = df.withColumn(_LOAD_COLUMN, load_col.cast("long"))
        write_parquet(numbered_df, staging_folder, partition_by=(_LOAD_COLUMN,))
        counts_df = (
            self.spark.read.schema(numbered_df.schema)
            .parquet(staging_folder.path)
            .groupBy(_LOAD_COLUMN)
            .count()
        )
        parts = {}
        for load_number, row_count in sorted(counts_df.collect()):
            part_path, folder = self._new_part()
            (staging_folder / f"{_LOAD_COLUMN}={load_number}").publish_as(folder)
            parts[load_number] = Part(part_path, row_count)
        staging_folder.discard()
        return parts

    def commit(
        self,
        base: Version,
        operation: str,
        parts: Sequence[Part],
        schema: StructType,
        batch_id: BatchId | None = None,
        metrics: Mapping[str, int] | None = None,
        committed_at: datetime | None = None,
    ) -> Version:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        progress = {
            **base.progress,
            **({batch_id.writer: batch_id.number} if batch_id else {}),
        }
        version = Version(
            base.number + 1, schema, tuple(parts), progress, metrics or {}, operation
        )
        record = {
            "version": version.number,
            "committed_at": to_micros(committed_at or datetime.now(UTC)),
            "operation": operation,
            "metrics": version.metrics,
            "progress": version.progress,
            "parts": [part._asdict() for part in parts],
            "schema": schema.jsonValue(),
        }
        self._versions.write(version.number, record)
        _log.info(
            "%s is at version %d after %s: %s",
            self.folder,
            version.number,
            operation,
            version.metrics,
        )
        return version

    def _write_sorted(self, df: DataFrame) -> Part:
        if not self.order:
            return self.write_part(df)
        with overridden(df.sparkSession, _SMALL_PAGE_OPTIONS):
            return self.write_part(df.sortWithinPartitions(self.order))

    def _detach(self, retained_versions: range) -> None:
        """Hook to drop rows visible only in expired versions from retained parts. A no-op here, as there are none."""

    def _last_expiry(self) -> dict:
        number = self._expiries.newest_number()
        return self._expiries.read(number) if number else {"oldest_kept": 0}

    def _record_expiry(self, **changes: object) -> None:
        self._expiries.write(
            self._expiries.newest_number() + 1,
            {**self._last_expiry(), "released": [], **changes},
        )

    def _new_part(self) -> tuple[str, OwnedFolder]:
        folder = OwnedFolder(self.folder / "parts", "part")
        part_path = folder.path.removeprefix(f"{self.folder}/")
        self._written[part_path] = folder
        return part_path, folder

    def _publish(self, staged_part: Part, part_path: str) -> Part:
        """Move a fully written part into ``appended/``, making it visible to streams."""
        (self.folder / "appended").make_folder()
        self._written[staged_part.folder].publish_as(self.folder / part_path)
        self._written[part_path] = self._written.pop(staged_part.folder)
        return staged_part._replace(folder=part_path)

    def _load(self, number: int) -> Version:
        if number == 0:
            return self._empty
        record = self._versions.read(number)
        schema = StructType.fromJson(record["schema"])
        parts = tuple(Part(**part) for part in record["parts"])
        return Version(
            number,
            schema,
            parts,
            record["progress"],
            record["metrics"],
            record["operation"],
        )

    def _unneeded_folders(self, retained_versions: range) -> list[str]:
        versions = [self._load(number) for number in retained_versions]

        def is_pending_commit(part_path: str) -> bool:
            batch_match = re.fullmatch(r"appended/(.+?)-(-?\d+)", part_path)
            return bool(batch_match) and not versions[-1].includes(
                BatchId(batch_match[1], int(batch_match[2]))
            )

        referenced_paths = {
            part.folder for version in versions for part in version.parts
        }
        existing_paths = (
            f"{subfolder}/{name}"
            for subfolder in ("appended", "parts")
            for name in (self.folder / subfolder).names()
        )
        return [
            path
            for path in existing_paths
            if path not in referenced_paths and not is_pending_commit(path)
        ]


def merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Return ``schema`` with any new incoming columns appended. Raises TypeError if a column changes type."""
    types = {column.name.lower(): column.dataType.simpleString() for column in schema}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name.lower(), incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is {types[column.name.lower()]} in the table, not {incoming_type}"
            )
    return StructType(
        [*schema, *(column for column in incoming if column.name.lower() not in types)]
    ).toNullable()


def _extract_part_path(file_path: Column) -> Column:
    return regexp_extract(file_path, r"([^/]+/[^/]+)/[^/]+$", 1).alias("part")


def _append_folder_path(batch_id: BatchId | None) -> str:
    return (
        f"appended/{batch_id.writer}-{batch_id.number}"
        if batch_id
        else f"appended/{uuid4().hex}"
    )
