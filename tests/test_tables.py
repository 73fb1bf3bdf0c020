"""Test snapshot isolation, failure recovery and version expiry for versioned tables."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, explode, floor, lit
from pyspark.sql.types import StructType

from lastleg.plans.versions import expire_versions
from lastleg.sources import keyed_tables
from lastleg.sources.folders import ConcurrentWriteError, Journal
from lastleg.sources.keyed_tables import DELETED, KeyedTable
from lastleg.sources.tables import BatchId, Table, VersionUnavailableError
from tests.comparison import assert_same_rows, to_rows
from tests.failures import InjectedFailure, failing_commits


def ids(df) -> list[int]:
    return sorted(row_id for (row_id,) in to_rows(df.select("id")))


@pytest.fixture
def numbers(spark):
    return lambda *values: spark.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias("id")
    )


def test_time_travel_and_snapshot_isolation(folder, numbers):
    table = Table(folder, numbers(0).schema)
    table.append(numbers(1))
    time_between_commits = datetime.now(UTC)
    table.append(numbers(2, 2))
    snapshot_df = table.read()
    table.replace(numbers(9).withColumn("extra", lit("new")))

    assert [ids(table.read(version)) for version in range(4)] == [
        [],
        [1],
        [1, 2, 2],
        [9],
    ]
    assert ids(snapshot_df) == [1, 2, 2]
    assert (table.read(2).columns, table.read().columns) == (["id"], ["id", "extra"])
    assert (
        table.version_at(time_between_commits),
        table.version_at(datetime(2000, 1, 1)),
    ) == (1, 0)
    with pytest.raises(VersionUnavailableError, match="does not exist"):
        table.read(4)


def test_failed_write_does_not_create_version(spark, folder):
    table = Table(folder)
    table.append(spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        table.append(
            spark.range(0, 8, 1, 4).filter(
                assert_true(col("id") < 7, "broken on purpose").isNull()
            )
        )
    assert (table.head().number, ids(table.read())) == (1, [0, 1])


def test_commit_on_stale_version_raises_concurrent_write_error(folder, numbers):
    slow_writer = Table(folder)
    fast_writer = Table(folder)
    base_version = slow_writer.head()
    part = slow_writer.write_part(numbers(1))
    fast_writer.append(numbers(2))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.commit(base_version, "append", [part], numbers(1).schema)
    assert ids(slow_writer.read()) == [2]


def test_append_is_idempotent_per_writer_and_batch(folder, numbers):
    table = Table(folder)
    for value, batch in enumerate(
        [
            BatchId("a", 0),
            BatchId("a", 0),
            BatchId("b", 0),
            BatchId("a", 1),
            BatchId("a", 0),
        ]
    ):
        table.append(numbers(value), batch)
    assert ids(table.read()) == [0, 2, 3]


def test_append_allows_new_columns_but_rejects_type_changes(folder, numbers):
    table = Table(folder)
    table.append(numbers(1))
    table.append(numbers(2).withColumn("region", lit("North")))
    assert_same_rows(table.read(), [(1, None), (2, "North")])
    with pytest.raises(TypeError, match="region is string"):
        table.append(numbers(3).withColumn("region", lit(4)))


def test_append_series_commits_in_ascending_order(folder, numbers):
    table = Table(folder)
    table.append_series(numbers(25, -3, 21, 104), floor(col("id") / 10))
    assert [ids(table.read(version)) for version in (1, 2, 3)] == [
        [-3],
        [-3, 21, 25],
        [-3, 21, 25, 104],
    ]
    assert ids(table.appended_since(1)) == [21, 25, 104]


def test_restore_creates_new_version(folder, numbers):
    table = Table(folder)
    table.append(numbers(1))
    table.append(numbers(2))
    table.restore(1)
    assert (ids(table.read()), ids(table.read(2))) == ([1], [1, 2])
    assert_same_rows(
        table.history().select("version", "operation", "metrics.restored_version"),
        [(1, "append", None), (2, "append", None), (3, "restore", 1)],
    )
    assert table.appended_since(1) is None


def test_expire_deletes_only_files_unreferenced_by_retained_versions(folder, numbers):
    table = Table(folder)
    part_dirs = [table.replace(numbers(value)).parts[0].folder for value in (1, 2, 3)]
    table.restore(1)

    assert table.expire(keep=2) == ([f"{folder}/{part_dirs[1]}"], [])
    assert [(folder / name).exists() for name in part_dirs] == [True, False, True]
    assert (ids(table.read(3)), ids(table.read(4))) == ([3], [1])
    assert table.expire(keep=2) == table.expire(keep=4) == ([], [])
    with pytest.raises(VersionUnavailableError, match="has expired"):
        Table(folder).read(1)
    with pytest.raises(ValueError, match="current version"):
        table.expire(keep=0)


def test_expire_does_not_delete_files_written_by_other_runs(folder, numbers):
    Table(folder).replace(numbers(1))
    reopened = Table(folder)
    reopened.replace(numbers(2))
    removed_paths, (skipped_path,) = reopened.expire(keep=1)
    assert not removed_paths and list(Path(skipped_path).glob("*.parquet"))


def test_expire_reports_orphaned_parts_but_not_batches_pending_commit(folder, numbers):
    table = Table(folder)
    orphaned_part = table.write_part(numbers(1))
    with failing_commits(), pytest.raises(InjectedFailure):
        table.append(numbers(2), BatchId("hourly-loads", 0))
    assert Table(folder).expire(keep=1) == ([], [f"{folder}/{orphaned_part.folder}"])


def test_expire_purges_overwritten_rows_from_keyed_table(spark, folder):
    table = KeyedTable(folder, StructType.fromDDL("id bigint, value int"), ["id"])
    for value in range(5):
        table.upsert(spark.range(value, value + 10).withColumn("value", lit(value)))
    rows_by_version = [to_rows(table.read(version)) for version in range(6)]
    for num_retained, expected_row_count in [(3, 32), (2, 23), (1, 14)]:
        assert (
            table.expire(num_retained).removed
            and not table.expire(num_retained).removed
        )
        assert spark.read.parquet(f"{folder}/parts/*").count() == expected_row_count
        reopened = KeyedTable(folder, table.head().schema, ["id"])
        for version in range(6 - num_retained, 6):
            assert_same_rows(reopened.read(version), rows_by_version[version])


def test_expire_versions_job_leaves_only_live_rows(spark, folder, datasets):
    versions_df = expire_versions(spark, datasets["sf0.001"], 1, folder.path)
    stored_df = spark.read.parquet(f"{folder}/weekly_state/*/parts/*")
    assert to_rows(versions_df.filter("kept").select("row_count")) == [
        (stored_df.count(),)
    ]


def test_journal_finds_latest_record(folder):
    journal = Journal(folder / "journal")
    for number in range(12):
        assert journal.newest_number() == number
        journal.write(number + 1, {"city": "Élm"})
    assert journal.read(12) == {"city": "Élm"}


@pytest.mark.parametrize(
    ("limit", "value"), [("MAX_CHANGE_PARTS", 2), ("MIN_ROWS_TO_FOLD", 8)]
)
def test_keyed_table_matches_dict_model_across_compactions(
    spark, folder, monkeypatch, limit, value
):
    monkeypatch.setattr(keyed_tables, limit, value)
    monkeypatch.setattr(keyed_tables, "MIN_ROWS_TO_NARROW", 1)
    table = KeyedTable(folder, StructType.fromDDL("key string, value int"), ["key"])
    rng, expected_snapshots = random.Random(10), [{}]
    for step in range(6):
        changes = [
            (key, step, rng.random() < 0.3)
            for key in rng.sample([None, "", *"abcdefg"], 5)
        ]
        table.upsert(
            spark.createDataFrame(
                changes, f"key string, value int, {DELETED} boolean"
            ).coalesce(1)
        )
        deleted_keys = {key for key, _, is_deleted in changes if is_deleted}
        merged = {**expected_snapshots[-1], **{key: step for key, _, _ in changes}}
        expected_snapshots.append(
            {key: value for key, value in merged.items() if key not in deleted_keys}
        )
        assert len(table.head().parts) <= 3

    assert [
        dict(to_rows(table.read(version))) for version in range(7)
    ] == expected_snapshots
    assert table.read().count() == len(expected_snapshots[-1])
    for key, value in list(expected_snapshots[-1].items())[:2]:
        with table.rows_for(
            spark.createDataFrame([(key,)], "key string")
        ) as matched_df:
            assert [row for row in to_rows(matched_df) if row[0] == key] == [
                (key, value)
            ]
