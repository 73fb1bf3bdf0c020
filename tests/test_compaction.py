"""Compaction rewrites a table's files without changing its rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from lastleg.analytics.file_skipping import count_files_per_lookup
from lastleg.plans import inputs, maintenance
from lastleg.sources.compaction import compact, get_file_statistics, get_table_detail
from lastleg.sources.tables import Table
from lastleg.streaming.state import StateTable
from lastleg.vocabulary import EVENT_TIME
from lastleg.warehouse import STATE_CLUSTERING
from tests import samples
from tests.comparison import assert_same_rows, to_records, to_rows
from tests.samples import at, event, as_utc

FILE_BYTES = 20_000


def make_unclustered_df(spark, start: int, end: int, files: int):
    """Build a DataFrame whose two columns are uncorrelated with each other and with the partitioning."""
    return spark.range(start, end, 1, files).select(
        F.hex(xxhash64("id")).alias("key"), F.hash("id").alias("size")
    )


def test_clustering_enables_file_skipping_on_either_column(spark, folder):
    table = Table(folder)
    table.append(make_unclustered_df(spark, 0, 20_000, files=50))
    compact(table, ["key", "size"], FILE_BYTES)

    file_stats = to_records(get_file_statistics(table, ["key", "size"]))
    rows = to_records(table.read())
    assert 10 < len(file_stats) < 30
    assert all(
        FILE_BYTES / 3 < file["size_bytes"] < 2 * FILE_BYTES for file in file_stats
    )
    for column in ("key", "size"):
        files_read = sum(
            file[f"min_{column}"] <= row[column] <= file[f"max_{column}"]
            for row in rows
            for file in file_stats
        )
        assert files_read / len(rows) < len(file_stats) / 2
    assert_same_rows(table.read(), table.read(1))


def test_incremental_compaction_rewrites_only_new_data(spark, folder):
    table = Table(folder)
    table.append(make_unclustered_df(spark, 0, 5_000, files=12))
    first_version = compact(table, ["key"], FILE_BYTES)
    assert compact(table, ["key"], FILE_BYTES).number == first_version.number

    table.append(make_unclustered_df(spark, 5_000, 5_050, files=4))
    second_version = compact(table, ["key"], FILE_BYTES)
    assert (second_version.parts[0], second_version.metrics["rows_written"]) == (
        first_version.parts[0],
        50,
    )
    assert compact(table, ["key"], FILE_BYTES).number == second_version.number
    assert (
        compact(table, ["key"], FILE_BYTES, full=True).metrics["rows_written"] == 5_050
    )
    assert_same_rows(table.read(), make_unclustered_df(spark, 0, 5_050, files=1))


def test_large_files_are_not_split(spark, folder):
    table = Table(folder)
    table.append(make_unclustered_df(spark, 0, 5_000, files=1))
    table.append(make_unclustered_df(spark, 5_000, 5_050, files=5))
    compact(table, target_file_bytes=FILE_BYTES)
    assert to_rows(get_table_detail(table).drop("size_bytes")) == [(5_050, 2)]


def test_state_compaction_preserves_tie_breaking(spark, folder):
    state = StateTable(folder)
    state.merge(
        samples.clean(spark, [event("s1", "created", 0), event("s2", "created", 0)])
    )
    state.merge(samples.clean(spark, [event("s1", "picked_up", 1, event_id="a")]))
    assert len(compact(state, STATE_CLUSTERING).parts) == 1
    state.merge(samples.clean(spark, [event("s1", "in_transit", 1, event_id="b")]))
    assert_same_rows(
        state.read().select("shipment_id", "status"),
        [("s1", "IN_TRANSIT"), ("s2", "CREATED")],
    )


def test_lookups_count_files_with_overlapping_min_max_range(spark):
    ranges = [("a", "c", 0, 10), ("c", "f", 5, 6), ("x", "z", 20, 30)]
    file_stats_df = spark.createDataFrame(
        [
            (min_id, max_id, as_utc(at(min_hour)), as_utc(at(max_hour)))
            for min_id, max_id, min_hour, max_hour in ranges
        ],
        [
            "min_shipment_id",
            "max_shipment_id",
            f"min_{EVENT_TIME}",
            f"max_{EVENT_TIME}",
        ],
    )
    disputes_df = spark.createDataFrame(
        [
            ("c", as_utc(at(7))),
            ("c", as_utc(at(7.5))),
            ("m", None),
            (None, as_utc(at(20))),
            ("z", as_utc(at(15))),
        ],
        "shipment_id string, disputed_at timestamp",
    )
    report_df = count_files_per_lookup({"now": file_stats_df}, disputes_df)
    assert_same_rows(
        report_df.select(
            "lookup_by",
            "lookup_count",
            "num_files",
            "mean_files_read",
            "max_files_read",
        ),
        [
            ("shipment", 4, 3, (2 + 2 + 0 + 1) / 4, 2),
            ("time", 4, 3, (2 + 1 + 1 + 0) / 4, 2),
        ],
    )


def test_file_skipping_report_shows_fewer_reads_after_clustering(spark, datasets):
    report = to_records(maintenance.file_skipping_report(spark, datasets["sf0.01"]))
    stats = {(row["lookup_by"], row["stage"]): row for row in report}
    assert stats["shipment", "before"]["should_cluster"]
    assert (
        stats["shipment", "after"]["mean_files_read"]
        < stats["shipment", "before"]["mean_files_read"] / 3
    )
    assert (
        not stats["shipment", "after"]["should_cluster"]
        and not stats["time", "after"]["should_cluster"]
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_table_detail_reports_same_row_count_in_fewer_files(spark, datasets, dataset):
    detail_by_stage = {
        row["stage"]: row
        for row in to_records(maintenance.table_detail(spark, datasets[dataset]))
    }
    before = detail_by_stage["before"]
    after = detail_by_stage["after"]
    assert (
        before["row_count"]
        == after["row_count"]
        == inputs.read_events(spark, datasets[dataset]).count()
    )
    assert before["num_files"] >= 5 > after["num_files"] > 0
    assert before["size_bytes"] > 0 and after["size_bytes"] > 0
