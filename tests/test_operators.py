"""Test the generic operators against brute-force implementations in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lastleg.operators import joins
from lastleg.operators.clustering import cluster
from lastleg.operators.graphs import connected_components, shortest_paths
from lastleg.operators.quantiles import exact_quantiles
from lastleg.operators.ranges import with_running_totals
from lastleg.operators.sequences import (
    max_before,
    max_so_far,
    min_from_now,
    runs,
    with_previous,
)
from lastleg.operators.sessions import merge_sessions, build_partial_sessions
from lastleg.session import overridden
from tests.comparison import assert_same_rows, to_rows

# Sizes range from one time bucket per row to a bucket wider than the whole timeline.
BUCKET_SIZES = [1, 25, 10**6]
BUCKET_LEVELS = [*((size,) for size in BUCKET_SIZES), (5, 50), (2, 16, 128)]


@pytest.fixture(scope="module")
def timelines() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return sorted (epoch microseconds, nullable value) pairs per key, including times before 1970."""
    rng = random.Random(5)
    return {
        key: [
            (time, rng.choice([1, 1, 1, None, time % 97]))
            for time in sorted(rng.sample(range(-300, 300), size))
        ]
        for key, size in {
            "hot": 300,
            "sparse": 12,
            "single": 1,
            "": 40,
            None: 40,
        }.items()
    }


@pytest.fixture(scope="module")
def rows(spark, timelines):
    records = [
        (key, time, value)
        for key, timeline in timelines.items()
        for time, value in timeline
    ]
    df = spark.createDataFrame(records, "key string, micros bigint, value int")
    return df.withColumn("time", timestamp_micros("micros"))


@pytest.mark.parametrize("slices", BUCKET_LEVELS)
def test_with_previous_adds_previous_row(rows, timelines, slices):
    result_df = with_previous(rows, ["key"], "time", ["micros", "value"], slices)
    expected = [
        (key, time, *prev)
        for key, timeline in timelines.items()
        for prev, (time, _) in pairwise([(None, None), *timeline])
    ]
    assert_same_rows(
        result_df.select("key", unix_micros("time"), "previous.*"), expected
    )


@pytest.mark.parametrize("slices", BUCKET_LEVELS)
def test_runs_groups_consecutive_equal_values(rows, timelines, slices):
    expected = []
    for key, timeline in timelines.items():
        value_runs = [list(run) for _, run in groupby(timeline, lambda row: row[1])]
        for run, next_run in pairwise([*value_runs, [(None, None)]]):
            expected.append((key, run[0][1], run[0][0], next_run[0][0], len(run)))
    result_df = runs(rows, ["key"], "time", "value", slices)
    span_cols = unix_micros("run_start"), unix_micros("run_end")
    assert_same_rows(
        result_df.select("key", "value", *span_cols, "run_length"), expected
    )


@pytest.mark.parametrize("slices", BUCKET_LEVELS)
@pytest.mark.parametrize(
    ("operator", "best", "direction"), [(max_so_far, max, -1), (min_from_now, min, 1)]
)
def test_running_max_and_min(rows, timelines, slices, operator, best, direction):
    expected = [
        (
            key,
            now,
            best(
                (
                    v
                    for time, v in timeline
                    if v is not None and (time - now) * direction >= 0
                ),
                default=None,
            ),
        )
        for key, timeline in timelines.items()
        for now, _ in timeline
        if now % 7 == 0
    ]
    result_df = operator(rows, ["key"], "time", "value", col("micros") % 7 == 0, slices)
    assert_same_rows(result_df.drop("time"), expected)


@pytest.mark.parametrize("slice_length", BUCKET_SIZES)
def test_max_before_uses_strictly_earlier_rows(rows, timelines, slice_length):
    timeline = timelines["hot"]
    expected = [
        (
            now,
            max(
                (v for time, v in timeline if v is not None and time < now),
                default=None,
            ),
        )
        for now, _ in timeline
    ]
    result_df = max_before(rows.filter("key = 'hot'"), "time", "value", slice_length)
    assert_same_rows(result_df.select("micros", "value"), expected)


@pytest.mark.parametrize("gap", [1, 4, 30])
def test_sessions_split_only_when_gap_is_exceeded(rows, timelines, gap):
    expected = []
    for key, timeline in timelines.items():
        times = np.array([time for time, _ in timeline])
        for session in np.split(times, np.flatnonzero(np.diff(times) > gap) + 1):
            expected.append((key, int(session[0]), int(session[-1]), len(session)))
    span_cols = ("first", "last")
    partial_sessions_df = build_partial_sessions(
        rows, ["key"], "time", span_cols, gap, {"size": count("*")}
    )
    sessions_df = merge_sessions(partial_sessions_df, ["key"], span_cols, gap, ["size"])
    assert_same_rows(
        sessions_df.select("key", *map(unix_micros, span_cols), "size"), expected
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(6)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 50)) for _ in range(500)
        ],
        "one bin": [10**12 + rng.randrange(1000) for _ in range(400)],
        "mostly equal": [7] * 300 + [-5, 0, 9],
        "far apart": [0, 10**15],
        None: [3],
    }
    values = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [("all null", None)]
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    result_df = exact_quantiles(
        spark.createDataFrame(values, "key string, value bigint"),
        ["key"],
        "value",
        quantiles,
    )
    assert {key: stats for key, *stats in to_rows(result_df)} == {
        key: pytest.approx(
            [len(group), *np.quantile(group, list(quantiles.values()))], rel=1e-14
        )
        for key, group in groups.items()
    }


def test_running_totals_include_tied_sort_keys(spark):
    rng = random.Random(7)
    amounts = [
        (rng.choice(["hot", f"k{rng.randrange(3000)}"]), rng.randrange(-5, 9))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(amounts, "place string, amount bigint")
    expected = [
        (key, amount, sum(n for other_key, n in amounts if other_key <= key))
        for key, amount in amounts
    ]
    assert_same_rows(
        with_running_totals(df, "place", {"total": "amount"}, len(amounts)), expected
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [f"c{i}" for i in random.Random(8).sample(range(200), 200)]
    spokes = [f"s{i}" for i in range(50)]
    edges = [
        ("one", *pair)
        for pair in [*pairwise(chain), *product(["hub"], spokes), ("alone", "alone")]
    ]
    edges += [("two", "hub", chain[0]), ("two", chain[0], "hub")]
    edges_df = spark.createDataFrame(
        edges, "scope string, source string, target string"
    )
    nodes_by_component = defaultdict(list)
    for scope, node, component in to_rows(connected_components(edges_df, ["scope"])):
        nodes_by_component[scope, component].append(node)
    expected = [chain, ["hub", *spokes], ["alone"], ["hub", chain[0]]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_shortest_paths_match_floyd_warshall(spark, broadcast_limit):
    rng = random.Random(9)
    nodes = range(16)
    edges = {tuple(rng.sample(nodes, 2)): rng.randrange(10, 40) for _ in range(25)}
    edges.update({pair: rng.randrange(2) for pair in pairwise(range(11))})
    dist = dict(edges)
    for via, start, end in product(nodes, repeat=3):
        if start != end and (start, via) in dist and (via, end) in dist:
            dist[start, end] = min(
                dist.get((start, end), 10**9), dist[start, via] + dist[via, end]
            )
    edges_df = spark.createDataFrame(
        [(*pair, cost) for pair, cost in edges.items()],
        "source int, target int, cost int",
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            shortest_paths(edges_df), [(*pair, cost) for pair, cost in dist.items()]
        )


def test_join_lookup_is_null_safe(spark):
    keys_df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, answer int")
    assert_same_rows(
        joins.join_lookup(keys_df, lookup_df, ["key"]),
        [("a", 1), ("a", 1), (None, 2), ("b", None)],
    )


@pytest.mark.parametrize(
    ("address_bits", "most_others"),
    [(joins.FILTER_ADDRESS_BITS, 5), (8, 400), (1, 9_000)],
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, most_others
):
    monkeypatch.setattr(joins, "FILTER_ADDRESS_BITS", address_bits)
    df = spark.range(10_000).withColumn("key", nullif("id", lit(0)).cast("string"))
    keys_df = df.filter("id < 1000").select("key")
    filtered_ids = sorted(
        row_id
        for row_id, _ in to_rows(joins.prefilter_by_keys(df, keys_df.union(keys_df)))
    )
    assert filtered_ids[:1_000] == list(range(1_000))
    assert len(filtered_ids) - 1_000 <= most_others


def test_clustering_spreads_hot_key_and_preserves_all_rows(spark):
    is_hot = col("id") % 3 == 0
    df = spark.range(12_000).select(
        "id",
        when(is_hot, "hot").otherwise(F.hex(xxhash64("id"))).alias("key"),
        when(~is_hot, col("id") % 7),
    )
    clustered_df = cluster(
        df.toDF("id", "key", "kind"), ["key", "kind"], partitions=12, row_count=12_000
    )
    row_partitions = to_rows(clustered_df.select("id", spark_partition_id()))
    assert sorted(row_id for row_id, _ in row_partitions) == list(range(12_000))
    assert max(Counter(partition for _, partition in row_partitions).values()) < 2_000
