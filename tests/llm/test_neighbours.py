import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lastleg.llm.neighbours import build_index


def vectors(spark, rows: list):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {
            name: lit("mine")
            for name in ("shard", "vectors", "count", "rank", "score", "ids")
        }
    )


def make_random_vectors(count: int, dimension: int) -> list:
    return list(
        enumerate(
            np.random.default_rng(dimension).normal(size=(count, dimension)).tolist()
        )
    )


def brute_force_neighbours(queries: list, rows: list) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        unit_query = np.divide(query, math.hypot(*query))
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-round(unit_query @ np.divide(vector, math.hypot(*vector)), 12), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1):
            neighbours.append(
                (query_id, rank, vec_id, pytest.approx(-neg_score, abs=1e-11))
            )
    return sorted(neighbours, key=lambda row: row[:2])


def search_index(index, queries_df, relaxation: float = 1) -> list[tuple]:
    return sorted(map(tuple, index.search(queries_df, 5, relaxation).collect()))


@pytest.mark.parametrize("dimension", [3, 64])
def test_unrelaxed_search_is_exact_and_relaxed_search_has_bounded_error(
    spark, dimension
):
    rows = make_random_vectors(900, dimension)
    # Skew the data so that a third of the rows are duplicates of one vector.
    rows += [(1000 + i, rows[0][1]) for i in range(450)]
    index = build_index(
        vectors(spark, rows), shard_bytes=700 * 8 * dimension, leaf_rows=4
    )
    queries_df = vectors(spark, rows[::25])
    exact = brute_force_neighbours(rows[::25], rows)
    assert search_index(index, queries_df) == exact

    approximate = search_index(index, queries_df, 30)
    assert approximate != exact
    for approximate_row, exact_row in zip(approximate, exact, strict=True):
        assert 1 - approximate_row[3] <= 30**2 * (1 - exact_row[3].expected) + 1e-9


@pytest.mark.parametrize(
    "shard_bytes, block_bytes", [(2**22, 500), (300, 2**26), (300, 2000)]
)
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_bytes, block_bytes
):
    rows = make_random_vectors(200, 3) + [
        (1000 + n, vector) for n, vector in make_random_vectors(100, 5)
    ]
    index = build_index(vectors(spark, rows), shard_bytes, leaf_rows=2)
    neighbours_df = index.search(vectors(spark, rows), 5, block_bytes=block_bytes)
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_neighbours(
        rows, rows
    )


def test_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [1e300, 1e300]),
        (4, [0.0, -1e-300]),
        (5, [1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [math.inf, 1.0]),
    ]
    df = vectors(spark, [*valid_rows, valid_rows[1], *invalid_rows, (None, [1.0, 1.0])])
    assert search_index(build_index(df), df) == brute_force_neighbours(
        valid_rows, [*valid_rows, valid_rows[1]]
    )


def test_empty_tables(spark):
    vectors_df = vectors(spark, make_random_vectors(5, 3))
    empty_df = vectors(spark, [])
    assert (
        search_index(build_index(empty_df), vectors_df)
        == search_index(build_index(vectors_df), empty_df)
        == []
    )
