import random

import numpy as np
import pytest
import xxhash

from lastleg.llm.hamming_trie import find_spanning_edges
from lastleg.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    to_multiset,
    null_last,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def label_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def hamming_distances(fingerprints: list[int]) -> np.ndarray:
    bits = np.array(fingerprints).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits)


def test_near_duplicate_clustering_and_dedup_match_brute_force(spark):
    rows = make_edge_case_documents(5000)
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    labels = label_components(hamming_distances(fingerprints) <= 4)
    canonical_ids = {
        label: min(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=null_last,
        )
        for label in labels
    }
    docs = with_conflicting_columns(table(spark, rows))
    expected = [
        (row[0], doc_fingerprint, canonical_ids[label])
        for row, doc_fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert to_multiset(find_near_duplicates(docs)) == to_multiset(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [doc_id] for doc_id in canonical_ids.values()
    )


@pytest.mark.parametrize(
    "distance, task_rows", [(4, 100_000), (4, 40), (0, 100), (7, 100_000)]
)
def test_trie_join_matches_brute_force_connected_components(spark, distance, task_rows):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(12):
        bits = rng.getrandbits(64)
        for _ in range(30):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
            fingerprints.add(to_signed_int64(bits))
    # Skew the data so that a third of the fingerprints fall under a single deep trie node.
    fingerprints |= {
        (5 << 44) | sum(1 << bit for bit in rng.sample(range(28, 44), 8))
        for _ in range(170)
    }
    fingerprints = sorted(fingerprints)
    edges = find_spanning_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        task_rows,
    ).collect()

    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in edges:
        adjacency[fingerprints.index(edge.source), fingerprints.index(edge.target)] = (
            True
        )
    assert label_components(adjacency | adjacency.T) == label_components(
        hamming_distances(fingerprints) <= distance
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
