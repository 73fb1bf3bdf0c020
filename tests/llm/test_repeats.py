import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from lastleg.llm import bwt
from lastleg.llm.anchors import Anchors
from lastleg.llm.batches import lengths_to_offsets
from lastleg.llm.de_bruijn import compacted_paths
from lastleg.llm.substring_dedup import remove_repeated_words
from lastleg.llm.suffix_dedup import remove_repeated_bytes
from lastleg.llm.words import Words
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    make_text,
    table,
    with_conflicting_columns,
)


def brute_force(rows: list, window: int, tokenise, detokenise) -> list[tuple]:
    tokenised_texts = [tokenise((text or "").encode()) for _, text, _ in rows]
    ngram_counts = Counter(
        tokens[i : i + window]
        for tokens in tokenised_texts
        for i in range(len(tokens) - window + 1)
    )
    results = []
    for row, tokens in zip(rows, tokenised_texts):
        duplicate_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - window + 1):
            duplicate_mask[i : i + window] |= ngram_counts[tokens[i : i + window]] > 1
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_tokens = [
            token
            for token, is_duplicate in zip(tokens, duplicate_mask)
            if not is_duplicate
        ]
        results.append(
            (
                row[0],
                tuple((run[0], run[-1] + 1) for run in runs),
                duplicate_mask.sum(),
                len(retained_tokens),
                detokenise(retained_tokens),
            )
        )
    return results


def brute_force_word_repeats(rows: list, window: int) -> Counter:
    return to_multiset(
        brute_force(rows, window, lambda text: tuple(text.split()), b" ".join)
    )


def brute_force_byte_repeats(rows: list, window: int) -> Counter:
    return to_multiset(brute_force(rows, window, bytes, bytes))


def found(result_df) -> Counter:
    rows = result_df.withColumn("kept", col("kept").cast("binary")).collect()
    return to_multiset(
        (
            row.doc_id,
            tuple(map(tuple, row.spans)),
            row.n_removed,
            row.n_kept,
            bytes(row.kept),
        )
        for row in rows
    )


def make_two_symbol_texts(symbols: list[str], separator: str) -> list:
    """Generate two-symbol texts with a highly branched de Bruijn graph. A third of them share a passage."""
    rng = random.Random(0)

    def sample_symbols(count: int) -> list[str]:
        return rng.choices(symbols, k=count)

    shared_passage = sample_symbols(30)
    return [
        (
            n,
            separator.join(
                sample_symbols(n % 40)
                + shared_passage * (n % 3 == 0)
                + sample_symbols(n % 23)
            ),
            None,
        )
        for n in range(90)
    ]


def test_word_dedup_matches_brute_force_on_edge_cases(spark):
    rows = make_edge_case_documents()
    result_df = remove_repeated_words(with_conflicting_columns(table(spark, rows)))
    assert found(result_df) == brute_force_word_repeats(rows, 35)
    assert {"source", "row", "key_id", "a.b", "tags"} <= set(result_df.columns)


def test_byte_dedup_matches_brute_force_on_edge_cases(spark):
    rows = make_edge_case_documents() + [
        (20, text, None) for text in ("x" * 200, "y" * 201, "w" * 150, "w" * 150)
    ]
    assert found(
        remove_repeated_bytes(with_conflicting_columns(table(spark, rows)))
    ) == brute_force_byte_repeats(rows, 200)


def test_word_dedup_is_exact_with_split_paths(spark):
    rows = make_two_symbol_texts(["a", "bé"], " ")
    assert found(
        remove_repeated_words(table(spark, rows), 14, path_bytes=150)
    ) == brute_force_word_repeats(rows, 14)


def test_byte_dedup_is_exact_with_many_shards_and_split_paths(spark):
    rows = make_two_symbol_texts(["\x00", "é"], "")
    result_df = remove_repeated_bytes(
        table(spark, rows), 20, shard_bytes=500, shards_per_merge=3, path_bytes=100
    )
    assert found(result_df) == brute_force_byte_repeats(rows, 20)


def test_removes_repeats_within_long_document(spark):
    docs = table(
        spark,
        [
            (1, "FIRST " + (make_text(0, 90) + " ") * 5000 + "LAST", None),
            (2, "=" * 2_000_000, None),
        ],
    )
    assert to_multiset(
        remove_repeated_bytes(docs).select("doc_id", "kept")
    ) == to_multiset([(1, b"FIRSTLAST"), (2, b"")])
    assert to_multiset(
        remove_repeated_words(docs).select("doc_id", length("kept"))
    ) == to_multiset([(1, 10), (2, 2_000_000)])


def test_frequent_passage_does_not_exceed_path_size_limit(spark):
    rows = [
        (n, f"{make_text(n, 40)} {make_text(-1, 50)} {make_text(1000 + n, 40)}", None)
        for n in range(2, 300)
    ]
    excerpts_df = Anchors(Words, 35, 15).excerpts(
        table(spark, rows), compacted_paths, path_bytes=5000
    )
    path_sizes_df = (
        excerpts_df.select("path", "excerpt")
        .distinct()
        .groupBy("path")
        .agg(F.sum(length("excerpt")).alias("size"))
    )
    assert path_sizes_df.agg(F.max("size")).first()[0] <= 5000


def test_duplicate_documents_compact_into_few_paths(spark):
    rows = [
        (1, make_text(0, 3000), None),
        (2, make_text(0, 3000), None),
        (3, make_text(1, 3000), None),
    ]
    excerpts = (
        Anchors(Words, 35, 15)
        .excerpts(table(spark, rows), compacted_paths, path_bytes=2**20)
        .collect()
    )
    assert {row.key_id for row in excerpts} == {1, 2}
    assert len({row.path for row in excerpts}) == len(excerpts) / 2 < 25


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(table(spark, [])).collect() == []


byte_strings = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 9, b"abracadabra"]), max_size=15
).map(b"".join)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.sampled_from([1, 7, 8, 20, 200]),
)
def test_merged_bwt_matches_naive_suffix_sort(shards, depth):
    merged = bwt.Shards(
        [
            bwt.transform(
                np.frombuffer(b"".join(shard), np.uint8),
                lengths_to_offsets(list(map(len, shard))),
            )
            for shard in shards
        ]
    )
    starts, sizes, lcp = merged.interleave(depth)
    order = np.argsort(starts)
    assert np.array_equal(np.bincount(starts)[starts], sizes) and set(starts) == set(
        np.flatnonzero(lcp < depth)
    )
    texts = [text for shard in shards for text in shard]
    suffixes_by_position = [
        text[i:][:depth] for text in texts for i in range(len(text) + 1)
    ]
    suffixes = [suffixes_by_position[i] for i in merged.positions()[order]]
    assert suffixes == sorted(suffixes_by_position)
    expected_lcp = [
        max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]
