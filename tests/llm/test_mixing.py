import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, when, xxhash64

from lastleg.llm.mixing import sample_hypergeometric, mix_sources, cycle_weights
from lastleg.session import overridden
from tests.executed_plans import CLUSTER_SETTINGS, iter_shuffle_sizes
from tests.llm.corpora import (
    to_multiset,
    null_last,
    make_edge_case_documents,
    make_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

ROWS = make_edge_case_documents(3000) + [
    (100 + n, make_text(n, 5 + n % 40), ["web", "news", None][n % 3])
    for n in range(200)
]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def sum_by_source(pairs) -> Counter:
    totals = Counter()
    for source, word_count in pairs:
        totals[source] += word_count
    return totals


def redistribute_targets(sizes: Counter) -> dict:
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=null_last))
    }
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        words_per_weight = (
            1.5 * sizes.total() - sum(capped.values())
        ) / uncapped_weight
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if s not in capped and weight * words_per_weight > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: weight * words_per_weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def build_small_mix(spark, num_partitions: int):
    docs = with_conflicting_columns(table(spark, ROWS, num_partitions))
    return mix_sources(
        docs, cycle_weights([5, 2, 1]), 1.5, 2, block_words=8, shard_blocks=90
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_small_mix(spark, 3)


def test_sampled_word_counts_match_source_targets(mix):
    usage = mix.usage().collect()
    sizes = sum_by_source((source, count_words(text)) for _, text, source in ROWS)
    targets = redistribute_targets(sizes)
    sampled_words = sum_by_source((row.source, row.taken) for row in usage)
    assert to_multiset((row.doc_id, row.size) for row in usage) == to_multiset(
        (row[0], count_words(row[1])) for row in ROWS
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert not uses_python_udf(mix.usage())


def test_shards_are_balanced_disjoint_random_samples(mix):
    blocks = mix.blocks.collect()
    quotas = dict(mix.sources.select("source_no", "quota").collect())
    assert to_multiset(row[:2] for row in blocks) == to_multiset(
        (source, n) for source in quotas for n in range(quotas[source])
    )
    shard_sizes = Counter(row.shard for row in blocks)
    assert (
        len(shard_sizes) == math.ceil(len(blocks) / 90) > 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert sorted(row[2:] for row in blocks) == [
        (shard, n) for shard in sorted(shard_sizes) for n in range(shard_sizes[shard])
    ]

    largest_source = max(quotas, key=quotas.get)
    share = quotas[largest_source] / len(blocks)
    counts = Counter(row.shard for row in blocks if row.source_no == largest_source)
    assert (
        0.5
        < np.std([counts[shard] for shard in shard_sizes])
        / math.sqrt(shard_sizes[0] * share * (1 - share))
        < 1.6
    )


def test_document_sampling_is_within_half_a_document_of_target(mix):
    sampled_df = mix.documents()
    assert sampled_df.dtypes == mix.docs.dtypes
    sampled_rows = to_multiset(sampled_df.select("doc_id", "text", "source"))
    assert sampled_rows <= to_multiset(ROWS + ROWS)
    sampled_words = sum_by_source(
        (source, count_words(text)) for _, text, source in sampled_rows.elements()
    )
    for source, target in mix.sources.select("source", "target").collect():
        assert (
            abs(sampled_words[source] - target)
            <= max(count_words(row[1]) for row in ROWS if row[2] == source) / 2 + 1
        )


def test_mix_is_independent_of_input_partitioning(spark, mix):
    assert to_multiset(build_small_mix(spark, 7).pieces()) == to_multiset(mix.pieces())


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    skewed_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    docs = spark.range(0, 120_000, 1, 4).select(
        skewed_id.alias("doc_id"), lit("a b").alias("text")
    )
    with overridden(spark, CLUSTER_SETTINGS):
        mix = mix_sources(
            docs.withColumn("source", lit("web")),
            lit(1),
            2,
            2,
            block_words=64,
            shard_blocks=32,
        )
        sampled_df = mix.documents()
        doc_counts = Counter(sampled_df.toArrow()["doc_id"].to_pylist())
    assert (
        doc_counts.pop(0) == 80_000
        and len(doc_counts) == 80_000
        and set(doc_counts.values()) == {2}
    )
    shuffle_sizes = list(
        iter_shuffle_sizes(sampled_df._jdf.queryExecution().executedPlan())
    )
    assert max(map(max, shuffle_sizes)) < 0.15 * max(map(sum, shuffle_sizes))

    decile_counts = (
        mix.layout.filter("doc_id = 0")
        .groupBy(expr("offset div 24000"))
        .count()
        .collect()
    )
    assert [count for _, count in decile_counts] == pytest.approx([4000] * 10, rel=0.1)


def test_sources_with_null_weight_are_not_sampled(spark):
    usage_df = mix_sources(
        table(spark, ROWS), when(col("source") == "web", 1), budget=5, max_repeats=3
    ).usage()
    assert all(
        row.taken == (3 * row.size if row.source == "web" else 0)
        for row in usage_df.collect()
    )


@pytest.mark.parametrize(
    "marked, total, draws", [(7, 20, 9), (19, 20, 10), (0, 0, 0), (4000, 10_000, 5000)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    def uniform(outcome):
        return shiftrightunsigned(xxhash64("id", outcome), 11) / 2.0**53

    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (marked, total, draws)), uniform
    )
    samples = np.array(
        [row[0] for row in spark.range(2000).select(sample_col).collect()]
    )
    outcomes = range(max(samples.min() - 100, 0), samples.max() + 1)
    expected_pmf = [
        math.comb(marked, k)
        * math.comb(total - marked, draws - k)
        / math.comb(total, draws)
        for k in outcomes
    ]
    assert (
        np.abs(
            np.cumsum(expected_pmf) - [np.mean(samples <= k) for k in outcomes]
        ).max()
        < 0.04
    )


def test_empty_table(spark):
    empty_mix = mix_sources(table(spark, []), lit(1))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []
