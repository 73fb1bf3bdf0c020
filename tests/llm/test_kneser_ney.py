import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from lastleg.llm import kneser_ney
from lastleg.llm.hash_arrays import HashTable
from tests.llm.corpora import (
    make_edge_case_documents,
    make_text,
    table,
    with_conflicting_columns,
)

START, END = "start", "end"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] == START else 1
        self.followers = defaultdict(Counter)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][count] += 1
        self.discounts = {
            length: self.estimated(Counter(counts.values()))
            for length, counts in self.counts.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    @staticmethod
    def estimated(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            if (
                min(
                    discounts := [
                        1 - 2 * y * n[2] / n[1],
                        2 - 3 * y * n[3] / n[2],
                        3 - 4 * y * n[4] / n[3],
                    ]
                )
                > 0
            ):
                return [0, *discounts]
        return [0, *kneser_ney.FALLBACK_DISCOUNTS]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count_of_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not count_of_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discount_mass = sum(
            discounts[min(c, 3)] * n for c, n in count_of_counts.items()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(c * n for c, n in count_of_counts.items())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize("order, shard_tokens", [(1, 2**19), (3, 400), (4, 2**19)])
def test_scores_match_reference_model(spark, folder, order, shard_tokens):
    train_rows = make_edge_case_documents(5000)
    held_out_rows = [(50, make_text(50, 300), None), (51, "never SEEN ka lo", None)]
    kneser_ney.train(
        with_conflicting_columns(table(spark, train_rows)),
        order,
        folder / "a model",
        shard_tokens,
    )
    model = kneser_ney.KneserNeyModel.load(folder / "a model")
    reference = ReferenceKneserNey([text for _, text, _ in train_rows], order)
    counts = Counter(token for _, text, _ in train_rows for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    scored_rows = model.score(
        with_conflicting_columns(table(spark, train_rows + held_out_rows))
    ).collect()
    assert len(scored_rows) == len(train_rows + held_out_rows)
    for row in scored_rows:
        doc_tokens = tokens(row.tags["k"])
        laplace_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (laplace_score, reference.score(row.tags["k"])), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(doc_tokens)))


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([make_text(seed, 200) for seed in range(5)], 3)
    vocabulary = [ngram[0] for ngram in reference.counts[1]] + ["unknown"]
    for context in [
        (START, START),
        *(ngram[:2] for ngram in list(reference.counts[3])[:5]),
        ("unknown", b"ka"),
    ]:
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_empty_tables(spark):
    model = kneser_ney.train(table(spark, []))
    assert model.score(table(spark, [])).collect() == []
    (row,) = model.score(table(spark, [(1, "two words", None)])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_train_rejects_non_empty_output_folder(spark, folder):
    (folder / "precious").create_text("kept")
    with pytest.raises(FileExistsError):
        kneser_ney.train(table(spark, []), folder=folder)


@pytest.mark.parametrize("size", [1, 7, 5000])
@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_hash_table_finds_only_stored_keys(tmp_path, size, key_type):
    hashes = np.sort(
        np.random.default_rng(size).integers(0, 2**64, 2 * size + 1, np.uint64)
    )
    values = np.arange(2 * size).reshape(2, size) + 1
    hash_table = HashTable(str(tmp_path), 2)
    hash_table.write(3, hashes[1::2], values, key_type)
    positions, actual_values = hash_table.find(np.full(len(hashes), 3), hashes)
    assert positions[1::2].tolist() == list(range(size)) and np.array_equal(
        actual_values[:, 1::2], values
    )
    assert set(positions[::2]) == {-1} and not actual_values[:, ::2].any()
    assert set(hash_table.find(np.full(len(hashes), 4), hashes)[0]) == {-1}
