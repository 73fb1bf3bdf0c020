"""Tests for the toxicity classifier, using synthetic text with insults inserted."""

from itertools import combinations

import pyarrow as pa
import pytest

from lastleg.llm import toxicity
from lastleg.llm.string_kernel import (
    GAP_DECAY,
    LENGTHS,
    MAX_SKIPPED,
    Bags,
    compute_kernel_matrix,
)
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    make_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["idiot", "worthless", "dummkopf", "imbécile"]


def make_sentence(seed: int, insult: str = "") -> str:
    return f"{make_text(seed, 6)} {insult} {make_text(seed + 1, 5)}."


def make_labelled_documents(spark, count: int):
    insults = [INSULTS[n // 3 % 4] if n % 3 == 0 else "" for n in range(count)]
    texts = [
        f"{make_sentence(9 * n)} {make_sentence(9 * n + 2, word)} {make_sentence(9 * n + 4)}"
        for n, word in enumerate(insults)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(count)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    docs = table(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        + [(2, None, None), (None, "x", None)],
    )
    return with_conflicting_columns(docs), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return toxicity.train(
        *make_labelled_documents(spark, 300), sample_rows=150, landmarks=128
    )


def scores(spark, model, texts: list) -> list[float]:
    scored_df = model.score(
        table(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])
    )
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


def test_detects_plain_and_obfuscated_insults_in_unseen_text(spark, model):
    obfuscated = ["IDIOT!", "i d i o t", "i.d.i.o.t", "id*iot", "idxiot", "worthhless"]
    obfuscated += ["dumm-kopf", "du-dummkopf", "imbé\N{ZERO WIDTH SPACE}cile"]
    assert (
        min(
            scores(
                spark,
                model,
                [make_sentence(9000, word) for word in INSULTS + obfuscated],
            )
        )
        > 0.5
    )
    assert (
        max(scores(spark, model, [make_sentence(9000 + 2 * n) for n in range(100)]))
        < 0.5
    )


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = make_text(77, 50_000)
    clean_score, toxic_score = scores(
        spark, model, [clean_text, clean_text + " worthless idiot." * 200]
    )
    assert clean_score < 0.5 < toxic_score


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, model):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, [*rows, (15, "You idiot", "web")]))
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(
        filtered_df.select("doc_id", "text", "source", "score")
    ) == to_multiset((*row, "mine") for row in rows)
    assert all(0 <= score < 0.5 for score in scores(spark, model, [None, "", "?!"]))


def test_trains_on_labelled_sentences(spark):
    labels = [n % 2 == 0 for n in range(60)]
    model = toxicity.train_on_sentences(
        [make_sentence(2 * n, "idiot" * label) for n, label in enumerate(labels)],
        labels,
        64,
    )
    assert [
        score > 0.5
        for score in scores(
            spark, model, [make_sentence(500, "idiot"), make_sentence(500)]
        )
    ] == [True, False]


def test_predicts_non_toxic_when_trained_without_both_classes(spark, model):
    docs, labels_df = make_labelled_documents(spark, 9)
    for train_labels_df in (labels_df.limit(0), labels_df.filter("toxic = 0")):
        assert (
            max(scores(spark, toxicity.train(docs, train_labels_df), ["idiot", None]))
            < 0.5
        )
    assert model.score(table(spark, [])).collect() == []


def test_kernel_equals_sum_over_shared_subsequences():
    def extract_subsequences(word: str) -> list[tuple[str, float]]:
        padded = f"|{word}|"
        index_tuples = (
            indices
            for length in LENGTHS
            for indices in combinations(range(len(padded)), length)
        )
        indices_with_gaps = (
            (indices, indices[-1] - indices[0] + 1 - len(indices))
            for indices in index_tuples
        )
        weighted = [
            ("".join(padded[i] for i in indices), GAP_DECAY**gap)
            for indices, gap in indices_with_gaps
            if gap <= MAX_SKIPPED
        ]
        return [
            (subsequence, weight / sum(w * w for _, w in weighted) ** 0.5)
            for subsequence, weight in weighted
        ]

    words = ["idiot", "idxiot", "idiom", "banana", "a", "ßé"]
    terms = Bags.of(pa.array(words)).terms
    vectors = [extract_subsequences(word) for word in words]
    expected = [
        sum(v * w for s, v in left for t, w in right if s == t)
        for left in vectors
        for right in vectors
    ]
    assert compute_kernel_matrix(terms, terms).ravel() == pytest.approx(expected)
