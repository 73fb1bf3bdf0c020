"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lastleg.llm import pii
from lastleg.llm.boosting import BoostedTrees
from lastleg.llm.pii_examples import generate_annotated_examples
from tests.llm.corpora import (
    make_edge_case_documents,
    make_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


STANDARD_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_standard_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark) -> pii.PiiDetector:
    return pii.train(generate_annotated_examples(spark))


def redact_texts(spark, detector, texts) -> list:
    docs = table(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], 1)
    return [
        text
        for _, text in sorted(detector.redact(docs).select("doc_id", "text").collect())
    ]


def test_spans_marked_certain_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@. -+()0129aé😀\n",
        "a@b.c",
        "x.org",
        "10.0.",
        "255.",
        "256.",
        "0001",
        "4111 1111 ",
        "1111",
        "+49 30 ",
    ]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=25)), None) for n in range(1500)
    ]
    rows.append(
        (0, "😀 4111-1111-1111-1111 a@b.cd_e@f.gh 1.2.3.4.5.6.7.8 999.1.2.3.4", None)
    )
    spans_df = detector.find(with_conflicting_columns(table(spark, rows)))
    assert not uses_python_udf(spans_df)
    results = spans_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert sorted(span[:3] for span in row.spans if span.certain) == sorted(
            find_standard_spans(row.text)
        )


def test_ambiguous_spans_are_classified_by_context_and_format(spark, detector):
    cases = {
        "Please call 5550104477 tonight": "Please call [PHONE] tonight",
        "Your order 5550104477 is late": "Your order 5550104477 is late",
        "😀 kim (at) example (dot) org\ufeff!": "😀 [EMAIL]\ufeff!",
        "seen 2001:db8:aa::1f and 192.0.2.7": "seen [IP] and [IP]",
        "so +1 (202) 555-0143 4111111111111111 then": "so [PHONE] [CARD] then",
        "On 2024-01-15 at 12:30:45 look at example.com, v2.0.": "On 2024-01-15 at 12:30:45 look at example.com, v2.0.",
        "": "",
        None: None,
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_detector_has_high_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_annotated_examples(spark, 8000).join(
        generate_annotated_examples(spark), "text", "left_anti"
    )
    rows = detector.find(held_out_df.withColumnRenamed("spans", "truth")).collect()
    true_spans, predicted_spans = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("truth", "spans")
    )
    assert len(true_spans) > 500
    assert len(true_spans & predicted_spans) > 0.97 * max(
        len(true_spans), len(predicted_spans)
    )


def test_long_texts_are_scanned_without_truncation(spark, detector):
    texts = ["7" * 200_000, "a" * 200_000 + " @", "a@b" + ".c" * 100_000]
    texts += ["é 10.0.0.1; " * 5000, make_text(0, 50_000) + " a@b.c"]
    expected = [
        *texts[:2],
        "[EMAIL]",
        "é [IP]; " * 5000,
        make_text(0, 50_000) + " [EMAIL]",
    ]
    assert redact_texts(spark, detector, texts) == expected


def test_empty_tables(spark, detector):
    assert detector.find(table(spark, [])).collect() == []
    untrained_detector = pii.train(generate_annotated_examples(spark, 0))
    assert redact_texts(spark, untrained_detector, ["call 555-010-4477 or a@b.c"]) == [
        "call 555-010-4477 or [EMAIL]"
    ]


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) != (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels)
    assert np.array_equal(trees.margins(features) > 0, labels)
    margins_df = spark.createDataFrame(zip(features.tolist()), "f array<int>").select(
        expr(trees.sql("f"))
    )
    assert [row[0] for row in margins_df.collect()] == pytest.approx(
        trees.margins(features)
    )
