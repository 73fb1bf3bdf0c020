import hashlib

import pytest

from lastleg.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    to_multiset,
    null_last,
    make_edge_case_documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)


def expected(rows: list) -> list[tuple]:
    groups = {}
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), null_last(row[0]))
    ):
        groups.setdefault(b"".join((text or "").encode().split()), []).append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(normalized_text).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "partitions, fan_in, compare_texts", [(1, 8, False), (11, 2, False), (11, 3, True)]
)
def test_groups_match_brute_force_for_any_merge_tree(
    spark, partitions, fan_in, compare_texts
):
    rows = make_edge_case_documents() + [
        (100 + i, "much copied" + " " * (i % 3), "web") for i in range(40)
    ]
    docs = with_conflicting_columns(table(spark, rows, partitions))
    result = find_exact_duplicates(docs, fan_in=fan_in, compare_texts=compare_texts)
    assert to_multiset(result) == to_multiset(expected(rows))
    assert not uses_python_udf(result)


def test_deduplication_preserves_schema_and_row_values(spark):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text", "source")) <= to_multiset(
        rows
    )
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        [row[0]] for row in expected(rows) if row[3]
    )


def test_whitespace_is_significant_when_not_ignored(spark):
    result = find_exact_duplicates(
        table(spark, [(1, "a b", None), (2, "ab", None)]), ignored=None
    )
    assert all(row.kept for row in result.collect())


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
