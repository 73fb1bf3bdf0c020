"""Tests for the jobs and the pipeline on the supplied corpus and on edge-case datasets."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lastleg.llm import bpe, job_sql, jobs
from lastleg.llm.rows import stored
from tests.comparison import assert_same_rows, to_rows
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_pii import find_standard_spans
from tests.llm.test_simhash import hamming_distances, fingerprint, label_components


def sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> list[tuple]:
    paths = [Path(data_dir, f"{name}.parquet") for name in ("documents", "embeddings")]
    with duckdb.connect() as connection:
        for name, arrow_table in (
            {path.stem: pq.read_table(path) for path in paths if path.exists()}
            | extra_tables
        ).items():
            connection.register(name, arrow_table)
        return connection.sql(statement).fetchall()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpora(spark, datasets, tmp_path_factory) -> dict[str, str]:
    # Toxic examples are synthetic text with an insult inserted.
    labelled_rows = [
        (
            100 + n,
            f"{make_text(n, 20)} {'idiot' * (n % 2)} {make_text(n + 500, 9)}",
            "web",
        )
        for n in range(20, 100)
    ]
    rows_by_corpus = {
        "odd": make_edge_case_documents(3000) + labelled_rows,
        "no text": [(100, None, None), (101, "", None)],
        "no rows": [],
    }
    data_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in rows_by_corpus}
    for name, rows in rows_by_corpus.items():
        docs = table(spark, rows)
        with_conflicting_columns(docs).write.parquet(
            f"{data_dirs[name]}/documents.parquet"
        )
        labels_df = docs.filter("doc_id >= 100").selectExpr(
            "doc_id", "int(doc_id % 2) AS toxic"
        )
        labels_df.write.parquet(f"{data_dirs[name]}/labels.parquet")
    return {**data_dirs, "supplied": datasets["sf0.001"]}


@pytest.mark.parametrize("corpus", ["supplied", "odd"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_groups, job_sql.EXACT_GROUPS_SQL),
        (jobs.repeated_passages, job_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact groups", "repeated passages"],
)
def test_job_matches_reference_sql(spark, corpora, corpus, job, statement):
    assert_same_rows(job(spark, corpora[corpus]), sql(statement, corpora[corpus]))


@pytest.mark.parametrize(
    "job",
    [
        jobs.bpe_round_trip,
        jobs.simhash_groups,
        jobs.toxicity_scores,
        jobs.repeated_passages,
        jobs.language_model_scores,
        jobs.source_mix,
        jobs.repeated_bytes,
    ],
)
def test_null_or_empty_text_yields_one_row_per_document_without_nulls(
    spark, corpora, job
):
    rows = job(spark, corpora["no text"]).drop("source").collect()
    assert sorted(row.doc_id for row in rows) == [100, 101] and not any(
        None in tuple(row) for row in rows
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, corpora):
    doc_ids = [
        doc_id for (doc_id,) in sql("SELECT doc_id FROM documents", corpora["supplied"])
    ]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
            ],
        }
    )
    scores_df = stored(jobs.language_model_scores(spark, corpora["supplied"]))
    assert_same_rows(
        scores_df.drop("score", "perplexity"),
        sql(job_sql.UNIGRAM_SCORES_SQL, corpora["supplied"], folds=folds),
    )
    assert (
        scores_df.filter("held_out").selectExpr("sum(score - base_score)").first()[0]
        > 0
    )


def test_personal_data_reports_spans_by_kind_without_false_positives(spark, corpora):
    text_by_id = dict(sql("SELECT doc_id, text FROM documents", corpora["supplied"]))
    results = jobs.personal_data(spark, corpora["supplied"]).collect()
    assert len(results) == len(text_by_id) and any(row.spans for row in results)
    for row in results:
        spans = find_standard_spans(text_by_id[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            sha256(serialised_spans),
            serialised_spans,
        )


def test_toxicity_has_high_precision_and_recall_on_held_out_labels(spark, datasets):
    labels_df = spark.read.parquet(f"{datasets['sf0.1']}/labels.parquet")
    scored_df = (
        jobs.toxicity_scores(spark, datasets["sf0.1"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_neighbours_have_high_recall_and_exact_scores(spark, datasets):
    expected = {
        (query_id, neighbour_id): score
        for query_id, neighbour_id, score in sql(
            job_sql.EXACT_NEIGHBOURS_SQL, datasets["sf0.1"]
        )
    }
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in to_rows(
            jobs.nearest_neighbours(spark, datasets["sf0.1"])
        )
    }
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.95 * len(
        expected
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected
    )


@pytest.mark.parametrize("corpus", ["supplied", "odd"])
def test_each_pipeline_stage_produces_expected_output(spark, corpora, corpus):
    docs = input_df = spark.read.parquet(f"{corpora[corpus]}/documents.parquet")
    snapshots = [to_multiset(docs.select("doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpora[corpus]))
        assert docs.dtypes == input_df.dtypes
        snapshots.append(to_multiset(docs.select("doc_id", "text")))
    raw, non_toxic, exact_deduped, near_deduped, mixed = snapshots

    assert (
        raw > non_toxic > exact_deduped >= near_deduped
        and non_toxic.total() > 0.55 * raw.total()
    )
    assert not any(" idiot " in (text or "") for _, text in non_toxic)
    assert exact_deduped.total() == len(
        {b"".join((text or "").encode().split()) for _, text in non_toxic}
    )
    assert near_deduped.total() == len(
        set(
            label_components(
                hamming_distances([fingerprint(text) for _, text in exact_deduped]) <= 4
            )
        )
    )
    assert mixed <= near_deduped + near_deduped and max(mixed.values()) == 2

    encoding = make_tiktoken_encoding(bpe.Vocabulary.read(jobs.VOCABULARY_FILE))
    expected = [
        (doc_id, encoding.encode_ordinary(text), text)
        for doc_id, text in mixed.elements()
    ]
    assert to_multiset(
        corpus_pipeline.tokenise(spark, docs, corpora[corpus]).drop(
            "source", "token_ids"
        )
    ) == to_multiset(
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text))
        for doc_id, token_ids, text in expected
    )


def test_pipeline_handles_empty_corpus(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["no rows"]).collect() == []
