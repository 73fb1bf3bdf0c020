"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage consumes the previous stage's output, and all but the last preserve the input schema. Null text is treated
as empty, and a null source or id is treated as a regular value. Identical rows are deduplicated. Empty input produces
empty output. See each operator's docstring for its tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession

from lastleg.llm import bpe, exact_dedup, jobs, simhash, toxicity
from lastleg.llm.rows import stored
from lastleg.sources.datasets import ensure_min_partitions, read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labelled documents, excluding the 20% holdout."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(
        ensure_min_partitions(docs), toxicity.THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by a SimHash Hamming distance of at most 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the source weights, then shuffle the result."""
    return jobs.build_standard_mix(docs).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids``, with digests of the tokens and of the decoded text."""
    encoded = bpe.round_trip(
        docs.select("doc_id", "source", "text"),
        bpe.Vocabulary.read(jobs.VOCABULARY_FILE),
    )
    return encoded.select("doc_id", *jobs.token_digests(), "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents``. Each stage's output is written to shared storage and read back."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
