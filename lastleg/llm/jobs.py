"""Jobs that run each operator on a dataset folder with its production parameters.

Jobs return per-row metrics and digests for comparing two runs or two corpora. The folder contains
``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lastleg.llm import (
    bpe,
    exact_dedup,
    kneser_ney,
    mixing,
    neighbours,
    pii,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from lastleg.llm.pii_candidates import KINDS
from lastleg.llm.pii_examples import generate_annotated_examples
from lastleg.sources.datasets import ensure_min_partitions, read_input

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.round_trip(
        _read_repartitioned_texts(spark, data_dir),
        bpe.Vocabulary.read(VOCABULARY_FILE, tokenizer_dir),
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SimHash of each text's four-word shingles and cluster texts linked within Hamming distance 4."""
    groups = simhash.find_near_duplicates(
        _read_repartitioned_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text's PII spans (email, IP address, card, phone), and count and hash those marked ``certain``."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        return concat_ws(
            ",",
            transform(
                by_kind, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return (
        pii.train(generate_annotated_examples(spark))
        .find(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(certain_spans, kind))
                .cast("long")
                .alias(f"n_{kind}")
                for kind in KINDS
            ),
            sha2(format_spans(certain_spans), 256).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of four of five folds, then score all documents."""
    scored = train_toxicity_model(spark, data_dir).score(
        _read_repartitioned_texts(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the dataset's labels, holding out one of five folds."""
    return toxicity.train(
        _read_texts(spark, data_dir),
        read_input(spark, data_dir, "labels").filter(~in_fold(0, of=5)),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence, returning word counts and a digest of the remaining text."""
    return substring_dedup.remove_repeated_words(
        _read_repartitioned_texts(spark, data_dir), window=35
    ).select(
        "doc_id",
        (col("n_kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Train a Kneser-Ney model on six of seven folds, then score all documents."""
    docs = _read_repartitioned_texts(spark, data_dir).withColumn(
        "held_out", in_fold(2, of=7)
    )
    model = kneser_ney.train(docs.filter(~col("held_out")), order)
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return build_standard_mix(_read_texts(spark, data_dir, "source")).usage()


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, cycling source weights of 5, 2 and 1, with at most two epochs each."""
    return mixing.mix_sources(
        docs, mixing.cycle_weights([5, 2, 1]), budget=1.5, max_repeats=2
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical apart from whitespace and identify the row to keep in each group."""
    return exact_dedup.find_exact_duplicates(_read_texts(spark, data_dir))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, relaxation: float = 4.0
) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), 5, relaxation
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring, returning counts and a digest of the remaining text."""
    return suffix_dedup.remove_repeated_bytes(
        _read_repartitioned_texts(spark, data_dir), length=200
    ).select(
        "doc_id",
        (col("n_kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(_read_texts(spark, data_dir))
