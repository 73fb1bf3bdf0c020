"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame operations.

Texts are read once and do not need to be shuffled. Each input partition produces a run with one entry per distinct
text, sorted by digest. Runs are then merged along a k-nomial tree: each shuffle merges ``fan_in`` adjacent runs into
the first of them, keeping the top-ranked row per text. Runs are partitioned into digest ranges that merge in parallel,
so the root has the same parallelism as the leaves. However many duplicates a text has, it contributes at most
``fan_in`` entries to a merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lastleg.llm.rows import (
    WHITE_SPACE_CHARS,
    ROW_KEY,
    fetch_rows,
    row_key,
    stored,
    text_or_empty,
)

WHITE_SPACE = f"[{WHITE_SPACE_CHARS}]+"

# To guard against SHA-256 collisions, entries merge only if their byte length and witness also match.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]

# Length of the digest prefix that determines an entry's range.
_RANGE_BYTES = 2


def find_exact_duplicates(
    docs: DataFrame,
    ignored: str | None = WHITE_SPACE,
    fan_in: int = 8,
    compare_texts: bool = False,
) -> DataFrame:
    """Group documents whose texts are identical after removing matches of the ``ignored`` regex.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Each
    group keeps the row with the most code points in its original text, breaking ties by smallest id.

    Every merge is verified against a ``witness`` column, by default a second, independent hash. With ``compare_texts``
    it holds the text itself, which rules out hash collisions but shuffles each distinct text in every round.

    Null and empty texts are treated as equal. Null ids sort last in ties. Fully duplicate rows are all counted, but
    only one is kept. Empty input returns no rows. All other columns are dropped, regardless of name.
    """
    digests = _compute_digests(docs, ignored, compare_texts)
    # Both join sides are materialized, so Spark can split a skewed key (a heavily duplicated text) across tasks.
    return digests.join(stored(_merge_runs(digests, fan_in)), _DEDUP_KEY).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    ignored: str | None = WHITE_SPACE,
    fan_in: int = 8,
    compare_texts: bool = False,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    kept_keys = _merge_runs(
        _compute_digests(docs, ignored, compare_texts), fan_in
    ).select(*(f"best.{field}" for field in ROW_KEY))
    return fetch_rows(docs, kept_keys).select("row.*")


def _compute_digests(
    docs: DataFrame, ignored: str | None, compare_texts: bool
) -> DataFrame:
    """Compute each row's dedup key, ``run`` and ``rank`` among duplicates. Materialized to keep row ids stable."""
    normalized_text = (
        regexp_replace(text_or_empty(), ignored, "") if ignored else text_or_empty()
    )
    rank = struct(
        (-char_length(text_or_empty())).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        *row_key(docs),
        monotonically_increasing_id().alias("row"),
    )
    ranked = docs.select(
        normalized_text.alias("normal"),
        rank.alias("rank"),
        spark_partition_id().alias("run"),
    )
    return stored(
        ranked.select(
            unhex(sha2("normal", 256)).alias("digest"),
            octet_length("normal").alias("n_bytes"),
            (col("normal") if compare_texts else xxhash64("normal")).alias("witness"),
            "rank",
            "run",
        )
    )


def _merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into one, returning the ``best`` rank and ``group_size`` for each dedup key."""
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    last_run = digests.agg(F.max("run")).first()[0] or 0
    sort_keys = ["run", "range", *_DEDUP_KEY]
    with_range = digests.withColumn("range", substring("digest", 1, _RANGE_BYTES))
    runs = with_range.groupBy(*sort_keys).agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    stride = 1
    while stride <= last_run:
        stride *= fan_in
        shuffled = runs.withColumn("run", col("run") - col("run") % stride).repartition(
            "run", "range"
        )
        # The aggregation streams over the sorted entries and needs no additional shuffle.
        grouped = shuffled.sortWithinPartitions(*sort_keys).groupBy(*sort_keys)
        runs = grouped.agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
    return runs.drop("run", "range")
