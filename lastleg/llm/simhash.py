"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched by a self-join of their binary trie."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from lastleg.llm.batches import concat_ranges, with_computed_columns
from lastleg.llm.hamming_trie import find_spanning_edges
from lastleg.llm.rows import ROW_KEY, fetch_rows, row_key, stored, text_or_empty
from lastleg.llm.words import Words
from lastleg.operators.graphs import connected_components

SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, its 64-bit ``fingerprint``, and the smallest id in its component as
    ``component_id``. A fingerprint bit is set if it is set in the XXH64 hashes of more than half the text's shingles,
    which are built after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle.

    A text that is null or has no words gets fingerprint zero and is matched as usual. Null ids are ignored when
    choosing ``component_id``, so it is null only if every id in the component is null. Duplicate rows get identical
    results, and empty input produces empty output. All other columns are dropped, regardless of name.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    # Materialize both join sides so Spark can split partitions skewed by a large component or a frequent fingerprint.
    component_lookup = stored(
        members.join(stored(component_ids), "component").select(
            "fingerprint", "component_id"
        )
    )
    return fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` component, choosing the smallest id (nulls last)."""
    members = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    return fetch_rows(
        docs, representatives.select(*(f"first.{key_col}" for key_col in ROW_KEY))
    ).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    keyed_docs = docs.select("doc_id", *row_key(docs), "text")
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words)
    return stored(
        with_computed_columns(
            keyed_docs, [text_or_empty()], simhash_fn, "fingerprint long", drop=["text"]
        )
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` with its ``first`` row and its ``component``, deduplicating before the join."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return stored(joined.withColumn("component", coalesce("component", "fingerprint")))


def _compute_simhash(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.of(texts, lower=True)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.text_starts[:-1], n_shingles)
    starts = words.starts[shingle_starts]
    ends = words.starts[shingle_starts + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        words.data.tobytes().__getitem__,
        map(slice, memoryview(starts), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        "<u8",
        len(shingle_starts),
    )

    # Counting byte values takes an eighth of the work of counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    ]
