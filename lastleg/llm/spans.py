"""Map duplicate spans found in excerpts back to their source documents and remove them."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, sha2, struct, unhex

from lastleg.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    find_run_starts,
    with_computed_columns,
)
from lastleg.llm.rows import (
    ROW_KEY,
    named,
    columns_except,
    row_key,
    stored,
    text_or_empty,
)
from lastleg.llm.words import Bytes, Words

# Schema of the duplicate spans found in distinct excerpts. End offsets are exclusive.
FOUND_SPANS_SCHEMA = "digest binary, start int, end int"


def dedup_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate on ``path`` and ``excerpt``, adding the excerpt's ``digest`` and its number of ``copies``."""
    return (
        excerpts.groupBy("path", "excerpt")
        .agg(count("*").alias("copies"))
        .withColumn("digest", _excerpt_digest())
    )


def build_span_columns(
    digests: pa.Array, text_starts: np.ndarray, positions: np.ndarray, window: int
) -> list:
    """Build the ``FOUND_SPANS_SCHEMA`` columns from ascending window start positions in the concatenated excerpts."""
    bounds = np.union1d(
        find_run_starts(positions - np.arange(len(positions))),
        np.searchsorted(positions, text_starts),
    )
    text_ids, starts, ends = _merge_spans(
        text_starts, positions[bounds[:-1]], positions[bounds[1:] - 1] + window
    )
    return [
        digests.take(text_ids),
        starts - text_starts[text_ids],
        ends - text_starts[text_ids],
    ]


def remove_spans(
    docs: DataFrame,
    excerpts: DataFrame,
    spans: DataFrame,
    unit: type[Words] | type[Bytes],
) -> DataFrame:
    """Replace ``text`` with the removed ``spans``, ``n_removed``, ``n_kept`` and the ``kept`` bytes."""
    # Materialize the spans so Spark can split join partitions skewed by a heavily duplicated excerpt.
    matches = excerpts.select(
        *ROW_KEY, "first", _excerpt_digest().alias("digest")
    ).join(stored(spans), "digest")
    span = struct(
        *((col("first") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans_by_row = stored(
        matches.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))
    )
    keyed_docs = docs.select(
        *row_key(docs),
        struct(*map(named, columns_except(docs, ["spans"]))).alias("row")
    )
    return with_computed_columns(
        keyed_docs.join(spans_by_row, ROW_KEY, "left").select("row.*", "spans"),
        [text_or_empty().cast("binary"), col("spans")],
        partial(_cut_spans, unit=unit),
        "spans array<struct<start int, end int>>, n_removed long, n_kept long, kept binary",
        drop=["text"],
    )


def _excerpt_digest() -> Column:
    return unhex(sha2("excerpt", 256))


def _merge_spans(
    text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Return text indices, starts and ends, sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(text_starts, starts, side="right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    return text_ids[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _cut_spans(
    texts: pa.Array, spans: pa.Array, unit: type[Words] | type[Bytes]
) -> list:
    sequence = unit.of(texts)
    text_starts = sequence.text_starts
    bases = text_starts[spans.value_parent_indices().to_numpy()]
    text_ids, starts, ends = _merge_spans(
        text_starts, *(bases + pos.to_numpy() for pos in spans.flatten().flatten())
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(text_starts)))
    n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    merged = pa.StructArray.from_arrays(
        [starts - text_starts[text_ids], ends - text_starts[text_ids]], ["start", "end"]
    )

    byte_bounds = sequence.byte_offsets(np.column_stack([starts, ends]).ravel())
    segment_lengths = np.diff(byte_bounds, prepend=0, append=len(sequence.data))
    kept_bytes = sequence.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    kept_offsets = (
        sequence.byte_offsets(text_starts)
        - lengths_to_offsets(segment_lengths[1::2])[span_offsets]
    )
    spans_by_text = pa.ListArray.from_arrays(span_offsets, merged)
    return [
        spans_by_text,
        n_removed,
        np.diff(text_starts) - n_removed,
        to_binary_array(kept_bytes, kept_offsets),
    ]
