"""Removing repeated passages of words, found along the compacted paths of a de Bruijn graph."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from lastleg.llm.anchors import Anchors
from lastleg.llm.batches import (
    Batches,
    map_batches,
    concat_ranges,
    rows_to_binary,
    slices,
    align_batches_to_groups,
)
from lastleg.llm.de_bruijn import compacted_paths
from lastleg.llm.spans import (
    FOUND_SPANS_SCHEMA,
    dedup_excerpts,
    build_span_columns,
    remove_spans,
)
from lastleg.llm.words import Words


def remove_repeated_words(
    docs: DataFrame, window: int = 35, path_bytes: int = 2**20
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Duplicates are detected in the original input, and all occurrences are removed. Words are split on ASCII whitespace
    and compared exactly. Each row's ``text`` is replaced by the removed ``spans`` (word positions, end exclusive), the
    word counts ``n_removed`` and ``n_kept``, and the ``kept`` words joined by single spaces. ``path_bytes`` limits how
    much text a task compares at once and does not affect the result.

    Null text is treated as empty, and nothing is removed from text shorter than the window. Null ids are allowed.
    Duplicate rows count as separate occurrences. Empty input produces empty output. Other columns are preserved unless
    their names collide with an output column.
    """
    excerpts = Anchors(Words, window, edge_length=max(1, window * 3 // 7)).excerpts(
        docs, compacted_paths, path_bytes
    )
    excerpts_by_path = (
        dedup_excerpts(excerpts).repartition("path").sortWithinPartitions("path")
    )
    spans = map_batches(
        excerpts_by_path, partial(_verify_spans, window=window), FOUND_SPANS_SCHEMA
    )
    return remove_spans(docs, excerpts, spans, Words).withColumn(
        "kept", rtrim(col("kept").cast("string"))
    )


def _verify_spans(batches: Batches, window: int) -> Iterator[list]:
    """Find duplicate spans by exact comparison of the word windows in each path's excerpts."""
    for batch in align_batches_to_groups(slices(batches, "excerpt", 2**18), "path"):
        words = Words.of(batch["excerpt"])
        n_windows = words.counts - window + 1
        starts = concat_ranges(words.text_starts[:-1], n_windows)
        ngrams = sliding_window_view(words.distinct()[1], window)[starts]
        ngram_ids = rows_to_binary(ngrams).dictionary_encode().indices.to_numpy()
        occurrences = np.bincount(
            ngram_ids, np.repeat(batch["copies"].to_numpy(), n_windows)
        )
        yield build_span_columns(
            batch["digest"],
            words.text_starts,
            starts[occurrences[ngram_ids] > 1],
            window,
        )
