"""Minimizer-based grouping of corpus passages that may share a window of words or bytes.

Each window is anchored at its minimizer, the k-mer with the smallest hash, called its *edge*. Identical windows have
the same edge regardless of position, and a text has only about one edge per half window (Roberts et al., 2004). The
caller groups repeated edges into *paths*, and each walk along a path is extracted from its text as an excerpt.

Every window is then in at most one excerpt, and all copies of a duplicate window are in excerpts of the same path.
Hashes only generate candidates: a collision adds excerpts, and the caller compares their actual content.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, struct, xxhash64

from lastleg.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slices,
)
from lastleg.llm.rows import (
    ROW_KEY,
    row_key,
    stored,
    materialize_with_count,
    text_or_empty,
)
from lastleg.llm.words import Bytes, Words, hash_windows

# Periodic text repeats the same edge. These steps are merged into runs of about this many windows.
_WINDOWS_PER_ITERATION = 1024

_POSITION_MASK = np.uint64(2**32 - 1)
_SOURCE_SCHEMA = "key_id long, key_hash long, first int"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a text index, first window, window count, and edge or path id."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    name: np.ndarray


@dataclass(frozen=True)
class Anchors:
    """Minimizer anchors for windows of ``window`` units (words or bytes), using k-mers of ``edge_length`` units."""

    unit: type[Words] | type[Bytes]
    window: int
    edge_length: int

    def __post_init__(self):
        if not 1 <= self.edge_length <= self.window:
            raise ValueError("an edge must not be empty, or longer than a window")

    def excerpts(
        self,
        docs: DataFrame,
        assign_paths: Callable[[DataFrame], DataFrame],
        path_bytes: int,
    ) -> DataFrame:
        """Return each walk along a repeated ``path`` with its row key, ``first`` unit position and ``excerpt``.

        ``assign_paths`` takes all steps (row key, first, windows, edge) and merges those on repeated edges into walks
        (row key, first, windows, path). It must assign every occurrence of an edge to the same path.

        Each path is limited to ``path_bytes`` of distinct excerpts, unless it is a single window. Oversized paths, such
        as a licence that appears in many different contexts, are split using progressively longer edges.
        """
        texts = docs.select(
            *row_key(docs), text_or_empty().cast("binary").alias("text")
        )
        steps = stored(
            map_batches(texts, self._walk, f"{_SOURCE_SCHEMA}, windows int, edge long")
        )
        walk_struct = struct("first", "windows", "path")
        walks = (
            assign_paths(steps)
            .groupBy(*ROW_KEY)
            .agg(collect_list(walk_struct).alias("paths"))
        )
        schema = f"{_SOURCE_SCHEMA}, path long, excerpt binary"
        pending = stored(
            map_batches(texts.join(stored(walks), ROW_KEY), self._cut_out, schema)
        )
        completed, refined = pending.limit(0), self
        while refined.edge_length < self.window:
            oversized, num_oversized = materialize_with_count(
                _find_oversized_paths(pending, path_bytes)
            )
            if not num_oversized:
                break
            refined = replace(
                refined,
                edge_length=self.window - (self.window - refined.edge_length) // 4,
            )
            completed = completed.unionByName(
                pending.join(oversized, "path", "left_anti")
            )
            pending = stored(
                map_batches(
                    pending.join(oversized, "path", "left_semi"),
                    refined._cut_again,
                    schema,
                )
            )
        return completed.unionByName(pending)

    def _walk(self, batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            steps = self._steps(self.unit.of(batch["text"]))
            yield [
                *(batch[key].take(steps.text) for key in ROW_KEY),
                steps.first,
                steps.windows,
                steps.name,
            ]

    def _cut_out(self, batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            fields = (
                batch["paths"].value_parent_indices(),
                *batch["paths"].flatten().flatten(),
            )
            walks = _WindowRuns(*(field.to_numpy() for field in fields))
            yield self._excerpt_columns(batch, self.unit.of(batch["text"]), walks, 0)

    def _cut_again(self, batches: Batches) -> Iterator[list]:
        # Use smaller slices because excerpts overlap more as edges get longer.
        for batch in slices(batches, "excerpt", 2**15):
            texts = self.unit.of(batch["excerpt"])
            steps = self._steps(texts)
            yield self._excerpt_columns(
                batch, texts, steps, batch["first"].to_numpy()[steps.text]
            )

    def _excerpt_columns(
        self,
        batch: pa.RecordBatch,
        texts: Words | Bytes,
        runs: _WindowRuns,
        base_offset: np.ndarray | int,
    ) -> list:
        first_unit = texts.text_starts[runs.text] + runs.first
        starts = texts.byte_offsets(first_unit)
        lengths = (
            texts.byte_offsets(first_unit + runs.windows + self.window - 1) - starts
        )
        excerpts = to_binary_array(
            texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        return [
            *(batch[key].take(runs.text) for key in ROW_KEY),
            base_offset + runs.first,
            runs.name,
            excerpts,
        ]

    def _steps(self, texts: Words | Bytes) -> _WindowRuns:
        """Return the runs of consecutive windows that share the same minimizer occurrence."""
        kmer_hashes = hash_windows(texts.symbols(), self.edge_length)
        minimizers = kmer_hashes & ~_POSITION_MASK
        minimizers |= np.arange(len(kmer_hashes), dtype=np.uint64)
        span = 1
        kmers_per_window = self.window - self.edge_length + 1
        while span < kmers_per_window:
            shift = min(span, kmers_per_window - span)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            span = span + shift

        text_starts = texts.text_starts
        start_limits = np.maximum(text_starts[1:] - self.window + 1, text_starts[:-1])
        boundaries = np.unique(
            np.concatenate([find_run_starts(minimizers), text_starts, start_limits])
        )
        text_idx = np.searchsorted(text_starts, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < start_limits[text_idx]
        text_idx = text_idx[in_bounds]
        starts = boundaries[:-1][in_bounds]
        counts = np.diff(boundaries)[in_bounds]
        edges = kmer_hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        starts = starts - text_starts[text_idx]

        # Leave the first step of each loop unmerged so that its edge is still detected as repeated.
        loop_starts = find_run_starts(text_idx, edges)
        loop_offsets = starts - np.repeat(
            starts[loop_starts], np.diff(loop_starts, append=len(starts))
        )
        run_idx = find_run_starts(
            text_idx, edges, -loop_offsets // _WINDOWS_PER_ITERATION
        )
        return _WindowRuns(
            text_idx[run_idx],
            starts[run_idx],
            np.add.reduceat(counts, run_idx),
            edges[run_idx],
        )


def _find_oversized_paths(excerpts: DataFrame, path_bytes: int) -> DataFrame:
    deduped = excerpts.select(
        "path", xxhash64("excerpt"), length("excerpt").alias("size")
    ).distinct()
    return (
        deduped.groupBy("path")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > path_bytes)
        .select("path")
    )
