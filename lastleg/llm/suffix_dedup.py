"""Byte-level substring deduplication using intervals of merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would shuffle every byte on each refinement pass. However, suffixes that share a long
prefix must also share its anchor, so the excerpts around repeated anchors are partitioned into buckets with no such
prefix in common. One Spark stage computes the BWT of each shard in a bucket. The next merges the shards using only
their BWTs, without re-sorting any suffixes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from lastleg.llm import bwt
from lastleg.llm.anchors import Anchors
from lastleg.llm.batches import (
    Batches,
    as_one_list,
    get_string_buffers,
    iter_groups,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from lastleg.llm.rows import ROW_KEY, stored
from lastleg.llm.spans import (
    FOUND_SPANS_SCHEMA,
    dedup_excerpts,
    build_span_columns,
    remove_spans,
)
from lastleg.llm.words import Bytes

# Repeated edges are assigned to pages, each covering 2**_PAGE_BITS bytes of one text.
_PAGE_BITS = 12

_SHARD_SCHEMA = """
    bucket long, symbols binary, sampled_rows array<int>, sampled_positions array<int>,
    digests array<binary>, copies array<long>, sizes array<int>
"""


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2**15,
    shards_per_merge: int = 10,
    path_bytes: int = 2**20,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once, counting overlapping occurrences.

    Duplicates are detected in the original input, and all occurrences are removed. Substrings never cross document
    boundaries. Each row's ``text`` is replaced by the removed ``spans`` (maximal, end exclusive), the byte counts
    ``n_removed`` and ``n_kept``, and the ``kept`` bytes, which may start or end mid-character. ``shard_bytes``,
    ``shards_per_merge`` and ``path_bytes`` limit task memory and do not affect the result.

    Null text is treated as empty, and nothing is removed from text shorter than ``length``. Null ids are allowed.
    Duplicate rows count as separate occurrences. Empty input produces empty output. Other columns are preserved unless
    their names collide with an output column.
    """
    excerpts = Anchors(Bytes, length, edge_length=max(1, length * 9 // 20)).excerpts(
        docs, _assign_paths_by_page, path_bytes
    )
    deduped = stored(dedup_excerpts(excerpts))
    total_bytes = deduped.agg(F.sum(F.length("excerpt"))).first()[0] or 1
    bucket = pmod(
        xxhash64("path"), math.ceil(total_bytes / (shard_bytes * shards_per_merge))
    )
    shard = bucket * shards_per_merge + pmod(xxhash64("digest"), shards_per_merge)
    transforms = map_batches(
        deduped.withColumns({"bucket": bucket, "shard": shard})
        .repartition("shard")
        .sortWithinPartitions("shard"),
        _transform_shards,
        _SHARD_SCHEMA,
    )
    transforms_by_bucket = transforms.repartition("bucket").sortWithinPartitions(
        "bucket"
    )
    spans = map_batches(
        transforms_by_bucket,
        partial(_find_repeated_intervals, length=length),
        FOUND_SPANS_SCHEMA,
    )
    return remove_spans(docs, excerpts, spans, Bytes)


def _assign_paths_by_page(steps: DataFrame) -> DataFrame:
    """Assign each repeated edge to the lowest-numbered page containing it, so a passage's edges tend to share a path."""
    page_id = shiftleft("key_hash", 32 - _PAGE_BITS).bitwiseOR(
        shiftright("first", _PAGE_BITS)
    )
    edge_paths = (
        steps.groupBy("edge")
        .agg(count("*").alias("steps"), F.min(page_id).alias("path"))
        .filter("steps > 1")
    )
    # Duplicate rows share a row key and are processed only once from here on.
    repeated_steps = steps.join(
        stored(edge_paths.drop("steps")), "edge"
    ).dropDuplicates([*ROW_KEY, "first"])
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("first")
    prev_end = lag(col("first") + col("windows")).over(doc_window)
    is_continuation = (prev_end == col("first")) & (
        lag("path").over(doc_window) == col("path")
    )
    with_heads = repeated_steps.withColumn(
        "head", when(is_continuation, None).otherwise(col("first"))
    )
    # Repetitive text can stay on one path indefinitely, so split walks into chunks of two pages.
    chunk_id = shiftright(col("first") - col("head"), _PAGE_BITS + 1)
    walks = with_heads.withColumn("head", F.max("head").over(doc_window)).groupBy(
        *ROW_KEY, "head", chunk_id, "path"
    )
    return walks.agg(F.min("first").alias("first"), F.sum("windows").alias("windows"))


def _transform_shards(batches: Batches) -> Iterator[list]:
    for shard in iter_groups(batches, "shard"):
        data, offsets = get_string_buffers(shard["excerpt"])
        symbols, *samples = bwt.transform(data, offsets)
        excerpt_metadata = shard["digest"], shard["copies"], np.diff(offsets) + 1
        yield [
            shard["bucket"][:1],
            [symbols.tobytes()],
            *map(as_one_list, (*samples, *excerpt_metadata)),
        ]


def _find_repeated_intervals(batches: Batches, length: int) -> Iterator[list[pa.Array]]:
    """Yield spans for merged BWT intervals (rows sharing a ``length``-byte prefix) with at least two occurrences."""
    for bucket in iter_groups(batches, "bucket"):
        shards = bwt.Shards(
            [_read_transform(bucket, row_index) for row_index in range(len(bucket))]
        )
        sizes, copies = (
            bucket[name].flatten().to_numpy() for name in ("sizes", "copies")
        )
        offsets = lengths_to_offsets(sizes)
        is_repeated = np.zeros(offsets[-1], bool)
        is_repeated[shards.positions()] = shards.interleave(length).sizes > 1
        # Each BWT row of a duplicated excerpt represents one occurrence per copy, so it is a repeat on its own.
        is_repeated[
            concat_ranges(offsets[:-1][copies > 1], sizes[copies > 1] - length)
        ] = True
        yield build_span_columns(
            bucket["digests"].flatten(), offsets, np.flatnonzero(is_repeated), length
        )


def _read_transform(shards: pa.RecordBatch, row_index: int) -> bwt.Transform:
    symbols, *samples = (shards[name][row_index] for name in bwt.Transform._fields)
    return bwt.Transform(
        np.frombuffer(symbols.as_py(), np.uint16),
        *(sample.values.to_numpy() for sample in samples)
    )
