"""Pack counts into compressed blocks for shuffling. One Spark row per n-gram would take several times the space.

Each record is a column of an integer matrix. The leading rows form the key, and the remaining rows are values to sum.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from lastleg.llm.batches import find_run_starts
from lastleg.llm.hash_arrays import argsort_by_shard

BLOCK_SCHEMA = "shard long, records int, widths binary, rising int, block binary"

# Partially aggregate a shard once more than this many records have been buffered since its last aggregation.
_MAX_PENDING_RECORDS = 2**20


def sum_by_key(
    records: np.ndarray, num_key_rows: int, sort_keys: np.ndarray
) -> np.ndarray:
    """Sort records by ``sort_keys`` and sum adjacent records whose first ``num_key_rows`` rows are equal."""
    records = records.take(np.argsort(sort_keys), axis=1)
    starts = find_run_starts(*records[:num_key_rows])
    sums = records.take(starts, axis=1)
    for row in range(num_key_rows, len(records)):
        sums[row] = np.add.reduceat(records[row], starts)
    return sums


def pack_blocks(
    records: np.ndarray, shards: np.ndarray, delta_row: int | None = None
) -> list[list]:
    """Return ``BLOCK_SCHEMA`` columns, one block per shard. ``delta_row`` selects a sorted row to delta-encode."""
    order = argsort_by_shard(shards)
    records, starts = records.take(order, axis=1), find_run_starts(shards[order])
    if delta_row is not None:
        deltas = np.diff(records[delta_row], prepend=0)
        deltas[starts] = records[delta_row, starts]
        records[delta_row] = deltas
    widths = bytes(
        (int(row.view(np.uint64).max()).bit_length() + 7) // 8 for row in records
    )
    # Group bytes of equal significance into byte planes for better compression.
    planes = np.vstack(
        [
            row.view(np.uint8).reshape(-1, 8).T[:width]
            for row, width in zip(records, widths)
        ]
    )
    bounds = [*starts, len(order)]
    blocks = [
        pa.compress(planes[:, start:end].tobytes(), "zstd", asbytes=True)
        for start, end in pairwise(bounds)
    ]
    num_blocks = len(blocks)
    return [
        shards[order[starts]].tolist(),
        np.diff(bounds).tolist(),
        [widths] * num_blocks,
        [delta_row] * num_blocks,
        blocks,
    ]


def aggregate_shards(
    blocks: Iterator[dict], aggregate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard with its aggregated records. ``blocks`` must be ``BLOCK_SCHEMA`` rows sorted by shard."""
    for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
        chunks, num_pending = [], 0
        for block in shard_blocks:
            if num_pending > _MAX_PENDING_RECORDS:
                chunks = [aggregate(_drain_and_concat(chunks))]
                num_pending = 0
            chunks.append(_unpack_block(block))
            num_pending += block["records"]
        yield shard, aggregate(_drain_and_concat(chunks))


def _drain_and_concat(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks and clear the list, so the records are not held in memory twice."""
    records = np.hstack(chunks)
    chunks.clear()
    return records


def _unpack_block(block: dict) -> np.ndarray:
    num_records = block["records"]
    widths = block["widths"]
    decompressed = pa.decompress(block["block"], num_records * sum(widths), "zstd")
    planes = iter(np.frombuffer(decompressed, np.uint8).reshape(-1, num_records))
    records = np.zeros((len(widths), num_records, 8), np.uint8)
    for row, width in zip(records, widths):
        for byte in range(width):
            row[:, byte] = next(planes)
    records = records.view(np.int64)[:, :, 0]
    if block["rising"] is not None:
        records[block["rising"]] = np.cumsum(records[block["rising"]])
    return records
