"""Find 64-bit fingerprints within a given Hamming distance by self-joining their binary trie.

The trie is traversed in node pairs. Each pair accumulates the number of bits in which its paths differ, and is pruned
once that exceeds the error budget. The budget can be applied incrementally: if the bits are split into distance + 1
blocks, there is a cyclic rotation in which the first j blocks always contain fewer than j differences (Qin and Xiao's
pigeonring principle, 2018). The trie is therefore built once per rotation, with a budget that starts at zero and grows
by one per block.

Spark traverses the top of the trie until each node pair fits in a task. Tasks traverse the rest with NumPy arrays.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from lastleg.llm.batches import (
    Batches,
    map_batches,
    find_run_starts,
    align_batches_to_groups,
)
from lastleg.llm.rows import stored, materialize_with_count

BITS = 64

# Identifies two nodes at the same depth by the smaller path and the XOR of the two paths.
_NODE_PAIR_KEY = ["rotation", "depth", "low_path", "differing"]

_LEVELS_PER_STEP = 4
_PAIR_BATCH_SIZE = 2**16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 100_000
) -> DataFrame:
    """Return ``source``-``target`` edges between distinct fingerprints, with the same components as all close pairs.

    Each task emits a spanning forest instead of every matching pair. A node pair covering more than ``max_task_rows``
    fingerprints is split into its descendant pairs, without losing any matches.
    """
    if not 0 <= max_distance < BITS or max_task_rows < 2:
        raise ValueError(
            f"the distance must be below {BITS}, and a task must take two rows"
        )
    num_blocks = max_distance + 1
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    budgets = np.searchsorted(bounds[1:], np.arange(BITS + 1))
    rotated = expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    df = fingerprints.withColumn("rotation", explode(lit(bounds[:-1])))
    depth = bounds[1]
    df = _with_node_pair_at_depth(
        df.withColumns({"path": rotated, "differing": lit(0).cast("long")}), depth
    )

    ready_dfs = []
    while True:
        oversized, num_oversized = materialize_with_count(
            df.groupBy(*_NODE_PAIR_KEY).count().filter(col("count") > max_task_rows)
        )
        if not num_oversized:
            break
        ready_dfs.append(df.join(oversized, _NODE_PAIR_KEY, "left_anti"))
        next_depth = min(depth + _LEVELS_PER_STEP, BITS)
        df = stored(
            _descend_to_depth(
                df.join(oversized, _NODE_PAIR_KEY, "left_semi"),
                depth,
                next_depth,
                int(budgets[next_depth]),
            )
        )
        depth = next_depth

    tasks = reduce(DataFrame.unionByName, ready_dfs, df).withColumn(
        "task", xxhash64(*_NODE_PAIR_KEY)
    )
    tasks = tasks.repartition("task").sortWithinPartitions("task")
    return map_batches(
        tasks,
        partial(_build_spanning_forests, budgets=budgets),
        "source long, target long",
    )


def _path_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", BITS - depth)


def _with_node_pair_at_depth(df: DataFrame, depth: int) -> DataFrame:
    prefix = _path_prefix(depth)
    return df.withColumns(
        {
            "depth": lit(depth),
            "low_path": least(prefix, prefix.bitwiseXOR(col("differing"))),
        }
    )


def _descend_to_depth(
    df: DataFrame, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Assign each fingerprint to its node pairs at ``next_depth`` that are within budget and have both nodes."""
    candidates = df.withColumn(
        "more", explode(lit(list(range(2 ** (next_depth - depth)))))
    )
    diff_mask = shiftleft("differing", next_depth - depth).bitwiseOR(col("more"))
    within_budget = candidates.withColumn("differing", diff_mask).filter(
        bit_count("differing") <= budget
    )
    pairs = _with_node_pair_at_depth(within_budget.drop("more"), next_depth)
    occupancy = pairs.groupBy(*_NODE_PAIR_KEY).agg(
        (F.min(_path_prefix(next_depth)) != F.max(_path_prefix(next_depth))).alias(
            "both"
        )
    )
    return pairs.join(
        stored(occupancy.filter("both OR differing = 0")), _NODE_PAIR_KEY, "left_semi"
    )


def _build_spanning_forests(
    batches: Batches, budgets: np.ndarray
) -> Iterator[list[np.ndarray]]:
    for batch in align_batches_to_groups(batches, "task"):
        fingerprints, nodes = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left, right in _find_close_row_pairs(batch, budgets):
            roots = _union_components(roots, nodes[left], nodes[right])
        has_parent = roots != np.arange(len(roots))
        yield [fingerprints[has_parent], fingerprints[roots[has_parent]]]


def _find_close_row_pairs(
    batch: pa.RecordBatch, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the batch's node pairs depth-first in bounded chunks, yielding the row indices of close leaf pairs.

    Paths are sorted, so a node is a contiguous row range that splits where the next bit changes from 0 to 1.
    """
    paths = batch["path"].to_numpy().view(np.uint64)
    order = np.lexsort([paths, *(batch[name].to_numpy() for name in _NODE_PAIR_KEY)])
    paths = paths[order]
    pair_keys = {name: batch[name].to_numpy()[order] for name in _NODE_PAIR_KEY}
    bit_prefix_sums = np.zeros((len(paths) + 1, BITS), np.int32)
    np.cumsum(
        np.unpackbits(paths.astype(">u8").view(np.uint8)).reshape(-1, BITS),
        axis=0,
        out=bit_prefix_sums[1:],
    )

    stack = [_build_initial_pairs(paths, pair_keys)]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = np.bitwise_count(paths[left] ^ paths[right]) <= budgets[BITS]
        yield order[left[is_close]], order[right[is_close]]
        if not is_leaf_pair.all():
            stack.append(
                _expand_child_pairs(pairs[:, ~is_leaf_pair], bit_prefix_sums, budgets)
            )


def _build_initial_pairs(
    paths: np.ndarray, pair_keys: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a six-row matrix with one column per node pair: two row ranges, the depth and the differing bit count."""
    starts = find_run_starts(*pair_keys.values())
    ends = np.append(starts[1:], len(paths))
    node_starts = np.append(
        find_run_starts(
            *pair_keys.values(), paths >> (BITS - pair_keys["depth"]).astype(np.uint64)
        ),
        len(paths),
    )
    splits = node_starts[np.searchsorted(node_starts, starts) + 1]
    errors = np.bitwise_count(pair_keys["differing"][starts].view(np.uint64))
    return np.stack(
        [
            starts,
            splits,
            np.where(errors, splits, starts),
            ends,
            pair_keys["depth"][starts],
            errors,
        ]
    )


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    left_start, left_end, right_start, right_end, depth, errors = pairs

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = end - (bit_prefix_sums[end, depth] - bit_prefix_sums[start, depth])
        return [(start, split), (split, end)]

    child_pairs = []
    right_children = split_node(right_start, right_end)
    for left_bit, left in enumerate(split_node(left_start, left_end)):
        for right_bit, right in enumerate(right_children):
            child_errors = errors + (left_bit != right_bit)
            # The last condition excludes a leaf paired with itself and the symmetric duplicate of a sibling pair.
            is_valid = (
                (left[0] < left[1]) & (right[0] < right[1]) & (left[0] + 1 < right[1])
            )
            keep_mask = is_valid & (child_errors <= budgets[depth + 1])
            child_pairs.append(
                np.stack(
                    [
                        column[keep_mask]
                        for column in (*left, *right, depth + 1, child_errors)
                    ]
                )
            )
    return np.hstack(child_pairs)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over the edges: attach higher-numbered roots to lower ones, then compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
