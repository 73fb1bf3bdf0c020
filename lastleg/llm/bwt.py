"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

A BWT has one row per suffix of every string, in sorted order, holding the symbol that precedes that suffix. Each byte
is encoded as its value plus one. Each string ends with its own terminator, encoded as 0, which never matches anything.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lastleg.llm.batches import lengths_to_offsets

# The number of symbols packed into one integer sort key, and the bit width of each.
_SYMBOLS_PER_KEY = 7
_SYMBOL_BITS = 9

_SAMPLE_DISTANCE = 64


class Transform(NamedTuple):
    """The BWT ``symbols`` and a sampled suffix array that maps ``sampled_rows`` to their suffix positions."""

    symbols: np.ndarray
    sampled_rows: np.ndarray
    sampled_positions: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> Transform:
    """Compute the BWT of concatenated strings by prefix doubling, re-sorting only the tied suffixes.

    Positions include the terminators.
    """
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    keys = np.zeros(len(text), np.int64)
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    in_string = text != 0
    for shift in range(_SYMBOLS_PER_KEY):
        in_string &= padded[shift : shift + len(text)] != 0
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + len(text)] * in_string
    suffixes = np.argsort(keys)
    terminated = np.flatnonzero(~in_string)
    # Break ties by string order for suffixes that are equal up to their terminators.
    is_terminated = ~in_string[suffixes]
    suffixes[is_terminated] = terminated[np.argsort(keys[terminated], kind="stable")]

    active_rows = np.arange(len(text))
    is_group_start = _change_mask(keys[suffixes]) | is_terminated
    ranks = np.empty(len(text), np.int64)
    prefix_length = _SYMBOLS_PER_KEY
    while len(active_rows):
        ranks[suffixes[active_rows]] = np.maximum.accumulate(
            active_rows * is_group_start
        )
        active_rows = active_rows.compress(
            ~(is_group_start & np.roll(is_group_start, -1))
        )
        tied = suffixes[active_rows]
        keys = ranks[tied] * len(text) + ranks[tied + prefix_length]
        order = np.argsort(keys)
        suffixes[active_rows], is_group_start, prefix_length = (
            tied[order],
            _change_mask(keys[order]),
            2 * prefix_length,
        )

    is_sampled = text == 0
    is_sampled[::_SAMPLE_DISTANCE] = True
    return Transform(text[suffixes - 1], ranks[is_sampled], np.flatnonzero(is_sampled))


class Interleave(NamedTuple):
    """Each row's interval in the merged order, and that order's longest common prefix (LCP) array, ``common``."""

    starts: np.ndarray
    sizes: np.ndarray
    common: np.ndarray


class Shards:
    """A concatenation of BWT shards. Rows and positions are numbered consecutively across shards."""

    def __init__(self, transforms: Sequence[Transform]):
        shards = list(
            zip(
                lengths_to_offsets([len(shard.symbols) for shard in transforms]),
                transforms,
            )
        )
        self._symbols = np.concatenate([shard.symbols for shard in transforms])
        self._samples = np.hstack(
            [offset + np.stack(shard[1:]) for offset, shard in shards]
        )
        # Each shard's last-to-first (LF) mapping, which gives the row of the suffix that is one symbol longer.
        self._longer = np.empty(len(self._symbols), np.int64)
        for offset, shard in shards:
            self._longer[offset + np.argsort(shard.symbols, kind="stable")] = (
                offset + np.arange(len(shard.symbols))
            )

    def interleave(self, depth: int) -> Interleave:
        """Merge the rows by their first ``depth`` symbols.

        Uses the interleave refinement of Holt and McMillan (2014). Given rows sorted by their first h symbols, a
        stable sort by BWT symbol orders the extended suffixes by their first h + 1. Rows that are still tied form a
        block, and the pass that separates two rows gives their LCP length (Egidi and Manzini, 2017). Only a block
        that has just split can split another, and one of its sub-blocks, usually the largest, is implied by the
        others. Each pass therefore sorts only those other sub-blocks.
        """
        order, lcp = self._first_passes(known := min(depth, _SYMBOLS_PER_KEY))
        blocks = _BlockPartition(order, lcp, known, depth)
        for prefix_length in range(known, depth):
            symbols = self._symbols[blocks.moved]
            by_symbol = np.argsort(symbols, kind="stable")[
                len(symbols) - np.count_nonzero(symbols) :
            ]
            if not len(by_symbol):
                break
            source_rows = blocks.moved[by_symbol]
            blocks.split(
                self._longer[source_rows],
                blocks.of_row[source_rows],
                blocks.is_late[by_symbol],
                prefix_length,
            )
        return Interleave(
            blocks.starts[blocks.of_row], blocks.sizes[blocks.of_row], blocks.common
        )

    def positions(self) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping from all samples at once."""
        rows, positions = self._samples
        suffix_array = np.empty_like(self._longer)
        for _ in range(_SAMPLE_DISTANCE):
            suffix_array[rows] = positions
            in_string = self._symbols[rows] != 0
            rows = self._longer[rows[in_string]]
            positions = positions[in_string] - 1
        return suffix_array

    def _first_passes(self, num_passes: int) -> tuple[np.ndarray, np.ndarray]:
        """Run the initial passes with packed prefix keys instead of blocks, since nearly every block would split."""
        order = np.arange(len(self._symbols))
        keys = np.zeros(len(self._symbols), np.int64)
        for pass_idx in range(num_passes):
            symbols = self._symbols[order]
            keys |= symbols.astype(np.int64) << _SYMBOL_BITS * pass_idx
            by_symbol = np.argsort(symbols, kind="stable")
            order = self._longer[order[by_symbol]]
            keys = keys[by_symbol]
            keys[: len(keys) - np.count_nonzero(symbols)] = 0

        lcp = np.zeros(len(keys), np.int32)
        diff_bits = keys[1:] ^ keys[:-1]
        for pass_idx in range(num_passes):
            low_bit = 1 << _SYMBOL_BITS * pass_idx
            lcp[1:] += (diff_bits < low_bit) & (
                keys[1:] & (low_bit << _SYMBOL_BITS) - low_bit != 0
            )
        return order, lcp


class _BlockPartition:
    """Partition refinement state for the blocks of a merged order.

    Sub-blocks of the same parent form a sibling group. One keeps the parent's block id, and ``moved`` lists the rows
    of the others. ``is_late`` flags the moved rows that come after the sub-block that kept the id.
    """

    def __init__(self, order: np.ndarray, lcp: np.ndarray, known: int, depth: int):
        starts = np.flatnonzero(lcp < known)
        sizes = np.diff(starts, append=len(order))
        self.common = np.where(lcp < known, lcp, depth)
        self._count = len(starts)
        self.of_row, self.starts, self.sizes = np.empty((3, len(order)), np.int64)
        self.of_row[order] = np.repeat(np.arange(len(starts)), sizes)
        self.starts[: len(starts)], self.sizes[: len(starts)] = starts, sizes
        group_starts = np.flatnonzero((lcp[starts] < known - 1) | (starts == 0))
        side = np.repeat(_offset_from_largest_part(sizes, group_starts), sizes)
        self.moved = order[side != 0]
        self.is_late = side[side != 0] > 0

    def split(
        self,
        rows: np.ndarray,
        splitter_ids: np.ndarray,
        is_late: np.ndarray,
        prefix_length: int,
    ) -> None:
        """Split rows, given in their new order, into sub-blocks before or after the remainder of their parent block."""
        parents = self.of_row[rows]
        run_starts = np.flatnonzero(_change_mask(parents) | _change_mask(splitter_ids))
        sizes = np.diff(run_starts, append=len(rows))
        is_late = is_late[run_starts]
        is_group_start = _change_mask(parents[run_starts])
        group_starts = np.flatnonzero(is_group_start)
        group = np.cumsum(is_group_start) - 1
        parents = parents[run_starts[group_starts]]

        remaining = self.sizes[parents] - np.add.reduceat(sizes, group_starts)
        starts = (
            (self.starts[parents] - run_starts[group_starts])[group]
            + run_starts
            + is_late * remaining[group]
        )
        self.starts[parents] += np.add.reduceat(sizes * ~is_late, group_starts)
        self.sizes[parents] = remaining
        boundaries = np.concatenate([starts, self.starts[parents[remaining > 0]]])
        self.common[boundaries] = np.minimum(self.common[boundaries], prefix_length)

        side = np.where(
            remaining[group],
            2 * is_late - 1,
            _offset_from_largest_part(sizes, group_starts),
        )
        is_moved = side != 0
        block_ids = np.where(
            is_moved, self._count + np.cumsum(is_moved) - 1, parents[group]
        )
        self._count += np.count_nonzero(is_moved)
        self.starts[block_ids], self.sizes[block_ids], self.of_row[rows] = (
            starts,
            sizes,
            np.repeat(block_ids, sizes),
        )
        self.moved, self.is_late = rows[np.repeat(is_moved, sizes)], np.repeat(
            side[is_moved] > 0, sizes[is_moved]
        )


def _offset_from_largest_part(
    sizes: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return each sub-block's signed index offset from the largest sub-block in its sibling group."""
    indices = np.arange(len(sizes))
    largest_idx = np.maximum.reduceat(sizes << 32 | indices, group_starts) & 2**32 - 1
    return indices - np.repeat(largest_idx, np.diff(group_starts, append=len(sizes)))


def _change_mask(values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
