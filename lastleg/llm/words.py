"""Flat word and byte arrays for batches of texts, with 64-bit sequence hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lastleg.llm.batches import to_binary_array, get_string_buffers

_SPACE = ord(" ")

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace."""

    data: np.ndarray  # concatenated words, each followed by one space
    starts: (
        np.ndarray
    )  # byte offset of each word in ``data``, followed by the total length
    text_starts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split non-null texts into words. ``lower`` lowercases ASCII letters only."""
        texts = texts.cast(pa.binary()).view(pa.string())
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts) if lower else texts, "", " "
            )
        )
        is_whitespace = (data == _SPACE) | (data - np.uint8(9) < 5)
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        text_starts = np.searchsorted(
            np.flatnonzero(keep_mask & is_whitespace), offsets
        )
        data = np.where(is_whitespace, np.uint8(_SPACE), data)[keep_mask]
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_starts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the dictionary of distinct words (with trailing spaces) and each word's index into it."""
        encoded = to_binary_array(self.data, self.starts).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def symbols(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        dictionary, indices = self.distinct()
        return hash_strings(dictionary)[indices]

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        return self.starts[positions]


@dataclass(frozen=True)
class Bytes:
    """Byte-level counterpart of :class:`Words`."""

    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        return cls(*get_string_buffers(texts))

    def symbols(self) -> np.ndarray:
        return self.data

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        return positions


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine integer columns into one well-mixed hash per row."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for values in columns:
        hashes += values.astype(np.uint64, copy=False)
        hashes += _GOLDEN
        hashes *= _FIRST_MIX
        hashes ^= hashes >> np.uint64(31)
    hashes *= _SECOND_MIX
    return hashes ^ (hashes >> np.uint64(29))


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` symbols. Each pass combines two windows, at most doubling the width."""
    hashes = symbols.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * (_GOLDEN + np.uint64(2 * current_width))
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    hashes *= _FIRST_MIX
    return hashes
