"""Lookup tables from 64-bit hashes to a few integers, stored as memory-mapped sorted arrays in a shared folder.

Each shard is one Arrow file. Its ``directory`` holds the start offset of each hash prefix, so ``keys`` stores only the
bits after the prefix and a lookup touches few pages. Value rows have low cardinality, so they are dictionary-encoded:
``codes`` holds a small index into ``values`` for each key.
"""

from functools import lru_cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

from lastleg.llm.batches import (
    as_one_list,
    lengths_to_offsets,
    rows_to_binary,
    find_run_starts,
)

# Operating systems limit the number of memory maps per process, commonly to 65,530.
_OPEN_SHARDS = 4096


class HashTable:
    """A sharded lookup table in one folder, with ``width`` values per hash. Missing shard files are read as empty."""

    def __init__(self, uri: str, width: int):
        self._files, self._folder = FileSystem.from_uri(uri)
        if (
            self._files.get_file_info(self._folder.rpartition("/")[0]).type
            != FileType.Directory
        ):
            raise FileNotFoundError(
                f"this machine cannot see the folder that holds {uri}"
            )
        self._width = width
        self._shard = lru_cache(
            _OPEN_SHARDS if isinstance(self._files, LocalFileSystem) else 1
        )(self._open)

    def write(
        self,
        shard: int,
        hashes: np.ndarray,
        values: np.ndarray,
        key_type: type = np.uint32,
    ) -> None:
        """Write sorted, distinct hashes with one column of values each. Idempotent, so task retries are safe.

        With 32-bit keys, about one lookup in a billion is a false positive, regardless of table size. With 64-bit
        keys there are no false positives.
        """
        prefix_bits = max(1, len(hashes).bit_length() - 3)
        prefixes, keys = _split_hashes(hashes, prefix_bits, key_type)
        rows = np.ascontiguousarray(values.T, np.int64)
        encoded = rows_to_binary(rows).dictionary_encode()
        arrays = {
            "directory": lengths_to_offsets(
                np.bincount(prefixes, minlength=2**prefix_bits)
            ).astype(np.int32),
            "keys": keys,
            "codes": encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            "values": np.frombuffer(
                encoded.dictionary.buffers()[1],
                np.int64,
                len(encoded.dictionary) * self._width,
            ),
        }
        batch = pa.record_batch(
            {name: as_one_list(array) for name, array in arrays.items()}
        )
        temp_path = f"{self._folder}/.draft-{uuid4().hex}"
        self._files.create_dir(self._folder)
        with self._files.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        self._files.move(temp_path, self._path(shard))

    def find(
        self, shards: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's position in its shard and its column of values. Missing hashes get -1 and zeros."""
        order = argsort_by_shard(shards)
        shards, hashes = shards[order], hashes[order]
        positions = np.full(len(hashes), -1)
        values = np.zeros((len(hashes), self._width), np.int64)
        for start, end in pairwise([*find_run_starts(shards), len(shards)]):
            if arrays := self._shard(int(shards[start])):
                found, key_idx = _binary_search(
                    arrays["directory"], arrays["keys"], hashes[start:end]
                )
                query_idx = order[start:end][found]
                positions[query_idx], values[query_idx] = (
                    key_idx,
                    arrays["values"].reshape(-1, self._width)[arrays["codes"][key_idx]],
                )
        return positions, values.T

    def _path(self, shard: int) -> str:
        return f"{self._folder}/{shard:08d}.arrow"

    def _open(self, shard: int) -> dict[str, np.ndarray]:
        """Memory-map a shard on a mounted file system. Others do not support mmap and are read one shard at a time."""
        opener = (
            pa.memory_map
            if isinstance(self._files, LocalFileSystem)
            else self._files.open_input_file
        )
        try:
            with opener(self._path(shard)) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
        except FileNotFoundError:
            return {}
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the shard ids, downcasting them first so NumPy can use radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys = hashes << prefix_bits >> (64 - np.iinfo(key_type).bits)
    return (hashes >> (64 - prefix_bits)).view(np.int64), keys.astype(key_type)


def _binary_search(
    directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search, limiting each hash to the few keys that share its prefix."""
    prefixes, query_keys = _split_hashes(
        hashes, (len(directory) - 2).bit_length(), keys.dtype
    )
    first = directory[prefixes]
    last = directory[prefixes + 1].astype(np.int64) - 1
    positions = np.minimum(first, last)
    for bit in reversed(range(int((last - positions).max()).bit_length())):
        probe = np.minimum(positions + 2**bit, last)
        positions = np.where(keys[probe] <= query_keys, probe, positions)
    found = (first <= last) & (keys[positions] == query_keys)
    return found, positions[found]
