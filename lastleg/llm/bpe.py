"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each worker caches one :class:`MergeTransducer`, whose states are built lazily as the corpus is processed and reused
across tasks.
"""

import base64
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastleg.llm.batches import (
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    with_computed_columns,
)
from lastleg.llm.rows import text_or_empty
from lastleg.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenization pattern used to train the public 50,000-token byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each worker's token cache: the number of words, and the word length in bytes.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 64

_DECODE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its rank per line) and the pre-tokenization pattern."""

    rank_lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, filename: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file from ``folder``, defaulting to ``$TOKENIZER_DIR``. Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes(), pattern
        )

    def ranks(self) -> dict[bytes, int]:
        entries = filter(None, map(bytes.split, self.rank_lines.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's ``text`` with its ``token_ids``. No special tokens are used.

    Null or empty text yields no tokens, and text is never truncated. Rows are encoded independently, so null ids,
    duplicate rows and empty input pass through. Other columns are preserved unless a new column has the same name.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_get_codec(vocabulary).encode(texts)]

    return with_computed_columns(
        docs,
        [text_or_empty().cast("binary")],
        encode_batch,
        "token_ids array<int>",
        drop=["text"],
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> list[list[str]]:
        return [_get_codec(vocabulary).decode(token_ids)]

    return with_computed_columns(df, [col("token_ids")], decode_batch, "decoded string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single pass, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> list:
        codec = _get_codec(vocabulary)
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, [text_or_empty().cast("binary")], round_trip_batch, schema, drop=["text"]
    )


def decode_stream(
    chunks: Iterable[Sequence[int]], vocabulary: Vocabulary
) -> Iterator[str]:
    """Yield the characters completed by each chunk of token ids, then flush any incomplete trailing character."""
    return _get_codec(vocabulary).stream(chunks)


class _WordTokenCache(dict):
    """A cache of token ids per word, packed as 32-bit integers. A cache hit skips the regex and the transducer."""

    def __init__(self, pattern: str, transducer: MergeTransducer):
        self._split = regex.compile(pattern).findall
        self._transducer = transducer

    def __missing__(self, word: bytes) -> bytes:
        tokens = array("i")
        for piece in self._split(word.decode(errors="replace")):
            tokens.fromlist(self._transducer.encode(piece.encode()))
        if len(self) >= _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_MAX_CACHED_WORDS // 8):
                self.popitem()
        packed = tokens.tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class _Codec:
    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._has_standard_pattern = vocabulary.pattern == SPLIT_PATTERN
        self._tokens_of = _WordTokenCache(
            vocabulary.pattern, MergeTransducer(ranks)
        ).__getitem__
        self._unknown = max(ranks.values()) + 1
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [
                rank_to_token.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._has_standard_pattern:
            is_word_start[1:-1] = _find_safe_split_points(data)
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, starts).dictionary_encode()
        word_tokens = pa.array(
            list(map(self._tokens_of, words.dictionary.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        packed, word_offsets = get_string_buffers(word_tokens.take(words.indices))
        return pa.ListArray.from_arrays(
            word_offsets[np.searchsorted(starts, offsets)] // 4, packed.view(np.int32)
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        rows = (
            ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(token_ids.value_lengths().fill_null(0))
            )
        )
        return [
            "".join(
                self.stream(
                    row[i : i + _DECODE_BATCH_SIZE]
                    for i in range(0, len(row), _DECODE_BATCH_SIZE)
                )
            )
            for row in rows
        ]

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        decoder = Utf8StreamDecoder()
        for chunk in chunks:
            # Reinterpret as unsigned so that negative ids are also clamped to the unknown id.
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), self._unknown)
            yield decoder.feed(
                get_string_buffers(self._spellings.take(ids))[0].tobytes()
            )
        yield decoder.finish()


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries where the standard pattern starts a match regardless of wider context.

    These occur where a run of ASCII letters ends and where whitespace follows a visible character. The span between
    two split points is called a *word*. With any other pattern, the entire text is treated as one word.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_ascii = data < 0x80
    ends_visible_char = is_ascii & (data > ord(" "))
    # The two-byte characters from U+00C0 to U+07FF include no whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return (
        is_letter[:-1] & (is_ascii & ~is_letter)[1:]
        | ends_visible_char[:-1] & is_whitespace[1:]
    )


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary)
