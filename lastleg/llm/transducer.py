"""State machines for byte-level BPE: a bytes-to-tokens transducer and a streaming UTF-8 decoder."""

import math
from collections.abc import Mapping
from functools import lru_cache

Tokens = tuple[int, ...]

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257


class MergeTransducer:
    """BPE encoder that reads text byte by byte and emits each token as soon as no later byte can change it.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
    (Berglund, Martens and van der Merwe, 2024). Encoding is therefore a nondeterministic transducer over candidate
    start offsets of the current token. Each determinised state tracks all live candidates and their pending tokens,
    and their common prefix is emitted. A candidate is dropped once it is no longer a prefix of any token, so the
    lookahead is bounded by the vocabulary rather than the input length.

    States and arcs are built lazily. The cache is cleared when it reaches ``max_arcs`` to bound memory use.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 550_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_arcs = max_arcs
        self._is_encoding = lru_cache(maxsize=2**16)(self._survives_merging)
        # Each state is keyed by its pending bytes and stores the last token of each prefix's encoding.
        self._states: list[tuple[bytes, Tokens]] = []
        self._numbers: dict[bytes, int] = {}
        self._arcs: dict[int, tuple[Tokens, int]] = {}
        self._state_for(b"", ())

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs. A piece found in the vocabulary maps directly to that token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens, state, arcs = [], 0, self._arcs
        for symbol in (*piece, _END_SYMBOL):
            emitted, state = arcs.get(state + symbol) or self._add_arc(state, symbol)
            tokens += emitted
        return tokens

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(len(pending) for pending, _ in self._states)

    def _add_arc(self, state: int, symbol: int) -> tuple[Tokens, int]:
        pending, last_tokens = self._states[state // _ALPHABET_SIZE]
        if len(self._arcs) >= self._max_arcs:
            for table in (self._states, self._numbers, self._arcs):
                table.clear()
            self._state_for(b"", ())
            state = self._state_for(pending, last_tokens)
        if symbol == _END_SYMBOL:
            emit_length = len(pending)
        else:
            pending += bytes([symbol])
            candidate_starts = [
                start
                for start in range(len(pending))
                if pending[start:] in self._beginnings
            ]
            last_tokens += (self._last_token(pending, last_tokens, candidate_starts),)
            emit_length = self._agreed_boundary(last_tokens, set(candidate_starts))
        emitted, end = [], emit_length
        while end:
            emitted.append(last_tokens[end - 1])
            end -= len(self._spellings[emitted[-1]])
        arc = tuple(reversed(emitted)), self._state_for(
            pending[emit_length:], last_tokens[emit_length:]
        )
        self._arcs[state + symbol] = arc
        return arc

    def _state_for(self, pending: bytes, last_tokens: Tokens) -> int:
        """Get or create a state ID. IDs are multiples of the alphabet size, so ``state + symbol`` identifies an arc."""
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) * _ALPHABET_SIZE
            self._states.append((pending, last_tokens))
        return self._numbers[pending]

    def _last_token(
        self, pending: bytes, last_tokens: Tokens, candidate_starts: list[int]
    ) -> int:
        """Return the unique token that ends ``pending`` and can follow the encoding of the preceding bytes."""
        return next(
            token
            for start in candidate_starts
            if (token := self._ranks.get(pending[start:])) is not None
            and self._is_encoding(*last_tokens[max(start - 1, 0) : start], token)
        )

    def _agreed_boundary(self, last_tokens: Tokens, boundaries: set[int]) -> int:
        """Backtrack token by token to the latest boundary shared by all candidates."""
        while len(boundaries) > 1:
            latest = max(boundaries)
            boundaries.remove(latest)
            boundaries.add(latest - len(self._spellings[last_tokens[latest - 1]]))
        return boundaries.pop()

    def _survives_merging(self, *tokens: int) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        token_bytes = [self._spellings[token] for token in tokens]
        parts = [bytes([byte]) for byte in b"".join(token_bytes)]
        while ranks := [
            self._ranks.get(left + right, math.inf)
            for left, right in zip(parts, parts[1:])
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == token_bytes


# Well-formed UTF-8 (Unicode, table 3-7): the valid continuation byte ranges for each lead byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATION_RANGES = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Incremental decoder for chunks, such as tokens, that may split a character. Invalid sequences become U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by this chunk, buffering any incomplete trailing sequence."""
        data = self._held + chunk
        # UTF-8 is self-synchronising, so the last three bytes determine the decoder state.
        expected_ranges, pending_length = (), 0
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                pending_length = pending_length + 1
            else:
                expected_ranges = _CONTINUATION_RANGES.get(byte, ())
                pending_length = 1
        complete_length = len(data) - pending_length if expected_ranges else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        pending, self._held = self._held, b""
        return "\ufffd" if pending else ""
