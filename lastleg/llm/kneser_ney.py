"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Training first builds the vocabulary and assigns word ids. It then counts the highest-order n-grams and derives each
lower order from the one above, at one shuffle per order. The task that aggregates a shard also writes it as a sorted
hash array. Scoring needs no shuffle: workers memory-map the arrays, so they share one copy of the pages they use.

Each text is one sequence: start markers, its ASCII-lowercased words, and an end marker, which counts as a token.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from lastleg.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slices,
    with_computed_columns,
)
from lastleg.llm.count_blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    aggregate_shards,
    sum_by_key,
)
from lastleg.llm.hash_arrays import HashTable
from lastleg.llm.rows import SHUFFLE_CLEANUP_CONF, stored, text_or_empty
from lastleg.llm.words import Words, hash_columns, hash_strings
from lastleg.session import overridden, get_shuffle_partitions
from lastleg.sources.folders import Location
from lastleg.sources.scratch import create_scratch_folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _UNKNOWN, _FIRST_WORD = 0, 1, 2

# Number of most frequent words per vocabulary shard that are assigned small ids, which compress well.
_RANKED_WORDS = 4096

_TEXT_SLICE_BYTES = 3 * 2**20
_METADATA_FILE = "model.json"

# Rows with a null shard pass count statistics from one order to the next in ``tally``: the order, the sum of its
# counts, and the number of n-grams with counts of 1, 2, 3, 4 and 5+.
_COUNTS_SCHEMA = f"{BLOCK_SCHEMA}, tally array<long>"
_TALLY_LIMIT = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for the model arrays stored at ``uri``. Its size does not grow with the vocabulary."""

    uri: str
    order: int
    word_shards: int
    tokens: int = 0
    distinct_tokens: int = 0
    shards: int = 1
    frequent: tuple[
        tuple[int, int], ...
    ] = ()  # sorted (word id, number of shards its n-grams are salted across)
    tallies: tuple[
        tuple[int, ...], ...
    ] = ()  # count statistics per order, starting with unigrams

    @classmethod
    def load(cls, folder: Location) -> "KneserNeyModel":
        """Load a model that :func:`train` saved to ``folder``."""
        return cls(
            **json.loads((folder / _METADATA_FILE).read_text()) | {"uri": folder.uri()}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with its ``n_tokens``, its log10 probability ``score`` and its ``perplexity``.

        For comparison, ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10 probability
        under a unigram model with add-one smoothing. All out-of-vocabulary words map to a single unknown token.

        A null or empty text consists of only the end marker. Rows are scored independently, so null ids, duplicate rows
        and empty input pass through. Other columns are preserved unless their names collide with an output column.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        return with_computed_columns(
            docs,
            [text_or_empty()],
            _Scorer(self),
            schema,
            drop=["text"],
            slice_bytes=_TEXT_SLICE_BYTES,
        )

    def discounts(self, order: int) -> tuple[float, float, float]:
        """Estimate the discounts for counts of 1, 2 and 3+ from this order's counts of counts."""
        tally = self.tallies[order - 1]
        if not all(tally[1:5]):
            return FALLBACK_DISCOUNTS
        ratio = tally[1] / (tally[1] + 2 * tally[2])
        estimates = tuple(
            count - (count + 1) * ratio * tally[count + 1] / tally[count]
            for count in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train(
    docs: DataFrame,
    order: int = 3,
    folder: Location | None = None,
    shard_tokens: int = 2**19,
) -> KneserNeyModel:
    """Train a model on ``text`` and save it to a new ``folder``, by default an application-scoped scratch folder.

    The folder should be on a file system mounted on all nodes. Other Arrow-supported file systems work, but are read
    without memory mapping. Null texts are treated as empty, and duplicate rows are all counted. No other column is
    read. A model trained on empty input contains only the unknown token and scores every text as zero.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    folder = folder or create_scratch_folder(docs.sparkSession, "model")
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    texts = docs.select(text_or_empty().alias("text"))
    empty_model = KneserNeyModel(
        folder.uri(), order, word_shards=get_shuffle_partitions(docs.sparkSession)
    )
    model = _with_vocabulary(empty_model, texts, shard_tokens)

    counts = map_batches(
        texts, partial(_count_highest_order_ngrams, model=model), _COUNTS_SCHEMA
    )
    for length in range(order, 0, -1):
        counts = map_batches(
            _partition_by_shard(counts),
            partial(_store_ngram_order, model=model, length=length),
            _COUNTS_SCHEMA,
        )
    tally_sums = counts.groupBy(col("tally")[0]).agg(
        *(F.sum(col("tally")[1 + i]) for i in range(1 + _TALLY_LIMIT))
    )
    with overridden(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        tallies = {row[0]: row[1:] for row in tally_sums.collect()}
    model = replace(
        model,
        tallies=tuple(
            tallies.get(n, (0,) * (1 + _TALLY_LIMIT)) for n in range(1, order + 1)
        ),
    )
    (folder / _METADATA_FILE).create_text(json.dumps(asdict(model)))
    return model


def _partition_by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition and sort by shard. Blocks are small but costly, so fix the partition count to prevent coalescing."""
    keys = [name for name in ("shard", "tally") if name in blocks.columns]
    return blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), *keys
    ).sortWithinPartitions("shard")


def _with_vocabulary(
    model: KneserNeyModel, texts: DataFrame, shard_tokens: int
) -> KneserNeyModel:
    # Cap on the tokens one word contributes to a shard. At most four words per shard can exceed it and need salting.
    share = max(1, shard_tokens // 4)
    word_counts = _partition_by_shard(
        map_batches(
            texts, partial(_count_words, shards=model.word_shards), BLOCK_SCHEMA
        )
    )
    schema = "tokens long, words long, frequent array<array<long>>"
    shard_stats = stored(
        map_batches(
            word_counts, partial(_store_vocabulary, model=model, share=share), schema
        )
    )
    num_tokens, num_distinct = (
        total or 0 for total in shard_stats.agg(F.sum("tokens"), F.sum("words")).first()
    )
    frequent = tuple(
        sorted(
            tuple(row[0]) for row in shard_stats.select(explode("frequent")).collect()
        )
    )
    num_shards = max(1, math.ceil(num_tokens / shard_tokens))
    return replace(
        model,
        tokens=num_tokens,
        distinct_tokens=num_distinct,
        shards=num_shards,
        frequent=frequent,
    )


class _TokenBatch:
    """A dictionary-encoded batch of tokens. In ``codes``, 0 is the start marker and i + 1 refers to ``hashes[i]``."""

    def __init__(self, texts: pa.Array, start_marks: int):
        words = Words.of(texts, lower=True)
        distinct_words, codes = words.distinct()
        # Words are never empty, so the empty string can represent the end marker.
        self.hashes = np.concatenate(
            [hash_strings(pa.array([b""])), hash_strings(distinct_words)]
        )
        self.counts = words.counts + 1
        starts = lengths_to_offsets(self.counts + start_marks)[:-1] + start_marks
        self.predicted = concat_ranges(starts, self.counts)
        self.codes = np.zeros(len(self.predicted) + start_marks * len(texts), np.int32)
        self.codes[self.predicted] = np.insert(codes + 2, words.text_starts[1:], 1)


class _ModelTables:
    """Per-task access to a model's vocabulary and n-gram tables.

    Each n-gram stores its adjusted count. N-grams that can serve as a context also store the total count of their
    continuations and the number of continuations with counts of 1, 2 and 3+.
    """

    def __init__(self, model: KneserNeyModel):
        self.model = model
        self.vocabulary = HashTable(f"{model.uri}/vocabulary", 2)
        self.ngrams = {
            n: HashTable(f"{model.uri}/{n}-grams", 5 if n < model.order else 1)
            for n in range(1, model.order + 1)
        }
        self._frequent, self._spreads = np.array(
            [(_START, model.shards), *model.frequent]
        ).T

    def numbered(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Look up the word id and training count of each distinct token."""
        shards = (tokens.hashes % self.model.word_shards).view(np.int64)
        positions, (counts, ranks) = self.vocabulary.find(shards, tokens.hashes)
        word_ids = np.where(
            counts, self.word_numbers(shards, positions, ranks), _UNKNOWN
        )
        return np.insert(word_ids, 0, _START), np.insert(counts, 0, 0)

    def word_numbers(
        self, shards: np.ndarray | int, positions: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        local_ids = np.where(ranks < _RANKED_WORDS, ranks, _RANKED_WORDS + positions)
        return _FIRST_WORD + local_ids * self.model.word_shards + shards

    def shards_of(self, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Shard n-grams by the last word of their context, so most of their lower-order contributions are aggregated
        before the next shuffle. A frequent word's n-grams are salted across as many shards as its count requires.
        """
        pivots = ngrams[_pivot_index(len(ngrams))]
        idx = np.searchsorted(self._frequent, pivots, side="right") - 1
        salt_buckets = np.where(
            self._frequent[idx] == pivots, self._spreads[idx], 1
        ).view(np.uint64)
        return (hash_columns(pivots) // 2 + hashes % salt_buckets) % self.model.shards

    def values_of(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = hash_columns(*ngrams)
        return self.ngrams[len(ngrams)].find(self.shards_of(ngrams, hashes), hashes)[1]

    def blocks_of(self, records: np.ndarray, length: int) -> list[list]:
        """Aggregate n-gram records and pack them by shard, sorted for better compression."""
        pivot = _pivot_index(length)
        records = sum_by_key(
            records,
            length,
            records[pivot].view(np.uint64) << 32
            ^ hash_columns(*records[:length]) >> 32,
        )
        columns = pack_blocks(
            records,
            self.shards_of(records[:length], hash_columns(*records[:length])),
            pivot,
        )
        return [*columns, [None] * len(columns[0])]


def _pivot_index(length: int) -> int:
    return max(length - 2, 0)


def _iter_block_rows(batches: Batches) -> Iterator[dict]:
    for batch in slices(batches, "block"):
        yield from batch.to_pylist()


def _count_words(batches: Batches, shards: int) -> Iterator[list]:
    for batch in slices(batches, "text", _TEXT_SLICE_BYTES):
        tokens = _TokenBatch(batch["text"], start_marks=0)
        yield pack_blocks(
            np.stack([tokens.hashes.view(np.int64), np.bincount(tokens.codes)[1:]]),
            tokens.hashes % shards,
        )


def _store_vocabulary(
    batches: Batches, model: KneserNeyModel, share: int
) -> Iterator[list]:
    tables = _ModelTables(model)
    for shard, (hashes, counts) in aggregate_shards(
        _iter_block_rows(batches),
        lambda rows: sum_by_key(rows, 1, rows[0].view(np.uint64)),
    ):
        ranks = np.full_like(counts, _RANKED_WORDS)
        top_idx = np.argsort(-counts, kind="stable")[:_RANKED_WORDS]
        ranks[top_idx] = np.arange(len(top_idx))
        tables.vocabulary.write(
            shard, hashes.view(np.uint64), np.stack([counts, ranks]), np.uint64
        )
        skewed_idx = np.flatnonzero(counts > share)
        frequent = np.column_stack(
            [
                tables.word_numbers(shard, skewed_idx, ranks[skewed_idx]),
                -(-counts[skewed_idx] // share),
            ]
        )
        yield [[counts.sum()], [len(counts)], [frequent.tolist()]]


def _count_highest_order_ngrams(
    batches: Batches, model: KneserNeyModel
) -> Iterator[list]:
    tables = _ModelTables(model)
    for batch in slices(batches, "text", _TEXT_SLICE_BYTES):
        tokens = _TokenBatch(batch["text"], model.order - 1)
        sequence = tables.numbered(tokens)[0][tokens.codes]
        word_ids = (
            sequence[tokens.predicted - lag] for lag in reversed(range(model.order))
        )
        yield tables.blocks_of(
            np.stack([*word_ids, np.ones_like(tokens.predicted)]), model.order
        )


def _store_ngram_order(
    batches: Batches, model: KneserNeyModel, length: int
) -> Iterator[list]:
    """Aggregate and write the shards of one n-gram order, and emit their contributions to the next lower order."""
    tables, tallies = _ModelTables(model), []

    def iter_count_blocks() -> Iterator[dict]:
        for row in _iter_block_rows(batches):
            if row["tally"]:
                tallies.append(row["tally"])
            else:
                yield row

    for shard, records in aggregate_shards(
        iter_count_blocks(),
        lambda rows: sum_by_key(rows, length, hash_columns(*rows[:length])),
    ):
        tables.ngrams[length].write(
            shard, hash_columns(*records[:length]), records[length:]
        )
        observed = records[: length + 1].compress(records[length] > 0, axis=1)
        counts_of_counts = np.bincount(
            np.minimum(observed[length], _TALLY_LIMIT), minlength=1 + _TALLY_LIMIT
        )
        tallies.append([length, observed[length].sum(), *counts_of_counts[1:]])
        if length > 1 and observed.size:
            for lower_order_records in _derive_lower_order_ngrams(
                observed[:length], observed[length]
            ):
                yield tables.blocks_of(lower_order_records, length - 1)
    yield [*[[None] * len(tallies)] * 5, tallies]


def _derive_lower_order_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    zeros = np.zeros_like(counts)
    # Suffixes count distinct preceding words. No word precedes a start marker, so those suffixes keep the raw count.
    yield np.stack(
        [*ngrams[1:], np.where(ngrams[1] == _START, counts, 1), *[zeros] * 4]
    )
    yield np.stack([*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])


class _Scorer:
    """Scores a task's batches, memory-mapping the model arrays only once."""

    def __init__(self, model: KneserNeyModel):
        self.model, self.tables = model, None

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        model = self.model
        self.tables = self.tables or _ModelTables(model)
        tokens = _TokenBatch(texts, model.order - 1)
        word_ids, train_counts = self.tables.numbered(tokens)
        train_counts = train_counts[tokens.codes[tokens.predicted]]
        unigram_probs = (train_counts + 1) / (model.tokens + model.distinct_tokens + 1)
        token_metrics = (
            (train_counts > 0).astype(np.int64),
            np.log10(unigram_probs),
            np.log10(self._probabilities(tokens, word_ids)),
        )
        num_known, base_score, score = (
            np.add.reduceat(values, lengths_to_offsets(tokens.counts)[:-1])
            for values in token_metrics
        )
        return [
            tokens.counts,
            num_known,
            base_score,
            score,
            10 ** (-score / tokens.counts),
        ]

    def _probabilities(self, tokens: _TokenBatch, word_ids: np.ndarray) -> np.ndarray:
        """Compute token probabilities by interpolating each order with the one below, starting from a uniform base."""
        model = self.model
        sequence = word_ids[tokens.codes]
        probability = np.full(len(tokens.predicted), 1 / (model.distinct_tokens + 1))
        context_stats = [*model.tallies[0][:3], sum(model.tallies[0][3:])]
        for length in range(1, model.order + 1):
            if length == 1:
                values = self.tables.values_of(word_ids[None])
                ngram_idx, context_idx = (
                    tokens.codes[tokens.predicted],
                    tokens.codes[tokens.predicted - 1],
                )
            else:
                values = self.tables.values_of(
                    np.lib.stride_tricks.sliding_window_view(sequence, length).T
                )
                ngram_idx, context_idx = (
                    tokens.predicted - length + 1,
                    tokens.predicted - length,
                )
            count, discounts = values[0][ngram_idx], np.array(
                [0, *model.discounts(length)]
            )
            total, *continuations = context_stats
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], continuations)
            )
            mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            np.divide(mass, total, out=probability, where=np.asarray(total) > 0)
            context_stats = [row[context_idx] for row in values[1:]]
        return probability
