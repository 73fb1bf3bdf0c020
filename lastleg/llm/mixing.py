"""Mix sources to target weights with a multivariate hypergeometric splitting tree, using only DataFrame operations.

1. Each source's documents are concatenated in a seeded order, and this word stream is repeated or truncated to the
   source's target. Splitting it into fixed-size blocks gives the source an exact block quota.
2. The range of output shards is bisected recursively. At each split the left half samples its blocks from the quotas
   without replacement, so each shard has the composition a global shuffle would give it. Only counts are moved.
3. Each shard takes its own range of a permutation of each source's blocks, then shuffles those blocks.

The result depends only on the rows and the seed, so reruns and task retries are deterministic. The only structures
a single task must hold in full are lists with one entry per source.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lastleg.llm.rows import (
    WHITE_SPACE_CHARS,
    ROW_KEY,
    fetch_rows,
    row_key,
    stored,
    text_or_empty,
)
from lastleg.session import get_shuffle_partitions

# Cumulative document sizes are computed in 2**_BUCKET_BITS parallel buckets per source, regardless of source size.
_BUCKET_BITS = 12

# Exact duplicate rows are distinguished by a copy number and processed in chunks of at most _ROWS_PER_CHUNK.
_DOCUMENT_KEY = [*ROW_KEY, "copy"]
_ROWS_PER_CHUNK = 1024

# The largest primes below 2**48 to 2**55. Each is coprime to any quota, so multiplying by it permutes the blocks.
_PRIMES = (
    2**48 - 59,
    2**49 - 81,
    2**50 - 27,
    2**51 - 129,
    2**52 - 47,
    2**53 - 111,
    2**54 - 33,
    2**55 - 55,
)
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class Mix:
    """A sampled mix, available as word ranges, whole documents or a usage report."""

    docs: DataFrame
    sources: DataFrame  # source, source_no, source_size, target, wanted (rounded target) and quota (blocks)
    layout: DataFrame  # every row with its source's statistics, copy number, size and offset in the word stream
    blocks: DataFrame  # source_no, block, shard and position within the shard
    block_words: int

    def pieces(self) -> DataFrame:
        """Return exact word ranges: ``doc_id``, ``source``, ``shard``, ``position``, ``first_word`` and ``words``."""
        return self._pieces().select(
            "doc_id", "source", "shard", "position", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words and ``source`` per input row."""
        sampled_words = (
            self._pieces().groupBy(*_DOCUMENT_KEY).agg(F.sum("words").alias("taken"))
        )
        report = self.layout.join(sampled_words, _DOCUMENT_KEY, "left").fillna(
            {"taken": 0}
        )
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return unchanged input rows, once for each time they are sampled, in shuffled order within each shard.

        A document is assigned to the block containing its middle word, so a source misses its target by at most half
        a document.
        """
        midpoint = col("start") + expr("size div 2")
        passes = (
            self._passes()
            .filter(midpoint < col("wanted"))
            .withColumn("block", self._block_of(midpoint))
        )
        sampled = passes.join(self.blocks, ["source_no", "block"]).select(
            *_DOCUMENT_KEY, "shard", "position", "start"
        )
        shards = self._with_rows(sampled).repartition("shard")
        return shards.sortWithinPartitions("shard", "position", "start").select("row.*")

    def _with_rows(self, sampled: DataFrame) -> DataFrame:
        """Add each sample's ``row``. Heavily duplicated rows are fetched once per extra chunk and replicated there."""
        chunk_key = [*ROW_KEY, "lot"]
        in_first_chunk = col("copy") < _ROWS_PER_CHUNK
        overflow = sampled.filter(~in_first_chunk).withColumn(
            "lot", expr(f"copy div {_ROWS_PER_CHUNK}")
        )
        chunk_rows = fetch_rows(self.docs, overflow.select(*chunk_key).distinct())
        # Set the partition count explicitly, or Spark would coalesce these few rows into a single task.
        replicated = (
            chunk_rows.repartition(
                get_shuffle_partitions(sampled.sparkSession), *chunk_key
            )
            .join(overflow, chunk_key)
            .drop("lot")
        )
        return fetch_rows(self.docs, sampled.filter(in_first_chunk)).unionByName(
            replicated
        )

    def _passes(self) -> DataFrame:
        """Return one row per pass over a document, with its ``start`` offset in the repeated word stream."""
        eligible = self.layout.filter(
            (col("size") > 0) & (col("offset") < col("wanted"))
        )
        return eligible.withColumn(
            "start", explode(sequence("offset", col("wanted") - 1, "source_size"))
        )

    def _pieces(self) -> DataFrame:
        passes = self._passes().withColumn(
            "end", least(col("start") + col("size"), "wanted")
        )
        block_ids = sequence(
            self._block_of(col("start")), self._block_of(col("end") - 1)
        )
        range_start = greatest("start", col("block") * self.block_words)
        range_end = least("end", (col("block") + 1) * self.block_words)
        sampled = passes.withColumn("block", explode(block_ids)).join(
            self.blocks, ["source_no", "block"]
        )
        return sampled.withColumns(
            {"first_word": range_start - col("start"), "words": range_end - range_start}
        )

    def _block_of(self, word_offset: Column) -> Column:
        return call_function("div", word_offset, lit(self.block_words))


def cycle_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` times the corpus word count, allocated across ``source`` values by ``weight``.

    ``weight`` is an expression over a table with one row per ``source`` and its ``source_size`` in words. Each source
    is capped at ``max_repeats`` times its size; any shortfall is redistributed to the others by weight.

    Null is a regular source value. Sources with a null or non-positive weight contribute nothing. Null or empty
    texts have no words and are never sampled. Rows with null ids and duplicate rows count as separate documents.
    Empty input yields an empty mix. Other columns, regardless of name, appear only in :meth:`Mix.documents`.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_repeats) < 0:
        raise ValueError(
            "sizes must be positive, and the budget and repeats not negative"
        )
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE_CHARS}]+")).cast(
        "long"
    )
    doc_sizes = stored(
        _with_copy_number(
            docs.select(*row_key(docs), "doc_id", "source", word_count.alias("size"))
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        _with_quotas(
            _with_targets(source_sizes, weight, budget, max_repeats), block_words
        )
    )
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    shares = _split_quotas(
        sources, max(1, math.ceil(total_blocks / shard_blocks)), seed
    )
    # Materialize the blocks: they are exploded from one row, so Spark would underestimate and broadcast them.
    layout = stored(_with_word_offsets(doc_sizes, sources, seed))
    blocks = stored(_sample_blocks(shares, seed))
    return Mix(docs, sources, layout, blocks, block_words)


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, uniform: Callable[[Column], Column]
) -> Column:
    """Sample how many of the ``successes`` among ``total`` items appear in ``draws`` draws without replacement.

    Iterates over the outcomes, deriving each weight from the previous one, and selects one by reservoir sampling.
    Outcomes over ten standard deviations from the mean are skipped, as their total mass is below double precision.
    """
    fraction = coalesce(try_divide(draws, total), lit(0.0))
    mean = successes * fraction
    max_deviation = 10 * sqrt(successes * fraction * (1 - fraction)) + 10
    lower_bound = greatest(
        lit(0), draws + successes - total, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        # ``chance`` is this outcome's weight divided by the cumulative weight so far.
        selected = when(uniform(outcome) < state["chance"], outcome).otherwise(
            state["held"]
        )
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        weight = state["chance"] * ratio
        return struct(selected.alias("held"), (weight / (1 + weight)).alias("chance"))

    initial_state = struct(lit(0).cast("long").alias("held"), lit(1.0).alias("chance"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["held"]


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Add ``copy``, each row's index among its duplicates, by counting them and exploding the count in chunks."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    chunks = counts.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1, lit(_ROWS_PER_CHUNK)))
    )
    copy_numbers = sequence("copy", least(col("copy") + _ROWS_PER_CHUNK, "copies") - 1)
    return (
        chunks.repartition(*_DOCUMENT_KEY)
        .withColumn("copy", explode(copy_numbers))
        .drop("copies")
    )


def _with_targets(
    source_sizes: DataFrame, weight: Column, budget: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: sources saturate in cap/weight order; the rest split the remainder by weight."""
    weighted = source_sizes.withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * float(max_repeats),
        }
    )
    fill_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = coalesce(
        F.sum("cap").over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + col("weight")
    )
    level = try_divide(
        F.sum("source_size").over(global_window) * float(budget) - allocated,
        remaining_weight,
    )
    levels = weighted.withColumn("level", when(col("weight") > 0, level).otherwise(0.0))
    target = least("cap", col("weight") * F.max("level").over(global_window))
    return levels.select("source", "source_size", target.alias("target"))


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    target_words = F.round("target").cast("long")
    source_no = row_number().over(Window.orderBy("source")) - 1
    return targets.withColumns(
        {
            "source_no": source_no,
            "wanted": target_words,
            "quota": ceil(target_words / block_words),
        }
    )


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``offset``, the number of words preceding each row in a seeded ordering of its source."""
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), *_DOCUMENT_KEY))
    hashed = hashed.join(
        sources.withColumnRenamed("source", "name"),
        col("source").eqNullSafe(col("name")),
    )
    hashed = hashed.withColumn("stretch", shiftright("draw", 64 - _BUCKET_BITS))

    def sum_preceding_words(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_key = ["source_no", "stretch"]
    bucket_sizes = hashed.groupBy(*bucket_key).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_key, sum_preceding_words(["source_no"], "stretch").alias("offset")
    )
    offset = col("offset") + sum_preceding_words(bucket_key, "draw", *_DOCUMENT_KEY)
    return (
        hashed.join(bucket_offsets, bucket_key)
        .withColumn("offset", offset)
        .drop("name", "draw", "stretch")
    )


def _split_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's ``quota`` so that every ``shard`` gets ``count`` draws, starting at index ``first``.

    A tree node covers ``width`` shards starting at ``shard`` and holds their combined shares.
    """
    root_share = struct(
        "source_no",
        "quota",
        lit(0).cast("long").alias("first"),
        col("quota").alias("count"),
    )
    nodes = sources.agg(sort_array(collect_list(root_share)).alias("shares"))
    nodes = nodes.withColumns(
        {"shard": lit(0).cast("long"), "width": lit(shards).cast("long")}
    )
    left_counts = _sample_left_counts(seed)
    children = _child_nodes()
    for level in range((shards - 1).bit_length()):
        if level % 4 == 3:
            nodes = nodes.repartition("shard")
        nodes = (
            nodes.withColumn("left_counts", left_counts)
            .select(inline(children))
            .filter("width > 0")
        )
    return nodes.select("shard", inline("shares")).filter("count > 0")


def _sample_left_counts(seed: int) -> Column:
    """Sample multivariate hypergeometric counts for the left child, conditioning each source on the previous ones."""

    def sample_source(state: Column, share: Column) -> Column:
        def uniform(outcome: Column) -> Column:
            bits = xxhash64(lit(seed), "shard", "width", share["source_no"], outcome)
            return shiftrightunsigned(bits, 11) / float(2**53)

        def update_state(sampled_count: Column) -> Column:
            counts = array_append(state["counts"], sampled_count)
            return _sampling_state(
                state["total"] - share["count"], state["draws"] - sampled_count, counts
            )

        return transform(
            array(
                sample_hypergeometric(
                    share["count"], state["total"], state["draws"], uniform
                )
            ),
            update_state,
        )[0]

    total = aggregate(
        "shares.count", lit(0).cast("long"), lambda acc, count: acc + count
    )
    draws = floor(total * (expr("width div 2") / col("width")))
    return aggregate(
        "shares",
        _sampling_state(total, draws, array().cast("array<long>")),
        sample_source,
    )["counts"]


def _sampling_state(total: Column, draws: Column, counts: Column) -> Column:
    return struct(total.alias("total"), draws.alias("draws"), counts.alias("counts"))


def _child_nodes() -> Column:
    def left_share(share: Column, left_count: Column) -> Column:
        return share.withField("count", left_count)

    def right_share(share: Column, left_count: Column) -> Column:
        return share.withField("first", share["first"] + left_count).withField(
            "count", share["count"] - left_count
        )

    def build_node(
        shard: Column, width: Column, split_share: Callable[[Column, Column], Column]
    ) -> Column:
        shares = F.filter(
            zip_with("shares", "left_counts", split_share),
            lambda share: share["count"] > 0,
        )
        return struct(
            shard.alias("shard"), width.alias("width"), shares.alias("shares")
        )

    shard = col("shard")
    width = col("width")
    half = expr("width div 2")
    return array(
        build_node(shard, half, left_share),
        build_node(shard + half, width - half, right_share),
    )


def _sample_blocks(shares: DataFrame, seed: int) -> DataFrame:
    """Map each source's draw indices to distinct blocks, and shuffle the blocks within each shard."""
    quota = col("quota")
    # A stride near the golden section of the quota spreads consecutive draws far apart.
    strides = (lit(prime) % quota for prime in _PRIMES)
    by_error = (
        struct(F.abs(step / quota - _GOLDEN_SECTION).alias("off"), step.alias("step"))
        for step in strides
    )
    draws = shares.repartition("shard").withColumn(
        "stride", least(*by_error)["step"].cast("decimal(18,0)")
    )
    draws = draws.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    shift = pmod(xxhash64(lit(seed), "source_no"), quota)
    blocks = draws.withColumn(
        "block", ((col("draw") + shift) * col("stride") % quota).cast("long")
    )
    window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "block"), "source_no", "block"
    )
    return blocks.select(
        "source_no", "block", "shard", (row_number().over(window) - 1).alias("position")
    )
