"""Join helpers for skewed keys and inputs of very different sizes."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    xxhash64,
)

from lastleg.functions.times import HOUR, period_number

# Maximum number of ranges in a time filter. Beyond this, ranges are merged across the shortest gaps.
MAX_TIME_RANGES = 32

# The Bloom filter has at most 2**22 64-bit words, regardless of the number or length of the keys.
FILTER_ADDRESS_BITS = 22
FILTER_BITS_PER_KEY = 3

# Above this many keys, most non-matching rows would be false positives.
MAX_FILTER_KEYS = 2**27


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys."""
    return reduce(operator.and_, (left[key].eqNullSafe(right[key]) for key in keys))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has one row per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A lookup just aggregated by the join key would reuse its partitioning, sending a hot key
    to a single task. Wrapping the key in a struct forces Spark to reshuffle the lookup (unless it is
    small enough to broadcast). It also makes the join null-safe.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
    )


def build_time_range_filter(
    new_rows: DataFrame,
    time: str,
    margin_micros: int,
    interval_columns: tuple[str, str],
) -> Column:
    """Build a predicate matching all rows whose interval is within ``margin_micros`` of a timestamp in ``new_rows``.

    The predicate compares against literals, so it can be pushed down to skip Parquet files. It has hourly granularity,
    so the data collected to the driver grows only with the time span.
    """
    hours = sorted(
        row[0]
        for row in new_rows.select(period_number(time, HOUR)).distinct().collect()
    )
    gaps = sorted(
        sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
    )
    boundaries = [
        *hours[:1],
        *(hour for gap in gaps if gap[1] - gap[0] > 1 for hour in gap),
        *hours[-1:],
    ]
    start, end = map(col, interval_columns)
    overlap_conditions = (
        (end >= timestamp_micros(lit(first * HOUR - margin_micros)))
        & (start < timestamp_micros(lit((last + 1) * HOUR + margin_micros)))
        for first, last in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return reduce(operator.or_, overlap_conditions, lit(False))


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Drop rows that cannot match the keys in ``wanted``, without shuffling ``rows``.

    All matching rows are kept, but false positives are possible, so this only reduces the input to a later join.
    It broadcasts a blocked Bloom filter of bounded size, in which each key sets a few bits of one word.
    The false positive rate is about 2% with 25 million keys and a third with 100 million.
    Filtering is skipped if ``key_count`` is given and would saturate the filter.
    """
    if key_count is not None and key_count > MAX_FILTER_KEYS:
        return rows
    key_hash = xxhash64(*wanted.columns)
    address = shiftrightunsigned(key_hash, 64 - FILTER_ADDRESS_BITS)
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(FILTER_BITS_PER_KEY)
    )
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = wanted.groupBy(address.alias("_address")).agg(
        bit_or(mask).alias("_word")
    )
    may_match = (address == col("_address")) & (col("_word").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom_filter), may_match, "left_semi")
