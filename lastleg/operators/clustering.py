"""Z-order clustering to co-locate rows with similar values across multiple columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import getbit, lit, shiftleft, xxhash64

from lastleg.operators.ranges import RANGE_BITS, with_range_ids

MAX_COLUMNS = 63 // RANGE_BITS


def cluster(
    df: DataFrame, columns: Sequence[str], partitions: int, row_count: int
) -> DataFrame:
    """Z-order rows into balanced partitions that each cover a narrow range of every given column.

    The Z-order curve uses ranks rather than raw values, so it is independent of column types and
    distributions. Ties on all clustering columns are salted with a row hash, so a hot key can span
    several partitions.
    """
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"cluster by 1 to {MAX_COLUMNS} columns")
    rank_columns = {f"_rank_{index}": column for index, column in enumerate(columns)}
    return (
        with_range_ids(df.withColumn("_spread", xxhash64("*")), rank_columns, row_count)
        .withColumn("_curve", _interleave_bits(list(rank_columns)))
        .drop(*rank_columns)
        .repartitionByRange(partitions, "_curve", *columns, "_spread")
        .sortWithinPartitions("_curve", *columns)
        .drop("_curve", "_spread")
    )


def _interleave_bits(rank_columns: Sequence[str]) -> Column:
    bits = (
        shiftleft(
            getbit(column, lit(bit)).cast("long"), bit * len(rank_columns) + offset
        )
        for offset, column in enumerate(reversed(rank_columns))
        for bit in range(RANGE_BITS)
    )
    return reduce(operator.add, bits)
