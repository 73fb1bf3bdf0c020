"""Helpers for keying rows without relying on unique ids and passing input columns through an operator."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from lastleg.session import overridden
from lastleg.sources.scratch import materialize_counted

# Composite key shared only by rows that are equal in every column. Neither key column is ever null.
ROW_KEY = ["key_id", "key_hash"]

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITE_SPACE_CHARS = r"\x20\x09-\x0D"

# Without this, Spark keeps a finished job's shuffle files until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names``, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def row_key(docs: DataFrame) -> list[Column]:
    """Build the ``ROW_KEY`` columns. They depend only on row values, so keys are stable across task retries."""
    values = [named(name).cast("string") for name in docs.columns]
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key_id"),
        xxhash64(*values, *(value.isNull() for value in values)).alias("key_hash"),
    ]


def fetch_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join ``selected_keys`` to the deduplicated documents on ``ROW_KEY``, adding each match as a ``row`` struct."""
    keyed_docs = docs.select(
        *row_key(docs), struct(*map(named, docs.columns)).alias("row")
    )
    return keyed_docs.dropDuplicates(ROW_KEY).join(selected_keys, ROW_KEY)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` like :func:`stored` and also return its row count."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_counted(df)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up upstream shuffle files."""
    return materialize_with_count(df)[0]
