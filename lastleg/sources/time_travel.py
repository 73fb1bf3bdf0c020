"""Spark SQL over versioned tables, with time travel support."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.tables import Table

# Quoted text and comments are matched only so that their contents are not mistaken for a time travel clause.
_TIME_TRAVEL_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/
    | \b(?P<table>\w+) \s+
      (?: VERSION \s+ AS \s+ OF \s+ (?P<version>\d+) | TIMESTAMP \s+ AS \s+ OF \s+ '(?P<moment>[^']*)' )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, Table],
    statement: str,
    future_is_empty: bool = False,
) -> DataFrame:
    """Run a SQL statement after registering ``<name>`` and ``<name>_history`` temporary views for each table.

    ``name VERSION AS OF 3`` and ``name TIMESTAMP AS OF '2024-01-15 09:00:00'`` (UTC) read earlier versions, in any
    combination. An expired version raises an error. So does one that was never committed, unless ``future_is_empty``.
    """

    def replace_with_view(match: re.Match) -> str:
        name = (match["table"] or "").lower()
        if name not in tables:
            return match[0]
        table = tables[name]
        version = int(
            match["version"]
            or table.version_at(datetime.fromisoformat(match["moment"]))
        )
        if future_is_empty and version > table.head().number:
            version = 0
        table.read(version).createOrReplaceTempView(f"{name}_version_{version}")
        return f"{name}_version_{version}"

    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
        table.history().createOrReplaceTempView(f"{name}_history")
    return spark.sql(_TIME_TRAVEL_PATTERN.sub(replace_with_view, statement))
