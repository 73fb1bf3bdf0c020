"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

Document = tuple[int | None, str | None, str | None]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row key_id key_hash size count rank run first path edge digest draw shard block position offset start target
    spans kept score fingerprint component token_ids decoded n_tokens toxic weight _0 a.b
""".split()

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_SYLLABLES = "ka lo mi tu ne ßa ré zu 語 pa Ve ri".split()


def make_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents(long_text_words: int = 20_000) -> list[Document]:
    """Build documents with nulls, blank and long texts, ties, duplicate rows, IDs and texts, and shared passages."""
    original = make_text(1, 400)
    passage = make_text(2, 60)
    long_text = make_text(3, long_text_words)
    return [
        (1, original, "web"),
        (2, original, "books"),
        (3, original.replace(" ", " \t", 5), "web"),
        (4, original + " coda", None),
        (5, f"{make_text(4, 50)} {passage} {make_text(5, 9)}", "web"),
        (6, f"{passage}\n{make_text(6, 70)}", "Web"),
        (7, f"{long_text} {passage} {long_text[:900]}", "books"),
        (8, None, None),
        (9, "", "web"),
        (10, " \n\t\x0b\x0c\r ", "silent"),
        (11, "Short", "é"),
        (12, "short\u00a0\x00 😀", "é"),
        (13, "ha " * 150, "web"),
        (14, "z" * 700, "web"),
        (15, make_text(7, 80), "news"),
        (15, make_text(7, 80), "news"),
        (15, make_text(8, 80), "news"),
        (None, make_text(9, 80), "news"),
        (None, make_text(10, 80), None),
        (-16, make_text(10, 80), "news"),
        (None, None, None),
    ]


def table(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    conflicting_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        {**conflicting_columns, "tags": create_map(lit("k"), "text")}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def null_last(value: int | str | None) -> tuple:
    return (value is None, value)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
