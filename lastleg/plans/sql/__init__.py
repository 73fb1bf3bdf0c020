"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The tests compare each job with the SQL file of the same name. A file may begin with ``-- uses: a, b`` to
read the results of other files; ``a as t`` substitutes the result of a for the input table t. Input tables
are registered as views under their own names, and timestamps are UTC.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_equivalent_sql(name: str) -> bool:
    """Return whether the job has a SQL equivalent. Estimates, models and file layouts cannot be expressed in SQL."""
    return (files(__name__) / f"{name}.sql").is_file()


def get_equivalent_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        sql = (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(*dependency.strip().split(" as "))
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
