"""DuckDB reference statements, stored alongside the jobs, that define each job's expected output.

They are an independent implementation for the tests; no job runs them. A statement can query
others as tables by declaring them as dependencies in a ``-- uses:`` comment. One parameterised
by a ``$source`` table is declared as ``name(source)`` and queried as ``name_source``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_find_sql_files())


def _table_name(reference: str) -> str:
    return reference.replace("(", "_").replace(")", "")


def resolve_steps(reference: str) -> dict[str, str]:
    """Return the SQL of a statement and its dependencies by table name, in topological order."""
    name, _, source = reference.removesuffix(")").partition("(")
    if name not in _find_sql_files():
        return {}
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    sql_by_table = resolve_steps(source)
    for line in re.findall(
        r"^-- uses: (.*)$", sql.replace("$source", source), re.MULTILINE
    ):
        for dependency in line.split(", "):
            sql_by_table |= resolve_steps(dependency)
    return sql_by_table | {
        _table_name(reference): sql.replace("$source", _table_name(source))
    }


def build_standalone_sql(name: str) -> str:
    """Build a query that includes all dependencies as CTEs, so it reads only the input tables."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})"
        for table, sql in resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
