"""Reference SQL queries that define each job's expected output.

Each job that can be expressed in SQL has a file of the same name in the adjacent ``sql`` directory. The queries use
the DuckDB dialect, read the stored tables by name and are written for clarity, not speed. The tests compare each
job's output with its reference query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_with_dependencies(name: str, queries: dict[str, str]) -> None:
    """Add the named query to ``queries``, after the dependencies listed in its ``-- uses:`` line."""
    if name not in queries:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _collect_with_dependencies(dependency, queries)
        queries[name] = sql


def has_sql(name: str) -> bool:
    """Check whether a reference query with this name exists."""
    return name in _SQL_FILES


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    queries: dict[str, str] = {}
    _collect_with_dependencies(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
