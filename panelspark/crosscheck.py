"""DuckDB reference queries used to validate job results.

Each query is stored next to its job in a `.sql` file named after the job. A first line of the form
`-- uses: a, b AS c` declares dependencies on other query files, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path


def has_sql_query(name: str) -> bool:
    """Return whether the named reference query exists. Model-based and approximate results have none."""
    return name in _files()


def build_sql_query(name: str) -> str:
    """Build a single query over the landing tables, inlining its dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.+)", sql)
    if not uses_match:
        return sql
    dependencies = [
        dependency.split(" AS ") for dependency in uses_match[1].split(", ")
    ]
    ctes = ",\n".join(
        f"{dependency[-1]} AS (\n{build_sql_query(dependency[0])})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
