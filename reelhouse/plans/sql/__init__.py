"""Independent DuckDB SQL reference implementations of the queries, over the input tables.

The SQL favours readability over speed. Tests compare each query with the SQL file of the same name.
A ``-- uses: a, b`` line lists files in ``steps/`` to include as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_query(name: str) -> str:
    """Return the full SQL statement for a query, including the CTEs it depends on."""
    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def load_all_queries() -> dict[str, str]:
    return {file.stem: load_query(file.stem) for file in sorted(_SQL_DIR.glob("*.sql"))}


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for cte_name in line.split(", "):
            cte_sql = (_SQL_DIR / "steps" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes |= {**_resolve_dependencies(cte_sql), cte_name: cte_sql}
    return ctes
