"""DuckDB SQL reference implementations of some corpus queries, used by tests to verify results."""

from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return the SQL statements keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
