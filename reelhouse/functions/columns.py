"""Shorthand for aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
