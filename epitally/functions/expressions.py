"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword, e.g. ``df.select(*named_columns(total="a + b"))``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping special characters."""
    return "`" + _escape_variable_substitution(name).replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Return an escaped SQL STRING literal."""
    return (
        "'"
        + _escape_variable_substitution(value).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Return a full-precision SQL DOUBLE literal. Infinities and ``None`` are supported."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def _escape_variable_substitution(text: str) -> str:
    """Prevent Spark from substituting ``${name}`` by inserting an empty variable after ``$``."""
    return text.replace("${", "$${epitally.empty}{")
