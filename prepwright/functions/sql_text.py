"""Helpers for building SQL expression strings.

Per-column expressions are built as strings because each Column method is a call into the JVM,
and a wide table would need thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def join_identifiers(names: Iterable[str]) -> str:
    """Return the column names as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_identifiers(names))


def text(value: str) -> str:
    """Return a SQL string literal. Dollar signs are also escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float | None) -> str:
    """Return a full-precision double literal. A bare ``0.8`` would be parsed as a decimal in SQL."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def total(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced tree, keeping the expression shallow on wide tables."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def parse_expressions(*exprs: str) -> list[Column]:
    return [F.expr(expr) for expr in exprs]


def json_literal(json: str, data_type: str) -> Column:
    """Build an array or struct constant from JSON. The optimiser constant-folds it into a single literal."""
    return F.from_json(F.lit(json), data_type)
