"""Missing-value helpers. Null and floating-point NaN count as missing; empty strings do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from prepwright.functions.sql_text import quote_identifier, total


def _is_float_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def value_or_null(df: DataFrame, name: str) -> str:
    """Return SQL for the column's value, with NaN replaced by null."""
    return (
        f"nanvl({quote_identifier(name)}, NULL)"
        if _is_float_column(df, name)
        else quote_identifier(name)
    )


def number_or_null(name: str) -> str:
    """Return SQL that casts a numeric column to double, with NaN replaced by null."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def is_present(df: DataFrame, name: str) -> str:
    """Return a SQL predicate for non-missing values that can be pushed down to file scans."""
    column = quote_identifier(name)
    if _is_float_column(df, name):
        return f"({column} IS NOT NULL AND NOT isnan({column}))"
    return f"({column} IS NOT NULL)"


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values per row across the given columns."""
    return F.expr(total([f"int(NOT {is_present(df, name)})" for name in columns]))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as an integer percentage, rounded half to even, or null if ``denominator`` is 0."""
    return F.expr(f"int(rint(try_divide(double({numerator}), {denominator}) * 100))")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            f"{value_or_null(df, name)} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )
