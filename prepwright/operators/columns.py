"""Helpers for selecting, renaming, filtering on and unpivoting columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from prepwright.functions.missing import is_present, number_or_null, value_or_null
from prepwright.functions.sql_text import (
    quote_identifiers,
    parse_expressions,
    quote_identifier,
    text,
)


def columns_of_type(
    df: DataFrame, *types: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, exclude=exclude)


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, exclude=exclude)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise ValueError(f"Unknown columns {unknown}; the table has {df.columns}")


def data_columns(df: DataFrame, id_columns: Sequence[str]) -> list[str]:
    """Return all columns except ``id_columns``, which identify a row and are never treated as features."""
    require_columns(df, id_columns)
    return [name for name in df.columns if name not in id_columns]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, ignoring duplicates in ``names``."""
    return df.selectExpr(*quote_identifiers(dict.fromkeys(names)))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown name raises an error."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, rejecting names that would be ambiguous under Spark's case-insensitive resolution."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def normalise_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace dots with underscores."""
    return rename_columns(
        df, {name: name.lower().replace(".", "_") for name in df.columns}
    )


def drop_missing_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.filter(" AND ".join(is_present(df, name) for name in columns) or "true")


def exclude_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Rows with a missing value are kept."""
    # A filter on the raw column would be pushed down and skip Parquet row groups by min/max stats, which ignore NaN.
    value = F.expr(value_or_null(df, column))
    return df.filter(value.isNull() | ~value.isin(*values))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Callable[[str], Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to each numeric column, returning rows of ``(*by, column_name, ...)``.

    ``aggregates`` maps the SQL expression for a column's numeric value to aliased SQL aggregates.
    Without ``by``, there is one row per column even if the input is empty.
    """
    if not columns:
        return aggregate_per_column(
            df.selectExpr("*", "0D AS _none"), ["_none"], aggregates, by
        ).limit(0)
    structs = (
        f"struct({text(name)} AS column_name, {', '.join(aggregates(number_or_null(name)))})"
        for name in columns
    )
    grouped = df.groupBy(*quote_identifiers(by)).agg(
        F.expr(f"array({', '.join(structs)}) AS _columns")
    )
    return grouped.selectExpr(*quote_identifiers(by), "inline(_columns)")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``(*id_columns, column_name, value)`` rows, casting to double with NaN as null.

    The long format lets a single aggregation cover any number of columns.
    """
    return _unpivot(
        df, {name: number_or_null(name) for name in columns}, id_columns, "double"
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns like ``unpivot_numeric``, but cast every value to string."""
    return _unpivot(
        df,
        {name: f"string({value_or_null(df, name)})" for name in columns},
        id_columns,
        "string",
    )


def _unpivot(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    id_columns: Sequence[str],
    data_type: str,
) -> DataFrame:
    if not value_exprs:
        return df.selectExpr(
            *quote_identifiers(id_columns),
            "'' AS column_name",
            f"{data_type}(NULL) AS value",
        ).limit(0)
    value_columns = parse_expressions(
        *(f"{expr} AS {quote_identifier(name)}" for name, expr in value_exprs.items())
    )
    return df.unpivot(
        quote_identifiers(id_columns), value_columns, "column_name", "value"
    )
