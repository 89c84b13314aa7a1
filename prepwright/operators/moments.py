"""Summary statistics (count, mean, variance, minimum and maximum) that can be merged across batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from prepwright.functions.sql_text import (
    quote_identifiers,
    parse_expressions,
    join_identifiers,
)
from prepwright.operators.columns import aggregate_per_column

# Sample standard deviation from a row of moments; null for fewer than two values.
STD_EXPR = "IF(n_present > 1, sqrt(squares / (n_present - 1)), NULL) AS std"


def _moment_aggregates(value: str) -> list[str]:
    return [
        f"count({value}) AS n_present",
        f"count(*) - count({value}) AS n_missing",
        f"avg({value}) AS mean",
        f"IF(min({value}) = max({value}), 0, var_pop({value}) * count({value})) AS squares",
        f"min({value}) AS minimum",
        f"max({value}) AS maximum",
    ]


def moments(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``value`` per group into ``(*by, n_present, n_missing, mean, squares, minimum, maximum)``.

    ``squares`` is the sum of squared deviations from the mean. It is set to exactly 0 for a constant
    group, where merging partial aggregates would otherwise introduce floating-point error.
    """
    return values_df.groupBy(*quote_identifiers(by)).agg(
        *parse_expressions(*_moment_aggregates("value"))
    )


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``moments`` for each column, keyed by ``(*by, column_name)``. Supports streaming DataFrames."""
    return aggregate_per_column(df, columns, _moment_aggregates, by)


def merge_moments(partials_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a small number of partial ``moments`` rows into one per group (Chan, Golub and LeVeque, 1979)."""
    window = f"OVER (PARTITION BY {join_identifiers(by)})"
    pooled_df = partials_df.selectExpr(
        "*",
        f"try_divide(sum(mean * n_present) {window}, sum(n_present) {window}) AS pooled",
    )
    return pooled_df.groupBy(*quote_identifiers(by)).agg(
        *parse_expressions(
            "sum(n_present) AS n_present",
            "sum(n_missing) AS n_missing",
            "max(pooled) AS mean",
            "IF(min(minimum) = max(maximum), 0, sum(squares + n_present * pow(mean - pooled, 2))) AS squares",
            "min(minimum) AS minimum",
            "max(maximum) AS maximum",
        )
    )
