"""Table profiling: shape, missing values, distinct values and descriptive statistics.

Each operator processes all its columns in a single aggregation, so the number of Spark jobs does not
grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.missing import (
    is_present,
    missing_count,
    value_or_null,
    rounded_percent,
)
from prepwright.functions.sql_text import (
    quote_identifiers,
    parse_expressions,
    quote_identifier,
    text,
)
from prepwright.operators.columns import (
    aggregate_per_column,
    select_columns,
    drop_missing_rows,
    unpivot_numeric,
    unpivot_text,
)
from prepwright.operators.joins import join_group_tables
from prepwright.operators.moments import STD_EXPR, moments
from prepwright.operators.ordering import with_position
from prepwright.operators.quantiles import quantiles
from prepwright.sources.scratch import checkpoint_to_parquet, create_local_df

# A numeric column with more distinct values than this is continuous; otherwise it is categorical.
CATEGORY_LIMIT = 20


def table_shape(df: DataFrame) -> DataFrame:
    """Return the table's shape as a single row: ``(n_rows, n_columns)``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and non-missing and missing counts, plus the table's shape."""
    column_structs = ", ".join(
        f"""struct({text(name)} AS column_name, {position} AS column_no, {text(data_type)} AS data_type,
            count(*) AS n_rows, {len(df.columns)} AS n_columns, count({value_or_null(df, name)}) AS n_present)"""
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    counts = df.selectExpr(f"array({column_structs}) AS columns").selectExpr(
        "inline(columns)"
    )
    return counts.selectExpr("*", "n_rows - n_present AS n_missing")


def columns_by_missing_count(info_df: DataFrame) -> DataFrame:
    """Count columns by their number of missing values, given the output of ``column_info``."""
    counts = info_df.groupBy("n_missing", "n_rows").count()
    return counts.select(
        F.expr("n_missing AS num_rows_missing"),
        rounded_percent("n_missing", "n_rows").alias("percent_rows_missing"),
        F.expr("count AS num_cols"),
    )


def rows_by_missing_count(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing values."""
    counts = df.groupBy(missing_count(df, df.columns).alias("num_cols_missing")).count()
    percent = rounded_percent("num_cols_missing", str(len(df.columns)))
    return counts.select(
        "num_cols_missing",
        percent.alias("percent_cols_missing"),
        F.expr("count AS num_rows"),
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-missing value: ``(column_name, value_text, n_rows)``."""
    values = (
        unpivot_text(df, columns)
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "value_text")
    )
    return values.groupBy("column_name", "value_text").agg(F.expr("count(*) AS n_rows"))


def count_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key, skipping keys with missing values. Returns ``(*key, n_rows, sort_no)``, ranked by key."""
    counts = (
        drop_missing_rows(df, key)
        .groupBy(*quote_identifiers(key))
        .agg(F.expr("count(*) AS n_rows"))
    )
    return with_position(checkpoint_to_parquet(counts), key, "sort_no")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct values, numbered in ascending order with missing values last as one null."""
    values = df.select(F.expr(value_or_null(df, column)).alias(column)).distinct()
    return select_columns(
        with_position(checkpoint_to_parquet(values), [column], "sort_no"),
        ["sort_no", column],
    )


def fill_missing_column_stats(
    stats: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column absent from ``stats``, with 0 in ``count_columns`` and null elsewhere."""
    names_df = create_local_df(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(F.broadcast(stats), "column_name", "left").fillna(
        0, list(count_columns)
    )


def _unpivot_by_index(df: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Unpivot SQL expressions of the same type into ``(column_no, value)`` rows, dropping nulls."""
    return df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (column_no, value)"
    ).filter("value IS NOT NULL")


def _with_column_names(indexed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    name_literals = ", ".join(map(text, columns))
    return indexed_df.selectExpr(
        f"array({name_literals})[column_no] AS column_name", "* EXCEPT (column_no)"
    )


def _value_frequencies(
    df: DataFrame, columns: Sequence[str], value_expr: str
) -> DataFrame:
    """Return ``(column_name, value, n_rows)`` per distinct non-missing value, converted by ``value_expr``."""
    # Unpivot each data type separately, because casting large integers to double loses precision.
    dtypes = dict(df.dtypes)
    frequency_dfs = [
        create_local_df(
            df.sparkSession, [], "column_name string, value double, n_rows bigint"
        )
    ]
    for _, same_type_columns in groupby(
        sorted(columns, key=dtypes.get), key=dtypes.get
    ):
        names = list(same_type_columns)
        counts = (
            _unpivot_by_index(df, [value_or_null(df, name) for name in names])
            .groupBy("column_no", "value")
            .count()
        )
        frequency_dfs.append(
            _with_column_names(counts, names).selectExpr(
                "column_name", value_expr, "count"
            )
        )
    return reduce(DataFrame.union, frequency_dfs)


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-missing numeric value: ``(column_name, value, n_rows)``."""
    return _value_frequencies(df, columns, "double(value)")


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, excluding missing values: ``(column_name, n_distinct)``."""
    counts = (
        _value_frequencies(df, columns, "NULL")
        .groupBy("column_name")
        .agg(F.expr("count(*) AS n_distinct"))
    )
    return fill_missing_column_stats(counts, columns, ["n_distinct"])


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact ``n_present`` and a HyperLogLog estimate of its distinct count.

    Uses a single scan and does not shuffle the values. With 2^14 registers the standard error is 0.8%.
    """
    hashes = _unpivot_by_index(
        df,
        [
            f"IF({is_present(df, name)}, xxhash64({quote_identifier(name)}), NULL)"
            for name in df.columns
        ],
    )
    agg_exprs = parse_expressions(
        "count(*) AS n_present",
        "hll_sketch_estimate(hll_sketch_agg(value, 14)) AS approx_distinct",
    )
    estimates = _with_column_names(
        hashes.groupBy("column_no").agg(*agg_exprs), df.columns
    )
    return fill_missing_column_stats(
        estimates, df.columns, ["n_present", "approx_distinct"]
    )


def continuous_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_categories: int = CATEGORY_LIMIT,
) -> DataFrame:
    """Return the ``(*by, column_name)`` combinations with more than ``max_categories`` distinct values.

    A theta sketch is exact until it reaches capacity, and this one is sized for twice the threshold.
    That gives an exact result without shuffling the distinct values.
    """

    def build_agg_exprs(value_expr: str) -> list[str]:
        return [
            f"theta_sketch_estimate(theta_sketch_agg({value_expr}, {max(4, max_categories.bit_length() + 1)})) AS _seen"
        ]

    return (
        aggregate_per_column(df, columns, build_agg_exprs, by)
        .filter(f"_seen > {max_categories}")
        .drop("_seen")
    )


def describe_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per group and column."""
    keys = [*by, "column_name"]
    quartiles = quantiles(df, columns, by=by).drop("n_present")
    stats = join_group_tables(
        moments(unpivot_numeric(df, columns, by), keys), quartiles, keys
    ).selectExpr(
        *quote_identifiers(keys),
        "n_present",
        "n_missing",
        "mean",
        STD_EXPR,
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )
    return (
        stats
        if by
        else fill_missing_column_stats(stats, columns, ["n_present", "n_missing"])
    )


def describe_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-missing count, distinct count and mode, breaking ties by smallest value."""
    mode_expr = "min(struct(-n_rows AS rarity, value_text))"
    stats = (
        count_values(df, columns)
        .groupBy("column_name")
        .agg(
            *parse_expressions(
                "sum(n_rows) AS n_present",
                "count(*) AS n_distinct",
                f"{mode_expr}.value_text AS top_value",
                "max(n_rows) AS top_freq",
            )
        )
    )
    return fill_missing_column_stats(stats, columns, ["n_present", "n_distinct"])
