"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries use the simplest approach, such as unpartitioned windows and self-joins, to stay
independent of the Spark implementation they verify. Source tables are views with the same names.
"""

from __future__ import annotations

from collections.abc import Iterable

from prepwright.sources.catalog import TABLE_SCHEMAS, FLOWERS, PREDICTIONS, PROPERTIES


def columns_of_type(table: str, *types: str) -> list[str]:
    """Return the table's columns of the given types."""
    return [
        name for name, data_type in TABLE_SCHEMAS[table].items() if data_type in types
    ]


def nan_to_null(table: str) -> str:
    """Build a table expression that replaces NaN with null.

    Values are compared as strings because DuckDB evaluates ``isnan`` from Parquet statistics.
    """
    replacements = (
        f"if({c}::VARCHAR LIKE '%nan', NULL, {c}) AS {c}"
        for c in columns_of_type(table, "double")
    )
    return (
        f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {table})"
        if columns_of_type(table, "double")
        else table
    )


def unpivot_sql(
    table: str, columns: Iterable[str], data_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``v``, retaining the ``keep`` columns."""
    selects = (
        f"SELECT {keep and keep + ','} '{c}' AS column_name, {c}::{data_type} AS v FROM {table}"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def average_rank(value: str, partition_by: str = "NULL") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2)"


def _upper_tail(log_density: str, start: str) -> str:
    """Build SQL that integrates a density in ``x`` from ``start`` to infinity by double-exponential quadrature."""
    return f"""(SELECT sum(exp({log_density}) * reach * pi() / 2 * cosh(u) / 64)
        FROM (SELECT i / 64 AS u, exp(pi() / 2 * sinh(u)) AS reach, {start} + reach AS x
              FROM range(-290, 291) steps(i)))"""


def student_upper_tail(t: str, dof: str) -> str:
    log_normalizer = (
        f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    )
    tail_probability = _upper_tail(
        f"{log_normalizer} - ({dof} + 1) / 2 * ln(1 + x * x / {dof})", f"abs({t})"
    )
    return f"CASE WHEN {t} >= 0 THEN {tail_probability} WHEN {t} < 0 THEN 1 - {tail_probability} END"


def normal_upper_tail(z: str) -> str:
    return _upper_tail("-x * x / 2 - ln(2 * pi()) / 2", z)


CLEAN_PROPERTIES = nan_to_null(PROPERTIES)
CLEAN_PREDICTIONS = nan_to_null(PREDICTIONS)
CLEAN_FLOWERS = nan_to_null(FLOWERS)
TRANSACTIONS = f"(SELECT * FROM {CLEAN_PREDICTIONS} sales JOIN {CLEAN_PROPERTIES} roll USING (parcelid))"

SUMMARY_AGGREGATES = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum"""
FENCE_AGGREGATES = """quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"""


def top_values(texts: str) -> str:
    """Build a subquery for the most frequent value of each column in an unpivoted table."""
    return f"""(SELECT column_name, v AS top_value, count(*) AS top_freq FROM {texts} WHERE v IS NOT NULL
        GROUP BY column_name, v QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1)"""


def table_summary(query: str, schema: dict[str, str]) -> str:
    """Build SQL for the per-column summary statistics of a query with the given schema."""
    numeric_columns = [
        name
        for name, data_type in schema.items()
        if data_type in ("bigint", "int", "double")
    ]
    string_columns = [
        name for name, data_type in schema.items() if data_type == "string"
    ]
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_present, count(DISTINCT {c}) AS n_distinct
        FROM profiled"""
        for c in schema
    )
    return f"""
WITH profiled AS ({query}),
numbers AS {unpivot_sql("profiled", numeric_columns)},
described AS (SELECT column_name, {SUMMARY_AGGREGATES} FROM numbers GROUP BY column_name),
counts AS ({counts_sql}),
fences AS (SELECT column_name, {FENCE_AGGREGATES} FROM numbers JOIN counts USING (column_name) WHERE n_distinct > 20 GROUP BY 1),
beyond AS (
    SELECT column_name, lower_fence, upper_fence, count(*) FILTER (v < lower_fence OR v > upper_fence) AS n_outliers
    FROM numbers JOIN fences USING (column_name) GROUP BY ALL)
SELECT * FROM counts
LEFT JOIN described USING (column_name)
LEFT JOIN beyond USING (column_name)
LEFT JOIN {top_values(unpivot_sql("profiled", string_columns, "VARCHAR"))} tops USING (column_name)"""
