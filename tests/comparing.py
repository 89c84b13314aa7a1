"""Helpers to run DuckDB SQL over a source directory and compare tables regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
# P-values amplify rounding errors in the test statistic.
P_VALUE_TOLERANCE = 1e-6
# Allow for floating-point error in results that are mathematically zero.
ABSOLUTE_TOLERANCE = 1e-13


def run_sql(sql: str, source: str | None = None, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet") if source else ():
            if path.stem in sql:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    def sort_key(row: tuple[Any, ...]) -> list[tuple[bool, Any]]:
        return [
            (
                value is None,
                float(f"{value:.8e}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(column: str, found: Any, expected: Any) -> bool:
    if not isinstance(found, float) or not isinstance(expected, float):
        return found == expected
    if column == "p_value" or column.endswith("_p"):
        return math.isclose(found, expected, rel_tol=P_VALUE_TOLERANCE, abs_tol=1e-300)
    return math.isclose(
        found, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
    )


def assert_same_table(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, including duplicates."""
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    assert found.schema.names == expected.schema.names
    assert (
        found.schema.types == expected.schema.types
    ), f"{found.schema} against {expected.schema}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows against {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found.schema.names, row, expected_row)
        ), f"{row} against {expected_row}"[:2000]
