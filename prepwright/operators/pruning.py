"""Drop columns and rows with too many missing values. Nothing is imputed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from prepwright.functions.missing import missing_count, value_or_null
from prepwright.functions.sql_text import double, text
from prepwright.operators.columns import data_columns, select_columns


def is_sparse(n_missing: int, size: int, min_completeness: float) -> bool:
    """Return whether a column or row of ``size`` values has too many missing.

    The comparison uses floating point, where ``1 - 0.8`` is slightly below 0.2. Exactly 20% missing is
    therefore sparse when ``min_completeness`` is 0.8, while exactly 25% is not when it is 0.75.
    """
    if not 0 <= min_completeness <= 1:
        raise ValueError(
            f"A required share must lie between 0 and 1, not {min_completeness}"
        )
    return size > 0 and n_missing / size > 1 - min_completeness


def max_missing_allowed(n_columns: int, min_completeness: float) -> int:
    return max(
        n for n in range(n_columns + 1) if not is_sparse(n, n_columns, min_completeness)
    )


@dataclass(frozen=True)
class MissingCounts:
    """A table's row count and the number of missing values in each data column."""

    n_rows: int
    by_column: dict[str, int]

    @classmethod
    def of(cls, df: DataFrame, labels: Sequence[str] = ()) -> MissingCounts:
        columns = data_columns(df, labels)
        [(n_rows, *present_counts)] = df.selectExpr(
            "count(*)", *(f"count({value_or_null(df, c)})" for c in columns)
        ).collect()
        return cls(
            n_rows,
            {name: n_rows - count for name, count in zip(columns, present_counts)},
        )

    def dense_columns(self, min_completeness: float) -> list[str]:
        """Return the columns that meet the completeness threshold, in schema order."""
        return [
            name
            for name, n in self.by_column.items()
            if not is_sparse(n, self.n_rows, min_completeness)
        ]


def drop_sparse_columns(
    df: DataFrame, min_completeness: float, labels: Sequence[str] = ()
) -> DataFrame:
    """Drop columns below the completeness threshold. Label columns are always retained."""
    retained_columns = {
        *labels,
        *MissingCounts.of(df, labels).dense_columns(min_completeness),
    }
    return select_columns(df, [name for name in df.columns if name in retained_columns])


def keep_dense_rows(
    df: DataFrame, min_completeness: float, columns: Sequence[str]
) -> DataFrame:
    """Keep the rows that meet the completeness threshold across ``columns``."""
    return df.filter(
        missing_count(df, columns)
        <= max_missing_allowed(len(columns), min_completeness)
    )


def prune_missing(
    df: DataFrame,
    column_threshold: float,
    row_threshold: float,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse across the remaining data columns."""
    pruned_df = drop_sparse_columns(df, column_threshold, labels)
    return keep_dense_rows(pruned_df, row_threshold, data_columns(pruned_df, labels))


def sweep_missing_thresholds(
    df: DataFrame, thresholds: Sequence[float], labels: Sequence[str] = ()
) -> DataFrame:
    """Report what ``prune_missing`` would retain for every pair of completeness thresholds, in two scans total.

    Returns ``(column_share, row_share, n_columns, n_rows, kept_columns)``.
    """
    counts = MissingCounts.of(df, labels)
    columns_per_threshold = [
        counts.dense_columns(threshold) for threshold in thresholds
    ]
    missing_per_row = df.select(
        *(
            missing_count(df, columns).alias(f"gaps{i}")
            for i, columns in enumerate(columns_per_threshold)
        )
    )
    result_structs = ", ".join(
        f"""struct({double(column_threshold)} AS column_share, {double(row_threshold)} AS row_share,
            {len(columns)} AS n_columns,
            count_if(gaps{i} <= {max_missing_allowed(len(columns), row_threshold)}) AS n_rows,
            {text(",".join(columns))} AS kept_columns)"""
        for i, (column_threshold, columns) in enumerate(
            zip(thresholds, columns_per_threshold)
        )
        for row_threshold in thresholds
    )
    return missing_per_row.selectExpr(
        f"array({result_structs}) AS outcomes"
    ).selectExpr("inline(outcomes)")
