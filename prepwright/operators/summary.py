"""Build a complete profiling report for a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import parse_expressions
from prepwright.operators.columns import data_columns, select_columns, numeric_columns
from prepwright.operators.joins import SideTable, join_group_tables
from prepwright.operators.moments import STD_EXPR
from prepwright.operators.outliers import FENCE_FACTOR, Fences, with_fences
from prepwright.operators.profile import (
    CATEGORY_LIMIT,
    columns_by_missing_count,
    describe_text_columns,
    rows_by_missing_count,
    count_numeric_values,
)
from prepwright.operators.quantiles import quantiles_of_values
from prepwright.session import run_in_parallel
from prepwright.sources.scratch import checkpoint_to_parquet, create_local_df
from prepwright.sources.stored import write_tables_in_parallel

COLUMN_KEY = ("column_name",)
FENCE_COLUMNS = ("lower_fence", "upper_fence")
NUMERIC_STATISTICS = (
    "mean",
    "std",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
    *FENCE_COLUMNS,
    "n_outliers",
)
TEXT_STATISTICS = ("top_value", "top_freq")
OVERVIEW_COLUMNS = (
    *COLUMN_KEY,
    "n_rows",
    "n_present",
    "n_distinct",
    *NUMERIC_STATISTICS,
    *TEXT_STATISTICS,
)


@dataclass(frozen=True)
class Summary:
    """The sections of a profiling report.

    ``columns`` has one row per column with the table's shape and the column's type, counts, and
    numeric or text statistics. ``outliers`` lists each outlier with its row's label columns.
    """

    columns: DataFrame
    missing_by_column: DataFrame
    missing_by_row: DataFrame
    outliers: DataFrame

    def overview(self) -> DataFrame:
        """Return the statistics for every column, with null where they do not apply."""
        return select_columns(self.columns, OVERVIEW_COLUMNS)

    def show(self, n_rows: int = 100) -> None:
        """Print the first ``n_rows`` rows of each section."""
        for name, section in vars(self).items():
            print(name.replace("_", " ").capitalize())
            section.show(n_rows)

    def store(self, output: str | None) -> Summary:
        """Write each section to a table of the same name and return the persisted report."""
        return Summary(
            **write_tables_in_parallel(self.columns.sparkSession, vars(self), output)
        )


def summarise(
    df: DataFrame, labels: Sequence[str], fence_factor: float = FENCE_FACTOR
) -> Summary:
    """Profile all columns except ``labels``.

    Each column is scanned at most three times: to compute value counts, to count missing values per
    row, and to list outliers. All statistics are derived from the value counts.
    """
    data_df = select_columns(df, data_columns(df, labels))
    numeric_names = numeric_columns(data_df)
    numeric_stats, text_stats, missing_by_row = run_in_parallel(
        df.sparkSession,
        lambda: SideTable.of(
            _describe_value_counts(
                checkpoint_to_parquet(count_numeric_values(data_df, numeric_names)),
                fence_factor,
            )
        ).rows,
        lambda: SideTable.of(
            describe_text_columns(data_df, data_columns(data_df, numeric_names))
        ).rows,
        lambda: SideTable.of(rows_by_missing_count(data_df)).rows,
    )
    n_rows = sum(row.num_rows for row in missing_by_row.collect())
    column_stats = _column_report(
        data_df, n_rows, numeric_stats.unionByName(text_stats, allowMissingColumns=True)
    )
    fences = select_columns(
        numeric_stats.filter("lower_fence IS NOT NULL"), [*COLUMN_KEY, *FENCE_COLUMNS]
    )
    continuous_names = sorted(row.column_name for row in fences.collect())
    outliers = Fences(SideTable.of(fences), continuous_names).values_beyond(df, labels)
    return Summary(
        column_stats, columns_by_missing_count(column_stats), missing_by_row, outliers
    )


def _describe_value_counts(value_counts: DataFrame, fence_factor: float) -> DataFrame:
    """Compute counts and NUMERIC_STATISTICS for each column with at least one non-missing value."""
    basic_stats = value_counts.groupBy(*COLUMN_KEY).agg(
        *parse_expressions(
            "count(*) AS n_distinct",
            "min(value) AS minimum",
            "max(value) AS maximum",
            "IF(min(value) = max(value), min(value), sum(value * n_rows) / sum(n_rows)) AS mean",
        )
    )
    quartiles = with_fences(
        quantiles_of_values(value_counts, COLUMN_KEY, weight="n_rows"), fence_factor
    )
    stats_lookup = SideTable.of(join_group_tables(basic_stats, quartiles, COLUMN_KEY))
    dispersion_exprs = parse_expressions(
        "sum(n_rows * pow(value - mean, 2)) AS squares",
        "sum(IF(value < lower_fence OR value > upper_fence, n_rows, 0)) AS n_outliers",
    )
    dispersion_stats = (
        stats_lookup.attach_to(value_counts, COLUMN_KEY)
        .groupBy(*COLUMN_KEY)
        .agg(*dispersion_exprs)
    )
    is_continuous = f"n_distinct > {CATEGORY_LIMIT}"
    continuous_only_exprs = {
        name: F.expr(f"IF({is_continuous}, {name}, NULL)")
        for name in (*FENCE_COLUMNS, "n_outliers")
    }
    return (
        stats_lookup.attach_to(dispersion_stats, COLUMN_KEY)
        .withColumns(continuous_only_exprs)
        .selectExpr("*", STD_EXPR)
    )


def _column_report(df: DataFrame, n_rows: int, stats: DataFrame) -> DataFrame:
    """Build one row per column with the table's shape and the statistics that apply to the column's type."""
    n_columns = len(df.columns)
    metadata_rows = [
        (name, position, data_type, n_rows, n_columns)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "column_name string, column_no int, data_type string, n_rows bigint, n_columns int"
    metadata_df = create_local_df(df.sparkSession, metadata_rows, schema)
    report = (
        SideTable.of(stats)
        .attach_to(metadata_df, COLUMN_KEY)
        .fillna(0, ["n_present", "n_distinct"])
    )
    return report.selectExpr(
        *metadata_df.columns,
        "n_present",
        "n_rows - n_present AS n_missing",
        "n_distinct",
        *NUMERIC_STATISTICS,
        *(
            f"IF(data_type = 'string', {name}, NULL) AS {name}"
            for name in TEXT_STATISTICS
        ),
    )
