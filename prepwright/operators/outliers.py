"""IQR outlier detection (Tukey, 1977). Values strictly outside the fences are reported, not removed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from prepwright.functions.sql_text import quote_identifiers, double, parse_expressions
from prepwright.operators.columns import unpivot_numeric
from prepwright.operators.joins import SideTable, join_group_tables
from prepwright.operators.profile import continuous_columns
from prepwright.operators.quantiles import approximate_quantiles, quantiles

FENCE_FACTOR = 1.5
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}


def with_fences(quartiles_df: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` at ``factor`` times the IQR below q1 and above q3."""
    if not factor >= 0:
        raise ValueError(f"The fence factor must not be negative: {factor}")
    margin_expr = f"{double(factor)} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin_expr} AS lower_fence", f"q3 + {margin_expr} AS upper_fence"
    )


@dataclass(frozen=True)
class Fences:
    """Fitted IQR fences per group and column, computed once so they are consistent across uses."""

    table: SideTable
    columns: Sequence[str]
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        factor: float = FENCE_FACTOR,
    ) -> Fences:
        """Compute exact fences for the columns that are continuous within each group."""
        continuous_table = SideTable.of(continuous_columns(df, columns, by))
        continuous_cols = sorted(
            name
            for (name,) in continuous_table.rows.select("column_name")
            .distinct()
            .collect()
        )
        quartiles_df = continuous_table.attach_to(
            quantiles(df, continuous_cols, OUTER_QUARTILES, by),
            [*by, "column_name"],
            "inner",
        )
        return cls(SideTable.of(with_fences(quartiles_df, factor)), continuous_cols, by)

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        factor: float = FENCE_FACTOR,
    ) -> Fences:
        """Estimate fences from approximate quartiles for every group and column with a non-missing value."""
        quartiles_df = approximate_quantiles(df, columns, OUTER_QUARTILES, by).filter(
            "n_present > 0"
        )
        return cls(
            SideTable.of(with_fences(quartiles_df.drop("minimum", "maximum"), factor)),
            columns,
            by,
        )

    def values_beyond(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return ``(*id_cols, *by, column_name, outlier_value, lower_fence, upper_fence)`` for each outlier."""
        outliers_df = self._beside_values(df, id_cols).filter(
            "value < lower_fence OR value > upper_fence"
        )
        return outliers_df.selectExpr(
            *quote_identifiers([*id_cols, *self.by]),
            "column_name",
            "value AS outlier_value",
            "lower_fence",
            "upper_fence",
        )

    def count_beyond(self, df: DataFrame) -> DataFrame:
        """Return the fences with their outlier counts, ``n_below`` and ``n_above``."""
        keys = [*self.by, "column_name"]
        count_exprs = parse_expressions(
            "count_if(value < lower_fence) AS n_below",
            "count_if(value > upper_fence) AS n_above",
        )
        counts_df = (
            self._beside_values(df, ())
            .groupBy(*quote_identifiers(keys))
            .agg(*count_exprs)
        )
        return join_group_tables(self.table.rows, counts_df, keys).fillna(
            0, ["n_below", "n_above"]
        )

    def _beside_values(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        values_df = unpivot_numeric(df, self.columns, [*id_cols, *self.by]).filter(
            "value IS NOT NULL"
        )
        return self.table.attach_to(values_df, [*self.by, "column_name"], "inner")
