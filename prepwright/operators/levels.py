"""Sparse one-hot encoding for high-cardinality columns, backed by a lookup table of levels.

One column per level does not scale beyond a few thousand levels. Here the levels stay in a table, indexed
by a distributed sort, and each row stores only the index of its active indicator.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from prepwright.functions.sql_text import quote_identifier
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.features import OneHotEncoding, TooManyLevels
from prepwright.operators.joins import SideTable
from prepwright.operators.ordering import with_position
from prepwright.sources.scratch import checkpoint_to_parquet


@dataclass(frozen=True)
class LevelIndex:
    """Sparse equivalent of ``OneHotEncoding``. ``levels`` maps each level to a 0-based ``<column>_index``."""

    column: str
    levels: SideTable
    n_indicators: int

    @classmethod
    def fit(cls, df: DataFrame, column: str, drop_first: bool = True) -> LevelIndex:
        """Index the sorted levels. The first is implied by the others and is dropped by default."""
        distinct_df = checkpoint_to_parquet(
            select_columns(drop_missing_rows(df, [column]), [column]).distinct()
        )
        numbered_df = with_position(distinct_df, [column], "_position").filter(
            f"_position > {int(drop_first)}"
        )
        index_expr = (
            f"_position - {1 + drop_first} AS {quote_identifier(f'{column}_index')}"
        )
        return cls.from_table(
            checkpoint_to_parquet(
                numbered_df.selectExpr(quote_identifier(column), index_expr)
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LevelIndex:
        """Load an index from its stored ``levels.rows``."""
        return cls(table.columns[0], SideTable.measured(table), table.count())

    @property
    def outputs(self) -> list[str]:
        return [f"{self.column}_index"]

    def transform(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add ``<column>_index``, which is null for the dropped level and for missing or unseen values.

        See ``SideTable.attach_to`` for ``keys_from``.
        """
        return self.levels.attach_to(
            df, [self.column], match_nulls=False, keys_from=keys_from
        )

    def indicator_no(self) -> Column:
        """Return the 1-based position of a transformed row's active indicator, or null if there is none."""
        return F.col(quote_identifier(*self.outputs)) + 1

    def indicator_name(self) -> Column:
        """Return ``<column>_<level>`` for a transformed row's active indicator, or null if there is none."""
        return F.when(
            self.indicator_no().isNotNull(),
            F.concat_ws("_", F.lit(self.column), quote_identifier(self.column)),
        )


def fit_encoding(
    df: DataFrame, column: str, drop_first: bool = True
) -> OneHotEncoding | LevelIndex:
    """Fit a dense one-hot encoding, falling back to the sparse equivalent if there are too many levels."""
    try:
        return OneHotEncoding.fit(df, column, drop_first)
    except TooManyLevels:
        return LevelIndex.fit(df, column, drop_first)


def with_sparse_indicators(
    df: DataFrame, indexes: Sequence[LevelIndex], name: str = "indicators"
) -> DataFrame:
    """Add each index column and a sparse MLlib vector that concatenates all their indicators."""
    encoded_df = df
    for index in indexes:
        encoded_df = index.transform(encoded_df, keys_from=df)
    *offsets, size = accumulate((index.n_indicators for index in indexes), initial=0)
    active_indices = F.array_compact(
        F.array(
            *(
                index.indicator_no() + (offset - 1)
                for index, offset in zip(indexes, offsets)
            )
        )
    )
    values = F.array_repeat(F.lit(1.0), F.size(active_indices))
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        active_indices.alias("indices"),
        values.alias("values"),
    )
    # Spark cannot cast to a vector, but it can parse one from JSON without leaving the JVM.
    vector = F.from_json(
        F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()), {"mode": "FAILFAST"}
    )[0]
    return encoded_df.withColumn(name, vector)
