"""Scaling, encoding and median splits. Each is fitted on one DataFrame and can then be applied to any other."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.labels import binary_label
from prepwright.functions.missing import number_or_null
from prepwright.functions.sql_text import (
    quote_identifiers,
    json_literal,
    double,
    parse_expressions,
    quote_identifier,
)
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.joins import SideTable
from prepwright.operators.quantiles import quantiles
from prepwright.sources.scratch import create_local_df

# Query planning and code generation become impractically slow on wider tables.
MAX_INDICATOR_COLUMNS = 4_096


class TooManyLevels(ValueError):
    """A column has too many levels to one-hot encode; ``levels.LevelIndex`` supports any cardinality."""


def scaled_name(column: str) -> str:
    return f"{column}_scaled"


def _scaled(column: str, low: str, high: str, name: str) -> str:
    return f"({number_or_null(column)} - {low}) / IF({high} = {low}, 1, {high} - {low}) AS {quote_identifier(name)}"


def _min_max_aggregates(columns: Sequence[str]) -> list[str]:
    return [
        f"{agg}({number_or_null(name)}) AS _{agg}{i}"
        for i, name in enumerate(columns)
        for agg in ("min", "max")
    ]


@dataclass(frozen=True)
class MinMaxScaling:
    """Maps each column's fitted minimum to 0 and maximum to 1, without clipping.

    A constant column scales to 0, whereas MLlib's scaler gives 0.5. Missing values stay missing.
    """

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
        bounds = df.selectExpr(*_min_max_aggregates(columns)).first() if columns else ()
        return cls(
            {name: (bounds[2 * i], bounds[2 * i + 1]) for i, name in enumerate(columns)}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> MinMaxScaling:
        return cls(
            {
                row.column_name: (row.minimum, row.maximum)
                for row in sorted(table.collect())
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (column_no, name, *bounds)
            for column_no, (name, bounds) in enumerate(self.ranges.items(), start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "column_no int, column_name string, minimum double, maximum double",
        )

    @property
    def outputs(self) -> list[str]:
        return [scaled_name(name) for name in self.ranges]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_scaled`` for each fitted column."""
        scaled_exprs = (
            _scaled(name, *map(double, bounds), scaled_name(name))
            for name, bounds in self.ranges.items()
        )
        return df.selectExpr("*", *scaled_exprs)


def scale_within_groups(
    df: DataFrame, output_names: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Min-max scale each column within each group and add the result under its output name."""
    ranges = SideTable.of(
        df.groupBy(*quote_identifiers(by)).agg(
            *parse_expressions(*_min_max_aggregates(list(output_names)))
        )
    )
    scaled_exprs = (
        _scaled(name, f"_min{i}", f"_max{i}", alias)
        for i, (name, alias) in enumerate(output_names.items())
    )
    return ranges.attach_to(df, by).selectExpr(
        *quote_identifiers(df.columns), *scaled_exprs
    )


@dataclass(frozen=True)
class OneHotEncoding:
    """Encodes a column as one 0/1 indicator per fitted level. Missing and unseen values give all zeros."""

    column: str
    levels: tuple[Any, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        drop_first: bool = True,
        max_levels: int | None = None,
    ) -> OneHotEncoding:
        """Learn the sorted levels. The first is implied by the others and is dropped by default.

        The collect is bounded by ``max_levels`` (default MAX_INDICATOR_COLUMNS); exceeding it raises TooManyLevels.
        """
        max_levels = MAX_INDICATOR_COLUMNS if max_levels is None else max_levels
        distinct_rows = (
            select_columns(drop_missing_rows(df, [column]), [column])
            .distinct()
            .take(max_levels + 1)
        )
        if len(distinct_rows) > max_levels:
            raise TooManyLevels(
                f"{column} has more than {max_levels} levels, too many for a column each"
            )
        levels = sorted(level for (level,) in distinct_rows)
        return cls(column, tuple(levels[1:] if drop_first else levels))

    @property
    def outputs(self) -> list[str]:
        """The output column names, ``<column>_<level>`` for each level.

        Spark column names are case-insensitive, so a name that differs from an earlier one only in case
        gets a numeric suffix.
        """
        names: dict[str, str] = {}
        for level in self.levels:
            candidates = (
                f"{self.column}_{level}" + (f"_{suffix}" if suffix > 1 else "")
                for suffix in count(1)
            )
            name = next(
                candidate for candidate in candidates if candidate.lower() not in names
            )
            names[name.lower()] = name
        return list(names.values())

    def indicator_no(self) -> Column:
        """Return the one-based index in ``outputs`` of the row's active indicator, or null if there is none."""
        if not self.levels:
            return F.lit(None).cast("int")
        return F.nullifzero(
            F.array_position(
                F.lit(list(self.levels)), F.col(quote_identifier(self.column))
            )
        ).cast("int")

    def indicator_name(self) -> Column:
        """Return the name of the row's active indicator column, or null if there is none."""
        return F.get(
            json_literal(json.dumps(self.outputs), "array<string>"),
            self.indicator_no() - 1,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the indicator columns, keeping the source column."""
        value = F.col(quote_identifier(self.column))
        indicators = (
            value.eqNullSafe(level).cast("int").alias(name)
            for level, name in zip(self.levels, self.outputs)
        )
        return df.select("*", *indicators)


@dataclass(frozen=True)
class MedianSplit:
    """Splits rows at a column's exact median, which is None if the column had no values."""

    column: str
    median: float | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> list[MedianSplit]:
        """Fit one split per column, sharing the scans across all columns."""
        medians = {
            row.column_name: row.median
            for row in quantiles(df, columns, {"median": 0.5}).collect()
        }
        return [cls(name, medians.get(name)) for name in columns]

    def median_column(self) -> Column:
        return F.expr(double(self.median))

    def is_low(self, inclusive: bool = False) -> Column:
        """Return whether the value is below the median, or equal to it if ``inclusive``; null for a missing value."""
        return F.expr(
            f"{number_or_null(self.column)} {'<=' if inclusive else '<'} {double(self.median)}"
        )

    def label(self, low: Any, high: Any, inclusive: bool = False) -> Column:
        """Return ``low`` where ``is_low`` is true and ``high`` otherwise, including for missing values."""
        return binary_label(self.is_low(inclusive), low, high)
