"""Exact and approximate quantiles per column and group.

Spark's exact ``percentile`` buffers every distinct value of a group in one task. The exact operators
here instead count values into ordered buckets (cells), keep the few that contain a target rank, and
split only those until each has a single distinct value. Every pass is a scan with map-side aggregation,
and only the buckets are sorted. Millions of rows take two or three passes, a trillion about four.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from prepwright.functions.sql_text import (
    quote_identifiers,
    double,
    parse_expressions,
    join_identifiers,
    quote_identifier,
)
from prepwright.operators.columns import aggregate_per_column, unpivot_numeric
from prepwright.operators.joins import SideTable

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Initial buckets are 1/128 wide on a log scale, which requires no prior knowledge of the data. The log of
# the smallest double is above -746, so the offset keeps positive and negative values in separate buckets.
INITIAL_BUCKET_EXPR = "IF(value = 0, 0, floor(signum(value) * 128 * (least(ln(abs(double(value))), 710) + 746)))"

# A bucket with more rows than this is split into equal-width ranges rather than into its distinct values.
MAX_CELL_ROWS = 200_000
CELL_SPLIT = 8_192


def order_statistics(
    values: DataFrame,
    by: Sequence[str],
    rank_exprs: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return the values at the given ranks of each group's ``value`` column, ignoring nulls.

    ``rank_exprs`` maps each output column to a SQL expression for a zero-based rank in terms of
    ``n_present``, the group's value count. An out-of-range rank yields null. ``weight`` is a SQL
    expression for each row's frequency weight. ``by`` must not be empty.
    """
    values = values.selectExpr(
        *quote_identifiers(by), "value", f"{weight} AS _weight"
    ).filter("value IS NOT NULL")
    rank_conditions = {
        name: f"({rank}) - _before BETWEEN 0 AND _size - 1"
        for name, rank in rank_exprs.items()
    }
    buckets = _build_initial_buckets(values, by)
    while True:
        target_buckets = SideTable.of(
            buckets.filter(" OR ".join(rank_conditions.values()))
        )
        unresolved_buckets = target_buckets.rows.filter("_low < _high")
        if unresolved_buckets.isEmpty():
            buckets = target_buckets.rows
            break
        buckets = _split_buckets(values, by, target_buckets)
        if unresolved_buckets.filter(f"_size > {MAX_CELL_ROWS}").isEmpty():
            break
    agg_exprs = (
        f"max(IF({condition}, _low, NULL)) AS {quote_identifier(name)}"
        for name, condition in rank_conditions.items()
    )
    return buckets.groupBy(*quote_identifiers(by), "n_present").agg(
        *parse_expressions(*agg_exprs)
    )


def _aggregate_buckets(
    values: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    grouped = values.groupBy(
        *parse_expressions(*quote_identifiers(keys), f"{bucket_expr} AS _cell")
    )
    return grouped.agg(
        *parse_expressions(
            "sum(_weight) AS _size", "min(value) AS _low", "max(value) AS _high"
        )
    )


def _build_initial_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {join_identifiers(by)} ORDER BY _low"
    return _aggregate_buckets(values, by, INITIAL_BUCKET_EXPR).selectExpr(
        *quote_identifiers(by),
        f"sum(_size) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_present",
        f"sum(_size) OVER ({window}) - _size AS _before",
        "_size",
        "_low",
        "_high",
    )


def _split_buckets(values: DataFrame, by: Sequence[str], cells: SideTable) -> DataFrame:
    """Split small buckets into their distinct values and large buckets into equal-width ranges."""
    bucketed_values = cells.attach_to(values, by, "inner").filter(
        "value BETWEEN _low AND _high"
    )
    range_index_expr = f"floor((value - _low) / (_high - _low) * {CELL_SPLIT})"
    bucket_expr = (
        f"IF(_size <= {MAX_CELL_ROWS} OR _low = _high, value, {range_index_expr})"
    )
    # Repartition by group so that this window and the final aggregation share one shuffle.
    sub_buckets = _aggregate_buckets(
        bucketed_values, [*by, "n_present", "_before"], bucket_expr
    ).repartition(*quote_identifiers(by))
    return sub_buckets.selectExpr(
        *quote_identifiers(by),
        "n_present",
        f"_before + sum(_size) OVER (PARTITION BY {join_identifiers(by)}, _before ORDER BY _low) - _size AS _before",
        "_size",
        "_low",
        "_high",
    )


def _validate_probabilities(probabilities: Mapping[str, float]) -> None:
    if not probabilities or not all(0 <= q <= 1 for q in probabilities.values()):
        raise ValueError(
            f"Quantiles need probabilities from 0 to 1, not {dict(probabilities)}"
        )


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, interpolated linearly at rank ``(n - 1) * q`` of the sorted values.

    Returns ``(*by, column_name, n_present, *probabilities)`` for each group and column with at least
    one non-missing value.
    """
    return quantiles_of_values(
        unpivot_numeric(df, columns, by), [*by, "column_name"], probabilities
    )


def quantiles_of_values(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    weight: str = "1",
) -> DataFrame:
    """Compute exact quantiles of the ``value`` column per group, using ``weight`` as the frequency weight."""
    _validate_probabilities(probabilities)
    rank_exprs, quantile_exprs = {}, []
    for i, (name, q) in enumerate(probabilities.items()):
        rank = f"(n_present - 1) * {double(q)}"
        low = f"_below{i}"
        high = f"_above{i}"
        rank_exprs |= {low: f"floor({rank})", high: f"ceil({rank})"}
        delta = f"({high} - {low})"
        fraction = f"({rank} - floor({rank}))"
        interpolated = f"IF({fraction} < 0.5, {low} + {delta} * {fraction}, {high} - {delta} * (1 - {fraction}))"
        quantile_exprs.append(
            f"IF({low} = {high}, {low}, {interpolated}) AS {quote_identifier(name)}"
        )
    return order_statistics(values, by, rank_exprs, weight).selectExpr(
        *quote_identifiers(by), "n_present", *quantile_exprs
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate quantiles in a single pass, each within ``rank_error * n`` ranks of the exact value.

    Returns ``(*by, column_name, n_present, minimum, *probabilities, maximum)``. The count, minimum
    and maximum are exact.
    """
    _validate_probabilities(probabilities)
    probability_literals = ", ".join(map(double, probabilities.values()))

    def build_agg_exprs(value_expr: str) -> list[str]:
        # Spark deduplicates identical aggregate expressions, so the sketch is built only once.
        sketch = f"percentile_approx({value_expr}, array({probability_literals}), {math.ceil(1 / rank_error)})"
        estimates = (
            f"{sketch}[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(probabilities)
        )
        return [
            f"count({value_expr}) AS n_present",
            f"min({value_expr}) AS minimum",
            *estimates,
            f"max({value_expr}) AS maximum",
        ]

    return aggregate_per_column(df, columns, build_agg_exprs, by)
