"""Rank correlation (Spearman, 1904)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row

from prepwright.functions.missing import number_or_null
from prepwright.functions.sql_text import double, parse_expressions, text
from prepwright.functions.tails import student_two_sided
from prepwright.operators.joins import SideTable
from prepwright.operators.ordering import with_preceding_sums
from prepwright.session import run_in_parallel
from prepwright.sources.scratch import checkpoint_to_parquet


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n_pairs, rho)`` for each pair of columns, using pairwise complete rows.

    A value's rank depends on the paired column, whose missing values determine which rows count. So each
    column's distinct values are aggregated once with a count per paired column, sorted once, and joined
    back with all their ranks: one join per column rather than two sorts per pair. ``rho`` is null with
    fewer than three complete rows or when either column is constant over them. Scans ``df`` at least twice.
    """
    indices = range(len(columns))
    numeric_df = df.selectExpr(
        *(f"{number_or_null(name)} AS x{i}" for i, name in enumerate(columns))
    )
    counts = checkpoint_to_parquet(_count_pairwise_values(numeric_df, indices))
    cumulative_counts, totals = run_in_parallel(
        df.sparkSession,
        lambda: checkpoint_to_parquet(
            with_preceding_sums(
                counts, ["column_no"], ["value"], [f"with{j}" for j in indices]
            )
        ),
        lambda: _totals(counts, indices),
    )
    ranked = numeric_df
    # Join the highest-cardinality columns first, while the rows are still narrow, as they may need a shuffle.
    for i, stats in sorted(totals.items(), key=lambda item: -item[1].n_values):
        # Twice the deviation from the mean rank is an integer, so a perfect correlation gives exactly 1 or -1.
        ranks = (
            f"double(2 * with{j}_before + with{j} - {stats.n_pairs[j]}) AS rank{i}_{j}"
            for j in indices
            if j != i
        )
        lookup = cumulative_counts.filter(f"column_no = {i}").selectExpr(
            f"value AS x{i}", *ranks
        )
        ranked = SideTable.counted(lookup, stats.n_values).attach_to(
            ranked, [f"x{i}"], match_nulls=False, keys_from=numeric_df
        )
    pairs = ", ".join(
        f"struct({text(columns[i])} AS column_a, {text(columns[j])} AS column_b, {_correlation_aggregates(totals, i, j)})"
        for i, j in combinations(indices, 2)
    )
    return ranked.selectExpr(f"array({pairs}) AS pairs").selectExpr("inline(pairs)")


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row ``(n_pairs, rho, p_value)``, with a two-sided p-value from Student's t-distribution."""
    t = "rho * sqrt((n_pairs - 2) / ((1 - rho) * (1 + rho)))"
    p_value = f"CASE WHEN abs(rho) = 1 THEN 0 WHEN abs(rho) < 1 THEN {student_two_sided(t, 'n_pairs - 2')} END"
    return rank_correlations(df, [x, y]).selectExpr(
        "n_pairs", "rho", f"{p_value} AS p_value"
    )


def _count_pairwise_values(df: DataFrame, indices: range) -> DataFrame:
    """For each column and value, count the rows where column j is also non-null, as ``with<j>``."""
    values = df.selectExpr(
        "*", f"posexplode(array({', '.join(df.columns)})) AS (column_no, value)"
    )
    counts = parse_expressions(*(f"count(x{j}) AS with{j}" for j in indices))
    return values.filter("value IS NOT NULL").groupBy("column_no", "value").agg(*counts)


def _totals(counts: DataFrame, indices: range) -> dict[int, Row]:
    """Collect statistics for each column that has non-null values.

    Each row has the column's distinct count and, per paired column, the row count, distinct count and
    sum of cubed tie counts.
    """

    def build_pairwise_array(aggregate: str) -> str:
        return f"array({', '.join(aggregate.format(f'with{j}') for j in indices)})"

    aggregates = parse_expressions(
        "count(*) AS n_values",
        f"{build_pairwise_array('sum({})')} AS n_pairs",
        f"{build_pairwise_array('count_if({} > 0)')} AS n_levels",
        f"{build_pairwise_array('sum(pow({}, 3))')} AS cubed_ties",
    )
    return {
        row.column_no: row
        for row in counts.groupBy("column_no").agg(*aggregates).collect()
    }


def _correlation_aggregates(totals: dict[int, Row], i: int, j: int) -> str:
    """Build the SQL aggregates for ``n_pairs`` and ``rho`` of columns i and j."""
    n_pairs = f"count_if(x{i} IS NOT NULL AND x{j} IS NOT NULL) AS n_pairs"
    sides = [(totals.get(i), j), (totals.get(j), i)]
    if any(
        stats is None or stats.n_pairs[other] < 3 or stats.n_levels[other] < 2
        for stats, other in sides
    ):
        return f"{n_pairs}, double(NULL) AS rho"
    sum_sq_product = math.prod(
        (stats.n_pairs[other] ** 3 - stats.cubed_ties[other]) / 3
        for stats, other in sides
    )
    rho = f"sum(rank{i}_{j} * rank{j}_{i}) / {double(math.sqrt(sum_sq_product))}"
    return f"{n_pairs}, greatest(-1, least(1, {rho})) AS rho"
