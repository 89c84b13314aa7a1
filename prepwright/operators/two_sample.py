"""Two-sample hypothesis tests implemented as distributed aggregations.

``value`` names the column to test and ``in_first`` a boolean column: true for the first sample and
false for the second. Rows missing either are excluded. With ``by``, one test runs per group that has
at least one valid row; without it, there is always exactly one test. Undefined statistics are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.missing import number_or_null
from prepwright.functions.rank_sums import (
    MAX_EXACT_SAMPLE_SIZE,
    exact_two_sided_p_value,
)
from prepwright.functions.sql_text import (
    quote_identifiers,
    parse_expressions,
    join_identifiers,
    quote_identifier,
    text,
)
from prepwright.functions.tails import normal_two_sided, student_two_sided, upper_tail
from prepwright.operators.columns import unpivot_numeric
from prepwright.operators.joins import SideTable, join_group_tables
from prepwright.operators.moments import moments
from prepwright.operators.ordering import with_preceding_sums
from prepwright.operators.quantiles import order_statistics
from prepwright.session import run_in_parallel
from prepwright.sources.scratch import checkpoint_to_parquet

Alternative = Literal["two-sided", "greater", "less"]


def _prepare_samples(
    df: DataFrame, value: str, in_first: str, by: Sequence[str]
) -> DataFrame:
    """Return the valid sample rows as ``(*by, in_first, column_name, value)``."""
    samples = df.selectExpr(
        *quote_identifiers(by),
        f"{quote_identifier(in_first)} AS in_first",
        f"{number_or_null(value)} AS _x",
    )
    return unpivot_numeric(
        samples.filter("in_first IS NOT NULL AND _x IS NOT NULL"),
        ["_x"],
        [*by, "in_first"],
    )


def sample_moments(
    df: DataFrame, value: str, in_first: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mergeable ``moments`` of each sample, keyed by ``(*by, in_first)``."""
    return moments(_prepare_samples(df, value, in_first, by), [*by, "in_first"])


def _pivot_sample_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    agg_exprs = []
    for sample_no, condition in ((1, "in_first"), (2, "NOT in_first")):
        agg_exprs += [
            f"coalesce(max(n_present) FILTER (WHERE {condition}), 0) AS n{sample_no}",
            f"max(mean) FILTER (WHERE {condition}) AS mean{sample_no}",
            f"max(squares) FILTER (WHERE {condition}) AS squares{sample_no}",
        ]
    return moments_df.groupBy(*quote_identifiers(by)).agg(
        *parse_expressions(*agg_exprs)
    )


def welch_from_moments(
    moments_df: DataFrame,
    by: Sequence[str] = (),
    alternative: Alternative = "two-sided",
) -> DataFrame:
    """Compute ``welch_test`` from the output of ``sample_moments``."""
    p_value_exprs = {
        "two-sided": "both_tails",
        "greater": upper_tail("statistic", "both_tails"),
        "less": upper_tail("-statistic", "both_tails"),
    }
    if alternative not in p_value_exprs:
        raise ValueError(
            f"alternative must be one of {list(p_value_exprs)}, not {alternative!r}"
        )
    summary_columns = [*quote_identifiers(by), "n1", "n2", "mean1", "mean2"]
    return (
        _pivot_sample_moments(moments_df, by)
        .selectExpr(
            *summary_columns,
            "try_divide(squares1, (n1 - 1D) * n1) AS v1",
            "try_divide(squares2, (n2 - 1D) * n2) AS v2",
        )
        .selectExpr(
            *summary_columns,
            "try_divide(mean1 - mean2, sqrt(v1 + v2)) AS statistic",
            "IF(v1 + v2 > 0, 1 / (pow(v1 / (v1 + v2), 2) / (n1 - 1) + pow(v2 / (v1 + v2), 2) / (n2 - 1)), NULL) AS dof",
        )
        .selectExpr("*", f"{student_two_sided('statistic', 'dof')} AS both_tails")
        .selectExpr(
            *summary_columns,
            "statistic",
            "dof",
            f"{p_value_exprs[alternative]} AS p_value",
        )
    )


def welch_test(
    df: DataFrame,
    value: str,
    in_first: str,
    by: Sequence[str] = (),
    alternative: Alternative = "two-sided",
) -> DataFrame:
    """Compare means without assuming equal variances (Welch, 1947), in one scan.

    Returns ``(*by, n1, n2, mean1, mean2, statistic, dof, p_value)``. "greater" tests whether the
    first sample has the larger mean.
    """
    return welch_from_moments(sample_moments(df, value, in_first, by), by, alternative)


def levene_test(
    df: DataFrame, value: str, in_first: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test for equal variances using absolute deviations from each sample's median (Brown and Forsythe, 1974).

    Returns ``(*by, n1, n2, statistic, p_value)``. Scans ``df`` several times.
    """
    samples = _prepare_samples(df, value, in_first, by)
    keys = [*by, "in_first"]
    median_positions = {
        "_lower": "floor((n_present - 1) / 2)",
        "_upper": "floor(n_present / 2)",
    }
    median_bounds = SideTable.of(order_statistics(samples, keys, median_positions))
    # Measure from the nearer middle value so that both middle values get exactly the same deviation from the median.
    deviation_expr = (
        "greatest(_lower - value, value - _upper) + (_upper - _lower) / 2 AS value"
    )
    deviations = median_bounds.attach_to(samples, keys).selectExpr(
        *quote_identifiers(keys), deviation_expr
    )
    ss_between = "try_divide(double(n1) * n2, n1 + n2) * pow(mean1 - mean2, 2)"
    statistic = (
        f"try_divide((n1 + n2 - 2) * {ss_between}, squares1 + squares2) AS statistic"
    )
    stats_df = _pivot_sample_moments(moments(deviations, keys), by).selectExpr(
        *quote_identifiers(by), "n1", "n2", statistic
    )
    return stats_df.selectExpr(
        "*", f"{student_two_sided('sqrt(statistic)', 'n1 + n2 - 2')} AS p_value"
    )


def mann_whitney_test(
    df: DataFrame, value: str, in_first: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test for a location shift using ranks (Mann and Whitney, 1947).

    Returns ``(*by, n1, n2, u_statistic, z_score, p_value)``: the first sample's U and its two-sided
    normal approximation with tie and continuity corrections.
    """
    return _mann_whitney_tests(df, value, [in_first], by).drop("_split", "_has_ties")


def small_sample_rank_test(
    df: DataFrame,
    value: str,
    in_first: str,
    by: Sequence[str] = (),
    max_exact_size: int = 8,
) -> DataFrame:
    """Run ``mann_whitney_test`` with exact p-values where the normal approximation is poor.

    Returns ``(*by, n1, n2, u_statistic, p_method, p_value)``. The method is "exact" if the smaller sample
    has at most ``max_exact_size`` rows and there are no ties, and "asymptotic" otherwise.
    """
    if max_exact_size > MAX_EXACT_SAMPLE_SIZE:
        raise ValueError(
            f"Exact p-values need a sample of at most {MAX_EXACT_SAMPLE_SIZE} rows, not {max_exact_size}"
        )
    is_exact = F.expr(f"least(n1, n2) <= {max_exact_size} AND NOT _has_ties")
    u = F.col("u_statistic")
    method = F.when(u.isNotNull(), F.when(is_exact, "exact").otherwise("asymptotic"))
    p_value = F.coalesce(
        exact_two_sided_p_value(F.col("n1"), F.col("n2"), F.when(is_exact, u)),
        "p_value",
    )
    stats_df = _mann_whitney_tests(df, value, [in_first], by)
    return stats_df.select(
        *quote_identifiers(by),
        "n1",
        "n2",
        u,
        method.alias("p_method"),
        p_value.alias("p_value"),
    )


def _mann_whitney_tests(
    df: DataFrame, value: str, split_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run one test per boolean column in ``split_columns``, sharing a single sort of the values.

    Only distinct values are sorted. Each first-sample row contributes to U the number of second-sample
    rows with a smaller value, plus half the number tied with it.
    """
    keys = [*by, "column_name"]
    indices = range(len(split_columns))
    long_df = unpivot_numeric(df, [value], [*by, *split_columns])
    valid_df = long_df.filter(
        f"value IS NOT NULL AND coalesce({join_identifiers(split_columns)}) IS NOT NULL"
    )
    first_count_exprs = (
        f"count_if({quote_identifier(split_columns[i])}) AS a{i}" for i in indices
    )
    second_count_exprs = (
        f"count_if(NOT {quote_identifier(split_columns[i])}) AS b{i}" for i in indices
    )
    value_counts = checkpoint_to_parquet(
        valid_df.groupBy(*quote_identifiers(keys), "value").agg(
            *parse_expressions(*first_count_exprs, *second_count_exprs)
        )
    )
    totals_sql = ", ".join(
        f"""struct({text(split_columns[i])} AS _split, coalesce(sum(a{i}), 0) AS n1, coalesce(sum(b{i}), 0) AS n2,
            sum(a{i} * (b{i}_before + b{i} / 2)) AS u, max(a{i} + b{i}) AS largest_tie,
            sum((a{i} + b{i}) * (pow(a{i} + b{i}, 2) - 1)) AS ties)"""
        for i in indices
    )
    variance = "double(n1) * n2 / 12 * (n1 + n2 + 1 - ties / (n1 + n2) / (n1 + n2 - 1))"
    z_score = f"(abs(u - double(n1) * n2 / 2) - 0.5) / sqrt({variance})"
    return (
        with_preceding_sums(value_counts, keys, ["value"], [f"b{i}" for i in indices])
        .groupBy(*quote_identifiers(by))
        .agg(*parse_expressions(f"array({totals_sql}) AS totals"))
        .selectExpr(*quote_identifiers(by), "inline(totals)")
        .selectExpr(
            *quote_identifiers([*by, "_split", "n1", "n2"]),
            "IF(n1 > 0 AND n2 > 0, u, NULL) AS u_statistic",
            f"IF(n1 > 0 AND n2 > 0 AND largest_tie < n1 + n2, {z_score}, NULL) AS z_score",
            "largest_tie > 1 AS _has_ties",
        )
        .selectExpr("*", f"{normal_two_sided('z_score')} AS p_value")
    )


def compare_splits(
    df: DataFrame, value: str, split_columns: Sequence[str]
) -> DataFrame:
    """Run the Levene, Mann-Whitney and Welch tests on ``value`` for each boolean column in ``split_columns``.

    Returns one row per column, named in ``split``, with the sample sizes and each test's statistic
    and p-value. The p-values are not adjusted for multiple comparisons. Scans ``df`` several times.
    """
    test_args = (
        df.unpivot(
            quote_identifier(value),
            quote_identifiers(split_columns),
            "split",
            "in_first",
        ),
        value,
        "in_first",
        ["split"],
    )
    levene_df, mann_whitney_df = run_in_parallel(
        df.sparkSession,
        lambda: levene_test(*test_args),
        lambda: _mann_whitney_tests(df, value, split_columns, ()),
    )
    results = [
        mann_whitney_df.selectExpr(
            "_split AS split",
            "n1",
            "n2",
            "u_statistic AS mann_whitney_u",
            "p_value AS mann_whitney_p",
        ),
        levene_df.selectExpr("split", "statistic AS levene_w", "p_value AS levene_p"),
        welch_test(*test_args).selectExpr(
            "split", "statistic AS welch_t", "p_value AS welch_p"
        ),
    ]
    return reduce(
        lambda left, right: join_group_tables(left, right, ["split"]), results
    ).selectExpr(
        "split",
        "n1",
        "n2",
        "levene_w",
        "levene_p",
        "mann_whitney_u",
        "mann_whitney_p",
        "welch_t",
        "welch_p",
    )
