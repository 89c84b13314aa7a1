"""Check hypothesis tests using reference values, brute-force pair counts and degenerate samples."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from prepwright.functions.rank_sums import RankSumDistribution
from prepwright.operators import joins
from prepwright.operators.correlation import rank_correlations, spearman_test
from prepwright.operators.moments import moments, merge_moments
from prepwright.operators.two_sample import (
    levene_test,
    mann_whitney_test,
    small_sample_rank_test,
    welch_test,
)
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table
from tests.made_up_tables import NAN

# The expected values for these samples were computed with Apache Commons Math's statistical test classes.
A = [1, 2, 2, 3, 4, 5, 5, 6, 8]
B = [2, 4, 5, 7, 9, 11, 12, 15, 18, 25]
Y = [2, 1, 4, 3, 7, 5, 7, 6, 9]


def make_samples_df(spark, **groups):
    rows = [
        (name, is_first, x)
        for name, pair in groups.items()
        for is_first, xs in zip((True, False), pair)
        for x in xs
    ]
    invalid_rows = [
        (name, is_first, x)
        for name in groups
        for is_first, x in [(None, 1e6), (True, NAN), (False, None)]
    ]
    return create_local_df(
        spark, rows + invalid_rows, "g string, first boolean, x double"
    ).repartition(3)


@pytest.mark.parametrize("compare", [levene_test, mann_whitney_test, welch_test])
def test_two_sample_tests_support_grouping_by_split_column(spark, compare):
    df = make_samples_df(spark, train=(A, B), test=(Y, B))
    by_split_df = compare(
        df.withColumnRenamed("g", "split"), "x", "first", by=["split"]
    )
    assert_same_table(
        by_split_df.withColumnRenamed("split", "g"), compare(df, "x", "first", by=["g"])
    )


def test_levene(spark):
    result = levene_test(make_samples_df(spark, g=(A, B)), "x", "first").first()
    assert tuple(result) == pytest.approx((9, 10, 6.0736492483, 0.0246747424))


def test_mann_whitney(spark):
    result = mann_whitney_test(make_samples_df(spark, g=(A, B)), "x", "first").first()
    assert tuple(result) == pytest.approx((9, 10, 15.5, 2.3772425310, 0.0174426153))


@pytest.mark.parametrize(
    "alternative, p_value",
    [("two-sided", 0.0146935775), ("less", 0.0073467887), ("greater", 0.9926532113)],
)
def test_welch(spark, alternative, p_value):
    result = welch_test(
        make_samples_df(spark, g=(A, B)), "x", "first", alternative=alternative
    ).first()
    assert tuple(result) == pytest.approx(
        (9, 10, 4, 10.8, -2.8919446833, 10.9690437396, p_value)
    )


def test_u_statistic_matches_pairwise_count_per_group(spark):
    rng = np.random.default_rng(2)
    groups = {
        f"g{n}": (rng.integers(0, n, n) / 2, rng.integers(0, n, 2 * n) / 2)
        for n in (1, 3, 40, 900)
    }
    for row in mann_whitney_test(
        make_samples_df(spark, **groups), "x", "first", by=["g"]
    ).collect():
        first, second = groups.pop(row.g)
        assert (
            row.u_statistic
            == (first[:, None] > second).sum() + (first[:, None] == second).sum() / 2
        )
    assert not groups


@pytest.mark.parametrize(
    "n1, n2", [(1, 1), (1, 40), (60, 2), (3, 45), (4, 34), (8, 8), (11, 7)]
)
def test_exact_p_values_match_brute_force_enumeration(n1, n2):
    u_counts = Counter(
        sum(ranks) - n1 * (n1 - 1) // 2 for ranks in combinations(range(n1 + n2), n1)
    )
    two_sided_p_value = RankSumDistribution().two_sided
    for u in u_counts:
        n_extreme = sum(
            n for other_u, n in u_counts.items() if other_u >= max(u, n1 * n2 - u)
        )
        assert two_sided_p_value(n1, n2, u) == min(1, 2 * n_extreme / u_counts.total())


def test_p_value_matches_irwin_hall_limit_for_highly_unbalanced_samples():
    cdf = sum(
        (-1) ** k * math.comb(8, k) * (2.5 - k) ** 8 for k in range(3)
    ) / math.factorial(8)
    assert RankSumDistribution().two_sided(10**9, 8, 25 * 10**8) == pytest.approx(
        2 * cdf, rel=1e-7
    )


def test_exact_method_is_used_only_for_small_samples_without_ties(spark):
    odd, even = range(1, 40, 2), range(0, 18, 2)
    untied = {
        "tiny": ([1, 2], [3, 4, 5]),
        "eight": (odd, even[:8]),
        "nine": (odd, even),
    }
    df = make_samples_df(spark, **untied, tied=(A, Y[:2]), one=(A, []))
    results = {
        row.g: row
        for row in small_sample_rank_test(df, "x", "first", by=["g"]).collect()
    }
    asymptotic_p_values = {
        row.g: row.p_value
        for row in mann_whitney_test(df, "x", "first", by=["g"]).collect()
    }
    assert {name: (row.p_method, row.p_value) for name, row in results.items()} == {
        "tiny": ("exact", 0.2),
        "eight": ("exact", RankSumDistribution().two_sided(20, 8, 132)),
        "nine": ("asymptotic", asymptotic_p_values["nine"]),
        "tied": ("asymptotic", asymptotic_p_values["tied"]),
        "one": (None, None),
    }


def test_undefined_statistics_are_null(spark):
    df = make_samples_df(
        spark,
        one_sided=([1, 2, 3], []),
        all_equal=([0.1] * 7, [0.1] * 11),
        two_constants=([0.1] * 7, [0.7] * 11),
        single_row=([1], [2, 3, 5]),
        two_rows_each=([0.1, 0.7], [0.3, 1.1]),
    )

    def get_non_null_groups(test_fn, statistic_col):
        rows = test_fn(df, "x", "first", by=["g"]).collect()
        assert len(rows) == 5 and all(
            (row[statistic_col] is None) == (row.p_value is None) for row in rows
        )
        return {row.g for row in rows if row.p_value is not None}

    assert (
        get_non_null_groups(welch_test, "statistic")
        == get_non_null_groups(welch_test, "dof")
        == {"two_rows_each"}
    )
    assert get_non_null_groups(levene_test, "statistic") == {"single_row"}
    assert get_non_null_groups(mann_whitney_test, "z_score") == {
        "two_constants",
        "single_row",
        "two_rows_each",
    }


@pytest.mark.parametrize(
    "x, y, expected",
    [
        (A, Y, (9, pytest.approx(0.8312310281), pytest.approx(0.0054899048))),
        ([1, 2, 2, 9, NAN], [3, 5, 5, 6, 0], (4, 1, 0)),
        ([1, 2, 3], [9, 5, 0], (3, -1, 0)),
        ([1, 2, 3, None], [4, 4, 4, 5], (3, None, None)),
        ([1, 2], [1, 2], (2, None, None)),
        ([1, 2, 3], [None] * 3, (0, None, None)),
    ],
)
def test_spearman(spark, x, y, expected):
    assert (
        tuple(
            spearman_test(
                create_local_df(spark, zip(x, y), "x double, y double"), "x", "y"
            ).first()
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [100_000, 50])
def test_rank_correlations_use_pairwise_complete_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(4)
    base = rng.normal(size=3000)
    tied = np.floor(base + rng.normal(size=3000))
    anticorrelated = np.exp(-base) * rng.random(3000)
    pdf = pd.DataFrame({"a": base, "b": tied, "c": anticorrelated})
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2 + 0.3 * (base[:, None] > 0))
    df = create_local_df(spark, pdf.to_numpy().tolist(), "a double, b double, c double")
    result = rank_correlations(df, ["a", "b", "c"])
    expected = pdf.corr("spearman")
    assert sorted(map(tuple, result.collect())) == [
        (a, b, len(pdf[[a, b]].dropna()), pytest.approx(expected[a][b], rel=1e-12))
        for a, b in ("ab", "ac", "bc")
    ]


def test_merged_moments_match_single_pass_moments(spark):
    value_expr = "CASE g WHEN 0 THEN 1e6 + id / 7 WHEN 1 THEN 0.1D WHEN 2 THEN IF(id < 10, id, NULL) END AS value"
    df = spark.range(900).selectExpr("id % 4 AS g", "id DIV 250 AS batch", value_expr)
    assert_same_table(
        merge_moments(moments(df, ["g", "batch"]), ["g"]), moments(df, ["g"])
    )
