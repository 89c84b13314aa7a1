"""Check row numbers, ranks, running totals, trimming and quantiles against SQL window functions and NumPy."""

import numpy as np
import pytest

from prepwright.operators import joins, ordering
from prepwright.operators import quantiles as quantile_operators
from prepwright.operators.ordering import (
    top_n_per_group,
    top_n_rows,
    trim_tails,
    with_average_rank,
    with_position,
    with_preceding_sums,
)
from prepwright.operators.quantiles import order_statistics, quantiles
from prepwright.plans.common_sql import average_rank
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table, run_sql
from tests.made_up_tables import NAN, EDGE_CASE_STRINGS
from tests.watching import measure_max_task_fraction

X_NAN_AS_NULL = "if(isnan(x), NULL, x)"


@pytest.fixture(
    params=[ordering.ROWS_PER_SLICE, 450], ids=["few slices", "many slices"]
)
def table(request, as_if_large, monkeypatch):
    """Return skewed data: a third of the rows share one value, some are null or NaN, and one group holds most rows."""
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", request.param)
    x_expr = """CASE WHEN id % 3 = 0 THEN 0.25D WHEN id % 20 = 1 THEN NULL WHEN id % 20 = 2 THEN double('NaN')
        WHEN id % 50 = 4 THEN -0.0D ELSE hash(id) % 4000 / 1000 END AS x"""
    return as_if_large.range(0, 30_000, 1, 8).selectExpr(
        "id", x_expr, "IF(id % 5 < 3, NULL, id % 700) AS g"
    )


def test_positions_follow_sort_order_with_missing_values_last(table):
    result = with_position(table, ["x", "id"]).select("id", "position")
    expected_sql = f"SELECT id, row_number() OVER (ORDER BY {X_NAN_AS_NULL} NULLS LAST, id) AS position FROM t"
    assert_same_table(result, run_sql(expected_sql, t=table.toArrow()))
    assert measure_max_task_fraction(result) < max(
        0.2, 1.6 / table.sparkSession.sparkContext.defaultParallelism
    )


def test_ties_get_average_rank_without_partition_skew(table):
    result = with_average_rank(table, "x")
    expected_sql = (
        f"SELECT *, {average_rank('x')} AS average_rank FROM t WHERE NOT isnan(x)"
    )
    assert_same_table(result, run_sql(expected_sql, t=table.toArrow()))
    assert measure_max_task_fraction(result) < max(
        0.25, 2 / table.sparkSession.sparkContext.defaultParallelism
    )


def test_running_totals_reset_per_group(table):
    weighted_df = table.selectExpr("g", "id", "id % 7 AS a", "nullif(id % 2, 0) AS b")
    sum_template = "coalesce(sum({0}) OVER w, 0)::BIGINT AS {0}_before"
    expected_sql = f"""SELECT *, {sum_template.format("a")}, {sum_template.format("b")} FROM t
        WINDOW w AS (PARTITION BY g ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    assert_same_table(
        with_preceding_sums(weighted_df, ["g"], ["id"], ["a", "b"]),
        run_sql(expected_sql, t=weighted_df.toArrow()),
    )


@pytest.mark.parametrize("fraction", [0.005, 0.4])
def test_trims_by_position_within_ties_and_missing_values(table, fraction):
    tail_size = int(fraction * 30_000)
    expected_sql = f"SELECT id FROM t ORDER BY {X_NAN_AS_NULL} NULLS LAST, id LIMIT {30_000 - 2 * tail_size} OFFSET {tail_size}"
    assert_same_table(
        trim_tails(table, ["x", "id"], fraction).select("id"),
        run_sql(expected_sql, t=table.toArrow()),
    )


@pytest.mark.parametrize("n_rows, n_left", [(0, 0), (199, 199), (200, 198)])
def test_trim_keeps_all_rows_when_tail_size_rounds_down_to_zero(spark, n_rows, n_left):
    assert trim_tails(spark.range(n_rows), ["id"], 0.005).count() == n_left


def test_text_is_ordered_by_code_point(spark):
    df = create_local_df(spark, zip([None, *EDGE_CASE_STRINGS]), "word string")
    expected = list(enumerate([*sorted(EDGE_CASE_STRINGS), None], start=1))
    assert (
        sorted(
            (row.position, row.word) for row in with_position(df, ["word"]).collect()
        )
        == expected
    )
    assert sorted(map(tuple, top_n_rows(df, ["word"], 3).collect())) == expected[:3]


@pytest.mark.parametrize("merged_rows", [250_000, 10])
def test_top_n_per_group_is_independent_of_merge_depth(
    as_if_large, monkeypatch, merged_rows
):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", merged_rows)
    df = as_if_large.range(0, 3_000, 1, 11).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 700) AS g", "hash(id) % 9 x"
    )
    expected_sql = "SELECT *, row_number() OVER (PARTITION BY g ORDER BY x DESC, id)::INT AS n FROM t QUALIFY n <= 5"
    assert_same_table(
        top_n_per_group(df, ["g"], "x DESC, id", 5, "n"),
        run_sql(expected_sql, t=df.toArrow()),
    )


def test_quartiles_interpolate(spark):
    df = create_local_df(
        spark,
        [(1.0, None), (2.0, NAN), (3.0, None), (4.0, None), (NAN, None)],
        "x double, y double",
    )
    assert [tuple(row) for row in quantiles(df, ["x", "y"]).collect()] == [
        ("x", 4, 1.75, 2.5, 3.25)
    ]


@pytest.mark.parametrize(
    "cell_rows, cell_split, broadcast_rows",
    [(200_000, 8_192, 1_000), (20, 16, 1_000), (500, 64, 2)],
)
def test_quantiles_are_exact_at_any_bucket_refinement_depth(
    spark, monkeypatch, cell_rows, cell_split, broadcast_rows
):
    monkeypatch.setattr(quantile_operators, "MAX_CELL_ROWS", cell_rows)
    monkeypatch.setattr(quantile_operators, "CELL_SPLIT", cell_split)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(5)
    groups = {
        "packed": 1e9 + rng.random(4000) * 1e-3,
        "neighbouring doubles": rng.choice([0.3, 0.1 + 0.2], 1001),
        "every magnitude": rng.choice([-1, 1], 2000)
        * 10.0 ** rng.uniform(-320, 300, 2000),
        "mostly zero": np.append(np.zeros(900), rng.normal(size=101)),
        "single": np.array([-7.0]),
        None: rng.normal(size=2),
    }
    df = create_local_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )
    probabilities = {f"q{i}": q for i, q in enumerate([0, 0.005, 0.25, 0.5, 0.9, 1])}
    result = {
        row.g: row for row in quantiles(df, ["x"], probabilities, by=["g"]).collect()
    }
    for name, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()))
        np.testing.assert_allclose(
            [result[name][q] for q in probabilities], expected, rtol=1e-13
        )


def test_order_statistics_preserve_integers_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(quantile_operators, "MAX_CELL_ROWS", 3)
    df = spark.range(2**63 - 1001, 2**63 - 1).selectExpr("id % 1 AS g", "id AS value")
    [row] = order_statistics(
        df, ["g"], {"fifth": "4", "last": "n_present - 1", "beyond": "n_present"}
    ).collect()
    assert (row.fifth, row.last, row.beyond) == (2**63 - 997, 2**63 - 2, None)
