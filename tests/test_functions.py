"""Tests for row-level expressions and column helpers."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import numpy as np
import pytest
from pyspark.sql import functions as F

from prepwright.functions.labels import bin_values, binary_label, recode
from prepwright.functions.missing import missing_count, nan_to_null, rounded_percent
from prepwright.functions.search import with_bin_index
from prepwright.functions.sql_text import double, quote_identifier, text
from prepwright.functions.tails import normal_two_sided, student_two_sided
from prepwright.operators import columns
from prepwright.sources.scratch import create_local_df
from tests.made_up_tables import NAN, EDGE_CASE_STRINGS


def evaluate_expression(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_literals_and_identifiers_round_trip_through_sql(spark):
    strings = EDGE_CASE_STRINGS[:-1] + ["${spark.master}", "a`b.c"]
    numbers = [0.1 + 0.2, -5e-324, 1e308, math.inf, None]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text, strings), *map(double, numbers))
            .first()
        )
        == strings + numbers
    )
    assert spark.range(1).toDF("a`b. c").selectExpr(
        quote_identifier("a`b. c")
    ).columns == ["a`b. c"]


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = create_local_df(
        spark,
        [(NAN, NAN, "", 0), (None, 1.0, "NaN", None)],
        "a double, b float, c string, d int",
    )
    assert [row[0] for row in df.select(missing_count(df, df.columns)).collect()] == [
        2,
        2,
    ]
    assert nan_to_null(df).dtypes == df.dtypes
    assert tuple(nan_to_null(df).first()) == (None, None, "", 0)


def test_missing_count_handles_very_wide_tables(spark):
    df = spark.range(1).selectExpr(
        *(f"IF(id = {i % 3}, NULL, id) AS c{i}" for i in range(1500))
    )
    assert df.select(missing_count(df, df.columns)).first()[0] == 500


def test_rounded_percent_divides_first_and_rounds_half_to_even(spark):
    df = create_local_df(spark, [(1, 8), (3, 8), (23, 40), (0, 0)], "a int, b int")
    assert [row[0] for row in df.select(rounded_percent("a", "b")).collect()] == [
        12,
        38,
        57,
        None,
    ]


def test_bins_are_closed_on_the_right(spark):
    values = [0.0, 0.5, 40.0, 41.0, 80.0, 81.0, NAN, None]
    labels = evaluate_expression(
        spark, bin_values("x", [0, 40, 80], [1, 0]), values, "double"
    )
    assert labels == [None, 1, 1, 0, 0, None, None, None]


@pytest.mark.parametrize(
    "edges, labels", [([0, 1], [1, 2]), ([0, 2, 1], [1, 2]), ([0], [])]
)
def test_bin_values_requires_increasing_edges_and_one_label_per_bin(edges, labels):
    with pytest.raises(ValueError):
        bin_values("x", edges, labels)


def test_recode_applies_unmapped_value_policy(spark):
    values = ["a", "b", "c", None]
    assert evaluate_expression(
        spark, recode("x", {"a": 1, "b": 0}), values, "string"
    ) == [1, 0, None, None]
    assert evaluate_expression(
        spark, recode("x", {"a": "b", "b": "a"}, "keep"), values, "string"
    ) == ["b", "a", "c", None]
    assert evaluate_expression(
        spark, recode("x", {"a": 1}, "error"), ["a", None], "string"
    ) == [1, None]
    with pytest.raises(Exception, match="No code for x = c"):
        evaluate_expression(
            spark, recode("x", {"a": 1, "b": 0}, "error"), values, "string"
        )


def test_binary_label_assigns_second_label_to_missing_values(spark):
    labels = evaluate_expression(
        spark,
        binary_label(F.col("x") < 2, "low", "high"),
        [1.0, 2.0, NAN, None],
        "double",
    )
    assert labels == ["low", "high", "high", "high"]


@pytest.mark.parametrize("n_edges", [0, 1, 2, 7, 8, 29])
def test_bin_index_counts_edges_at_or_below_value(spark, n_edges):
    rows = with_bin_index(
        spark.range(-1, 32), lambda edge: f"id >= {edge}", n_edges, "n"
    ).collect()
    assert [row.n for row in rows] == [min(max(row.id, 0), n_edges) for row in rows]


@pytest.mark.parametrize(
    "t, dof, expected",
    [
        *(
            (t, 1, 2 / math.pi * math.atan2(1, abs(t)))
            for t in (0, 1e-9, -0.5, 1, 40, 1e12)
        ),
        *((t, 2, 1 - abs(t) / math.sqrt(2 + t * t)) for t in (0.1, -3, 25)),
        *((t, 1e15, math.erfc(t / math.sqrt(2))) for t in (1e-7, 1.96, 30)),
        (-2.8919446833, 10.9690437396, 0.0146935775),
    ],
)
def test_student_t_p_values_match_closed_forms(spark, t, dof, expected):
    [p_value] = (
        spark.range(1).selectExpr(student_two_sided(double(t), double(dof))).first()
    )
    assert p_value == pytest.approx(expected, rel=1e-8, abs=0)


@pytest.mark.parametrize("t", [0.001, 1.5, 30])
def test_student_t_p_values_are_continuous_at_approximation_threshold(spark, t):
    p_value_exprs = (
        student_two_sided(double(t), double(dof)) for dof in (1e7, 1e7 + 0.01)
    )
    exact, approximate = spark.range(1).selectExpr(*p_value_exprs).first()
    assert exact == pytest.approx(approximate, rel=1e-7, abs=0)


@pytest.mark.parametrize("dof", [1.1e7, 1e9])
def test_student_t_p_values_match_numerical_integration_for_large_dof(spark, dof):
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(start):
        return weights @ np.exp(
            -(dof + 1) / 2 * np.log1p((start + 6 * (nodes + 1)) ** 2 / dof)
        )

    t_stats = 0.3, 2.5, 9.0, 30.0
    p_values = (
        spark.range(1)
        .selectExpr(*(student_two_sided(double(t), double(dof)) for t in t_stats))
        .first()
    )
    assert list(p_values) == pytest.approx(
        [integrate_tail(t) / integrate_tail(0) for t in t_stats], rel=1e-8, abs=0
    )


def test_p_values_propagate_nulls_and_are_capped_at_one(spark):
    exprs = (
        student_two_sided(double(None), "3"),
        student_two_sided("1", double(None)),
        normal_two_sided(double(None)),
    )
    assert tuple(
        spark.range(1).selectExpr(*exprs, normal_two_sided("-0.3D")).first()
    ) == (None, None, None, 1)


def test_column_helpers_select_by_type_and_validate_names(spark):
    df = spark.range(1).selectExpr(
        "id", "1.5 AS `Sepal.Length`", "true AS flag", "'a' AS Kind"
    )
    assert columns.numeric_columns(df, exclude=["id"]) == ["Sepal.Length"]
    assert columns.text_columns(df) == ["Kind"]
    assert columns.data_columns(df, ["id"]) == ["Sepal.Length", "flag", "Kind"]
    assert columns.drop_columns(df, ["Sepal.Length"]).columns == ["id", "flag", "Kind"]
    assert columns.normalise_names(df).columns == ["id", "sepal_length", "flag", "kind"]
    with pytest.raises(ValueError, match="nope"):
        columns.drop_columns(df, ["nope"])
    with pytest.raises(ValueError, match="kind"):
        columns.rename_columns(df, {"flag": "KIND"})


def test_exclude_values_keeps_missing_values(spark):
    df = create_local_df(
        spark, enumerate([1.0, 2.0, 2.5, 4.0, None, NAN]), "id int, x double"
    )
    assert [row.id for row in columns.exclude_values(df, "x", [2, 3, 4]).collect()] == [
        0,
        2,
        4,
        5,
    ]
    assert [row.id for row in columns.drop_missing_rows(df, ["id", "x"]).collect()] == [
        0,
        1,
        2,
        3,
    ]


def test_exclude_values_keeps_nan_omitted_from_parquet_statistics(spark, tmp_path):
    pq.write_table(pa.table({"x": [2.0, NAN]}), tmp_path / "units.parquet")
    assert (
        columns.exclude_values(
            spark.read.parquet(str(tmp_path)), "x", [2, 3, 4]
        ).count()
        == 1
    )
