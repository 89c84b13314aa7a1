"""Test profiling, outlier detection, histograms, pruning and feature transforms on small, hand-checkable tables."""

import numpy as np
import pytest

from prepwright.operators import profile
from prepwright.operators.features import MedianSplit, MinMaxScaling, OneHotEncoding
from prepwright.operators.histograms import histograms
from prepwright.operators.outliers import Fences
from prepwright.operators.pruning import drop_sparse_columns, prune_missing
from prepwright.operators.summary import summarise
from prepwright.sources.scratch import create_local_df
from prepwright.sources.stored import read_table
from tests.made_up_tables import NAN
from tests.watching import count_spark_jobs


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_continuous_columns_have_more_than_twenty_distinct_values(spark):
    mostly_nan_expr = "IF(id < 20, id, double('NaN')) AS gappy"
    df = spark.range(5000).selectExpr(
        "id % 20 AS twenty", "id % 21 AS more", "id AS all", mostly_nan_expr
    )
    assert rows(profile.continuous_columns(df, df.columns)) == [("all",), ("more",)]
    counts = rows(profile.count_distinct(df, df.columns))
    assert counts == [("all", 5000), ("gappy", 20), ("more", 21), ("twenty", 20)]


def test_top_value_breaks_frequency_ties_by_smallest_string(spark):
    df = create_local_df(
        spark, zip(["b", "a", "b", "a", None, None, None, ""]), "word string"
    )
    assert rows(profile.describe_text_columns(df, ["word"])) == [("word", 5, 3, "a", 2)]


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    values = [-20.5, -20.0, *range(2, 39), 60.0, 61.0]
    df = create_local_df(spark, enumerate(values), "id int, x double")
    fences = Fences.fit(df, ["x"])
    assert rows(fences.values_beyond(df, ["id"])) == [
        (0, "x", -20.5, -20, 60),
        (40, "x", 61, -20, 60),
    ]
    assert rows(Fences.fit(df, ["x"], factor=0).count_beyond(df)) == [
        ("x", 41, 10, 30, 10, 30, 10, 10)
    ]


@pytest.mark.parametrize(
    "values, bins",
    [
        ([i / 10 for i in range(11)], 10),
        ([3.0] * 4, 10),
        ([-1.0, 5.0], 1),
        (range(999), 300),
    ],
)
def test_histograms_match_numpy(spark, values, bins):
    df = create_local_df(spark, zip([*values, NAN, None]), "x double")
    result = histograms(df, ["x"], bins).orderBy("bin_no").toPandas()
    counts, edges = np.histogram(values, bins)
    assert result.n_rows.tolist() == counts.tolist()
    np.testing.assert_allclose([*result.bin_low, result.bin_high.iloc[-1]], edges)
    np.testing.assert_allclose(
        result.density, np.histogram(values, bins, density=True)[0]
    )


def test_summary_stores_and_prints_all_sections(spark, tmp_path, capsys):
    exprs = (
        "IF(id = 39, 1000, id) AS `size.m2`",
        "IF(id < 5, NULL, 'a') AS kind",
        "id < 9 AS flag",
    )
    df = spark.range(40).selectExpr("id", *exprs)
    summarise(df, ["id"], fence_factor=3).store(str(tmp_path)).show()
    assert {"Columns", "Missing by column", "Missing by row", "Outliers"} < set(
        capsys.readouterr().out.splitlines()
    )
    column_stats_df = read_table(spark, f"{tmp_path}/columns")
    checked_columns = (
        "column_no",
        "data_type",
        "n_rows",
        "n_columns",
        "n_distinct",
        "n_outliers",
        "top_value",
    )
    assert rows(column_stats_df.select(*checked_columns)) == [
        (1, "bigint", 40, 3, 40, 1, None),
        (2, "string", 40, 3, 1, None, "a"),
        (3, "boolean", 40, 3, 2, None, None),
    ]
    assert rows(read_table(spark, f"{tmp_path}/missing_by_column")) == [
        (0, 0, 2),
        (5, 12, 1),
    ]
    assert rows(read_table(spark, f"{tmp_path}/missing_by_row")) == [
        (0, 0, 35),
        (1, 33, 5),
    ]
    assert rows(read_table(spark, f"{tmp_path}/outliers")) == [
        (39, "size.m2", 1000, -48.75, 87.75)
    ]


@pytest.mark.parametrize("column", ["id * 2 AS value", "string(id) AS value"])
def test_summary_handles_numeric_only_and_text_only_tables(spark, column):
    report = summarise(spark.range(3).selectExpr("id", column), ["id"])
    assert rows(report.overview().select("column_name", "n_distinct")) == [("value", 3)]
    assert report.outliers.count() == 0


def test_describe_job_count_does_not_grow_with_column_count(spark):
    def count_describe_jobs(n_columns):
        df = spark.range(2000).selectExpr(
            *(f"sqrt(id + {i}) AS c{i}" for i in range(n_columns))
        )
        return count_spark_jobs(
            spark, lambda: profile.describe_numeric_columns(df, df.columns).collect()
        )

    assert count_describe_jobs(40) <= count_describe_jobs(2)


def test_drop_sparse_columns_drops_at_exact_80_percent_threshold_but_keeps_at_75(spark):
    exprs = (
        "nullif(id, id) AS label",
        "nullif(id % 5, 0) AS fifth",
        "nullif(id % 4, 0) AS quarter",
    )
    df = spark.range(20).selectExpr(*exprs)
    assert drop_sparse_columns(df, 0.8, ["label"]).columns == ["label"]
    assert drop_sparse_columns(df, 0.75).columns == ["fifth", "quarter"]
    with pytest.raises(ValueError):
        drop_sparse_columns(df, 80)


def test_prune_missing_filters_rows_on_retained_columns(spark):
    values = [(1, 1, 1, None), (2, 1, None, None), (3, None, None, 1), (4, 1, 1, None)]
    df = create_local_df(spark, values, "id int, a int, b int, c int")
    assert rows(prune_missing(df, 0.5, 0.5, ["id"])) == [
        (1, 1, 1),
        (2, 1, None),
        (4, 1, 1),
    ]
    assert rows(prune_missing(df, 1, 1, ["id"])) == [(1,), (2,), (3,), (4,)]


def test_min_max_scaling_uses_fitted_range_without_clipping(spark):
    schema = "x double, flat int, unknown double"
    scaler = MinMaxScaling.fit(
        create_local_df(spark, [(10, 5, NAN), (20, 5, None)], schema),
        ["x", "flat", "unknown"],
    )
    scaled_df = scaler.transform(
        create_local_df(spark, [(25, 5, 1), (NAN, 7, 1)], schema)
    ).select(*scaler.outputs)
    assert [tuple(row) for row in scaled_df.collect()] == [
        (1.5, 0, None),
        (None, 2, None),
    ]
    assert MinMaxScaling.from_table(scaler.to_table(spark)) == scaler


def test_unseen_and_missing_levels_encode_as_all_zeros(spark):
    train_df = create_local_df(spark, zip(["b", "A", None, "B"]), "kind string")
    test_df = create_local_df(spark, zip(["A", "B", "b", "new", None]), "kind string")
    encoded_df = OneHotEncoding.fit(train_df, "kind").transform(test_df)
    assert encoded_df.columns == ["kind", "kind_B", "kind_b_2"]
    assert [row[1:] for row in encoded_df.collect()] == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 0),
        (0, 0),
    ]
    assert OneHotEncoding.fit(train_df, "kind", drop_first=False).levels == (
        "A",
        "B",
        "b",
    )


def test_one_hot_encoding_enforces_max_levels_only_when_set(spark):
    assert len(OneHotEncoding.fit(spark.range(1001), "id").outputs) == 1000
    with pytest.raises(ValueError, match="levels"):
        OneHotEncoding.fit(spark.range(1001), "id", max_levels=1000)


def test_median_split_supports_strict_and_inclusive_bounds_and_labels_missing_as_high(
    spark,
):
    df = create_local_df(
        spark, [(1, None), (2, NAN), (3, None), (NAN, None)], "x double, unknown double"
    )
    split, all_missing_split = MedianSplit.fit(df, ["x", "unknown"])
    labels_df = df.select(
        split.label("l", "h"),
        split.label("l", "h", inclusive=True),
        all_missing_split.label("l", "h"),
    )
    assert (split.median, all_missing_split.median) == (2, None)
    assert ["".join(row) for row in labels_df.collect()] == ["llh", "hlh", "hhh", "hhh"]
    assert [row[0] for row in df.select(split.is_low()).collect()] == [
        True,
        False,
        False,
        None,
    ]


def test_empty_column_list_returns_empty_statistics_and_outlier_counts(spark):
    df = spark.range(30)
    assert (
        profile.describe_numeric_columns(df, []).count()
        == Fences.fit(df, []).count_beyond(df).count()
        == 0
    )
