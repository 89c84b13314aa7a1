"""Sparse one-hot encoding matches dense encoding at any cardinality."""

import pytest

from prepwright.operators import features
from prepwright.operators.features import OneHotEncoding, TooManyLevels
from prepwright.operators.levels import LevelIndex, with_sparse_indicators
from prepwright.plans import customers, property_features
from prepwright.sources.catalog import CUSTOMERS, load
from prepwright.sources.scratch import create_local_df
from prepwright.sources.stored import read_table
from tests.made_up_tables import NAN, EDGE_CASE_STRINGS
from tests.watching import (
    measure_max_task_fraction,
    measure_max_fetched_rows,
    get_physical_plan,
)


@pytest.mark.parametrize("drop_first", [True, False])
def test_sparse_vectors_match_dense_indicator_columns(spark, drop_first):
    texts = [None, *EDGE_CASE_STRINGS[:-1]]
    rows = [
        (text, [NAN, None, 2.5, -1.0, 0.0, -0.0][i % 6], i)
        for i, text in enumerate(texts * 2)
    ]
    df = create_local_df(spark, rows, "`a.b` string, x double, id int")
    train_df = df.filter("id < 25")
    encoders = [OneHotEncoding.fit(train_df, name, drop_first) for name in ("a.b", "x")]
    expected = {
        row.id: list(row[3:])
        for row in encoders[1].transform(encoders[0].transform(df)).collect()
    }
    encoded_df = with_sparse_indicators(
        df, [LevelIndex.fit(train_df, name, drop_first) for name in ("a.b", "x")]
    )
    assert {
        row.id: row.indicators.toArray().tolist() for row in encoded_df.collect()
    } == expected


def test_all_null_column_has_no_indicators(spark):
    df = create_local_df(spark, [(None,), (None,)], "word string")
    index = LevelIndex.fit(df, "word")
    assert (index.n_indicators, list(map(tuple, index.transform(df).collect()))) == (
        0,
        [(None, None)] * 2,
    )


def test_high_cardinality_levels_are_not_collected_or_broadcast(
    as_if_large, monkeypatch
):
    number_expr = "IF(id < 1000000, id * 7 % 1000000, 500) AS number"
    df = as_if_large.range(0, 1_500_000, 1, 8).selectExpr(
        "id", number_expr, "lpad(number, 7, '0') AS code"
    )
    results = []
    assert (
        measure_max_fetched_rows(
            monkeypatch,
            lambda: results.append(LevelIndex.fit(df, "code").transform(df)),
        )
        < 100
    )
    assert "Broadcast" not in get_physical_plan(results[0])
    assert (
        results[0].filter("code_index <=> nullif(number - 1, -1)").count() == 1_500_000
    )
    assert measure_max_task_fraction(results[0].select("code_index")) < 0.25


def test_prepare_customers_falls_back_to_sparse_encoding_above_column_limit(
    spark, sample, tmp_path, monkeypatch
):
    customers_df = load(spark, sample, CUSTOMERS).filter(
        "gender IS NULL OR gender IN ('Female', 'Male', 'Other')"
    )
    dense_rows = sorted(
        customers.prepare_customers(customers_df, f"{tmp_path}/dense").collect()
    )
    monkeypatch.setattr(features, "MAX_INDICATOR_COLUMNS", 1)
    with pytest.raises(TooManyLevels):
        OneHotEncoding.fit(customers_df, "gender")
    assert (
        sorted(
            customers.prepare_customers(customers_df, f"{tmp_path}/sparse").collect()
        )
        == dense_rows
    )
    assert [
        c
        for c in read_table(spark, f"{tmp_path}/sparse/customer_model_splits").columns
        if "gender" in c
    ] == ["gender_index"]


def test_reloaded_level_indexes_reproduce_stored_vectors(spark, sample, tmp_path):
    property_features.sparse_one_hot_encode(spark, sample, output=str(tmp_path))
    stored_df = read_table(spark, f"{tmp_path}/sale_indicators")
    level_dfs = (
        read_table(spark, f"{tmp_path}/{name}_levels")
        for name in property_features.HIGH_CARDINALITY_COLUMNS
    )
    indexes = list(map(LevelIndex.from_table, level_dfs))
    reencoded_df = with_sparse_indicators(
        stored_df.select(*property_features.HIGH_CARDINALITY_COLUMNS, "indicators"),
        indexes,
        "again",
    )
    assert all(row.indicators == row.again for row in reencoded_df.collect())
    assert (
        reencoded_df.first().again.size
        == sum(index.n_indicators for index in indexes)
        > 1_000
    )
