"""Check that join operators match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from prepwright.operators import joins
from prepwright.operators.joins import (
    HotKeys,
    SideTable,
    join_latest,
    latest_per_key,
    lookup_join,
    salted_join,
)
from prepwright.operators.keyed_tables import KeyedTable
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table, run_sql
from tests.watching import (
    measure_max_task_fraction,
    get_physical_plan,
    get_shuffled_columns,
)

N_ROWS = 90_000


@pytest.fixture
def facts(as_if_large):
    """Return a skewed fact table with many duplicate rows, some null keys, and key 7 in a third of the rows."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 5000 END AS k"
    )
    return as_if_large.range(0, N_ROWS, 1, 8).selectExpr(
        key_expr, "IF(id % 97 = 0, NULL, id % 2) AS day", "id % 5 AS x"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(as_if_large, facts, how):
    right_df = as_if_large.range(6000).selectExpr(
        "IF(id = 0, NULL, id % 4000) AS k", "id AS y"
    )
    salted_df = salted_join(facts, right_df, ["k"], how)
    plain_df = facts.join(right_df, "k", how)
    assert_same_table(salted_df, plain_df)
    assert (
        measure_max_task_fraction(salted_df)
        < 0.25
        < measure_max_task_fraction(plain_df)
    )


def test_salted_join_lets_aqe_split_right_side_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "30k")
    sales_df = session.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", "id AS x"
    )
    listings_df = session.range(0, N_ROWS, 1, 8).selectExpr(
        "IF(id % 5 > 0, 1, id DIV 5) AS k", "xxhash64(id) AS y"
    )
    joined_df = salted_join(sales_df, listings_df, ["k"])
    assert_same_table(joined_df, sales_df.join(listings_df, "k"))
    assert measure_max_task_fraction(joined_df) < 0.25


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_only_frequent_keys_are_hot(facts):
    hot_keys = HotKeys.find(facts, ["k"])
    assert {
        row.k
        for row in facts.filter(hot_keys.matches(["k"]))
        .select("k")
        .distinct()
        .collect()
    } == {7, None}


@pytest.mark.parametrize("n_keys", [20, 4_000])
def test_hot_key_detection_ignores_uniform_keys_and_flags_skewed_key(spark, n_keys):
    df = spark.range(12_000_000)
    assert HotKeys.find(df.selectExpr(f"id % {n_keys} AS k"), ["k"]).parts == {}
    skewed_df = df.selectExpr(f"IF(id < 1200000, -1, id % {n_keys}) AS k")
    assert list(HotKeys.find(skewed_df, ["k"]).parts.values()) == [4]


def test_salted_join_supports_composite_keys_with_different_names(as_if_large, facts):
    right_df = as_if_large.range(9000).selectExpr(
        "id DIV 2 AS code", "id % 3 AS since", "id AS y"
    )
    joined_df = salted_join(facts, right_df, {"k": "code", "day": "since"})
    assert_same_table(
        joined_df,
        facts.join(right_df, F.expr("k = code AND day = since")).drop("code", "since"),
    )
    assert measure_max_task_fraction(joined_df) < 0.3


def test_join_latest_shuffles_fact_rows_once(as_if_large, facts):
    right_df = as_if_large.range(6000).selectExpr("id % 4000 AS k", "id AS y")
    joined_df = join_latest(facts, right_df, ["k"], "day")
    assert sum("x" in columns for columns in get_shuffled_columns(joined_df)) == 1
    assert_same_table(
        joined_df, latest_per_key(facts, ["k"], "day").join(right_df, "k")
    )
    assert measure_max_task_fraction(joined_df) < 0.25


def test_keyed_table_join_shuffles_only_the_batch(as_if_large, facts):
    right_df = as_if_large.range(6000).selectExpr("id % 4000 AS k", "id AS y")
    keyed_table = KeyedTable.of(right_df, ["k"])
    assert get_shuffled_columns(keyed_table.join(facts.filter("k != 7"))) == [
        {"k", "day", "x"}
    ]
    assert_same_table(keyed_table.join(facts), facts.join(right_df, "k"))
    assert measure_max_task_fraction(keyed_table.join(facts)) < 0.25


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', 5000)",
        "sequence(1, 700)",
        "map(1, struct(array(repeat('x', 5000))))",
    ],
)
def test_side_table_over_broadcast_byte_limit_is_not_collected(
    as_if_large, facts, monkeypatch, payload
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    collected, to_arrow = [], type(facts).toArrow
    monkeypatch.setattr(
        type(facts),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    wide_df = as_if_large.range(100).selectExpr("id AS k", f"{payload} AS payload")
    for side_table in (
        SideTable.of(wide_df),
        SideTable.counted(wide_df, 100),
        SideTable.counted(wide_df, 100, varying_bytes=6000),
    ):
        assert "Broadcast" not in get_physical_plan(side_table.attach_to(facts, ["k"]))
    assert max(arrow_table.nbytes for arrow_table in collected) < 10_000
    assert SideTable.of(wide_df.filter("k < 10")).is_small


def test_latest_per_key_keeps_ties_and_avoids_skew(facts):
    latest_df = latest_per_key(facts, ["k"], "day")
    expected_sql = (
        "FROM facts WHERE k IS NOT NULL QUALIFY day = max(day) OVER (PARTITION BY k)"
    )
    assert_same_table(latest_df, run_sql(expected_sql, facts=facts.toArrow()))
    assert measure_max_task_fraction(latest_df) < 0.15


@pytest.mark.parametrize("limit, is_broadcast", [(100, True), (2, False)])
def test_side_tables_are_broadcast_only_when_small(
    as_if_large, facts, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    rows = [(7, 0, "a"), (None, 1, "b"), (1, None, "c"), (8, 0, "d")]
    names_df = create_local_df(as_if_large, rows, "k long, day long, name string")
    joined_df = SideTable.of(names_df).attach_to(facts, ["k", "day"])
    expected_sql = """SELECT f.*, name FROM facts f
        LEFT JOIN names n ON f.k IS NOT DISTINCT FROM n.k AND f.day IS NOT DISTINCT FROM n.day"""
    assert_same_table(
        joined_df,
        run_sql(expected_sql, facts=facts.toArrow(), names=names_df.toArrow()),
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_lookup_join_keeps_rows_with_null_and_unmatched_codes(spark):
    df = create_local_df(spark, [(1,), (2,), (None,)], "code int")
    lookup_df = create_local_df(
        spark, [(1, "one"), (3, "unused"), (None, "none")], "code int, name string"
    )
    decoded_df = lookup_join(df, {"code": lookup_df}).orderBy(F.asc_nulls_last("code"))
    assert [tuple(row) for row in decoded_df.collect()] == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
