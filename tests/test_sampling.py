"""Splits and samples are exact in size, unbiased, and independent of row order and partitioning."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prepwright.operators import joins, ordering, sampling
from prepwright.operators.sampling import (
    COPY_NO,
    SplitFractions,
    number_duplicates,
    sample_groups,
    sample_rows,
    separate_splits,
    with_split,
)
from prepwright.plans.error_distribution import (
    county_scatter_sample,
    error_scatter_sample,
)
from prepwright.plans.error_distribution_sql import COUNTY_CHART_POINTS
from prepwright.sources.catalog import PREDICTIONS, PROPERTIES
from prepwright.sources.scratch import create_local_df
from tests.comparing import assert_same_table, run_sql
from tests.watching import (
    count_spark_jobs,
    measure_max_task_fraction,
    measure_max_fetched_rows,
    get_physical_plan,
    count_rows_per_task,
)


@pytest.mark.parametrize(
    "n_rows, sizes",
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (10, (5, 3, 2)),
        (200, (112, 48, 40)),
    ],
)
def test_splits_have_exact_sizes(spark, n_rows, sizes):
    assert (
        tuple(
            split_df.count()
            for split_df in separate_splits(with_split(spark.range(n_rows), ["id"]))
        )
        == sizes
    )


def test_split_accepts_custom_fractions(spark):
    split_df = with_split(
        spark.range(100), ["id"], shares=SplitFractions(kept=0.5, train=0.5)
    )
    assert Counter(row.split for row in split_df.collect()) == {
        "train": 25,
        "validate": 25,
        "test": 50,
    }
    with pytest.raises(ValueError):
        SplitFractions(kept=1.0)


@pytest.mark.parametrize(
    "key, columns",
    [(["id"], ["id"]), (None, ["id % 40 AS a", "nullif(id % 3, 0) AS b"])],
)
def test_split_depends_on_seed_but_not_row_order(spark, key, columns):
    df = spark.range(600).selectExpr(*columns)
    split_df = with_split(df, key)
    assert_same_table(with_split(df.orderBy(F.rand(1)).repartition(5), key), split_df)
    assert not with_split(df, key, seed=1).exceptAll(split_df).isEmpty()


def test_split_is_unbiased_with_many_duplicates(spark):
    df = spark.range(40_000).selectExpr(
        "id DIV 4000 AS block", "IF(id < 12000, 0, id) AS x"
    )
    train_fraction = F.expr("avg(int(split = 'train'))")
    test_fraction = F.expr("avg(int(split = 'test'))")
    fractions_df = with_split(df).groupBy("block").agg(train_fraction, test_fraction)
    for _, train, test in fractions_df.collect():
        assert (train, test) == pytest.approx((0.56, 0.20), abs=0.03)


@pytest.mark.parametrize(("bits", "fetched"), [(12, 200_000), (3, 50), (12, 0)])
def test_histogram_cutoffs_match_stratified_selection(
    spark, monkeypatch, bits, fetched
):
    monkeypatch.setattr(sampling, "BITS_PER_HISTOGRAM", bits)
    monkeypatch.setattr(sampling, "MAX_FETCHED_TICKETS", fetched)
    df = spark.range(20_000).selectExpr("id", "0 AS stratum")
    results = []
    assert measure_max_fetched_rows(
        monkeypatch, lambda: results.append(with_split(df, ["id"]))
    ) <= max(2**bits, fetched)
    assert_same_table(results[0], with_split(df, ["id"], stratify_by=["stratum"]))


def test_split_cutoffs_require_one_histogram_and_one_collect(spark):
    assert (
        count_spark_jobs(spark, lambda: with_split(spark.range(3_000_000), ["id"])) == 3
    )


def test_split_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="unique"):
        with_split(spark.range(100).selectExpr("id % 2 AS k"), ["k"])


def test_duplicates_are_numbered_in_parallel(as_if_large, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 100)
    df = as_if_large.range(10_201).selectExpr(
        "CASE WHEN id < 100 THEN 1 WHEN id < 201 THEN 2 END AS x"
    )
    numbered_df = number_duplicates(df)
    copy_numbers = {
        x: sorted(numbers)
        for x, numbers in numbered_df.groupBy("x")
        .agg(F.collect_list(COPY_NO))
        .collect()
    }
    assert copy_numbers == {
        1: list(range(1, 101)),
        2: list(range(1, 102)),
        None: list(range(1, 10_001)),
    }
    assert measure_max_task_fraction(numbered_df) < max(
        0.4, 2 / as_if_large.sparkContext.defaultParallelism
    )


def test_numbering_duplicates_by_identity_columns_matches_full_row_numbering(spark):
    df = spark.range(500).selectExpr("nullif(id % 400, 3) AS k", "string(k) AS payload")
    assert_same_table(number_duplicates(df, identity=["k"]), number_duplicates(df))


def test_numbering_duplicates_with_payload_handles_hot_keys_and_signed_zero(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 3)
    values = [-0.0] * 2 + [0.0] * 8 + [None] * 2 + [1.0]
    df = create_local_df(
        spark, [(x, str(x)) for x in values], "x double, payload string"
    )
    actual = Counter(
        (str(x), payload, copy_no)
        for x, payload, copy_no in number_duplicates(df, ["x"]).collect()
    )
    assert actual == Counter(
        (x, x, n + 1)
        for x, count in Counter(map(str, values)).items()
        for n in range(count)
    )


def test_split_preserves_signed_zero(spark):
    df = create_local_df(spark, zip([-0.0] * 4 + [0.0] * 6), "x double")
    assert Counter(str(row.x) for row in with_split(df).collect()) == {
        "-0.0": 4,
        "0.0": 6,
    }


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1000)
    sampled_df = sample_rows(df, 10, ["id"])
    assert_same_table(
        sample_rows(df.orderBy(F.desc("id")).repartition(3), 10, ["id"]), sampled_df
    )
    assert sample_rows(df, 10, ["id"], seed=1).collect() != sampled_df.collect()


def test_duplicate_rows_are_sampled_independently(spark):
    sampled_rows = sample_rows(
        spark.range(30_000).selectExpr("IF(id < 10000, 0, id) AS x"), 3000
    ).collect()
    bucket_counts = Counter(row.x // 10_000 for row in sampled_rows)
    assert [bucket_counts[bucket] for bucket in range(3)] == pytest.approx(
        [1000] * 3, abs=90
    )


def test_sample_is_independent_of_split_with_same_seed(spark):
    sampled_df = sample_rows(with_split(spark.range(1000), ["id"]), 100, ["id"])
    assert {row.split for row in sampled_df.collect()} == {"train", "validate", "test"}


def test_sample_tree_merge_bounds_rows_per_task(spark, monkeypatch):
    session, merge_levels = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.range(0, 40_000, 1, 40)
    expected = sample_rows(df, 50, ["id"]).collect()
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 200)
    repartition_by_id = type(df).repartitionById
    monkeypatch.setattr(
        type(df),
        "repartitionById",
        lambda *args: merge_levels.append(repartition_by_id(*args)) or merge_levels[-1],
    )
    assert sample_rows(df, 50, ["id"], one_pass=True).collect() == expected
    assert [sorted(count_rows_per_task(level)) for level in merge_levels] == [
        [200] * 10,
        [150, 150, 200],
    ]


@pytest.mark.parametrize("producer", ["scan", "adaptive shuffle"])
def test_tree_merge_handles_more_input_tasks_than_shuffle_partitions(
    spark, monkeypatch, tmp_path, producer
):
    session, merge_levels = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "2")
    if producer == "scan":
        session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
        session.range(0, 40_000, 1, 40).write.parquet(f"{tmp_path}/rows")
        df = session.read.parquet(f"{tmp_path}/rows")
    else:
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "40"
        )
        session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
        df = session.range(40_000).repartition("id")
    assert len(count_rows_per_task(df)) == 40
    expected = sample_rows(df, 50, ["id"]).collect()
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 200)
    repartition_by_id = type(df).repartitionById
    monkeypatch.setattr(
        type(df),
        "repartitionById",
        lambda *args: merge_levels.append(repartition_by_id(*args)) or merge_levels[-1],
    )
    assert sample_rows(df, 50, ["id"], one_pass=True).collect() == expected
    assert [max(count_rows_per_task(level)) for level in merge_levels] == [200, 200]


@pytest.mark.parametrize("n", [5_000, 50_000])
def test_large_sample_is_numbered_in_parallel(as_if_large, monkeypatch, n):
    df = as_if_large.range(20_000).selectExpr("id % 15000 AS x")
    expected = sample_rows(df, n).toArrow()
    monkeypatch.setattr(sampling, "MAX_GATHERED_DRAWS", 100)
    distributed_df = sample_rows(df, n, one_pass=True)
    assert "SinglePartition" not in get_physical_plan(
        distributed_df
    ) and "TakeOrdered" not in get_physical_plan(distributed_df)
    assert_same_table(distributed_df, expected)


def test_rows_from_duplicate_files_are_sampled_independently_regardless_of_table_path(
    spark, larger_sample, tmp_path
):
    (tmp_path / "here" / f"{PREDICTIONS}.parquet").mkdir(parents=True)
    shutil.copy(f"{larger_sample}/{PROPERTIES}.parquet", tmp_path / "here")
    for name in "abcd":
        shutil.copy(
            f"{larger_sample}/{PREDICTIONS}.parquet",
            tmp_path / "here" / f"{PREDICTIONS}.parquet" / name,
        )
    sampled_df = error_scatter_sample(spark, f"{tmp_path}/here")
    assert sampled_df.drop("draw_no").distinct().count() == pytest.approx(1_940, abs=30)
    assert_same_table(
        error_scatter_sample(
            spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there"))
        ),
        sampled_df,
    )


@pytest.mark.parametrize("key, broadcast_rows", [(["id"], 1000), (None, 1)])
def test_sample_groups_matches_sampling_each_group_separately(
    spark, monkeypatch, key, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    group_expr = "CASE WHEN id < 7 THEN 'tiny' WHEN id < 40000 THEN 'hot' END AS g"
    df = spark.range(40_500).selectExpr(group_expr, "id" if key else "id % 3 AS x")
    sampled_pdf = (
        sample_groups(df.repartition(3), 20, ["g"], key)
        .toPandas()
        .fillna("null")
        .sort_values("draw_no")
    )
    for name, size in {"tiny": 7, "hot": 39_993, None: 500}.items():
        group_pdf = sampled_pdf[sampled_pdf.g == (name or "null")]
        expected_pdf = (
            sample_rows(df.where(df.g.eqNullSafe(name)), 20, key)
            .toPandas()
            .fillna("null")
        )
        assert group_pdf.drop(columns="sample_weight").to_dict(
            "list"
        ) == expected_pdf.to_dict("list")
        assert group_pdf.sample_weight.sum() == pytest.approx(size)
    assert sample_groups(df.limit(0), 20, ["g"], key).isEmpty()


def test_county_sample_returns_source_points_with_expected_sizes_and_weights(
    spark, any_source
):
    sampled = county_scatter_sample(spark, any_source, n=30).toArrow()
    points = run_sql(COUNTY_CHART_POINTS, any_source)
    sampled_counts, source_counts = (
        Counter(zip(*table.select(points.column_names).to_pydict().values()))
        for table in (sampled, points)
    )
    assert sampled_counts <= source_counts
    county_sizes = Counter(points["fips"].to_pylist())
    expected = (
        (fips, i + 1, max(size / 30, 1))
        for fips, size in county_sizes.items()
        for i in range(min(size, 30))
    )
    assert Counter(
        zip(*sampled.select(["fips", "draw_no", "sample_weight"]).to_pydict().values())
    ) == Counter(expected)
