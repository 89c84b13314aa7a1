"""Tests for k-means on synthetic clusters with known ground truth."""

import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepwright.operators import cells, joins, kmeans
from prepwright.operators.cells import build_cell_summaries, merge_cell_summaries
from prepwright.operators.cluster_totals import (
    PointBlock,
    cluster_totals,
    build_point_blocks,
)
from prepwright.operators.group_kmeans import (
    GroupElbows,
    GroupModels,
    cluster_within_groups,
    with_elbow_flag,
)
from prepwright.operators.kmeans import (
    SearchConfig,
    KMeansModel,
    Points,
    elbow_curve,
    find_elbow,
    fit_kmeans,
)
from prepwright.operators.seeding import run_lloyd
from prepwright.sources.scratch import create_local_df
from prepwright.sources.stored import store
from tests.brute_force import compute_best_inertia, lloyd, find_nearest_centres
from tests.made_up_tables import NAN
from tests.watching import (
    count_spark_jobs,
    measure_peak_python_memory,
    measure_max_fetched_rows,
)


def planted(spark, n_rows, n_clusters):
    return spark.range(n_rows).selectExpr(
        "id",
        f"int(id % {n_clusters}) AS planted",
        "100 * planted + hash(id) / 2e9 AS x",
        "200 * (planted % 2) + hash(-id) / 2e9 AS y",
    )


def test_recovers_true_clusters_regardless_of_partitioning(spark):
    df = planted(spark, 20_000, 3)
    means = [
        row[1:]
        for row in df.groupBy("planted").avg("x", "y").orderBy("planted").collect()
    ]
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        np.testing.assert_allclose(
            fit_kmeans(partitioned_df, ["x", "y"], 3).centres, means, atol=1e-9
        )


def test_recovers_small_outlier_cluster(spark):
    df = planted(spark, 60_000, 2).withColumn("x", F.expr("IF(id < 3, 1e6, x)"))
    assert fit_kmeans(df, ["x", "y"], 3).centres[2][0] == pytest.approx(1e6)


def test_selects_restart_with_lowest_inertia_on_full_dataset(spark):
    df = spark.range(120_000).selectExpr(
        "id % 5 * 3 + hash(id) / 2e9 AS x", "id % 7 * 2 + hash(-id) / 3e9 AS y"
    )
    values = df.toPandas().to_numpy()
    points = Points.of(df, ["x", "y"])
    config = SearchConfig(tries=5, tolerance=1e-3)
    candidates = points.fit_tries([7], effort=config).values()
    inertias = [
        find_nearest_centres(values, np.array(model.centres))[1].sum()
        for model in candidates
    ]
    assert [model.inertia for model in candidates] == pytest.approx(inertias, rel=1e-9)
    [model] = points.fit([7], effort=config)
    assert points.rows.count() > 100_000
    assert find_nearest_centres(values, np.array(model.centres))[
        1
    ].sum() == pytest.approx(min(inertias), rel=1e-9)
    assert min(inertias) < 0.999 * max(inertias)


@pytest.mark.parametrize(("block_bytes", "fetched_tasks"), [(2**19, 32), (5_000, 0)])
def test_cluster_totals_aggregates_by_group_model_and_cluster(
    spark, monkeypatch, block_bytes, fetched_tasks
):
    monkeypatch.setattr("prepwright.operators.cluster_totals.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(
        "prepwright.operators.cluster_totals.MAX_FETCHED_TASKS", fetched_tasks
    )
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "string(id % 3) AS group",
        "double(id % 11) AS x0",
        "double(id % 7) AS x1",
        "1 + id % 4 AS weight",
    )
    rng, pdf = np.random.default_rng(0), df.toPandas()
    k_by_model = {
        ("0", 0): 1,
        ("1", 0): 4,
        ("0", 1): 4,
        ("1", 1): 4,
        ("1", 2): 9,
        ("absent", 0): 2,
    }
    # Integer coordinates make many points equidistant from two centres.
    centres = {
        model_key: rng.integers(0, 8, (k, 2)).astype(float)
        for model_key, k in k_by_model.items()
    }
    totals = cluster_totals(build_point_blocks(df, ["x0", "x1"]), ["x0", "x1"], centres)
    for model_key, k in k_by_model.items():
        group_pdf = pdf[pdf["group"] == model_key[0]]
        values = group_pdf[["x0", "x1"]].to_numpy()
        expected = np.zeros((k, 4))
        labels, distances = find_nearest_centres(values, centres[model_key])
        np.add.at(
            expected,
            labels,
            group_pdf[["weight"]].to_numpy()
            * np.c_[np.ones(len(group_pdf)), distances, values],
        )
        np.testing.assert_array_equal(totals[model_key], expected)


def test_extrapolation_reaches_comparable_inertia_in_fewer_passes_from_coarse_summary(
    spark, monkeypatch
):
    points = Points.of(spark.range(20_000).selectExpr("double(id) AS x"), ["x"])
    config = SearchConfig(tries=1, tolerance=1e-5, cells=24)
    models = []
    n_accelerated_jobs = count_spark_jobs(
        spark, lambda: models.extend(points.fit([8], effort=config))
    )
    monkeypatch.setattr(kmeans, "LEAPS", ())
    n_baseline_jobs = count_spark_jobs(
        spark, lambda: models.extend(points.fit([8], effort=config))
    )
    accelerated_inertia, baseline_inertia = (
        find_nearest_centres(np.arange(20_000.0)[:, None], np.array(model.centres))[
            1
        ].sum()
        for model in models
    )
    assert n_accelerated_jobs < n_baseline_jobs
    assert accelerated_inertia <= 1.001 * baseline_inertia


def test_cell_summary_covers_all_points_and_is_independent_of_merge_order(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "SUMMARIES_PER_MERGE", 2)
    exprs = (
        "'' AS group",
        "hash(id) / 1e7 AS x0",
        "1e9 + exp(hash(-id) / 4e8) AS x1",
        "1 + id % 3 AS weight",
    )
    summaries = []
    for n_partitions in (1, 7):
        df = spark.range(0, 30_000, 1, n_partitions).selectExpr(*exprs)
        partial_summaries = (
            build_cell_summaries(df, ["x0", "x1"], 500).toArrow().to_pylist()
        )
        assert len(partial_summaries) <= 2
        summaries.append(merge_cell_summaries(partial_summaries, 2, 500)[1])
    np.testing.assert_allclose(summaries[0].figures, summaries[1].figures, rtol=1e-9)
    pdf = df.toPandas()
    centre = np.array([[3.0, 1e9]])
    totals, _ = summaries[1].settled_totals(centre)
    assert 500 / 3 < len(summaries[1]) <= 500
    inertia = pdf.weight @ find_nearest_centres(pdf[["x0", "x1"]].to_numpy(), centre)[1]
    np.testing.assert_allclose(
        totals[0, :3], [pdf.weight.sum(), inertia, pdf.weight @ pdf.x0], rtol=1e-9
    )


def test_lloyd_with_distance_bounds_matches_brute_force():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 3))
    weights = rng.integers(1, 4, 600)
    initialisations = np.stack(
        [points[:6], points[6:12], np.vstack([points[:5], [[99, 99, 99]]])]
    )
    for initial_centres, centres, labels in zip(
        initialisations,
        *run_lloyd(points.T, weights.astype(float), initialisations, 300),
    ):
        np.testing.assert_allclose(
            centres, lloyd(points.repeat(weights, axis=0), initial_centres), atol=1e-12
        )
        np.testing.assert_array_equal(labels, find_nearest_centres(points, centres)[0])


def test_only_points_near_cluster_boundaries_need_distance_computation(spark):
    points = Points.of(
        spark.range(150_000).selectExpr("hash(id) / 2e9 AS x", "hash(-id) / 2e9 AS y"),
        ["x", "y"],
    )
    centres = np.random.default_rng(0).uniform(-1, 1, (8, 2))
    blocks = [
        PointBlock.from_row(row, 2) for row in points.blocks.toArrow().to_pylist()
    ]
    assert sum(block.sizes.sum() for block in blocks) == 150_000
    assert (
        sum(
            block.sizes[block.cells.settled_totals(centres)[1]].sum()
            for block in blocks
        )
        < 15_000
    )


@pytest.mark.parametrize("kind", ["table", "groups", "elbows"])
def test_task_memory_is_bounded_for_large_partitions(spark, monkeypatch, kind):
    session = spark.newSession()
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(400_000).selectExpr(
        "1 AS g", "hash(id) / 2e9 AS x", "hash(-id) / 2e9 AS y"
    )
    config = SearchConfig(tries=1, swaps=0)
    original_batch_bytes = session.conf.get(batch_bytes_key)
    models = []
    fit_functions = {
        "table": lambda: fit_kmeans(df, ["x", "y"], 3, effort=config),
        "groups": lambda: GroupModels.fit(
            df, ["x", "y"], 3, ["g"], effort=config
        ).table.first(),
        "elbows": lambda: GroupElbows.fit(
            df, ["x", "y"], [3], ["g"], effort=config
        ).table.first(),
    }
    received_bytes, allocated_bytes = measure_peak_python_memory(
        session, monkeypatch, lambda: models.append(fit_functions[kind]())
    )
    assert models[0].n_points == 400_000
    assert allocated_bytes < 30 * 2**20
    assert received_bytes < 6 * 2**20
    assert session.conf.get(batch_bytes_key) == original_batch_bytes


def test_elbow_search_on_few_distinct_points_scans_once_and_reports_exact_inertias(
    spark,
):
    df = spark.range(40_000).selectExpr(
        "double(pmod(hash(id), 40)) AS x", "floor(sqrt(id)) / 4 AS y"
    )
    points = Points.of(df, ["x", "y"])
    values = df.toPandas().to_numpy()
    models = []
    assert count_spark_jobs(spark, lambda: models.extend(points.fit(range(2, 12)))) == 2
    for model in models:
        centres = np.array(model.centres)
        assert (model.n_points, model.inertia) == (
            40_000,
            pytest.approx(find_nearest_centres(values, centres)[1].sum(), rel=1e-12),
        )
        assert (
            find_nearest_centres(values, lloyd(values, centres, 1))[1].sum()
            >= (1 - 1e-5) * model.inertia
        )


def test_recovers_clusters_in_high_dimensional_data(spark):
    feature_exprs = [
        f"10 * pmod(hash(id % 6, {i}), 3) + hash(id, {i}) / 1e9 AS f{i}"
        for i in range(40)
    ]
    df = spark.range(6_000).selectExpr(*feature_exprs)
    model = fit_kmeans(df, df.columns, 6, effort=SearchConfig(cells=200))
    labels, _ = find_nearest_centres(df.toPandas().to_numpy(), np.array(model.centres))
    assert len(set(labels)) == len(set(zip(labels, np.arange(6_000) % 6))) == 6


def test_duplicate_points_are_weighted_by_frequency(spark):
    df = create_local_df(spark, zip([0.0] * 9 + [10.0, NAN, None]), "x double")
    assert fit_kmeans(df, ["x"], 1).centres == ((1.0,),)


@pytest.mark.parametrize("n_clusters", [3, 4, 7])
def test_elbow_matches_true_cluster_count(spark, n_clusters):
    points = Points.of(planted(spark, 3000, n_clusters), ["x", "y"])
    models = dict(zip(range(2, 10), points.fit(range(2, 10))))
    assert (
        find_elbow({row.k: row.inertia for row in elbow_curve(spark, models).collect()})
        == n_clusters
    )


def test_fitting_multiple_models_adds_no_spark_jobs(spark):
    fit = partial(
        Points.of(planted(spark, 3000, 3), ["x", "y"]).fit,
        effort=SearchConfig(tolerance=0),
    )
    assert count_spark_jobs(spark, lambda: fit([3] * 10)) == count_spark_jobs(
        spark, lambda: fit([3])
    )


def test_transform_breaks_ties_by_lowest_cluster_id_and_returns_null_for_missing_features(
    spark,
):
    model = KMeansModel.of(["x", "y"], [(2, 0), (0, 0), (2, 0)])
    df = create_local_df(
        spark, [(1, 0), (0, 3), (3, 0), (None, 0), (1, NAN)], "x int, y double"
    )
    assigned_df = model.transform(df, distance="d").select("cluster_id", "d")
    assert [tuple(row) for row in assigned_df.collect()] == [
        (0, 1),
        (1, 9),
        (0, 1),
        (None, None),
        (None, None),
    ]
    assert KMeansModel.from_table(model.to_table(spark)) == model


def test_refit_preserves_cluster_ids_and_empty_cluster_centres(spark):
    points = Points.of(create_local_df(spark, zip([0, 2, 4, 10, 12]), "x int"), ["x"])
    initial_model = KMeansModel.of(["x"], [(3,), (1000,), (0,)])
    assert points.refit(initial_model).centres == ((11,), (1000,), (2,))
    assert points.refit(initial_model, max_passes=1).centres == ((7,), (1000,), (0,))


@pytest.mark.parametrize("broadcast_rows", [1000, 10])
def test_fits_one_model_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    group_expr = "IF(id < 2000, NULL, id % 14) AS g"
    df = planted(spark, 6000, 3).selectExpr(
        "planted", group_expr, "x + 1000 * coalesce(g, -1) AS x"
    )
    clustered_df = cluster_within_groups(df, ["x"], 3, by=["g"])
    assert (
        clustered_df.where("cluster_id = planted").count()
        == clustered_df.count()
        == 6000
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 1])
def test_groups_exceeding_summary_size_converge_on_all_points(
    spark, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    group_expr = "CASE WHEN id < 8 THEN 'tiny' WHEN id % 3 > 0 THEN 'hot' END AS g"
    df = spark.range(3000).selectExpr(
        group_expr, "id % 4 + hash(id) / 3e9 AS x", "id % 2 + hash(-id) / 3e9 AS y"
    )
    fitted_models = GroupModels.fit(
        df, ["x", "y"], 4, ["g"], effort=SearchConfig(tries=3, cells=100)
    )
    models = GroupModels(
        store(fitted_models.table, str(tmp_path), "models"), ["x", "y"], 4, ["g"]
    )
    labelled_pdf = models.transform(df, distance="d").toPandas().fillna("null")
    inertias = sorted(models.table.select("n_points", "inertia").collect())
    for (n_points, inertia), group_name in zip(
        inertias, ["tiny", "null", "hot"], strict=True
    ):
        group_pdf = labelled_pdf[labelled_pdf.g == group_name]
        assert (n_points, inertia) == (
            len(group_pdf),
            pytest.approx(group_pdf.d.sum(), rel=1e-9),
        )
        assert group_pdf.d.sum() <= 1.002 * compute_best_inertia(
            group_pdf[["x", "y"]].to_numpy(), 4
        )
    assert (
        models.transform(df.withColumn("g", F.lit("unseen")))
        .where("cluster_id IS NOT NULL")
        .isEmpty()
    )


def test_job_count_is_independent_of_group_count_and_centres_are_not_collected(
    spark, monkeypatch
):
    def fit(n_groups):
        df = planted(spark, 6 * n_groups, 2).selectExpr(
            "planted", "id DIV 6 AS g", "x + 7 * g AS x"
        )
        results.append(
            (
                df,
                GroupModels.fit(
                    df, ["x"], 2, ["g"], effort=SearchConfig(tries=2, swaps=0)
                ),
            )
        )

    results, job_counts = [], []
    assert (
        measure_max_fetched_rows(
            monkeypatch,
            lambda: job_counts.append(count_spark_jobs(spark, partial(fit, 50_000))),
        )
        <= 1
    )
    assert job_counts[0] == count_spark_jobs(spark, partial(fit, 50))
    df, models = results[0]
    assert models.transform(df).where("cluster_id = planted").count() == 300_000


@pytest.mark.parametrize("n_cells", [2**14, 30])
def test_elbow_method_selects_k_per_group(spark, n_cells):
    df = spark.range(6000).selectExpr(
        "CASE WHEN id < 3000 THEN 'hot' WHEN id < 5000 THEN 'a \"b\"' WHEN id < 5003 THEN 'tiny' END AS `the.group`",
        "DATE '2017-03-01' AS day",
        "int(id % CASE `the.group` WHEN 'hot' THEN 4 WHEN 'a \"b\"' THEN 2 ELSE 3 END) AS planted",
        "30 * planted + hash(id) / 2e9 AS x",
        "IF(id = 0, double('NaN'), 40 * (planted % 2) + hash(-id) / 2e9) AS y",
    )
    config = SearchConfig(tries=3, cells=n_cells, tolerance=0.01)
    elbows = GroupElbows.fit(
        df, ["x", "y"], [6, *range(1, 7)], ["the.group", "day"], effort=config
    )
    curves = elbows.curves().collect()
    pdf = df.toPandas().dropna(subset="y").fillna("null")
    assert len(curves) == 4 * 6 and {str(row.day) for row in curves} == {"2017-03-01"}
    chosen = {
        row["the.group"]: (row.k, row.n_points) for row in curves if row.is_chosen
    }
    assert chosen == {
        "hot": (4, 2999),
        'a "b"': (2, 2000),
        "tiny": (3, 3),
        None: (3, 997),
    }
    for model in elbows.table.collect():
        group_pdf = pdf[
            pdf["the.group"] == json.loads(model.group).get("the.group", "null")
        ]
        squared_distances = find_nearest_centres(
            group_pdf[["x", "y"]].to_numpy(), np.array(model.centres)
        )[1]
        assert model.inertia == pytest.approx(squared_distances.sum(), rel=1e-9)
    assert elbows.chosen().transform(df).where("cluster_id = planted").count() == 5999


def test_group_elbow_search_adds_at_most_one_job_over_single_k_fit(spark, monkeypatch):
    df = planted(spark, 2400, 2).selectExpr("id DIV 8 AS g", "x")
    config = SearchConfig(tries=2, swaps=0)
    job_counts = []
    fit_curves = partial(GroupElbows.fit, df, ["x"], range(1, 7), ["g"], effort=config)
    assert (
        measure_max_fetched_rows(
            monkeypatch, lambda: job_counts.append(count_spark_jobs(spark, fit_curves))
        )
        <= 1
    )
    assert job_counts[0] <= 1 + count_spark_jobs(
        spark, partial(GroupModels.fit, df, ["x"], 2, ["g"], effort=config)
    )


def test_with_elbow_flag_matches_find_elbow(spark):
    rng = np.random.default_rng(3)
    k_values = [2, 3, 4, 6, 9]
    curves = [
        *np.sort(rng.lognormal(size=(60, 5)))[:, ::-1].tolist(),
        [9, 4, 0, 0, 0],
        [0] * 5,
        [7] * 5,
    ]
    curves += [
        [scale * (100 - k * k) for k in k_values] for scale in rng.random(20).tolist()
    ]
    rows = [
        (group_id, k, float(inertia))
        for group_id, curve in enumerate(curves)
        for k, inertia in zip(k_values, curve)
    ]
    flagged_df = with_elbow_flag(
        create_local_df(spark, [*rows, (None, 5, 1.0)], "g int, k int, inertia double"),
        ["g"],
    )
    expected = [find_elbow(dict(zip(k_values, curve))) for curve in curves]
    assert [row.k for row in flagged_df.where("is_chosen").orderBy("g").collect()] == [
        5,
        *expected,
    ]
    assert expected[60:] == [4, *[2] * 22]
