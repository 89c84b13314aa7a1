"""Tests for the clustering jobs, checked against a NumPy implementation of Lloyd's algorithm with many restarts."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepwright.operators.kmeans import find_elbow
from prepwright.plans import (
    csv_exchange,
    customers,
    flowers,
    property_clusters,
    segments,
)
from prepwright.plans.segments_sql import SEGMENT_FEATURES
from prepwright.sources.catalog import CUSTOMERS, FLOWERS, PREDICTIONS, PROPERTIES, load
from prepwright.sources.csv_files import write_csv
from prepwright.sources.stored import read_table
from tests.brute_force import (
    assert_good_clusters,
    compute_best_inertia,
    get_complete_points,
    lloyd,
    find_nearest_centres,
    read,
)
from tests.comparing import assert_same_table, run_sql

MEASURE_FEATURES = ["age", "annual_income", "spending_score"]
DEMOGRAPHIC_FEATURES = ["gender_code", "age", "annual_income"]
BINNED_FEATURES = ["under_40", "income_bins", "spending_score"]
TWO_FLOWER_FEATURES = ["sepal_length", "petal_width"]
THREE_FLOWER_FEATURES = [*TWO_FLOWER_FEATURES, "sepal_width"]


def get_centres(clusters, features):
    return clusters.sort_values("cluster_id")[
        [f"centre_{name}" for name in features]
    ].to_numpy(dtype=float)


def assert_metrics_match_centres(clusters, points, features, inertia_col="inertia"):
    labels, squared_distances = find_nearest_centres(
        points, get_centres(clusters, features)
    )
    sorted_clusters = clusters.sort_values("cluster_id")
    assert (
        sorted_clusters.n_points.tolist()
        == np.bincount(labels, minlength=len(clusters)).tolist()
    )
    assert sorted_clusters[inertia_col].tolist() == pytest.approx(
        np.bincount(labels, squared_distances, len(clusters)).tolist()
    )


def assert_valid_elbow_curves(curves, pdf, feature_sets):
    assert sorted(zip(curves.model_no, curves.k)) == [
        (model, k) for model in (1, 2) for k in range(2, 12)
    ]
    for row in curves.itertuples():
        points = get_complete_points(pdf, feature_sets[row.model_no - 1])
        best_inertia = compute_best_inertia(points, row.k, restarts=8)
        assert row.n_points == len(points)
        assert 0.75 * best_inertia <= row.inertia <= 1.1 * best_inertia


def min_max_scaled(values, fit_data):
    return (values - fit_data.min()) / (fit_data.max() - fit_data.min()).replace(0, 1)


def test_customer_segments(spark, any_source):
    result = segments.customer_segments(spark, any_source)
    assert_same_table(
        result.drop("model1_cluster", "model2_cluster"),
        run_sql(SEGMENT_FEATURES, any_source),
    )
    assert_good_clusters(result.toPandas(), DEMOGRAPHIC_FEATURES, "model1_cluster", 4)
    assert_good_clusters(result.toPandas(), BINNED_FEATURES, "model2_cluster", 3)


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_segments_are_deterministic_and_match_scatter_counts(spark, request, tables):
    source = request.getfixturevalue(tables)
    labelled_df = segments.customer_segments(spark, source)
    assert_same_table(labelled_df, segments.customer_segments(spark, source))
    assert_good_clusters(
        labelled_df.toPandas(), DEMOGRAPHIC_FEATURES, "model1_cluster", 4
    )
    counts_sql = """SELECT annual_income, spending_score, model2_cluster AS cluster_id, count(*) AS n_customers
        FROM labelled WHERE cluster_id IS NOT NULL GROUP BY ALL"""
    points_df = segments.segment_scatter_points(spark, source)
    assert_same_table(points_df, run_sql(counts_sql, labelled=labelled_df.toArrow()))


def test_flower_clusters(spark, any_source):
    result = flowers.flower_clusters(spark, any_source).toPandas()
    assert sorted(result.specimen_id) == sorted(read(any_source, FLOWERS).specimen_id)
    assert_good_clusters(result, TWO_FLOWER_FEATURES, "model1_cluster", 3)
    assert_good_clusters(result, THREE_FLOWER_FEATURES, "model2_cluster", 3)


def test_flower_scatter_counts_match_clustered_specimens(spark, any_source):
    counts_sql = """SELECT sepal_length, petal_width, species, count(*) AS n_specimens, model1_cluster AS cluster_id
        FROM labelled WHERE cluster_id IS NOT NULL GROUP BY ALL"""
    labelled = flowers.flower_clusters(spark, any_source).toArrow()
    assert_same_table(
        flowers.flower_scatter_points(spark, any_source),
        run_sql(counts_sql, labelled=labelled),
    )


def test_customer_csv_study_rejects_malformed_lines(spark, sample, tmp_path):
    write_csv(load(spark, sample, CUSTOMERS), f"{tmp_path}/files")
    # These synthetic lines are intentionally malformed.
    (tmp_path / "files" / "bad.csv").write_text(
        "header\n1,Male,900.5,900,900\n2,Male\n"
    )
    result = csv_exchange.customer_csv_study(
        spark, f"{tmp_path}/files", output=str(tmp_path)
    )
    assert_same_table(result, segments.customer_segments(spark, sample))
    assert read_table(spark, f"{tmp_path}/rejected_customers").count() == 2
    summary_df = customers.customer_summary(spark, sample)
    assert_same_table(
        read_table(spark, f"{tmp_path}/summary/columns").select(summary_df.columns),
        summary_df,
    )


def test_customer_elbow(spark, any_source):
    pdf = run_sql(SEGMENT_FEATURES, any_source).to_pandas()
    assert_valid_elbow_curves(
        segments.customer_elbow(spark, any_source).toPandas(),
        pdf,
        [DEMOGRAPHIC_FEATURES, BINNED_FEATURES],
    )


def test_flower_elbow(spark, any_source):
    assert_valid_elbow_curves(
        flowers.flower_elbow(spark, any_source).toPandas(),
        read(any_source, FLOWERS),
        [TWO_FLOWER_FEATURES, THREE_FLOWER_FEATURES],
    )


def test_clusters_vs_species(spark, any_source):
    result = flowers.clusters_vs_species(spark, any_source).toPandas()
    fit_data = read(any_source, FLOWERS).dropna(subset=TWO_FLOWER_FEATURES)
    species = sorted(set(fit_data.species.dropna()))
    assert sorted(zip(result.species, result.cluster_id)) == [
        (name, j) for name in species for j in range(3)
    ]
    if fit_data.empty:
        return
    centres = get_centres(result.drop_duplicates("cluster_id"), TWO_FLOWER_FEATURES)
    labels, squared_distances = find_nearest_centres(
        get_complete_points(fit_data, TWO_FLOWER_FEATURES), centres
    )
    assert centres.tolist() == sorted(centres.tolist())
    assert squared_distances.sum() <= 1.05 * compute_best_inertia(
        get_complete_points(fit_data, TWO_FLOWER_FEATURES), 3
    )
    for row in result.itertuples():
        members = fit_data[
            (labels == row.cluster_id) & (fit_data.species == row.species)
        ]
        assert (row.n_rows, row.species_total) == (
            len(members),
            (fit_data.species == row.species).sum(),
        )
        assert [row.mean_sepal_length, row.mean_petal_width] == pytest.approx(
            members[TWO_FLOWER_FEATURES].mean().tolist(), nan_ok=True
        )


def test_refit_from_stored_centres_matches_lloyds_algorithm(spark, any_source):
    result = segments.kmeans_from_given_start(spark, any_source).toPandas()
    points = get_complete_points(read(any_source, CUSTOMERS), MEASURE_FEATURES)
    initial_centres = np.array(
        [[25, 30, 80], [35, 90, 80], [45, 90, 20], [55, 40, 40]], dtype=float
    )
    np.testing.assert_allclose(
        get_centres(result, MEASURE_FEATURES),
        lloyd(points, initial_centres),
        rtol=1e-13,
    )
    assert_metrics_match_centres(result, points, MEASURE_FEATURES)


def test_restarts_flag_first_run_with_lowest_inertia(spark, any_source):
    result = segments.kmeans_restarts(spark, any_source).toPandas()
    points = get_complete_points(
        run_sql(SEGMENT_FEATURES, any_source).to_pandas(), DEMOGRAPHIC_FEATURES
    )
    assert len(result) == (20 if len(points) else 0)
    for _, run in result.groupby("run_no"):
        labels, squared_distances = find_nearest_centres(
            points, get_centres(run, DEMOGRAPHIC_FEATURES)
        )
        assert (
            run.sort_values("cluster_id").n_points.tolist()
            == np.bincount(labels, minlength=4).tolist()
        )
        assert run.run_inertia.tolist() == pytest.approx(
            [squared_distances.sum()] * 4, rel=1e-10
        )
        assert set(run.total_points) == {len(points)}
    if len(points):
        inertia, best_run_no = min(zip(result.run_inertia, result.run_no))
        assert (result.is_best == (result.run_no == best_run_no)).all()
        assert inertia <= 1.05 * compute_best_inertia(points, 4)


def test_scaling_effect_on_clusters(spark, any_source, tmp_path):
    result = segments.scaling_effect_on_clusters(
        spark, any_source, output=str(tmp_path)
    ).toPandas()
    pdf = read(any_source, CUSTOMERS).merge(
        result, on="customer_id", validate="1:1", how="left"
    )
    complete_rows = pdf[MEASURE_FEATURES].dropna()
    scaled_cols = [f"{name}_scaled" for name in MEASURE_FEATURES]
    expected = min_max_scaled(complete_rows, complete_rows).reindex(pdf.index)
    np.testing.assert_allclose(
        pdf[scaled_cols].to_numpy(dtype=float), expected.to_numpy(dtype=float)
    )
    assert_good_clusters(pdf, MEASURE_FEATURES, "raw_cluster", 4)
    assert_good_clusters(pdf, scaled_cols, "scaled_cluster", 4)
    overlap = {
        (raw_cluster, scaled_cluster): n
        for raw_cluster, scaled_cluster, n in read_table(
            spark, f"{tmp_path}/cluster_overlap"
        ).collect()
    }
    assert overlap == pdf.groupby(["raw_cluster", "scaled_cluster"]).size().to_dict()


def test_holdout_scoring_is_fitted_on_train_split(spark, any_source):
    result = segments.holdout_segment_scoring(spark, any_source)
    wrangled_df = customers.customer_wrangle(spark, any_source, summary=False)
    assert_same_table(
        result.select("customer_id", "split"),
        wrangled_df.select("customer_id", "split"),
    )
    pdf = read(any_source, CUSTOMERS).merge(result.toPandas(), on="customer_id")
    pdf[MEASURE_FEATURES] = min_max_scaled(
        pdf[MEASURE_FEATURES], pdf[pdf.split == "train"][MEASURE_FEATURES]
    )
    train_points = get_complete_points(pdf[pdf.split == "train"], MEASURE_FEATURES)
    assert (
        pdf.is_scored
        == (pdf[MEASURE_FEATURES].notna().all(axis=1) & (len(train_points) > 0))
    ).all()
    scored = pdf[pdf.is_scored.astype(bool)]
    if scored.empty:
        return
    centres = scored[[f"centre_{name}" for name in MEASURE_FEATURES]].to_numpy()
    points = get_complete_points(scored, MEASURE_FEATURES)
    np.testing.assert_allclose(
        scored.squared_distance, np.square(points - centres).sum(axis=1)
    )
    np.testing.assert_allclose(
        scored.squared_distance,
        find_nearest_centres(points, np.unique(centres, axis=0))[1],
    )
    assert scored[
        scored.split == "train"
    ].squared_distance.sum() <= 1.05 * compute_best_inertia(train_points, 4)


def test_holdout_rows_do_not_affect_scaling_or_centres(spark, sample, tmp_path):
    train_df = segments.holdout_segment_scoring(spark, sample).where("split = 'train'")
    joined_df = load(spark, sample, CUSTOMERS).join(
        train_df.select("customer_id", "split"), "customer_id", "left"
    )
    perturbed_df = joined_df.withColumn(
        "age", F.expr("IF(split IS NULL, age + 500, age)")
    ).drop("split")
    perturbed_df.write.parquet(f"{tmp_path}/{CUSTOMERS}.parquet")
    assert_same_table(
        segments.holdout_segment_scoring(spark, str(tmp_path)).where("split = 'train'"),
        train_df,
    )


def test_location_clusters(spark, any_source):
    result = (
        property_clusters.location_clusters(spark, any_source)
        .toPandas()
        .sort_values("cluster_id")
    )
    location_cols = ["latitude", "longitude"]
    geolocated = read(any_source, PROPERTIES).dropna(subset=location_cols)
    points = get_complete_points(geolocated, location_cols)
    assert result.total_points.tolist() == ([len(points)] * 4 if len(points) else [])
    if geolocated.empty:
        return
    assert_metrics_match_centres(result, points, location_cols)
    assert result.inertia.sum() <= 1.05 * compute_best_inertia(points, 4)
    labelled = geolocated.assign(
        cluster=find_nearest_centres(points, get_centres(result, location_cols))[0]
    )
    pairs = labelled.merge(
        read(any_source, PREDICTIONS).dropna(subset=["parcelid", "logerror"]),
        on="parcelid",
    )
    for row in result.itertuples():
        errors = pairs[pairs.cluster == row.cluster_id].logerror
        expected = [len(errors), errors.mean(), errors.abs().mean()]
        assert [row.n_pairs, row.mean_error, row.mean_absolute_error] == pytest.approx(
            expected, nan_ok=True
        )


@pytest.mark.parametrize("tables", ["larger_sample", "awkward", "degenerate", "empty"])
def test_home_clusters_per_county(spark, request, tables):
    source = request.getfixturevalue(tables)
    raw_cols = list(property_clusters.HOME_FEATURES)
    scaled_cols = list(property_clusters.HOME_FEATURES.values())
    result = property_clusters.home_clusters_per_county(spark, source).toPandas()
    homes = read(source, PROPERTIES).dropna(subset=["fips", *raw_cols])
    assert sorted(zip(result.id, result.fips)) == sorted(zip(homes.id, homes.fips))
    for _, county_homes in homes.merge(result.drop(columns="fips"), on="id").groupby(
        "fips"
    ):
        np.testing.assert_allclose(
            county_homes[scaled_cols],
            min_max_scaled(county_homes[raw_cols], county_homes[raw_cols]),
        )
        assert_good_clusters(county_homes, scaled_cols, "cluster_id", 3)


def test_home_cluster_profiles_match_stored_centres_per_zip(
    spark, any_source, tmp_path
):
    raw_cols = list(property_clusters.HOME_FEATURES)
    profiles = property_clusters.home_kinds_by_zip(
        spark, any_source, output=str(tmp_path)
    ).toPandas()
    models = read_table(spark, f"{tmp_path}/zip_home_models").collect()
    centres = {
        json.loads(row.group)["regionidzip"]: np.array(row.centres) for row in models
    }
    homes = (
        run_sql(f"FROM {PROPERTIES} WHERE regionidzip IS NOT NULL", any_source)
        .to_pandas()
        .dropna(subset=raw_cols)
    )
    assert set(centres) == set(profiles.regionidzip) == set(homes.regionidzip)
    for zip_id, zip_homes in homes.groupby("regionidzip"):
        points = min_max_scaled(zip_homes[raw_cols], homes[raw_cols]).to_numpy()
        labels, squared_distances = find_nearest_centres(points, centres[zip_id])
        actual = profiles[profiles.regionidzip == zip_id].sort_values("cluster_id")
        assert actual.n_homes.tolist() == zip_homes.groupby(labels).size().tolist()
        np.testing.assert_allclose(
            actual.filter(like="mean_"), zip_homes.groupby(labels)[raw_cols].mean()
        )
        assert actual.inertia.sum() == pytest.approx(squared_distances.sum())
        assert (
            squared_distances.sum()
            <= 1.01 * compute_best_inertia(points, 3, restarts=5) + 1e-20
        )


def test_zip_elbow_curves_are_near_optimal_and_chosen_models_are_stored(
    spark, any_source, tmp_path
):
    raw_cols = list(property_clusters.HOME_FEATURES)
    curves = property_clusters.home_elbows_by_zip(
        spark, any_source, output=str(tmp_path)
    ).toPandas()
    models = read_table(spark, f"{tmp_path}/zip_elbow_models").collect()
    centres = {
        json.loads(row.group)["regionidzip"]: np.array(row.centres) for row in models
    }
    homes = (
        run_sql(f"FROM {PROPERTIES} WHERE regionidzip IS NOT NULL", any_source)
        .to_pandas()
        .dropna(subset=raw_cols)
    )
    assert set(centres) == set(curves.regionidzip) == set(homes.regionidzip)
    largest_zips = homes.regionidzip.value_counts().index[:5]
    for zip_id, zip_homes in homes.groupby("regionidzip"):
        points = min_max_scaled(zip_homes[raw_cols], homes[raw_cols]).to_numpy()
        curve = curves[curves.regionidzip == zip_id].set_index("k").sort_index()
        assert curve.index.tolist() == list(range(2, 12)) and set(curve.n_points) == {
            len(points)
        }
        assert (
            curve.index[curve.is_chosen].tolist()
            == [find_elbow(curve.inertia.to_dict())]
            == [len(centres[zip_id])]
        )
        assert curve.inertia[len(centres[zip_id])] == pytest.approx(
            find_nearest_centres(points, centres[zip_id])[1].sum()
        )
        if zip_id in largest_zips:
            assert (
                curve.inertia
                <= [
                    1.03 * compute_best_inertia(points, k, restarts=5) + 1e-20
                    for k in curve.index
                ]
            ).all()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_chosen_k_is_at_elbow_and_stored_model_is_reusable(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    result = segments.choose_cluster_count(
        spark, source, output=str(tmp_path)
    ).toPandas()
    curve = result.drop_duplicates("k").set_index("k").inertia.sort_index()
    chosen = result[result.is_chosen]
    assert curve.index.tolist() == list(range(2, 12))
    assert (
        set(chosen.k)
        == {len(chosen)}
        == {(np.geomspace(curve[2], curve[11], 10) / curve).idxmax()}
    )
    points = get_complete_points(read(source, CUSTOMERS), MEASURE_FEATURES)
    assert_metrics_match_centres(chosen, points, MEASURE_FEATURES, "cluster_inertia")
    stored_model_metrics = segments.stored_centre_inertia(
        spark, source, centres=f"{tmp_path}/segment_centres"
    ).toPandas()
    assert stored_model_metrics.total_inertia.tolist() == pytest.approx(
        [curve[len(chosen)]] * len(chosen)
    )


def test_choose_cluster_count_returns_flat_curve_for_empty_input(spark, empty):
    result = segments.choose_cluster_count(spark, empty).collect()
    assert sorted((row.k, row.inertia, row.is_chosen) for row in result) == [
        (k, 0, k == 2) for k in range(2, 12)
    ]
