"""Customer segmentation: fit k-means models, select k, and score customers with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.labels import bin_values, recode
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.features import MinMaxScaling
from prepwright.operators.joins import SideTable
from prepwright.operators.kmeans import (
    SearchConfig,
    KMeansModel,
    Points,
    elbow_curve,
    find_elbow,
    fit_kmeans,
    silhouettes,
)
from prepwright.operators.sampling import SEED, separate_splits, with_split
from prepwright.plans.customers import KEY, MEASURES, load_cached_customers
from prepwright.plans.model_sets import (
    ELBOW_K_VALUES,
    ModelSpec,
    elbow_curves,
    with_model_clusters,
)
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import CUSTOMERS, Source, load
from prepwright.sources.stored import read_table, store, write_tables_in_parallel

# Gender codes, and the edges and labels of the age and income bins.
GENDER_CODES = {"Female": 1, "Male": 0}
AGE_EDGES, AGE_LABELS = (0, 40, 80), (1, 0)
INCOME_EDGES = (0, 20, 40, 137)
INCOME_LABELS = (1, 2, 3)

DEMOGRAPHIC_MODEL = ModelSpec(("gender_code", "age", "annual_income"), k=4)
BINNED_MODEL = ModelSpec(("under_40", "income_bins", "spending_score"), k=3)

# Cluster centres of the current segments, as (age, annual_income, spending_score).
DEFAULT_SEGMENT_MODEL = KMeansModel.of(
    MEASURES, [(25, 30, 80), (35, 90, 80), (45, 90, 20), (55, 40, 40)]
)

CENTRE_COLUMNS = tuple(f"centre_{name}" for name in MEASURES)
MODEL_WINDOW = "OVER (PARTITION BY model_no)"


def with_segment_features(customers: DataFrame) -> DataFrame:
    """Add the gender code and the age and income bins. Unmapped or out-of-range values become null."""
    return customers.withColumns(
        {
            "gender_code": recode("gender", GENDER_CODES),
            "under_40": bin_values("age", AGE_EDGES, AGE_LABELS),
            "income_bins": bin_values("annual_income", INCOME_EDGES, INCOME_LABELS),
        }
    )


def with_segment_clusters(customers: DataFrame, seed: int) -> DataFrame:
    """Add the segment features, fit both models on them, and add each model's cluster assignment."""
    return with_model_clusters(
        with_segment_features(customers), [DEMOGRAPHIC_MODEL, BINNED_MODEL], seed
    )


def load_segment_model(spark: SparkSession, centres: str | None) -> KMeansModel:
    """Load the model saved at ``centres`` (e.g. by ``choose_cluster_count``), or return the default if None."""
    return (
        DEFAULT_SEGMENT_MODEL
        if centres is None
        else KMeansModel.from_table(read_table(spark, centres))
    )


def assign_clusters(customers: DataFrame, model: KMeansModel) -> DataFrame:
    """Return ``(customer_id, cluster_id, squared_distance)`` for a batch or streaming DataFrame of customers."""
    return model.transform(customers, distance="squared_distance").selectExpr(
        *KEY, "cluster_id", "squared_distance"
    )


def customer_segment_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers with the gender code and the age and income bins used for segmentation."""
    return with_segment_features(load(spark, source, CUSTOMERS))


def customer_segments(
    spark: SparkSession, source: Source, *, seed: int = SEED, cache: str | None = None
) -> DataFrame:
    """Segment the customers twice: by gender, age and income, and by age bin, income bin and spending."""
    return with_segment_clusters(load_cached_customers(spark, source, cache), seed)


def customer_scatter_points(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per point in scatter plots of spending vs. age (shaded by income) and income (shaded by age)."""
    stack_expr = "stack(2, 'age', age, annual_income, 'annual_income', annual_income, age) AS (x_column, x_value, shade)"
    points = drop_missing_rows(load(spark, source, CUSTOMERS), MEASURES).selectExpr(
        stack_expr, "spending_score"
    )
    agg_exprs = F.expr("count(*) AS n_customers"), F.expr("avg(shade) AS mean_shade")
    return points.groupBy("x_column", "x_value", "spending_score").agg(*agg_exprs)


def segment_scatter_points(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Count customers per point in the scatter plot of spending vs. income, by ``BINNED_MODEL`` cluster."""
    customers = with_segment_features(load(spark, source, CUSTOMERS))
    labelled = fit_kmeans(customers, *BINNED_MODEL, seed).transform(
        drop_missing_rows(customers, BINNED_MODEL.features)
    )
    return labelled.groupBy("annual_income", "spending_score", "cluster_id").agg(
        F.expr("count(*) AS n_customers")
    )


def customer_elbow(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Return the elbow curves of both customer feature sets."""
    return elbow_curves(
        with_segment_features(load(spark, source, CUSTOMERS)),
        [DEMOGRAPHIC_MODEL, BINNED_MODEL],
        seed,
    )


def choose_cluster_count(
    spark: SparkSession, source: Source, *, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Select k with the elbow method, save the curve and the selected model, and return both.

    The result has one row per k, except for the selected k, which has one row per segment with its centre.
    """
    points = Points.of(load(spark, source, CUSTOMERS), MEASURES)
    models = dict(zip(ELBOW_K_VALUES, points.fit(ELBOW_K_VALUES, seed)))
    curve = elbow_curve(spark, models)
    k = find_elbow({n_clusters: model.inertia for n_clusters, model in models.items()})
    tables = {
        "elbow_curve": curve.selectExpr(
            "k", "n_points AS total_points", "inertia", f"k = {k} AS is_chosen"
        ),
        "segment_centres": points.measure([models[k]]).selectExpr(
            f"{k} AS k",
            "cluster_id",
            *CENTRE_COLUMNS,
            "n_points",
            "inertia AS cluster_inertia",
        ),
    }
    curve, segments = write_tables_in_parallel(spark, tables, output).values()
    return SideTable.counted(segments, k).attach_to(curve, ["k"])


def kmeans_restarts(
    spark: SparkSession, source: Source, *, runs: int = 5, seed: int = SEED
) -> DataFrame:
    """Fit ``DEMOGRAPHIC_MODEL`` from several random initialisations, and flag the run with the lowest inertia."""
    points = Points.of(
        with_segment_features(load(spark, source, CUSTOMERS)),
        DEMOGRAPHIC_MODEL.features,
    )
    models = points.fit(
        [DEMOGRAPHIC_MODEL.k] * runs, seed, SearchConfig(tries=1, swaps=0)
    )
    # Round to 12 significant digits so that runs with identical clusters tie regardless of summation order.
    inertia_expr = (
        f"double(format_string('%.11e', sum(inertia) {MODEL_WINDOW})) AS run_inertia"
    )
    centre_columns = (f"centre_{name}" for name in DEMOGRAPHIC_MODEL.features)
    count_exprs = "n_points", f"sum(n_points) {MODEL_WINDOW} AS total_points"
    cluster_stats = points.measure(models).selectExpr(
        "model_no + 1 AS run_no",
        "cluster_id",
        *centre_columns,
        *count_exprs,
        inertia_expr,
    )
    clusters = SideTable.of(cluster_stats).rows
    _, best_run_no = min(
        ((row.run_inertia, row.run_no) for row in clusters.collect()), default=(0, 0)
    )
    return clusters.selectExpr("*", f"run_no = {best_run_no} AS is_best")


def kmeans_from_given_start(
    spark: SparkSession, source: Source, *, centres: str | None = None
) -> DataFrame:
    """Warm-start k-means from the saved centres, so that cluster ids stay stable."""
    points = Points.of(load(spark, source, CUSTOMERS), MEASURES)
    refitted_model = points.refit(load_segment_model(spark, centres))
    return points.measure([refitted_model]).selectExpr(
        "cluster_id", *CENTRE_COLUMNS, "n_points", "inertia"
    )


def assign_stored_centres(
    spark: SparkSession, source: Source, *, centres: str | None = None
) -> DataFrame:
    """Assign every customer to the nearest saved cluster centre."""
    return assign_clusters(
        load(spark, source, CUSTOMERS), load_segment_model(spark, centres)
    )


def stored_centre_inertia(
    spark: SparkSession, source: Source, *, centres: str | None = None
) -> DataFrame:
    """Compute the customer count, feature means and inertia of each saved segment, plus the total inertia."""
    segments = Points.scan(load(spark, source, CUSTOMERS), MEASURES).measure(
        [load_segment_model(spark, centres)]
    )
    mean_columns = (f"mean_{name}" for name in MEASURES)
    total_inertia_expr = f"sum(inertia) {MODEL_WINDOW} AS total_inertia"
    return segments.selectExpr(
        "cluster_id", "n_points", *mean_columns, "inertia", total_inertia_expr
    )


def segment_silhouette(
    spark: SparkSession, source: Source, *, centres: str | None = None
) -> DataFrame:
    """Compute silhouette scores to measure how well the saved segments are separated."""
    return silhouettes(
        Points.scan(load(spark, source, CUSTOMERS), MEASURES),
        load_segment_model(spark, centres),
    )


def scaling_effect_on_clusters(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 4,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster the customers with and without min-max scaling, and write a contingency table of the assignments."""
    customers = load(spark, source, CUSTOMERS)
    scaling = MinMaxScaling.fit(drop_missing_rows(customers, MEASURES), MEASURES)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)
    features_df = scaling.transform(
        customers.selectExpr(
            *KEY, *(f"IF({is_complete}, {m}, NULL) AS {m}" for m in MEASURES)
        )
    )
    raw_model, scaled_model = run_in_parallel(
        spark,
        lambda: fit_kmeans(features_df, MEASURES, k, seed),
        lambda: fit_kmeans(features_df, scaling.outputs, k, seed),
    )
    labelled = scaled_model.transform(
        raw_model.transform(features_df, "raw_cluster"), "scaled_cluster"
    ).drop(*MEASURES)
    overlap = labelled.groupBy("raw_cluster", "scaled_cluster").agg(
        F.expr("count(raw_cluster) AS n_customers")
    )
    store(overlap.filter("n_customers > 0"), output, "cluster_overlap")
    return labelled


def holdout_segment_scoring(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 4,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit the scaler and k-means model on the training split, save both, and score all splits with the saved copies."""
    customers = with_split(
        select_columns(load(spark, source, CUSTOMERS), [*KEY, *MEASURES]),
        KEY,
        seed=seed,
    )
    train, _, _ = separate_splits(customers)
    scaling = MinMaxScaling.fit(train, MEASURES)
    model = fit_kmeans(scaling.transform(train), scaling.outputs, k, seed)
    tables = {
        "segment_scaling": scaling.to_table(spark),
        "scaled_segment_centres": model.to_table(spark),
    }
    stored_scaling, stored_centres = write_tables_in_parallel(
        spark, tables, output
    ).values()
    return score_customers(
        customers,
        MinMaxScaling.from_table(stored_scaling),
        KMeansModel.from_table(stored_centres),
    )


def score_customers(
    customers: DataFrame, scaling: MinMaxScaling, model: KMeansModel
) -> DataFrame:
    """Replace the measure columns with the nearest cluster's id, its scaled centre and the squared distance to it."""
    scored = model.transform(scaling.transform(customers), distance="squared_distance")
    return scored.withColumn(
        "centre", F.get(model.centres_column(), "cluster_id")
    ).selectExpr(
        *(name for name in customers.columns if name not in scaling.ranges),
        "cluster_id IS NOT NULL AS is_scored",
        "cluster_id",
        *(f"centre[{i}] AS centre_{name}" for i, name in enumerate(scaling.ranges)),
        "squared_distance",
    )


JOBS = (
    customer_segment_features,
    customer_segments,
    customer_scatter_points,
    segment_scatter_points,
    customer_elbow,
    choose_cluster_count,
    kmeans_restarts,
    kmeans_from_given_start,
    assign_stored_centres,
    stored_centre_inertia,
    segment_silhouette,
    scaling_effect_on_clusters,
    holdout_segment_scoring,
)
