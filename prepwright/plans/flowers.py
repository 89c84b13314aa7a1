"""K-means clustering of flower specimens and comparison of the clusters with the species labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.missing import nan_to_null
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.kmeans import clusters_by_label, fit_kmeans
from prepwright.operators.sampling import SEED, with_split
from prepwright.plans.model_sets import ModelSpec, elbow_curves, with_model_clusters
from prepwright.sources.catalog import FLOWERS, Source, load

TWO_FEATURE_MODEL = ModelSpec(("sepal_length", "petal_width"), k=3)
THREE_FEATURE_MODEL = ModelSpec(("sepal_length", "petal_width", "sepal_width"), k=3)


def flower_clusters(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Cluster the specimens into three groups with both the two-feature and three-feature models."""
    return with_model_clusters(
        nan_to_null(load(spark, source, FLOWERS)),
        [TWO_FEATURE_MODEL, THREE_FEATURE_MODEL],
        seed,
    )


def flower_elbow(spark: SparkSession, source: Source, *, seed: int = SEED) -> DataFrame:
    """Compute the elbow curves for the two-feature and three-feature models."""
    return elbow_curves(
        load(spark, source, FLOWERS), [TWO_FEATURE_MODEL, THREE_FEATURE_MODEL], seed
    )


def clusters_vs_species(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Compute specimen counts and feature means by species and cluster for the two-feature model."""
    flowers = load(spark, source, FLOWERS)
    return clusters_by_label(
        flowers, fit_kmeans(flowers, *TWO_FEATURE_MODEL, seed), "species"
    )


def flower_scatter_points(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Count specimens by species at each point of the two-feature scatter plot and assign each point a cluster."""
    flowers = drop_missing_rows(
        load(spark, source, FLOWERS), TWO_FEATURE_MODEL.features
    )
    points = flowers.groupBy(*TWO_FEATURE_MODEL.features, "species").agg(
        F.expr("count(*) AS n_specimens")
    )
    return fit_kmeans(flowers, *TWO_FEATURE_MODEL, seed).transform(points)


def stratified_split(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Split the specimens into training, validation and test sets, stratified by species."""
    specimens = select_columns(load(spark, source, FLOWERS), ["specimen_id", "species"])
    return with_split(specimens, ["specimen_id"], stratify_by=["species"], seed=seed)


JOBS = (
    flower_clusters,
    flower_elbow,
    clusters_vs_species,
    flower_scatter_points,
    stratified_split,
)
