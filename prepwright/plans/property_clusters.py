"""Cluster properties by location, and by home features within each county or ZIP code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepwright.functions.sql_text import parse_expressions
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.features import MinMaxScaling, scale_within_groups
from prepwright.operators.group_kmeans import (
    GroupElbows,
    GroupModels,
    cluster_within_groups,
)
from prepwright.operators.joins import SideTable
from prepwright.operators.kmeans import Points
from prepwright.operators.sampling import SEED
from prepwright.plans.extract import join_with_listings
from prepwright.plans.model_sets import ELBOW_K_VALUES
from prepwright.sources.catalog import (
    PREDICTIONS,
    PROPERTIES,
    Source,
    load,
    load_tables,
)
from prepwright.sources.stored import write_tables_in_parallel

LOCATION_COLUMNS = ("latitude", "longitude")
HOME_FEATURES = {
    "calculatedfinishedsquarefeet": "area_scaled",
    "yearbuilt": "year_scaled",
    "taxvaluedollarcnt": "value_scaled",
}


def location_clusters(
    spark: SparkSession, source: Source, *, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster properties by location, and compare the prediction error across clusters."""
    properties, predictions = load_tables(spark, source, PROPERTIES, PREDICTIONS)
    points = Points.of(properties, LOCATION_COLUMNS)
    [model] = points.fit([k], seed)
    clustered = model.transform(
        drop_missing_rows(
            select_columns(properties, ["parcelid", *LOCATION_COLUMNS]),
            LOCATION_COLUMNS,
        )
    )
    agg_exprs = (
        "count(logerror) AS n_pairs",
        "avg(logerror) AS mean_error",
        "avg(abs(logerror)) AS mean_absolute_error",
    )
    errors = join_with_listings(predictions, clustered, ["cluster_id", "logerror"])
    errors = SideTable.counted(
        errors.groupBy("cluster_id").agg(*parse_expressions(*agg_exprs)), k
    )
    return errors.attach_to(points.measure([model]), ["cluster_id"]).selectExpr(
        "cluster_id",
        "centre_latitude",
        "centre_longitude",
        "n_points",
        "sum(n_points) OVER (PARTITION BY model_no) AS total_points",
        "inertia",
        "coalesce(n_pairs, 0) AS n_pairs",
        "mean_error",
        "mean_absolute_error",
    )


def home_clusters_per_county(
    spark: SparkSession, source: Source, *, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster homes by living area, year built and assessed value, scaling and fitting each county separately."""
    homes = select_columns(
        load(spark, source, PROPERTIES), ["id", "fips", *HOME_FEATURES]
    )
    scaled = scale_within_groups(
        drop_missing_rows(homes, ["fips", *HOME_FEATURES]), HOME_FEATURES, by=["fips"]
    )
    return cluster_within_groups(
        scaled.drop(*HOME_FEATURES),
        list(HOME_FEATURES.values()),
        k,
        by=["fips"],
        seed=seed,
    )


def home_kinds_by_zip(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 3,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a k-means model of the homes in each ZIP code, and return per-cluster statistics.

    All ZIP codes share the same scaling, so their inertias are comparable. Empty clusters are omitted.
    """
    scaled, scaling = _load_scaled_homes(spark, source)
    models = GroupModels.fit(scaled, scaling.outputs, k, ["regionidzip"], seed)
    write_tables_in_parallel(
        spark,
        {"home_scaling": scaling.to_table(spark), "zip_home_models": models.table},
        output,
    )
    mean_exprs = (
        f"avg({name}) AS mean_{alias.removesuffix('_scaled')}"
        for name, alias in HOME_FEATURES.items()
    )
    clusters = models.transform(scaled, distance="squared_distance").groupBy(
        "regionidzip", "cluster_id"
    )
    return clusters.agg(
        *parse_expressions(
            "count(*) AS n_homes", *mean_exprs, "sum(squared_distance) AS inertia"
        )
    )


def home_elbows_by_zip(
    spark: SparkSession, source: Source, *, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Return the elbow curve for the homes in each ZIP code, and save the model at each elbow.

    Uses the same features and scaling as ``home_kinds_by_zip``, which fits every ZIP code with the same k.
    """
    scaled, scaling = _load_scaled_homes(spark, source)
    elbows = GroupElbows.fit(
        scaled, scaling.outputs, ELBOW_K_VALUES, ["regionidzip"], seed
    )
    write_tables_in_parallel(
        spark,
        {
            "zip_elbow_scaling": scaling.to_table(spark),
            "zip_elbow_models": elbows.chosen().table,
        },
        output,
    )
    return elbows.curves()


def _load_scaled_homes(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, MinMaxScaling]:
    """Load the properties with a ZIP code and no missing features, and min-max scale them across all ZIP codes."""
    columns = ["regionidzip", *HOME_FEATURES]
    homes = drop_missing_rows(
        select_columns(load(spark, source, PROPERTIES), columns), columns
    )
    scaling = MinMaxScaling.fit(homes, list(HOME_FEATURES))
    return scaling.transform(homes), scaling


JOBS = (
    location_clusters,
    home_clusters_per_county,
    home_kinds_by_zip,
    home_elbows_by_zip,
)
