"""Distributions of the prediction error and the exploratory features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.labels import binary_label
from prepwright.functions.sql_text import double
from prepwright.operators.columns import drop_missing_rows
from prepwright.operators.features import MedianSplit
from prepwright.operators.histograms import histograms
from prepwright.operators.joins import SideTable
from prepwright.operators.ordering import with_average_rank
from prepwright.operators.outliers import FENCE_FACTOR, Fences
from prepwright.operators.profile import fill_missing_column_stats
from prepwright.operators.quantiles import approximate_quantiles, quantiles
from prepwright.operators.sampling import COPY_NO, SEED, sample_groups, sample_rows
from prepwright.plans.cleaning import (
    EXPLORED_COLUMNS,
    STUDY_REQUIRED_SHARE,
    TRIM_FRACTION,
    build_train_homes,
)
from prepwright.plans.extract import LABELS, property_extract, transactions
from prepwright.plans.property_features import AGE_SPLIT_LABELS, TAX_SPLIT_LABELS
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import PREDICTIONS, Source, load
from prepwright.sources.scratch import checkpoint_to_parquet
from prepwright.sources.stored import store

# Median year built when the study was set up; homes built in or before this year count as older.
OLDER_HOME_MAX_YEAR = 1961

TRANSACTION_KEY = ("sale_tag", "id")
FEATURE_BINS = 10
DENSITY_BINS = 30
PER_MILLES = (0, 5, 250, 500, 750, 995, 1000)


def explored_histograms(df: DataFrame, extents: SideTable | None = None) -> DataFrame:
    return histograms(df, EXPLORED_COLUMNS, FEATURE_BINS, extents).drop("density")


def error_histogram(df: DataFrame, extents: SideTable | None = None) -> DataFrame:
    return histograms(df, ["logerror"], DENSITY_BINS, extents).drop("column_name")


def explored_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Join predictions to listings by parcel and return the exploratory columns with the absolute error."""
    return transactions(spark, source, [*LABELS, *EXPLORED_COLUMNS]).withColumn(
        "absolute_error", F.abs("logerror")
    )


def feature_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 10-bin histograms of the exploratory columns over all transactions."""
    return explored_histograms(
        checkpoint_to_parquet(transactions(spark, source, EXPLORED_COLUMNS))
    )


def error_density(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 30-bin histogram of the prediction error, normalized to unit area."""
    return error_histogram(load(spark, source, PREDICTIONS))


def error_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quantiles of the prediction error, including the minimum and maximum."""
    probabilities = {f"at_{per_mille}": per_mille / 1000 for per_mille in PER_MILLES}
    predictions = load(spark, source, PREDICTIONS)
    quantiles_df = fill_missing_column_stats(
        quantiles(predictions, ["logerror"], probabilities), ["logerror"], ["n_present"]
    )
    stack_args = ", ".join(
        f"{per_mille}, n_present, {name}"
        for per_mille, name in zip(PER_MILLES, probabilities)
    )
    return quantiles_df.selectExpr(
        f"stack({len(probabilities)}, {stack_args}) AS (per_mille, n_present, quantile_value)"
    )


def error_average_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank prediction errors globally, assigning the average rank to ties."""
    return with_average_rank(load(spark, source, PREDICTIONS), "logerror")


def error_scatter_sample(
    spark: SparkSession, source: Source, *, n: int = 2000, seed: int = SEED
) -> DataFrame:
    """Sample transactions for scatter plots of the error against living area and home age."""
    transactions_df = transactions(
        spark,
        source,
        [*TRANSACTION_KEY, "logerror", "calculatedfinishedsquarefeet", "yearbuilt"],
    )
    return _scatter_points(
        sample_rows(transactions_df, n, TRANSACTION_KEY, seed, one_pass=True)
    )


def train_scatter_sample(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 2000,
    seed: int = SEED,
    cache: str | None = None,
) -> DataFrame:
    """Sample scatter plot points from the study's training set only, to avoid leaking test data."""
    train_df = build_train_homes(
        property_extract(spark, source, cache=cache),
        STUDY_REQUIRED_SHARE,
        STUDY_REQUIRED_SHARE,
        TRIM_FRACTION,
        seed,
    )
    return _scatter_points(sample_rows(train_df, n, ["id", "logerror", COPY_NO], seed))


def county_scatter_sample(
    spark: SparkSession, source: Source, *, n: int = 500, seed: int = SEED
) -> DataFrame:
    """Sample scatter plot points stratified by county, so that small counties stay visible next to large ones.

    Within each county, ``sample_weight`` sums to the transaction count.
    """
    columns = [
        *TRANSACTION_KEY,
        "fips",
        "logerror",
        "calculatedfinishedsquarefeet",
        "yearbuilt",
    ]
    transactions_df = checkpoint_to_parquet(transactions(spark, source, columns))
    return _scatter_points(
        sample_groups(transactions_df, n, ["fips"], TRANSACTION_KEY, seed),
        "fips",
        "sample_weight",
    )


def _scatter_points(sample_df: DataFrame, *extra_columns: str) -> DataFrame:
    return sample_df.select(
        "draw_no",
        "id",
        "logerror",
        F.abs("logerror").alias("absolute_error"),
        "calculatedfinishedsquarefeet",
        binary_label(
            F.col("yearbuilt") <= OLDER_HOME_MAX_YEAR, *AGE_SPLIT_LABELS
        ).alias("prop_age"),
        *extra_columns,
    )


def tax_half_error_sample(
    spark: SparkSession, source: Source, *, n: int = 1500, seed: int = SEED
) -> DataFrame:
    """Sample transactions for a plot of the error below and above the median assessed value."""
    transactions_df = checkpoint_to_parquet(
        transactions(spark, source, [*TRANSACTION_KEY, "taxvaluedollarcnt", "logerror"])
    )
    [tax_split], sample_df = run_in_parallel(
        spark,
        lambda: MedianSplit.fit(transactions_df, ["taxvaluedollarcnt"]),
        lambda: sample_rows(transactions_df, n, TRANSACTION_KEY, seed),
    )
    return sample_df.drop("sale_tag").withColumn(
        "tax_half", tax_split.label(*TAX_SPLIT_LABELS)
    )


def approx_error_outliers(
    spark: SparkSession, source: Source, *, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Estimate per-county outlier fences for the prediction error and return exact counts of errors outside them."""
    errors = checkpoint_to_parquet(
        transactions(spark, source, ["fips", "logerror"]).dropna()
    )
    fences = Fences.estimate(errors, ["logerror"], by=["fips"], factor=fence_factor)
    return fences.count_beyond(errors).drop("column_name")


def approx_trim_tails(
    spark: SparkSession,
    source: Source,
    *,
    trim_fraction: float = TRIM_FRACTION,
    output: str | None = None,
) -> DataFrame:
    """Write the predictions between two approximate error quantiles and count the rows trimmed from each tail."""
    errors = drop_missing_rows(load(spark, source, PREDICTIONS), ["logerror"])
    bounds = approximate_quantiles(
        errors, ["logerror"], {"lower": trim_fraction, "upper": 1 - trim_fraction}
    ).first()
    lower = double(bounds and bounds.lower)
    upper = double(bounds and bounds.upper)
    in_bounds = f"logerror BETWEEN {lower} AND {upper}"
    store(errors.filter(in_bounds), output, "trimmed_predictions")
    return errors.selectExpr(
        "count(*) AS n_present",
        f"{lower} AS lower_cut",
        f"{upper} AS upper_cut",
        f"count_if(logerror < {lower}) AS n_below",
        f"count_if({in_bounds}) AS n_kept",
        f"count_if(logerror > {upper}) AS n_above",
    )


JOBS = (
    explored_transactions,
    feature_histograms,
    error_density,
    error_quantiles,
    error_average_ranks,
    error_scatter_sample,
    train_scatter_sample,
    county_scatter_sample,
    tax_half_error_sample,
    approx_error_outliers,
    approx_trim_tails,
)
