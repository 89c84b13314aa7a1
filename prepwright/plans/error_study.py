"""Hypothesis tests for associations between the prediction error and assessed value, living area or home age."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from prepwright.functions.labels import recode
from prepwright.functions.sql_text import text
from prepwright.operators.columns import select_columns, drop_missing_rows
from prepwright.operators.correlation import rank_correlations, spearman_test
from prepwright.operators.features import MedianSplit
from prepwright.operators.histograms import value_extents
from prepwright.operators.joins import SideTable
from prepwright.operators.sampling import SEED
from prepwright.operators.two_sample import (
    compare_splits,
    levene_test,
    mann_whitney_test,
    sample_moments,
    small_sample_rank_test,
    welch_from_moments,
    welch_test,
)
from prepwright.plans.cleaning import (
    EXPLORED_COLUMNS,
    STUDY_REQUIRED_SHARE,
    TRIM_FRACTION,
    build_train_homes,
)
from prepwright.plans.error_distribution import (
    OLDER_HOME_MAX_YEAR,
    error_histogram,
    explored_histograms,
)
from prepwright.plans.extract import property_extract, transactions
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import Source
from prepwright.sources.scratch import checkpoint_to_parquet, new_scratch_path
from prepwright.sources.stored import store, write_tables_in_parallel

AREA = "calculatedfinishedsquarefeet"
FEATURES = (
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    "fullbathcnt",
    "taxvaluedollarcnt",
    "yearbuilt",
)
ALPHA_PERCENTS = (5, 50)


def split_by_tax_median(df: DataFrame) -> tuple[DataFrame, Column]:
    """Add ``is_cheaper`` (true only below the median assessed value) and return the DataFrame and the median."""
    [tax_split] = MedianSplit.fit(df, ["taxvaluedollarcnt"])
    return df.withColumn(
        "is_cheaper", tax_split.label(True, False)
    ), tax_split.median_column().alias("median_value")


def split_by_home_age(df: DataFrame) -> DataFrame:
    """Add ``absolute_error`` and ``is_older``, which is null when the year built is unknown."""
    return df.selectExpr(
        "*",
        "abs(logerror) AS absolute_error",
        f"yearbuilt <= {OLDER_HOME_MAX_YEAR} AS is_older",
    )


def _load_tax_split(
    spark: SparkSession, source: Source, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, Column]:
    return split_by_tax_median(
        checkpoint_to_parquet(
            transactions(
                spark, source, ["taxvaluedollarcnt", "logerror", *extra_columns]
            )
        )
    )


def _load_age_split(
    spark: SparkSession, source: Source, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return split_by_home_age(
        transactions(spark, source, ["yearbuilt", "logerror", *extra_columns])
    )


def levene_by_tax_value(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether the error variance differs below and above the median assessed value."""
    split_df, median = _load_tax_split(spark, source)
    return levene_test(split_df, "logerror", "is_cheaper").select(median, "*")


def mann_whitney_by_tax_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the error below and above the median assessed value with a Mann-Whitney U test."""
    split_df, median = _load_tax_split(spark, source)
    return mann_whitney_test(split_df, "logerror", "is_cheaper").select(median, "*")


def small_sample_rank_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run a rank test of error by assessed value per ZIP code and month, with exact p-values for small samples."""
    group_columns = ["regionidzip", "transactiondate"]
    split_df, _ = _load_tax_split(spark, source, group_columns)
    with_month_df = drop_missing_rows(split_df, group_columns).selectExpr(
        "*", "trunc(transactiondate, 'month') AS month_start"
    )
    return small_sample_rank_test(
        with_month_df, "logerror", "is_cheaper", by=["regionidzip", "month_start"]
    )


def spearman_area_error(spark: SparkSession, source: Source) -> DataFrame:
    """Test for a monotonic relationship between living area and the error."""
    return spearman_test(
        checkpoint_to_parquet(transactions(spark, source, [AREA, "logerror"]).dropna()),
        AREA,
        "logerror",
    )


def spearman_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Spearman correlations among the features and the error, using pairwise-complete transactions."""
    columns = sorted([*FEATURES, "logerror"])
    return rank_correlations(
        checkpoint_to_parquet(transactions(spark, source, columns)), columns
    )


def welch_by_home_age(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether the mean absolute error differs between older and newer homes."""
    return welch_test(_load_age_split(spark, source), "absolute_error", "is_older")


def welch_older_homes_greater(spark: SparkSession, source: Source) -> DataFrame:
    """Test at two significance levels whether older homes have a larger mean absolute error."""
    welch_df = welch_test(
        _load_age_split(spark, source),
        "absolute_error",
        "is_older",
        alternative="greater",
    )
    alpha_expr = (
        f"explode(array({', '.join(map(str, ALPHA_PERCENTS))})) AS alpha_percent"
    )
    per_alpha_df = welch_df.selectExpr(
        alpha_expr, "n1", "n2", "statistic", "dof", "p_value"
    )
    return per_alpha_df.selectExpr(
        "*", "coalesce(p_value < alpha_percent / 100, false) AS is_rejected"
    )


def home_age_test_by_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on the absolute error of older versus newer homes within each ZIP code."""
    split_df = _load_age_split(spark, source, ["regionidzip"]).filter(
        "regionidzip IS NOT NULL"
    )
    return welch_test(split_df, "absolute_error", "is_older", by=["regionidzip"])


def screen_error_features(spark: SparkSession, source: Source) -> DataFrame:
    """Split each of six features at its median and test the absolute error for differences in variance and location."""
    transactions_df = transactions(spark, source, [*FEATURES, "logerror"]).filter(
        "logerror IS NOT NULL"
    )
    transactions_df = checkpoint_to_parquet(
        transactions_df.selectExpr(*FEATURES, "abs(logerror) AS absolute_error")
    )
    splits = MedianSplit.fit(transactions_df, FEATURES)
    split_df = transactions_df.withColumns(
        {split.column: split.is_low(inclusive=True) for split in splits}
    )
    results_df = compare_splits(split_df, "absolute_error", FEATURES).withColumnRenamed(
        "split", "feature"
    )
    median = recode(
        "feature", {split.column: split.median_column() for split in splits}
    )
    return results_df.select(
        "feature", median.alias("median_value"), *results_df.columns[1:]
    )


def property_error_study(
    spark: SparkSession,
    source: Source,
    *,
    column_share: float = STUDY_REQUIRED_SHARE,
    row_share: float = STUDY_REQUIRED_SHARE,
    trim_fraction: float = TRIM_FRACTION,
    seed: int = SEED,
    cache: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the full study: extract, clean and split, then write histograms and six test results for the training set."""
    output = output or new_scratch_path(spark, "output")
    extract = property_extract(spark, source, cache=cache)
    train_df = checkpoint_to_parquet(
        select_columns(
            build_train_homes(extract, column_share, row_share, trim_fraction, seed),
            EXPLORED_COLUMNS,
        )
    )
    n_train, tax_tests, area_test, age_tests, _ = run_in_parallel(
        spark,
        train_df.count,
        lambda: _run_tax_tests(train_df),
        lambda: _run_area_test(train_df),
        lambda: _run_age_tests(train_df),
        lambda: write_tables_in_parallel(spark, _build_histograms(train_df), output),
    )
    result_dfs = (
        result.selectExpr(
            f"{text(name)} AS test_name",
            f"{n_train}L AS n_train",
            "n1",
            "n2",
            "statistic",
            "p_value",
        )
        for name, result in (tax_tests | area_test | age_tests).items()
    )
    return store(reduce(DataFrame.union, result_dfs), output, "error_tests")


def _build_histograms(train_df: DataFrame) -> dict[str, DataFrame]:
    extents = value_extents(train_df, EXPLORED_COLUMNS)
    return {
        "feature_histograms": explored_histograms(train_df, extents),
        "error_density": error_histogram(train_df, extents),
    }


def _run_tax_tests(train_df: DataFrame) -> dict[str, DataFrame]:
    split_df, _ = split_by_tax_median(train_df)
    test_args = (split_df, "logerror", "is_cheaper")
    levene_df, mann_whitney_df = run_in_parallel(
        train_df.sparkSession,
        lambda: levene_test(*test_args),
        lambda: mann_whitney_test(*test_args),
    )
    return {
        "tax_levene": levene_df,
        "tax_mann_whitney": mann_whitney_df.withColumnRenamed(
            "u_statistic", "statistic"
        ),
    }


def _run_area_test(train_df: DataFrame) -> dict[str, DataFrame]:
    result = spearman_test(train_df, AREA, "logerror")
    return {
        "area_spearman": result.selectExpr(
            "n_pairs AS n1", "n_pairs AS n2", "rho AS statistic", "p_value"
        )
    }


def _run_age_tests(train_df: DataFrame) -> dict[str, DataFrame]:
    test_args = (split_by_home_age(train_df), "absolute_error", "is_older")
    moments = SideTable.of(sample_moments(*test_args)).rows
    return {
        "age_levene": levene_test(*test_args),
        "age_welch": welch_from_moments(moments),
        "age_welch_greater": welch_from_moments(moments, alternative="greater"),
    }


JOBS = (
    levene_by_tax_value,
    mann_whitney_by_tax_value,
    small_sample_rank_tests,
    spearman_area_error,
    spearman_matrix,
    welch_by_home_age,
    welch_older_homes_greater,
    home_age_test_by_zip,
    screen_error_features,
    property_error_study,
)
