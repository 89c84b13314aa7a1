"""Profiling jobs for the property table and the extract: summary statistics, missing values and outliers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType

from prepwright.functions.sql_text import text
from prepwright.operators import profile
from prepwright.operators.columns import (
    columns_of_type,
    numeric_columns,
    drop_missing_rows,
    text_columns,
)
from prepwright.operators.outliers import FENCE_FACTOR, Fences
from prepwright.operators.quantiles import approximate_quantiles
from prepwright.operators.summary import summarise
from prepwright.plans.extract import LABELS, property_extract
from prepwright.sources.catalog import (
    CUSTOMERS,
    FLOWERS,
    PREDICTIONS,
    PROPERTIES,
    Source,
    load,
    load_tables,
)

MAIN_TABLES = (PROPERTIES, PREDICTIONS, CUSTOMERS, FLOWERS)
CATEGORICAL_COLUMNS = (
    "fips",
    "assessmentyear",
    "propertyzoningdesc",
    "taxdelinquencyflag",
)
HOME_MEASURES = ("calculatedfinishedsquarefeet", "yearbuilt", "taxvaluedollarcnt")


def _measure_columns(properties: DataFrame) -> list[str]:
    """Return the numeric columns, excluding the bigint ids."""
    return columns_of_type(properties, IntegerType, DoubleType)


def property_summary(
    spark: SparkSession,
    source: Source,
    *,
    fence_factor: float = FENCE_FACTOR,
    cache: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the extract's profile (columns, missing values, outliers) and return its per-column statistics."""
    return (
        summarise(property_extract(spark, source, cache=cache), LABELS, fence_factor)
        .store(output)
        .overview()
    )


def _profile_main_tables(
    spark: SparkSession, source: Source, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = zip(MAIN_TABLES, load_tables(spark, source, *MAIN_TABLES))
    return reduce(
        DataFrame.union,
        (
            profile_fn(df).selectExpr(f"{text(name)} AS table_name", "*")
            for name, df in tables
        ),
    )


def table_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and columns of the four main tables, without reading any of their values."""
    return _profile_main_tables(spark, source, profile.table_shape)


def column_info(spark: SparkSession, source: Source) -> DataFrame:
    """List the shape, column types and missing counts of the four main tables."""
    return _profile_main_tables(spark, source, profile.column_info)


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric property column."""
    properties = load(spark, source, PROPERTIES)
    return profile.describe_numeric_columns(
        properties, _measure_columns(properties)
    ).drop("n_missing")


def describe_text(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string property column."""
    properties = load(spark, source, PROPERTIES)
    return profile.describe_text_columns(properties, text_columns(properties))


def county_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for living area, year built and assessed value per county."""
    properties_with_county = drop_missing_rows(
        load(spark, source, PROPERTIES), ["fips"]
    )
    return profile.describe_numeric_columns(
        properties_with_county, HOME_MEASURES, by=["fips"]
    )


def missing_by_column(spark: SparkSession, source: Source) -> DataFrame:
    """Count property columns by their number of missing values."""
    return profile.columns_by_missing_count(
        profile.column_info(load(spark, source, PROPERTIES))
    )


def missing_by_row(spark: SparkSession, source: Source) -> DataFrame:
    """Count property rows by their number of missing fields."""
    return profile.rows_by_missing_count(load(spark, source, PROPERTIES))


def value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each value occurs in the categorical property columns."""
    return profile.count_values(load(spark, source, PROPERTIES), CATEGORICAL_COLUMNS)


def county_year_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count properties by county and year built, numbering the groups in key order."""
    return profile.count_groups(load(spark, source, PROPERTIES), ["fips", "yearbuilt"])


def distinct_zoning_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct zoning codes, numbered in sorted order."""
    return profile.distinct_values(
        load(spark, source, PROPERTIES), "propertyzoningdesc"
    )


def continuous_features(spark: SparkSession, source: Source) -> DataFrame:
    """Classify numeric property columns as continuous or categorical by their exact distinct count."""
    properties = load(spark, source, PROPERTIES)
    counts = profile.count_distinct(
        properties, numeric_columns(properties, exclude=LABELS)
    )
    return counts.selectExpr(
        "*", f"n_distinct > {profile.CATEGORY_LIMIT} AS is_continuous"
    )


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values of every property column in one scan."""
    return profile.estimate_distinct(load(spark, source, PROPERTIES))


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of every property measure and of the prediction error in one scan."""
    tables = load_tables(spark, source, PROPERTIES, PREDICTIONS)
    return reduce(
        DataFrame.union,
        (approximate_quantiles(df, columns_of_type(df, DoubleType)) for df in tables),
    )


def outlier_fences(
    spark: SparkSession, source: Source, *, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Compute the IQR fences of each continuous property column and count the values outside them."""
    properties = load(spark, source, PROPERTIES)
    fences = Fences.fit(properties, _measure_columns(properties), factor=fence_factor)
    return fences.count_beyond(properties).drop("n_present")


def outlier_values(
    spark: SparkSession, source: Source, *, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """List every outlier in the continuous property columns with its row id and IQR fences."""
    properties = load(spark, source, PROPERTIES)
    return Fences.fit(
        properties, _measure_columns(properties), factor=fence_factor
    ).values_beyond(properties, ["id"])


def zip_tax_outliers(
    spark: SparkSession, source: Source, *, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Find the properties whose assessed value is an outlier within their ZIP code."""
    properties_with_zip = drop_missing_rows(
        load(spark, source, PROPERTIES), ["regionidzip"]
    )
    fences = Fences.fit(
        properties_with_zip,
        ["taxvaluedollarcnt"],
        by=["regionidzip"],
        factor=fence_factor,
    )
    outliers = fences.values_beyond(properties_with_zip, ["id"])
    return outliers.drop("column_name").withColumnRenamed(
        "outlier_value", "taxvaluedollarcnt"
    )


JOBS = (
    property_summary,
    table_shapes,
    column_info,
    describe_numeric,
    describe_text,
    county_profiles,
    missing_by_column,
    missing_by_row,
    value_counts,
    county_year_counts,
    distinct_zoning_codes,
    continuous_features,
    approx_distinct_counts,
    approx_quartiles,
    outlier_fences,
    outlier_values,
    zip_tax_outliers,
)
