"""Feature engineering for the property table: min-max scaling, one-hot encoding and median split labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.sql_text import quote_identifiers
from prepwright.operators.columns import select_columns
from prepwright.operators.features import MedianSplit, MinMaxScaling, OneHotEncoding
from prepwright.operators.levels import LevelIndex, with_sparse_indicators
from prepwright.plans.extract import CUTOFF_DATE, load_decoded_properties, transactions
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import PROPERTIES, Source, load
from prepwright.sources.scratch import checkpoint_to_parquet, new_scratch_path
from prepwright.sources.stored import store, write_tables_in_parallel

EARLIER_ASSESSMENTS_FILTER = "assessmentyear < 2016"
SCALED_MEASURES = (
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "taxvaluedollarcnt",
    "poolcnt",
)
HIGH_CARDINALITY_COLUMNS = ("parcelid", "regionidzip", "propertyzoningdesc")

# The (lower, upper) labels for the median splits on assessed value and year built.
TAX_SPLIT_LABELS = ("bottom_50", "top_50")
AGE_SPLIT_LABELS = ("older_than_1961", "newer_than_1961")


def minmax_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale four measures for all properties, using ranges fitted on pre-2016 assessments."""
    properties = load(spark, source, PROPERTIES)
    scaling = MinMaxScaling.fit(
        properties.filter(EARLIER_ASSESSMENTS_FILTER), SCALED_MEASURES
    )
    return select_columns(scaling.transform(properties), ["id", *scaling.outputs])


def one_hot_encode(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write one-hot columns for the heating types in pre-2016 assessments, and return them as a 0/1 string."""
    properties = load_decoded_properties(spark, source, ["heatingorsystemtype"])
    encoding = OneHotEncoding.fit(
        properties.filter(EARLIER_ASSESSMENTS_FILTER), "heatingorsystemdesc"
    )
    encoded = store(
        encoding.transform(select_columns(properties, ["id", encoding.column])),
        output,
        "heating_indicators",
    )
    return encoded.select(
        "id",
        encoding.column,
        F.concat_ws("", *quote_identifiers(encoding.outputs)).alias("indicators"),
    )


def sparse_one_hot_encode(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """One-hot encode each transaction's parcel, ZIP code and zoning code, fitting levels on sales up to the cutoff.

    Writes each column's levels, and the transactions with all their indicators in a single sparse vector.
    """
    output = output or new_scratch_path(spark, "output")
    sales = checkpoint_to_parquet(
        transactions(
            spark,
            source,
            ["id", "transactiondate", "logerror", *HIGH_CARDINALITY_COLUMNS],
        )
    )
    train_sales = sales.filter(F.col("transactiondate") <= CUTOFF_DATE)
    indexes = run_in_parallel(
        spark,
        *(
            partial(LevelIndex.fit, train_sales, name)
            for name in HIGH_CARDINALITY_COLUMNS
        ),
    )
    tables = {f"{index.column}_levels": index.levels.rows for index in indexes}
    tables["sale_indicators"] = with_sparse_indicators(sales, indexes)
    return write_tables_in_parallel(spark, tables, output)["sale_indicators"].drop(
        "indicators"
    )


def median_split_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label every property using median splits on assessed value and year built."""
    properties = load(spark, source, PROPERTIES)
    value_split, year_split = MedianSplit.fit(
        properties, ["taxvaluedollarcnt", "yearbuilt"]
    )
    return properties.select(
        "id",
        value_split.median_column().alias("median_value"),
        year_split.median_column().alias("median_year"),
        value_split.label(*TAX_SPLIT_LABELS).alias("tax_half"),
        year_split.label(*AGE_SPLIT_LABELS, inclusive=True).alias("prop_age"),
    )


JOBS = (minmax_scale, one_hot_encode, sparse_one_hot_encode, median_split_labels)
