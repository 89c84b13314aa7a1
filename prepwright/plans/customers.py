"""Jobs that load, profile and prepare the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepwright.operators.columns import select_columns, numeric_columns
from prepwright.operators.features import scaled_name
from prepwright.operators.ordering import top_n_rows
from prepwright.operators.outliers import FENCE_FACTOR
from prepwright.operators.preparation import prepare_table
from prepwright.operators.sampling import SEED, sample_rows
from prepwright.operators.summary import summarise
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import (
    TABLE_SCHEMAS,
    CUSTOMERS,
    Source,
    load,
    get_schema_ddl,
)
from prepwright.sources.scratch import checkpoint_to_parquet, new_scratch_path
from prepwright.sources.stored import StoredTable, read_or_build_table

KEY = ("customer_id",)
MEASURES = ("age", "annual_income", "spending_score")
RAW_FEATURES = ("gender", *MEASURES)


def load_cached_customers(
    spark: SparkSession, source: Source, cache: str | None = None
) -> DataFrame:
    """Load the customer table via a read-through CSV cache, which is never invalidated once fully written."""
    table = StoredTable(
        spark,
        f"{cache or new_scratch_path(spark, 'cache')}/customers",
        "csv",
        get_schema_ddl(CUSTOMERS),
    )
    return read_or_build_table(
        table,
        lambda: select_columns(
            load(spark, source, CUSTOMERS), TABLE_SCHEMAS[CUSTOMERS]
        ),
    )


def customer_acquire(
    spark: SparkSession, source: Source, *, cache: str | None = None
) -> DataFrame:
    """Populate the customer CSV cache if needed, then read it back as a later run would."""
    cache = cache or new_scratch_path(spark, "cache")
    load_cached_customers(spark, source, cache)
    return load_cached_customers(spark, source, cache)


def customer_summary(
    spark: SparkSession,
    source: Source,
    *,
    fence_factor: float = FENCE_FACTOR,
    output: str | None = None,
) -> DataFrame:
    """Write the customer table's profile (columns, missing values, outliers) and return per-column statistics."""
    return (
        summarise(load(spark, source, CUSTOMERS), KEY, fence_factor)
        .store(output)
        .overview()
    )


def prepare_customers(customers: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Split, encode and scale the customers, and write each split with and without its raw features.

    The result holds the name of each row's gender indicator, so its schema does not depend on the
    categories found in the data.
    """
    numeric_features = numeric_columns(customers, exclude=KEY)
    prepared_df, features = prepare_table(
        customers,
        KEY,
        numeric_features,
        ["gender"],
        output,
        "customer",
        seed,
        RAW_FEATURES,
    )
    indicator_df = prepared_df.withColumn(
        "gender_indicator", features.encodings["gender"].indicator_name()
    )
    scaled_exprs = (
        name if name in prepared_df.columns else f"double(NULL) AS {name}"
        for name in map(scaled_name, MEASURES)
    )
    return indicator_df.selectExpr(
        *customers.columns, "split", "gender_indicator", *scaled_exprs
    )


def customer_wrangle(
    spark: SparkSession,
    source: Source,
    *,
    summary: bool = True,
    fence_factor: float = FENCE_FACTOR,
    seed: int = SEED,
    cache: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load, profile, split, encode and scale the customers to produce six model-ready tables."""
    output = output or new_scratch_path(spark, "output")
    customers = checkpoint_to_parquet(load_cached_customers(spark, source, cache))
    steps = [lambda: prepare_customers(customers, output, seed)]
    if summary:
        steps.append(
            lambda: summarise(customers, KEY, fence_factor).store(f"{output}/summary")
        )
    return run_in_parallel(spark, *steps)[0]


def preview_customers(spark: SparkSession, source: Source, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` customers ordered by ID."""
    return top_n_rows(load(spark, source, CUSTOMERS), KEY, n, "sort_no")


def sample_customers(
    spark: SparkSession, source: Source, *, n: int = 10, seed: int = SEED
) -> DataFrame:
    """Return an exact-size random sample of customers for inspection."""
    return sample_rows(load(spark, source, CUSTOMERS), n, KEY, seed)


JOBS = (
    customer_acquire,
    customer_summary,
    customer_wrangle,
    preview_customers,
    sample_customers,
)
