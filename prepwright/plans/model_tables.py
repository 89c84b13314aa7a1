"""Build model-ready flower and property tables with a shared preprocessing pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.operators.columns import select_columns
from prepwright.operators.features import scaled_name
from prepwright.operators.preparation import prepare_table
from prepwright.operators.sampling import SEED
from prepwright.plans.error_study import FEATURES
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import FLOWERS, PROPERTIES, Source, load
from prepwright.sources.scratch import new_scratch_path


class TableSpec(NamedTuple):
    key: str
    numeric: Sequence[str]
    categorical: Sequence[str]


TABLE_SPECS = {
    FLOWERS: TableSpec(
        "specimen_id",
        ("sepal_length", "sepal_width", "petal_length", "petal_width"),
        ("species",),
    ),
    PROPERTIES: TableSpec("id", FEATURES, ("fips", "assessmentyear")),
}


def prepare_features(
    spark: SparkSession, source: Source, *, seed: int = SEED, output: str | None = None
) -> DataFrame:
    """Split, encode and scale the flower and property tables, and return one row per record and feature."""
    output = output or new_scratch_path(spark, "output")
    steps = (
        partial(_prepare_model_table, spark, source, table, seed, output)
        for table in TABLE_SPECS
    )
    return reduce(DataFrame.union, run_in_parallel(spark, *steps))


def _prepare_model_table(
    spark: SparkSession, source: Source, table: str, seed: int, output: str
) -> DataFrame:
    key, numeric, categorical = TABLE_SPECS[table]
    input_df = load(
        spark,
        source,
        table,
        lambda df: select_columns(df, [key, *numeric, *categorical]),
    )
    prepared_df, features = prepare_table(
        input_df, [key], numeric, categorical, output, table, seed
    )
    scaled_columns = {
        name: F.col(scaled_name(name)) for name in features.scaling.ranges
    }
    indicator_numbers = {
        name: encoding.indicator_no() for name, encoding in features.encodings.items()
    }
    feature_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            "split",
            scaled_columns.get(name, F.lit(None)).cast("double").alias("scaled_value"),
            indicator_numbers.get(name, F.lit(None)).cast("int").alias("indicator_no"),
        )
        for name in (*numeric, *categorical)
    )
    return prepared_df.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_id"),
        F.inline(F.array(*feature_structs)),
    )


JOBS = (prepare_features,)
