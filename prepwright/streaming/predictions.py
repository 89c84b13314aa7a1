"""Streaming jobs for predictions. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepwright.functions.missing import nan_to_null
from prepwright.functions.sql_text import double
from prepwright.operators.joins import latest_per_key
from prepwright.operators.keyed_tables import KeyedTable
from prepwright.operators.outliers import FENCE_FACTOR, OUTER_QUARTILES, with_fences
from prepwright.operators.quantiles import quantiles
from prepwright.operators.two_sample import sample_moments, welch_from_moments
from prepwright.operators.upserts import LatestRowsTable
from prepwright.plans.cleaning import exclude_multi_family
from prepwright.plans.error_study import split_by_home_age
from prepwright.plans.extract import (
    CUTOFF_DATE,
    PARCEL_KEY,
    make_join_projection,
    load_geolocated_homes,
    join_with_listings,
)
from prepwright.sources.bucketed import BucketedTable
from prepwright.sources.catalog import PREDICTIONS, PROPERTIES, Source, load
from prepwright.sources.stored import StoredTable, read_or_build_table
from prepwright.streaming.batches import add_moments, start_foreach_batch

SALE_COLUMNS = ("id", "parcelid", "transactiondate", "logerror")
PROPERTY_COLUMNS = (
    "fips",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "taxvaluedollarcnt",
)


def latest_predictions_table(spark: SparkSession, output: str) -> LatestRowsTable:
    """Return the table maintained by ``keep_latest_predictions``."""
    return LatestRowsTable(
        StoredTable(spark, f"{output}/latest_predictions"),
        PARCEL_KEY,
        "transactiondate",
    )


def keep_latest_predictions(
    predictions: DataFrame, *, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming predictions into the table of latest predictions per parcel."""
    target = latest_predictions_table(predictions.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.upsert(latest_per_key(batch_df, target.key, target.at), batch_id)

    return start_foreach_batch(
        nan_to_null(predictions), upsert_batch, target.table, every
    )


def enrich_predictions(
    predictions: DataFrame,
    *,
    source: Source,
    output: str,
    rebuild_roll: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append predictions for geolocated single-unit, single-family homes, enriched with property attributes.

    The first run caches the homes, bucketed by parcel. Later runs reuse them unless ``rebuild_roll`` is set.
    """
    spark = predictions.sparkSession
    columns = [*SALE_COLUMNS, *PROPERTY_COLUMNS]
    bucketed_table = BucketedTable(
        spark, f"{output}/single_units_by_parcel", PARCEL_KEY
    )
    project = make_join_projection(columns)
    homes_lookup = KeyedTable.stored(
        bucketed_table,
        lambda: project(exclude_multi_family(load_geolocated_homes(spark, source))),
        rebuild_roll,
    )
    enriched_table = StoredTable(spark, f"{output}/enriched_predictions")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_with_listings(batch_df, homes_lookup, columns)
        enriched_table.append(
            joined_df.selectExpr(
                *SALE_COLUMNS, "abs(logerror) AS absolute_error", *PROPERTY_COLUMNS
            ),
            batch_id,
        )

    return start_foreach_batch(predictions, append_batch, enriched_table, every)


def flag_error_outliers(
    predictions: DataFrame,
    *,
    source: Source,
    output: str,
    fence_factor: float = FENCE_FACTOR,
    every: str | None = None,
) -> StreamingQuery:
    """Append predictions whose error is outside the Tukey fences, fitted once on history up to the cutoff date."""
    spark = predictions.sparkSession

    def fit_fences() -> DataFrame:
        history_df = load(spark, source, PREDICTIONS).filter(
            F.col("transactiondate") <= CUTOFF_DATE
        )
        return with_fences(
            quantiles(history_df, ["logerror"], OUTER_QUARTILES), fence_factor
        )

    fences = read_or_build_table(
        StoredTable(spark, f"{output}/error_fences"), fit_fences
    ).first()
    lower = double(fences and fences.lower_fence)
    upper = double(fences and fences.upper_fence)
    outliers_df = nan_to_null(predictions).filter(
        f"logerror < {lower} OR logerror > {upper}"
    )
    flagged_df = outliers_df.selectExpr(
        "*",
        f"IF(logerror < {lower}, 'low', 'high') AS side",
        f"{lower} AS lower_fence",
        f"{upper} AS upper_fence",
    )
    table = StoredTable(spark, f"{output}/error_outliers")
    return start_foreach_batch(flagged_df, table.append, table, every)


def track_home_age_test(
    predictions: DataFrame,
    *,
    source: Source,
    output: str,
    rebuild_roll: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a Welch's t-test of absolute error for older versus newer homes, per transaction month.

    The first run caches ``yearbuilt``, bucketed by parcel. Later runs reuse it unless ``rebuild_roll`` is set.
    """
    spark = predictions.sparkSession
    bucketed_table = BucketedTable(
        spark, f"{output}/building_years_by_parcel", PARCEL_KEY
    )
    year_built_lookup = KeyedTable.stored(
        bucketed_table,
        lambda: load(spark, source, PROPERTIES, make_join_projection(["yearbuilt"])),
        rebuild_roll,
    )
    moments_table = StoredTable(spark, f"{output}/monthly_samples")
    results_table = StoredTable(spark, f"{output}/monthly_age_tests")

    def update_results(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = split_by_home_age(
            join_with_listings(
                batch_df, year_built_lookup, ["month_start", "logerror", "yearbuilt"]
            )
        )
        moments_df = sample_moments(
            joined_df, "absolute_error", "is_older", ["month_start"]
        )
        add_moments(moments_table, moments_df, ["month_start", "in_first"], batch_id)
        results_table.replace(
            welch_from_moments(moments_table.read(), ["month_start"]), batch_id
        )

    dated_df = predictions.filter("transactiondate IS NOT NULL")
    return start_foreach_batch(
        dated_df.withColumn("month_start", F.trunc("transactiondate", "month")),
        update_results,
        moments_table,
        every,
    )
