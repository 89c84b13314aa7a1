"""The property extract: single-family homes with their latest prediction and decoded type codes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.functions.missing import is_present, nan_to_null
from prepwright.functions.sql_text import parse_expressions, text
from prepwright.operators.columns import drop_columns, select_columns, drop_missing_rows
from prepwright.operators.joins import (
    HotKeys,
    SideTable,
    join_latest,
    latest_per_key,
    lookup_join,
    salted_join,
)
from prepwright.operators.keyed_tables import KeyedTable
from prepwright.operators.upserts import LatestRowsTable
from prepwright.session import run_in_parallel
from prepwright.sources.bucketed import BucketedTable
from prepwright.sources.catalog import (
    TABLE_SCHEMAS,
    LOOKUPS,
    PREDICTIONS,
    PROPERTIES,
    Source,
    load,
    row_hash_sql,
)
from prepwright.sources.csv_exports import read_or_create_csv_file
from prepwright.sources.scratch import checkpoint_to_parquet, new_scratch_path
from prepwright.sources.stored import StoredTable, read_or_build_table, store

LABELS = ("id", "parcelid")
PARCEL_KEY = ("parcelid",)

# The land use and the last transaction date that the study covers.
LAND_USE = "Single Family Residential"
CUTOFF_DATE = date(2017, 12, 31)

# Type code columns excluded from the extract: all except the heating code.
DROPPED_CODES = [
    name
    for name in TABLE_SCHEMAS[PROPERTIES]
    if "typeid" in name and name != "heatingorsystemtypeid"
]
UNDECODED_CODES = [
    name for name in DROPPED_CODES if name.removesuffix("id") not in LOOKUPS
]
LAND_USES = "propertylandusetype"
LAND_USE_CODE = "propertylandusetypeid"

EXTRACT_COLUMNS = {
    **{
        name: data_type
        for name, data_type in TABLE_SCHEMAS[PROPERTIES].items()
        if name not in DROPPED_CODES
    },
    **TABLE_SCHEMAS[PREDICTIONS],
    **dict.fromkeys(LOOKUPS.values(), "string"),
}

Lookups = Mapping[str, SideTable]


def load_lookups(
    spark: SparkSession, source: Source, names: Sequence[str] = tuple(LOOKUPS)
) -> Lookups:
    """Load the lookup tables, check their sizes and return them keyed by code column."""

    def load_lookup(name: str) -> SideTable:
        return SideTable.of(
            select_columns(load(spark, source, name), TABLE_SCHEMAS[name])
        )

    return dict(
        zip(
            (f"{name}id" for name in names),
            run_in_parallel(spark, *(partial(load_lookup, name) for name in names)),
        )
    )


def load_decoded_properties(
    spark: SparkSession, source: Source, lookup_names: Sequence[str] = tuple(LOOKUPS)
) -> DataFrame:
    """Load the properties table and join the code descriptions from the given lookup tables."""
    loaders = partial(load, spark, source, PROPERTIES), partial(
        load_lookups, spark, source, lookup_names
    )
    return lookup_join(*run_in_parallel(spark, *loaders))


def load_geolocated_homes(
    spark: SparkSession, source: Source, lookups: Lookups | None = None
) -> DataFrame:
    """Load the single-family properties that have both coordinates, without decoding their type codes.

    The land use is resolved to its codes first, so the filter can be pushed down to the files or database.
    """
    land_uses = (lookups or load_lookups(spark, source, [LAND_USES]))[LAND_USE_CODE]
    codes = land_uses.rows.filter(F.col(LOOKUPS[LAND_USES]) == LAND_USE).select(
        LAND_USE_CODE
    )

    def filter_homes(properties: DataFrame) -> DataFrame:
        geolocated_df = drop_missing_rows(
            drop_columns(properties, UNDECODED_CODES), ["latitude", "longitude"]
        )
        if land_uses.is_small:
            return geolocated_df.filter(
                F.col(LAND_USE_CODE).isin([code for (code,) in codes.collect()])
            )
        return select_columns(
            geolocated_df.join(codes, LAND_USE_CODE, "left_semi"), geolocated_df.columns
        )

    return load(spark, source, PROPERTIES, filter_homes)


def make_join_projection(columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops rows missing the parcel key and selects the key plus any ``columns`` present."""
    return lambda df: select_columns(
        drop_missing_rows(df, PARCEL_KEY),
        [*PARCEL_KEY, *(c for c in columns if c in df.columns)],
    )


def transactions(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Join each prediction to every listing of its parcel and select ``columns``, converting NaN to null.

    ``columns`` may include ``sale_tag``, the prediction's row hash from ``row_hash_sql``.
    """
    loaders = (
        partial(load, spark, source, table, make_join_projection(columns))
        for table in (PREDICTIONS, PROPERTIES)
    )
    sales, listings = run_in_parallel(spark, *loaders)
    if "sale_tag" in columns:
        sales = sales.selectExpr("*", f"{row_hash_sql(PREDICTIONS)} AS sale_tag")
    return join_with_listings(sales, listings, columns)


def join_with_listings(
    predictions: DataFrame, properties: DataFrame | KeyedTable, columns: Sequence[str]
) -> DataFrame:
    """Apply the ``transactions`` join to the given inputs, pruning to the requested columns before joining."""
    project = make_join_projection(columns)
    if isinstance(properties, KeyedTable):
        joined_df = properties.join(project(predictions))
    else:
        joined_df = salted_join(project(predictions), project(properties), PARCEL_KEY)
    return nan_to_null(select_columns(joined_df, columns))


def _decode_extract(
    joined_df: DataFrame, homes: DataFrame, lookups: Lookups
) -> DataFrame:
    """Decode the type codes of the joined rows. This runs last to avoid shuffling the description columns."""
    property_columns = [name for name in homes.columns if name not in DROPPED_CODES]
    return nan_to_null(
        select_columns(
            lookup_join(joined_df, lookups),
            [*property_columns, *TABLE_SCHEMAS[PREDICTIONS], *LOOKUPS.values()],
        )
    )


def _filter_to_cutoff(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transactiondate") <= CUTOFF_DATE)


def build_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Build the extract from the nine source tables.

    The cutoff is applied after selecting each parcel's latest date, so a parcel that was resold
    after the cutoff is excluded entirely.
    """

    def load_homes_and_lookups() -> tuple[DataFrame, Lookups]:
        lookups = load_lookups(spark, source)
        return load_geolocated_homes(spark, source, lookups), lookups

    def load_predictions_and_hot_keys() -> tuple[DataFrame, HotKeys]:
        predictions = load(
            spark, source, PREDICTIONS, make_join_projection(TABLE_SCHEMAS[PREDICTIONS])
        )
        return predictions, HotKeys.find(predictions, PARCEL_KEY)

    (homes, lookups), (predictions, hot_keys) = run_in_parallel(
        spark, load_homes_and_lookups, load_predictions_and_hot_keys
    )
    return _filter_to_cutoff(
        _decode_extract(
            join_latest(predictions, homes, PARCEL_KEY, "transactiondate", hot_keys),
            homes,
            lookups,
        )
    )


def property_extract(
    spark: SparkSession, source: Source, *, cache: str | None = None
) -> DataFrame:
    """Return the cached extract, building it if needed. The source is not read when the cache is complete."""
    table = StoredTable(
        spark, f"{cache or new_scratch_path(spark, 'cache')}/property_extract"
    )
    return read_or_build_table(table, lambda: build_extract(spark, source))


def property_single_file_cache(
    spark: SparkSession, source: Source, *, file: str | None = None
) -> DataFrame:
    """Cache the extract as a single sorted CSV file and read it in parallel, adding each record's ``row_no``.

    If the file already exists, regardless of what wrote it, the source is not read.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in EXTRACT_COLUMNS.items()
    )
    file = file or f"{new_scratch_path(spark, 'cache')}/property_extract.csv"
    return read_or_create_csv_file(
        spark, file, schema, ["id", "logerror"], lambda: build_extract(spark, source)
    )


def homes_by_parcel(
    spark: SparkSession, source: Source, folder: str, rebuild: bool = False
) -> KeyedTable:
    """Return the geolocated homes in ``folder``, bucketed by parcel. Reads the source only on first use or rebuild."""
    table = BucketedTable(spark, f"{folder}/homes_by_parcel", PARCEL_KEY)
    return KeyedTable.stored(
        table, lambda: load_geolocated_homes(spark, source), rebuild
    )


class IncrementalExtract:
    """A persisted extract that supports upserting batches of new predictions in any order.

    Rows after the cutoff are stored but filtered out on read, so a late-arriving earlier prediction
    cannot reintroduce an excluded parcel. The first batch also writes the homes table alongside the
    extract. Later batches, from any process, read only the files that may contain their parcels.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        rebuild_roll: bool = False,
    ):
        self._spark = spark
        self._source = source
        self._output = output
        self._rebuild_roll = rebuild_roll
        self._rows = LatestRowsTable(
            StoredTable(spark, f"{output}/refreshed_extract"),
            PARCEL_KEY,
            "transactiondate",
        )

    def merge(self, predictions: DataFrame, batch: str) -> None:
        """Insert, replace or remove the parcels in a batch. Replaying an already merged batch is a no-op."""
        if not self._rows.table.has_batch(batch):
            homes, lookups = self._listings
            sales = select_columns(predictions, TABLE_SCHEMAS[PREDICTIONS])
            hot_keys = HotKeys.find(sales, PARCEL_KEY)
            joined_df = homes.join(
                latest_per_key(sales, PARCEL_KEY, "transactiondate", hot_keys),
                hot_keys,
                keys_from=sales,
            )
            self._rows.upsert(_decode_extract(joined_df, homes.rows, lookups), batch)

    @cached_property
    def _listings(self) -> Sequence[KeyedTable | Lookups]:
        load_homes = partial(
            homes_by_parcel, self._spark, self._source, self._output, self._rebuild_roll
        )
        return run_in_parallel(
            self._spark, load_homes, partial(load_lookups, self._spark, self._source)
        )

    def read(self) -> DataFrame:
        return _filter_to_cutoff(self._rows.read())


def refresh_extract(
    spark: SparkSession,
    source: Source,
    *,
    delivery: str,
    batch: str,
    output: str,
    rebuild_roll: bool = False,
) -> DataFrame:
    """Merge the predictions table in the ``delivery`` folder into the stored extract, once per batch name.

    ``rebuild_roll`` rebuilds the stored homes table from the source, for this and later batches.
    """
    extract = IncrementalExtract(spark, source, output, rebuild_roll)
    extract.merge(load(spark, delivery, PREDICTIONS), batch)
    return extract.read()


def recent_home_sales(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 14,
    cache: str | None = None,
    rebuild_roll: bool = False,
) -> DataFrame:
    """Join predictions from the last ``days`` days of data to the geolocated homes bucketed by parcel."""
    homes = homes_by_parcel(
        spark, source, cache or new_scratch_path(spark, "cache"), rebuild_roll
    )
    sales = load(spark, source, PREDICTIONS)
    [latest_date] = sales.select(F.max("transactiondate")).first()
    columns = [
        *LABELS,
        "transactiondate",
        "logerror",
        "regionidzip",
        "yearbuilt",
        "taxvaluedollarcnt",
    ]
    return join_with_listings(
        sales.filter(F.col("transactiondate") > F.date_sub(F.lit(latest_date), days)),
        homes,
        columns,
    )


def latest_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the predictions on each parcel's latest transaction date."""
    return nan_to_null(
        latest_per_key(load(spark, source, PREDICTIONS), PARCEL_KEY, "transactiondate")
    )


def decode_property_types(spark: SparkSession, source: Source) -> DataFrame:
    """Replace the seven type codes of every property with their descriptions."""
    return select_columns(
        load_decoded_properties(spark, source), [*LABELS, *LOOKUPS.values()]
    )


def last_sale_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parcel's latest transaction date and whether it falls after the extract's cutoff."""
    sales = drop_missing_rows(
        load(spark, source, PREDICTIONS), [*PARCEL_KEY, "transactiondate"]
    )
    dates = sales.groupBy(*PARCEL_KEY).agg(
        F.max("transactiondate").alias("last_date"), F.expr("count(*) AS n_sales")
    )
    return dates.withColumn("is_past_cutoff", F.col("last_date") > CUTOFF_DATE)


def single_family_homes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the decoded single-family properties that have coordinates, whether or not they were sold."""
    lookups = load_lookups(spark, source)
    return nan_to_null(
        lookup_join(load_geolocated_homes(spark, source, lookups), lookups).drop(
            *DROPPED_CODES
        )
    )


def previous_sale_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Join each prediction to the mean error on its parcel's previous sale date."""
    sales = nan_to_null(
        drop_missing_rows(
            load(spark, source, PREDICTIONS), [*PARCEL_KEY, "transactiondate"]
        )
    )
    grouped_sales = sales.groupBy(
        *PARCEL_KEY, F.col("transactiondate").alias("previous_date")
    )
    previous_sales = grouped_sales.agg(
        *parse_expressions("count(*) AS n_previous", "avg(logerror) AS previous_error")
    ).selectExpr(
        "parcelid AS sold_parcel",
        "lead(previous_date) OVER (PARTITION BY parcelid ORDER BY previous_date) AS next_date",
        "* EXCEPT (parcelid)",
    )
    join_keys = {"parcelid": "sold_parcel", "transactiondate": "next_date"}
    return salted_join(
        select_columns(sales, [*join_keys, "logerror"]), previous_sales, join_keys
    )


def extract_reconciliation(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Label each prediction with the rule, if any, that excludes it from the extract, and write counts per outcome."""
    sales = nan_to_null(
        select_columns(load(spark, source, PREDICTIONS), TABLE_SCHEMAS[PREDICTIONS])
    )
    properties = load_decoded_properties(spark, source, [LAND_USES])
    is_home = f"{LOOKUPS[LAND_USES]} = {text(LAND_USE)}"
    is_located = f"{is_home} AND {is_present(properties, 'latitude')} AND {is_present(properties, 'longitude')}"
    listings = properties.selectExpr(
        *PARCEL_KEY,
        "true AS is_listing",
        f"{is_home} AS is_home",
        f"{is_located} AS is_located",
    )
    count_exprs = (
        f"count_if(is_{kind}) AS n_{kind}" for kind in ("listing", "home", "located")
    )
    combined_df = sales.drop("logerror").unionByName(listings, allowMissingColumns=True)
    parcel_stats = combined_df.groupBy(*PARCEL_KEY).agg(
        *parse_expressions("max(transactiondate) AS last_date", *count_exprs)
    )
    outcome_expr = f"""CASE
        WHEN parcelid IS NULL OR transactiondate IS NULL THEN 'no_parcel_or_date'
        WHEN transactiondate < last_date THEN 'superseded'
        WHEN transactiondate > DATE '{CUTOFF_DATE}' THEN 'after_cutoff'
        WHEN n_listing = 0 THEN 'not_on_roll'
        WHEN n_home = 0 THEN 'other_land_use'
        WHEN n_located = 0 THEN 'no_location'
        ELSE 'kept' END AS outcome"""
    row_count_expr = "IF(outcome = 'kept', n_located, 0) AS n_extract_rows"
    outcomes_df = checkpoint_to_parquet(
        salted_join(sales, parcel_stats, PARCEL_KEY, "left").selectExpr(
            *sales.columns, outcome_expr, row_count_expr
        )
    )
    store(
        outcomes_df.groupBy("outcome").agg(F.expr("count(*) AS n_predictions")),
        output,
        "extract_outcomes",
    )
    return outcomes_df


JOBS = (
    property_extract,
    property_single_file_cache,
    refresh_extract,
    recent_home_sales,
    latest_predictions,
    decode_property_types,
    last_sale_dates,
    single_family_homes,
    previous_sale_errors,
    extract_reconciliation,
)
