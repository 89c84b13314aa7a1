"""Source table catalog: declared schemas and functions to load tables by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from prepwright.functions.sql_text import quote_identifier, text
from prepwright.session import run_in_parallel
from prepwright.sources.csv_files import read_csv_fields
from prepwright.sources.database import Database
from prepwright.sources.folders import HadoopPath
from prepwright.sources.scratch import checkpoint_to_parquet

Source = str | Database

PROPERTIES = "properties_2017"
PREDICTIONS = "predictions_2017"
CUSTOMERS = "mall_customers"
FLOWERS = "flowers"
EXPORT_LINES = "export_lines"

# Maps each lookup table to its description column. The key column is the table name plus "id".
LOOKUPS = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    PROPERTIES: {
        "id": "bigint",
        "parcelid": "bigint",
        **{f"{lookup}id": "bigint" for lookup in LOOKUPS},
        "buildingqualitytypeid": "int",
        "decktypeid": "int",
        "pooltypeid10": "int",
        "pooltypeid2": "int",
        "pooltypeid7": "int",
        "fips": "int",
        "regionidzip": "bigint",
        "latitude": "double",
        "longitude": "double",
        "unitcnt": "double",
        "bathroomcnt": "double",
        "fullbathcnt": "double",
        "bedroomcnt": "double",
        "garagecarcnt": "double",
        "poolcnt": "double",
        "calculatedfinishedsquarefeet": "double",
        "lotsizesquarefeet": "double",
        "yearbuilt": "double",
        "assessmentyear": "int",
        "taxvaluedollarcnt": "double",
        "taxamount": "double",
        "taxdelinquencyflag": "string",
        "propertyzoningdesc": "string",
        "legaldescription": "string",
    },
    PREDICTIONS: {
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
    },
    CUSTOMERS: {
        "customer_id": "bigint",
        "gender": "string",
        "age": "int",
        "annual_income": "int",
        "spending_score": "int",
    },
    FLOWERS: {
        "specimen_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
    },
    EXPORT_LINES: {
        "file_name": "string",
        "line_no": "bigint",
        "dataset": "string",
        "raw_line": "string",
    },
    **{
        lookup: {f"{lookup}id": "bigint", description: "string"}
        for lookup, description in LOOKUPS.items()
    },
}

# Columns whose quantiles partition each table for parallel JDBC reads. Later columns split skewed values of the first.
SPLIT_COLUMNS = {
    PROPERTIES: "id",
    PREDICTIONS: "transactiondate, parcelid, logerror",
    CUSTOMERS: "customer_id",
    FLOWERS: "specimen_id",
    EXPORT_LINES: "line_no",
}


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def row_hash_sql(table: str) -> str:
    """Return SQL for a hash that identifies each row of a loaded table, including duplicates, without grouping.

    The hash includes the file path relative to the table and the row index, so it is stable across reads
    of the same files regardless of the table's location. Checkpointed files are identified by part number.
    """
    path_col = "_metadata.file_path"
    name_col = "_metadata.file_name"
    table_dir = text(f"/{table}.parquet")
    part_number = (
        f"substring_index({name_col}, '-', 2) || substring_index({name_col}, '-', -1)"
    )
    file_id = f"IF(contains({path_col}, {table_dir}), substring_index({path_col}, {table_dir}, -1), {part_number})"
    return f"xxhash64({file_id}, _metadata.row_index, *)"


def load(
    spark: SparkSession,
    source: Source,
    table: str,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load a table from a database or a directory, trying ``<table>.parquet`` and then ``<table>.csv``.

    A missing declared column fails the job; Spark would otherwise read it as all null. Declared columns
    are cast to their declared types, and extra columns pass through. Database and CSV tables are
    checkpointed so that multi-pass jobs see consistent rows and parse them only once. ``narrow`` applies
    filters and projections before the checkpoint, so they can be pushed down to the database.
    """
    if isinstance(source, Database):
        split_on = {**SPLIT_COLUMNS, **source.split_columns}.get(table)
        return checkpoint_to_parquet(
            narrow(
                _cast_to_declared_schema(
                    source.query(spark, f"SELECT * FROM {table}", split_on), table
                )
            )
        )
    try:
        parquet_df = spark.read.parquet(f"{source}/{table}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or not HadoopPath(
            spark, source
        ).has(f"{table}.csv"):
            raise
        return checkpoint_to_parquet(
            narrow(
                _cast_to_declared_schema(
                    read_csv_fields(spark, f"{source}/{table}.csv"), table
                )
            )
        )
    return narrow(_cast_to_declared_schema(parquet_df, table))


def _cast_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    declared_types = TABLE_SCHEMAS[table]
    actual_types = dict(df.dtypes)
    missing_columns = [name for name in declared_types if name not in actual_types]
    if missing_columns:
        raise ValueError(f"Table {table} lacks the columns {missing_columns}")
    casts = {
        name: data_type
        for name, data_type in declared_types.items()
        if actual_types[name] != data_type
    }
    return (
        df.withColumns(
            {
                name: df[quote_identifier(name)].cast(data_type)
                for name, data_type in casts.items()
            }
        )
        if casts
        else df
    )


def load_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Load multiple tables, listing their files concurrently."""
    return run_in_parallel(
        spark, *(partial(load, spark, source, table) for table in tables)
    )
