"""Jobs that ingest raw CSV data and export the property table as CSV.

Input is read from the source's table of raw lines, or from the CSV files at ``files`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepwright.operators.columns import select_columns
from prepwright.operators.csv_lines import (
    LINE_COLUMNS,
    infer_types,
    parse_by_header,
    parse_by_position,
)
from prepwright.operators.outliers import FENCE_FACTOR
from prepwright.operators.sampling import SEED
from prepwright.operators.summary import summarise
from prepwright.plans.customers import KEY
from prepwright.plans.segments import with_segment_clusters
from prepwright.session import run_in_parallel
from prepwright.sources.catalog import (
    TABLE_SCHEMAS,
    CUSTOMERS,
    EXPORT_LINES,
    FLOWERS,
    PROPERTIES,
    Source,
    load,
)
from prepwright.sources.csv_exports import export_csv
from prepwright.sources.csv_files import read_csv
from prepwright.sources.scratch import checkpoint_to_parquet, new_scratch_path
from prepwright.sources.stored import write_tables_in_parallel
from prepwright.sources.text_lines import read_lines


def _read_raw_lines(
    spark: SparkSession, source: Source, files: str | None, dataset: str | None = None
) -> DataFrame:
    if files is not None:
        return read_lines(spark, files)
    lines = load(spark, source, EXPORT_LINES)
    return lines if dataset is None else lines.filter(lines.dataset == dataset)


def _write_by_status(
    parsed_df: DataFrame, dataset: str, output: str | None
) -> DataFrame:
    """Write valid rows to a typed table and quarantine rejected lines in their raw form."""
    parsed_df = checkpoint_to_parquet(parsed_df)
    tables = {
        f"accepted_{dataset}": parsed_df.filter("status = 'ok'").drop(
            "raw_line", "status"
        ),
        f"rejected_{dataset}": parsed_df.filter("status = 'rejected'").selectExpr(
            *LINE_COLUMNS
        ),
    }
    write_tables_in_parallel(parsed_df.sparkSession, tables, output)
    return parsed_df.drop("raw_line")


def customer_csv_load(
    spark: SparkSession,
    source: Source,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate raw customer CSV lines against the declared schema and quarantine invalid lines."""
    lines = _read_raw_lines(spark, source, files, "customers")
    return _write_by_status(
        parse_by_position(lines, TABLE_SCHEMAS[CUSTOMERS]), "customers", output
    )


def customer_csv_study(
    spark: SparkSession,
    source: str,
    *,
    fence_factor: float = FENCE_FACTOR,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Load customer CSV files from the source directory, quarantine invalid lines, and profile and segment the rest."""
    output = output or new_scratch_path(spark, "output")
    parsed_df = customer_csv_load(spark, source, files=source, output=output)
    valid_df = select_columns(
        parsed_df.filter("status = 'ok'"), TABLE_SCHEMAS[CUSTOMERS]
    )
    segmented_df, _ = run_in_parallel(
        spark,
        lambda: with_segment_clusters(valid_df, seed),
        lambda: summarise(valid_df, KEY, fence_factor).store(f"{output}/summary"),
    )
    return segmented_df


def flower_csv_load(
    spark: SparkSession,
    source: Source,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse raw flower CSV lines into one typed table, handling differences in header spelling and column order."""
    lines = _read_raw_lines(spark, source, files, "flowers")
    return _write_by_status(
        parse_by_header(lines, TABLE_SCHEMAS[FLOWERS]), "flowers", output
    )


def csv_type_inference(
    spark: SparkSession, source: Source, *, files: str | None = None
) -> DataFrame:
    """Infer the column types of every raw CSV file from all its lines."""
    return infer_types(_read_raw_lines(spark, source, files))


def property_csv_export(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export the property table as CSV, overwriting any previous export, and read the result back.

    The ``properties_csv`` directory contains only the current files, so any CSV reader can load it directly.
    """
    properties = load(spark, source, PROPERTIES)
    export_dir = f"{output or new_scratch_path(spark, 'output')}/properties_csv"
    export_csv(properties, export_dir)
    return read_csv(spark, export_dir, properties.schema)


JOBS = (
    customer_csv_load,
    customer_csv_study,
    flower_csv_load,
    csv_type_inference,
    property_csv_export,
)
