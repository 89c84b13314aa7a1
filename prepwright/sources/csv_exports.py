"""Export CSV to an exact path for downstream tools, as a single sorted file or a directory of part files.

Rows are written in parallel to a hidden staging directory next to the target, and the output is renamed
into place only when complete. An interrupted job therefore never leaves partial output at the target.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepwright.functions.missing import value_or_null
from prepwright.sources.csv_files import format_header, read_csv_file, write_csv
from prepwright.sources.file_joins import join_files
from prepwright.sources.folders import HadoopPath

EXPORT_SCHEMA_FILE = "_schema.json"
PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.csv")


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a single new CSV file with a header, sorted in ascending order with missing values last."""
    spark = df.sparkSession
    target = HadoopPath(spark, path)
    if target.exists():
        raise FileExistsError(path)
    sort_keys = [F.expr(value_or_null(df, name)).asc_nulls_last() for name in order_by]
    with _staging_path(target) as staging:
        # Sorting samples its input first, so materialise the rows to avoid computing them twice.
        unsorted_path = staging.child("rows").path
        parts_dir = staging.child("parts")
        df.write.parquet(unsorted_path)
        # Break ties by row hash, then by source partition so that many identical rows do not skew the sort.
        tiebreakers = {"_row": F.expr("xxhash64(*)"), "_origin": F.spark_partition_id()}
        staged_df = (
            spark.read.schema(df.schema).parquet(unsorted_path).withColumns(tiebreakers)
        )
        write_csv(
            staged_df.orderBy(*sort_keys, *tiebreakers).drop(*tiebreakers),
            parts_dir.path,
            header=False,
        )
        part_matches = sorted(
            filter(None, map(PART_FILE_PATTERN.fullmatch, parts_dir.names())),
            key=lambda m: (int(m[1]), int(m[2])),
        )
        parts_dir.write_text("header", format_header(df.columns))
        join_files(
            spark, parts_dir, ["header", *(match[0] for match in part_matches)], "whole"
        )
        parts_dir.child("whole").move_to(target)


def read_or_create_csv_file(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    order_by: Sequence[str],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Read the file with ``read_csv_file``, first creating it from ``build()`` if it does not exist."""
    if not HadoopPath(spark, path).exists():
        write_csv_file(build(), path, order_by)
    return read_csv_file(spark, path, schema)


def export_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as a directory of CSV files at ``path``, replacing any previous export.

    The previous export is archived as a numbered version in the sibling directory ``_<name>.earlier``.
    Raises FileExistsError if the path exists and is not an export.
    """
    target = HadoopPath(df.sparkSession, path)
    if target.exists() and not target.has(EXPORT_SCHEMA_FILE):
        raise FileExistsError(f"{path} is there and is not an export")
    with _staging_path(target) as staging:
        write_csv(df, staging.path)
        staging.write_text(EXPORT_SCHEMA_FILE, df.schema.json())
        if target.exists():
            archive_dir = target.parent().child(f"_{target.name}.earlier")
            versions = (int(name) for name in archive_dir.names() if name.isdecimal())
            target.move_to(archive_dir.child(f"{max(versions, default=0) + 1:06d}"))
        staging.move_to(target)


@contextmanager
def _staging_path(target: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a unique staging path on the target's file system, and delete anything left there on exit."""
    staging = target.parent().child(f"_{target.name}.{uuid.uuid4().hex}")
    try:
        yield staging
    finally:
        staging.remove()
