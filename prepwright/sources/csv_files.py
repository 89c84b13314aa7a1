"""Read and write CSV files that round-trip losslessly, with a header and no index column."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepwright.functions.csv_fields import (
    NULL_MARKERS,
    nullify_markers,
    inferred_type,
    cast_or_fail,
)
from prepwright.functions.missing import is_present, nan_to_null
from prepwright.functions.sql_text import quote_identifiers, quote_identifier, text
from prepwright.operators.columns import require_columns
from prepwright.sources.csv_records import (
    IrregularQuotingError,
    read_records,
    split_lines,
)

# RFC 4180 quoting in UTF-8, preserving whitespace, NUL characters and fractional seconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Keep files small, because Spark's native reader cannot split a multiline CSV file across tasks.
ROWS_PER_FILE = 500_000
# The character that ``from_csv`` treats as the line separator, regardless of its options.
PARSER_LINE_END = "\uffff"


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a new directory of CSV files. Null and NaN become empty fields; empty strings become ``""``."""
    if (
        len(df.columns) == 1
        and not df.filter(f"NOT {is_present(df, df.columns[0])}").isEmpty()
    ):
        raise ValueError(
            "A missing value in a table of one column would be a blank line, which readers skip"
        )
    writer = nan_to_null(df).write.options(**CSV_OPTIONS, **TIME_FORMATS)
    writer.options(lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, header=header, compression="none"
    )


def format_header(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_csv``. A header or value that does not match the schema fails the job."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=_generate_null_marker(), lineSep="\n"
    )
    return reader.csv(paths, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_csv_file(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    row_number_col: str = "row_no",
) -> DataFrame:
    """Read a single file of any size in parallel, adding a zero-based record number in ``row_number_col``.

    Columns are matched by name, so files from other tools may have extra columns or a different order.
    An unquoted empty field is null, and ``""`` is an empty string. A malformed record fails the job.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = _read_fields_in_splits(
        spark, path, _read_with_native_reader(spark, path).columns, forgiving=False
    )
    require_columns(raw_df, fields.names)
    cast_exprs = (
        f"{cast_or_fail(quote_identifier(f.name), f.dataType.simpleString())} AS {quote_identifier(f.name)}"
        for f in fields
    )
    return raw_df.selectExpr(
        f"_record_no - 1 AS {quote_identifier(row_number_col)}", *cast_exprs
    )


def read_csv_fields(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = NULL_MARKERS,
    multi_line: bool = True,
) -> DataFrame:
    """Read all columns as strings, named by the header. Empty fields and ``null_markers`` become null.

    Large files are split across tasks even if fields contain line breaks or stray quotes. Only an unclosed
    quote or CR-only line endings force a fallback to Spark's native reader, with one task per file.
    """
    raw_df = _read_with_native_reader(spark, path, multi_line)
    if multi_line and _needs_splitting(split_lines(spark, path), raw_df):
        with suppress(IrregularQuotingError):
            raw_df = _read_fields_in_splits(
                spark, path, raw_df.columns, forgiving=True
            ).drop("_record_no")
    columns = quote_identifiers(raw_df.columns)
    return raw_df.selectExpr(
        *(f"{nullify_markers(name, ['', *null_markers])} AS {name}" for name in columns)
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = NULL_MARKERS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files and infer each column's type as bigint, double or string.

    Types are inferred from all rows. Spark's schema inference supports only one null marker, and would
    treat a numeric column containing any other as string. Disable ``multi_line`` if no field contains
    a line break, which saves a scan of large files.
    """
    raw_df = read_csv_fields(spark, path, null_markers, multi_line)
    columns = quote_identifiers(raw_df.columns)
    [types] = raw_df.selectExpr(*map(inferred_type, columns)).collect()
    return raw_df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in zip(columns, types)
        )
    )


def _read_with_native_reader(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=multi_line, enforceSchema=False
    )


def _needs_splitting(lines_df: DataFrame, native_df: DataFrame) -> bool:
    """Return whether a file is too large for one task, or the first header ends with CRLF.

    In a CRLF file, Spark's native reader would convert a quoted CRLF to LF.
    """
    if lines_df.rdd.getNumPartitions() > native_df.rdd.getNumPartitions():
        return True
    return any(
        is_crlf for (is_crlf,) in lines_df.select(F.col("value").endswith("\r")).take(1)
    )


def _read_fields_in_splits(
    spark: SparkSession, path: str, columns: Sequence[str], forgiving: bool
) -> DataFrame:
    """Return ``_record_no`` and the string fields of each data record. Every file's header must match ``columns``."""
    positional_cols = [f"field{index}" for index in range(len(columns))]
    parsed_df = _parse_records(
        read_records(spark, path, forgiving),
        positional_cols,
        "PERMISSIVE" if forgiving else "FAILFAST",
    )
    header = f"to_json(array({', '.join(f'lower({col})' for col in positional_cols)}))"
    expected = (
        f"to_json(array({', '.join(f'lower({text(name)})' for name in columns)}))"
    )
    header_check = f"IF({header} = {expected}, false, raise_error('A CSV header is ' || {header} || ', not ' || {expected}))"
    alias_exprs = (
        f"{col} AS {quote_identifier(name)}"
        for col, name in zip(positional_cols, columns)
    )
    return parsed_df.filter(f"IF(record_no > 0, true, {header_check})").selectExpr(
        "record_no AS _record_no", *alias_exprs
    )


def _parse_records(
    records_df: DataFrame, columns: Sequence[str], mode: str
) -> DataFrame:
    """Return ``record_no`` and each record's parsed fields. PARSER_LINE_END is swapped with LF during parsing."""
    separators = f"\n{PARSER_LINE_END}"

    def swap_separators(name: str) -> str:
        return f"IF(is_swapped, translate({name}, {text(separators)}, {text(separators[::-1])}), {name})"

    # Without a line separator, the parser would duplicate a stray quote at the end of a record.
    line = F.expr(f"{swap_separators('record')} || {text(PARSER_LINE_END)}")
    options = {
        **CSV_OPTIONS,
        "header": "false",
        "nullValue": _generate_null_marker(),
        "mode": mode,
    }
    parsed = F.from_csv(line, ", ".join(f"{col} string" for col in columns), options)
    flagged_df = records_df.withColumn(
        "is_swapped", F.col("record").contains(PARSER_LINE_END)
    )
    # The generator blocks predicate pushdown, so a downstream filter never causes a record to be parsed twice.
    parsed_df = flagged_df.select("record_no", "is_swapped", F.inline(F.array(parsed)))
    return parsed_df.selectExpr(
        "record_no", *(f"{swap_separators(col)} AS {col}" for col in columns)
    )


def _generate_null_marker() -> str:
    """Return a random null marker. Spark's default, the empty string, would also read a quoted "" as null.

    Unquoted empty fields are null under any marker, so one that never occurs in the data keeps the two distinct.
    """
    return uuid.uuid4().hex
