"""Validating raw CSV lines and inferring their types.

The input has one row per line: ``(file_name, line_no, raw_line)``, where line 1 is the header. Lines
are validated independently within their partitions, so a malformed line affects no other and a large
file is not a bottleneck. Only the headers are exchanged between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from prepwright.functions.csv_fields import (
    nullify_markers,
    inferred_type,
    split_fields,
    cast_or_null,
)
from prepwright.functions.sql_text import parse_expressions, quote_identifier, text
from prepwright.operators.joins import SideTable

LINE_COLUMNS = ("file_name", "line_no", "raw_line")


def _parse_headers(lines: DataFrame) -> DataFrame:
    names_expr = f"{split_fields('raw_line')} AS names"
    return lines.filter("line_no = 1 AND raw_line <> ''").selectExpr(
        "file_name", "raw_line AS header", names_expr
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no <> 1 AND raw_line <> ''")


def _parse_and_validate(
    lines: DataFrame,
    schema: Mapping[str, str],
    positions: Sequence[str],
    has_header: str,
) -> DataFrame:
    """Parse and validate each line. ``positions`` holds a SQL expression for each column's zero-based field index."""
    split_df = lines.selectExpr("*", f"{split_fields('raw_line')} AS fields")
    text_df = split_df.selectExpr(
        *LINE_COLUMNS,
        f"{has_header} AND size(fields) = {len(schema)} AS is_whole",
        *(
            f"{nullify_markers(f'get(fields, {position})')} AS text{i}"
            for i, position in enumerate(positions)
        ),
    )
    cast_exprs = (
        cast_or_null(f"text{i}", data_type) + f" AS value{i}"
        for i, data_type in enumerate(schema.values())
    )
    typed_df = text_df.selectExpr("*", *cast_exprs)
    casts_valid = " AND ".join(
        f"(text{i} IS NULL OR value{i} IS NOT NULL)" for i in range(len(schema))
    )
    return typed_df.selectExpr("*", f"is_whole AND {casts_valid} AS is_ok").selectExpr(
        *LINE_COLUMNS,
        "IF(is_ok, 'ok', 'rejected') AS status",
        *(
            f"IF(is_ok, value{i}, NULL) AS {quote_identifier(name)}"
            for i, name in enumerate(schema)
        ),
    )


def parse_by_position(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse the fields in the order of ``schema``, which maps column names to types.

    Returns ``(file_name, line_no, raw_line, status, *schema)`` for each non-empty data line. A line
    with the wrong number of fields, or a value that cannot be cast to its type, is 'rejected' and has
    null in every field; the others are 'ok'.
    """
    return _parse_and_validate(
        _data_lines(lines),
        schema,
        [str(position) for position in range(len(schema))],
        "true",
    )


def parse_by_header(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Like ``parse_by_position``, but resolve each column by name from its file's header.

    Header names are lowercased and their dots replaced with underscores before matching. Every line of
    a file is rejected unless its header contains exactly the schema's columns.
    """
    normalised_names = (
        "transform(names, name -> replace(lower(name), '.', '_')) AS names"
    )
    expected_names = f"array({', '.join(map(text, schema))})"
    positions = (
        f"transform({expected_names}, name -> int(array_position(names, name)) - 1)"
    )
    layouts_df = (
        _parse_headers(lines)
        .selectExpr("file_name", normalised_names)
        .selectExpr(
            "file_name",
            f"IF(sort_array(names) = sort_array({expected_names}), {positions}, NULL) AS places",
        )
    )
    joined_df = SideTable.of(layouts_df).attach_to(_data_lines(lines), ["file_name"])
    return _parse_and_validate(
        joined_df,
        schema,
        [f"places[{i}]" for i in range(len(schema))],
        "places IS NOT NULL",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, column_no, column_name, inferred_type, n_present)`` for every header field.

    Inference uses every line with the same field count as the header, excluding repeated headers.
    A column with no values defaults to string.
    """
    headers = SideTable.of(_parse_headers(lines))
    data_df = headers.attach_to(_data_lines(lines), ["file_name"], "inner").filter(
        "raw_line <> header"
    )
    fields_df = data_df.selectExpr(
        "file_name", "size(names) AS width", f"{split_fields('raw_line')} AS fields"
    ).selectExpr(
        "file_name",
        "posexplode(IF(size(fields) = width, fields, NULL)) AS (place, field)",
    )
    inferred_df = (
        fields_df.selectExpr(
            "file_name", "place", f"{nullify_markers('field')} AS value"
        )
        .groupBy("file_name", "place")
        .agg(
            *parse_expressions(
                f"{inferred_type('value')} AS inferred_type",
                "count(value) AS n_present",
            )
        )
    )
    columns_df = headers.rows.selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    return columns_df.join(inferred_df, ["file_name", "place"], "left").selectExpr(
        "file_name",
        "place + 1 AS column_no",
        "column_name",
        "coalesce(inferred_type, 'string') AS inferred_type",
        "coalesce(n_present, 0) AS n_present",
    )
