"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepwright.functions.sql_text import parse_expressions
from prepwright.operators.joins import SideTable


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, line_no, raw_line)`` for every line of the files at ``path``, numbered from 1.

    Large files are split into blocks and read by multiple tasks. A first scan counts the lines in each
    block to compute the line number offsets that the second scan applies.
    """
    block_keys = ["file_name", "block"]
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS raw_line",
    )
    counts_df = lines_df.groupBy(*block_keys).agg(
        *parse_expressions("count(*) AS n_lines", "max(place) AS last_place")
    )
    offset_expr = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY block) - last_place AS shift"
    joined_df = SideTable.of(counts_df.selectExpr(*block_keys, offset_expr)).attach_to(
        lines_df, block_keys
    )
    return joined_df.selectExpr("file_name", "place + shift AS line_no", "raw_line")
