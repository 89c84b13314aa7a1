"""Streaming jobs for property listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from prepwright.operators.columns import columns_of_type
from prepwright.operators.moments import STD_EXPR, column_moments
from prepwright.sources.stored import StoredTable
from prepwright.streaming.batches import start_foreach_batch


def keep_column_profile(
    properties: DataFrame, *, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the missing count, mean, standard deviation, minimum and maximum of every double column."""
    table = StoredTable(properties.sparkSession, f"{output}/column_profile")
    moments_df = column_moments(properties, columns_of_type(properties, DoubleType))

    def write_profile(profile_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Evaluate replayed batches too: Spark only commits aggregation state when the batch is computed.
            profile_df.write.format("noop").mode("append").save()
        else:
            table.replace(profile_df, batch_id)

    stats_df = moments_df.selectExpr(
        "column_name", "n_present", "n_missing", "mean", STD_EXPR, "minimum", "maximum"
    )
    return start_foreach_batch(stats_df, write_profile, table, every, mode="complete")
