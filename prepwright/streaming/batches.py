"""File stream sources and exactly-once micro-batch writes to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from prepwright.operators.moments import merge_moments
from prepwright.sources.catalog import get_schema_ddl
from prepwright.sources.folders import HadoopPath
from prepwright.sources.stored import StoredTable


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    ``table`` is the first table that ``process_batch`` writes to. The checkpoint is stored next to it
    under ``_progress/<table>``, so jobs can share an output directory. With a trigger ``interval`` such
    as "5 minutes" the query runs until stopped; without one it processes the available data and
    terminates. On restart Spark may replay the last batch with the same ID, which lets the table skip
    it if it is already committed.
    """
    output_dir, table_name = table.path.rsplit("/", 1)
    checkpoint_dir = f"{output_dir}/_progress/{table_name}"
    if (
        table.has_batches()
        and not HadoopPath(table.spark, f"{checkpoint_dir}/offsets").names()
    ):
        raise RuntimeError(
            f"{table.path} holds batches, but their progress in {checkpoint_dir} is gone. New batches would reuse old "
            "numbers and be skipped; restore the progress or choose another output folder"
        )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def add_moments(
    table: StoredTable, moments_df: DataFrame, group_cols: Sequence[str], batch_id: int
) -> None:
    """Merge a batch's moments into ``table``. State is one row per group, regardless of stream length."""
    if table.exists():
        moments_df = merge_moments(table.read().unionByName(moments_df), group_cols)
    table.replace(moments_df, batch_id)
