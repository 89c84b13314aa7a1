"""Test helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import contextlib
import importlib
import io
import re
import tracemalloc
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]",
        get_physical_plan(df),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows output by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_scratch_rows_written(
    spark: SparkSession, action: Callable[[], object]
) -> Counter[tuple[str, ...]]:
    """Count the intermediate rows the action writes to the checkpoint directory, keyed by column names."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*/step-*/*.parquet"))
    row_counts = Counter()
    action()
    for path in set(checkpoint_dir.glob("*/step-*/*.parquet")) - existing_files:
        row_counts[tuple(pq.read_schema(path).names)] += pq.read_metadata(path).num_rows
    return row_counts


def measure_max_task_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS _produced_by")
        .toArrow()["_produced_by"]
        .to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(group_id))


def measure_max_fetched_rows(
    monkeypatch: pytest.MonkeyPatch, action: Callable[[], object]
) -> int:
    """Return the maximum number of rows the action collects to the driver in a single call."""
    row_counts = [0]

    def track_row_counts(fetch: Callable) -> Callable:
        def wrapper(df: DataFrame):
            rows = fetch(df)
            row_counts.append(len(rows))
            return rows

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(
                ClassicDataFrame,
                name,
                track_row_counts(getattr(ClassicDataFrame, name)),
            )
        action()
    return max(row_counts)


def measure_peak_python_memory(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the largest input batch size and peak extra allocation, in bytes, among the action's mapInArrow tasks."""
    batch_sizes, peak_allocations = (
        spark.sparkContext.accumulator([], AddingAccumulatorParam([])) for _ in range(2)
    )
    original_map_in_arrow = ClassicDataFrame.mapInArrow

    def record_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_sizes.add([batch.nbytes])
        return batch

    def traced_map_in_arrow(df: DataFrame, func: Callable, schema: object) -> DataFrame:
        def traced_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Arrow imports pandas lazily; import it before tracing so it isn't attributed to a worker's first task.
            importlib.import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(map(record_batch_size, batches))
                peak_allocations.add([tracemalloc.get_traced_memory()[1]])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, traced_func, schema)

    with monkeypatch.context() as patch:
        patch.setattr(ClassicDataFrame, "mapInArrow", traced_map_in_arrow)
        action()
    return max(batch_sizes.value), max(peak_allocations.value)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return list(
        Counter(
            df.selectExpr("spark_partition_id() AS task").toArrow()["task"].to_pylist()
        ).values()
    )
