"""Helpers for Arrow tasks that process a few large rows, such as summaries or blocks of points."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepwright.session import setting

BATCH_BYTES = 2**22
BYTES_PER_ROW = 2**10


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to the ``map_rows`` output batch size.

    Large rows would otherwise fill Spark's much larger default batches, and each task holds several
    copies of a batch in memory.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
    schema: str,
) -> DataFrame:
    """Apply a row-yielding function with ``mapInArrow``, buffering its output into batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            n_bytes += BYTES_PER_ROW + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row for batch in batches for row in batch.to_pylist())
