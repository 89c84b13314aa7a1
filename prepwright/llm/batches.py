"""Helpers for processing text with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepwright.llm.arrays import run_start_mask, runs
from prepwright.session import get_shuffle_partitions

# Intermediate arrays use tens of bytes per byte of text; this keeps them close to the CPU cache size.
SLICE_BYTES = 2**19
# Spark tracks every pair of map and reduce tasks, so a shuffle cannot have millions of partitions.
MAX_PARTITIONS = 2**15

Columns = Sequence[Any]


def iter_slices(
    batches: Iterable[Any], slice_bytes: int = SLICE_BYTES
) -> Iterator[Any]:
    """Split batches with a ``text`` field into slices of about ``slice_bytes``, without splitting any text."""
    for batch in batches:
        texts = (
            batch.field("text") if isinstance(batch, pa.StructArray) else batch["text"]
        )
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
        for start, length in zip(*runs(run_start_mask(slice_ids))):
            yield batch.slice(start, length)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It returns the output columns, which may have any number of rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, slice_bytes):
            yield pa.record_batch(list(func(batch)), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def repartition_round_robin(
    df: DataFrame, group_id_col: str, n_groups: int
) -> DataFrame:
    """Assign groups to partitions round-robin by the zero-based ID in ``group_id_col``.

    Each group gets its own partition, up to the larger of MAX_PARTITIONS and the session's shuffle
    partition count. Beyond that, a task processes several groups sequentially.
    """
    return df.repartitionById(
        min(n_groups, max(MAX_PARTITIONS, get_shuffle_partitions(df.sparkSession))),
        group_id_col,
    )


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_slices``, but apply ``func`` to whole groups. The caller must bound the group size."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=output_schema
        )

    return df.groupBy(*by).applyInArrow(process_group, schema)


def apply_text_udf(
    func: Callable[..., pa.Array],
    data_type: str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to slices of ``text`` and any extra columns."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(batches, slice_bytes):
            yield func(*batch.flatten())

    fields = [
        text.alias("text"),
        *(column.alias(f"other_{i}") for i, column in enumerate(extra_cols)),
    ]
    return F.arrow_udf(process_batches, data_type)(F.struct(*fields))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
