"""Global row numbers, ranks and running totals without an unpartitioned window.

An unpartitioned window sends every row to one task. Here rows are range-partitioned into slices using
sampled boundary keys. Each slice gets its own window, offset by the sizes of the preceding slices.
The boundaries are literals in the plan, so a retried task sees the same slices. They affect only
how balanced the slices are, never the result.

These operators scan their input several times; pass a stored or checkpointed table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from prepwright.functions.missing import is_present, value_or_null
from prepwright.functions.search import with_bin_index
from prepwright.functions.sql_text import (
    quote_identifiers,
    json_literal,
    join_identifiers,
    quote_identifier,
)
from prepwright.operators.columns import drop_missing_rows
from prepwright.operators.joins import SideTable
from prepwright.session import (
    get_merge_level_sizes,
    estimate_max_tasks,
    get_shuffle_partitions,
)

ROWS_PER_SLICE = 1_000_000
MIN_ROWS_PER_SLICE = 1_000
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 100
MAX_SAMPLES = 1_000_000
MAX_MERGED_ROWS = 250_000
# monotonically_increasing_id() starts each partition's IDs at a multiple of this value.
IDS_PER_TASK = 2**33


def sort_key(df: DataFrame, order_by: Sequence[str]) -> tuple[Column, StructType]:
    """Return a struct sort key (ascending, missing values last) and its schema."""
    fields, key_type = [], StructType()
    for i, name in enumerate(order_by):
        fields += [f"NOT {is_present(df, name)}", value_or_null(df, name)]
        key_type.add(f"missing{i}", BooleanType()).add(
            f"value{i}", df.schema[name].dataType
        )
    return F.expr(f"struct({', '.join(fields)})").cast(key_type), key_type


class SliceBoundaries:
    """Boundaries that split a table into balanced sort key ranges, one per task and at most MAX_SLICES."""

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        per_core: int = 1,
        n_rows: int | None = None,
    ):
        self.key, self.key_type = sort_key(df, order_by)
        self.n_rows = df.count() if n_rows is None else n_rows
        target_parallelism = min(
            per_core * df.sparkSession.sparkContext.defaultParallelism,
            self.n_rows // MIN_ROWS_PER_SLICE,
        )
        self.n_tasks = min(
            MAX_SLICES, max(2, target_parallelism, self.n_rows // ROWS_PER_SLICE)
        )
        n_samples = min(MAX_SAMPLES, self.n_tasks * SAMPLES_PER_SLICE)
        sample_df = df.sample(n_samples / max(self.n_rows, n_samples), seed=0)
        boundaries_expr = f"transform(sequence(1L, {self.n_tasks - 1}), i -> get(keys, int(i * size(keys) / {self.n_tasks})))"
        boundaries_df = sample_df.select(
            F.sort_array(F.collect_list(self.key)).alias("keys")
        ).selectExpr(f"to_json({boundaries_expr})")
        self._cuts = json_literal(
            boundaries_df.first()[0], f"array<{self.key_type.simpleString()}>"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which is non-decreasing in the sort key, and ``_task``, the target partition.

        A key equal to a boundary gets its own odd-numbered slice, and keys between two boundaries share
        an even-numbered one. Any hot key frequent enough to overfill a slice becomes a boundary.
        """
        keyed_df = df.withColumns({"_key": self.key, "_cuts": self._cuts})
        binned_df = with_bin_index(
            keyed_df,
            lambda boundary_no: f"get(_cuts, {boundary_no} - 1) < _key",
            self.n_tasks - 1,
            "_task",
        )
        slice_expr = "2 * _task + int(get(_cuts, _task) <=> _key) AS _slice"
        return binned_df.selectExpr(*quote_identifiers(df.columns), "_task", slice_expr)

    def starts(self, labelled: DataFrame) -> list[int]:
        """Return the starting row offset of each slice, followed by the total row count."""
        slice_sizes = dict(labelled.groupBy("_slice").count().collect())
        return list(
            accumulate(
                (slice_sizes.get(slice_id, 0) for slice_id in range(2 * self.n_tasks)),
                initial=0,
            )
        )

    def deal(self, labelled: DataFrame) -> DataFrame:
        """Repartition by ``_task``, so that a window partitioned by ``_task`` needs no further shuffle."""
        return labelled.repartitionById(self.n_tasks, "_task")

    def deal_with_starts(self, labelled: DataFrame) -> DataFrame:
        return self.deal(labelled).withColumn(
            "_starts", json_literal(json.dumps(self.starts(labelled)), "array<bigint>")
        )


def with_position(
    df: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number in ascending order, missing values last. The sort key must be unique."""
    slices = SliceBoundaries(df, order_by)
    position_expr = f"_starts[_slice] + row_number() OVER (PARTITION BY _task, _slice ORDER BY {_ascending_order_sql(df, order_by)})"
    partitioned_df = slices.deal_with_starts(slices.label(df))
    return partitioned_df.selectExpr(
        *quote_identifiers(df.columns), f"{position_expr} AS {quote_identifier(name)}"
    )


def with_average_rank(
    df: DataFrame, column: str, name: str = "average_rank"
) -> DataFrame:
    """Add a 1-based rank by ``column``, averaging ties. Rows where ``column`` is missing are dropped."""
    present_df = drop_missing_rows(df, [column])
    slices = SliceBoundaries(present_df, [column])
    # All rows in an odd-numbered slice tie, so their rank follows from the slice offsets and they can
    # go to any partition. Hashing them across partitions avoids skew from a hot key.
    task_expr = f"IF(_slice % 2 = 1, hash(spark_partition_id(), {join_identifiers(df.columns)}), _task)"
    window = f"OVER (PARTITION BY _task, _slice ORDER BY {quote_identifier(column)})"
    rank_expr = f"""IF(_slice % 2 = 1,
        (_starts[_slice] + 1 + _starts[_slice + 1]) / 2,
        _starts[_slice] + (rank() {window} + count(*) {window}) / 2)"""
    partitioned_df = slices.deal_with_starts(
        slices.label(present_df).withColumn("_task", F.expr(task_expr))
    )
    return partitioned_df.selectExpr(
        *quote_identifiers(df.columns), f"{rank_expr} AS {quote_identifier(name)}"
    )


def with_preceding_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the running total of each weight within its group, excluding the current row.

    The sort key must be unique within a group. A large group spans many slices, and small groups
    share one.
    """
    slices = SliceBoundaries(df, [*by, *order_by])
    labelled_df = slices.label(df)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_slice_window = (
        f"OVER (PARTITION BY {join_identifiers(by)} ORDER BY _slice {preceding_frame})"
    )
    within_slice_window = f"OVER (PARTITION BY _task, _slice, {join_identifiers(by)} ORDER BY {_ascending_order_sql(df, order_by)} {preceding_frame})"
    sum_exprs = dict(
        enumerate(f"sum({quote_identifier(weight)})" for weight in weights)
    )
    keys = ["_slice", *quote_identifiers(by)]
    slice_totals_df = labelled_df.groupBy(*keys).agg(
        *(F.expr(f"coalesce({sum_exprs[i]}, 0) AS _size{i}") for i in sum_exprs)
    )
    offsets = slice_totals_df.selectExpr(
        *keys,
        *(f"sum(_size{i}) {cross_slice_window} AS _carried{i}" for i in sum_exprs),
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per slice remains.
    offsets = SideTable.counted(
        offsets.filter("_carried0 IS NOT NULL"), 2 * slices.n_tasks
    )
    local_sums_df = slices.deal(labelled_df).selectExpr(
        "*", *(f"{sum_exprs[i]} {within_slice_window} AS _within{i}" for i in sum_exprs)
    )
    total_exprs = (
        f"coalesce(_carried{i}, 0) + coalesce(_within{i}, 0) AS {quote_identifier(weights[i] + '_before')}"
        for i in sum_exprs
    )
    return offsets.attach_to(local_sums_df, ["_slice", *by]).selectExpr(
        *quote_identifiers(df.columns), *total_exprs
    )


def trim_tails(df: DataFrame, order_by: Sequence[str], fraction: float) -> DataFrame:
    """Remove ``floor(fraction * n)`` rows from each end of the sort order. The sort key must be unique.

    Only the two small slices that contain the cutoffs are sorted. The result is a plain filter on ``df``.
    """
    return df.filter(build_trim_filter(df, order_by, fraction))


def build_trim_filter(
    df: DataFrame, order_by: Sequence[str], fraction: float, n_rows: int | None = None
) -> Column:
    """Build the ``trim_tails`` predicate, reusable on any table with the same keys. Pass ``n_rows`` to skip a count."""
    if not 0 <= fraction < 0.5:
        raise ValueError(
            f"The fraction to trim from each end must lie in [0, 0.5), not {fraction}"
        )
    slices = SliceBoundaries(df, order_by, per_core=16, n_rows=n_rows)
    tail_size = int(fraction * slices.n_rows)
    if tail_size == 0:
        return F.lit(True)
    return slices.key.between(
        *_sort_keys_at_positions(
            df, order_by, slices, [tail_size + 1, slices.n_rows - tail_size]
        )
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], n: int, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, numbered from 1, using a single scan.

    Each partition keeps only its local top ``n``. If the combined rows are too many for one task, they
    are merged by tree reduction, where each node receives at most MAX_MERGED_ROWS rows or two partial results.
    """
    sort_cols = [
        F.expr(value_or_null(df, column)).asc_nulls_last() for column in order_by
    ]
    for n_partitions in get_merge_level_sizes(estimate_max_tasks(df), _fan_in(n)):
        sorted_df = df.sortWithinPartitions(*sort_cols).withColumn(
            "_place", F.monotonically_increasing_id()
        )
        partition_id = F.expr(f"int(_place DIV {IDS_PER_TASK})")
        row_index = F.col("_place") % IDS_PER_TASK
        df = (
            sorted_df.filter(row_index < n)
            .repartitionById(n_partitions, partition_id)
            .drop("_place")
        )
    position_expr = f"row_number() OVER (ORDER BY {_ascending_order_sql(df, order_by)}) AS {quote_identifier(name)}"
    return df.orderBy(*sort_cols).limit(n).selectExpr(position_expr, "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_sql: str, n: int, name: str = "position"
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_sql``, numbered from 1. Large groups use tree reduction."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    candidates_df = df.withColumn("_branch", F.spark_partition_id())
    position_expr = F.expr(
        f"row_number() OVER (PARTITION BY {join_identifiers(by)}, _branch ORDER BY {order_sql})"
    )
    for n_branches in (
        n_partitions,
        *get_merge_level_sizes(n_partitions, _fan_in(n)),
        1,
    ):
        numbered_df = candidates_df.withColumn(
            "_branch", F.col("_branch") % n_branches
        ).withColumn(name, position_expr)
        candidates_df = numbered_df.filter(f"{quote_identifier(name)} <= {n}")
    return candidates_df.drop("_branch")


def _fan_in(n: int) -> int:
    return max(2, MAX_MERGED_ROWS // max(n, 1))


def _ascending_order_sql(df: DataFrame, order_by: Sequence[str]) -> str:
    return ", ".join(f"{value_or_null(df, name)} NULLS LAST" for name in order_by)


def _sort_keys_at_positions(
    df: DataFrame,
    order_by: Sequence[str],
    slices: SliceBoundaries,
    positions: Sequence[int],
) -> list[Column]:
    """Return the sort keys at the given 1-based positions as literal columns."""
    labelled_df = slices.label(df)
    offsets = slices.starts(labelled_df)
    slice_ids = [bisect_left(offsets, position) - 1 for position in positions]
    locations = [
        (slice_id, position - offsets[slice_id])
        for slice_id, position in zip(slice_ids, positions)
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY _slice ORDER BY {_ascending_order_sql(df, order_by)}) AS place"
    numbered_df = labelled_df.filter(F.col("_slice").isin(slice_ids)).select(
        "_slice", F.expr(row_number_expr), slices.key
    )
    matched_df = numbered_df.filter(
        " OR ".join(
            f"(_slice = {slice_id} AND place = {row_number})"
            for slice_id, row_number in locations
        )
    )
    keys_by_location = {
        (slice_id, row_number): key
        for slice_id, row_number, key in matched_df.collect()
    }
    return [
        F.struct(*map(F.lit, keys_by_location[location])).cast(slices.key_type)
        for location in locations
    ]
