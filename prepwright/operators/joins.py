"""Skew-resistant joins that salt hot keys and broadcast only tables whose size has been checked."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sizes import fixed_row_bytes, row_bytes
from prepwright.functions.sql_text import (
    quote_identifiers,
    join_identifiers,
    quote_identifier,
)
from prepwright.operators.columns import (
    select_columns,
    rename_columns,
    drop_missing_rows,
)
from prepwright.session import run_in_parallel, get_shuffle_partitions
from prepwright.sources.scratch import checkpoint_to_parquet

JoinType = Literal["inner", "left"]

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 64 * 2**20
# A result that Spark estimates above this size is checkpointed before being measured, to avoid recomputing it.
COSTLY_RESULT_BYTES = 2**30

# Key frequencies are estimated from this sample fraction. Salting is not worthwhile below the two row minimums.
HOT_KEY_SAMPLE_FRACTION = 0.005
MIN_HOT_KEY_ROWS = 2_000
MIN_ROWS_PER_SALT_BUCKET = 1_000
SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would overload a task. ``parts`` maps each key's hash to its number of salt buckets.

    They affect only the query plan, never the result.
    """

    parts: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect keys that fill a shuffle partition, or fill a quarter of one and have twice the average key's rows.

        This gives at most four hot keys per partition, so the bounded collect omits none.
        """
        n_partitions = get_shuffle_partitions(df.sparkSession)
        sample_df = df.selectExpr(
            f"xxhash64({join_identifiers(key)}) AS key_hash"
        ).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        estimates_df = sample_df.rollup("key_hash").agg(
            F.expr(f"count(*) / {HOT_KEY_SAMPLE_FRACTION}D AS n_rows")
        )
        top_counts = dict(
            estimates_df.orderBy(F.desc("n_rows")).take(
                2 * SALT_BUCKETS_PER_TASK * n_partitions + 1
            )
        )
        n_rows = top_counts.pop(None, 0)
        hot_threshold = max(
            MIN_HOT_KEY_ROWS, n_rows / max(n_partitions, len(top_counts) / 2)
        )
        rows_per_bucket = max(
            MIN_ROWS_PER_SALT_BUCKET, n_rows / n_partitions / SALT_BUCKETS_PER_TASK
        )
        hot_counts = {
            key_hash: n for key_hash, n in top_counts.items() if n >= hot_threshold
        }
        return cls(
            {
                key_hash: 2 ** math.ceil(math.log2(n / rows_per_bucket))
                for key_hash, n in hot_counts.items()
            }
        )

    def matches(self, key: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        return (
            f"(xxhash64({join_identifiers(key)}) IN ({hashes}))" if hashes else "false"
        )

    def deal(self, facts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``_salt``, assigning each row to one of its key's salt buckets."""
        # The partition ID spreads out identical rows. Unlike rand(), it is stable across task retries.
        salt = f"pmod(hash(spark_partition_id(), {join_identifiers(facts.columns)}), {self._parts_of(key)})"
        return facts.selectExpr("*", f"IF({self.matches(key)}, {salt}, 0) AS _salt")

    def repeat(self, other: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``_salt``, replicating each row across all of its key's salt buckets."""
        salts = (
            f"IF({self.matches(key)}, sequence(0, {self._parts_of(key)} - 1), array(0))"
        )
        return other.selectExpr("*", f"explode({salts}) AS _salt")

    def _parts_of(self, key: Sequence[str]) -> str:
        """Return SQL for a key's salt bucket count. Counts are powers of two, so a few set lookups cover all hot keys."""
        keys_by_count = defaultdict(dict)
        for key_hash, n_buckets in self.parts.items():
            keys_by_count[n_buckets][key_hash] = n_buckets
        return f"CASE {' '.join(f'WHEN {HotKeys(keys).matches(key)} THEN {n}' for n, keys in keys_by_count.items())} END"


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType,
    match_nulls: bool,
) -> DataFrame:
    """Equi-join two tables, returning the left columns in order followed by the right's non-key columns."""
    key_aliases = _join_key_aliases(on)
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quote_identifier(name)} {equality_op} {alias}"
        for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _broadcast_join(
    left: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: JoinType,
    match_nulls: bool,
) -> DataFrame:
    """Like ``_join``, but broadcast ``small_df``, join on a hash of the key and then compare the key itself.

    Spark probes a broadcast table on a single integer key several times faster than on any other key.
    The comparison is written as a range predicate so that it does not become part of the join key.
    """
    _require_matching_key_types(left, small_df, on)
    key_aliases = _join_key_aliases(on)
    conditions = [
        f"xxhash64({join_identifiers(on)}) = xxhash64({join_identifiers(key_aliases.values())})"
    ]
    for name, alias in zip(quote_identifiers(on), key_aliases.values()):
        both_null = f" OR {name} IS NULL AND {alias} IS NULL" if match_nulls else ""
        conditions.append(f"({name} >= {alias} AND {name} <= {alias}{both_null})")
    right = F.broadcast(small_df.withColumnsRenamed(key_aliases))
    return left.join(right, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def _join_key_aliases(on: Sequence[str]) -> dict[str, str]:
    return {name: f"_other_{i}" for i, name in enumerate(on)}


def _require_matching_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise if the join key types differ: equal values would hash differently and silently fail to match."""
    if any(dict(left.dtypes)[name] != dict(right.dtypes)[name] for name in on):
        raise ValueError(
            f"The key columns {list(on)} must have the same types in both tables"
        )


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: JoinType = "inner",
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join two large tables on key columns of matching types, keeping the key column names from ``facts``.

    ``on`` lists the join keys, or maps their names in ``facts`` to their names in ``other``. The rows of each
    hot key in ``facts`` are salted across many shuffle partitions, and only the matching rows in ``other``
    are replicated. Skew in ``other`` is left to Spark's adaptive skew join.
    """
    if isinstance(on, Mapping):
        other, on = rename_columns(
            other, {other_key: fact_key for fact_key, other_key in on.items()}
        ), list(on)
    _require_matching_key_types(facts, other, on)
    hot = hot or HotKeys.find(facts, on)
    if not hot.parts:
        return _join(facts, other, on, how, match_nulls)
    return _join(
        hot.deal(facts, on), hot.repeat(other, on), [*on, "_salt"], how, match_nulls
    ).drop("_salt")


@dataclass(frozen=True)
class SideTable:
    """A table of per-key values, such as group statistics, whose size has been checked against the broadcast limits."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> SideTable:
        """Materialise ``df``. A small, narrow result is held in memory; any other is checkpointed and then measured.

        Executors replace oversized rows with null first, so no more than MAX_BROADCAST_BYTES are ever collected.
        """
        if (
            df._jdf.queryExecution().analyzed().stats().sizeInBytes()
            <= COSTLY_RESULT_BYTES
        ):
            is_narrow = (
                f"{row_bytes(df.schema)} <= {MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS}"
            )
            schema = df.schema.toNullable()
            bounded_df = df.select(
                F.expr(f"IF({is_narrow}, struct(*), NULL)").cast(schema).alias("row")
            )
            head = bounded_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
            if head.num_rows <= MAX_BROADCAST_ROWS and not head["row"].null_count:
                return cls(
                    df.sparkSession.createDataFrame(
                        head.flatten().rename_columns(df.columns), schema
                    ),
                    True,
                )
        return cls.measured(checkpoint_to_parquet(df))

    @classmethod
    def measured(cls, stored_df: DataFrame) -> SideTable:
        """Wrap a table that is already in storage, measuring its size without collecting it."""
        n_rows, n_bytes = stored_df.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes(stored_df.schema)}), 0)"
        ).first()
        return cls(
            stored_df,
            is_small=n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES,
        )

    @classmethod
    def counted(
        cls, df: DataFrame, n_rows: int, varying_bytes: int | None = None
    ) -> SideTable:
        """Wrap a table of at most ``n_rows`` rows, materialising it only if its size cannot be bounded.

        The size is bounded when all columns are fixed-width, or the others hold at most ``varying_bytes`` per row.
        """
        fixed_bytes, is_fixed_width = fixed_row_bytes(df.schema)
        if not is_fixed_width and varying_bytes is None:
            return cls.of(df)
        n_bytes = n_rows * (fixed_bytes + (varying_bytes or 0))
        return cls(
            df, is_small=n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES
        )

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: JoinType = "left",
        match_nulls: bool = True,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join this table to ``df``, using a broadcast join if it is small and a salted join otherwise.

        The join is null-safe by default, since null keys form a group in ``groupBy``. ``keys_from`` is a
        table with the same keys as ``df`` that is cheaper to scan for hot keys.
        """
        if self.is_small:
            return _broadcast_join(df, self.rows, on, how, match_nulls)
        hot = HotKeys.find(df if keys_from is None else keys_from, on)
        return salted_join(df, self.rows, on, how, hot, match_nulls)


def join_group_tables(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join two tables with one row per group, using null-safe equality so that null groups match."""
    return _join(left, right, on, "left", match_nulls=True)


def lookup_join(
    df: DataFrame, lookups: Mapping[str, DataFrame | SideTable]
) -> DataFrame:
    """Left-join each code column to its lookup table. Null and unknown codes get nulls."""
    builders = {
        code: partial(SideTable.of, table)
        for code, table in lookups.items()
        if isinstance(table, DataFrame)
    }
    side_tables = {
        **lookups,
        **dict(zip(builders, run_in_parallel(df.sparkSession, *builders.values()))),
    }
    for code, lookup in side_tables.items():
        df = lookup.attach_to(df, [code], match_nulls=False)
    return df


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return the latest rows per key by ``order_col``, including ties. Rows missing the key or that column are dropped.

    Non-hot keys use one shuffle and a window. A window would send a hot key to a single task, so
    hot keys are instead filtered in place against their broadcast maxima, one row per hot key.
    """
    valid_df = drop_missing_rows(df, [*key, order_col])
    hot = hot or HotKeys.find(valid_df, key)
    non_hot_df = _latest_in_window(
        valid_df.filter(f"NOT {hot.matches(key)}"), key, order_col
    )
    if not hot.parts:
        return non_hot_df
    return non_hot_df.union(
        _drop_superseded_hot_rows(
            valid_df.filter(hot.matches(key)), key, order_col, hot
        )
    )


def join_latest(
    facts: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    order_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner-join ``latest_per_key(facts)`` with ``other``. The window and the join share one shuffle."""
    _require_matching_key_types(facts, other, key)
    valid_df = drop_missing_rows(facts, [*key, order_col])
    hot = hot or HotKeys.find(valid_df, key)
    if hot.parts:
        valid_df = hot.deal(
            _drop_superseded_hot_rows(valid_df, key, order_col, hot), key
        )
        other = hot.repeat(other, key)
        key = [*key, "_salt"]
    return _join(
        _latest_in_window(valid_df, key, order_col),
        other,
        key,
        "inner",
        match_nulls=False,
    ).drop("_salt")


def _latest_in_window(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    rank = f"rank() OVER (PARTITION BY {join_identifiers(key)} ORDER BY {quote_identifier(order_col)} DESC) AS _rank"
    return df.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def _drop_superseded_hot_rows(
    df: DataFrame, key: Sequence[str], order_col: str, hot: HotKeys
) -> DataFrame:
    maxima_df = (
        df.filter(hot.matches(key))
        .groupBy(*quote_identifiers(key))
        .agg(F.max(quote_identifier(order_col)).alias("_newest"))
    )
    joined_df = SideTable.counted(maxima_df, len(hot.parts)).attach_to(
        df, key, match_nulls=False
    )
    return select_columns(
        joined_df.filter(f"_newest IS NULL OR _newest = {quote_identifier(order_col)}"),
        df.columns,
    )
