"""Joining successive batches with a large table that is bucketed by key once and reused in later runs.

Each batch prunes the read in two ways. Its key hashes select the bucket files to open. Those files are sorted,
so a few range predicates covering its keys let Parquet skip the other row groups and pages. The second step
helps when a batch has many adjacent keys, such as one county's parcels, which hash to every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from prepwright.functions.sql_text import quote_identifiers, quote_identifier
from prepwright.operators.joins import HotKeys, salted_join
from prepwright.session import run_in_parallel
from prepwright.sources.bucketed import BucketedTable, bucket_id_sql, prune_buckets
from prepwright.sources.scratch import new_scratch_path

# The number of equal-width histogram bins for a batch's keys, and the maximum number of ranges used to cover them.
KEY_HISTOGRAM_BUCKETS = 2**14
MAX_KEY_RANGES = 32

# Inclusive (min, max) key bounds.
KeyRange = tuple[int, int]


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table. Joins read only the parts that can match the batch, without shuffling or collecting them."""

    rows: DataFrame
    key: Sequence[str]
    n_buckets: int

    @classmethod
    def stored(
        cls, table: BucketedTable, build: Callable[[], DataFrame], rebuild: bool = False
    ) -> KeyedTable:
        """Open ``table``, first populating it from ``build`` if it has no complete version or ``rebuild`` is set."""
        if rebuild or not table.exists():
            table.replace(build())
        return cls(table.read(), table.key, table.n_buckets)

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> KeyedTable:
        """Write ``df`` to a bucketed table in scratch storage, for use by this run's batches."""
        return cls.stored(
            BucketedTable(
                df.sparkSession, new_scratch_path(df.sparkSession, "keyed"), key
            ),
            lambda: df,
        )

    def join(
        self,
        batch: DataFrame,
        hot: HotKeys | None = None,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Inner-join ``batch`` with this table, shuffling only the batch and the few rows that match its hot keys.

        ``keys_from`` is a table that contains all of the batch's keys and is cheaper to scan.
        """
        keys_df = batch if keys_from is None else keys_from
        hot = hot or HotKeys.find(keys_df, self.key)
        is_hot = hot.matches(self.key)
        buckets_df = keys_df.groupBy(
            F.expr(bucket_id_sql(self.key, self.n_buckets))
        ).agg(F.expr(f"bool_or({is_hot})"))
        bucket_has_hot_key, candidates_df = run_in_parallel(
            batch.sparkSession,
            lambda: dict(buckets_df.collect()),
            lambda: self._near(keys_df),
        )
        # Match the bucket count: a batch with more partitions than buckets would make Spark shuffle the table.
        non_hot_df = batch.filter(f"NOT {is_hot}").repartition(
            self.n_buckets, *quote_identifiers(self.key)
        )
        joined_df = salted_join(
            non_hot_df,
            prune_buckets(candidates_df, bucket_has_hot_key),
            self.key,
            hot=HotKeys({}),
        )
        if not hot.parts:
            return joined_df
        hot_matches_df = prune_buckets(
            candidates_df, list(filter(bucket_has_hot_key.get, bucket_has_hot_key))
        ).filter(is_hot)
        return joined_df.union(
            salted_join(batch.filter(is_hot), hot_matches_df, self.key, hot=hot)
        )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        """Filter the table to the ranges of the first key column in ``keys_df``, if that column is integral."""
        column = self.key[0]
        if not isinstance(keys_df.schema[column].dataType, IntegralType):
            return self.rows
        return self.rows.filter(
            _range_predicate(
                quote_identifier(column), compute_key_ranges(keys_df, column)
            )
        )


def compute_key_ranges(
    df: DataFrame, column: str, max_spans: int = MAX_KEY_RANGES
) -> list[KeyRange]:
    """Return ascending ranges that cover all values of an integer column, excluding the widest gaps between them."""
    bound_exprs = F.min(quote_identifier(column)), F.max(quote_identifier(column))
    min_key, max_key = df.agg(*bound_exprs).first()
    if min_key is None:
        return []
    bin_id = F.expr(
        f"{quote_identifier(column)} DIV {(max_key - min_key) // KEY_HISTOGRAM_BUCKETS + 1}L"
    )
    bin_bounds = sorted(
        (low, high)
        for _, low, high in df.groupBy(bin_id).agg(*bound_exprs).collect()
        if low is not None
    )
    gaps = ((high, low) for (_, high), (low, _) in pairwise(bin_bounds))
    widest_gaps = sorted(nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    endpoints = [
        min_key,
        *(endpoint for gap in widest_gaps for endpoint in gap),
        max_key,
    ]
    return list(zip(endpoints[::2], endpoints[1::2]))


def _range_predicate(column: str, ranges: Sequence[KeyRange]) -> str:
    return (
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})" for low, high in ranges
        )
        or "false"
    )
