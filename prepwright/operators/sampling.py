"""Exact-size random samples and splits that do not depend on row order or partitioning.

Each row is assigned a seeded hash of its key (the ``_ticket`` column), and ordering by that hash acts
as a random permutation. Spark's ``randomSplit`` and ``sample`` give only approximate sizes and select
different rows whenever the partitioning changes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from prepwright.functions.sql_text import (
    quote_identifiers,
    double,
    join_identifiers,
    quote_identifier,
)
from prepwright.operators.columns import columns_of_type, select_columns
from prepwright.operators.joins import SideTable
from prepwright.operators.ordering import top_n_rows, with_position
from prepwright.operators.quantiles import order_statistics
from prepwright.session import get_shuffle_partitions
from prepwright.sources.scratch import checkpoint_to_parquet

# The default seed for all random operations in the library.
SEED = 666

SPLITS = ("train", "validate", "test")
COPY_NO = "_copy_no"
COPIES_PER_TASK = 20_000
# Samples larger than this are numbered across multiple tasks.
MAX_GATHERED_DRAWS = 100_000

# Each histogram pass extends the hash prefix by BITS_PER_HISTOGRAM bits, until few enough hashes remain to collect.
SAMPLE_HASH_BITS = 64
BITS_PER_HISTOGRAM = 12
MAX_FETCHED_TICKETS = 200_000


@dataclass(frozen=True)
class SplitFractions:
    """Split ratios, 56/24/20 by default. ``kept`` is the non-test fraction; ``train`` is a fraction of those rows."""

    kept: float = 0.8
    train: float = 0.7

    def __post_init__(self) -> None:
        if not (0 < self.kept < 1 and 0 < self.train < 1):
            raise ValueError(f"Split shares must lie strictly between 0 and 1: {self}")

    def ends(self, n_rows: str) -> tuple[str, str]:
        """Return SQL expressions for the train row count and the combined train and validation row count."""
        n_train_val = f"floor({double(self.kept)} * ({n_rows}))"
        return f"floor({double(self.train)} * {n_train_val})", n_train_val

    def positions(self, n_rows: int) -> tuple[int, int]:
        """Return the same boundaries as ``ends``, as integers for a known row count."""
        n_train_val = math.floor(self.kept * n_rows)
        return math.floor(self.train * n_train_val), n_train_val


@dataclass(frozen=True)
class DuplicateCounts:
    """Checkpointed occurrence counts of a table's distinct rows. Duplicates are aggregated before the shuffle."""

    counts: DataFrame
    n_rows: int
    n_repeated: int
    most_copies: int

    @classmethod
    def of(cls, df: DataFrame) -> DuplicateCounts:
        counts = checkpoint_to_parquet(_count_duplicates(df))
        agg_exprs = (
            "coalesce(sum(_copies), 0)",
            "count_if(_copies > 1)",
            "coalesce(max(_copies), 0)",
        )
        return cls(counts, *counts.selectExpr(*agg_exprs).first())

    def numbered(self) -> DataFrame:
        """Return the table's rows with duplicates numbered from 1 in COPY_NO. The result is cheap to rescan."""
        return self._written_out(self.counts)

    def number(self, source_df: DataFrame) -> DataFrame:
        """Add COPY_NO to ``source_df``, the DataFrame that the counted columns were selected from.

        Rows that match on the counted columns must be identical. Only duplicate rows are shuffled.
        """
        identity = self.counts.columns[:-1]
        duplicates = _with_negative_zero_flags(
            self.counts.filter("_copies > 1"), identity
        )
        lookup = SideTable.counted(duplicates, self.n_repeated)
        join_keys = duplicates.drop("_copies").columns
        joined_df = select_columns(
            lookup.attach_to(_with_negative_zero_flags(source_df, identity), join_keys),
            [*source_df.columns, "_copies"],
        )
        joined_df = joined_df if lookup.is_small else checkpoint_to_parquet(joined_df)
        unique_df = joined_df.filter("_copies IS NULL").selectExpr(
            *quote_identifiers(source_df.columns), f"1L AS {COPY_NO}"
        )
        return unique_df.union(
            self._written_out(
                _count_duplicates(joined_df.filter("_copies > 1").drop("_copies"))
            )
        )

    def _written_out(self, counts: DataFrame) -> DataFrame:
        """Explode counts into numbered rows, spreading heavily duplicated rows across tasks to avoid skew."""
        columns = quote_identifiers(counts.columns[:-1])
        first_chunk_expr = f"IF(_copies = 1, array(1L), sequence(1L, least(_copies, {COPIES_PER_TASK})))"
        first_chunk_df = counts.selectExpr(
            *columns, f"explode({first_chunk_expr}) AS {COPY_NO}"
        )
        if self.most_copies <= COPIES_PER_TASK:
            return first_chunk_df
        chunk_starts_expr = f"explode(sequence({COPIES_PER_TASK + 1}L, _copies, {COPIES_PER_TASK}L)) AS _start"
        skewed_df = counts.filter(f"_copies > {COPIES_PER_TASK}").selectExpr(
            "*", chunk_starts_expr
        )
        chunks_df = skewed_df.repartition(
            get_shuffle_partitions(counts.sparkSession), "_start", *columns
        )
        copy_no_expr = f"explode(sequence(_start, least(_copies, _start + {COPIES_PER_TASK - 1}))) AS {COPY_NO}"
        return first_chunk_df.union(
            checkpoint_to_parquet(chunks_df.selectExpr(*columns, copy_no_expr))
        )


def number_duplicates(
    df: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """Add COPY_NO, which numbers identical rows from 1 to make every row unique.

    ``identity`` is an optional subset of columns on which only identical rows match. If given,
    duplicates are counted on those columns alone, and unique rows are not shuffled.
    """
    return (
        DuplicateCounts.of(df).numbered()
        if identity is None
        else DuplicateCounts.of(select_columns(df, identity)).number(df)
    )


def _negative_zero_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build a SQL flag per float column: true for -0.0, otherwise null. Spark groups and hashes -0.0 as 0.0."""
    float_columns = [
        quote_identifier(name)
        for name in columns
        if name in columns_of_type(df, DoubleType, FloatType)
    ]
    return {
        name: f"IF({name} = 0 AND string({name}) = '-0.0', true, NULL)"
        for name in float_columns
    }


def _with_negative_zero_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    flag_exprs = _negative_zero_flags(df, columns).values()
    return df.selectExpr(
        "*", *(f"{flag_expr} AS _sign{i}" for i, flag_expr in enumerate(flag_exprs))
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    flags = {
        name: f"_sign{i}" for i, name in enumerate(_negative_zero_flags(df, df.columns))
    }
    value_exprs = (
        f"IF({flags[c]}, -abs({c}), {c}) AS {c}" if c in flags else c
        for c in quote_identifiers(df.columns)
    )
    grouped = _with_negative_zero_flags(df, df.columns).groupBy(
        *quote_identifiers(df.columns), *flags.values()
    )
    return grouped.agg(F.expr("count(*) AS _copies")).selectExpr(
        *value_exprs, "_copies"
    )


def _ticket(df: DataFrame, salt: str, key: Sequence[str], seed: int) -> str:
    """Build SQL for a seeded key hash. Without ``salt``, a sample of a split table would contain only train rows."""
    # Spark's hash skips nulls, so without the flags (1, null) and (null, 1) would collide.
    flags = ", ".join(
        [
            *(f"{quote_identifier(name)} IS NULL" for name in key),
            *_negative_zero_flags(df, key).values(),
        ]
    )
    return f"xxhash64('{salt}', {seed}L, {flags}, {join_identifiers(key)})"


def sample_rows(
    df: DataFrame,
    n: int,
    key: Sequence[str] | None = None,
    seed: int = SEED,
    one_pass: bool = False,
) -> DataFrame:
    """Sample ``n`` rows without replacement, or all rows if there are fewer, numbered by ``draw_no``.

    ``key`` must uniquely identify a row. Without a key, each duplicate is a separate candidate.
    ``one_pass`` selects the same rows without counting the table first, which is useful after a join:
    each task keeps its ``n`` lowest hashes, and the results are combined in a tree reduction.
    """
    if key is None:
        df = number_duplicates(df)
        key = df.columns
    hashed_df = df.selectExpr("*", _ticket(df, "sample", key, seed) + " AS _ticket")
    is_large = n > MAX_GATHERED_DRAWS
    fraction = (
        1 if one_pass and not is_large else _oversample_size(n) / max(df.count(), 1)
    )
    if fraction < 1:
        hashed_df = hashed_df.filter(f"_ticket < {int(fraction * 2**64) - 2**63}L")
    if is_large:
        ranked_df = with_position(
            checkpoint_to_parquet(hashed_df), ["_ticket", *key], "draw_no"
        ).filter(f"draw_no <= {n}")
        sampled_df = ranked_df.selectExpr(
            "int(draw_no) AS draw_no" if n < 2**31 else "draw_no",
            *quote_identifiers(df.columns),
        )
    else:
        sampled_df = top_n_rows(hashed_df, ["_ticket", *key], n, "draw_no")
    return sampled_df.drop("_ticket", COPY_NO)


def sample_groups(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    key: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample each group as if ``sample_rows`` were applied to it alone. Nulls form their own group.

    Adds ``draw_no`` and ``sample_weight``, the number of rows in the group that each sampled row represents.
    The table is scanned twice. Only slightly more than ``n`` rows per group are sorted, regardless of its size.
    """
    if key is None:
        df = number_duplicates(df)
        key = df.columns
    group_sizes = SideTable.of(
        df.groupBy(*quote_identifiers(by)).agg(F.expr("count(*) AS _size"))
    )
    hashed_df = group_sizes.attach_to(df, by).selectExpr(
        "*", _ticket(df, "sample", key, seed) + " AS _ticket"
    )
    candidates = hashed_df.filter(
        f"(_ticket / {double(2**SAMPLE_HASH_BITS)} + 0.5) * _size <= {double(_oversample_size(n))}"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {join_identifiers(by)} ORDER BY _ticket, {join_identifiers(key)}) AS draw_no"
    weight_expr = f"greatest(_size / {max(n, 1)}, 1) AS sample_weight"
    return (
        candidates.selectExpr(rank_expr, *quote_identifiers(df.columns), weight_expr)
        .filter(f"draw_no <= {n}")
        .drop(COPY_NO)
    )


def _oversample_size(n: int) -> float:
    """Return an expected sample size large enough that the probability of fewer than ``n`` rows is below 1e-20.

    Hashes are uniform, so this translates to a hash threshold that leaves very few rows to sort or merge.
    """
    return n + 12 * math.sqrt(n) + 100


@dataclass(frozen=True)
class SplitThresholds:
    """The lowest validation and test hashes, which can label any table with the same keys in one scan."""

    key: Sequence[str]
    seed: int
    train_end: int
    kept_end: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: Sequence[str],
        seed: int = SEED,
        shares: SplitFractions = SplitFractions(),
    ) -> SplitThresholds:
        """Compute the thresholds in two scans of the key columns, or three above roughly 400 million rows."""
        thresholds = _hashes_at_positions(
            df.selectExpr(f"{_ticket(df, 'split', key, seed)} AS ticket"),
            shares.positions,
        )
        if any(n_equal_before for _, n_equal_before in thresholds):
            raise _duplicate_key_error(key)
        return cls(key, seed, *(hash_value for hash_value, _ in thresholds))

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column by comparing each row's hash with the thresholds."""
        split_expr = _split_label_sql(
            _ticket(df, "split", self.key, self.seed),
            f"{self.train_end}L",
            f"{self.kept_end}L",
        )
        return df.selectExpr("*", split_expr)


def _hashes_at_positions(
    hashes: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list[tuple[int, int]]:
    """Return the hash at each rank in ``get_ranks(row_count)``, with the number of equal hashes preceding it.

    Hashes are uniform over a known range, so one histogram of their leading bits gives the row count and
    narrows each rank down to a small bucket. Only the hashes in those buckets are collected to the driver.
    """

    def build_histogram(df: DataFrame, shift: int) -> Mapping[int, int]:
        return dict(df.groupBy(F.shiftright("ticket", shift)).count().collect())

    def locate_rank(bucket_counts: Mapping[int, int], rank: int) -> tuple[int, int]:
        for bucket in sorted(bucket_counts):
            if rank < bucket_counts[bucket]:
                return bucket, rank
            rank -= bucket_counts[bucket]
        return 0, 0

    shift = SAMPLE_HASH_BITS - BITS_PER_HISTOGRAM
    histogram = build_histogram(hashes, shift)
    locations = [
        locate_rank(histogram, rank) for rank in get_ranks(sum(histogram.values()))
    ]
    while shift and histogram:
        target_buckets = {bucket for bucket, _ in locations}
        candidates = hashes.filter(F.shiftright("ticket", shift).isin(target_buckets))
        if sum(histogram[bucket] for bucket in target_buckets) <= MAX_FETCHED_TICKETS:
            step, histogram = shift, Counter(candidates.toArrow()["ticket"].to_pylist())
        else:
            step = min(shift, BITS_PER_HISTOGRAM)
            histogram = build_histogram(candidates, shift - step)
        locations = [
            locate_rank(
                {b: n for b, n in histogram.items() if b >> step == bucket}, rank
            )
            for bucket, rank in locations
        ]
        shift -= step
    return locations


def _split_label_sql(hash_expr: str, train_end: str, validation_end: str) -> str:
    return f"IF({hash_expr} < {train_end}, 'train', IF({hash_expr} < {validation_end}, 'validate', 'test')) AS split"


def _duplicate_key_error(key: Sequence[str]) -> ValueError:
    return ValueError(
        f"Rows on both sides of a split drew the same ticket; is {list(key)} unique?"
    )


def with_split(
    df: DataFrame,
    key: Sequence[str] | None = None,
    stratify_by: Sequence[str] = (),
    seed: int = SEED,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Add a ``split`` column (train, validate or test) with exact proportions within each stratum.

    ``key`` must uniquely identify a row; without a key, duplicates are numbered first. The two hash
    thresholds between splits are found with a selection algorithm, so the rows are never sorted.
    """
    if key is None:
        numbered_df = number_duplicates(df)
        return with_split(
            numbered_df, numbered_df.columns, stratify_by, seed, shares
        ).drop(COPY_NO)
    if not stratify_by:
        return SplitThresholds.find(df, key, seed, shares).label(df)
    train_end, validation_end = shares.ends("n_present")
    boundary_ranks = {"_train_end": train_end, "_kept_end": validation_end}
    boundary_ranks |= {
        f"{name}_before": f"{rank} - 1" for name, rank in boundary_ranks.items()
    }
    hashed_df = df.selectExpr("*", f"{_ticket(df, 'split', key, seed)} AS _ticket")
    values = hashed_df.selectExpr(*quote_identifiers(stratify_by), "_ticket AS value")
    thresholds = SideTable.of(
        order_statistics(values, stratify_by, boundary_ranks).drop("n_present")
    )
    if not thresholds.rows.filter(
        "_train_end = _train_end_before OR _kept_end = _kept_end_before"
    ).isEmpty():
        raise _duplicate_key_error(key)
    split_expr = _split_label_sql("_ticket", "_train_end", "_kept_end")
    return thresholds.attach_to(hashed_df, stratify_by).selectExpr(
        *quote_identifiers(df.columns), split_expr
    )


def separate_splits(df: DataFrame) -> tuple[DataFrame, ...]:
    """Return the train, validation and test DataFrames from a table with a ``split`` column."""
    return tuple(df.filter(f"split = '{name}'").drop("split") for name in SPLITS)
