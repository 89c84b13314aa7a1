"""Split a query into evenly sized partitions for parallel JDBC reads, even when its keys are skewed.

The database builds a histogram of the first key and refines any oversized ranges, which approximates
the key's quantiles using a few small result sets. A single value that is too frequent is split
on the next key. Only portable SQL is used: comparisons, CASE and GROUP BY.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import pairwise
from typing import Any, NamedTuple

# Histogram ranges per partition's worth of rows, and the maximum number of refinement rounds.
RANGES_PER_PARTITION = 16
MAX_ROUNDS = 8

# A partition's lower bound: values of the leading keys, ordered with nulls first.
Boundary = tuple[Any, ...]


class KeyRange(NamedTuple):
    low: Any
    high: Any
    n_rows: int


@dataclass(frozen=True)
class KeyRangePartitioner:
    """Range-partitions ``relation`` on numeric, date or timestamp ``keys``. ``fetch`` runs a database query."""

    fetch: Callable[[str], Sequence[Sequence[Any]]]
    relation: str
    keys: Sequence[str]

    def predicates(self, n_partitions: int) -> list[str]:
        """Return partition predicates such that every row matches exactly one, including rows inserted later.

        No partition exceeds 1.5 times the target size, unless that many rows have identical values for all keys.
        """
        ranges = self._whole_range(())
        target_size = sum(r.n_rows for r in ranges) / n_partitions
        partition_starts, cumulative_rows = {}, 0
        for start, n_rows in self._small_ranges((), ranges, target_size):
            partition_starts.setdefault(
                (cumulative_rows + n_rows / 2) // target_size, start
            )
            cumulative_rows += n_rows
        boundaries = [None, *list(partition_starts.values())[1:], None]
        return [
            f"{self._at_least(start)} AND {self._below(end)}"
            for start, end in pairwise(boundaries)
        ]

    def _small_ranges(
        self, prefix: Boundary, ranges: list[KeyRange], target_size: float
    ) -> Iterator[tuple[Boundary, int]]:
        """Yield ordered ``(start, n_rows)`` ranges within ``prefix``, aiming for at most half ``target_size`` each."""
        for _ in range(MAX_ROUNDS):
            oversized = [
                r for r in ranges if r.n_rows > target_size / 2 and r.low != r.high
            ]
            if not oversized:
                break
            ranges = [r for r in ranges if r not in oversized] + self._histogram(
                prefix, oversized, target_size
            )
        for low, high, n_rows in sorted(
            ranges, key=lambda r: (r.low is not None, r.low)
        ):
            start = (*prefix, low)
            if (
                n_rows > max(target_size / 2, 1)
                and low == high
                and len(start) < len(self.keys)
            ):
                yield from self._small_ranges(
                    start, self._whole_range(start), target_size
                )
            else:
                yield start, n_rows

    def _whole_range(self, prefix: Boundary) -> list[KeyRange]:
        key = self.keys[len(prefix)]
        aggregates = f"MIN({key}) AS lowest, MAX({key}) AS highest, COUNT({key}) AS n_present, COUNT(*) AS n_rows"
        [(low, high, n_non_null, n_rows)] = self.fetch(
            f"SELECT {aggregates} FROM {self._rows(prefix)}"
        )
        ranges = KeyRange(None, None, int(n_rows - n_non_null)), KeyRange(
            low, high, int(n_non_null)
        )
        return [r for r in ranges if r.n_rows]

    def _histogram(
        self, prefix: Boundary, ranges: Sequence[KeyRange], target_size: float
    ) -> list[KeyRange]:
        key = self.keys[len(prefix)]
        upper_bounds = sorted(
            {
                bound
                for r in ranges
                for bound in _compute_upper_bounds(
                    r, int(RANGES_PER_PARTITION * r.n_rows / target_size)
                )
            }
        )
        range_filter = " OR ".join(
            f"{key} BETWEEN {_to_sql_literal(r.low)} AND {_to_sql_literal(r.high)}"
            for r in ranges
        )
        index_sql = _range_index_sql(key, upper_bounds, 0, len(upper_bounds))
        subquery = f"SELECT {key} AS split_key, {index_sql} AS part_no FROM {self._rows(prefix)} AND ({range_filter})"
        aggregates = (
            "MIN(split_key) AS lowest, MAX(split_key) AS highest, COUNT(*) AS n_rows"
        )
        range_stats = self.fetch(
            f"SELECT {aggregates} FROM ({subquery}) parts GROUP BY part_no"
        )
        return [KeyRange(low, high, int(n_rows)) for low, high, n_rows in range_stats]

    def _rows(self, prefix: Boundary) -> str:
        return f"{self.relation} WHERE {' AND '.join(map(_equals_sql, self.keys, prefix)) or '1 = 1'}"

    def _below(self, end: Boundary | None, key_index: int = 0) -> str:
        if end is None:
            return "1 = 1"
        key, value = self.keys[key_index], end[key_index]
        less_than = (
            "1 = 0"
            if value is None
            else f"{key} IS NULL OR {key} < {_to_sql_literal(value)}"
        )
        if key_index + 1 == len(end):
            return f"({less_than})"
        return f"({less_than} OR {_equals_sql(key, value)} AND {self._below(end, key_index + 1)})"

    def _at_least(self, start: Boundary | None, key_index: int = 0) -> str:
        if start is None:
            return "1 = 1"
        key = self.keys[key_index]
        value = start[key_index]
        if key_index + 1 == len(start):
            return "1 = 1" if value is None else f"{key} >= {_to_sql_literal(value)}"
        greater_than = (
            f"{key} IS NOT NULL"
            if value is None
            else f"{key} > {_to_sql_literal(value)}"
        )
        return f"({greater_than} OR {_equals_sql(key, value)} AND {self._at_least(start, key_index + 1)})"


def _compute_upper_bounds(key_range: KeyRange, n_ranges: int) -> list[Any]:
    """Return the inclusive upper bounds of ``n_ranges`` equal-width subranges."""
    width = key_range.high - key_range.low
    is_discrete = not isinstance(width, (float, Decimal))
    offsets = (
        width * i // n_ranges if is_discrete else width / n_ranges * i
        for i in range(1, n_ranges)
    )
    return [
        *(min(key_range.low + offset, key_range.high) for offset in offsets),
        key_range.high,
    ]


def _range_index_sql(
    key: str, upper_bounds: Sequence[Any], first: int, end: int
) -> str:
    """Return SQL that binary-searches for the key's range index in ``[first, end)``."""
    if end - first == 1:
        return str(first)
    middle = (first + end) // 2
    lower = _range_index_sql(key, upper_bounds, first, middle)
    upper = _range_index_sql(key, upper_bounds, middle, end)
    return f"CASE WHEN {key} <= {_to_sql_literal(upper_bounds[middle - 1])} THEN {lower} ELSE {upper} END"


def _equals_sql(key: str, value: Any) -> str:
    return f"{key} IS NULL" if value is None else f"{key} = {_to_sql_literal(value)}"


def _to_sql_literal(value: Any) -> str:
    if isinstance(value, date):
        return f"'{value}'"
    if isinstance(value, float):
        return f"{value:.16E}"
    if isinstance(value, (int, Decimal)):
        return f"{Decimal(value):f}"
    raise ValueError(
        f"Readers can share only columns of numbers, dates or timestamps, not of {type(value).__name__}"
    )
