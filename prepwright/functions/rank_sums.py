"""Exact Mann-Whitney U distribution for samples without ties, where one sample is very small.

With m rows in the smaller sample and n in the other, the frequencies of U are the coefficients of
the product of (1 - q^(n + i)) / (1 - q^i) for i up to m. The numerator is sparse. The denominator
counts integer partitions with parts of at most m, a quasi-polynomial with period lcm(1, ..., m).
The number of integer operations needed for a tail probability therefore does not grow with n.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits the lookup table of integer partition counts, which has lcm(1, ..., m) * (m + 1) entries.
MAX_EXACT_SAMPLE_SIZE = 12


class RankSumDistribution:
    """Computes exact p-values from lazily built tables of integer partition counts."""

    def __init__(self):
        self._tables: dict[int, list[int]] = {}

    def two_sided(self, n1: int, n2: int, u: int) -> float:
        """Return the two-sided p-value: twice the smaller tail probability of ``u``, capped at 1."""
        (m, n), u_min = sorted((n1, n2)), min(u, n1 * n2 - u)
        numerator = Counter({0: 1})
        for i in range(1, m + 1):
            numerator.subtract(
                {
                    power + n + i: coeff
                    for power, coeff in numerator.items()
                    if power + n + i <= u_min
                }
            )
        tail_count = sum(
            coeff * self._partitions_up_to(u_min - power, m)
            for power, coeff in numerator.items()
        )
        return min(1.0, 2 * tail_count / math.comb(m + n, m))

    def _partitions_up_to(self, total: int, m: int) -> int:
        """Count the partitions of the integers 0 to ``total`` whose parts are at most ``m``."""
        period = math.lcm(*range(1, m + 1))
        if m not in self._tables:
            table = self._tables[m] = [1] * (period * (m + 1))
            for part in range(1, m + 1):
                for i in range(part, len(table)):
                    table[i] += table[i - part]
        if total < len(self._tables[m]):
            return self._tables[m][total]
        steps, offset = divmod(total, period)
        differences, count = self._tables[m][offset::period], 0
        for degree in range(m + 1):
            count += differences[0] * math.comb(steps, degree)
            differences = [
                current - previous
                for previous, current in zip(differences, differences[1:])
            ]
        return count


def exact_two_sided_p_value(n1: Column, n2: Column, u: Column) -> Column:
    """Apply ``RankSumDistribution.two_sided`` to one row per test. Returns null where ``u`` is null."""

    def compute_p_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        two_sided = RankSumDistribution().two_sided
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.flatten()))
            yield pa.array(
                [None if None in row else two_sided(*row) for row in rows], pa.float64()
            )

    return F.arrow_udf(compute_p_values, "double")(
        F.struct(n1.alias("n1"), n2.alias("n2"), u.cast("bigint").alias("u"))
    )
