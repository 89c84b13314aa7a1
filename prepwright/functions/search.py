"""Binary search within a row, as compiled arithmetic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from prepwright.functions.sql_text import quote_identifiers


def with_bin_index(
    df: DataFrame, has_passed: Callable[[str], str], n_edges: int, name: str
) -> DataFrame:
    """Add ``name``: how many of the sorted edges, numbered from 1, the row has passed.

    ``has_passed`` turns SQL for an edge's number into SQL for the test against that edge.
    """
    steps, passed = [], "0"
    for bit in reversed(range(n_edges.bit_length())):
        edge = f"({passed} + {1 << bit})"
        steps.append(
            f"IF({edge} <= {n_edges} AND {has_passed(edge)}, {edge}, {passed}) AS _step{bit}"
        )
        passed = f"_step{bit}"
    # A filter on a plain column would be pushed down and inline every step, multiplying in size each time.
    return df.selectExpr("*", *steps).selectExpr(
        *quote_identifiers(df.columns), f"explode(array({passed})) AS {name}"
    )
