"""Column expressions for labelling, binning and recoding values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepwright.functions.sql_text import quote_identifier


def binary_label(condition: Column, if_true: Any, otherwise: Any) -> Column:
    """Return ``if_true`` where the condition is true, and ``otherwise`` where it is false or null."""
    return F.when(condition, if_true).otherwise(otherwise)


def bin_values(column: str, edges: Sequence[float], labels: Sequence[Any]) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if it is out of range."""
    if not labels or len(labels) != len(edges) - 1:
        raise ValueError("There must be one label for each interval between two edges")
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Edges must rise: {list(edges)}")
    value = F.col(quote_identifier(column))
    label = F.when(value <= edges[0], None)
    for high, name in zip(edges[1:], labels):
        label = label.when(value <= high, name)
    return label


def recode(
    column: str,
    codes: Mapping[Any, Any],
    unmapped: Literal["null", "keep", "error"] = "null",
) -> Column:
    """Map values to codes by exact match, preserving nulls.

    ``unmapped`` controls whether a value without a code becomes null, is kept (the codes must then
    match the column's type), or fails the job.
    """
    value = F.col(quote_identifier(column))
    fallbacks = {
        "null": lambda: None,
        "keep": lambda: value,
        "error": lambda: F.raise_error(
            F.concat(F.lit(f"No code for {column} = "), value.cast("string"))
        ),
    }
    if unmapped not in fallbacks:
        raise ValueError(f"unmapped must be one of {list(fallbacks)}, not {unmapped!r}")
    recoded = F.when(value.isNull(), None)
    for old, new in codes.items():
        recoded = recoded.when(value == old, new)
    return recoded.otherwise(fallbacks[unmapped]())
