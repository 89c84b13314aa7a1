"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.search import with_bin_index
from prepwright.functions.sql_text import parse_expressions
from prepwright.operators.columns import unpivot_numeric
from prepwright.operators.joins import SideTable


def value_extents(df: DataFrame, columns: Sequence[str]) -> SideTable:
    """Return the range covered by each column's bins as ``(column_name, n_present, low, high)``."""
    margin = "IF(min(value) = max(value), 0.5D, 0)"
    agg_exprs = parse_expressions(
        "count(*) AS n_present",
        f"min(value) - {margin} AS low",
        f"max(value) + {margin} AS high",
    )
    return SideTable.of(
        unpivot_numeric(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(*agg_exprs)
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 10,
    extents: SideTable | None = None,
) -> DataFrame:
    """Count each column's values in ``bins`` bins from its minimum to its maximum, in two scans.

    Each bin includes its lower edge, and the last also includes the maximum. A constant column gets a
    range of one unit around its value, and a column with no values produces no rows. Returns ``(column_name,
    bin_no, bin_low, bin_high, n_rows, density)``, including empty bins; ``density`` integrates to 1. Pass
    precomputed ``value_extents`` to share the first scan between histograms of the same table.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    values_df = unpivot_numeric(df, columns).filter("value IS NOT NULL")
    extents = extents or value_extents(df, columns)
    selected_df = extents.rows.filter(F.col("column_name").isin(*columns))
    ranges = SideTable(
        selected_df.selectExpr("*", f"(high - low) / {bins} AS width"), extents.is_small
    )
    # Compare against the bin edges: dividing by the width would put some edge values into the previous bin.
    joined_df = ranges.attach_to(values_df, ["column_name"], "inner")
    binned_df = with_bin_index(
        joined_df, lambda edge: f"value >= low + {edge} * width", bins - 1, "bin_no"
    )
    counts_df = binned_df.groupBy("column_name", "bin_no").count()
    all_bins_df = ranges.rows.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins_df.join(
        F.broadcast(counts_df), ["column_name", "bin_no"], "left"
    ).selectExpr(
        "column_name",
        "bin_no",
        "low + bin_no * width AS bin_low",
        f"IF(bin_no = {bins - 1}, high, low + (bin_no + 1) * width) AS bin_high",
        "coalesce(count, 0) AS n_rows",
        "try_divide(coalesce(count, 0), n_present * width) AS density",
    )
