"""Assign points to their nearest cluster centre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from prepwright.functions.missing import number_or_null
from prepwright.functions.sql_text import quote_identifiers, quote_identifier


def with_nearest_centre(
    df: DataFrame,
    features: Sequence[str],
    centres_col: str,
    max_centres: int,
    cluster: str = "cluster_id",
    distance: str | None = "squared_distance",
) -> DataFrame:
    """Add the index of the nearest centre and the squared distance to it. Ties resolve to the lowest index.

    ``centres_col`` holds up to ``max_centres`` coordinate arrays and is dropped from the output. Both
    results are null if a feature is missing. The loops are unrolled because Spark generates code for
    plain arithmetic but interprets lambda functions.
    """
    centre_ids = range(max_centres)
    distance_exprs = (
        " + ".join(
            f"pow({number_or_null(name)} - get(get({centres_col}, {j}), {i}), 2)"
            for i, name in enumerate(features)
        )
        for j in centre_ids
    )
    passthrough_cols = quote_identifiers(
        name for name in df.columns if name != centres_col
    )
    distances_df = df.selectExpr(
        *passthrough_cols,
        *(f"{expr} AS _to{j}" for j, expr in zip(centre_ids, distance_exprs)),
    )
    min_distance = f"least({', '.join(f'_to{j}' for j in centre_ids)}, NULL) AS _least"
    output_exprs = [
        f"CASE _least {' '.join(f'WHEN _to{j} THEN {j}' for j in centre_ids)} END AS {quote_identifier(cluster)}"
    ]
    if distance is not None:
        output_exprs.append(f"_least AS {quote_identifier(distance)}")
    return distances_df.selectExpr("*", min_distance).selectExpr(
        *passthrough_cols, *output_exprs
    )
