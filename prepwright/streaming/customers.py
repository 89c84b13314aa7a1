"""Streaming jobs for customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepwright.functions.sql_text import double, quote_identifier
from prepwright.operators.joins import SideTable
from prepwright.operators.kmeans import KMeansModel, Points
from prepwright.plans.segments import assign_clusters, load_segment_model
from prepwright.sources.stored import StoredTable
from prepwright.streaming.batches import start_foreach_batch


def segment_arrivals(
    customers: DataFrame,
    *,
    output: str,
    centres: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Assign incoming customers to the nearest stored segment, append them, and update the segment sizes.

    Customers with a missing feature are counted under a null segment.
    """
    spark = customers.sparkSession
    segments_table = StoredTable(spark, f"{output}/customer_segments")
    sizes_table = StoredTable(spark, f"{output}/segment_sizes")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments_table.append(batch_df, batch_id)
        counts_df = batch_df.selectExpr("cluster_id", "1L AS n_customers")
        if sizes_table.exists():
            counts_df = counts_df.unionByName(sizes_table.read())
        sizes_table.replace(
            counts_df.groupBy("cluster_id").agg(
                F.expr("sum(n_customers) AS n_customers")
            ),
            batch_id,
        )

    return start_foreach_batch(
        assign_clusters(customers, load_segment_model(spark, centres)),
        write_batch,
        segments_table,
        every,
    )


def adapt_centres(
    customers: DataFrame,
    *,
    output: str,
    centres: str | None = None,
    decay: float = 1.0,
    every: str | None = None,
) -> StreamingQuery:
    """Update the segment centres from incoming customers using mini-batch k-means (Sculley, 2010).

    Each batch is assigned to the current centres, and each centre becomes the weighted mean of all
    customers assigned to it so far. The accumulated ``weight`` is multiplied by ``decay`` on each
    batch: 1 keeps the full history, 0 uses only the latest batch. ``inertia`` sums each customer's
    squared distance to its centre at assignment time. State is one row per segment.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    spark = customers.sparkSession
    initial_model = load_segment_model(spark, centres)
    table = StoredTable(spark, f"{output}/adapted_centres")
    initial_state_df = initial_model.to_table(spark).selectExpr(
        "*", "0L AS n_points", "0D AS weight", "0D AS inertia"
    )

    def update_centres(batch_df: DataFrame, batch_id: int) -> None:
        state_df = table.read() if table.exists() else initial_state_df
        batch_stats_df = Points.scan(batch_df, initial_model.features).measure(
            [KMeansModel.from_table(state_df)]
        )
        decayed_df = state_df.selectExpr(
            "cluster_id",
            "n_points AS old_points",
            f"weight * {double(decay)} AS old_weight",
            "inertia AS old_inertia",
        )
        learning_rate = "try_divide(n_points, old_weight + n_points)"
        centre_exprs = (
            f"coalesce({centre} + ({mean} - {centre}) * {learning_rate}, {centre}) AS {centre}"
            for centre, mean in (
                (quote_identifier(f"centre_{name}"), quote_identifier(f"mean_{name}"))
                for name in initial_model.features
            )
        )
        total_exprs = (
            "old_points + n_points AS n_points",
            "old_weight + n_points AS weight",
            "old_inertia + inertia AS inertia",
        )
        joined_df = SideTable.counted(decayed_df, len(initial_model.centres)).attach_to(
            batch_stats_df, ["cluster_id"]
        )
        table.replace(
            joined_df.selectExpr("cluster_id", *centre_exprs, *total_exprs), batch_id
        )

    return start_foreach_batch(customers, update_centres, table, every)
