"""Size-bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepwright.llm.frames import doc_id, skew_join, sanitise_text


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``(ticket, label, row)`` for up to ``max_rows`` distinct texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and texts with conflicting
    labels, are dropped. Texts are sampled in order of their hash (``ticket``), so the sample is
    independent of ids and partitioning, and duplicate texts count once.
    """
    valid_labels_df = labels.select(doc_id(), F.col("label").cast("int")).filter(
        "label IN (0, 1) AND doc_id IS NOT NULL"
    )
    text_hash = F.xxhash64(sanitise_text()).alias("ticket")
    sizes_df = docs.select(
        doc_id(), text_hash, F.octet_length(sanitise_text()).alias("n_bytes")
    )
    label_ranges_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    by_text = skew_join(
        sizes_df.filter(f"n_bytes <= {max_bytes}"), label_ranges_df, ["doc_id"]
    ).groupBy("ticket", "n_bytes")
    consistent_df = by_text.agg(
        F.min("lowest").alias("label"), F.max("highest").alias("highest")
    ).filter("label = highest")
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy("ticket"))
    sample_df = (
        consistent_df.orderBy("ticket")
        .limit(max_rows)
        .withColumn("fits", cumulative_bytes <= max_bytes)
        .filter("fits")
    )
    joined_df = docs.select(text_hash, F.struct("*").alias("row")).join(
        F.broadcast(sample_df.select("ticket", "label")), "ticket"
    )
    return joined_df.groupBy("ticket", "label").agg(
        F.min_by("row", F.struct("row.doc_id")).alias("row")
    )
