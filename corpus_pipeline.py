"""From raw documents to mixed training blocks: filter, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of their names, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    find_residual_matches,
)
from prepwright.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from prepwright.llm.jobs import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    plan_mix,
    read_table,
)
from prepwright.llm.substring_dedup import find_repeated_spans, remove_spans
from prepwright.session import build_session
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet
from prepwright.sources.stored import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. A no-op unless the labels include both classes.

    Null text is scored as empty, and long texts are not truncated. Duplicate rows are all kept or all dropped.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= QUALITY_THRESHOLD) if model.n_examples else docs


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and deduplicate identical rows.

    Long texts are not truncated. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs, near_duplicate_groups(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier text and update ``n_chars``. Drop documents that lose every word.

    Long texts are not truncated. Null and empty texts are unchanged, and identical rows get the same result.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    # The generator stops Spark from re-evaluating span removal in a second Python worker for the filter.
    deduped_df = remove_spans(packed_df, find_repeated_spans(docs)).selectExpr(
        "inline(array(struct(*)))"
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("rest")["n_chars"]
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or contained one before span removal and retain part of it.

    Long texts are not truncated. Null or empty texts and benchmark items never match.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    raw_matches = find_benchmark_items(
        read_table(spark, sf_dir, "documents"), benchmark
    )
    return drop_contaminated(
        docs,
        find_benchmark_items(docs, benchmark).union(
            find_residual_matches(docs, raw_matches, benchmark)
        ),
    )


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by target weight and return ``(shard, slot, source, n_words, doc_ids, text)`` blocks.

    Long texts span multiple blocks, null and empty texts contribute nothing, and null counts as its own source.
    """
    return plan_mix(docs).blocks()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages.

    Each checkpoint is deleted once the next is complete, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchScope(spark) as scratch:
        for _, stage in cleaning_stages:
            cleaned_df = scratch.table(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = cleaned_df
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder in which the table training_blocks is stored"
    )
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as session:
        store(run(session, arguments.source), arguments.output, "training_blocks")
