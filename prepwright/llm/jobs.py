"""Jobs that run each corpus operator with production settings on a directory of ``<table>.parquet`` datasets."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.llm.collocations import mine_collocations
from prepwright.llm.decontamination import contamination_report, find_benchmark_items
from prepwright.llm.divergence import SourceProfiles
from prepwright.llm.embedding_dedup import link_embeddings
from prepwright.llm.frames import sanitise_text, split_words
from prepwright.llm.html_extraction import extract_main_text
from prepwright.llm.jaccard_join import near_duplicate_groups
from prepwright.llm.language_model import LanguageModel
from prepwright.llm.mixing import Mix, mix_sources, cyclic_weights
from prepwright.llm.packing import pack_documents, explode_pieces
from prepwright.llm.quality import QualityModel
from prepwright.llm.substring_dedup import find_repeated_spans, remove_spans
from prepwright.llm.token_counts import total_tokens, with_prefix_tokens
from prepwright.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SIMILARITY_THRESHOLD = 0.93
# Metadata features for the quality model: log2 of the text size, and bytes per character (a proxy for its script).
QUALITY_METADATA = (
    "floor(log2(octet_length(text)))",
    "round(try_divide(octet_length(text), length(text)))",
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def token_counts(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenized_df = with_prefix_tokens(read_table(spark, source, "documents"), tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counts_df = tokenized_df.select(
        "doc_id", n_bytes.alias("n_bytes"), total_tokens().alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def plan_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the input's word count, cyclic source weights 1, 2, 3 and at most three passes per source."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), scale=1.0, max_passes=3)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    return plan_mix(read_table(spark, source, "documents")).usage()


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, source, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    docs = read_table(spark, source, "documents")
    return contamination_report(
        docs, find_benchmark_items(docs, read_table(spark, source, "benchmark"))
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 20-word spans after their first occurrence, and report word counts and a hash of the remaining text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(split_words(sanitise_text()), " "), 256).alias(
        "kept_sha256"
    )
    return remove_spans(docs, find_repeated_spans(docs)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return QualityModel.fit(
        docs, labels.selectExpr("doc_id", "quality AS label"), QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, with a quarter of the labels held out of training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels held out of training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, source, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _predict_held_out(
        docs, held_out, ToxicityModel.fit(docs, labels).score(), TOXICITY_THRESHOLD
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark the first of each group as kept."""
    components_df = link_embeddings(
        read_table(spark, source, "embeddings"), SIMILARITY_THRESHOLD, within=["label"]
    )
    return components_df.selectExpr("*", "vec_id <=> component_id AS kept")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a language model, with a seventh of them held out of training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=7)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_table(spark, source, "documents"))


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases that occur at least 30 times."""
    return mine_collocations(read_table(spark, source, "documents"))


def source_divergence(spark: SparkSession, source: str) -> DataFrame:
    """Report vocabulary divergence between same-language sources, and each source's ten most distinctive terms."""
    return SourceProfiles.of(read_table(spark, source, "documents")).audit()


def packed_sequences(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences of 4,096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(
        read_table(spark, source, "documents"),
        tokenizer,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    pieces_df = explode_pieces(packed_sequences(spark, source, tokenizer=tokenizer))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


JOBS = (
    token_counts,
    source_mix,
    page_texts,
    benchmark_contamination,
    substring_dedup,
    quality_scores,
    toxicity_scores,
    embedding_duplicates,
    language_model_scores,
    near_duplicates,
    phrase_collocations,
    source_divergence,
    packed_sequences,
    packed_pieces,
)
