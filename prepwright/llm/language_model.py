"""Scoring documents with a hashed maximum-entropy language model trained on the whole corpus.

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | leaf)

All factors but the last are log-linear with weights of fixed size, and lead down to a single common
word. They are trained in rounds: every task takes gradient steps on its own shard, and Spark averages
the updates (McDonald, Hall and Mann, 2010). Words too rare to learn weights for share the leaf of a
common one, as does one entry for unknown words, and the last factor is the add-one share of that leaf.
It comes from exact counts of every word: the commonest travel with the tasks, and the rest stay in a
table that documents are joined to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    sum_by_list,
)
from prepwright.llm.batches import (
    Columns,
    arrow_schema,
    map_groups,
    map_slices,
    numbers,
    iter_slices,
)
from prepwright.llm.frames import doc_id, most_frequent, sanitise_text
from prepwright.llm.maxent import FAN_OUT, ROW_BITS, ClassModel, WordClasses
from prepwright.llm.words import ASCII_LOWER_CASE_TABLE, Words
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

COUNT_SLICE_BYTES = 2**24
N_COMMON_WORDS = 2**18
TOKENS_PER_SHARD = 2**22
ROWS_PER_BLOCK = 512
UPDATES_PER_SUM = 256

UPDATES_SCHEMA = "shard bigint, block int, moves array<float>, uses array<float>"
PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_common bigint, common_log_counts double, class_score double, rare array<binary>"


@dataclass(frozen=True)
class LanguageModel:
    """Language model over ASCII-lowercased words. Every text, even if null or empty, gets one end token."""

    vocabulary: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    leaf_masses: np.ndarray
    class_model: ClassModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rounds: int = 2,
        softmax_words: int = 2**16,
        row_bits: int = ROW_BITS,
    ) -> LanguageModel:
        """Count the tokens in ``docs``, then train for one epoch, averaging the updates ``rounds`` times.

        The hierarchical softmax covers the ``softmax_words`` most frequent words, and each feature hashes
        into 2^``row_bits`` weight rows.

        Duplicate rows are all counted. Rows are sharded and sorted by hash, so the model does not depend
        on how the input is partitioned. A model fitted on empty input gives every text probability 1.
        """
        texts = docs.select(doc_id(), sanitise_text())
        with ScratchScope(docs.sparkSession):
            counts_df = map_slices(
                texts, _count_tokens, "text binary, n bigint", COUNT_SLICE_BYTES
            )
            vocabulary = checkpoint_to_parquet(
                counts_df.groupBy("text").agg(F.sum("n").alias("n"))
            )
            common_vocab = most_frequent(vocabulary, N_COMMON_WORDS).toArrow()
            softmax_vocab = (
                most_frequent(vocabulary, softmax_words).toArrow().sort_by("text")
            )
            classes = WordClasses.balanced(
                _vocabulary_to_tokens(softmax_vocab["text"]),
                numbers(softmax_vocab["n"]),
            )
            n_tokens, n_distinct = _leaf_totals(vocabulary, classes)
            leaf_masses = n_tokens + n_distinct + 1
            model = ClassModel.untrained(classes, leaf_masses, row_bits)
            n_shards = math.ceil(n_tokens.sum() / rounds / TOKENS_PER_SHARD)
            hashed_df = texts.selectExpr("xxhash64(doc_id, text) AS ticket", "text")
            for round_index in range(rounds if n_shards else 0):
                model = _train_round(
                    model,
                    hashed_df.filter(f"pmod(ticket, {rounds}) = {round_index}"),
                    n_shards,
                )
        return cls(
            vocabulary,
            common_vocab,
            int(n_tokens.sum()),
            int(n_distinct.sum()),
            leaf_masses,
            model,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` per row, including duplicates.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an add-one
        smoothed unigram model. ``n_known`` counts the tokens that occurred in training.
        """
        score_batch = partial(
            _compute_partial_scores,
            model=self.class_model,
            common=HashIndex(_vocabulary_to_tokens(self.common["text"]).hashes()),
            log_counts=np.append(np.log10(numbers(self.common["n"]) + 1), 0),
            log_masses=np.log10(self.leaf_masses),
        )
        scored_df = map_slices(
            docs.select(doc_id(), sanitise_text()), score_batch, PARTIAL_SCORES_SCHEMA
        )
        partial_scores_df = checkpoint_to_parquet(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = partial_scores_df.selectExpr("row", "explode(rare) AS text").join(
            self.vocabulary, "text"
        )
        rare_totals_df = rare_df.groupBy("row").agg(
            F.expr("count(*) AS n_rare"), F.expr("sum(log10(n + 1)) AS rare_log_counts")
        )
        log_counts = "(common_log_counts + coalesce(rare_log_counts, 0))"
        return partial_scores_df.join(rare_totals_df, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(n_rare, 0) AS n_known",
            f"{log_counts} - n_tokens * log10({self.n_tokens + self.n_distinct + 1}) AS base_score",
            f"{log_counts} + class_score AS score",
            "pow(10, -score / n_tokens) AS perplexity",
        )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, ASCII_LOWER_CASE_TABLE).with_end_marks()


def _vocabulary_to_tokens(entries: pa.Array | pa.ChunkedArray) -> Words:
    """Convert each vocabulary entry to a single token. The empty entry is the end token."""
    words = Words.of(entries)
    return replace(words, starts=words.text_starts[:-1], ends=words.text_starts[1:] - 1)


def _count_tokens(docs: pa.RecordBatch) -> Columns:
    return (
        pa.chunked_array(
            [_tokenize(batch["text"]).spellings() for batch in iter_slices([docs])]
        )
        .value_counts()
        .flatten()
    )


def _leaf_totals(vocabulary: DataFrame, classes: WordClasses) -> np.ndarray:
    """Return a ``(2, n_leaves)`` array of token counts and distinct word counts per leaf."""

    def assign_leaves(entries: pa.RecordBatch) -> Columns:
        words = _vocabulary_to_tokens(entries["text"])
        return classes.leaves_of(words, words.hashes()), entries["n"]

    per_leaf_df = (
        map_slices(vocabulary, assign_leaves, "leaf int, n bigint")
        .groupBy("leaf")
        .agg(F.sum("n"), F.count("*"))
    )
    leaves, *counts = map(numbers, per_leaf_df.toArrow().columns)
    totals = np.zeros((2, len(classes.cuts) + 1), np.int64)
    totals[:, leaves] = counts
    return totals


def _train_round(model: ClassModel, texts: DataFrame, n_shards: int) -> ClassModel:
    """Train a model copy on each shard, then apply each weight row's mean delta, weighted by usage count."""
    sharded_df = texts.repartitionById(n_shards, F.hash("ticket")).sortWithinPartitions(
        "ticket"
    )
    train_partition = partial(
        _train_shard, start=model, schema=arrow_schema(UPDATES_SCHEMA)
    )
    updates = sharded_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        train_partition, UPDATES_SCHEMA
    )
    while n_shards > 1:
        regrouped_df = updates.withColumn(
            "shard", F.expr(f"shard DIV {UPDATES_PER_SUM}")
        )
        updates = map_groups(
            regrouped_df, ["shard", "block"], _sum_updates, UPDATES_SCHEMA
        )
        n_shards = math.ceil(n_shards / UPDATES_PER_SUM)
    totals = updates.toArrow().sort_by("block")
    if not len(totals):
        return model
    deltas, usage_counts = (
        numbers(totals[name].combine_chunks().flatten()) for name in ("moves", "uses")
    )
    return replace(
        model,
        weights=model.weights
        + deltas.reshape(-1, FAN_OUT) / np.maximum(usage_counts, 1)[:, None],
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch], start: ClassModel, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    model = replace(start, weights=start.weights.copy())
    usage_counts = np.zeros(len(start.weights), np.int64)
    shard = None
    for docs in iter_slices(batches):
        model.learn(_tokenize(docs["text"]), usage_counts)
        shard = docs["shard"][0].as_py()
    if shard is not None:
        offsets = np.append(
            np.arange(0, len(usage_counts), ROWS_PER_BLOCK), len(usage_counts)
        )
        usage_counts = usage_counts.astype(np.float32)
        deltas = to_list_array(
            ((model.weights - start.weights) * usage_counts[:, None]).ravel(),
            offsets * FAN_OUT,
        )
        columns = [
            np.full(len(deltas), shard),
            np.arange(len(deltas)),
            deltas,
            to_list_array(usage_counts, offsets),
        ]
        yield pa.record_batch(columns, schema=schema)


def _sum_updates(updates: pa.RecordBatch) -> Columns:
    updates = updates.sort_by("shard")
    sums = (
        numbers(updates[name].flatten()).reshape(len(updates), -1).sum(axis=0)
        for name in ("moves", "uses")
    )
    return updates["shard"][:1], updates["block"][:1], *([total] for total in sums)


def _compute_partial_scores(
    docs: pa.RecordBatch,
    model: ClassModel,
    common: HashIndex,
    log_counts: np.ndarray,
    log_masses: np.ndarray,
) -> Columns:
    """Compute each document's score terms except rare-word counts, and list its rare words for a later join."""
    tokens = _tokenize(docs["text"])
    leaves, log_probs = model.log_probabilities(tokens)
    common_indices = common.find(tokens.hashes())
    n_common = sum_by_list(common_indices >= 0, tokens.bounds)
    return (
        docs["doc_id"],
        tokens.counts,
        n_common,
        sum_by_list(log_counts[common_indices], tokens.bounds),
        sum_by_list(log_probs / math.log(10) - log_masses[leaves], tokens.bounds),
        to_list_array(
            tokens.spellings(np.flatnonzero(common_indices < 0)),
            lengths_to_offsets(tokens.counts - n_common),
        ),
    )
