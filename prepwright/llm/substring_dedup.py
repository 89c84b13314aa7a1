"""Exact substring deduplication: remove text that occurs earlier in the corpus, using an FM-index per shard.

Matching every document against every shard would be quadratic in the corpus size, so the corpus is
sharded by content instead. Each window of words has an anchor, the minimum hash of its half-length
n-grams, and equal windows have equal anchors (Schleimer, Wilkerson and Aiken, 2003). A passage is a
run of windows with the same anchor. It is routed to that anchor's shard, or skipped if the anchor occurs
only once in the corpus. Each shard indexes its distinct passages, matches them against the index, and
reports the spans whose matches are at least one window long and have an earlier occurrence.

Hashes are only used for routing. The index compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    ranges,
    runs,
    sum_by_list,
)
from prepwright.llm.batches import (
    Columns,
    arrow_schema,
    map_groups,
    map_slices,
    numbers,
    apply_text_udf,
    iter_slices,
)
from prepwright.llm.fm_index import FMIndex
from prepwright.llm.frames import (
    row_key,
    split_by_bloom_filter,
    skew_join,
    sanitise_text,
)
from prepwright.llm.words import Words, ngram_hashes
from prepwright.session import get_shuffle_partitions
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

# These control shard size and never affect results. An anchor over its passage limit is salted across several shards.
PASSAGES_PER_SHARD = 16_000
PASSAGES_PER_TASK = 128_000
PASSAGES_PER_ANCHOR = 2_000
WINDOWS_PER_PASSAGE = 32

PASSAGES_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, anchor bigint, parts int, text binary"
)
SEARCH_RESULTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, end int, anchor bigint, text binary"
)
SPAN_REMOVAL_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint>"


def find_repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return ``(key, start, end)`` word ranges, zero-based and possibly overlapping, that duplicate earlier text.

    The spans cover exactly the runs of ``window`` words that also start earlier, either in a document with a
    smaller ``doc_id`` or in the same document. Null ids sort last. Different texts with the same id are
    ordered by hash, and identical rows count as one document. Texts shorter than ``window`` have no spans.
    """
    texts = docs.select(row_key(), sanitise_text()).selectExpr(
        "key.*", "xxhash64(key) AS row", "text"
    )
    anchors = map_slices(
        texts.select("row", "text"),
        partial(_extract_anchors, window=window),
        "row bigint, all array<bigint>",
    )
    occurrences = anchors.selectExpr("row", "explode(all) AS anchor")
    with ScratchScope(docs.sparkSession) as scratch:
        repeated_anchors = scratch.table(_find_repeated_anchors(occurrences))
        matched = split_by_bloom_filter(occurrences, repeated_anchors, "anchor")[
            0
        ].join(repeated_anchors.drop("n").hint("merge"), "anchor")
        anchors_by_row = scratch.table(
            matched.groupBy("row").agg(
                F.expr("collect_set(struct(anchor, parts)) AS wanted")
            )
        )
        candidates, _ = split_by_bloom_filter(texts, anchors_by_row, "row")
        passages = candidates.join(anchors_by_row.hint("merge"), "row").mapInArrow(
            partial(
                _extract_passages, window=window, schema=arrow_schema(PASSAGES_SCHEMA)
            ),
            PASSAGES_SCHEMA,
        )
        spans = []
        while True:
            n_passages, max_parts = (
                repeated_anchors.agg(F.sum("n"), F.max("parts")).fillna(0).first()
            )
            results = scratch.table(_search_shards(passages, n_passages, window))
            spans.append(
                results.filter("anchor IS NULL").selectExpr(
                    "struct(doc_id, text_hash) key", "start", "end"
                )
            )
            if max_parts <= 1:
                return checkpoint_to_parquet(reduce(DataFrame.union, spans))
            # For salted anchors, compare each shard's first occurrences in another pass, keyed by the full window hash.
            unresolved = results.filter("anchor IS NOT NULL").drop("end")
            repeated_anchors = scratch.table(_find_repeated_anchors(unresolved))
            passages = unresolved.join(repeated_anchors.drop("n"), "anchor")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from ``text``, and add ``n_words`` (counted before removal) and ``n_removed``.

    Each word is removed with its trailing whitespace. All other characters, null texts and other columns are unchanged.
    """
    spans_by_doc = spans.groupBy("key").agg(
        F.expr("collect_list(struct(start, end)) AS spans")
    )
    candidates, unmatched = split_by_bloom_filter(
        docs.select(F.struct("*").alias("row"), row_key()), spans, "key"
    )
    joined = skew_join(candidates, spans_by_doc.hint("merge"), ["key"], "left")
    joined = joined.unionByName(unmatched, allowMissingColumns=True)
    removal_result = apply_text_udf(
        _remove_text_spans,
        SPAN_REMOVAL_SCHEMA,
        sanitise_text("row.text"),
        F.col("spans"),
    )
    updated_row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    for name in ("n_words", "n_removed"):
        updated_row = updated_row.withField(name, F.col("cut")[name])
    return (
        joined.withColumn("cut", removal_result)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Passages:
    """The passages in a batch, each described by its start index in ``words``, window count and anchor."""

    words: Words
    grams: np.ndarray
    grams_per_window: int
    first: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _Passages:
        words = Words.of(texts)
        ngram_size = (window + 1) // 2
        ngrams = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
        min_hashes = ngrams
        covered = 1
        ngrams_per_window = window - ngram_size + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        windows_per_text = np.maximum(words.counts - window + 1, 0)
        window_starts = ranges(words.bounds[:-1], windows_per_text)
        run_starts, run_lengths = runs(
            run_start_mask(
                min_hashes[window_starts], lengths_to_parent_indices(windows_per_text)
            )
        )
        n_chunks = -(-run_lengths // WINDOWS_PER_PASSAGE)
        chunk_offsets = WINDOWS_PER_PASSAGE * ranges(0, n_chunks)
        passage_starts = np.repeat(window_starts[run_starts], n_chunks) + chunk_offsets
        n_windows = np.minimum(
            np.repeat(run_lengths, n_chunks) - chunk_offsets, WINDOWS_PER_PASSAGE
        )
        return cls(
            words,
            ngrams,
            ngrams_per_window,
            passage_starts,
            n_windows,
            min_hashes[passage_starts],
        )

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.first, self.words.bounds)

    def holds_anchor_twice(self) -> np.ndarray:
        """Flag passages that contain their anchor more than once. Only these can repeat a window internally."""
        ngram_counts = self.n_windows + self.grams_per_window - 1
        is_anchor = self.grams[ranges(self.first, ngram_counts)] == np.repeat(
            self.anchors, ngram_counts
        )
        return sum_by_list(is_anchor, lengths_to_offsets(ngram_counts)) > 1


def _extract_anchors(docs: pa.RecordBatch, window: int) -> Columns:
    passages = _Passages.of(docs["text"], window)
    repeats = 1 + passages.holds_anchor_twice()
    return docs["row"], to_list_array(
        np.repeat(passages.anchors, repeats),
        lengths_to_offsets(repeats)[passages.bounds],
    )


def _find_repeated_anchors(occurrences: DataFrame) -> DataFrame:
    counts = occurrences.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    return counts.selectExpr("*", f"int(ceil(n / {PASSAGES_PER_ANCHOR})) AS parts")


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield passages whose anchors are in the ``wanted`` column, deduplicating identical rows within a task."""
    seen = set()
    for rows in iter_slices(batches):
        keys = zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist())
        unseen = {key: i for i, key in enumerate(keys) if key not in seen}
        if not unseen:
            continue
        seen.update(unseen)
        docs = rows.take(list(unseen.values()))
        passages = _Passages.of(docs["text"], window)
        anchors, parts = map(
            numbers, docs["wanted"].flatten().sort(by="anchor").flatten()
        )
        anchor_idx = np.searchsorted(anchors, passages.anchors)
        matched = np.flatnonzero(
            anchors.take(anchor_idx, mode="clip") == passages.anchors
        )
        doc_idx = lengths_to_parent_indices(np.diff(passages.bounds))[matched]
        starts = passages.first[matched]
        text = passages.words.passages(starts, passages.n_windows[matched] + window - 1)
        source_columns = (
            docs["doc_id"].take(doc_idx),
            docs["text_hash"].take(doc_idx),
            starts - passages.words.bounds[doc_idx],
        )
        yield pa.record_batch(
            [
                *source_columns,
                passages.anchors[matched],
                parts[anchor_idx[matched]],
                text,
            ],
            schema=schema,
        )


def _search_shards(passages: DataFrame, n_passages: int, window: int) -> DataFrame:
    n_tasks = max(
        n_passages // PASSAGES_PER_TASK + 1,
        get_shuffle_partitions(passages.sparkSession),
    )
    n_shards = n_tasks * (n_passages // n_tasks // PASSAGES_PER_SHARD + 1)
    shard_expr = f"int(pmod(xxhash64(anchor, pmod(xxhash64(doc_id, text_hash, start), parts)), {n_shards})) AS shard"
    sharded = passages.selectExpr(
        shard_expr, "doc_id", "text_hash", "start", "parts > 1 AS is_spread", "text"
    )
    partitioned = sharded.repartitionById(n_tasks, "shard")
    return map_groups(
        partitioned,
        ["shard"],
        partial(_search_shard, window=window),
        SEARCH_RESULTS_SCHEMA,
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Return the duplicate spans, followed by the windows that may have an earlier occurrence in another shard."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    )
    key_columns = (
        shard["doc_id"].is_null(),
        shard["doc_id"].fill_null(0),
        shard["text_hash"],
    )
    positions = np.cumsum(run_start_mask(*map(numbers, key_columns))) << 32 | numbers(
        shard["start"]
    )
    shard = shard.filter(run_start_mask(positions))
    positions = positions[run_start_mask(positions)]

    encoded = shard["text"].dictionary_encode()
    text_ids = numbers(encoded.indices)
    words = Words.of(encoded.dictionary)
    symbols = numbers(words.spellings().dictionary_encode().indices)
    first_positions = positions[np.unique(text_ids, return_index=True)[1]]
    index = FMIndex(
        symbols, words.bounds, ranges(first_positions, words.counts), window
    )
    match_lengths, earliest_positions = index.matching_statistics(symbols, words.bounds)

    n_windows = words.counts[text_ids] - window + 1
    passage_idx = lengths_to_parent_indices(n_windows)
    word_idx = ranges(words.bounds[text_ids], n_windows)
    window_positions = ranges(positions, n_windows)
    is_duplicate = (match_lengths[word_idx] >= window) & (
        earliest_positions[word_idx] < window_positions
    )
    run_starts, run_lengths = runs(run_start_mask(is_duplicate, passage_idx))
    span_starts = run_starts[is_duplicate[run_starts]]
    windows_per_span = run_lengths[is_duplicate[run_starts]]
    unresolved = np.flatnonzero(
        ~is_duplicate & numbers(shard["is_spread"])[passage_idx]
    )

    output_idx = np.concatenate([span_starts, unresolved])
    start = window_positions[output_idx] & 0xFFFFFFFF
    end = start + np.pad(windows_per_span - 1, (0, len(unresolved))) + window
    anchors = (
        ngram_hashes(words.hashes(), window).view(np.int64)[word_idx[unresolved]]
        if len(unresolved)
        else []
    )
    unresolved_columns = pa.array(anchors, pa.int64()), words.passages(
        word_idx[unresolved], window
    )
    return (
        shard["doc_id"].take(passage_idx[output_idx]),
        shard["text_hash"].take(passage_idx[output_idx]),
        start,
        end,
        *(
            pa.concat_arrays([pa.nulls(len(span_starts), column.type), column])
            for column in unresolved_columns
        ),
    )


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus its original and removed word counts."""
    words = Words.of(texts)
    word_offsets = np.repeat(
        words.bounds[:-1], numbers(spans.value_lengths().fill_null(0))
    )
    start_counts, end_counts = (
        np.bincount(word_offsets + numbers(boundary), minlength=len(words.starts) + 1)
        for boundary in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = sum_by_list(is_removed, words.bounds)
    cleaned_texts: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.bounds[row], words.bounds[row + 1])
        sizes = np.diff(
            words.starts[word_slice],
            prepend=words.text_starts[row],
            append=words.text_starts[row + 1] - 1,
        )
        keep_mask = np.repeat(np.append(True, ~is_removed[word_slice]), sizes)
        text = np.frombuffer(texts[row].as_buffer(), np.uint8)[keep_mask].tobytes()
        cleaned_texts[row] = text.rstrip() if is_removed[word_slice][-1] else text
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.string()), words.counts, n_removed],
        ["text", "n_words", "n_removed"],
    )
