"""Detect benchmark contamination using size-partitioned MinHash and exact verification.

The Jaccard similarity between a short item and a long document is too low for MinHash to detect. Following
LSH Ensemble (Zhu et al., 2016), items are partitioned into power-of-two size classes, and for each class
a document is sketched in overlapping windows of twice that size. An item then covers at least a quarter
of some window that contains it, regardless of document length. MinHash collisions produce candidates,
which are verified against the document's full shingle set.

Repetitive items can have too few distinct shingles to meet that bound, and very short items need a smaller
shingle width. Both use an exact per-shingle lookup instead, which has no false negatives.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix,
    lengths_to_parent_indices,
    ranges,
    sum_by_list,
)
from prepwright.llm.batches import Columns, map_slices
from prepwright.llm.frames import doc_id, row_key, skew_join, sanitise_text, without
from prepwright.llm.words import Words, sorted_sets
from prepwright.operators.joins import SideTable
from prepwright.sources.scratch import checkpoint_to_parquet

# Approximate amount of benchmark text in each index sent to tasks. Larger benchmarks take multiple passes.
LOT_BYTES = 16 * 2**20
BYTES_PER_SKETCH = 256
FILTER_BITS = 22


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    n_hashes: int = 48,
) -> DataFrame:
    """Return ``(key, item_id, containment)`` for documents containing at least ``threshold`` of an item's shingles.

    ``benchmark`` has columns ``item_id`` and ``text``; ``key.doc_id`` identifies the document. Shingles are
    ``width`` consecutive words, ignoring case and punctuation. A shorter item is treated as a single shingle
    and matches wherever its words appear consecutively. Null and empty texts never match, and duplicate rows
    produce duplicate matches. There are no false positives. With the defaults, the false negative rate is
    about 1 in 20,000 for a passage at the threshold, and under 1 in a million for a complete item.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text()
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length("text") + BYTES_PER_SKETCH)).first()[0] or 1
    )
    n_shards = math.ceil(n_bytes / LOT_BYTES)
    texts = docs.select(row_key(), sanitise_text())
    matches = []
    schema = f"key {texts.schema['key'].dataType.simpleString()}, item_id bigint, containment double"
    for shard in range(n_shards):
        index = ItemIndex(
            items.filter(
                f"pmod(xxhash64(item_id, text), {n_shards}) = {shard}"
            ).toArrow(),
            width,
            n_hashes,
        )
        matches.append(
            checkpoint_to_parquet(
                map_slices(texts, partial(index.search, threshold=threshold), schema)
            )
        )
    return reduce(DataFrame.union, matches)


def find_residual_matches(
    docs: DataFrame, earlier_matches: DataFrame, benchmark: DataFrame, width: int = 5
) -> DataFrame:
    """Return ``(key, item_id, containment)`` for edited documents that still overlap a previously matched item.

    Removing text can push an item below the match threshold while the rest of it remains in another document.
    ``earlier_matches`` comes from the unedited texts and is joined to ``docs`` by id with null-safe equality.
    """
    candidates = earlier_matches.select("key.doc_id", "item_id").distinct()
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitise_text().alias("item")
    ).distinct()
    texts = docs.select(row_key(), doc_id(), sanitise_text())
    candidate_docs = SideTable.of(candidates).attach_to(texts, ["doc_id"], "inner")
    pairs = SideTable.of(items).attach_to(
        candidate_docs, ["item_id"], "inner", keys_from=candidates
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, item_id bigint, containment double"
    return map_slices(pairs, partial(_compute_containment, width=width), schema).filter(
        "containment > 0"
    )


def _compute_containment(pairs: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = (
        sorted_sets(*Words.folded(pairs[name]).shingles(width))
        for name in ("item", "text")
    )
    items, texts = (
        np.split(shingles, offsets[1:-1]) for shingles, offsets in shingle_sets
    )
    scores = [
        np.isin(item, text).sum() / max(len(item), 1)
        for item, text in zip(items, texts)
    ]
    return pairs["key"], pairs["item_id"], scores


def count_matches_per_item(matches: DataFrame) -> DataFrame:
    """Return ``(item_id, n_documents)``. A very high count suggests a common phrase rather than a leak."""
    return matches.groupBy("item_id").agg(F.count_distinct("key").alias("n_documents"))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, containment)`` per row, with its highest containment, or 0."""
    per_document = (
        matches.distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.max("containment").alias("best"))
    )
    return skew_join(docs.select(row_key()), per_document, ["key"], "left").selectExpr(
        "key.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(best, 0) AS containment",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match, unchanged."""
    return without(docs, row_key(), matches.select("key").distinct())


class ItemIndex:
    """Index over one shard of benchmark items, storing shingle sets and MinHash sketches by size class."""

    def __init__(self, items: pa.Table, width: int, n_hashes: int):
        self._ids = items["item_id"].combine_chunks()
        self._width = width
        self._multipliers = (
            mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        words = Words.folded(items["text"].combine_chunks())
        shingles, offsets = words.shingles(width)
        item_indices = np.flatnonzero(np.diff(offsets))
        widths = np.minimum(words.counts[item_indices], width)
        for n_words in np.unique(widths[widths < width]).tolist():
            (short_shingles, short_offsets), short_items = (
                words.shingles(n_words),
                item_indices[widths == n_words],
            )
            shingles[offsets[short_items]] = short_shingles[short_offsets[short_items]]
        self._sets, self._set_bounds = sorted_sets(shingles, offsets)
        hashes = shingles.astype(np.uint32)
        sketches = np.stack(
            [
                np.minimum.reduceat(hashes * factor, offsets[item_indices])
                for factor in self._multipliers
            ]
        )
        levels = np.ceil(np.log2(np.diff(offsets)[item_indices])).astype(int)
        is_exact = (widths < width) | (
            4 * np.diff(self._set_bounds)[item_indices] < 2 ** (levels + 1)
        )
        self._exact = {
            n_words: self._by_shingle(item_indices[is_exact & (widths == n_words)])
            for n_words in np.unique(widths[is_exact]).tolist()
        }
        sketches, item_indices, levels = (
            sketches[:, ~is_exact],
            item_indices[~is_exact],
            levels[~is_exact],
        )
        self._classes = {
            level: _MinHashBuckets(
                sketches[:, levels == level], item_indices[levels == level]
            )
            for level in np.unique(levels).tolist()
        }

    def search(self, docs: pa.RecordBatch, threshold: float) -> Columns:
        words = Words.folded(docs["text"])
        by_width = {
            n_words: words.shingles(n_words) for n_words in {self._width, *self._exact}
        }
        probes = [
            (self._classes[level], *probe)
            for level, *probe in self._window_sketches(*by_width[self._width])
        ]
        for n_words, lookup in self._exact.items():
            shingles, offsets = by_width[n_words]
            probes.append(
                (
                    lookup,
                    shingles.astype(np.uint32)[None],
                    lengths_to_parent_indices(np.diff(offsets)),
                )
            )
        hits: dict[int, list[np.ndarray]] = {}
        for lookup, hashes, doc_indices in probes:
            for row, items in lookup.hits(hashes, doc_indices):
                hits.setdefault(row, []).append(items)
        rows, matched_items, scores = [], [], []
        for row, buckets in hits.items():
            candidates = np.unique(np.concatenate(buckets))
            doc_shingles = [
                shingles[offsets[row] : offsets[row + 1]]
                for shingles, offsets in by_width.values()
            ]
            containment = self._containment(candidates, np.concatenate(doc_shingles))
            is_match = containment >= threshold
            rows += [row] * np.count_nonzero(is_match)
            matched_items += candidates[is_match].tolist()
            scores += containment[is_match].tolist()
        return (
            docs["key"].take(np.array(rows, int)),
            self._ids.take(np.array(matched_items, int)),
            scores,
        )

    def _by_shingle(self, items: np.ndarray) -> _MinHashBuckets:
        """Build an inverted index from each shingle to the items that contain it."""
        sizes = np.diff(self._set_bounds)[items]
        shingles = self._sets[ranges(self._set_bounds[items], sizes)]
        return _MinHashBuckets(
            shingles.astype(np.uint32)[None], np.repeat(items, sizes)
        )

    def _window_sketches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return ``(level, sketches, doc_indices)`` per size class, with one column per pair of adjacent blocks."""
        if not self._classes:
            return []
        min_level = min(self._classes)
        lengths = np.diff(offsets)
        n_blocks = -(-lengths // 2**min_level)
        doc_indices = lengths_to_parent_indices(n_blocks)
        block_ids = ranges(0, n_blocks)
        indices = (
            offsets[doc_indices]
            + 2**min_level * block_ids
            + np.arange(min(2**min_level, max(lengths.max(), 1)))[:, None]
        )
        blocks = shingles.astype(np.uint32)[
            np.minimum(indices, offsets[doc_indices + 1] - 1)
        ]
        minhashes = np.stack(
            [(blocks * factor).min(axis=0) for factor in self._multipliers]
        )
        sketches = []
        for level in range(min_level, max(self._classes) + 1):
            next_blocks = np.arange(len(doc_indices)) + (
                np.roll(block_ids, -1) > block_ids
            )
            windows = np.minimum(minhashes, minhashes.take(next_blocks, axis=1))
            if level in self._classes:
                sketches.append((level, windows, doc_indices))
            even = np.flatnonzero(block_ids % 2 == 0)
            minhashes = windows.take(even, axis=1)
            doc_indices = doc_indices[even]
            block_ids = block_ids[even] // 2
        return sketches

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        starts = self._set_bounds[items]
        sizes = self._set_bounds[items + 1] - starts
        item_shingles = self._sets[ranges(starts, sizes)]
        sorted_doc = np.sort(doc_shingles)
        is_present = (
            sorted_doc.take(np.searchsorted(sorted_doc, item_shingles), mode="clip")
            == item_shingles
        )
        return sum_by_list(is_present, lengths_to_offsets(sizes)) / sizes


class _MinHashBuckets:
    """Items of one size class, keyed by hash function and MinHash value. A low-bit prefilter skips most lookups."""

    def __init__(self, sketches: np.ndarray, items: np.ndarray):
        keys = (np.arange(len(sketches))[:, None] << 32 | sketches).ravel()
        order = np.argsort(keys)
        self._keys, counts = np.unique(keys, return_counts=True)
        self._items = np.tile(items.astype(np.int32), len(sketches))[order]
        self._bounds = lengths_to_offsets(counts)
        self._filter = np.zeros(2**FILTER_BITS, bool)
        self._filter[sketches % 2**FILTER_BITS] = True

    def hits(
        self, sketches: np.ndarray, doc_indices: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Return ``(document index, bucket items)`` for each document and bucket that share a MinHash value."""
        candidates = np.flatnonzero(self._filter.take(sketches & (2**FILTER_BITS - 1)))
        hash_idx, window_idx = np.divmod(candidates, max(len(doc_indices), 1))
        keys = hash_idx << 32 | sketches[hash_idx, window_idx]
        buckets = np.searchsorted(self._keys, keys)
        pairs = np.sort(
            (doc_indices[window_idx] << 32 | buckets)[
                self._keys.take(buckets, mode="clip") == keys
            ]
        )
        matches = (
            divmod(pair, 2**32) for pair in pairs[run_start_mask(pairs)].tolist()
        )
        return [
            (row, self._items[self._bounds[bucket] : self._bounds[bucket + 1]])
            for row, bucket in matches
        ]
