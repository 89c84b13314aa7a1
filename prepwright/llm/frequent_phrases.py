"""Frequent phrase mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

Documents are split into shards, and each shard is mined in full with a support threshold scaled to
its size. A phrase that is infrequent in every shard is infrequent in the corpus, so the union of the
locally frequent phrases has no false negatives. A second pass counts these candidates exactly.

If the shard count reached the support threshold, a single occurrence would be locally frequent. The count
therefore stays small regardless of corpus size, and each shard is mined in parallel by phrase hash bucket.
During mining, a phrase is a three-byte fingerprint within its bucket; collisions only add candidates.
No task needs the full candidate set: each document block receives only its own and counts them by text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import json_literal
from prepwright.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    runs,
)
from prepwright.llm.batches import (
    Columns,
    arrow_schema,
    repartition_round_robin,
    map_groups,
    map_slices,
    numbers,
    iter_slices,
)
from prepwright.llm.frames import sanitise_text
from prepwright.llm.words import SPACE, Words, ngram_hashes
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

# Punctuation and line breaks that phrases cannot span, and the default for documents with no language.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
UNDETERMINED_LANG = "und"

WORD_BYTE_TABLE = bytes(
    SPACE if byte in SEGMENT_DELIMITERS + b"\t" else byte for byte in range(256)
).lower()
DELIMITER_BYTE_TABLE = bytes(
    byte if byte in SEGMENT_DELIMITERS else SPACE for byte in range(256)
)

# Task sizing only; these never affect results. A bucket holds the fingerprints of about BUCKET_BYTES of text.
BLOCK_BYTES = 2**24
BUCKET_BYTES = 2**24
FINGERPRINT_SLICE_BYTES = 2**22
FINGERPRINT_BYTES = 3
FINGERPRINT_BITS = 8 * FINGERPRINT_BYTES

BLOCKS_SCHEMA = (
    "lang string, text string, n_bytes bigint, task int, block int, shard int"
)
FINGERPRINTS_SCHEMA = "block int, shard int, bucket int, marks binary"
CANDIDATES_SCHEMA = "block int, bucket int, marks binary"
COUNTS_SCHEMA = "lang string, phrase string, n bigint"


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, n_shards: int = 4
) -> DataFrame:
    """Return ``(lang, phrase, n)`` for phrases that occur at least ``min_count`` times in a ``lang``.

    Phrases have 1 to ``max_words`` words and never span ``.,;:!?`` or line breaks. A-Z are lowercased.
    Overlapping occurrences and duplicate rows all count. A null ``lang`` becomes "und". Every language,
    even one with only null or empty texts, also gets an empty-phrase row holding its total word count.
    The result is independent of ``n_shards`` and of the input partitioning.
    """
    if min(min_count, max_words, n_shards) < 1:
        raise ValueError("min_count, max_words and n_shards must be at least 1")
    spark = docs.sparkSession
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED_LANG)
    )
    assign_shards = partial(
        _shard_documents,
        n_shards=n_shards,
        block_bytes=BLOCK_BYTES,
        schema=arrow_schema(BLOCKS_SCHEMA),
    )
    with ScratchScope(spark) as scratch:
        blocks = scratch.table(
            docs.select(lang.alias("lang"), sanitise_text()).mapInArrow(
                assign_shards, BLOCKS_SCHEMA
            )
        )
        shard_sizes = dict(blocks.groupBy("shard").sum("n_bytes").collect())
        supports = local_supports(
            min_count, [shard_sizes.get(shard, 0) for shard in range(n_shards)]
        )
        miner = _PhraseMiner(
            max_words, supports, n_buckets=sum(shard_sizes.values()) // BUCKET_BYTES + 1
        )
        blocks, n_blocks = _assign_contiguous_block_ids(blocks)

        fingerprints = repartition_round_robin(
            map_slices(
                blocks, miner.mark, FINGERPRINTS_SCHEMA, FINGERPRINT_SLICE_BYTES
            ),
            "bucket",
            miner.n_buckets,
        )
        candidates = scratch.table(
            map_groups(fingerprints, ["bucket"], miner.mine_bucket, CANDIDATES_SCHEMA)
        )

        grouped_docs, grouped_candidates = (
            repartition_round_robin(df, "block", n_blocks).groupBy("block")
            for df in (blocks, candidates)
        )
        count_block = partial(miner.count_block, schema=arrow_schema(COUNTS_SCHEMA))
        counts = grouped_docs.cogroup(grouped_candidates).applyInArrow(
            lambda block, block_candidates: count_block(block, block_candidates),
            COUNTS_SCHEMA,
        )
        totals = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return checkpoint_to_parquet(totals.filter(f"n >= {min_count} OR phrase = ''"))


def local_supports(min_count: int, sizes: Sequence[int]) -> list[int]:
    """Return each shard's support threshold: its proportional share of ``min_count``, rounded up.

    Counts that are below the threshold in every shard sum to less than ``min_count``.
    """
    return [max(1, -(-min_count * size // max(sum(sizes), 1))) for size in sizes]


def _assign_contiguous_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Replace per-task block ids with contiguous global ids so blocks can be partitioned evenly."""
    blocks_per_task = dict(blocks.groupBy("task").agg(F.max("block") + 1).collect())
    task_offsets = lengths_to_offsets(
        np.array(
            [
                blocks_per_task.get(task_id, 0)
                for task_id in range(max(blocks_per_task, default=0) + 1)
            ]
        )
    ).tolist()
    block_id = F.get(
        json_literal(json.dumps(task_offsets), "array<int>"), "task"
    ) + F.col("block")
    return blocks.select("lang", "text", "shard", block_id.alias("block")), max(
        task_offsets[-1], 1
    )


def _shard_documents(
    batches: Iterator[pa.RecordBatch],
    n_shards: int,
    block_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks of consecutive documents, and assign documents to shards round-robin."""
    row_offset = partition_id = TaskContext.get().partitionId()
    byte_offset = 0
    for docs in batches:
        sizes = numbers(pc.binary_length(docs["text"])).astype(np.int64) + 1
        starts = byte_offset + lengths_to_offsets(sizes)
        id_columns = (
            np.full(len(docs), partition_id),
            starts[:-1] // block_bytes,
            (row_offset + np.arange(len(docs))) % n_shards,
        )
        yield pa.record_batch(
            [docs["lang"], docs["text"], sizes, *id_columns], schema=schema
        )
        row_offset = row_offset + len(docs)
        byte_offset = starts[-1]


@dataclass(frozen=True)
class _PhraseMiner:
    """Executor-side mining steps. A phrase's key is its bucket id followed by its fingerprint."""

    max_words: int
    supports: Sequence[int]
    n_buckets: int

    def mark(self, docs: pa.RecordBatch) -> Columns:
        """Return phrase fingerprints by block, shard and bucket, capping repeats at the shard's support threshold."""
        chunks = []
        for (block, shard), group in _iter_groups(docs, "block", "shard"):
            keys = np.sort(
                np.concatenate([keys for _, _, _, keys in self._phrases(group)])
            )
            support = self.supports[shard]
            keep_mask = np.ones(len(keys), bool)
            keep_mask[support:] = keys[support:] != keys[:-support]
            buckets, fingerprints = _pack_keys(keys[keep_mask])
            chunks.append(
                [
                    np.full(len(buckets), block),
                    np.full(len(buckets), shard),
                    buckets,
                    fingerprints,
                ]
            )
        return [
            pa.concat_arrays(list(map(pa.array, column))) for column in zip(*chunks)
        ]

    def mine_bucket(self, batch: pa.RecordBatch) -> Columns:
        """Find this bucket's fingerprints that are frequent in any shard, and return those present in each block."""
        fingerprints, lengths = _unpack_fingerprints(batch["marks"])
        shards = np.repeat(numbers(batch["shard"]), lengths)
        is_candidate = np.zeros(2**FINGERPRINT_BITS, bool)
        for shard, support in enumerate(self.supports):
            shard_fingerprints = np.sort(fingerprints[shards == shard])
            shifted = shard_fingerprints[support - 1 :]
            is_candidate[shifted[shifted == shard_fingerprints[: len(shifted)]]] = True
        blocks, block_indices = np.unique(numbers(batch["block"]), return_inverse=True)
        candidate_indices = np.flatnonzero(is_candidate[fingerprints])
        candidate_blocks = np.repeat(
            block_indices,
            np.diff(np.searchsorted(candidate_indices, lengths_to_offsets(lengths))),
        )
        candidate_keys = np.sort(
            candidate_blocks << FINGERPRINT_BITS | fingerprints[candidate_indices]
        )
        candidate_blocks, packed = _pack_keys(
            candidate_keys[run_start_mask(candidate_keys)]
        )
        return (
            blocks[candidate_blocks],
            pa.repeat(batch["bucket"][0], len(candidate_blocks)),
            packed,
        )

    def count_block(
        self, docs: pa.Table, candidates: pa.Table, schema: pa.Schema
    ) -> pa.Table:
        """Count the block's candidate phrases by exact text, and report its word count under the empty phrase."""
        fingerprints, lengths = _unpack_fingerprints(candidates["marks"])
        candidate_index = HashIndex(
            np.repeat(numbers(candidates["bucket"]).astype(np.uint64), lengths)
            << FINGERPRINT_BITS
            | fingerprints
        )
        tables = []
        for (lang,), group in _iter_groups(docs, "lang"):
            phrases_by_length, n_words = [[] for _ in range(self.max_words)], 0
            for words, length, starts, keys in self._phrases(group):
                if length == 1:
                    tokens, n_words = words.spellings(), n_words + len(starts)
                starts = starts[candidate_index.find(keys) >= 0]
                token_columns = (
                    tokens.take(starts + offset) for offset in range(length)
                )
                phrases_by_length[length - 1].append(
                    pc.binary_join_element_wise(*token_columns, b" ")
                )
            phrase_counts = [
                pa.chunked_array(phrases).value_counts().flatten()
                for phrases in phrases_by_length
            ]
            for phrases, counts in [([""], [n_words]), *phrase_counts]:
                tables.append(
                    pa.table(
                        [pa.repeat(lang, len(phrases)), phrases, counts], schema=schema
                    )
                )
        return pa.concat_tables(tables)

    def _phrases(
        self, docs: pa.RecordBatch | pa.Table
    ) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray]]:
        """Yield the words, phrase length, first-word indices and phrase keys for each document slice and length."""
        for batch in iter_slices([docs]):
            words, delimiters = (
                Words.of(batch["text"], byte_table)
                for byte_table in (WORD_BYTE_TABLE, DELIMITER_BYTE_TABLE)
            )
            doc_indices = lengths_to_parent_indices(words.counts)
            delimiters_before = np.bincount(
                np.searchsorted(words.starts, delimiters.starts),
                minlength=len(doc_indices) + 1,
            )
            segment_ids = doc_indices + np.cumsum(delimiters_before[:-1])
            word_hashes = words.hashes() + _lang_hashes(batch["lang"])[doc_indices]
            for length in range(1, self.max_words + 1):
                end_segment_ids = segment_ids[length - 1 :]
                starts = np.flatnonzero(
                    end_segment_ids == segment_ids[: len(end_segment_ids)]
                )
                phrase_hashes = ngram_hashes(word_hashes, length)[starts]
                buckets = (phrase_hashes >> 32) * np.uint64(self.n_buckets) >> 32
                yield words, length, starts, buckets << FINGERPRINT_BITS | phrase_hashes & (
                    2**FINGERPRINT_BITS - 1
                )


def _lang_hashes(langs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    words = Words.of(langs).with_end_marks()
    return np.add.reduceat(words.hashes(), words.bounds[:-1])


def _iter_groups(
    rows: pa.RecordBatch | pa.Table, *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch | pa.Table]]:
    rows = rows.sort_by([(name, "ascending") for name in keys])
    for start, length in zip(
        *runs(run_start_mask(*(numbers(rows[name]) for name in keys)))
    ):
        yield tuple(rows[name][start].as_py() for name in keys), rows.slice(
            start, length
        )


def _pack_keys(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group sorted keys by their high bits, returning each distinct prefix and its packed fingerprints."""
    high_bits = (keys >> FINGERPRINT_BITS).view(np.int64)
    starts, lengths = runs(run_start_mask(high_bits))
    offsets = (FINGERPRINT_BYTES * lengths_to_offsets(lengths)).astype(np.int32)
    data = (
        keys.astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :FINGERPRINT_BYTES]
        .tobytes()
    )
    return high_bits[starts], pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, data))]
    )


def _unpack_fingerprints(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all fingerprints and the fingerprint count for each row."""
    lengths = numbers(pc.binary_length(packed)) // FINGERPRINT_BYTES
    data = b"".join([*packed.to_pylist(), bytes(4)])
    return (
        np.ndarray(lengths.sum(), "<u4", data, strides=(FINGERPRINT_BYTES,))
        & (2**FINGERPRINT_BITS - 1),
        lengths,
    )
