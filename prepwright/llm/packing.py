"""Pack tokenised documents into training sequences with little padding, using first-fit decreasing.

Documents are hash-partitioned into groups of bounded size, and each group is tokenised and packed
independently. A document longer than a sequence is split into full sequences and a remainder. The pieces
are then assigned, longest first, to the first sequence with enough space, which a tournament tree finds
in logarithmic time (Johnson, 1974). Only the texts are shuffled, and only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from prepwright.llm.batches import Columns, repartition_round_robin, map_groups, numbers
from prepwright.llm.frames import doc_id, sanitise_text
from prepwright.llm.token_ids import TokenEncoder
from prepwright.operators.joins import HotKeys

GROUP_BYTES = 2**24
# Per-document overhead on top of the text size. This also bounds the size of a group of empty documents.
BYTES_PER_DOCUMENT = 64
ID_BYTES = 4

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_SCHEMA = f"""sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<{", ".join(f"{name}: bigint" for name in PIECE_FIELDS)}>>"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.001,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows that contain every token exactly once.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only
    ``end_id``. ``ids`` are little-endian unsigned 32-bit integers, padded to ``capacity`` with ``pad_id``
    unless ``n_tokens`` is a power of two. ``pieces`` records the source of each token range; see ``explode_pieces``.

    A document that fits in one sequence is not split unless its group's padding ratio would exceed
    ``max_padding``. In that case the group's most padded sequences are concatenated and split again.

    All rows are packed, including those with null or duplicate ids, and empty input yields no sequences.
    Texts are never truncated. Only the ``doc_id`` and ``text`` columns are read.
    Group assignment and the order of equal-length pieces depend only on ``seed`` and the documents, except
    that rows of a hot ``doc_id`` (one that fills a task by itself) are salted with their input partition id.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "capacity must be at least 1, and max_padding a share from 0 to 1"
        )
    rows = docs.select(doc_id(), sanitise_text())
    [n_bytes] = rows.selectExpr(
        f"coalesce(sum(octet_length(text) + {BYTES_PER_DOCUMENT}), 0)"
    ).first()
    n_groups = n_bytes // group_bytes + 1
    is_hot = HotKeys.find(rows, ["doc_id"]).matches(["doc_id"])
    hash_expr = f"xxhash64({seed}L, doc_id, text, IF({is_hot}, spark_partition_id(), 0)) AS ticket"
    partitioned = repartition_round_robin(
        rows.selectExpr("*", hash_expr, f"int(pmod(ticket, {n_groups})) AS group"),
        "group",
        n_groups,
    )
    encoder = TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    packer = _Packer(encoder, end_id, pad_id, capacity, max_padding, n_groups)
    return map_groups(partitioned, ["group"], packer.pack, SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one ``(doc_id, start, length, doc_tokens, offset, sequence_id, ids)`` row per piece.

    A piece is ``length`` token ids, beginning at ``start`` in its document and at ``offset`` in its sequence.
    """
    ids = F.expr(f"substring(ids, {ID_BYTES} * offset + 1, {ID_BYTES} * length)")
    return sequences.selectExpr("inline(pieces)", "sequence_id", "ids").withColumn(
        "ids", ids
    )


class TournamentTree:
    """Binary tree over bins in which each node stores the maximum free capacity of any bin in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> int:
        """Allocate ``length`` in the first bin with enough free capacity and return the bin's index."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < length)
        bin_idx = node - self._first_leaf
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_idx


class PackingLayout(NamedTuple):
    """Each piece's document index, start in that document, length and sequence index, sorted by sequence."""

    documents: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sequences: np.ndarray

    @classmethod
    def first_fit_decreasing(
        cls, doc_tokens: np.ndarray, capacity: int
    ) -> PackingLayout:
        n_pieces = -(-doc_tokens // capacity)
        documents = lengths_to_parent_indices(n_pieces)
        starts = capacity * ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[documents] - starts, capacity)
        order = np.argsort(-lengths, kind="stable")
        bins = TournamentTree(len(lengths), capacity)
        sequences = np.array(
            [bins.place(length) for length in lengths[order].tolist()], np.int64
        )
        layout = cls(documents[order], starts[order], lengths[order], sequences)
        return layout.take(np.argsort(sequences, kind="stable"))

    def take(self, indexer: np.ndarray) -> PackingLayout:
        return PackingLayout(*(column[indexer] for column in self))

    def fills(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.lengths)[self.bounds()])

    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self.sequences))

    def tightened(self, capacity: int, max_padding: float) -> PackingLayout:
        """Repack just enough of the most padded sequences into full or power-of-two ones to meet ``max_padding``."""
        token_counts = self.fills()
        padding = padded_lengths(token_counts, capacity) - token_counts
        order = np.argsort(padding, kind="stable")
        cumulative_padding = np.cumsum(padding[order])
        keep_mask = np.zeros(len(token_counts), bool)
        keep_mask[
            order[
                cumulative_padding
                <= max_padding * (token_counts.sum() + cumulative_padding)
            ]
        ] = True
        retained = self.take(keep_mask[self.sequences])
        to_repack = self.take(~keep_mask[self.sequences])

        piece_offsets = lengths_to_offsets(to_repack.lengths)
        n_full, remainder = divmod(int(piece_offsets[-1]), capacity)
        sizes = [capacity] * n_full + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        seq_offsets = lengths_to_offsets(np.array(sizes, np.int64))
        boundaries = np.union1d(piece_offsets, seq_offsets)
        piece_idx, seq_idx = (
            np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            for offsets in (piece_offsets, seq_offsets)
        )
        starts = (
            to_repack.starts[piece_idx] + boundaries[:-1] - piece_offsets[piece_idx]
        )
        repacked = PackingLayout(
            to_repack.documents[piece_idx],
            starts,
            np.diff(boundaries),
            keep_mask.sum() + seq_idx,
        )
        renumbered = retained._replace(
            sequences=np.cumsum(keep_mask)[retained.sequences] - 1
        )
        return PackingLayout(*map(np.append, renumbered, repacked))


def padded_lengths(token_counts: np.ndarray, capacity: int) -> np.ndarray:
    return np.where(token_counts & (token_counts - 1) == 0, token_counts, capacity)


@dataclass(frozen=True)
class _Packer:
    encoder: TokenEncoder
    end_id: int
    pad_id: int
    capacity: int
    max_padding: float
    n_groups: int

    def pack(self, docs: pa.RecordBatch) -> Columns:
        docs = docs.sort_by("ticket")
        encoded = self.encoder.encode(docs["text"])
        doc_tokens = numbers(encoded.value_lengths()).astype(np.int64) + 1
        ids = np.insert(
            numbers(encoded.flatten()), np.cumsum(doc_tokens - 1), self.end_id
        )
        layout = PackingLayout.first_fit_decreasing(
            doc_tokens, self.capacity
        ).tightened(self.capacity, self.max_padding)

        token_counts = layout.fills()
        offsets = (
            lengths_to_offsets(layout.lengths)[:-1]
            - lengths_to_offsets(token_counts)[layout.sequences]
        )
        seq_offsets = lengths_to_offsets(padded_lengths(token_counts, self.capacity))
        packed = np.full(seq_offsets[-1], self.pad_id, "<u4")
        sources = lengths_to_offsets(doc_tokens)[layout.documents] + layout.starts
        targets = seq_offsets[layout.sequences] + offsets
        for source, target, length in zip(
            sources.tolist(), targets.tolist(), layout.lengths.tolist()
        ):
            packed[target : target + length] = ids[source : source + length]

        piece_columns = (
            docs["doc_id"].take(layout.documents),
            layout.starts,
            layout.lengths,
            doc_tokens[layout.documents],
        )
        return (
            docs["group"][0].as_py() + self.n_groups * np.arange(len(token_counts)),
            token_counts,
            [sequence.tobytes() for sequence in np.split(packed, seq_offsets[1:-1])],
            to_list_array(
                pa.StructArray.from_arrays([*piece_columns, offsets], PIECE_FIELDS),
                layout.bounds(),
            ),
        )
