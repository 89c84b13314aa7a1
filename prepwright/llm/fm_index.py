"""FM-index (Ferragina and Manzini, 2000) over one shard's word sequences, with batched search.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform as a bit-packed
wavelet tree, a compact longest common prefix (LCP) array, and one origin per distinct full-length match.
"""

from __future__ import annotations

import numpy as np

from prepwright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
)

SEPARATOR = 0
NO_ORIGIN = np.iinfo(np.int64).max


class BitVector:
    """Bit vector packed into 32-bit blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        blocks = np.packbits(
            np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
        ).view("<u4")
        self._cells = blocks
        self._ones_before = lengths_to_offsets(np.bitwise_count(blocks)).astype(
            np.uint32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx = (positions >> 5).astype(np.intp)
        low_mask = (np.uint32(1) << (positions & 31)) - 1
        return self._ones_before.take(block_idx) + np.bitwise_count(
            self._cells.take(block_idx) & low_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level (Claude, Navarro and Ordóñez, 2015), lowest bit first."""

    def __init__(self, symbols: np.ndarray, n_levels: int):
        self._levels = []
        for level in range(n_levels):
            bits = symbols >> level & 1 == 1
            self._levels.append(
                (BitVector(bits), len(bits) - int(np.count_nonzero(bits)))
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the total count of smaller symbols plus the symbol's count before each position."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (n_zeros + ones - zeros)
        return positions


class FMIndex:
    """Index for finding matches of up to ``depth`` symbols in sequences of non-negative integers.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``, and ``origins`` labels every position.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, origins: np.ndarray, depth: int
    ):
        seq_indices = lengths_to_parent_indices(np.diff(offsets))
        positions = np.arange(len(symbols)) + seq_indices
        self._depth = depth
        self._n_rows = len(symbols) + len(offsets) - 1
        text = np.full(self._n_rows, SEPARATOR, np.uint32)
        text[positions] = symbols + 1
        suffix_array = _build_suffix_array(text, depth)
        self._absent = int(text.max(initial=0)) + 1
        self._transform = WaveletTree(text[suffix_array - 1], self._absent.bit_length())
        self._shared = _build_lcp_array(text, suffix_array, depth)

        labels = np.full(self._n_rows, NO_ORIGIN)
        labels[positions] = np.where(
            np.arange(len(symbols)) + depth <= offsets[seq_indices + 1],
            origins,
            NO_ORIGIN,
        )
        is_sampled = self._shared[:-1] < depth
        min_origins = np.minimum.reduceat(
            labels[suffix_array], np.flatnonzero(is_sampled)
        )
        is_sampled[is_sampled] = min_origins != NO_ORIGIN
        self._sampled = BitVector(is_sampled)
        self._earliest = min_origins[min_origins != NO_ORIGIN]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest indexed match starting at each position of the query sequences.

        Also returns the smallest origin of each full-depth match, and ``NO_ORIGIN`` elsewhere. Backward
        search runs on all sequences in lockstep. A match that cannot be extended falls back to its
        parent LCP interval (Ohlebusch, Gog and Kügel, 2010).
        """
        symbols = np.minimum(symbols + 1, self._absent).astype(np.uint32)
        longest_first = np.argsort(-np.diff(offsets))
        sizes = np.diff(offsets)[longest_first]
        ends = offsets[1:][longest_first]
        intervals = np.repeat(
            np.array([[0], [self._n_rows]], np.uint32), len(ends), axis=1
        )
        n_matched = np.zeros(len(ends), np.int64)
        lengths = np.zeros(len(symbols), np.int64)
        first_rows = np.zeros(len(symbols), np.uint32)
        boundary_cache: dict[int, np.ndarray] = {}
        for step in range(1, sizes.max(initial=0) + 1):
            positions = ends[: np.count_nonzero(sizes >= step)] - step
            pending = np.arange(len(positions))
            shortened = pending[n_matched[pending] == self._depth]
            n_matched[shortened] -= 1
            while len(pending):
                intervals[:, shortened] = self._widened(
                    intervals[0, shortened], n_matched[shortened], boundary_cache
                )
                extended = self._transform.sorted_place(
                    symbols[positions[pending]], intervals.take(pending, axis=1)
                )
                is_match = extended[0] < extended[1]
                intervals[:, pending[is_match]] = extended.compress(is_match, axis=1)
                n_matched[pending[is_match]] += 1
                shortened = pending = pending[~is_match & (n_matched[pending] > 0)]
                n_matched[pending] = self._shared[intervals[:, pending]].max(axis=0)
            lengths[positions], first_rows[positions] = (
                n_matched[: len(positions)],
                intervals[0, : len(positions)],
            )
        min_origins = np.full(len(symbols), NO_ORIGIN)
        is_full_match = lengths == self._depth
        min_origins[is_full_match] = self._earliest[
            self._sampled.rank(first_rows[is_full_match])
        ]
        return lengths, min_origins

    def _widened(
        self,
        rows: np.ndarray,
        lengths: np.ndarray,
        boundary_cache: dict[int, np.ndarray],
    ) -> np.ndarray:
        """Return the interval around each row whose suffixes share a prefix of the given length."""
        intervals = np.repeat([[0], [self._n_rows]], len(rows), axis=1)
        for length in np.flatnonzero(np.bincount(lengths[lengths > 0])).tolist():
            if length not in boundary_cache:
                boundary_cache[length] = np.flatnonzero(self._shared < length).astype(
                    np.uint32
                )
            end_idx = np.searchsorted(
                boundary_cache[length], rows[lengths == length], side="right"
            )
            intervals[:, lengths == length] = boundary_cache[length][
                [end_idx - 1, end_idx]
            ]
        return intervals


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by their first ``depth`` symbols. Each round packs as many ranks as fit into one integer."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        n_packed = min(63 // rank_bits, -(-depth // prefix_length))
        keys = np.zeros(len(text), np.int64)
        for shifted_ranks in (
            ranks[step * prefix_length :] for step in range(n_packed)
        ):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= n_packed
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous row, capped at ``depth``; 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    prev_suffixes = suffix_array[:-1]
    curr_suffixes = suffix_array[1:]
    for length in range(depth):
        symbol = text[length:][curr_suffixes]
        matching = np.flatnonzero(
            (symbol == text[length:][prev_suffixes]) & (symbol != SEPARATOR)
        )
        rows = rows[matching]
        prev_suffixes = prev_suffixes[matching]
        curr_suffixes = curr_suffixes[matching]
        lcp[rows] = length + 1
    return lcp
