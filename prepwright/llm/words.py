"""Split batches of texts into words and hash them without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prepwright.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    mix,
    lengths_to_parent_indices,
    ranges,
    sum_by_list,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

# Byte translation tables that map word separators to spaces.
CASE_PRESERVING_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
ASCII_LOWER_CASE_TABLE = CASE_PRESERVING_TABLE.lower()
STRIP_PUNCTUATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)

# UTF-8 encodings of Latin-1 symbols and General Punctuation characters: dashes, curly quotes, wide spaces.
MULTIBYTE_PUNCTUATION_PATTERNS = re.compile(rb"\xc2[\xa0-\xbf]"), re.compile(
    rb"\xe2\x80[\x80-\xbf]"
)

CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Words stored as offsets into a shared byte buffer. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` begins at byte ``text_starts[t]`` and contains the words in the slice ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = CASE_PRESERVING_TABLE) -> Words:
        """Split texts on whitespace. ``texts`` must not contain nulls."""
        return cls._split(texts.cast(pa.large_binary()).to_pylist(), translation)

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase words without punctuation, for comparisons that ignore formatting."""
        encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        for pattern in MULTIBYTE_PUNCTUATION_PATTERNS:
            encoded = [pattern.sub(b" ", text) for text in encoded]
        return cls._split(encoded, STRIP_PUNCTUATION_TABLE)

    @classmethod
    def _split(cls, texts: list[bytes], translation: bytes) -> Words:
        data = b" ".join([b"", *texts, b" " * CHUNK_BYTES]).translate(translation)
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def with_end_marks(self) -> Words:
        """Append an empty word to each text as an end-of-text marker."""
        starts, ends = (
            np.insert(pos, self.bounds[1:], self.text_starts[1:] - 1)
            for pos in (self.starts, self.ends)
        )
        return Words(
            self.data,
            self.text_starts,
            starts,
            ends,
            self.bounds + np.arange(len(self.bounds)),
        )

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of all words, or of those at ``indices``, which must be ascending."""
        offsets = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))

    def passages(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> pa.Array:
        """Return the bytes spanning ``n_words`` consecutive words from each start index."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + n_words - 1].tolist(),
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def sort_keys(self) -> np.ndarray:
        """Return integer keys that sort the words by their first eight bytes."""
        return self._chunks(self.starts, self.ends).byteswap()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix(self._chunks(self.starts, self.ends))
            + (lengths.view(np.uint64) + 1) * GOLDEN
        )
        long_word_indices = np.flatnonzero(lengths > CHUNK_BYTES)
        n_extra_chunks = (lengths[long_word_indices] - 1) // CHUNK_BYTES
        indices = np.repeat(long_word_indices, n_extra_chunks)
        offsets = CHUNK_BYTES * ranges(1, n_extra_chunks)
        chunk_hashes = mix(
            mix(self._chunks(self.starts[indices] + offsets, self.ends[indices]))
            + offsets.view(np.uint64)
        )
        hashes[long_word_indices] += sum_by_list(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)
        )
        return mix(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the per-text offsets.

        A text shorter than ``width`` yields a single shingle of all its words. A text with no words yields none.
        """
        counts = self.counts
        padded_offsets = self.bounds + (width - 1) * np.arange(len(self.bounds))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[
            np.arange(len(self.starts))
            + (width - 1) * lengths_to_parent_indices(counts)
        ] = self.hashes()
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return ngram_hashes(padded, width)[
            ranges(padded_offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)

    def _chunks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return (
            sliding_windows[starts]
            & CHUNK_MASKS[np.minimum(ends - starts, CHUNK_BYTES)]
        )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``n`` hashes."""
    n_windows = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, n):
        combined *= GOLDEN
        combined += hashes[shift : shift + n_windows]
    return mix(combined)


def sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it, returning the values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
