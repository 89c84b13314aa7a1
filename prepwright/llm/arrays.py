"""Executor-side NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty], axis=0)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class HashIndex:
    """Static index for vectorised lookup of 64-bit keys. Keys are hashed, so they need not be uniformly distributed."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys)
        bits = (2 * len(hashes) + 1).bit_length()
        order = np.argsort(hashes)
        self._shift = 64 - bits
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2**bits
        )
        self._first = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original array, or -1 if it is not found."""
        hashes = mix(keys)
        slots = self._first[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes[slots[pending]] < hashes[pending]]
        return np.where(self._hashes[slots] == hashes, self._places[slots], -1)
