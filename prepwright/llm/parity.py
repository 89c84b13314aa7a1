"""Parity sketches that prune most dissimilar sets with no false negatives (Sandes, Teodoro and Melo, 2020).

Each element flips one bit of its set's sketch. Shared elements cancel out, so the Hamming distance
between two sketches is a lower bound on the size of their sets' symmetric difference.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from prepwright.llm.arrays import lengths_to_offsets

CELL_BITS = 64


def parity_sketches(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Build a sketch for each set of hashes, using one to two bits per element."""
    sizes = np.diff(offsets)
    widths = _sketch_widths(sizes)
    bit_offsets = lengths_to_offsets(widths)
    bit_idx = np.repeat(bit_offsets[:-1], sizes) + (
        elements.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    packed = np.packbits(
        np.bincount(bit_idx, minlength=bit_offsets[-1]) & 1 == 1
    ).tobytes()
    return [packed[start:end] for start, end in pairwise((bit_offsets // 8).tolist())]


def may_have_match(
    sketches: pa.Array, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask that is False for sets that cannot be similar to any set with a different label."""
    numerator, denominator = threshold.as_integer_ratio()
    by_size = np.argsort(sizes)
    widths = _sketch_widths(sizes)
    is_candidate = np.zeros(len(sizes), bool)
    bitmaps = [np.frombuffer(sketch, np.uint64) for sketch in sketches.to_pylist()]
    for width in np.unique(widths).tolist():
        set_ids = by_size[
            (widths[by_size] >= width)
            & (sizes[by_size] * numerator <= width * denominator)
        ]
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmaps[set_id].reshape(-1, width // CELL_BITS))
                for set_id in set_ids
            ]
        )
        ends = np.searchsorted(
            sizes[set_ids] * numerator, sizes[set_ids] * denominator, side="right"
        )
        for i, set_id in enumerate(set_ids[widths[set_ids] == width]):
            larger = slice(i + 1, ends[i])
            other_ids = set_ids[larger]
            distances = np.bitwise_count(folded[larger] ^ folded[i]).sum(axis=1)
            within_bound = distances * (denominator + numerator) <= (
                sizes[set_id] + sizes[other_ids]
            ) * (denominator - numerator)
            candidates = other_ids[within_bound & (labels[other_ids] != labels[set_id])]
            if len(candidates):
                is_candidate[set_id] = is_candidate[candidates] = True
    return is_candidate


def _sketch_widths(sizes: np.ndarray) -> np.ndarray:
    """Return power-of-two bit widths, so that a wider sketch can be XOR-folded into a narrower one."""
    return 2 ** np.ceil(np.log2(np.maximum(sizes, CELL_BITS))).astype(np.int64)
