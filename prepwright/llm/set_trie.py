"""A prefix tree of sorted sets for similarity search within a single task.

Near-duplicates have a common prefix, so they share a path whose overlap with a probe set is computed
once for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from prepwright.llm.arrays import lengths_to_offsets, sum_by_list


@dataclass
class Node:
    """Trie node for the sets in ``[first, last)``, which share a prefix up to and including ``edge``."""

    first: int
    last: int
    edge: np.ndarray
    smallest_size: int
    most_remaining: int
    children: list[Node] = field(default_factory=list)


class SetTrie:
    """Trie of non-empty sets, where set ``i`` is ``elements[offsets[i]:offsets[i + 1]]`` in ascending order.

    An element unique to one set cannot contribute to any overlap, so it counts towards that set's size but
    is omitted from its path. Sets whose paths are too short to reach the threshold are not indexed.
    """

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._part = threshold.numerator
        self._whole = threshold.denominator
        _, ranks, counts = np.unique(elements, return_inverse=True, return_counts=True)
        is_shared = counts[ranks] > 1
        sizes = np.diff(offsets)
        lengths = sum_by_list(is_shared, offsets)
        paths = np.split(ranks[is_shared], lengths_to_offsets(lengths)[1:-1])
        candidates = np.flatnonzero(
            self._whole * lengths >= self._part * sizes
        ).tolist()
        self._members = sorted(
            candidates, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        self._paths, self._sizes = [paths[set_id] for set_id in self._members], sizes[
            self._members
        ].tolist()
        self._in_probe = np.zeros(len(counts), bool)
        self._branches = self._grow()
        self._entrances = self._index_entrances()

    def merge_similar(self, labels: np.ndarray) -> np.ndarray:
        """Cluster sets connected by similarity or equal labels, and return each set's minimum cluster label."""
        clusters = labels[self._members]
        for probe in sorted(
            range(len(clusters)), key=self._sizes.__getitem__, reverse=True
        ):
            self._link(probe, clusters)
        label_map = dict(zip(labels[self._members].tolist(), clusters.tolist()))
        return np.array(
            [label_map.get(label, label) for label in labels.tolist()], labels.dtype
        )

    def _link(self, probe: int, clusters: np.ndarray) -> None:
        """Merge the probe's cluster with the cluster of every similar set of equal or smaller size."""
        path = self._paths[probe]
        size = self._sizes[probe]
        prefix = path[
            : len(path) - _ceil_div(self._part * size, self._whole) + 1
        ].tolist()
        candidate_branches = set().union(
            *(self._entrances.get(element, ()) for element in prefix)
        )
        self._in_probe[path] = True
        stack = [
            (self._branches[branch], 0, len(path)) for branch in candidate_branches
        ]
        while stack:
            node, overlap, remaining = stack.pop()
            label = clusters[probe]
            if (
                node.smallest_size > size
                or clusters[node.first] == label
                and (clusters[node.first : node.last] == label).all()
            ):
                continue
            if len(node.edge):
                overlap += int(np.count_nonzero(self._in_probe[node.edge]))
                remaining = len(path) - int(path.searchsorted(node.edge[-1], "right"))
            max_overlap = overlap + min(remaining, node.most_remaining)
            if max_overlap * (self._whole + self._part) < self._part * (
                size + node.smallest_size
            ):
                continue
            if node.children:
                stack += [(child, overlap, remaining) for child in node.children]
            else:
                clusters[clusters == max(label, clusters[node.first])] = min(
                    label, clusters[node.first]
                )
        self._in_probe[path] = False

    def _grow(self) -> list[Node]:
        """Build the trie from the sorted paths, collapsing single-child nodes. Each leaf represents one set."""
        lengths = [len(path) for path in self._paths]
        prefix_lengths = [
            0,
            *(_common_prefix_length(*pair) for pair in pairwise(self._paths)),
        ]
        branches: list[Node] = []
        stack = [(branches, 0, len(lengths), 0)] if lengths else []
        while stack:
            siblings, start, stop, depth = stack.pop()
            split_points = [
                start,
                *(i for i in range(start + 1, stop) if prefix_lengths[i] == depth),
                stop,
            ]
            for first, last in pairwise(split_points):
                end = min(prefix_lengths[first + 1 : last], default=lengths[first])
                edge = self._paths[first][depth:end]
                siblings.append(
                    Node(
                        first,
                        last,
                        edge,
                        min(self._sizes[first:last]),
                        max(lengths[first:last]) - end,
                    )
                )
                if last - first > 1:
                    stack.append((siblings[-1].children, first, last, end))
        return branches

    def _index_entrances(self) -> dict[int, list[int]]:
        """Build an inverted prefix index from each element to the branches where it can be a probe's first match."""
        inverted_index: dict[int, list[int]] = {}
        for branch_idx, branch in enumerate(self._branches):
            prefix_elements = set()
            for path, size in zip(
                self._paths[branch.first : branch.last],
                self._sizes[branch.first : branch.last],
            ):
                max_unmatched = len(path) - _ceil_div(
                    2 * self._part * size, self._whole + self._part
                )
                prefix_elements.update(path[: max(max_unmatched + 1, 0)].tolist())
            for element in prefix_elements:
                inverted_index.setdefault(element, []).append(branch_idx)
        return inverted_index


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    differs = left[:length] != right[:length]
    return int(differs.argmax()) if differs.any() else length
