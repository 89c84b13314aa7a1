"""The part of the language model that tasks run: hashed context features and a class-factored softmax.

A word is chosen by a few small softmaxes (Goodman, 2001): of its class, of its subclass within that
class, and so on down to the word itself. Their logits are sums of weights that n-gram and skip
features select by hashing (Mikolov et al., 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from prepwright.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    run_start_mask,
    mix,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from prepwright.llm.words import Words

FAN_OUT = 16
ROW_BITS = 14

# Feature templates: the input kind (word or subclass) and its lookback distances. Each has its own weight rows.
TEMPLATES = (("word", 1), ("word", 1, 2), ("word", 2), ("subclass", 3), ("subclass", 4))
# Template count for the first tree level, the second, and all deeper ones, where more are costly and add little.
TEMPLATES_BY_DEPTH = (5, 5, 1)

TOKENS_PER_STEP = 4096
LEARNING_RATE = 2.0
# Pseudo-count added to each weight row's usage count, which damps updates for rare contexts.
INERTIA = 16


@dataclass(frozen=True)
class WordClasses:
    """A class tree over key ranges, so that any word, known or not, maps to a leaf without a vocabulary lookup.

    Each word used to build the tree has its own leaf. ``paths`` has one row per level and one column
    per leaf, holding the branch taken as ``FAN_OUT * node + child``, or -1 once the leaf is reached.
    """

    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def balanced(cls, words: Words, counts: np.ndarray) -> WordClasses:
        """Split classes into ranges of similar frequency until each has one word, so frequent words get short paths."""
        keys, first_indices = np.unique(_keys(words, words.hashes()), return_index=True)
        paths = []
        n_nodes = 0
        classes = np.zeros(len(keys), np.int64)
        leaves = np.arange(len(keys))
        while len(leaves) > 1:
            starts, sizes = runs(run_start_mask(classes))
            node = lengths_to_parent_indices(sizes)
            cumsum = lengths_to_offsets(counts[first_indices[leaves]])
            midpoints = ((cumsum[:-1] + cumsum[1:]) / 2 - cumsum[starts][node]) / (
                cumsum[starts + sizes] - cumsum[starts]
            )[node]
            children = np.where(
                sizes[node] <= FAN_OUT,
                ranges(0, sizes),
                (FAN_OUT * midpoints).astype(np.int64),
            )
            branches = FAN_OUT * (n_nodes + node) + children
            paths.append(np.full(len(keys), -1, np.int32))
            paths[-1][leaves] = branches
            _, branch_sizes = runs(run_start_mask(branches))
            needs_split = np.repeat(branch_sizes > 1, branch_sizes)
            n_nodes = n_nodes + len(sizes)
            classes = branches[needs_split]
            leaves = leaves[needs_split]
        return cls(keys[1:], np.array(paths or [[0]], np.int32))

    def leaves_of(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, _keys(words, hashes), side="right")


def _keys(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Build sort keys from each word's four-byte prefix, which groups similar words, followed by its hash."""
    return words.sort_keys() >> 32 << 32 | hashes >> 32


@dataclass(frozen=True)
class DecisionBatch:
    """A mini-batch with one tree decision per token: its active weight rows, node and outcome."""

    tokens: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """Predicts each token's leaf from the preceding tokens. With zero weights it returns the priors."""

    classes: WordClasses
    log_priors: np.ndarray
    weights: np.ndarray
    row_bits: int

    @classmethod
    def untrained(
        cls, classes: WordClasses, leaf_masses: np.ndarray, row_bits: int = ROW_BITS
    ) -> ClassModel:
        n_branches = FAN_OUT * (classes.paths.max() // FAN_OUT + 1)
        masses = sum(
            np.bincount(path + 1, leaf_masses, n_branches + 1)[1:]
            for path in classes.paths
        )
        masses = masses.reshape(-1, FAN_OUT)
        with np.errstate(divide="ignore"):
            log_priors = np.log(masses / masses.sum(axis=1, keepdims=True))
        weights = np.zeros((sum(TEMPLATES_BY_DEPTH) << row_bits, FAN_OUT), np.float32)
        return cls(classes, log_priors.astype(np.float32), weights, row_bits)

    def log_probabilities(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leaf and the natural log of that leaf's probability."""
        leaves, contexts = self._read(tokens)
        log_probs = np.zeros(len(leaves))
        for batch in self._choices(leaves, contexts, np.arange(len(leaves))):
            log_probs[batch.tokens] += np.log(
                self._softmax(batch)[np.arange(len(batch.tokens)), batch.outcomes]
            )
        return leaves, log_probs

    def learn(self, tokens: Words, usage_counts: np.ndarray) -> None:
        """Run SGD in place. ``usage_counts`` accumulates each weight row's uses and decays its learning rate."""
        order = np.random.default_rng(0).permutation(len(tokens.starts))
        # Pairs of weights are added as complex numbers, which halves the number of scattered writes.
        weight_pairs = self.weights.view(np.complex64).ravel()
        pair_offsets = np.arange(FAN_OUT // 2)
        for batch in self._choices(*self._read(tokens), order):
            gradient = self._softmax(batch)
            gradient[np.arange(len(gradient)), batch.outcomes] -= 1
            for rows in batch.rows:
                counts_before = usage_counts[rows]
                np.add.at(usage_counts, rows, 1)
                counts_after = usage_counts[rows] + INERTIA
                step_size = (
                    -LEARNING_RATE
                    / np.sqrt(counts_after * (counts_after - counts_before))
                ).astype(np.float32)
                pair_indices = (
                    rows[:, None] * len(pair_offsets) + pair_offsets
                ).ravel()
                np.add.at(
                    weight_pairs,
                    pair_indices,
                    (gradient * step_size[:, None]).view(np.complex64).ravel(),
                )

    def _softmax(self, batch: DecisionBatch) -> np.ndarray:
        logits = self.log_priors.take(batch.nodes, axis=0)
        for rows in batch.rows:
            logits += self.weights.take(rows, axis=0)
        probs = np.exp(logits, out=logits)
        probs /= np.einsum("ij->i", probs)[:, None]
        return probs

    def _read(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leaf and its hashed context features, with one row per template."""
        hashes = tokens.hashes()
        positions = ranges(0, tokens.counts)
        leaves = self.classes.leaves_of(tokens, hashes)
        features = {
            "word": hashes,
            "subclass": mix(self.classes.paths[:2].max(axis=0).astype(np.uint64) + 1)[
                leaves
            ],
        }
        contexts = np.zeros((len(TEMPLATES), len(positions)), np.uint64)
        for context, (kind, *distances) in zip(contexts, TEMPLATES):
            for distance in distances:
                context *= GOLDEN
                context[distance:] += features[kind][:-distance] * (
                    positions[distance:] >= distance
                )
        return leaves, contexts

    def _choices(
        self, leaves: np.ndarray, contexts: np.ndarray, order: np.ndarray
    ) -> Iterator[DecisionBatch]:
        """Yield mini-batches of decisions one tree level at a time, with tokens in the given order."""
        for depth, path in enumerate(self.classes.paths):
            *prev_template_counts, n_templates = TEMPLATES_BY_DEPTH[: depth + 1]
            branches = path[leaves[order]]
            order, (nodes, outcomes) = order[branches >= 0], np.divmod(
                branches[branches >= 0], FAN_OUT
            )
            hashes = contexts[:n_templates].take(order, axis=1)
            hashes += nodes.astype(np.uint64) * GOLDEN
            hashes >>= 64 - self.row_bits
            rows = hashes.view(np.int64)
            rows += (
                sum(prev_template_counts) + np.arange(n_templates)[:, None]
                << self.row_bits
            )
            for batch_slice in (
                slice(start, start + TOKENS_PER_STEP)
                for start in range(0, len(order), TOKENS_PER_STEP)
            ):
                yield DecisionBatch(
                    order[batch_slice],
                    rows[:, batch_slice],
                    nodes[batch_slice],
                    outcomes[batch_slice],
                )
