"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is encoded as a sparse vector of hashed words, structural statistics and hashed metadata.
Every feature has a weight and a short vector of latent factors, and every pair of features interacts
through the dot product of their factors. Computing all interactions takes one pass over the features, because

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    sigmoid,
    sum_by_list,
)
from prepwright.llm.batches import numbers, apply_text_udf
from prepwright.llm.frames import sanitise_text
from prepwright.llm.labelled import labelled_sample
from prepwright.llm.text_features import (
    FEATURES_SCHEMA,
    N_STATISTICS,
    WORD_BUCKETS,
    text_features,
)

METADATA_BUCKETS = 2**10
N_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + N_STATISTICS
MAX_DEVIATIONS = 4.0

ROWS_PER_STEP = 128
LEARNING_RATE = 0.1
WEIGHT_PENALTY = 1e-3
FACTOR_PENALTY = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``r`` has ``values[k]`` in column ``features[k]`` for ``bounds[r] <= k < bounds[r + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class FactorisationMachine:
    """Logistic regression with low-rank pairwise interactions. An untrained model predicts 0.5 for every row."""

    def __init__(self, n_features: int, rank: int):
        self.bias = 0.0
        self.weights = np.zeros(n_features)
        self.factors = np.zeros((rank, n_features))

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._logits(rows, self._factor_sums(rows))

    def train(
        self, batches: Iterable[tuple[SparseRows, np.ndarray]], rng: np.random.Generator
    ) -> None:
        """Minimise the L2-regularised log loss with AdaGrad, taking one step per batch of rows and labels."""
        self.factors = rng.normal(0, 0.01, self.factors.shape)
        weight_accumulator = np.full_like(self.weights, 0.01)
        factor_accumulator = np.full_like(self.factors, 0.01)
        for rows, labels in batches:
            bias_grad, weight_grad, factor_grad = self.slopes(rows, labels)
            weight_accumulator += weight_grad**2
            factor_accumulator += factor_grad**2
            self.bias -= bias_grad
            self.weights -= LEARNING_RATE * weight_grad / np.sqrt(weight_accumulator)
            self.factors -= LEARNING_RATE * factor_grad / np.sqrt(factor_accumulator)

    def slopes(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the regularised mean log loss with respect to the bias, weights and factors."""
        factor_sums = self._factor_sums(rows)
        row_idx = lengths_to_parent_indices(np.diff(rows.bounds))
        errors = (sigmoid(self._logits(rows, factor_sums)) - labels) / len(labels)
        weighted_errors = errors[row_idx] * rows.values
        factor_grad = np.stack(
            [
                self._per_feature(rows, weighted_errors * total[row_idx])
                for total in factor_sums
            ]
        )
        factor_grad += (
            FACTOR_PENALTY - self._per_feature(rows, weighted_errors * rows.values)
        ) * self.factors
        return (
            errors.sum(),
            self._per_feature(rows, weighted_errors) + WEIGHT_PENALTY * self.weights,
            factor_grad,
        )

    def _per_feature(self, rows: SparseRows, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.features, values, len(self.weights))

    def _factor_sums(self, rows: SparseRows) -> np.ndarray:
        return np.stack(
            [
                sum_by_list(factor[rows.features] * rows.values, rows.bounds)
                for factor in self.factors
            ]
        )

    def _logits(self, rows: SparseRows, factor_sums: np.ndarray) -> np.ndarray:
        self_interactions = (
            np.einsum("ij,ij->j", self.factors, self.factors)[rows.features]
            * rows.values**2
        )
        unary_terms = sum_by_list(
            self.weights[rows.features] * rows.values - self_interactions / 2,
            rows.bounds,
        )
        return self.bias + unary_terms + np.square(factor_sums).sum(axis=0) / 2


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine, its metadata fields, and each statistic's mean and standard deviation."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centres: np.ndarray
    spreads: np.ndarray
    n_examples: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        rank: int = 4,
        max_rows: int = 20_000,
        max_bytes: int = 64 * 2**20,
        seed: int = 0,
        epochs: int = 4,
        min_steps: int = 600,
    ) -> QualityModel:
        """Fit a model to ``labels``, a DataFrame of ``doc_id`` and ``label`` (1 for good, 0 for bad).

        ``metadata`` lists columns of ``docs``, or SQL expressions over them, to use as categorical features;
        null is its own category. Training uses a sample of untruncated texts, limited by ``max_rows`` and
        ``max_bytes``. It runs for ``epochs`` epochs, or more if needed to reach ``min_steps`` steps.
        Null and conflicting labels are ignored. Training is skipped if the sample has fewer than two
        classes, in which case ``n_examples`` is 0 and every score is 0.5.
        """
        sample = labelled_sample(
            docs.select("doc_id", sanitise_text(), _hash_metadata(metadata)),
            labels,
            max_rows,
            max_bytes,
        )
        features = apply_text_udf(
            text_features, FEATURES_SCHEMA, F.col("row.text")
        ).alias("features")
        table = (
            sample.select("ticket", "label", features, "row.metadata")
            .toArrow()
            .sort_by("ticket")
        )
        machine = FactorisationMachine(N_FEATURES, rank)
        if len(table["label"].unique()) < 2:
            return cls(
                machine,
                tuple(metadata),
                np.zeros(N_STATISTICS),
                np.ones(N_STATISTICS),
                0,
            )
        [rows] = table.combine_chunks().to_batches()
        statistics = _extract_statistics(rows["features"])
        rng = np.random.default_rng(seed)
        model = cls(
            machine,
            tuple(metadata),
            statistics.mean(axis=0),
            statistics.std(axis=0) + 0.01,
            len(rows),
        )
        steps_per_epoch = math.ceil(len(rows) / ROWS_PER_STEP)
        permutations = (
            rng.permutation(len(rows))
            for _ in range(max(epochs, math.ceil(min_steps / steps_per_epoch)))
        )
        batches = (
            rows.take(indices)
            for order in permutations
            for indices in np.array_split(order, steps_per_epoch)
        )
        machine.train(
            (
                (model._encode(b["features"], b["metadata"]), numbers(b["label"]))
                for b in batches
            ),
            rng,
        )
        return model

    def score(self) -> Column:
        """Return the probability that each row's ``text`` is good. Null and empty texts get the same score."""
        return apply_text_udf(
            self._scores, "double", sanitise_text(), _hash_metadata(self.metadata)
        )

    def _scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.machine.logits(self._encode(text_features(texts), metadata)))
        )

    def _encode(self, features: pa.Array, metadata: pa.Array) -> SparseRows:
        """Build sparse rows of L2-normalised word features, one-hot categories and standardised statistics."""
        n_rows = len(features)
        n_words = numbers(features.field("words").value_lengths())
        category_idx = WORD_BUCKETS + numbers(metadata.flatten()).reshape(
            n_rows, len(self.metadata)
        )
        statistic_idx = np.tile(
            np.arange(N_FEATURES - N_STATISTICS, N_FEATURES), (n_rows, 1)
        )
        z_scores = np.clip(
            (_extract_statistics(features) - self.centres) / self.spreads,
            -MAX_DEVIATIONS,
            MAX_DEVIATIONS,
        )
        dense_idx = np.hstack([category_idx, statistic_idx])
        dense_values = np.hstack([np.ones(category_idx.shape), z_scores])
        insert_idx = np.repeat(lengths_to_offsets(n_words)[:-1], dense_idx.shape[1])
        return SparseRows(
            np.insert(
                numbers(features.field("words").flatten()).astype(np.int64),
                insert_idx,
                dense_idx.ravel(),
            ),
            np.insert(
                np.repeat(np.maximum(n_words, 1) ** -0.5, n_words),
                insert_idx,
                dense_values.ravel(),
            ),
            lengths_to_offsets(n_words + dense_idx.shape[1]),
        )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.lit(field), F.expr(field)), METADATA_BUCKETS)
        for field in metadata
    )
    return F.array(*buckets).cast("array<int>").alias("metadata")


def _extract_statistics(features: pa.Array) -> np.ndarray:
    return numbers(features.field("statistics").flatten()).reshape(
        len(features), N_STATISTICS
    )
