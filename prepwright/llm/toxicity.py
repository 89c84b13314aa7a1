"""Scoring toxicity with one Kneser-Ney language model for toxic text and one for ordinary text.

Both are interpolated bigram models (Kneser and Ney, 1995; Chen and Goodman, 1999) whose lower order
counts the distinct words that precede a word. A text's evidence is the difference of its two
log-likelihoods, divided by its length.

Toxic examples are few, and two models estimated apart would differ by chance on every rare
expression, which drowns the few words that matter. So an expression keeps counts of its own in each
class only if a likelihood-ratio test (Dunning, 1993) shows that the classes use it differently. For
all others, both models back off to the counts that they share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import parse_expressions
from prepwright.llm.arrays import (
    HashIndex,
    run_start_mask,
    lengths_to_parent_indices,
    sigmoid,
    sum_by_list,
)
from prepwright.llm.batches import Columns, map_slices, numbers, apply_text_udf
from prepwright.llm.frames import sanitise_text
from prepwright.llm.labelled import labelled_sample
from prepwright.llm.words import Words, sorted_sets
from prepwright.session import run_in_parallel
from prepwright.sources.scratch import ScratchScope

# With a discount of 1, a bigram seen once contributes only backoff mass and need not be stored.
DISCOUNT = 1.0
# Chi-squared critical value for p = 0.001 with one degree of freedom.
G_TEST_THRESHOLD = 10.83
N_FOLDS = 3
# Evidence (in nats per word) is scaled linearly up to about this value, and logarithmically beyond it.
EVIDENCE_UNIT = 0.02
CALIBRATION_PENALTY = 0.1

# A bigram is packed into a uint64: the word's hash in the high 32 bits, the previous word's hash in the low 32.
WORD_HASH_MASK = ~np.uint64(0xFFFFFFFF)


class KneserNeyPair:
    """A Kneser-Ney model for each class. In two-row arrays, row 0 is non-toxic and row 1 is toxic.

    Every array ends with a default entry for unknown keys, which a failed lookup (-1) selects.
    """

    def __init__(
        self,
        bigrams: pa.Table,
        words: pa.Table,
        contexts: pa.Table,
        class_sizes: np.ndarray,
    ):
        priors = ((class_sizes + 1) / (class_sizes + 1).sum())[:, None]
        self._bigrams, self._words, self._contexts = (
            HashIndex(_keys(t)) for t in (bigrams, words, contexts)
        )

        # Duplicates inflate document frequency and repeated phrases inflate continuation counts, so test the minimum.
        continuations = _stack_by_class(words, "after")
        is_significant_word = _is_significant(
            np.minimum(continuations, _stack_by_class(words, "with")), priors
        )
        masses = _class_counts(
            continuations, numbers(words["after_any"]), is_significant_word, priors
        )
        masses = np.pad(masses, [(0, 0), (0, 1)]) + DISCOUNT
        n_pruned = max(class_sizes.sum() - _stack_by_class(words, "with").sum(), 0)
        self._lower_order = masses / (
            masses.sum(axis=1, keepdims=True) + DISCOUNT * n_pruned
        )

        counts = _stack_by_class(bigrams, "in")
        keys = _keys(bigrams)
        is_significant = (
            _is_significant(counts, priors)
            | np.append(is_significant_word, False)[
                self._words.find(keys & WORD_HASH_MASK)
            ]
        )
        discounted = _class_counts(counts, counts.sum(axis=0), is_significant, priors)
        self._kept = np.pad(discounted, [(0, 0), (0, 1)]).astype(np.float32)
        self._backoff = np.append(DISCOUNT * numbers(contexts["n_followers"]), 1.0)
        context_ids = self._contexts.find(keys << 32)
        self._totals = self._backoff + np.stack(
            [np.bincount(context_ids, row, len(self._backoff)) for row in discounted]
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) for each bigram under each class."""
        context_ids = self._contexts.find(bigrams << 32)
        backoff_mass = self._backoff[context_ids] * self._lower_order.take(
            self._words.find(bigrams & WORD_HASH_MASK), axis=1
        )
        return (
            self._kept.take(self._bigrams.find(bigrams), axis=1) + backoff_mass
        ) / self._totals.take(context_ids, axis=1)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean toxic to non-toxic log-likelihood ratio per word, or 0 if it has no words."""
        bigrams, offsets = text_bigrams(texts)
        p_non_toxic, p_toxic = self.probabilities(bigrams)
        return sum_by_list(np.log(p_toxic / p_non_toxic), offsets) / np.maximum(
            np.diff(offsets), 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that converts their evidence to a probability."""

    models: KneserNeyPair
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_bytes: int = 24 * 2**20,
    ) -> ToxicityModel:
        """Fit the model using ``labels``, a table of ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic).

        Case and punctuation are ignored, and a bigram counts once per document. The models are fitted on
        a sample of whole texts limited by ``max_rows`` and ``max_bytes``, which also bounds model size. The
        calibration curve is fitted on out-of-fold evidence. Null and conflicting labels are ignored.
        With no labels, or labels of only one class, every score is 0.5.
        """
        sample = labelled_sample(
            docs.select("doc_id", sanitise_text()), labels, max_rows, max_bytes
        )
        with ScratchScope(docs.sparkSession) as scratch:
            train_df = scratch.table(
                sample.selectExpr(
                    f"int(pmod(ticket, {N_FOLDS})) AS fold", "label", "row.text"
                )
            )
            *fold_models, models = _fit_cross_validation_models(train_df, scratch)

            def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> pa.Array:
                return pa.array(
                    np.choose(
                        numbers(folds), [pair.evidence(texts) for pair in fold_models]
                    )
                )

            evidence = apply_text_udf(
                score_out_of_fold, "double", F.col("text"), F.col("fold")
            ).alias("evidence")
            scored = (
                train_df.select(evidence, "label")
                .toArrow()
                .sort_by("label")
                .sort_by("evidence")
            )
        if len(scored["label"].unique()) < 2:
            return cls(models, 0.0, 0.0)
        return cls(
            models,
            *_fit_logistic_curve(
                _compress_evidence(numbers(scored["evidence"])),
                numbers(scored["label"]),
            ),
        )

    def score(self) -> Column:
        """Return the probability that the row's ``text`` is toxic. Null and empty texts have zero evidence."""
        return apply_text_udf(self._scores, "double", sanitise_text())

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.intercept
                + self.slope * _compress_evidence(self.models.evidence(texts))
            )
        )


def text_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed bigram per word and the per-text offsets. A text's first word has context hash 0."""
    words = Words.folded(texts)
    hashes = words.hashes() & WORD_HASH_MASK
    previous_hashes = np.append(np.uint64(0), hashes >> 32)
    previous_hashes[words.bounds] = 0
    return hashes | previous_hashes[:-1], words.bounds


def _document_bigrams(docs: pa.RecordBatch) -> Columns:
    bigrams, offsets = sorted_sets(*text_bigrams(docs["text"]))
    doc_indices = lengths_to_parent_indices(np.diff(offsets))
    return (
        bigrams.view(np.int64),
        run_start_mask(bigrams >> 32, doc_indices),
        docs["fold"].take(doc_indices),
        docs["label"].take(doc_indices),
    )


def _fit_cross_validation_models(
    train_df: DataFrame, scratch: ScratchScope
) -> list[KneserNeyPair]:
    """Return a model pair per held-out fold, then one fitted on all rows. All share the same aggregation passes."""
    occurrences = map_slices(
        train_df,
        _document_bigrams,
        "key bigint, is_new_word boolean, fold int, label int",
    )
    views_sql = ", ".join(
        f"struct({held_out_fold} AS view, "
        + ", ".join(
            f"int(count_if(fold != {held_out_fold} AND label = {label} AND {condition})) AS {name}_{label}"
            for name, condition in (("in", "true"), ("with", "is_new_word"))
            for label in (0, 1)
        )
        + ")"
        for held_out_fold in range(N_FOLDS + 1)
    )
    # Most bigrams occur once, so repartition first to shuffle narrow rows instead of wide partial aggregates.
    bigram_counts = (
        occurrences.repartition("key")
        .groupBy("key")
        .agg(F.expr(f"array({views_sql}) AS views"))
    )
    bigrams = (
        scratch.table(bigram_counts)
        .selectExpr("key", "inline(views)")
        .filter("in_0 + in_1 > 0")
    )
    word_counts = bigrams.groupBy(
        "view", F.expr("shiftleft(shiftright(key, 32), 32) AS key")
    ).agg(
        *parse_expressions(
            *(f"count_if(in_{label} > 0) AS after_{label}" for label in (0, 1))
        ),
        *parse_expressions(
            *(f"sum(with_{label}) AS with_{label}" for label in (0, 1)),
            "count(*) AS after_any",
        ),
    )
    context_counts = bigrams.groupBy("view", F.expr("shiftleft(key, 32) AS key")).agg(
        *parse_expressions("count(*) AS n_followers", "max(in_0 + in_1) AS most")
    )
    *tables, class_sizes = run_in_parallel(
        train_df.sparkSession,
        bigrams.filter("in_0 + in_1 > 1").select("view", "key", "in_0", "in_1").toArrow,
        word_counts.filter("after_any > 1 OR with_0 + with_1 > 1").toArrow,
        context_counts.filter("most > 1").toArrow,
        bigrams.groupBy("view")
        .agg(*parse_expressions("sum(with_0) AS with_0", "sum(with_1) AS with_1"))
        .toArrow,
    )
    return [
        KneserNeyPair(
            *(
                table.filter(pc.field("view") == held_out_fold).sort_by("key")
                for table in tables
            ),
            _stack_by_class(
                class_sizes.filter(pc.field("view") == held_out_fold), "with"
            ).sum(axis=1),
        )
        for held_out_fold in range(N_FOLDS + 1)
    ]


def _keys(table: pa.Table) -> np.ndarray:
    return numbers(table["key"]).view(np.uint64)


def _stack_by_class(table: pa.Table, name: str) -> np.ndarray:
    return np.stack([numbers(table[f"{name}_{label}"]) for label in (0, 1)]).astype(
        np.float64
    )


def _is_significant(counts: np.ndarray, priors: np.ndarray) -> np.ndarray:
    expected = np.maximum(counts.sum(axis=0), 1) * priors
    return (
        2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
        > G_TEST_THRESHOLD
    )


def _class_counts(
    per_class: np.ndarray,
    pooled: np.ndarray,
    is_significant: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """Return discounted counts: per-class counts scaled to the full corpus where significant, otherwise pooled."""
    return np.where(
        is_significant, np.maximum(per_class - DISCOUNT, 0) / priors, pooled - DISCOUNT
    )


def _compress_evidence(evidence: np.ndarray) -> np.ndarray:
    return np.arcsinh(evidence / EVIDENCE_UNIT)


def _fit_logistic_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    features = np.column_stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (probabilities - labels) + CALIBRATION_PENALTY * coefficients
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + CALIBRATION_PENALTY * np.eye(2)
        coefficients -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return float(coefficients[0]), float(coefficients[1])
