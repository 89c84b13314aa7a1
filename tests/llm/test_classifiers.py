"""Tests for the quality and toxicity models: formulas, held-out accuracy and data leakage."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prepwright.llm import jobs
from prepwright.llm.labelled import labelled_sample
from prepwright.llm.quality import (
    FACTOR_PENALTY,
    WEIGHT_PENALTY,
    FactorisationMachine,
    QualityModel,
    SparseRows,
)
from prepwright.llm.toxicity import ToxicityModel, text_bigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = {
    "quality": (jobs.quality_scores, 4, 2),
    "toxic": (jobs.toxicity_scores, 5, 0),
}


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(9, rank=3)
    fm.bias, fm.weights = 0.3, rng.normal(size=9)
    fm.factors = rng.normal(size=(3, 9))
    row = dict(zip([0, 2, 3, 7, 8], rng.normal(size=5)))
    interactions = sum(
        fm.factors[:, i] @ fm.factors[:, j] * row[i] * row[j]
        for i, j in combinations(row, 2)
    )
    logits = fm.logits(
        SparseRows(
            np.array(list(row)), np.array(list(row.values())), np.array([0, 0, 5])
        )
    )
    assert logits == pytest.approx(
        [0.3, 0.3 + sum(fm.weights[i] * x for i, x in row.items()) + interactions]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    fm = FactorisationMachine(6, rank=2)
    rows = SparseRows(
        np.array([0, 2, 3, 1, 2, 5, 4]), rng.normal(size=7), np.array([0, 3, 3, 6, 7])
    )
    labels = np.array([1, 0, 0, 1])
    base_params = rng.normal(size=19)

    def loss(params):
        fm.bias, fm.weights, fm.factors = (
            params[0],
            params[1:7],
            params[7:].reshape(2, 6),
        )
        penalty = (
            WEIGHT_PENALTY * params[1:7] @ params[1:7]
            + FACTOR_PENALTY * params[7:] @ params[7:]
        )
        return np.logaddexp(0, (1 - 2 * labels) * fm.logits(rows)).mean() + penalty / 2

    expected = [
        (loss(base_params + step) - loss(base_params - step)) / 2e-6
        for step in 1e-6 * np.eye(19)
    ]
    loss(base_params)
    assert np.concatenate(
        list(map(np.ravel, fm.slopes(rows, labels)))
    ) == pytest.approx(expected, abs=1e-8)


def test_each_sampled_text_is_used_once_per_epoch(spark, monkeypatch):
    def count_rows(fm, batches, _):
        seen.update(
            size for rows, _ in batches for size in np.diff(rows.bounds).tolist()
        )

    seen = Counter()
    texts = [" ".join(f"w{word}" for word in range(5 * n)) for n in range(150)]
    monkeypatch.setattr(FactorisationMachine, "train", count_rows)
    labels_df = documents(spark, [(n, n % 2) for n in range(150)], LABEL_SCHEMA)
    QualityModel.fit(
        documents(spark, enumerate(texts)), labels_df, epochs=3, min_steps=0
    )
    assert list(seen.values()) == [3] * 150


def reference_kneser_ney(texts_by_class):
    """Build a pure-Python Kneser-Ney model and return its per-class bigram probability function."""
    bigram_freqs = [
        Counter(p for text in texts for p in set(pairwise([None, *text.split()])))
        for texts in texts_by_class
    ]
    doc_freqs = [
        Counter(word for text in texts for word in set(text.split()))
        for texts in texts_by_class
    ]
    continuations = [Counter(word for _, word in freqs) for freqs in bigram_freqs]
    pooled_bigrams = bigram_freqs[0] + bigram_freqs[1]
    pooled_doc_freqs = doc_freqs[0] + doc_freqs[1]
    pooled_continuations = Counter(word for _, word in pooled_bigrams)
    n_successors = Counter(context for context, _ in pooled_bigrams)
    priors = [
        (freqs.total() + 1) / (pooled_doc_freqs.total() + 2) for freqs in doc_freqs
    ]
    vocabulary = [
        word
        for word in pooled_continuations
        if pooled_continuations[word] > 1 or pooled_doc_freqs[word] > 1
    ]

    def is_significant(counts):
        expected = (max(sum(counts), 1) * prior for prior in priors)
        return (
            2 * sum(n * math.log(max(n, 1) / mean) for n, mean in zip(counts, expected))
            > 10.83
        )

    significant_words = {
        word
        for word in vocabulary
        if is_significant(
            [min(continuations[c][word], doc_freqs[c][word]) for c in (0, 1)]
        )
    }

    def continuation_weight(label, word):
        return (
            1 + max(continuations[label][word] - 1, 0) / priors[label]
            if word in significant_words
            else max(pooled_continuations[word], 1)
        )

    def discounted_count(label, bigram):
        use_class_counts = bigram[1] in significant_words or is_significant(
            [freqs[bigram] for freqs in bigram_freqs]
        )
        return (
            max(bigram_freqs[label][bigram] - 1, 0) / priors[label]
            if use_class_counts
            else max(pooled_bigrams[bigram] - 1, 0)
        )

    def probability(label, context, word):
        backoff_prob = continuation_weight(label, word) / (
            1 + sum(continuation_weight(label, other) for other in pooled_continuations)
        )
        total = sum(
            discounted_count(label, bigram)
            for bigram in pooled_bigrams
            if bigram[0] == context
        )
        return (
            discounted_count(label, (context, word))
            + max(n_successors[context], 1) * backoff_prob
        ) / (total + max(n_successors[context], 1))

    return probability


def test_toxicity_log_likelihood_ratio_matches_reference(spark):
    rng = random.Random(4)
    # The toxic terms are synthetic placeholders.
    toxic = [
        " ".join(
            [*generate_words(rng, 9), "grump", *generate_words(rng, 9), "wet", "sock"]
        )
        for _ in range(30)
    ]
    non_toxic = [" ".join([*generate_words(rng, 19), "sock", "wet"]) for _ in range(90)]
    labels_df = documents(spark, [(n, int(n >= 90)) for n in range(120)], LABEL_SCHEMA)
    model = ToxicityModel.fit(documents(spark, enumerate(non_toxic + toxic)), labels_df)
    probability = reference_kneser_ney([non_toxic, toxic])
    for text in (toxic[0], non_toxic[0], "unheard grump ba wet sock"):
        log_ratios = [
            math.log(probability(1, *bigram) / probability(0, *bigram))
            for bigram in pairwise([None, *text.split()])
        ]
        assert model.models.evidence(pa.array([text])) == pytest.approx(
            [np.mean(log_ratios)], abs=1e-6
        )


def held_out_accuracy(spark, fit, rows, schema="doc_id bigint, text string"):
    """Fit on the first two thirds of ``(*document, label)`` rows; return the model and its accuracy on the rest."""
    docs_df = documents(spark, [row[:-1] for row in rows], schema)
    n_train = len(rows) * 2 // 3
    model = fit(
        docs_df,
        documents(spark, [(row[0], row[-1]) for row in rows[:n_train]], LABEL_SCHEMA),
    )
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    return model, np.mean(
        [(scores[row[0]] >= 0.5) == row[-1] for row in rows[n_train:]]
    )


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    rng, rows = random.Random(0), []
    for n in range(450):
        is_table = rng.random() < 0.5
        has_numbers = rng.random() < 0.5
        words = (
            [str(rng.randrange(10**6)) for _ in range(40)]
            if has_numbers
            else generate_words(rng, 40)
        )
        rows.append(
            (
                n,
                " ".join(words),
                "table" if is_table else None,
                int(is_table == has_numbers),
            )
        )
    schema = "doc_id bigint, text string, kind string"
    assert (
        held_out_accuracy(
            spark, lambda *dfs: QualityModel.fit(*dfs, ["kind"]), rows, schema
        )[1]
        > 0.97
    )


def test_toxicity_model_learns_toxic_bigram_of_non_toxic_words(spark):
    rng, rows = random.Random(1), []
    for n in range(600):
        # Synthetic toxic phrase. Non-toxic texts use the same two words equally often, but in reverse order.
        phrase = ["wet", "sock"] if n % 4 == 0 else ["sock", "wet"]
        rows.append(
            (
                n,
                " ".join(generate_words(rng, 30) + phrase + generate_words(rng, 30)),
                int(n % 4 == 0),
            )
        )
    model, accuracy = held_out_accuracy(spark, ToxicityModel.fit, rows)
    assert accuracy > 0.97
    vocabulary = {word for _, text, _ in rows[:400] for word in text.split()}
    for context in ("wet", "ba", "unheard"):
        bigrams, _ = text_bigrams(
            pa.array([f"{context} {word}" for word in vocabulary])
        )
        assert model.models.probabilities(bigrams[1::2]).sum(axis=1) == pytest.approx(
            [1, 1], abs=1e-3
        )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_job_is_accurate_and_ignores_held_out_labels_and_metadata(
    spark, larger_sample, tmp_path, label
):
    job, n_folds, held_out_fold = CLASSIFIERS[label]
    labels_pdf = pq.read_table(f"{larger_sample}/labels.parquet").to_pandas()
    scores_pdf = job(spark, larger_sample).toPandas().sort_values("doc_id")
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % n_folds == held_out_fold
        for n in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.95
    assert held_out_pdf.predicted[held_out_pdf[label] == 1].mean() >= 0.65

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), label] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs_df = jobs.read_table(spark, larger_sample, "documents").selectExpr(
        "doc_id", "text", "'x' lang", "'y' source"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_pdf = job(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert rerun_pdf.score.tolist() == pytest.approx(
        scores_pdf.score.tolist(), abs=1e-9
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
def test_scores_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    )
    labels = [
        *((n, n % 2) for n in range(2, len(EDGE_CASE_TEXTS))),
        (0, 1),
        (4, 1),
        (5, None),
        (None, 1),
        (99, 0),
    ]
    fitted_model = model.fit(docs_df, documents(spark, labels, LABEL_SCHEMA))
    scores = docs_df.select("text", fitted_model.score()).collect()
    assert len(scores) == docs_df.count()
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert documents(spark, []).select(fitted_model.score()).isEmpty()


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0), (5, 0)], [(3, 1), (99, 0)]])
def test_scores_default_to_one_half_when_a_class_is_missing(spark, model, labels):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert set(
        collect_multiset(
            docs_df.select(
                model.fit(docs_df, documents(spark, labels, LABEL_SCHEMA)).score()
            )
        )
    ) == {(0.5,)}


def test_labelled_sample_respects_limits_and_drops_conflicting_labels(spark):
    docs_df = documents(
        spark,
        [
            *((n, f"text {n:05}") for n in range(100)),
            (100, "text 00000"),
            (101, "text 00001"),
        ],
    )
    labels_df = documents(
        spark, [*((n, 1) for n in range(101)), (101, 0)], LABEL_SCHEMA
    )
    text_counts = collect_multiset(
        labelled_sample(docs_df, labels_df, 1_000, 10**6), "row.text"
    )
    assert (
        len(text_counts),
        text_counts["text 00000",],
        text_counts["text 00001",],
    ) == (99, 1, 0)
    assert labelled_sample(docs_df, labels_df, 30, 10**6).count() == 30
    assert labelled_sample(docs_df, labels_df, 30, 125).count() == 12
