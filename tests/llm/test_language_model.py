"""The language model counts exactly, is a proper distribution, and learns from context."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from prepwright.llm import jobs, language_model
from prepwright.llm.arrays import GOLDEN, mix
from prepwright.llm.language_model import LanguageModel
from prepwright.llm.maxent import FAN_OUT, TEMPLATES, TEMPLATES_BY_DEPTH
from prepwright.llm.words import Words
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_words,
    split_into_words,
)


def tokenize_text(text):
    return [*split_into_words((text or "").translate(ASCII_LOWER)), None]


def assert_exact_counts(scores, rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 1) / total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize_text(text)) for doc_id, text in rows)
    ]
    actual = [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores]
    assert sorted(actual, key=str) == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in sorted(expected, key=str)
    ]
    assert all(math.isfinite(row.score) and row.score <= 0 for row in scores)


def generate_lagged_text(rng, distance):
    """Generate words where each is usually the successor, in ``SYLLABLES``, of the word ``distance`` positions earlier."""
    indices = [rng.randrange(len(SYLLABLES)) for _ in range(distance)]
    while len(indices) < 200:
        indices.append(
            (indices[-distance] + (1 if rng.random() < 0.9 else rng.randrange(99)))
            % len(SYLLABLES)
        )
    return [SYLLABLES[index] for index in indices]


@pytest.mark.parametrize("distance", [1, 3])
def test_learns_bigrams_and_skip_grams_across_shards(spark, monkeypatch, distance):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 20_000)
    monkeypatch.setattr(language_model, "UPDATES_PER_SUM", 2)
    rng = random.Random(distance)
    model = LanguageModel.fit(
        documents(
            spark,
            [(n, " ".join(generate_lagged_text(rng, distance))) for n in range(560)],
        )
    )
    held_out_words = generate_lagged_text(rng, distance)
    held_out_df = documents(
        spark,
        [
            (1, " ".join(held_out_words)),
            (2, " ".join(rng.sample(held_out_words, len(held_out_words)))),
        ],
    )
    ordered, shuffled = model.score(held_out_df).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score - 0.3 * ordered.n_tokens


def test_next_token_probabilities_are_normalized_and_independent_of_partitioning(spark):
    rng = random.Random(7)
    rows = [(n, " ".join(generate_lagged_text(rng, 1))) for n in range(100)]
    model = LanguageModel.fit(documents(spark, rows))
    counts = {bytes(word).decode(): n for word, n in model.vocabulary.collect()}
    continuations = Words.of(
        pa.array([f"ba de {word}" for word in counts])
    ).with_end_marks()
    leaves, log_probs = (
        values[continuations.bounds[:-1] + 2]
        for values in model.class_model.log_probabilities(continuations)
    )
    in_vocab_mass = np.exp(log_probs) @ (
        (np.array(list(counts.values())) + 1) / model.leaf_masses[leaves]
    )
    assert 0.99 < in_vocab_mass < 1
    repartitioned_model = LanguageModel.fit(documents(spark, rows[::-1]).repartition(5))
    assert np.array_equal(
        repartitioned_model.class_model.weights, model.class_model.weights
    )


def test_context_distinguishes_words_in_same_class(spark):
    rng = random.Random(3)
    texts = [
        *(" ".join(generate_words(rng, 50)) for _ in range(100)),
        *["red international", "blue internationally"] * 9,
    ]
    model = LanguageModel.fit(documents(spark, enumerate(texts)))
    eval_df = documents(spark, enumerate(["red international", "red internationally"]))
    seen_bigram, unseen_bigram = model.score(eval_df).orderBy("doc_id").collect()
    assert (
        seen_bigram.base_score == unseen_bigram.base_score
        and seen_bigram.score > unseen_bigram.score + 0.3
    )


def test_score_matches_reference_sum_of_log_probabilities(spark):
    rng = random.Random(9)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(60)]
    model = LanguageModel.fit(
        documents(spark, enumerate(texts)), softmax_words=500, row_bits=8
    )
    counts = Counter(token for text in texts for token in tokenize_text(text))
    class_model = model.class_model

    def get_token_features(token):
        words = Words.of(pa.array([token or ""])).with_end_marks()
        leaf = class_model.classes.leaves_of(words, words.hashes())[0]
        path = [
            branch
            for branch in class_model.classes.paths[:, leaf].tolist()
            if branch >= 0
        ]
        subclass = mix(np.array([max(path[:2]) + 1], np.uint64))
        return {
            "word": int(words.hashes()[0]),
            "subclass": int(subclass[0]),
            "leaf": leaf,
            "path": path,
        }

    leaf_masses = Counter()
    for token, n in counts.items():
        leaf_masses[get_token_features(token)["leaf"]] += n + 1
    text = " ".join(generate_words(rng, 120))
    history = []
    expected = 0
    for token in tokenize_text(text):
        features = get_token_features(token)
        for depth, (node, outcome) in enumerate(
            divmod(branch, FAN_OUT) for branch in features["path"]
        ):
            logits = class_model.log_priors[node].astype(float)
            for template_index, (kind, *distances) in enumerate(
                TEMPLATES[: TEMPLATES_BY_DEPTH[min(depth, 2)]]
            ):
                context_hash = 0
                for distance in distances:
                    context_hash = context_hash * int(GOLDEN) + (
                        history[-distance][kind] if distance <= len(history) else 0
                    )
                row = (context_hash + node * int(GOLDEN)) % 2**64 >> 56
                logits += class_model.weights[
                    256 * (min(depth, 2) * len(TEMPLATES) + template_index) + row
                ]
            expected += math.log10(math.exp(logits[outcome]) / np.exp(logits).sum())
        expected += math.log10(
            (counts[token] + 1) / (leaf_masses[features["leaf"]] + 1)
        )
        history.append(features)
    assert len(class_model.classes.paths) > 2
    assert model.score(documents(spark, [(1, text)])).first().score == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize("n_common", [language_model.N_COMMON_WORDS, 2])
def test_edge_case_rows_and_rare_words_are_counted_exactly(
    as_if_large, monkeypatch, n_common
):
    monkeypatch.setattr(language_model, "N_COMMON_WORDS", n_common)
    train_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    rows = [*train_rows, (50, "ONE unheard word again")]
    scores = (
        LanguageModel.fit(documents(as_if_large, train_rows))
        .score(documents(as_if_large, rows))
        .collect()
    )
    assert_exact_counts(scores, rows, train_rows)


def test_fit_and_score_handle_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert list(model.score(documents(spark, [(1, "any text")])).first()) == [
        1,
        3,
        0,
        0,
        0,
        1,
    ]


def test_job_beats_unigram_baseline_on_held_out_documents(spark, larger_sample):
    docs = pq.read_table(f"{larger_sample}/documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"]))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = jobs.language_model_scores(spark, larger_sample).collect()
    assert_exact_counts(scores, rows, train_rows)
    assert {row.doc_id for row in scores if not row.held_out} == {
        doc_id for doc_id, _ in train_rows
    }
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize_text(text)) for _, text in train_rows)
    }
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9
