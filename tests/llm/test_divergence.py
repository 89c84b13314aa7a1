"""Tests the source divergence audit against a pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from prepwright.llm import divergence, jobs
from prepwright.llm.divergence import SourceProfiles, joint_tables
from prepwright.llm.jobs_sql import SOURCE_DIVERGENCES
from prepwright.operators import joins
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_audit(rows, min_documents, multiplier=1):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(term_counts, vocabulary):
        total = sum(multiplier * term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (multiplier * term_counts[term] + 2) // total
            for term in vocabulary
        }

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    report = Counter()
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        distributions = {
            name: compute_distribution(term_counts, vocabulary)
            for name, term_counts in sources.items()
        }
        q = compute_distribution(sum(sources.values(), Counter()), vocabulary)
        for name, p in distributions.items():
            pairs = {
                other: sum(distance(p[t], distributions[other][t]) for t in vocabulary)
                for other in distributions
                if other != name
            }
            terms = {
                t: distance(p[t], q[t])
                for t in vocabulary
                if sources[name][t] and p[t] > q[t]
            }
            for section, values, top_k in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:top_k]
                report.update(
                    (lang, name, section, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                )
    return report


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["web"] * 6 + [None, "", "Web", "é", "￮", "🙂", *"abcde"]
    random_rows = [
        (
            n,
            rng.choice(" -_7\n").join(generate_words(rng, 40)).title(),
            rng.choice(["en", "en", None, ""]),
            source,
        )
        for n, source in enumerate(rng.choices(sources, k=260))
    ]
    same_text_rows = [
        (None, "same words in both", "twins", name)
        for name in ("x", "y", "z")
        for _ in range(4)
    ]
    no_vocab_rows = [
        (1, None, "en", "silent"),
        (2, "12 34", "numbers", "p"),
        (3, "rare", "numbers", "q"),
    ]
    no_vocab_rows += [(4, "", "alone", "r")]
    return [
        *random_rows,
        *random_rows[:30],
        *same_text_rows,
        *no_vocab_rows,
        *((5, text, "en", "odd") for text in EDGE_CASE_TEXTS),
    ]


def test_joint_tables_match_level_cooccurrence_counts(monkeypatch):
    monkeypatch.setattr(divergence, "COLUMNS_PER_PRODUCT", 20)
    levels = np.random.default_rng(0).geometric(0.4, (200, 4)) - 1
    actual = Counter()
    for rows, groups, table in joint_tables(levels):
        columns = list(zip(groups, levels[rows, groups]))
        assert len(columns) <= 20
        actual.update(
            {(columns[i], columns[j]): table[i, j] for i, j in zip(*table.nonzero())}
        )
    assert actual == Counter(
        (left, right)
        for row in levels
        for left in enumerate(row)
        for right in enumerate(row)
    )


@pytest.mark.parametrize(
    ("terms", "sources", "broadcast_rows"), [(8_192, 32, 1_000), (25, 3, 2)]
)
def test_audit_matches_reference_for_any_block_size(
    spark, monkeypatch, rows, terms, sources, broadcast_rows
):
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms)
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", sources)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert collect_multiset(
        SourceProfiles.of(documents(spark, rows, SCHEMA), 5).audit()
    ) == reference_audit(rows, 5)


def test_distributions_stay_exact_beyond_64_bits(spark, rows):
    counts_df = SourceProfiles.of(documents(spark, rows, SCHEMA)).counts
    multiplier = 10**13 + 1
    scaled_df = counts_df.withColumns(
        {
            name: counts_df[name] * multiplier
            for name in ("n", "lang_n", "total", "lang_total")
        }
    )
    assert collect_multiset(SourceProfiles(scaled_df).audit()) == reference_audit(
        rows, 10, multiplier
    )


def test_empty_input_returns_empty_audit(spark):
    assert SourceProfiles.of(documents(spark, [], SCHEMA)).audit().isEmpty()


def test_job_matches_reference_sql(spark, larger_sample):
    assert_same_table(
        jobs.source_divergence(spark, larger_sample),
        run_sql(SOURCE_DIVERGENCES, larger_sample),
    )
