"""Tests that the prefix-tree join finds the same groups as a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepwright.llm import jaccard_join, jobs, jobs_sql
from prepwright.llm.arrays import lengths_to_offsets, mix
from prepwright.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from prepwright.llm.parity import may_have_match, parity_sketches
from prepwright.llm.set_trie import SetTrie
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_words,
    build_shingle_set,
    reference_connected_components,
    split_into_words,
)


def find_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_trie_components_match_brute_force(sets, threshold):
    elements = np.array(
        [element for members in sets for element in sorted(members)], np.uint64
    )
    component_ids = SetTrie(
        elements, lengths_to_offsets(np.array(list(map(len, sets)))), threshold
    ).merge_similar(np.arange(len(sets)))
    roots = reference_connected_components(
        find_similar_pairs(list(enumerate(sets)), threshold)
    )
    assert component_ids.tolist() == [
        roots.get(set_id, set_id) for set_id in range(len(sets))
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5)])
def test_sketches_keep_all_similar_pairs_and_prune_dissimilar_sets(threshold):
    def get_candidate_mask(*ranges):
        offsets = lengths_to_offsets(np.array(list(map(len, ranges))))
        sketches = pa.array(
            parity_sketches(mix(np.concatenate(ranges).astype(np.uint64)), offsets)
        )
        return may_have_match(
            sketches, np.diff(offsets), np.arange(len(ranges)), threshold
        ).tolist()

    for size in range(15, 1200, 15):
        assert get_candidate_mask(range(size), range(int(size * threshold))) == [
            True,
            True,
        ]
    assert get_candidate_mask(range(1000), range(300, 1300), range(9000, 9020)) == [
        threshold < 0.5,
        threshold < 0.5,
        False,
    ]


def brute_force_clusters(rows, threshold=Fraction(4, 5), width=5):
    sets = [
        (
            doc_id,
            build_shingle_set(
                split_into_words((text or "").translate(ASCII_LOWER)), width
            ),
        )
        for doc_id, text in rows
    ]
    roots = reference_connected_components(
        find_similar_pairs([entry for entry in sets if entry[0] is not None], threshold)
    )
    return Counter(
        (doc_id, len(shingles), roots.get(doc_id, doc_id)) for doc_id, shingles in sets
    )


def make_borderline_corpus():
    """Generate variants on both sides of the threshold, a transitive chain, and distinct documents that are mostly shared boilerplate."""
    rng = random.Random(5)
    original = generate_words(rng, 120)
    boilerplate = generate_words(rng, 80)
    chain_words = generate_words(rng, 300)
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(110)]
    texts += [boilerplate + generate_words(rng, rng.randint(6, 25)) for _ in range(50)]
    texts += [chain_words[start : start + 100] for start in range(0, 200, 8)]
    for size in range(10, 60, 5):
        words = generate_words(rng, size + 4)
        texts += [words, words[: size * 4 // 5 + 4], words[size // 5 + 1 :]]
    return list(zip(rng.sample(range(-99, 10**6), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.55", 3)])
def test_groups_match_brute_force_near_threshold(spark, threshold, width):
    rows = make_borderline_corpus()
    groups_df = near_duplicate_groups(documents(spark, rows), float(threshold), width)
    assert collect_multiset(groups_df) == brute_force_clusters(
        rows, Fraction(threshold), width
    )


def test_splitting_oversized_blocks_preserves_links(as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_PART", 4)
    monkeypatch.setattr(jaccard_join, "SETS_PER_TILE_SIDE", 9)
    rows = make_borderline_corpus()
    assert collect_multiset(
        near_duplicate_groups(documents(as_if_large, rows))
    ) == brute_force_clusters(rows)


def test_skewed_block_is_tiled_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    columns = (
        "0L AS block",
        "id AS doc_id",
        "40L AS n_shingles",
        "IF(id < 1990, 0, id) AS component_id",
    )
    tiles = defaultdict(set)
    for row in jaccard_join._tile_remaining_pairs(
        session.range(2000).selectExpr(*columns)
    ).collect():
        tiles[row.place].add(row.doc_id)
    assert max(map(len, tiles.values())) < 2000 / 6
    for singleton_id in range(1990, 2000):
        assert (
            len(set().union(*(tile for tile in tiles.values() if singleton_id in tile)))
            == 2000
        )


def test_handles_edge_case_rows_and_keeps_one_document_per_group(spark):
    rng = random.Random(6)
    long_doc_words = generate_words(rng, 120_000)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(long_doc_words)),
        (22, None),
        (23, ""),
        (None, "one"),
        (24, "É"),
        (25, "é"),
    ]
    duplicate_rows = [
        (21, " ".join(apply_random_edits(rng, long_doc_words, 900))),
        (30, "ONE"),
        (31, "two\twords"),
        (32, "again " * 5),
    ]
    duplicate_rows.append(retained_rows[3])
    docs_df = documents(spark, retained_rows + duplicate_rows)
    groups_df = near_duplicate_groups(docs_df)
    assert collect_multiset(groups_df) == brute_force_clusters(
        retained_rows + duplicate_rows
    )
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(retained_rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, larger_sample):
    expected = run_sql(
        jobs_sql.SHINGLE_COMPONENTS,
        documents=pq.read_table(f"{larger_sample}/documents.parquet"),
    )
    assert_same_table(jobs.near_duplicates(spark, larger_sample), expected)
