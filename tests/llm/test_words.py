"""Tests that the vectorised word functions match pure Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from prepwright.llm.arrays import HashIndex, mix, sum_by_list
from prepwright.llm.batches import iter_slices
from prepwright.llm.components import connected_components
from prepwright.llm.words import ASCII_LOWER_CASE_TABLE, Words, sorted_sets
from prepwright.sources.scratch import create_local_df
from tests.llm.corpora import (
    ASCII_LOWER,
    build_shingle_set,
    reference_connected_components,
    split_into_words,
)

TEXTS = st.lists(
    st.text(st.sampled_from("aaaAb \t\n\x0b\x00é 🙂"), max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_into_words(text)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_into_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    values, offsets = sorted_sets(
        *Words.of(pa.array(texts, pa.string()), ASCII_LOWER_CASE_TABLE).shingles(width)
    )
    actual = [
        set(values[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    expected = [
        build_shingle_set(split_into_words(text.translate(ASCII_LOWER)), width)
        for text in texts
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_folded_words_ignore_case_and_punctuation():
    words = Words.folded(pa.array(["“Ça—va?” ¡ÉTÉ, x2!"]))
    assert [word.decode() for word in words.spellings().to_pylist()] == [
        "ça",
        "va",
        "été",
        "x2",
    ]


def test_hash_index_finds_only_indexed_hashes():
    hashes = mix(np.arange(20_000, dtype=np.uint64))
    assert HashIndex(hashes[:5_000]).find(hashes).tolist() == [
        *range(5_000),
        *[-1] * 15_000,
    ]
    assert set(HashIndex(hashes[:0]).find(hashes)) == {-1}


def test_empty_lists_sum_to_zero():
    assert sum_by_list(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_iter_slices_does_not_split_texts():
    texts = ["a" * size for size in (0, 30, 30, 500, 0, 10, 95)]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_slices([pa.record_batch({"text": texts})], 100)
    ]
    assert len(slices) > 1
    assert sum(slices, []) == texts


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    edges = [
        *zip(range(-5, 120), range(-4, 121)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    edges += [(9000, n) for n in range(5000, 5300)]
    edges_df = create_local_df(
        spark,
        [*edges, *edges[:9], (7000, 7000), (None, 1), (7001, None)],
        "a bigint, b bigint",
    )
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
