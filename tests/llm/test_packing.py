"""Tests that sequence packing preserves every document and matches naive first-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prepwright.llm import batches, jobs
from prepwright.llm.packing import (
    PackingLayout,
    pack_documents,
    padded_lengths,
    explode_pieces,
)
from prepwright.llm.token_ids import LATIN_LETTERS, TokenEncoder
from tests.comparing import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, tokenizer_path
from tests.watching import (
    measure_max_task_fraction,
    count_rows_per_task,
    get_shuffled_columns,
)

END = 2
LENGTHS = st.lists(st.integers(1, 250), min_size=1, max_size=60).map(np.array)
TEXT_FRAGMENTS = [
    *"aZ .,!?'\n\t7<|>/́ \x85\x1cΣİǅßŉ中🙂",
    "'s",
    "'re",
    "</w>",
    "<|endoftext|>",
    "word",
    "Été",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(LATIN_LETTERS)).map(
            "".join
        )
        | st.text()
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(LENGTHS)
def test_first_fit_decreasing_matches_linear_search(doc_tokens):
    bins = []
    for length in sorted(
        (min(100, n - start) for n in doc_tokens for start in range(0, n, 100)),
        reverse=True,
    ):
        if all(sum(lengths) + length > 100 for lengths in bins):
            bins.append([])
        next(lengths for lengths in bins if sum(lengths) + length <= 100).append(length)
    layout = PackingLayout.first_fit_decreasing(doc_tokens, 100)
    assert [
        part.tolist() for part in np.split(layout.lengths, layout.bounds()[1:-1])
    ] == bins


@given(LENGTHS, st.sampled_from([0, 0.02, 0.3, 1]))
def test_tightened_layout_limits_padding_and_preserves_tokens(doc_tokens, max_padding):
    initial_layout = PackingLayout.first_fit_decreasing(doc_tokens, 100)
    layout = initial_layout.tightened(100, max_padding)
    tokens = [
        (doc, start + i)
        for doc, start, length, _ in zip(*layout)
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (doc, i) for doc, n in enumerate(doc_tokens) for i in range(n)
    ]
    assert 0 < layout.fills().min() <= layout.fills().max() <= 100
    assert (
        doc_tokens.sum()
        >= (1 - max_padding) * padded_lengths(layout.fills(), 100).sum() - 1e-9
    )
    assert max_padding < 1 or np.array_equal(layout, initial_layout)


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, ids_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        *(" ".join(generate_words(rng, rng.randrange(60))) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_path(),
        END,
        96,
        0.01,
        pad_id=7,
        group_bytes=20_000,
    )
    actual = Counter()
    for sequence in packed_df.collect():
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, piece_offset in sequence.pieces:
            assert piece_offset == offset
            actual.update(
                (doc_id, doc_tokens, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
            offset += length
        assert sequence.n_tokens == offset
        assert ids[offset:] == [7] * (0 if offset.bit_count() == 1 else 96 - offset)
    encoded = ((doc_id, ids_of(text)) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert packed_df.select("sequence_id").distinct().count() == packed_df.count()
    assert pack_documents(documents(spark, []), tokenizer_path(), END).isEmpty()


def test_packing_depends_on_seed_but_not_on_partitioning(spark, sample):
    def pack_and_explode(docs, seed):
        return explode_pieces(
            pack_documents(docs, tokenizer_path(), END, seed=seed, group_bytes=200_000)
        ).drop("ids")

    docs = jobs.read_table(spark, sample, "documents")
    assert_same_table(
        pack_and_explode(docs.repartition(5), 0), pack_and_explode(docs, 0)
    )
    assert not pack_and_explode(docs, 1).exceptAll(pack_and_explode(docs, 0)).isEmpty()


def test_tasks_process_multiple_groups_when_partitions_are_capped(
    spark, sample, monkeypatch
):
    docs = jobs.read_table(spark, sample, "documents")
    default_df = pack_documents(docs, tokenizer_path(), END, group_bytes=30_000)
    monkeypatch.setattr(batches, "MAX_PARTITIONS", 1)
    capped_df = pack_documents(docs, tokenizer_path(), END, group_bytes=30_000)
    assert default_df.rdd.getNumPartitions() > len(count_rows_per_task(capped_df)) == 8
    assert len(get_shuffled_columns(capped_df)) == 1
    assert_same_table(explode_pieces(capped_df), explode_pieces(default_df))


def test_duplicate_rows_do_not_cause_skew(spark):
    docs = spark.range(0, 40_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 0, id) AS doc_id", "'the same' AS text"
    )
    pieces_df = explode_pieces(
        pack_documents(docs, tokenizer_path(), END, group_bytes=400_000)
    )
    assert measure_max_task_fraction(pieces_df) < 0.25


def test_job_packs_sample_with_low_padding_and_few_splits(spark, larger_sample, ids_of):
    docs = pq.read_table(f"{larger_sample}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4") for doc in docs}
    pieces = jobs.packed_pieces(spark, larger_sample).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == tokens_per_sequence[piece.sequence_id]
            <= 4096 - piece.length
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sum(tokens_per_doc.values())
        >= 0.999
        * padded_lengths(np.array(list(tokens_per_sequence.values())), 4096).sum()
    )
    assert len(pieces) <= 1.02 * sum(-(-n // 4096) for n in tokens_per_doc.values())
