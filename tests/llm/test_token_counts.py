"""Tests for prefix token counts, checked by encoding each prefix separately with the tokenizer library."""

import os
import random
import unicodedata
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prepwright.llm import jobs
from prepwright.llm.token_counts import (
    PrefixCounter,
    tokens_in_prefix,
    total_tokens,
    truncated_to,
    with_prefix_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_words,
)

FILE = str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(FILE)
PREFIX_COUNTER = PrefixCounter(Path(FILE).read_text(encoding="utf-8"))
FRAGMENTS = [
    *"aeinrstlv'AÉßİΣ12.,!<|> \n\t\x1c\x00  \u0085日🙂",
    *(
        "'re",
        "'LL",
        "'ve",
        "the",
        "ing",
        "aaaa",
        "....",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def encoded_lengths(texts):
    return list(
        map(
            len,
            REFERENCE_TOKENIZER.encode_batch(
                [text or "" for text in texts], add_special_tokens=False
            ),
        )
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_token_count_is_exact_for_every_prefix(texts):
    for text, prefix_counts in zip(
        texts, PREFIX_COUNTER.tables(pa.array(texts)).to_pylist()
    ):
        assert prefix_counts == encoded_lengths(
            text[: length + 1] for length in range(len(text))
        )


@settings(deadline=None, max_examples=400)
@given(st.text(min_size=1, max_size=30) | st.text(st.sampled_from("ẹ́İ각Å  ≮")))
def test_total_token_count_is_exact_for_arbitrary_unicode(text):
    [prefix_counts] = PREFIX_COUNTER.tables(pa.array([text])).to_pylist()
    assert len(prefix_counts) == len(text)
    assert [0, *prefix_counts][-1:] == encoded_lengths([text])


def test_base_character_is_counted_with_its_combining_marks():
    text = unicodedata.normalize("NFD", "un café très brûlé")
    [prefix_counts] = PREFIX_COUNTER.tables(pa.array([text])).to_pylist()
    ends = [
        length + bool(unicodedata.combining(next_char))
        for length, next_char in enumerate(text[1:] + " ", 1)
    ]
    assert prefix_counts == encoded_lengths(text[:end] for end in ends)


def test_counts_tokens_in_edge_case_rows_and_preserves_other_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    counts_df = with_prefix_tokens(documents(spark, rows), FILE).withColumn(
        "total", total_tokens()
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encoded_lengths(text for _, text in rows),
        ["extra"] * len(rows),
    )
    assert collect_multiset(counts_df, "doc_id", "total", "n_tokens") == Counter(
        expected
    )
    assert with_prefix_tokens(documents(spark, []), FILE).collect() == []


def test_stored_prefix_counts_support_truncation_and_lookups(spark, tmp_path):
    text = "Understanding international " + " ".join(
        generate_words(random.Random(0), 30)
    )
    with_prefix_tokens(documents(spark, [(1, text), (2, None)]), FILE).write.parquet(
        str(tmp_path / "tables")
    )
    budgets = (0, 1, 2, 17, 10_000)
    counts = encoded_lengths(text[:length] for length in range(len(text) + 1))
    exprs = *map(truncated_to, budgets), *map(tokens_in_prefix, (0, 40, 10**6))
    text_row, null_row = (
        spark.read.parquet(str(tmp_path / "tables"))
        .orderBy("doc_id")
        .select(*exprs)
        .collect()
    )
    longest_prefixes = [
        text[: max(n for n, count in enumerate(counts) if count <= budget)]
        for budget in budgets
    ]
    assert list(text_row) == [*longest_prefixes, 0, counts[40], counts[-1]]
    assert list(null_row) == [""] * len(budgets) + [0] * 3


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        PrefixCounter(
            Path(FILE).with_name("byte_bpe_50k.json").read_text(encoding="utf-8")
        )


def test_token_counts_job_matches_reference_tokenizer(spark, larger_sample):
    docs = pq.read_table(f"{larger_sample}/documents.parquet").to_pydict()
    rows = zip(docs["doc_id"], docs["text"], encoded_lengths(docs["text"]))
    expected = Counter(
        (doc_id, len(text.encode()), n, n > 2048) for doc_id, text, n in rows
    )
    assert collect_multiset(jobs.token_counts(spark, larger_sample)) == expected
