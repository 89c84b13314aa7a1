"""Tests that MinHash decontamination matches a brute-force comparison of all item-document pairs."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from prepwright.llm import decontamination, jobs
from prepwright.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
    find_residual_matches,
    count_matches_per_item,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_words,
    build_shingle_set,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(docs, items):
    def to_shingle_sets(rows):
        return [
            (row_id, build_shingle_set(re.findall(r"[^\W_]+", text.lower())))
            for row_id, text in rows
        ]

    docs, items = to_shingle_sets(docs), to_shingle_sets(items)
    containments = (
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
    )
    return Counter(match for match in containments if match[2] >= 0.8)


@pytest.mark.parametrize("lot_bytes", [decontamination.LOT_BYTES, 20_000])
def test_finds_exact_truncated_and_edited_items_in_documents_of_any_length(
    spark, monkeypatch, lot_bytes
):
    monkeypatch.setattr(decontamination, "LOT_BYTES", lot_bytes)
    rng = random.Random(1)
    items = [
        generate_words(rng, size)
        for size in (5, 6, 9, 13, 21, 37, 38, 69, 150, 600) * 4
    ]
    docs = []
    for n in range(400):
        item = rng.choice(items)
        inserted = (
            item,
            item[: -len(item) // 7],
            apply_random_edits(rng, item, 1),
            item[: len(item) // 2],
            [],
        )[n % 5]
        prefix, suffix = (
            generate_words(rng, rng.choice((0, 3, 200, 3_000))) for _ in range(2)
        )
        docs.append(
            (
                n,
                " ".join(
                    prefix
                    + [f"{word.title()}," if n % 2 else word for word in inserted]
                    + suffix
                ),
            )
        )
    items = list(enumerate(map(" ".join, items)))
    expected = brute_force_matches(docs, items)
    assert len({match for match in expected if match[2] < 1}) > 40
    matches_df = find_benchmark_items(
        documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert (
        collect_multiset(matches_df, "key.doc_id", "item_id", "containment") == expected
    )


def test_repetitive_items_are_always_found(spark):
    rng = random.Random(2)
    items = [(n, " ".join([f"left{n}", f"right{n}"] * 125)) for n in range(100)]
    docs = [
        (n, " ".join([*generate_words(rng, 300 + n), item, *generate_words(rng, 600)]))
        for n, item in items
    ]
    matches_df = find_benchmark_items(
        documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_multiset(
        matches_df, "key.doc_id", "item_id", "containment"
    ) == Counter((n, n, 1.0) for n, _ in items)


def test_short_items_are_found_inside_longer_documents(spark):
    items = list(enumerate(["a", "a b", "b c d", "a b c d", "a b c d e"]))
    docs = list(
        enumerate(
            [
                "x a b c d e y",
                "x a b c",
                "d e",
                "b a",
                "a",
                "b c d",
                "ab c d",
                "",
                "a x b c x d",
            ]
        )
    )
    expected = Counter(
        (n, item_id, 1.0)
        for n, doc in docs
        for item_id, item in items
        if f" {item} " in f" {doc} "
    )
    matches_df = find_benchmark_items(
        documents(spark, docs).coalesce(1), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert (
        collect_multiset(matches_df, "key.doc_id", "item_id", "containment") == expected
    )


def test_handles_edge_case_rows(spark):
    leaked_text = "what is the made up answer to this made up question"
    benchmark_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, "two words"),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
        BENCHMARK_SCHEMA,
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, leaked_text),
        (20, leaked_text),
        (20, "clean"),
    ]
    rows += [(None, f"so {leaked_text}"), (21, "just two words more")]
    docs_df = documents(spark, rows)
    matches_df = find_benchmark_items(docs_df, benchmark_df)
    is_contaminated = [
        leaked_text in (text or "") or text in ("Two  WORDS\n", "just two words more")
        for _, text in rows
    ]
    expected_report = Counter(
        (doc_id, flag, int(flag), float(flag))
        for (doc_id, _), flag in zip(rows, is_contaminated)
    )
    assert (
        collect_multiset(contamination_report(docs_df, matches_df)) == expected_report
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row, flag in zip(rows, is_contaminated) if not flag
    )


def test_empty_input_returns_no_matches(spark):
    rows = [(1, "a text of more than five words"), (2, None)]
    assert find_benchmark_items(
        documents(spark, rows), documents(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert find_benchmark_items(
        documents(spark, []), documents(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_job_flags_contaminated_sample_documents(spark, larger_sample):
    tables = (
        pq.read_table(f"{larger_sample}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected_matches = brute_force_matches(
        *(list(zip(*list(table.values())[:2])) for table in tables)
    )
    flagged_df = jobs.benchmark_contamination(spark, larger_sample).filter(
        "contaminated"
    )
    assert (
        {row.doc_id for row in flagged_df.collect()}
        == {doc_id for doc_id, _, _ in expected_matches}
        != set()
    )


def test_counts_matches_per_item_and_finds_residual_matches_after_edits(spark):
    item = "one two three four five six seven eight"
    benchmark_df = documents(
        spark, [(1, item), (2, "the"), (3, None)], BENCHMARK_SCHEMA
    )
    rows = [
        (1, f"the {item}"),
        (2, f"the {item}"),
        (None, item),
        (4, "the one two three four five"),
        (5, "the"),
    ]
    matches_df = find_benchmark_items(documents(spark, rows), benchmark_df)
    assert dict(count_matches_per_item(matches_df).collect()) == {1: 3, 2: 4}
    edited_df = documents(
        spark, [(1, None), (2, "four five six seven eight"), (None, item), rows[3]]
    )
    residual_matches = collect_multiset(
        find_residual_matches(edited_df, matches_df, benchmark_df),
        "key.doc_id",
        "item_id",
        "containment",
    )
    assert residual_matches == {(2, 1, 0.25): 1, (None, 1, 1.0): 1}
