"""Tests that each corpus pipeline stage changes only the documents it targets."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from prepwright.sources.scratch import checkpoint_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_words,
    split_into_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_document_rows(texts):
    sources = "web", "books", None
    return [
        (n, text, None, sources[(n or 0) % 3], None if text is None else len(text))
        for n, text in texts
    ]


def write_side_tables(folder, labels, benchmark_items):
    doc_ids = pa.array(labels, pa.int64())
    quality_labels = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "quality": quality_labels}),
        folder / "labels.parquet",
    )
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), folder / "benchmark.parquet")


def test_injected_defects_are_removed_by_expected_stage(spark, tmp_path):
    rng = random.Random(8)
    clean = {n: generate_words(rng, rng.randint(150, 300)) for n in range(60)}
    benchmark_item = generate_words(rng, 15)
    unique_passage = generate_words(rng, 99)
    low_quality = {
        100 + n: [f"{word.upper()}!!" for word in generate_words(rng, 200)]
        for n in range(15)
    }
    defects = {200: clean[1], 201: apply_random_edits(rng, clean[2], 2)}
    defects |= {
        202: unique_passage + clean[3][:60],
        203: generate_words(rng, 180) + benchmark_item,
    }
    texts = {n: " ".join(words) for n, words in (clean | low_quality | defects).items()}
    write_side_tables(
        tmp_path,
        {**dict.fromkeys(range(40), 1), **dict.fromkeys(range(100, 110), 0)},
        [" ".join(benchmark_item)],
    )
    docs = original_df = documents(spark, make_document_rows(texts.items()), SCHEMA)
    original_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_changes = [
        dict.fromkeys(low_quality),
        dict.fromkeys([200, 201]),
        {202: " ".join(unique_passage)},
        {203: None},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = checkpoint_to_parquet(stage(spark, docs, str(tmp_path)))
        texts = {n: text for n, text in (texts | changes).items() if text}
        assert docs.dtypes == original_df.dtypes
        assert collect_multiset(docs) == collect_multiset(
            documents(spark, make_document_rows(texts.items()), SCHEMA)
        )
    blocks = corpus_pipeline.mix_into_blocks(spark, docs, str(tmp_path)).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(texts)
    assert sum(block.n_words for block in blocks) == pytest.approx(
        sum(len(split_into_words(t)) for t in texts.values()), abs=2
    )


@pytest.mark.parametrize(
    ("texts", "mixed_ids"),
    [
        ([], set()),
        (
            [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")],
            {*range(3, 10), None},
        ),
    ],
)
def test_pipeline_handles_edge_case_rows_without_labels_or_benchmark(
    spark, tmp_path, texts, mixed_ids
):
    documents(spark, make_document_rows(texts), SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_side_tables(tmp_path, {}, [])
    blocks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(blocks) == bool(texts)
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= mixed_ids


def test_drops_partial_benchmark_leak_left_by_substring_dedup(spark, tmp_path):
    rng = random.Random(3)
    first_item = generate_words(rng, 50)
    second_item = generate_words(rng, 40)
    leaks = {1: first_item[:22], 2: first_item, 3: second_item, 4: second_item}
    texts = {
        n: " ".join([*generate_words(rng, 60), f"open{n}", *leak, f"close{n}"])
        for n, leak in leaks.items()
    }
    docs = documents(spark, make_document_rows(texts.items()), SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_side_tables(tmp_path, {}, [" ".join(first_item), " ".join(second_item)])
    deduped_df = checkpoint_to_parquet(
        corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    )
    assert set(
        collect_multiset(
            corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, str(tmp_path)),
            "doc_id",
        )
    ) == {(1,), (4,)}


def test_quality_filter_and_decontamination_handle_edge_case_rows(spark, tmp_path):
    rows = make_document_rows(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (3, "one"),
            (None, "no id, but an item of seven words"),
        ]
    )
    docs = documents(spark, rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_items = [None, "", "again " * 9, "but an item of seven words"]
    write_side_tables(tmp_path, {n: int(n < 8) for n in range(10)}, benchmark_items)
    high_quality_rows = collect_multiset(
        corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).filter(
            "doc_id IS NOT NULL"
        )
    )
    assert high_quality_rows == collect_multiset(docs.filter("doc_id < 8"))
    assert collect_multiset(
        corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    ) == collect_multiset(docs.filter("doc_id < 9"))
