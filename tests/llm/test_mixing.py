"""Tests that source mixing meets its word-count targets and that its blocks match the reported usage."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prepwright.llm import jobs
from prepwright.llm.mixing import (
    mix_sources,
    named_weights,
    permute_index,
    cyclic_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    split_into_words,
)
from tests.watching import get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"
SMALL_BLOCKS = {"block_words": 16, "shard_blocks": 50}


def make_numbered_rows():
    """Generate rows whose words encode their document ID and position. One source dominates; two are too small for their weights."""
    rng = random.Random(0)
    sources = (
        ["hot"] * 120 + ["Zed"] * 50 + ["é"] * 40 + [None] * 30 + ["a"] * 2 + ["tiny"]
    )
    return [
        (
            doc_id,
            " ".join(f"{doc_id}.{pos}" for pos in range(rng.randrange(90))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def compute_water_filling_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in sources if s not in targets
        )
        capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in targets and level * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return {
                source: targets.get(source, level * weights[source])
                for source in sources
            }
        targets |= capped


def assert_meets_targets(usage):
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_water_filling_targets(sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        full_epochs = round(row.target) // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, make_numbered_rows(), SCHEMA),
        cyclic_weights((1, 2, 3)),
        **SMALL_BLOCKS,
    )


def test_sources_meet_their_targets(mix):
    usage = mix.usage().collect()
    assert_meets_targets(usage)
    assert {row.source for row in usage if row.target == 3 * row.source_size} == {
        "a",
        "tiny",
    }


def test_blocks_fill_shards_and_match_reported_usage(mix):
    blocks = mix.blocks().collect()
    source_by_doc_id = {doc_id: source for doc_id, _, source in make_numbered_rows()}
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    sampled_counts = Counter()
    sources_by_shard = defaultdict(set)
    for block in blocks:
        word_doc_ids = [int(word.split(".")[0]) for word in block.text.split()]
        assert (len(word_doc_ids), list(dict.fromkeys(word_doc_ids))) == (
            block.n_words,
            block.doc_ids,
        )
        assert {source_by_doc_id[doc_id] for doc_id in word_doc_ids} == {block.source}
        sampled_counts.update(word_doc_ids)
        sources_by_shard[block.shard].add(block.source)
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 16).values())
        <= 3
    )
    assert all(len(sources_by_shard[shard]) >= 4 for shard in range(len(blocks) // 50))


def test_mix_uses_no_python_udfs_and_is_independent_of_partitioning(mix, as_if_large):
    repartitioned_df = documents(
        as_if_large, make_numbered_rows()[::-1], SCHEMA
    ).repartition(7)
    repartitioned_mix = mix_sources(
        repartitioned_df, cyclic_weights((1, 2, 3)), **SMALL_BLOCKS
    )
    assert collect_multiset(
        repartitioned_mix.blocks(), "shard", "slot", "text"
    ) == collect_multiset(mix.blocks(), "shard", "slot", "text")
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_physical_plan(repartitioned_mix.blocks())
    ]


def test_applies_named_weights_and_scale(spark):
    mix_plan = mix_sources(
        documents(spark, make_numbered_rows(), SCHEMA),
        named_weights({"hot": 3, None: 1}),
        scale=0.4,
    )
    sampled_counts = dict(mix_plan.usage().groupBy("source").sum("taken").collect())
    word_budget = 0.4 * sum(
        len(split_into_words(text)) for _, text, _ in make_numbered_rows()
    )
    assert +Counter(sampled_counts) == pytest.approx(
        {"hot": 0.75 * word_budget, None: 0.25 * word_budget}, abs=0.51
    )


def test_permute_index_is_a_bijection(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS at"
    )
    permutations = defaultdict(list)
    for size, permuted in (
        indices_df.orderBy("at")
        .select("size", permute_index(F.col("at"), F.col("size"), F.lit(5)))
        .collect()
    ):
        permutations[size].append(permuted)
    assert all(
        sorted(permutation) == list(range(size))
        for size, permutation in permutations.items()
    )
    assert permutations[69] != sorted(permutations[69])


def test_handles_edge_case_rows(spark):
    rows = [
        (n, text, ("web", None, "")[n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", "web"),
        (50, "twice over", "web"),
        (50, "twice over", "web"),
        (51, None, "silent"),
    ]
    mix_plan = jobs.plan_mix(documents(spark, rows, SCHEMA))
    usage = mix_plan.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len(split_into_words(text))) for n, text, _ in rows
    )
    assert_meets_targets(usage)
    assert sum(
        len(split_into_words(block.text)) for block in mix_plan.blocks().collect()
    ) == sum(row.taken for row in usage)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "web")]])
def test_input_without_words_returns_no_blocks(spark, rows):
    mix_plan = jobs.plan_mix(documents(spark, rows, SCHEMA))
    assert [(row.target, row.taken) for row in mix_plan.usage().collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix_plan.blocks().isEmpty()
