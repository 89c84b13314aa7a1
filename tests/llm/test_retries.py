"""Tests that corpus operators return the same results when tasks fail midway and are retried."""

import pytest

from prepwright.llm.collocations import mine_collocations
from prepwright.llm.divergence import SourceProfiles
from prepwright.llm.jaccard_join import near_duplicate_groups
from prepwright.llm.jobs import plan_mix, read_table
from prepwright.llm.language_model import LanguageModel
from prepwright.llm.packing import pack_documents, explode_pieces
from prepwright.llm.substring_dedup import find_repeated_spans, remove_spans
from tests.comparing import assert_same_table
from tests.llm.corpora import tokenizer_path
from tests.test_retries import inject_task_failures

OPERATORS = {
    "mix": lambda docs: plan_mix(docs).usage(),
    "substrings": lambda docs: remove_spans(docs, find_repeated_spans(docs)),
    "near duplicates": near_duplicate_groups,
    "language model": lambda docs: LanguageModel.fit(docs).score(docs),
    "collocations": lambda docs: mine_collocations(docs, min_count=5),
    "divergence": lambda docs: SourceProfiles.of(docs).audit(),
    "packing": lambda docs: explode_pieces(
        pack_documents(docs, tokenizer_path(), end_id=2, group_bytes=100_000)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, sample, name):
    docs = read_table(spark, sample, "documents").repartition(2, "doc_id")
    assert_same_table(
        OPERATORS[name](inject_task_failures(docs)), OPERATORS[name](docs)
    )
