"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepwright.sources.scratch import create_local_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ñé ßü".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """key row n size score label ticket anchor start end part block offset weight position component_id
n_shingles n_tokens spans cut group node root count is_unwanted metadata host tree other_key""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no break and wide spaces\x1cstay inside words",
    "nul\x00inside nul\x00 \x00",
    "日本語のテキスト 🙂🙂 é İSTANBUL",
    "x" * 70_000,
    "again " * 3_000,
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingle_set(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 5))))
        for _ in range(n_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**6)}"
    return edited_words


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that collide with the operators' internal names."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Compute connected components with a naive union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
