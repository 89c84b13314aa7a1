"""Measure vocabulary divergence between the sources of a language and find each source's distinctive terms.

The divergence between two sources is a sum over all terms, but each term's contribution depends only on its
two counts. The joint histogram is therefore sufficient: the number of terms with count ``a`` in one source and
``b`` in the other. Given an indicator matrix with one row per term and one column per (source, count level),
its Gram matrix holds the joint histograms of all pairs, and the distance is evaluated only once per cell.

The product is computed over blocks of terms and tiles of sources, so task size does not grow with either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import parse_expressions
from prepwright.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    runs,
    sum_by_list,
)
from prepwright.llm.batches import Columns, map_groups, map_slices, numbers, iter_slices
from prepwright.llm.frames import sanitise_text
from prepwright.llm.words import SPACE, Words
from prepwright.operators.joins import SideTable
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

TERM_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()

# Relative frequencies are in parts per billion. Additive smoothing keeps them non-zero.
SHARE_SCALE = 10**9
PRIOR_COUNT = 2

# Performance tuning only; these do not affect results.
COUNT_SLICE_BYTES = 2**24
TERMS_PER_BLOCK = 8_192
SOURCES_PER_TILE = 32
COLUMNS_PER_PRODUCT = 1_024

TERM_COUNTS_SCHEMA = "lang string, source string, term string, n bigint, n_docs bigint"
PAIR_VALUES_SCHEMA = "lang string, source string, item string, value bigint"
RANK_EXPR = (
    "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
)


@dataclass(frozen=True)
class SourceProfiles:
    """Term frequencies for each (``lang``, ``source``) over that language's vocabulary.

    A term is a run of letters A-Z (lowercased) and non-ASCII characters. Given N occurrences of V terms, its
    relative frequency is 1 + floor(10^9 (count + 2) / (N + 2 V)). The distance between frequencies p and q is
    the triangular discrimination, floor((p - q)^2 / (p + q)). All arithmetic is exact.

    ``counts`` holds the non-zero counts ``n`` and their totals. The empty term, with a count of 0, is a
    sentinel for the terms missing from a source, so every source has at least one row.
    """

    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 10) -> SourceProfiles:
        """Count the terms that occur in at least ``min_documents`` documents of their language.

        Null texts, languages and sources are treated as empty strings, and duplicate rows count as separate
        documents. A source with no terms is included with a uniform distribution. Empty input yields no
        sources. Texts are never truncated, and all other columns are ignored regardless of their names.
        """
        texts = docs.select(
            *(sanitise_text(name).alias(name) for name in ("lang", "source", "text"))
        )
        partial_counts = map_slices(
            texts, _count_terms, TERM_COUNTS_SCHEMA, COUNT_SLICE_BYTES
        ).repartition("lang", "term")
        totals = partial_counts.groupBy("lang", "term", "source").agg(
            *parse_expressions("sum(n) AS n", "sum(n_docs) AS n_docs")
        )
        lang_sums = (
            f"sum({name}) OVER (PARTITION BY term, lang) AS lang_{name}"
            for name in ("n", "n_docs")
        )
        frequent_terms = totals.selectExpr("*", *lang_sums).filter(
            f"lang_n_docs >= {min_documents} OR term = ''"
        )
        with ScratchScope(docs.sparkSession):
            counts = checkpoint_to_parquet(
                frequent_terms.select("lang", "source", "term", "n", "lang_n")
            )
        lang_aggs = (
            "sum(n) AS lang_total",
            "count(DISTINCT term) - 1 AS n_terms",
            "count_if(term = '') AS n_sources",
        )
        langs = SideTable.of(counts.groupBy("lang").agg(*parse_expressions(*lang_aggs)))
        sources = SideTable.of(
            counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        )
        return cls(
            langs.attach_to(
                sources.attach_to(counts, ["lang", "source"]),
                ["lang"],
                keys_from=counts,
            )
        )

    def pair_divergences(self) -> DataFrame:
        """Return ``(lang, source, item, value, rank)`` with each source's divergence from every other (``item``).

        Rows are ranked by descending divergence, with ties broken by name. A language with no terms has
        divergences of 0.
        """
        n_blocks = f"(n_terms DIV {TERMS_PER_BLOCK} + 1)"
        n_tiles = f"ceil(n_sources / {SOURCES_PER_TILE})"
        blocks = f"IF(term = '', sequence(0L, {n_blocks} - 1), array(pmod(xxhash64(term), {n_blocks})))"
        tiled = self.counts.selectExpr(
            *("lang", "source", "term", "n", "n_terms"),
            f"{_share('n', 'total')} AS share",
            f"pmod(xxhash64(source), {n_tiles}) AS tile",
            f"explode({blocks}) AS block",
            f"explode(sequence(0L, {n_tiles} - 1)) AS partner",
        ).selectExpr(
            "* EXCEPT (partner)",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
        distances = map_groups(
            tiled,
            ["block", "lang", "low_tile", "high_tile"],
            _compute_block_distances,
            PAIR_VALUES_SCHEMA,
        )
        return (
            distances.groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"))
            .selectExpr("*", RANK_EXPR)
        )

    def distinctive_terms(self, top_n: int = 10) -> DataFrame:
        """Return ``(lang, source, item, value, rank)`` for each source's ``top_n`` most overrepresented terms.

        Frequencies are compared with those of the whole language, and ties are broken by the term's UTF-8 bytes.
        A source with no overrepresented terms has no rows.
        """
        freqs = self.counts.selectExpr(
            "*",
            f"{_share('n', 'total')} AS p",
            f"{_share('lang_n', 'lang_total')} AS q",
        )
        distance_expr = "((p - q) * (p - q)) DIV (p + q) AS value"
        overrepresented = freqs.filter("n > 0 AND p > q").selectExpr(
            "lang", "source", "term AS item", distance_expr
        )
        return overrepresented.selectExpr("*", RANK_EXPR).filter(f"rank <= {top_n}")

    def audit(self, top_n: int = 10) -> DataFrame:
        """Return the union of both reports, with a ``part`` column set to "pair" or "term"."""
        pairs, terms = (
            report.selectExpr(
                "lang", "source", f"'{part}' AS part", "item", "value", "rank"
            )
            for part, report in (
                ("pair", self.pair_divergences()),
                ("term", self.distinctive_terms(top_n)),
            )
        )
        return pairs.union(terms)


def joint_tables(
    levels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield joint histograms for all column pairs of ``levels`` (one row per term), in chunks of terms.

    Each result is ``(rows, columns, counts)``. The first two locate an entry of ``levels`` that represents
    each indicator column, and ``counts[i, j]`` is the number of terms with both indicators set.
    """
    pending = [np.argsort(levels.sum(axis=1))]
    while pending:
        terms = pending.pop()
        labels = levels[terms] * levels.shape[1] + np.arange(levels.shape[1])
        _, first_indices, columns = np.unique(
            labels, return_index=True, return_inverse=True
        )
        if len(first_indices) > COLUMNS_PER_PRODUCT and len(terms) > 1:
            pending += np.array_split(terms, 2)
            continue
        # Sums of zeros and ones are exact in float32 up to 2^24, far more than the number of terms in a block.
        indicators = np.zeros((len(terms), len(first_indices)), np.float32)
        np.put_along_axis(indicators, columns.reshape(labels.shape), 1, axis=1)
        rows, source_cols = np.divmod(first_indices, levels.shape[1])
        yield terms[rows], source_cols, (indicators.T @ indicators).astype(np.int64)


def _share(count_col: str, total_col: str) -> str:
    smoothed = f"{SHARE_SCALE} * CAST({count_col} + {PRIOR_COUNT} AS DECIMAL(20))"
    return f"(1 + ({smoothed}) DIV greatest({total_col} + {PRIOR_COUNT} * n_terms, 1))"


def _count_terms(docs: pa.RecordBatch) -> Columns:
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
    group_ids = np.cumsum(
        run_start_mask(numbers(docs["lang"]), numbers(docs["source"]))
    )
    word_batches = (
        Words.of(batch["text"], TERM_BYTE_TABLE).with_end_marks()
        for batch in iter_slices([docs])
    )
    tokens, lengths = zip(
        *((words.spellings(), words.counts) for words in word_batches)
    )
    terms = pa.concat_arrays(tokens).dictionary_encode()
    occurrences = np.sort(
        numbers(terms.indices).astype(np.int64) << 32
        | lengths_to_parent_indices(np.concatenate(lengths))
    )
    starts, counts = runs(
        run_start_mask(occurrences >> 32, group_ids[occurrences & 0xFFFFFFFF])
    )
    term_idx, doc_idx = np.divmod(occurrences[starts], 2**32)
    n_docs = sum_by_list(run_start_mask(occurrences), lengths_to_offsets(counts))
    counts[term_idx == terms.dictionary.index(b"").as_py()] = 0
    return (
        docs["lang"].take(doc_idx),
        docs["source"].take(doc_idx),
        terms.dictionary.take(term_idx),
        counts,
        n_docs,
    )


def _compute_block_distances(rows: pa.RecordBatch) -> Columns:
    """Compute one term block's contribution to the distance for each source pair in this pair of tiles."""
    terms, sources = (rows[name].dictionary_encode() for name in ("term", "source"))
    term_idx, source_idx, n, freq = map(
        numbers, (terms.indices, sources.indices, rows["n"], rows["share"])
    )
    levels, freq_matrix = np.zeros(
        (2, len(terms.dictionary), len(sources.dictionary)), np.int64
    )
    freq_matrix[:, source_idx[n == 0]] = freq[n == 0]
    levels[term_idx, source_idx], freq_matrix[term_idx, source_idx] = n, freq

    distances = np.zeros((levels.shape[1],) * 2, np.int64)
    for term_rows, source_cols, counts in joint_tables(levels):
        freqs, (i, j) = freq_matrix[term_rows, source_cols], np.nonzero(counts)
        np.add.at(
            distances,
            (source_cols[i], source_cols[j]),
            counts[i, j] * _chi_square_distance(freqs[i], freqs[j]),
        )

    # Terms missing from all of these sources appear in no block. To account for them, block 0 adds the
    # zero-count distance for the whole vocabulary, and each block subtracts it for the rows it has processed.
    unseen_freqs = freq_matrix[terms.dictionary.index("").as_py()]
    n_unseen = rows["n_terms"][0].as_py() * (rows["block"][0].as_py() == 0) - len(
        levels
    )
    distances += n_unseen * _chi_square_distance(unseen_freqs[:, None], unseen_freqs)

    tiles = np.zeros(len(distances), np.int64)
    tiles[source_idx] = numbers(rows["tile"])
    sides = (
        np.arange(len(distances))
        if rows["low_tile"][0] == rows["high_tile"][0]
        else tiles
    )
    i, j = np.nonzero(sides[:, None] != sides)
    return (
        pa.repeat(rows["lang"][0], len(i)),
        *map(sources.dictionary.take, (i, j)),
        distances[i, j],
    )


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
