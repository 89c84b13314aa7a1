"""Grouping near duplicates by an exact Jaccard join of their word n-grams.

All shingles are put in one global order, rare ones first. Two similar sets must then share one of
their first few elements (Chaudhuri, Ganti and Kaushik, 2006). Each such element names a leader, the
first document that has it, and all sets with a leader in common form a block. Near copies share many
elements but few leaders, so each travels to only a few blocks. Tasks join their blocks in a prefix tree.
Before any text is sent there, sketches of a bit or two per shingle rule out the sets that cannot match.

A block too large for one task is first joined in random parts, which connects a large group of near
copies in linear time. Only the members left outside its main group are then compared with all others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    mix,
    ranges,
    runs,
    sum_by_list,
)
from prepwright.llm.batches import Columns, map_groups, map_slices, numbers, iter_slices
from prepwright.llm.components import connected_components, with_component
from prepwright.llm.frames import (
    replicate_to_tiles,
    doc_id,
    most_frequent,
    skew_join,
    sanitise_text,
    without,
)
from prepwright.llm.parity import may_have_match, parity_sketches
from prepwright.llm.set_trie import SetTrie
from prepwright.llm.words import ASCII_LOWER_CASE_TABLE, Words, sorted_sets
from prepwright.operators.joins import SideTable
from prepwright.session import get_shuffle_partitions
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

# These tune shingle ordering and task sizes; they never affect results.
COUNT_SLICE_BYTES = 2**23
MAX_FREQUENT_SHINGLES = 2**19
FREQUENCY_TABLE_BITS = 23
FREQUENCY_CLASS_BITS = 5
SHINGLES_PER_PART = 2**18
SETS_PER_PART = 128
SETS_PER_TILE_SIDE = 4096

PROFILES_SCHEMA = "doc_id bigint, n_shingles bigint, sum_1 bigint, sum_2 bigint, sketch binary, prefix array<bigint>"


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Group near duplicates into connected components, returning ``(doc_id, n_shingles, component_id)`` per row.

    Each document is a set of distinct ``width``-word shingles, with A-Z lowercased; a shorter text is
    a single shingle. Two documents are connected if their Jaccard similarity is at least ``threshold``,
    and ``component_id`` is the smallest id in the component. Null and empty texts match nothing.
    Rows with the same id share a component, and rows with a null id get a null ``component_id``.
    Shingles are compared by hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must lie in (0, 1], not {threshold}")
    texts = docs.select(doc_id(), sanitise_text())
    with ScratchScope(docs.sparkSession) as scratch:
        frequency_classes = _build_frequency_table(texts, width, scratch)
        shingler = _OrderedShingler(
            width, Fraction(threshold).limit_denominator(10**6), frequency_classes
        )
        profiles = scratch.table(map_slices(texts, shingler.profiles, PROFILES_SCHEMA))
        duplicate_edges, distinct_profiles = _deduplicate_sets(profiles, scratch)
        members = scratch.table(
            _assign_blocks(distinct_profiles, shingler.threshold, scratch)
        )
        block_loads = scratch.table(
            members.groupBy("block").agg(F.expr(f"sum({_load(SETS_PER_PART)}) AS load"))
        )
        similarity_join = partial(
            shingler.join,
            sketches=profiles.select("doc_id", "n_shingles", "sketch"),
            texts=texts,
        )

        total_load, max_load = (
            block_loads.agg(F.sum("load"), F.max("load")).fillna(0).first()
        )
        edges = similarity_join(
            _split_large_blocks(members.join(block_loads, "block")), 2 * total_load
        )
        components = connected_components(edges.union(duplicate_edges))
        if max_load > 1:
            large_block_members = members.join(
                block_loads.filter("load > 1"), "block", "left_semi"
            )
            tiled = scratch.table(
                _tile_remaining_pairs(
                    scratch.table(
                        with_component(large_block_members, "doc_id", components)
                    )
                )
            )
            if tiled_load := tiled.selectExpr(
                f"sum({_load(SETS_PER_TILE_SIDE)})"
            ).first()[0]:
                extra_edges = scratch.table(similarity_join(tiled, tiled_load))
                components = (
                    components
                    if extra_edges.isEmpty()
                    else connected_components(components.union(extra_edges))
                )
        return with_component(
            checkpoint_to_parquet(profiles.select("doc_id", "n_shingles")),
            "doc_id",
            components,
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per group. All rows with a null id are kept."""
    id_counts = (
        groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    duplicates = checkpoint_to_parquet(
        id_counts.filter("doc_id != component_id OR count > 1")
    )
    unique_docs = without(docs, doc_id(), duplicates.select("doc_id"))
    repeated_root_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    repeated_rows = SideTable.of(repeated_root_ids).attach_to(
        docs.select(F.struct("*").alias("row"), doc_id()), ["doc_id"], "inner"
    )
    return unique_docs.union(
        repeated_rows.groupBy("doc_id")
        .agg(F.expr("min_by(row, to_json(row)) AS row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _OrderedShingler:
    """Builds shingle sets sorted in the global order: by frequency class, then by hash."""

    width: int
    threshold: Fraction
    frequency_classes: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = Words.of(texts, ASCII_LOWER_CASE_TABLE).shingles(self.width)
        classes = self.frequency_classes[_frequency_table_indices(hashes)].astype(
            np.uint64
        )
        return sorted_sets(
            classes << (64 - FREQUENCY_CLASS_BITS) | hashes >> FREQUENCY_CLASS_BITS,
            offsets,
        )

    def profiles(self, docs: pa.RecordBatch) -> Columns:
        """Return each set's size, two identifying checksums, sketch, and the prefix any similar set must overlap."""
        elements, offsets = self.of(docs["text"])
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes
            + (-sizes * self.threshold.numerator // self.threshold.denominator)
            + 1,
            sizes,
        )
        checksums = (
            sum_by_list(mix(values), offsets).view(np.int64)
            for values in (elements, ~elements)
        )
        prefixes = to_list_array(
            elements[ranges(offsets[:-1], prefix_lengths)].view(np.int64),
            lengths_to_offsets(prefix_lengths),
        )
        return (
            docs["doc_id"],
            sizes,
            *checksums,
            parity_sketches(elements, offsets),
            prefixes,
        )

    def join(
        self, assignments: DataFrame, load: float, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return edges between similar documents in each ``place`` partition. Small partitions share a trie."""
        n_trees = max(int(load) + 1, get_shuffle_partitions(assignments.sparkSession))
        partitioned_sketches = _partition_by_tree(
            sketches.join(
                _group_by_document(
                    assignments.withColumn("tree", F.pmod("place", n_trees))
                ),
                "doc_id",
            )
        )
        candidates = map_groups(
            partitioned_sketches,
            ["tree"],
            self._hopeful,
            "tree bigint, doc_id bigint, component_id bigint",
        )
        candidate_texts = SideTable.of(_group_by_document(candidates)).attach_to(
            texts, ["doc_id"], "inner", match_nulls=False
        )
        return map_groups(
            _partition_by_tree(candidate_texts),
            ["tree"],
            self._links,
            "node bigint, root bigint",
        )

    def _hopeful(self, docs: pa.RecordBatch) -> Columns:
        sizes = numbers(docs["n_shingles"])
        labels = numbers(docs["component_id"])
        candidates = docs.filter(
            may_have_match(docs["sketch"], sizes, labels, self.threshold)
        )
        return candidates["tree"], candidates["doc_id"], candidates["component_id"]

    def _links(self, docs: pa.RecordBatch) -> Columns:
        labels = numbers(docs["component_id"])
        merged_labels = SetTrie(*self.of(docs["text"]), self.threshold).merge_similar(
            labels
        )
        return labels[merged_labels != labels], merged_labels[merged_labels != labels]


def _group_by_document(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("doc_id").agg(
        F.collect_set("tree").alias("trees"), F.expr("min(component_id) component_id")
    )


def _partition_by_tree(docs: DataFrame) -> DataFrame:
    return (
        docs.selectExpr("explode(trees) AS tree", "* EXCEPT (trees)")
        .repartition("tree")
        .distinct()
    )


def _frequency_table_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (2**FREQUENCY_TABLE_BITS - 1)


def _build_frequency_table(
    texts: DataFrame, width: int, scratch: ScratchScope
) -> np.ndarray:
    """Build a fixed-size lookup table of log-scaled repeat counts for the most frequent shingles.

    Any shingle order yields the same edges, so it is enough to count repeats within each slice of the corpus.
    """
    repeat_counts = map_slices(
        texts,
        partial(_count_repeated_shingles, width=width),
        "shingle bigint, n bigint",
        COUNT_SLICE_BYTES,
    )
    totals = scratch.table(repeat_counts.groupBy("shingle").agg(F.sum("n").alias("n")))
    frequent = most_frequent(totals, MAX_FREQUENT_SHINGLES).toArrow()
    classes = np.minimum(
        1 + np.log2(numbers(frequent["n"])), 2**FREQUENCY_CLASS_BITS - 1
    ).astype(np.uint8)
    table = np.zeros(2**FREQUENCY_TABLE_BITS, np.uint8)
    np.maximum.at(
        table, _frequency_table_indices(numbers(frequent["shingle"])), classes
    )
    return table


def _count_repeated_shingles(docs: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = [
        sorted_sets(*Words.of(batch["text"], ASCII_LOWER_CASE_TABLE).shingles(width))[0]
        for batch in iter_slices([docs])
    ]
    shingles = np.sort(np.concatenate(shingle_sets)).view(np.int64)
    repeats = shingles[~run_start_mask(shingles)]
    starts, counts = runs(run_start_mask(repeats))
    return repeats[starts], counts


def _deduplicate_sets(
    profiles: DataFrame, scratch: ScratchScope
) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the smallest id with the same set, and the deduplicated profiles."""
    valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    checksum_cols = ["sum_1", "sum_2"]
    canonical_ids = valid_profiles.groupBy(*checksum_cols).agg(
        F.min("doc_id").alias("first")
    )
    duplicates = scratch.table(
        skew_join(
            valid_profiles.select("doc_id", *checksum_cols),
            canonical_ids,
            checksum_cols,
        ).filter("doc_id != first")
    )
    distinct_profiles = valid_profiles.join(
        duplicates.hint("merge"), ["doc_id", *checksum_cols], "left_anti"
    )
    return duplicates.select("doc_id", "first"), distinct_profiles


def _assign_blocks(
    profiles: DataFrame, threshold: Fraction, scratch: ScratchScope
) -> DataFrame:
    """Return ``(block, doc_id, n_shingles)`` assignments such that any two similar sets share a block.

    Their first common element falls in an even shorter prefix of the smaller set, the indexing prefix
    (Xiao et al., 2008), so an element that is in no set's indexing prefix does not form a block.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = profiles.selectExpr(
        "doc_id", "n_shingles", "posexplode(prefix) AS (place, element)"
    )
    in_index_prefix = f"(n_shingles - place) * {denominator + numerator} >= n_shingles * {2 * numerator}"
    blocking_key = F.expr(f"min(IF({in_index_prefix}, doc_id, NULL)) AS block")
    element_stats = postings.groupBy("element").agg(
        blocking_key, F.count("*").alias("n")
    )
    element_blocks = scratch.table(
        element_stats.filter("n > 1 AND block IS NOT NULL").drop("n")
    )
    return (
        postings.join(element_blocks.hint("merge"), "element")
        .select("block", "doc_id", "n_shingles")
        .distinct()
    )


def _load(sets_per_task: int) -> str:
    """Return a SQL expression for the fraction of a task's capacity that one set uses."""
    return (
        f"least(greatest(n_shingles / {SHINGLES_PER_PART}, 1 / {sets_per_task}), 0.25D)"
    )


def _split_large_blocks(members: DataFrame) -> DataFrame:
    """Assign one ``place`` per small block. Hash-partition large blocks with two salts so the partitions overlap."""
    salted = members.selectExpr(
        "*", "explode(IF(load > 1, array(0, 1), array(0))) AS deal"
    )
    partition_expr = "xxhash64(block, deal, pmod(xxhash64(doc_id, block, deal), ceil(load))) AS place"
    return salted.selectExpr("doc_id", "doc_id AS component_id", partition_expr)


def _tile_remaining_pairs(members: DataFrame) -> DataFrame:
    """Assign tiles so each member outside its block's largest component is compared with every other member.

    If there would be fewer tiles than tasks, use smaller tiles, down to ``SETS_PER_PART`` sets per side.
    """
    load_expr = f"sum({_load(SETS_PER_TILE_SIDE)}) AS load"
    block_loads = checkpoint_to_parquet(
        members.groupBy("block", "component_id")
        .agg(F.expr(load_expr))
        .groupBy("block")
        .agg(
            F.expr(
                "max_by(component_id, struct(round(load, 6), component_id)) AS main"
            ),
            F.expr("IF(count(*) > 1, sum(load) - max(load), 0) AS host_load"),
            F.expr("max(load) AS guest_load"),
        )
        .filter("host_load > 0")
    )
    total_load = block_loads.selectExpr(
        "coalesce(sum(host_load + guest_load), 1)"
    ).first()[0]
    target_splits = math.sqrt(get_shuffle_partitions(members.sparkSession))
    split_factor = min(
        max(target_splits / total_load, 1), SETS_PER_TILE_SIDE / SETS_PER_PART
    )
    split_counts = (
        F.ceil(F.col(f"{side}_load") * split_factor).alias(f"{side}_parts")
        for side in ("host", "guest")
    )
    tile_grids = block_loads.select("block", "main", *split_counts)
    members_with_side = skew_join(members, tile_grids, ["block"]).selectExpr(
        "*", "component_id != main AS is_host"
    )
    partition_expr = "xxhash64(block, left_part, right_part) AS place"
    return replicate_to_tiles(members_with_side, "xxhash64(doc_id)").selectExpr(
        "doc_id", "n_shingles", "component_id", partition_expr
    )
