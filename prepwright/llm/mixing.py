"""Source mixing to target weights, using only built-in Spark functions.

Each source's documents are concatenated and split into blocks of a fixed number of words. For each
output shard, the number of slots per source is sampled. Each source's blocks are assigned in a
pseudorandom order that is reshuffled on every pass, and slots are joined to blocks on the block
index. All randomness comes from seeded hashes, so results are reproducible regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepwright.llm.frames import row_key, skew_join, sanitise_text, split_words
from prepwright.operators.joins import SideTable
from prepwright.operators.ordering import with_position
from prepwright.session import get_shuffle_partitions
from prepwright.sources.scratch import checkpoint_to_parquet

PERMUTATION_ROUNDS = 48
DRAWS_PER_CHUNK = 2**16

# Adds a ``weight`` column to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default_weight)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    weight = F.get(
        F.lit([float(value) for value in weights]),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return (
        lambda sources_df: with_position(sources_df, ["source"])
        .withColumn("weight", weight)
        .drop("position")
    )


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``pieces`` maps each slot of each shard to the document word ranges that fill it."""

    docs: DataFrame
    sources: DataFrame
    packed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row; ``taken`` includes repeats."""
        taken_df = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        joined_df = SideTable.of(self.sources).attach_to(
            self.packed.join(taken_df, "row", "left"), ["source"]
        )
        return joined_df.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixed corpus as ``(shard, slot, source, n_words, doc_ids, text)``, words joined by one space."""
        piece = F.struct("shard", "slot", "source", "offset", "first_word", "n_words")
        doc_pieces_df = self.pieces.groupBy("row", "key").agg(
            F.collect_list(piece).alias("pieces")
        )
        texts_df = self.docs.select(row_key(), sanitise_text()).dropDuplicates(["key"])
        words_df = texts_df.join(doc_pieces_df, "key").select(
            "key.doc_id", split_words(F.col("text")).alias("words"), "pieces"
        )
        parts_df = words_df.selectExpr("doc_id", "words", "inline(pieces)").selectExpr(
            "shard",
            "slot",
            "source",
            "n_words",
            "struct(offset, doc_id, array_join(slice(words, int(first_word) + 1, int(n_words)), ' ') AS text) AS part",
        )
        slots_df = parts_df.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            F.sort_array(F.collect_list("part")).alias("parts"),
        )
        return slots_df.selectExpr(
            "* EXCEPT (parts)",
            "parts.doc_id AS doc_ids",
            "array_join(parts.text, ' ') AS text",
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    scale: float = 1.0,
    max_passes: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``scale`` times the word count of ``docs``, allocated across ``source`` values by weight.

    No source is read more than ``max_passes`` times; any shortfall is redistributed to the others by
    weight. Each source contributes exactly its target, rounded to a word, so the last block of a pass and
    the last block sampled may be short. Null is treated as its own source, null and empty texts have size 0
    and are never sampled, and duplicate rows and rows with a null id are treated as ordinary documents.
    """
    sizes_df = checkpoint_to_parquet(
        docs.select(row_key(), F.col("source").cast("string"), _size().alias("size"))
    )
    totals_df = checkpoint_to_parquet(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _with_targets(
        checkpoint_to_parquet(weighting(totals_df)), scale, max_passes
    )
    hashed_df = sizes_df.withColumn("ticket", F.xxhash64(F.lit(seed), "key"))
    offsets_df = _with_running_total(
        hashed_df,
        ["source"],
        _hash_to_unit_interval("ticket"),
        ["ticket", "key"],
        "size",
        "offset",
    )
    packed_df = checkpoint_to_parquet(
        offsets_df.drop("ticket").withColumn("row", F.monotonically_increasing_id())
    )
    slots_df = _assign_slots(sources_df, block_words, shard_blocks, seed)
    return Mix(docs, sources_df, packed_df, _pieces(packed_df, slots_df, block_words))


def permute_index(index: Column, size: Column, *seeds: Column) -> Column:
    """Map ``index`` through a seeded permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sort or lookup table.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = F.transform(
        F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), lambda n: F.xxhash64(*seeds, n)
    )
    return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _size() -> Column:
    return F.size(split_words(sanitise_text())).cast("bigint")


def _hash_to_unit_interval(hash_col: str) -> Column:
    return F.col(hash_col) / 2.0**64 + 0.5


def _with_targets(sources_df: DataFrame, scale: float, max_passes: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    capacity = max_passes * F.col("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.select(
                "source",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def _with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    progress: Column,
    order_cols: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add an exclusive running total of ``value_col`` per group, without sending a whole group to one task.

    ``progress`` rises from 0 to 1 along ``order_cols``, and splits each group into separately windowed buckets.
    """

    def exclusive_sum(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - F.col(column)

    keys = [*group_cols, "stretch"]
    bucketed_df = df.withColumn(
        "stretch", F.floor(progress * get_shuffle_partitions(df.sparkSession))
    )
    totals_df = bucketed_df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    offsets_df = totals_df.select(
        *keys, exclusive_sum("total", group_cols, ["stretch"]).alias("stretch_start")
    )
    joined_df = skew_join(bucketed_df, offsets_df, keys)
    return joined_df.withColumn(
        name, F.col("stretch_start") + exclusive_sum(value_col, keys, order_cols)
    ).drop("stretch", "stretch_start")


def _draw_shard_counts(
    quotas_df: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``(source, ..., shard, n_drawn)``: multinomial counts per shard, conditioned on the source totals.

    Each source gets one index (``ticket``) per draw, and a seeded permutation maps all indices to slots.
    """
    hashed_df = quotas_df.selectExpr(
        "*", "0 AS everything", "xxhash64(source) AS source_hash"
    )
    offsets_df = _with_running_total(
        hashed_df,
        ["everything"],
        _hash_to_unit_interval("source_hash"),
        ["source_hash", "source"],
        "n_draws",
        "first_ticket",
    )
    chunks_df = offsets_df.selectExpr(
        "*", f"explode(sequence(0, n_draws - 1, {DRAWS_PER_CHUNK})) AS chunk"
    )
    draws_df = chunks_df.repartition(
        get_shuffle_partitions(quotas_df.sparkSession), "source", "chunk"
    ).selectExpr(
        "*",
        f"explode(sequence(chunk, least(chunk + {DRAWS_PER_CHUNK}, n_draws) - 1)) AS ticket",
    )
    slot = permute_index(
        F.col("first_ticket") + F.col("ticket"), F.lit(n_slots), F.lit(seed)
    )
    assigned_df = draws_df.withColumn("slot", slot).selectExpr(
        *quotas_df.columns, f"slot DIV {shard_blocks} AS shard"
    )
    return assigned_df.groupBy(*assigned_df.columns).agg(F.count("*").alias("n_drawn"))


def _assign_slots(
    sources_df: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return ``(shard, slot, source, block, block_size)``: each slot's block and the number of words used from it."""
    quotas_df = sources_df.selectExpr(
        "source", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    draw_counts_df = quotas_df.selectExpr(
        "*",
        f"ceil(source_size / {block_words}) AS n_blocks",
        f"quota DIV source_size * n_blocks + ceil(quota % source_size / {block_words}) AS n_draws",
    )
    n_slots = draw_counts_df.agg(F.sum("n_draws")).first()[0] or 1
    shard_counts_df = checkpoint_to_parquet(
        _draw_shard_counts(draw_counts_df, n_slots, shard_blocks, seed)
    )
    progress = F.col("shard") * shard_blocks / n_slots
    offsets_df = _with_running_total(
        shard_counts_df, ["source"], progress, ["shard"], "n_drawn", "first_draw"
    )
    draws_df = offsets_df.selectExpr(
        "*", "explode(sequence(first_draw, first_draw + n_drawn - 1)) AS draw"
    ).selectExpr(
        "*",
        "draw DIV n_blocks AS pass",
        "draw % n_blocks AS turn",
        f"source_size DIV {block_words} AS n_full",
    )
    # A source's only partial block comes last in every pass, so an incomplete pass has a known word count.
    position, n_full = F.col("turn"), F.col("n_full")
    block = F.when(
        position < n_full,
        permute_index(position, n_full, F.lit(seed), F.col("source"), F.col("pass")),
    ).otherwise(position)
    return draws_df.withColumn("block", block).selectExpr(
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64({seed}, source, draw), source, draw) - 1 AS slot",
        "source",
        "block",
        f"least({block_words}, least(source_size, quota - pass * source_size) - turn * {block_words}) AS block_size",
    )


def _pieces(packed_df: DataFrame, slots_df: DataFrame, block_words: int) -> DataFrame:
    blocks_expr = f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})) AS block"
    joined_df = skew_join(
        packed_df.filter("size > 0").selectExpr("*", blocks_expr),
        slots_df,
        ["source", "block"],
    )
    return joined_df.selectExpr(
        *("shard", "slot", "source", "row", "key", "offset"),
        f"greatest(block * {block_words} - offset, 0) AS first_word",
        f"least(block * {block_words} + block_size - offset, size) - first_word AS n_words",
    ).filter("n_words > 0")
