"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepwright.llm.words import WORD_PATTERN
from prepwright.operators.joins import SideTable

FILTER_WORDS = 2**17


def sanitise_text(name: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Identical rows share a key."""
    return F.struct(doc_id(), F.xxhash64(sanitise_text()).alias("text_hash")).alias(
        "key"
    )


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup_df``, which has one row per key.

    The join is null-safe. This also forces Spark to reshuffle ``lookup_df`` even if it was just grouped by the
    join key, which AQE's skew join optimisation requires in order to split a hot key across tasks.
    """
    key_aliases = {name: f"other_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the distinct ``excluded_keys``, preserving all columns."""
    exclusions = SideTable.of(
        excluded_keys.toDF("key").withColumn("is_unwanted", F.lit(True))
    )
    flagged = exclusions.attach_to(
        docs.select(F.struct("*").alias("row"), key.alias("key")),
        ["key"],
        match_nulls=False,
    )
    return flagged.filter("is_unwanted IS NULL").select("row.*")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    The Bloom filter has a fixed size, so the false positive rate grows with the number of keys.
    """
    word_expr = f"pmod(xxhash64({key}) >> 6, {FILTER_WORDS}) AS filter_word"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bloom_filter = SideTable.of(
        keys_df.groupBy(F.expr(word_expr)).agg(
            F.expr(f"bit_or({bit_mask}) AS filter_bits")
        )
    )
    joined = bloom_filter.attach_to(
        df.selectExpr("*", word_expr), ["filter_word"], match_nulls=False
    )
    might_contain = F.expr(f"(coalesce(filter_bits, 0) & {bit_mask}) != 0")
    return joined.filter(might_contain).select(df.columns), joined.filter(
        ~might_contain
    ).select(df.columns)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the largest ``n``, without merging each partition's top rows in one task.

    The cutoff comes from a histogram of the counts, so rows in the same bucket are kept or dropped together.
    """
    bucket_expr = F.floor(8 * F.log2("n"))
    n_rows = 0
    cutoff = -1
    for bucket, bucket_size in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        n_rows += bucket_size
        if n_rows > limit:
            cutoff = bucket
            break
    return counts.filter(bucket_expr > cutoff)


def replicate_to_tiles(members: DataFrame, hash_col: str) -> DataFrame:
    """Replicate the rows of arbitrarily large groups across tiles of bounded size.

    Within a group, ``hash_col`` splits the primary rows (``is_host``) into ``host_parts`` partitions and the
    secondary rows into ``guest_parts`` partitions. A tile is a pair of partitions ``(left_part, right_part)``.
    Every primary row shares a tile with every other row in its group; secondary rows from different
    partitions never do. Adds those two columns and the row's own ``part``.
    """
    part_expr = f"IF(is_host, pmod({hash_col}, host_parts), host_parts + pmod({hash_col}, guest_parts)) AS part"
    partner_expr = (
        "explode(sequence(0, host_parts + IF(is_host, guest_parts, 0) - 1)) AS partner"
    )
    replicated = members.filter("host_parts > 0").selectExpr(
        "*", part_expr, partner_expr
    )
    tile_exprs = (
        "least(part, partner) AS left_part",
        "greatest(part, partner) AS right_part",
    )
    return replicated.selectExpr("* EXCEPT (partner)", *tile_exprs)
