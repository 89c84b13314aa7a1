"""Extract and rank collocations, such as names, idioms and fixed expressions.

Each frequent phrase is scored by its minimum Dice coefficient over all two-way splits, which compares
how often the two parts occur together with how often each occurs overall. Counts come from
``frequent_phrases``, which includes every subphrase, since a subphrase is at least as frequent as its phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import parse_expressions
from prepwright.llm.frames import skew_join
from prepwright.llm.frequent_phrases import frequent_phrases
from prepwright.operators.ordering import top_n_per_group

SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top_n: int | None = 2000,
) -> DataFrame:
    """Return the ``top_n`` collocations of 2 to ``max_words`` words for each ``lang``.

    The output columns are ``(lang, rank, phrase, a, l, r, n, score)``. ``a`` is the phrase count (at least
    ``min_count``) and ``n`` is the language's total word count. ``l`` and ``r`` are the counts of the left
    and right parts at the split with the lowest ``score``, floor(2,000,000 a / (l + r)); the first split
    is used on a tie. A phrase is excluded if a longer frequent phrase containing it accounts for at least
    ``covered_percent`` percent of its occurrences. Ranking ties are broken by ``a``, then by the phrase's
    UTF-8 bytes. With ``top_n=None``, all collocations are returned without a rank.

    As in ``frequent_phrases``, long texts are not truncated, null and empty texts contribute nothing, and
    duplicate rows are each counted. Only the ``text`` and ``lang`` columns are read. Empty input and
    languages without frequent phrases produce no rows.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    phrases = frequent_phrases(docs, min_count, max_words)
    candidates = phrases.selectExpr(
        "lang", "phrase", "n AS a", "split(phrase, ' ') AS words"
    ).filter("size(words) > 1")
    scored = _score_weakest_split(
        _drop_subsumed_phrases(candidates, max_words, covered_percent), phrases
    )
    if top_n is not None:
        scored = top_n_per_group(
            scored, ["lang"], "score DESC, a DESC, phrase", top_n, "rank"
        )
    word_totals = phrases.filter("phrase = ''").select("lang", "n")
    rank_exprs = () if top_n is None else ["bigint(rank) AS rank"]
    return skew_join(scored, word_totals, ["lang"]).selectExpr(
        "lang", *rank_exprs, "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(count: str) -> str:
    """Return SQL that casts a count to decimal, so that products can exceed 64 bits without overflow."""
    return f"CAST({count} AS DECIMAL(20))"


def _drop_subsumed_phrases(
    candidates: DataFrame, max_words: int, covered_percent: int
) -> DataFrame:
    spans = [
        f"({start}, {size})"
        for size in range(2, max_words + 1)
        for start in range(1, max_words - size + 2)
    ]
    subphrases = candidates.selectExpr(
        "lang", "a", "words", f"inline(array({', '.join(spans)})) AS (first, size)"
    )
    subphrases = subphrases.filter(
        "size < size(words) AND first + size - 1 <= size(words)"
    )
    by_subphrase = subphrases.groupBy(
        "lang", F.expr("array_join(slice(words, first, size), ' ') AS phrase")
    )
    joined_df = candidates.join(
        by_subphrase.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    return joined_df.filter(
        f"longer IS NULL OR 100 * {_to_decimal('longer')} < {covered_percent} * {_to_decimal('a')}"
    )


def _score_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "lang",
        "phrase AS whole",
        "a",
        "words",
        "explode(sequence(1, size(words) - 1)) AS k",
    )
    parts_expr = "array(array_join(slice(words, 1, k), ' '), array_join(slice(words, k + 1, size(words)), ' '))"
    parts = splits.selectExpr(
        "* EXCEPT (words)", f"posexplode({parts_expr}) AS (side, phrase)"
    )
    part_counts = skew_join(parts, phrases, ["lang", "phrase"]).repartition(
        "lang", "whole"
    )
    count_exprs = parse_expressions(
        "max(IF(side = 0, n, 0)) AS l", "max(IF(side = 1, n, 0)) AS r"
    )
    score = f"({2 * SCORE_SCALE} * {_to_decimal('a')}) DIV ({_to_decimal('l')} + r)"
    split_counts = part_counts.groupBy("lang", "whole", "a", "k").agg(*count_exprs)
    weakest_splits = split_counts.groupBy("lang", "whole", "a").agg(
        F.expr(f"min(struct({score} AS score, k, l, r)) AS cut")
    )
    return weakest_splits.selectExpr(
        "lang", "whole AS phrase", "a", "cut.l", "cut.r", "cut.score"
    )
