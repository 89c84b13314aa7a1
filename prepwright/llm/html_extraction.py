"""Main text extraction from web pages using per-host template detection.

The first scan reduces each page to its DOM shape and text hashes. A host's distinct shapes are merged
in batches, and the batch wrappers are merged recursively into one. Spark then counts the articles that
have each text in each wrapper slot. This separates template from content across the whole host without
loading a whole host into one task. The second scan joins the compressed page trees to their block labels.
"""

from __future__ import annotations

import json
import zlib
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepwright.functions.sql_text import parse_expressions
from prepwright.llm.batches import Columns, map_groups, map_slices
from prepwright.llm.frames import skew_join, sanitise_text
from prepwright.llm.html_tree import parse
from prepwright.llm.wrappers import (
    CONSTANT_SHARE,
    NAMES_PER_HOST,
    MIN_TEMPLATE_PAGES,
    Page,
    Shape,
    induce_wrapper,
    extract_main_texts,
    names_in,
    with_only_names,
)
from prepwright.sources.scratch import ScratchScope, checkpoint_to_parquet

BYTES_PER_BATCH = 16 * 2**20
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
OUTLINES_SCHEMA = """host string, tree_id bigint, shape string, names array<string>, headline bigint, body bigint,
    in_article boolean, blocks array<struct<place int, text_hash bigint, n_chars int, paragraph_path string>>"""
MERGED_WRAPPERS_SCHEMA = (
    "host string, shape_id bigint, slots array<int>, wrapper_id bigint, wrapper string"
)


def extract_main_text(pages: DataFrame, pages_per_lot: int = 48) -> DataFrame:
    """Extract the article from each ``(page_id, url, html)`` row as ``(page_id, url, text)``, one line per block.

    Removes the host's template along with scripts, styles, forms, hidden elements, link lists, and
    elements named as menus, footers, sidebars, notices, adverts or comments. A host's only page, or a
    page with a null or hostless ``url``, is classified from its own markup alone. Null or empty HTML
    yields empty text, and malformed HTML is parsed as a browser would. Duplicate pages each get the
    same text and do not count as evidence of a template. Each task aligns about ``pages_per_lot``
    distinct shapes at a time.
    """
    normalised_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.lower(F.regexp_extract(sanitise_text("url"), HOST_PATTERN, 1)).alias("host"),
        sanitise_text("html"),
    )
    with ScratchScope(pages.sparkSession) as scratch:
        pages_with_host = normalised_pages.filter("host != ''").select("host", "text")
        outlines = scratch.table(
            map_slices(
                pages_with_host, _extract_outlines, OUTLINES_SCHEMA
            ).dropDuplicates(["tree_id"])
        )
        outlines = outlines.withColumn("shape_id", F.xxhash64("host", "shape"))
        slots = _assign_host_slots(
            _with_frequent_names(outlines, scratch), pages_per_lot, scratch
        )
        labels = checkpoint_to_parquet(
            _classify_slots(scratch.table(_placed_blocks(outlines, slots)), scratch)
        )
    trees = map_slices(
        normalised_pages,
        _compress_trees,
        "page_id bigint, url string, tree_id bigint, text binary",
    )
    # Force a sort-merge join: Spark would broadcast the labels based on file size, but they are far larger in memory.
    labelled_trees = skew_join(trees, labels.hint("merge"), ["tree_id"], "left")
    return map_slices(
        labelled_trees, _extract_articles, "page_id bigint, url string, text string"
    )


def _with_frequent_names(outlines: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Return distinct shapes with only their host's frequent ``names``, so wrappers do not grow with host size."""
    shapes = scratch.table(
        outlines.groupBy("host", "shape_id", "shape", "names").count()
    )
    shape_names = shapes.selectExpr(
        "host", "shape_id", "count", "explode(names) AS name"
    )
    recurring_names = (
        shape_names.groupBy("host", "name")
        .agg(F.sum("count").alias("n"))
        .filter("n > 1")
    )
    ranked_names = recurring_names.selectExpr(
        "host",
        "name",
        "row_number() OVER (PARTITION BY host ORDER BY n DESC, name) AS rank",
    )
    frequent_names = skew_join(
        shape_names, ranked_names.filter(f"rank <= {NAMES_PER_HOST}"), ["host", "name"]
    )
    names_by_shape = frequent_names.groupBy("shape_id").agg(
        F.collect_list("name").alias("names")
    )
    return scratch.table(
        shapes.drop("names", "count").join(names_by_shape, "shape_id", "left")
    )


def _assign_host_slots(
    shapes: DataFrame, batch_size: int, scratch: ScratchScope
) -> DataFrame:
    """Return ``(shape_id, slots)``, mapping each shape's nodes to slots in the host's merged wrapper."""
    n_batches_expr = f"greatest(count(*) / {batch_size}, sum(octet_length(shape)) / {BYTES_PER_BATCH})"
    batch_counts = shapes.groupBy("host").agg(
        F.expr(f"ceil(least({n_batches_expr}, count(*) / 2)) AS n_lots")
    )
    batched_shapes = skew_join(shapes, batch_counts, ["host"]).selectExpr(
        "*", "pmod(shape_id, n_lots) AS lot"
    )
    merged = scratch.table(
        map_groups(
            batched_shapes, ["host", "lot"], _merge_shape_batch, MERGED_WRAPPERS_SCHEMA
        )
    )
    partial_wrappers = merged.filter("wrapper IS NOT NULL").selectExpr(
        "host", "wrapper_id AS shape_id", "wrapper AS shape"
    )
    if partial_wrappers.isEmpty():
        return merged.select("shape_id", "slots")
    parent_slots = _assign_host_slots(
        partial_wrappers.distinct(), batch_size, scratch
    ).toDF("wrapper_id", "above")
    slots_expr = (
        "IF(above IS NULL, slots, transform(slots, slot -> above[slot])) AS slots"
    )
    return skew_join(merged, parent_slots, ["wrapper_id"], "left").selectExpr(
        "shape_id", slots_expr
    )


def _placed_blocks(outlines: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per block of each distinct page, with its slot and article key (as in ``extract_main_texts``)."""
    headline_counts = outlines.groupBy("host", "headline").agg(F.count("*").alias("n"))
    site_names = headline_counts.groupBy("host").agg(
        F.expr("IF(2 * max(n) > sum(n), max_by(headline, n), NULL) AS name")
    )
    has_article_headline = (
        "headline IS NOT NULL AND (in_article OR headline IS DISTINCT FROM name)"
    )
    article_expr = (
        f"IF({has_article_headline}, headline, xxhash64(blocks.text_hash)) AS article"
    )
    articles = skew_join(outlines, site_names, ["host"]).selectExpr("*", article_expr)
    bodies = articles.groupBy("host", "body").agg(
        F.min("article").alias("first"), F.max("article").alias("last")
    )
    duplicate_bodies = bodies.filter("body IS NOT NULL AND first < last")
    articles_with_slots = skew_join(
        skew_join(articles, duplicate_bodies, ["host", "body"], "left"),
        slots,
        ["shape_id"],
    )
    block_slots_expr = "transform(blocks, block -> struct(block, xxhash64(host, slots[block.place]) AS slot))"
    blocks = articles_with_slots.selectExpr(
        "host",
        "tree_id",
        "coalesce(first, article) AS article",
        f"{block_slots_expr} AS blocks",
    )
    exploded_blocks = blocks.selectExpr(
        "* EXCEPT (blocks)", "posexplode(blocks) AS (number, it)"
    )
    scope_expr = "IF(it.block.paragraph_path = '', it.slot, xxhash64(host, it.block.paragraph_path))"
    text_id_expr = f"xxhash64({scope_expr}, it.block.text_hash) AS text_id"
    return exploded_blocks.selectExpr(
        "tree_id", "article", "number", "it.slot", "it.block.n_chars", text_id_expr
    )


def _classify_slots(blocks: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Return ``(tree_id, verdicts)`` by applying the ``wrappers.infer_slot_template`` rule to all of a host's articles."""
    text_counts = scratch.table(
        blocks.groupBy("slot", "text_id", "n_chars").agg(
            F.count_distinct("article").alias("n")
        )
    )
    histogram = text_counts.groupBy("slot", "n").agg(
        *parse_expressions("sum(n) AS votes", "sum(n * n_chars) AS chars")
    )
    slot_stats = histogram.groupBy("slot").agg(
        F.min("n").alias("rarest"),
        F.expr(
            f"sum(IF(n > {MIN_TEMPLATE_PAGES}, votes, 0)) >= {CONSTANT_SHARE}D * sum(votes) AS takes_turns"
        ),
        F.collect_list(F.struct("n", "chars")).alias("counts"),
    )
    page_counts = blocks.groupBy("slot").agg(
        F.count_distinct("article").alias("n_pages")
    )
    constant_threshold_expr = f"greatest(IF(rarest = n_pages, 2, {MIN_TEMPLATE_PAGES}), {CONSTANT_SHARE}D * n_pages)"
    thresholds = slot_stats.join(page_counts, "slot").selectExpr(
        "*",
        f"IF(takes_turns, {MIN_TEMPLATE_PAGES}, {constant_threshold_expr}) AS usual",
    )
    content_chars_expr = (
        "aggregate(counts, 0L, (total, it) -> total + IF(it.n < usual, it.chars, 0))"
    )
    slots = scratch.table(
        thresholds.selectExpr(
            "slot", "usual", f"{content_chars_expr} / n_pages AS content_per_page"
        )
    )
    template_texts = skew_join(text_counts.filter("n > 1"), slots, ["slot"]).filter(
        "n >= usual"
    )
    template_flags = template_texts.selectExpr(
        "text_id", "true AS is_template"
    ).distinct()
    labelled_blocks = skew_join(
        skew_join(blocks, slots, ["slot"]), template_flags, ["text_id"], "left"
    )
    label_expr = (
        "struct(number, slot, is_template IS NOT NULL AS is_template, content_per_page)"
    )
    return labelled_blocks.groupBy("tree_id").agg(
        F.expr(f"sort_array(collect_list({label_expr})) AS verdicts")
    )


def _hash(*parts: str) -> int:
    return int.from_bytes(
        blake2b("\n".join(parts).encode(), digest_size=8).digest(), signed=True
    )


def _to_json(tree: list | tuple) -> str:
    return json.dumps(tree, ensure_ascii=False)


def _to_shape(parts: list) -> Shape:
    return tuple(_to_shape(part) if isinstance(part, list) else part for part in parts)


def _extract_outlines(pages: pa.RecordBatch) -> Columns:
    rows = []
    for host, source in zip(pages["host"].to_pylist(), pages["text"].to_pylist()):
        tree = parse(source)
        page = Page(tree)
        headline_hash = _hash(_to_json(page.headlines)) if page.headlines else None
        blocks = [
            (block.place, _hash(block.text), block.n_chars, block.paragraph_path)
            for block in page.blocks
        ]
        outline = (
            _to_json(page.shape),
            sorted(names_in(page.shape)),
            headline_hash,
            page.body and _hash(page.body),
        )
        rows.append(
            (host, _hash(host, _to_json(tree)), *outline, page.heads_article, blocks)
        )
    return list(zip(*rows))


def _merge_shape_batch(lot: pa.RecordBatch) -> Columns:
    """Merge a batch of shapes into one wrapper and return each shape's slots.

    If the host has multiple batches, the first row also holds the wrapper for the next merge round.
    """
    shapes = [_to_shape(json.loads(shape)) for shape in lot["shape"].to_pylist()]
    if "names" in lot.column_names:
        shapes = list(
            map(
                with_only_names,
                shapes,
                map(set, lot["names"].fill_null([]).to_pylist()),
            )
        )
    wrapper, slots = induce_wrapper(shapes)
    wrapper_json = _to_json(wrapper) if lot["n_lots"][0].as_py() > 1 else None
    wrapper_ids = [wrapper_json and _hash(lot["host"][0].as_py(), wrapper_json)] * len(
        shapes
    )
    wrappers = [wrapper_json] + [None] * (len(shapes) - 1)
    return (
        lot["host"],
        lot["shape_id"],
        [slots[shape] for shape in shapes],
        wrapper_ids,
        wrappers,
    )


def _compress_trees(pages: pa.RecordBatch) -> Columns:
    trees = [_to_json(parse(source)) for source in pages["text"].to_pylist()]
    tree_ids = list(map(_hash, pages["host"].to_pylist(), trees))
    return (
        pages["page_id"],
        pages["url"],
        tree_ids,
        [zlib.compress(tree.encode(), 1) for tree in trees],
    )


def _extract_articles(pages: pa.RecordBatch) -> Columns:
    texts = []
    for compressed_tree, blocks in zip(
        pages["text"].to_pylist(), pages["verdicts"].to_pylist()
    ):
        tree = json.loads(zlib.decompress(compressed_tree))
        labels = [
            (block["slot"], block["is_template"], block["content_per_page"])
            for block in blocks or ()
        ]
        texts.append(
            Page(tree).article(labels) if labels else extract_main_texts([tree])[0]
        )
    return pages["page_id"], pages["url"], texts
