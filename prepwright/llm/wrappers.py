"""Wrapper induction: learn a site's template from its pages' DOM trees and extract their main content.

Each page is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched nodes are
added to the wrapper (Zhai and Liu, 2005). Text that appears in a slot on nearly all its pages is
template. Slots whose text varies are content, and the article is where that content is concentrated.

Only elements that the HTML itself hides or declares as boilerplate are removed beforehand. Keywords in
classes and ids are only hints, which are weighed against the content the alignment found in the element.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Hashable, Iterable, Iterator, Sequence
from itertools import count, groupby, takewhile
from operator import attrgetter, eq

import numpy as np

from prepwright.llm.html_tree import (
    CHILDREN,
    DECLARED,
    HEADINGS,
    LINK_MARK,
    MARK,
    NAME,
    NAMED,
    TAG,
    UNMARKED,
    Tree,
)

# Text is template if it appears in the same slot on at least this fraction of the pages that have the slot.
CONSTANT_SHARE = 0.8
# Two articles may share a paragraph by chance, so slots with varying text need more pages to identify template.
MIN_TEMPLATE_PAGES = 3
# Without other signals, an element contains the article if it has this fraction of its parent's content.
DOMINANT_SHARE = 0.6
# The element with the headline contains the article if it has this fraction, even next to longer reader comments.
HEADLINED_SHARE = 0.2
# Only a host's most frequent element names are used for alignment. Others, such as per-page ids, match by tag alone.
NAMES_PER_HOST = 256
# A cell or list item up to this length counts as data however often it repeats.
# A body shorter than twice this length is not used for deduplication.
SHORT_CHARS = 100

TEXT_TAG = "#text"
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre table".split())
CELL_TAGS = frozenset("dd dt li td th".split())
SECTION_BODY_TAGS = frozenset("blockquote dl ol p pre table ul".split())

# A shape is a tree with its text removed and each run collapsed to one child: (tag, name, child_shape, ...).
Shape = tuple
LABEL, PARTS = slice(2), slice(2, None)
# Site-level classification of a block: its slot, whether it is template, and the slot's varying characters per page.
SlotClassification = tuple[int, bool, float]


class Node:
    """An HTML element or a text block. Consecutive siblings with the same shape, such as paragraphs, form a run."""

    def __init__(self, tree: Tree | str):
        self.place, self.paragraph_path = 0, ""
        self.slot = 0
        self.is_template = False
        self.content_per_page = 0.0
        if isinstance(tree, str):
            self.label = (TEXT_TAG, "")
            self.text = tree.lstrip(LINK_MARK)
            self.is_link = tree.startswith(LINK_MARK)
            self.children = []
            self.mark = UNMARKED
            self.has_headline = False
            self.n_chars, self.shape = len(self.text), self.label
            return
        self.label = (tree[TAG], tree[NAME])
        self.text = ""
        self.mark = tree[MARK]
        self.children = [child for child in map(Node, tree[CHILDREN]) if child.n_chars]
        self.n_chars = sum(child.n_chars for child in self.children)
        self.is_link = all(child.is_link for child in self.children)
        self.has_headline = (
            self.tag == "h1"
            and not self.is_link
            or any(c.has_headline for c in self.children)
        )

    @property
    def tag(self) -> str:
        return self.label[0]

    def runs(self) -> list[list[Node]]:
        return [list(run) for _, run in groupby(self.children, attrgetter("shape"))]

    def blocks(self) -> Iterator[Node]:
        for child in self.children:
            yield from (child,) if child.text else child.blocks()

    def strip_declared(self, page_chars: int, has_single_headline: bool) -> None:
        """Remove declared boilerplate. Containers around the article, such as a page-wide form, are unmarked."""
        retained_children = []
        for child in self.children:
            is_central = has_single_headline or 2 * child.n_chars > page_chars
            if (
                child.tag == "main"
                or child.tag in CONTAINER_TAGS
                and child.has_headline
                and is_central
            ):
                child.mark = UNMARKED
            elif child.mark == DECLARED or (self.tag, child.tag) == ("body", "header"):
                continue
            if child.children:
                child.has_headline = child.has_headline and child.mark < NAMED
                child.strip_declared(page_chars, has_single_headline)
            if child.text or child.children:
                retained_children.append(child)
        self.children = retained_children
        self.has_headline = self.has_headline and (
            self.tag == "h1" or any(c.has_headline for c in retained_children)
        )
        self.shape = (*self.label, *(run[0].shape for run in self.runs()))


class Page:
    """A page with declared boilerplate removed. Each block's ``place`` is its node index in the page's shape.

    Subheadings split a run of paragraphs into several runs, and only one can align with a shorter page's run.
    So a paragraph that is template in one slot is template in all slots with the same ``paragraph_path`` of tags.
    """

    def __init__(self, tree: Tree):
        self.root = Node(tree)
        self.root.strip_declared(
            self.root.n_chars, len(list(_iter_headlines(self.root))) == 1
        )
        self.shape, self.blocks = self.root.shape, list(self.root.blocks())
        self.headlines = tuple(_iter_headlines(self.root))
        self.heads_article = any(in_article for _, in_article in self.headlines)
        self.body = _find_body_text(self.root)
        _place([self.root], count())

    def article(self, classifications: Iterable[SlotClassification]) -> str:
        """Return the article text, one line per block, given a classification for each of the page's blocks."""
        for block, classification in zip(self.blocks, classifications, strict=True):
            block.slot, block.is_template, block.content_per_page = classification
        _drop_hinted_boilerplate(self.root)
        return "\n".join(_extract_article_blocks(self.root))


class Slot:
    """A node of the wrapper."""

    def __init__(self, label: Shape):
        self.shape = label
        self.children: list[Slot] = []

    def absorb(self, shape: Shape) -> list[Slot]:
        """Align a shape with this slot, adding slots for unmatched nodes. Return the slot of each node."""
        matches = {
            child_idx: self.children[slot_idx]
            for slot_idx, child_idx in tree_match(self.shape, shape)[1]
        }
        node_slots = [self]
        merged = []
        remaining = iter(self.children)
        for child_idx, child_shape in enumerate(shape[PARTS]):
            slot = matches.get(child_idx) or Slot(child_shape[LABEL])
            if child_idx in matches:
                merged += iter(remaining.__next__, slot)
            merged.append(slot)
            node_slots += slot.absorb(child_shape)
        self.children = [*merged, *remaining]
        self.shape = (*self.shape[LABEL], *(child.shape for child in self.children))
        return node_slots

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


def tree_match(slot: Shape, node: Shape) -> tuple[int, list[tuple[int, int]]]:
    """Find the maximum matching of two trees that preserves ancestry and order, assuming their roots match.

    Returns its size and a ``(slot index, run index)`` pair for each matched child.
    """
    slots, runs = slot[PARTS], node[PARTS]
    if not slots or not runs:
        return 1, []
    # Identical subtrees score highest, so matching the common prefix and suffix first is still optimal.
    n_prefix = _common_prefix_length(slots, runs)
    n_suffix = _common_prefix_length(slots[n_prefix:][::-1], runs[n_prefix:][::-1])
    prefix_pairs = [(i, i) for i in range(n_prefix)]
    suffix_pairs = [(len(slots) + i, len(runs) + i) for i in range(-n_suffix, 0)]
    size, middle = _align_siblings(
        slots[n_prefix : len(slots) - n_suffix], runs[n_prefix : len(runs) - n_suffix]
    )
    size += 1 + sum(_count_nodes(runs[j]) for _, j in prefix_pairs + suffix_pairs)
    return size, [
        *prefix_pairs,
        *((n_prefix + i, n_prefix + j) for i, j in middle),
        *suffix_pairs,
    ]


def _common_prefix_length(slots: Sequence[Shape], runs: Sequence[Shape]) -> int:
    return sum(takewhile(bool, map(eq, slots, runs)))


def _count_nodes(shape: Shape) -> int:
    return 1 + sum(map(_count_nodes, shape[PARTS]))


def _align_siblings(
    slots: Sequence[Shape], runs: Sequence[Shape]
) -> tuple[int, list[tuple[int, int]]]:
    """Optimally align two lists of siblings by dynamic programming. The traceback table uses two bits per cell."""
    if not slots or not runs:
        return 0, []
    shape_ids: dict[Shape, int] = {}
    columns = np.array([shape_ids.setdefault(run, len(shape_ids)) for run in runs])

    def score_matches(slot: Shape) -> np.ndarray:
        return np.array(
            [
                tree_match(slot, run)[0] if slot[LABEL] == run[LABEL] else 0
                for run in shape_ids
            ],
            np.int32,
        )

    cached_scores = {
        slot: score_matches(slot) for slot, n in Counter(slots).items() if n > 1
    }
    best = np.zeros(len(runs) + 1, np.int32)
    backpointers = []
    for slot in slots:
        paired = (
            best[:-1]
            + (cached_scores[slot] if slot in cached_scores else score_matches(slot))[
                columns
            ]
        )
        row = np.maximum.accumulate(np.maximum(best[1:], paired))
        needs_slot = row > best[1:]
        best[1:] = row
        backpointers.append(np.packbits([needs_slot, row > best[:-1]], axis=1))
    pairs, end = [], len(runs)
    for slot_idx in reversed(range(len(slots))):
        needs_slot, needs_run = np.unpackbits(backpointers[slot_idx], axis=1)
        if end and needs_slot[end - 1]:
            end = int(np.flatnonzero(needs_run[:end])[-1])
            pairs.append((slot_idx, end))
    return int(best[-1]), pairs[::-1]


def induce_wrapper(shapes: Iterable[Shape]) -> tuple[Shape, dict[Shape, list[int]]]:
    """Merge the shapes of pages, or of other wrappers, into one wrapper.

    Returns its shape and, for each input shape, the slot id of every node. Slots and nodes are in document order.
    """
    wrapper = Slot(("body", ""))
    slots_by_shape = {
        shape: wrapper.absorb(shape) for shape in sorted(set(shapes), key=repr)
    }
    slot_ids = {slot: slot_id for slot_id, slot in enumerate(wrapper.walk())}
    return wrapper.shape, {
        shape: [slot_ids[slot] for slot in slots]
        for shape, slots in slots_by_shape.items()
    }


def names_in(shape: Shape) -> set[str]:
    return {shape[1]}.union(*map(names_in, shape[PARTS])) - {""}


def with_only_names(shape: Shape, names: Container[str]) -> Shape:
    return (
        shape[0],
        shape[1] if shape[1] in names else "",
        *(with_only_names(child, names) for child in shape[PARTS]),
    )


def infer_slot_template(article_texts: Sequence[set[str]]) -> tuple[set[str], float]:
    """Return a slot's template texts and mean content length per page, given each article's texts in the slot.

    A small set of texts that rotate across pages also counts as template.
    """
    doc_freq = Counter(text for texts in article_texts for text in texts)
    is_constant = min(doc_freq.values()) == len(article_texts)
    threshold = max(
        2 if is_constant else MIN_TEMPLATE_PAGES, CONSTANT_SHARE * len(article_texts)
    )
    if (
        sum(n for n in doc_freq.values() if n > MIN_TEMPLATE_PAGES)
        >= CONSTANT_SHARE * doc_freq.total()
    ):
        threshold = MIN_TEMPLATE_PAGES
    content_chars = sum(
        len(text) * n_pages for text, n_pages in doc_freq.items() if n_pages < threshold
    )
    return {
        text for text, n_pages in doc_freq.items() if n_pages >= threshold
    }, content_chars / len(article_texts)


def extract_main_texts(trees: Sequence[Tree]) -> list[str]:
    """Induce a wrapper from the pages and return each page's article text, one line per block."""
    pages = list(map(Page, trees))
    name_counts = Counter(name for page in pages for name in names_in(page.shape))
    names = {
        name
        for _, name in sorted((-n, name) for name, n in name_counts.items() if n > 1)[
            :NAMES_PER_HOST
        ]
    }
    for page in pages:
        page.shape = with_only_names(page.shape, names)
    _, slots = induce_wrapper(page.shape for page in pages)
    # Count each article once per slot so that duplicate pages do not make its text look like template.
    texts_by_slot: dict[int, dict[int, set[str]]] = {}
    for page, article_key in zip(pages, map(hash, _article_dedup_keys(pages))):
        for block in page.blocks:
            block.slot = slots[page.shape][block.place]
            texts_by_slot.setdefault(block.slot, {}).setdefault(article_key, set()).add(
                block.text
            )
    templates, content_per_page = {}, {}
    for slot, texts_by_article in texts_by_slot.items():
        templates[slot], content_per_page[slot] = infer_slot_template(
            list(texts_by_article.values())
        )

    def get_key(block: Node) -> Hashable:
        return block.paragraph_path or block.slot, block.text

    template_keys = {
        get_key(block)
        for page in pages
        for block in page.blocks
        if block.text in templates[block.slot]
    }

    def classify_block(block: Node) -> SlotClassification:
        return block.slot, get_key(block) in template_keys, content_per_page[block.slot]

    return [page.article(map(classify_block, page.blocks)) for page in pages]


def _place(
    run: list[Node],
    positions: Iterator[int],
    path: str = "",
    in_paragraph: bool = False,
) -> None:
    position = next(positions)
    for node in run:
        node.place, node.paragraph_path = position, path if in_paragraph else ""
    if run[0].children:
        path += "/" + run[0].tag
        for child_runs in zip(*(node.runs() for node in run)):
            _place(
                [node for child_run in child_runs for node in child_run],
                positions,
                path,
                run[0].tag == "p",
            )


def _iter_headlines(node: Node, in_article: bool = False) -> Iterator[tuple[str, bool]]:
    for child in node.children:
        if child.has_headline and child.tag == "h1":
            yield from ((block.text, in_article) for block in child.blocks())
        elif child.has_headline:
            yield from _iter_headlines(child, in_article or child.tag == "article")


def _find_body_text(node: Node) -> str | None:
    """Return the paragraph text of the first headline's nearest ancestor that has enough of it."""
    inner = next((child for child in node.children if child.has_headline), None)
    if body := inner and _find_body_text(inner):
        return body
    paragraphs = list(_iter_paragraphs(node))
    return (
        "\n".join(paragraphs)
        if len(paragraphs) > 1 and sum(map(len, paragraphs)) >= 2 * SHORT_CHARS
        else None
    )


def _iter_paragraphs(node: Node) -> Iterator[str]:
    for child in node.children:
        if child.text and node.tag == "p":
            yield child.text
        elif child.mark < NAMED:
            yield from _iter_paragraphs(child)


def _article_dedup_keys(pages: Sequence[Page]) -> list[Hashable]:
    """Return a deduplication key for each page. Pages with the same body or headline are duplicates.

    A headline found on most pages and never inside an ``<article>`` is taken as the site name and ignored.
    """
    n_pages = Counter(page.headlines for page in pages)
    titles = {
        p.headlines
        for p in pages
        if p.headlines and (2 * n_pages[p.headlines] <= len(pages) or p.heads_article)
    }
    keys = [
        (
            p.headlines
            if p.headlines in titles
            else tuple(block.text for block in p.blocks)
        )
        for p in pages
    ]
    key_by_body = {page.body: key for page, key in zip(pages, keys) if page.body}
    return [key_by_body.get(page.body, key) for page, key in zip(pages, keys)]


def _is_content(block: Node) -> bool:
    return not block.is_link and not block.is_template


def _content_score(node: Node) -> float:
    """Return the amount of varying text in this subtree's slots, averaged over the site's pages."""
    blocks = [node] if node.text else node.blocks()
    return sum(
        {
            block.slot: block.content_per_page for block in blocks if _is_content(block)
        }.values()
    )


def _has_content_in_tags(node: Node, tags: Container[str]) -> bool:
    """Return whether the node or a descendant has one of these tags and contains content."""
    return (
        _content_score(node) > 0
        if node.tag in tags
        else any(_has_content_in_tags(child, tags) for child in node.children)
    )


def _drop_hinted_boilerplate(root: Node) -> None:
    """Remove elements whose class or id suggests boilerplate, unless their content overrides the hint.

    A weak hint is overridden by varying prose, or by most of the page's varying text. A strong hint (``NAMED``)
    is overridden only if the element has a varying heading and the rest of the page has no varying prose.
    """

    def iter_candidates(node: Node) -> Iterator[Node]:
        for child in node.children:
            if child.mark == NAMED or child.mark and not is_likely_content(child):
                yield child
            elif child.children:
                yield from iter_candidates(child)

    def is_likely_content(node: Node) -> bool:
        return (
            node.tag in PROSE_TAGS
            or _has_content_in_tags(node, PROSE_TAGS)
            or 2 * _content_score(node) > total
        )

    def has_other_prose(node: Node) -> bool:
        is_prose = node.tag in HEADINGS or node.tag == "p"
        return node.mark < NAMED and (
            _content_score(node) > 0
            if is_prose
            else any(map(has_other_prose, node.children))
        )

    total = _content_score(root)
    while not has_other_prose(root) and (
        with_heading := [
            node
            for node in iter_candidates(root)
            if _has_content_in_tags(node, HEADINGS)
        ]
    ):
        max(with_heading, key=_content_score).mark = UNMARKED
    _prune(root, set(iter_candidates(root)))


def _prune(node: Node, to_drop: Container[Node]) -> None:
    for child in node.children:
        if child.children:
            _prune(child, to_drop)
    node.children = [
        child
        for child in node.children
        if (child.text or child.children) and child not in to_drop
    ]


def _paragraph_content_score(nodes: Sequence[Node]) -> float:
    """Return the content score of the paragraphs among these siblings, or 0 if it is too low to be the article."""
    blocks = (block for node in nodes if node.tag == "p" for block in node.blocks())
    score = sum(
        {
            block.slot: block.content_per_page for block in blocks if _is_content(block)
        }.values()
    )
    container_score = (
        sum(_content_score(node) for node in nodes if node.tag in CONTAINER_TAGS)
        if score
        else 0
    )
    return score if score >= HEADLINED_SHARE * (score + container_score) else 0


def _starts_prose_section(nodes: Sequence[Node]) -> bool:
    """Return whether these siblings start with a subheading followed by varying prose.

    The subheading itself may repeat across pages, e.g. "Related work".
    """
    has_subheading = len(nodes) > 1 and nodes[0].tag in HEADINGS - {"h1"}
    return (
        has_subheading
        and nodes[1].tag in SECTION_BODY_TAGS
        and _content_score(nodes[1]) > 0
    )


def _is_inset_box(node: Node, paragraph_score: float) -> bool:
    """Return whether the node is an inset among paragraphs: it starts with template, or is small and has no prose."""
    if not paragraph_score or node.tag not in ("div", "section") or node.has_headline:
        return False
    if (
        node.tag == "section"
        and _starts_prose_section(node.children)
        or node.children[0].tag == "table"
    ):
        return False
    first = next(node.blocks())
    return (
        first.is_template
        or _content_score(node) < paragraph_score
        and not _has_content_in_tags(node, PROSE_TAGS)
    )


def _find_article_nodes(node: Node) -> list[Node]:
    """Descend to the nodes where the content is concentrated, but never past the headline."""
    scores = {
        child: score for child in node.children if (score := _content_score(child))
    }
    if node.tag == "article" or not scores:
        return [node]
    total = sum(scores.values())
    semantic_nodes = [
        child for child in scores if _has_content_in_tags(child, ("article", "main"))
    ]
    h1_node = max(
        (child for child in scores if _has_content_in_tags(child, ("h1",))),
        key=scores.get,
        default=None,
    )
    if h1_node and h1_node.tag == "h1" and _paragraph_content_score(node.children):
        return [node]
    body = max(semantic_nodes or scores, key=scores.get)
    if (
        h1_node
        and h1_node.tag in CONTAINER_TAGS
        and _has_content_in_tags(h1_node, ("p",))
    ):
        if (
            h1_node in semantic_nodes
            or not semantic_nodes
            and scores[h1_node] >= HEADLINED_SHARE * total
        ):
            body = h1_node
    is_named = bool(body.label[1]) or body.tag == "section"
    sections = {
        child
        for child in scores
        if child is body or is_named and child.label == body.label
    }
    is_dominant = (
        sum(scores[child] for child in scores if child in sections)
        >= DOMINANT_SHARE * total
    )
    if body.tag not in CONTAINER_TAGS or not (
        semantic_nodes or body is h1_node or is_dominant
    ):
        return [node]
    if h1_node in (None, body) and len(sections) == 1:
        return _find_article_nodes(body)
    indices = [
        i
        for i, child in enumerate(node.children)
        if child in sections or child is h1_node or child.tag == "p"
    ]
    span = node.children[indices[0] : indices[-1] + 1]
    return [
        child
        for child in span
        if child.tag != "div" or child.label == body.label or child is h1_node
    ]


def _extract_article_blocks(root: Node) -> list[str]:
    """Return the article's text blocks without insets, link lists or template. Keep section titles and data cells."""

    def iter_texts(
        nodes: Sequence[Node], in_prose: bool, keep_template: bool
    ) -> Iterator[str]:
        paragraph_score = _paragraph_content_score(nodes)
        in_prose = in_prose or paragraph_score > 0
        for i, node in enumerate(nodes):
            if node.text:
                if keep_template or not node.is_template:
                    yield node.text
            elif node.tag in (*HEADINGS, "p", "li") or not (
                node.is_link or _is_inset_box(node, paragraph_score)
            ):
                is_data = (
                    node.tag in CELL_TAGS
                    and in_prose
                    and node.n_chars <= SHORT_CHARS
                    and not node.is_link
                )
                is_title = node.tag in HEADINGS and _starts_prose_section(
                    nodes[i : i + 2]
                )
                yield from iter_texts(
                    node.children,
                    in_prose or node.tag == "article",
                    keep_template or is_data or is_title,
                )

    return list(iter_texts(_find_article_nodes(root), False, False))
