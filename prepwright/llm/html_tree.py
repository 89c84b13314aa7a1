"""A lenient HTML parser that builds a tree of block elements and their text, even from malformed input."""

from __future__ import annotations

import html
import re
from collections import Counter

# Trees are nested lists, which are cheap to serialise: [tag, name, mark, child, ...]. A child is a subtree
# or the text of one block. The name is the element's first class, or its id, with digits removed.
Tree = list
TAG = 0
NAME = 1
MARK = 2
CHILDREN = slice(3, None)

# Boilerplate levels stored at MARK: no signal; a possible hint in the name ("has-sidebar", "related-work");
# a clear boilerplate name ("share-bar"); or hidden or defined as boilerplate by HTML semantics.
UNMARKED, MENTIONED, NAMED, DECLARED = range(4)

# Deeper trees are flattened to this depth, preserving text order and the boilerplate levels of all ancestors.
MAX_DEPTH = 100

# Groups of elements from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
BREAK_TAGS = frozenset(["br", "hr"])
TEXTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea".split()
NON_PROSE_TAGS = "audio button canvas iframe noframes noscript object select svg template video".split()
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags and ARIA roles that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate adverts or other boilerplate, and the layout words that accompany them.
ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts promo sponsor sponsored".split()
)
FURNITURE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup recommended related replies
    reply search share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content form global inline inner item items
    label left links list main media outer page panel post posts primary reader right secondary section site slot
    stories text thread title top unit user wrap wrapper""".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS + NON_PROSE_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|style|hidden|id\s*=", re.IGNORECASE)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Prefix for blocks that contain only link text. It is whitespace, so normal block text never starts with it.
LINK_MARK = "\t"


def parse(source: str) -> Tree:
    """Parse HTML into a tree, decoding character references and collapsing whitespace within each block."""
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while match := MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            builder.add_text(source[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            builder.close(tag) if is_end_tag else builder.open(tag, attributes)
        elif tag in BREAK_TAGS:
            builder.end_block()
        elif tag not in END_TAG_PATTERNS:
            (
                builder.close_inline(tag)
                if is_end_tag
                else builder.open_inline(tag, attributes)
            )
        elif (
            not is_end_tag and not attributes.endswith("/") and tag not in unclosed_tags
        ):
            if end_match := END_TAG_PATTERNS[tag].search(source, pos):
                pos = end_match.end()
            elif tag in RAW_TEXT_TAGS:
                pos = len(source)
            else:
                unclosed_tags.add(tag)
    builder.add_text(source[pos:])
    builder.end_block()
    return (
        builder.path[0]
        if builder.depth <= MAX_DEPTH
        else _flatten_deep_tree(builder.path[0])
    )


class _TreeBuilder:
    def __init__(self):
        self.path: list[Tree] = [["body", "", UNMARKED]]
        self.depth = 1
        self.in_link = False
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._has_plain_text = False
        # The open inline element being skipped (hidden or an advert): its tag, nesting count and parent block depth.
        self._muted_tag = ""
        self._n_muted = 0
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if self._n_muted:
            return
        if "&" in text:
            text = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self._pieces.append(LINK_MARK * self.in_link)
        self._pieces.append(text)
        self._has_plain_text = (
            self._has_plain_text or not self.in_link and any(map(str.isalnum, text))
        )

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces[1::2]).split()):
            self.path[-1].append(
                text if self._has_plain_text else max(self._pieces[::2]) + text
            )
        self._pieces, self._has_plain_text = [], False

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.path[-1][TAG] == "p" or self.path[-1][TAG] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        name, boilerplate_level = (
            _classify_element(tag, attributes, FURNITURE_WORDS)
            if attributes
            else ("", UNMARKED)
        )
        self.path[-1].append(
            [tag, name, DECLARED if tag in BOILERPLATE_TAGS else boilerplate_level]
        )
        self.path.append(self.path[-1][-1])
        self._n_open[tag] += 1
        self.depth = max(self.depth, len(self.path))

    def close(self, tag: str) -> None:
        self.end_block()
        self.in_link = False
        n_remaining = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_remaining:
            self._pop()

    def open_inline(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        if self._n_muted:
            self._n_muted += tag == self._muted_tag
        elif (
            RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            and tag not in TEXTLESS_TAGS
            and not attributes.endswith("/")
        ):
            should_skip = _classify_element(tag, attributes, ADVERT_WORDS)[1] >= NAMED
            self._muted_tag, self._n_muted, self._muted_depth = (
                tag,
                int(should_skip),
                len(self.path),
            )

    def close_inline(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if self._n_muted and tag == self._muted_tag:
            self._n_muted -= 1

    def _pop(self) -> None:
        self._n_open[self.path.pop()[TAG]] -= 1
        if len(self.path) < self._muted_depth:
            self._n_muted = 0


def _classify_element(
    tag: str, attributes: str, keywords: frozenset[str]
) -> tuple[str, int]:
    """Return an element's name and boilerplate level. Heading ids are ignored, as they derive from the heading text."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}".split()
    name = "".join(NAME_PART_PATTERN.findall(identifiers[0])) if identifiers else ""
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if is_hidden or attrs.get("role", "").lower() in BOILERPLATE_ROLES:
        return name, DECLARED
    word_sets = (
        {word.lower() for word in NAME_PART_PATTERN.findall(identifier)}
        for identifier in identifiers
    )
    levels = (
        MENTIONED if words - keywords - LAYOUT_WORDS else NAMED
        for words in word_sets
        if words & keywords
    )
    return name, max(levels, default=UNMARKED)


def _flatten_deep_tree(tree: Tree) -> Tree:
    """Remove divs that only wrap another element, and flatten nodes still beyond ``MAX_DEPTH`` into siblings."""
    root = tree[: CHILDREN.start]
    stack = [(child, root, 2, UNMARKED) for child in reversed(tree[CHILDREN])]
    while stack:
        node, parent, depth, inherited_level = stack.pop()
        if isinstance(node, str):
            parent.append(node)
            continue
        children, new_node = node[CHILDREN], [
            node[TAG],
            node[NAME],
            max(node[MARK], inherited_level),
        ]
        is_wrapper = node[TAG] == "div" and not node[MARK] and len(children) == 1
        if (is_wrapper or depth >= MAX_DEPTH) and not all(
            isinstance(child, str) for child in children
        ):
            child_nodes = (
                [*new_node, child] if isinstance(child, str) else child
                for child in reversed(children)
            )
            stack += ((child, parent, depth, new_node[MARK]) for child in child_nodes)
        else:
            parent.append(new_node)
            stack += (
                (child, new_node, depth + 1, UNMARKED) for child in reversed(children)
            )
    return root
