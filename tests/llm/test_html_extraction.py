"""Tests that extraction returns full articles without boilerplate from synthetic sites with various layouts."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepwright.llm import html_extraction, html_tree, jobs
from prepwright.llm.html_extraction import extract_main_text
from prepwright.llm.html_tree import parse
from prepwright.llm.wrappers import extract_main_texts, tree_match
from tests.llm.corpora import collect_multiset, documents, generate_words

SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1><p>{junk}</p></header><nav>{links}</nav><main><article>
        <header><h1>{title}</h1></header>{paragraphs}<aside>{junk}</aside><footer>{junk}</footer></article>
        <section id="comments"><article><p>{long_junk}</p></article></section></main><footer>{junk}</footer>""",
    "named": """<div class="page has-sidebar"><div class="cookieNotice">{junk}</div><div class="post post-{n}">
        <h1>{title}</h1><div class="share-bar">{junk}</div><div class="entry">{first}<div class="ad-slot">{junk}</div>
        {rest}</div></div><div id="sidebar"><p>{junk}</p></div></div><form><p>{junk}</p><input></form>""",
    "unmarked": """<div class="a1">{links}</div><div class="b2">{long_notice}</div><div class="c3"><div class="d4">
        <h1>{title}</h1>{paragraphs}<p>{notice}</p></div><div class="e5"><h3>More</h3>
        {links}<p>{junk}</p></div></div>""",
    "unmarked comments": """<div class="k"><div class="m"><h1>{title}</h1>{paragraphs}</div><div class="q"><h3>Talk</h3>
        <div class="r"><b>someone</b><p>{long_junk}</p></div>
        <div class="r"><b>other</b><p>{junk}</p></div></div></div>""",
    "headline apart": """<div class="k">{links}</div><div class="t"><h1>{title}</h1></div><div class="u">{junk}</div>
        <div class="v">{first}</div><div class="w">{junk}</div><div class="v">{rest}</div>
        <div class="z">{notice}</div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h2>{title}</h2>{lines}
        <tr><td>{long_notice}</table>""",
    "bare": """<div>{links}</div><div>{long_notice}</div><div><div>{title}</div>{divs}</div><div>{notice}</div>""",
    "inserts": """<div class="n">{links}</div><div class="o"><h1>{title}</h1>{first}<div class="x7">{junk}</div>{rest}
        <section><h3>Your say</h3><div><p>{long_junk}</p></div></section></div>""",
    "misleading name": """<div>{long_notice}</div>
        <div class="story comments-open"><h1>{title}</h1>{paragraphs}</div>""",
    "framed by a form": """<form id="page"><div>{links}</div><div><h1>{title}</h1>{paragraphs}</div></form>""",
}
# Layouts with misleading names, attributes or nesting depth, mapped to their expected article text.
EDGE_CASE_LAYOUTS = {
    """<article><h1>{title}</h1><p>{a}</p><section id="related-work"><h2>Related work</h2><p>{b}</p></section></article>
    <div class="related-posts"><p>{junk}</p></div>""": "{title}\n{a}\nRelated work\n{b}",
    """<div><h1>{title}</h1><p>{a}</p><h2 id="binary-search">On {title}</h2><p>{b}</p>
    <h2 id="search">Search</h2><p>{c}""": "{title}\n{a}\nOn {title}\n{b}\nSearch\n{c}",
    '<h1>{title}</h1><article class="post tag-social-media"><p>{a}</p><p>{b}</p></article>': "{title}\n{a}\n{b}",
    """<div class="content has-sidebar"><article><h2>{title}</h2><p>{a}</p><p>{b}</p></article>
    <div class="sidebar"><p>{junk}</p></div></div>""": "{title}\n{a}\n{b}",
    '<div class="widget"><h3>{title}</h3><p>{a}</p></div><div class="widget"><p>{junk}</p></div>': "{title}\n{a}",
    """<article><h1>{title}</h1><p>{a}<ins class="ad">{junk}</ins><span style="display:none"><span>x</span>y</span></p>
    <img hidden><pre><span class="comment">{b}</span></pre><p><b hidden>never closed<p>{c}""": "{title}\n{a}\n{b}\n{c}",
    "<div><h1>{title}</h1><p>{a}</p><table><tr><th>Works<th>Free<tr><td>{either}<td>no</table></div>": (
        "{title}\n{a}\nWorks\nFree\n{either}\nno"
    ),
    "<div>" * 120
    + """<article><h1>{title}</h1><p>{a}</p><aside><p>{junk}</p></aside>
    <div class="comments"><div><p>{junk}</p></div></div></article><p>{junk}""": "{title}\n{a}",
    "<article><h1>{title}</h1><p>{a}</p>"
    + "<blockquote>" * 150
    + "<p>{b}</p><aside><div><p>{junk}": ("{title}\n{a}\n{b}"),
}


def generate_site_pages(layout, n_pages, seed=0):
    """Yield (page HTML, expected article text) pairs."""
    rng = random.Random(seed)

    def generate_line(n_words):
        return " ".join(generate_words(rng, n_words))

    boilerplate = {"notice": generate_line(12), "long_notice": generate_line(400)}
    for n in range(n_pages):
        title = generate_line(6)
        blocks = [
            generate_line(rng.randint(20, 70)) + " <&>"
            for _ in range(rng.randint(2, 6))
        ] + [generate_line(2)]
        escaped = list(map(html.escape, blocks))
        paragraphs = [f"<p>{block}</p>" for block in escaped]
        body = LAYOUTS[layout].format(
            **boilerplate,
            n=n,
            title=title,
            paragraphs="".join(paragraphs),
            first=paragraphs[0],
            rest="".join(paragraphs[1:]),
            lines="<br><br>".join(escaped),
            divs="".join(f"<div>{block}</div>" for block in escaped),
            links="<ul>"
            + "".join(
                f'<li><a href="/x">{generate_line(3)}</a>'
                for _ in range(rng.randint(3, 9))
            )
            + "</ul>",
            junk=generate_line(14),
            long_junk=generate_line(300),
        )
        yield f"<html><head><title>{title}</title></head><body>{body}</body></html>", "\n".join(
            [title, *blocks]
        )


def alone(source):
    return extract_main_texts([parse(source)])[0]


@pytest.mark.parametrize("n_pages", [3, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_article(layout, n_pages):
    pages, articles = zip(*generate_site_pages(layout, n_pages))
    assert extract_main_texts(list(map(parse, pages))) == list(articles)


def test_handles_multiple_layouts_per_host():
    pages, articles = zip(
        *(
            page
            for seed, layout in enumerate(LAYOUTS)
            for page in generate_site_pages(layout, 5, seed)
        )
    )
    assert extract_main_texts(list(map(parse, pages))) == list(articles)


def test_shared_paragraph_needs_three_pages_to_count_as_boilerplate():
    pages, articles = zip(*generate_site_pages("unmarked", 3))
    two_page_result, three_page_result = (
        extract_main_texts(list(map(parse, pages[:n_pages])))[0] for n_pages in (2, 3)
    )
    assert two_page_result.rsplit("\n", 1)[0] == three_page_result == articles[0]


@pytest.mark.parametrize("n_sections", [40, 1_000])
@pytest.mark.parametrize("layout", ["inserts", "unmarked"])
def test_removes_boilerplate_from_long_page_among_short_pages(layout, n_sections):
    pages, articles = map(list, zip(*generate_site_pages(layout, 5)))
    pages = [
        page.replace("</h1>", "</h1><p>The same opening on every page.</p>")
        for page in pages
    ]
    sections = [(f"Part {n}", f"The text of part {n}.") for n in range(n_sections)]
    prefix, last_line = articles[0].rsplit("\n", 1)
    markup = "".join(f"<h2>{heading}</h2><p>{text}</p>" for heading, text in sections)
    pages[0] = pages[0].replace(f"<p>{last_line}</p>", f"{markup}<p>{last_line}</p>")
    articles[0] = "\n".join([prefix, *map("\n".join, sections), last_line])
    assert extract_main_texts(list(map(parse, pages))) == articles


def test_tree_match_finds_maximum_matching_for_wide_trees():
    rng = random.Random(3)

    def generate_tree(tag, width):
        return (
            tag,
            "",
            *(
                generate_tree(rng.choice("abc"), rng.randrange(min(width, 3)))
                for _ in range(width)
            ),
        )

    def max_matching_size(left, right):
        best = [0] * (len(right) - 1)
        for left_child in left[2:]:
            prev_best = best.copy()
            for j, right_child in enumerate(right[2:]):
                best[j + 1] = max(
                    best[j],
                    prev_best[j + 1],
                    prev_best[j] + max_matching_size(left_child, right_child),
                )
        return 1 + best[-1] if left[0] == right[0] else 0

    for _ in range(40):
        left, right = (
            generate_tree("body", rng.choice((1, 4, 70, 140))) for _ in range(2)
        )
        size, pairs = tree_match(left, right)
        assert (
            size
            == max_matching_size(left, right)
            == 1 + sum(max_matching_size(left[2 + i], right[2 + j]) for i, j in pairs)
        )
        assert all(list(indices) == sorted(set(indices)) for indices in zip(*pairs))


def test_boilerplate_only_page_returns_empty_text():
    pages, articles = zip(*generate_site_pages("misleading name", 4))
    boilerplate_page = re.sub("<h1>.*</p>", "", pages[0])
    assert extract_main_texts(list(map(parse, [*pages, boilerplate_page]))) == [
        *articles,
        "",
    ]


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    [(page, article)] = generate_site_pages("semantic", 1)
    suffixes = [f" revision {n}" for n in range(4)]
    near_duplicates = [
        parse(page.replace("&gt;</p>", f"&gt;{suffix}</p>", 1)) for suffix in suffixes
    ]
    assert extract_main_texts(near_duplicates) == [
        article.replace(">\n", f">{suffix}\n", 1) for suffix in suffixes
    ]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;amp; &#233;&#xE9; &lt;p&gt;<p> e ",
            "a bc d &amp; éé <p>\ne",
        ),
        (
            '<script>x = "</p>"</script><style>p {}</style><!-- <p>no --><P TITLE="a > b">yes</P>',
            "yes",
        ),
        (
            "<article>1 < 2, <a href=x>see</a> it<ul><li>a<li>b</ul></div><p hidden>no</article>",
            "1 < 2, see it\na\nb",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <script>never closed", "cut off"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep"),
        ("<article>" + "<h2>a</h2><p>b</p>" * 3_000, "\n".join(["a\nb"] * 3_000)),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(source, expected):
    assert alone(source) == expected


HTML_FRAGMENTS = (
    """<p> </p> <div> </div> <h1> </h1> <article> <main> <nav> </nav> <li> <td>
<a/href> </a> < > <!-- & " x y""".split()
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_trimmed_lines(sources):
    for text in extract_main_texts(list(map(parse, sources))):
        assert not text or all(
            line and line == line.strip() for line in text.split("\n")
        )


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    hot_host_rows = [
        (n, f"https://Hot.example/{n}", *page)
        for n, page in enumerate(generate_site_pages("unmarked", 150))
    ]
    small_host_rows = [
        (200 + n, f"http://user@small.example:80/{n}", *page)
        for n, page in enumerate(generate_site_pages("bare", 3))
    ]
    edge_case_rows = [
        (300, None, "<p>none", "none"),
        (301, "", None, ""),
        (None, "::", "", ""),
        (302, None, "<p>none", "none"),
    ]
    rows = [*hot_host_rows, *small_host_rows, small_host_rows[0], *edge_case_rows]
    extracted_df = extract_main_text(
        documents(spark, [row[:3] for row in rows], SCHEMA)
    )
    assert collect_multiset(extracted_df) == Counter(
        (page_id, url, article) for page_id, url, _, article in rows
    )
    assert extract_main_text(documents(spark, [], SCHEMA)).isEmpty()


def extract_single_host_texts(spark, pages, **options):
    rows = [(n, f"https://one.example/{n}", page) for n, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(documents(spark, rows, SCHEMA), **options).collect()
        )
    ]


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    pages, articles = zip(
        *generate_site_pages("semantic", 600),
        *generate_site_pages("unmarked", 4, seed=1),
    )
    assert extract_single_host_texts(spark, pages) == list(articles)


def test_duplicate_pages_do_not_affect_boilerplate_detection(spark):
    duplicated, *others = generate_site_pages("unmarked", 12)
    pages, articles = zip(*[duplicated] * 1_000, *others)
    assert extract_single_host_texts(spark, pages) == list(articles)


def test_wrappers_are_merged_across_batches(spark):
    pages, articles = zip(*generate_site_pages("unmarked", 9))
    box_markup = '<body><div class="box-{}"><a href="/">home</a></div>'
    page_variants = [
        page.replace("<body>", box_markup.format(name))
        for page, name in zip(pages, "abcdefghi")
    ]
    assert extract_single_host_texts(spark, page_variants, pages_per_lot=2) == list(
        articles
    )


def test_spark_extraction_matches_single_process_extraction(spark):
    rng = random.Random(2)
    fragments = [
        *HTML_FRAGMENTS,
        "<h1>Site</h1>",
        *(f"<p>line {n}</p>" for n in range(9)),
    ]
    rows, expected = [], {}
    for host in range(80):
        shared_prefix = "".join(rng.choices(fragments, k=4)) + "<h1>Site</h1>" * (
            host % 2
        )
        pages = [
            shared_prefix + "".join(rng.choices(fragments, k=8))
            for _ in range(rng.choice((1, 2, 3, 10, 40)))
        ]
        trees = {repr(tree): tree for tree in map(parse, pages)}
        texts = dict(zip(trees, extract_main_texts(list(trees.values()))))
        for page in pages:
            expected[len(rows)] = texts[repr(parse(page))]
            rows.append((len(rows), f"https://{host}.example/", page))
    assert {
        row.page_id: row.text
        for row in extract_main_text(documents(spark, rows, SCHEMA)).collect()
    } == expected


def test_extracts_exact_article_despite_misleading_markup(spark):
    rng, rows, expected = random.Random(5), [], {}
    for host, (layout, article) in enumerate(EDGE_CASE_LAYOUTS.items()):
        for n in range(8):
            fields = {
                name: " ".join(generate_words(rng, 30))
                for name in ("title", "a", "b", "c", "junk")
            }
            expected[len(rows)] = article.format(
                **fields, either="yes" if n % 2 else "no"
            )
            page = f"<div>A constant notice.</div>{layout}".format(
                **fields, either="yes" if n % 2 else "no"
            )
            rows.append((len(rows), f"https://{host}.example/{n}", page))
    assert {
        row.page_id: row.text
        for row in extract_main_text(documents(spark, rows, SCHEMA)).collect()
    } == expected


def test_same_body_with_different_headlines_is_not_treated_as_boilerplate(spark):
    [(page, article)] = generate_site_pages("semantic", 1)
    title = article.split("\n")[0]
    pages, articles = (
        [text.replace(title, f"Headline {n}") for n in range(3)]
        for text in (page, article)
    )
    assert (
        extract_single_host_texts(spark, pages)
        == extract_main_texts(list(map(parse, pages)))
        == articles
    )


def test_pages_with_unique_element_ids_share_one_small_wrapper(spark, monkeypatch):
    slugs = [
        "".join(chr(ord("a") + int(digit)) for digit in str(n)) for n in range(20_000)
    ]
    pages = [
        f'<article id="on-{slug}"><h1>On {slug}</h1><p>Text {slug}</p><p>Constant</p></article>'
        for slug in slugs
    ]
    slot_counts = []
    original_placed_blocks = html_extraction._placed_blocks

    def spy_placed_blocks(outlines, slots):
        slot_counts.append(slots.selectExpr("max(array_max(slots)) + 1").first()[0])
        return original_placed_blocks(outlines, slots)

    monkeypatch.setattr(html_extraction, "_placed_blocks", spy_placed_blocks)
    assert extract_single_host_texts(spark, pages) == [
        f"On {slug}\nText {slug}" for slug in slugs
    ]
    assert slot_counts == [6]


@pytest.mark.parametrize(
    "hints",
    [html_tree.FURNITURE_WORDS, frozenset()],
    ids=["with hints", "without hints"],
)
def test_job_extracts_sample_articles(spark, larger_sample, monkeypatch, hints):
    monkeypatch.setattr(html_tree, "FURNITURE_WORDS", hints)
    expected = Counter()
    for page in pq.read_table(f"{larger_sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_multiset(jobs.page_texts(spark, larger_sample)) == expected
