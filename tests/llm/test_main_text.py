"""Test main text extraction on synthetic HTML pages."""

import html
import math
import re
from collections import defaultdict
from random import Random
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlens.llm import main_text, queries
from chartlens.llm.main_text import extract_content_blocks, extract_main_text
from chartlens.llm.markup import Block, parse_outline
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import prose, with_clashing_columns
from tests.support import get_executed_plan, read_raw_rows, rows

FIRST = prose(1, 60)
SECOND = prose(2, 90)
THIRD = prose(3, 40)
ASIDE, REMARK = prose(4, 15), prose(5, 300)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30))
COMMENT = f'<div><h4>Someone</h4><p>{prose(6, 50)}</p><a href="#">Answer</a></div>'
BODY = f"<p>{FIRST}<h2>Part two</h2><p>{SECOND}<ul><li>one<li>two</ul><p>{THIRD}</p>"
ARTICLE = ["Title", FIRST, "Part two", SECOND, "one", "two", THIRD]

LAYOUTS = {
    "semantic tags": f"""<title>Site</title><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{BODY}
        <aside>{ASIDE}</aside><footer>{ASIDE}</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <form><p>{ASIDE}</p><button>Send</button></form><footer>{ASIDE}</footer>""",
    "telling names": f"""<body class="sidebar-left"><div class="cookieNotice">{REMARK}</div>
        <div class="post has-comments"><h1>Title</h1><div class="ad">{ASIDE}</div>{BODY}</div>
        <div class='comment-list'><p>{REMARK}</div><div style="display: none">{REMARK}</div>""",
    "no hints": f"""<div class=a><ul>{MENU}</ul></div><div class=b>{ASIDE}</div>
        <div class=c><h1>Title</h1><div class=d>{BODY}</div></div>
        <div class=e><p>{ASIDE}<p>{ASIDE}</div><div class=f>Imprint, terms.</div>""",
    "many comments without hints": f"""<div class=ad3f><h1>Title</h1>{BODY}</div>
        <div class=c7>{COMMENT * 12}</div>""",
    "a container per paragraph": f"""<div class=a>{ASIDE}</div><div class=b><h1>Title</h1>
        <div><p>{FIRST}</div><h2>Part two</h2><div><p>{SECOND}</div><ul><li>one<li>two</ul>
        <div><p>{THIRD}</div></div><div class=c><p>{ASIDE}</div>""",
    "table layout": f"""<table><tr><td class=l><ul>{MENU}</ul>{ASIDE}
        <td class=r><h1>Title</h1>{BODY}<tr><td>{ASIDE}</table>""",
    "form around the page": f"""<form id=page><div id=menu>{ASIDE}</div>
        <div><h1><a href="/">Title</a></h1>{BODY}<ol>{MENU}</ol></div></form>""",
    "a telling word on the article": f"""<div>{ASIDE}</div>
        <article class="post comments-open"><h2>Title</h2>{BODY}</article><div>{ASIDE}</div>""",
    "telling words around it": f"""<div class="content-sidebar-wrap">
        <article class="post comments-open"><h2>Title</h2>{BODY}</article>
        <div class="sidebar"><p>{REMARK}</div></div><div>{ASIDE}</div>""",
    "hints in another language": f"""<article><h1>Title</h1>
        {BODY.replace("<h2>", f'<div class="werbung"><p>{ASIDE}</div><h2>')}
        <div id="kommentare"><h3>Kommentare</h3>{f"<p>{prose(7, 40)}" * 4}</div></article>""",
    "comments in a section of the article": f"""<article><h1>Title</h1>
        <div class="werbung">{ASIDE}</div>{BODY}
        <section id="kommentare"><h2>Kommentare</h2>{f"<p>{prose(7, 40)}" * 3}</section>""",
    "letters after the text": f"""<main><h1>Title</h1>{BODY}<h3>Letters</h3>
        <ul>{f"<li>{prose(8, 40)}" * 4}</ul><ol>{"<li><b>Someone</b><p>Fine." * 3}</ol></main>""",
    "a teaser in an article tag": f"""<div class=story><h1>Title</h1>{BODY}</div>
        <article><h2>Elsewhere</h2><p>{prose(9, 40)}</article>""",
    "headings over lists of links": f"""<article><h1>Title</h1>{BODY}
        <h2>Elsewhere</h2><ul>{MENU}</ul><h2>Most read</h2><ol>{MENU}</ol></article>""",
    "a heading over links and text": f"""<article><h1>Title</h1>
        {BODY.replace("</h2>", f"</h2><ol>{MENU}</ol>")}</article>""",
    "a variant of the container with the title": f"""<div class=box><h1>Title</h1>{BODY}</div>
        <div class="box kommentare"><p>{prose(7, 40)}</div>""",
    "a variant that is named as furniture": f"""<div><h1>Title</h1><div class=box>{BODY}</div>
        <div class="box comments"><p>{prose(7, 40)}</div></div>""",
    "a header beside the text": f"<div class=post><header><h1>Title</h1></header>{BODY}</div>",
    "a logo and a lesser title": f"""<div id=top><h1><a href="/">Site</a></h1></div>
        <div class=post><h2>Title</h2><div class=text>{BODY}</div></div>""",
    "an inline advert and a named header": f"""<article><div class="entry-header"><h1>Title</h1>
        </div><span class="ad">{ASIDE}</span>{BODY}<button>Like</button></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    ("passage", "blocks"),
    [
        (
            f"""<section id="social-impact"><h2>Impact</h2><p>{ASIDE}</section>
            <section id="related-work"><p>Little.</section>""",
            ["Impact", ASIDE, "Little."],
        ),
        ('<h2 id="comments">Comments</h2><p>None.', ["Comments", "None."]),
        (
            '<p>It is <span class="share-price">42 euros</span> today',
            ["It is 42 euros today"],
        ),
        ('<h2><a href="#s">Sub</a></h2><p>More.', ["Sub", "More."]),
        ("<table><tr><th>a<th>b<tr><td>1<td>2</table>", ["a", "b", "1", "2"]),
        ('<div class="scroll"><pre>x = 1</pre></div>', ["x = 1"]),
        ("<div class=python><div class=colour><pre>x = 1</pre></div></div>", ["x = 1"]),
        (
            "<div class=wide><div class=scroll><table><td>a<td>b</table></div></div>",
            ["a", "b"],
        ),
        (
            "<p>Namely:<div class=points><ul><li>one<li>two</ul></div>",
            ["Namely:", "one", "two"],
        ),
        (
            '<p>In short:<ul class="points"><li>one<li>two</ul>',
            ["In short:", "one", "two"],
        ),
        ('<ul class="plain-list"><li>one<li>two</ul>', ["one", "two"]),
        (f"<div><h2>More</h2><p>{REMARK[:600]}.</div>", ["More", f"{REMARK[:600]}."]),
        (f'<section id="further-work"><p>{ASIDE}</section>', [ASIDE]),
        (
            "<figure><img><figcaption>A view</figure><blockquote><p>So.",
            ["A view", "So."],
        ),
    ],
)
def test_preserves_content_in_middle_and_at_end_of_article(container, passage, blocks):
    for trailing_blocks in ([THIRD], []):
        body = f"<p>{FIRST}<p>{SECOND}</p>{passage}{''.join(f'<p>{text}' for text in trailing_blocks)}"
        page = (
            f"<ul>{MENU}</ul><{container}><h1>Title</h1>{body}</{container}><p>{ASIDE}"
        )
        assert extract_content_blocks(page) == [
            "Title",
            FIRST,
            SECOND,
            *blocks,
            *trailing_blocks,
        ]


@pytest.mark.parametrize("size", [2, 12])
@pytest.mark.parametrize(
    "head",
    [
        "<div class=head><h1>Title</h1><p>{}</div><div class=body>",
        "<div><h1>Title</h1><p>{}</div><div>",
        "<h1>Title</h1><div class=lead>{}</div><div class=body>",
        "<div class=head><h2>Title</h2><p>{}</div><div class=body>",
        "<article><header><h1>Title</h1><address>By someone</address><p>{}</header><div>",
    ],
)
def test_preserves_title_and_lead_outside_body_container(head, size):
    paragraphs = [prose(seed, 50) for seed in range(size)]
    page = f"<div>{head.format(THIRD)}<p>{'<p>'.join(paragraphs)}</div></div><div>{ASIDE}</div>"
    assert extract_content_blocks(page) == ["Title", THIRD, *paragraphs]


@pytest.mark.parametrize(
    "page",
    [
        """<h1>Title</h1><div class="text first"><p>{}</div><div class=text><p>{}</div>
        <div class=werbung>Buy now.</div><div class="text text--last"><h2>End</h2><p>So.</div>""",
        """<div class=part><h1>Title</h1><p>{}<p>{}</p>
        <div class=part><h2>End</h2><p>So.</div></div>""",
    ],
)
def test_preserves_short_final_section_in_separate_container(page):
    paragraphs = [prose(seed, 50) for seed in range(8)]
    page = f"<div>{page.format(ASIDE, '<p>'.join(paragraphs))}</div><div>{THIRD}</div>"
    assert extract_content_blocks(page) == ["Title", ASIDE, *paragraphs, "End", "So."]


def make_random_page(rng: Random, ancestors: tuple = ()) -> tuple[str, list[tuple]]:
    """Return randomly nested HTML and each paragraph's text, ancestor (id, class) pairs and tag."""
    page, paragraphs = "", []
    for _ in range(rng.randint(1, 4)):
        if len(ancestors) < 3 and rng.random() < 0.5:
            css_class = rng.choice(["", "", "a", "b"])
            inner_html, inner_paragraphs = make_random_page(
                rng, (*ancestors, (rng.random(), css_class))
            )
            page = f'{page}<div class="{css_class}">{inner_html}</div>'
            paragraphs = paragraphs + inner_paragraphs
        else:
            tag = rng.choice(["p", "dd"])
            text = prose(rng.random(), rng.choice([2, 20, 90]))
            page = f"{page}<{tag}>{text}</{tag}>"
            paragraphs = [*paragraphs, (text, ancestors, tag)]
    return page, paragraphs


def reference_main_text(paragraphs: list[tuple], smooth: bool = True) -> list[str]:
    """Score, smooth and threshold paragraphs, computing pairwise boundary decay by brute force."""
    nodes_by_path = defaultdict(list)
    for index, (_, ancestors, tag) in enumerate(paragraphs):
        nodes_by_path[*(css_class for _, css_class in ancestors), tag].append(index)

    def score_text(nodes: list[int]) -> float:
        text = "".join(paragraphs[node][0] for node in nodes)
        return math.sqrt(len(text) * (1 + text.count(".")))

    def score_path(nodes: list[int]) -> float:
        parents = {paragraphs[node][1] for node in nodes}
        return score_text(nodes) / len(parents) ** 0.5 / len(nodes) ** 0.25

    def compute_decay(source: int, target: int) -> float:
        source_ancestors = set(paragraphs[source][1])
        target_ancestors = set(paragraphs[target][1])
        exit_factors = [
            0.2 if css_class else 0.25
            for _, css_class in source_ancestors - target_ancestors
        ]
        return math.prod(
            exit_factors
            + [
                0.2 if css_class else 0.4
                for _, css_class in target_ancestors - source_ancestors
            ]
        )

    def compute_smoothed_score(node: int) -> float:
        sides = (
            [n for n in content_nodes if n < node],
            [n for n in content_nodes if n > node],
        )
        neighbor_score = sum(
            max((compute_decay(n, node) for n in side), default=0) for side in sides
        )
        relative_score = min(
            score_text([node]) * len(best_nodes) / score_text(best_nodes), 1
        )
        return min(neighbor_score * (1 + relative_score**3 / 2), 1) * smooth

    best_nodes = max(nodes_by_path.values(), key=score_path)
    threshold = 0.45 * score_path(best_nodes)
    content_nodes = {
        node
        for nodes in nodes_by_path.values()
        if score_path(nodes) >= threshold
        for node in nodes
    }
    promoted_groups = [
        nodes
        for nodes in nodes_by_path.values()
        if fmean(map(compute_smoothed_score, nodes)) >= 0.45
    ]
    return [
        paragraphs[node][0] for node in sorted(content_nodes.union(*promoted_groups))
    ]


def test_random_pages_match_reference():
    pages = [make_random_page(Random(seed)) for seed in range(300)]
    assert all(
        extract_content_blocks(page) == reference_main_text(paragraphs)
        for page, paragraphs in pages
    )
    assert (
        sum(
            len(reference_main_text(paragraphs)) < len(paragraphs)
            for _, paragraphs in pages
        )
        > 100
    )
    assert (
        sum(
            reference_main_text(paragraphs) != reference_main_text(paragraphs, False)
            for _, paragraphs in pages
        )
        > 50
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b>c<br>d\n\t e&nbsp;</p>", ["abc d e"]),
        ("<p>&lt;p&gt; &amp;amp; &#x41;&#66; &eacute; 1 < 2", ["<p> &amp; AB é 1 < 2"]),
        (
            '<script>"</p><p>no"</SCRIPT ><style>p{}</style><p id="a>b">yes<!-- <p>no -->',
            ["yes"],
        ),
        ("<article><p><b>one<br><p>two</div></span></article>", ["one", "two"]),
        (
            f"<nav>{ASIDE}</nav><div class=ad>{REMARK}</div><article><p>Hm.</article>",
            ["Hm."],
        ),
        (
            f"<article><h1>T</h1><p>{ASIDE}</article><div class=x><p>{SECOND}",
            ["T", ASIDE],
        ),
        (
            f"<div><h1>T</h1><p>{ASIDE}</div><div class=user-comments><p>{SECOND}",
            ["T", ASIDE],
        ),
        (f"<nav>{ASIDE}</nav><article></article><footer>{ASIDE}</footer>", []),
        (f"<ul>{MENU}</ul>", []),
        ("one</p>two", ["one", "two"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("plain text", ["plain text"]),
        ("<p>cut <a href='x", ["cut"]),
    ],
)
def test_handles_markup_edge_cases(page, blocks):
    assert extract_content_blocks(page) == blocks


HTML_FRAGMENTS = "< > </ <p> </p> <li> <td> <tr> <h1> <form> <!-- --> <script> <a href= \" ' & ; x".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_malformed_html_yields_nonempty_normalized_blocks(page):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_content_blocks(page)
    )


def article(page: str) -> str:
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_extracts_sample_pages_without_semantic_hints(sample_dir):
    for page in (page["html"] for page in read_raw_rows(sample_dir, "pages")):
        stripped_page = re.sub("(</?)(?:article|nav|footer|div)[^>]*", r"\1div", page)
        assert " ".join(extract_content_blocks(stripped_page)) == article(page)


def test_visible_text_is_filtered_only_by_score(sample_dir, monkeypatch):
    page = read_raw_rows(sample_dir, "pages")[0]["html"]
    visible_blocks = [
        node.text for node in parse_outline(page) if isinstance(node, Block)
    ]
    assert (
        extract_content_blocks(page, threshold=0) == visible_blocks
        and "©" in visible_blocks[-1]
    )
    monkeypatch.setattr(main_text, "_fused_ratios", lambda nodes, among: 0)
    assert extract_content_blocks(LAYOUTS["no hints"]) == ["Title"]


def test_query_extracts_articles_without_shuffle(spark, sample_dir):
    texts = {
        page["page_id"]: article(page["html"])
        for page in read_raw_rows(sample_dir, "pages")
    }
    result = queries.page_texts(spark, sample_dir)
    expected = sorted((page_id, text, len(text)) for page_id, text in texts.items())
    assert rows(result, "page_id", "text", "n_chars") == expected
    assert "Exchange" not in get_executed_plan(result)


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 50_000 + "deep" + "</b>" * 50_000
    long_page = f"<p>{FIRST}" * 10_000
    records = [
        (1, None),
        (2, ""),
        (3, nested_page),
        (4, long_page),
        (None, "<p>same"),
        (None, "<p>same"),
    ]
    pages = with_clashing_columns(
        create_local_df(spark, records, "page_id long, html string")
    )
    actual = [
        blocks for _, blocks in rows(extract_main_text(pages), "page_id", "blocks")
    ]
    assert actual == [[], [], ["deep"], [FIRST] * 10_000, ["same"], ["same"]]
    assert extract_main_text(pages.limit(0)).count() == 0
