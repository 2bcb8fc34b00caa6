"""All sites and pages in this module are synthetic test data."""

import pytest

from cohortlens.llm import dom
from cohortlens.llm.wrappers import extract_main_text
from tests.llm.corpus import generate_text, table


def unmarked_page(n):
    """Build a page without semantic markup, so extraction must compare pages of the same site."""
    links = "".join(
        f'<li><a href="/{n}">{generate_text(n * 9 + i, 3)}</a>' for i in range(4)
    )
    paragraphs = [generate_text(1000 + n * 9 + i, 30) for i in range(1 + n % 4)]
    html = (
        f"<div><ul>{links}</ul></div>{'<div class=k>Sale</div>' * (n % 2)}"
        f"<div><h1>{generate_text(n, 4)}</h1><div>Print this page</div><div><p>{'<p>'.join(paragraphs)}</div>"
        f"<div>{['Buy tea', 'Buy hats'][n % 2]}</div></div>"
        f"<div><div>{generate_text(2000 + n, 9)}</div></div><div>All rights reserved</div>"
    )
    return (
        f"https://Plain.example:8080/{n}?a=b",
        html,
        " ".join([generate_text(n, 4), *paragraphs]),
    )


def make_html_page(n, body_text):
    html = (
        f"<body class=has-sidebar><header><h1>Site</h1></header><nav>{generate_text(n, 3)}</nav><main>"
        f"<article><header><h1>One title</h1></header><p>{body_text}</p><p>A common line.</p>"
        f'<div class="inlineAd">{generate_text(n + 1, 3)}</div><form><p>Sign up</form>'
        f"<section id=comments><article><p>{generate_text(n + 2, 90)}</article></section></article>"
        f"<aside>{generate_text(n + 3, 9)}</aside></main><footer>{generate_text(n + 4, 3)}</footer>"
    )
    return f"http://marked.example/{n}", html, f"One title {body_text} A common line."


def test_extracts_main_text_from_every_page(spark):
    line = generate_text(1, 20)
    cases = [
        *map(unmarked_page, range(12)),
        *[unmarked_page(3)] * 40,
        *(make_html_page(n, generate_text(7, 20)) for n in range(10)),
        *(make_html_page(n, generate_text(n, 20)) for n in range(20, 25)),
        (None, "<p>No <i>host</i>.<ul><li><a href=x>Home</a></ul>", "No host."),
        ("not a url", "just text", "just text"),
        ("http://long.example/", f"<p>{line}</p>" * 20_000, " ".join([line] * 20_000)),
        ("http://deep.example/", "<div>" * 5000 + "deep", "deep"),
        (
            "http://wide.example/",
            "<main>" + "<div>w</div>" * 3000,
            " ".join("w" * 3000),
        ),
        ("http://marked.example/none", None, ""),
        ("http://marked.example/empty", "", ""),
    ]
    rows = [
        (page_id, url, html, None, "w", "t")
        for page_id, (url, html, _) in enumerate(cases)
    ]
    schema = "page_id long, url string, html string, host string, wrapper string, text string"
    actual = extract_main_text(table(spark, rows, schema)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [text for _, _, text in cases]
    assert {(row.host, row.wrapper) for row in actual} == {(None, "w")}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ('<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>no -->a', ["a"]),
        (
            "<p><b>un</b>broken\n\t line<br>next<p>last",
            ["unbroken line", "next", "last"],
        ),
        ("&lt;b&gt; &amp;amp; &#233;&nbsp;x", ["<b> &amp; é x"]),
        ('<P title="a>b">1 < 2</div></P>tail<a href="x', ["1 < 2", "tail"]),
        (
            "<svg/><table><tr><td>a<td>b<tr><td>c</table><script>never closed",
            ["a", "b", "c"],
        ),
    ],
)
def test_parses_text_blocks_from_edge_case_html(markup, blocks):
    assert [block.text for block in dom.parse(markup)[1]] == blocks


def test_tree_matching_pairs_the_most_similar_subtrees_in_order():
    page_tree = dom.parse("<div></div><div><h1></h1><p></p></div><ul></ul>")[
        0
    ].outline()
    seed_tree = dom.parse("<ul></ul><div><h1></h1><ol></ol><p></p></div>")[0].outline()
    assert dom.match_children(page_tree, seed_tree, {}) == (4, {1: 1})
