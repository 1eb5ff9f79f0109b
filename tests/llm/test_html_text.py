"""Tests for main text extraction and boilerplate removal on synthetic pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcast.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import make_text
from tests.support import assert_same_rows, make_df

BLOCKS = ["A headline", make_text(1, 70), "Short.", make_text(2, 50), make_text(3, 60)]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{i}">{make_text(i, 2)}</a>' for i in range(8))
ASIDE = make_text(4, 25)
COMMENTS = "".join(
    f'<div><a href="/u">reader</a> <span>today</span><p>{make_text(i, 30)}</p></div>'
    for i in range(9)
)
TEASER = "<h1>Teaser</h1><p>One line.</p>"
OPENING = HEADLINE + "".join(PARAGRAPHS[:3])
ENDING = PARAGRAPHS[3]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header>{HEADLINE}</header>{PARAGRAPHS[0]}<aside>{ASIDE}</aside>{"".join(PARAGRAPHS[1:])}
        <div class="shareBar">{ASIDE}</div><form><label>{ASIDE}</label></form><footer>{ASIDE}</footer></article>
        <section id="comments">{COMMENTS * 5}</section></main><footer>{ASIDE}</footer>""",
    "named boxes": f"""<div class="cookie-notice">{ASIDE}</div><div class="page with-sidebar"><ul id="menu">{LINKS}</ul>
        <div class="post">{HEADLINE}{PARAGRAPHS[0]}<div class="ad">{ASIDE}</div>{"".join(PARAGRAPHS[1:])}</div>
        <div class="sidebar"><p>{ASIDE}</p></div><div class="comments">{COMMENTS}</div></div>""",
    "nameless boxes": f"""<div><ul>{LINKS}</ul></div><div>{ASIDE}</div><div><div>{HEADLINE}{BODY}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div><div>{COMMENTS}</div></div><div>{ASIDE} <a href="/">Home</a></div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{HEADLINE}{BODY}
        <tr><td>{make_text(5, 6)} <a href="/">Home</a></table>""",
    "headline apart": f"<div><ul>{LINKS}</ul></div><div>{HEADLINE}<div>{BODY}</div></div><div>{make_text(5, 6)}</div>",
    "sections": f"""<div><ul>{LINKS}</ul></div><div>{HEADLINE}<section>{PARAGRAPHS[0]}</section>
        <section>{PARAGRAPHS[1]}</section><section>{"".join(PARAGRAPHS[2:])}</section></div>""",
    "inside a form": f"<form><nav><ul>{LINKS}</ul></nav><div>{HEADLINE}{BODY}</div></form>",
    "bare": HEADLINE + BODY.replace("</p>", ""),
    "teaser after": f"<div>{HEADLINE}{BODY}</div><article>{TEASER}</article>",
    "teaser before": f"<article>{TEASER}</article><div>{HEADLINE}{BODY}</div>",
    "teaser in main": f"<main>{TEASER}</main><div>{HEADLINE}{BODY}</div>",
    "split article": f"""<nav><ul>{LINKS}</ul></nav><article>{OPENING}</article><div class="ad">{ASIDE}</div>
        <article>{ENDING}</article><article>{TEASER}</article>""",
    "ending outside main": f"<main>{OPENING}</main><div>{ENDING}</div>",
    "loose ending": f"<nav><ul>{LINKS}</ul></nav><article>{OPENING}</article>{ENDING}",
    "wrapped parts": f"""<nav><ul>{LINKS}</ul></nav><article>{HEADLINE}{"".join(PARAGRAPHS[:2])}</article>
        <div><div>{PARAGRAPHS[2]}</div><div>{ENDING}</div></div>""",
    "only the headline in an article": f"<article>{HEADLINE}</article><div>{BODY}</div>",
    "unclosed in an article": f"<article>{OPENING}<p><b>{BLOCKS[4]}<br></article><div>an outside text</div>",
}

TAGS = "div p a li td tr h1 main article nav form b svg br".split()
MALFORMED_HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ('<{} href="" class>', "</{}>", "<{}/>", "{} here", " < &#")
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    head = '<!DOCTYPE html><head><title>Title</title><style>p {}</style><script>let end = "</p>";</script></head>'
    assert (
        main_text(f"{head}<body><!-- note -->{LAYOUTS[layout]}</body>").split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t b&nbsp;&amp; &lt;c&gt; &#233;&#x1F600; </p>", "a b & <c> é😀"),
        (
            '<p>un<b>broken</b> <a href="/">link</a>.<br>next</p><ul><li>a<li>b</ul>',
            "unbroken link.\nnext\na\nb",
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>bold</p></article><div>a longer outside text</div>",
            "T\nopen\nbold\na longer outside text",
        ),
        (
            '<p>seen<span hidden>not</span><span style="display: none">not</span></p><p>cut <a hre',
            "seen\ncut",
        ),
        ("<![weird[ x ]]></div></b>plain 1 < 2", "plain 1 < 2"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "inline",
        "unclosed",
        "hidden",
        "stray",
        "huge reference",
        "furniture only",
        "deep",
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_parses_malformed_html_without_blank_lines(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 300_000)
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>a</p>", ""),
        (None, "<p>a</p>", ""),
        (3, f"<p>{long_text}", ""),
    ]
    pages = make_df(spark, "page_id long, html string, text string", rows)
    assert_same_rows(
        extract_main_text(pages),
        [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, long_text)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []
