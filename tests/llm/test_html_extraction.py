"""All pages in this module are synthetic test data, some with deliberately malformed markup."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulsight.llm.html_extraction import (
    _extract_page_text,
    extract_main_text,
    find_consensus_paths,
)
from haulsight.llm.queries import page_texts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    collect_by_key,
    make_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
NAV_MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About</a><li><a href=/c>Contact us today</a></ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><h1>A &amp; B</h1><p>c<b>d</b>\n e<br>f&#233;&nbsp;&lt;p&gt;<p>g</article>",
            "A & B cd e fé <p> g",
        ),
        (
            "<header>Site</header><nav>Go</nav><main><p>Text</main><aside>Long aside</aside><footer>End</footer>",
            "Text",
        ),
        (
            '<title>T</title><style>p{}</style><script>var t="</p>";</script><!-- <p>x --><p>Text',
            "Text",
        ),
        (
            '<article><p>a</p><div class="ad-slot">Buy</div><p>b</p><form><p>Sign up<input></form></article>',
            "a b",
        ),
        (
            '<article>a<section id="comments"><article class=comment>A remark</article></section></article>',
            "a",
        ),
        (
            '<div class="cookie-notice">We use many cookies</div><div><p>a</p><p hidden>x<p>b</div>',
            "a b",
        ),
        (
            f"<div>{NAV_MENU_HTML}</div><div><p>See <a href=x>this</a>.</p></div>",
            "See this.",
        ),
        (
            '<form><div class="has-sidebar"><main><p>Inside</p></main><div class=sidebar>Other</div></div>',
            "Inside",
        ),
        ('<div class="sidebar-left"><article><h1>T</h1><p>a</article></div>', "T a"),
        (
            "<article><h1>T</h1><div><p>one two three four five</p></div><table><tr><td>1<td>2</table></article>",
            "T one two three four five 1 2",
        ),
        (
            '<article><p>a<span class="share">x<span>y</span>z</span>b <button>Like</button>c</article>',
            "ab c",
        ),
        (
            "<article><p><a href=1>one</a> <a href=2>two</a> <a href=3>three</a></p></article>",
            "one two three",
        ),
        ('<ARTICLE><P title="a > b">1 < 2</div></P><svg/>3<img alt="x"><p', "1 < 2 3"),
        ("plain text", "plain text"),
        ("", ""),
    ],
)
def test_extracts_page_text_without_host_consensus(page, text):
    assert _extract_page_text(page, ())[0] == text


@pytest.mark.parametrize(
    "page",
    [
        "<article><header><p>News</p><h1>Title</h1><h3>By someone</h3></header><p>{body}</article>",
        '<div class=post><div class="entry-header"><h2>Title</h2>Monday</div><div class=text><p>{body}</div></div>',
        "<header><h1>Site</h1></header><div class=a><h1>Title</h1><div class=b><div class=c><p>{body}",
        "<div><h1>Site</h1><div><h2>Title</h2><p>{body}</div></div>",
        "<div><div class=row><h1>Title</h1></div><div class=row><p>{body}</div></div>",
        '<article class="post tag-social category-ads comments-open"><h1 id="social-life">Title</h1><p>{body}',
        "<article><h1>Title</h1><p>{body}<ol class=commentlist><li>{other}</ol><div class=userComments>{other}",
        '<article><h1>Title</h1><div class="comments-header"><h2>Remarks</h2></div><header hidden><h1>x</header>{body}',
        "<div id=topnav>{other}</div><div class=hasSidebar><h1>Title</h1><p>{body}<ins class=adsbygoogle>Buy</ins>",
        "<article><h1>Title</h1><p>{body}</article><aside><article><h1>Teaser</h1><p>{other}</article></aside>",
    ],
)
def test_extracts_headline_and_body_from_common_templates(page):
    assert (
        _extract_page_text(
            page.format(body=generate_text("body"), other=generate_text("other", 200)),
            (),
        )[0]
        == f"Title {generate_text('body')}"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x ",
        "<a ",
        "<!--",
        "</b>",
        '<p class="',
        "<script>",
        "<",
        "<span class=ad>",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    _extract_page_text(piece * 50_000, ())
    assert time.process_time() - start < 5


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <nav> <main> <td> <svg> </svg> <b> </b> x &amp < >".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = _extract_page_text("".join(fragments), ["/div"])[0]
    assert text == " ".join(text.split())


def test_host_consensus_overrides_page_level_heuristic(spark, any_plans):
    def make_page(page_id: int, article: str, teaser: str) -> str:
        return f'<div class="b{page_id}"><p>{article}</div><div class="x"><p>{teaser}</div>'

    pages = [
        (
            n,
            f"http://Site.test/{n}",
            make_page(n, generate_text(n), generate_text(-n, 5)),
        )
        for n in range(1, 9)
    ]
    long_teaser_page = make_page(9, "Short news.", generate_text("teaser"))
    pages += [
        (9, "http://site.test/9", long_teaser_page),
        (10, "http://other.test/", long_teaser_page),
    ]
    pages += [(11, "http://site.test/11", make_page(11, "", "Teaser"))]
    pages += [(12, "http://site.test/12", "<main>Own layout</main>")]
    rows_by_id = collect_by_key(
        extract_main_text(make_df(spark, pages, PAGES_SCHEMA)), "page_id"
    )
    assert [tuple(rows_by_id[n][-3:]) for n in (1, 9, 10, 11, 12)] == [
        (generate_text(1), "/div.b#", True),
        ("Short news.", "/div.b#", True),
        (generate_text("teaser"), "/div.x", False),
        ("", "/div.b#", True),
        ("Own layout", "/main", False),
    ]


def test_consensus_ignores_long_boilerplate_repeated_on_every_page(spark):
    boilerplate = generate_text("legal", 300)
    pages = [
        (
            n,
            "http://a.test/",
            f"<div class=t>{generate_text(n, 20)}</div><div class=l>{boilerplate}</div>",
        )
        for n in range(6)
    ]
    assert_rows_equal(
        find_consensus_paths(make_df(spark, pages, PAGES_SCHEMA)),
        [("a.test", ["/div.t"])],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    pages = [
        (1, None, None),
        (2, "no url", ""),
        (None, "http://a/", "<p>x"),
        (None, "http://a/", "<p>x"),
    ]
    pages_df = add_conflicting_columns(
        make_df(
            spark, [*pages, (3, "http://a/", f"<article>{long_text}")], PAGES_SCHEMA
        )
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text", "host"),
        [
            (page_id, text, "mine")
            for page_id, text in [
                (1, ""),
                (2, ""),
                (None, "x"),
                (None, "x"),
                (3, long_text),
            ]
        ],
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article.replace("<b>", ""))).split()
        )
        return page["page_id"], page["url"], text, len(text)

    result_df = page_texts(spark, data_dir).select("page_id", "url", "text", "n_chars")
    assert_rows_equal(
        result_df, map(build_expected_row, read_sample_rows(data_dir, "pages"))
    )
