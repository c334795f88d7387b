"""All pages, hosts and reader comments here are made up for the tests."""

import html
import re

import pytest

from hailgrid.llm import queries
from hailgrid.llm.articles import extract_article_text
from hailgrid.llm.html_tree import parse
from hailgrid.llm.site_templates import extract_articles
from tests.support import bag, records, rows, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BODY = "<h1>Title</h1><p>The first paragraph is long enough.</p><p>So is the second paragraph.</p>"
ARTICLE = "Title\nThe first paragraph is long enough.\nSo is the second paragraph."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"
COMMENT = (
    "<p>A reader disagrees with all of this, and does so at remarkable length.</p>"
)


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>Legal",
        f"<main>{BODY}<aside>See also</aside><form>Sign up<input></form></main><p>Imprint",
        f"<div>{MENU}</div><div><div>{BODY}</div><div>Buy this now</div></div>",
        f"<div class='cookieBanner'>We use cookies</div><div id=story>{BODY}</div>",
        f"<div class='page has-sidebar'>{BODY}<div class='side-bar'>Popular</div></div>",
        f"<form id=page><div role=navigation>Up</div>{BODY}</form>",
        f"<article>{BODY}<section id='comments'>{COMMENT * 9}</section></article>",
        f"<div>{BODY}</div><div class='comment-list'><article>{COMMENT * 9}</article></div>",
        f"<article>{BODY}<div class='ad-slot'>Advert</div><p hidden>Secret</p></article>",
        f"<article>{BODY}</article><article><h2>Teaser</h2><p>Another story</p></article>",
        f"<div class=x1>{BODY}</div><div class=x2><div>{COMMENT}</div><div>{COMMENT}</div></div>",
        f"<div id=topnav>Up</div><p class=cookiebar>OK</p>{BODY}<h3 id=commentlist>3 replies</h3>",
        f"<table><tr><td>{MENU}<td>{BODY}</table>",
        f"<TITLE>Tab</TITLE><script>x='</p><p>no'</script><!-- <p>no --><style>p{{}}</style>{BODY}",
        f"<div title='a > b'>{BODY}<svg><text>chart</text></svg><button>More</button><script>cut",
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_article_text(parse(page)) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a \n\t b&nbsp;c &amp;amp; &#233;&#x4e2d; &lt;p&gt; </p>",
            "a b c &amp; é中 <p>",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a><p><b>next<br>line",
            "unbroken link\nnext\nline",
        ),
        ("one<div>two</div>three</span></div>", "one\ntwo\nthree"),
        (
            "<article><ul><li><a href=x>source</a><li>1 < 2</ul></article>",
            "source\n1 < 2",
        ),
        (
            "<p>seen<span style='display: none'>un<span>se</span>en</span> again",
            "seen again",
        ),
        (
            "<article><header><h1>Title</h1></header><p>x</p><p>x</p></article>",
            "Title\nx\nx",
        ),
        ("<p>cut off <a href='", "cut off"),
        pytest.param("<p>&#" + "9" * 5000, "\ufffd", id="endless character number"),
        (
            "<article><p class=overflow-hidden>short</article><div>A longer blurb</div>",
            "short",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_blocks_are_decoded_and_joined(page, text):
    assert extract_article_text(parse(page)) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<", "<a b='", "<!--", "<script>", "</div>", "<b "]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert extract_article_text(parse(f"<p>kept</p>{unit * 50_000}end")).startswith(
        "kept"
    )


@pytest.mark.parametrize("broadcast_subtrees", [0, 100], ids=["joined", "broadcast"])
def test_removes_repeated_boilerplate_per_host(spark, broadcast_subtrees):
    def make_page(story_id: int, include_quote: bool = False) -> str:
        quoted = "<p>A saying.</p>" * include_quote
        return f"<div><div>Since 1901</div><p>Story {story_id}.</p>{quoted}<p>Write to us.</p></div>"

    base_urls = ["https://one.example/", "http://user@WWW.one.example:80?page="]
    cases = [
        *(
            (
                f"{base_urls[n % 2]}{n}",
                make_page(n, n < 4),
                f"Story {n}." + "\nA saying." * (n < 4),
            )
            for n in range(7)
        ),
        *[("https://one.example/copied", make_page(7), "Story 7.")] * 40,
        *(
            (url, make_page(8), "Since 1901\nStory 8.\nWrite to us.")
            for url in ("//two.example", None)
        ),
        ("https://one.example/empty", None, ""),
        ("not an address", "", ""),
        ("https://three.example", "<p>word" * 100_000, "\n".join(["word"] * 100_000)),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(None, url, markup) for url, markup, _ in cases]
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS _host", "3 AS text")
    articles_df = extract_articles(pages_df, broadcast_subtrees=broadcast_subtrees)
    assert sorted(articles_df.columns) == sorted(pages_df.columns)
    expected = [(url, 1, 2, text) for url, _, text in cases]
    assert rows(articles_df, "url", "host", "_host", "text") == bag(*expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_every_article_in_full_dataset(spark, four_cities):
    def build_expected_record(page: dict) -> dict:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    pages = records(queries.read(spark, four_cities, "pages").orderBy("page_id"))
    actual = sorted(
        records(queries.page_articles(spark, four_cities)), key=lambda r: r["page_id"]
    )
    assert actual == [build_expected_record(page) for page in pages]
