"""Tests for HTML text extraction. All inline pages are synthetic test data."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import extract_text, extract_main_text
from tests.llm.corpus import create_df, with_conflicting_columns

PROSE = " ".join(
    ["It was one of the days on which the river rose to the edge of the town."] * 4
)
KEYWORDS = "cheap flights hotels cars deals offers coupons discounts vouchers sales outlet bargains"
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"


def extract_expected_article(html: str) -> str:
    """Extract the article text from a sample page, whose markup is regular enough for a regex."""
    article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;amp; b&#x21; &lt;i&gt; &eacute;&#233;</p>", "a &amp; b! <i> éé"),
        (
            "<p> one\n\ttwo <b>th</b>ree<br>four<br> <br>five",
            "one two three four\nfive",
        ),
        (
            "<p>a<script>x = '</p><p>no'</script>b<!-- <p>no --><style>p{}</style>c",
            "abc",
        ),
        ("<P title='a > b'>1 < 2<svg/> 3<svg><text>no</text></svg></P>", "1 < 2 3"),
        ("<header><h1>Title</h1></header><p>Of.<footer>no</footer>", "Title\nOf."),
        ("<p>a<div class='top-ad'>no</div><p hidden>no<p>b<form>no</form>", "a\nb"),
        (
            f"<p>a</p><section id='userComments'><article>{PROSE}</article></section>",
            "a",
        ),
        (
            f"<p>{KEYWORDS}<p><a href='/x'>A source</a><h2>More</h2>{LINKS}",
            f"{KEYWORDS}\nA source",
        ),
        ("<table><tr><td>a<td>b</table><ul><li>c<li>d</ul>", "a\nb\nc\nd"),
        (
            "<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;",
            "\N{REPLACEMENT CHARACTER} A",
        ),
    ],
    ids=range(10),
)
def test_extracts_full_article_element_without_boilerplate(html, text):
    boilerplate = f"<header>Site</header><nav>{LINKS}</nav><aside>{PROSE}</aside><div>{PROSE}</div>"
    page = f"<title>no</title><body class='sidebar'>{boilerplate}"
    page += f"<article class='tag-ads'>{html}</article>"
    assert (
        extract_main_text(f"<form>{page}{boilerplate}</form>")
        == extract_main_text(page + boilerplate)
        == text
    )


def test_short_blocks_inherit_class_from_nearest_classified_neighbours():
    page = (
        f"{LINKS}<div>Log in</div>{LINKS}<div><h1>Flood</h1><p>{PROSE}</p><p>Yes.</p><p>No.</p>"
        f"<p>{PROSE}</p><p>The end.</p></div><div>All rights reserved</div><div>{KEYWORDS}</div>"
    )
    assert extract_main_text(page).split("\n") == [
        "Flood",
        PROSE,
        "Yes.",
        "No.",
        PROSE,
        "The end.",
    ]


def test_drops_blocks_with_high_link_density_or_no_stop_words_between_paragraphs():
    boilerplate = (
        f"<div>{KEYWORDS}</div><div>Hi</div><div><a href='/x'>{PROSE}</a></div>"
    )
    assert (
        extract_main_text(f"<div>{PROSE}</div>{boilerplate}<div>{PROSE}</div>")
        == f"{PROSE}\n{PROSE}"
    )


def test_heuristics_extract_articles_without_semantic_markup(data_dir):
    pages = pq.read_table(data_dir / "sf0.01/pages.parquet")["html"].to_pylist()
    plain_pages = [
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", p)
        for p in pages
    ]
    assert [extract_main_text(page) for page in plain_pages] == [
        extract_expected_article(page) for page in pages
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& a;#-!", "<p", "<a href", "<script", "</div>", "<br>"]
        )
    )
)
@settings(deadline=None)
def test_malformed_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_main_text("<article>" + "".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", "<a b='", "</x>", "<script>", "&", "<"]
)
def test_repeated_unclosed_markup_parses_in_linear_time(piece):
    assert extract_main_text(f"<p>{PROSE}</p>" + piece * 100_000).startswith(PROSE)


def test_extracts_text_from_edge_case_rows_and_preserves_columns(spark):
    htmls = [None, "", f"<nav>{LINKS}</nav>", "<p>Hi", "<p>Hi", f"<p>{PROSE}" * 5000]
    rows = [(None, html) for html in htmls]
    pages = with_conflicting_columns(
        create_df(spark, rows, "url string, html string"), "text"
    )
    result_df = extract_text(pages)
    expected = ["", "", "", "Hi", "Hi", "\n".join([PROSE] * 5000)]
    assert [row.text for row in result_df.collect()] == expected
    assert (
        result_df.columns == pages.columns and extract_text(pages.limit(0)).count() == 0
    )


def test_query_returns_each_sample_article(spark, data_dir):
    pages = queries.read_table(spark, str(data_dir / "sf0.01"), "pages").collect()
    expected = {
        (p.page_id, p.url, text := extract_expected_article(p.html), len(text))
        for p in pages
    }
    assert (
        set(queries.page_texts(spark, str(data_dir / "sf0.01")).collect()) == expected
    )
