"""Tests for main-text extraction. All sites, articles and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presslens.llm import outlines, queries, site_templates
from presslens.sources.tables import literal_table
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows

MARKUP = [
    (
        "<p>a &amp; b&nbsp;&#233;\n\t c<p>un<b>bro</b>ken<br>line",
        "a & b é c unbroken line",
    ),
    (
        "<title>t</title><style>p{}</style><p>a<script>x='</p>'</script>b<!-- c -->",
        "ab",
    ),
    ("<header>h</header><nav>n</nav><div>text</div><aside>s</aside><footer>f", "text"),
    (
        "<p>out<article><header><h1>T</h1></header><p>in<footer>f</footer></article>out",
        "T in",
    ),
    (
        "<article>a<div class='x adSlot'>buy</div>b<span class=ad>buy</span></article>",
        "a b",
    ),
    ("<article>a</article><div id=comments><article><p>reply</article></div>", "a"),
    (
        "<form><div class=sidebar-left><main><p>a</main></div></form><form>name</form>",
        "a",
    ),
    ("<article class=comments-open><h1>T</h1>a<article class=comment>b", "T a"),
    ("<form><div class=menu>m</div><h1>T</h1><p>a</form>", "T a"),
    ("<div class='has-sidebar shadow loaded'><p>a</p><p hidden>b</p><p>c</div>", "a c"),
    ("<ul><li><a>Home</a><li><a>News</a></ul><p>See <a>this</a> page", "See this page"),
    (
        "<table><tr><td>1<td class=nav>2<tr><td>3</table></div></span>4 < 5<![odd]>",
        "1 3 4 < 5",
    ),
    ("<div>" * 20_000 + "deep", "deep"),
]
FRAGMENTS = [*"<>;pab 9", "</", "<!", "<![", "&#", "div", "svg", " hidden"]


def texts(spark, rows):
    pages = with_conflicting_columns(
        literal_table(spark, rows, "page_id long, url string, html string")
    )
    return site_templates.extract_main_text(pages).select("page_id", "text")


def make_page(*paragraphs):
    """Build an HTML page whose boilerplate cannot be identified from its markup alone."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div class=k1>Welcome</div><div class=k2>{body}</div><div><p>Our imprint</p></div>"


@pytest.mark.parametrize(("markup", "text"), MARKUP, ids=range(len(MARKUP)))
def test_outline_extracts_main_text_from_single_page(markup, text):
    assert " ".join(filter(None, outlines.outline(markup).blocks)) == text


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_outline_handles_malformed_html(markup):
    blocks, subtrees = outlines.outline(markup)
    assert all(0 <= tree.first < tree.last <= len(blocks) for tree in subtrees)


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_removes_only_boilerplate_repeated_across_many_pages_of_same_host(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    cases = []
    for n in range(20):
        content = [random_text(30, n), *["A quoted line."] * (n % 2)]
        cases.append(
            (
                f"https://Big.example:80/{n}",
                make_page(*content, "Follow us"),
                " ".join(content),
            )
        )
    full_text = "Welcome Story Our imprint"
    cases += [("http://single.example/", make_page("Story"), full_text)]
    cases += [
        (f"http://copies.example/{n}", make_page("Story"), full_text) for n in range(9)
    ]
    cases += [(None, make_page(f"{n}"), f"Welcome {n} Our imprint") for n in range(5)]
    for n in range(9):
        revision = f"<article><p>{random_text(40, 0)}</p><p>Update {n}</p></article>"
        cases.append(
            (
                f"http://revised.example/{n}",
                revision,
                f"{random_text(40, 0)} Update {n}",
            )
        )
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(cases)]
    assert_same_rows(texts(spark, rows), [(n, case[2]) for n, case in enumerate(cases)])


def test_handles_edge_cases_and_empty_input(spark):
    paragraphs = [random_text(10, n) for n in range(30_000)]
    rows = [(1, "", None), (None, None, ""), (2, "x y", "plain"), (2, "x y", "plain")]
    expected = [
        (1, ""),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
        (3, " ".join(paragraphs)),
    ]
    assert_same_rows(
        texts(spark, [*rows, (3, "//a", "<p>".join(paragraphs))]), expected
    )
    assert texts(spark, []).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, given_dir):
    expected = []
    for row in read_table_rows(given_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(
        queries.main_texts(spark, given_dir).drop("n_template_subtrees"), expected
    )
