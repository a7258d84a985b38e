import html
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithbook.llm.alignment import longest_common_subsequence
from kithbook.llm.corpus import read_pages
from kithbook.llm.extraction import extract_main_text, extract_article_text
from kithbook.llm.html_lines import parse_lines
from kithbook.llm.neighbours import with_neighbours
from kithbook.llm.queries import page_texts
from tests.llm.corpus import add_clashing_columns, create_df, generate_text
from tests.support import collect_row_counts, collect_rows

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)

# Synthetic site templates. Only the last uses markup that separates boilerplate from the article.
LAYOUTS = {
    "flat": "<p>Welcome to us<p>{title}<p>{first}<p>Buy our mugs<p>{second}<p>All rights reserved",
    "nested": """<div class=a><h1>The Daily Site</h1><div>We use biscuits on this site.</div></div>
        <div class=b><div class=c><h2>{title}</h2><p>{first}</p><div>Tell a friend</div>
        <p>{second}</p></div><div class=d><h3>Your views</h3><div><p>{comment}</p></div></div></div>
        <ul><li><a href=/x>{teaser}</a></ul><div>Imprint</div>""",
    "table": """<table><tr><td>Our pages<td><b>{title}</b><p>{first}<p>{second}</td></tr>
        <tr><td>Guest book<tr><td class=g>{comment}</table>""",
    "marked": """<title>{title}</title><nav>{teaser}</nav><main><article><header><h1>{title}</h1>
        </header><p>{first}<div class=adBox>{teaser}</div><p>{second}<p>Print this story</p>
        <article>{comment}</article></article><aside>{comment}</aside></main>
        <form><label>{teaser}</label></form><div id=reader-comments>{comment}</div>""",
}


def _generate_article(seed):
    word_counts = {"title": 4, "first": 30, "second": 20, "comment": 40, "teaser": 5}
    parts = {
        name: generate_text(num_words, 10 * seed + i)
        for i, (name, num_words) in enumerate(word_counts.items())
    }
    return parts, "{title} {first} {second}".format(**parts)


def _extract(spark, pages):
    return collect_row_counts(
        extract_main_text(add_clashing_columns(create_df(spark, pages, PAGE_SCHEMA)))
    )


def test_removes_boilerplate_shared_with_neighbours_and_keeps_article(spark):
    pages, expected = [], {}
    for page_id in range(452):
        # Each section of the single large host uses a different template.
        section, layout = list(LAYOUTS.items())[page_id % 4]
        host = "big.example" if page_id < 444 else f"{section}.example"
        (parts, text), url = (
            _generate_article(page_id),
            f"https://{host}/{section}/{page_id}",
        )
        pages.append((page_id, url, layout.format(**parts)))
        expected[url] = text
    # A line inside an <article> element is removed only if four similar neighbours also contain it.
    marked_urls = sorted(url for url in expected if "/marked/" in url)
    for url in marked_urls[:2] + marked_urls[-4:]:
        expected[url] += " Print this story"
    assert {url: text for _, url, text in _extract(spark, pages)} == expected


def test_preserves_text_of_duplicate_and_edge_case_pages(spark):
    long_text = generate_text(100_000, seed=1)
    cases = [
        (1, "http://a.example/x", "<p>same words</p>", "same words"),
        (1, "http://a.example/x", "<p>same words</p>", "same words"),
        (2, "http://a.example/y", "<p>same words</p>", "same words"),
        (
            3,
            "http://b.example/x?a",
            "<p>the long story<p>1 view",
            "the long story 1 view",
        ),
        (
            4,
            "http://b.example/x?b",
            "<p>the long story<p>2 views",
            "the long story 2 views",
        ),
        (5, None, "<p>shared<p>five", "shared five"),
        (6, None, "<p>shared<p>six", "shared six"),
        (None, "not an address", "bare text", "bare text"),
        (7, "http://c.example/", None, ""),
        (8, "http://c.example/empty", "", ""),
        (9, "http://c.example/long", "<div>".join(long_text.split()), long_text),
    ]
    expected = Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert _extract(spark, [case[:3] for case in cases]) == expected


def test_empty_input_produces_empty_output(spark):
    assert not _extract(spark, [])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;\n\t b&#33; &eacute; </p>", "a & b! é"),
        ("<p>un<b>bro</b>ken<br>next", "unbroken next"),
        ("<script>x = '</p>'</script><style>p{}</style><!-- no -->yes", "yes"),
        (
            "<p>see <a href=/x>this</a></p><div><a href=/y>Home</a> | <a href=/z>Up</a>",
            "see this",
        ),
        (
            "<div hidden>no</div><p style='display: none'>no<p>yes <span class=ad>no</span>",
            "yes",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</p></div></form>",
            "Title Body",
        ),
        (
            "<div class='page with-sidebar'><p>Body</div><div class=sidebar>no</div>",
            "Body",
        ),
        (
            "<div>no</div><main><header><h1>Title</h1></header><p>Body</main>no",
            "Title Body",
        ),
        ("<div>a teaser</div><article><p>Body</article>", "Body"),
        ("</div><![odd[ x ]]><p>cut off <", "cut off <"),
    ],
)
def test_extracted_text_follows_browser_rendering(markup, text):
    assert extract_article_text(parse_lines(markup), []) == text


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = Counter()
    for page_id, url, markup in collect_rows(read_pages(spark, sample)):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(page_texts(spark, sample)) == expected


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[i] in right_iter for i in positions)
    assert len(positions) == lcs_length(0, 0)


def test_finds_neighbours_across_partition_boundaries(spark):
    values = [-1] * 40 + sorted(i % 700 for i in range(1_000))
    df = spark.createDataFrame([(None if v < 0 else v,) for v in values], "value int")
    result_df = with_neighbours(
        df, ["value"], F.coalesce("value", F.lit(-1)), [-2, 0, 1]
    )
    padded = [None, None, *values, None]
    expected = Counter(
        (padded[i], value, padded[i + 3]) for i, value in enumerate(values)
    )
    assert (
        Counter(
            tuple(neighbours) for (neighbours,) in collect_rows(result_df, "neighbours")
        )
        == expected
    )
