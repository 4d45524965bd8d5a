"""Tests for boilerplate removal based on entropy and markup. All pages are synthetic."""

import html
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import random_text, stored_rows
from windtally.llm.jobs import page_texts
from windtally.llm.page_outline import Outline
from windtally.llm.style_tree import extract_main_text


def run_text_extraction(spark, rows, **options) -> list:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pages_df = spark.createDataFrame(table).selectExpr(
        "*", "1 AS host", "NULL AS layout", "2 AS text"
    )
    return (
        extract_main_text(pages_df.repartition(3), **options)
        .orderBy("page_id")
        .collect()
    )


def test_job_extracts_only_article_text(spark, sample):
    expected = []
    for page_id, url, page in stored_rows(sample, "pages", ("page_id", "url", "html")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(map(tuple, page_texts(spark, sample).collect())) == sorted(expected)


@pytest.mark.parametrize("markup_priors", [False, True])
def test_entropy_removes_boilerplate_without_markup_hints(spark, markup_priors):
    slogan = random_text(-1, 30)
    legal_notice = random_text(-2, 200)

    def render_page(n):
        story = f"<h2>Summary</h2><p>{random_text(n, 40)}</p>"
        return f"{slogan}<div>Today: topic {n % 2}</div><div>{story}</div><div><p>{legal_notice}</div>"

    rows = [
        (n, f"https://User@Site.example:80/{n}", render_page(n)) for n in range(10, 40)
    ]
    rows.append((99, "http://other.example/", render_page(99)))
    *site_rows, other_site_row = run_text_extraction(
        spark, rows, markup_priors=markup_priors
    )
    assert [row.text for row in site_rows] == [
        f"Summary {random_text(n, 40)}" for n in range(10, 40)
    ]
    assert other_site_row.text.startswith(slogan) and other_site_row.text.endswith(
        legal_notice
    )


def test_retained_blocks_match_reference_entropy_threshold(spark):
    n_pages = 60
    blocks = [
        [f"box {k} text {'x' * (n % k)}." for n in range(n_pages)] for k in range(1, 61)
    ]

    def compute_importance(texts: list[str]) -> float:
        weighted_entropy = sum(
            len(text) * math.log(texts.count(text), n_pages) for text in texts
        )
        return 0.3 + 0.7 * (1 - weighted_entropy / sum(map(len, texts)))

    expected_blocks = [texts for texts in blocks if compute_importance(texts) >= 0.8]
    pages = ["".join(f"<div>{text}</div>" for text in texts) for texts in zip(*blocks)]
    actual = run_text_extraction(
        spark, [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    )
    assert 10 < len(expected_blocks) < 50
    assert [row.text for row in actual] == list(map(" ".join, zip(*expected_blocks)))


def test_markup_priors_remove_non_repeating_boilerplate(spark):
    page = """<html><head><title>Tab</title></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <div class="page with-sidebar"><ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>
        <article><header><h1>The headline</h1></header><p>First <a href="/x?a>b">li</a>nked part.
        <div class="ad-slot-3">Buy now</div><p hidden>Unseen</p><table><tr><td>a<td>b</table>
        <p>STORY</p><section id="comments"><article><p>Nice post</p></article></section></article>
        <aside>More stories</aside></div><form><label>Search</label></form>
        <footer>Imprint</footer>"""
    (row,) = run_text_extraction(
        spark, [(1, "http://a.example", page.replace("STORY", random_text(1, 40)))]
    )
    assert row.text == f"The headline First linked part. a b {random_text(1, 40)}"


def test_job_prefers_entropy_over_markup_and_removes_repeated_paragraphs(
    spark, tmp_path
):
    notice = "<p>Subscribe today and never miss a story.</p>"
    layouts = [
        '<article class="post tag-social"><h2>{title}</h2><p>{story}</p></article>',
        "<form><h2>{title}</h2><p>{story}</p><div id=comments><h3>Replies</h3>{talk}</div></form>",
        '<div class="post"><header class="entry-header"><h1>{title}</h1></header>{story}</div>',
        "<header><h2>{title}</h2></header><div>{story}</div>",
        '<div class="has-sidebar"><p>{title}<p>{story}</div>',
        "<article><h1>{title}</h1>" + notice + "<p>{story}</p></article>",
        '<div><h1>{title}</h1><p>{story}</p></div><div class="discussion"><p>{talk}</div>',
    ]
    page_template = (
        "<header><h1>The site</h1></header><nav>Home</nav>{}<div>"
        + random_text(0, 300)
        + "</div>"
    )
    pages, expected = [], []
    for n in range(30 * len(layouts)):
        fields = {
            "title": random_text(n + 0.1, 5),
            "story": random_text(n + 0.2, 60),
            "talk": random_text(-n, 150),
        }
        page = page_template.format(layouts[n // 30].format(**fields))
        pages.append(
            {"page_id": n, "url": f"http://site{n // 30}.example/{n}", "html": page}
        )
        expected.append("{title} {story}".format(**fields))
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    assert [
        row.text for row in sorted(page_texts(spark, str(tmp_path)).collect())
    ] == expected


def test_keeps_article_that_is_identical_on_all_pages(spark):
    page = (
        "<nav>Menu</nav><div class=ad>{}</div><article><p>The one story</p></article>"
    )
    rows = [
        (n, "http://a.example/", page.format(random_text(n, 9))) for n in range(200)
    ]
    assert {row.text for row in run_text_extraction(spark, rows)} == {"The one story"}


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 100_000)
    cases = [
        (1, "http://a.example", None, ""),
        (2, None, "", ""),
        (3, "no url", "just text \U0001f600", "just text \U0001f600"),
        (None, None, "<nav>only a menu</nav>", ""),
        (5, "http://b.example", "<p>twice", "twice"),
        (5, "http://b.example", "<p>twice", "twice"),
        (6, "http://c.example", f"<p>{long_text}", long_text),
        (7, "http://d.example", "<div>" * 5000 + "deep", "deep"),
    ]
    actual = run_text_extraction(spark, [case[:3] for case in cases])
    assert Counter(map(tuple, actual)) == Counter(
        (n, url, text, len(text)) for n, url, _, text in cases
    )
    assert run_text_extraction(spark, []) == []


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a<BR>b</P>c<hr/>d", ["a", "b", "c", "d"]),
        ("un<b>believ</b>able <!-- <p>no --> yes", ["unbelievable yes"]),
        ('<script>x = "</p><p>"</script>a<style>p {}</style>', ["a"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41; &copy", ["<p> &amp; éA ©"]),
        ("1 < 2 and\n\t 3 > 2", ["1 < 2 and 3 > 2"]),
        ("</div></p>a<svg viewBox='0 0 1 1'/>b<script>never closed", ["ab"]),
        ("a<img alt=it's src=x>b<div title=\"cut off", ["ab"]),
    ],
)
def test_parses_malformed_html(page, blocks):
    assert [text for _, text in Outline(page).blocks] == blocks
