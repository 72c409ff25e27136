import html
import random
import re

import pytest

from churnkeel.llm.html_blocks import parse_blocks
from churnkeel.llm.queries import page_texts
from churnkeel.llm.site_templates import extract_main_text
from churnkeel.plans import joins
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_random_text,
    make_frame,
    with_colliding_columns,
)
from tests.support import read_pandas


def pages(spark, rows):
    return make_frame(
        spark,
        ((i, *row) for i, row in enumerate(rows)),
        page_id="bigint",
        url="string",
        html="string",
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<title>t</title><script>'</p>'</script><p> a\n&amp;\tb<b>c</b>&#x41;<br>d<!-- e --><p>f",
            ["a & bcA d", "f"],
        ),
        ("<div>a<p>b</p>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            "<nav><ul><li>a<li>b</nav><p class='top-ad'>c<p class=headline>d<span hidden>e</span>",
            ["d"],
        ),
        (
            "<p>out<article><header><h1>a</h1>by b</header>c<div id=comments><article>d</article></div></article>",
            ["a", "c"],
        ),
        (
            "<div class='has-sidebar'><main>a<form>b</form></main><aside>c</aside></div>",
            ["a"],
        ),
        (
            "<![if x]><![bad[ y ]]><table><tr><td>a<td>b<tr><td>c</table>",
            ["a", "b", "c"],
        ),
        pytest.param("<div>" * 50_000 + "deep", ["deep"], id="deep"),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="endless reference"),
    ],
)
def test_parse_blocks_handles_malformed_html(markup, texts):
    assert [
        block.text for block in parse_blocks(markup) if not block.furniture
    ] == texts


def test_removes_unmarked_boilerplate_by_per_host_frequency(spark):
    rng = random.Random(1)
    adverts = [make_random_text(rng, 9) for _ in range(4)]
    quote = make_random_text(rng, 12)
    articles = [
        [make_random_text(rng, 20), make_random_text(rng, 30)] + [quote] * (i % 4 == 0)
        for i in range(24)
    ]
    layout = "<div class=a><div>Home</div><div>About</div></div><div class=b>{}</div><div class=c>{}<p>Sign up!</div>"
    rows = [
        (
            "http://Site.test/x",
            layout.format(adverts[i % 4], "<p>" + "<p>".join(paragraphs)),
        )
        for i, paragraphs in enumerate(articles)
    ]
    rows.append(("http://other.test/", layout.format("kept", "")))
    extracted = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text.split("\n\n") for row in extracted] == [
        *articles,
        ["Home", "About", "kept", "Sign up!"],
    ]
    assert [row.n_template_blocks for row in extracted] == [4] * 24 + [0]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_removes_menus_from_small_sections_of_large_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic site: one 100-page section, 250 three-page sections, and a two-page section below the template threshold.
    sections = ["large"] * 100 + list(range(250)) * 3 + ["rare"] * 2
    rows = [
        (
            "http://big.test/",
            f"<div class=a>Menu {section}</div><div class=b>Story {i}</div>",
        )
        for i, section in enumerate(sections)
    ]
    rows.append(("http://other.test/", rows[0][1]))
    extracted = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    texts_with_menus = [
        "Menu rare\n\nStory 850",
        "Menu rare\n\nStory 851",
        "Menu large\n\nStory 0",
    ]
    assert sum(row.n_template_blocks for row in extracted) == 850
    assert [row.text for row in extracted] == [
        f"Story {i}" for i in range(850)
    ] + texts_with_menus


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    long_page = [f"line {i}" for i in range(40_000)]
    rows = [("http://mirror.test/", "<p>same</p>")] * 20 + [
        (None, f"<p>no host<p>{i}") for i in range(10)
    ]
    rows += [
        ("http://a.test/", None),
        ("http://a.test/", ""),
        ("http://a.test/", "<p>".join(long_page)),
    ]
    extracted = (
        extract_main_text(with_colliding_columns(pages(spark, rows)))
        .orderBy("page_id")
        .collect()
    )
    expected = (
        ["same"] * 20
        + [f"no host\n\n{i}" for i in range(10)]
        + ["", "", "\n\n".join(long_page)]
    )
    assert [row.text for row in extracted] == expected
    assert_colliding_columns_preserved(extracted)
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, small):
    for row in (
        page_texts(spark, small)
        .toPandas()
        .merge(read_pandas(small, "pages"))
        .itertuples()
    ):
        article = re.sub(
            "</?br?>", "", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
