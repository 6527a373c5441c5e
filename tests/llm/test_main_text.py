"""Main text of web pages: layouts the model was not trained on, and damaged markup."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countmix.llm.main_text import (
    choose_blocks,
    example_page,
    extract_main_text,
    main_texts,
    node_features,
    parse,
    trained_model,
)

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="ad">Buy the thing now</div>
<article><h1>A title &amp; more</h1>{body}</article>
<section class="comments"><div class="comment"><p>I read this twice and liked it a lot.</p></div></section>
<footer>&copy; The site and its owners</footer><script>var t = "</p>";</script></body></html>"""


def text_of(page):
    return main_texts([page], trained_model())[0]


def test_article_without_its_surroundings():
    body = "<p>First <b>bold</b>\n  part of it,<br>and on.</p><p>Second &eacute;.<p>Third, left open."
    assert text_of(PAGE.format(body=body)) == (
        "A title & more\n\nFirst bold part of it, and on.\n\nSecond é.\n\nThird, left open."
    )


def test_held_out_layouts():
    draw = random.Random(99)
    right = wrong = missed = 0
    for _ in range(100):
        html, marks = example_page(draw)
        nodes = parse(html)
        main = [node.names.split()[:1] for node in nodes]
        for node in nodes:
            node.names = " ".join(node.names.split()[1:])
        chosen = choose_blocks(nodes, trained_model().log_odds(node_features(nodes)))
        for node, mark, kept in zip(nodes[1:], main[1:], chosen[1:]):
            size = 0 if node.children() else node.text
            right += size * (kept and mark[0] in marks)
            wrong += size * (kept and mark[0] not in marks)
            missed += size * (not kept and mark[0] in marks)
    assert right / (right + wrong) > 0.98 and right / (right + missed) > 0.98


def test_kept_elements_lie_in_kept_elements():
    nodes = parse("<div><p>a</p><div><p>b</p></div></div><p>c</p>")
    chosen = choose_blocks(nodes, np.array([9.0, -9.0, 1.0, -9.0, 2.0, 1.0]))
    assert all(chosen[node.parent.index] for node in nodes[1:] if chosen[node.index])
    assert not chosen[1] and chosen[5]


@pytest.mark.parametrize("html", ["", "plain words", "<", "<p", "<!-- open", "</div></p>", "<p>" * 3000])
def test_damaged_pages_do_not_fail(html):
    assert isinstance(text_of(html), str)


def test_share_of_like_siblings_is_counted_in_long_lists():
    nodes = parse("<div>" + "<p>a</p>" * 90 + "<h2>b</h2>" * 10 + "</div>")
    assert node_features(nodes)[2:, -1].tolist() == [0.9] * 90 + [0.1] * 10


def test_page_without_end_of_head():
    page = PAGE.format(body="<p>First part of it.</p><p>Second part of it.</p>")
    whole = text_of(page)
    assert "Second part" in whole
    assert text_of(page.replace("</head>", "")) == whole
    assert text_of(page.replace("</head><body>", "").replace("<head>", "<head><meta name=a>")) == whole


@pytest.mark.parametrize(
    "start", ["<button>Menu", "<select><option>One<option>Two", "<iframe src='/'>", "<svg>", "<title>Name"]
)
def test_unclosed_hidden_element_hides_no_block_after_it(start):
    page = PAGE.format(body="<p>First part of it.</p><p>Second part of it.</p>")
    closed = "<button>Share</button><select><option>Three</select>"
    for end in ("", closed):
        damaged = page.replace("<article>", f"<div>{start}</div><article>")
        damaged = damaged.replace("<footer>", f"{end}<footer>")
        assert text_of(damaged) == text_of(page)


def test_null_pages_and_clashing_columns(spark):
    page = PAGE.format(body="<p>" + "Long text here. " * 20_000 + "</p>")
    pages = spark.createDataFrame(
        [(1, None), (2, ""), (3, page), (3, page)], "page_id long, html string"
    ).withColumn("text", F.lit(5))
    rows = extract_main_text(pages).orderBy("page_id").collect()
    assert [r.n_chars for r in rows[:2]] == [0, 0] and rows[2] == rows[3]
    assert rows[2].n_chars == len(rows[2].text) > 300_000
    assert extract_main_text(pages.limit(0)).count() == 0
