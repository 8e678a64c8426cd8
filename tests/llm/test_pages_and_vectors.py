"""Page extraction and neighbour search on made-up pages and vectors."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest

from playmart.llm import extraction, language, neighbours

PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<div class="site-header">My site</div><ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul>
<div class="post-content"><h1>A &amp; B</h1><p>First   part of the text,
with <b>bold</b> words, and some more of them.<p>Second part, which is also long enough to count.</p>
<div class="advert">Buy this now</div><ul><li>One point of the list, in words</li></ul></div>
<div class="comments"><p>I liked the article, and here is why I did so.</p></div>
<div class="cookie-notice">We use cookies</div><footer>Copyright</footer></body></html>"""


@pytest.fixture(scope="module")
def trees(spark):
    return extraction.train(spark)


def test_article_is_found_without_semantic_tags(spark, trees):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, "", "x"), (3, None, "x")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in extraction.with_main_text(pages, trees).collect()}
    assert got[1].split("\n") == [
        "A & B", "First part of the text, with bold words, and some more of them.",
        "Second part, which is also long enough to count.", "One point of the list, in words",
    ]
    assert got[2] == got[3] == ""


@pytest.mark.parametrize("left_out", ["</head>", "<body>", "</head><body>"])
def test_article_is_found_when_tags_around_the_head_are_left_out(trees, left_out):
    whole, page = extraction.Page(PAGE), extraction.Page(PAGE.replace(left_out, ""))
    text = page.text(trees.likely(page.features()))
    assert text and text == whole.text(trees.likely(whole.features()))


SENTENCES = [
    "The river rose again on Monday, and the lower road was closed until noon.",
    "Two families left their houses, but both could return in the evening.",
    "Nobody was hurt, the fire brigade said, and the water is falling now.",
]
FRAME = '<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>{}<footer>Copyright</footer></body></html>'


@pytest.mark.parametrize(("part", "text"), [
    ('<p>It was <a href="/r">the third flood</a> this year.</p>', "It was the third flood this year."),
    ('<p><a href="/a">How the town prepares for high water</a></p>', "How the town prepares for high water"),
    ('<ul><li><a href="/a">A map of the closed roads</a></li><li><a href="/b">Water levels since May</a></li></ul>',
     "A map of the closed roads\nWater levels since May"),
    ('<p class="story-contact">Who saw the flood can write to the editors of this page.</p>',
     "Who saw the flood can write to the editors of this page."),
    ('<figure><img src="r.jpg"><figcaption>The bridge on Monday</figcaption></figure>', "The bridge on Monday"),
])
def test_links_captions_and_odd_names_stay_in_the_article(trees, part, text):
    first, second, third = SENTENCES
    page = extraction.Page(FRAME.format(f"<article><h1>High water</h1><p>{first}</p><p>{second}</p>{part}<p>{third}</p></article>"))
    assert page.text(trees.likely(page.features())) == "\n".join(["High water", first, second, text, third])


def test_paragraphs_directly_in_the_body_are_text(trees):
    page = extraction.Page(FRAME.format("".join(f"<p>{s}</p>" for s in SENTENCES)))
    assert page.text(trees.likely(page.features())) == "\n".join(SENTENCES)


def test_very_long_pages_and_an_empty_table(spark, trees):
    page = FRAME.format("<article>" + "".join(f"<p>{s}</p>" for s in SENTENCES) * 3000 + "</article>")
    frame = spark.createDataFrame([(page,)], "html string")
    assert extraction.with_main_text(frame, trees).first().text == "\n".join(SENTENCES * 3000)
    assert extraction.with_main_text(frame.limit(0), trees).count() == 0


def test_visible_text_of_a_page_in_one_pass():
    html = b"<HEAD><title>t</title></HEAD>a<b>b</b><!-- <p> -->c<script>x<y</SCRIPT >d<style>e<header>f < g"
    assert language.visible(html).split() == b"a b c d e f < g".split()
    start = time.perf_counter()
    for unclosed in (b"<script ", b"<!-- ", b"<", b"<style>"):
        language.visible(unclosed * (1_000_000 // len(unclosed)))
    assert time.perf_counter() - start < 20


def test_text_ends_an_open_head():
    page = extraction.Page("<head><title>t</title><noscript><img src=x></noscript><meta name=a>\nSome text")
    assert "".join(text for _, text in page.pieces).split() == ["Some", "text"]


def test_elements_of_unseen_pages_are_told_apart(trees):
    right = total = 0
    for seed in range(10_000, 10_060):
        page = extraction.Page(extraction.example_page(seed))
        label = [0] * len(page.tags)
        for i in range(1, len(label)):
            label[i] = label[page.parents[i]] if page.labels[i] is None else int(page.labels[i] == "text")
        guess = trees.likely(page.features()) > 0.5
        judged = np.array([tag not in extraction.INLINE for tag in page.tags])
        right += int((guess == np.array(label, bool))[judged].sum())
        total += judged.sum()
    assert right / total > 0.93


def test_broken_markup_never_fails():
    rng = random.Random(3)
    for _ in range(200):
        html = "".join(rng.choices(["<p>", "</p>", "<div", ">", "</div>", "a b", "<b>", "<ul><li>", "&amp", "<!--", "</ul>", "<br/>"], k=30))
        page = extraction.Page(html)
        assert isinstance(page.text(np.full(len(page.tags), 0.9)), str)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 24)).round(2)
    x[50] = x[51] = x[0]
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [math.nan] * 24), (3003, [None] * 24), (3004, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    vectors = neighbours.usable(frame, "vec_id", "embedding")
    assert vectors.count() == 3001
    queries = vectors.where("id % 100 = 0")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(vectors, queries, query_rows=12).collect()}
    for q in range(0, 3000, 100):
        distance = np.sqrt(np.square(x - x[q]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert [got[q, k + 1] for k in range(10)] == [(i, distance[i]) for i in order]
    assert neighbours.nearest(vectors.where("false"), queries).count() == 0
