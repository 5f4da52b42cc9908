"""Pages whose layout names a purpose keep their main text."""

from __future__ import annotations

import time

from tributary.llm import site_style

STORY = "The river rose by a metre in one night and fell again within the week. " * 3


def test_wrappers_that_name_a_purpose_keep_their_text(spark):
    pages = ['<div class="layout has-sidebar"><div><p>{0}</div><div class=sidebar>Links</div></div>',
             '<div id=page class=no-comments><article><p>{0}</article><div class=comments>Nice</div></div>',
             "<body><form action=x><div><p>{0}</div><input></form></body>",
             '<p>Welcome, this is a long line of greeting to everybody who reads here.</p><div class="with-banner"><main>{0}</main></div>']
    rows = [(4 * i + j, url and url.format(i), page.format(STORY)) for j, page in enumerate(pages)
            for i, url in enumerate(("https://site{0}-%d.example/" % j, None))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(frame).collect()}
    assert got == {i: STORY.strip() for i in range(8)}


def test_comments_and_forms_beside_the_text_still_go():
    page = f"<div><p>{STORY}</div><section class=comments><article class=comment>{STORY}</article></section><form>Your name</form>"
    assert site_style.main_text(page, [], None) == STORY.strip()


def test_malformed_pages_are_read_like_browsers_do(spark):
    pages = {"a<![x]>b": "ab", "<p>a<![>b": "ab", "<![if !IE]>k<![endif]>": "k", "<p>x</div></b></p>y": "x\ny", "<div <p>z": "z",
             "a &amp &#x41; &nope;": "a & A &nope;", "<p>a<p>b<li>c": "a\nb\nc", "": "", "\0<b>n": "\0n"}
    frame = spark.createDataFrame([(i, "http://a.example/", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in site_style.extract_main_text(frame).collect()} == dict(enumerate(pages.values()))


def test_deep_nesting_takes_time_in_proportion():
    def seconds(n: int) -> float:
        began = time.process_time()
        site_style.page_features(site_style.PageBlocks.read("<div>x" * n))
        return time.process_time() - began

    assert site_style.main_text("<div>x" * 3000, [], None) == "\n".join("x" * 3000)
    assert seconds(8000) < 8 * seconds(2000)


def test_headings_inside_an_article_stay():
    page = ('<header>Site</header><article><header><h1>Title</h1></header><h2 class="section-header">Part</h2><p class="related-work">Text'
            '<div class="ad-banner">Buy</div><ul class="comment-list"><li>Nice</ul></article>')
    assert site_style.main_text(page, [], None) == "Title\nPart\nText"


def test_the_sites_tree_removes_what_no_name_gives_away(spark):
    """Neutral names throughout: only what repeats from page to page can tell."""
    pages = [(i, f"https://tree.example/{i}", f"<div class=xa><div class=xb><p>Subscribe to our paper<p>Call 555 {i % 2}</div>"
              f"<div class=xc><p>{i} {STORY[i:]}<p>Ending {i * i} of story {i}</div><div class=xd>All rights reserved</div></div>") for i in range(40)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(frame).collect()}
    assert got == {i: " ".join(f"{i} {STORY[i:]}".split()) + f"\nEnding {i * i} of story {i}" for i, _, _ in pages}
    alone = site_style.extract_main_text(frame.where("page_id = 3")).first()["text"]
    assert alone.startswith("Subscribe") and alone.endswith("reserved")  # one page says nothing about its site
