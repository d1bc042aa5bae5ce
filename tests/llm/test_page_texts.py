"""Wrappers of made-up pages, and the main text that they give."""

import json
from functools import reduce

from supplymart.llm.page_texts import aligned, extract_texts, host_wrappers, main_text, page_elements, page_wrapper

PAGES = "page_id long, url string, html string, text string, host string"


def _wrapper(*pages):
    return reduce(aligned, [page_wrapper(page_elements(page)) for page in pages])


def _found(spark, rows):
    docs = spark.createDataFrame([(k, url, html, "x", "y") for k, (url, html) in enumerate(rows)], PAGES)
    return {r.page_id: r.text for r in extract_texts(docs).collect()}


def test_differences_become_optional_and_repeated_parts():
    a = "<ul><li>a<li>b</ul><h2>One</h2><p>x</p><h2>Two</h2><p>y</p><p>z</p>"
    b = "<ul><li>a</ul><div class=note7>!</div><h2>One</h2><p>x</p>"
    found = _wrapper(a, b)
    assert [p[:3] for p in found] == [["ul", False, False], ["div note", True, False], ["()", False, True]]
    assert [p[:3] for p in found[2][3]] == [["h2", False, False], ["p", False, True]]
    assert json.loads(json.dumps(found)) == found
    for page in (a, b):  # a page that a wrapper was made from adds nothing new to its names
        names = lambda parts: {p[0] for p in parts} | {n for p in parts if p[0] != "#" for n in names(p[3])}
        assert names(_wrapper(page)) <= names(found) | {"()"}


def test_main_text_has_whole_blocks_and_nothing_around_them(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<header>Site</header><nav><ul><li><a href='/a>b'>Menu</a></ul></nav><!-- <p>no</p> --><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line {0}</h1><p><b>One\n two<br>three<p>F&uuml;r&nbsp;x {0}</p><div id=comments><p>Nice!</p></div>"
        "<aside>Side</aside><ul><li>a<li>b</ul></article><form>Mail <input></form><footer>&copy;</footer>"
    )
    found = _found(spark, [("http://a.example/1", page.replace("{0}", str(k))) for k in range(3)])
    assert found == {k: f"Head & line {k}\n\nOne two three\n\nFür x {k}\n\na\n\nb" for k in range(3)}


def test_text_of_the_template_is_left_out_without_an_article(spark):
    page = "<body><div>All rights reserved</div><div><p>Story {0}</p><p>End {0}</p></div><div>Call us</div>"
    found = _found(spark, [("http://A.example/x", page.replace("{0}", str(k))) for k in range(8)])
    assert found == {k: f"Story {k}\n\nEnd {k}" for k in range(8)}
    same = _found(spark, [("http://b.example/", "<p>Only this</p>")] * 9)  # copies of one page keep their text
    assert set(same.values()) == {"Only this"}


def test_odd_pages(spark):
    long = "<p>" + "word " * 40_000 + "</p>"
    rows = [(None, None), (None, ""), ("no host", "plain &amp text"), ("http://c.example", "<p>a <b"), ("http://c.example", long),
            ("http://c.example", "<div>" * 3000 + "deep" + "</div>" * 3000), ("http://c.example", "<script>open"), ("http://c.example", long)]
    found = _found(spark, rows)
    assert [found[k] for k in (0, 1, 2, 5, 6)] == ["", "", "plain & text", "deep", ""]
    assert found[3].startswith("a") and found[4] == found[7] == ("word " * 40_000).strip()
    empty = spark.createDataFrame([], PAGES)
    assert extract_texts(empty).count() == 0 and extract_texts(empty).columns == ["page_id", "url", "text", "n_chars"]


def test_wrappers_do_not_depend_on_how_pages_are_dealt(spark):
    rows = [("h", f"<nav>m</nav><h1>{k}</h1>" + "<p>t</p>" * (k % 3 + 1)) for k in range(40)]
    pages = spark.createDataFrame(rows, "host string, html string")
    one, many = (host_wrappers(pages.repartition(n)).collect()[0].wrapper for n in (1, 16))
    assert one == many and main_text(rows[5][1], json.loads(one)) == "5"  # the other texts are the same everywhere
