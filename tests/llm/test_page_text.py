"""Page text on made-up pages: what repeats on a host, how deep elements nest, and odd rows."""

from __future__ import annotations

import time

import pytest

from ledgerlens.llm import page_text

PAGES = "page_id long, url string, html string"


def texts(spark, rows):
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}


@pytest.mark.parametrize("pages", [2, 9, 50])
def test_headings_that_every_article_has_are_kept(spark, pages):
    page = ("<body><div class=top><h2>The daily site</h2></div><article><h1>Title {0}</h1><h2>Background</h2><div><p>first {0}</p></div>"
            "<div class=sub><h2>Sources</h2></div><p>second {0}</p><div class=tip><h3>Call us</h3><p>any day</p></div><p>third {0}</p></article></body>")
    found = texts(spark, [(i, "http://a.b/x", page.format(i)) for i in range(pages)])
    article = "Title {0}\nBackground\nfirst {0}\nSources\nsecond {0}\n{1}third {0}"
    # Two pages are too few to tell a template.
    few = pages < page_text.LEAST_PAGES
    assert found == {i: few * "The daily site\n" + article.format(i, few * "Call us\nany day\n") for i in range(pages)}


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        page = "<div>" * depth + "<h2>deep</h2></b>" * depth
        began = time.process_time()
        assert page_text.slot_text(page, {1}).count("deep") == depth
        page_text.page_tokens(page)
        return time.process_time() - began
    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000)


def test_empty_tables_and_repeated_rows(spark):
    assert texts(spark, []) == {}
    row = (1, "http://a.b/x", "<p>one")
    rows = spark.createDataFrame([row, row, (2, "http://a.b/x", ""), (None, None, "<p>two")], PAGES)
    assert sorted(r.text for r in page_text.extract_text(rows).collect()) == ["", "one", "one", "two"]
