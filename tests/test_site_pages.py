"""Shops' product pages: records, selector health and markup metadata; all pages are made up for the tests."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from ecoweave.functions.markup import read_page
from ecoweave.operators import site_pages as S

PAGES = "page_id long, site string, url string, fetched_at timestamp, http_status int, metadata_type string, body string"
SELECTORS = (
    "selector_id long, site string, field string, attempt int, required boolean, tag string, class_name string, attribute string,"
    " many boolean, pattern string, stop_pattern string, skip_pattern string"
)
URL = "https://a.example/shop/coat"
BODY = """<h1 class="big title">Wool &amp; silk <i>coat</i></h1><p class="was">12,50 &euro;</p><p class="titles">no</p>
<ul><li>Care<li>60% wool,<ul><li>nested</ul> 40% silk<li>100% lining</ul>
<img class="shot" data-src="/1.jpg"><img class="shot" data-src="//a.example/1.jpg"><img class="shot" data-src=" "><img data-src="x.jpg">
<option>Select<option>Red<option>Blue<option>Red<option>-- sold out --<option>Green</select>
<p class="text">Model is tall.<p class="text">First.<p class="text">Second&nbsp;one."""


def day(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def selectors(spark):
    rows = [
        (1, "A", "name", 1, True, "h1", "title", None, False, None, None, None),
        (2, "A", "price", 1, False, "p", "now", None, False, None, None, None),
        (3, "A", "price", 2, False, "P", "was", None, False, None, None, None),
        (4, "A", "material", 1, True, "li", None, None, False, r"\d+% .*", None, "lining"),
        (5, "A", "colors", 1, False, "option", None, None, True, None, "^--", "^Select"),
        (6, "A", "images", 1, False, "img", "shot", "data-src", True, None, None, None),
        (7, "A", "description", 1, False, "p", "text", None, True, None, "(", "^Model"),
        (8, "B", "name", 1, True, "h1", None, None, False, "(", None, None),
    ]
    return spark.createDataFrame(rows, SELECTORS)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "A", URL, day("2024-01-31"), 200, None, BODY),
        (2, "A", URL, day("2024-02-01"), 200, "micro", BODY.replace("h1", "h2")),
        (3, "A", URL, day("2024-02-01"), 404, "odd mode", BODY),
        (4, "A", URL, day("2024-02-01"), 200, None, " \n"),
        (5, "A", URL, day("2024-02-01"), 200, None, None),
        (6, "B", URL, day("2024-02-01"), 200, None, BODY),
        (7, "C", URL, day("2024-02-01"), 200, None, BODY),
        (8, "A", URL, day("2024-02-03"), 200, None, BODY.replace("was", "now")),
        (9, "A", URL, day("2024-04-03"), 200, None, "<h1 class=title>x</h1><li>1% wool"),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_records_and_rejects(pages, selectors):
    values = S.selector_values(pages, selectors)
    got = {r.page_id: r for r in S.site_records(values).collect()}
    assert sorted(got) == [1, 8, 9]
    one = got[1]
    assert (one.name, str(one.amount), one.currency) == ("Wool & silk coat", "12.50", "EUR")
    assert one.material == "60% wool,nested 40% silk"
    assert (one.colors, one.images) == (["Red", "Blue"], ["https://a.example/1.jpg"])
    assert one.description == "First. Second one."
    assert (got[9].amount, got[9].colors, got[9].images, got[9].description) == (None, [], [], None)
    why = {r.page_id: r.reason for r in S.site_rejects(pages, values).collect()}
    assert why == {2: "missing: name", 3: "fetch failed: 404", 4: "no page body", 5: "no page body", 6: "missing: name", 7: "no selectors"}


def test_selector_health(pages, selectors):
    got = {(r.selector_id, str(r.month)): (r.pages, r.found, r.used, r.stopped) for r in S.selector_health(S.selector_values(pages, selectors), selectors).collect()}
    assert {k: v for k, v in got.items() if k[0] in (1, 2, 3, 8)} == {
        (1, "2024-01-01"): (1, 1, 1, False),
        (1, "2024-02-01"): (2, 1, 1, False),
        (1, "2024-04-01"): (1, 1, 1, False),
        (2, "2024-01-01"): (1, 0, 0, False),
        (2, "2024-02-01"): (2, 1, 1, False),
        (2, "2024-04-01"): (1, 0, 0, True),
        (3, "2024-01-01"): (1, 1, 1, False),
        (3, "2024-02-01"): (2, 1, 1, False),
        (3, "2024-04-01"): (1, 0, 0, True),
        (8, "2024-02-01"): (1, 0, 0, False),
    }


def test_properties_find_their_nearest_item():
    page = """<meta property="og:title" content="x"><p itemprop="lost">no item</p>
    <div itemscope itemtype="T/Product" class="card h-product"><b itemprop="name title" class="p-name big">A  coat</b>
    <div itemprop="brand" itemscope itemtype="T/Brand"><i itemprop="name">B&amp;C</i><i itemprop="name">B&amp;C</i></div>
    <a itemprop="url" class="u-url" href="/a">link</a><time itemprop="at" datetime="2024" content="">now</time></div>
    <div typeof="Offer"><span property="price" content="5">five</span></div>"""
    found = [tuple(x.values()) for x in S.page_properties(read_page(page))]
    product, item = ("microdata", "T/Product"), ("microformat", "h-product")
    assert sorted(found) == sorted([
        (*product, "name", "A coat"), (*product, "title", "A coat"), (*item, "name", "A coat"), ("microdata", "T/Brand", "name", "B&C"),
        (*product, "url", "/a"), (*item, "url", "/a"), (*product, "at", ""), ("rdfa", "Offer", "price", "5"),
    ])


def test_unknown_modes_give_one_error_row(pages):
    got = S.microformat_metadata(pages).collect()
    assert [tuple(r) for r in got] == [(3, "error", None, "metadata_type", "odd mode")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_page_is_a_record_or_a_reject(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    pages, selectors = (spark.read.parquet(f"{base}/{x}.parquet") for x in ("site_pages", "site_selectors"))
    values = S.selector_values(pages, selectors)
    records = {r.page_id: r for r in S.site_records(values).collect()}
    rejects = [r.page_id for r in S.site_rejects(pages, values).collect()]
    rows = pages.collect()
    assert sorted([*records, *rejects]) == sorted(r.page_id for r in rows)
    for row in rows:
        if row.page_id in records:
            # Every title also stands in the page's head, before the shop's name.
            title = re.search("<title>(.*?) [|] ", row.body)
            assert title is None or records[row.page_id].name == title[1].replace("&amp;", "&")
            assert all(re.match("https?://[^/]+/", x) for x in records[row.page_id].images)
