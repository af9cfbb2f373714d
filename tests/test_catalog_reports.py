"""Jobs that compare, group and list products, on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime
from ecoweave.operators.groups import duplicate_products
from ecoweave.operators.pages import color_image_maps, crawl_ledger, ingest_feeds, page_links, product_page_records
from ecoweave.operators.scoring import brand_scorecard, dimension_search_matches

PAGES = "page_id long, retailer string, url string, kind string, fetched_at timestamp, http_status int, body string"


def _pages(spark, *rows):
    return spark.createDataFrame([(i, "r", url, kind, datetime(2024, 1, 1 + i), status, body) for i, (url, kind, status, body) in enumerate(rows)], PAGES)


def test_linked_products_are_one_group(spark):
    rows = [("b", 1, b"x"), ("c", 1, b"x"), ("c", 1, b"y"), ("a", 1, b"y"), ("a", 1, b"y"), ("d", 2, b"y"), ("e", 1, b""), ("f", 1, None), ("g", 1, b"")]
    images = spark.createDataFrame([(i, h, 1, 1, p) for i, h, p in rows], "clothing_id string, height int, width int, channels int, pixels binary")
    assert {tuple(r) for r in duplicate_products(images).collect()} == {(x, "a", 3) for x in "abc"}
    assert duplicate_products(images.limit(0)).count() == 0


def test_equal_brands_share_a_place(spark):
    garments = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B"), ("4", "C"), ("5", "D"), ("6", None)], "clothing_id string, brand_name string")
    scores = spark.createDataFrame(
        [("1", 4.0, 2.0, 3.0), ("2", None, 1.0, None), ("3", 4.0001, None, None), ("4", 1.0, None, None), ("5", None, None, None)],
        "clothing_id string, overall_score double, higg_score double, circularity_score double",
    )
    blend = spark.createDataFrame([("1", "wool", 0.5), ("1", "silk", 0.3), ("1", "flax", 0.2), ("2", "hemp", 0.301), ("2", "wool", 0.1)], "clothing_id string, material_id string, weight double")
    got = {r.brand_name: r for r in brand_scorecard(garments, scores, blend).collect()}
    assert {k: r.place for k, r in got.items()} == {"A": 1, "B": 1, "C": 3, "D": None}
    assert got["A"].asDict() == {
        "brand_name": "A", "products": 2, "scored": 1, "mean_score": 4.0, "mean_higg": 1.5, "mean_circularity": 3.0,
        "main_materials": ["wool", "hemp", "silk"], "place": 1,
    }
    assert got["D"].main_materials == []


def test_requests_match_whole_words_in_either_order(spark):
    parts = spark.createDataFrame([("Cotton that is organic ",), ("cottonwood organic",), ("woo",), ("linen",), (None,)], "material_id string")
    materials = spark.createDataFrame([("Organic Cotton",), ("Wool",), ("Wool felt",), ("that",)], "material_id string")
    got = {(r.request, r.material_id, r.n_matches, r.outcome) for r in dimension_search_matches(parts, materials).collect()}
    assert got == {
        ("cotton that is organic", "Organic Cotton", 2, "many"),
        ("cotton that is organic", "that", 2, "many"),
        ("cottonwood organic", None, 0, "none"),
        ("woo", "Wool", 2, "many"),
        ("woo", "Wool felt", 2, "many"),
        ("linen", None, 0, "none"),
    }


def test_ledger_lists_every_source_and_the_last_fetch(spark):
    shop = "https://s.example"
    pages = _pages(
        spark,
        (f"{shop}/all", "listing", 200, '<a href="/products/a?x=1&amp;y=2">A</a><a href="/products/b">B</a>'),
        (f"{shop}/map.xml", "sitemap", 200, f"<urlset><url><loc>{shop}/products/b</loc></url><url><loc>{shop}/products/a?x=1&amp;y=2</loc></url></urlset>"),
        (f"{shop}/products/b", "product", 200, "fine"),
        (f"{shop}/products/b ", "product", 200, "Sold out"),
        (f"{shop}/feed", "feed", 200, '{"products": [{"handle": "c"}]}'),
        (f"{shop}/feed2", "feed", 500, '{"products": [{"handle": "d"}]}'),
        (f"{shop}/feed3", "feed", 200, None),
    )
    got = {r.url: (r.sources, r.last_status, r.last_fetched, r.fetches) for r in crawl_ledger(pages).collect()}
    assert got == {
        f"{shop}/products/a?x=1&y=2": (["listing", "sitemap"], "new", None, 0),
        f"{shop}/products/b": (["fetch", "listing", "sitemap"], "unavailable", datetime(2024, 1, 4), 2),
        f"{shop}/products/c": (["feed"], "new", None, 0),
    }
    assert [r.text for r in page_links(pages).orderBy("position").collect()] == ["A", "B"]
    products, rejects = ingest_feeds(pages)
    assert products.count() == 1
    assert {(r.page_id, r.reason) for r in rejects.collect()} == {(5, "fetch failed"), (6, "body is not a feed object")}


def test_page_records_read_the_pages_once(spark):
    pages = _pages(spark, ("u", "product", 200, '<h1 class="product-title">Coat</h1><span class="price">9 EUR</span>'), ("v", "product", 404, "x"))
    records = product_page_records(pages)
    assert [(r.page_id, r.name, r.status) for r in records.collect()] == [(0, "Coat", "ok")]
    assert "Join" not in records._jdf.queryExecution().executedPlan().toString()


def test_printed_maps_become_ordered_pairs(spark):
    maps = [
        """<p title="a > b" data-looks="{'Navy ': '//i/1.jpg?a=1&amp;b=2', 'Rust': '/2', 'Navy': '3'}"><i data-looks="{}">""",
        """<p data-looks='{&quot;Off&#39;white&quot;: &quot;https://i/4&quot;}'>""",
        """<p data-looks="{'Navy': '1'">""",
        """<p data-looks="{'Navy': 1}">""",
        "<p data-looks-other='{}'>",
    ]
    got = {r.page_id: (([tuple(x) for x in r.color_images]), r.main_image) for r in color_image_maps(_pages(spark, *(("https://s/p/q", "product", 200, x) for x in maps))).collect()}
    assert got == {
        0: ([("Navy", "https://s/p/3"), ("Rust", "https://s/2")], "https://s/p/3"),
        1: ([("Off'white", "https://i/4")], "https://i/4"),
        2: ([], None),
        3: ([], None),
    }
