"""Stored-page extraction against Python's standard HTML parser, over whole tables."""

from __future__ import annotations

import hashlib
import json
import math
import os
import xml.etree.ElementTree as ET
import unicodedata
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq
import pytest
import regex

from ecoweave.plans import pages

SCALES = ["sf0.01", "odd"]


def _base(data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    return base


def _pages(base):
    return pq.read_table(os.path.join(base, "shop_pages.parquet")).to_pylist()


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.open = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            a = dict(attrs)
            self.open.append({"href": a.get("href"), "has": "href" in a, "text": []})

    def handle_endtag(self, tag):
        if tag == "a" and self.open:
            self.found.append(self.open.pop())

    def handle_data(self, data):
        for a in self.open:
            a["text"].append(data)


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_body, self.skip, self.parts = False, 0, []

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.in_body = True
        elif tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag == "body":
            self.in_body = False
        elif tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if self.in_body and not self.skip:
            self.parts.append(data)


def _links(page):
    p = _Anchors()
    p.feed(page["body"])
    p.close()
    out = []
    for a in p.found:
        href = (a["href"] or "").strip()
        if not a["has"] or not href or href.startswith("#"):
            continue
        text = regex.sub(r"\s+", " ", "".join(a["text"])).strip() or None
        out.append((urljoin(page["url"], href), text))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_page_links(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for page in _pages(base):
        if page["kind"] in ("listing", "product") and page["http_status"] == 200 and page["body"] is not None:
            want += [(page["page_id"], i, link, text) for i, (link, text) in enumerate(_links(page))]
    got = sorted(map(tuple, pages.page_links(spark, base).collect()))
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_page_text(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {}
    for page in _pages(base):
        if page["kind"] not in ("listing", "product"):
            continue
        text = ""
        if page["body"] is not None:
            p = _Text()
            p.feed(page["body"])
            p.close()
            text = unicodedata.normalize("NFKD", "".join(p.parts).replace("\n", " "))
        want[page["page_id"]] = text
    got = {r["page_id"]: r["text"] for r in pages.page_text(spark, base).collect()}
    assert got == want


def _ok_pages(base, kind):
    return [p for p in _pages(base) if p["kind"] == kind and p["http_status"] == 200 and p["body"] is not None]


def _json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_feed_products(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for page in _ok_pages(base, "feed"):
        doc = _json(page["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("products"), list):
            continue
        for i, p in enumerate(doc["products"]):
            want.append(
                (
                    page["page_id"],
                    i,
                    p.get("handle"),
                    p.get("title"),
                    p.get("vendor"),
                    [o.get("name") for o in p.get("options") or []],
                    [im.get("src") for im in p.get("images") or []],
                    len(p.get("variants") or []),
                )
            )
    got = [tuple(r) for r in pages.feed_products(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_search_hit_products(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for page in _ok_pages(base, "search"):
        doc = _json(page["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("hits"), list):
            continue
        u = urlsplit(page["url"])
        origin = f"{u.scheme}://{u.netloc}/"
        for i, h in enumerate(doc["hits"]):
            tags = [t for t in h.get("tags") or [] if isinstance(t, str)]
            gender = next((t[len("gender:"):] for t in tags if t.startswith("gender:")), None)
            cats = [t[len("category:"):] for t in tags if t.startswith("category:")]
            category = cats[0] if cats else None
            if any("gift card" in c.lower() or "donation" in c.lower() for c in cats):
                category = "Gift Cards"
            price = h.get("price")
            price = price.get("value") if isinstance(price, dict) else price
            price = float(price) if isinstance(price, (int, float)) else None
            url = urljoin(origin, h["url"]) if h.get("url") is not None else None
            want.append((page["page_id"], i, h.get("name"), url, price, gender, category))
    got = [tuple(r) for r in pages.search_hit_products(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_link_index_rows(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = set()
    decoder = json.JSONDecoder()
    for page in _ok_pages(base, "link_index"):
        body, pos = page["body"], 0
        while True:
            while pos < len(body) and body[pos].isspace():
                pos += 1
            if pos >= len(body):
                break
            try:
                obj, pos = decoder.raw_decode(body, pos)
            except ValueError:
                break
            for group, urls in obj.items():
                want |= {(page["page_id"], group, u) for u in urls if isinstance(u, str) and u != ""}
    got = {tuple(r) for r in pages.link_index_rows(spark, base).collect()}
    assert got == want


def _all_links(base, kinds):
    out = []
    for page in _pages(base):
        if page["kind"] in kinds and page["http_status"] == 200 and page["body"] is not None:
            out += [(page, link, text) for link, text in _links(page)]
    return out


def _fetch_status(page):
    body = page["body"]
    if page["http_status"] != 200 or body is None or body.strip() == "":
        return "failed"
    low = body.lower()
    return "unavailable" if "sold out" in low or "out of stock" in low else "ok"


def _discovered(base):
    return {link for _, link, _ in _all_links(base, ("listing",)) if "/products/" in urlsplit(link).path and link != ""}


@pytest.mark.parametrize("scale", SCALES)
def test_pending_and_unreconciled_urls(spark, data_dir, scale):
    base = _base(data_dir, scale)
    product = [p for p in _pages(base) if p["kind"] == "product"]
    statuses = {}
    for p in product:
        statuses.setdefault(p["url"], []).append(_fetch_status(p))
    done = {u for u, s in statuses.items() if "ok" in s}
    failed = {u for u, s in statuses.items() if all(x == "failed" for x in s)}
    discovered = _discovered(base)
    pending = {u: ("failed" if u in failed else "new") for u in (discovered - done) | failed if u != ""}
    got = {r["url"]: r["reason"] for r in pages.pending_urls(spark, base).collect()}
    assert got == pending
    handled = {u for u in statuses if u != ""}
    want = {u: "discovered_only" for u in discovered - handled}
    want.update({u: "handled_only" for u in handled - discovered})
    got = {r["url"]: r["side"] for r in pages.unreconciled_urls(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_filtered_product_urls(spark, data_dir, scale):
    base = _base(data_dir, scale)
    links = {link for _, link, _ in _all_links(base, ("listing", "product"))}
    want = {u for u in links if "/products/" in u and not any(x in u for x in ("gift-card", "/collections/sale"))}
    got = {r["link"] for r in pages.filtered_product_urls(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_category_link_keys(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = set()
    for _, link, text in _all_links(base, ("listing",)):
        if text is not None and text.lower() in ("sale", "menu", "gift card", "new"):
            continue
        path = urlsplit(link).path
        if not path.startswith("/collections/"):
            continue
        last = path.split("/")[-1]
        tokens = last.split("-")
        want.add(("-".join(tokens[:-1]) if len(tokens) > 1 else last, link))
    got = {tuple(r) for r in pages.category_link_keys(spark, base).collect()}
    assert got == want


VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Tiles(HTMLParser):
    """Elements whose class list holds ``tile``: first anchor's href and text, first image alt."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.tiles, self.cur, self.in_a = 0, [], None, False

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.cur is None and "tile" in (a.get("class") or "").split():
            self.cur = {"depth": self.depth, "href": None, "text": [], "alt": None, "seen_a": False}
        elif self.cur is not None:
            if tag == "a" and not self.cur["seen_a"]:
                self.cur["seen_a"], self.cur["href"], self.in_a = True, a.get("href"), True
            elif tag == "img" and self.cur["alt"] is None:
                self.cur["alt"] = a.get("alt")
        if tag not in VOID:
            self.depth += 1

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self.depth -= 1
        if tag == "a":
            self.in_a = False
        if self.cur is not None and self.depth == self.cur["depth"]:
            self.tiles.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.cur is not None and self.in_a:
            self.cur["text"].append(data)


@pytest.mark.parametrize("scale", SCALES)
def test_listing_tiles(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for page in _ok_pages(base, "listing"):
        p = _Tiles()
        p.feed(page["body"])
        p.close()
        rows = []
        for i, t in enumerate(p.tiles):
            url = urljoin(page["url"], t["href"]) if t["href"] is not None else None
            text = "".join(t["text"]).strip()
            name = text or t["alt"] or (urlsplit(url).path.rstrip("/").split("/")[-1] if url else None)
            rows.append([page["page_id"], i, url, name])
        by_name = {}
        for r in sorted(rows, key=lambda r: (r[2] or "", r[1])):
            by_name.setdefault(r[3], []).append(r)
        for name, group in by_name.items():
            for k, r in enumerate(group[1:], 2):
                r[3] = f"{name} {k}"
        want += [tuple(r) for r in rows]
    got = sorted(map(tuple, pages.listing_tiles(spark, base).collect()), key=repr)
    assert got == sorted(want, key=repr)


class _Specs(HTMLParser):
    """Rows of tables whose class list holds ``specs``: the text of each cell."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.in_table, self.found, self.rows, self.cells, self.cell = 0, False, [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and "specs" in (a.get("class") or "").split():
            self.in_table, self.found = 1, True
        elif self.in_table and tag == "table":
            self.in_table += 1
        elif self.in_table and tag == "tr":
            self.cells = []
        elif self.in_table and tag in ("td", "th") and self.cells is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if not self.in_table:
            return
        if tag in ("td", "th") and self.cell is not None:
            self.cells.append("".join(self.cell))
            self.cell = None
        elif tag == "tr" and self.cells is not None:
            self.rows.append(self.cells)
            self.cells = None
        elif tag == "table":
            self.in_table -= 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


@pytest.mark.parametrize("scale", SCALES)
def test_spec_table_fields(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {}
    for page in _ok_pages(base, "product"):
        p = _Specs()
        p.feed(page["body"])
        p.close()
        if not p.found:
            continue
        material = color = None
        extra = []
        for cells in p.rows:
            if len(cells) < 2:
                continue
            key = cells[0].strip()
            key = key[:-1] if key.endswith(":") else key
            value = cells[1].strip()
            if key == "Quality":
                material = value if material is None else material
            elif key == "Color":
                color = value if color is None else color
            elif key != "Article number":
                extra.append(f"{key}: {value}")
        want[page["page_id"]] = (material, color, "; ".join(extra) or None)
    got = {r["page_id"]: (r["material"], r["color"], r["extra"]) for r in pages.spec_table_fields(spark, base).collect()}
    assert got == want


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text_of(el, name):
    found = _children(el, name)
    return found[0].text if found else None


def _stored_sitemaps(base):
    """Latest successful fetch with a body per sitemap url, parsed; None when it does not parse."""
    latest = {}
    for p in _ok_pages(base, "sitemap"):
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p)
    docs = {}
    for url, (_, p) in latest.items():
        try:
            docs[url] = ET.fromstring(p["body"])
        except ET.ParseError:
            docs[url] = None
    return docs


def _url_entries(doc):
    out = []
    for u in _children(doc, "url"):
        images = [(_text_of(im, "loc"), _text_of(im, "title")) for im in _children(u, "image")]
        out.append((_text_of(u, "loc"), _text_of(u, "lastmod"), images))
    return out


def _walk(docs):
    """{url: depth} of every sitemap reached from the roots, each visited once."""
    edges = {}
    for url, doc in docs.items():
        if doc is not None and _local(doc.tag) == "sitemapindex":
            edges[url] = {_text_of(s, "loc") for s in _children(doc, "sitemap")} - {None}
    listed = {c for p, cs in edges.items() for c in cs if c != p}
    roots = [u for u in edges if u not in listed]
    # A site whose top index is listed back by a descendant has no unlisted index; its index
    # with the shortest path (then the smallest url) is taken as the root.
    site = lambda u: "{0.scheme}://{0.netloc}".format(urlsplit(u))
    rooted = {site(u) for u in roots}
    for s in sorted({site(u) for u in edges} - rooted):
        roots.append(min((u for u in edges if site(u) == s), key=lambda u: (len(urlsplit(u).path.split("/")), u)))
    depth = {u: 0 for u in roots}
    frontier = list(roots)
    d = 0
    while frontier:
        d += 1
        nxt = sorted({c for p in frontier for c in edges.get(p, ()) if c not in depth})
        for c in nxt:
            depth[c] = d
        frontier = [c for c in nxt if c in edges]
    return depth


@pytest.mark.parametrize("scale", SCALES)
def test_expand_sitemaps(spark, data_dir, scale):
    base = _base(data_dir, scale)
    docs = _stored_sitemaps(base)
    depth = _walk(docs)
    want = {}
    for url, d in depth.items():
        doc = docs.get(url)
        if doc is None or _local(doc.tag) != "urlset":
            continue
        for loc, lastmod, _ in _url_entries(doc):
            if loc is not None and (url, loc) not in want:
                want[(url, loc)] = (lastmod, d, hashlib.md5(url.encode()).hexdigest())
    got = {(r["sitemap_url"], r["loc"]): (r["lastmod"], r["depth"], r["sitemap_md5"]) for r in pages.expand_sitemaps(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_sitemap_image_products_and_crawl(spark, data_dir, scale):
    base = _base(data_dir, scale)
    docs = _stored_sitemaps(base)

    def entries(url):
        out = {}
        for loc, _, images in _url_entries(docs[url]):
            if images and loc is not None and loc not in out:
                title = images[0][1].strip() if images[0][1] is not None else None
                out[loc] = (title, [i[0] for i in images])
        return out

    sets = [u for u, doc in docs.items() if doc is not None and _local(doc.tag) == "urlset"]
    want = {(u, loc): v for u in sets for loc, v in entries(u).items()}
    got = {(r["sitemap_url"], r["product_url"]): (r["display_name"], r["image_links"]) for r in pages.sitemap_image_products(spark, base).collect()}
    assert got == want

    reached = _walk(docs)
    crawl = {}
    for u in sorted(s for s in sets if s in reached):
        for loc, (title, links) in entries(u).items():
            crawl.setdefault(loc, (title, links, u))
    got = {r["product_url"]: (r["display_name"], r["image_links"], r["source_sitemap"]) for r in pages.crawl_sitemaps(spark, base).collect()}
    assert got == crawl


class _Elements(HTMLParser):
    """Text of h1 and of elements with a ``data-metric`` attribute, and all class lists."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.classes, self.h1, self.metrics, self.open = [], None, [], []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self.classes.append((a.get("class") or "").split())
        if tag == "h1" and self.h1 is None:
            self.open.append(("h1", []))
        elif "data-metric" in a:
            self.open.append((("metric", a["data-metric"]), []))
        elif tag not in VOID:
            self.open.append((None, None))

    def handle_endtag(self, tag):
        if tag in VOID or not self.open:
            return
        kind, text = self.open.pop()
        if kind == "h1":
            self.h1 = "".join(text)
        elif kind is not None:
            self.metrics.append((kind[1], "".join(text)))

    def handle_data(self, data):
        for kind, text in self.open:
            if text is not None:
                text.append(data)


def _number(text):
    m = regex.search(r"MSI score: (.*?) points", text)
    if not m:
        return None
    try:
        return float(m.group(1))
    except ValueError:
        return None


METRICS = ["global warming", "eutrophication", "water scarcity", "abiotic resource depletion", "chemistry"]


def _impacts(page):
    p = _Elements()
    p.feed(page["body"])
    p.close()
    values = {}
    for name, text in p.metrics:
        values.setdefault(name, _number(text))
    vals = [values.get(m) for m in METRICS]
    total = None if any(v is None for v in vals) else sum(vals)
    return ((p.h1 or "").strip() or None, *vals, total)


@pytest.mark.parametrize("scale", SCALES)
def test_material_impact_pages(spark, data_dir, scale):
    base = _base(data_dir, scale)
    fetches = _ok_pages(base, "material_index")
    want = {p["page_id"]: _impacts(p) for p in fetches}
    got = {r["page_id"]: tuple(r)[1:] for r in pages.index_material_impacts(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k]), k
    latest = {}
    for p in fetches:
        if p["url"] not in latest or (p["fetched_at"], p["page_id"]) > (latest[p["url"]]["fetched_at"], latest[p["url"]]["page_id"]):
            latest[p["url"]] = p
    got = {r["url"]: tuple(r)[1:] for r in pages.impact_index_ingest(spark, base).collect()}
    assert got.keys() == latest.keys()
    for url, p in latest.items():
        assert got[url] == pytest.approx(_impacts(p)), url


def _embedded(body):
    marker = "window.__PRODUCT__ = "
    i = body.find(marker)
    if i < 0:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(body, i + len(marker))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("scale", SCALES)
def test_embedded_product_json_and_flags(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {}
    for p in _ok_pages(base, "product"):
        obj = _embedded(p["body"])
        if obj is None:
            continue
        variants = obj.get("variants") or []
        price = obj.get("price")
        want[p["page_id"]] = (
            obj.get("title"),
            obj.get("vendor"),
            price / 100 if isinstance(price, int) else None,
            [v.get("color") for v in variants],
            any(v.get("available") is True for v in variants),
        )
    got = {r["page_id"]: tuple(r)[1:] for r in pages.embedded_product_json(spark, base).collect()}
    assert got == want
    flags = {}
    for p in _pages(base):
        if p["body"] is None:
            flags[p["page_id"]] = False
            continue
        e = _Elements()
        e.feed(p["body"])
        e.close()
        flags[p["page_id"]] = any(any("product-detail" in c for c in cl) for cl in e.classes)
    got = {r["page_id"]: r["is_product"] for r in pages.product_page_flags(spark, base).collect()}
    assert got == flags


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_feeds_and_availability(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want, avail = {}, {}
    for page in _ok_pages(base, "feed"):
        doc = _json(page["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("products"), list):
            continue
        u = urlsplit(page["url"])
        for i, p in enumerate(doc["products"]):
            options = p.get("options") or []
            sizes = next((o.get("values") or [] for o in options if (o.get("name") or "").lower() == "size"), [])
            material = next(
                ((o.get("values") or [None])[0] for o in options if (o.get("name") or "").lower() in ("fibre", "material", "fabric")),
                None,
            )
            images = [s if s is None or not s.startswith("//") else "https:" + s for s in (im.get("src") for im in p.get("images") or [])]
            available = any(v.get("available") is True for v in p.get("variants") or [])
            url = f"{u.scheme}://{u.netloc}/products/{p.get('handle')}" if p.get("handle") is not None else None
            want[(page["page_id"], url)] = (
                p.get("title"), p.get("vendor"), sizes, material, 100.0 if material is not None else None, images, available
            )
            avail[(page["page_id"], i)] = available
    got = {(r["page_id"], r["product_url"]): tuple(r)[2:] for r in pages.ingest_feeds(spark, base).collect()}
    assert got == want
    got = {(r["page_id"], r["position"]): r["available"] for r in pages.variant_availability(spark, base).collect()}
    assert got == avail


class _Blocks(HTMLParser):
    """List items, composition sections and the process table of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.lis, self.sections, self.cells, self.materials, self.h1 = [], [], [], [], [], None
        self.comp_depth = None

    def _open(self, kind):
        self.stack.append([kind, []])

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            return
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if "composition" in classes and self.comp_depth is None:
            self.comp_depth = len(self.stack)
        if tag == "ul" and "materials" in classes:
            self._open("materials")
        elif tag == "li":
            self._open("li")
        elif tag == "h4" and self.comp_depth is not None:
            self._open("h4")
        elif tag in ("th", "td"):
            self._open(tag)
        elif tag == "h1" and self.h1 is None:
            self._open("h1")
        else:
            self._open(None)

    def handle_endtag(self, tag):
        if tag in VOID or not self.stack:
            return
        kind, text = self.stack.pop()
        s = "".join(text)
        if kind == "li":
            self.lis.append(s)
            if any(k == "materials" for k, _ in self.stack):
                self.materials.append(s.strip())
        elif kind == "h4":
            self.sections.append([s.strip(), []])
        elif kind in ("th", "td"):
            self.cells.append((kind, s))
        elif kind == "h1":
            self.h1 = s
        if self.comp_depth is not None and len(self.stack) == self.comp_depth:
            self.comp_depth = None

    def handle_data(self, data):
        for _, text in self.stack:
            text.append(data)
        if self.comp_depth is not None and self.sections and not any(k == "h4" for k, _ in self.stack):
            self.sections[-1][1].append(data)


def _blocks(body):
    p = _Blocks()
    p.feed(body)
    p.close()
    return p


@pytest.mark.parametrize("scale", SCALES)
def test_composition_sections_and_lines(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want, lines = {}, set()
    for page in _ok_pages(base, "product"):
        t = _Text()
        t.feed(page["body"])
        t.close()
        text = unicodedata.normalize("NFKD", "".join(t.parts).replace("\n", " "))
        i = text.find("OVERVIEW")
        j = text.find("SPECS", i + len("OVERVIEW")) if i >= 0 else -1
        overview = text[i + len("OVERVIEW") : j].strip() if i >= 0 and j >= 0 else None
        b = _blocks(page["body"])
        item = next((li for li in b.lis if "%" in li and ":" in li), None) or next((li for li in b.lis if "%" in li), None)
        want[page["page_id"]] = (overview, item.strip() if item is not None else None)
        for part, chunks in b.sections:
            kept = [x.strip() for x in "".join(chunks).split("\n") if x.strip()]
            lines |= {(page["page_id"], part, n, line) for n, line in enumerate(kept, 1)}
    got = {r["page_id"]: (r["overview"], r["material_item"]) for r in pages.composition_sections(spark, base).collect()}
    assert got == want
    got = {tuple(r) for r in pages.part_section_lines(spark, base).collect()}
    assert got == lines


@pytest.mark.parametrize("scale", SCALES)
def test_index_process_impacts(spark, data_dir, scale):
    base = _base(data_dir, scale)
    names = ["Global Warming", "Eutrophication", "Water Scarcity", "Abiotic Resource Depletion"]
    want = {}
    for page in _ok_pages(base, "process_index"):
        b = _blocks(page["body"])
        values, key = {}, None
        for kind, s in b.cells:
            if kind == "th":
                key = s.strip()
            elif key is not None:
                values.setdefault(key, s.strip())
                key = None
        try:
            nums = [float(values[n]) for n in names]
        except (KeyError, ValueError):
            continue
        if any(math.isnan(x) or math.isinf(x) for x in nums):
            continue
        want[page["page_id"]] = ((b.h1 or "").strip(), *nums, sum(nums), b.materials)
    got = {r["page_id"]: tuple(r)[1:] for r in pages.index_process_impacts(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][-1] == want[k][-1], k
        assert got[k][1:-1] == pytest.approx(want[k][1:-1]), k


class _Meta(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.ld, self.og, self.in_ld = [], [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "script" and (a.get("type") or "").strip().lower() == "application/ld+json":
            self.in_ld = []
        elif tag == "meta" and (a.get("property") or "").startswith("og:"):
            self.og.append((a["property"][3:], a.get("content")))

    def handle_endtag(self, tag):
        if tag == "script" and self.in_ld is not None:
            self.ld.append("".join(self.in_ld))
            self.in_ld = None

    def handle_data(self, data):
        if self.in_ld is not None:
            self.in_ld.append(data)


@pytest.mark.parametrize("scale", SCALES)
def test_page_metadata(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = set()
    for page in _pages(base):
        if page["http_status"] != 200 or page["body"] is None:
            continue
        m = _Meta()
        m.feed(page["body"])
        m.close()
        for text in m.ld:
            doc = _json(text)
            if not isinstance(doc, dict):
                continue
            for k, v in doc.items():
                value = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
                want.add((page["page_id"], "json-ld", k, value))
        want |= {(page["page_id"], "opengraph", k, v) for k, v in m.og}
    got = {tuple(r) for r in pages.page_metadata(spark, base).collect()}
    assert got == want


class _Pager(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.pager_depth, self.hrefs = 0, None, []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in VOID:
            return
        if self.pager_depth is None and "pager" in (a.get("class") or "").split():
            self.pager_depth = self.depth
        elif self.pager_depth is not None and tag == "a" and a.get("href") is not None:
            self.hrefs.append(a["href"])
        self.depth += 1

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self.depth -= 1
        if self.pager_depth is not None and self.depth == self.pager_depth:
            self.pager_depth = None


@pytest.mark.parametrize("scale", SCALES)
def test_listing_pager_plan(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = set()
    for page in _ok_pages(base, "listing"):
        want.add((page["page_id"], 1, page["url"]))
        p = _Pager()
        p.feed(page["body"])
        p.close()
        for h in p.hrefs:
            if not h.strip() or h.strip().startswith("#"):
                continue
            url = urljoin(page["url"], h.strip())
            if (page["page_id"], 1, url) in want:
                continue
            m = regex.search(r"[?&]page=(\d+)", url)
            want.add((page["page_id"], int(m.group(1)) if m else None, url))
    got = {tuple(r) for r in pages.listing_pager_plan(spark, base).collect()}
    assert got == want


def test_products_of_earlier_sitemap_fetches_stay(spark):
    """Made-up sitemap that was fetched twice."""
    from ecoweave.operators.pages import sitemap_image_products

    entry = "<url><loc>http://a.com/{0}</loc><image:image><image:loc>http://a.com/{0}.jpg</image:loc><image:title>{1}</image:title></image:image></url>"
    body = lambda *products: "<urlset>" + "".join(entry.format(*p) for p in products) + "</urlset>"
    rows = [(1, "http://a.com/map.xml", 1, body(("x", "old x"), ("y", "old y"))), (2, "http://a.com/map.xml", 2, body(("y", "new y")))]
    stored = spark.createDataFrame(rows, "page_id long, url string, fetched_at int, body string").selectExpr("*", "'sitemap' AS kind", "200 AS http_status")
    got = {r["product_url"]: r["display_name"] for r in sitemap_image_products(stored).collect()}
    assert got == {"http://a.com/x": "old x", "http://a.com/y": "new y"}
