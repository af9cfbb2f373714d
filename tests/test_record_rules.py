"""Record-level jobs against direct Python versions of their rules, over whole tables
(the sf0.01 tables and the odd-row tables with nulls, repeats and junk)."""

from __future__ import annotations

import ast
import datetime
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
import regex

from ecoweave.plans import catalog

SCALES = ["sf0.01", "odd"]
NULL_LIKE = {"", "N/A", "NA", "Na", "NaN", "None"}
COLORS = [
    "black", "white", "navy", "ecru", "olive", "rust", "sand", "charcoal", "sage", "lilac",
    "cobalt", "burgundy", "mustard", "stone", "indigo", "oat", "forest green", "dusty pink",
]


def _records(base):
    """Raw records, one per record_id (replayed copies are identical)."""
    rows = pq.read_table(os.path.join(base, "scraped_items.parquet")).to_pylist()
    return {r["record_id"]: r for r in rows}


def _base(data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    return base


def _title(s):
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def _clean(s):
    if s is None:
        return None
    s = regex.sub(r"[\n\r\t\u00a0]", " ", s)
    return _title(regex.sub(r" {2,}", " ", s).strip(" "))


def _price(t):
    if t is None:
        return None, None
    nums = regex.findall(r"\d+(?:[.,]\d+)?", t)
    if not nums:
        return None, None
    amount = Decimal(nums[-1].replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    code = regex.search(r"(?<![A-Za-z])[A-Z]{3}(?![A-Za-z])", t)
    if code:
        return amount, code.group(0)
    for sym, cur in (("$", "USD"), ("€", "EUR"), ("£", "GBP")):
        if sym in t:
            return amount, cur
    return amount, None


def _decode(t):
    if t is None or t.strip() in NULL_LIKE:
        return []
    v = t.strip()
    if v.startswith("[") and v.endswith("]"):
        try:
            val = ast.literal_eval(v)
        except (ValueError, SyntaxError):
            return []
        return list(val) if isinstance(val, list) and all(isinstance(x, str) for x in val) else []
    if v.startswith("[") or v.endswith("]"):
        return []
    return [v]


def _sizes(t):
    out = []
    for s in _decode(t):
        if s.strip().lower() == "select a size":
            continue
        s = s.split(" - ", 1)[0].strip()
        if s:
            out.append(s)
    return out


def _color(name):
    if name is None:
        return "Unknown"
    low = name.lower()
    best = None
    for c in COLORS:
        for m in regex.finditer(rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(c)}(?![\p{{L}}\p{{N}}_])", low):
            key = (m.start(), -len(c))
            if best is None or key < best[0]:
                best = (key, c)
    return _title(best[1]) if best else "Unknown"


def _null_like(v):
    return None if v is None or v.strip() in NULL_LIKE else v


@pytest.mark.parametrize("scale", SCALES)
def test_parsed_prices(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {k: _price(r["price_text"]) for k, r in _records(base).items()}
    got = {r["record_id"]: (r["amount"], r["currency"]) for r in catalog.parsed_prices(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_clean_names(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {k: _clean(r["display_name"]) for k, r in _records(base).items()}
    got = {r["record_id"]: r["name"] for r in catalog.clean_names(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_decoded_collections(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {k: (_decode(r["color_text"]), _decode(r["size_text"]), _decode(r["image_text"])) for k, r in _records(base).items()}
    got = {r["record_id"]: (r["colors"], r["sizes"], r["images"]) for r in catalog.decoded_collections(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_size_lists(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = {k: _sizes(r["size_text"]) for k, r in _records(base).items()}
    got = {r["record_id"]: r["sizes"] for r in catalog.size_lists(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_title_colors(spark, data_dir, scale):
    base = _base(data_dir, scale)
    rows = pq.read_table(os.path.join(base, "garments.parquet"), columns=["clothing_id", "display_name"]).to_pylist()
    want = {r["clothing_id"]: _color(r["display_name"]) for r in rows}
    got = {r["clothing_id"]: r["color"] for r in catalog.title_colors(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_conformed_records(spark, data_dir, scale):
    base = _base(data_dir, scale)

    def brand(b):
        b = None if b is None else b.strip()
        if b is not None and b.lower() == "fenwick":
            b = "Fenwick Lane"
        return _null_like(b)

    want = {
        k: (
            brand(r["brand_name"]),
            _null_like(r["retailer"]),
            _null_like(r["product_url"]),
            _null_like(r["description"]),
            r["scraped_at"].date() if isinstance(r["scraped_at"], datetime.datetime) else None,
        )
        for k, r in _records(base).items()
    }
    got = {
        r["record_id"]: (r["brand"], r["retailer"], r["product_url"], r["description"], r["scraped_date"])
        for r in catalog.conformed_records(spark, base).collect()
    }
    assert got == want


def _garment_rows(base, *cols):
    return pq.read_table(os.path.join(base, "garments.parquet"), columns=["clothing_id", *cols]).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_two_way_gender_labels(spark, data_dir, scale):
    base = _base(data_dir, scale)

    def two_way(t):
        if t is None:
            return "Unknown"
        return "Men" if "Men" in t and "women" not in t.lower() else "Women"

    def from_url(u):
        if u is None:
            return "Unknown"
        u = u.lower()
        return "Women" if "women" in u else "Men" if "men" in u else "Women"

    want = {r["clothing_id"]: (two_way(r["display_name"]), from_url(r["product_url"])) for r in _garment_rows(base, "display_name", "product_url")}
    got = {r["clothing_id"]: (r["title_gender"], r["url_gender"]) for r in catalog.two_way_gender_labels(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_description_sentences(spark, data_dir, scale):
    base = _base(data_dir, scale)
    want = []
    for r in _garment_rows(base, "description"):
        parts = regex.split(r"\.(?=\s|$)", r["description"] or "")
        sentences = [s for s in (regex.sub(r"\s+", " ", p).strip(" \t\r\n\f\v ") for p in parts) if s]
        want.extend((r["clothing_id"], i, s) for i, s in enumerate(sentences, 1))
    got = sorted(map(tuple, catalog.description_sentences(spark, base).collect()))
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_slug_product_ids(spark, data_dir, scale):
    base = _base(data_dir, scale)

    def slug(t):
        return regex.sub(r"[^\p{L}\p{N}]+", "-", (t or "").strip(" \t\r\n\f\v ")).strip("-")

    want = {}
    for r in _garment_rows(base, "retailer", "display_name", "colors"):
        colors = list(dict.fromkeys(r["colors"] or [])) or [None]
        for c in colors:
            parts = [slug(r["retailer"]).lower(), slug(r["display_name"]), slug(c) if c is not None else None]
            sid = regex.sub("-{2,}", "-", "-".join(p for p in parts if p is not None))
            want[(r["clothing_id"], c)] = sid
    counts = {}
    for sid in want.values():
        counts[sid] = counts.get(sid, 0) + 1
    got = {(r["clothing_id"], r["color"]): (r["slug_id"], r["clash"]) for r in catalog.slug_product_ids(spark, base).collect()}
    assert got == {k: (v, counts[v] > 1) for k, v in want.items()}
