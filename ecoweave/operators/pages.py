"""Extraction from stored page fetches: links, tiles, product fields, metadata, feeds, indexes.

Input is the ``shop_pages`` fetch table (page_id, retailer, url, kind, fetched_at,
http_status, body).  Every operator is a map-only projection over the page bodies: elements
are cut out with regular expressions and JSON with ``from_json`` under a declared schema, so
a page is parsed where it lives and nothing is collected.  Only ``page_text`` crosses into
Python (entity decoding and NFKD), in Arrow batches.
"""

from __future__ import annotations

import ast
import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

from ecoweave.functions import html as H
from ecoweave.functions.composition import strip_ws
from ecoweave.session import cut_lineage

OK = 200

# Link texts of navigation entries that are not categories.
CATEGORY_STOP_WORDS = ("sale", "menu", "gift card", "new")

# Default product-link filter: at least one include string and none of the excludes.
PRODUCT_LINK_INCLUDE = ("/products/",)
PRODUCT_LINK_EXCLUDE = ("gift-card", "/collections/sale")

# Products per listing page when a listing states only its total.
LISTING_PAGE_SIZE = 24

# Impact names used by the material impact index, mapped to output columns.
MATERIAL_INDEX_METRICS = (
    ("global warming", "globalwarming"),
    ("eutrophication", "eutrophication"),
    ("water scarcity", "waterscarcity"),
    ("abiotic resource depletion", "abioticresourcedepletion"),
    ("chemistry", "chemistry"),
)

# Row names of the process impact table, mapped to output columns.
PROCESS_INDEX_METRICS = (
    ("Global Warming", "global_warming"),
    ("Eutrophication", "eutrophication"),
    ("Water Scarcity", "water_scarcity"),
    ("Abiotic Resource Depletion", "abiotic_depletion"),
)

# Feed option names that carry the fabric of a product.
FEED_MATERIAL_OPTIONS = ("fibre", "material", "fabric")

FEED_SCHEMA = (
    "products array<struct<handle:string,title:string,vendor:string,"
    "options:array<struct<name:string,values:array<string>>>,"
    "images:array<struct<src:string>>,variants:array<struct<available:boolean>>>>"
)
SEARCH_SCHEMA = (
    "hits array<struct<name:string,url:string,tags:array<string>,price:struct<value:double,currency:string>>>"
)
EMBEDDED_PRODUCT_SCHEMA = "title string, vendor string, price long, variants array<struct<color:string,available:boolean>>"


def fetched(pages: DataFrame, *kinds: str, ok_only: bool = True, with_body: bool = True) -> DataFrame:
    """Fetches of the given kinds; by default successful ones with a body."""
    df = pages.filter(F.col("kind").isin(list(kinds)))
    if ok_only:
        df = df.filter(F.col("http_status") == OK)
    if with_body:
        df = df.filter(F.col("body").isNotNull())
    return df


def latest_per_url(df: DataFrame) -> DataFrame:
    """The latest fetch of every url (by fetched_at, then page_id)."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def is_valid_json(c: Column) -> Column:
    return F.get_json_object(c, "$").isNotNull()


def first_where(arr: Column, key: str, value, field: str) -> Column:
    """``field`` of the first struct of ``arr`` whose ``key`` equals ``value``, else NULL."""
    return F.try_element_at(F.filter(arr, lambda x: x[key] == F.lit(value)), F.lit(1))[field]


# ---------------------------------------------------------------- fetch status and links


def fetch_outcome() -> Column:
    """ok, unavailable (sold out) or failed (error status or blank body) for a fetch."""
    failed = (F.col("http_status") != OK) | F.col("body").isNull() | ~F.col("body").rlike(r"\S")
    low = F.lower("body")
    return (
        F.when(failed, "failed")
        .when((F.instr(low, "sold out") > 0) | (F.instr(low, "out of stock") > 0), "unavailable")
        .otherwise("ok")
    )


def fetch_status(pages: DataFrame) -> DataFrame:
    """The outcome of every product fetch."""
    return pages.filter(F.col("kind") == "product").select("page_id", "url", fetch_outcome().alias("status"))


def page_links(pages: DataFrame, kinds=("listing", "product")) -> DataFrame:
    """Every anchor with an href, made absolute, with its collapsed text (NULL when empty).

    Empty and ``#`` fragment links are dropped; ``position`` counts the kept anchors of a page
    in document order.
    """
    p = fetched(pages, *kinds)
    anchors = F.filter(
        F.transform(H.elements(F.col("body"), "a"), lambda a: F.struct(H.attr(a, "href").alias("href"), a.alias("a"))),
        lambda x: x["href"].isNotNull() & (F.trim(x["href"]) != "") & ~F.trim(x["href"]).startswith("#"),
    )
    ex = p.select("page_id", "url", "kind", F.posexplode(anchors).alias("position", "_a"))
    text = H.squash(H.text_of(H.inner(F.col("_a.a"))))
    return ex.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        H.resolve_url(F.col("url"), F.col("_a.href")).alias("link"),
        F.when(text != "", text).alias("text"),
        "kind",
    )


def filter_urls(links: DataFrame, include=PRODUCT_LINK_INCLUDE, exclude=PRODUCT_LINK_EXCLUDE, col: str = "link") -> DataFrame:
    """Distinct links holding at least one include string and no exclude string."""
    c = F.col(col)
    keep = F.lit(False)
    for s in include:
        keep = keep | (F.instr(c, s) > 0)
    for s in exclude:
        keep = keep & (F.instr(c, s) == 0)
    return links.select(c.alias("link")).filter(c.isNotNull() & keep).distinct()


def category_link_keys(links: DataFrame, stop_words=CATEGORY_STOP_WORDS, prefix: str = "/collections/") -> DataFrame:
    """Category links of listing navigation keyed by their slug without its last token."""
    lk = links.filter(F.col("kind") == "listing").filter(
        F.col("text").isNull() | ~F.lower("text").isin(list(stop_words))
    )
    path = H.url_path(F.col("link"))
    seg = F.regexp_extract(path, r"([^/]*)/?$", 1)
    toks = F.split(seg, "-")
    key = F.when(F.size(toks) > 1, F.array_join(F.slice(toks, 1, F.size(toks) - 1), "-")).otherwise(seg)
    return lk.filter(path.startswith(prefix)).select(key.alias("key"), "link").distinct()


def discovered_product_urls(links: DataFrame) -> DataFrame:
    """Product URLs linked from listing pages."""
    return (
        links.filter((F.col("kind") == "listing") & (F.instr(H.url_path(F.col("link")), "/products/") > 0))
        .select(F.col("link").alias("url"))
        .filter(F.col("url") != "")
        .distinct()
    )


def pending_urls(links: DataFrame, status: DataFrame) -> DataFrame:
    """Next crawl list: discovered URLs not fetched successfully, plus URLs whose every fetch failed."""
    disc = discovered_product_urls(links)
    per_url = status.groupBy("url").agg(
        F.bool_or(F.col("status") == "ok").alias("_ok"), F.bool_and(F.col("status") == "failed").alias("_failed")
    )
    done = per_url.filter("_ok").select("url")
    failed = per_url.filter("_failed").select("url")
    todo = disc.join(done, "url", "left_anti").unionByName(failed).filter(F.col("url") != "").distinct()
    return todo.join(failed.withColumn("_f", F.lit(True)), "url", "left").select(
        "url", F.when(F.col("_f"), "failed").otherwise("new").alias("reason")
    )


def unreconciled_urls(links: DataFrame, pages: DataFrame) -> DataFrame:
    """URLs either discovered but never fetched, or fetched but never discovered."""
    disc = discovered_product_urls(links)
    handled = pages.filter(F.col("kind") == "product").select("url").filter(F.col("url") != "").distinct()
    only_disc = disc.join(handled, "url", "left_anti").withColumn("side", F.lit("discovered_only"))
    only_handled = handled.join(disc, "url", "left_anti").withColumn("side", F.lit("handled_only"))
    return only_disc.unionByName(only_handled)


def crawl_ledger(pages: DataFrame) -> DataFrame:
    """Every product url that a stored source names, with its sources and its last fetch.

    Sources are listings, sitemaps, feeds, search responses, link indexes and product fetches
    themselves.  A url that was never fetched has the status ``new``.  All sources meet in one
    aggregation by url, which keeps at most six source names and one fetch for each.
    """
    sitemaps = sitemap_url_entries(fetched(pages, "sitemap"))
    found = {
        "listing": discovered_product_urls(page_links(pages, kinds=("listing",))),
        "sitemap": sitemaps.select(F.col("loc").alias("url")),
        "feed": ingest_feeds(pages)[0].select(F.col("product_url").alias("url")),
        "search": search_hit_products(pages).select("url"),
        "link_index": link_index_rows(pages).select("url"),
    }
    fetch = F.struct("fetched_at", "page_id", fetch_outcome().alias("status"))
    rows = pages.filter(F.col("kind") == "product").select("url", F.lit("fetch").alias("source"), fetch.alias("fetch"))
    for source, urls in found.items():
        rows = rows.unionByName(urls.select("url", F.lit(source).alias("source")), allowMissingColumns=True)
    rows = rows.withColumn("url", strip_ws(F.col("url"))).filter(F.col("url") != "")
    last = F.max("fetch")
    return rows.groupBy("url").agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.coalesce(last["status"], F.lit("new")).alias("last_status"),
        last["fetched_at"].alias("last_fetched"),
        F.count("fetch").alias("fetches"),
    )


# ---------------------------------------------------------------- listings


def listing_tiles(pages: DataFrame) -> DataFrame:
    """One row per product tile of listing pages, with its link and a unique name per page.

    The name falls back from the link text to the image ``alt`` to the last path segment; the
    second and later tiles of a page sharing a name (in URL order) get an ordinal suffix.
    """
    p = fetched(pages, "listing")
    tiles = p.select("page_id", "url", F.posexplode(H.elements_with_class(F.col("body"), "tile")).alias("position", "_t"))
    a = F.try_element_at(H.elements(F.col("_t"), "a"), F.lit(1))
    img = F.try_element_at(H.start_tags(F.col("_t"), "img"), F.lit(1))
    link = H.resolve_url(F.col("url"), H.attr(a, "href"))
    t = tiles.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        link.alias("link"),
        F.nullif(F.trim(H.text_of(H.inner(a))), F.lit("")).alias("_text"),
        F.nullif(F.trim(H.attr(img, "alt")), F.lit("")).alias("_alt"),
    )
    slug = F.regexp_extract(H.url_path(F.col("link")), r"([^/]*)/?$", 1)
    named = t.withColumn("_name", F.coalesce("_text", "_alt", F.nullif(slug, F.lit(""))))
    n = F.row_number().over(Window.partitionBy("page_id", "_name").orderBy("link", "position"))
    return named.select(
        "page_id",
        "position",
        F.col("link").alias("url"),
        F.when(n > 1, F.concat_ws(" ", F.col("_name"), n.cast("string"))).otherwise(F.col("_name")).alias("name"),
    )


def listing_page_plan(pages: DataFrame, per_page: int = LISTING_PAGE_SIZE) -> DataFrame:
    """Page URLs to fetch per listing, from its stated total and the page size."""
    p = fetched(pages, "listing")
    total = F.regexp_extract("body", r"""(?is)<[^>]*\sdata-total\s*=\s*["'](\d+)["']""", 1)
    withtotal = p.filter(F.col("body").rlike(r"(?is)<[^>]*\sdata-total\s*=\s*[\"']\d+[\"']")).select(
        "page_id", "url", total.cast("long").alias("total")
    )
    n_pages = F.greatest(F.ceil(F.col("total") / F.lit(per_page)), F.lit(1)).cast("int")
    ex = withtotal.select("page_id", "url", F.explode(F.sequence(F.lit(1), n_pages)).alias("page_no"))
    sep = F.when(F.instr("url", "?") > 0, F.lit("&page=")).otherwise(F.lit("?page="))
    return ex.select("page_id", F.col("page_no").cast("int"), F.concat("url", sep, F.col("page_no").cast("string")).alias("page_url"))


def listing_pager_plan(pages: DataFrame, pager_class: str = "pager") -> DataFrame:
    """Page URLs to fetch per listing from its pager links, for listings that print no total.

    The listing itself is page 1; every anchor inside an element of class ``pager`` adds its
    href resolved against the listing url, numbered by its ``page`` query parameter (NULL when
    the link carries none).  One row per (page_id, page_url).
    """
    p = fetched(pages, "listing")
    hrefs = F.flatten(
        F.transform(
            H.elements_with_class(F.col("body"), pager_class),
            lambda el: F.transform(H.elements(H.inner(el), "a"), lambda a: H.attr(a, "href")),
        )
    )
    links = p.select("page_id", "url", F.explode(hrefs).alias("href")).filter(
        F.col("href").isNotNull() & (F.trim("href") != "") & ~F.trim("href").startswith("#")
    )
    pager = links.select("page_id", H.resolve_url(F.col("url"), F.col("href")).alias("page_url"))
    first = p.select("page_id", F.col("url").alias("page_url"))
    page_no = F.regexp_extract("page_url", r"[?&]page=(\d+)", 1)
    return (
        first.withColumn("page_no", F.lit(1))
        .unionByName(pager.withColumn("page_no", F.when(page_no != "", page_no.cast("int"))))
        .dropDuplicates(["page_id", "page_url"])
        .select("page_id", "page_no", "page_url")
    )


def product_page_flags(pages: DataFrame, marker: str = "product-detail") -> DataFrame:
    """Whether a page holds the product marker element (a class ``product-detail``)."""
    rx = rf"""(?is)<\w+\b[^>]*\sclass\s*=\s*["'](?:[^"']*\s)?{marker}(?:\s[^"']*)?["']"""
    return pages.select("page_id", F.coalesce(F.col("body").rlike(rx), F.lit(False)).alias("is_product"))


# ---------------------------------------------------------------- product pages


def embedded_product_json(pages: DataFrame) -> DataFrame:
    """Fields of the product object a page script assigns to ``window.__PRODUCT__``."""
    p = fetched(pages, "product")
    js = F.regexp_extract("body", r"(?s)window\.__PRODUCT__\s*=\s*(\{.*?\})\s*;?\s*</script>", 1)
    parsed = p.select("page_id", js.alias("_js")).filter(is_valid_json(F.col("_js")))
    o = F.from_json("_js", EMBEDDED_PRODUCT_SCHEMA)
    r = parsed.select("page_id", o.alias("o"))
    return r.select(
        "page_id",
        F.col("o.title").alias("title"),
        F.col("o.vendor").alias("vendor"),
        (F.col("o.price") / 100.0).alias("price"),
        F.coalesce(F.transform("o.variants", lambda v: v["color"]), F.array().cast("array<string>")).alias("colors"),
        F.coalesce(F.exists("o.variants", lambda v: F.coalesce(v["available"], F.lit(False))), F.lit(False)).alias("any_available"),
    )


def page_metadata(pages: DataFrame) -> DataFrame:
    """JSON-LD top-level keys and OpenGraph properties as long (syntax, key, value) rows."""
    p = pages.filter((F.col("http_status") == OK) & F.col("body").isNotNull())
    ld = F.regexp_extract_all(
        "body", F.lit(r"""(?is)<script\b[^>]*\stype\s*=\s*["']application/ld\+json["'][^>]*>(.*?)</script\s*>"""), 1
    )
    ld_rows = (
        p.select("page_id", F.explode(ld).alias("_js"))
        .filter(is_valid_json(F.col("_js")))
        .select("page_id", F.explode(F.from_json("_js", "map<string,string>")).alias("meta_key", "meta_value"))
        .select("page_id", F.lit("json-ld").alias("syntax"), "meta_key", "meta_value")
    )
    metas = p.select("page_id", F.explode(H.start_tags(F.col("body"), "meta")).alias("_m"))
    prop = H.attr(F.col("_m"), "property")
    og_rows = metas.filter(prop.startswith("og:")).select(
        "page_id",
        F.lit("opengraph").alias("syntax"),
        F.regexp_replace(prop, "^og:", "").alias("meta_key"),
        H.attr(F.col("_m"), "content").alias("meta_value"),
    )
    return ld_rows.unionByName(og_rows).distinct()


@F.pandas_udf(ArrayType(StructType().add("color", "string").add("url", "string")))
def _printed_map(printed: pd.Series) -> pd.Series:
    """Pairs of a printed map of text to text, in written order; no pairs if it is anything else."""

    def pairs(text):
        try:
            found = ast.literal_eval(html.unescape(text or "").strip())
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return []
        if not isinstance(found, dict) or not all(isinstance(x, str) for pair in found.items() for x in pair):
            return []
        last = {}
        for color, url in found.items():
            last[color.strip()] = url
        return [{"color": color, "url": url} for color, url in last.items()]

    return printed.map(pairs)


def color_image_maps(pages: DataFrame, attribute: str = "data-looks") -> DataFrame:
    """The printed colour-to-image map of each page that has one, as ordered pairs.

    The first element with the attribute counts.  Urls are resolved against the page's; a colour
    written twice keeps its first place and its last url; a malformed map gives no pairs.
    """
    value = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
    rx = rf"""(?is)<[a-z][^\s/>]*(?:[\s/]+(?!{attribute}[\s=/>])[^\s=/>]+(?:\s*=\s*{value})?)*+[\s/]+{attribute}\s*=\s*({value})"""
    found = pages.filter((F.col("http_status") == OK) & F.col("body").rlike(rx))
    written = F.regexp_replace(F.regexp_extract("body", rx, 1), r"""(?s)^(["'])(.*)\1$""", "$2")
    # Pairs are used twice below, so they are decoded in a step of their own.
    maps = found.select("page_id", "url", _printed_map(written).alias("_map"))
    images = F.transform("_map", lambda x: F.struct(x["color"].alias("color"), H.resolve_url(F.col("url"), x["url"]).alias("url")))
    return maps.select("page_id", images.alias("color_images")).withColumn("main_image", F.try_element_at("color_images", F.lit(1))["url"])


def page_text(pages: DataFrame, kinds=("listing", "product")) -> DataFrame:
    """Plain text of every page body of the given kinds ('' for a missing body)."""
    p = pages.filter(F.col("kind").isin(list(kinds)))
    return p.select("page_id", H.plain_text(F.col("body")).alias("text"))


def spec_table_rows(body: Column) -> Column:
    """(key, value) of every row of tables with class ``specs``, in table order."""
    tables = H.elements_with_class(body, "specs", "table")
    rows = F.flatten(F.transform(tables, lambda t: H.elements(t, "tr")))

    def kv(tr):
        cells = F.regexp_extract_all(tr, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"), 1)
        k = F.regexp_replace(F.trim(H.text_of(F.try_element_at(cells, F.lit(1)))), ":$", "")
        v = F.trim(H.text_of(F.try_element_at(cells, F.lit(2))))
        return F.struct(F.trim(k).alias("key"), v.alias("value"))

    return F.transform(rows, kv)


def spec_table_fields(pages: DataFrame) -> DataFrame:
    """Spec-table fields: Quality is the material, Color the colour, the rest (but the article
    number) joined as ``key: value`` pairs."""
    p = fetched(pages, "product").filter(F.size(H.elements_with_class(F.col("body"), "specs", "table")) > 0)
    r = p.select("page_id", spec_table_rows(F.col("body")).alias("kv"))
    first = lambda k: F.try_element_at(F.filter("kv", lambda x: x["key"] == k), F.lit(1))["value"]
    others = F.filter("kv", lambda x: ~x["key"].isin("Quality", "Color", "Article number"))
    extra = F.array_join(F.transform(others, lambda x: F.concat_ws(": ", x["key"], x["value"])), "; ")
    return r.select(
        "page_id",
        first("Quality").alias("material"),
        first("Color").alias("color"),
        F.when(F.size(others) > 0, extra).alias("extra"),
    )


def composition_sections(pages: DataFrame) -> DataFrame:
    """The overview section (between OVERVIEW and SPECS) and the list item giving the composition."""
    p = fetched(pages, "product")
    text = H.plain_text(F.col("body"))
    lis = F.transform(H.elements(F.col("body"), "li"), lambda e: F.trim(H.text_of(H.inner(e))))
    with_pct = F.filter(lis, lambda x: F.instr(x, "%") > 0)
    item = F.coalesce(
        F.try_element_at(F.filter(with_pct, lambda x: F.instr(x, ":") > 0), F.lit(1)), F.try_element_at(with_pct, F.lit(1))
    )
    r = p.select("page_id", text.alias("_t"), item.alias("material_item"))
    rx = r"(?s)OVERVIEW(.*?)SPECS"
    return r.select(
        "page_id",
        F.when(F.col("_t").rlike(rx), F.trim(F.regexp_extract("_t", rx, 1))).alias("overview"),
        "material_item",
    )


def part_section_lines(pages: DataFrame) -> DataFrame:
    """Composition blocks as one row per section title and non-empty line."""
    p = fetched(pages, "product")
    blocks = H.elements_with_class(F.col("body"), "composition")
    sections = F.flatten(
        F.transform(
            blocks, lambda b: F.regexp_extract_all(H.inner(b), F.lit(r"(?is)<h4\b[^>]*>.*?</h4\s*>.*?(?=<h4\b|$)"), 0)
        )
    )
    ex = p.select("page_id", F.explode(sections).alias("_s"))
    title = F.trim(H.text_of(F.regexp_extract("_s", r"(?is)<h4\b[^>]*>(.*?)</h4\s*>", 1)))
    following = F.regexp_replace(F.regexp_extract("_s", r"(?is)</h4\s*>(.*)$", 1), r"(?i)<br\s*/?>", "\n")
    lines = F.filter(F.transform(F.split(H.text_of(following), r"\r?\n|\r"), lambda x: F.trim(x)), lambda x: x != "")
    return ex.select("page_id", title.alias("part"), F.posexplode(lines).alias("_i", "line")).select(
        "page_id", "part", (F.col("_i") + 1).cast("int").alias("line_no"), "line"
    )


# ---------------------------------------------------------------- impact index pages


def material_index_values(pages: DataFrame) -> DataFrame:
    """Five impact values per material index fetch, read from the tooltips, with their sum."""
    p = fetched(pages, "material_index")
    tips = F.transform(
        H.elements_with_class(F.col("body"), "tooltip"),
        lambda t: F.struct(
            F.lower(F.trim(H.attr(t, "data-metric"))).alias("metric"),
            F.trim(F.regexp_extract(H.text_of(t), r"MSI score: (.*?) points", 1)).try_cast("double").alias("value"),
        ),
    )
    r = p.select("page_id", "url", "fetched_at", H.first_text(F.col("body"), "h1").alias("material"), tips.alias("_tips"))
    cols = [first_where(F.col("_tips"), "metric", m, "value").alias(name) for m, name in MATERIAL_INDEX_METRICS]
    r = r.select("page_id", "url", "fetched_at", "material", *cols)
    names = [name for _, name in MATERIAL_INDEX_METRICS]
    overall = F.col(names[0])
    for n in names[1:]:
        overall = overall + F.col(n)
    return r.withColumn("overall", overall)


def index_material_impacts(pages: DataFrame) -> DataFrame:
    names = [name for _, name in MATERIAL_INDEX_METRICS]
    return material_index_values(pages).select("page_id", "material", *names, "overall")


def impact_index_ingest(pages: DataFrame) -> DataFrame:
    """One row of impacts per material index URL, from its latest fetch."""
    names = [name for _, name in MATERIAL_INDEX_METRICS]
    return latest_per_url(material_index_values(pages)).select("url", "material", *names, "overall")


def index_process_impacts(pages: DataFrame) -> DataFrame:
    """Four process impacts, their sum and the applicable materials; pages with a value that is
    not a number give no row."""
    p = fetched(pages, "process_index")
    rows = F.transform(
        H.elements(F.col("body"), "tr"),
        lambda tr: F.struct(
            F.trim(H.text_of(F.regexp_extract(tr, r"(?is)<th\b[^>]*>(.*?)</th\s*>", 1))).alias("k"),
            F.trim(H.text_of(F.regexp_extract(tr, r"(?is)<td\b[^>]*>(.*?)</td\s*>", 1))).try_cast("double").alias("v"),
        ),
    )
    lists = H.elements_with_class(F.col("body"), "materials", "ul|ol")
    mats = F.transform(
        F.flatten(F.transform(lists, lambda u: H.elements(u, "li"))), lambda li: F.trim(H.text_of(H.inner(li)))
    )
    r = p.select("page_id", H.first_text(F.col("body"), "h1").alias("process"), rows.alias("_rows"), mats.alias("materials"))
    cols = [first_where(F.col("_rows"), "k", k, "v").alias(name) for k, name in PROCESS_INDEX_METRICS]
    names = [name for _, name in PROCESS_INDEX_METRICS]
    r = r.select("page_id", "process", *cols, "materials")
    ok = F.lit(True)
    total = F.lit(0.0)
    for n in names:
        ok = ok & F.col(n).isNotNull()
        total = total + F.col(n)
    return r.filter(ok).select("page_id", "process", *names, total.alias("total"), "materials")


# ---------------------------------------------------------------- feeds, search and link indexes


def parsed_feeds(pages: DataFrame) -> DataFrame:
    """Every feed fetch with the body parsed under the declared feed schema; ``reason`` says why a
    fetch has no products array to read and is NULL for those that have one."""
    p = fetched(pages, "feed", ok_only=False, with_body=False)
    parsed = F.from_json("body", FEED_SCHEMA)
    reason = F.when(~F.col("http_status").eqNullSafe(OK), "fetch failed").when(F.col("feed.products").isNull(), "body is not a feed object")
    return p.select("page_id", "url", "http_status", parsed.alias("feed")).select("page_id", "url", "feed", reason.alias("reason"))


def feed_products(pages: DataFrame) -> DataFrame:
    """One row per product of every feed page, with option names and image sources."""
    f = parsed_feeds(pages).filter("reason is null")
    ex = f.select("page_id", "url", F.posexplode("feed.products").alias("position", "p"))
    return ex.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("p.handle").alias("handle"),
        F.col("p.title").alias("title"),
        F.col("p.vendor").alias("vendor"),
        F.coalesce(F.transform("p.options", lambda o: o["name"]), F.array().cast("array<string>")).alias("option_names"),
        F.coalesce(F.transform("p.images", lambda i: i["src"]), F.array().cast("array<string>")).alias("image_srcs"),
        F.coalesce(F.size("p.variants"), F.lit(0)).cast("int").alias("variant_count"),
        F.coalesce(F.exists("p.variants", lambda v: F.coalesce(v["available"], F.lit(False))), F.lit(False)).alias("available"),
        "url",
        "p",
    )


def variant_availability(pages: DataFrame) -> DataFrame:
    return feed_products(pages).select("page_id", "position", "available")


def _option_values(options: Column, names) -> Column:
    hit = F.filter(options, lambda o: F.lower(F.trim(o["name"])).isin(list(names)))
    return F.try_element_at(hit, F.lit(1))["values"]


def ingest_feeds(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, rejects): normalised feed products, and feed fetches that failed or whose body
    did not parse, with the reason."""
    rejects = parsed_feeds(pages).filter("reason is not null").select("page_id", "url", "reason")
    fp = feed_products(pages)
    sizes = F.coalesce(_option_values(F.col("p.options"), ("size",)), F.array().cast("array<string>"))
    material = F.try_element_at(_option_values(F.col("p.options"), FEED_MATERIAL_OPTIONS), F.lit(1))
    rows = fp.select(
        "page_id",
        F.concat(H.url_origin(F.col("url")), F.lit("/products/"), F.col("handle")).alias("product_url"),
        "title",
        "vendor",
        sizes.alias("sizes"),
        material.alias("material"),
        F.when(material.isNotNull(), F.lit(100.0)).alias("material_pct"),
        F.transform("image_srcs", H.https_url).alias("images"),
        "available",
    )
    return rows, rejects


def search_hit_products(pages: DataFrame) -> DataFrame:
    """One product row per search hit, with gender and category read from its tags."""
    p = fetched(pages, "search")
    parsed = p.select("page_id", "url", F.from_json("body", SEARCH_SCHEMA)["hits"].alias("hits")).filter(
        F.col("hits").isNotNull()
    )
    ex = parsed.select("page_id", "url", F.posexplode("hits").alias("position", "h"))
    tags = F.coalesce(F.col("h.tags"), F.array().cast("array<string>"))
    after = lambda prefix: F.try_element_at(
        F.transform(F.filter(tags, lambda t: t.startswith(prefix)), lambda t: F.regexp_replace(t, "^" + re.escape(prefix), "")),
        F.lit(1),
    )
    cats = F.transform(F.filter(tags, lambda t: t.startswith("category:")), lambda t: F.lower(F.regexp_replace(t, "^category:", "")))
    gift = F.exists(cats, lambda c: (F.instr(c, "gift card") > 0) | (F.instr(c, "donation") > 0))
    return ex.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("h.name").alias("name"),
        H.resolve_url(H.url_origin(F.col("url")), F.col("h.url")).alias("url"),
        F.col("h.price.value").alias("price"),
        after("gender:").alias("gender"),
        F.when(gift, F.lit("Gift Cards")).otherwise(after("category:")).alias("category"),
    )


def link_index_rows(pages: DataFrame) -> DataFrame:
    """(group, url) rows of JSON link indexes, where a body may hold several objects back to back."""
    p = fetched(pages, "link_index")
    as_array = F.concat(F.lit("["), F.regexp_replace(F.trim("body"), r"\}\s*\{", "},{"), F.lit("]"))
    objs = F.from_json(as_array, "array<map<string,array<string>>>")
    ex = p.select("page_id", F.explode(objs).alias("_m")).select("page_id", F.explode("_m").alias("group_name", "_urls"))
    return (
        ex.select("page_id", "group_name", F.explode("_urls").alias("url"))
        .filter(F.col("url").isNotNull() & (F.col("url") != ""))
        .distinct()
    )


# ---------------------------------------------------------------- sitemaps


def stored_sitemaps(pages: DataFrame) -> DataFrame:
    """Successful sitemap fetches, latest per url, typed as index or url set."""
    s = latest_per_url(fetched(pages, "sitemap"))
    return s.select(
        "page_id", "url", "body", F.col("body").rlike(r"(?is)<sitemapindex\b").alias("is_index")
    )


def sitemap_url_entries(sets: DataFrame, *keep: str) -> DataFrame:
    """Every ``<url>`` entry of url-set documents: loc, lastmod and images, in document order.

    Columns of ``sets`` named in ``keep`` come along."""
    ex = sets.select("url", *keep, F.posexplode(H.elements(F.col("body"), "url")).alias("_pos", "_u"))
    images = F.transform(
        H.elements(F.col("_u"), "image:image"),
        lambda im: F.struct(
            F.try_element_at(H.xml_values(im, "image:loc"), F.lit(1)).alias("loc"),
            F.try_element_at(H.xml_values(im, "image:title"), F.lit(1)).alias("title"),
        ),
    )
    return ex.select(
        F.col("url").alias("sitemap_url"),
        F.col("_pos").alias("doc_pos"),
        F.try_element_at(H.xml_values(F.col("_u"), "loc"), F.lit(1)).alias("loc"),
        F.try_element_at(H.xml_values(F.col("_u"), "lastmod"), F.lit(1)).alias("lastmod"),
        images.alias("images"),
        *keep,
    )


def sitemap_image_products(pages: DataFrame) -> DataFrame:
    """Url-set entries that carry images, named by their first image title.

    All fetches of a sitemap count; an entry that several have is taken from the latest."""
    sets = fetched(pages, "sitemap").filter(~F.col("body").rlike(r"(?is)<sitemapindex\b"))
    e = sitemap_url_entries(sets, "fetched_at", "page_id").filter(F.size("images") > 0)
    w = Window.partitionBy("sitemap_url", "loc").orderBy(F.desc("fetched_at"), F.desc("page_id"), "doc_pos")
    e = e.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return e.select(
        "sitemap_url",
        F.col("loc").alias("product_url"),
        F.trim(F.col("images")[0]["title"]).alias("display_name"),
        F.transform("images", lambda i: i["loc"]).alias("image_links"),
    )


def sitemap_edges(indexes: DataFrame) -> DataFrame:
    """(parent, child) for every ``<sitemap><loc>`` entry of index documents."""
    locs = F.flatten(F.transform(H.elements(F.col("body"), "sitemap"), lambda s: H.xml_values(s, "loc")))
    return indexes.select(F.col("url").alias("parent"), F.explode(locs).alias("child")).distinct()


def _passed_down(labels: DataFrame, edges: DataFrame, pick) -> DataFrame:
    """The label that ``pick`` chooses among an index's own and those of all indexes that lead to it."""
    while True:
        sent = labels.withColumnRenamed("url", "parent").join(edges, "parent").select(F.col("child").alias("url"), "label")
        after = cut_lineage(labels.unionByName(sent).groupBy("url").agg(pick("label").alias("label")))
        if after.join(labels, ["url", "label"], "left_anti").isEmpty():
            return after
        labels = after


def sitemap_roots(indexes: DataFrame, edges: DataFrame) -> DataFrame:
    """Indexes that no other stored index lists, and one index of each circle that nothing outside it lists.

    A circle's root is its index with the shortest url (then the smallest).  Ranked so, every index
    learns the first of all indexes that lead to it; those that find themselves are candidates.  A
    candidate that another one leads to is no root.
    """
    rank = F.struct(F.length("url").alias("length"), F.col("url").alias("by"))
    indexes = indexes.select("url").distinct()
    links = edges.filter(F.col("parent") != F.col("child")).join(indexes.select(F.col("url").alias("child")), "child", "left_semi")
    free = indexes.join(links.select(F.col("child").alias("url")), "url", "left_anti")
    if links.isEmpty():
        return free
    itself = F.col("label.by") == F.col("url")
    candidates = _passed_down(indexes.withColumn("label", rank), links, F.min).filter(itself)
    return _passed_down(candidates, links, F.max).filter(itself).join(candidates.select("url"), "url", "left_semi").select("url")


def walk_sitemaps(pages: DataFrame, max_depth: int | None = None) -> dict[str, DataFrame]:
    """Breadth-first walk from the root indexes through stored indexes, each url visited once.

    Returns ``reached`` (url, depth, is_index) for every reached stored sitemap, ``unstored``
    (url, depth) for listed sitemaps that were never fetched successfully and ``unreachable``
    (url) for stored sitemaps no root leads to.  One join per level; the visited set makes
    the walk end on any graph, cycles included (``max_depth`` only bounds it on request).

    The edge and kind tables are parsed from the pages once and materialised; every level is
    materialised too, so a level's job reads the previous level's output instead of
    replaying the whole walk.
    """
    stored = stored_sitemaps(pages)
    edges = cut_lineage(sitemap_edges(stored.filter("is_index")))
    kinds = cut_lineage(stored.select("url", "is_index"))
    index_urls = kinds.filter("is_index").select("url")
    roots = sitemap_roots(index_urls, edges)
    visited = cut_lineage(roots.select("url", F.lit(0).alias("depth")))
    frontier = visited.select("url")
    d = 0
    while max_depth is None or d < max_depth:
        d += 1
        nxt = cut_lineage(
            edges.join(frontier.withColumnRenamed("url", "parent"), "parent")
            .select(F.col("child").alias("url"))
            .distinct()
            .join(visited.select("url"), "url", "left_anti")
            .withColumn("depth", F.lit(d))
        )
        if nxt.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt.join(index_urls, "url", "left_semi").select("url")
    reached = visited.join(kinds, "url")
    unstored = visited.join(kinds, "url", "left_anti").filter(F.col("depth") > 0)
    unreachable = kinds.join(visited, "url", "left_anti").select("url")
    return {"reached": reached, "unstored": unstored, "unreachable": unreachable, "stored": stored}


def expand_sitemaps(pages: DataFrame, max_depth: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(entries, unstored): url entries of every reached url set with its depth and the MD5 of
    the sitemap it came from; and listed sitemap urls that have no stored fetch."""
    walk = walk_sitemaps(pages, max_depth)
    sets = walk["stored"].filter(~F.col("is_index")).join(
        walk["reached"].filter(~F.col("is_index")).select("url", "depth"), "url"
    )
    e = sitemap_url_entries(sets).join(sets.select(F.col("url").alias("sitemap_url"), "depth"), "sitemap_url")
    w = Window.partitionBy("sitemap_url", "loc").orderBy("doc_pos")
    e = e.filter(F.col("loc").isNotNull()).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    out = e.select(
        "sitemap_url", "loc", "lastmod", F.col("depth").cast("int").alias("depth"), F.md5("sitemap_url").alias("sitemap_md5")
    )
    return out, walk["unstored"]


def crawl_sitemaps(pages: DataFrame, max_depth: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(products, problems): every reachable product URL with images, with its display name,
    image links and source sitemap; and sitemap urls that were unreachable or failed."""
    walk = walk_sitemaps(pages, max_depth)
    sets = walk["stored"].filter(~F.col("is_index")).join(walk["reached"].select("url"), "url", "left_semi")
    e = sitemap_url_entries(sets).filter((F.size("images") > 0) & F.col("loc").isNotNull())
    w = Window.partitionBy("loc").orderBy("sitemap_url", "doc_pos")
    first = e.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    products = first.select(
        F.col("loc").alias("product_url"),
        F.trim(F.col("images")[0]["title"]).alias("display_name"),
        F.transform("images", lambda i: i["loc"]).alias("image_links"),
        F.col("sitemap_url").alias("source_sitemap"),
    )
    failed = pages.filter((F.col("kind") == "sitemap") & ((F.col("http_status") != OK) | F.col("body").isNull()))
    problems = (
        walk["unreachable"].withColumn("problem", F.lit("unreachable"))
        .unionByName(walk["unstored"].select("url").withColumn("problem", F.lit("not stored")))
        .unionByName(failed.select("url").distinct().withColumn("problem", F.lit("fetch failed")))
    )
    return products, problems


# ---------------------------------------------------------------- per-site product selectors


@dataclass(frozen=True)
class Selector:
    """Where one product field sits on a page.

    ``tag`` and ``cls`` pick elements (``cls`` optional); ``attr`` reads an attribute instead
    of the text; ``contains`` keeps only elements whose text holds it; ``spec_key`` reads the
    value of a spec-table row instead.  ``many`` returns every match as an array, otherwise
    the first; ``required`` fails the record when the field is missing.
    """

    field: str
    tag: str = ""
    cls: str | None = None
    attr: str | None = None
    contains: str | None = None
    spec_key: str | None = None
    many: bool = False
    required: bool = False


# Selectors for the product pages of the shops in the stored crawl (any site not listed).
DEFAULT_SELECTORS = (
    Selector("name", "h1", "product-title", required=True),
    Selector("price_text", "span", "price", required=True),
    Selector("material", spec_key="Quality"),
    Selector("material_item", "li", contains="%"),
    Selector("colors", spec_key="Color", many=True),
    Selector("sizes", "option", many=True),
    Selector("images", "img", attr="src", many=True),
)


def _select(body: Column, s: Selector) -> Column:
    if s.spec_key is not None:
        vals = F.transform(F.filter(spec_table_rows(body), lambda x: x["key"] == F.lit(s.spec_key)), lambda x: x["value"])
    else:
        found = H.elements_with_class(body, s.cls, s.tag) if s.cls else F.array_union(
            H.elements(body, s.tag), H.start_tags(body, s.tag) if s.attr else F.array().cast("array<string>")
        )
        if s.attr:
            vals = F.transform(found, lambda e: H.attr(e, s.attr))
        else:
            vals = F.transform(found, lambda e: H.squash(H.text_of(H.inner(e))))
        if s.contains:
            vals = F.filter(vals, lambda v: F.instr(v, s.contains) > 0)
    vals = F.filter(vals, lambda v: v.isNotNull() & (v != ""))
    return vals if s.many else F.try_element_at(vals, F.lit(1))


def product_page_records(pages: DataFrame, site_selectors: dict | None = None, default=DEFAULT_SELECTORS) -> DataFrame:
    """Raw product records from successful product fetches, by per-site selectors.

    ``site_selectors`` maps a retailer to its selectors; other sites use ``default``.  The
    selectors are configuration compiled into one column expression per field, so pages are
    parsed on the executors.  ``status`` is ``failed`` when a required field is missing
    (listed in ``missing``).
    """
    site_selectors = site_selectors or {}
    p = pages.filter(F.col("kind") == "product").withColumn("status", fetch_outcome()).filter(F.col("status") != "failed")
    fields: dict[str, Column] = {}
    required: dict[str, Column] = {}
    for s in default:
        fields[s.field] = _select(F.col("body"), s)
        if s.required:
            required[s.field] = F.lit(True)
    for site, sels in site_selectors.items():
        for s in sels:
            e = _select(F.col("body"), s)
            fields[s.field] = F.when(F.col("retailer") == site, e).otherwise(fields.get(s.field, F.lit(None)))
            if s.required:
                required[s.field] = F.when(F.col("retailer") == site, F.lit(True)).otherwise(required.get(s.field, F.lit(False)))
    r = p.select("page_id", "url", "retailer", F.col("status").alias("fetch_status"), *[c.alias(n) for n, c in fields.items()])
    missing = F.filter(
        F.array(*[F.when(req & F.col(n).isNull(), F.lit(n)) for n, req in required.items()]), lambda x: x.isNotNull()
    ) if required else F.array().cast("array<string>")
    return r.withColumn("missing", missing).withColumn(
        "status", F.when(F.size("missing") > 0, "failed").otherwise("ok")
    )


def extract_product_pages(pages: DataFrame, site_selectors: dict | None = None) -> dict[str, DataFrame]:
    """Product records from stored pages, with failures routed to reject tables.

    ``records``: parsed records (price parsed into amount and currency, ``available`` false for
    sold-out pages); ``failed_fetches``: fetches that failed; ``failed_records``: pages missing
    a required field.
    """
    from ecoweave.operators.normalize import parse_price

    recs = product_page_records(pages, site_selectors)
    amount, currency = parse_price(F.col("price_text"))
    ok = recs.filter(F.col("status") == "ok").select(
        "page_id",
        "url",
        "retailer",
        "name",
        amount.alias("price"),
        currency.alias("currency"),
        F.coalesce("material", "material_item").alias("material"),
        "colors",
        "sizes",
        "images",
        (F.col("fetch_status") == "ok").alias("available"),
    )
    failed_fetches = fetch_status(pages).filter(F.col("status") == "failed")
    failed_records = recs.filter(F.col("status") == "failed").select("page_id", "url", "retailer", "missing")
    return {"records": ok, "failed_fetches": failed_fetches, "failed_records": failed_records}
