"""Jobs over stored page fetches: crawl bookkeeping, links, listings, product pages, feeds,
search responses, link indexes, sitemaps and impact-index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.operators import pages as P
from ecoweave.operators import site_pages as S
from ecoweave.session import publish, side_path
from ecoweave.sources.tables import Tables


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).shop_pages


def split_fetch_status_job(spark: SparkSession, base: str, out_dir: str) -> dict[str, DataFrame]:
    """Split product fetches into ok, unavailable and failed, written partitioned by status
    (one folder per outcome), and store the failed urls as the retry list.  Returns both
    tables, read back."""
    status_dir, failed_dir = f"{out_dir}/fetch_status", f"{out_dir}/failed_urls"
    P.fetch_status(_pages(spark, base)).write.partitionBy("status").parquet(status_dir)
    written = spark.read.parquet(status_dir).select("page_id", "url", "status")
    written.filter(F.col("status") == "failed").select("url").distinct().write.parquet(failed_dir)
    return {"status": written, "failed_urls": spark.read.parquet(failed_dir)}


def split_fetch_status(spark: SparkSession, base: str) -> DataFrame:
    """Product fetches split into ok, unavailable and failed; the split and the failed urls
    are written under the shared checkpoint folder."""
    return split_fetch_status_job(spark, base, side_path(spark, "fetch-status"))["status"]


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """Every anchor of stored listing and product pages, made absolute."""
    return P.page_links(_pages(spark, base)).drop("kind")


def filtered_product_urls(spark: SparkSession, base: str) -> DataFrame:
    """Distinct product links, without gift cards and sale collections."""
    return P.filter_urls(P.page_links(_pages(spark, base)))


def category_link_keys(spark: SparkSession, base: str) -> DataFrame:
    """Category links of listing navigation keyed by slug."""
    return P.category_link_keys(P.page_links(_pages(spark, base)))


def pending_urls(spark: SparkSession, base: str) -> DataFrame:
    """The next crawl list: new and failed product URLs."""
    pages = _pages(spark, base)
    return P.pending_urls(P.page_links(pages), P.fetch_status(pages))


def unreconciled_urls(spark: SparkSession, base: str) -> DataFrame:
    """Product URLs only discovered, or only fetched."""
    pages = _pages(spark, base)
    return P.unreconciled_urls(P.page_links(pages), pages)


def crawl_ledger(spark: SparkSession, base: str) -> DataFrame:
    """All product urls known from any stored source, with how the last fetch of each went."""
    return P.crawl_ledger(_pages(spark, base))


def color_image_maps(spark: SparkSession, base: str) -> DataFrame:
    """Colour-to-image maps printed in shops' product pages, as ordered pairs."""
    return P.color_image_maps(Tables(spark, base).site_pages)


def listing_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Product tiles of listing pages with unique names."""
    return P.listing_tiles(_pages(spark, base))


def listing_page_plan(spark: SparkSession, base: str) -> DataFrame:
    """Page URLs to fetch for each listing."""
    return P.listing_page_plan(_pages(spark, base))


def product_page_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored page is a product page."""
    return P.product_page_flags(_pages(spark, base))


def embedded_product_json(spark: SparkSession, base: str) -> DataFrame:
    """Product fields from the JSON object embedded in product pages."""
    return P.embedded_product_json(_pages(spark, base))


def page_metadata(spark: SparkSession, base: str) -> DataFrame:
    """JSON-LD and OpenGraph metadata as long rows."""
    return P.page_metadata(_pages(spark, base))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain text of listing and product pages."""
    return P.page_text(_pages(spark, base))


def spec_table_fields(spark: SparkSession, base: str) -> DataFrame:
    """Material, colour and other fields of product spec tables."""
    return P.spec_table_fields(_pages(spark, base))


def composition_sections(spark: SparkSession, base: str) -> DataFrame:
    """Overview section and composition list item of product pages."""
    return P.composition_sections(_pages(spark, base))


def part_section_lines(spark: SparkSession, base: str) -> DataFrame:
    """Composition blocks of product pages as (part, line) rows."""
    return P.part_section_lines(_pages(spark, base))


def index_material_impacts(spark: SparkSession, base: str) -> DataFrame:
    """Material impacts of every material index fetch."""
    return P.index_material_impacts(_pages(spark, base))


def impact_index_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Material impacts per index URL from its latest fetch."""
    return P.impact_index_ingest(_pages(spark, base))


def index_process_impacts(spark: SparkSession, base: str) -> DataFrame:
    """Process impacts and applicable materials of process index pages."""
    return P.index_process_impacts(_pages(spark, base))


def feed_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per product of every storefront feed page."""
    return P.feed_products(_pages(spark, base)).drop("available", "url", "p")


def variant_availability(spark: SparkSession, base: str) -> DataFrame:
    """Availability of every feed product."""
    return P.variant_availability(_pages(spark, base))


def ingest_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Normalised product rows from storefront feeds; unparsable pages go to a reject table."""
    rows, rejects = P.ingest_feeds(_pages(spark, base))
    return publish(spark, "ingest-feeds", {"products": rows, "rejects": rejects})["products"]


def search_hit_products(spark: SparkSession, base: str) -> DataFrame:
    """One product row per stored search hit."""
    return P.search_hit_products(_pages(spark, base))


def link_index_rows(spark: SparkSession, base: str) -> DataFrame:
    """(group, url) rows of stored JSON link indexes."""
    return P.link_index_rows(_pages(spark, base))


def sitemap_image_products(spark: SparkSession, base: str) -> DataFrame:
    """Sitemap url entries that carry images."""
    return P.sitemap_image_products(_pages(spark, base))


def expand_sitemaps(spark: SparkSession, base: str) -> DataFrame:
    """Leaf url entries reachable from the root sitemap indexes; listed sitemap urls without a
    stored fetch are written beside them."""
    rows, unstored = P.expand_sitemaps(_pages(spark, base))
    return publish(spark, "expand-sitemaps", {"entries": rows, "unstored": unstored})["entries"]


def crawl_sitemaps(spark: SparkSession, base: str) -> DataFrame:
    """Reachable product URLs with images, from stored sitemaps; unreachable, unstored and
    failed sitemap urls are written beside them."""
    rows, problems = P.crawl_sitemaps(_pages(spark, base))
    return publish(spark, "crawl-sitemaps", {"products": rows, "problems": problems})["products"]


def product_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Product fields of stored product pages by per-site selectors, failures flagged."""
    return P.product_page_records(_pages(spark, base)).drop("fetch_status")


def extract_product_pages(spark: SparkSession, base: str) -> DataFrame:
    """Product records from stored product pages; failed fetches and pages missing a required
    field are written to reject tables under the shared checkpoint folder."""
    out = P.extract_product_pages(_pages(spark, base))
    root = side_path(spark, "product-pages")
    for name in ("failed_fetches", "failed_records"):
        out[name].write.parquet(f"{root}/{name}")
    return out["records"]


# DuckDB statements of what the fetch bookkeeping jobs return, over the tables registered as views.
SPLIT_FETCH_STATUS_SQL = """
SELECT page_id, url,
       CASE WHEN http_status <> 200 OR body IS NULL OR trim(body) = '' THEN 'failed'
            WHEN contains(lower(body), 'sold out') OR contains(lower(body), 'out of stock') THEN 'unavailable'
            ELSE 'ok' END AS status
FROM shop_pages WHERE kind = 'product'
"""

LISTING_PAGE_PLAN_SQL = r"""
WITH l AS (
  SELECT page_id, url, CAST(regexp_extract(body, 'data-total\s*=\s*"(\d+)"', 1) AS BIGINT) AS total
  FROM shop_pages
  WHERE kind = 'listing' AND http_status = 200 AND body IS NOT NULL AND regexp_matches(body, 'data-total\s*=\s*"\d+"'))
SELECT page_id, CAST(n AS INTEGER) AS page_no,
       url || CASE WHEN contains(url, '?') THEN '&page=' ELSE '?page=' END || CAST(n AS VARCHAR) AS page_url
FROM l, range(1, greatest(CAST(ceil(total / 24.0) AS BIGINT), 1) + 1) t(n)
"""


def listing_pager_plan(spark: SparkSession, base: str) -> DataFrame:
    """Page URLs per listing from its pager links."""
    return P.listing_pager_plan(_pages(spark, base))


def _selector_values(spark: SparkSession, t: Tables) -> DataFrame:
    return publish(spark, "selector-values", {"values": S.selector_values(t.site_pages, t.site_selectors)})["values"]


def site_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Product records of all shops by their own selectors; failed fetches and pages without a
    required field are written beside them with a reason."""
    t = Tables(spark, base)
    values = _selector_values(spark, t)
    return publish(spark, "site-catalog", {"records": S.site_records(values), "rejects": S.site_rejects(t.site_pages, values)})["records"]


def selector_health(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored selector still finds its field, month by month."""
    t = Tables(spark, base)
    return S.selector_health(_selector_values(spark, t), t.site_selectors)


def microformat_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Metadata that shops' pages carry in markup attributes."""
    return S.microformat_metadata(Tables(spark, base).site_pages)
