"""Jobs that normalise raw scraped records and catalog rows, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecoweave.operators import normalize
from ecoweave.sources.tables import Tables


def conformed_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw records in catalog layout with missing-value markers as NULL and brand aliases mapped."""
    return normalize.conformed_records(Tables(spark, base).scraped_items)


def decoded_collections(spark: SparkSession, base: str) -> DataFrame:
    """Printed colour, size and image lists decoded into arrays."""
    return normalize.decoded_collections(Tables(spark, base).scraped_items)


def clean_names(spark: SparkSession, base: str) -> DataFrame:
    """Product titles with white space normalised and title-cased."""
    return normalize.clean_names(Tables(spark, base).scraped_items)


def parsed_prices(spark: SparkSession, base: str) -> DataFrame:
    """Price text parsed into amount and currency."""
    return normalize.parsed_prices(Tables(spark, base).scraped_items)


def size_lists(spark: SparkSession, base: str) -> DataFrame:
    """Size options without the placeholder and stock notes."""
    return normalize.size_lists(Tables(spark, base).scraped_items)


def title_colors(spark: SparkSession, base: str) -> DataFrame:
    """The colour named earliest in each catalog title, else Unknown."""
    return normalize.title_colors(Tables(spark, base).garments)


def color_image_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each colour of a product paired with an image by position."""
    return normalize.color_image_pairs(Tables(spark, base).garments)


def gender_labels(spark: SparkSession, base: str) -> DataFrame:
    """Four-way gender from catalog titles."""
    return normalize.gender_labels(Tables(spark, base).garments)


def color_variants(spark: SparkSession, base: str) -> DataFrame:
    """One row per colour variant of each catalog product."""
    return normalize.color_variants(Tables(spark, base).garments)


def first_record_per_url(spark: SparkSession, base: str) -> DataFrame:
    """The first raw record (smallest record_id) of every product URL."""
    return normalize.first_record_per_url(Tables(spark, base).scraped_items).select("product_url", "record_id", "scraped_at")


def assign_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """clothing_id of every product URL: scrape day, brand code and position that day."""
    return normalize.assign_product_ids(Tables(spark, base).scraped_items).select("product_url", "clothing_id")


# DuckDB statements of what the normalisation jobs return, over the tables registered as views.
FIRST_RECORD_PER_URL_SQL = """
SELECT product_url, min(record_id) AS record_id, arg_min(scraped_at, record_id) AS scraped_at
FROM scraped_items WHERE product_url IS NOT NULL GROUP BY product_url
"""

ASSIGN_PRODUCT_IDS_SQL = """
WITH firsts AS (
  SELECT product_url, arg_min(brand_name, record_id) AS brand_name, arg_min(scraped_at, record_id) AS scraped_at
  FROM scraped_items WHERE product_url IS NOT NULL AND brand_name IS NOT NULL GROUP BY product_url),
keyed AS (
  SELECT product_url, strftime(scraped_at, '%Y%m%d') AS d,
         upper(regexp_replace(brand_name, '[^A-Za-z0-9]', '', 'g')) AS b
  FROM firsts WHERE brand_name IS NOT NULL)
SELECT product_url,
       d || b || lpad(CAST(row_number() OVER (PARTITION BY d, b ORDER BY product_url) - 1 AS VARCHAR), 4, '0')
         AS clothing_id
FROM keyed
"""

GENDER_LABELS_SQL = """
SELECT clothing_id,
       CASE WHEN display_name IS NULL THEN 'Unknown'
            WHEN contains(lower(display_name), 'women') THEN 'Women'
            WHEN contains(lower(display_name), 'men') THEN 'Men'
            WHEN contains(lower(display_name), 'kid') THEN 'Kids'
            ELSE 'Unisex' END AS gender
FROM garments
"""

COLOR_IMAGE_PAIRS_SQL = """
SELECT clothing_id, CAST(i - 1 AS INTEGER) AS position, colors[i] AS color,
       CASE WHEN starts_with(u, '//') THEN 'https:' || u ELSE u END AS url
FROM (SELECT clothing_id, colors, i,
             coalesce(image_urls[i], image_urls[1]) AS u
      FROM garments, range(1, len(colors) + 1) t(i))
"""

COLOR_VARIANTS_SQL = """
SELECT clothing_id, c AS color, display_name, brand_name, price
FROM (SELECT clothing_id, display_name, brand_name, price,
             unnest(CASE WHEN len(list_distinct(colors)) = 0 THEN [NULL] ELSE list_distinct(colors) END) AS c
      FROM garments)
"""


def two_way_gender_labels(spark: SparkSession, base: str) -> DataFrame:
    """Two-way gender from each title and gender from each product URL."""
    return normalize.two_way_gender_labels(Tables(spark, base).garments)


def description_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Catalog descriptions as one row per sentence."""
    return normalize.description_sentences(Tables(spark, base).garments)


def slug_product_ids(spark: SparkSession, base: str) -> DataFrame:
    """Retailer-name-colour ids for every product colour."""
    return normalize.slug_product_ids(Tables(spark, base).garments)
