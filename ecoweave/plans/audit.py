"""Audit, set-operation and publishing jobs over the catalog and raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.operators import audit
from ecoweave.operators.classify import shape_codes as shape_codes_of
from ecoweave.session import side_path
from ecoweave.sources.tables import Tables


def orphan_garments(spark: SparkSession, base: str) -> DataFrame:
    """Catalog products without composition rows."""
    t = Tables(spark, base)
    return audit.orphan_garments(t.garments, t.garment_parts)


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows needing review, one row per reason."""
    t = Tables(spark, base)
    return audit.review_queue(t.garments, t.garment_parts, shape_codes_of(t.garments, t.match_rules))


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    """Material-match and multi-part coverage of the catalog."""
    t = Tables(spark, base)
    return audit.coverage_report(t.garments, t.garment_parts)


def category_part_profile(spark: SparkSession, base: str) -> DataFrame:
    """Part frequencies per category over products with two to six parts."""
    t = Tables(spark, base)
    return audit.category_part_profile(t.garments, t.garment_parts)


def catalog_profile(spark: SparkSession, base: str) -> DataFrame:
    """Counts and the most frequent product name per retailer."""
    return audit.catalog_profile(Tables(spark, base).garments)


def staging_key_check(spark: SparkSession, base: str) -> DataFrame:
    """clothing_id values occurring more than once in the catalog."""
    return audit.staging_key_check(Tables(spark, base).garments)


def union_catalogs(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows and raw records appended by column name."""
    t = Tables(spark, base)
    return audit.union_catalogs(t.garments, t.scraped_items)


def distinct_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw records without exact repeats."""
    return audit.distinct_records(Tables(spark, base).scraped_items)


def scrape_batch_upsert(spark: SparkSession, base: str, log_dir: str | None = None) -> DataFrame:
    """Known product URLs with first record, first and last scrape and scrape count.

    The raw records are added to the scrape log stored in ``log_dir``, which earlier batches may have
    filled; without one, a new log is started under the shared checkpoint folder.
    """
    log_dir = log_dir or side_path(spark, "scrape-log")
    audit.add_scrapes(Tables(spark, base).scraped_items, log_dir)
    return audit.known_urls(spark, log_dir)


def publish_scores(spark: SparkSession, base: str) -> DataFrame:
    """The catalog with the newest computed score of every updated product, published: keys
    checked, staging table, snapshot and the report of updates that match no product are
    written under the shared checkpoint folder."""
    out = publish_scores_job(spark, base, side_path(spark, "publish-scores"))
    return out["snapshot"].select("clothing_id", "overall_score", "updated")


def warehouse_format(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows formatted for a warehouse load."""
    return audit.warehouse_format(Tables(spark, base).garments)


def publish_scores_job(spark: SparkSession, base: str, out_dir: str) -> dict[str, DataFrame]:
    """Publish newly computed scores: check keys, stage in warehouse format, write the snapshot
    and report updates that match no product.  Returns the written tables, read back."""
    t = Tables(spark, base)
    audit.assert_unique_keys(t.garments)
    snap, unmatched = audit.apply_score_updates(t.garments, t.score_updates)
    staging = audit.warehouse_format(snap).join(snap.select("clothing_id", "overall_score"), "clothing_id")
    staging.write.parquet(f"{out_dir}/staging")
    snap.write.parquet(f"{out_dir}/catalog_snapshot")
    unmatched.groupBy().agg(F.count(F.lit(1)).alias("n_unmatched")).write.parquet(f"{out_dir}/unmatched_report")
    return {
        "staging": spark.read.parquet(f"{out_dir}/staging"),
        "snapshot": spark.read.parquet(f"{out_dir}/catalog_snapshot"),
        "unmatched": spark.read.parquet(f"{out_dir}/unmatched_report"),
    }


# DuckDB statements of what the audit jobs return, over the tables registered as views.
ORPHAN_GARMENTS_SQL = """
SELECT g.clothing_id FROM garments g
WHERE NOT EXISTS (SELECT 1 FROM garment_parts p WHERE p.clothing_id = g.clothing_id)
"""

COVERAGE_REPORT_SQL = """
WITH per AS (
  SELECT clothing_id, bool_or(material_id <> 'other') AS matched, count(DISTINCT part) AS n_parts
  FROM garment_parts GROUP BY clothing_id),
cat AS (
  SELECT count(*) AS n_products,
         count(*) FILTER (WHERE coalesce(per.matched, false)) AS n_with_materials,
         count(*) FILTER (WHERE coalesce(per.n_parts, 0) >= 2) AS n_multi_part
  FROM garments g LEFT JOIN per USING (clothing_id)),
comp AS (
  SELECT count(*) AS n_composition_ids,
         count(*) FILTER (WHERE clothing_id NOT IN (SELECT clothing_id FROM garments)) AS n_unknown_ids
  FROM per)
SELECT n_products, n_with_materials, n_with_materials / n_products AS share_matched,
       n_multi_part, n_multi_part / n_products AS share_multi_part, n_composition_ids, n_unknown_ids
FROM cat, comp
"""

CATEGORY_PART_PROFILE_SQL = """
WITH pp AS (SELECT DISTINCT clothing_id, part FROM garment_parts),
keep AS (SELECT clothing_id FROM pp GROUP BY clothing_id HAVING count(*) BETWEEN 2 AND 6),
counts AS (
  SELECT g.low_level, pp.part, count(*) AS n
  FROM pp JOIN keep USING (clothing_id) JOIN garments g USING (clothing_id)
  WHERE g.low_level IS NOT NULL GROUP BY g.low_level, pp.part)
SELECT low_level, part, n, count(*) OVER (PARTITION BY low_level) AS n_parts,
       row_number() OVER (PARTITION BY low_level ORDER BY n DESC, part) AS part_rank
FROM counts
"""

CATALOG_PROFILE_SQL = """
WITH names AS (
  SELECT retailer, display_name, count(*) AS c FROM garments
  WHERE display_name IS NOT NULL GROUP BY retailer, display_name),
top AS (
  SELECT retailer, display_name AS top_name, c AS top_name_count,
         row_number() OVER (PARTITION BY retailer ORDER BY c DESC, display_name) AS rn
  FROM names)
SELECT b.retailer, n_rows, n_brands, n_products, n_with_description, n_with_score, top_name, top_name_count
FROM (SELECT retailer, count(*) AS n_rows, count(DISTINCT brand_name) AS n_brands,
             count(DISTINCT clothing_id) AS n_products, count(description) AS n_with_description,
             count(overall_score) AS n_with_score
      FROM garments GROUP BY retailer) b
LEFT JOIN top ON top.retailer IS NOT DISTINCT FROM b.retailer AND top.rn = 1
"""

STAGING_KEY_CHECK_SQL = """
SELECT clothing_id, count(*) AS n FROM garments GROUP BY clothing_id HAVING count(*) > 1
"""

UNION_CATALOGS_SQL = """
SELECT 'catalog' AS source, clothing_id, CAST(NULL AS BIGINT) AS record_id, product_url, display_name,
       description, brand_name FROM garments
UNION ALL
SELECT 'scrape', NULL, record_id, product_url, display_name, description, brand_name FROM scraped_items
"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM scraped_items"

SCRAPE_BATCH_UPSERT_SQL = """
SELECT product_url, min(record_id) AS first_record_id, min(scraped_at) AS first_seen,
       max(scraped_at) AS last_seen, count(DISTINCT record_id) AS n_scrapes
FROM scraped_items WHERE product_url IS NOT NULL GROUP BY product_url
"""

PUBLISH_SCORES_SQL = """
WITH latest AS (
  SELECT clothing_id, new_score,
         row_number() OVER (PARTITION BY clothing_id ORDER BY computed_at DESC, new_score DESC NULLS LAST) AS rn
  FROM score_updates)
SELECT g.clothing_id, CASE WHEN l.clothing_id IS NOT NULL THEN l.new_score ELSE g.overall_score END AS overall_score,
       l.clothing_id IS NOT NULL AS updated
FROM garments g LEFT JOIN latest l ON l.clothing_id = g.clothing_id AND l.rn = 1
"""
