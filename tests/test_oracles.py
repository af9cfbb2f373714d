"""Every job that SQL can state is compared with a DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from ecoweave.plans import audit, catalog, classification, pages, recommend, scoring

from .conftest import TABLES
from .oracle import compare, duckdb_for

CASES = {
    "orphan_garments": (audit.orphan_garments, audit.ORPHAN_GARMENTS_SQL),
    "coverage_report": (audit.coverage_report, audit.COVERAGE_REPORT_SQL),
    "category_part_profile": (audit.category_part_profile, audit.CATEGORY_PART_PROFILE_SQL),
    "catalog_profile": (audit.catalog_profile, audit.CATALOG_PROFILE_SQL),
    "staging_key_check": (audit.staging_key_check, audit.STAGING_KEY_CHECK_SQL),
    "union_catalogs": (audit.union_catalogs, audit.UNION_CATALOGS_SQL),
    "distinct_records": (audit.distinct_records, audit.DISTINCT_RECORDS_SQL),
    "scrape_batch_upsert": (audit.scrape_batch_upsert, audit.SCRAPE_BATCH_UPSERT_SQL),
    "publish_scores": (audit.publish_scores, audit.PUBLISH_SCORES_SQL),
    "first_record_per_url": (catalog.first_record_per_url, catalog.FIRST_RECORD_PER_URL_SQL),
    "assign_product_ids": (catalog.assign_product_ids, catalog.ASSIGN_PRODUCT_IDS_SQL),
    "gender_labels": (catalog.gender_labels, catalog.GENDER_LABELS_SQL),
    "color_image_pairs": (catalog.color_image_pairs, catalog.COLOR_IMAGE_PAIRS_SQL),
    "color_variants": (catalog.color_variants, catalog.COLOR_VARIANTS_SQL),
    "category_rollup": (classification.category_rollup, classification.CATEGORY_ROLLUP_SQL),
    "blocked_material_products": (classification.blocked_material_products, classification.BLOCKED_MATERIAL_PRODUCTS_SQL),
    "material_alias_blend": (classification.material_alias_blend, classification.MATERIAL_ALIAS_BLEND_SQL),
    "split_fetch_status": (pages.split_fetch_status, pages.SPLIT_FETCH_STATUS_SQL),
    "listing_page_plan": (pages.listing_page_plan, pages.LISTING_PAGE_PLAN_SQL),
    "alternative_candidates": (recommend.alternative_candidates, recommend.ALTERNATIVE_CANDIDATES_SQL),
    "best_alternatives": (recommend.best_alternatives, recommend.BEST_ALTERNATIVES_SQL),
    "part_blend_weights": (scoring.part_blend_weights, scoring.PART_BLEND_WEIGHTS_SQL),
    "material_outlier_trim": (scoring.material_outlier_trim, scoring.MATERIAL_OUTLIER_TRIM_SQL),
    "material_scaled_scores": (scoring.material_scaled_scores, scoring.MATERIAL_SCALED_SCORES_SQL),
    "product_material_impact": (scoring.product_material_impact, scoring.PRODUCT_MATERIAL_IMPACT_SQL),
    "product_circularity": (scoring.product_circularity, scoring.PRODUCT_CIRCULARITY_SQL),
    "brand_rating_lookup": (scoring.brand_rating_lookup, scoring.BRAND_RATING_LOOKUP_SQL),
    "overall_scores": (scoring.overall_scores, scoring.OVERALL_SCORES_SQL),
    "garment_footprint": (scoring.garment_footprint, scoring.GARMENT_FOOTPRINT_SQL),
    "footprint_equivalents": (scoring.footprint_equivalents, scoring.FOOTPRINT_EQUIVALENTS_SQL),
    "simple_scores": (scoring.simple_scores, scoring.SIMPLE_SCORES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    job, sql = CASES[name]
    con = duckdb_for(folder, TABLES)
    only_spark, only_sql = compare(job(spark, folder), con, sql)
    assert not only_spark and not only_sql, (only_spark[:5], only_sql[:5])
