"""Reading the catalog tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, by file name (one Parquet file or folder each).
CATALOG_TABLES = (
    "scraped_items",
    "garments",
    "garment_parts",
    "garment_images",
    "score_updates",
    "shop_pages",
    "material_impacts",
    "part_weights",
    "brand_ratings",
    "match_rules",
    "category_levels",
    "material_policy",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``; Parquet carries the declared schema."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).garments``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


# Declared schemas of the raw inputs that jobs read as files or streams.
SHOP_PAGES_SCHEMA = (
    "page_id long, retailer string, url string, kind string, fetched_at timestamp_ntz, http_status int, body string"
)
SCRAPED_ITEMS_SCHEMA = (
    "record_id long, retailer string, brand_name string, product_url string, display_name string, "
    "material_text string, color_text string, size_text string, price_text string, image_text string, "
    "description string, scraped_at timestamp_ntz"
)


def read_declared(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """Read table ``name`` under a declared schema (columns and types are checked, not inferred)."""
    return spark.read.schema(schema).parquet(os.path.join(base, f"{name}.parquet"))
