"""Recommendation jobs over the catalog: better-scoring alternatives, ranked by score, text
and image similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.operators import comparison, groups, images, recommend, textrank
from ecoweave.plans import audit
from ecoweave.plans.pages import site_catalog
from ecoweave.plans.scoring import product_material_impact, score_catalog_job, scored_page_products
from ecoweave.session import publish, side_path
from ecoweave.sources.tables import Tables


def duplicate_products(spark: SparkSession, base: str) -> DataFrame:
    """Catalog products that show an equal image and so are one article under several ids."""
    return groups.duplicate_products(Tables(spark, base).garment_images)


def best_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """Each product's three best-scoring alternatives in its category (published scores)."""
    return recommend.best_alternatives(Tables(spark, base).garments, k=3)


def rescored_best_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """Score the catalog afresh, then each product's three best-scoring alternatives."""
    t = Tables(spark, base)
    # The fresh scores are published as a snapshot first; ranking reads the written table.
    scores = score_catalog_job(spark, base, side_path(spark, "rescored-catalog"))["scores"]
    fresh = scores.select("clothing_id", F.col("overall_score").alias("fresh_score"))
    g = t.garments.drop("overall_score").join(fresh, "clothing_id", "left")
    return recommend.best_alternatives(g, k=3, score_col="fresh_score")


def page_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """For every product on shops' own pages, the three best-scoring alternatives in the catalog.

    The scored page products, and those without alternatives with a reason, are written beside them."""
    t = Tables(spark, base)
    products = publish(spark, "scored-page-products", {"products": scored_page_products(t, site_catalog(spark, base))})["products"]
    scored = products.filter(F.col("score").isNotNull())
    found = publish(spark, "page-alternatives", {"alternatives": recommend.catalog_alternatives(scored, t.garments)})["alternatives"]
    without = products.join(found.select("page_id"), "page_id", "left_anti")
    publish(spark, "pages-without-alternatives", {"review": without.select("page_id", "url", F.coalesce("reason", F.lit("no candidates")).alias("reason"))})
    return found


def changed_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """Products whose best alternatives change when newly computed scores are applied.

    The recommendations to publish again are written beside the list."""
    t = Tables(spark, base)
    after = t.garments.drop("overall_score").join(audit.publish_scores(spark, base).select("clothing_id", "overall_score"), "clothing_id")
    old, new = (recommend.best_alternatives(g, k=3) for g in (t.garments, after))
    new = publish(spark, "new-alternatives", {"alternatives": new})["alternatives"]
    ids = lambda df, name: df.groupBy("target_id").agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id")))["candidate_id"].alias(name))
    none = F.array().cast("array<string>")
    both = ids(old, "old_ids").join(ids(new, "new_ids"), "target_id", "full")
    both = both.select("target_id", F.coalesce("old_ids", none).alias("old_ids"), F.coalesce("new_ids", none).alias("new_ids"))
    changed = publish(spark, "changed-alternatives", {"changed": both.filter(F.col("old_ids") != F.col("new_ids"))})["changed"]
    publish(spark, "alternatives-to-publish", {"alternatives": new.join(changed.select("target_id"), "target_id", "left_semi")})
    return changed


def alternative_footprints(spark: SparkSession, base: str) -> DataFrame:
    """How much CO2 and water each recommended alternative causes, as a share of the product's own."""
    own = product_material_impact(spark, base).select("clothing_id", "co2e_kg", "water_m3")
    side = lambda name: own.select(*[F.col(x).alias(f"{name}_{y}") for x, y in (("clothing_id", "id"), ("co2e_kg", "co2"), ("water_m3", "water"))])
    rows = best_alternatives(spark, base).select("target_id", "rank", "candidate_id")
    rows = rows.join(side("target"), "target_id", "left").join(side("candidate"), "candidate_id", "left")
    ratio = lambda x: F.when(F.col(f"target_{x}") > 0, F.col(f"candidate_{x}") / F.col(f"target_{x}"))
    return rows.select("target_id", "rank", "candidate_id", ratio("co2").alias("co2_ratio"), ratio("water").alias("water_ratio"))


def alternative_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every (product, candidate) pair: same category, score at least as good, gender fits."""
    return recommend.candidate_pairs(Tables(spark, base).garments).select("target_id", "candidate_id")


def text_similarity_pairs(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF similarity of descriptions and titles between each product and its candidates."""
    return comparison.compare_alternatives(Tables(spark, base).garments, comparison.TEXT_PAIRS)


def normalized_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Min-max and z-score of text similarity within each product's candidates."""
    return comparison.compare_alternatives(Tables(spark, base).garments, comparison.NORMALIZED_TEXT_PAIRS)


def recommend_by_text(spark: SparkSession, base: str) -> DataFrame:
    """Five most text-similar alternatives per product (candidates ignore gender)."""
    return textrank.most_similar_alternatives(Tables(spark, base).garments, k=5)


def recommend_by_text_category_idf(spark: SparkSession, base: str) -> DataFrame:
    """As ``recommend_by_text`` with the idf fitted once per category (whole-catalog form)."""
    found = textrank.most_similar_alternatives(Tables(spark, base).garments, k=5, whole_category=True)
    return found.select("target_id", "rank", "candidate_id")


def _compared(spark: SparkSession, base: str, recipe: comparison.Recipe) -> DataFrame:
    t = Tables(spark, base)
    return comparison.compare_alternatives(t.garments, recipe, t.garment_images)


def image_similarity_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Image metrics of every candidate image against each product's main image."""
    return images.with_totals(_compared(spark, base, comparison.IMAGE_PAIRS))


def best_image_scores(spark: SparkSession, base: str) -> DataFrame:
    """Best four-metric image score per candidate, infinity capped by the target's best finite."""
    return _compared(spark, base, comparison.BEST_IMAGES)


def recommend_by_image(spark: SparkSession, base: str) -> DataFrame:
    """Five best alternatives per product by the three-metric image score."""
    return _compared(spark, base, comparison.BY_IMAGE)


def recommend_image_then_text(spark: SparkSession, base: str) -> DataFrame:
    """Five best alternatives by image z-score, text z-score breaking ties."""
    return _compared(spark, base, comparison.IMAGE_THEN_TEXT)


def recommend_combined(spark: SparkSession, base: str) -> DataFrame:
    """Four best alternatives by min-max image score plus min-max text similarity."""
    return _compared(spark, base, comparison.COMBINED)


def recommend_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """For every product, the top four same-category alternatives scoring at least as well,
    ranked by combined image and text similarity, with each candidate's score."""
    found = _compared(spark, base, comparison.COMBINED_SCORED)
    return found.select("target_id", "rank", "candidate_id", "candidate_score", "combined", "image_score", "text_score")


# DuckDB statements of what the ranking jobs return, over the tables registered as views.
ALTERNATIVE_CANDIDATES_SQL = """
WITH g AS (SELECT clothing_id, lower(trim(low_level)) AS cat, gender, overall_score AS score FROM garments
           WHERE low_level IS NOT NULL AND overall_score IS NOT NULL)
SELECT t.clothing_id AS target_id, c.clothing_id AS candidate_id
FROM g t JOIN g c ON c.cat = t.cat
WHERE c.clothing_id = t.clothing_id OR (c.score >= t.score AND (c.gender = t.gender OR c.gender = 'Unisex'))
"""

BEST_ALTERNATIVES_SQL = """
WITH g AS (SELECT clothing_id, lower(trim(low_level)) AS cat, gender, overall_score AS score FROM garments
           WHERE low_level IS NOT NULL AND overall_score IS NOT NULL AND lower(trim(low_level)) <> 'other'),
pairs AS (
  SELECT t.clothing_id AS target_id, c.clothing_id AS candidate_id, c.score AS candidate_score,
         row_number() OVER (PARTITION BY t.clothing_id ORDER BY c.score DESC, c.clothing_id) AS rank
  FROM g t JOIN g c ON c.cat = t.cat AND c.clothing_id <> t.clothing_id AND c.score >= t.score
   AND (c.gender = t.gender OR c.gender = 'Unisex'))
SELECT target_id, CAST(rank AS INTEGER) AS rank, candidate_id, candidate_score FROM pairs WHERE rank <= 3
"""
