"""Jobs from raw scraped records to labels and composition rows.

Every function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.functions import rules as R
from ecoweave.functions.text import NULL_LIKE
from ecoweave.operators import classify, composition, suggest
from ecoweave.session import publish, side_path
from ecoweave.sources.tables import Tables


def category_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Fine category of each raw record from its title (first matching rule, else ``other``)."""
    t = Tables(spark, base)
    return classify.category_by_name(t.scraped_items, t.match_rules)


def category_with_description_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Category from the title, else from the description, else ``Other``."""
    t = Tables(spark, base)
    return classify.category_with_description_fallback(t.scraped_items, t.match_rules)


def canonical_parts(spark: SparkSession, base: str) -> DataFrame:
    """Canonical part for each distinct raw part name of the composition table."""
    t = Tables(spark, base)
    return classify.canonical_parts(t.garment_parts, t.match_rules)


def canonical_materials(spark: SparkSession, base: str) -> DataFrame:
    """Material id for each distinct raw material name of the composition table."""
    t = Tables(spark, base)
    return classify.canonical_materials(t.garment_parts, t.match_rules)


def shape_codes(spark: SparkSession, base: str) -> DataFrame:
    """Coarse and fine shape codes of every catalog title."""
    t = Tables(spark, base)
    return classify.shape_codes(t.garments, t.match_rules)


def category_rollup(spark: SparkSession, base: str) -> DataFrame:
    """High-level category of every catalog product."""
    t = Tables(spark, base)
    return classify.category_rollup(t.garments, t.category_levels)


def blocked_material_products(spark: SparkSession, base: str) -> DataFrame:
    """Products whose composition names a material the policy says not to add."""
    t = Tables(spark, base)
    return classify.blocked_material_products(t.garment_parts, t.material_policy)


def material_alias_blend(spark: SparkSession, base: str) -> DataFrame:
    """Material-to-percentage rows per product after resolving name aliases."""
    t = Tables(spark, base)
    return classify.material_alias_blend(t.garment_parts, t.material_policy)


def validate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-table check: patterns that do not compile and duplicate priorities."""
    return R.validate_rules(Tables(spark, base).match_rules)


def rule_sheet_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Hand-kept rule sheets, one line per label, as ordered rules."""
    return R.flatten_rule_sheets(Tables(spark, base).ragged_rule_sheet)


def joined_part_segments(spark: SparkSession, base: str) -> DataFrame:
    """Run-together composition text split into part segments."""
    return composition.joined_part_segments(Tables(spark, base).scraped_items)


def headed_part_segments(spark: SparkSession, base: str) -> DataFrame:
    """Composition text with heading lines split into part segments."""
    return composition.headed_part_segments(Tables(spark, base).scraped_items)


def drop_ancillary_parts(spark: SparkSession, base: str) -> DataFrame:
    """Part segments of both dialects without ancillary segments."""
    return composition.drop_ancillary_parts(Tables(spark, base).scraped_items)


def composition_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per material item of each record's composition text; records dropped whole are
    written to a reject table with their reason."""
    parsed = composition.parsed_compositions(Tables(spark, base).scraped_items)
    # The parse feeds both outputs, so it is stored once and both are derived from it.
    staged = publish(spark, "composition-parse", {"parsed": parsed})["parsed"]
    rows, rejects = composition.composition_rows_from(staged), composition.composition_rejects_from(staged)
    return publish(spark, "composition-rows", {"rows": rows, "rejects": rejects})["rows"]


def percent_scan_materials(spark: SparkSession, base: str) -> DataFrame:
    """``NN% material`` tokens per record while the running total stays at most 100."""
    return composition.percent_scan_materials(Tables(spark, base).scraped_items)


def inferred_missing_materials(spark: SparkSession, base: str) -> DataFrame:
    """A material inferred from rule hits where the percentage scan falls short."""
    t = Tables(spark, base)
    return composition.inferred_missing_materials(t.scraped_items, t.match_rules)


def description_material_mining(spark: SparkSession, base: str) -> DataFrame:
    """Material percentages mined from product descriptions; records without a hit are
    written to a review table, and the share of records with one to a coverage table."""
    t = Tables(spark, base)
    # Both outputs come from one stored pass: every rule's pattern is searched once in each description.
    hits, misses = composition.mining_results(publish(spark, "mined-descriptions", {"found": composition.mined_descriptions(t.scraped_items, t.match_rules)})["found"])
    mined = publish(spark, "description-mining", {"hits": hits, "review": misses})
    publish(spark, "description-mining-coverage", {"coverage": composition.mining_coverage(mined["hits"], mined["review"])})
    return mined["hits"]


def delimited_material_split(spark: SparkSession, base: str) -> DataFrame:
    """Delimited material lists split into name and percentage."""
    return composition.delimited_material_split(Tables(spark, base).scraped_items)


def suggested_categories(spark: SparkSession, base: str) -> DataFrame:
    """Categories suggested for products without a usable label, learned from the labelled ones.

    The learned model and the share of right suggestions among held-out products are written
    under the shared checkpoint folder."""
    rows = publish(spark, "labelled-words", {"rows": suggest.labelled_words(Tables(spark, base).garments)})["rows"]
    model = suggest.learn_categories(rows)
    if model is not None:
        model.write().save(side_path(spark, "category-model"))
    out = publish(spark, "suggested-categories", {"suggestions": suggest.suggest_categories(rows, model)})["suggestions"]
    publish(spark, "suggestion-accuracy", {"accuracy": suggest.suggestion_accuracy(rows, out)})
    return out


def eligible_records(spark: SparkSession, base: str) -> DataFrame:
    """Records kept for the catalog: clothing with a usable composition text."""
    t = Tables(spark, base)
    from ecoweave.operators.normalize import eligible_records as keep

    return keep(t.scraped_items, t.match_rules).select("record_id")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F", "R", "Tables", "NULL_LIKE")]


# DuckDB statements of what the lookup jobs return, over the tables registered as views.
CATEGORY_ROLLUP_SQL = """
WITH lv AS (SELECT lower(trim(low_level)) AS k, min(high_level) AS high FROM category_levels GROUP BY 1)
SELECT g.clothing_id, CASE WHEN g.low_level IS NULL THEN NULL ELSE coalesce(lv.high, g.low_level) END AS high_level
FROM garments g LEFT JOIN lv ON lv.k = lower(trim(g.low_level))
"""

BLOCKED_MATERIAL_PRODUCTS_SQL = """
WITH blocked AS (SELECT DISTINCT lower(raw_name) AS b FROM material_policy WHERE action = 'Do Not Add')
SELECT p.clothing_id, min(b.b) AS blocked_name
FROM garment_parts p JOIN blocked b ON contains(lower(p.material_id), b.b)
GROUP BY p.clothing_id
"""

MATERIAL_ALIAS_BLEND_SQL = """
WITH m AS (SELECT lower(trim(raw_name)) AS name, arg_max(backend_name, raw_name) AS resolved_id
           FROM material_policy WHERE action = 'Match' GROUP BY 1)
SELECT p.clothing_id, m.resolved_id, max(p.percentage) AS pct
FROM garment_parts p LEFT JOIN m ON m.name = lower(trim(p.material_id))
GROUP BY p.clothing_id, m.resolved_id
"""
