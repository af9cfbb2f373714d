"""Jobs that score materials and catalog products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.functions.composition import delimited_pieces
from ecoweave.functions.rules import first_match, load_rule_set
from ecoweave.functions.text import padded_lower
from ecoweave.operators import classify, composition, estimate, impact, progress, refresh, scoring
from ecoweave.session import publish, side_path, stored
from ecoweave.sources.tables import Tables


def part_blend_weights(spark: SparkSession, base: str) -> DataFrame:
    """One weight per product and material from part significance tiers."""
    t = Tables(spark, base)
    return composition.part_blend_weights(t.garments, t.garment_parts, t.part_weights)


def material_rank_scores(spark: SparkSession, base: str) -> DataFrame:
    """Rank-based 1-5 material scores per type and impact."""
    return impact.material_rank_scores(Tables(spark, base).material_impacts)


def material_outlier_trim(spark: SparkSession, base: str) -> DataFrame:
    """Outlier flags per material and impact from three trimming passes."""
    return impact.material_outlier_trim(Tables(spark, base).material_impacts).select(
        "material_id", "impact", "survivor", "pass_removed"
    )


def material_scaled_scores(spark: SparkSession, base: str) -> DataFrame:
    """Min-max 1-5 material scores against non-outlier values of the type."""
    return impact.material_scaled_scores(Tables(spark, base).material_impacts)


def material_score_table(spark: SparkSession, base: str) -> DataFrame:
    """The material dimension read by the product scorer, written as a table; rows that fail
    scaling are kept and flagged (``matched`` false)."""
    table = impact.material_score_table(Tables(spark, base).material_impacts)
    return publish(spark, "material-score-table", {"materials": table})["materials"]


def material_facts_join(spark: SparkSession, base: str) -> DataFrame:
    """Material scores next to the facts sheet, unmatched rows flagged."""
    t = Tables(spark, base)
    return impact.material_facts_join(t.material_impacts, t.material_facts)


def score_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms of the scaled scores; the box statistics are written beside them."""
    hist, box = impact.score_histograms(Tables(spark, base).material_impacts)
    return publish(spark, "score-histograms", {"histograms": hist, "box": box})["histograms"]


def _blend(t: Tables) -> DataFrame:
    return composition.part_blend_weights(t.garments, t.garment_parts, t.part_weights)


def product_material_impact(spark: SparkSession, base: str) -> DataFrame:
    """Weighted material impact per product."""
    t = Tables(spark, base)
    return scoring.product_material_impact(_blend(t), impact.material_score_table(t.material_impacts))


def product_circularity(spark: SparkSession, base: str) -> DataFrame:
    """Circularity score per product."""
    t = Tables(spark, base)
    return scoring.product_circularity(_blend(t), t.material_impacts)


def brand_rating_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Planet and People ratings per catalog brand."""
    t = Tables(spark, base)
    return scoring.brand_rating_lookup(t.garments, t.brand_ratings)


def score_parts(t: Tables) -> dict[str, DataFrame]:
    blend = _blend(t)
    imp = scoring.product_material_impact(blend, impact.material_score_table(t.material_impacts))
    circ = scoring.product_circularity(blend, t.material_impacts)
    brands = scoring.brand_rating_lookup(t.garments, t.brand_ratings)
    overall = scoring.overall_scores(t.garments, imp, circ, brands)
    return {"blend": blend, "impact": imp, "circularity": circ, "brands": brands, "overall": overall}


def overall_scores(spark: SparkSession, base: str) -> DataFrame:
    """Overall product score from material impact, brand and circularity."""
    return score_parts(Tables(spark, base))["overall"]


def score_catalog_frame(t: Tables, materials: DataFrame | None = None) -> DataFrame:
    """Scores of every catalog product with the first reason a score is missing.

    ``materials`` is a stored material score table; without one it is worked out from the impacts.

    The composition table is read once: one blend pass (one shuffle by product) feeds a single
    per-product aggregation of impact and circularity, which also tells products without
    composition from products whose composition cannot be blended.
    """
    status = composition.part_blend_status(t.garments, t.garment_parts, t.part_weights)
    brands = scoring.brand_rating_lookup(t.garments, t.brand_ratings)
    return score_products(t.garments, status, brands, materials or impact.material_score_table(t.material_impacts))


def score_products(garments: DataFrame, status: DataFrame, brands: DataFrame, materials: DataFrame) -> DataFrame:
    """Scores of products from their blend, their brands' ratings and a material score table."""
    per = scoring.product_scores(status, materials)
    g = (
        garments.select("clothing_id", "brand_name")
        .join(per.select("clothing_id", "has_blend", "higg_score", "circularity_score"), "clothing_id", "left")
        .join(brands.select("brand_name", "brand_score"), "brand_name", "left")
    )
    no_comp = F.col("has_blend").isNull()
    reason = (
        F.when(no_comp, "no composition")
        .when(~F.col("has_blend"), "no part weights")
        .when(F.col("higg_score").isNull(), "unknown material")
        .when(F.col("brand_score").isNull(), "no brand rating")
    )
    overall = scoring.overall_score(F.col("higg_score"), F.col("brand_score"), F.col("circularity_score"))
    return g.select(
        "clothing_id",
        "higg_score",
        "circularity_score",
        F.when(~no_comp, F.col("brand_score")).alias("brand_score"),
        overall.alias("overall_score"),
        reason.alias("reason"),
    )


def score_catalog_job(spark: SparkSession, base: str, out_dir: str) -> dict[str, DataFrame]:
    """Score the catalog and publish it: the scored snapshot and, for review, the products left
    unscored with their reason.  Returns both tables, read back."""
    scores_dir, unscored_dir = f"{out_dir}/scores", f"{out_dir}/unscored"
    score_catalog_frame(Tables(spark, base), material_score_table(spark, base)).write.parquet(scores_dir)
    snapshot = spark.read.parquet(scores_dir)
    reason = F.coalesce("reason", F.lit("no circularity score"))
    snapshot.filter(F.col("overall_score").isNull()).select("clothing_id", reason.alias("reason")).write.parquet(unscored_dir)
    return {"scores": snapshot, "unscored": spark.read.parquet(unscored_dir)}


def score_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Score every catalog product; unscored products carry a reason.  The snapshot and the
    review list are written under the shared checkpoint folder."""
    return score_catalog_job(spark, base, side_path(spark, "score-catalog"))["scores"]


def estimated_scores(spark: SparkSession, base: str) -> DataFrame:
    """Estimated scores for products that cannot be scored, learned from the scored ones.

    The learned model and its mean error over held-out products are written under the shared
    checkpoint folder."""
    t = Tables(spark, base)
    rows = publish(spark, "product-traits", {"rows": estimate.product_traits(t.garments, score_catalog(spark, base))})["rows"]
    model = estimate.learn_scores(rows)
    if model is not None:
        model.write().save(side_path(spark, "score-model"))
    out = publish(spark, "estimated-scores", {"estimates": estimate.estimate_scores(rows, model)})["estimates"]
    publish(spark, "estimate-error", {"error": estimate.estimate_error(rows, out)})
    return out


def rescored_products(t: Tables, old: DataFrame, new: DataFrame) -> DataFrame:
    """Products whose overall score differs between two versions of the material score table.

    Only products that contain a material with a changed row are scored."""
    touched = t.garment_parts.join(refresh.changed_materials(old, new), "material_id", "left_semi").select("clothing_id")
    garments = t.garments.join(touched, "clothing_id", "left_semi")
    status = stored(composition.part_blend_status(garments, t.garment_parts, t.part_weights), "blend")
    brands = scoring.brand_rating_lookup(garments, t.brand_ratings)
    before, after = (score_products(garments, status, brands, x).select("clothing_id", F.col("overall_score").alias(name)) for x, name in ((old, "old_score"), (new, "new_score")))
    return before.join(after, "clothing_id").where(~F.col("old_score").eqNullSafe(F.col("new_score")))


def impact_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bring newly stored impact-index pages into the material table and list every product whose
    score changes.

    Written under the shared checkpoint folder: the refreshed material table and its scores, index
    materials that match no stored one, and the new scores for publishing."""
    t = Tables(spark, base)
    readings = stored(refresh.latest_readings(t.shop_pages), "impact-readings")
    materials = publish(
        spark,
        "refreshed-materials",
        {"materials": refresh.refreshed_materials(t.material_impacts, readings), "unknown": refresh.unknown_materials(t.material_impacts, readings)},
    )["materials"]
    tables = {"stored": impact.material_score_table(t.material_impacts), "refreshed": impact.material_score_table(materials)}
    tables = publish(spark, "refreshed-material-scores", tables)
    changed = publish(spark, "rescored-products", {"changed": rescored_products(t, tables["stored"], tables["refreshed"])})["changed"]
    publish(spark, "score-updates", {"scores": changed.select("clothing_id", "new_score")})
    return changed


def scored_page_products(t: Tables, records: DataFrame) -> DataFrame:
    """Category and score of product records read from shops' pages, as if they were in the catalog.

    ``records`` has ``page_id``, ``site``, ``url``, ``name`` and ``material``.  The site counts as the brand,
    and all materials as one part.  Returns ``page_id``, ``url``, ``category``, ``score`` and ``reason``."""
    category = classify.category_column(F.col("name"), t.match_rules)
    products = records.select(F.col("page_id").cast("string").alias("clothing_id"), "page_id", "url", F.col("site").alias("brand_name"), category.alias("low_level"), "material")
    products = stored(products, "page-products")
    pieces = products.select("clothing_id", F.inline(delimited_pieces(F.col("material"))))
    material = first_match(padded_lower(F.col("name")), load_rule_set(t.match_rules, "material"), default="other")
    parts = pieces.select("clothing_id", F.lit("All").alias("part"), material.alias("material_id"), F.col("pct").alias("percentage"))
    status = composition.part_blend_status(products, parts, t.part_weights)
    scores = score_products(products, status, scoring.brand_rating_lookup(products, t.brand_ratings), impact.material_score_table(t.material_impacts))
    reason = F.when(F.col("overall_score").isNull(), F.coalesce("reason", F.lit("no circularity score")))
    scores = scores.select("clothing_id", F.col("overall_score").alias("score"), reason.alias("reason"))
    return products.join(scores, "clothing_id").select("page_id", "url", F.col("low_level").alias("category"), "score", "reason")


def brand_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Brands compared by the scores and main materials of their products."""
    t = Tables(spark, base)
    return scoring.brand_scorecard(t.garments, score_catalog_frame(t), _blend(t))


def brand_progress(spark: SparkSession, base: str) -> DataFrame:
    """Whether each brand's products become more ethical, month by month."""
    t = Tables(spark, base)
    return progress.brand_progress(t.garments, t.score_updates)


def scoring_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missing materials, part weights, ratings and compositions, with the products that each keeps unscored."""
    t = Tables(spark, base)
    brands = scoring.brand_rating_lookup(t.garments, t.brand_ratings)
    return progress.scoring_gaps(t.garments, t.garment_parts, impact.material_score_table(t.material_impacts), t.part_weights, brands)


def garment_footprint(spark: SparkSession, base: str) -> DataFrame:
    """CO2 and water footprint per product."""
    t = Tables(spark, base)
    return scoring.garment_footprint(t.garments, _blend(t), t.material_impacts, t.category_levels)


def footprint_equivalents(spark: SparkSession, base: str) -> DataFrame:
    """Footprint per product in everyday units."""
    return scoring.footprint_equivalents(garment_footprint(spark, base))


def simple_scores(spark: SparkSession, base: str) -> DataFrame:
    """Simple water / CO2 / Planet score per product."""
    t = Tables(spark, base)
    imp = scoring.product_material_impact(_blend(t), impact.material_score_table(t.material_impacts))
    return scoring.simple_scores(imp, t.garments, scoring.brand_rating_lookup(t.garments, t.brand_ratings))


def dimension_search_matches(spark: SparkSession, base: str) -> DataFrame:
    """Free-text material requests matched to material ids."""
    t = Tables(spark, base)
    return scoring.dimension_search_matches(t.garment_parts, t.material_impacts)


# DuckDB statements of what the scoring jobs return, over the tables registered as views.
# SCORING_CTES defines the chain once: part weights, blend, outlier-trimmed scaled scores,
# material impact, circularity and brand ratings.  Rounding is half up: floor(x * 10^d + 0.5 + 1e-9) / 10^d.
SCORING_CTES = r"""
WITH pw AS (
  SELECT DISTINCT low_level, part, component_significance AS tier,
         CAST(regexp_extract(component_value_percentage, '(\d+(?:\.\d+)?)', 1) AS DOUBLE) / 100 AS share
  FROM part_weights),
prow AS (
  SELECT p.clothing_id, p.part, p.material_id, p.percentage, pw.tier, pw.share
  FROM garment_parts p JOIN garments g USING (clothing_id)
  LEFT JOIN pw ON pw.low_level = g.low_level AND pw.part = p.part),
void AS (SELECT clothing_id FROM prow GROUP BY clothing_id HAVING bool_or(share IS NULL OR percentage IS NULL)),
tiers AS (
  SELECT clothing_id,
         least(coalesce(sum(share) FILTER (WHERE tier = 'Main'), 0), 1) AS m,
         least(coalesce(sum(share) FILTER (WHERE tier = 'Secondary'), 0), 1) AS s,
         coalesce(sum(share) FILTER (WHERE tier = 'Tertiary'), 0) AS t
  FROM (SELECT DISTINCT clothing_id, part, tier, share FROM prow) GROUP BY clothing_id),
adj AS (
  SELECT clothing_id, t,
         CASE WHEN m + s > 1 THEN m / (m + s) - t / 2 ELSE m - t END AS m2,
         CASE WHEN m + s > 1 THEN s / (m + s) - t / 2 ELSE s - t END AS s2
  FROM tiers),
tier_pct AS (SELECT clothing_id, tier, sum(percentage) AS tp FROM prow GROUP BY clothing_id, tier),
wrow AS (
  SELECT r.clothing_id, r.material_id,
         CAST(floor((r.percentage * CASE r.tier WHEN 'Main' THEN a.m2 WHEN 'Secondary' THEN a.s2
                                               WHEN 'Tertiary' THEN a.t END / tp.tp) * 1e2 + 0.5 + 1e-9) / 1e2 AS DOUBLE) AS w
  FROM prow r JOIN adj a USING (clothing_id) JOIN tier_pct tp USING (clothing_id, tier)
  WHERE r.clothing_id NOT IN (SELECT clothing_id FROM void)),
blend AS (SELECT clothing_id, material_id, sum(w) AS weight FROM wrow GROUP BY clothing_id, material_id),
lng AS (
  SELECT material_id, material_type, impact, value FROM material_impacts
  UNPIVOT (value FOR impact IN (globalwarming, eutrophication, waterscarcity, abioticresourcedepletion))),
s1 AS (SELECT material_type, impact, avg(value) AS mu, stddev_pop(value) AS sd FROM lng GROUP BY ALL),
l1 AS (SELECT l.*, CASE WHEN sd > 0 AND abs(value - mu) / sd > 2 THEN 1 END AS removed
       FROM lng l JOIN s1 USING (material_type, impact)),
s2 AS (SELECT material_type, impact, avg(value) AS mu, stddev_pop(value) AS sd FROM l1 WHERE removed IS NULL GROUP BY ALL),
l2 AS (SELECT l.material_id, l.material_type, l.impact, l.value,
              coalesce(l.removed, CASE WHEN s.sd > 0 AND abs(l.value - s.mu) / s.sd > 2 THEN 2 END) AS removed
       FROM l1 l LEFT JOIN s2 s USING (material_type, impact)),
s3 AS (SELECT material_type, impact, avg(value) AS mu, stddev_pop(value) AS sd FROM l2 WHERE removed IS NULL GROUP BY ALL),
l3 AS (SELECT l.material_id, l.material_type, l.impact, l.value,
              coalesce(l.removed, CASE WHEN s.sd > 0 AND abs(l.value - s.mu) / s.sd > 2 THEN 3 END) AS removed
       FROM l2 l LEFT JOIN s3 s USING (material_type, impact)),
rng AS (SELECT material_type, impact, min(value) AS lo, max(value) AS hi FROM l3 WHERE removed IS NULL GROUP BY ALL),
sc AS (
  SELECT l.material_id, l.impact,
         CASE WHEN r.hi = r.lo THEN NULL
              WHEN (l.value - r.lo) / (r.hi - r.lo) > 1 THEN 1.0
              WHEN (l.value - r.lo) / (r.hi - r.lo) < 0 THEN 5.0
              ELSE (1 - (l.value - r.lo) / (r.hi - r.lo))
                   * CASE l.impact WHEN 'waterscarcity' THEN 3.0 WHEN 'abioticresourcedepletion' THEN 4.0 ELSE 3.5 END + 1
         END AS score
  FROM l3 l LEFT JOIN rng r USING (material_type, impact)),
scaled AS (
  SELECT m.material_id, m.co2e_kg, m.water_volume_m3,
         max(score) FILTER (WHERE impact = 'globalwarming') AS score_globwarm,
         max(score) FILTER (WHERE impact = 'eutrophication') AS score_eutrophication,
         max(score) FILTER (WHERE impact = 'waterscarcity') AS score_water,
         max(score) FILTER (WHERE impact = 'abioticresourcedepletion') AS score_resourcedepletion
  FROM material_impacts m LEFT JOIN sc USING (material_id) GROUP BY m.material_id, m.co2e_kg, m.water_volume_m3),
imp AS (
  SELECT b.clothing_id,
         bool_and(s.material_id IS NOT NULL AND s.score_globwarm IS NOT NULL AND s.score_eutrophication IS NOT NULL
                  AND s.score_water IS NOT NULL AND s.score_resourcedepletion IS NOT NULL) AS ok,
         sum(b.weight * s.score_globwarm) AS gw, sum(b.weight * s.score_eutrophication) AS eu,
         sum(b.weight * s.score_water) AS wa, sum(b.weight * s.score_resourcedepletion) AS rd,
         sum(b.weight * s.co2e_kg) AS co2, sum(b.weight * s.water_volume_m3) AS wm
  FROM blend b LEFT JOIN scaled s USING (material_id) GROUP BY b.clothing_id),
impact AS (
  SELECT clothing_id,
         CASE WHEN ok THEN gw END AS globwarm, CASE WHEN ok THEN eu END AS eutrophication,
         CASE WHEN ok THEN wa END AS water, CASE WHEN ok THEN rd END AS resourcedepletion,
         CASE WHEN ok THEN (gw + eu + wa + rd) / 4 END AS higg_score,
         CASE WHEN ok THEN co2 END AS co2e_kg, CASE WHEN ok THEN wm END AS water_m3
  FROM imp),
circ0 AS (
  SELECT b.clothing_id, bool_and(m.material_id IS NOT NULL) AS ok,
         count(DISTINCT m.is_natural) AS n_nat,
         coalesce(bool_or(m.is_recyclable = 'Non-Recyclable'), false) AS nonrec,
         coalesce(bool_or(m.is_biodegradable = 'Not Biodegradable'), false) AS nonbio,
         sum(b.weight * CASE WHEN m.is_microplastic_pollutant = 'Microplastic Pollutant' THEN 1 ELSE 5 END) AS micro,
         bool_or(m.is_regenerative IS NULL
                 OR m.is_regenerative NOT IN ('Non-Regenerative', 'Semi-Regenerative', 'Regenerative')) AS bad_regen,
         sum(b.weight * CASE m.is_regenerative WHEN 'Non-Regenerative' THEN 1 WHEN 'Semi-Regenerative' THEN 3
                                               WHEN 'Regenerative' THEN 5 END) AS regen
  FROM blend b LEFT JOIN material_impacts m USING (material_id) GROUP BY b.clothing_id),
circ AS (
  SELECT clothing_id,
         CASE WHEN ok THEN CASE WHEN n_nat = 1 AND NOT nonrec THEN 5.0 ELSE 1.0 END END AS recyclability,
         CASE WHEN ok THEN CASE WHEN nonbio THEN 1.0 ELSE 5.0 END END AS biodegradability,
         CASE WHEN ok THEN micro END AS microplastic,
         CASE WHEN ok AND NOT bad_regen THEN regen END AS regenerative
  FROM circ0),
brands AS (SELECT DISTINCT brand_name FROM garments WHERE brand_name IS NOT NULL),
hits AS (
  SELECT b.brand_name, r.row_order, r.domain, r.rating,
         contains(lower(r.frontend_brandname), lower(b.brand_name)) AS by_name,
         contains(lower(r.description), lower(b.brand_name)) AS by_desc
  FROM brands b JOIN brand_ratings r
    ON contains(lower(r.frontend_brandname), lower(b.brand_name)) OR contains(lower(r.description), lower(b.brand_name))),
nn AS (SELECT b.brand_name, count(h.row_order) FILTER (WHERE h.by_name) AS n_name
       FROM brands b LEFT JOIN hits h USING (brand_name) GROUP BY b.brand_name),
chosen AS (SELECT h.* FROM hits h JOIN nn USING (brand_name)
           WHERE (nn.n_name = 3 AND h.by_name) OR (nn.n_name = 0 AND h.by_desc)),
firsts AS (
  SELECT brand_name, arg_min(rating, row_order) FILTER (WHERE domain = 'Planet') AS planet_r,
         arg_min(rating, row_order) FILTER (WHERE domain = 'People') AS people_r
  FROM chosen GROUP BY brand_name),
brand AS (
  SELECT nn.brand_name,
         CASE WHEN regexp_matches(substr(planet_r, 1, 1), '^[0-9]$') THEN CAST(substr(planet_r, 1, 1) AS DOUBLE) END AS planet,
         CASE WHEN regexp_matches(substr(people_r, 1, 1), '^[0-9]$') THEN CAST(substr(people_r, 1, 1) AS DOUBLE) END AS people
  FROM nn LEFT JOIN firsts USING (brand_name)),
kgs AS (SELECT lower(trim(low_level)) AS k, max(item_weight_kg) AS kg FROM category_levels GROUP BY 1),
footprint AS (
  SELECT b.clothing_id,
         sum(coalesce(m.co2_kg_per_kg * coalesce(kgs.kg, 0) * b.weight, 0)) AS co2_kg,
         sum(coalesce(m.water_l_per_kg * coalesce(kgs.kg, 0) * b.weight, 0)) AS water_l
  FROM blend b JOIN garments g USING (clothing_id)
  LEFT JOIN kgs ON kgs.k = lower(trim(g.low_level))
  LEFT JOIN material_impacts m USING (material_id)
  GROUP BY b.clothing_id)
"""

PART_BLEND_WEIGHTS_SQL = SCORING_CTES + """
SELECT clothing_id, material_id, weight, sum(weight) OVER (PARTITION BY clothing_id) AS total FROM blend
"""

MATERIAL_SCALED_SCORES_SQL = SCORING_CTES + """
SELECT material_id, score_globwarm, score_eutrophication, score_water, score_resourcedepletion FROM scaled
"""

MATERIAL_OUTLIER_TRIM_SQL = SCORING_CTES + """
SELECT material_id, impact, removed IS NULL AS survivor, CAST(removed AS INTEGER) AS pass_removed FROM l3
"""

PRODUCT_MATERIAL_IMPACT_SQL = SCORING_CTES + """
SELECT clothing_id, globwarm, eutrophication, water, resourcedepletion, higg_score, co2e_kg, water_m3 FROM impact
"""

PRODUCT_CIRCULARITY_SQL = SCORING_CTES + """
SELECT clothing_id, recyclability, biodegradability, microplastic, regenerative,
       (recyclability + biodegradability + microplastic + regenerative) / 4 AS circularity_score
FROM circ
"""

BRAND_RATING_LOOKUP_SQL = SCORING_CTES + """
SELECT brand_name, planet, people, (planet + people) / 2 AS brand_score FROM brand
"""

OVERALL_SCORES_SQL = SCORING_CTES + """
SELECT g.clothing_id, i.higg_score, (b.planet + b.people) / 2 AS brand_score,
       (c.recyclability + c.biodegradability + c.microplastic + c.regenerative) / 4 AS circularity_score,
       CAST(floor((0.25 * i.higg_score + 0.5 * ((b.planet + b.people) / 2)
                       + 0.25 * ((c.recyclability + c.biodegradability + c.microplastic + c.regenerative) / 4)
                 ) * 1e3 + 0.5 + 1e-9) / 1e3 AS DOUBLE) AS overall_score
FROM garments g LEFT JOIN impact i USING (clothing_id) LEFT JOIN circ c USING (clothing_id)
LEFT JOIN brand b USING (brand_name)
"""

GARMENT_FOOTPRINT_SQL = SCORING_CTES + """
SELECT clothing_id, co2_kg, water_l FROM footprint
"""

FOOTPRINT_EQUIVALENTS_SQL = SCORING_CTES + """
, q AS (
  SELECT clothing_id, water_l, co2_kg,
         CASE WHEN water_l < 90 THEN water_l / 3.2 WHEN water_l < 900 THEN water_l / 97.33 ELSE water_l / 60 END AS wq,
         CASE WHEN co2_kg < 3 THEN co2_kg * 128 / (365.0 / 12) WHEN co2_kg < 10 THEN co2_kg * 128 / 365
              WHEN co2_kg < 20 THEN co2_kg * 2.5 ELSE co2_kg * 2.5 / 15 END AS cq
  FROM footprint)
SELECT clothing_id,
       CAST(floor(wq + 0.5 + 1e-9) AS BIGINT) AS water_qty,
       CASE WHEN water_l < 90 THEN 'days of drinking water' WHEN water_l < 900 THEN 'months of drinking water'
            ELSE 'days of showering' END AS water_unit,
       CAST(floor(cq + 0.5 + 1e-9) AS BIGINT) AS co2_qty,
       CASE WHEN co2_kg < 3 THEN 'months of phone charging' WHEN co2_kg < 10 THEN 'years of phone charging'
            WHEN co2_kg < 20 THEN 'miles driven' ELSE 'commutes' END AS co2_unit
FROM q
"""

SIMPLE_SCORES_SQL = SCORING_CTES + """
, ss AS (
  SELECT i.clothing_id,
         CAST(floor((i.water + i.eutrophication) / 2 * 1e1 + 0.5 + 1e-9) / 1e1 AS DOUBLE) AS water_score,
         CAST(floor((i.globwarm) * 1e1 + 0.5 + 1e-9) / 1e1 AS DOUBLE) AS co2_score, b.planet
  FROM impact i JOIN garments g USING (clothing_id) LEFT JOIN brand b USING (brand_name)
  WHERE i.higg_score IS NOT NULL)
SELECT clothing_id, water_score, co2_score, planet,
       CAST(floor((CASE WHEN planet IS NOT NULL THEN (water_score + co2_score + planet) / 3
                            ELSE (water_score + co2_score) / 2 END) * 1e1 + 0.5 + 1e-9) / 1e1 AS DOUBLE) AS overall
FROM ss
"""
