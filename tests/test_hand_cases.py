"""Hand-worked cases for the formulas: rank scores, part blends, product scores, footprints,
gender labels.  Every input row here is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecoweave.operators import composition, impact, normalize, scoring


def _materials(spark, rows):
    """Material rows with the five impacts; other columns are filled with placeholders."""
    schema = (
        "material_id string, material_type string, globalwarming double, eutrophication double, "
        "waterscarcity double, abioticresourcedepletion double, chemistry double"
    )
    return spark.createDataFrame(rows, schema)


def test_rank_scores_average_ties_and_single_rows(spark):
    warming = [5.01, 2.54, 5.12, 4.82, 4.78]
    chemistry = [5.96, 4.94, 5.96, 4.96, 5.96]
    rows = [(f"foam{i}", "Foam", w, 1.0, 1.0, 1.0, c) for i, (w, c) in enumerate(zip(warming, chemistry))]
    rows.append(("pu", "Synthetic Leather", 3.0, 2.0, 1.0, 4.0, 5.0))
    got = {r["material_id"]: r for r in impact.material_rank_scores(_materials(spark, rows)).collect()}
    assert [got[f"foam{i}"]["score_globalwarming"] for i in range(5)] == [1.8, 4.2, 1.0, 2.6, 3.4]
    assert [got[f"foam{i}"]["score_chemistry"] for i in range(5)] == [1.8, 4.2, 1.8, 3.4, 1.8]
    # Five equal values share the average rank 3, so p = 3 / 5 and every score is 2.6.
    assert {got[f"foam{i}"]["score_eutrophication"] for i in range(5)} == {2.6}
    single = got["pu"]
    assert [single[f"score_{c}"] for c in impact.IMPACTS] == [1.0] * 5
    assert single["score_overall"] == 1.0


def _part_weights(spark, rows):
    return spark.createDataFrame(rows, "low_level string, part string, component_significance string, component_value_percentage string")


def test_part_blend_three_tiers(spark):
    garments = spark.createDataFrame([("g1", "Jeans")], "clothing_id string, low_level string")
    parts = spark.createDataFrame(
        [
            ("g1", "Main", "cotton", 60.0),
            ("g1", "Main", "polyester", 40.0),
            ("g1", "Lining", "polyester", 100.0),
            ("g1", "Trim", "elastane", 100.0),
        ],
        "clothing_id string, part string, material_id string, percentage double",
    )
    pw = _part_weights(
        spark, [("Jeans", "Main", "Main", "80%"), ("Jeans", "Lining", "Secondary", " 30 %"), ("Jeans", "Trim", "Tertiary", "10%")]
    )
    got = {r["material_id"]: r["weight"] for r in composition.part_blend_weights(garments, parts, pw).collect()}
    assert got == pytest.approx({"cotton": 0.41, "polyester": 0.49, "elastane": 0.10})


def test_part_blend_is_not_renormalised(spark):
    garments = spark.createDataFrame([("g1", "Tee")], "clothing_id string, low_level string")
    parts = spark.createDataFrame([("g1", "Main", "cotton", 100.0)], "clothing_id string, part string, material_id string, percentage double")
    pw = _part_weights(spark, [("Tee", "Main", "Main", "70%")])
    rows = composition.part_blend_weights(garments, parts, pw).collect()
    assert [(r["material_id"], r["weight"], r["total"]) for r in rows] == [("cotton", pytest.approx(0.7), pytest.approx(0.7))]


def test_part_without_weight_voids_the_product(spark):
    garments = spark.createDataFrame([("g1", "Tee"), ("g2", "Tee")], "clothing_id string, low_level string")
    parts = spark.createDataFrame(
        [("g1", "Main", "cotton", 100.0), ("g2", "Main", "cotton", 100.0), ("g2", "Pocket", "silk", 100.0)],
        "clothing_id string, part string, material_id string, percentage double",
    )
    pw = _part_weights(spark, [("Tee", "Main", "Main", "70%")])
    ids = {r["clothing_id"] for r in composition.part_blend_weights(garments, parts, pw).collect()}
    assert ids == {"g1"}


def test_product_scores_for_an_all_cotton_item(spark):
    blend = spark.createDataFrame([("g1", "cotton", 1.0)], "clothing_id string, material_id string, weight double")
    scores = spark.createDataFrame(
        [("cotton", 3.3333, 1.0, 1.0, 4.7228, 2.0, 3.0)],
        "material_id string, score_globwarm double, score_eutrophication double, score_water double, "
        "score_resourcedepletion double, co2e_kg double, water_volume_m3 double",
    )
    flags = spark.createDataFrame(
        [("cotton", "Natural", "Recyclable", "Biodegradable", "Not Microplastic Pollutant", "Semi-Regenerative")],
        "material_id string, is_natural string, is_recyclable string, is_biodegradable string, "
        "is_microplastic_pollutant string, is_regenerative string",
    )
    garments = spark.createDataFrame([("g1", "Acme")], "clothing_id string, brand_name string")
    # Made-up rating sheet: three rows for the brand, Planet 4 and People 3.
    ratings = spark.createDataFrame(
        [(1, "Acme", "about acme", "Planet", "4 - good"), (2, "Acme", "about acme", "People", "3 - fair"), (3, "Acme", "about acme", "Animals", "2")],
        "row_order long, frontend_brandname string, description string, domain string, rating string",
    )
    imp = scoring.product_material_impact(blend, scores)
    circ = scoring.product_circularity(blend, flags)
    brands = scoring.brand_rating_lookup(garments, ratings)
    row = scoring.overall_scores(garments, imp, circ, brands).collect()[0]
    assert row["higg_score"] == pytest.approx(2.514, abs=1e-3)
    assert row["circularity_score"] == pytest.approx(4.5)
    assert row["brand_score"] == pytest.approx(3.5)
    assert row["overall_score"] == pytest.approx(3.504)


def test_unknown_material_voids_impact_and_overall(spark):
    blend = spark.createDataFrame([("g1", "cotton", 0.5), ("g1", "unobtainium", 0.5)], "clothing_id string, material_id string, weight double")
    scores = spark.createDataFrame(
        [("cotton", 3.0, 1.0, 1.0, 4.0, 2.0, 3.0)],
        "material_id string, score_globwarm double, score_eutrophication double, score_water double, "
        "score_resourcedepletion double, co2e_kg double, water_volume_m3 double",
    )
    row = scoring.product_material_impact(blend, scores).collect()[0]
    assert row["higg_score"] is None and row["co2e_kg"] is None


def test_footprint_and_everyday_equivalents(spark):
    garments = spark.createDataFrame([("g1", "T-Shirts"), ("g2", "Mystery")], "clothing_id string, low_level string")
    blend = spark.createDataFrame(
        [("g1", "cotton", 1.0), ("g2", "cotton", 1.0)], "clothing_id string, material_id string, weight double"
    )
    factors = spark.createDataFrame([("cotton", 27.7, 10000.0)], "material_id string, co2_kg_per_kg double, water_l_per_kg double")
    levels = spark.createDataFrame([(" t-shirts ", "Tops", 0.2)], "low_level string, high_level string, item_weight_kg double")
    fp = scoring.garment_footprint(garments, blend, factors, levels)
    got = {r["clothing_id"]: (r["co2_kg"], r["water_l"]) for r in fp.collect()}
    assert got["g1"] == (pytest.approx(5.54), pytest.approx(2000.0))
    # An item without a known weight adds nothing.
    assert got["g2"] == (0.0, 0.0)
    eq = {r["clothing_id"]: r for r in scoring.footprint_equivalents(fp).collect()}
    assert (eq["g1"]["co2_qty"], eq["g1"]["co2_unit"]) == (2, "years of phone charging")
    assert (eq["g1"]["water_qty"], eq["g1"]["water_unit"]) == (33, "days of showering")


def test_four_way_gender_checks_women_first(spark):
    df = spark.createDataFrame([("Women's Tee",), ("Men's Tee",), ("Kids Tee",), ("Tee",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize.gender_from_text(F.col("t"))).collect()]
    assert got == ["Women", "Men", "Kids", "Unisex", "Unknown"]


def test_positions_in_a_hot_group_spread_over_partitions(spark):
    # One group holds most rows; positions must still run 0..n-1 in URL order.
    rows = [("d1", "hot", f"u{i:05d}") for i in range(3000)] + [("d1", "cold", f"v{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "_d string, _b string, product_url string")
    ranked = normalize.ranked_within_groups(df, ["_d", "_b"], "product_url", partitions=8)
    got = {(r["_b"], r["product_url"]): r["_pos"] for r in ranked.collect()}
    hot = sorted(u for b, u in got if b == "hot")
    assert [got[("hot", u)] for u in hot] == list(range(3000))
    assert sorted(got[("cold", f"v{i}")] for i in range(5)) == list(range(5))
