"""Refreshed impacts, category suggestions, page alternatives, sitemap roots and blocked names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ecoweave.operators import classify, composition, refresh, suggest
from ecoweave.operators.impact import material_score_table
from ecoweave.operators.pages import sitemap_roots
from ecoweave.plans import recommend as recommend_jobs
from ecoweave.plans import scoring as scoring_jobs
from ecoweave.sources.tables import Tables


class Changed:
    """Tables of a folder with some replaced."""

    def __init__(self, tables: Tables, **other):
        self.tables, self.other = tables, other

    def __getattr__(self, name: str):
        return self.other[name] if name in self.other else getattr(self.tables, name)


def roots(spark, indexes: str, edges: list[str]) -> set[str]:
    """Letters are indexes; urls are longer for later letters."""
    url = lambda x: f"https://{x}.example/" + "s" * (ord(x) - ord("a"))
    rows = spark.createDataFrame([(url(x),) for x in indexes], "url string")
    links = spark.createDataFrame([(url(x[0]), url(x[1])) for x in edges], "parent string, child string")
    found = [r.url for r in sitemap_roots(rows, links).collect()]
    assert len(found) == len(set(found))
    return {x[8] for x in found}


def test_sitemap_roots(spark):
    assert roots(spark, "abc", ["ab", "bc"]) == {"a"}
    assert roots(spark, "abc", []) == {"a", "b", "c"}
    assert roots(spark, "abc", ["aa", "bb"]) == {"a", "b", "c"}
    # Two circles of one site, beside an index that nothing lists.
    assert roots(spark, "abcdefg", ["bc", "cb", "de", "ef", "fd"]) == {"a", "b", "d", "g"}
    # A circle that an index outside it lists has no root, even if its urls are shorter.
    assert roots(spark, "abcd", ["ab", "ba", "da", "cd"]) == {"c"}
    # A circle listed by another circle.
    assert roots(spark, "abcd", ["ab", "ba", "cd", "dc", "ca"]) == {"c"}
    assert roots(spark, "ab", ["ax", "xb"]) == {"a", "b"}


def test_all_scanned_percentages_count(spark):
    """55 % and 52 % are met, though only the first is kept: nothing is missing."""
    rows = [
        (1, "Shell: Cotton 55%, Cotton 45%Contrast: Polyamide 52%, Mohair 48%", "silk", None),
        (2, "Cotton 55%, Wool 40%", "silk", None),
        (3, None, "SILK", "silk"),
        (4, None, "wool", "silk"),
    ]
    items = spark.createDataFrame(rows, "record_id long, material_text string, description string, display_name string")
    rules = spark.createDataFrame([(1, "material", 1, "silk ", "silk", None), (2, "material", 2, "wool", "wool", None)], "rule_id long, rule_set string, priority int, label string, pattern string, unless_pattern string")
    assert [tuple(r) for r in composition.inferred_missing_materials(items, rules).collect()] == [(3, "silk", 100.0)]


def test_any_number_of_blocked_names(spark):
    names = spark.range(100_001).select(F.concat(F.lit("Blocked "), "id").alias("raw_name"), F.lit("Do Not Add").alias("action"))
    names = names.unionByName(spark.createDataFrame([("PVC", "Do Not Add"), ("x", "Do Not Add"), ("cotton", "Match")], "raw_name string, action string"))
    rows = [("a", "soft pvc foam"), ("a", "blocked 99999 fur"), ("b", "cotton"), ("c", None), ("d", "LUX"), ("d", "lux")]
    parts = spark.createDataFrame(rows, "clothing_id string, material_id string")
    got = {r.clothing_id: r.blocked_name for r in classify.blocked_material_products(parts, names).collect()}
    assert got == {"a": "blocked 9", "d": "x"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_impact_refresh(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no tables in {base}")
    t = Tables(spark, base)
    readings = refresh.latest_readings(t.shop_pages)
    new = refresh.refreshed_materials(t.material_impacts, readings)
    scores = [{r.clothing_id: r.overall_score for r in scoring_jobs.score_catalog_frame(Changed(t, material_impacts=x)).collect()} for x in (t.material_impacts, new)]
    wanted = {i: (x, scores[1][i]) for i, x in scores[0].items() if x != scores[1][i]}
    assert {r.clothing_id: (r.old_score, r.new_score) for r in scoring_jobs.impact_refresh(spark, base).collect()} == wanted
    # The same pages once more change nothing.
    again = refresh.refreshed_materials(new, readings)
    assert scoring_jobs.rescored_products(t, material_score_table(new), material_score_table(again)).count() == 0


def test_refreshed_materials(spark):
    """Made-up readings: the latest fetch counts, nulls keep what is stored, unknown names are listed."""
    columns = ", ".join(f"{x} double" for x in refresh.IMPACTS)
    stored = spark.createDataFrame([("Silk ", 1.0, 2.0, 3.0, 4.0, 5.0, "x"), ("wool", *[None] * 5, "y")], f"material_id string, {columns}, kept string")
    readings = spark.createDataFrame([("silk", 9.0, None, 7.0, 4.0, None), ("jute", *[1.0] * 5)], f"name string, {columns}")
    got = [tuple(r) for r in refresh.refreshed_materials(stored, readings).orderBy("material_id").collect()]
    assert got == [("Silk ", 9.0, 2.0, 7.0, 4.0, 5.0, "x"), ("wool", *[None] * 5, "y")]
    assert [r.name for r in refresh.unknown_materials(stored, readings).collect()] == ["jute"]


def test_suggested_categories(spark, data_dir):
    garments = spark.read.parquet(os.path.join(data_dir, "sf0.01", "garments.parquet"))
    rows = suggest.labelled_words(garments)
    labels = {r.clothing_id: r for r in rows.collect()}
    known = [r for r in labels.values() if r.label]
    assert 0.15 <= sum(r.held_out for r in known) / len(known) <= 0.25
    assert not any(r.held_out for r in labels.values() if not r.label)
    found = suggest.suggest_categories(rows, suggest.learn_categories(rows)).collect()
    assert {r.clothing_id for r in found} == {r.clothing_id for r in labels.values() if r.held_out or not r.label}
    assert {r.suggested for r in found} <= {r.label for r in known if not r.held_out} and all(0 <= r.confidence <= 1 for r in found)
    held = [r for r in found if r.held_out]
    assert sum(r.suggested == labels[r.clothing_id].label for r in held) > 0.7 * len(held)
    none = suggest.labelled_words(garments.withColumn("low_level", F.lit("Other ")))
    assert suggest.suggest_categories(none, suggest.learn_categories(none)).where("suggested is null and not held_out").count() == garments.count()


def test_page_alternatives_by_hand(spark, data_dir):
    """Ranking of every page's alternatives over the whole catalog in plain Python."""
    base = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, base)
    garments = t.garments.collect()
    records = recommend_jobs.site_catalog(spark, base)
    products = scoring_jobs.scored_page_products(t, records).collect()
    wanted = {}
    for p in products:
        fits = [g for g in garments if p.score is not None and p.category != "other" and (g.low_level or "").strip().lower() == p.category.strip().lower()]
        fits = [g for g in fits if g.overall_score is not None and g.overall_score >= p.score and g.product_url != p.url]
        for rank, g in enumerate(sorted(fits, key=lambda g: (-g.overall_score, g.clothing_id))[:3], 1):
            wanted[p.page_id, rank] = (g.clothing_id, p.score, g.overall_score)
    got = recommend_jobs.page_alternatives(spark, base).collect()
    assert {(r.page_id, r["rank"]): (r.candidate_id, r.page_score, r.candidate_score) for r in got} == wanted != {}
    # A page's score is the same alone and among others.
    one = next(p for p in products if p.score is not None)
    assert scoring_jobs.scored_page_products(t, records.where(F.col("page_id") == one.page_id)).collect() == [one]


def test_material_facts(spark, data_dir):
    """Every material and every name of the facts sheet comes once, joined where the names agree."""
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    key = lambda x: " ".join(x.split()).lower()
    facts = {key(r.material_name): r for r in t.material_facts.orderBy("fact_id").collect()}
    materials = {r.material_id: key(r.display_name) for r in t.material_impacts.collect()}
    rows = scoring_jobs.material_facts_join(spark, t.base).collect()
    sides = {(r.material_id, r.material_name and key(r.material_name)): (r.side, r.comments) for r in rows}
    wanted = {(i, name if name in facts else None): ("both", facts[name].comments) if name in facts else ("scores_only", None) for i, name in materials.items()}
    wanted |= {(None, name): ("facts_only", r.comments) for name, r in facts.items() if name not in materials.values()}
    assert sides == wanted and len(rows) == len(wanted) and len({side for side, _ in sides.values()}) == 3
