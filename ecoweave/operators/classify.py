"""Classification and lookup: categories, parts, materials, shape codes, policy checks.

All classifiers share one core: an unanchored regular-expression search on lower-cased text
where the first rule in order wins (see ``functions.rules``).  They are map-only column
expressions, so a catalog of any size is classified without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions.dimensions import checked_broadcast
from ecoweave.functions.rules import first_match, load_rule_set
from ecoweave.functions.text import RUN, lower_trim, padded_lower, short_runs


def distinct_records(items: DataFrame, *cols: str) -> DataFrame:
    """One row per ``record_id``: replayed copies of a record are identical, keep one.

    Only the listed columns are carried through the shuffle.
    """
    return items.select("record_id", *cols).dropDuplicates(["record_id"])


def category_column(text, rules: DataFrame, default="other"):
    return first_match(F.lower(text), load_rule_set(rules, "category"), default=default)


def category_by_name(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Fine category from the title: the first matching category rule, default ``other``."""
    recs = distinct_records(items, "display_name")
    return recs.select("record_id", category_column(F.col("display_name"), rules).alias("category"))


def category_with_description_fallback(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Category from the title; failing that from the description; default ``Other``."""
    rs = load_rule_set(rules, "category")
    recs = distinct_records(items, "display_name", "description")
    by_name = first_match(F.lower(F.col("display_name")), rs)
    by_desc = first_match(F.lower(F.col("description")), rs)
    return recs.select("record_id", F.coalesce(by_name, by_desc, F.lit("Other")).alias("category"))


def canonical_parts(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct raw part name mapped to a canonical part (whole-word rules), default ``other``."""
    rs = load_rule_set(rules, "part")
    raw = parts.select(F.col("part").alias("raw_part")).filter(F.col("raw_part").isNotNull()).distinct()
    return raw.select("raw_part", first_match(padded_lower(F.col("raw_part")), rs, default="other").alias("canonical"))


def canonical_materials(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct raw material name mapped to a material id, default ``other``."""
    rs = load_rule_set(rules, "material")
    raw = parts.select(F.col("material_id").alias("raw_name")).filter(F.col("raw_name").isNotNull()).distinct()
    return raw.select("raw_name", first_match(padded_lower(F.col("raw_name")), rs, default="other").alias("material_id"))


def shape_codes(garments: DataFrame, rules: DataFrame) -> DataFrame:
    """Two independent keyword cascades over titles: coarse code 1-11 and fine code 1-17, else 0."""
    coarse = load_rule_set(rules, "shape_coarse")
    fine = load_rule_set(rules, "shape_fine")
    name = F.lower(F.col("display_name"))
    return garments.select(
        "clothing_id",
        first_match(name, coarse, value=lambda r: r.priority, default=0).cast("int").alias("coarse_code"),
        first_match(name, fine, value=lambda r: r.priority, default=0).cast("int").alias("fine_code"),
    )


def category_rollup(garments: DataFrame, levels: DataFrame) -> DataFrame:
    """High-level category of each garment; an unmapped fine category keeps itself."""
    lv = checked_broadcast(
        levels.select(lower_trim(F.col("low_level")).alias("_k"), F.col("high_level").alias("_high"))
        .groupBy("_k")
        .agg(F.min("_high").alias("_high")),
        what="category_levels",
    )
    g = garments.select("clothing_id", "low_level", lower_trim(F.col("low_level")).alias("_k"))
    return g.join(lv, "_k", "left").select(
        "clothing_id", F.when(F.col("low_level").isNull(), None).otherwise(F.coalesce("_high", "low_level")).alias("high_level")
    )


def blocked_materials(names: DataFrame, policy: DataFrame) -> DataFrame:
    """Material names that contain a ``Do Not Add`` name (ignoring case), with the smallest such name.

    ``names`` has one column; distinct names meet the policy on a few characters that a name must hold
    to contain a blocked one, so neither table has a size limit and none is compared with all of the other.
    Returns ``material`` (lower-cased) and ``blocked_name``.
    """
    blocked = policy.filter(F.col("action") == "Do Not Add").select(F.lower("raw_name").alias("blocked_name")).distinct()
    blocked = blocked.withColumn("run", F.left("blocked_name", F.lit(RUN)))
    material = names.select(F.lower(names[names.columns[0]]).alias("material")).distinct()
    found = material.withColumn("run", F.explode(short_runs(F.col("material")))).join(blocked, "run")
    found = found.filter(F.instr("material", F.col("blocked_name")) > 0)
    return found.groupBy("material").agg(F.min("blocked_name").alias("blocked_name"))


def blocked_material_products(parts: DataFrame, policy: DataFrame) -> DataFrame:
    """Products whose composition names any ``Do Not Add`` material, with the smallest such name."""
    found = blocked_materials(parts.select("material_id"), policy)
    rows = parts.select("clothing_id", F.lower("material_id").alias("material")).join(found, "material")
    return rows.groupBy("clothing_id").agg(F.min("blocked_name").alias("blocked_name"))


def material_alias_blend(parts: DataFrame, policy: DataFrame) -> DataFrame:
    """Resolve material names by exact (trimmed, lower-cased) match to ``Match`` policy rows.

    With several matching policy rows the last by ``raw_name`` wins; an unmatched name keeps a
    NULL id.  One row per (product, resolved id) with the largest percentage among its rows.
    """
    match = (
        policy.filter(F.col("action") == "Match")
        .select(lower_trim(F.col("raw_name")).alias("name"), "raw_name", "backend_name")
        .groupBy("name")
        .agg(F.max_by("backend_name", "raw_name").alias("resolved_id"))
    )
    rows = parts.select("clothing_id", lower_trim(F.col("material_id")).alias("name"), "percentage")
    return (
        rows.join(checked_broadcast(match, what="material_policy"), "name", "left")
        .groupBy("clothing_id", "resolved_id")
        .agg(F.max("percentage").alias("pct"))
    )


def last_by_rank(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """The first row per key under ``order`` (used for keep-first de-duplication)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
