"""Composition: free text to a product-part-material table, and parts to material weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions import composition as C
from ecoweave.functions.dimensions import checked_broadcast
from ecoweave.functions.rules import all_matches, load_rule_set
from ecoweave.functions.text import let, round_half_up
from ecoweave.operators.classify import distinct_records


def _explode_segments(recs: DataFrame, segs) -> DataFrame:
    return (
        recs.select("record_id", F.posexplode(segs).alias("_i", "_s"))
        .select("record_id", (F.col("_i") + 1).cast("int").alias("seq"), F.col("_s.part").alias("part"), F.col("_s.body").alias("body"))
    )


def joined_part_segments(items: DataFrame) -> DataFrame:
    """Run-together composition text split into (record_id, seq, part, body)."""
    recs = distinct_records(items, "material_text").filter(
        F.col("material_text").isNotNull() & (F.instr("material_text", "\n") == 0)
    )
    return _explode_segments(recs, C.joined_segments(F.col("material_text")))


def headed_part_segments(items: DataFrame) -> DataFrame:
    """Composition text with upper-case heading lines split into (record_id, seq, part, body)."""
    recs = distinct_records(items, "material_text").filter(F.instr("material_text", "\n") > 0)
    return _explode_segments(recs, C.headed_segments(F.col("material_text")))


def drop_ancillary_parts(items: DataFrame) -> DataFrame:
    """Segments of both dialects, without the ancillary ones (``Other materials`` ...)."""
    recs = distinct_records(items, "material_text").filter(F.col("material_text").isNotNull())
    segs = C.drop_ancillary(C.numbered(C.segments(F.col("material_text"))))
    return recs.select("record_id", F.explode(segs).alias("_s")).select(
        "record_id", F.col("_s.seq").cast("int").alias("seq"), F.col("_s.part").alias("part"), F.col("_s.body").alias("body")
    )


def parsed_compositions(items: DataFrame) -> DataFrame:
    """One row per record with its parsed segments and whether every item parsed."""
    recs = distinct_records(items, "material_text").filter(F.col("material_text").isNotNull())
    parsed = C.composition_items(F.col("material_text"))
    return recs.select("record_id", parsed.alias("segments")).withColumn("ok", C.all_items_ok(F.col("segments")))


def composition_rows_from(parsed: DataFrame) -> DataFrame:
    rows = parsed.filter("ok").select("record_id", F.explode("segments").alias("_s"))
    return rows.select("record_id", F.col("_s.part").alias("part"), F.explode("_s.items").alias("_it")).select(
        "record_id",
        "part",
        F.col("_it.position").cast("int").alias("position"),
        F.col("_it.raw_material").alias("raw_material"),
        F.col("_it.percentage").alias("percentage"),
    )


def composition_rejects_from(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("ok")).select(
        "record_id",
        F.when(F.size("segments") == 0, F.lit("no composition segments"))
        .otherwise(F.lit("item without a single percentage or name"))
        .alias("reason"),
    )


def composition_rows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): one row per material item; a record with any bad item is rejected whole."""
    parsed = parsed_compositions(items)
    return composition_rows_from(parsed), composition_rejects_from(parsed)


def percent_scan_materials(items: DataFrame) -> DataFrame:
    """``NN% material`` tokens of free text while the running total stays at most 100."""
    recs = distinct_records(items, "material_text")
    scan = C.scan_percent_tokens(F.col("material_text"))
    return recs.select("record_id", F.explode(scan["materials"]).alias("_m")).select(
        "record_id", F.col("_m.position").cast("int").alias("position"), F.col("_m.material").alias("material"), F.col("_m.pct").alias("pct")
    )


# Resolution when several material rules match: the more specific or unambiguous label wins.
PREFERRED_WHEN_SEVERAL = (("organic cotton", "cotton"), ("leather", None))


def inferred_missing_materials(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Infer a 100% material when all percentages that the scan meets total under 100, or it keeps none.

    The material rules are matched against description, name and material text; one hit is
    taken as is; of several, only organic cotton (alongside cotton) or leather is taken.
    """
    rs = load_rule_set(rules, "material")
    recs = distinct_records(items, "material_text", "description", "display_name")
    scan = C.scan_percent_tokens(F.col("material_text"))
    need = let(scan, lambda s: (F.size(s["materials"]) == 0) | (s["met"] < 100))
    text = F.lower(
        F.concat_ws(
            " ", F.coalesce("description", F.lit("")), F.coalesce("display_name", F.lit("")), F.coalesce("material_text", F.lit(""))
        )
    )

    def choose(hits):
        has = lambda x: F.array_contains(hits, x)
        return (
            F.when(F.size(hits) == 1, F.element_at(hits, 1))
            .when(has("organic cotton") & has("cotton"), F.lit("organic cotton"))
            .when(has("leather"), F.lit("leather"))
        )

    # As a generated row, the choice isn't worked out again to filter it.
    chosen = F.explode_outer(F.array(let(all_matches(text, rs), choose)))
    rows = recs.filter(need).select("record_id", chosen.alias("material"), F.lit(100.0).alias("pct"))
    return rows.filter(F.col("material").isNotNull())


def mined_descriptions(items: DataFrame, rules: DataFrame) -> DataFrame:
    """``record_id`` and ``found``: the ``N% ... material`` phrases of its description, by material rule.

    For each rule in order, the first ``N%`` followed by up to two words and the rule's
    pattern gives the rule's label that percentage; a later rule for the same label wins.
    """
    rs = load_rule_set(rules, "material")
    recs = distinct_records(items, "description")
    desc = F.lower(F.col("description"))
    found = []
    for r in rs:
        rx = f"({C.NUMBER})%\\s*(?:[^\\s%]+\\s+){{0,2}}?(?:{r.pattern})"
        num = F.regexp_extract(desc, rx, 1)
        found.append(F.when(num != "", F.struct(F.lit(r.label.strip()).alias("material_id"), C.to_number(num).alias("pct"))))
    arr = F.filter(F.array(*found), lambda x: x.isNotNull())
    last_per_label = let(
        arr,
        lambda a: F.filter(
            a, lambda x, i: ~F.exists(F.slice(a, i + 2, F.greatest(F.size(a), F.lit(1))), lambda y: y["material_id"] == x["material_id"])
        ),
    )
    return recs.select("record_id", F.when(F.instr(desc, "%") > 0, last_per_label).otherwise(F.array()).alias("found"))


def mining_results(mined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hits, misses) of ``mined_descriptions``: one row per material, and the records without any."""
    hits = mined.select("record_id", F.explode("found").alias("_f")).select("record_id", "_f.material_id", "_f.pct")
    misses = mined.filter(F.size("found") == 0).select("record_id", F.lit("no material phrase in description").alias("reason"))
    return hits, misses


def mining_coverage(hits: DataFrame, misses: DataFrame) -> DataFrame:
    """One row: the share of records with at least one mined material, null without records."""
    records = hits.select("record_id", F.lit(1.0).alias("hit")).distinct().unionByName(misses.select("record_id", F.lit(0.0).alias("hit")))
    return records.agg(F.avg("hit").alias("coverage"))


def delimited_material_split(items: DataFrame) -> DataFrame:
    """Material lists split at ``/ + , - ; and`` into (position, name, pct)."""
    recs = distinct_records(items, "material_text").filter(
        F.col("material_text").isNotNull() & (F.instr("material_text", "\n") == 0)
    )
    return recs.select("record_id", F.explode(C.delimited_pieces(F.col("material_text"))).alias("_p")).select(
        "record_id", F.col("_p.position").cast("int").alias("position"), F.col("_p.name").alias("name"), F.col("_p.pct").alias("pct")
    )


def part_weight_table(part_weights: DataFrame) -> DataFrame:
    """Part weights as (low_level, part, tier, share) with share a fraction; copies removed."""
    return part_weights.select(
        "low_level",
        "part",
        F.col("component_significance").alias("tier"),
        (F.regexp_extract("component_value_percentage", r"(\d+(?:\.\d+)?)", 1).try_cast("double") / 100).alias("share"),
    ).dropDuplicates(["low_level", "part"])


def part_blend_status(garments: DataFrame, parts: DataFrame, part_weights: DataFrame) -> DataFrame:
    """(clothing_id, material_id, weight, voided) for every catalog product with composition rows.

    Over the product's distinct parts, tier shares add up to M (Main), S (Secondary) and T
    (Tertiary); M and S are capped at 1.  When M + S > 1 both are rescaled to their share of
    M + S less T/2, otherwise T is taken off each.  A row weighs
    ``round(pct * tier share / sum of pct in its tier, 2)`` and weights add per material.
    A part without a weight or a missing percentage voids the product: its rows stay, with
    ``voided`` set and NULL weights, so callers can tell "no composition" from "not blendable".
    All per-product work happens in windows over one shuffle by ``clothing_id``.
    """
    pw = checked_broadcast(part_weight_table(part_weights), what="part_weights")
    rows = (
        parts.select("clothing_id", "part", "material_id", "percentage")
        .join(garments.select("clothing_id", "low_level"), "clothing_id")
        .join(pw, ["low_level", "part"], "left")
    )
    w = Window.partitionBy("clothing_id")
    w_part = Window.partitionBy("clothing_id", "part").orderBy("material_id", "percentage")
    w_tier = Window.partitionBy("clothing_id", "tier")
    first = F.row_number().over(w_part) == 1
    tier_sum = lambda t: F.coalesce(F.sum(F.when(F.col("_first") & (F.col("tier") == t), F.col("share"))).over(w), F.lit(0.0))
    r = (
        rows.withColumn("_first", first)
        .withColumn("_void", F.max(F.col("share").isNull() | F.col("percentage").isNull()).over(w))
        .withColumn("M", F.least(tier_sum("Main"), F.lit(1.0)))
        .withColumn("S", F.least(tier_sum("Secondary"), F.lit(1.0)))
        .withColumn("T", tier_sum("Tertiary"))
        .withColumn("_pct_in_tier", F.sum("percentage").over(w_tier))
    )
    over = (F.col("M") + F.col("S")) > 1
    m2 = F.when(over, F.col("M") / (F.col("M") + F.col("S")) - F.col("T") / 2).otherwise(F.col("M") - F.col("T"))
    s2 = F.when(over, F.col("S") / (F.col("M") + F.col("S")) - F.col("T") / 2).otherwise(F.col("S") - F.col("T"))
    tier_share = F.when(F.col("tier") == "Main", m2).when(F.col("tier") == "Secondary", s2).when(F.col("tier") == "Tertiary", F.col("T"))
    row_weight = round_half_up(F.try_divide(F.col("percentage") * tier_share, F.col("_pct_in_tier")), 2)
    weighted = r.withColumn("_w", F.when(~F.col("_void"), row_weight))
    return weighted.groupBy("clothing_id", "material_id").agg(
        F.sum("_w").alias("weight"), F.max("_void").alias("voided")
    )


def part_blend_weights(garments: DataFrame, parts: DataFrame, part_weights: DataFrame) -> DataFrame:
    """Collapse each product's parts into one weight per material, by part significance tier
    (see ``part_blend_status``).  Weights are not renormalised; ``total`` exposes their sum.
    Voided products are left out."""
    per_material = part_blend_status(garments, parts, part_weights).filter(~F.col("voided")).drop("voided")
    return per_material.withColumn("total", F.sum("weight").over(Window.partitionBy("clothing_id")))
