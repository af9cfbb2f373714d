"""Product scoring: material impact, circularity, brand rating, overall and footprint scores.

Dimensions (material scores, brand ratings, category weights) are broadcast behind a size
check; the blend table is aggregated once per product with map-side partial aggregation.
A product's scores depend only on its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions.dimensions import checked_broadcast
from ecoweave.functions.text import RUN, lower_trim, round_half_up, short_runs

SCORE_COLS = ("score_globwarm", "score_eutrophication", "score_water", "score_resourcedepletion")

# Overall score weights: material impact, brand conduct, circularity.
OVERALL_WEIGHTS = (0.25, 0.5, 0.25)

# Regenerative labels and their factors.
REGENERATIVE = (("Non-Regenerative", 1.0), ("Semi-Regenerative", 3.0), ("Regenerative", 5.0))


def _impact_aggs() -> list:
    """Per-product aggregates of material impact over blend rows joined to material scores."""
    ok = F.col("_known").isNotNull()
    for c in SCORE_COLS:
        ok = ok & F.col(c).isNotNull()
    w = F.col("weight")
    return [
        F.bool_and(ok).alias("_ok"),
        *[F.sum(w * F.col(c)).alias(c) for c in SCORE_COLS],
        F.sum(w * F.col("co2e_kg")).alias("co2e_kg"),
        F.sum(w * F.col("water_volume_m3")).alias("water_m3"),
    ]


def _impact_columns(valid: Column | None = None) -> list:
    ok = F.col("_ok") if valid is None else F.col("_ok") & valid
    keep = lambda c: F.when(ok, c)
    higg = (F.col("score_globwarm") + F.col("score_eutrophication") + F.col("score_water") + F.col("score_resourcedepletion")) / 4
    return [
        keep(F.col("score_globwarm")).alias("globwarm"),
        keep(F.col("score_eutrophication")).alias("eutrophication"),
        keep(F.col("score_water")).alias("water"),
        keep(F.col("score_resourcedepletion")).alias("resourcedepletion"),
        keep(higg).alias("higg_score"),
        keep(F.col("co2e_kg")).alias("co2e_kg"),
        keep(F.col("water_m3")).alias("water_m3"),
    ]


def _circularity_aggs() -> list:
    """Per-product aggregates of circularity over blend rows joined to material flags."""
    regen = F.coalesce(*[F.when(F.col("is_regenerative") == lab, F.lit(v)) for lab, v in REGENERATIVE])
    w = F.col("weight")
    return [
        F.bool_and(F.col("_known").isNotNull()).alias("_c_ok"),
        F.count_distinct("is_natural").alias("_n_natural"),
        F.bool_or(F.col("is_recyclable") == "Non-Recyclable").alias("_nonrec"),
        F.bool_or(F.col("is_biodegradable") == "Not Biodegradable").alias("_nonbio"),
        F.sum(w * F.when(F.col("is_microplastic_pollutant") == "Microplastic Pollutant", 1.0).otherwise(5.0)).alias("_micro"),
        F.bool_or(regen.isNull()).alias("_bad_regen"),
        F.sum(w * regen).alias("_regen"),
    ]


def _circularity_columns(valid: Column | None = None) -> list:
    ok = F.col("_c_ok") if valid is None else F.col("_c_ok") & valid
    rec = F.when(ok, F.when((F.col("_n_natural") == 1) & ~F.col("_nonrec"), 5.0).otherwise(1.0))
    bio = F.when(ok, F.when(F.col("_nonbio"), 1.0).otherwise(5.0))
    micro = F.when(ok, F.col("_micro"))
    regen = F.when(ok & ~F.col("_bad_regen"), F.col("_regen"))
    return [
        rec.alias("recyclability"),
        bio.alias("biodegradability"),
        micro.alias("microplastic"),
        regen.alias("regenerative"),
        ((rec + bio + micro + regen) / 4).alias("circularity_score"),
    ]


def product_material_impact(blend: DataFrame, scores: DataFrame) -> DataFrame:
    """Weighted material impact per product; an unknown or unscored material voids it."""
    s = checked_broadcast(scores.select("material_id", *SCORE_COLS, "co2e_kg", "water_volume_m3", F.lit(True).alias("_known")), what="material scores")
    j = blend.select("clothing_id", "material_id", "weight").join(s, "material_id", "left")
    return j.groupBy("clothing_id").agg(*_impact_aggs()).select("clothing_id", *_impact_columns())


def product_circularity(blend: DataFrame, materials: DataFrame) -> DataFrame:
    """Mean of recyclability, biodegradability, microplastic and regenerative scores."""
    m = checked_broadcast(
        materials.select("material_id", "is_natural", "is_recyclable", "is_biodegradable", "is_microplastic_pollutant", "is_regenerative", F.lit(True).alias("_known")),
        what="material_impacts",
    )
    j = blend.select("clothing_id", "material_id", "weight").join(m, "material_id", "left")
    return j.groupBy("clothing_id").agg(*_circularity_aggs()).select("clothing_id", *_circularity_columns())


def product_scores(blend_status: DataFrame, material_table: DataFrame) -> DataFrame:
    """Material impact and circularity of every product with composition, in one aggregation.

    ``blend_status`` holds blend rows with a ``voided`` flag (see ``part_blend_status``);
    ``material_table`` is the material dimension with scores and circularity flags.  Returns
    the impact and circularity columns plus ``has_blend``; a voided product gets NULL scores.
    """
    m = checked_broadcast(
        material_table.select(
            "material_id", *SCORE_COLS, "co2e_kg", "water_volume_m3", "is_natural", "is_recyclable", "is_biodegradable",
            "is_microplastic_pollutant", "is_regenerative", F.lit(True).alias("_known"),
        ),
        what="material dimension",
    )
    j = blend_status.select("clothing_id", "material_id", "weight", "voided").join(m, "material_id", "left")
    agg = j.groupBy("clothing_id").agg(F.bool_or(~F.col("voided")).alias("has_blend"), *_impact_aggs(), *_circularity_aggs())
    valid = F.col("has_blend")
    return agg.select("clothing_id", "has_blend", *_impact_columns(valid), *_circularity_columns(valid))


def brand_scorecard(garments: DataFrame, scores: DataFrame, blend: DataFrame) -> DataFrame:
    """Per brand: products, how many are scored, mean scores, main materials and place.

    ``main_materials`` are the three with the largest total weight, rounded to two places, ties by
    name.  Brands are placed by mean score, rounded to three places; equal brands share a place.
    """
    brands = garments.filter(F.col("brand_name").isNotNull()).select("clothing_id", "brand_name")
    means = brands.join(scores, "clothing_id", "left").groupBy("brand_name").agg(
        F.count("*").alias("products"),
        F.count("overall_score").alias("scored"),
        F.avg("overall_score").alias("mean_score"),
        F.avg("higg_score").alias("mean_higg"),
        F.avg("circularity_score").alias("mean_circularity"),
    )
    weights = brands.join(blend, "clothing_id").groupBy("brand_name", "material_id").agg(round_half_up(F.sum("weight"), 2).alias("weight"))
    place = F.row_number().over(Window.partitionBy("brand_name").orderBy(F.desc("weight"), "material_id"))
    main = weights.withColumn("n", place).filter("n <= 3").groupBy("brand_name").agg(F.sort_array(F.collect_list(F.struct("n", "material_id"))).alias("main"))
    # Rounded means take few values, so these are ranked, not the brands.
    means = means.withColumn("rounded", round_half_up(F.col("mean_score"), 3))
    levels = means.filter("rounded is not null").groupBy("rounded").agg(F.count("*").alias("brands"))
    better = F.sum("brands").over(Window.orderBy(F.desc("rounded")).rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select("rounded", (F.coalesce(better, F.lit(0)) + 1).cast("int").alias("place"))
    return means.join(levels, "rounded", "left").join(main, "brand_name", "left").select(
        "brand_name",
        "products",
        "scored",
        "mean_score",
        "mean_higg",
        "mean_circularity",
        F.coalesce(F.col("main.material_id"), F.array().cast("array<string>")).alias("main_materials"),
        "place",
    )


def _rating_digit(c):
    first = F.substring(c, 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("double"))


def brand_rating_lookup(garments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Planet and People ratings per catalog brand.

    A brand's rows are those whose brand name contains it (ignoring case, literal text) and
    they count only when there are exactly three; with no such row, rows whose description
    contains the brand are used instead.  The rating is the leading digit of the first row
    (by sheet order) of each domain.  A text can only contain a brand if it holds the brand's
    first characters, so sheet rows meet brands on those before the exact test.
    """
    brands = garments.select("brand_name").filter(F.col("brand_name").isNotNull()).distinct()
    r = ratings.select(
        "row_order",
        F.lower("frontend_brandname").alias("_fb"),
        F.lower("description").alias("_d"),
        "domain",
        "rating",
    )
    r = r.withColumn("_run", F.explode(F.array_union(short_runs(F.col("_fb")), short_runs(F.col("_d")))))
    lb = F.lower(F.col("brand_name"))
    by_name = F.instr(F.col("_fb"), lb) > 0
    by_desc = F.instr(F.col("_d"), lb) > 0
    j = brands.join(r, (F.col("_run") == F.left(lb, F.lit(RUN))) & (by_name | by_desc), "left").withColumn("_name", F.coalesce(by_name, F.lit(False))).withColumn(
        "_desc", F.coalesce(by_desc, F.lit(False))
    )

    def first_rating(flag, domain):
        cond = F.col(flag) & (F.col("domain") == domain)
        return F.min_by(F.when(cond, F.col("rating")), F.when(cond, F.col("row_order")))

    agg = j.groupBy("brand_name").agg(
        F.count_if(F.col("_name")).alias("_n_name"),
        first_rating("_name", "Planet").alias("_pn"),
        first_rating("_name", "People").alias("_qn"),
        first_rating("_desc", "Planet").alias("_pd"),
        first_rating("_desc", "People").alias("_qd"),
    )
    pick = lambda a, b: F.when(F.col("_n_name") == 3, F.col(a)).when(F.col("_n_name") == 0, F.col(b))
    out = agg.select(
        "brand_name", _rating_digit(pick("_pn", "_pd")).alias("planet"), _rating_digit(pick("_qn", "_qd")).alias("people")
    )
    return out.withColumn("brand_score", (F.col("planet") + F.col("people")) / 2)


def overall_score(higg: Column, brand: Column, circularity: Column) -> Column:
    """``0.25 * higg + 0.5 * brand + 0.25 * circularity`` to three places; NULL if any is."""
    wh, wb, wc = OVERALL_WEIGHTS
    return round_half_up(wh * higg + wb * brand + wc * circularity, 3)


def overall_scores(garments: DataFrame, impact: DataFrame, circularity: DataFrame, brands: DataFrame) -> DataFrame:
    """``0.25 * higg + 0.5 * brand + 0.25 * circularity`` to three places, NULL if any is missing."""
    g = (
        garments.select("clothing_id", "brand_name")
        .join(impact.select("clothing_id", "higg_score"), "clothing_id", "left")
        .join(circularity.select("clothing_id", "circularity_score"), "clothing_id", "left")
        .join(brands.select("brand_name", "brand_score"), "brand_name", "left")
    )
    return g.select(
        "clothing_id",
        "higg_score",
        "brand_score",
        "circularity_score",
        overall_score(F.col("higg_score"), F.col("brand_score"), F.col("circularity_score")).alias("overall_score"),
    )


def item_weights(levels: DataFrame) -> DataFrame:
    return levels.select(lower_trim(F.col("low_level")).alias("_k"), "item_weight_kg").groupBy("_k").agg(F.max("item_weight_kg").alias("kg"))


def garment_footprint(garments: DataFrame, blend: DataFrame, materials: DataFrame, levels: DataFrame) -> DataFrame:
    """CO2 kg and water litres per product: ``sum(factor * item kg * weight)``.

    An unknown material, a missing factor or an unknown item weight adds zero.
    """
    kg = checked_broadcast(item_weights(levels), what="category_levels")
    f = checked_broadcast(materials.select("material_id", "co2_kg_per_kg", "water_l_per_kg"), what="material_impacts")
    g = garments.select("clothing_id", lower_trim(F.col("low_level")).alias("_k")).join(kg, "_k", "left")
    j = blend.select("clothing_id", "material_id", "weight").join(g, "clothing_id").join(f, "material_id", "left")
    kgc = F.coalesce(F.col("kg"), F.lit(0.0))
    return j.groupBy("clothing_id").agg(
        F.sum(F.coalesce(F.col("co2_kg_per_kg") * kgc * F.col("weight"), F.lit(0.0))).alias("co2_kg"),
        F.sum(F.coalesce(F.col("water_l_per_kg") * kgc * F.col("weight"), F.lit(0.0))).alias("water_l"),
    )


def footprint_equivalents(footprint: DataFrame) -> DataFrame:
    """The footprint in everyday units; the first matching range decides the unit."""
    w = F.col("water_l")
    c = F.col("co2_kg")
    water_qty = F.when(w < 90, w / 3.2).when(w < 900, w / 97.33).otherwise(w / 60)
    water_unit = F.when(w < 90, "days of drinking water").when(w < 900, "months of drinking water").otherwise("days of showering")
    co2_qty = F.when(c < 3, c * 128 / (365 / 12)).when(c < 10, c * 128 / 365).when(c < 20, c * 2.5).otherwise(c * 2.5 / 15)
    co2_unit = (
        F.when(c < 3, "months of phone charging").when(c < 10, "years of phone charging").when(c < 20, "miles driven").otherwise("commutes")
    )
    return footprint.select(
        "clothing_id",
        round_half_up(water_qty, 0).cast("bigint").alias("water_qty"),
        water_unit.alias("water_unit"),
        round_half_up(co2_qty, 0).cast("bigint").alias("co2_qty"),
        co2_unit.alias("co2_unit"),
    )


def simple_scores(impact: DataFrame, garments: DataFrame, brands: DataFrame) -> DataFrame:
    """Water from weighted water and eutrophication, CO2 from weighted warming, with Planet."""
    i = impact.filter(F.col("higg_score").isNotNull()).join(garments.select("clothing_id", "brand_name"), "clothing_id", "left")
    j = i.join(brands.select("brand_name", "planet"), "brand_name", "left")
    ws = round_half_up((F.col("water") + F.col("eutrophication")) / 2, 1)
    cs = round_half_up(F.col("globwarm"), 1)
    j = j.select("clothing_id", ws.alias("water_score"), cs.alias("co2_score"), "planet")
    overall = F.when(
        F.col("planet").isNotNull(), (F.col("water_score") + F.col("co2_score") + F.col("planet")) / 3
    ).otherwise((F.col("water_score") + F.col("co2_score")) / 2)
    return j.withColumn("overall", round_half_up(overall, 1))


def _after_all(words: Column, wanted: Column) -> Column:
    """What is left of ``words`` after ``wanted`` words were found in it one after the other; NULL if one is not."""

    def step(rest, word):
        at = F.array_position(rest, word)
        return F.when(at > 0, F.slice(rest, at.cast("int") + 1, F.size(rest)))

    return F.aggregate(wanted, words, step)


def dimension_search_matches(parts: DataFrame, materials: DataFrame) -> DataFrame:
    """Match free-text material requests to material ids by containment or word order.

    A material matches a request when either contains the other, or when the material's two
    or three words all occur in the request in forward or reverse order (gaps allowed).
    Candidates meet on the first characters of the contained text or on the material's first
    word, and then take the exact test.
    """
    req = parts.select(lower_trim(F.col("material_id")).alias("request")).filter(F.col("request").isNotNull()).distinct()
    m = materials.select("material_id", F.lower("material_id").alias("_m"))
    words = lambda c: F.split(c, r"\s+")
    start = lambda c: F.left(c, F.lit(RUN))

    within = req.withColumn("_run", F.explode(short_runs(F.col("request")))).join(m.withColumn("_run", start(F.col("_m"))), "_run")
    around = req.withColumn("_run", start(F.col("request"))).join(m.withColumn("_run", F.explode(short_runs(F.col("_m")))), "_run")
    named = m.withColumn("_w", words(F.col("_m"))).filter(F.size("_w").isin(2, 3)).withColumn("_word", F.col("_w")[0])
    spread = req.withColumn("_word", F.explode(F.array_distinct(words(F.col("request"))))).join(named, "_word")
    in_order = lambda w: _after_all(words(F.col("request")), w).isNotNull()
    pairs = (
        within.filter(F.instr("request", F.col("_m")) > 0)
        .select("request", "material_id")
        .union(around.filter(F.instr("_m", F.col("request")) > 0).select("request", "material_id"))
        .union(spread.filter(in_order(F.col("_w")) | in_order(F.reverse("_w"))).select("request", "material_id"))
        .distinct()
    )
    n = F.count("material_id").over(Window.partitionBy("request"))
    return req.join(pairs, "request", "left").select(
        "request",
        "material_id",
        n.alias("n_matches"),
        F.when(n == 0, "none").when(n == 1, "one").otherwise("many").alias("outcome"),
    )
