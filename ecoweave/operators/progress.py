"""How brands' scores develop, and what keeps products from being scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.operators.scoring import REGENERATIVE


def brand_progress(garments: DataFrame, updates: DataFrame) -> DataFrame:
    """Mean score of each brand's products month by month, and its change without newcomers and leavers.

    A product keeps the latest score computed before a month ends until a later one replaces it; a null
    score ends it.  ``change`` compares only products with a score in this month and in the last.
    """
    number = (F.year("computed_at") * 12 + F.month("computed_at") - 1).alias("month")
    last = updates.agg(F.max(F.struct(number))["month"]).first()[0]
    rows = updates.join(garments.select("clothing_id", "brand_name"), "clothing_id")
    latest = F.max(F.struct("computed_at", "new_score"))["new_score"]
    rows = rows.groupBy("clothing_id", "brand_name", number).agg(latest.alias("score"))
    own = Window.partitionBy("clothing_id").orderBy("month")
    until = F.coalesce(F.lead("month").over(own) - 1, F.lit(last))
    rows = rows.select("brand_name", "score", F.lag("score").over(own).alias("before"), F.col("month").alias("since"), until.alias("until"))
    rows = rows.select("*", F.explode(F.sequence("since", "until")).alias("month"))
    before = F.when(F.col("month") == F.col("since"), F.col("before")).otherwise(F.col("score"))
    out = rows.groupBy("brand_name", "month").agg(F.count("score").alias("scored"), F.avg("score").alias("mean_score"), F.avg(F.col("score") - before).alias("change"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return out.where("scored > 0").withColumn("month", first_day)


def scoring_gaps(garments: DataFrame, parts: DataFrame, materials: DataFrame, part_weights: DataFrame, brands: DataFrame) -> DataFrame:
    """What is missing for products to be scored: ``kind``, ``name``, ``part``, ``products`` and ``unlocks``.

    ``materials`` is the material score table, ``brands`` the brand ratings found.  ``products`` counts those
    that have a gap, ``unlocks`` those that have no other and so could be scored without it.
    """
    own = garments.select("clothing_id", "low_level", "brand_name")
    rows = parts.join(own, "clothing_id")
    gap = lambda df, kind, name=None, part=None: df.select(
        "clothing_id", F.lit(kind).alias("kind"), (F.col(name) if name else F.lit(None).cast("string")).alias("name"), (F.col(part) if part else F.lit(None).cast("string")).alias("part")
    )
    usable = materials.where(F.col("matched") & F.col("is_regenerative").isin([label for label, _ in REGENERATIVE]))
    whole = parts.groupBy("clothing_id").agg(F.count_if(F.col("percentage").isNull()).alias("unknown")).where("unknown = 0")
    gaps = (
        gap(rows.join(usable, "material_id", "left_anti"), "material", "material_id")
        .unionByName(gap(rows.join(part_weights, ["low_level", "part"], "left_anti"), "part", "low_level", "part"))
        .unionByName(gap(own.join(brands.where("brand_score is not null"), "brand_name", "left_anti"), "brand", "brand_name"))
        .unionByName(gap(own.join(whole, "clothing_id", "left_anti"), "composition"))
        .distinct()
    )
    gaps = gaps.withColumn("gaps", F.count("*").over(Window.partitionBy("clothing_id")))
    return gaps.groupBy("kind", "name", "part").agg(F.count("*").alias("products"), F.count_if(F.col("gaps") == 1).alias("unlocks"))
