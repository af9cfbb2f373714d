"""Material impact scaling: rank scores, outlier trimming, min-max scores, histograms.

The material dimension is small (one row per material), but every step is written as
window functions and grouped statistics keyed by (material type, impact), and results are
joined back by ``material_id`` -- never attached by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions.html import squash
from ecoweave.functions.text import round_half_up

# The five impact columns of the material table, in their usual order.
IMPACTS = ("globalwarming", "eutrophication", "waterscarcity", "abioticresourcedepletion", "chemistry")

# Impacts that are min-max scaled, with the slope k of ``(1 - s) * k + 1`` and output name.
SCALED = (
    ("globalwarming", 3.5, "score_globwarm"),
    ("eutrophication", 3.5, "score_eutrophication"),
    ("waterscarcity", 3.0, "score_water"),
    ("abioticresourcedepletion", 4.0, "score_resourcedepletion"),
)

# Circularity flag columns copied into the material dimension.
FLAGS = ("is_natural", "is_recyclable", "is_biodegradable", "is_microplastic_pollutant", "is_regenerative")


def long_impacts(materials: DataFrame, impacts=IMPACTS) -> DataFrame:
    """(material_id, material_type, impact, value) for every non-null impact value."""
    stack = ", ".join(f"'{c}', {c}" for c in impacts)
    return materials.selectExpr(
        "material_id", "material_type", f"stack({len(impacts)}, {stack}) as (impact, value)"
    ).filter(F.col("value").isNotNull())


def material_rank_scores(materials: DataFrame) -> DataFrame:
    """Rank-based 1-5 scores per material type and impact, with their mean as overall.

    ``p`` is the average rank (ties share the mean rank) over the count of the group, and the
    score is ``(1 - p) * 4 + 1``; every output is rounded to one place, half up.
    """
    g = Window.partitionBy("material_type", "impact")
    ranked = long_impacts(materials).select(
        "material_id",
        "impact",
        (
            (
                F.rank().over(g.orderBy("value"))
                + (F.count(F.lit(1)).over(Window.partitionBy("material_type", "impact", "value")) - 1) / 2.0
            )
            / F.count(F.lit(1)).over(g)
        ).alias("p"),
    )
    scored = ranked.select("material_id", "impact", ((1 - F.col("p")) * 4 + 1).alias("score"))
    wide = scored.groupBy("material_id").pivot("impact", list(IMPACTS)).agg(F.first("score"))
    ids = materials.select("material_id")
    out = ids.join(wide, "material_id", "left")
    overall = reduce(lambda a, b: a + b, [F.col(c) for c in IMPACTS]) / len(IMPACTS)
    return out.select(
        "material_id",
        *[round_half_up(F.col(c), 1).alias(f"score_{c}") for c in IMPACTS],
        round_half_up(overall, 1).alias("score_overall"),
    )


def material_outlier_trim(materials: DataFrame, passes: int = 3, z: float = 2.0) -> DataFrame:
    """Three passes per type and impact, each removing values more than ``z`` population
    standard deviations from the mean of the survivors of the previous pass."""
    g = Window.partitionBy("material_type", "impact")
    df = long_impacts(materials, [c for c, _, _ in SCALED]).withColumn("alive", F.lit(True)).withColumn(
        "pass_removed", F.lit(None).cast("int")
    )
    for k in range(1, passes + 1):
        live = F.when(F.col("alive"), F.col("value"))
        mean = F.avg(live).over(g)
        sd = F.stddev_pop(live).over(g)
        out_now = F.col("alive") & (sd > 0) & (F.abs(F.col("value") - mean) / sd > z)
        df = df.withColumn("_out", out_now).select(
            "material_id",
            "material_type",
            "impact",
            "value",
            (F.col("alive") & ~F.col("_out")).alias("alive"),
            F.when(F.col("_out"), F.lit(k)).otherwise(F.col("pass_removed")).alias("pass_removed"),
        )
    return df.select("material_id", "impact", F.col("alive").alias("survivor"), "pass_removed", "material_type", "value")


def material_scaled_scores(materials: DataFrame) -> DataFrame:
    """Each impact scaled to 1-5 by min-max against the non-outlier values of its type.

    ``s = (x - lo) / (hi - lo)``; 1 above the range, 5 below it, else ``(1 - s) * k + 1``.
    A type whose survivors span no range gets NULL.
    """
    trimmed = material_outlier_trim(materials)
    g = Window.partitionBy("material_type", "impact")
    lo = F.min(F.when(F.col("survivor"), F.col("value"))).over(g)
    hi = F.max(F.when(F.col("survivor"), F.col("value"))).over(g)
    s = F.try_divide(F.col("value") - lo, hi - lo)
    k = F.coalesce(*[F.when(F.col("impact") == c, F.lit(kk)) for c, kk, _ in SCALED])
    score = F.when(hi == lo, F.lit(None)).when(s > 1, 1.0).when(s < 0, 5.0).otherwise((1 - s) * k + 1)
    long = trimmed.select("material_id", "impact", score.alias("score"))
    wide = long.groupBy("material_id").pivot("impact", [c for c, _, _ in SCALED]).agg(F.first("score"))
    return materials.select("material_id").join(wide, "material_id", "left").select(
        "material_id", *[F.col(c).cast("double").alias(name) for c, _, name in SCALED]
    )


def material_score_table(materials: DataFrame) -> DataFrame:
    """The material dimension the scorer reads: scaled scores, footprints and circularity flags.

    Rows are never dropped; ``matched`` is false when any of the four scores is missing.
    """
    scores = material_scaled_scores(materials)
    names = [name for _, _, name in SCALED]
    return materials.select("material_id", "material_type", "co2e_kg", "water_volume_m3", *FLAGS).join(
        scores, "material_id", "left"
    ).select(
        "material_id",
        "material_type",
        *names,
        "co2e_kg",
        "water_volume_m3",
        *FLAGS,
        reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]).alias("matched"),
    )


def material_facts_join(materials: DataFrame, facts: DataFrame) -> DataFrame:
    """Full outer join of material scores to a hand-kept facts sheet by the material's display name.

    Names are compared ignoring case and extra spaces.  Where the sheet has a name twice, its last line
    counts.  ``side`` tells whether a row stands in both tables, in ``scores_only`` or in ``facts_only``.
    """
    name = lambda c: F.lower(squash(F.col(c))).alias("name")
    scores = material_scaled_scores(materials).join(materials.select("material_id", name("display_name")), "material_id")
    columns = [x for x in facts.columns if x != "fact_id"]
    last = facts.groupBy(name("material_name")).agg(F.max_by(F.struct(*columns), "fact_id").alias("fact")).select("name", "fact.*")
    joined = scores.join(last, "name", "full")
    side = F.when(F.col("material_name").isNull(), "scores_only").when(F.col("material_id").isNull(), "facts_only").otherwise("both")
    return joined.withColumn("side", side).drop("name")


def score_histograms(materials: DataFrame, bins: int = 11) -> tuple[DataFrame, DataFrame]:
    """(histogram, box statistics) of every scaled score column.

    ``bins`` equal-width bins between each score's minimum and maximum, the maximum falling in
    the last bin; empty bins are listed with a zero count.
    """
    scores = material_scaled_scores(materials)
    names = [name for _, _, name in SCALED]
    stack = ", ".join(f"'{n}', {n}" for n in names)
    long = scores.selectExpr(f"stack({len(names)}, {stack}) as (score, value)").filter(F.col("value").isNotNull())
    stats = long.groupBy("score").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = long.join(stats, "score").select(
        "score",
        F.when(F.col("hi") == F.col("lo"), 1)
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("score", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("score", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    hist = grid.join(counts, ["score", "bin"], "left").select(
        "score",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
    box = long.groupBy("score").agg(
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q1"),
        F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.75).alias("q3"),
        F.max("value").alias("max"),
    )
    return hist, box
