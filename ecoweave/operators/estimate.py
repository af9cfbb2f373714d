"""Estimated scores of products that cannot be scored, learned from those that can.

Products without a composition or with unknown materials still have a brand, a category, a price and a
text.  A ridge regression reads these as hashed features.  It is an ordinary Spark ML pipeline model,
so it is fitted on the executors, stored as it is and applied to later catalogs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.functions.text import lower_trim
from ecoweave.operators.suggest import kept_out, marked_words

#: Columns whose whole value is one feature.
TRAITS = ("brand_name", "retailer", "low_level", "gender", "secondhand", "currency")
#: Hashed features and the limits of the fit.
FEATURES, ITERATIONS, PENALTY = 1 << 15, 50, 0.003


def product_traits(garments: DataFrame, scores: DataFrame) -> DataFrame:
    """``clothing_id``, ``score`` (null if there is none), ``traits`` and ``held_out`` of every product.

    Traits are the product's brand, retailer, category and the like, its price by powers of two, and the
    words of its title and description.  A fifth of the scored products is held out.
    """
    whole = [F.concat(F.lit(f"{name} "), lower_trim(F.col(name).cast("string"))) for name in TRAITS]
    price = F.concat(F.lit("price "), F.floor(F.log2(F.col("price").cast("double") + 1)).cast("string"))
    words = [marked_words(F.col("display_name"), "title "), marked_words(F.col("description"), "text ")]
    rows = garments.select(
        "clothing_id", F.concat(F.array_compact(F.array(*whole, price)), *words).alias("traits"), F.xxhash64("clothing_id").alias("place")
    )
    rows = rows.join(scores.select("clothing_id", F.col("overall_score").alias("score")), "clothing_id", "left")
    return rows.withColumn("held_out", kept_out(rows, F.col("score").isNotNull())).drop("place")


def learn_scores(rows: DataFrame) -> PipelineModel | None:
    """Fit the regression on scored rows of ``product_traits`` that are not held out; none gives no model."""
    known = rows.where("score is not null and not held_out").select("score", "traits")
    if known.isEmpty():
        return None
    stages = [
        HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True),
        LinearRegression(labelCol="score", predictionCol="estimate", solver="l-bfgs", maxIter=ITERATIONS, regParam=PENALTY, standardization=False),
    ]
    return Pipeline(stages=stages).fit(known)


def estimate_scores(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``clothing_id``, ``score``, ``estimate`` and ``held_out`` for products that have no score or are held out.

    Estimates stay between the lowest and the highest score learned from; without a model they are null.
    """
    wanted = rows.where("score is null or held_out")
    if model is None:
        return wanted.select("clothing_id", "score", F.lit(None).cast("double").alias("estimate"), "held_out")
    seen = rows.where("score is not null and not held_out").agg(F.min("score").alias("low"), F.max("score").alias("high")).first()
    estimate = F.least(F.greatest("estimate", F.lit(seen["low"])), F.lit(seen["high"]))
    return model.transform(wanted).select("clothing_id", "score", estimate.alias("estimate"), "held_out")


def estimate_error(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """One row: held-out products, the mean absolute error of their estimates, and that of always
    estimating the mean score."""
    mean = F.lit(rows.where("score is not null and not held_out").agg(F.avg("score").alias("mean")).first()["mean"])
    return estimates.where("held_out").agg(
        F.count("*").alias("products"), F.avg(F.abs(F.col("estimate") - F.col("score"))).alias("error"), F.avg(F.abs(mean - F.col("score"))).alias("error_of_mean")
    )
