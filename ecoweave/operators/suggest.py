"""Category suggestions for products that no rule could place, learned from the labelled catalog.

A linear classifier reads the words of titles and descriptions as hashed features.  It is an ordinary
Spark ML pipeline model, so it is fitted on the executors, stored as it is and applied to later catalogs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoweave.functions.text import lower_trim

#: Labels that say nothing.
NO_LABEL = ("", "other")
#: Hashed features, share of the labelled products kept out of learning, and the fit's limits.
FEATURES, HELD_OUT, ITERATIONS, PENALTY = 1 << 13, 0.2, 30, 0.001


def marked_words(text: Column, prefix: str) -> Column:
    """Lower-cased words of ``text``, each behind ``prefix``."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.transform(found, lambda x: F.concat(F.lit(prefix), x))


def kept_out(rows: DataFrame, known: Column) -> Column:
    """Condition for the rows to keep out of learning: of those that are ``known``, the fifth with the
    lowest ``place``; of fewer than four, none."""
    limit = rows.where(known).agg(F.percentile_approx("place", HELD_OUT, 10_000).alias("limit"), F.count("*").alias("n")).first()
    return F.lit(False) if limit["n"] < 1 / HELD_OUT - 1 else known & (F.col("place") <= limit["limit"])


def labelled_words(garments: DataFrame) -> DataFrame:
    """``clothing_id``, ``label`` (null if unlabelled), ``words`` and ``held_out`` of every product.

    Words of titles and of descriptions are told apart.  The labelled products with the lowest hashes of
    their ids, a fifth of all, are held out.
    """
    label = lower_trim(F.col("low_level"))
    rows = garments.select(
        "clothing_id",
        F.when(~label.isin(*NO_LABEL), label).alias("label"),
        F.concat(marked_words(F.col("display_name"), "title "), marked_words(F.col("description"), "text ")).alias("words"),
        F.xxhash64("clothing_id").alias("place"),
    )
    return rows.withColumn("held_out", kept_out(rows, F.col("label").isNotNull())).drop("place")


def learn_categories(rows: DataFrame) -> PipelineModel | None:
    """Fit the classifier on labelled rows of ``labelled_words`` that are not held out; none gives no model."""
    known = rows.where("label is not null and not held_out").select("label", "words")
    if known.isEmpty():
        return None
    indexer = StringIndexer(inputCol="label", outputCol="index", stringOrderType="alphabetAsc").fit(known)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="index", family="multinomial", maxIter=ITERATIONS, regParam=PENALTY, standardization=False),
        IndexToString(inputCol="prediction", outputCol="suggested", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(known))


def suggest_categories(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``clothing_id``, ``suggested``, ``confidence`` and ``held_out`` for products that are unlabelled or held out.

    Without a model both are null.
    """
    open_rows = rows.where("label is null or held_out").select("clothing_id", "words", "held_out")
    if model is None:
        return open_rows.select("clothing_id", F.lit(None).cast("string").alias("suggested"), F.lit(None).cast("double").alias("confidence"), "held_out")
    sure = F.array_max(vector_to_array("probability"))
    return model.transform(open_rows).select("clothing_id", "suggested", sure.alias("confidence"), "held_out")


def suggestion_accuracy(rows: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row: held-out products, and the share of them whose suggestion is their label."""
    known = suggestions.where("held_out").join(rows.select("clothing_id", "label"), "clothing_id")
    return known.agg(F.count("*").alias("products"), F.avg((F.col("suggested") == F.col("label")).cast("int")).alias("right_share"))
