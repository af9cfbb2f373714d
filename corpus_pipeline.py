"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
It returns documents with the same columns, except for the last, which returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.llm.jobs import QUALITY, language_model, quality_model, table, tokenizer_file
from ecoweave.llm.overlap import near_duplicate_groups
from ecoweave.llm.packing import pack_documents
from ecoweave.llm.passages import drop_recurring_passages
from ecoweave.llm.quality import feature_table, text_features
from ecoweave.llm.tables import keep_rows
from ecoweave.session import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as low quality."""
    labels = table(spark, folder, "labels")
    model = spark.sparkContext.broadcast(quality_model(feature_table(docs), labels))
    return keep_rows(docs, "doc_id", "text", lambda batch: model.value.score(text_features(batch)) >= QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that one of the learned languages explains; those without a letter go."""
    parser = spark.sparkContext.broadcast(language_model(docs))

    def known(batch):
        return parser.value.explained([x or "" for x in batch.column(1).to_pylist()])

    return keep_rows(docs, "doc_id", "text", known)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_recurring_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that recur; all other text stays as it was written."""
    found = drop_recurring_passages(docs, carry=tuple(docs.columns))
    text = F.coalesce("rest", "carried.text")
    changed = {"text": text, "n_chars": F.length(text)}
    return found.select(*(changed.get(x.name, F.col(f"carried.`{x.name}`")).cast(x.dataType).alias(x.name) for x in docs.schema))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("recurring passages", cut_recurring_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents, storing each one's result for the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
