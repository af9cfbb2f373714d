"""Jobs over a folder of tables, each applying one operator to a whole table.

Models learn from labelled documents outside a held-out fifth, so that the fifth can measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoweave.llm.caps import near_duplicate_vectors
from ecoweave.llm.language import CrossParser, identify_language, learn_languages
from ecoweave.llm.maintext import extract_main_text
from ecoweave.llm.nearest import top_inner_products
from ecoweave.llm.overlap import near_duplicate_groups
from ecoweave.llm.packing import pack_documents
from ecoweave.llm.passages import drop_recurring_passages
from ecoweave.llm.pieces import encode_pieces
from ecoweave.llm.quality import AdditiveModel, feature_table, learn_quality, score_quality
from ecoweave.llm.suffixes import drop_recurring_strings
from ecoweave.llm.urls import judge_urls
from ecoweave.session import stored

#: Texts that score less are of low quality.
QUALITY = 0.3
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> CrossParser:
    return learn_languages(docs.where(~held_out()))


def quality_model(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    return learn_quality(features, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    docs = table(spark, folder, "documents")
    found = identify_language(docs, language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    found = encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def documents_without_recurring_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that recur."""
    return drop_recurring_strings(table(spark, folder, "documents")).drop("kept")


def documents_without_recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that recur."""
    return drop_recurring_passages(table(spark, folder, "documents")).drop("kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    features = stored(feature_table(table(spark, folder, "documents")), "features")
    found = score_quality(features, quality_model(features, table(spark, folder, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word 5-grams have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))
