"""Cleaning of a document corpus for training, from raw documents to packed sequences.

Each stage takes a session, the documents its predecessor kept, and the folder of all tables.  Every stage
but the last returns documents with their columns unchanged in name and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loomspark.llm.language_id import UNKNOWN, fit_language_model, language_predictor
from loomspark.llm.personal_data import find_personal_data, fit_span_model, redact
from loomspark.llm.repeated_passages import remove_repeated_passages
from loomspark.llm.sequence_packing import pack_documents
from loomspark.llm.text_dedup import near_duplicates
from loomspark.session import fresh_path
from loomspark.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language, that is without text or letters."""
    predict = language_predictor(fit_language_model(docs))
    return docs.where(predict("text")["lang_pred"] != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles.

    Of several rows with one id, all stay if any of them does.
    """
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds."""
    cleaned = remove_repeated_passages(docs, keep_layout=True)
    return cleaned.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("text").cast("long")) \
        .select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    spans = "spans"
    while spans in docs.columns:
        spans = f"_{spans}"
    found = find_personal_data(docs, fit_span_model(docs), spans_col=spans)
    return found.withColumn("text", redact(F.col("text"), F.col(spans))) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048: one row per piece with its ids and place."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
