"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Stages are written as Parquet in between, so a
failed run resumes from tables that every executor can read.

All stages take a null text as an empty one, and keep columns that they don't know. Both filters of
quality judge each row on its own, so rows that are repeated go or stay together; texts that score
exactly the threshold stay. Of equal or nearly equal texts, empty ones included, the one with the
smallest id stays. An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm import near_duplicates, packing, quality_classifier, quality_rules, secrets
from sitescore.llm.queries import labels, tokenizer_file
from sitescore.llm.text import documents, filter_texts
from sitescore.session import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.train(docs, labels(spark, sf_dir))
    return filter_texts(docs, quality_classifier.accepted, model=model)


def keep_regular_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    ratios = quality_rules.log_ratios(docs, labels(spark, sf_dir).where("quality = 1"))
    return filter_texts(docs, quality_rules.accepted, ratios=ratios)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal and nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, and count characters anew where they are given; every document stays."""
    ratios = secrets.train(secrets.labelled_strings(docs))
    clean = secrets.without_secrets(docs, ratios)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_regular_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
