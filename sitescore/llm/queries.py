"""The text operators over a folder of tables, with the parameters used in production.

Every function takes the session and the folder that holds the tables ``documents``, ``pages`` and
``labels``. Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names; every worker must have it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm import (fingerprints, html_text, licences, near_duplicates, packing, phrases,
                           quality_classifier, quality_rules, rank_queue_bpe, secrets, sharding,
                           token_files)
from sitescore.llm.text import documents
from sitescore.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files, and read position and checksum of each back."""
    tokenizer, target = tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "tokens")
    token_files.write_token_files(documents(spark, folder), tokenizer, target)
    return token_files.read_token_files(spark, target, token_files.id_width(tokenizer)).drop("ids")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; those labelled good are the trusted ones."""
    return quality_rules.judge_documents(documents(spark, folder),
                                         labels(spark, folder).where("quality = 1"))


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, its likeness to an edited form and to the next document."""
    return fingerprints.compare_with_next(documents(spark, folder))


def secret_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    texts = documents(spark, folder)
    return secrets.secret_report(texts, secrets.train(secrets.labelled_strings(texts)))


def rank_queue_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's tokens, and checksum of the text decoded from them."""
    tokens = rank_queue_bpe.encode_documents(
        documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"), digests=True)
    return tokens.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of equal and nearly equal texts of every document."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder)).drop("root")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted quality of every document; every fifth, by a checksum of its id, is held out."""
    texts = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.train(texts, labels(spark, folder).where(~held_out))
    return quality_classifier.score_documents(texts, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document and its place there; shards are ranges of ids, nearly equal in bytes."""
    dealt = sharding.balance(sharding.text_sizes(documents(spark, folder)), "doc_id", "size", "text_crc32")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best-scored phrases of every language."""
    return phrases.mine_phrases(documents(spark, folder))
