"""The stages from raw documents to packed sequences, on odd and on empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitescore.llm.text import documents


@pytest.fixture(scope="module")
def odd_folder(spark, odd_documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd"))
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(name, name % 2, 0) for name in range(19)] + [(3, 0, 0), (None, 1, 0), (100, None, 0), (999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_add_no_rows(spark, odd_folder, tokenizer_dir):
    docs = documents(spark, odd_folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_folder)
        assert kept.columns == docs.columns, name
        whole = docs.columns if name != "secrets" else [c for c in docs.columns if c != "text"]
        assert kept.select(*whole).exceptAll(docs.select(*whole)).count() == 0, name
    pieces = corpus_pipeline.pack_sequences(spark, docs, odd_folder)
    assert pieces.where("piece = 0").count() == docs.count()


def test_whole_run_on_odd_and_empty_tables(spark, odd_folder, tokenizer_dir, tmp_path):
    assert corpus_pipeline.run(spark, odd_folder).count() >= 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_drops_copies_and_hides_secrets(spark, medium, tokenizer_dir):
    docs = documents(spark, medium)
    clean = corpus_pipeline.mask_secrets(spark, docs, medium)
    assert clean.where("text rlike 'AKIA[A-Z0-9]{14}'").count() == 0
    assert clean.where(F.col("n_chars") != F.length("text")).count() == 0
    pieces = corpus_pipeline.run(spark, medium)
    kept = docs.join(pieces.select("doc_id").distinct(), "doc_id", "left_semi")
    assert kept.groupBy("text").count().where("count > 1").count() == 0
    assert kept.count() > 0.5 * docs.count()
