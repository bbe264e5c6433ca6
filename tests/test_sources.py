"""CSV scans bind columns by header name and give the same rows as the Parquet tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitescore.operators.sites import aggregate_sample_sites
from sitescore.plans.sample_scores import add_kernel_scores, run_score_sample_reads, score_read_file, \
    score_sample_reads
from sitescore.sources.models import deployed_model
from sitescore.sources.tables import read_reads_csv, read_site_labels_csv, read_table, unreadable_cells


def _write(df, path):
    # Keep padding in the file, as the writer trims it by default.
    df.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_label_csv_without_suffix_round_trips(spark, data_root, tmp_out):
    labels = read_table(spark, os.path.join(data_root, "odd"), "site_labels")
    path = os.path.join(tmp_out, "data.info")
    # Reordered columns: binding is by header name, not position.
    _write(labels.select("label", "transcript_position", "gene_id", "transcript_id"), path)
    _same(read_site_labels_csv(spark, path), labels)


def test_sample_read_csv_may_lack_sample_and_time(spark, small, tmp_out):
    reads = read_table(spark, small, "sample_reads").drop("sample_id", "read_time")
    path = os.path.join(tmp_out, "reads")
    _write(reads, path)
    got = read_reads_csv(spark, path)
    assert got.where((F.col("sample_id") != 0) | F.col("read_time").isNotNull()).count() == 0
    _same(got.drop("sample_id", "read_time"), reads.select(*[c for c in got.columns
                                                             if c in reads.columns]))


def test_labelled_read_csv_round_trips(spark, small, tmp_out):
    reads = read_table(spark, small, "labelled_reads")
    path = os.path.join(tmp_out, "labelled")
    _write(reads, path)
    _same(read_reads_csv(spark, path, labelled=True), reads)


def test_plain_read_csv_is_scored(spark, small, tmp_out):
    reads = read_table(spark, small, "sample_reads").drop("sample_id", "read_time")
    path, out = os.path.join(tmp_out, "plain"), os.path.join(tmp_out, "scored")
    _write(reads.na.fill("NA", ["gene_id"]).withColumn("feature_1", F.coalesce(
        F.col("feature_1").cast("string"), F.lit("NA"))), path)
    got = run_score_sample_reads(spark, path, small, out, reads_format="csv")
    want = (aggregate_sample_sites(reads.withColumn("sample_id", F.lit(0)))
            .where("transcript_id is not null and transcript_position is not null"))
    assert got.count() == want.count() > 0
    scored = add_kernel_scores(spark, want, deployed_model(spark, small))
    key = ["transcript_id", "transcript_position"]
    off = got.join(scored.select(*key, F.col("score").alias("other")), key)
    assert off.where(~(F.abs(F.col("score") - F.col("other")) < 1e-9)).count() == 0


def test_whole_numbers_may_have_a_decimal_point(spark, tmp_path):
    cells = ["123.0", "123", " 123", "1.23e2", "123.5", "x", "NaN", "", "9007199254740993", "9007199254740993.0"]
    (tmp_path / "labels.csv").write_text("label,transcript_position,gene_id,transcript_id\n" + "".join(
        f"1.0,{cell},g,t{at}\n" for at, cell in enumerate(cells)))
    path = str(tmp_path / "labels.csv")
    rows = read_site_labels_csv(spark, path).orderBy("transcript_id").collect()
    assert [row["transcript_position"] for row in rows] == [123] * 4 + [None] * 4 + [2 ** 53 + 1] * 2
    assert {row["label"] for row in rows} == {1}
    assert [tuple(row) for row in unreadable_cells(spark, path, "site_labels").collect()] == [
        ("transcript_position", 2)]


def test_a_read_file_scores_like_its_sample(spark, small, tmp_out):
    every = read_table(spark, small, "sample_reads")
    sample = every.first()["sample_id"]
    reads = every.where(F.col("sample_id") == sample)
    # Positions as programs write them when the column has gaps.
    _write(reads.select("feature_9", *(c for c in reads.columns if c not in ("feature_9", "sample_id", "read_time")))
           .withColumn("transcript_position", F.concat("transcript_position", F.lit(".0"))), os.path.join(tmp_out, "r"))
    got = score_read_file(spark, os.path.join(tmp_out, "r"), small, os.path.join(tmp_out, "s"))
    want = score_sample_reads(spark, small).where(F.col("sample_id") == sample).drop("sample_id")
    off = got.join(want.withColumnRenamed("score", "other"), ["transcript_id", "transcript_position"])
    assert got.count() == want.count() == off.where(
        "score is null and other is null or abs(score - other) < 1e-9").count() > 0
    assert spark.read.option("header", True).csv(os.path.join(tmp_out, "s")).columns == [
        "transcript_id", "transcript_position", "score"]
    _write(reads.drop("feature_3"), os.path.join(tmp_out, "short"))
    with pytest.raises(ValueError, match="feature_3"):
        score_read_file(spark, os.path.join(tmp_out, "short"), small, os.path.join(tmp_out, "t"))
