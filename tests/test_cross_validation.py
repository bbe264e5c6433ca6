"""Held-out scores: what a fold's model may know, and what it may not."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitescore.plans.training import cross_validated_scores


def test_a_fold_never_learns_from_its_own_genes(spark):
    # Made up: 24 genes of 15 sites; modified sites have larger values.
    rows = spark.range(360).select(
        F.concat(F.lit("t"), F.col("id")).alias("transcript_id"), F.col("id").alias("transcript_position"),
        F.concat(F.lit("g"), F.col("id") % 24).alias("gene_id"),
        (F.pmod(F.xxhash64("id"), F.lit(8)) == 0).cast("int").alias("label"))
    noise = lambda at: F.pmod(F.xxhash64("transcript_position", F.lit(at)), F.lit(1000)) / 1000
    rows = rows.withColumn("features", F.array(*(noise(at) + F.col("label") * (at % 3) for at in range(23)))).cache()

    def scores(frame):
        return {row["transcript_position"]: row for row in cross_validated_scores(frame, folds=2).collect()}

    first = scores(rows)
    assert len(first) == 360 and all(0 <= row["score"] <= 1 for row in first.values())
    folds = {(row["gene_id"], row["fold"]) for row in first.values()}
    assert len(folds) == 24 and sorted(fold for _, fold in folds) == [0] * 12 + [1] * 12
    genes = [gene for gene, fold in folds if fold == 0]
    changed = scores(rows.withColumn("label", F.when(F.col("gene_id").isin(genes), (F.col("transcript_position") % 5 == 0)
                                                     .cast("int")).otherwise(F.col("label"))))
    for site, row in first.items():
        assert changed[site]["fold"] == row["fold"]
        if row["fold"] == 0:
            assert abs(changed[site]["score"] - row["score"]) < 1e-6
    modified = [row["score"] for row in first.values() if row["label"] == 1]
    others = [row["score"] for row in first.values() if row["label"] == 0]
    assert sum(modified) / len(modified) > sum(others) / len(others) + 0.3
