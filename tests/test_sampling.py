"""Splits, shuffles and folds: exact counts, no leakage, independence of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sitescore.operators import sampling
from sitescore.operators.ranking import hash_rank, running_totals


def _genes(spark, n_genes=11, per_gene=10):
    rows = [(f"G{g}", f"T{g}", p, 1 if (g * 7 + p) % 10 == 0 else 0)
            for g in range(n_genes) for p in range(per_gene)]
    return spark.createDataFrame(rows, "gene_id string, transcript_id string, "
                                       "transcript_position long, label int")


def test_split_counts_and_no_overlap(spark):
    rows = _genes(spark)
    for frac, want in ((0.2, 3), (0.3, 4)):
        split = sampling.split_groups(rows, frac, 42)
        assert split.where("split = 'test'").count() == want
        marked = sampling.attach_split(rows, split)
        audit = sampling.overlap_audit(marked).collect()[0]
        assert audit.n_overlap == 0 and audit.n_test_genes == want
        assert audit.n_train_sites + audit.n_test_sites == rows.count()


def test_planted_leak_is_counted(spark):
    marked = spark.createDataFrame([("G1", "train"), ("G1", "test"), ("G2", "test")],
                                   "gene_id string, split string")
    assert sampling.overlap_audit(marked).collect()[0].n_overlap == 1


def test_exact_fraction_arithmetic():
    assert sampling.count_for_fraction(0.3, 10) == 3
    assert sampling.count_for_fraction(0.2, 11) == 3


def test_rank_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = hash_rank(df, ["k"], 42, "t").collect()
    b = hash_rank(df.repartition(13), ["k"], 42, "t").collect()
    assert sorted(r["rank"] for r in a) == list(range(1, 5001))
    assert {r.k: r["rank"] for r in a} == {r.k: r["rank"] for r in b}


def test_rank_with_many_buckets(spark, monkeypatch):
    from sitescore.operators import ranking
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 100)
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 3).alias("g"))
    out = ranking.hash_rank(df, ["k"], 1, "t", partition_cols=["g"]).collect()
    for g in range(3):
        assert sorted(r["rank"] for r in out if r.g == g) == list(range(1, 1001))
    vals = spark.createDataFrame([(float(i), 1, i % 2) for i in range(1000)],
                                 "score double, n long, pos long")
    cum = {r.score: r.cum_n for r in running_totals(vals, "score", ["n", "pos"]).collect()}
    assert cum[999.0] == 1 and cum[0.0] == 1000


def test_first_and_last_slices_overlap_as_promised(spark):
    rows = _genes(spark, 20, 10).where("label = 0")
    m = rows.count()
    n = 100
    ranked = sampling.shuffle_rank(rows, ["transcript_id", "transcript_position"], 42)
    first = {tuple(r) for r in sampling.take_first(ranked, n).select("transcript_id", "transcript_position").collect()}
    last = {tuple(r) for r in sampling.take_last(ranked, n).select("transcript_id", "transcript_position").collect()}
    assert len(first) == len(last) == min(n, m)
    assert len(first & last) == max(0, 2 * min(n, m) - m)


def test_stratified_folds_balance_each_class(spark):
    rows = _genes(spark, 30, 10)
    folded = sampling.stratified_folds(rows, ["transcript_id", "transcript_position"], 5, 42)
    for label in (0, 1):
        sizes = [r["count"] for r in folded.where(F.col("label") == label)
                 .groupBy("fold").count().collect()]
        total = rows.where(F.col("label") == label).count()
        assert sum(sizes) == total
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == min(5, total)
        assert max(sizes) == math.ceil(total / 5)
