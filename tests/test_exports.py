"""Per-sample CSV export: every scored site lands once, in its own sample's folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sitescore.plans import sample_scores


def test_sample_csv_round_trip(spark, small, tmp_out):
    scores = sample_scores.score_sample_reads(spark, small)
    out = os.path.join(tmp_out, "scores")
    sample_scores.write_sample_scores(scores, out, files_per_sample=3)
    back = (spark.read.option("header", True)
            .schema("transcript_id string, transcript_position bigint, score double, "
                    "sample_id bigint").csv(out))
    cols = ["sample_id", "transcript_id", "transcript_position"]
    want = scores.select(*cols, F.round("score", 9).alias("s"))
    got = back.select(*cols, F.round("score", 9).alias("s"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    first = sorted(os.listdir(out))
    assert all(d.startswith("sample_id=") for d in first if not d.startswith(("_", ".")))


def test_scoring_job_reads_a_read_csv(spark, small, tmp_out):
    from sitescore.sources.tables import read_table
    reads = read_table(spark, small, "sample_reads").drop("read_time")
    src = os.path.join(tmp_out, "reads_csv")
    reads.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(src)
    out = os.path.join(tmp_out, "job_out")
    got = sample_scores.run_score_sample_reads(spark, src, small, out, reads_format="csv")
    want = sample_scores.score_sample_reads(spark, small)
    cols = ["sample_id", "transcript_id", "transcript_position"]
    a = got.select(*cols, F.round("score", 9).alias("s"))
    b = want.select(*cols, F.round("score", 9).alias("s"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
