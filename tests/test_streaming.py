"""Streams and batch upserts end at the batch answer, however the input is split or replayed."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitescore.plans import sample_scores, signals
from sitescore.sources.models import deployed_model
from sitescore.sources.tables import read_table
from sitescore.streaming import hourly, ingest, scores

KEY = ["sample_id", "transcript_id", "transcript_position"]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _batch_scores(spark, base):
    n = sample_scores.sample_sites(spark, base).select(*KEY, "n_reads")
    return sample_scores.score_sample_reads(spark, base).join(n, KEY) \
        .select(*KEY, "n_reads", F.round("score", 9).alias("score"))


def _same(got, want):
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def _rounded(df):
    return df.select(*KEY, "n_reads", F.round("score", 9).alias("score"))


def test_upserted_table_equals_batch_scores(spark, odd):
    got = scores.upsert_site_scores(spark, odd, n_batches=3)
    assert got.columns == [*KEY, "n_reads", "score"]
    _same(_rounded(got), _batch_scores(spark, odd))


def test_batches_merge_in_any_order_and_once(spark, odd, tmp_out):
    model = deployed_model(spark, odd)
    reads = read_table(spark, odd, "sample_reads")
    part = F.coalesce(F.pmod(F.col("transcript_position") + F.col("sample_id"), F.lit(3)), F.lit(0))
    table = os.path.join(tmp_out, "scores")
    for batch in (2, 0, 1):
        assert scores.upsert_batch(reads.where(part == batch), table, batch)
        assert not scores.upsert_batch(reads.where(part == batch), table, batch)
    _same(_rounded(scores.merged_scores(spark, table, model)), _batch_scores(spark, odd))


def test_streamed_scores_equal_batch_scores(spark, odd):
    _same(_rounded(scores.stream_sample_scores(spark, odd)), _batch_scores(spark, odd))


def test_stream_restart_neither_drops_nor_repeats(spark, small, tmp_out):
    data = pq.read_table(os.path.join(small, "sample_reads.parquet"))
    src = os.path.join(tmp_out, "incoming")
    os.makedirs(src)
    step = -(-data.num_rows // 4)
    model = deployed_model(spark, small)
    table, ckpt = os.path.join(tmp_out, "table"), os.path.join(tmp_out, "ckpt")
    for i in range(4):
        pq.write_table(data.slice(i * step, step), os.path.join(src, f"reads-{i}.parquet"))
        if i in (1, 3):
            # Each run stops once the files present are processed; the next one resumes.
            scores.run_stream_sample_scores(spark, src, model, table, ckpt, max_files=1)
    _same(_rounded(scores.current_scores(spark, table)), _batch_scores(spark, small))


def test_streamed_ingest_equals_batch_ingest(spark, odd):
    _same(ingest.stream_signal_ingest(spark, odd), signals.ingest_signal_lines(spark, odd))


def test_hourly_counts_match_a_plain_count(spark, odd):
    got = sorted(tuple(r) for r in hourly.hourly_read_counts(spark, odd).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(f"""
        SELECT sample_id, date_trunc('hour', read_time) AS hour_start, count(*),
               count(DISTINCT (transcript_id, transcript_position))
        FROM read_parquet('{odd}/sample_reads.parquet')
        WHERE read_time IS NOT NULL
        GROUP BY ALL ORDER BY ALL""").fetchall()
    got = [(s, h.replace(tzinfo=None), n, m) for s, h, n, m in got]
    want = [(s, h.replace(tzinfo=None), n, m) for s, h, n, m in want]
    assert got == want


def test_late_reads_count_after_a_restart(spark, odd, tmp_out):
    data = pq.read_table(os.path.join(odd, "sample_reads.parquet")).sort_by([("read_time", "descending")])
    src, table, ckpt = (os.path.join(tmp_out, name) for name in ("incoming", "table", "ckpt"))
    os.makedirs(src)
    step = -(-data.num_rows // 4)
    for i in range(4):  # the newest reads come first
        pq.write_table(data.slice(i * step, step), os.path.join(src, f"reads-{i}.parquet"))
        if i in (1, 3):
            hourly.run_hourly_counts(spark, src, table, ckpt, max_files=1)
    _same(hourly.hourly_counts_from_table(spark, table), hourly.hourly_read_counts(spark, odd))
