"""Reads per sample and hour of sequencing time, maintained from the read stream.

Each micro-batch leaves its own partition of counts per (sample, hour, site); the totals are
their sums. A read counts in the hour of its ``read_time`` however late it arrives, no state is
held between batches, and a batch that runs again after a crash replaces its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import TABLE_COLUMNS
from . import store

SITE_COUNTS = ("sample_id long, hour_start timestamp, transcript_id string, "
               "transcript_position long, n_reads long, batch long")


def run_hourly_counts(spark: SparkSession, reads_path: str, table: str, checkpoint: str,
                      max_files: int | None = None):
    """Add the reads that arrived at ``reads_path`` since the last run to ``table``."""
    schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["sample_reads"].items())
    reads = store.stream_parquet(spark, reads_path, schema, max_files)

    def add(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("sample_id", F.window("read_time", "1 hour").alias("w"),
                       "transcript_id", "transcript_position")
         .agg(F.count(F.lit(1)).alias("n_reads"))
         .select("sample_id", F.col("w.start").alias("hour_start"), "transcript_id",
                 "transcript_position", "n_reads", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(table))

    query = (reads.writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def hourly_counts_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Totals over all batches; a table that no read has reached gives no rows."""
    counts = store.read_if_present(spark, table)
    if counts is None:
        counts = spark.createDataFrame([], SITE_COUNTS)
    sites = counts.groupBy("sample_id", "hour_start", "transcript_id", "transcript_position").agg(
        F.sum("n_reads").alias("n_reads"))
    return sites.groupBy("sample_id", "hour_start").agg(
        F.sum("n_reads").cast("bigint").alias("n_reads"),
        F.count(F.lit(1)).alias("n_sites"))


def hourly_read_counts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "hourly_counts")
    run_hourly_counts(spark, f"{base.rstrip('/')}/sample_reads.parquet", f"{root}/table",
                      f"{root}/checkpoint")
    return hourly_counts_from_table(spark, f"{root}/table")
