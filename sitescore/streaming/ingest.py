"""Streamed signal ingest: the batch ingest applied to each micro-batch of new lines.

Each micro-batch writes its site rows and its rejected lines into a partition named by
the batch id, with dynamic partition overwrite. A batch replayed after a restart
overwrites its own partition with the same rows, so with the checkpointed source offsets
every line reaches the site table or the quarantine exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.signals import classify_lines, rejected_lines, site_rows
from ..sources.tables import TABLE_COLUMNS
from . import store

SITE_COLUMNS = ["line_id", "transcript_id", "transcript_position", "sequence", "n_reads",
                *[f"feature_{i}" for i in range(1, 10)]]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def run_stream_ingest(spark: SparkSession, lines_path: str, out_dir: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["signal_lines"].items())
    lines = store.stream_parquet(spark, lines_path, schema, max_files)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(site_rows(classified), f"{out_dir}/sites", batch_id)
            _write_batch(rejected_lines(classified), f"{out_dir}/rejects", batch_id)
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_signal_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "stream_ingest")
    run_stream_ingest(spark, f"{base.rstrip('/')}/signal_lines.parquet", f"{root}/out",
                      f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out/sites").select(*SITE_COLUMNS)
