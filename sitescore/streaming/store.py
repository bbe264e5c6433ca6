"""A keyed Parquet table updated in place by batches, idempotently.

Rows are spread over ``n_buckets`` hash buckets of the key. A batch rewrites only the
buckets it touches, as a new version folder named by the batch id, which must rise from batch
to batch as a stream's ids do:
``<path>/bucket=<b>/version=<batch>``. Readers take, per bucket, the highest version.
Re-running a batch rebuilds the same version from the same base (the highest version
*below* it), so a retried or replayed batch leaves the table unchanged, and a crash
between writes never exposes a half-merged bucket.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def bucket_of(key: list[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(n_buckets)).cast("int")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` in any store; None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_versions(spark: SparkSession, path: str, below: int | None = None
                  ) -> DataFrame | None:
    """Current rows: per bucket, the highest version (optionally below a batch id)."""
    allv = read_if_present(spark, path)
    if allv is None:
        return None
    if below is not None:
        allv = allv.where(F.col("version") < below)
    latest = allv.groupBy("bucket").agg(F.max("version").alias("version"))
    return allv.join(F.broadcast(latest), ["bucket", "version"], "left_semi")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    cur = read_versions(spark, path)
    return None if cur is None else cur.drop("bucket", "version")


def merge(updates: DataFrame, path: str, key: list[str], batch_id: int,
          combine, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``updates`` into the table at ``path`` as version ``batch_id``.

    ``combine(old, new)`` receives the stored rows and the update rows of the touched
    buckets (``old`` may be None) and returns the full new content of those buckets.
    """
    spark = updates.sparkSession
    upd = updates.withColumn("bucket", bucket_of(key, n_buckets))
    touched = upd.select("bucket").distinct()
    base = read_versions(spark, path, below=batch_id)
    old = None
    if base is not None:
        old = base.join(F.broadcast(touched), "bucket", "left_semi").drop("version")
    merged = combine(old, upd)
    (merged.withColumn("version", F.lit(int(batch_id)))
     .repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "version").parquet(path))


def replace_by_key(key: list[str]):
    """``combine`` that keeps stored rows whose key was not updated and adds the updates."""
    def run(old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        kept = old.join(new.select(*key), key, "left_anti")
        return kept.unionByName(new.select(*old.columns))
    return run


def stream_parquet(spark: SparkSession, path: str, schema: str, max_files: int | None = None
                   ) -> DataFrame:
    """Streaming scan of a Parquet folder (new files are picked up as they land).

    A single-file table is watched through a glob on its own name, with its folder as the
    base path, since a file stream source needs a directory.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("basePath", os.path.dirname(local)).parquet(f"{path}*")
    return reader.parquet(path)
