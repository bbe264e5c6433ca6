"""Arrival-order audits and restartable file-by-file scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..streaming.store import read_if_present
from ..functions.scores import kernel_margin, platt_probability
from ..session import scratch_path
from ..sources.models import SavedModel, deployed_model
from ..sources.signals import classify_lines, site_rows
from ..sources.tables import TABLE_COLUMNS, read_table, table_path


def stored_order_reads(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet read table with its stored order: source file and row index in it.

    The order comes from the scan's file metadata, not from how splits are packed into
    tasks, so it is the same on any cluster size and split setting. Files are taken in
    name order, which is the order an append-only writer gives its part files.
    """
    raw = spark.read.parquet(path)
    cols = {c: t for c, t in TABLE_COLUMNS["sample_reads"].items()
            if c in ("sample_id", "read_time")}
    bound = [F.col(c).cast(t).alias(c) for c, t in cols.items()]
    return raw.select(*bound, F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.row_index").alias("row_index"))


def late_reads(reads: DataFrame) -> DataFrame:
    """Flag reads that arrived after a read of the same sample with a later ``read_time``.

    ``reads`` holds ``sample_id``, ``read_time``, ``source_file`` and ``row_index``;
    arrival order is (``source_file``, ``row_index``). The running maximum of earlier
    read times is computed per (sample, file) and combined with the maxima of earlier
    files (a table of one row per sample and file), so no window ever holds a whole
    sample, only its rows of one file.
    """
    # Reads without a sample id are audited as their own group, not dropped: the group
    # key is the id with nulls filled plus a null flag, used as plain equi-join and
    # window keys so the join and the row window share one shuffle of the reads.
    keys = ["_sid", "_nosid", "source_file"]
    seq = reads.select("sample_id", "read_time", "source_file", "row_index",
                       F.coalesce("sample_id", F.lit(0)).alias("_sid"),
                       F.col("sample_id").isNull().alias("_nosid"))
    file_max = seq.groupBy(*keys).agg(F.max("read_time").alias("fmax"))
    w_files = Window.partitionBy("_sid", "_nosid").orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (sample, file), joined back on the keys the row window uses.
    prior = file_max.withColumn("before", F.max("fmax").over(w_files)).select(*keys, "before")
    w_rows = Window.partitionBy(*keys).orderBy("row_index") \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = seq.join(prior, keys).withColumn("_in_file", F.max("read_time").over(w_rows))
    latest_before = F.greatest(F.col("before"), F.col("_in_file"))
    lag = latest_before.cast("double") - F.col("read_time").cast("double")
    out = flagged.withColumn("lag_seconds", F.when(lag > 0, lag))
    return out.select("sample_id", "source_file", "row_index", "read_time", "lag_seconds")


def late_read_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per sample: reads, late reads, their share, and mean and maximum lag in hours."""
    flagged = late_reads(stored_order_reads(spark, table_path(base, "sample_reads")))
    return flagged.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count("lag_seconds").alias("n_late"),
        (F.count("lag_seconds") / F.count(F.lit(1))).alias("late_fraction"),
        (F.avg("lag_seconds") / 3600.0).alias("mean_lag_hours"),
        (F.max("lag_seconds") / 3600.0).alias("max_lag_hours"))


def _ledger(spark: SparkSession, out_dir: str) -> set[str]:
    finished = read_if_present(spark, f"{out_dir}/_finished_files")
    return set() if finished is None else {r[0] for r in finished.collect()}


def run_resumable_scoring(lines: DataFrame, model: SavedModel, out_dir: str,
                          files_per_job: int = 64, max_jobs: int | None = None) -> int:
    """Score the signal files not yet finished, ``files_per_job`` files per Spark job.

    Each job writes its files' partitions with dynamic overwrite (the commit protocol
    publishes them together) and only then records the files as finished. A stop at any
    point loses nothing: unfinished files are redone and overwrite their own partitions.
    Returns the number of jobs run.
    """
    spark = lines.sparkSession
    done = _ledger(spark, out_dir)
    names = [r[0] for r in lines.select("source_file").distinct()
             .orderBy("source_file").collect() if r[0] not in done]
    jobs = 0
    for start in range(0, len(names), files_per_job):
        if max_jobs is not None and jobs >= max_jobs:
            break
        group = names[start:start + files_per_job]
        rows = site_rows(classify_lines(lines.where(F.col("source_file").isin(group))),
                         carry=("source_file",))
        margin = kernel_margin(spark, model, [F.col(c) for c in model.features])
        scored = rows.withColumn("_m", margin).select(
            "source_file", "line_id", "transcript_id", "transcript_position",
            platt_probability(F.col("_m"), model).alias("score"))
        (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{out_dir}/scores"))
        spark.createDataFrame([(g,) for g in group], "source_file string") \
            .write.mode("append").parquet(f"{out_dir}/_finished_files")
        jobs += 1
    return jobs


def resume_signal_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Run the resumable scorer, stopping after its first file, then resume to the end.

    The rest is scored many files to a job, so that a job has work for all executors.
    """
    out = scratch_path(spark, "resume_scoring")
    lines = read_table(spark, base, "signal_lines")
    model = deployed_model(spark, base)
    run_resumable_scoring(lines, model, out, files_per_job=1, max_jobs=1)
    run_resumable_scoring(lines, model, out)
    return spark.read.parquet(f"{out}/scores").select(
        "line_id", "transcript_id", "transcript_position", "score")
