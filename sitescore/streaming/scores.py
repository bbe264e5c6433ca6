"""Score tables kept current by batches and streams.

Per-site state is a set of running sums: the read count and, per feature, the sum and
count of non-null, non-NaN values. Sums merge by addition, so any split of the reads
into batches, in any order, ends at the same means and scores as one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import kernel_margin, platt_probability
from ..schema import RAW_FEATURES, SAMPLE_SITE_KEY
from ..session import scratch_path
from ..sources.models import SavedModel, deployed_model
from ..sources.tables import TABLE_COLUMNS, read_table
from . import store

SUM_COLS = [f"sum_{c}" for c in RAW_FEATURES]
CNT_COLS = [f"cnt_{c}" for c in RAW_FEATURES]
STATE_COLS = ["n_reads", *SUM_COLS, *CNT_COLS]


def site_sums(reads: DataFrame) -> DataFrame:
    """Per (sample, site): read count, and per feature the sum and count of usable values."""
    aggs = [F.count(F.lit(1)).alias("n_reads")]
    for c in RAW_FEATURES:
        v = F.nanvl(F.col(c), F.lit(None).cast("double"))
        aggs += [F.sum(v).alias(f"sum_{c}"), F.count(v).alias(f"cnt_{c}")]
    return reads.groupBy(*SAMPLE_SITE_KEY).agg(*aggs)


def add_scores(spark: SparkSession, sums: DataFrame, model: SavedModel) -> DataFrame:
    means = [F.try_divide(F.col(f"sum_{c}"), F.col(f"cnt_{c}")).alias(c) for c in RAW_FEATURES]
    with_means = sums.select("*", *means)
    margin = kernel_margin(spark, model, [F.col(c) for c in model.features])
    scored = with_means.withColumn("score", platt_probability(margin, model))
    return scored.drop(*RAW_FEATURES)


def upsert_batch(reads: DataFrame, table: str, batch_id: int) -> bool:
    """Add one batch of raw reads to the score table; False if the batch was there already.

    A batch is kept as its own partition of per-site sums, so its cost follows its own size,
    batches may arrive in any order, and one that is delivered again, or was cut short by a
    crash, replaces itself.
    """
    known = store.read_if_present(reads.sparkSession, table)
    if known is not None and not known.where(F.col("batch") == batch_id).isEmpty():
        return False
    (site_sums(reads).withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(table))
    return True


def merged_scores(spark: SparkSession, table: str, model: SavedModel) -> DataFrame:
    """Scores of all sites over the batches merged so far."""
    total = spark.read.parquet(table).groupBy(*SAMPLE_SITE_KEY).agg(
        *[F.sum(c).alias(c) for c in STATE_COLS])
    return add_scores(spark, total, model).select(*SAMPLE_SITE_KEY, "n_reads", "score")


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    cur = store.read_table(spark, table)
    return cur.select(*SAMPLE_SITE_KEY, F.col("n_reads").cast("bigint"), "score")


def upsert_site_scores(spark: SparkSession, base: str, n_batches: int = 4) -> DataFrame:
    """Deliver the sample reads in ``n_batches`` hash-split batches (plus one replay) and
    merge each into a fresh score table; return the final table."""
    model = deployed_model(spark, base)
    reads = read_table(spark, base, "sample_reads")
    table = scratch_path(spark, "score_table")
    batch = F.pmod(F.xxhash64(*[F.col(c) for c in TABLE_COLUMNS["sample_reads"]]),
                   F.lit(n_batches))
    for b in range(n_batches):
        upsert_batch(reads.where(batch == b), table, b)
    # A replayed batch is recognised and changes nothing.
    upsert_batch(reads.where(batch == 0), table, 0)
    return merged_scores(spark, table, model)


def run_stream_sample_scores(spark: SparkSession, reads_path: str, model: SavedModel,
                             table: str, checkpoint: str, max_files: int | None = None):
    """Stream reads from ``reads_path`` into the score table at ``table``.

    Spark's streaming aggregation keeps the per-site running sums as checkpointed state
    (no watermark: a site may receive reads at any lag); each micro-batch upserts the
    updated sites' complete sums, which is idempotent, so a restart neither drops nor
    double counts a read.
    """
    schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["sample_reads"].items())
    sums = site_sums(store.stream_parquet(spark, reads_path, schema, max_files))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, table, SAMPLE_SITE_KEY, batch_id,
                    lambda old, new: store.replace_by_key(SAMPLE_SITE_KEY)(
                        old, add_scores(spark, new.select(*SAMPLE_SITE_KEY, "bucket",
                                                          *STATE_COLS), model)))

    query = (sums.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def stream_sample_scores(spark: SparkSession, base: str) -> DataFrame:
    model = deployed_model(spark, base)
    root = scratch_path(spark, "stream_scores")
    run_stream_sample_scores(spark, f"{base.rstrip('/')}/sample_reads.parquet", model,
                             f"{root}/table", f"{root}/checkpoint")
    return current_scores(spark, f"{root}/table")
