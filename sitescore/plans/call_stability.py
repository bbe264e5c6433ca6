"""Would a site still be called with one read less, with the reads so far, or by another model?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.features import is_high_confidence
from ..operators.joins import join_groups
from ..operators.sites import aggregate_sample_sites, feature_means, null_nan
from ..schema import HIGH_CONFIDENCE_CUTOFF, RAW_FEATURES, SAMPLE_SITE_KEY
from ..session import cut_lineage, scratch_path
from ..sources.models import SavedModel, all_models, deployed_model
from ..sources.tables import read_table
from .sample_scores import add_kernel_scores

#: Standard errors below this are rounding noise of equal scores.
NO_ERROR = 1e-9


def _with_site(reads: DataFrame) -> DataFrame:
    return reads.dropna(subset=SAMPLE_SITE_KEY)


def leave_one_out_errors(reads: DataFrame, model: SavedModel, cutoff: float = HIGH_CONFIDENCE_CUTOFF,
                         hot_rows: int = 1_000_000) -> DataFrame:
    """Jackknife standard error of each site's score, and whether any single read decides its call.

    A site's means without one read follow from its means and that read, so every read is looked at
    once. The error, the range and ``firm`` are null for a site with one read, and where a read holds
    a measurement's only value. Sites without a score are left out.
    """
    spark = reads.sparkSession
    reads = _with_site(reads).select(*SAMPLE_SITE_KEY, *(null_nan(name).alias(name) for name in RAW_FEATURES))
    sites = reads.groupBy(*SAMPLE_SITE_KEY).agg(
        F.count("*").alias("n_reads"), *feature_means(), *(F.count(name).alias(f"n_{name}") for name in RAW_FEATURES))
    sites = add_kernel_scores(spark, sites, model).where("score is not null").select(
        *SAMPLE_SITE_KEY, "score", "n_reads",
        *(F.struct(F.col(name).alias("mean"), F.col(f"n_{name}").alias("n")).alias(f"all_{name}")
          for name in RAW_FEATURES))
    rows = join_groups(reads, cut_lineage(sites, spark, "scored-sites"), SAMPLE_SITE_KEY, "n_reads", hot_rows)

    def mean_of_others(name: str):
        value, mean, n = F.col(name), F.col(f"all_{name}.mean"), F.col(f"all_{name}.n")
        return F.when(value.isNull(), mean).otherwise(mean + F.try_divide(mean - value, n - 1)).alias(name)

    others = rows.select(*SAMPLE_SITE_KEY, "n_reads", F.col("score").alias("full_score"),
                         *map(mean_of_others, RAW_FEATURES))
    spread = add_kernel_scores(spark, others, model).groupBy(*SAMPLE_SITE_KEY, "full_score", "n_reads").agg(
        F.count("score").alias("n_scores"), F.var_pop("score").alias("variance"),
        F.min("score").alias("lowest"), F.max("score").alias("highest"))
    known = (F.col("n_reads") > 1) & (F.col("n_scores") == F.col("n_reads"))
    error = F.sqrt((F.col("n_reads") - 1) * F.col("variance"))
    called = is_high_confidence(F.col("full_score"), cutoff)
    firm = (is_high_confidence(F.col("lowest"), cutoff) == called) & (
        is_high_confidence(F.col("highest"), cutoff) == called)
    return spread.select(
        *SAMPLE_SITE_KEY, F.col("full_score").alias("score"), "n_reads",
        F.when(known, F.when(error < NO_ERROR, 0.0).otherwise(error)).alias("std_error"),
        F.when(known, F.col("lowest")).alias("lowest_score"),
        F.when(known, F.col("highest")).alias("highest_score"), F.when(known, firm).alias("firm"))


def site_score_uncertainty(spark: SparkSession, base: str) -> DataFrame:
    """Which site calls are firm, and which hang on a single read."""
    return leave_one_out_errors(read_table(spark, base, "sample_reads"), deployed_model(spark, base))


def calls_by_hour(reads: DataFrame, model: SavedModel, cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Calls of each sample from the reads up to the end of each hour, and how many later reads change.

    A site's call can only change in an hour that brings it reads. So each site is scored once per such
    hour, from running sums, and a sample's counts are running sums of those changes. Reads without a
    site or a time are left out.
    """
    spark = reads.sparkSession
    hours = _with_site(reads).where("read_time is not null").groupBy(
        *SAMPLE_SITE_KEY, F.window("read_time", "1 hour").alias("hour")).agg(
        F.count("*").alias("n_reads"), *(F.sum(null_nan(name)).alias(f"sum_{name}") for name in RAW_FEATURES),
        *(F.count(null_nan(name)).alias(f"n_{name}") for name in RAW_FEATURES)).withColumn("hour", F.col("hour.start"))
    in_order = Window.partitionBy(*SAMPLE_SITE_KEY).orderBy("hour")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    means = (F.try_divide(F.sum(f"sum_{name}").over(so_far), F.sum(f"n_{name}").over(so_far)).alias(name)
             for name in RAW_FEATURES)
    scored = add_kernel_scores(spark, hours.select(*SAMPLE_SITE_KEY, "hour", "n_reads", *means), model)
    calls = scored.select(*SAMPLE_SITE_KEY, "hour", "n_reads",
                          is_high_confidence(F.col("score"), cutoff).cast("int").alias("called"))
    calls = calls.withColumn("final", F.last("called").over(whole)).withColumn(
        "before", F.lag("called").over(in_order))
    open_now = F.abs(F.col("called") - F.col("final"))
    open_before = F.abs(F.coalesce("before", F.lit(0)) - F.col("final"))
    first = F.col("before").isNull()
    changes = calls.groupBy("sample_id", "hour").agg(
        F.sum("n_reads").alias("reads"), F.count_if(first).alias("sites"),
        F.sum(F.col("called") - F.coalesce("before", F.lit(0))).alias("calls"),
        F.sum(open_now - open_before).alias("opened"),
        F.sum(F.when(first, F.col("final")).otherwise(0)).alias("awaited"))
    # One row per sample and hour of its run.
    run = Window.partitionBy("sample_id").orderBy("hour")
    until = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "sample_id", F.col("hour").alias("hour_start"), F.sum("reads").over(until).alias("n_reads"),
        F.sum("sites").over(until).alias("n_sites"), F.sum("calls").over(until).alias("n_called"),
        (F.sum("awaited").over(Window.partitionBy("sample_id")) + F.sum("opened").over(until)).alias("n_unsettled"))


def calls_by_sequencing_hour(spark: SparkSession, base: str) -> DataFrame:
    """When could each sequencing run have stopped?"""
    return calls_by_hour(read_table(spark, base, "sample_reads"), deployed_model(spark, base))


def calls_of_two_models(sites: DataFrame, current: SavedModel, candidates: list[SavedModel],
                        cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Each site's scores by the current model and by each candidate, and which of the two call it.

    ``change`` is ``gained``, ``lost``, ``both`` or ``neither``. All models score a site in one pass.
    """
    spark = sites.sparkSession
    scored = add_kernel_scores(spark, sites, current).withColumnRenamed("score", "deployed_score")
    for i, model in enumerate(candidates):
        scored = add_kernel_scores(spark, scored, model).withColumnRenamed("score", f"score_{i}")
    scores = [F.struct(F.lit(model.model_id).cast("long").alias("model_id"),
                       F.col(f"score_{i}").alias("candidate_score")) for i, model in enumerate(candidates)]
    each = F.array(*scores) if scores else F.expr(
        "cast(array() as array<struct<model_id: long, candidate_score: double>>)")
    old, new = (is_high_confidence(F.col(name), cutoff) for name in ("deployed_score", "candidate_score"))
    return (scored.select(*SAMPLE_SITE_KEY, "deployed_score", F.inline(each))
            .where("deployed_score is not null and candidate_score is not null")
            .select("model_id", *SAMPLE_SITE_KEY, "deployed_score", "candidate_score",
                    F.when(old & new, "both").when(new, "gained").when(old, "lost").otherwise("neither")
                    .alias("change")))


def model_switch_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Site calls that would change if another kernel model replaced the deployed one.

    Writes them as ``changes``, and the calls kept, gained and lost per model and sample as ``samples``.
    """
    out_dir = out_dir or scratch_path(spark, "model-switch")
    models = [model for model in all_models(spark, base) if model.kind == "rbf_svm" and not model.deployed]
    sites = aggregate_sample_sites(read_table(spark, base, "sample_reads"))
    calls = cut_lineage(calls_of_two_models(sites, deployed_model(spark, base), models), spark, "calls")
    calls.groupBy("model_id", "sample_id").agg(
        *(F.count_if(F.col("change") == change).alias(f"n_{change}") for change in ("both", "gained", "lost"))
    ).write.parquet(f"{out_dir}/samples")
    calls.where("change in ('gained', 'lost')").write.parquet(f"{out_dir}/changes")
    return spark.read.parquet(f"{out_dir}/changes")
