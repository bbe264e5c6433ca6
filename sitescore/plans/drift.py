"""Drift checks: do new samples still look like what the models learned from, and like their controls?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.ranking import running_totals
from ..schema import RAW_FEATURES, SAMPLE_SITE_KEY, SITE_KEY
from ..session import cut_lineage, scratch_path
from ..sources.tables import read_table
from .sample_scores import score_sample_reads

#: Scores closer than this are equal; they differ only by the order of additions.
SAME_SCORE = 1e-9
CONTROL = "direct_rna_ivt"


def _values(reads: DataFrame, *keys: str) -> DataFrame:
    """Distinct values of each measurement with their number ``n``; null and NaN are no values."""
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in RAW_FEATURES))
    return (reads.select(*keys, F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*keys, "feature", "value").agg(F.count("*").alias("n")))


def distribution_gaps(reads: DataFrame, training: DataFrame, key: str = "sample_id") -> DataFrame:
    """Kolmogorov-Smirnov distance of each group's measurements from those of ``training``.

    Between two neighbouring values of a group its own share stays the same and the training share
    only grows. So the largest gap is at a value of the group or just before one, and each of its
    distinct values needs one lookup: how much of the training data lies up to there, and below.
    """
    spark = reads.sparkSession
    own = cut_lineage(_values(reads, key), spark, "sample-values")
    known = cut_lineage(_values(training), spark, "training-values")
    both = (known.unionByName(own.select("feature", "value", F.lit(0).cast("long").alias("n")))
            .groupBy("feature", "value").agg(F.sum("n").alias("known")))
    both = running_totals(both, "value", ["known"], ["feature"], descending=False)
    ranked = running_totals(own, "value", ["n"], [key, "feature"], descending=False)
    gap = lambda part, whole: F.abs(part / F.col("total_n") - whole / F.col("total_known"))
    widest = F.when(F.col("total_known") > 0, F.greatest(
        gap(F.col("cum_n"), F.col("cum_known")),
        gap(F.col("cum_n") - F.col("n"), F.col("cum_known") - F.col("known"))))
    gaps = (ranked.join(both, ["feature", "value"]).groupBy(key, "feature")
            .agg(F.max("total_n").alias("n_values"), F.max(widest).alias("max_gap")))
    sizes = known.groupBy("feature").agg(F.sum("n").alias("n_training_values"))
    every = reads.select(key).where(F.col(key).isNotNull()).distinct().select(
        key, F.explode(F.array(*map(F.lit, RAW_FEATURES))).alias("feature"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return every.join(gaps, [key, "feature"], "left").join(F.broadcast(sizes), "feature", "left").select(
        key, "feature", zero("n_values"), zero("n_training_values"), "max_gap")


def signal_drift_by_sample(spark: SparkSession, base: str) -> DataFrame:
    """How far each sample's measurements are from those of the labelled reads."""
    return distribution_gaps(read_table(spark, base, "sample_reads"), read_table(spark, base, "labelled_reads"))


def drift_from_controls(scores: DataFrame, samples: DataFrame) -> DataFrame:
    """Each sample site's score against the unmodified control RNA of its cell line.

    Adds the mean control score of the same site, whether the sample's exceeds it, and the share of
    all control scores of the cell line that are as high. For that share, scores and controls are put
    in one order and controls are added up along it, so no score is compared with each control.
    """
    spark = scores.sparkSession
    known = samples.select("sample_id", "cell_line", "protocol")
    scored = cut_lineage(scores.where("score is not null").join(broadcast_if_small(known), "sample_id"),
                         spark, "scored-samples")
    controls = scored.where(F.col("protocol") == CONTROL)
    # A score counts controls from slightly below it on.
    own = scored.where(F.col("protocol") == "direct_rna").withColumn("value", F.col("score") - SAME_SCORE)
    order = (controls.select("cell_line", F.col("score").alias("value"), F.lit(1).alias("controls"))
             .unionByName(own.select("cell_line", "value", F.lit(0).alias("controls")))
             .groupBy("cell_line", "value").agg(F.sum("controls").alias("controls")))
    order = running_totals(order, "value", ["controls"], ["cell_line"])
    means = controls.groupBy("cell_line", *SITE_KEY).agg(F.avg("score").alias("control_score"))
    return (own.join(order, ["cell_line", "value"]).join(means, ["cell_line", *SITE_KEY], "left").select(
        "sample_id", "cell_line", *SITE_KEY, "score", "control_score",
        (F.col("score") - F.col("control_score") >= SAME_SCORE).alias("exceeds_control"),
        F.when(F.col("total_controls") > 0, F.col("cum_controls") / F.col("total_controls")).alias("control_share")))


def score_drift_by_sample(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write each sample's drift from its controls: ``sites``, and counts per sample as ``samples``."""
    out_dir = out_dir or scratch_path(spark, "score-drift")
    drift = drift_from_controls(score_sample_reads(spark, base).select(*SAMPLE_SITE_KEY, "score"),
                                read_table(spark, base, "seq_samples"))
    drift.write.parquet(f"{out_dir}/sites")
    sites = spark.read.parquet(f"{out_dir}/sites")
    sites.groupBy("sample_id").agg(
        F.count("*").alias("n_sites"), F.count("control_score").alias("n_with_control"),
        F.count_if("exceeds_control").alias("n_exceeding")).write.parquet(f"{out_dir}/samples")
    return sites
