"""Samples as a whole: their share of modified sites, and how well two of them agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import is_high_confidence
from ..operators.joins import broadcast_if_small
from ..operators.ranking import running_totals
from ..schema import HIGH_CONFIDENCE_CUTOFF, SAMPLE_SITE_KEY, SITE_KEY
from ..session import cut_lineage
from ..sources.tables import read_table
from .sample_scores import score_sample_reads

#: Share of modified sites among those that the deployed model learned from.
TRAINED_SHARE = 0.2
#: Shares tried in one pass over the scores, and passes: together they leave less than 3e-8 open.
TRIED_SHARES = 32
PASSES = 5


def modified_shares(scores: DataFrame, trained_share: float = TRAINED_SHARE) -> DataFrame:
    """Most likely share of modified sites per sample, given scores that assume ``trained_share``.

    The likelihood has one peak, where its slope is 0. Each pass sums the slopes at evenly spaced
    shares and keeps the gap in which they change sign; the last gap is interpolated.
    """
    spark = scores.sparkSession
    modified, other = F.col("score") / trained_share, (1 - F.col("score")) / (1 - trained_share)

    def slope(share: Column) -> Column:
        mix = share * modified + (1 - share) * other
        return F.sum(F.when(mix > 0, (modified - other) / mix)
                     .otherwise(F.when(modified > other, float("inf")).otherwise(float("-inf"))))

    ends = scores.groupBy("sample_id").agg(
        slope(F.lit(0.0)).alias("low_slope"), slope(F.lit(1.0)).alias("high_slope"),
        F.max(F.abs(F.col("score") - trained_share)).alias("distance"))
    fixed = (F.when(F.col("distance") < 1e-12, trained_share)
             .when(F.col("low_slope") <= 0, 0.0).when(F.col("high_slope") >= 0, 1.0))
    ends = cut_lineage(ends.select("sample_id", fixed.alias("modified_share"), F.lit(0.0).alias("low"),
                                   F.lit(1.0).alias("high"), "low_slope", "high_slope"), spark, "share-ends")
    gaps = ends.where("modified_share is null").drop("modified_share")
    state = gaps.columns
    step = (F.col("high") - F.col("low")) / (TRIED_SHARES + 1)
    for _ in range(PASSES):
        tried = scores.join(broadcast_if_small(gaps), "sample_id").groupBy(*state).agg(
            F.array(*(slope(F.col("low") + i * step) for i in range(1, TRIED_SHARES + 1))).alias("slopes"))
        slopes = F.concat(F.array("low_slope"), "slopes", F.array("high_slope"))
        rising = F.size(F.filter("slopes", lambda s: s > 0))
        gaps = cut_lineage(tried.select(
            "sample_id", (F.col("low") + rising * step).alias("low"), (F.col("low") + (rising + 1) * step).alias("high"),
            F.get(slopes, rising).alias("low_slope"), F.get(slopes, rising + 1).alias("high_slope")), spark, "share-gaps")
    part = F.nanvl(F.col("low_slope") / (F.col("low_slope") - F.col("high_slope")), F.lit(0.5))
    found = gaps.select("sample_id", (F.col("low") + part * (F.col("high") - F.col("low"))).alias("modified_share"))
    return ends.where("modified_share is not null").select("sample_id", "modified_share").unionByName(found)


def corrected_scores(scores: DataFrame, trained_share: float = TRAINED_SHARE) -> DataFrame:
    """Scores as they would be if the model knew each sample's own share of modified sites."""
    scores = cut_lineage(scores.where("score is not null").select(*SAMPLE_SITE_KEY, "score"),
                         scores.sparkSession, "scores")
    share, score = F.col("modified_share"), F.col("score")
    modified, other = share * score / trained_share, (1 - share) * (1 - score) / (1 - trained_share)
    return scores.join(broadcast_if_small(modified_shares(scores, trained_share)), "sample_id").select(
        *SAMPLE_SITE_KEY, "score", "modified_share", F.try_divide(modified, modified + other).alias("corrected_score"))


def share_corrected_scores(spark: SparkSession, base: str) -> DataFrame:
    return corrected_scores(score_sample_reads(spark, base))


def _ranks(shared: DataFrame, score: str) -> DataFrame:
    """Rank of each distinct ``score`` within its pair of samples; equal scores share their mean rank."""
    counts = shared.groupBy("sample_a", "sample_b", score).agg(F.count("*").alias("n"))
    totals = running_totals(counts, score, ["n"], ["sample_a", "sample_b"], descending=False)
    return totals.select("sample_a", "sample_b", score, (F.col("cum_n") - (F.col("n") - 1) / 2).alias(f"rank_{score}"))


def score_agreement(scores: DataFrame, samples: DataFrame, cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Rank correlation and shared calls of every two samples, over the sites scored in both.

    A site's scores are gathered once, at most one per sample, and paired there. The correlation is
    null with fewer than two shared sites, or when one sample's scores there are all equal.
    """
    spark = scores.sparkSession
    gathered = scores.where("score is not null").groupBy(*SITE_KEY).agg(
        F.collect_list(F.struct("sample_id", "score")).alias("scores"))
    pairs = F.transform("scores", lambda a: F.transform(
        F.filter("scores", lambda b: b["sample_id"] > a["sample_id"]),
        lambda b: F.struct(a["sample_id"].alias("sample_a"), b["sample_id"].alias("sample_b"),
                           a["score"].alias("score_a"), b["score"].alias("score_b"))))
    shared = cut_lineage(gathered.select(F.inline(F.flatten(pairs))), spark, "shared-sites")
    ranked = shared.join(_ranks(shared, "score_a"), ["sample_a", "sample_b", "score_a"]).join(
        _ranks(shared, "score_b"), ["sample_a", "sample_b", "score_b"])
    high_a, high_b = (is_high_confidence(F.col(name), cutoff) for name in ("score_a", "score_b"))
    agreed = ranked.groupBy("sample_a", "sample_b").agg(
        F.count("*").alias("n_shared"), F.covar_pop("rank_score_a", "rank_score_b").alias("together"),
        F.sqrt(F.var_pop("rank_score_a")).alias("spread_a"), F.sqrt(F.var_pop("rank_score_b")).alias("spread_b"),
        F.count_if(high_a & high_b).alias("n_high_both"), F.count_if(high_a | high_b).alias("n_high_either"))
    correlation = F.try_divide("together", F.col("spread_a") * F.col("spread_b"))
    # Every two samples are wanted, also those that share no site; this table has a row per sequencing run.
    known = samples.select("sample_id", "cell_line", "protocol")
    a, b = (known.toDF(*(f"{name}_{side}" for name in ("sample", "line", "protocol"))) for side in "ab")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return a.join(b, F.col("sample_a") < F.col("sample_b")).join(agreed, ["sample_a", "sample_b"], "left").select(
        "sample_a", "sample_b", (F.col("line_a") == F.col("line_b")).alias("same_cell_line"),
        (F.col("protocol_a") == F.col("protocol_b")).alias("same_protocol"), zero("n_shared"),
        F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
        .alias("rank_correlation"), zero("n_high_both"), zero("n_high_either"))


def sample_score_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Do replicates agree, and does a sample agree better with another cell line than with its own?"""
    return score_agreement(score_sample_reads(spark, base), read_table(spark, base, "seq_samples"))
