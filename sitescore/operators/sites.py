"""Collapse per-read tables into one row per site.

Aggregation is the only shuffle of the scoring path. Every aggregate here is algebraic
(count, sum, avg, min), so Spark combines map-side before the exchange and a highly
expressed gene costs no more than its number of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import RAW_FEATURES, SAMPLE_SITE_KEY, SITE_KEY


def null_nan(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def normalized_sequence(c: Column) -> Column:
    """K-mer with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def feature_means(features=RAW_FEATURES) -> list[Column]:
    """Mean of the non-null, non-NaN values of each feature; null when there are none."""
    return [F.avg(null_nan(c)).alias(c) for c in features]


def aggregate_sample_sites(reads: DataFrame) -> DataFrame:
    """One row per (sample, site): read count, gene, normalised k-mer and nine means."""
    keyed = reads.where(F.col("sample_id").isNotNull() & F.col("transcript_id").isNotNull()
                        & F.col("transcript_position").isNotNull())
    return keyed.groupBy(*SAMPLE_SITE_KEY).agg(
        F.min("gene_id").alias("gene_id"),
        F.min(normalized_sequence(F.col("sequence"))).alias("sequence"),
        F.count(F.lit(1)).alias("n_reads"),
        *feature_means(),
    )


def aggregate_labelled_sites(reads: DataFrame) -> DataFrame:
    """One row per site: gene, mean read label (a fraction when reads disagree), means.

    Idempotent apart from ``n_reads``: aggregating its own output returns it unchanged.
    """
    keyed = reads.where(F.col("transcript_id").isNotNull()
                        & F.col("transcript_position").isNotNull())
    return keyed.groupBy(*SITE_KEY).agg(
        F.min("gene_id").alias("gene_id"),
        F.avg(F.col("label").cast("double")).alias("label"),
        F.count(F.lit(1)).alias("n_reads"),
        *feature_means(),
    )
