"""Label tables and labelled reads: validation, audits and the site-label join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import RAW_FEATURES, SITE_KEY
from .joins import restrict_to_groups

LABEL_COLUMNS = ["gene_id", "transcript_id", "transcript_position", "label"]


def _usable_label_row() -> "F.Column":
    return (F.col("transcript_id").isNotNull() & F.col("transcript_position").isNotNull()
            & F.col("label").isin(0, 1))


def clean_site_labels(labels: DataFrame) -> DataFrame:
    """Distinct usable label rows with ``n_copies``, the identical usable rows each stands for.

    Two rows of one site that differ in label or gene both stay, so the output is not
    unique by site; text is kept exactly as written.
    """
    usable = labels.where(_usable_label_row())
    return usable.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")) \
        .select(*LABEL_COLUMNS, "n_copies")


def site_label_rejects(labels: DataFrame) -> DataFrame:
    """Label rows set aside, with the first failing rule as ``reason``."""
    reason = (F.when(F.col("transcript_id").isNull() | F.col("transcript_position").isNull(),
                     "missing_key")
              .when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), "bad_label"))
    return labels.withColumn("reason", reason).where(F.col("reason").isNotNull())


def duplicate_label_keys(labels: DataFrame) -> DataFrame:
    """Site keys with two or more label rows; ``conflicting`` when labels or genes differ."""
    keyed = labels.where(F.col("transcript_id").isNotNull()
                         & F.col("transcript_position").isNotNull())
    g = keyed.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("label").alias("n_labels"),
        F.count_distinct("gene_id").alias("_n_genes"))
    return g.where(F.col("n_rows") >= 2).select(
        *SITE_KEY, "n_rows", "n_labels",
        ((F.col("n_labels") > 1) | (F.col("_n_genes") > 1)).alias("conflicting"))


def _usable_read() -> "F.Column":
    return (F.col("transcript_id").isNotNull() & F.col("transcript_position").isNotNull()
            & F.col("label").isin(0, 1))


def clean_labelled_reads(reads: DataFrame) -> DataFrame:
    """Usable labelled reads, repeats kept; NaN features become null."""
    cols = ["transcript_id", "transcript_position", "gene_id", "label"]
    return reads.where(_usable_read()).select(
        *cols, *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in RAW_FEATURES])


def labelled_read_rejects(reads: DataFrame) -> DataFrame:
    return reads.where(~F.coalesce(_usable_read(), F.lit(False)))


def reads_of_labelled_genes(reads: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled reads whose gene appears in the label table, each read once (semi-join)."""
    return restrict_to_groups(reads.where(F.col("gene_id").isNotNull()), labels, "gene_id")


def conflicting_label_sites(reads: DataFrame) -> DataFrame:
    """Sites whose reads carry both labels."""
    keyed = reads.where(F.col("transcript_id").isNotNull()
                        & F.col("transcript_position").isNotNull())
    g = keyed.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("_n_negative"),
        F.count("label").alias("_n_labelled"))
    return g.where((F.col("n_positive") > 0) & (F.col("_n_negative") > 0)).select(
        *SITE_KEY, "n_reads", "n_positive",
        (F.col("n_positive") / F.col("_n_labelled")).alias("label_mean"))


def attach_labels(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join of site rows to label rows on the site key (both sides non-null).

    Unlabelled sites stay with null gene and label; a key listed twice gives two rows.
    The label table is as long as the site table, so the join is left to AQE (sort-merge
    with skew splitting), never forced to broadcast.
    """
    lab = labels.where(F.col("transcript_id").isNotNull()
                       & F.col("transcript_position").isNotNull()) \
        .select(*SITE_KEY, "gene_id", "label")
    return sites.join(lab, SITE_KEY, "left")


def class_counts(reads: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows per label among reads and among aggregated sites (mean label), nulls ignored."""
    r = reads.where(F.col("label").isNotNull()).groupBy(
        F.col("label").cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    s = sites.where(F.col("label").isNotNull()).groupBy(
        F.col("label").cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return r.select(F.lit("reads").alias("level"), "label", "n").unionByName(
        s.select(F.lit("sites").alias("level"), "label", "n"))


def distinct_genes(sites: DataFrame) -> DataFrame:
    """Non-null genes of the site table with their site and fully-positive site counts."""
    return sites.where(F.col("gene_id").isNotNull()).groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count_if(F.col("label") == 1).alias("n_positive"))
