"""Signal-file ingest and the labelled signal-site table.

Ingest parses each line once, persists the classified lines, and writes the site-mean
table and the quarantine next to each other as Parquet. Labelling is a left join on the
site key; the label table is as long as the site table, so the join is a shuffle join
that AQE can split when a key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels, sites
from ..schema import RAW_FEATURES, SITE_KEY
from ..session import cut_lineage, scratch_path
from ..sources.signals import classify_lines, read_signal_text, rejected_lines, signal_reads, site_rows
from ..sources.tables import read_table

SITE_COLUMNS = ["line_id", "transcript_id", "transcript_position", "sequence", "n_reads",
                *RAW_FEATURES]


@dataclass
class IngestResult:
    sites: DataFrame
    rejects: DataFrame
    sites_path: str
    rejects_path: str


def run_signal_ingest(lines: DataFrame, out_dir: str) -> IngestResult:
    """Parse ``lines`` once; write ``out_dir/sites`` and ``out_dir/rejects`` as Parquet."""
    spark = lines.sparkSession
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sites_path, rejects_path = f"{out_dir}/sites", f"{out_dir}/rejects"
        site_rows(classified).write.mode("overwrite").parquet(sites_path)
        rejected_lines(classified).write.mode("overwrite").parquet(rejects_path)
    finally:
        classified.unpersist()
    return IngestResult(spark.read.parquet(sites_path), spark.read.parquet(rejects_path),
                        sites_path, rejects_path)


def signal_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signal_lines")


def parsed_signal_sites(spark: SparkSession, base: str) -> DataFrame:
    """Site rows of the signal lines (no write); see :func:`run_signal_ingest`."""
    return site_rows(classify_lines(signal_lines(spark, base)))


def ingest_signal_lines(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest job into the shared scratch folder and return the written site table."""
    out = scratch_path(spark, "signal_ingest")
    return run_signal_ingest(signal_lines(spark, base), out).sites.select(*SITE_COLUMNS)


def signal_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_lines(classify_lines(signal_lines(spark, base)))


def label_signal_sites(spark: SparkSession, base: str) -> DataFrame:
    site_table = parsed_signal_sites(spark, base)
    return labels.attach_labels(site_table, read_table(spark, base, "site_labels")).select(
        *SITE_COLUMNS, "gene_id", "label")


def run_label_signal_sites(sites_df: DataFrame, labels_df: DataFrame, out_dir: str
                           ) -> tuple[DataFrame, int]:
    """Write the labelled site table to ``out_dir`` and report the unlabelled site rows."""
    spark = sites_df.sparkSession
    labelled = labels.attach_labels(sites_df, labels_df).select(*SITE_COLUMNS, "gene_id", "label")
    labelled.write.mode("overwrite").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written, written.where(F.col("label").isNull()).count()


def sites_of_class(spark: SparkSession, base: str, label: int = 1) -> DataFrame:
    return label_signal_sites(spark, base).where(F.col("label") == label)


def preview_signal_sites(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First ``n`` site rows in key order; Spark keeps only a top-n per task."""
    cols = [c for c in SITE_COLUMNS if c != "n_reads"]
    return parsed_signal_sites(spark, base).select(*cols).orderBy(
        "transcript_id", "transcript_position", "sequence", "line_id").limit(n)


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per stage of ingest and labelling, computed in one pass per table."""
    classified = classify_lines(signal_lines(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    line_counts = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("rejected_lines"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid_lines"))
    site_table = site_rows(classified)
    site_counts = site_table.agg(
        F.count(F.lit(1)).alias("site_rows"),
        F.count_distinct(*SITE_KEY).alias("distinct_sites"))
    label_table = read_table(spark, base, "site_labels")
    labelled = labels.attach_labels(site_table, label_table)
    label_counts = labelled.agg(F.count(F.lit(1)).alias("labelled_rows"),
                                F.count_if(F.col("label").isNull()).alias("unlabelled_rows"))
    n_labels = label_table.agg(F.count(F.lit(1)).alias("label_rows"))
    parts = [_as_stage_rows(line_counts), _as_stage_rows(site_counts), _as_stage_rows(n_labels),
             _as_stage_rows(label_counts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_stage_rows(counts: DataFrame) -> DataFrame:
    """One-row aggregate -> one (stage, n_rows) row per column."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("n_rows"))
        for c in counts.columns])))


def signal_vs_label_reads(spark: SparkSession, base: str) -> DataFrame:
    """Per site: reads and feature_6 mean from the signal lines against the read table."""
    sig = parsed_signal_sites(spark, base).groupBy(*SITE_KEY).agg(
        F.sum("n_reads").cast("bigint").alias("signal_reads"),
        (F.sum(F.col("feature_6") * F.col("n_reads")) / F.sum("n_reads")).alias("_sig_f6"))
    tab = sites.aggregate_labelled_sites(read_table(spark, base, "labelled_reads")).select(
        *SITE_KEY, F.col("n_reads").alias("table_reads"), F.col("feature_6").alias("_tab_f6"))
    j = sig.join(tab, SITE_KEY, "full_outer")
    a, b = F.col("_sig_f6"), F.col("_tab_f6")
    diff = F.when(a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b),
                  F.lit(None).cast("double")).otherwise(a - b)
    return j.select(*SITE_KEY, "signal_reads", "table_reads", diff.alias("diff_feature_6"))


@dataclass
class ReadTable:
    """What ``build_labelled_reads`` wrote, and what it set aside."""
    reads: DataFrame
    rejects: DataFrame
    n_unlabelled_reads: int


def build_labelled_reads(spark: SparkSession, files: str, site_labels: DataFrame, out_dir: str) -> ReadTable:
    """Turn gzipped signal files into the flat labelled read table, one row per read and label row.

    Writes ``reads`` and, with their file and reason, the rejected lines as ``rejects`` to new
    folders in ``out_dir``. Reads of sites without a label are left out and counted. NaN becomes
    null; repeated lines, reads and label rows multiply. Sites meet their labels before their reads
    are spread out, so that few rows are shuffled.
    """
    known = site_labels.where(F.col("label").isNotNull()).select(*SITE_KEY, "gene_id", "label")
    lines = classify_lines(read_signal_text(spark, files)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_lines(lines).write.parquet(f"{out_dir}/rejects")
        joined = cut_lineage(signal_reads(lines).join(known, SITE_KEY, "left"), spark, "labelled-records")
    finally:
        lines.unpersist()
    n_unlabelled = joined.where(F.col("label").isNull()).agg(F.sum(F.size("reads"))).first()[0] or 0
    reads = joined.where(F.col("label").isNotNull()).select(
        *SITE_KEY, "gene_id", "label", F.explode("reads").alias("read"))
    value = lambda i: F.nanvl(F.col("read")[i], F.lit(None).cast("double"))
    (reads.select(*SITE_KEY, "gene_id", F.col("label").cast("int").alias("label"),
                  *(value(i).alias(name) for i, name in enumerate(RAW_FEATURES)))
     .write.parquet(f"{out_dir}/reads"))
    return ReadTable(spark.read.parquet(f"{out_dir}/reads"), spark.read.parquet(f"{out_dir}/rejects"),
                     int(n_unlabelled))
