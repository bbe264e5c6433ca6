"""Score every site of every sequencing sample with the deployed model, and report on it.

Plan: scan ``sample_reads`` (only the key, gene, k-mer and nine feature columns reach the
scan) -> one hash aggregation per (sample, site) with map-side combine -> kernel margin in
Arrow batches -> calibrated probability. Reports aggregate that small per-site table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.features import is_high_confidence
from ..functions.scores import kernel_margin, platt_probability
from ..operators.joins import broadcast_if_small
from ..operators.sites import aggregate_sample_sites
from ..schema import HIGH_CONFIDENCE_CUTOFF, SAMPLE_SITE_KEY
from ..sources.models import SavedModel, deployed_model
from ..session import cut_lineage
from ..sources.tables import TABLE_COLUMNS, bind_columns, read_reads_csv, read_table

SCORE_COLUMNS = SAMPLE_SITE_KEY + ["score"]
ANNOTATED_COLUMNS = ["sample_id", "gene_id", "sequence", "transcript_id",
                     "transcript_position", "score"]


def sample_sites(spark: SparkSession, base: str) -> DataFrame:
    return aggregate_sample_sites(read_table(spark, base, "sample_reads"))


def add_kernel_scores(spark: SparkSession, sites: DataFrame, model: SavedModel) -> DataFrame:
    """Append ``margin`` and calibrated ``score`` (null when a mean is null or NaN)."""
    margin = kernel_margin(spark, model, [F.col(c) for c in model.features])
    with_margin = sites.withColumn("margin", margin)
    return with_margin.withColumn("score", platt_probability(F.col("margin"), model))


def scored_sample_sites(spark: SparkSession, base: str) -> DataFrame:
    """Per-(sample, site) aggregate plus the deployed model's ``margin`` and ``score``."""
    model = deployed_model(spark, base)
    return add_kernel_scores(spark, sample_sites(spark, base), model)


def score_sample_reads(spark: SparkSession, base: str) -> DataFrame:
    return scored_sample_sites(spark, base).select(*SCORE_COLUMNS)


def annotated_site_scores(spark: SparkSession, base: str) -> DataFrame:
    return scored_sample_sites(spark, base).select(*ANNOTATED_COLUMNS)


def high_confidence_sites(spark: SparkSession, base: str,
                          cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    return score_sample_reads(spark, base).where(is_high_confidence(F.col("score"), cutoff))


def mean_score_by_position(spark: SparkSession, base: str) -> DataFrame:
    scored = score_sample_reads(spark, base).where(F.col("score").isNotNull())
    return scored.groupBy("transcript_position").agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_sites"))


def mean_score_by_kmer(spark: SparkSession, base: str,
                       cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    scored = annotated_site_scores(spark, base).where(
        F.col("sequence").isNotNull() & F.col("score").isNotNull())
    return scored.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg("score").alias("mean_score"),
        F.count_if(is_high_confidence(F.col("score"), cutoff)).alias("n_high"))


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, base, "seq_samples"))


def cell_line_site_scores(spark: SparkSession, base: str,
                          cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Direct-RNA replicates of each cell line combined per site."""
    samples = _samples(spark, base).where(F.col("protocol") == "direct_rna") \
        .select("sample_id", "cell_line")
    scored = score_sample_reads(spark, base).where(F.col("score").isNotNull())
    joined = scored.join(samples, "sample_id")
    return joined.groupBy("cell_line", "transcript_id", "transcript_position").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.count_if(is_high_confidence(F.col("score"), cutoff)).alias("n_high"))


def cell_line_specific_sites(spark: SparkSession, base: str,
                             cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Sites that look modified in one cell line and not in another that scored them.

    One row per site and ordered pair of cell lines. A site's scores, one per cell line, are
    gathered once, so the sites are scored and shuffled once and not joined to themselves.
    """
    line = F.struct("cell_line", "mean_score")
    high = is_high_confidence(F.col("mean_score"), cutoff)
    sites = cell_line_site_scores(spark, base).groupBy("transcript_id", "transcript_position").agg(
        F.collect_list(F.when(high, line)).alias("highs"),
        F.collect_list(F.when(~high, line)).alias("lows"))
    pairs = sites.withColumn("high", F.explode("highs")).withColumn("low", F.explode("lows"))
    return pairs.select(
        "transcript_id", "transcript_position",
        F.col("high.cell_line").alias("high_cell_line"), F.col("low.cell_line").alias("low_cell_line"),
        F.col("high.mean_score").alias("high_score"), F.col("low.mean_score").alias("low_score"),
        (F.col("high.mean_score") - F.col("low.mean_score")).alias("difference"))


def gene_site_summary(spark: SparkSession, base: str,
                      cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    """Per (sample, gene). Partial aggregation before the exchange keeps a hot gene cheap."""
    scored = annotated_site_scores(spark, base).where(F.col("gene_id").isNotNull())
    return scored.groupBy("sample_id", "gene_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("score").alias("n_scored"),
        F.count_if(is_high_confidence(F.col("score"), cutoff)).alias("n_high"),
        F.max("score").alias("max_score"))


def top_sites_per_sample(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` sites per sample; Spark limits each sample map-side before the shuffle."""
    scored = annotated_site_scores(spark, base).where(F.col("score").isNotNull())
    w = Window.partitionBy("sample_id").orderBy(
        F.col("score").desc(), F.col("transcript_id").asc(), F.col("transcript_position").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("sample_id", F.col("rank").cast("int"), "gene_id", "sequence",
                         "transcript_id", "transcript_position", "score")


def score_summary_by_sample(spark: SparkSession, base: str,
                            cutoff: float = HIGH_CONFIDENCE_CUTOFF) -> DataFrame:
    per_sample = score_sample_reads(spark, base).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("score").alias("n_scored"),
        F.count_if(is_high_confidence(F.col("score"), cutoff)).alias("n_high"),
        F.avg("score").alias("mean_score"))
    samples = _samples(spark, base).select("sample_id", "sample_name", "protocol")
    return per_sample.join(samples, "sample_id", "left").select(
        "sample_id", "sample_name", "protocol", "n_sites", "n_scored", "n_high",
        F.try_divide(F.col("n_high").cast("double"), F.col("n_scored")).alias("high_fraction"),
        "mean_score")


def write_sample_scores(scores: DataFrame, out_dir: str, files_per_sample: int = 16) -> None:
    """One CSV folder per sample (``sample_id=<id>/``), header transcript_id,transcript_position,score.

    Rows are spread over ``files_per_sample`` hash buckets of the site within each sample, so
    a sample holding a large share of all sites is written by that many tasks, not one.
    """
    bucket = F.pmod(F.xxhash64("transcript_id", "transcript_position"), F.lit(files_per_sample))
    (scores.select(*SCORE_COLUMNS).repartition("sample_id", bucket)
     .write.mode("overwrite").partitionBy("sample_id").option("header", True).csv(out_dir))


def run_score_sample_reads(spark: SparkSession, reads_path: str, model_dir: str,
                           out_dir: str, reads_format: str = "parquet") -> DataFrame:
    """Job entry point: score the reads at ``reads_path`` (Parquet, or a headed CSV with
    ``reads_format="csv"``) with the deployed model kept in ``model_dir`` (a folder with
    ``classifier_models`` and ``support_vectors`` tables) and write per-sample CSV folders
    to ``out_dir``."""
    if reads_format == "csv":
        reads = read_reads_csv(spark, reads_path)
    else:
        reads = bind_columns(spark.read.parquet(reads_path), TABLE_COLUMNS["sample_reads"],
                             "sample_reads")
    model = deployed_model(spark, model_dir)
    scores = add_kernel_scores(spark, aggregate_sample_sites(reads), model).select(*SCORE_COLUMNS)
    write_sample_scores(scores, out_dir)
    return scores


def write_annotated_scores(annotated: DataFrame, out_dir: str) -> None:
    annotated.select(*ANNOTATED_COLUMNS).write.mode("overwrite").option("header", True).csv(out_dir)




def score_read_file(spark: SparkSession, path: str, model_dir: str, out_dir: str) -> DataFrame:
    """Score the sites of a headed per-read CSV that names no sample, and write them as CSV to ``out_dir``.

    All reads of a site count together. Columns are taken by name; a missing one is an error. Rows
    without a transcript or a position belong to no site and are left out.
    """
    reads = read_reads_csv(spark, path).withColumn("sample_id", F.lit(0).cast("bigint"))
    scored = add_kernel_scores(spark, aggregate_sample_sites(reads), deployed_model(spark, model_dir))
    scored = cut_lineage(scored.select("transcript_id", "transcript_position", "score"), spark, "file-scores")
    (scored.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out_dir))
    return scored
