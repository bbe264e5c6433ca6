"""Queries over the labelled tables: validated inputs, site aggregates, model inputs,
saved-model scores of labelled sites and their evaluation.

Each function takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected except model parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import features as feat
from ..functions.features import apply_threshold
from ..functions.scores import kernel_margin, logistic_score, platt_probability, scaled_inputs
from ..operators import design, labels, metrics, sites
from ..schema import SAMPLE_SITE_KEY, SITE_KEY
from ..session import cut_lineage
from ..sources.models import all_models, deployed_model, load_models, load_support_vectors, \
    named_model, validate_models
from ..sources.tables import read_table

LOGISTIC_MODEL = "logistic_23"


# -- validated inputs --------------------------------------------------------------------

def load_site_labels(spark: SparkSession, base: str) -> DataFrame:
    return labels.clean_site_labels(read_table(spark, base, "site_labels"))


def duplicate_label_keys(spark: SparkSession, base: str) -> DataFrame:
    return labels.duplicate_label_keys(read_table(spark, base, "site_labels"))


def load_labelled_reads(spark: SparkSession, base: str) -> DataFrame:
    return labels.clean_labelled_reads(read_table(spark, base, "labelled_reads"))


def reads_of_labelled_genes(spark: SparkSession, base: str) -> DataFrame:
    return labels.reads_of_labelled_genes(read_table(spark, base, "labelled_reads"),
                                          read_table(spark, base, "site_labels"))


def conflicting_label_sites(spark: SparkSession, base: str) -> DataFrame:
    return labels.conflicting_label_sites(read_table(spark, base, "labelled_reads"))


# -- site aggregates and model inputs ----------------------------------------------------

def labelled_sites(spark: SparkSession, base: str) -> DataFrame:
    return sites.aggregate_labelled_sites(read_table(spark, base, "labelled_reads"))


def aggregate_labelled_sites(spark: SparkSession, base: str) -> DataFrame:
    return labelled_sites(spark, base).select(
        "transcript_id", "transcript_position", "gene_id", "label", "n_reads",
        *[f"feature_{i}" for i in range(1, 10)])


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    reads = read_table(spark, base, "labelled_reads")
    return labels.class_counts(reads, sites.aggregate_labelled_sites(reads))


def distinct_genes(spark: SparkSession, base: str) -> DataFrame:
    return labels.distinct_genes(labelled_sites(spark, base))


def engineered_site_features(spark: SparkSession, base: str) -> DataFrame:
    return design.engineered_site_features(labelled_sites(spark, base))


def model_design_matrix(spark: SparkSession, base: str) -> DataFrame:
    return design.design_matrix(labelled_sites(spark, base))


def balanced_class_weights(spark: SparkSession, base: str) -> DataFrame:
    return design.balanced_class_weights(model_design_matrix(spark, base))


# -- per-sample-site signal features -----------------------------------------------------

def _sample_site_features(spark: SparkSession, base: str, cols: dict) -> DataFrame:
    s = sites.aggregate_sample_sites(read_table(spark, base, "sample_reads"))
    return s.select(*SAMPLE_SITE_KEY, *[c.alias(n) for n, c in cols.items()])


def position_averages(spark: SparkSession, base: str) -> DataFrame:
    return _sample_site_features(spark, base, feat.position_averages())


def center_flank_ratios(spark: SparkSession, base: str) -> DataFrame:
    return _sample_site_features(spark, base, feat.center_flank_ratios())


def signal_ranges(spark: SparkSession, base: str) -> DataFrame:
    return _sample_site_features(spark, base, feat.signal_ranges())


def center_interactions(spark: SparkSession, base: str) -> DataFrame:
    return _sample_site_features(spark, base, feat.center_interactions())


def center_squares(spark: SparkSession, base: str) -> DataFrame:
    return _sample_site_features(spark, base, feat.center_squares())


# -- saved models on labelled sites ------------------------------------------------------

def validate_saved_models(spark: SparkSession, base: str) -> DataFrame:
    return validate_models(load_models(spark, base), read_table(spark, base, "support_vectors"))


def scale_site_features(spark: SparkSession, base: str) -> DataFrame:
    model = named_model(spark, base, LOGISTIC_MODEL)
    s = labelled_sites(spark, base)
    return s.select(*SITE_KEY, F.array(*scaled_inputs(model)).alias("scaled"))


def logistic_site_scores(spark: SparkSession, base: str) -> DataFrame:
    model = named_model(spark, base, LOGISTIC_MODEL)
    s = labelled_sites(spark, base)
    return s.select(*SITE_KEY, "gene_id", "label", logistic_score(model).alias("score"))


def thresholded_site_calls(spark: SparkSession, base: str) -> DataFrame:
    model = named_model(spark, base, LOGISTIC_MODEL)
    s = labelled_sites(spark, base).select(*SITE_KEY, "label", logistic_score(model).alias("score"))
    return s.withColumn("prediction", apply_threshold(F.col("score"), float(model.threshold)))


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_counts(metrics.evaluation_rows(thresholded_site_calls(spark, base)))


def threshold_metrics(spark: SparkSession, base: str) -> DataFrame:
    return metrics.threshold_metrics(metrics.evaluation_rows(thresholded_site_calls(spark, base)))


def class_report(spark: SparkSession, base: str) -> DataFrame:
    return metrics.class_report(metrics.evaluation_rows(thresholded_site_calls(spark, base)))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(logistic_site_scores(spark, base))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.approx_roc_auc(logistic_site_scores(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return metrics.average_precision(logistic_site_scores(spark, base))


def precision_recall_table(spark: SparkSession, base: str) -> DataFrame:
    return metrics.precision_recall_table(logistic_site_scores(spark, base)).select(
        "threshold", "n_called", "tp", "precision", "recall")


def best_f1_threshold(spark: SparkSession, base: str) -> DataFrame:
    return metrics.best_f1_threshold(logistic_site_scores(spark, base))


def svm_site_labels(spark: SparkSession, base: str) -> DataFrame:
    model = deployed_model(spark, base)
    s = labelled_sites(spark, base).select(*SITE_KEY, "label", *model.features)
    s = s.withColumn("margin", kernel_margin(spark, model))
    return s.select(*SITE_KEY, "label", "margin",
                    platt_probability(F.col("margin"), model).alias("score"),
                    F.when(F.col("margin").isNull(), F.lit(None).cast("int"))
                    .otherwise((F.col("margin") > 0).cast("int")).alias("prediction"))


def model_scores_long(spark: SparkSession, base: str) -> DataFrame:
    """Every saved model's score and call on the labelled sites, one row per (model, site),
    restricted to sites with a 0/1 label that every model scores."""
    models = all_models(spark, base)
    s = labelled_sites(spark, base).where(F.col("label").isin(0.0, 1.0))
    entries = []
    for i, m in enumerate(models):
        if m.kind == "logistic":
            sc = logistic_score(m)
            s = s.withColumn(f"_s{i}", sc)
            pred = apply_threshold(F.col(f"_s{i}"), float(m.threshold))
        else:
            s = s.withColumn(f"_m{i}", kernel_margin(spark, m, [F.col(c) for c in m.features]))
            s = s.withColumn(f"_s{i}", platt_probability(F.col(f"_m{i}"), m))
            pred = (F.col(f"_m{i}") > 0).cast("int")
        entries.append(F.struct(F.lit(m.model_name).alias("model_name"),
                                F.col(f"_s{i}").alias("score"), pred.alias("prediction")))
    complete = F.lit(True)
    for i in range(len(models)):
        complete = complete & F.col(f"_s{i}").isNotNull() & ~F.isnan(F.col(f"_s{i}"))
    s = s.where(complete)
    return s.select(*SITE_KEY, "label", F.inline(F.array(*entries)))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every model are written once to the shared folder, then read by both the
    confusion counts and the curve summary, so no kernel sum runs twice."""
    scored = cut_lineage(model_scores_long(spark, base), spark, "model_scores")
    return metrics.compare_models(scored)


def support_vector_table(spark: SparkSession, base: str) -> DataFrame:
    return load_support_vectors(spark, base)
