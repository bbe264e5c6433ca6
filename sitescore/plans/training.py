"""Model fitting queries and the two end-to-end training jobs.

* Logistic job: labelled reads -> sites -> 23 inputs -> 70/30 gene split -> SMOTE-ENN on
  the training side -> robust scaling fitted on the resampled rows -> balanced L2 fit ->
  test-site scores, best-F1 threshold and metrics.
* Support-vector job: signal lines + labels -> labelled sites -> 80/20 gene split ->
  first/last negative slices -> calibrated RBF models -> comparison on held-out genes.
"""

from __future__ import annotations

import datetime
import functools
import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import kernel_margin, platt_probability
from ..operators import classifiers, metrics, sampling, scaling
from ..operators.design import balanced_class_weights
from ..operators.ranking import hash_rank
from ..operators.resampling import with_row_ids
from ..schema import MODEL_FEATURES, RAW_FEATURES, SAMPLE_SITE_KEY, SITE_KEY
from ..session import cut_lineage, scratch_path
from ..sources.models import SavedModel, deployed_model, save_models
from .labelled import model_design_matrix, svm_site_labels
from .resampling import run_smote_enn, training_design_rows
from .sample_scores import sample_sites, write_sample_scores
from .sampling import ROW_ID, TRAINING_COLUMNS, marked_signal_rows, tuning_sample



def raw_array():
    """The nine raw means as one array column, in model order."""
    return F.array(*[F.col(c) for c in RAW_FEATURES])


# -- scaler ------------------------------------------------------------------------------

def fit_robust_scaler(spark: SparkSession, base: str) -> DataFrame:
    return scaling.fit_robust_scaler(model_design_matrix(spark, base), MODEL_FEATURES)


def approx_robust_scaler(spark: SparkSession, base: str) -> DataFrame:
    return scaling.fit_robust_scaler_approx(model_design_matrix(spark, base), MODEL_FEATURES)


# -- logistic ----------------------------------------------------------------------------

def _coefficient_table(spark: SparkSession, theta: np.ndarray, names: list[str]) -> DataFrame:
    rows = [("intercept", 0, float(theta[-1]))] + [
        (n, i + 1, float(v)) for i, (n, v) in enumerate(zip(names, theta[:-1]))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def fit_logistic_model(rows: DataFrame, c: float = 1.0, name: str = "logistic_23",
                       model_id: int = 0) -> SavedModel:
    """Robust scaler from ``rows``, then the balanced, fully penalised L2 fit on them."""
    center, scale = scaling.collect_scaler(scaling.fit_robust_scaler(rows, MODEL_FEATURES))
    scaled = rows.select("label", scaling.scale_array(F.col("features"), center, scale)
                         .alias("z"))
    weights = classifiers.class_weights(rows)
    theta = classifiers.fit_logistic_l2(scaled, "z", len(MODEL_FEATURES), c, weights)
    return SavedModel(model_id=model_id, model_name=name, kind="logistic",
                      features=list(MODEL_FEATURES), intercept=float(theta[-1]),
                      center=center, scale=scale, coef=[float(v) for v in theta[:-1]])


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    model = fit_logistic_model(model_design_matrix(spark, base))
    save_models(spark, [model], scratch_path(spark, "logistic_model"))
    theta = np.r_[model.coef, model.intercept]
    return _coefficient_table(spark, theta, MODEL_FEATURES)


def fit_linear_svm(spark: SparkSession, base: str) -> DataFrame:
    rows = model_design_matrix(spark, base).select(
        "label", F.slice("features", 1, len(RAW_FEATURES)).alias("x"))
    theta = classifiers.fit_linear_svm(rows, "x", len(RAW_FEATURES), 1.0)
    return _coefficient_table(spark, theta, RAW_FEATURES)


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    rows = svm_site_labels(spark, base).where(
        F.col("label").isin(0.0, 1.0) & F.col("margin").isNotNull())
    a, b, n_pos, n_neg = classifiers.fit_platt(
        rows.select("margin", F.col("label").cast("int").alias("label")))
    return spark.createDataFrame([(a, b, n_pos, n_neg)],
                                 "platt_a double, platt_b double, n_pos bigint, n_neg bigint")


# -- support-vector models ---------------------------------------------------------------

def complete_raw(rows: DataFrame) -> DataFrame:
    """Rows whose nine means are all present and finite; a kernel fit cannot use others."""
    ok = F.lit(True)
    for c in RAW_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))
    return rows.where(ok)


def _with_folds(rows: DataFrame, seed: int, k: int = 5) -> DataFrame:
    return sampling.stratified_folds(rows, ["line_id", "transcript_id", "transcript_position",
                                            "gene_id"], k, seed)


def fit_rbf_model(rows: DataFrame, seed: int, c: float = 100.0, gamma: float = 0.01,
                  model_id: int = 0, name: str = "rbf_svm") -> SavedModel:
    folded = _with_folds(complete_raw(rows).withColumn("x", raw_array()), seed)
    return classifiers.fit_calibrated_rbf(folded, "x", RAW_FEATURES, c, gamma, seed,
                                          model_id=model_id, model_name=name)


def svm_training_set(spark: SparkSession, base: str, side: str, n: int = 16000,
                     seed: int = 42, marked: DataFrame | None = None) -> DataFrame:
    marked = marked if marked is not None else marked_signal_rows(spark, base)
    train = marked.where(F.col("split") == "train").select(*TRAINING_COLUMNS, "sequence")
    return sampling.undersample(train, ROW_ID, n=n, side=side, seed=seed) \
        .select(*TRAINING_COLUMNS)


def fit_rbf_svm(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the first-slice training set; one row per support vector of the result."""
    rows = cut_lineage(svm_training_set(spark, base, "first"), spark, "rbf_training")
    model = fit_rbf_model(rows, seed=42, name="rbf_first_slice")
    out = [(model.model_name, i, float(a), [float(v) for v in vec], model.intercept,
            model.gamma, model.platt_a, model.platt_b)
           for i, (a, vec) in enumerate(zip(model.dual_coef, model.vectors))]
    return spark.createDataFrame(out, "model_name string, sv_id bigint, dual_coef double, "
                                      "vector array<double>, intercept double, gamma double, "
                                      "platt_a double, platt_b double")


def svm_grid_search(spark: SparkSession, base: str) -> DataFrame:
    rows = cut_lineage(complete_raw(_with_folds(tuning_sample(spark, base), 42))
                       .withColumn("x", raw_array()), spark, "tuning_rows")
    table = classifiers.grid_search(rows, "x", len(RAW_FEATURES))
    best = table[table["best"]].iloc[0]
    if best["kernel"] == "rbf":
        classifiers.fit_calibrated_rbf(rows, "x", RAW_FEATURES, best["c"], best["gamma"], 42)
    else:
        classifiers.fit_linear_svm(rows, "x", len(RAW_FEATURES), best["c"])
    return spark.createDataFrame(table.to_dict("records"),
                                 "kernel string, c double, gamma double, mean_accuracy double, "
                                 "std_accuracy double, best boolean")


def _with_kernel_scores(spark: SparkSession, model: SavedModel, sites: DataFrame) -> DataFrame:
    return sites.withColumn("margin", kernel_margin(spark, model)) \
        .withColumn("score", platt_probability(F.col("margin"), model))


def _split_signal_rows(spark: SparkSession, base: str, splits: str | None = None) -> DataFrame:
    """Labelled signal sites marked train or test, written once; no gene is on both sides."""
    marked = cut_lineage(marked_signal_rows(spark, base, splits=splits), spark, "svm_marked_rows")
    audit = sampling.overlap_audit(marked).collect()[0]
    if audit["n_overlap"] != 0:
        raise RuntimeError(f"gene leak: {audit['n_overlap']} genes on both sides")
    return marked


def fit_slice_models(spark: SparkSession, base: str, marked: DataFrame, n: int = 16000
                     ) -> list[SavedModel]:
    """Calibrated RBF models of the first and the last slice of negatives; the last is deployed."""
    models = []
    for side, seed, name, mid in (("first", 42, "first_slice", 1), ("last", 1, "last_slice", 2)):
        rows = cut_lineage(svm_training_set(spark, base, side, n, 42, marked), spark,
                           f"svm_{side}_rows")
        models.append(fit_rbf_model(rows, seed=seed, model_id=mid, name=name))
    models[-1].deployed = True
    return models


def compare_on_test_genes(spark: SparkSession, models: list[SavedModel], marked: DataFrame
                          ) -> DataFrame:
    """Counts and metrics of each model over all labelled test rows.

    A row that misses a mean has no margin: it is called 0 and left out of the curves.
    """
    test = marked.where((F.col("split") == "test") & F.col("label").isNotNull())
    columns = ["model_name", "label", "margin", "score", "prediction"]
    scored = [_with_kernel_scores(spark, model, test)
              .withColumn("prediction", F.coalesce((F.col("margin") > 0).cast("int"), F.lit(0)))
              .withColumn("model_name", F.lit(model.model_name)).select(*columns)
              for model in models]
    both = cut_lineage(functools.reduce(DataFrame.unionByName, scored), spark, "svm_test_scores")
    counts = metrics.counts_to_metrics(metrics.confusion_counts(both, ["model_name"]))
    curves = metrics._curve_summary(both, ["model_name"]).select(
        "model_name", "roc_auc", "average_precision")
    return counts.join(curves, "model_name", "left").select(
        "model_name", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
        "roc_auc", "average_precision")


def train_svm_models(spark: SparkSession, base: str, out_dir: str | None = None,
                     n: int = 16000, splits: str | None = None) -> DataFrame:
    """Two calibrated RBF models, saved for scoring in ``out_dir`` and compared on held-out genes.

    ``splits`` is the folder of a table of gene splits to share with other jobs.
    """
    marked = _split_signal_rows(spark, base, splits)
    models = fit_slice_models(spark, base, marked, n)
    save_models(spark, models, out_dir or scratch_path(spark, "svm_models"))
    return compare_on_test_genes(spark, models, marked)


def train_save_and_score(spark: SparkSession, base: str, out_dir: str | None = None,
                         n: int = 16000) -> DataFrame:
    """Train on signal lines, save the models, load the deployed one and score all sample sites.

    ``out_dir/models`` holds the models of the latest run and ``out_dir/scores`` the scores as
    CSV per sample. A site that misses a mean has neither margin nor score.
    """
    out_dir = out_dir or scratch_path(spark, "trained_scores")
    save_models(spark, fit_slice_models(spark, base, _split_signal_rows(spark, base), n),
                f"{out_dir}/models")
    model = deployed_model(spark, f"{out_dir}/models")
    scored = cut_lineage(_with_kernel_scores(spark, model, sample_sites(spark, base))
                         .select(*SAMPLE_SITE_KEY, "margin", "score"), spark, "trained_site_scores")
    write_sample_scores(scored, f"{out_dir}/scores")
    return scored


def _design_score(model: SavedModel) -> Column:
    """Probability of a row of the design matrix under a logistic model; null if it isn't a number."""
    z = scaling.scale_array(F.col("features"), model.center, model.scale)
    margin = F.lit(float(model.intercept))
    for i, w in enumerate(model.coef):
        margin = margin + z[i] * F.lit(float(w))
    return F.nanvl(F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)), F.lit(None).cast("double"))


def cross_validated_scores(design: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Score every row of a design matrix with a logistic model that never saw its gene.

    Whole genes are dealt to folds by a seeded draw that looks at nothing else. Each fold's model is
    rebalanced, scaled and fitted on the rows of all other folds only.
    """
    spark = design.sparkSession
    genes = hash_rank(design.select("gene_id").distinct(), ["gene_id"], seed, "gene_folds")
    genes = genes.select("gene_id", ((F.col("rank") - 1) % folds).cast("int").alias("fold"))
    rows = cut_lineage(sampling.attach_split(design, genes), spark, "fold_rows")
    scored = []
    for fold in range(folds):
        rest = cut_lineage(with_row_ids(rows.where(F.col("fold") != fold).drop("fold")), spark, "fold_training")
        model = fit_logistic_model(run_smote_enn(rest, seed=seed)[0])
        scored.append(rows.where(F.col("fold") == fold).select(
            *SITE_KEY, "gene_id", "label", "fold", _design_score(model).alias("score")))
    return functools.reduce(DataFrame.unionByName, scored)


def cross_validate_by_gene(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Held-out scores of all sites; writes ``scores``, ``folds`` (curve areas), ``summary`` and ``threshold``."""
    out_dir = out_dir or scratch_path(spark, "cross_validation")
    cross_validated_scores(model_design_matrix(spark, base)).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    names = ["roc_auc", "average_precision"]
    metrics._curve_summary(scores, ["fold"]).select("fold", *names).write.parquet(f"{out_dir}/folds")
    spark.read.parquet(f"{out_dir}/folds").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in names),
        *(F.stddev(name).alias(f"spread_{name}") for name in names)).write.parquet(f"{out_dir}/summary")
    metrics.best_f1_threshold(scores).write.parquet(f"{out_dir}/threshold")
    return scores


def train_logistic_model(spark: SparkSession, base: str, out_dir: str | None = None
                         ) -> DataFrame:
    """The logistic job; writes model, test scores (CSV) and metrics under ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "logistic_job")
    train = training_design_rows(spark, base)
    resampled, class_report_counts = run_smote_enn(train)
    model = fit_logistic_model(resampled)
    test_keys = sampling_split(spark, base).where(F.col("split") == "test")
    design = model_design_matrix(spark, base)
    test = design.join(test_keys.select(*SITE_KEY), SITE_KEY, "left_semi")
    scored = cut_lineage(test.select(*SITE_KEY, "label", _design_score(model).alias("score")),
                         spark, "logistic_test_scores")
    best = metrics.best_f1_threshold(scored).collect()
    model.threshold = float(best[0]["threshold"]) if best else 0.5
    save_models(spark, [model], f"{out_dir}/model")
    called = scored.withColumn("prediction",
                               (F.col("score") >= F.lit(model.threshold)).cast("int"))
    scored.select(*SITE_KEY, "score").write.mode("overwrite").option("header", True) \
        .csv(f"{out_dir}/test_scores")
    report = {
        "trained_at": datetime.datetime.now(datetime.timezone.utc).isoformat(),
        "class_counts": {k: {str(a): b for a, b in v.items()}
                         for k, v in class_report_counts.items()},
        "best_f1_threshold": best[0].asDict() if best else None,
        "class_report": [r.asDict() for r in metrics.class_report(called).collect()],
        "roc_auc": metrics.roc_auc(scored).collect()[0].asDict(),
        "average_precision": metrics.average_precision(scored).collect()[0][0],
    }
    spark.createDataFrame([(json.dumps(report),)], "metrics string").write.mode("overwrite") \
        .text(f"{out_dir}/metrics")
    return scored.select(*SITE_KEY, "score")


def sampling_split(spark: SparkSession, base: str) -> DataFrame:
    from .sampling import split_sites_by_gene
    return split_sites_by_gene(spark, base)


def class_weight_table(spark: SparkSession, base: str) -> DataFrame:
    return balanced_class_weights(model_design_matrix(spark, base))
