"""Saved models: what a run writes is what scoring loads, and a new run takes its place."""

from __future__ import annotations

import os

import numpy as np

from sitescore.functions.scores import kernel_margin
from sitescore.plans import sample_scores, training
from sitescore.schema import RAW_FEATURES
from sitescore.sources.models import SavedModel, all_models, deployed_model, save_models

# Made up for the test: a few sites as support vectors with any coefficients.
VECTORS = np.array([[0.1 * i + j for j in range(9)] for i in range(4)])


def kernel_model(model_id: int, deployed: bool) -> SavedModel:
    return SavedModel(model_id=model_id, model_name=f"model_{model_id}", kind="rbf_svm",
                      features=list(RAW_FEATURES), intercept=-0.1 * model_id, threshold=0.5,
                      deployed=deployed, gamma=0.01, platt_a=-1.5, platt_b=0.2,
                      dual_coef=np.array([0.3, -0.7, 1.1, 1 / 3]), vectors=VECTORS)


def test_a_second_run_replaces_saved_models(spark, tmp_out):
    logistic = SavedModel(model_id=3, model_name="linear", kind="logistic", features=["a", "b"],
                          intercept=0.5, center=[0.0, 1.0], scale=[1.0, 2.0], coef=[0.1, 0.2])
    save_models(spark, [kernel_model(1, True), logistic], tmp_out)
    save_models(spark, [kernel_model(1, False), kernel_model(2, True)], tmp_out)
    assert [m.model_name for m in all_models(spark, tmp_out)] == ["model_1", "model_2"]
    loaded, saved = deployed_model(spark, tmp_out), kernel_model(2, True)
    assert (loaded.model_id, loaded.intercept, loaded.platt_a) == (2, saved.intercept, saved.platt_a)
    assert np.array_equal(loaded.vectors, saved.vectors)
    assert np.array_equal(loaded.dual_coef, saved.dual_coef)
    save_models(spark, [logistic], tmp_out)
    assert all_models(spark, tmp_out)[0].coef == logistic.coef


def test_reads_are_scored_by_a_saved_model(spark, small, tmp_out):
    save_models(spark, [kernel_model(1, True)], f"{tmp_out}/models")
    scores = sample_scores.run_score_sample_reads(
        spark, os.path.join(small, "sample_reads.parquet"), f"{tmp_out}/models", f"{tmp_out}/scores")
    sites = sample_scores.sample_sites(spark, small)
    margin = kernel_margin(spark, kernel_model(1, True))
    want = {tuple(r)[:3]: r["margin"] for r in sites.select(
        "sample_id", "transcript_id", "transcript_position", margin.alias("margin")).collect()}
    got = {tuple(r)[:3]: r["score"] for r in scores.collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None) == (m is None) and
               (m is None or abs(got[k] - 1 / (1 + np.exp(-1.5 * m + 0.2))) < 1e-9)
               for k, m in want.items())


def test_test_rows_without_a_margin_are_called_negative(spark):
    means = ", ".join(f"{c} double" for c in RAW_FEATURES)
    rows = [("test", label, *([value] * 9)) for label, value in
            [(0.0, 1.0), (1.0, 2.0), (1.0, float("nan")), (0.0, None), (None, 1.0)]]
    rows.append(("train", 1.0, *([1.0] * 9)))
    marked = spark.createDataFrame(rows, f"split string, label double, {means}")
    [row] = training.compare_on_test_genes(spark, [kernel_model(1, True)], marked).collect()
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == 4
    assert row["fn"] >= 1 and row["tn"] >= 1
