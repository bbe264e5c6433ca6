"""Metrics against hand-computed values and a brute-force pair count."""

from __future__ import annotations

import itertools
import random

import pytest

from sitescore.operators import metrics as M

SCORES = [.9, .8, .8, .6, .4, .3, .2, .1]
LABELS = [1, 0, 1, 0, 1, 0, 0, 0]


@pytest.fixture()
def toy(spark):
    rows = [(float(s), float(y)) for s, y in zip(SCORES, LABELS)]
    return spark.createDataFrame(rows, "score double, label double")


def test_roc_auc_counts_ties_half(toy):
    r = M.roc_auc(toy).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert (r["n_pos"], r["n_neg"]) == (3, 5)


def test_average_precision_is_stepwise(toy):
    assert M.average_precision(toy).collect()[0][0] == pytest.approx(0.755556, abs=1e-6)


def test_precision_recall_table_has_one_row_per_distinct_score(toy):
    t = M.precision_recall_table(toy).orderBy("threshold").collect()
    assert len(t) == 7
    top = t[-1]
    assert (top["threshold"], top["n_called"], top["tp"]) == (0.9, 1, 1)


def test_best_f1_threshold(toy):
    r = M.best_f1_threshold(toy).collect()[0]
    assert r["threshold"] == 0.4
    assert r["precision"] == pytest.approx(0.6)
    assert r["recall"] == pytest.approx(1.0)


def test_confusion_and_class_report_at_threshold(toy):
    from pyspark.sql import functions as F
    called = toy.withColumn("prediction", (F.col("score") >= 0.4).cast("int"))
    c = M.confusion_counts(called).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (3, 2, 0, 3)
    m = M.threshold_metrics(called).collect()[0]
    assert m.accuracy == pytest.approx(0.75) and m.f1 == pytest.approx(0.75)
    rep = {r.row_name: r for r in M.class_report(called).collect()}
    assert rep["macro avg"].precision == pytest.approx(0.8)
    assert rep["weighted avg"].precision == pytest.approx(0.85)
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 8


def test_empty_cells_are_zero(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 0)], "label double, prediction int")
    c = M.confusion_counts(df).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (2, 0, 0, 0)
    m = M.threshold_metrics(df).collect()[0]
    assert m.precision == 0.0 and m.recall == 0.0 and m.f1 == 0.0


def test_roc_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "score double, label double")
    assert M.roc_auc(df).collect()[0]["roc_auc"] is None


def test_roc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), float(rng.random() < 0.3)) for _ in range(300)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    df = spark.createDataFrame(rows, "score double, label double")
    assert M.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(won / (len(pos) * len(neg)))
    approx = M.approx_roc_auc(df).collect()[0]["roc_auc"]
    assert abs(approx - won / (len(pos) * len(neg))) <= 0.005
