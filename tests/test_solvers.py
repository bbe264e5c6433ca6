"""Distributed fits against small NumPy solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescore.operators import classifiers, solvers


def _frame(spark, x, y):
    rows = [([float(v) for v in r], int(t)) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, "x array<double>, label int")


def _newton_logistic(x, y, w, c):
    """Reference: plain Newton on 0.5|theta|^2 + C sum w log(1 + exp(-y theta.x1))."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    s = 2 * y - 1
    th = np.zeros(x1.shape[1])
    for _ in range(100):
        m = s * (x1 @ th)
        p = 1 / (1 + np.exp(m))
        g = th - c * x1.T @ (w * s * p)
        h = np.eye(len(th)) + c * (x1 * (w * p * (1 - p))[:, None]).T @ x1
        step = np.linalg.solve(h, g)
        th -= step
        if np.abs(step).max() < 1e-14:
            break
    return th


def test_logistic_matches_newton_with_penalised_intercept(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = (x @ [1.0, -2.0, 0.5, 0.0] + 0.3 + rng.normal(size=300) > 1.5).astype(int)
    weights = {0: len(y) / (2 * (y == 0).sum()), 1: len(y) / (2 * (y == 1).sum())}
    got = classifiers.fit_logistic_l2(_frame(spark, x, y), "x", 4, 1.0, weights)
    w = np.where(y == 1, weights[1], weights[0])
    want = _newton_logistic(x, y, w, 1.0)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-8)


def test_linear_svm_objective_near_subgradient_optimum(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(80, 2)), rng.normal(size=(40, 2)) + 1.5])
    y = np.r_[np.zeros(80), np.ones(40)].astype(int)
    df = _frame(spark, x, y)
    theta = classifiers.fit_linear_svm(df, "x", 2, 1.0)
    ours = classifiers.hinge_objective(df, "x", theta, 1.0)
    # Reference: long averaged subgradient descent on the exact hinge objective.
    s = 2 * y - 1
    x1 = np.hstack([x, np.ones((len(x), 1))])

    def obj(t):
        return 0.5 * t[:2] @ t[:2] + np.maximum(0, 1 - s * (x1 @ t)).sum()
    t = np.zeros(3)
    best = obj(t)
    for k in range(1, 40001):
        viol = s * (x1 @ t) < 1
        g = np.r_[t[:2], 0.0] - (x1[viol] * s[viol][:, None]).sum(0)
        t = t - g / (k ** 0.5 * 50)
        best = min(best, obj(t))
    assert ours <= best * (1 + 1e-3)


def test_platt_recovers_sigmoid(spark):
    rng = np.random.default_rng(3)
    f = rng.normal(size=4000) * 2
    p = 1 / (1 + np.exp(-1.5 * f + 0.4))
    y = (rng.random(4000) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(f, y)], "margin double, label int")
    a, b, n_pos, n_neg = classifiers.fit_platt(df)
    assert a == pytest.approx(-1.5, abs=0.15) and b == pytest.approx(0.4, abs=0.15)
    assert n_pos + n_neg == 4000


def test_rbf_beats_linear_on_a_ring(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = ((x ** 2).sum(1) < 1.0).astype(int)
    df = _frame(spark, x, y)
    from sitescore.operators.solvers import ModelSpec, fit_models, training_frame
    fmap = classifiers.nystrom_map(classifiers.choose_landmarks(df, "x", 64, 1), 1.0)
    data = training_frame(df, "x")
    spec = classifiers.rbf_spec(fmap, 10.0, None)
    fit_models(data, [spec], max_iter=20, tol=1e-7)
    acc = ((fmap(x) @ spec.theta > 0).astype(int) == y).mean()
    assert acc > 0.9
    assert isinstance(spec, ModelSpec)


def test_parts_summed_on_executors_give_the_same_step(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [([float(a), float(b)], int(a + draw.normal() > 0)) for a, b in draw.normal(size=(200, 2))]
    frame = spark.createDataFrame(rows, "x array<double>, label int").repartition(9)
    data = solvers.training_frame(frame, "x")
    spec = solvers.ModelSpec(dim=3, feature_map=solvers.identity_with_bias)
    start = [np.array([0.3, -0.2, 0.1])]
    few = solvers._evaluate(data, 9, [spec], [0], start, [0.0])[0]
    monkeypatch.setattr(solvers, "FAN_IN", 2)
    many = solvers._evaluate(data, 9, [spec], [0], start, [0.0])[0]
    assert all(np.allclose(a, b, rtol=1e-12) for a, b in zip(few, many))
    data.unpersist()


def _kernel_rows(spark, n=1500):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, 3))
    y = ((x ** 2).sum(1) + draw.normal(size=n) > 3).astype(int)
    return _frame(spark, x, y), x


def test_kernel_fit_from_a_sample_ends_on_all_rows(spark):
    rows, x = _kernel_rows(spark)
    fmap = classifiers.nystrom_map(x[:40], 0.3)
    data = solvers.training_frame(rows, "x")
    losses = []
    for start_rows in (200, 20_000):
        spec = classifiers.rbf_spec(fmap, 10.0, None)
        solvers.fit_hinge_models(data, [spec], max_iter=60, start_rows=start_rows)
        losses.append(spec.history[-1])
    assert losses[0] == pytest.approx(losses[1], rel=1e-3)


def test_grid_search_needs_few_passes(spark, monkeypatch):
    rows, _ = _kernel_rows(spark, 400)
    passes, evaluate = [], solvers._evaluate
    monkeypatch.setattr(solvers, "_evaluate", lambda *args: passes.append(1) or evaluate(*args))
    folded = rows.withColumn("fold", (F.rand(1) * 5).cast("int"))
    table = classifiers.grid_search(folded, "x", 3, cs=(1.0, 10.0), gammas=(0.1, 0.3), landmarks=40)
    assert len(passes) <= 16  # the narrowest hinge only; wider ones are done on the sample
    assert table["best"].sum() == 1 and table[table["best"]].iloc[0]["kernel"] == "rbf"
    linear = table[table["kernel"] == "linear"]
    assert linear.groupby("c")["mean_accuracy"].nunique().eq(1).all()


def test_slopes_along_a_line_need_no_losses(monkeypatch):
    draw = np.random.default_rng(6)
    phi, target, w = draw.normal(size=(300, 4)), draw.integers(0, 2, 300).astype(float), draw.random(300)
    theta, direction = draw.normal(size=(2, 4))
    spec = solvers.ModelSpec(dim=4, feature_map=solvers.identity_with_bias, loss="hinge")
    want = [solvers._row_sums(spec, phi, target, w, theta + step * direction, 0.3)[1] @ direction
            for step in solvers.STEPS]
    monkeypatch.setattr(solvers, "_row_loss", None)
    assert np.allclose(solvers._row_slopes(phi, target, w, theta, direction, 0.3), want)
