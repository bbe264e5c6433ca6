"""Fitting the site classifiers on Spark: weighted L2 logistic regression with a penalised
intercept, linear and RBF support-vector machines, Platt calibration and grid search.

All fits go through :mod:`.solvers`. The RBF machine uses a Nystrom feature map over
``m`` seeded landmarks (Williams and Seeger, 2001); the fitted weights fold back into one
coefficient per landmark, so the result is an ordinary kernel model: support vectors,
dual coefficients, intercept and kernel width, scored by the same code as saved models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.models import SavedModel
from .ranking import seeded_hash
from .solvers import ModelSpec, fit_hinge_models, fit_models, identity_with_bias, training_frame

DEFAULT_LANDMARKS = 256


def class_weights(rows: DataFrame, label_col: str = "label") -> dict[int, float]:
    """Balanced weights ``n / (2 * n_c)`` for the labels present."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    n = sum(counts.values())
    return {int(c): n / (2.0 * k) for c, k in counts.items()}


def fit_logistic_l2(rows: DataFrame, x_col: str, dim: int, c: float = 1.0,
                    weights: dict[int, float] | None = None) -> np.ndarray:
    """Minimise ``0.5 * (|beta|^2 + b^2) + C * sum w_i log(1 + exp(-y_i (beta . z_i + b)))``.

    Returns ``[beta..., b]``; the intercept is penalised like every other weight.
    """
    data = training_frame(rows, x_col)
    spec = ModelSpec(dim=dim + 1, feature_map=identity_with_bias, loss="logistic",
                     penalty=np.ones(dim + 1), scale=c, class_weight=weights)
    fit_models(data, [spec], max_iter=100, tol=1e-14)
    data.unpersist()
    return spec.theta


def fit_linear_svm(rows: DataFrame, x_col: str, dim: int, c: float = 1.0,
                   weights: dict[int, float] | None = None) -> np.ndarray:
    """Hinge-loss linear SVM ``0.5 |w|^2 + C sum hinge``; the bias is not penalised."""
    data = training_frame(rows, x_col)
    penalty = np.r_[np.ones(dim), 0.0]
    spec = ModelSpec(dim=dim + 1, feature_map=identity_with_bias, loss="hinge",
                     penalty=penalty, scale=c, class_weight=weights)
    fit_models(data, [spec], max_iter=40, tol=1e-12)
    data.unpersist()
    return spec.theta


def hinge_objective(rows: DataFrame, x_col: str, theta: np.ndarray, c: float = 1.0) -> float:
    """Exact (unsmoothed) objective ``0.5 |w|^2 + C sum max(0, 1 - y f)`` of a linear SVM."""
    w = [float(v) for v in theta[:-1]]
    f = F.lit(float(theta[-1]))
    for i, wi in enumerate(w):
        f = f + F.col(x_col)[i] * F.lit(wi)
    y = F.when(F.col("label") == 1, 1.0).otherwise(-1.0)
    total = rows.agg(F.sum(F.greatest(F.lit(0.0), 1 - y * f))).collect()[0][0] or 0.0
    return 0.5 * float(np.dot(theta[:-1], theta[:-1])) + c * total


@dataclass
class NystromMap:
    """``phi(x) = k(x, L) @ M`` with ``M = U diag(1/sqrt(s))`` from the landmarks' kernel."""
    landmarks: np.ndarray
    projection: np.ndarray
    gamma: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        d2 = (np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", self.landmarks,
                                                                self.landmarks)[None, :]
              - 2.0 * x @ self.landmarks.T)
        k = np.exp(-self.gamma * np.maximum(d2, 0.0))
        return np.hstack([k @ self.projection, np.ones((x.shape[0], 1))])

    @property
    def dim(self) -> int:
        return self.projection.shape[1] + 1

    def fold_back(self, theta: np.ndarray) -> tuple[np.ndarray, float]:
        """Dual coefficient per landmark and the intercept of the equivalent kernel model."""
        return self.projection @ theta[:-1], float(theta[-1])


def choose_landmarks(rows: DataFrame, x_col: str, m: int, seed: int) -> np.ndarray:
    """``m`` training rows with the smallest seeded hash (a bounded top-m, never a collect
    of the table)."""
    h = seeded_hash(seed, "landmarks", F.to_json(F.col(x_col)))
    picked = rows.select(x_col, h.alias("_h")).orderBy("_h").limit(m).collect()
    return np.array([r[x_col] for r in picked], dtype=np.float64)


def nystrom_map(landmarks: np.ndarray, gamma: float) -> NystromMap:
    d2 = ((landmarks[:, None, :] - landmarks[None, :, :]) ** 2).sum(-1)
    k = np.exp(-gamma * d2)
    s, u = np.linalg.eigh(k)
    keep = s > 1e-10 * s.max()
    return NystromMap(landmarks, u[:, keep] / np.sqrt(s[keep]), gamma)


# Kernel fits are already approximate (Nystrom); a hinge smoothed over a margin width of
# 1e-3 changes their decisions negligibly and converges in far fewer passes.
KERNEL_MIN_DELTA = 1e-3


def rbf_spec(fmap: NystromMap, c: float, weights, exclude_fold=None) -> ModelSpec:
    penalty = np.r_[np.ones(fmap.dim - 1), 0.0]
    return ModelSpec(dim=fmap.dim, feature_map=fmap, loss="hinge", penalty=penalty, scale=c,
                     class_weight=weights, exclude_fold=exclude_fold,
                     min_delta=KERNEL_MIN_DELTA, level_iter=8)


def linear_spec(dim: int, c: float, weights, exclude_fold=None) -> ModelSpec:
    return ModelSpec(dim=dim + 1, feature_map=identity_with_bias, loss="hinge",
                     penalty=np.r_[np.ones(dim), 0.0], scale=c, class_weight=weights,
                     exclude_fold=exclude_fold, min_delta=KERNEL_MIN_DELTA, level_iter=8)


def out_of_fold_margins(data: DataFrame, specs_by_fold: dict[int, ModelSpec]) -> DataFrame:
    """Margin of each row from the model that did not see its fold."""
    thetas = {f: s.theta for f, s in specs_by_fold.items()}
    maps = {f: s.feature_map for f, s in specs_by_fold.items()}

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
            fold = pdf["fold"].to_numpy()
            margin = np.full(len(x), np.nan)
            for f, th in thetas.items():
                sel = fold == f
                if sel.any():
                    margin[sel] = maps[f](x[sel]) @ th
            yield pd.DataFrame({"margin": margin, "label": pdf["label"].to_numpy()})
    ship_package(data.sparkSession)
    return data.mapInPandas(run, "margin double, label int")


def fit_platt(margins: DataFrame, margin_col: str = "margin") -> tuple[float, float, int, int]:
    """Platt's sigmoid ``p = 1 / (1 + exp(A f + B))`` with his smoothed targets."""
    counts = {r[0]: r[1] for r in margins.groupBy("label").count().collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    if n_pos == 0 or n_neg == 0:
        raise ValueError("Platt calibration needs both classes")
    hi, lo = (n_pos + 1.0) / (n_pos + 2.0), 1.0 / (n_neg + 2.0)
    rows = margins.select(F.array(F.col(margin_col)).alias("x"), F.col("label"),
                          F.when(F.col("label") == 1, hi).otherwise(lo).alias("t"))
    data = training_frame(rows, "x", target_col="t")
    spec = ModelSpec(dim=2, feature_map=identity_with_bias, loss="logistic",
                     penalty=np.zeros(2))
    fit_models(data, [spec], max_iter=100, tol=1e-16)
    data.unpersist()
    return -float(spec.theta[0]), -float(spec.theta[1]), int(n_pos), int(n_neg)


def fit_calibrated_rbf(rows: DataFrame, x_col: str, names: list[str], c: float, gamma: float,
                       seed: int, folds: int = 5, landmarks: int = DEFAULT_LANDMARKS,
                       model_id: int = 0, model_name: str = "rbf_svm") -> SavedModel:
    """Class-balanced RBF SVM plus a Platt sigmoid fitted on out-of-fold margins.

    The final fit and the ``folds`` calibration fits advance together, one pass per
    Newton step. ``rows`` must carry ``label`` and a ``fold`` column in 0..folds-1.
    """
    weights = class_weights(rows)
    fmap = nystrom_map(choose_landmarks(rows, x_col, landmarks, seed), gamma)
    data = training_frame(rows, x_col, fold_col="fold")
    full = rbf_spec(fmap, c, weights)
    per_fold = {f: rbf_spec(fmap, c, weights, exclude_fold=f) for f in range(folds)}
    fit_hinge_models(data, [full, *per_fold.values()], max_iter=20, tol=1e-7)
    oof = out_of_fold_margins(data, per_fold)
    a, b, _, _ = fit_platt(oof)
    data.unpersist()
    dual, intercept = fmap.fold_back(full.theta)
    return SavedModel(model_id=model_id, model_name=model_name, kind="rbf_svm",
                      features=list(names), intercept=intercept, threshold=0.5,
                      gamma=gamma, platt_a=a, platt_b=b, dual_coef=dual,
                      vectors=fmap.landmarks)


def grid_search(rows: DataFrame, x_col: str, dim: int, cs=(1.0, 10.0, 100.0),
                gammas=(1e-4, 1e-3, 1e-2), kernels=("rbf", "linear"), folds: int = 5,
                seed: int = 42, landmarks: int = DEFAULT_LANDMARKS) -> pd.DataFrame:
    """Cross-validated accuracy of every (C, gamma, kernel), without class weights.

    All candidate-by-fold fits are solved together. The linear kernel ignores gamma, so
    it is fitted once per C and shared by the rows that differ only in gamma.
    """
    lm = choose_landmarks(rows, x_col, landmarks, seed)
    maps = {g: nystrom_map(lm, g) for g in gammas}
    data = training_frame(rows, x_col, fold_col="fold")
    specs, index = [], {}
    for c in cs:
        for f in range(folds):
            if "linear" in kernels:
                index[("linear", c, None, f)] = len(specs)
                specs.append(linear_spec(dim, c, None, exclude_fold=f))
            if "rbf" in kernels:
                for g in gammas:
                    index[("rbf", c, g, f)] = len(specs)
                    specs.append(rbf_spec(maps[g], c, None, exclude_fold=f))
    fit_hinge_models(data, specs, max_iter=15, tol=1e-6)
    thetas = [s.theta for s in specs]
    fmaps = [s.feature_map for s in specs]
    fold_of = [s.exclude_fold for s in specs]

    def run(batches):
        hits = np.zeros(len(specs))
        seen = np.zeros(len(specs))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
            fold = pdf["fold"].to_numpy()
            lab = pdf["label"].to_numpy()
            cache = {}
            for i, th in enumerate(thetas):
                sel = fold == fold_of[i]
                if not sel.any():
                    continue
                key = id(fmaps[i])
                if key not in cache:
                    cache[key] = fmaps[i](x)
                pred = (cache[key][sel] @ th > 0).astype(int)
                hits[i] += float((pred == lab[sel]).sum())
                seen[i] += float(sel.sum())
        yield pd.DataFrame({"model": np.arange(len(specs)), "hits": hits, "seen": seen})
    ship_package(data.sparkSession)
    acc = data.mapInPandas(run, "model long, hits double, seen double") \
        .groupBy("model").agg(F.sum("hits").alias("hits"), F.sum("seen").alias("seen")).collect()
    data.unpersist()
    score = {int(r["model"]): (r["hits"] / r["seen"] if r["seen"] else 0.0) for r in acc}
    out = []
    for c in cs:
        for g in gammas:
            for k in kernels:
                accs = [score[index[(k, c, None if k == "linear" else g, f)]]
                        for f in range(folds)]
                out.append({"kernel": k, "c": float(c), "gamma": float(g),
                            "mean_accuracy": float(np.mean(accs)),
                            "std_accuracy": float(np.std(accs))})
    table = pd.DataFrame(out)
    best = int(np.argmax(table["mean_accuracy"].to_numpy()))
    table["best"] = [i == best for i in range(len(table))]
    return table
