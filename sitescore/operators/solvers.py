"""Distributed Newton solvers for logistic-loss and hinge-loss linear models.

A model is ``theta`` over a feature map ``phi(x)`` (the raw inputs, scaled inputs plus a
bias, or an RBF feature map). Each pass over the cached training rows computes, per
partition and per model, the loss, gradient and Hessian with NumPy (``mapInPandas``);
executors add those small pieces up in groups, and the driver sums the last few and takes a
damped Newton step. Several models (CV
folds, grid candidates) advance together, one pass per iteration for all of them.

Kernel machines need some hundred steps from scratch. Each is first fitted on a bounded sample, one
task per model, which needs no pass; the passes over all rows start from there.

Objectives, with per-row weight ``w`` and per-coordinate penalty ``lam``:

* ``logistic``: ``0.5 * sum(lam * theta^2) + sum_i w_i * CE(t_i, sigmoid(theta . phi_i))``
  with soft or hard targets ``t`` in [0, 1] (hard labels give the usual log loss).
* ``hinge``: ``0.5 * sum(lam * theta^2) + sum_i w_i * hinge(y_i * theta . phi_i)``, solved
  through a smoothed hinge whose smoothing width shrinks to ``min_delta``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: Sums of one partition: ``slopes`` holds the gradient, then the Hessian, as 64-bit floats.
PARTIAL_SUMS = "model int, part int, loss double, slopes binary"
#: Partial sums that one task, or the driver, adds up for a model.
FAN_IN = 32
#: Partial sums of all models are added up on executors if they are larger than this together.
DRIVER_BYTES = 200_000_000
#: Smoothing width at which the passes over all rows begin after a fit on a sample of them.
START_DELTA = 0.2
#: Steps on the sample for each one over all rows, which costs far more.
START_ITER = 10
#: Lengths along a Newton direction at which a line search takes the slope, all in one pass.
STEPS = np.r_[0.0, np.geomspace(1e-6, 1.0, 25), 1.5, 2.0, 3.0, 5.0, 10.0]

FeatureMap = Callable[[np.ndarray], np.ndarray]


def identity_with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((x.shape[0], 1))])


@dataclass
class ModelSpec:
    """One model to fit: its feature map, loss, penalty and the rows it trains on."""
    dim: int
    feature_map: FeatureMap
    loss: str = "logistic"
    penalty: np.ndarray | None = None
    scale: float = 1.0
    class_weight: dict[int, float] | None = None
    exclude_fold: int | None = None
    theta: np.ndarray | None = None
    # Smoothing width of the hinge. It starts at 2 so that the all-zero start (every margin
    # 0) lies inside the quadratic zone (1 - delta, 1), where every coordinate has curvature.
    delta: float = 2.0
    min_delta: float = 1e-6
    # Newton iterations allowed on each intermediate smoothing level (warm starts only).
    level_iter: int = 25
    done: bool = False
    iterations: int = 0
    history: list = field(default_factory=list)


def _row_loss(spec: ModelSpec, margin, target, delta):
    """Loss, d loss / d margin and d2 loss / d margin2 per row."""
    if spec.loss == "logistic":
        p = 0.5 * (1.0 + np.tanh(0.5 * margin))
        loss = np.logaddexp(0.0, margin) - target * margin
        return loss, p - target, p * (1.0 - p)
    y = 2.0 * target - 1.0
    m = y * margin
    loss = np.where(m >= 1.0, 0.0,
                    np.where(m > 1.0 - delta, (1.0 - m) ** 2 / (2.0 * delta),
                             1.0 - m - delta / 2.0))
    dm = np.where(m >= 1.0, 0.0, np.where(m > 1.0 - delta, -(1.0 - m) / delta, -1.0))
    d2 = np.where((m < 1.0) & (m > 1.0 - delta), 1.0 / delta, 0.0)
    return loss, dm * y, d2


def _row_weights(spec: ModelSpec, label: np.ndarray, fold: np.ndarray) -> np.ndarray:
    w = np.full(len(label), spec.scale)
    if spec.class_weight:
        w *= np.where(label == 1, spec.class_weight.get(1, 1.0), spec.class_weight.get(0, 1.0))
    return w if spec.exclude_fold is None else np.where(fold != spec.exclude_fold, w, 0.0)


def _row_sums(spec: ModelSpec, phi, target, w, theta, delta) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian over some rows, without the penalty."""
    loss, g1, g2 = _row_loss(spec, phi @ theta, target, delta)
    curvature = w * g2
    curved = np.flatnonzero(curvature)  # of a narrow hinge, only rows near the margin
    near = phi[curved]
    return float(np.dot(w, loss)), phi.T @ (w * g1), (near * curvature[curved, None]).T @ near


def _row_slopes(phi, target, w, theta, direction, delta) -> np.ndarray:
    """Slope of a hinge loss along ``direction`` after each of ``STEPS``, without the penalty."""
    sign = 2.0 * target - 1.0
    margin, change = (phi @ np.column_stack([theta, direction])).T * sign
    # Of all that a row's loss consists of, a search along a line needs the first derivative only.
    lack, gain, pull = (1.0 - margin) / delta, change / delta, -w * change
    return np.array([np.dot(pull, np.clip(lack - step * gain, 0.0, 1.0)) for step in STEPS])


def _features(batches, specs: list[ModelSpec], active: list[int]):
    """Place, spec, features, targets and weights of every active model for every batch of rows."""
    for pdf in batches:
        if pdf.empty:
            continue
        x, target, label, fold = _arrays(pdf)
        cache: dict[int, np.ndarray] = {}
        for j, i in enumerate(active):
            key = id(specs[i].feature_map)
            if key not in cache:
                cache[key] = specs[i].feature_map(x)
            yield j, specs[i], cache[key], target, _row_weights(specs[i], label, fold)


def _partial_slopes(specs: list[ModelSpec], active: list[int], thetas: list[np.ndarray],
                    directions: list[np.ndarray], deltas: list[float]):
    def run(batches):
        slopes = np.zeros((len(active), len(STEPS)))
        for j, _, phi, target, w in _features(batches, specs, active):
            slopes[j] += _row_slopes(phi, target, w, thetas[j], directions[j], deltas[j])
        yield pd.DataFrame({"slopes": [slopes.tobytes()]})
    return run


def _partial_sums(specs: list[ModelSpec], active: list[int], thetas: list[np.ndarray],
                  deltas: list[float]):
    def run(batches):
        acc = {i: [0.0, np.zeros(specs[i].dim), np.zeros((specs[i].dim, specs[i].dim))]
               for i in active}
        for j, spec, phi, target, w in _features(batches, specs, active):
            for place, value in enumerate(_row_sums(spec, phi, target, w, thetas[j], deltas[j])):
                acc[active[j]][place] += value
        rows = []
        for i, a in acc.items():
            finite = np.isfinite(a[0]) and np.all(np.isfinite(a[1])) and np.all(np.isfinite(a[2]))
            # Arrow turns NaN into null, so an overflowing trial point is sent as +inf loss.
            rows.append((i, TaskContext.get().partitionId(), float(a[0]) if finite else float("inf"),
                         np.concatenate([a[1], a[2].ravel()]).tobytes()))
        yield pd.DataFrame(rows, columns=["model", "part", "loss", "slopes"])
    return run


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, labels and folds of the solver's rows."""
    return (np.vstack(rows["x"].to_numpy()).astype(np.float64), rows["t"].to_numpy(dtype=np.float64),
            rows["label"].to_numpy(), rows["fold"].to_numpy())


def _add_parts(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    slopes = sum(np.frombuffer(x) for x in parts["slopes"])
    return pd.DataFrame([(*key, parts["loss"].sum(), slopes.tobytes())], columns=parts.columns)


def _evaluate(data: DataFrame, n_parts: int, specs, active, thetas, deltas):
    ship_package(data.sparkSession)
    out = data.mapInPandas(_partial_sums(specs, active, thetas, deltas), PARTIAL_SUMS)
    each = sum(8 * specs[i].dim * (specs[i].dim + 1) for i in active)
    while n_parts > 1 and (n_parts > FAN_IN or n_parts * each > DRIVER_BYTES):
        # Executors add up the parts until few are left.
        out = (out.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
               .groupBy("model", "part").applyInPandas(_add_parts, PARTIAL_SUMS))
        n_parts = -(-n_parts // FAN_IN)
    sums = {i: [0.0, np.zeros(specs[i].dim), np.zeros((specs[i].dim, specs[i].dim))]
            for i in active}
    for r in out.collect():
        s = sums[r["model"]]
        s[0] += r["loss"]
        slopes = np.frombuffer(r["slopes"])
        s[1] += slopes[:len(s[1])]
        s[2] += slopes[len(s[1]):].reshape(s[2].shape)
    for j, i in enumerate(active):
        _add_penalty(specs[i], sums[i], thetas[j])
    return sums


def _add_penalty(spec: ModelSpec, sums: list, theta: np.ndarray) -> None:
    lam = spec.penalty if spec.penalty is not None else np.zeros(spec.dim)
    sums[0] += 0.5 * float(np.dot(lam * theta, theta))
    sums[1] += lam * theta
    sums[2] += np.diag(lam)


def _direction(grad: np.ndarray, hess: np.ndarray, mu: float) -> np.ndarray:
    """Damped Newton direction ``-(H + mu * D) g`` with ``D`` the Hessian's diagonal scale."""
    diag = np.maximum(np.abs(np.diag(hess)), 1e-12 * max(1.0, float(np.max(np.abs(hess)))))
    try:
        d = -np.linalg.solve(hess + mu * np.diag(diag), grad)
    except np.linalg.LinAlgError:
        d = -np.linalg.lstsq(hess + mu * np.diag(diag), grad, rcond=None)[0]
    if not np.all(np.isfinite(d)):
        d = -grad / float(np.max(diag))
    return d


def _newton(specs: list[ModelSpec], evaluate: Callable[[list, list, list], dict], max_iter: int,
            tol: float) -> None:
    """Advance all specs until they are done; ``evaluate`` gives their sums at trial points.

    Steps are Levenberg-Marquardt damped Newton steps: a step that does not decrease the
    objective enough raises the damping and is re-solved from the stored gradient and
    Hessian; an accepted step lowers it.
    """
    state: dict[int, dict] = {}
    for _ in range(max_iter * 12):
        active = [i for i, s in enumerate(specs) if not s.done]
        if not active:
            break
        trial = [state[i]["trial"] if "trial" in state.get(i, {}) else specs[i].theta
                 for i in active]
        sums = evaluate(active, trial, [specs[i].delta for i in active])
        for j, i in enumerate(active):
            spec = specs[i]
            loss, grad, hess = sums[i]
            st = state.setdefault(i, {"mu": 1e-8})
            if "trial" in st:
                ok = np.isfinite(loss) and loss <= st["loss"] + 1e-4 * st["slope"]
                if not ok and st["mu"] < 1e12:
                    st["mu"] *= 10.0
                    d = _direction(st["grad"], st["hess"], st["mu"])
                    st.update(slope=float(np.dot(st["grad"], d)), trial=spec.theta + d)
                    continue
                if ok:
                    spec.theta = st.pop("trial")
                    st["mu"] = max(1e-12, st["mu"] / 10.0)
                else:
                    st.pop("trial")
                    loss, grad, hess = st["loss"], st["grad"], st["hess"]
            spec.iterations += 1
            st.update(loss=loss, grad=grad, hess=hess)
            newton = _direction(grad, hess, 0.0)
            decrement = -float(np.dot(grad, newton))
            final = spec.loss != "hinge" or spec.delta <= spec.min_delta
            # Intermediate smoothing levels only warm-start the next one: solve them loosely.
            level_tol = tol if final else max(tol, 1e-6)
            level_iter = max_iter if final else min(max_iter, spec.level_iter)
            if decrement <= level_tol * max(1.0, abs(loss)) or spec.iterations >= level_iter:
                if not final:
                    spec.delta = max(spec.min_delta, spec.delta * 0.1)
                    spec.iterations = 0
                    state.pop(i, None)
                    continue
                spec.done = True
                spec.history.append(loss)
                continue
            d = _direction(grad, hess, st["mu"])
            st.update(slope=float(np.dot(grad, d)), trial=spec.theta + d)


def _step_length(slopes: np.ndarray) -> float:
    """Where a convex loss is least along a line, from its slopes after each of ``STEPS``."""
    rising = np.flatnonzero(slopes >= 0)
    if not len(rising):
        return float(STEPS[-1])
    k = int(rising[0])
    if k == 0:
        return 0.0
    return float(STEPS[k - 1] + (STEPS[k] - STEPS[k - 1]) * slopes[k - 1] / (slopes[k - 1] - slopes[k]))


def _descend(specs: list[ModelSpec], sums_at: Callable, slopes_at: Callable, max_iter: int, tol: float,
             patience: int = 1) -> None:
    """Newton steps with a line search, from each spec's smoothing width down to its least one.

    ``sums_at(active, thetas, deltas)`` gives loss, gradient and Hessian of each active spec,
    ``slopes_at(active, thetas, directions, deltas)`` the slopes of its loss after ``STEPS``.
    A hinge has few rows near the margin, so full Newton steps overshoot; a search always gains.
    """
    while active := [i for i, spec in enumerate(specs) if not spec.done]:
        sums = sums_at(active, [specs[i].theta for i in active], [specs[i].delta for i in active])
        moves = {}
        for i in active:
            spec, (loss, grad, hess) = specs[i], sums[i]
            direction = _direction(grad, hess, 1e-9)
            final = spec.delta <= spec.min_delta
            # Wider levels only warm-start the next one: solve them loosely.
            level_tol = tol if final else max(tol, 1e-5)
            if (-np.dot(grad, direction) > level_tol * max(1.0, abs(loss))
                    and spec.iterations < max_iter * patience):
                moves[i] = direction
                spec.iterations += 1
            elif final:
                spec.done = True
                spec.history.append(loss)
            else:
                spec.delta, spec.iterations = max(spec.min_delta, spec.delta * 0.1), 0
        if moves:
            moving = list(moves)
            slopes = slopes_at(moving, [specs[i].theta for i in moving], list(moves.values()),
                               [specs[i].delta for i in moving])
            for i, own in zip(moving, slopes):
                penalty = specs[i].penalty * moves[i]
                own = own + np.dot(penalty, specs[i].theta) + STEPS * np.dot(penalty, moves[i])
                specs[i].theta = specs[i].theta + _step_length(own) * moves[i]


def _start_on_sample(data: DataFrame, specs: list[ModelSpec], start_rows: int, max_iter: int,
                     tol: float) -> None:
    """Fit every spec on about ``start_rows`` of the rows, or on all if there are no more."""
    spark, n = data.sparkSession, data.count()
    share = min(1.0, start_rows / max(n, 1))
    draw = F.pmod(F.xxhash64(F.lit("start"), F.to_json("x")), F.lit(1 << 30))
    sample = (data if share == 1.0 else data.where(draw < int(share * (1 << 30)))).toPandas()
    if sample.empty:
        return

    def run(batches):
        x, target, label, fold = _arrays(sample)
        for numbers in batches:
            for number in numbers["id"]:
                spec = specs[number]
                phi, w = spec.feature_map(x), _row_weights(spec, label, fold) * (n / len(x))

                def sums_at(_, thetas, deltas):
                    sums = list(_row_sums(spec, phi, target, w, thetas[0], deltas[0]))
                    _add_penalty(spec, sums, thetas[0])
                    return [sums]
                _descend([spec], sums_at, lambda _, thetas, directions, deltas: [_row_slopes(
                    phi, target, w, thetas[0], directions[0], deltas[0])], max_iter, tol, START_ITER)
                yield pd.DataFrame({"id": [number], "theta": [spec.theta.tobytes()]})
    ship_package(spark)
    fitted = spark.range(0, len(specs), 1, len(specs)).mapInPandas(run, "id long, theta binary").collect()
    for row in fitted:
        spec = specs[row["id"]]
        spec.theta = np.frombuffer(row["theta"]).copy()
        spec.delta = spec.min_delta if len(sample) == n else max(spec.min_delta, START_DELTA)


def fit_models(data: DataFrame, specs: list[ModelSpec], max_iter: int = 100,
               tol: float = 1e-10) -> list[ModelSpec]:
    """Fit every spec on ``data`` (columns ``x`` array, ``t`` target in [0, 1], ``label``
    int, ``fold`` int). ``data`` should be cached or written; it is read once per pass.
    Each pass evaluates every unfinished model once.
    """
    for s in specs:
        if s.theta is None:
            s.theta = np.zeros(s.dim)
        if s.loss == "logistic":
            s.min_delta = s.delta = 0.0
    n_parts = data.rdd.getNumPartitions()
    _newton(specs, lambda active, thetas, deltas: _evaluate(data, n_parts, specs, active, thetas, deltas),
            max_iter, tol)
    return specs


def fit_hinge_models(data: DataFrame, specs: list[ModelSpec], max_iter: int = 20, tol: float = 1e-7,
                     start_rows: int = 20_000) -> list[ModelSpec]:
    """Fit hinge models with penalties on ``data``, as :func:`fit_models` does, in far fewer passes.

    Each is first fitted on a sample of at most about ``start_rows`` rows, in a task of its own.
    Passes over all rows then go on from there until the models fit all rows.
    """
    for spec in specs:
        if spec.theta is None:
            spec.theta = np.zeros(spec.dim)
    _start_on_sample(data, specs, start_rows, max_iter, tol)
    n_parts = data.rdd.getNumPartitions()

    def slopes_at(active, thetas, directions, deltas):
        parts = data.mapInPandas(_partial_slopes(specs, active, thetas, directions, deltas), "slopes binary")
        return sum(np.frombuffer(row["slopes"]) for row in parts.collect()).reshape(len(active), len(STEPS))
    _descend(specs, lambda active, thetas, deltas: _evaluate(data, n_parts, specs, active, thetas, deltas),
             slopes_at, max_iter, tol)
    return specs


def training_frame(rows: DataFrame, x_col: str, label_col: str = "label",
                   target_col: str | None = None, fold_col: str | None = None) -> DataFrame:
    """Project rows to the solver's columns, persisted so each Newton pass is a re-read."""
    t = F.col(target_col) if target_col else F.col(label_col).cast("double")
    fold = F.col(fold_col).cast("int") if fold_col else F.lit(-1)
    df = rows.select(F.col(x_col).alias("x"), t.cast("double").alias("t"),
                     F.col(label_col).cast("int").alias("label"), fold.alias("fold"))
    return df.persist(StorageLevel.MEMORY_AND_DISK)
