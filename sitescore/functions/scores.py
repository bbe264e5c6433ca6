"""Model scores as column expressions.

Logistic scores are a native expression (23 scaled terms). Kernel-SVM margins sum
``dual_coef * exp(-gamma * |x - v|^2)`` over every support vector; that is a dense
(rows x vectors) product, so it runs as an Arrow-batched pandas UDF doing one matrix
product per batch, with the vectors shipped once per executor as a broadcast variable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.models import SavedModel
from .features import derived_feature_columns



def _null() -> Column:
    return F.lit(None).cast("double")


def feature_column(name: str, derived: dict[str, Column] | None = None) -> Column:
    """An input by name: a raw mean column, or a derived feature built from the means."""
    derived = derived_feature_columns() if derived is None else derived
    return derived[name] if name in derived else F.col(name)


def scaled_inputs(model: SavedModel) -> list[Column]:
    """``(x_i - center_i) / scale_i`` for every input of a logistic model, in model order."""
    derived = derived_feature_columns()
    return [(feature_column(n, derived) - F.lit(float(c))) / F.lit(float(s))
            for n, c, s in zip(model.features, model.center, model.scale)]


def logistic_margin(model: SavedModel) -> Column:
    terms = [z * F.lit(float(w)) for z, w in zip(scaled_inputs(model), model.coef)]
    total = F.lit(float(model.intercept))
    for t in terms:
        total = total + t
    return total


def logistic_score(model: SavedModel) -> Column:
    """Sigmoid of the margin, limited to [0, 1]; null when any input is null.

    ``1 / (1 + exp(-m))`` already lies in [0, 1] for every finite or infinite margin, so
    the clamp reduces to turning NaN into null. Writing it that way references the
    23-term margin once, which keeps the generated code small enough to compile.
    """
    return F.nanvl(F.lit(1.0) / (F.lit(1.0) + F.exp(-logistic_margin(model))), _null())


def kernel_margin(spark: SparkSession, model: SavedModel, inputs: list[Column] | None = None,
                  batch_rows: int = 4096) -> Column:
    """RBF margin ``intercept + sum_j a_j exp(-gamma |x - v_j|^2)``; null on a missing input."""
    if model.vectors is None:
        raise ValueError(f"model {model.model_name} has no support vectors")
    payload = spark.sparkContext.broadcast(
        (np.ascontiguousarray(model.vectors), np.asarray(model.dual_coef),
         float(model.gamma), float(model.intercept)))

    @pandas_udf("double")
    def margin(*cols: pd.Series) -> pd.Series:
        vectors, coef, gamma, intercept = payload.value
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        out = np.full(len(x), np.nan)
        ok = ~np.isnan(x).any(axis=1)
        xs = x[ok]
        v_sq = np.einsum("ij,ij->i", vectors, vectors)
        res = np.empty(len(xs))
        for start in range(0, len(xs), batch_rows):
            block = xs[start:start + batch_rows]
            d2 = (np.einsum("ij,ij->i", block, block)[:, None] + v_sq[None, :]
                  - 2.0 * block @ vectors.T)
            np.maximum(d2, 0.0, out=d2)
            res[start:start + batch_rows] = np.exp(-gamma * d2) @ coef + intercept
        out[ok] = res
        return pd.Series(out).where(~np.isnan(out), None)

    cols = inputs if inputs is not None else [F.col(n) for n in model.features]
    # Declared non-deterministic so that the optimizer never copies the kernel sum into a
    # filter pushed below it (``score IS NOT NULL``, ``score > cutoff``): that would run the
    # rows-by-vectors product twice. The value itself is a pure function of the inputs.
    return margin.asNondeterministic()(*cols)


def platt_probability(margin: Column, model: SavedModel) -> Column:
    """Calibrated probability ``1 / (1 + exp(A f + B))``; null when the margin is null."""
    a, b = float(model.platt_a), float(model.platt_b)
    return F.when(margin.isNull(), _null()).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b))))
