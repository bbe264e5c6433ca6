"""Saved classifiers: a parameter table and a support-vector table, both Parquet.

``classifier_models`` holds one row per model (kind, input order, scaler arrays,
coefficients, kernel width, calibration, threshold, deployed flag); ``support_vectors``
holds the kernel models' vectors. Models are tiny next to the data, so scoring pulls the
parameters to the driver once, checks their size, and ships them to executors as a
broadcast variable.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import TABLE_COLUMNS, read_table, table_path

# Upper bound on support vectors pulled to the driver for one model. A kernel model is a
# few thousand vectors at most; anything larger means the wrong table was passed.
MAX_SUPPORT_VECTORS = 200_000
# Copies of one support-vector row tolerated in the table before it is rejected.
REPEAT_ALLOWANCE = 4
# Upper bound on rows of the parameter table read at once.
MAX_MODELS = 10_000


@dataclass
class SavedModel:
    model_id: int
    model_name: str
    kind: str
    features: list[str]
    intercept: float
    threshold: float | None = None
    deployed: bool = False
    center: list[float] | None = None
    scale: list[float] | None = None
    coef: list[float] | None = None
    gamma: float | None = None
    platt_a: float | None = None
    platt_b: float | None = None
    dual_coef: np.ndarray | None = field(default=None, repr=False)
    vectors: np.ndarray | None = field(default=None, repr=False)


def load_models(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "classifier_models")


def load_support_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Support vectors, one row per ``(model_id, sv_id)`` (the table may repeat a row)."""
    return read_table(spark, base, "support_vectors").dropDuplicates(["model_id", "sv_id"])


def validate_models(models: DataFrame, vectors: DataFrame) -> DataFrame:
    """Check each saved classifier; ``problem`` is the first failing rule, else null."""
    sv = vectors.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_support_vectors"),
        F.min(F.size("vector")).alias("_min_len"),
        F.max(F.size("vector")).alias("_max_len"),
    )
    m = models.join(sv, "model_id", "left")
    n_feat = F.coalesce(F.size("features"), F.lit(0))

    def arr_ok(c):
        return F.col(c).isNotNull() & (F.size(c) == n_feat)

    logistic = F.col("kind") == "logistic"
    rbf = F.col("kind") == "rbf_svm"
    problem = (
        F.when((n_feat <= 0) | (F.size(F.array_distinct("features")) != n_feat), "no_features")
        .when(~(logistic | rbf) | F.col("kind").isNull(), "bad_kind")
        .when(logistic & ~(arr_ok("center") & arr_ok("scale") & arr_ok("coef")), "bad_arrays")
        .when(logistic & F.exists("scale", lambda s: s == 0), "zero_scale")
        .when(rbf & (F.col("gamma").isNull() | ~(F.col("gamma") > 0)), "bad_gamma")
        .when(rbf & (F.col("platt_a").isNull() | F.col("platt_b").isNull()), "no_calibration")
        .when(rbf & (F.coalesce(F.col("n_support_vectors"), F.lit(0)) == 0), "no_vectors")
        .when(rbf & ((F.col("_min_len") != n_feat) | (F.col("_max_len") != n_feat)),
              "bad_vector")
    )
    n_deployed = F.sum(F.col("deployed").cast("int")).over(Window.partitionBy())
    out = m.select(
        "model_id", "model_name", "kind",
        F.size("features").cast("int").alias("n_features"),
        F.coalesce("n_support_vectors", F.lit(0)).cast("bigint").alias("n_support_vectors"),
        problem.alias("problem"),
        F.col("deployed"),
    )
    # The models table has one row per model (a handful), so this global window is tiny.
    out = out.withColumn("problem", F.when(n_deployed != 1, F.lit("not_one_deployed"))
                         .otherwise(F.col("problem")))
    return out.select("model_id", "model_name", "kind", "n_features", "n_support_vectors",
                      "problem", F.col("problem").isNull().alias("valid"))


def _row_to_model(row) -> SavedModel:
    return SavedModel(
        model_id=row["model_id"], model_name=row["model_name"], kind=row["kind"],
        features=list(row["features"] or []), intercept=float(row["intercept"]),
        threshold=row["threshold"], deployed=bool(row["deployed"]),
        center=row["center"], scale=row["scale"], coef=row["coef"],
        gamma=row["gamma"], platt_a=row["platt_a"], platt_b=row["platt_b"],
    )


def _model_vectors(vectors: DataFrame, model: SavedModel) -> tuple[np.ndarray, np.ndarray]:
    """(dual coefficients, vectors) of one kernel model, in ``sv_id`` order, in one job.

    The table may repeat a row, so at most ``REPEAT_ALLOWANCE`` copies per vector are read
    (a bounded ``limit``) and repeats of an ``sv_id`` are dropped here, without a shuffle.
    """
    cap = MAX_SUPPORT_VECTORS * REPEAT_ALLOWANCE
    rows = (vectors.where(F.col("model_id") == model.model_id)
            .select("sv_id", "dual_coef", "vector").limit(cap + 1).collect())
    first = {}
    for r in rows:
        first.setdefault(r["sv_id"], r)
    if len(rows) > cap or len(first) > MAX_SUPPORT_VECTORS:
        raise ValueError(f"model {model.model_name} has more than {MAX_SUPPORT_VECTORS} "
                         "support vectors, the most allowed for broadcast")
    if not first:
        raise ValueError(f"model {model.model_name} has no support vectors")
    ordered = [first[k] for k in sorted(first)]
    return (np.array([r["dual_coef"] for r in ordered], dtype=np.float64),
            np.array([r["vector"] for r in ordered], dtype=np.float64))


def collect_model(spark: SparkSession, models: DataFrame, vectors: DataFrame | None,
                  condition) -> SavedModel:
    """Pull exactly one model matching ``condition`` (with its vectors) to the driver."""
    rows = models.where(condition).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one matching model, found {len(rows)}")
    return _checked(_row_to_model(rows[0]), vectors)


def _checked(model: SavedModel, vectors: DataFrame | None) -> SavedModel:
    """Attach a kernel model's vectors and check that the model can score sites."""
    if model.kind == "rbf_svm":
        if vectors is None:
            raise ValueError(f"model {model.model_name} needs its support vectors")
        model.dual_coef, model.vectors = _model_vectors(vectors, model)
        if model.vectors.ndim != 2 or model.vectors.shape[1] != len(model.features):
            raise ValueError(f"model {model.model_name}: vectors do not match its inputs")
        if model.gamma is None or not model.gamma > 0:
            raise ValueError(f"model {model.model_name}: kernel width must be positive")
    elif model.kind == "logistic":
        k = len(model.features)
        for name in ("center", "scale", "coef"):
            arr = getattr(model, name)
            if arr is None or len(arr) != k:
                raise ValueError(f"model {model.model_name}: {name} must have {k} values")
        if any(s == 0 for s in model.scale):
            raise ValueError(f"model {model.model_name}: a scale of 0")
    else:
        raise ValueError(f"model {model.model_name}: unknown kind {model.kind!r}")
    return model


def _raw_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "support_vectors")


def deployed_model(spark: SparkSession, base: str) -> SavedModel:
    """The one deployed classifier, validated, with its support vectors."""
    return collect_model(spark, load_models(spark, base), _raw_vectors(spark, base),
                         F.col("deployed"))


def named_model(spark: SparkSession, base: str, name: str) -> SavedModel:
    return collect_model(spark, load_models(spark, base), _raw_vectors(spark, base),
                         F.col("model_name") == name)


def all_models(spark: SparkSession, base: str) -> list[SavedModel]:
    """Every saved model, in ``model_id`` order; the parameter table is read in one job."""
    rows = load_models(spark, base).limit(MAX_MODELS + 1).collect()
    if len(rows) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} saved models")
    vectors = _raw_vectors(spark, base)
    return [_checked(_row_to_model(r), vectors)
            for r in sorted(rows, key=lambda r: r["model_id"])]


def save_models(spark: SparkSession, models: list[SavedModel], base: str) -> None:
    """Write ``models`` as the two tables of the folder ``base``, in place of those of an earlier run.

    Every function above that takes a folder can load them from there.
    """
    trained_at = datetime.datetime.now(datetime.timezone.utc)

    def floats(values) -> list[float] | None:
        return None if values is None else [float(v) for v in values]

    rows = [{"model_id": m.model_id, "model_name": m.model_name, "kind": m.kind,
             "features": list(m.features), "center": floats(m.center), "scale": floats(m.scale),
             "coef": floats(m.coef), "intercept": float(m.intercept), "gamma": m.gamma,
             "platt_a": m.platt_a, "platt_b": m.platt_b, "threshold": m.threshold,
             "deployed": bool(m.deployed), "trained_at": trained_at} for m in models]
    vectors = [{"model_id": m.model_id, "sv_id": i, "dual_coef": float(a), "vector": floats(v)}
               for m in models if m.vectors is not None
               for i, (a, v) in enumerate(zip(m.dual_coef, m.vectors))]
    for name, table in (("support_vectors", vectors), ("classifier_models", rows)):
        schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name].items())
        spark.createDataFrame(table, schema).write.mode("overwrite").parquet(table_path(base, name))
