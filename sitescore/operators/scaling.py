"""Robust scaling: per-input median and inter-quartile range, applied as (x - median) / iqr.

Exact statistics interpolate linearly at ``q * (n - 1)``; they take two passes and sort about a
thousandth of the values. The approximate ones take one pass, with rank error at most
``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles

APPROX_ACCURACY = 10_000


SHARES = [0.25, 0.5, 0.75]


def _statistics(quantiles: DataFrame, names: list[str]) -> DataFrame:
    """``position`` (from 1), ``feature``, ``q1``, ``median``, ``q3`` and ``scale`` of each input."""
    out = quantiles.select(
        (F.col("position") + 1).cast("int").alias("position"),
        F.element_at(F.array(*map(F.lit, names)), F.col("position") + 1).alias("feature"),
        *(F.col("quantiles")[i].cast("double").alias(name) for i, name in enumerate(("q1", "median", "q3"))))
    iqr = F.col("q3") - F.col("q1")
    return out.withColumn("scale", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))


def fit_robust_scaler(rows: DataFrame, names: list[str], col: str = "features") -> DataFrame:
    return _statistics(exact_quantiles(rows, F.col(col), len(names), SHARES), names)


def fit_robust_scaler_approx(rows: DataFrame, names: list[str], col: str = "features"
                             ) -> DataFrame:
    found = rows.agg(F.array(*(F.percentile_approx(F.col(col)[i], F.array(*map(F.lit, SHARES)), APPROX_ACCURACY)
                               for i in range(len(names)))).alias("all"))
    return _statistics(found.select(F.posexplode("all").alias("position", "quantiles")), names)


def collect_scaler(stats: DataFrame) -> tuple[list[float], list[float]]:
    """The (at most a few dozen) per-input statistics as driver lists, in position order."""
    rows = stats.orderBy("position").collect()
    return [r["median"] for r in rows], [r["scale"] for r in rows]


def scale_array(col: Column, center: list[float], scale: list[float]) -> Column:
    """``(x_i - center_i) / scale_i`` element-wise on an array column; null stays null."""
    return F.array(*[(col[i] - F.lit(float(c))) / F.lit(float(s))
                     for i, (c, s) in enumerate(zip(center, scale))])
