"""Derived signal features of a site, as native column expressions.

``f1..f9`` are the nine site means: dwell time, signal std and signal mean at the
positions -1, 0 and +1. The fourteen derived inputs of the logistic model are built from
them in one projection, so whole-stage codegen fuses them with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import DERIVED_FEATURES, RATIO_EPSILON, RAW_FEATURES



def _null_double() -> Column:
    return F.lit(None).cast("double")


def _f(i: int) -> Column:
    return F.col(f"feature_{i}")


def _any_null(*cols: Column) -> Column:
    cond = cols[0].isNull()
    for c in cols[1:]:
        cond = cond | c.isNull()
    return cond


def position_averages() -> dict[str, Column]:
    """Mean of each measurement kind over the three positions, centre included."""
    return {
        "avg_dwell": (_f(1) + _f(4) + _f(7)) / 3,
        "avg_std": (_f(2) + _f(5) + _f(8)) / 3,
        "avg_mean": (_f(3) + _f(6) + _f(9)) / 3,
    }


def center_flank_ratios() -> dict[str, Column]:
    """Centre value over the flank *sum* (plus a small epsilon); a zero divisor gives null."""
    def ratio(c: int, a: int, b: int) -> Column:
        return F.try_divide(_f(c), _f(a) + _f(b) + F.lit(RATIO_EPSILON))
    return {
        "ratio_dwell": ratio(4, 1, 7),
        "ratio_std": ratio(5, 2, 8),
        "ratio_mean": ratio(6, 3, 9),
    }


def spread(a: Column, b: Column, c: Column) -> Column:
    """max - min of three values; null if any is null, NaN if any is NaN.

    ``greatest``/``least`` skip nulls and rank NaN highest, so both cases are guarded.
    """
    return (F.when(_any_null(a, b, c), _null_double())
            .when(F.isnan(a) | F.isnan(b) | F.isnan(c), F.lit(float("nan")))
            .otherwise(F.greatest(a, b, c) - F.least(a, b, c)))


def signal_ranges() -> dict[str, Column]:
    return {
        "range_dwell": spread(_f(1), _f(4), _f(7)),
        "range_std": spread(_f(2), _f(5), _f(8)),
        "range_mean": spread(_f(3), _f(6), _f(9)),
    }


def center_interactions() -> dict[str, Column]:
    return {"dwell_x_mean": _f(4) * _f(6), "std_x_mean": _f(5) * _f(6)}


def center_squares() -> dict[str, Column]:
    """Squares of the centre values in the model's order: dwell, mean, std."""
    return {"dwell_sq": _f(4) * _f(4), "mean_sq": _f(6) * _f(6), "std_sq": _f(5) * _f(5)}


def derived_feature_columns() -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for part in (position_averages(), center_flank_ratios(), signal_ranges(),
                 center_interactions(), center_squares()):
        cols.update(part)
    assert list(cols) == DERIVED_FEATURES
    return cols


def add_signal_features(df: DataFrame) -> DataFrame:
    """Append the fourteen derived inputs after the existing columns.

    When the nine raw means are not all present the frame passes through unchanged.
    """
    if not all(c in df.columns for c in RAW_FEATURES):
        return df
    return df.select("*", *[c.alias(n) for n, c in derived_feature_columns().items()])


def clip_unit(c: Column) -> Column:
    """Clamp to [0, 1] while keeping null and NaN missing (never turned into 0 or 1)."""
    return (F.when(c.isNull() | F.isnan(c), _null_double())
            .when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c))


def apply_threshold(score: Column, threshold: float) -> Column:
    """1 when ``score >= threshold`` (inclusive), 0 below, null when the score is missing."""
    return (F.when(score.isNull() | F.isnan(score), F.lit(None).cast("int"))
            .otherwise((score >= F.lit(threshold)).cast("int")))


def is_high_confidence(score: Column, cutoff: float) -> Column:
    """Strictly above the cutoff; null and NaN scores never qualify."""
    return F.coalesce((score > F.lit(cutoff)) & ~F.isnan(score), F.lit(False))
