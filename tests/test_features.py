"""Derived features and score helpers on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sitescore.functions.features import add_signal_features, apply_threshold, clip_unit
from sitescore.schema import DERIVED_FEATURES, RAW_FEATURES


def test_fourteen_features_in_order(spark):
    df = spark.createDataFrame([tuple(float(i) for i in range(1, 10))],
                               ", ".join(f"{c} double" for c in RAW_FEATURES))
    r = add_signal_features(df).collect()[0]
    assert list(r.asDict())[9:] == DERIVED_FEATURES
    assert (r.avg_dwell, r.avg_std, r.avg_mean) == (4, 5, 6)
    assert r.ratio_dwell == pytest.approx(0.499999999375)
    assert r.ratio_std == pytest.approx(0.4999999995)
    assert r.ratio_mean == pytest.approx(0.499999999583)
    assert (r.range_dwell, r.range_std, r.range_mean) == (6, 6, 6)
    assert (r.dwell_x_mean, r.std_x_mean) == (24, 30)
    assert (r.dwell_sq, r.mean_sq, r.std_sq) == (16, 36, 25)


def test_fewer_inputs_pass_through(spark):
    df = spark.createDataFrame([tuple(float(i) for i in range(1, 9))],
                               ", ".join(f"{c} double" for c in RAW_FEATURES[:8]))
    assert add_signal_features(df).columns == RAW_FEATURES[:8]


def test_null_and_zero_divisor(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, None, 7.0, 8.0]
    df = spark.createDataFrame([tuple(vals)], ", ".join(f"{c} double" for c in RAW_FEATURES))
    r = add_signal_features(df).collect()[0]
    assert r.avg_dwell is None and r.range_dwell is None
    assert r.ratio_std == pytest.approx(4.0 / (1.0 + 7.0 + 1e-8))
    zero = spark.createDataFrame([(0.0,) * 9], ", ".join(f"{c} double" for c in RAW_FEATURES))
    z = add_signal_features(zero.withColumn("feature_4", F.lit(1.0))).collect()[0]
    assert z.ratio_dwell == pytest.approx(1e8)


def test_clip_keeps_missing_missing(spark):
    df = spark.createDataFrame([(-0.1,), (0.6,), (1.2,), (None,), (float("nan"),)], "s double")
    out = [r[0] for r in df.select(clip_unit(F.col("s"))).collect()]
    assert out[:3] == [0.0, 0.6, 1.0]
    assert out[3] is None and out[4] is None


def test_threshold_inclusive(spark):
    df = spark.createDataFrame([(0.83,), (0.8299,), (None,)], "s double")
    out = [r[0] for r in df.select(apply_threshold(F.col("s"), 0.83)).collect()]
    assert out == [1, 0, None]
    assert not math.isnan(0.83)
