"""Exact quantiles against NumPy, with ties, nulls and very uneven values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescore.operators.quantiles import exact_quantiles

SHARES = [0.25, 0.5, 0.75]


@pytest.mark.parametrize("count", [1, 2, 3, 6, 7, 40, 60_000])
def test_quantiles_equal_numpy(spark, count):
    draw = np.random.default_rng(count)
    columns = [draw.normal(size=count), draw.integers(0, 3, count).astype(float),
               np.exp(draw.normal(size=count) * 20), np.full(count, 7.0)]
    rows = [([*map(float, row), None],) for row in zip(*columns)]
    frame = spark.createDataFrame(rows, "x array<double>").repartition(3)
    found = {row["position"]: row["quantiles"] for row in exact_quantiles(frame, F.col("x"), 5, SHARES).collect()}
    for place, column in enumerate(columns):
        assert found[place] == pytest.approx(np.quantile(column, SHARES), rel=1e-12)
    assert found[4] == [None] * 3


