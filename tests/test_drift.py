"""Drift checks and stored gene splits against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitescore.operators.sampling import count_for_fraction
from sitescore.plans.drift import distribution_gaps, drift_from_controls
from sitescore.plans.gene_splits import gene_split, stored_splits
from sitescore.schema import RAW_FEATURES


def reads(spark, rows: list[tuple]):
    """``rows`` has a sample and the value of the first measurement; the second is always missing."""
    frame = spark.createDataFrame(rows, "sample_id long, feature_1 double")
    return frame.select("sample_id", "feature_1", F.lit(None).cast("double").alias("feature_2"),
                        *(F.lit(1.0).alias(name) for name in RAW_FEATURES[2:]))


def test_gap_of_distributions_equals_a_plain_count(spark):
    draw = random.Random(1)
    pick = lambda low, high: draw.choice([None, math.nan, *map(float, range(low, high))])
    new = [(draw.randrange(3), pick(0, 12)) for _ in range(300)] + [(7, 1.0), (7, 2.0), (7, 2.0), (7, 3.0), (8, None)]
    known = [(0, pick(3, 15)) for _ in range(400)]
    found = {(row["sample_id"], row["feature"]): row for row in
             distribution_gaps(reads(spark, new), reads(spark, known)).collect()}
    usable = lambda rows: [value for _, value in rows if value is not None and not math.isnan(value)]
    training = usable(known)
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    for sample in (0, 1, 2, 7, 8):
        own = usable([row for row in new if row[0] == sample])
        row = found[sample, "feature_1"]
        assert (row["n_values"], row["n_training_values"]) == (len(own), len(training))
        if own:
            assert row["max_gap"] == pytest.approx(max(abs(share(own, v) - share(training, v)) for v in own + training))
        else:
            assert row["max_gap"] is None
        assert found[sample, "feature_2"]["max_gap"] is None
        assert found[sample, "feature_3"]["max_gap"] == 0
    assert len(found) == 5 * 9
    small = distribution_gaps(reads(spark, [(1, v) for v in (1.0, 2.0, 2.0, 3.0)]),
                              reads(spark, [(1, v) for v in (2.0, 3.0, 3.0, 4.0)]))
    assert small.where("feature = 'feature_1'").first()["max_gap"] == 0.5


def test_scores_are_compared_with_controls_of_their_cell_line(spark):
    draw = random.Random(2)
    samples = [(1, "A", "direct_rna"), (2, "A", "direct_rna_ivt"), (3, "A", "direct_rna_ivt"), (4, "B", "direct_rna"),
               (5, "a", "direct_rna_ivt")]
    scores = [(sample, "t", site, draw.choice([None, 0.1, 0.2, 0.2 + 1e-12, 0.9]))
              for sample, *_ in samples for site in range(40) if draw.random() < 0.7]
    found = drift_from_controls(
        spark.createDataFrame(scores, "sample_id long, transcript_id string, transcript_position long, score double"),
        spark.createDataFrame(samples, "sample_id long, cell_line string, protocol string")).collect()
    controls = defaultdict(list)
    for sample, _, site, score in scores:
        if sample in (2, 3) and score is not None:
            controls[site].append(score)
    every = [score for own in controls.values() for score in own]
    assert len(found) == sum(sample in (1, 4) and score is not None for sample, _, _, score in scores)
    for row in found:
        own = controls[row["transcript_position"]] if row["cell_line"] == "A" else []
        if row["cell_line"] == "B":
            assert row["control_share"] is None
        else:
            assert row["control_share"] == sum(x > row["score"] - 1e-9 for x in every) / len(every)
        if own:
            mean = sum(own) / len(own)
            assert row["control_score"] == pytest.approx(mean)
            assert row["exceeds_control"] == (row["score"] - mean > 1e-9)
        else:
            assert row["control_score"] is None and row["exceeds_control"] is None


def test_a_stored_split_is_not_drawn_again(spark, tmp_path):
    path = str(tmp_path / "splits")
    genes = spark.range(53).select(F.concat(F.lit("g"), "id").alias("gene_id"))
    assert stored_splits(spark, path).count() == 0
    first = {tuple(row) for row in gene_split(path, genes.union(genes), 0.2, 42).collect()}
    assert sum(side == "test" for _, side in first) == count_for_fraction(0.2, 53) and len(first) == 53
    other = gene_split(path, genes, 0.3, 42)
    assert other.where("split = 'test'").count() == count_for_fraction(0.3, 53)
    # More genes don't change what is stored.
    again = gene_split(path, genes.union(spark.createDataFrame([("new",)], "gene_id string")), 0.2, 42)
    assert {tuple(row) for row in again.collect()} == first
    assert stored_splits(spark, path).count() == 2 * 53
