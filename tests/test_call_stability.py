"""Stability of site calls and comparisons of samples, against plain versions."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from sitescore.plans.call_stability import calls_by_hour, calls_of_two_models, leave_one_out_errors
from sitescore.plans.sample_comparison import corrected_scores, score_agreement
from sitescore.operators.sites import aggregate_sample_sites
from sitescore.schema import RAW_FEATURES
from sitescore.sources.models import SavedModel

START = datetime.datetime(2024, 5, 1, 10, 59)
READS = ("sample_id long, transcript_id string, transcript_position long, gene_id string, sequence string, "
         "read_time timestamp, " + ", ".join(f"{name} double" for name in RAW_FEATURES))


def kernel_model(model_id: int, seed: int) -> SavedModel:
    draw = np.random.default_rng(seed)
    return SavedModel(model_id=model_id, model_name=f"m{model_id}", kind="rbf_svm", features=list(RAW_FEATURES),
                      intercept=0.1, gamma=0.3, platt_a=-2.0, platt_b=0.0, deployed=model_id == 1,
                      dual_coef=draw.normal(size=6), vectors=draw.normal(size=(6, 9)))


def make_reads(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for sample in (1, 2):
        for site in range(25):
            for _ in range(draw.choice([1, 2, 3, 9])):
                values = [draw.gauss(0, 1) for _ in RAW_FEATURES]
                if draw.random() < 0.1:
                    values[draw.randrange(9)] = draw.choice([None, math.nan])
                rows.append((sample, "t", site, "g", "AAACA",
                             START + datetime.timedelta(minutes=draw.randrange(400)), *values))
        rows += [rows[-1]] * 2
        rows += [(sample, "equal", 1, "g", "AAACA", START, *[0.1] * 9)] * 3
    return rows


def score_of(rows: list[tuple], model: SavedModel) -> float | None:
    """Score of a site from its reads, or None where a measurement has no value."""
    means = []
    for i in range(6, 15):
        values = [row[i] for row in rows if row[i] is not None and not math.isnan(row[i])]
        if not values:
            return None
        means.append(sum(values) / len(values))
    margin = model.intercept + sum(a * math.exp(-model.gamma * sum((x - y) ** 2 for x, y in zip(means, v)))
                                   for a, v in zip(model.dual_coef, model.vectors))
    return 1 / (1 + math.exp(model.platt_a * margin + model.platt_b))


def by_site(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    sites = defaultdict(list)
    for row in rows:
        sites[row[:3]].append(row)
    return sites


@pytest.mark.parametrize("hot_rows", [4, 1000])
def test_leaving_out_each_read_in_turn(spark, hot_rows):
    rows, model = make_reads(1), kernel_model(1, 1)
    found = {tuple(row)[:3]: row for row in
             leave_one_out_errors(spark.createDataFrame(rows, READS), model, 0.5, hot_rows).collect()}
    sites = {site: own for site, own in by_site(rows).items() if score_of(own, model) is not None}
    assert found.keys() == sites.keys()
    for site, own in sites.items():
        row, n = found[site], len(own)
        score = score_of(own, model)
        assert row["score"] == pytest.approx(score) and row["n_reads"] == n
        others = [score_of(own[:i] + own[i + 1:], model) for i in range(n)]
        if None in others:
            assert [row[name] for name in ("std_error", "lowest_score", "highest_score", "firm")] == [None] * 4
            continue
        mean = sum(others) / n
        assert row["std_error"] == pytest.approx(math.sqrt((n - 1) / n * sum((s - mean) ** 2 for s in others)), abs=1e-9)
        assert (row["lowest_score"], row["highest_score"]) == pytest.approx((min(others), max(others)))
        assert row["firm"] == all((s > 0.5) == (score > 0.5) for s in others)
    assert found[1, "equal", 1]["std_error"] == 0 and found[1, "equal", 1]["firm"]


def test_calls_hour_by_hour_equal_a_replay(spark):
    rows, model = make_reads(2), kernel_model(1, 1)
    found = [tuple(row) for row in calls_by_hour(spark.createDataFrame(rows, READS), model, 0.5)
             .orderBy("sample_id", "hour_start").collect()]
    called = lambda reads: {site for site, own in by_site(reads).items() if (score_of(own, model) or 0) > 0.5}
    expected = []
    for sample in (1, 2):
        own = [row for row in rows if row[0] == sample]
        for hour in sorted({row[5].replace(minute=0) for row in own}):
            seen = [row for row in own if row[5] < hour + datetime.timedelta(hours=1)]
            expected.append((sample, hour, len(seen), len(by_site(seen)), len(called(seen)),
                             len(called(seen) ^ called(own))))
    assert found == expected
    assert len({row[5] for row in expected}) > 2


def test_switching_models_back_exchanges_gained_and_lost(spark):
    rows = make_reads(3)
    old, new, other = kernel_model(1, 1), kernel_model(2, 2), kernel_model(3, 3)
    sites = aggregate_sample_sites(spark.createDataFrame(rows, READS))
    there = {(row["model_id"], *row[1:4]): row["change"]
             for row in calls_of_two_models(sites, old, [new, other], 0.5).collect()}
    for (model_id, *site), change in there.items():
        own = by_site(rows)[tuple(site)]
        was, becomes = (score_of(own, model) > 0.5 for model in (old, new if model_id == 2 else other))
        assert change == {(True, True): "both", (False, True): "gained", (True, False): "lost"}.get(
            (was, becomes), "neither")
    assert {"both", "gained", "lost"} <= set(there.values())
    exchanged = {"gained": "lost", "lost": "gained"}
    back = {tuple(row[1:4]): row["change"] for row in calls_of_two_models(sites, new, [old], 0.5).collect()}
    assert back == {tuple(site): exchanged.get(change, change) for (model_id, *site), change in there.items() if model_id == 2}
    assert calls_of_two_models(sites, old, []).count() == 0


SCORES = "sample_id long, transcript_id string, transcript_position long, score double"


def test_share_of_modified_sites_is_the_most_likely_one(spark):
    draw = random.Random(4)
    of_sample = {1: [draw.random() ** 2 for _ in range(300)], 2: [0.2] * 5, 3: [0.01, 0.02, 0.1], 4: [0.9, 0.8],
                 5: [0.0, 1.0, 0.3], 6: [0.001] * 2000 + [0.99], 7: [1.0, 0.15, 0.1]}
    rows = [(sample, "t", i, score) for sample, scores in of_sample.items() for i, score in enumerate(scores)]
    found = corrected_scores(spark.createDataFrame(rows + [(1, "t", -1, None)], SCORES)).collect()
    assert len(found) == len(rows)
    grid = np.linspace(0, 1, 200_001)
    for sample, scores in of_sample.items():
        own = sorted((row for row in found if row["sample_id"] == sample), key=lambda row: row["score"])
        share = own[0]["modified_share"]
        values, counts = np.unique(scores, return_counts=True)
        with np.errstate(divide="ignore"):
            likely = sum(n * np.log(grid * s / 0.2 + (1 - grid) * (1 - s) / 0.8) for s, n in zip(values, counts))
        if sample == 2:
            assert share == 0.2
        else:
            assert share == pytest.approx(grid[np.argmax(likely)], abs=1e-5)
        corrected = [row["corrected_score"] for row in own]
        assert corrected == sorted(corrected)
        if 0 < share < 1:
            assert np.mean(corrected) == pytest.approx(share, rel=1e-5)
    assert {row["modified_share"] for row in found if row["sample_id"] in (3, 4)} == {0.0, 1.0}


def test_agreement_is_the_correlation_of_mean_ranks(spark):
    draw = random.Random(5)
    samples = [(1, "A", "direct_rna"), (2, "A", "direct_rna_ivt"), (3, "a", "direct_rna"), (4, "B", "direct_rna"),
               (5, "B", "direct_rna")]
    rows = [(sample, "t", site, draw.choice([None, 0.1, 0.5, 0.7, draw.random()]))
            for sample in (1, 2, 3) for site in range(80) if draw.random() < 0.8]
    rows += [(4, "t", site, 0.7) for site in range(50)]
    found = {(row["sample_a"], row["sample_b"]): row for row in score_agreement(
        spark.createDataFrame(rows, SCORES),
        spark.createDataFrame(samples, "sample_id long, cell_line string, protocol string")).collect()}
    assert len(found) == 10
    scores = defaultdict(dict)
    for sample, _, site, score in rows:
        if score is not None:
            scores[sample][site] = score
    rank = lambda values: [sum(x < v for x in values) + (values.count(v) + 1) / 2 for v in values]
    for (a, b), row in found.items():
        shared = sorted(scores[a].keys() & scores[b].keys())
        left, right = ([scores[sample][site] for site in shared] for sample in (a, b))
        assert row["n_shared"] == len(shared)
        assert row["n_high_both"] == sum(x > 0.6 and y > 0.6 for x, y in zip(left, right))
        assert row["n_high_either"] == sum(x > 0.6 or y > 0.6 for x, y in zip(left, right))
        if b >= 4:
            assert row["rank_correlation"] is None
        else:
            assert row["rank_correlation"] == pytest.approx(np.corrcoef(rank(left), rank(right))[0, 1])
    assert found[1, 2]["same_cell_line"] and not found[1, 3]["same_cell_line"] and found[1, 3]["same_protocol"]
