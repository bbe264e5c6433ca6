"""Training rows from signal lines: every line is parsed once, whatever reads the rows later."""

from __future__ import annotations

import json

import numpy as np
import pytest

from sitescore.operators import solvers
from sitescore.plans import sampling, signals, training
from sitescore.schema import RAW_FEATURES


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    """Made-up signal lines and labels: 40 genes with 6 sites each, a third of them modified."""
    folder, draw = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(3)
    lines, labels = [], []
    for i in range(240):
        label = int(i % 3 == 0)
        reads = (draw.normal(size=(3, 9)) + 2 * label).round(4).tolist()
        lines.append((i, "a.json.gz", i + 1, json.dumps({f"T{i // 6}": {str(i % 6): {"GGACT": reads}}})))
        labels.append((f"G{i // 6}", f"T{i // 6}", i % 6, label))
    spark.createDataFrame(lines, "line_id long, source_file string, line_no long, line string") \
        .write.parquet(f"{folder}/signal_lines.parquet")
    spark.createDataFrame(labels, "gene_id string, transcript_id string, transcript_position long, label int") \
        .write.parquet(f"{folder}/site_labels.parquet")
    reads = [(1, f"T{i}", i, "GGACT", f"G{i}", None, *(float(i % 3),) * 9) for i in range(12)]
    spark.createDataFrame(reads, "sample_id long, transcript_id string, transcript_position long, sequence string, "
                                 "gene_id string, read_time timestamp, "
                          + ", ".join(f"{name} double" for name in RAW_FEATURES)) \
        .write.parquet(f"{folder}/sample_reads.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rules_share_one_parse_of_a_line(spark, base):
    sites = signals.parsed_signal_sites(spark, base)
    assert _plan(sites).count("from_json(") == 2  # the nested map, and the check for one whole value
    assert sites.count() == 240


def test_tuning_sample_reads_written_sites(spark, base):
    rows = sampling.tuning_sample(spark, base, n=50)
    assert "from_json(" not in _plan(rows)
    assert {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}[0] == 50


def test_folds_are_dealt_from_a_written_sample(spark, base):
    folds = sampling.stratified_folds(spark, base)
    assert _plan(folds).count("Relation [") == 1  # the sample itself, not the sites it was drawn from
    sizes = [r["count"] for r in folds.where("label = 1").groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_support_vector_models_are_compared_on_the_same_rows(spark, base, monkeypatch):
    passes, evaluate = [], solvers._evaluate
    monkeypatch.setattr(solvers, "_evaluate", lambda *args: passes.append(len(args[3])) or evaluate(*args))
    table = {r["model_name"]: r for r in training.train_svm_models(spark, base, n=100).collect()}
    assert set(table) == {"first_slice", "last_slice"}
    assert len({r["tn"] + r["fp"] + r["fn"] + r["tp"] for r in table.values()}) == 1
    assert all(r["roc_auc"] > 0.9 for r in table.values())
    assert passes.count(6) <= 4  # six models each, all on rows that fit in the first sample


def test_trained_model_scores_all_sample_sites_after_few_passes(spark, base, monkeypatch):
    passes, evaluate = [], solvers._evaluate
    monkeypatch.setattr(solvers, "_evaluate", lambda *args: passes.append(len(args[3])) or evaluate(*args))
    scores = training.train_save_and_score(spark, base, n=100).collect()
    assert passes.count(6) <= 4
    assert len(scores) == 12 and all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["margin"] for r in scores}) == 3  # equal means, equal margins
