"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sitescore.plans import labelled, reference_sql, sample_scores, training
from sitescore.streaming import hourly

TABLES = ["signal_lines", "site_labels", "labelled_reads", "sample_reads", "seq_samples",
          "classifier_models", "support_vectors"]

QUERIES = {
    "aggregate_sample_sites": sample_scores.sample_sites,
    "aggregate_labelled_sites": labelled.aggregate_labelled_sites,
    "position_averages": labelled.position_averages,
    "center_flank_ratios": labelled.center_flank_ratios,
    "signal_ranges": labelled.signal_ranges,
    "center_interactions": labelled.center_interactions,
    "center_squares": labelled.center_squares,
    "engineered_site_features": labelled.engineered_site_features,
    "class_counts": labelled.class_counts,
    "distinct_genes": labelled.distinct_genes,
    "duplicate_label_keys": labelled.duplicate_label_keys,
    "conflicting_label_sites": labelled.conflicting_label_sites,
    "load_site_labels": labelled.load_site_labels,
    "load_labelled_reads": labelled.load_labelled_reads,
    "reads_of_labelled_genes": labelled.reads_of_labelled_genes,
    "score_sample_reads": sample_scores.score_sample_reads,
    "annotated_site_scores": sample_scores.annotated_site_scores,
    "high_confidence_sites": sample_scores.high_confidence_sites,
    "mean_score_by_position": sample_scores.mean_score_by_position,
    "mean_score_by_kmer": sample_scores.mean_score_by_kmer,
    "gene_site_summary": sample_scores.gene_site_summary,
    "top_sites_per_sample": sample_scores.top_sites_per_sample,
    "score_summary_by_sample": sample_scores.score_summary_by_sample,
    "cell_line_site_scores": sample_scores.cell_line_site_scores,
    "cell_line_specific_sites": sample_scores.cell_line_specific_sites,
    "svm_site_labels": labelled.svm_site_labels,
    "logistic_site_scores": labelled.logistic_site_scores,
    "thresholded_site_calls": labelled.thresholded_site_calls,
    "confusion_counts": labelled.confusion_counts,
    "threshold_metrics": labelled.threshold_metrics,
    "roc_auc": labelled.roc_auc,
    "average_precision": labelled.average_precision,
    "best_f1_threshold": labelled.best_f1_threshold,
    "validate_saved_models": labelled.validate_saved_models,
    "precision_recall_table": labelled.precision_recall_table,
    "class_report": labelled.class_report,
    "model_design_matrix": labelled.model_design_matrix,
    "balanced_class_weights": labelled.balanced_class_weights,
    "fit_robust_scaler": training.fit_robust_scaler,
    "scale_site_features": labelled.scale_site_features,
    "hourly_read_counts": hourly.hourly_read_counts,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, folder, duck, name):
    got_df = QUERIES[name](spark, folder)
    cur = duck.execute(reference_sql.BY_QUERY[name])
    assert got_df.columns == [d[0] for d in cur.description]
    want = cur.fetchall()
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(want)
    g, w = _rows(got), _rows(want)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            _same_value(x, y, (name, a, b))


def _same_value(x, y, where):
    if isinstance(x, float) and isinstance(y, float):
        assert x == pytest.approx(y, rel=1e-6, abs=1e-6), where
    elif isinstance(x, tuple) and isinstance(y, tuple):
        assert len(x) == len(y), where
        for u, v in zip(x, y):
            _same_value(u, v, where)
    else:
        assert x == y, where
