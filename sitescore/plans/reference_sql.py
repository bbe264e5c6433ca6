"""Reference SQL (DuckDB dialect) stating what the queries return, used by the tests.

Each constant is a complete query over the project's tables registered as views under
their own names. They restate the rules plainly (no blocking, bucketing or sampling), so
they are slow on big data and exist only to check the Spark jobs on small tables.
"""

from __future__ import annotations

from ..schema import MODEL_FEATURES

_F = [f"feature_{i}" for i in range(1, 10)]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_MEANS = ",\n  ".join(f"avg({_nan_null(c)}) AS {c}" for c in _F)

SAMPLE_SITE_MEANS = f"""
SELECT sample_id, transcript_id, transcript_position,
  min(gene_id) AS gene_id,
  min(upper(regexp_replace(sequence, '^\\s+|\\s+$', '', 'g'))) AS sequence,
  count(*) AS n_reads,
  {_MEANS}
FROM sample_reads
GROUP BY sample_id, transcript_id, transcript_position
"""

LABELLED_SITE_MEANS = f"""
SELECT transcript_id, transcript_position,
  min(gene_id) AS gene_id,
  avg(CAST(label AS DOUBLE)) AS label,
  count(*) AS n_reads,
  {_MEANS}
FROM labelled_reads
GROUP BY transcript_id, transcript_position
"""


def _derived(prefix: str = "") -> dict[str, str]:
    f = {i: f"{prefix}feature_{i}" for i in range(1, 10)}

    def ratio(c, a, b):
        d = f"({f[a]} + {f[b]} + 1e-8)"
        return f"CASE WHEN {d} = 0 THEN NULL ELSE {f[c]} / {d} END"

    def spread(a, b, c):
        return (f"CASE WHEN {f[a]} IS NULL OR {f[b]} IS NULL OR {f[c]} IS NULL THEN NULL "
                f"ELSE greatest({f[a]}, {f[b]}, {f[c]}) - least({f[a]}, {f[b]}, {f[c]}) END")
    return {
        "avg_dwell": f"({f[1]} + {f[4]} + {f[7]}) / 3",
        "avg_std": f"({f[2]} + {f[5]} + {f[8]}) / 3",
        "avg_mean": f"({f[3]} + {f[6]} + {f[9]}) / 3",
        "ratio_dwell": ratio(4, 1, 7), "ratio_std": ratio(5, 2, 8), "ratio_mean": ratio(6, 3, 9),
        "range_dwell": spread(1, 4, 7), "range_std": spread(2, 5, 8),
        "range_mean": spread(3, 6, 9),
        "dwell_x_mean": f"{f[4]} * {f[6]}", "std_x_mean": f"{f[5]} * {f[6]}",
        "dwell_sq": f"{f[4]} * {f[4]}", "mean_sq": f"{f[6]} * {f[6]}",
        "std_sq": f"{f[5]} * {f[5]}",
    }


def _select(cols: list[str], key: str = "sample_id, transcript_id, transcript_position") -> str:
    d = _derived()
    body = ", ".join(f"{d[c]} AS {c}" for c in cols)
    return f"SELECT {key}, {body} FROM ({SAMPLE_SITE_MEANS}) s"


POSITION_AVERAGES = _select(["avg_dwell", "avg_std", "avg_mean"])
CENTER_FLANK_RATIOS = _select(["ratio_dwell", "ratio_std", "ratio_mean"])
SIGNAL_RANGES = _select(["range_dwell", "range_std", "range_mean"])
CENTER_INTERACTIONS = _select(["dwell_x_mean", "std_x_mean"])
CENTER_SQUARES = _select(["dwell_sq", "mean_sq", "std_sq"])

_DERIVED_ALL = ", ".join(f"{v} AS {k}" for k, v in _derived().items())
ENGINEERED_SITE_FEATURES = f"""
SELECT transcript_id, transcript_position, label, {', '.join(_F)}, {_DERIVED_ALL}
FROM ({LABELLED_SITE_MEANS}) s
"""

CLASS_COUNTS = f"""
SELECT 'reads' AS level, CAST(label AS DOUBLE) AS label, count(*) AS n
FROM labelled_reads WHERE label IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sites' AS level, label, count(*) AS n
FROM ({LABELLED_SITE_MEANS}) s WHERE label IS NOT NULL GROUP BY 2
"""

DISTINCT_GENES = f"""
SELECT gene_id, count(*) AS n_sites, count(*) FILTER (WHERE label = 1) AS n_positive
FROM ({LABELLED_SITE_MEANS}) s WHERE gene_id IS NOT NULL GROUP BY gene_id
"""

DUPLICATE_LABEL_KEYS = """
SELECT transcript_id, transcript_position, count(*) AS n_rows,
  count(DISTINCT label) AS n_labels,
  count(DISTINCT label) > 1 OR count(DISTINCT gene_id) > 1 AS conflicting
FROM site_labels
WHERE transcript_id IS NOT NULL AND transcript_position IS NOT NULL
GROUP BY transcript_id, transcript_position HAVING count(*) >= 2
"""

CONFLICTING_LABEL_SITES = """
SELECT transcript_id, transcript_position, count(*) AS n_reads,
  count(*) FILTER (WHERE label = 1) AS n_positive,
  count(*) FILTER (WHERE label = 1) / count(label) AS label_mean
FROM labelled_reads
GROUP BY transcript_id, transcript_position
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""

CLEAN_SITE_LABELS = """
SELECT gene_id, transcript_id, transcript_position, label, count(*) AS n_copies
FROM site_labels
WHERE transcript_id IS NOT NULL AND transcript_position IS NOT NULL AND label IN (0, 1)
GROUP BY gene_id, transcript_id, transcript_position, label
"""

CLEAN_LABELLED_READS = f"""
SELECT transcript_id, transcript_position, gene_id, label,
  {', '.join(f'{_nan_null(c)} AS {c}' for c in _F)}
FROM labelled_reads
WHERE transcript_id IS NOT NULL AND transcript_position IS NOT NULL AND label IN (0, 1)
"""

READS_OF_LABELLED_GENES = """
SELECT r.* FROM labelled_reads r
WHERE r.gene_id IN (SELECT gene_id FROM site_labels WHERE gene_id IS NOT NULL)
"""

_DIST = " + ".join(f"pow(v.vector[{i}] - s.feature_{i}, 2)" for i in range(1, 10))


def _kernel_scores(model_filter: str, sites: str, key: str) -> str:
    return f"""
WITH m AS (SELECT * FROM classifier_models WHERE {model_filter}),
v AS (SELECT DISTINCT sv.model_id, sv.sv_id, sv.dual_coef, sv.vector
      FROM support_vectors sv JOIN m USING (model_id)),
s AS ({sites}),
k AS (
  SELECT {', '.join('s.' + c.strip() for c in key.split(','))},
         any_value(m.intercept) + sum(v.dual_coef * exp(-m.gamma * ({_DIST}))) AS margin,
         any_value(m.platt_a) AS a, any_value(m.platt_b) AS b,
         bool_or(s.feature_1 IS NULL OR s.feature_2 IS NULL OR s.feature_3 IS NULL
                 OR s.feature_4 IS NULL OR s.feature_5 IS NULL OR s.feature_6 IS NULL
                 OR s.feature_7 IS NULL OR s.feature_8 IS NULL OR s.feature_9 IS NULL) AS gap
  FROM s CROSS JOIN m JOIN v ON v.model_id = m.model_id
  GROUP BY {', '.join('s.' + c.strip() for c in key.split(','))}
)
SELECT {key}, CASE WHEN gap THEN NULL ELSE margin END AS margin,
       CASE WHEN gap THEN NULL ELSE 1 / (1 + exp(a * margin + b)) END AS score
FROM k
"""


SAMPLE_SITE_SCORES = f"""
SELECT sample_id, transcript_id, transcript_position, score
FROM ({_kernel_scores('deployed', SAMPLE_SITE_MEANS,
                      'sample_id, transcript_id, transcript_position')}) x
"""

ANNOTATED_SITE_SCORES = f"""
SELECT s.sample_id, s.gene_id, s.sequence, s.transcript_id, s.transcript_position, x.score
FROM ({SAMPLE_SITE_MEANS}) s JOIN ({SAMPLE_SITE_SCORES}) x
  USING (sample_id, transcript_id, transcript_position)
"""

HIGH_CONFIDENCE_SITES = f"SELECT * FROM ({SAMPLE_SITE_SCORES}) x WHERE score > 0.6"

MEAN_SCORE_BY_POSITION = f"""
SELECT transcript_position, avg(score) AS mean_score, count(*) AS n_sites
FROM ({SAMPLE_SITE_SCORES}) x WHERE score IS NOT NULL GROUP BY transcript_position
"""

MEAN_SCORE_BY_KMER = f"""
SELECT sequence, count(*) AS n_sites, avg(score) AS mean_score,
  count(*) FILTER (WHERE score > 0.6) AS n_high
FROM ({ANNOTATED_SITE_SCORES}) x WHERE sequence IS NOT NULL AND score IS NOT NULL
GROUP BY sequence
"""

GENE_SITE_SUMMARY = f"""
SELECT sample_id, gene_id, count(*) AS n_sites, count(score) AS n_scored,
  count(*) FILTER (WHERE score > 0.6) AS n_high, max(score) AS max_score
FROM ({ANNOTATED_SITE_SCORES}) x WHERE gene_id IS NOT NULL GROUP BY sample_id, gene_id
"""

TOP_SITES_PER_SAMPLE = f"""
SELECT sample_id, CAST(rank AS INTEGER) AS rank, gene_id, sequence, transcript_id,
  transcript_position, score
FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
        ORDER BY score DESC, transcript_id, transcript_position) AS rank
      FROM ({ANNOTATED_SITE_SCORES}) x WHERE score IS NOT NULL) r
WHERE rank <= 10
"""

SCORE_SUMMARY_BY_SAMPLE = f"""
SELECT x.sample_id, any_value(p.sample_name) AS sample_name,
  any_value(p.protocol) AS protocol, count(*) AS n_sites, count(score) AS n_scored,
  count(*) FILTER (WHERE score > 0.6) AS n_high,
  CASE WHEN count(score) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE score > 0.6)) / count(score) END AS high_fraction,
  avg(score) AS mean_score
FROM ({SAMPLE_SITE_SCORES}) x LEFT JOIN seq_samples p USING (sample_id)
GROUP BY x.sample_id
"""

CELL_LINE_SITE_SCORES = f"""
SELECT p.cell_line, x.transcript_id, x.transcript_position, count(*) AS n_samples,
  avg(score) AS mean_score, max(score) AS max_score,
  count(*) FILTER (WHERE score > 0.6) AS n_high
FROM ({SAMPLE_SITE_SCORES}) x JOIN seq_samples p USING (sample_id)
WHERE p.protocol = 'direct_rna' AND x.score IS NOT NULL
GROUP BY p.cell_line, x.transcript_id, x.transcript_position
"""

CELL_LINE_SPECIFIC_SITES = f"""
WITH scores AS ({CELL_LINE_SITE_SCORES})
SELECT h.transcript_id, h.transcript_position, h.cell_line AS high_cell_line,
  l.cell_line AS low_cell_line, h.mean_score AS high_score, l.mean_score AS low_score,
  h.mean_score - l.mean_score AS difference
FROM scores h JOIN scores l USING (transcript_id, transcript_position)
WHERE h.mean_score > 0.6 AND l.mean_score <= 0.6
"""

SVM_SITE_LABELS = f"""
SELECT x.transcript_id, x.transcript_position, s.label, x.margin, x.score,
  CASE WHEN x.margin IS NULL THEN NULL WHEN x.margin > 0 THEN 1 ELSE 0 END AS prediction
FROM ({_kernel_scores('deployed', LABELLED_SITE_MEANS,
                      'transcript_id, transcript_position')}) x
JOIN ({LABELLED_SITE_MEANS}) s USING (transcript_id, transcript_position)
"""

_D = _derived("s.")
_INPUTS = [f"s.{c}" if c.startswith("feature_") else f"({_D[c]})" for c in MODEL_FEATURES]
_LOGIT = " + ".join(f"m.coef[{i + 1}] * (({x}) - m.center[{i + 1}]) / m.scale[{i + 1}]"
                    for i, x in enumerate(_INPUTS))

LOGISTIC_SITE_SCORES = f"""
SELECT s.transcript_id, s.transcript_position, s.gene_id, s.label,
  CASE WHEN isnan(1 / (1 + exp(-(m.intercept + {_LOGIT})))) THEN NULL
       ELSE 1 / (1 + exp(-(m.intercept + {_LOGIT}))) END AS score
FROM ({LABELLED_SITE_MEANS}) s CROSS JOIN
  (SELECT * FROM classifier_models WHERE model_name = 'logistic_23') m
"""

THRESHOLDED_SITE_CALLS = f"""
SELECT x.transcript_id, x.transcript_position, x.label, x.score,
  CASE WHEN x.score IS NULL THEN NULL WHEN x.score >= m.threshold THEN 1 ELSE 0 END
    AS prediction
FROM ({LOGISTIC_SITE_SCORES}) x CROSS JOIN
  (SELECT threshold FROM classifier_models WHERE model_name = 'logistic_23') m
"""

_EVAL = f"""(SELECT CAST(label AS INTEGER) AS y, prediction AS p, score
   FROM ({THRESHOLDED_SITE_CALLS}) t WHERE label IN (0, 1) AND score IS NOT NULL) e"""

CONFUSION_COUNTS = f"""
SELECT count(*) FILTER (WHERE y = 0 AND p = 0) AS tn,
  count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
  count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
  count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
FROM {_EVAL}
"""

THRESHOLD_METRICS = f"""
SELECT CASE WHEN tn + fp + fn + tp = 0 THEN NULL ELSE (tp + tn) / (tn + fp + fn + tp) END
    AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({CONFUSION_COUNTS}) c
"""

ROC_AUC = f"""
SELECT CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE won / (n_pos * n_neg) END AS roc_auc,
  n_pos, n_neg
FROM (
  SELECT (SELECT count(*) FROM {_EVAL} WHERE y = 1) AS n_pos,
         (SELECT count(*) FROM {_EVAL} WHERE y = 0) AS n_neg,
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0
                          WHEN a.score = b.score THEN 0.5 ELSE 0 END)
          FROM (SELECT score FROM {_EVAL} WHERE y = 1) a,
               (SELECT score FROM {_EVAL} WHERE y = 0) b) AS won
) t
"""

AVERAGE_PRECISION = f"""
WITH g AS (SELECT score, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos
           FROM {_EVAL} GROUP BY score),
c AS (SELECT score, pos, sum(n) OVER (ORDER BY score DESC) AS called,
             sum(pos) OVER (ORDER BY score DESC) AS tp FROM g)
SELECT CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * tp / called) / sum(pos) END
  AS average_precision
FROM c
"""

BEST_F1_THRESHOLD = f"""
WITH g AS (SELECT score, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos
           FROM {_EVAL} GROUP BY score),
c AS (SELECT score, sum(n) OVER (ORDER BY score DESC) AS called,
             sum(pos) OVER (ORDER BY score DESC) AS tp,
             sum(pos) OVER () AS p_all FROM g),
r AS (SELECT score AS threshold, tp / called AS precision,
             CASE WHEN p_all = 0 THEN 0 ELSE tp / p_all END AS recall FROM c)
SELECT threshold, precision, recall,
  2 * precision * recall / (precision + recall + 1e-8) AS f1
FROM r ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

PRECISION_RECALL_TABLE = f"""
WITH g AS (SELECT score, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos
           FROM {_EVAL} GROUP BY score),
c AS (SELECT score, sum(n) OVER (ORDER BY score DESC) AS called,
             sum(pos) OVER (ORDER BY score DESC) AS tp,
             sum(pos) OVER () AS p_all FROM g)
SELECT score AS threshold, called AS n_called, tp, tp / called AS precision,
  CASE WHEN p_all = 0 THEN 0 ELSE tp / p_all END AS recall
FROM c
"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0 ELSE ({num}) / ({den}) END"


CLASS_REPORT = f"""
WITH c AS ({CONFUSION_COUNTS}),
k AS (
  SELECT '0' AS row_name, {_ratio("tn", "tn + fn")} AS precision,
    {_ratio("tn", "tn + fp")} AS recall, {_ratio("2 * tn", "2 * tn + fn + fp")} AS f1,
    tn + fp AS support, tn + fp + fn + tp AS n FROM c
  UNION ALL
  SELECT '1', {_ratio("tp", "tp + fp")}, {_ratio("tp", "tp + fn")},
    {_ratio("2 * tp", "2 * tp + fp + fn")}, tp + fn, tn + fp + fn + tp FROM c)
SELECT row_name, precision, recall, f1, support FROM k
UNION ALL
SELECT 'accuracy', NULL, NULL, {_ratio("tp + tn", "tn + fp + fn + tp")}, tn + fp + fn + tp
FROM c
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM k
UNION ALL
SELECT 'weighted avg', {_ratio("sum(precision * support)", "sum(support)")},
  {_ratio("sum(recall * support)", "sum(support)")},
  {_ratio("sum(f1 * support)", "sum(support)")}, max(n) FROM k
"""

# The 23 model inputs of a labelled site, by name, over LABELLED_SITE_MEANS aliased ``s``.
_INPUT_BY_NAME = dict(zip(MODEL_FEATURES, _INPUTS))

MODEL_DESIGN_MATRIX = f"""
SELECT s.transcript_id, s.transcript_position, s.gene_id, CAST(s.label AS INTEGER) AS label,
  [{", ".join(_INPUTS)}] AS features
FROM ({LABELLED_SITE_MEANS}) s
WHERE s.label IN (0, 1) AND s.gene_id IS NOT NULL
  AND {" AND ".join(f"({x}) IS NOT NULL" for x in _INPUTS)}
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT label, count(*) AS n_rows,
  (SELECT count(*) FROM ({MODEL_DESIGN_MATRIX}) a) / (2.0 * count(*)) AS weight
FROM ({MODEL_DESIGN_MATRIX}) d GROUP BY label
"""

FIT_ROBUST_SCALER = "\nUNION ALL\n".join(
    f"""SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS feature,
  quantile_cont(features[{i + 1}], 0.25) AS q1, quantile_cont(features[{i + 1}], 0.5) AS median,
  quantile_cont(features[{i + 1}], 0.75) AS q3,
  CASE WHEN quantile_cont(features[{i + 1}], 0.75) = quantile_cont(features[{i + 1}], 0.25)
       THEN 1 ELSE quantile_cont(features[{i + 1}], 0.75)
                   - quantile_cont(features[{i + 1}], 0.25) END AS scale
FROM ({MODEL_DESIGN_MATRIX}) d"""
    for i, name in enumerate(MODEL_FEATURES))


def _named_input(i: int) -> str:
    """Input named by the i-th (1-based) entry of the model's features array."""
    whens = " ".join(f"WHEN '{n}' THEN {x}" for n, x in _INPUT_BY_NAME.items())
    return f"(CASE m.features[{i}] {whens} END)"


SCALE_SITE_FEATURES = f"""
SELECT s.transcript_id, s.transcript_position,
  [{", ".join(f"({_named_input(i)} - m.center[{i}]) / m.scale[{i}]"
              for i in range(1, len(MODEL_FEATURES) + 1))}] AS scaled
FROM ({LABELLED_SITE_MEANS}) s CROSS JOIN
  (SELECT * FROM classifier_models WHERE model_name = 'logistic_23') m
"""

HOURLY_READ_COUNTS = """
SELECT sample_id,
  CAST(date_trunc('hour', read_time AT TIME ZONE 'UTC') AS TIMESTAMP) AS hour_start,
  count(*) AS n_reads,
  count(DISTINCT (transcript_id, transcript_position)) AS n_sites
FROM sample_reads
GROUP BY 1, 2
"""

VALIDATE_SAVED_MODELS = """
WITH sv AS (SELECT model_id, count(*) AS n, min(len(vector)) AS lo, max(len(vector)) AS hi
            FROM (SELECT DISTINCT * FROM support_vectors) GROUP BY model_id),
d AS (SELECT count(*) FILTER (WHERE deployed) AS n_deployed FROM classifier_models),
c AS (
  SELECT m.model_id, m.model_name, m.kind, CAST(len(m.features) AS INTEGER) AS n_features,
    coalesce(sv.n, 0) AS n_support_vectors,
    CASE
      WHEN coalesce(len(m.features), 0) = 0
        OR len(list_distinct(m.features)) <> len(m.features) THEN 'no_features'
      WHEN m.kind IS NULL OR m.kind NOT IN ('rbf_svm', 'logistic') THEN 'bad_kind'
      WHEN m.kind = 'logistic' AND (m.center IS NULL OR m.scale IS NULL OR m.coef IS NULL
        OR len(m.center) <> len(m.features) OR len(m.scale) <> len(m.features)
        OR len(m.coef) <> len(m.features)) THEN 'bad_arrays'
      WHEN m.kind = 'logistic' AND list_contains(m.scale, 0.0) THEN 'zero_scale'
      WHEN m.kind = 'rbf_svm' AND (m.gamma IS NULL OR NOT m.gamma > 0) THEN 'bad_gamma'
      WHEN m.kind = 'rbf_svm' AND (m.platt_a IS NULL OR m.platt_b IS NULL)
        THEN 'no_calibration'
      WHEN m.kind = 'rbf_svm' AND coalesce(sv.n, 0) = 0 THEN 'no_vectors'
      WHEN m.kind = 'rbf_svm' AND (sv.lo <> len(m.features) OR sv.hi <> len(m.features))
        THEN 'bad_vector'
    END AS problem
  FROM classifier_models m LEFT JOIN sv USING (model_id))
SELECT model_id, model_name, kind, n_features, n_support_vectors,
  CASE WHEN d.n_deployed <> 1 THEN 'not_one_deployed' ELSE problem END AS problem,
  (CASE WHEN d.n_deployed <> 1 THEN 'not_one_deployed' ELSE problem END) IS NULL AS valid
FROM c CROSS JOIN d
"""

# Query name -> reference SQL.
BY_QUERY = {
    "aggregate_sample_sites": SAMPLE_SITE_MEANS,
    "aggregate_labelled_sites": LABELLED_SITE_MEANS,
    "position_averages": POSITION_AVERAGES,
    "center_flank_ratios": CENTER_FLANK_RATIOS,
    "signal_ranges": SIGNAL_RANGES,
    "center_interactions": CENTER_INTERACTIONS,
    "center_squares": CENTER_SQUARES,
    "engineered_site_features": ENGINEERED_SITE_FEATURES,
    "class_counts": CLASS_COUNTS,
    "distinct_genes": DISTINCT_GENES,
    "duplicate_label_keys": DUPLICATE_LABEL_KEYS,
    "conflicting_label_sites": CONFLICTING_LABEL_SITES,
    "load_site_labels": CLEAN_SITE_LABELS,
    "load_labelled_reads": CLEAN_LABELLED_READS,
    "reads_of_labelled_genes": READS_OF_LABELLED_GENES,
    "score_sample_reads": SAMPLE_SITE_SCORES,
    "annotated_site_scores": ANNOTATED_SITE_SCORES,
    "high_confidence_sites": HIGH_CONFIDENCE_SITES,
    "mean_score_by_position": MEAN_SCORE_BY_POSITION,
    "mean_score_by_kmer": MEAN_SCORE_BY_KMER,
    "gene_site_summary": GENE_SITE_SUMMARY,
    "top_sites_per_sample": TOP_SITES_PER_SAMPLE,
    "score_summary_by_sample": SCORE_SUMMARY_BY_SAMPLE,
    "cell_line_site_scores": CELL_LINE_SITE_SCORES,
    "cell_line_specific_sites": CELL_LINE_SPECIFIC_SITES,
    "svm_site_labels": SVM_SITE_LABELS,
    "logistic_site_scores": LOGISTIC_SITE_SCORES,
    "thresholded_site_calls": THRESHOLDED_SITE_CALLS,
    "confusion_counts": CONFUSION_COUNTS,
    "threshold_metrics": THRESHOLD_METRICS,
    "roc_auc": ROC_AUC,
    "average_precision": AVERAGE_PRECISION,
    "best_f1_threshold": BEST_F1_THRESHOLD,
    "validate_saved_models": VALIDATE_SAVED_MODELS,
    "precision_recall_table": PRECISION_RECALL_TABLE,
    "class_report": CLASS_REPORT,
    "model_design_matrix": MODEL_DESIGN_MATRIX,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS,
    "fit_robust_scaler": FIT_ROBUST_SCALER,
    "scale_site_features": SCALE_SITE_FEATURES,
    "hourly_read_counts": HOURLY_READ_COUNTS,
}
