"""Classifier evaluation from exact counts.

Every metric takes a table with ``label`` and ``score`` and/or ``prediction`` and returns
a DataFrame; ``by`` names grouping columns (e.g. a model name) so several classifiers are
evaluated in one pass. Curves and areas are computed from per-score counts and
distributed running sums, never by collecting scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import running_totals


def evaluation_rows(df: DataFrame, need: str = "score") -> DataFrame:
    """Rows with a label of exactly 0 or 1 and a non-null ``need`` column."""
    c = F.col(need)
    ok = F.col("label").isin(0, 1) & c.isNotNull()
    if dict(df.dtypes)[need] in ("double", "float"):
        ok = ok & ~F.isnan(c)
    return df.where(ok).withColumn("label", F.col("label").cast("int"))


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def confusion_counts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """TN, FP, FN, TP of ``prediction`` against ``label``; empty cells are 0."""
    by = list(by or [])
    rows = evaluation_rows(df, "prediction")
    y, p = F.col("label"), F.col("prediction")
    aggs = [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def counts_to_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts (kept alongside)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    return counts.select(
        "*",
        F.try_divide((tp + tn).cast("double"), n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def threshold_metrics(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    return counts_to_metrics(confusion_counts(df, by)).select(
        *by, "accuracy", "precision", "recall", "f1")


def class_report(df: DataFrame) -> DataFrame:
    """Per-class rows '0' and '1', then 'accuracy', 'macro avg' and 'weighted avg'."""
    c = confusion_counts(df)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, fn + tp
    acc = F.try_divide((tp + tn).cast("double"), n)

    def wavg(a: Column, b: Column) -> Column:
        return F.try_divide(a * s0 + b * s1, n.cast("double"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))
    return c.select(F.inline(rows))


def score_counts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, positives and negatives per distinct score (the one shuffle of every curve)."""
    by = list(by or [])
    rows = evaluation_rows(df, "score")
    return rows.groupBy(*by, "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("pos"))


def precision_recall_table(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per distinct score t: rows called by ``score >= t``, their positives,
    precision and recall. The positive total comes from a grouped aggregate joined back."""
    by = list(by or [])
    counts = score_counts(df, by)
    cum = running_totals(counts, "score", ["n", "pos"], partition_cols=by, descending=True)
    return cum.select(
        *by, F.col("score").alias("threshold"),
        F.col("cum_n").alias("n_called"), F.col("cum_pos").alias("tp"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("cum_n")).alias("precision"),
        _ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"),
        F.col("pos"), F.col("n"))


def _curve_summary(df: DataFrame, by: list[str]) -> DataFrame:
    """ROC area and average precision from the per-score table, per group."""
    t = precision_recall_table(df, by)
    neg_t = F.col("n") - F.col("pos")
    n_pos = F.sum("pos")
    n_neg = F.sum(neg_t)
    # Negatives scored at or above t.
    neg_called = F.col("n_called") - F.col("tp")
    agg = [
        F.coalesce(n_pos, F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(n_neg, F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * F.col("precision")).alias("_ap_num"),
        F.sum(F.col("pos").cast("double") * (neg_called - 0.5 * neg_t)).alias("_pairs_above"),
    ]
    s = t.groupBy(*by).agg(*agg) if by else t.agg(*agg)
    # For each positive at t: negatives strictly below = N - neg_called(t); ties count half,
    # so pairs won = pos_t * (N - neg_called(t) + neg_t / 2) = pos_t * N - (pos_t *
    # (neg_called(t) - neg_t / 2)).
    won = F.col("n_pos") * F.col("n_neg") - F.col("_pairs_above")
    return s.select(
        *by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               won / (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos")).alias("average_precision"),
        "n_pos", "n_neg")


def roc_auc(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked correctly, ties half."""
    by = list(by or [])
    return _curve_summary(df, by).select(*by, "roc_auc", "n_pos", "n_neg")


def average_precision(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Step-wise average precision: sum over distinct scores of d(recall) * precision."""
    by = list(by or [])
    return _curve_summary(df, by).select(*by, "average_precision")


def best_f1_threshold(df: DataFrame) -> DataFrame:
    """Threshold with the largest ``2PR / (P + R + 1e-8)``; an exact tie takes the lowest."""
    t = precision_recall_table(df)
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")
                                                       + F.lit(1e-8))
    return (t.select("threshold", "precision", "recall", f1.alias("f1"))
            .orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1))


def approx_roc_auc(df: DataFrame, bins: int = 1 << 20, lo: float = 0.0,
                   hi: float = 1.0) -> DataFrame:
    """ROC area from a fixed-width score histogram (scores in [lo, hi]).

    Pairs in the same bin count as ties, so the error is at most half the share of
    (positive, negative) pairs that share a bin; with 2^20 bins that is negligible for
    probabilities. The histogram has at most ``bins`` rows whatever the input size.
    """
    rows = evaluation_rows(df, "score")
    width = (hi - lo) / bins
    b = F.least(F.greatest(F.floor((F.col("score") - F.lit(lo)) / F.lit(width)), F.lit(0)),
                F.lit(bins - 1)).cast("double")
    binned = rows.withColumn("score", b)
    out = _curve_summary(binned, [])
    return out.select("roc_auc", "n_pos", "n_neg")


def compare_models(df: DataFrame, by: str = "model_name") -> DataFrame:
    """Counts, thresholded metrics, ROC area and average precision per model."""
    counts = counts_to_metrics(confusion_counts(df, [by]))
    curves = _curve_summary(df, [by]).select(by, "roc_auc", "average_precision")
    return counts.join(curves, by, "left").select(
        by, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
        "roc_auc", "average_precision")


def mean_score_by(df: DataFrame, by: str | list[str] = "transcript_position") -> DataFrame:
    by = [by] if isinstance(by, str) else list(by)
    return df.where(F.col("score").isNotNull()).groupBy(*by).agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_sites"))
