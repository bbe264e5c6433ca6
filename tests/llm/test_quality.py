"""Quality rules against a plain count, and the classifier on texts it hasn't seen."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sitescore.llm import quality_classifier, quality_rules
from sitescore.llm.text import documents, filter_texts


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
    number = Counter(windows)
    repeated = {at + step for at, window in enumerate(windows) if number[window] > 1 for step in range(3)}
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated))


def test_counts_match_a_plain_count(spark, odd_documents, odd_rows, small):
    sources = [(odd_documents, odd_rows), (documents(spark, small), None)]
    for frame, rows in sources:
        rows = rows or [tuple(row) for row in frame.select("doc_id", "text").collect()]
        judged = quality_rules.judge_documents(frame, frame.where("doc_id % 2 = 0")).collect()
        want = Counter((name, *plain_counts(text)) for name, text in rows)
        assert Counter(tuple(row)[:6] for row in judged) == want
        for row in judged:
            failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
            assert row["base_failed"] == failed and not (failed and row["kept"])


def test_all_trusted_texts_are_counted(spark):
    texts = [f"w{number % 500}" for number in range(25_000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    used = np.unique(quality_rules._buckets(pa.array(texts))[0])
    # With every text trusted, no n-gram is likelier in trusted texts than another.
    assert np.ptp(quality_rules.log_ratios(frame, frame)[used]) < 0.01


def test_rules_without_documents_or_trusted_texts(odd_documents, no_documents):
    assert quality_rules.judge_documents(no_documents, no_documents).count() == 0
    untrusted = quality_rules.judge_documents(odd_documents, no_documents).collect()
    assert max(abs(row["log_ratio"]) for row in untrusted) < 1e-9


def test_rules_keep_good_texts_and_drop_bad_ones(spark, medium):
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    judged = quality_rules.judge_documents(documents(spark, medium), labels.where("quality = 1"))
    rows = judged.where("not base_failed").join(labels, "doc_id").collect()
    good, bad = ([row["kept"] for row in rows if row["quality"] == quality] for quality in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_classifier_on_held_out_texts(spark, medium):
    texts = documents(spark, medium)
    labels = spark.read.parquet(os.path.join(medium, "labels.parquet"))
    model = quality_classifier.train(texts, labels.where("doc_id % 4 != 0"))
    rows = (quality_classifier.score_documents(texts, model)
            .join(labels.where("doc_id % 4 = 0"), "doc_id").collect())
    assert len(rows) > 50
    assert sum(row["predicted"] == row["quality"] for row in rows) >= 0.95 * len(rows)
    kept = filter_texts(texts, quality_classifier.accepted, model=model)
    assert kept.schema == texts.schema and 0 < kept.count() < texts.count()


def test_classifier_odd_rows(spark, odd_documents, odd_rows, no_documents):
    labels = spark.createDataFrame([(0, 1), (4, 0), (5, 1), (5, 0), (None, 1), (6, None), (999, 1)],
                                   "doc_id long, quality int")
    model = quality_classifier.train(odd_documents, labels)
    rows = quality_classifier.score_documents(odd_documents, model).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(name for name, _ in odd_rows)
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3) for row in rows)
    untrained = quality_classifier.train(no_documents, labels)
    assert {row["score"] for row in quality_classifier.score_documents(odd_documents, untrained).collect()} == {0.5}
    assert quality_classifier.score_documents(no_documents, model).count() == 0
