"""Quality rules: plain counts, and a likelihood ratio between trusted and raw text.

Two multinomials over hashed word n-grams (one and two words) are estimated: one from trusted
texts, one from the whole corpus. A text's score is the mean, over its n-grams, of the log of
the ratio of the two probabilities, so long and short texts compare. A text that reads like the
corpus at large scores about zero; one made of n-grams that trusted texts lack scores far
below. Every text is held against the same threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.llm.text import chunks, map_arrow, utf8, window_hashes, word_hashes

#: N-grams are counted in so many hash buckets.
BUCKETS = 1 << 14
NGRAM_WORDS = (1, 2)
#: Mean number of n-grams a bucket that the trusted counts are given beforehand, spread as in the
#: raw corpus: few trusted texts then say little, rather than something wrong.
PRIOR = 16
#: Texts whose mean log ratio is lower are rejected.
THRESHOLD = -0.04
MIN_WORDS = 50
#: Percentage of words in repeated windows above which a text is rejected.
MAX_REPEATED = 50
SYMBOLS = "#*$%&|<>"


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a chunk of texts, and the text it is from."""
    words, offsets = word_hashes(*utf8(texts))
    found = [window_hashes(words, offsets, size) for size in NGRAM_WORDS]
    return (np.concatenate([h for h, _ in found]) % np.uint64(BUCKETS)).astype(np.int64), \
        np.concatenate([owner for _, owner in found])


def _count_batches(batches):
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for rows, texts in chunks(batches):
        buckets, owner = _buckets(texts)
        marked = rows.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        raw += np.bincount(buckets, minlength=BUCKETS)
        trusted += np.bincount(buckets[marked[owner]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(raw[used]), pa.array(trusted[used])], ["bucket", "raw", "trusted"])


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for each hash bucket.

    The raw counts cover every text of ``documents``, the trusted ones every text whose ``doc_id``
    is in ``trusted``. Without any, all ratios are 0.
    """
    chosen = (trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("key")).distinct()
              .select("key", F.lit(True).alias("named"), F.lit(True).alias("trusted")))
    # Trusted ids can be too many to broadcast. Texts without an id match nothing; a hash stands for
    # it, so that the join doesn't gather them in one task.
    marked = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
                              F.col("doc_id").isNotNull().alias("named"), "text").join(
        chosen.hint("merge"), ["key", "named"], "left")
    counts = map_arrow(marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")),
                       _count_batches, "bucket long, raw long, trusted long")
    totals = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for row in totals.collect():
        raw[row["bucket"]] += row["raw"]
        target[row["bucket"]] += row["trusted"]
    share = raw / raw.sum()
    target += PRIOR * BUCKETS * share
    return np.log(target / target.sum()) - np.log(share)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which occurs twice or more in the text."""
    if len(words) < 4:
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[window] > 1 for window in windows), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(windows)] |= twice
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def _judge(texts: pa.Array, ratios: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The columns of ``JUDGED`` after the id, for a chunk of texts."""
    buckets, owner = _buckets(texts)
    size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    scores = np.bincount(owner, weights=ratios[buckets], minlength=len(texts)) / size
    rows = []
    for text in texts.to_pylist():
        words = text.encode().split()  # bytes split at blanks, tabs and line ends only
        spaces = sum(map(text.count, " \t\n\r\v\f"))
        rows.append((len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)),
                     repeated_lines(text), repeated_words(words)))
    counts = np.array(rows, np.int64).reshape(-1, 5).T
    failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED * counts[0])
    return [*counts, scores, failed, ~failed & (scores >= threshold)]


def _judge_batches(batches, **options):
    for rows, texts in chunks(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), *map(pa.array, _judge(texts, **options))], JUDGED)


def accepted(texts: pa.Array, ratios: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which texts of a chunk pass all rules."""
    return _judge(texts, ratios, threshold)[-1]


JUDGED = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "log_ratio", "base_failed", "kept"]


def judge_documents(documents: DataFrame, trusted: DataFrame,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Apply the rules to every whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``log_ratio``, ``base_failed`` (too few words, or too
    many in repeated windows) and ``kept`` (no base rule failed and the ratio reaches
    ``threshold``). A null or empty text has no words and fails. Other columns are left out.
    """
    return map_arrow(documents.select("doc_id", "text"), _judge_batches,
                     "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, log_ratio double, base_failed boolean, kept boolean",
                     ratios=log_ratios(documents, trusted), threshold=threshold)
