"""Document fingerprints: threshold-scaled sketches of byte shingles.

Every run of eight bytes is hashed, and the hashes below a fixed fraction of the range are
kept. What is kept of two texts together is what is kept of their union, so sketches merge, and
the share of one that lies in the other estimates containment however unequal the texts are.
Texts too short to have enough hashes below the threshold keep their smallest ones as well; the
sketch then records up to which hash it is complete, and two sketches are compared up to there.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.llm.text import chunks, map_arrow, mix

SHINGLE_BYTES = 8
RANGE = 1 << 32
#: Hashes below this are kept: one in 32.
THRESHOLD = RANGE // 32
#: At least so many of the smallest hashes are kept, if a text has them.
LEAST = 64


def fingerprint(text: str) -> str:
    """Up to which hash the sketch is complete, in hex, then the kept hashes in base64."""
    data = text.encode()
    if len(data) < SHINGLE_BYTES:
        data = data.ljust(SHINGLE_BYTES, b"\0") if data else b""
    count = max(0, len(data) - SHINGLE_BYTES + 1)
    windows = np.ndarray(count, "<u8", data, strides=(1,)) if count else np.zeros(0, np.uint64)
    hashes = (mix(windows.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
    kept, level = np.unique(hashes[hashes < THRESHOLD]), THRESHOLD
    if len(kept) < LEAST:
        kept, level = np.unique(hashes), RANGE
        if len(kept) > LEAST:
            kept, level = kept[:LEAST], int(kept[LEAST])
    return f"{level:09x}{base64.b64encode(kept.tobytes()).decode()}"


def read(code: str) -> tuple[int, np.ndarray]:
    return int(code[:9], 16), np.frombuffer(base64.b64decode(code[9:]), "<u4")


def merge(first: str, second: str) -> str:
    """The sketch of two texts' shingles together."""
    (level, kept), (other_level, other) = read(first), read(second)
    level, kept = min(level, other_level), np.union1d(kept, other)
    return f"{level:09x}{base64.b64encode(kept[kept < level].astype('<u4').tobytes()).decode()}"


def likeness(first: str, second: str) -> float:
    """The estimated share of the smaller text's shingles that the other text has too."""
    if first == second:
        return 1.0
    (level, kept), (other_level, other) = read(first), read(second)
    level = min(level, other_level)
    kept, other = kept[kept < level], other[other < level]
    smaller = min(len(kept), len(other))
    return len(np.intersect1d(kept, other, assume_unique=True)) / smaller if smaller else 0.0


def _compare_neighbours(batches):
    """Rows come in order; each is compared once the next has been seen, lent ones never."""
    previous = None
    done: list[tuple] = []
    for rows, texts in chunks(batches):
        for name, slot, lent, text in zip(rows.column("doc_id").cast(pa.int64()).to_pylist(),
                                          rows.column("slot").to_pylist(),
                                          rows.column("lent").to_pylist(), texts.to_pylist()):
            current = (name, slot, lent, text, fingerprint(text))
            if previous is not None and previous[1] == slot and not previous[2]:
                done.append(_compared(previous, current))
            previous = current
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], COMPARED)
            done = []


def _compared(row: tuple, following: tuple) -> tuple:
    name, _, _, text, own = row
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[3][:cut]
    changed = fingerprint(edited)
    return (name, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, following[4]))


COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            "near_edited", "near_next"]


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and an edited form of it that borrows from the next text.

    The order is that of descending ``doc_id``, nulls last, rows with one id by a hash of their
    text; after the last row comes the first. In the edited text the last third of the characters
    is replaced by as many from the start of the next text, or all it has.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited and to the
    next text). Null texts are empty. A single row is its own next. Other columns are left out.

    Rows are dealt to ranges of ids, each a task. The first row of every range is lent to the
    range before it, so that no task needs another's rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text",
                            F.xxhash64("text").alias("tie"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [step / parts for step in range(1, parts)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * parts))
                      .first()[0] or []), reverse=True)
    # The slot of an id is the number of cuts above it; a binary search in a constant array.
    slot = F.lit(0)
    for cut_group in range(0, len(cuts), 64):
        group = cuts[cut_group:cut_group + 64]
        slot = slot + F.when(F.col("doc_id") >= group[0], 0).when(F.col("doc_id") < group[-1], len(group)) \
            .otherwise(F.size(F.filter(F.array(*map(F.lit, group)), lambda cut: cut > F.col("doc_id"))))
    rows = rows.withColumn("slot", F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(slot))
    firsts = sorted(rows.groupBy("slot").agg(F.max(F.struct("doc_id", "tie")).alias("first")).collect())
    used = [row["slot"] for row in firsts]
    lenders = spark.createDataFrame(
        [(row["first"]["doc_id"], row["first"]["tie"], used[at - 1]) for at, row in enumerate(firsts)],
        "first_id long, first_tie long, borrower int")
    is_first = (F.col("doc_id").eqNullSafe(F.col("first_id"))) & (F.col("tie") == F.col("first_tie"))
    lent = rows.join(F.broadcast(lenders), is_first).select(
        "doc_id", "text", "tie", F.col("borrower").alias("slot"), F.lit(True).alias("lent"))
    order = ["slot", "lent", F.desc_nulls_last("doc_id"), F.desc("tie")]
    dealt = (rows.withColumn("lent", F.lit(False)).unionByName(lent)
             .repartitionById(max(used, default=0) + 1, F.col("slot")).sortWithinPartitions(*order))
    return map_arrow(dealt, _compare_neighbours,
                     "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double")
