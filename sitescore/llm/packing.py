"""Packing token sequences by bulk-synchronous best fit.

Texts are encoded and cut into pieces no longer than a sequence. Pieces and the gaps left in
open sequences are then sorted by length and matched in sweeps: from the longest piece down,
each takes the smallest gap that holds it (its successor in the order of gaps); when several
claim gaps of one length, the n-th piece gets the n-th gap; the gaps shrink, and the next
sweep begins.

Lengths are small integers, so pieces of one length are interchangeable, and a sweep moves a
whole run of equal pieces into a run of equal gaps at once. What it needs to know of the corpus
is one count per length, however many documents there are. Ranks and the final placement of
the pieces are computed where the pieces are.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.segments import library_memory
from sitescore.llm.text import chunks, map_arrow
from sitescore.session import cut_lineage

CAPACITY = 2048
PIECES = ("doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, "
          "task int, turn long")


def _cut_pieces(batches, path: str, capacity: int):
    memory = library_memory(path, "<u4")
    task, turns = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for rows, texts in chunks(batches):
        columns = [[] for _ in range(7)]
        for name, ids in zip(rows.column("doc_id").cast(pa.int64()).to_pylist(),
                             memory(texts.to_pylist())):
            ids += bytes(4)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                length = len(own) // 4
                for column, value in zip(columns, (name, piece, at // 4, length, zlib.crc32(own),
                                                   own, turns[length])):
                    column.append(value)
                turns[length] += 1
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64()]
        arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds)]
        arrays.insert(6, pa.array([task] * len(arrays[0]), pa.int32()))
        yield pa.RecordBatch.from_arrays(
            arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "turn"])


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns runs ``(length, first, number, sequence, offset)``: the pieces of that length with
    ranks from ``first`` on go to consecutive sequences from ``sequence`` on, at ``offset``.
    """
    placed, sequences = [], 0
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number), smallest gap first
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, sequence, number = gaps.pop(at)
            else:
                # As many new sequences as these pieces can fill, or one for the rest.
                gap, sequence = capacity, sequences
                number = max(1, left // (capacity // length))
                sequences += number
            taken = min(left, number)
            placed.append((length, rank, taken, sequence, capacity - gap))
            if taken < number:
                insort(gaps, (gap, sequence + taken, number - taken))
            if gap > length:
                insort(gaps, (gap - length, sequence, taken))
            rank, left = rank + taken, left - taken
    return placed


def _place(runs: np.ndarray):
    """A column function: a piece's length and rank give its sequence and offset."""
    width = int((runs[:, 1] + runs[:, 2]).max(initial=0)) + 1
    keys = runs[:, 0] * width + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.searchsorted(keys, length.to_numpy() * width + rank.to_numpy(), side="right") - 1
        run = runs[found]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1],
                             "offset": run[:, 4]})

    return place


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every whole text, append id 0, and pack all into few sequences of ``capacity`` ids.

    ``tokenizer`` is a tokenizer file that every worker can open. Only texts longer than a
    sequence are cut. Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (its place there; sequences have no gaps between pieces).
    A null or empty text is the end id alone. Repeated rows are packed each; an empty table gives
    no rows. Other columns are left out.
    """
    spark = documents.sparkSession
    pieces = cut_lineage(map_arrow(documents.select("doc_id", "text"), _cut_pieces, PIECES,
                                   path=tokenizer, capacity=capacity), spark, "pieces")
    # Rank of a piece among those of its length: pieces of earlier tasks, then its turn.
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("number"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("base", F.coalesce(F.sum("number").over(before), F.lit(0)))
    counts = {row["length"]: row["number"] for row in
              pieces.groupBy("length").agg(F.count("*").alias("number")).collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 5)
    rank = F.col("base") + F.col("turn")
    return (pieces.join(held.select("length", "task", "base"), ["length", "task"])
            .withColumn("length", F.col("length").cast("long"))
            .withColumn("at", _place(runs)("length", rank))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    "at.sequence_id", "at.offset"))
