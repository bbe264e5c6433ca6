"""Shared helpers for text jobs: table scans, bounded chunks of Arrow text, vector hashes."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sitescore.session import ship_package

#: Text bytes handled at once; bounds a task's memory whatever the Arrow batch holds.
CHUNK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def map_arrow(frame: DataFrame, function, schema: str, **options) -> DataFrame:
    """``mapInArrow`` with a function of this package; ``options`` are its keyword arguments."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(functools.partial(function, **options), schema)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches into runs of rows of about ``size`` text bytes; a null text is empty.

    A single longer text makes a chunk of its own, so texts are always whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets where each begins and the last ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, BASE), np.full(length, INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of each text begins and ends; ``blank`` tells which bytes part words."""
    gap = blank[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[1:-1] = gap[1:]
    edge[offsets] = True
    return starts, np.flatnonzero(edge[1:] & ~gap) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans: polynomials over their bytes, taken from one running sum."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (run of bytes other than blanks, tabs and line ends) of every text.

    Returns the 64-bit hashes in text order and the offsets of each text's words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a text with fewer words gives one run of all of them.

    Returns the hashes in text order and the index of the text each belongs to.
    """
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + offsets[owner]
    last = offsets[owner + 1]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for step in range(size):
        total = total * BASE + np.where(first + step < last, padded[first + step], np.uint64(step))
    return mix(total), owner


def _filter_batches(batches, accepted, options: dict):
    for rows, texts in chunks(batches):
        yield rows.filter(pa.array(accepted(texts, **options)))


def filter_texts(documents: DataFrame, accepted, **options) -> DataFrame:
    """Whole rows of ``documents`` whose text is accepted.

    ``accepted`` is a function of this package that gives an array of booleans for a chunk of
    texts; ``options`` are its keyword arguments. Null texts count as empty.
    """
    ship_package(documents.sparkSession)
    run = functools.partial(_filter_batches, accepted=accepted, options=options)
    return documents.mapInArrow(run, documents.schema)
