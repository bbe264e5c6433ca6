"""Text quality by supervised subword embeddings.

Every word, every two words in a row, and every short run of bytes within the text, is hashed to one
of a fixed number of learned vectors. A text is the mean of its vectors; a softmax layer turns it into the
probability of good quality. Vectors and layer are trained together by stochastic gradient
descent on labelled texts.

Averaging and the layer before the softmax are linear. So for scoring each vector is folded into
the one number it adds to the difference of the two classes.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescore.llm.text import BASE, chunks, map_arrow, mix, utf8, word_hashes

BUCKETS = 1 << 17
#: Lengths in bytes of the hashed runs.
NGRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 5
BATCH = 32
LEARNING_RATE = 0.5
SEED = 7
#: So many labelled texts at most are used for training, chosen by a hash of their id.
TRAINING_TEXTS = 6_000
THRESHOLD = 0.3


@dataclass
class QualityModel:
    weights: np.ndarray  # of each bucket, for the difference of the classes
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a chunk of texts, and the text that each is from."""
    data, offsets = utf8(texts)
    words, starts = word_hashes(data, offsets)
    position = np.repeat(np.arange(len(texts)), np.diff(offsets))
    buckets = [(words % np.uint64(BUCKETS)).astype(np.int32)]
    owners = [np.repeat(np.arange(len(texts)), np.diff(starts))]
    inside = owners[0][1:] == owners[0][:-1]
    pairs = mix(words[:-1] * BASE + words[1:])[inside]
    buckets.append((pairs % np.uint64(BUCKETS)).astype(np.int32))
    owners.append(owners[0][1:][inside])
    for size in NGRAMS:
        if len(data) < size:
            continue
        count = len(data) - size + 1
        run = np.full(count, np.uint64(size))
        for step in range(size):
            run <<= np.uint64(8)
            run |= data[step:step + count]
        run *= BASE
        inside = position[:count] == position[size - 1:]
        buckets.append((run >> np.uint64(64 - 17)).astype(np.int32)[inside])
        owners.append(position[:count][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _pack(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Distinct buckets, in order, and their counts; most steps and counts are small, so they shrink well."""
    return zlib.compress(np.stack([np.diff(buckets, prepend=0), counts]).astype("<u4").tobytes(), 1)


def _unpack(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their shares."""
    steps, counts = np.frombuffer(zlib.decompress(packed.as_buffer()), "<u4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.int64), (counts / max(counts.sum(), 1)).astype(np.float32)


def _training_rows(batches):
    """Each text as its distinct buckets and their counts: no longer than there are buckets."""
    for rows, texts in chunks(batches):
        buckets, owner = _features(texts)
        buckets = buckets[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
        for name, label, own in zip(rows.column("doc_id").to_pylist(), rows.column("quality").to_pylist(),
                                    np.split(buckets, ends)):
            packed = _pack(*np.unique(own, return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.int64()), pa.array([label], pa.int32()),
                 pa.array([packed], pa.binary())], ["doc_id", "quality", "features"])


def _descend(labels: np.ndarray, features: list[pa.Scalar]) -> QualityModel:
    """Train vectors and softmax layer; two classes need only the difference of their logits."""
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * -(-len(labels) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            chosen = order[start:start + BATCH]
            texts = [_unpack(features[i]) for i in chosen]
            hidden = np.stack([shares @ vectors[buckets] for buckets, shares in texts])
            logits = hidden @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = error @ layer.T
            layer -= rate * hidden.T @ error
            bias -= rate * error.mean(axis=0)
            # A vector's gradient is weighted by its share of the text, which is tiny; the
            # step is scaled by the usual number of features so that vectors learn too.
            for (buckets, shares), own in zip(texts, back):
                vectors[buckets] -= rate * 100 * shares[:, None] * own
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most ``limit`` texts.

    Documents labelled both ways, null labels and labels without a document are left out. With
    no label at all every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").drop("other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_arrow(rows.select(F.col("doc_id").cast("long"), "text", "quality"), _training_rows,
                      "doc_id long, quality int, features binary").toArrow()
    if not found.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    # The order of training is that of ids; the features stay packed until they are used.
    order = np.argsort(found.column("doc_id").to_numpy(), kind="stable")
    features = list(found.column("features"))
    return _descend(found.column("quality").to_numpy()[order], [features[at] for at in order])


def _scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    buckets, owner = _features(texts)
    size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    logits = np.bincount(owner, weights=model.weights[buckets], minlength=len(texts)) / size
    return 1 / (1 + np.exp(-logits - model.bias))


def accepted(texts: pa.Array, model: QualityModel, threshold: float = THRESHOLD) -> np.ndarray:
    """Which texts of a chunk are predicted to be of good quality."""
    return _scores(texts, model) >= threshold


def _score_batches(batches, model: QualityModel, threshold: float):
    for rows, texts in chunks(batches):
        scores = _scores(texts, model)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(scores),
             pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])


def score_documents(documents: DataFrame, model: QualityModel,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text; nothing but the text is looked at.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1, higher for better quality) and
    ``predicted`` (1 if the score reaches ``threshold``). A null or empty text gets the score of a
    text without features. Other columns are left out.
    """
    return map_arrow(documents.select("doc_id", "text"), _score_batches,
                     "doc_id long, score double, predicted int",
                     model=model, threshold=threshold)
