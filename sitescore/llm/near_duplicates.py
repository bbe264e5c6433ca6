"""Near-duplicate texts: ProbMinHash signatures, banding, exact verification, connected components.

A text is a set of runs of five words. Every run sends arrivals, a Poisson process whose rate is
the run's weight, to random registers; a register keeps the run that arrived first. A run whose next
arrival is later than every register's first one can change nothing and stops. Runs that are common
in the corpus weigh half: two texts agree in a register with the probability that their weighted sets
have in common. Half is enough to part texts that share a passage, and little enough that texts of the
wanted similarity still meet.

Registers are grouped into bands. Texts that agree in a whole band share a bucket; each bucket has a
leader with which all others are compared, on all runs of both texts. Linked texts, and what links to
them, form a class, within which nothing more is compared. After a few leaders most copies are in classes.

What is still apart is found exactly. All runs have one order, common ones last. Of two texts of the wanted
similarity, the first runs of one, as many as it may have alone and k more, hold k of the first runs of the
other. So all texts of different classes that share k such runs are compared, and no near pair is lost. The
number k grows with the texts: long ones often have a passage in common, and are costly to compare.
Sketches of the sets spare most comparisons of short texts: they never differ in more bits than the sets do in runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescore.llm.text import BASE, chunks, map_arrow, mix, utf8, window_hashes, word_hashes
from sitescore.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
#: So many leaders of each bucket are compared with its members before the exact search for the rest.
LEADERS = 3
#: Near texts must share one of their first runs, and one more for so many runs that they have.
RUNS_PER_SHARED = 64
#: 64-bit numbers in a text's sketch.
SKETCH_WORDS = 16

#: Occurrences of all runs are counted in so many cells.
CELL_BITS = 18
#: A run is common if its cell holds so many times the mean, and so many occurrences at least.
COMMON_SHARE, COMMON_LEAST = 2, 50
COMMON_WEIGHT = 0.5


def _count_batches(batches):
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for _, texts in chunks(batches):
        hashes, _ = window_hashes(*word_hashes(*utf8(texts)), SHINGLE_WORDS)
        counts += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "number"])


def common_cells(documents: DataFrame) -> np.ndarray:
    """Which cells hold common runs of words, from the counts of the whole corpus."""
    counts = (map_arrow(documents.select("text"), _count_batches, "cell int, number long")
              .groupBy("cell").agg(F.sum("number").alias("number")).toArrow())
    cells = np.zeros(1 << CELL_BITS, np.int64)
    cells[counts.column("cell").to_numpy()] = counts.column("number").to_numpy()
    return cells > max(COMMON_SHARE * cells.mean(), COMMON_LEAST)


def weighted_shingles(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, the text each is from, and their weights."""
    words, offsets = word_hashes(*utf8(texts))
    hashes, owner = window_hashes(words, offsets, SHINGLE_WORDS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
                           [:len(hashes)])
    hashes = hashes[first]
    cells = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return hashes, owner[first], np.where(common[cells], COMMON_WEIGHT, 1.0)


def signatures(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int,
               registers: int) -> np.ndarray:
    """For each text, the shingle that arrived first in each register; 0 for texts without any."""
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, step, begin = np.zeros(len(hashes)), 0, owner * registers
    latest = np.full(texts, np.inf)
    while len(hashes):
        # Few shingles left: draw several arrivals of each at once.
        ahead = int(np.clip(30_000 // len(hashes), 1, 64))
        draws = mix(hashes[:, None] + np.arange(step + 1, step + ahead + 1, dtype=np.uint64) * BASE)
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights[:, None]
        waits[:, 0] += time
        arrivals = np.cumsum(waits, axis=1)
        places = begin[:, None] + (mix(draws) % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero((arrivals < earliest[places]).ravel())
        at, when = places.ravel()[early], arrivals.ravel()[early]
        np.minimum.at(earliest, at, when)
        won = when == earliest[at]
        winner[at[won]] = hashes[early[won] // ahead]
        time, step = arrivals[:, -1], step + ahead
        latest = earliest.reshape(texts, registers).max(axis=1)
        going = time < latest[owner]
        hashes, owner, weights, time, begin = (x[going] for x in (hashes, owner, weights, time, begin))
    return winner.reshape(texts, registers)


def sketches(short: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, bits that tell whether an odd number of its shingles fell on them."""
    found = np.zeros((texts, SKETCH_WORDS), np.uint64)
    place = short.astype(np.uint64) % np.uint64(64 * SKETCH_WORDS)
    np.bitwise_xor.at(found, (owner, (place >> np.uint64(6)).astype(np.int64)),
                      np.uint64(1) << (place & np.uint64(63)))
    return found


def _long_lists(values: np.ndarray) -> pa.Array:
    return (pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), values.shape[1])
            .cast(pa.list_(pa.int64())))


def _sign_batches(batches, bands: int, rows_each: int, common: np.ndarray):
    seen: set[int] = set()
    for rows, texts in chunks(batches):
        # A text that this task has signed before isn't signed again.
        fresh = []
        for text_id in rows.column("text_id").to_pylist():
            fresh.append(text_id not in seen)
            seen.add(text_id)
        rows, texts = rows.filter(pa.array(fresh)), texts.filter(pa.array(fresh))
        if not len(texts):
            continue
        hashes, owner, weights = weighted_shingles(texts, common)
        found = signatures(hashes, owner, weights, len(texts), bands * rows_each)
        keys = np.zeros((len(texts), bands), np.uint64)
        for row in range(rows_each):
            keys = mix(keys * BASE + found[:, row::rows_each])
        keys += np.arange(bands, dtype=np.uint64)
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        ordered = pa.array(short[np.lexsort((short, weights < 1, owner))].view(np.int32))  # common runs last
        ends = np.concatenate([[0], ends, [len(hashes)]]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("text_id"),
             _long_lists(keys), _long_lists(sketches(short, owner, len(texts))),
             pa.ListArray.from_arrays(pa.array(ends), ordered)], ["text_id", "keys", "sketch", "shingles"])


def _verify(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Exact Jaccard similarity of both texts' shingles, each hashed to 32 bits."""
    left = sets.select(F.col("text_id").alias("low"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("text_id").alias("high"), F.col("shingles").alias("right_set"))
    small, large = (pick(F.size("left_set"), F.size("right_set")) for pick in (F.least, F.greatest))
    shared = F.size(F.array_intersect("left_set", "right_set"))
    near = (small >= similarity * large) & (shared >= similarity * (small + large - shared))
    return pairs.join(left, "low").join(right, "high").select("low", "high", near.alias("near"))


def _open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of buckets that have more than one class."""
    rows = (members.join(classes, "text_id", "left")
            .select("bucket", "text_id", F.coalesce("class_id", "text_id").alias("class_id")))
    mixed = (rows.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where("low != high"))
    return rows.join(mixed, "bucket", "left_semi")


def classes_of_buckets(signed: DataFrame, spark: SparkSession, similarity: float) -> DataFrame:
    """``text_id`` and ``class_id`` (the smallest text id) of all texts that are near another.

    ``signed`` is a written table with one row per text.

    In each round every bucket's leader is compared with the members that aren't in its class, so the
    number of comparisons is that of members. The leader then leaves the bucket. In every other round
    it is the text that shares most buckets with others: of a family of copies, that is the original or
    near it. In between it is drawn at random, for copies that are near some others only. Then all texts
    that may still be near one of another class are compared with it.
    """
    sets = signed.select("text_id", "sketch", "shingles")
    members = signed.select("text_id", F.explode("keys").alias("bucket"))
    classes = spark.createDataFrame([], "text_id long, class_id long")
    links = spark.createDataFrame([], "low long, high long, near boolean")
    shared = None
    for turn in range(LEADERS):
        members = cut_lineage(_open(members, classes), spark, "members")
        if members.isEmpty():
            break
        if shared is None:
            sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
            shared = cut_lineage(members.join(sizes, "bucket").groupBy("text_id")
                                 .agg(F.sum("size").alias("shared")), spark, "shared")
        rank = F.xxhash64("bucket", "text_id") if turn % 2 else -F.col("shared")
        leaders = members.join(shared, "text_id").groupBy("bucket").agg(
            F.min(F.struct(rank.alias("rank"), "text_id", "class_id")).alias("first"))
        led = members.join(leaders.select("bucket", F.col("first.text_id").alias("leader"),
                                          F.col("first.class_id").alias("leader_class")), "bucket")
        pairs = _pairs(led.where("class_id != leader_class")).join(links, ["low", "high"], "left_anti")
        tested = cut_lineage(_verify(pairs, sets, similarity), spark, "verified")
        links = links.unionByName(tested)
        classes = _joined(classes, tested, spark)
        members = led.where("text_id != leader").select("bucket", "text_id")
    pairs = _pairs_apart(sets, classes, spark, similarity).join(links, ["low", "high"], "left_anti")
    return _joined(classes, cut_lineage(_verify(pairs, sets, similarity), spark, "verified"), spark)


def _pairs_apart(sets: DataFrame, classes: DataFrame, spark: SparkSession, similarity: float) -> DataFrame:
    """All pairs of texts of different classes that can be near: they share enough of their first runs."""
    def wanted(size: Column) -> Column:
        return F.floor(size / RUNS_PER_SHARED).cast("int") + 1

    alone = F.floor((1 - similarity) * F.size("shingles") + 1e-6).cast("int")
    first = sets.select("text_id", F.explode(F.slice("shingles", F.lit(1), alone + wanted(F.size("shingles"))))
                        .alias("bucket"))
    sizes = sets.select("text_id", "sketch", F.size("shingles").alias("size"))
    rows = cut_lineage(_open(first, classes).join(sizes, "text_id"), spark, "apart")
    left, right = (rows.select("bucket", *(F.col(name).alias(f"{side}_{name}")
                                           for name in ("text_id", "class_id", "size", "sketch")))
                   for side in ("left", "right"))
    differ = sum(F.bit_count(F.col("left_sketch")[word].bitwiseXOR(F.col("right_sketch")[word]))
                 for word in range(SKETCH_WORDS))
    most = (1 - similarity) / (1 + similarity) * (F.col("left_size") + F.col("right_size")) + 1e-6
    alike = (F.least("left_size", "right_size") >= similarity * F.greatest("left_size", "right_size")) & (
        differ <= most)
    return (left.join(right, "bucket")
            .where((F.col("left_text_id") < F.col("right_text_id")) & alike
                   & (F.col("left_class_id") != F.col("right_class_id")))
            .groupBy(F.col("left_text_id").alias("low"), F.col("right_text_id").alias("high"))
            .agg(F.count("*").alias("shared"), F.min(wanted(F.least("left_size", "right_size"))).alias("wanted"))
            .where("shared >= wanted").select("low", "high"))


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("leader", "text_id").alias("low"),
                       F.greatest("leader", "text_id").alias("high")).distinct()


def _joined(classes: DataFrame, verified: DataFrame, spark: SparkSession) -> DataFrame:
    """Classes after more links between texts have been found."""
    new = verified.where("near").select("low", "high")
    if new.isEmpty():
        return classes
    return components(new.unionByName(classes.select(
        F.col("class_id").alias("low"), F.col("text_id").alias("high"))), spark)


def components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """The smallest id linked, directly or not, to each linked id: ``text_id``, ``class_id``.

    Alternates two steps until nothing changes: every id's larger neighbours are linked to its
    smallest neighbour, then its smaller ones and itself are. Links only ever get replaced, so
    their number stays that of the input.
    """
    edges = edges.select(F.greatest("low", "high").alias("high"), F.least("low", "high").alias("low"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least"))
        large = (both.where("low > high").join(least, "high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(smallest, "high")
                 .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
                         .alias("high"), F.col("least").alias("low")).distinct())
        edges = cut_lineage(small, spark, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("text_id"), F.col("low").alias("class_id"))
        before = state


def _text_hash() -> Column:
    """Stands for a text; a null one is empty."""
    return F.xxhash64(F.md5(F.coalesce("text", F.lit(""))))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Give every document the class of texts that are equal or nearly equal to its own.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class),
    ``text_hash`` (equal for equal texts) and ``root`` (equal within a class, also if it has no id).
    Texts are near if the sets of their runs of five words have a Jaccard similarity of
    ``similarity`` or more; a shorter text is one run. Null, empty and blank texts are alike only
    if equal. Rows with a null id keep it. Other columns are left out.
    """
    spark = documents.sparkSession
    # Equal texts are one from here on: its id is a hash of the text.
    rows = documents.select(F.col("doc_id").cast("long"), _text_hash().alias("text_hash"))
    common = common_cells(documents)
    signed = cut_lineage(
        map_arrow(documents.select(_text_hash().alias("text_id"), "text"), _sign_batches,
                  "text_id long, keys array<long>, sketch array<long>, shingles array<int>", bands=BANDS,
                  rows_each=BAND_ROWS, common=common)
        .where("size(shingles) > 0").dropDuplicates(["text_id"]), spark, "signatures")
    classes = classes_of_buckets(signed, spark, similarity)
    named = (rows.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
             .join(classes.withColumnRenamed("text_id", "text_hash"), "text_hash", "left")
             .withColumn("root", F.coalesce("class_id", "text_hash")).drop("class_id"))
    names = named.groupBy("root").agg(F.min("first").alias("class_id"))
    by_text = named.join(names, "root").select("text_hash", "class_id", "root")
    return rows.join(by_text, "text_hash").select("doc_id", "class_id", "text_hash", "root")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Whole rows of ``documents``, one of each class: the one with the smallest id.

    Of rows that agree in id and text one stays.
    """
    chosen = (near_duplicate_classes(documents, similarity).groupBy("root")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
              .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash")))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", _text_hash().alias("own_hash"))
    same = rows["doc_id"].eqNullSafe(chosen["kept_id"]) & (rows["own_hash"] == chosen["kept_hash"])
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "own_hash"]).select("row.*")
