"""Phrases whose words keep company more often than their parts would suggest.

A phrase can be frequent only if its parts are. Words are counted first. Then longer and longer runs
of words whose parts may be frequent are counted by hash, and only hashes that reach the limit stay.
They are kept in filters of fixed size, which let some infrequent runs through but lose no frequent
one. Runs that pass are the candidates.

Candidates are laid out as double-array tries, each of bounded size. A trie is broadcast, and the
states of all positions of a chunk of text advance together, one byte of a word's number at a time;
positions that end in a phrase are counted by state. Counts of all chunks are summed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.text import BASE, chunks, map_arrow, mix, span_hashes, utf8, word_bounds
from sitescore.session import cut_lineage

LEAST = 30
WORDS = 4
TOP = 2000
#: A phrase is dropped if a longer one has so many percent of its occurrences.
WITHIN = 80
#: Score of a phrase that never occurs without either part.
SCALE = 1_000_000
NO_LANGUAGE = "und"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that end a piece, which no phrase crosses, and all that part words.
STOP = np.zeros(256, bool)
STOP[[*b".,;:!?\n\v\f\r"]] = True
PART = STOP.copy()
PART[[*b" \t"]] = True

#: Bits of a filter; 16 MB however large the corpus is.
FILTER_BITS = 27
#: Phrases of one trie: bounds what is broadcast at once.
TRIE_PHRASES = 1_000_000
#: Phrases whose counts travel together.
PART_PHRASES = 1024
#: Hashes that a task holds before it counts them.
HELD = 1 << 21


@dataclass
class Words:
    """All words of a chunk: their bytes, hashes (which differ by language) and how many follow."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    follow: np.ndarray  # words after this one in its piece

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``size`` words begin, and their hashes.

        A run's hash is that of all but its last word, times ``BASE``, plus that of the last word.
        """
        first = np.flatnonzero(self.follow >= size - 1)
        total = self.hashes[first]
        for step in range(1, size):
            total = total * BASE + self.hashes[first + step]
        return first, total

    def texts(self, places: np.ndarray) -> pa.Array:
        """Some words as text."""
        lengths = self.ends[places] - self.starts[places]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[places] - offsets[:-1], lengths) + np.arange(offsets[-1])
        return pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets.astype(np.int32)),
                                           pa.py_buffer(self.data[source]))


def _language_hashes(languages: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(languages, pa.string()))
    return span_hashes(data, offsets[:-1], offsets[1:])


def _words(texts: pa.Array, languages: list[str]) -> Words:
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets, PART) if len(data) else (np.zeros(0, np.int64),) * 2
    owner = np.searchsorted(offsets, starts, side="right") - 1
    hashes = span_hashes(data, starts, ends)
    names, place = np.unique(np.array(languages, object), return_inverse=True)
    hashes = mix(hashes * BASE + _language_hashes(names.tolist())[place][owner])
    # A piece ends at a stop or with its text.
    stops = np.sort(np.concatenate([np.flatnonzero(STOP[data]), offsets[1:]]))
    piece = np.searchsorted(stops, starts, side="right")
    last = np.searchsorted(piece, piece, side="right") - 1
    return Words(data, starts, ends, hashes, owner, last - np.arange(len(starts)))


def _language_chunks(batches):
    for rows, texts in chunks(batches):
        yield _words(texts, rows.column("lang").to_pylist()), rows.column("lang").to_pylist()


class _Counter:
    """Adds up counts by hash over several chunks, with what else belongs to a hash."""

    def __init__(self, *names: str):
        self.names, self.held, self.size = names, [], 0

    def add(self, hashes: np.ndarray, others=lambda first: []) -> bool:
        """Add occurrences; says whether there are enough to be passed on.

        ``others`` gives the other columns of those at the given places.
        """
        found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        self.held.append((found, counts, others(first)))
        self.size += len(found)
        return self.size > HELD

    def batch(self) -> pa.RecordBatch:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(part[0] for part in self.held)])
        counts = np.concatenate([np.zeros(0, np.int64), *(part[1] for part in self.held)])
        found, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        others = [pa.concat_arrays(part).take(pa.array(first)) for part in zip(*(part[2] for part in self.held))]
        self.held, self.size = [], 0
        number = np.bincount(place, weights=counts, minlength=len(found)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number), *others],
                                          ["hash", "number", *self.names])


def _count_words(batches):
    """Distinct words with their language and number of occurrences."""
    counter = _Counter("lang", "phrase")
    for words, languages in _language_chunks(batches):
        names = pa.array(languages, pa.string())
        if counter.add(words.hashes, lambda first: [names.take(pa.array(words.owner[first])), words.texts(first)]):
            yield counter.batch()
    if counter.held:
        yield counter.batch()


def _passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a filter of bits."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _safe_runs(words: Words, size: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words whose first and last ``size - 1`` words both pass the filter."""
    first, parts = words.runs(size - 1)
    passing = np.zeros(len(words.hashes) + 1, bool)
    passing[first] = _passes(known, parts)
    first, hashes = words.runs(size)
    safe = passing[first] & passing[first + 1]
    return first[safe], hashes[safe]


def _count_runs(batches, size: int, known: np.ndarray):
    counter = _Counter("head")
    for words, _ in _language_chunks(batches):
        first, hashes = _safe_runs(words, size, known)
        heads = np.zeros(len(words.hashes), np.uint64)
        heads.put(*words.runs(size - 1))
        if counter.add(hashes, lambda at: [pa.array(heads[first[at]].view(np.int64))]):
            yield counter.batch()
    if counter.held:
        yield counter.batch()


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A filter in which every ``hash`` has its bit; put together by Spark, 64 bits at a time."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    found = (hashes.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("at"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                           place.bitwiseAND(63).cast("int"))).alias("bits")).toArrow())
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def _last_words(batches):
    """Hash of each run's last word, from those of the run and of all before that word."""
    for rows in batches:
        run, head = (rows.column(name).to_numpy().view(np.uint64) for name in ("hash", "head"))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array((run - head * BASE).view(np.int64))],
                                         [*rows.schema.names, "last"])


def _places(longest: int) -> list[str]:
    return [f"word_{place}" for place in range(1, longest + 1)]


@dataclass
class Trie:
    """A double-array trie over the bytes of word numbers.

    From state ``s`` a byte leads to ``base[s] ^ byte``, if ``check`` there names ``s``.
    """
    vocabulary: np.ndarray  # sorted hashes; a word's number is its place
    width: int              # bytes of a word's number
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray      # phrase that ends in a state, or -1
    hashes: np.ndarray      # of each phrase

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 if no phrase has it."""
        place = np.searchsorted(self.vocabulary, hashes)
        place[place == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[place] == hashes, place, -1)

    def count(self, words: Words, longest: int) -> np.ndarray:
        """Occurrences of each phrase: all positions of the text advance together."""
        numbers = self.numbers(words.hashes)
        at = np.flatnonzero(numbers >= 0)
        state = np.zeros(len(at), np.int32)
        counts = np.zeros(len(self.hashes), np.int64)
        for step in range(longest):
            going = words.follow[at] >= step
            at, state = at[going], state[going]
            word = numbers[at + step]
            going = word >= 0
            at, state, word = at[going], state[going], word[going]
            for shift in range(8 * (self.width - 1), -1, -8):
                after = self.base[state] ^ ((word >> shift) & 255).astype(np.int32)
                going = self.check[after] == state
                at, state, word = at[going], after[going], word[going]
            ended = self.phrase[state]
            counts += np.bincount(ended[ended >= 0], minlength=len(counts))
        return counts


def build_trie(words: np.ndarray, hashes: np.ndarray) -> Trie:
    """Lay out phrases. ``words`` has a row for each, the hashes of its words and then zeros."""
    vocabulary = np.unique(words[words != 0])
    width = max(1, -(-int(len(vocabulary) - 1).bit_length() // 8))
    numbers = np.searchsorted(vocabulary, words)
    lengths = (words != 0).sum(axis=1)
    # Give every distinct beginning a node; edges are (node, byte) -> node.
    node = np.zeros(len(words), np.int64)
    parents, symbols, nodes = [], [], 1
    for step in range(int(lengths.max(initial=0))):
        on = np.flatnonzero(lengths > step)
        for shift in range(8 * (width - 1), -1, -8):
            edge = node[on] * 256 + ((numbers[on, step] >> shift) & 255)
            edges, place = np.unique(edge, return_inverse=True)
            parents.append(edges >> 8)
            symbols.append(edges & 255)
            node[on] = nodes + place
            nodes += len(edges)
    parent, symbol = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (parents, symbols))
    base, slots = _place(parent, symbol, nodes)
    # Node 0 is the root, in slot 0; node n + 1 is where edge n leads.
    slot = np.concatenate([[0], base[parent] ^ symbol])
    trie = Trie(vocabulary, width, *(np.full(slots, -1, np.int32) for _ in range(3)), hashes)
    trie.base[slot] = base
    trie.check[slot[1:]] = slot[parent]
    trie.phrase[slot[node]] = np.arange(len(words))
    return trie


def _place(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """Bases of all nodes such that no two edges lead to one slot, and the number of slots.

    The xor keeps a node's edges within 256 slots. Nodes with many edges get such a block each. The
    others, those with more edges first, try random bases all at once until none collides.
    """
    random = np.random.default_rng(1)
    sizes = np.bincount(parent, minlength=nodes)
    base = np.zeros(nodes, np.int64)
    large = np.flatnonzero(sizes > 32)
    base[large] = 256 * np.arange(1, len(large) + 1)
    rest = 256 * (len(large) + 1)
    room = 256 * (1 + int(sizes[sizes <= 32].sum()) * 6 // 256)
    taken, claim = np.zeros(rest + room, bool), np.zeros(rest + room, np.int64)
    for most, least in ((32, 17), (16, 9), (8, 5), (4, 3), (2, 2), (1, 1)):
        open_edges = np.flatnonzero((sizes[parent] <= most) & (sizes[parent] >= least))
        while len(open_edges):
            owners = parent[open_edges]
            tried = np.unique(owners)
            base[tried] = rest + random.integers(0, room, len(tried))
            slots = base[owners] ^ symbol[open_edges]
            claim[slots] = owners
            lost = np.zeros(nodes, bool)
            lost[owners[taken[slots] | (claim[slots] != owners)]] = True
            placed = ~lost[owners]
            taken[slots[placed]] = True
            open_edges = open_edges[~placed]
    return base, rest + room


def _count_phrases(batches, trie: Trie, longest: int):
    counts = 0
    for words, _ in _language_chunks(batches):
        counts = counts + trie.count(words, longest)
    # One row for many phrases: a row for each would make more rows than the text has words.
    for part, at in enumerate(range(0, len(trie.hashes), PART_PHRASES)):
        own = np.broadcast_to(counts, len(trie.hashes))[at:at + PART_PHRASES]
        if own.any():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())],
                                             ["part", "counts"])


def _sum_counts(hashes: np.ndarray):
    """A function of one part's counts from all tasks, which gives the total of each phrase."""
    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
        at = key[0] * PART_PHRASES
        return pd.DataFrame({"hash": hashes[at:at + PART_PHRASES].view(np.int64), "number": total})

    return add


def _counted(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """Exact number of occurrences of every candidate: ``hash``, ``number``."""
    tries = max(1, -(-candidates.count() // TRIE_PHRASES))
    dealt = candidates.withColumn("trie", F.pmod(F.xxhash64("hash"), F.lit(tries)))
    parts = []
    for number in range(tries):
        own = dealt.where(F.col("trie") == number).toArrow()
        words = np.stack([own.column(name).to_numpy() for name in _places(longest)], axis=1)
        trie = build_trie(words.view(np.uint64), own.column("hash").to_numpy().view(np.uint64))
        counts = map_arrow(texts, _count_phrases, "part int, counts binary", trie=trie, longest=longest)
        counts = counts.groupBy("part").applyInPandas(_sum_counts(trie.hashes), "hash long, number long")
        parts.append(cut_lineage(counts, texts.sparkSession, "phrase-counts"))
    return reduce(DataFrame.unionByName, parts)


def count_phrases(documents: DataFrame, least: int = LEAST, longest: int = WORDS
                  ) -> tuple[DataFrame, DataFrame]:
    """Words, and all phrases of up to ``longest`` words with ``least`` or more occurrences.

    Returns two tables. ``lang``, ``phrase`` and ``number`` have every frequent word and phrase;
    ``lang`` and ``n`` have the number of all words, frequent or not.
    """
    spark = documents.sparkSession
    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    words = cut_lineage(
        map_arrow(texts, _count_words, "hash long, number long, lang string, phrase string")
        .groupBy("lang", "phrase", "hash").agg(F.sum("number").alias("number")), spark, "words")
    sizes = words.groupBy("lang").agg(F.sum("number").alias("n"))
    words = words.where(F.col("number") >= least)
    places = _places(longest)
    shorter, candidates = words.select("hash", F.col("hash").alias(places[0])), []
    for size in range(2, longest + 1):
        runs = map_arrow(texts, _count_runs, "hash long, number long, head long", size=size,
                         known=_filter_of(shorter))
        runs = (runs.groupBy("hash").agg(F.sum("number").alias("number"), F.min("head").alias("head"))
                .where(F.col("number") >= least).select("hash", "head"))
        runs = map_arrow(runs, _last_words, "hash long, head long, last long").withColumnRenamed("last", places[size - 1])
        shorter = cut_lineage(runs.join(shorter.withColumnRenamed("hash", "head"), "head").drop("head"),
                              spark, "candidates")
        candidates.append(shorter.select("hash", *(
            F.col(name) if name in shorter.columns else F.lit(0).cast("long").alias(name) for name in places)))
    candidates = reduce(DataFrame.unionByName, candidates)
    frequent = _counted(texts, candidates, longest).where(F.col("number") >= least).join(candidates, "hash")
    for place in places:
        names = words.select(F.col("hash").alias(place), F.col("phrase").alias(f"{place}_text"),
                             F.col("lang").alias(f"{place}_lang"))
        frequent = frequent.join(names, place, "left")
    frequent = frequent.select(F.col("word_1_lang").alias("lang"), F.concat_ws(
        " ", *(f"{place}_text" for place in places)).alias("phrase"), "number")
    return words.select("lang", "phrase", "number").unionByName(frequent), sizes


def _joined(words: Column, first: int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def mine_phrases(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    A phrase is cut in two where its parts are most common; its score compares its occurrences
    ``a`` with those of the parts, ``l`` and ``r``: floor(2 * ``SCALE`` * a / (l + r)). Phrases that
    mostly occur within one longer phrase are left out.

    ``documents`` has ``text`` and ``lang``. Capitals A to Z count as small letters; marks and line
    ends part phrases. Null texts are empty, texts without language are ``und``. Returns ``lang``,
    ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, in order of
    score, ``a`` and phrase. An empty table gives no rows.
    """
    counts, sizes = count_phrases(documents, least)
    words = F.split("phrase", " ", -1)
    phrases = counts.where(F.size(words) > 1)
    cuts = phrases.select("lang", "phrase", F.col("number").alias("a"), words.alias("words"),
                          F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(F.col("words"), 1, F.col("cut")).alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    part = lambda name, number: counts.select("lang", F.col("phrase").alias(name), F.col("number").alias(number))
    exact = F.expr(f"(cast({2 * SCALE} as decimal(7,0)) * cast(a as decimal(19,0))) div "
                   "(cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", exact).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    # What each longer phrase holds: all shorter phrases within it.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(
            F.slice("words", start, size), " "))))
    inner = (phrases.withColumn("words", words).where(F.size("words") > 2)
             .select("lang", F.explode(spans).alias("phrase"), "number")
             .groupBy("lang", "phrase").agg(F.max("number").alias("longer")))
    within = F.expr(f"cast(longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * {WITHIN}")
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | ~within).drop("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
