"""Phrases against a plain count of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sitescore.llm import phrases

CAPITALS = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, sizes, found = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {phrase: number for phrase, number in count.items() if len(phrase) > 1 and number >= least}
        longer = Counter()
        for phrase, number in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], number)
        ranked = []
        for phrase, number in frequent.items():
            if 100 * longer[phrase] < 80 * number:
                score, cut = min((2_000_000 * number // (count[phrase[:cut]] + count[phrase[cut:]]), cut)
                                 for cut in range(1, len(phrase)))
                ranked.append((-score, -number, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, number, name, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, name.decode(), -number, left, right, sizes[lang], -score))
    return found


def invented_rows(seed: int) -> list[tuple]:
    """Made up: few words, so that phrases recur, also at the edges of texts and pieces."""
    draw = random.Random(seed)
    words = ["Der", "der", "de", "en", "É", "é", "日本", "a-b", "x", "y", " ", "<x>"]
    gaps = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", "\r\n", "\v", " ? "]
    return [("".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))),
             draw.choice([None, "", "de", "en", "und"])) for _ in range(400)] + [(None, "de"), ("", None), (" \n", "en")]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = invented_rows(1)
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, a long, phrase string")
    for size in (phrases.TRIE_PHRASES, 100):  # the second time with several tries
        monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
        found = phrases.mine_phrases(frame.repartition(3), least=5, top=40)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert set(map(tuple, found.collect())) == plain_phrases(rows, 5, 40)


def test_no_text_has_no_phrases(spark, no_documents):
    assert phrases.mine_phrases(no_documents.withColumn("lang", F.lit("en"))).count() == 0
    empty = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert phrases.mine_phrases(empty).count() == 0


def test_trie_counts_overlapping_phrases():
    draw = random.Random(2)
    words = [f"w{number}" for number in range(400)]
    texts = [" ".join(draw.choices(words, k=5000)) + " w1 w1 w1 w1"]
    known = {tuple(draw.choices(words, k=draw.randint(2, 4))) for _ in range(20_000)}
    names = sorted(" ".join(phrase) for phrase in known | {("w1", "w1"), ("w1", "w1", "w1")})
    hashed = phrases._words(pa.array(names), ["en"] * len(names))
    numbers = np.zeros((len(names), 4), np.uint64)
    begin = np.searchsorted(hashed.owner, hashed.owner)
    numbers[hashed.owner, np.arange(len(begin)) - begin] = hashed.hashes
    trie = phrases.build_trie(numbers, np.arange(len(names), dtype=np.uint64))
    found = trie.count(phrases._words(pa.array(texts), ["en"]), 4)
    runs = Counter()
    for size in range(2, 5):
        split = texts[0].split()
        runs.update(" ".join(split[i:i + size]) for i in range(len(split) - size + 1))
    assert found.tolist() == [runs[name] for name in names]
    assert len(np.unique(trie.phrase[trie.phrase >= 0])) == len(names)
