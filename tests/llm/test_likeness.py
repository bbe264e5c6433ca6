"""Fingerprints and near-duplicate classes against plain set arithmetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from conftest import words
from sitescore.llm import fingerprints, near_duplicates
from sitescore.llm.text import documents


def test_sketches_estimate_containment_and_merge():
    whole = words(20_000, 1)
    half, other = whole[:len(whole) // 2], words(5_000, 2)
    codes = [fingerprints.fingerprint(text) for text in (whole, half, other)]
    assert fingerprints.likeness(codes[0], codes[1]) > 0.97

    def shingles(text: str) -> set:
        return {text[at:at + 8] for at in range(len(text) - 7)}

    true = len(shingles(other) & shingles(whole)) / min(len(shingles(other)), len(shingles(whole)))
    assert abs(fingerprints.likeness(codes[0], codes[2]) - true) < 0.05
    merged = fingerprints.merge(codes[0], codes[2])
    assert fingerprints.likeness(merged, codes[2]) == 1 == fingerprints.likeness(merged, codes[1])


def test_every_document_is_compared_with_the_next(spark, odd_documents, odd_rows, no_documents, small):
    for frame, rows in ((odd_documents, odd_rows), (documents(spark, small), None)):
        rows = rows or [tuple(row) for row in frame.select("doc_id", "text").collect()]
        found = fingerprints.compare_with_next(frame).collect()
        assert Counter(row["doc_id"] for row in found) == Counter(name for name, _ in rows)
        number = Counter(name for name, _ in rows)
        order = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0)))
        by_id = {row["doc_id"]: row for row in found}
        for (name, text), (following, after) in zip(order, order[1:] + order[:1]):
            if number[name] > 1 or number[following] > 1:
                continue  # rows that share an id have an order of their own
            text, after = text or "", after or ""
            cut = len(text) // 3
            edited = text[:len(text) - cut] + after[:cut]
            row = by_id[name]
            assert row["n_chars"] == len(text)
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert row["fingerprint"] == fingerprints.fingerprint(text)
            assert row["edited_fingerprint"] == fingerprints.fingerprint(edited)
            assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
    assert fingerprints.compare_with_next(no_documents).count() == 0


def test_edited_texts_are_nearer_than_the_next(spark, medium):
    rows = fingerprints.compare_with_next(documents(spark, medium)).where("n_chars > 200").collect()
    assert sum(row["near_edited"] > row["near_next"] for row in rows) > 0.97 * len(rows)


def test_registers_agree_as_often_as_the_weighted_sets_are_alike():
    shared, left, right = ([words(1, seed) + str(seed) for seed in range(a, b)]
                           for a, b in ((0, 600), (600, 700), (700, 800)))
    texts = pa.array([" ".join(shared + left), " ".join(shared + right)])
    none = np.zeros(1 << near_duplicates.CELL_BITS, bool)
    hashes, owner, _ = near_duplicates.weighted_shingles(texts, none)
    sets = [set(hashes[owner == text].tolist()) for text in (0, 1)]
    common = none.copy()
    common[[number >> 64 - near_duplicates.CELL_BITS for number in sets[0] & sets[1]]] = True
    for cells, weight in ((none, 1), (common, near_duplicates.COMMON_WEIGHT)):
        first, second = near_duplicates.signatures(
            *near_duplicates.weighted_shingles(texts, cells), 2, 4000)
        both = weight * len(sets[0] & sets[1])
        assert abs(np.mean(first == second) - both / (both + len(sets[0] ^ sets[1]))) < 0.04


def test_runs_that_many_texts_share_are_common(spark):
    passage = words(40, 3)
    frame = spark.createDataFrame([(f"{words(30, seed)} {passage}",) for seed in range(200)], "text string")
    common = near_duplicates.common_cells(frame.repartition(3))
    none = np.zeros_like(common)
    hashes, _, _ = near_duplicates.weighted_shingles(pa.array([passage]), none)
    assert common[(hashes >> np.uint64(64 - near_duplicates.CELL_BITS)).astype(int)].all()
    assert common.sum() <= len(hashes)


def test_repeats_in_one_text_do_not_part_equal_sets():
    own = [words(1, seed) + str(seed) for seed in range(400)]
    texts = pa.array([" ".join(own), " ".join(own + own[100:200] * 100)])
    none = np.zeros(1 << near_duplicates.CELL_BITS, bool)
    first, second = near_duplicates.signatures(*near_duplicates.weighted_shingles(texts, none), 2, 4000)
    assert np.mean(first == second) > 0.95


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    """Smallest linked id by comparing all pairs that share a run of words."""
    sets, holders = {}, defaultdict(set)
    for name, text in texts.items():
        own = text.split()
        sets[name] = {tuple(own[at:at + 5]) for at in range(max(1, len(own) - 4))} if own else {text}
        for run in sets[name]:
            holders[run].add(name)
    root = {name: name for name in texts}

    def find(name: int) -> int:
        while root[name] != name:
            name = root[name]
        return name

    for name, own in sets.items():
        for other in {other for run in own for other in holders[run] if other > name}:
            both = len(own & sets[other])
            if both >= 0.8 * (len(own) + len(sets[other]) - both):
                low, high = sorted((find(name), find(other)))
                root[high] = low
    return {name: find(name) for name in texts}


def edited(text: str, changes: int, seed: int) -> str:
    draw, own = random.Random(seed), text.split()
    for at in draw.sample(range(len(own)), changes):
        own[at] = f"new{seed}"
    return " ".join(own)


def test_classes_match_brute_force(spark, medium):
    texts = {row["doc_id"]: row["text"] for row in documents(spark, medium).collect()}
    base = words(400, 9)
    texts |= {10_000 + at: edited(base, at % 9, at) for at in range(120)}  # invented family of copies
    texts |= {20_000: "", 20_001: "", 20_002: " \n", 20_003: "one two", 20_004: "one two"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = near_duplicates.near_duplicate_classes(frame).collect()
    assert {row["doc_id"]: row["class_id"] for row in rows} == brute_force_classes(texts)
    kept = near_duplicates.drop_near_duplicates(frame)
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(brute_force_classes(texts).values()))


def test_near_texts_that_share_no_band_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BAND_ROWS", 60)  # only equal sets agree in so many registers
    texts = {}
    for pair in range(40):  # invented texts, each with an edited copy
        base = words(200, 100 + pair)
        texts |= {2 * pair: base, 2 * pair + 1: edited(base, 1 + pair % 6, pair)}
    want = brute_force_classes(texts)
    assert 40 < len(set(want.values())) < 80
    rows = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in rows} == want


def test_long_texts_with_a_common_passage_are_not_compared(spark):
    passage = [f"shared{at}" for at in range(100)]
    texts = [" ".join(passage + [f"own{text}-{at}" for at in range(3000)]) for text in range(6)]  # invented
    texts.append(edited(texts[0], 40, 1))
    frame = spark.createDataFrame(list(enumerate(texts)), "text_id long, text string")
    signed = near_duplicates.map_arrow(
        frame, near_duplicates._sign_batches, "text_id long, keys array<long>, sketch array<long>, shingles array<int>",
        bands=2, rows_each=2, common=np.zeros(1 << near_duplicates.CELL_BITS, bool)).cache()
    alone = spark.createDataFrame([], "text_id long, class_id long")
    pairs = near_duplicates._pairs_apart(signed, alone, spark, 0.8).collect()
    assert [tuple(row) for row in pairs] == [(0, 6)]


def test_classes_of_odd_rows(odd_documents, odd_rows, no_documents):
    rows = near_duplicates.near_duplicate_classes(odd_documents).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(name for name, _ in odd_rows)
    assert {row["class_id"] for row in rows if row["doc_id"] in (17, 18)} == {17}
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.schema == odd_documents.schema
    assert kept.where("doc_id = 101").count() == 1
    assert near_duplicates.near_duplicate_classes(no_documents).count() == 0
