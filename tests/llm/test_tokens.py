"""Token files, packing and rank-queue encoding against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sitescore.llm import packing, rank_queue_bpe, segments, token_files
from sitescore.session import scratch_path


def library_ids(path: str, texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found = tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [np.array([*x.ids, 0], "<u4") for x in found]


def test_pieces_give_the_ids_of_the_whole_text(odd_rows, tokenizer_dir):
    # Made up: blanks, signs, letters that change in lower case and unseen characters in any order.
    draw = random.Random(1)
    signs = "ab \u0130' .,\n\t\u00e9\u0301\u65e51<|s\u200b  "
    texts = [text or "" for _, text in odd_rows] + [
        "".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(5000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, name)
        memory = segments.library_memory(path, "<u4")
        for _ in range(2):  # the second time from memory
            assert [x + bytes(4) for x in memory(texts)] == [x.tobytes() for x in library_ids(path, texts)]


def test_token_files_read_back_in_order(spark, odd_documents, odd_rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    folder = scratch_path(spark, "test-tokens")
    token_files.write_token_files(odd_documents, path, folder)
    rows = sorted(token_files.read_token_files(spark, folder, "<u2").collect(), key=lambda row: row["start"])
    want = Counter((name, x.tobytes()) for (name, _), x in
                   zip(odd_rows, library_ids(path, [text for _, text in odd_rows])))
    assert Counter((row["doc_id"], bytes(row["ids"])) for row in rows) == want
    names = [row["doc_id"] for row in rows]
    assert names == sorted(names, key=lambda name: (name is not None, name))
    assert [row["start"] for row in rows] == np.cumsum([0, *(row["n_tokens"] for row in rows)])[:-1].tolist()
    assert all(row["ids_crc32"] == zlib.crc32(row["ids"]) and 4 * row["n_tokens"] == len(row["ids"])
               for row in rows)


def test_token_files_without_documents(spark, no_documents, tokenizer_dir):
    folder = scratch_path(spark, "test-tokens")
    token_files.write_token_files(no_documents, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), folder)
    assert token_files.read_token_files(spark, folder, "<u2").count() == 0


def check_packing(rows: list, capacity: int) -> int:
    """Sequences are full from 0 on without gaps; returns their number."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_keeps_every_token_once(odd_documents, odd_rows, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(odd_documents, path).collect()
    total = sum(len(x) for x in library_ids(path, [text for _, text in odd_rows]))
    assert sum(row["length"] for row in rows) == total
    assert check_packing(rows, 2048) <= -(-total // 2048) + 1
    assert all(row["ids_crc32"] == zlib.crc32(row["ids"]) for row in rows)
    long = sorted((row for row in rows if row["doc_id"] == 100), key=lambda row: row["piece"])
    assert [row["start"] for row in long] == [2048 * k for k in range(len(long))]
    assert b"".join(bytes(row["ids"]) for row in long) == library_ids(path, [dict(odd_rows)[100]])[0].tobytes()
    assert packing.pack_documents(no_documents, path).count() == 0


def test_best_fit_places_every_piece_once_and_wastes_little():
    draw = random.Random(4)
    for _ in range(20):
        capacity = draw.choice([10, 100, 2048])
        lengths = Counter(min(capacity, int(draw.expovariate(3 / capacity)) + 1) for _ in range(3000))
        rows, seen = [], Counter()
        for length, first, number, sequence, offset in packing.best_fit(lengths, capacity):
            for step in range(number):
                seen[length, first + step] += 1
                rows.append({"length": length, "sequence_id": sequence + step, "offset": offset})
        assert seen == Counter({(length, k): 1 for length, count in lengths.items() for k in range(count)})
        needed = max(-(-sum(k * v for k, v in lengths.items()) // capacity),
                     sum(v for k, v in lengths.items() if 2 * k > capacity))
        assert check_packing(rows, capacity) <= needed * 1.02 + 1


def test_rank_queue_matches_the_library_and_decodes(odd_documents, odd_rows, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=rank_queue_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    draw = random.Random(5)
    encoder = rank_queue_bpe.RankQueueBpe(path)
    for letters, count in (("ab", 4000), ("abcdeft", 2000), ("a", 9000), ("the", 3000), ("\0é漢", 500)):
        text = "".join(draw.choice(letters) for _ in range(count))
        ids = np.frombuffer(encoder.encode_pieces([text])[0], "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
    want = Counter()
    for name, text in odd_rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want[name, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
             hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, rank_queue_bpe.encode_documents(odd_documents, path, digests=True).collect())) == want
    assert rank_queue_bpe.encode_documents(no_documents, path).count() == 0
