"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

The symbols of a pre-token form a linked list. Every adjacent pair that can merge waits in
the bucket of its merge rank; two levels of bitmaps mark the buckets in use, so that the
lowest rank is found by two find-first-set steps. Entries whose pair has changed meanwhile
are skipped when they surface. The cost of a merge doesn't depend on the pre-token's length.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sitescore.llm.segments import PieceMemory
from sitescore.llm.text import chunks, map_arrow

#: Splits a text into pre-tokens: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_BITS = 8
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded binary"


class RankQueueBpe:
    """Encoder and decoder for one file of base64 tokens and their ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = [self.ranks[bytes([value])] for value in range(256)]
        # Two neighbours merge if together they are a token; its rank is the merge's rank.
        find = self.ranks.get
        self.merges = {
            (left, right): rank
            for token, rank in self.ranks.items() for at in range(1, len(token))
            if (left := find(token[:at])) is not None and (right := find(token[at:])) is not None}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always merge the pair of lowest rank, the leftmost of equals."""
        ids = [self.bytes[value] for value in piece]
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merge_rank = self.merges.get
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        top = 0

        def wait(at: int) -> int:
            """Queue the pair that begins at ``at``; returns its bit of the upper bitmap."""
            rank = merge_rank((ids[at], ids[after[at]]))
            if rank is None:
                return 0
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
            leaf = rank >> LEAF_BITS
            leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & (1 << LEAF_BITS) - 1)
            return 1 << leaf

        for at in range(size - 1):
            top |= wait(at)
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << LEAF_BITS | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            right = after[at]
            if ids[at] < 0 or right == size or merge_rank((ids[at], ids[right])) != rank:
                continue
            ids[at], ids[right] = rank, -1
            after[at] = right = after[right]
            if right < size:
                before[right] = at
                top |= wait(at)
            if before[at] >= 0:
                top |= wait(before[at])
        return [value for value in ids if value >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece of text as little-endian unsigned 32-bit integers."""
        result, seen = [], {}
        for piece in pieces:
            found = []
            for part in self.split(piece):
                ids = seen.get(part)
                if ids is None:
                    raw = part.encode()
                    whole = self.ranks.get(raw)
                    ids = seen[part] = [whole] if whole is not None else self.merge(raw)
                found += ids
            result.append(np.array(found, "<u4").tobytes())
        return result

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _worker_encoder(path: str, pattern: str) -> tuple[RankQueueBpe, PieceMemory]:
    encoder = RankQueueBpe(path, pattern)
    return encoder, PieceMemory(encoder.encode_pieces)


def _encode_batches(batches, path: str, pattern: str, digests: bool):
    encoder, memory = _worker_encoder(path, pattern)
    for rows, texts in chunks(batches):
        ids = memory(texts.to_pylist())
        decoded = [encoder.decode(np.frombuffer(x, "<u4")) for x in ids]
        counts = pa.array([len(x) // 4 for x in ids], pa.int64())
        if digests:
            ids, decoded = ([hashlib.sha256(x).hexdigest() for x in column]
                            for column in (ids, decoded))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), counts, pa.array(ids), pa.array(decoded)],
            ["doc_id", "n_tokens", "ids", "decoded"])


def encode_documents(documents: DataFrame, path: str, pattern: str = SPLIT_PATTERN,
                     digests: bool = False) -> DataFrame:
    """Encode every whole text, then decode its ids.

    ``path`` is a rank file that every worker can open. Returns one row per input row:
    ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` (the
    bytes the ids stand for), or with ``digests`` the SHA-256 of both in lowercase hex. A
    null or empty text has no ids. Repeated rows and null ids stay; other columns are left out.
    """
    schema = SCHEMA.replace("binary", "string") if digests else SCHEMA
    return map_arrow(documents.select("doc_id", "text"), _encode_batches, schema,
                     path=path, pattern=pattern, digests=digests)
