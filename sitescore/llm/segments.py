"""Reuse of token ids between equal pieces of text.

Byte-pair tokenizers never merge across the blank that precedes a word, so a text's ids are
the joined ids of its pieces, each cut just before such a blank. Most pieces recur, so a
worker encodes each once and keeps the ids.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Pieces kept by a worker. The first ones are mostly the frequent ones; later ones are encoded
#: each time once so many are kept, which costs time, not results.
KEPT_PIECES = 500_000
#: Longer pieces are encoded each time, so that the memory stays bounded in bytes.
KEPT_LENGTH = 64

_BLANK_RUN = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")


def cut(text: str) -> list[str]:
    """Cut before each blank that a visible character follows; every piece but the first had one."""
    return _CUT.split(text) if _BLANK_RUN.search(text) else text.split(" ")


class _Ids(dict):
    """Id bytes by piece. A new piece gets an empty array, to be filled once it is encoded."""

    def __missing__(self, piece: str) -> bytearray:
        self[piece] = hole = bytearray()
        self.unseen[piece] = hole
        return hole


class PieceMemory:
    """Encodes texts piece by piece; ``encode`` turns a list of pieces into a list of id bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.inner = _Ids({"": b""})

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian bytes of the encoder's width."""
        inner, unseen = self.inner, {}
        inner.unseen = unseen
        heads, parts = [], []
        for text in texts:
            pieces = cut(text)
            heads.append(pieces[0])
            pieces[0] = ""  # no blank came before it, so it is encoded apart
            parts.append(list(map(inner.__getitem__, pieces)))
        self._fill(unseen)
        first = list(set(heads))
        head_ids = dict(zip(first, self.encode(first)))
        result = [head_ids[head] + b"".join(part) for head, part in zip(heads, parts)]
        full = len(inner) > KEPT_PIECES
        for piece, ids in unseen.items():
            if full or len(piece) > KEPT_LENGTH:
                del inner[piece]
            else:
                inner[piece] = bytes(ids)
        return result

    def _fill(self, unseen: dict[str, bytearray]) -> None:
        # No merge joins letters and the signs after them, so a word is encoded once for all signs.
        # Some capitals become a letter and an accent in lower case, which joins the signs.
        stems = {piece: stem for piece in unseen
                 if (stem := piece.rstrip(punctuation)) != piece and stem.lower().isalpha()}
        words = {stem: self.inner[stem] for stem in set(stems.values())}
        # Words of letters alone come together, as the encoder is faster on them.
        plain = sorted((piece for piece in unseen if piece not in stems), key=str.isalpha)
        for piece, ids in zip(plain, self.encode([" " + piece for piece in plain])):
            unseen[piece] += ids
        ends = list({piece[len(stem):] for piece, stem in stems.items()})
        signs = dict(zip(ends, self.encode(ends)))
        for piece, stem in stems.items():
            unseen[piece] += words[stem] + signs[piece[len(stem):]]


def _piece_marks(tokenizer: Tokenizer) -> tuple[np.ndarray, int]:
    """Which ids mark a word of letters after a blank: exactly one of its ids does.

    Vocabularies write the blank into a word's first token, or a word's end into its last.
    Returns the marked ids, and how many ids after a mark the next word begins (0 or 1).
    """
    vocabulary = tokenizer.get_vocab()
    ending = any(token.endswith("</w>") for token in vocabulary)
    marks = np.zeros(max(vocabulary.values()) + 1, bool)
    marks[[i for token, i in vocabulary.items()
           if (token.endswith("</w>") if ending else token.startswith("\u0120"))]] = True
    return marks, int(ending)


def _library_encoder(path: str, width: type) -> Callable[[list[str]], list[bytes]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    marks, after = _piece_marks(tokenizer)

    def split(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        data, size = ids.tobytes(), ids.itemsize
        edges = [*(starts * size).tolist(), len(data)]
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def encode_group(group: list[str]) -> list[bytes]:
        # One call for many pieces: a separate result object for each costs more than its encoding.
        text = "".join(group)
        if text.replace(" ", "").isalpha():
            [found] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(found.ids, width)
            at = np.flatnonzero(marks[ids])
            if len(at) == len(group):
                return split(ids, np.concatenate([[0], at[:-1] + 1]) if after else at)
        # Every piece starts at a known character of the joined text.
        found = tokenizer.encode(text, add_special_tokens=False)
        begins = np.array([a for a, _ in found.offsets], np.int64)
        lengths = np.array([len(piece) for piece in group])
        return split(np.array(found.ids, width),
                     np.searchsorted(begins, np.cumsum(lengths) - lengths, side="left"))

    def encode(pieces: list[str]) -> list[bytes]:
        result: list[bytes] = []
        for start in range(0, len(pieces), 64):
            group = pieces[start:start + 64]
            if all(piece.startswith(" ") for piece in group):
                result += encode_group(group)
            else:
                found = tokenizer.encode_batch_fast(group, add_special_tokens=False)
                result += [np.array(x.ids, width).tobytes() for x in found]
        return result

    return encode


@functools.lru_cache(maxsize=2)
def library_memory(path: str, width: str) -> PieceMemory:
    """A worker's memory of pieces for a tokenizer file of the ``tokenizers`` library."""
    return PieceMemory(_library_encoder(path, np.dtype(width).type))
