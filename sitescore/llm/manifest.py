"""A manifest of a dataset as one hash tree, with a proof for every document.

The leaves of each language, in order of id, are hashed in runs of eight until one digest is left,
the language's; those of all languages are hashed the same way and give the dataset's root. Whoever
has a document, its siblings on the way to the root, and the root, can tell whether it is unchanged.

Trees are cut into blocks of leaves. First each block is reduced to one digest, and the tree above
the blocks is built from these in the same way. Then every block meets, in one group, the nodes
outside it that its proofs need: there it is reduced again, proofs are joined, and leaves folded up.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescore.llm.order import number_rows
from sitescore.session import cut_lineage, ship_package

RUN = 8
#: A block is all that lies below one node, so many levels up: 4,096 leaves.
HEIGHT = 4
NODE = "tree long, position long, size long, digest string"
#: A proof lists the levels from the leaf up, each as the digests to the left and to the right.
LEVEL, SIDE = ";", ":"
OUTER = "tree long, position long, subroot string, root string, proof string"
PROVEN = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: every value with its length in bytes before it, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text), F.lit(":"), text)) for text in texts)), 256)


def _hash(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def fold(digest: str, proof: str) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for level in filter(None, proof.split(LEVEL)):
        left, right = level.split(SIDE)
        digest = _hash(left + digest + right)
    return digest


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a block, from its leaves to its top; ``size`` is that of the whole tree."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > RUN ** height and len(levels) <= height):
        last = levels[-1]
        levels.append([_hash("".join(last[at:at + RUN])) for at in range(0, len(last), RUN)])
    return levels


def _proofs(levels: list[list[str]]) -> list[str]:
    """For each leaf of a block its siblings up to the block's top."""
    above = [""]
    for level in reversed(levels[:-1]):
        own = []
        for at in range(len(level)):
            start = at - at % RUN
            own.append("".join(level[start:at]) + SIDE + "".join(level[at + 1:start + RUN])
                       + LEVEL + above[at // RUN])
        above = own
    return above


class _Blocks:
    """Trees cut into blocks of ``RUN ** height`` leaves."""

    def __init__(self, height: int):
        self.height = height

    def _keys(self) -> list[Column]:
        return [F.col("tree"), F.floor(F.col("position") / RUN ** self.height).alias("block")]

    def climb(self, nodes: DataFrame) -> list[DataFrame]:
        """Tables of the nodes, of their blocks' tops, of those tops' blocks' tops, up to one node a tree."""
        height, tables = self.height, [nodes]

        def reduce(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
            nodes = nodes.sort_values("position")
            size = int(nodes["size"].iloc[0])
            return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // RUN ** height)],
                                 "digest": _levels(nodes["digest"].tolist(), size, height)[-1]})

        while tables[-1].where("size > 1").limit(1).count():
            tops = (tables[-1].select("tree", "position", "size", "digest")
                    .groupBy(*self._keys()).applyInPandas(reduce, NODE))
            tables.append(cut_lineage(tops, nodes.sparkSession, "tree"))
        return tables

    def meet(self, nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
        """Call ``function`` with the nodes of each block, their proofs within it, and its top's row."""
        height = self.height

        def join(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
            nodes, [top] = nodes.sort_values("position"), outer.to_dict("records")
            levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)
            return function(nodes, _proofs(levels), top)

        return (nodes.groupBy(*self._keys()).cogroup(outer.groupBy("tree", "position"))
                .applyInPandas(join, schema))

    def descend(self, tables: list[DataFrame], outer: DataFrame) -> DataFrame:
        """Carry proofs from the tops of trees down to the lowest of ``tables``."""
        for nodes in reversed(tables):
            outer = self.meet(nodes, outer, _extend, OUTER)
        return outer


def _extend(nodes: pd.DataFrame, proofs: list[str], top: dict) -> pd.DataFrame:
    return pd.DataFrame({"tree": nodes["tree"], "position": nodes["position"], "subroot": top["subroot"],
                         "root": top["root"], "proof": [own + top["proof"] for own in proofs]})


def _check(leaves: pd.DataFrame, proofs: list[str], top: dict) -> pd.DataFrame:
    # Most leaves of a block fold to the same top, from which the way up is always the same.
    roots: dict[str, str] = {}
    digests, folded = [], []
    for claimed, own in zip(leaves["claimed"], proofs):
        reached = fold(claimed, own)
        if reached not in roots:
            roots[reached] = fold(reached, top["proof"])
        folded.append(roots[reached])
        digests.append(_hash((own + top["proof"]).replace(LEVEL, "").replace(SIDE, "")))
    return pd.DataFrame({"doc_id": leaves["doc_id"].astype("Int64"), "leaf": leaves["digest"],
                         "subroot": top["subroot"], "root": top["root"], "proof_sha256": digests,
                         "folded_root": folded})


def prove(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build the tree over ``rows`` and check every row against it.

    ``rows`` has ``doc_id``, ``lang``, ``leaf`` (a digest as hexadecimal text) and ``claimed``: the
    digest of the row as it is now, which is compared with the tree. Returns one row per input row:
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof_sha256`` (of all siblings on
    the way to the root, left to right) and ``folded_root``, the root that follows from ``claimed``.

    ``height`` sets the size of blocks, not the result. Rows without a language form a tree of their own, the first. Rows without an id come first in
    their tree; those with equal ids are ordered by digest. An empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    blocks = _Blocks(height)
    numbered = number_rows(rows.select("lang", "doc_id", "leaf", "claimed"), "lang", "doc_id", "leaf")
    trees = numbered.groupBy("lang").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    trees = trees.withColumnRenamed("lang", "tree_lang")
    leaves = numbered.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("position"), "size",
        F.col("leaf").alias("digest"), "claimed", "doc_id")
    tables = blocks.climb(leaves)
    # A tree's number is that of its first row, so it keeps the order of languages.
    subroots = tables[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    ranked = number_rows(subroots, "of")
    size = ranked.count()
    above = blocks.climb(ranked.select(F.lit(0).cast("long").alias("tree"), "position",
                                 F.lit(size).cast("long").alias("size"), F.col("subroot").alias("digest")))
    top = above[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                           F.lit("").alias("proof"))
    proofs = blocks.descend(above[:-1], top).select("position", "root", "proof")
    outer = ranked.join(proofs, "position").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "subroot", "root", "proof")
    return blocks.meet(leaves, blocks.descend(tables[1:-1], outer), _check, PROVEN)
