"""Gene splits, seeded shuffles, class slices and cross-validation folds.

Randomness comes from a seeded 64-bit hash of each row's identity, never from row order,
so every result is reproducible and independent of partitioning. Ranks are assigned by
the bucketed distributed window in :mod:`.ranking`.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small
from .ranking import hash_rank


def count_for_fraction(fraction: float, total: int) -> int:
    """``ceil(fraction * total)`` in exact decimal arithmetic (0.3 * 10 is 3, not 4)."""
    return math.ceil(Fraction(str(fraction)) * total)


def split_groups(groups: DataFrame, test_fraction: float, seed: int, purpose: str = "split",
                 key: str = "gene_id") -> DataFrame:
    """Assign each distinct non-null ``key`` to 'test' (exactly ceil(fraction * G)) or 'train'."""
    distinct = groups.select(key).where(F.col(key).isNotNull()).distinct()
    g = distinct.count()
    n_test = count_for_fraction(test_fraction, g)
    ranked = hash_rank(distinct, [key], seed, purpose)
    return ranked.select(key, F.when(F.col("rank") <= n_test, "test").otherwise("train")
                         .alias("split"))


def attach_split(rows: DataFrame, split_table: DataFrame, key: str = "gene_id") -> DataFrame:
    """Join each row to its group's split. The split table has one row per gene, so it is
    broadcast when its size is proven small; a hot gene then costs no shuffle at all."""
    return rows.join(broadcast_if_small(split_table), key, "inner")


def overlap_audit(marked: DataFrame, key: str = "gene_id") -> DataFrame:
    """Genes and rows per side, and genes that appear on both sides (must be 0)."""
    per_gene = marked.groupBy(key).agg(
        F.count_if(F.col("split") == "train").alias("_train_rows"),
        F.count_if(F.col("split") == "test").alias("_test_rows"))
    return per_gene.agg(
        F.count_if(F.col("_train_rows") > 0).alias("n_train_genes"),
        F.count_if(F.col("_test_rows") > 0).alias("n_test_genes"),
        F.count_if((F.col("_train_rows") > 0) & (F.col("_test_rows") > 0)).alias("n_overlap"),
        F.coalesce(F.sum("_train_rows"), F.lit(0)).cast("bigint").alias("n_train_sites"),
        F.coalesce(F.sum("_test_rows"), F.lit(0)).cast("bigint").alias("n_test_sites"))


def shuffle_rank(rows: DataFrame, id_cols: list[str], seed: int, purpose: str = "shuffle",
                 partition_cols: list[str] | None = None) -> DataFrame:
    """A seeded permutation ``rank`` = 1..n of the rows (per partition when given)."""
    return hash_rank(rows, id_cols, seed, purpose, partition_cols=partition_cols)


def take_first(ranked: DataFrame, n: int) -> DataFrame:
    return ranked.where(F.col("rank") <= n)


def take_last(ranked: DataFrame, n: int) -> DataFrame:
    m = ranked.count()
    return ranked.where(F.col("rank") > m - n)


def undersample(rows: DataFrame, id_cols: list[str], n: int | None = None,
                side: str = "first", seed: int = 42, ratio: float | None = None) -> DataFrame:
    """All positives plus ``n`` negatives from the first or last of a seeded shuffle.

    ``ratio`` (negatives per positive) replaces ``n`` when given, since a fixed count does
    not grow with the data.
    """
    if side not in ("first", "last"):
        raise ValueError("side must be 'first' or 'last'")
    positives = rows.where(F.col("label") == 1)
    negatives = rows.where(F.col("label") == 0)
    if ratio is not None:
        n = int(math.floor(ratio * positives.count()))
    if n is None:
        raise ValueError("give n or ratio")
    ranked = shuffle_rank(negatives, id_cols, seed, "negatives")
    chosen = take_first(ranked, n) if side == "first" else take_last(ranked, n)
    return positives.unionByName(chosen.drop("rank"))


def stratified_folds(rows: DataFrame, id_cols: list[str], k: int = 5, seed: int = 42
                     ) -> DataFrame:
    """Fold 0..k-1 per row; within each label fold sizes differ by at most one."""
    ranked = shuffle_rank(rows, id_cols, seed, "folds", partition_cols=["label"])
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank")
