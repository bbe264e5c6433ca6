"""Join helpers: size-checked broadcasts and key-preserving semi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are left to AQE,
# which re-plans from runtime sizes and splits skewed partitions.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side has at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``), so it stays cheap on big input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def restrict_to_groups(df: DataFrame, groups: DataFrame, key: str = "gene_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the non-null keys of ``groups``, each once."""
    keys = groups.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(broadcast_if_small(keys), key, "left_semi").select(*df.columns)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str,
                hot_rows: int = 1_000_000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key with its number of rows ``size``.

    Keys with more than ``hot_rows`` rows are at most one for that many rows. They are broadcast, so
    the rows of a hot key stay spread over the tasks that read them.
    """
    hot = groups.where(F.col(size) > hot_rows)
    if hot.isEmpty():
        return rows.join(groups, keys)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(
        groups.where(F.col(size) <= hot_rows), keys)
    return others.unionByName(rows.join(F.broadcast(hot), keys))
