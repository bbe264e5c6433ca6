"""Contiguous shards of nearly equal size.

Rows are put in order; sums of sizes per partition, and running sums within each, give the bytes
before every row. The total is cut at equal targets, and a row goes to the shard in which its
middle byte lies. So shards differ by no more than one row's size, and each is a range of the order.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.order import before_parts, sort_rows

SHARDS = 40
#: Bytes that a stored row needs besides its text.
ROW_BYTES = 16


def text_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` in bytes and ``text_crc32`` of every document; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return documents.select(F.col("doc_id").cast("long"),
                            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))


def balance(rows: DataFrame, *order: str, shards: int = SHARDS) -> DataFrame:
    """Deal rows to ``shards`` ranges of the given order with nearly equal sums of ``size``.

    Keeps all columns and adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0
    without gaps); columns of these names are replaced. ``size`` must be a positive whole number.
    Nulls come first in the order, repeated rows next to each other; each is dealt on its own, so a
    shard may end between them. With fewer rows than shards, or one larger than a shard's share,
    some shards are empty. An empty table gives no rows.
    """
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    ordered = sort_rows(rows.select(F.struct(*kept).alias("kept"), F.col("size").alias("bytes"), *(
        F.col(name).alias(f"key_{place}") for place, name in enumerate(order))),
        *(f"key_{place}" for place in range(len(order))))
    before = before_parts(ordered, earlier_rows=F.count("*"), earlier_bytes=F.sum("bytes"))
    within = Window.partitionBy("part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    dealt = (ordered.withColumn("running", F.sum("bytes").over(within))
             .join(F.broadcast(before), "part")
             # Twice the position of the row's middle byte, which is a whole number.
             .withColumn("middle", 2 * (F.col("earlier_bytes") + F.col("running")) - F.col("bytes"))
             .select("kept", (F.col("earlier_rows") + F.col("turn")).alias("position"), F.expr(
                 f"int(least((middle * {shards}) div (2 * all_earlier_bytes), {shards - 1}))").alias("shard")))
    first = dealt.groupBy("shard").agg(F.min("position").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(
        "kept.*", "shard", (F.col("position") - F.col("first")).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard of ``balance`` as a folder ``shard=N`` of Parquet files."""
    dealt.write.partitionBy("shard").parquet(path)
