"""A global order of rows without a window over the whole table.

Rows are dealt by range and sorted within partitions; a table with one row per partition says how
much lies before each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.session import cut_lineage

#: Bits that Spark leaves for a row's number within its partition.
TURN_BITS = 33


def sort_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Write ``rows`` in ascending order (nulls first), with ``part`` and ``turn``, the row's place there.

    Equal rows are dealt to several partitions, so that they can't fill one.
    """
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    keys = [*order, "row"]
    number = F.monotonically_increasing_id()
    placed = (numbered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
              .withColumn("number", number)
              .select(*rows.columns, F.shiftright("number", TURN_BITS).cast("int").alias("part"),
                      F.col("number").bitwiseAND((1 << TURN_BITS) - 1).alias("turn")))
    return cut_lineage(placed, rows.sparkSession, "ordered")


def before_parts(ordered: DataFrame, **sums) -> DataFrame:
    """For each ``part`` the sums over all earlier ones, and as ``all_`` columns those of all parts.

    There is one row per partition, so the table is small.
    """
    totals = ordered.groupBy("part").agg(*(column.alias(name) for name, column in sums.items()))
    order = Window.orderBy("part")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        "part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums),
        *(F.sum(name).over(every).alias(f"all_{name}") for name in sums))


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``position``, from 0 in the given order."""
    ordered = sort_rows(rows, *order)
    before = before_parts(ordered, earlier=F.count("*"))
    return ordered.join(F.broadcast(before), "part").select(
        *rows.columns, (F.col("earlier") + F.col("turn")).alias("position"))
