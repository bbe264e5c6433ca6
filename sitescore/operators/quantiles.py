"""Exact quantiles of many columns at once, by selection instead of a full sort.

An approximate summary of bounded size brackets each wanted rank. One pass then counts the values
outside the brackets, and the distinct values inside them, which are about a thousandth of all. Only
those are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rank error of the summary is one part in this; brackets reach twice as far.
ACCURACY = 10_000


def exact_quantiles(rows: DataFrame, values: Column, size: int, shares: list[float]) -> DataFrame:
    """Quantiles of each element of an array column, interpolated linearly at ``share * (n - 1)``.

    ``size`` is the length of the array. Nulls are left out; an element without any value gets
    nulls. Returns ``position`` (from 0) and ``quantiles``, an array in the order of ``shares``.
    """
    reach = 2 / ACCURACY
    ends = [F.lit(min(max(share + side, 0.0), 1.0)) for share in shares for side in (-reach, reach)]
    wide = rows.select(values.alias("values"))
    brackets = wide.agg(F.array(*(F.percentile_approx(
        F.col("values")[place], F.array(*ends), ACCURACY) for place in range(size))).alias("all"))
    brackets = brackets.select(F.posexplode("all").alias("position", "ends"))
    # One row for each element of the array, so this table is small.
    placed = (wide.select(F.posexplode("values").alias("position", "value")).where("value is not null")
              .join(F.broadcast(brackets), "position"))
    low, high = (lambda i: F.col("ends")[2 * i]), (lambda i: F.col("ends")[2 * i + 1])
    inside, zone = F.lit(False), F.lit(0)
    for i in range(len(shares)):
        inside = inside | F.col("value").between(low(i), high(i))
        zone = zone + (F.col("value") > high(i)).cast("int")
    counted = (placed.groupBy("position", zone.alias("zone"), F.when(inside, F.col("value")).alias("own"))
               .agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")))
    order = Window.partitionBy("position").orderBy("least")
    every = Window.partitionBy("position")
    ranked = (counted.withColumn("end", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begin", F.col("end") - F.col("n")).withColumn("total", F.sum("n").over(every)))
    found = []
    for share in shares:
        at = F.lit(share) * (F.col("total") - 1)
        for rank in (F.floor(at), F.ceil(at)):
            # Outside a bracket only the first and last value of a zone can be next to a wanted rank.
            here = (rank >= F.col("begin")) & (rank < F.col("end"))
            exact = F.when(F.col("own").isNotNull() | (rank == F.col("begin")), F.col("least")).when(
                rank == F.col("end") - 1, F.col("most")).otherwise(F.raise_error(F.lit("a rank lies outside its bracket")))
            found.append(F.max(F.when(here, exact)))
    picked = ranked.groupBy("position").agg(F.max("total").alias("total"), F.array(*found).alias("found"))
    between = lambda i, share: F.col("found")[2 * i] + (F.col("found")[2 * i + 1] - F.col("found")[2 * i]) * (
        F.lit(share) * (F.col("total") - 1) - F.floor(F.lit(share) * (F.col("total") - 1)))
    return brackets.select("position").join(picked, "position", "left").select(
        "position", F.array(*(between(i, share) for i, share in enumerate(shares))).alias("quantiles"))
