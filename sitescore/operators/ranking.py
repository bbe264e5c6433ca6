"""Global order statistics without a single-partition window.

An unpartitioned window sends every row to one task. Both helpers here instead cut the
ordered domain into contiguous buckets, compute per-bucket totals (a table with one row
per bucket), turn those into offsets on the driver, and run the window inside each
bucket only. Buckets come from an order-preserving function of the sort value, so rows
with equal values always share a bucket and ties behave exactly as in one global window.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Aim for about this many rows per window bucket.
ROWS_PER_BUCKET = 250_000
MAX_BUCKET_BITS = 14


def seeded_hash(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A reproducible pseudo-random 64-bit key per row, independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c
                                                         for c in cols])


def _offsets(totals: list, group_cols: list[str], bucket: str, value_cols: list[str],
             descending: bool) -> list[tuple]:
    """Exclusive prefix sums of per-bucket totals, plus the group total, per group."""
    rows = sorted(totals, key=lambda r: (tuple(r[g] is None for g in group_cols),
                                         tuple(r[g] for g in group_cols if r[g] is not None),
                                         -r[bucket] if descending else r[bucket]))
    group_total: dict[tuple, dict[str, int]] = {}
    for r in rows:
        gk = tuple(r[g] for g in group_cols)
        acc = group_total.setdefault(gk, {c: 0 for c in value_cols})
        for c in value_cols:
            acc[c] += r[c] or 0
    out, running, prev = [], {}, None
    for r in rows:
        gk = tuple(r[g] for g in group_cols)
        if gk != prev:
            running = {c: 0 for c in value_cols}
            prev = gk
        out.append((*gk, r[bucket], *[running[c] for c in value_cols],
                    *[group_total[gk][c] for c in value_cols]))
        for c in value_cols:
            running[c] += r[c] or 0
    return out


def _offset_frame(spark, df, rows, group_cols, bucket, names):
    fields = [df.schema[g] for g in group_cols]
    schema = StructType([*fields, StructField(bucket, LongType())]
                        + [StructField(n, LongType()) for n in names])
    return spark.createDataFrame(rows, schema)


def _bucket_bits(n: int) -> int:
    if n <= ROWS_PER_BUCKET:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / ROWS_PER_BUCKET)))


def hash_rank(df: DataFrame, key_cols: list[str], seed: int, purpose: str,
              partition_cols: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Attach ``rank`` = 1..n, a seeded pseudo-random permutation within each partition.

    Rows are ordered by ``(xxhash64(seed, purpose, keys), keys)``. The top bits of the hash
    define the window buckets, so buckets are evenly filled whatever the data.
    ``partition_cols`` should have few distinct values (a class label, a model name): the
    driver sees one total per (partition, bucket), at most 2**14 buckets per partition.
    """
    spark = df.sparkSession
    parts = list(partition_cols or [])
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, *key_cols))
    n = hashed.count()
    bits = _bucket_bits(n)
    bucket = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    hashed = hashed.withColumn("_b", bucket.cast("long"))
    totals = hashed.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    rows = _offsets(totals, parts, "_b", ["_n"], descending=False)
    offsets = _offset_frame(spark, hashed, rows, parts, "_b", ["_off", "_total"])
    w = Window.partitionBy(*parts, "_b").orderBy("_h", *key_cols)
    ranked = hashed.join(F.broadcast(offsets), [*parts, "_b"], "left") \
        .withColumn(rank_col, (F.row_number().over(w) + F.col("_off")).cast("bigint"))
    return ranked.drop("_h", "_b", "_off", "_total")


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str],
                   partition_cols: list[str] | None = None, descending: bool = True,
                   prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` over distinct values of ``order_col``.

    Adds ``cum_<col>`` and the per-partition grand total ``total_<col>``.

    ``df`` must hold one row per (partition, value) with non-null values, e.g. the output
    of a ``groupBy(score)``. Buckets are value ranges cut at approximate quantiles, so
    the driver only ever sees one small row per bucket. ``partition_cols`` should have few
    distinct values (a model name), as there is one such row per (partition, bucket).
    """
    spark = df.sparkSession
    parts = list(partition_cols or [])
    # The input is a compact per-value table read several times below (size, cut points,
    # bucket totals, windows), so keep it rather than recompute its lineage each time.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    n_buckets = 1 if n <= ROWS_PER_BUCKET else min(1 << MAX_BUCKET_BITS,
                                                    math.ceil(n / ROWS_PER_BUCKET))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001 / n_buckets)))
        splits = [float("-inf"), *cuts, float("inf")]
        staged = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bd",
                            handleInvalid="keep").transform(df)
        staged = staged.withColumn("_b", F.col("_bd").cast("long")).drop("_bd")
    else:
        staged = df.withColumn("_b", F.lit(0).cast("long"))
    totals = staged.groupBy(*parts, "_b").agg(
        *[F.sum(c).cast("long").alias(c) for c in sum_cols]).collect()
    rows = _offsets(totals, parts, "_b", sum_cols, descending=descending)
    off_names = [f"_off_{c}" for c in sum_cols]
    tot_names = [f"total_{c}" for c in sum_cols]
    offsets = _offset_frame(spark, staged, rows, parts, "_b", off_names + tot_names)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(*parts, "_b").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = staged.join(F.broadcast(offsets), [*parts, "_b"], "left")
    for c, o in zip(sum_cols, off_names):
        out = out.withColumn(f"{prefix}{c}", (F.sum(c).over(w) + F.col(o)).cast("bigint"))
    return out.drop("_b", *off_names)
