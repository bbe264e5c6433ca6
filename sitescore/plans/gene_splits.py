"""A table of gene splits, so that all stages of a training job divide genes alike.

Splits are kept under their seed and test fraction. One that is stored is never drawn again, also
when genes have been added since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import split_groups

SCHEMA = "gene_id string, split string, seed long, test_fraction double"


def stored_splits(spark: SparkSession, path: str) -> DataFrame:
    """The whole table; without rows if nothing has been stored."""
    try:
        table = spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        table = spark.createDataFrame([], SCHEMA)
    return table.select("seed", "test_fraction", "gene_id", "split")


def gene_split(path: str, genes: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """``gene_id`` and ``split`` ('train' or 'test') as stored in the table at ``path``, or drawn and stored now.

    Exactly ``ceil(test_fraction * G)`` of the distinct non-null genes are for testing.
    """
    spark = genes.sparkSession
    wanted = (F.col("seed") == seed) & (F.col("test_fraction") == test_fraction)
    stored = stored_splits(spark, path).where(wanted)
    if stored.isEmpty():
        drawn = split_groups(genes, test_fraction, seed, "svm_split")
        # One file, which appears whole or not at all; an organism has some ten thousand genes.
        (drawn.withColumns({"seed": F.lit(seed).cast("long"), "test_fraction": F.lit(test_fraction)})
         .coalesce(1).write.mode("append").partitionBy("seed", "test_fraction").parquet(path))
        stored = stored_splits(spark, path).where(wanted)
    return stored.select("gene_id", "split")
