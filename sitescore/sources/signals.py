"""Signal lines: JSON of transcript -> position -> k-mer -> reads x 9, one object per line.

Each line is parsed once with an explicit nested map schema (``from_json``) and checked
with native higher-order functions, so validation never leaves the JVM. A line is
either blank (skipped), valid (one row per transcript, position and k-mer) or rejected
with the first failing rule, in this order: ``not_json``, ``bad_shape``,
``bad_position``, ``duplicate_key``, ``no_reads``, ``bad_width``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RAW_FEATURES, SIGNAL_SCHEMA
from ..session import ship_package

REASONS = ["not_json", "bad_shape", "bad_position", "duplicate_key", "no_reads", "bad_width"]
N_VALUES = len(RAW_FEATURES)

# A quoted value inside an array: from_json would coerce a quoted "NaN" to a number, but a
# quoted number is not a number. Object keys are followed by ':' and never match.
_QUOTED_ARRAY_VALUE = r'[\[,]\s*"[^"]*"\s*[,\]]'
_INTEGER_KEY = r"^-?[0-9]+$"
# Infinite numbers, which the parser takes although JSON has none.
_INFINITE = r"[\[,:]\s*[+-]?(Infinity|INF)\b"


def _levels(p: Column, on_kmer) -> Column:
    """``exists`` over every k-mer entry ``(kmer_map)`` of every position of every transcript."""
    return F.exists(F.map_values(p), lambda pm: F.exists(
        F.map_values(pm), lambda km: on_kmer(km)))


def _dup(m: Column) -> Column:
    keys = F.map_keys(m)
    return F.size(keys) != F.size(F.array_distinct(keys))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Attach ``blank``, parsed ``p`` and ``reason`` (null for valid lines) to every line."""
    line = F.col("line")
    strict = {"allowSingleQuotes": "false"}
    # The parser stops after a first value. As an element of an array the line must be one whole.
    whole = F.concat(F.lit("["), line, F.lit(",{}]"))
    elements = lambda kind: F.from_json(whole, f"array<{kind}>", strict)
    finite = ~line.rlike(_INFINITE)

    def bad_structure(pp: Column) -> Column:
        return (
            (F.size(F.map_keys(pp)) == 0)
            | F.exists(F.map_values(pp), lambda pm: pm.isNull() | (F.size(F.map_keys(pm)) == 0)
                       | F.exists(F.map_values(pm), lambda km: km.isNull()
                                  | (F.size(F.map_keys(km)) == 0)
                                  | F.exists(F.map_values(km), lambda reads: reads.isNull()
                                             | F.exists(reads, lambda r: r.isNull()
                                                        | F.exists(r, lambda v: v.isNull()))))))

    bad_position = F.exists(F.map_values(F.col("p")), lambda pm: F.exists(
        F.map_keys(pm), lambda k: ~k.rlike(_INTEGER_KEY) | k.try_cast("bigint").isNull()))
    duplicate = _dup(F.col("p")) | F.exists(F.map_values(F.col("p")), lambda pm: _dup(pm)
                                            | F.exists(F.map_values(pm), _dup))
    no_reads = _levels(F.col("p"), lambda km: F.exists(F.map_values(km),
                                                        lambda reads: F.size(reads) == 0))
    bad_width = _levels(F.col("p"), lambda km: F.exists(
        F.map_values(km), lambda reads: F.exists(reads, lambda r: F.size(r) != N_VALUES)))

    # Generated columns are computed once for each line. Plain ones would be parsed anew by every rule
    # that a filter on the reason tests. Only lines of another shape are parsed again, to see if they are JSON.
    staged = lines.select("*", F.inline(F.array(F.struct(
        (~line.rlike(r"\S") | line.isNull()).alias("blank"), elements(SIGNAL_SCHEMA).alias("_typed"),
        finite.alias("_finite"), line.rlike(_QUOTED_ARRAY_VALUE).alias("_quoted")))))
    is_json = F.when(F.size("_typed") == 2, True).otherwise(F.coalesce(F.size(elements("string")) == 2, F.lit(False)))
    staged = staged.withColumn("p", F.get("_typed", F.lit(0))).withColumn("_json_ok", F.col("_finite") & is_json)
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("_json_ok"), "not_json")
        .when(F.col("p").isNull() | F.col("_quoted") | bad_structure(F.col("p")), "bad_shape")
        .when(bad_position, "bad_position")
        .when(duplicate, "duplicate_key")
        .when(no_reads, "no_reads")
        .when(bad_width, "bad_width"))
    return staged.withColumn("reason", reason).drop("_json_ok", "_quoted", "_typed", "_finite")


def site_rows(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (valid line, transcript, position, k-mer) with read count and means.

    Means are taken over that record's own reads only; NaN in any read propagates.
    Nothing is merged across lines, so the step needs no shuffle.
    """
    carry = list(carry)
    valid = classified.where(~F.col("blank") & F.col("reason").isNull())
    t = valid.select(*carry, "line_id", F.explode("p").alias("transcript_id", "_pos"))
    s = t.select(*carry, "line_id", "transcript_id",
                 F.explode("_pos").alias("_position", "_kmers"))
    k = s.select(*carry, "line_id", "transcript_id",
                 F.col("_position").cast("bigint").alias("transcript_position"),
                 F.explode("_kmers").alias("sequence", "_reads"))
    n = F.size("_reads")
    sums = F.aggregate("_reads", F.array_repeat(F.lit(0.0), N_VALUES),
                       lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b))
    means = k.select(*carry, "line_id", "transcript_id", "transcript_position", "sequence",
                     n.cast("int").alias("n_reads"),
                     F.transform(sums, lambda v: v / n).alias("_means"))
    return means.select(*carry, "line_id", "transcript_id", "transcript_position", "sequence",
                        "n_reads", *[F.col("_means")[i].alias(c)
                                     for i, c in enumerate(RAW_FEATURES)])


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("blank") & F.col("reason").isNotNull()) \
        .select("line_id", "source_file", "line_no", "reason")


def signal_reads(classified: DataFrame) -> DataFrame:
    """One row per valid line, transcript, position and k-mer with all its ``reads`` as an array."""
    valid = classified.where(~F.col("blank") & F.col("reason").isNull())
    positions = valid.select(F.explode("p").alias("transcript_id", "positions"))
    kmers = positions.select("transcript_id", F.explode("positions").alias("position", "kmers"))
    return kmers.select("transcript_id", F.col("position").cast("bigint").alias("transcript_position"),
                        F.explode(F.map_values("kmers")).alias("reads"))


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each file; a task reads whole files, each from its start."""
    seen: dict[str, int] = {}
    for batch in batches:
        files = batch.column("source_file").dictionary_encode()
        numbers, codes = np.empty(batch.num_rows, np.int64), files.indices.to_numpy()
        for code, name in enumerate(files.dictionary.to_pylist()):
            own = np.flatnonzero(codes == code)
            numbers[own] = seen.get(name, 0) + np.arange(1, len(own) + 1)
            seen[name] = int(numbers[own[-1]])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], ["source_file", "line", "line_no"])


def read_signal_text(spark: SparkSession, path: str) -> DataFrame:
    """Read gzipped JSON-lines files (``*.gz``, also in subfolders) into the ``signal_lines`` layout.

    A gzip file can't be split, so one task decodes it as a stream and counts its lines on the way.
    Lines are then dealt to all tasks, so that parsing isn't bound to the number of files.
    """
    ship_package(spark)
    text = (spark.read.option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True).text(path)
            .select(F.input_file_name().alias("source_file"), F.col("value").alias("line")))
    numbered = text.mapInArrow(_number_lines, "source_file string, line string, line_no long")
    return (numbered.withColumn("line_id", F.monotonically_increasing_id())
            .select("line_id", "source_file", "line_no", "line")
            .repartition(F.xxhash64("source_file", "line_no")))
