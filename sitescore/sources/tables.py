"""Typed scans of the project's Parquet tables, bound by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RAW_FEATURES

# Expected column types per table; scans select and cast by name so that a reordered
# or wider file still binds correctly.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "signal_lines": {"line_id": "bigint", "source_file": "string", "line_no": "bigint",
                     "line": "string"},
    "site_labels": {"gene_id": "string", "transcript_id": "string",
                    "transcript_position": "bigint", "label": "int"},
    "labelled_reads": {"transcript_id": "string", "transcript_position": "bigint",
                       "gene_id": "string", "label": "int",
                       **{c: "double" for c in RAW_FEATURES}},
    "sample_reads": {"sample_id": "bigint", "gene_id": "string", "transcript_id": "string",
                     "transcript_position": "bigint", "sequence": "string",
                     "read_time": "timestamp", **{c: "double" for c in RAW_FEATURES}},
    "seq_samples": {"sample_id": "bigint", "sample_name": "string", "cell_line": "string",
                    "replicate": "int", "protocol": "string", "run_start": "timestamp"},
    "classifier_models": {"model_id": "bigint", "model_name": "string", "kind": "string",
                          "features": "array<string>", "center": "array<double>",
                          "scale": "array<double>", "coef": "array<double>",
                          "intercept": "double", "gamma": "double", "platt_a": "double",
                          "platt_b": "double", "threshold": "double", "deployed": "boolean",
                          "trained_at": "timestamp"},
    "support_vectors": {"model_id": "bigint", "sv_id": "bigint", "dual_coef": "double",
                        "vector": "array<double>"},
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def bind_columns(df: DataFrame, columns: dict[str, str], what: str) -> DataFrame:
    """Select ``columns`` by name with their types; fail when one is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: required column(s) missing: {', '.join(missing)}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of the folder ``base`` with its declared columns and types."""
    df = spark.read.parquet(table_path(base, name))
    return bind_columns(df, TABLE_COLUMNS[name], name)


#: Texts that stand for a missing value in CSV files.
MISSING = ["", "NA", "N/A", "NaN", "NULL", "null", "None"]


def _cell(name: str, kind: str) -> Column:
    """A CSV cell as its column's type; null if it is missing or doesn't parse.

    Whole numbers may be written with a decimal point or an exponent, as programs do when a column
    has gaps: ``123.0`` is 123. A number with a fraction is no whole number.
    """
    text = F.when(~F.trim(F.col(name)).isin(MISSING), F.col(name))
    if kind not in ("int", "bigint"):
        return text.try_cast(kind)
    number = text.try_cast("decimal(38,10)")
    return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number).try_cast(kind))


def unreadable_cells(spark: SparkSession, path: str, name: str) -> DataFrame:
    """How many cells of each column of a CSV file hold something that isn't of the column's type."""
    cells = spark.read.option("header", True).csv(path)
    columns = [c for c in TABLE_COLUMNS[name] if c in cells.columns]
    bad = lambda c: ~F.trim(F.col(c)).isin(MISSING) & _cell(c, TABLE_COLUMNS[name][c]).isNull()
    counts = cells.agg(*(F.count_if(bad(c)).alias(c) for c in columns))
    return counts.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("n_cells"))
                                            for c in columns)))).where("n_cells > 0")


def read_csv_table(spark: SparkSession, path: str, name: str,
                   optional: dict[str, object] = {}) -> DataFrame:
    """Scan a headed CSV file or folder (any file name, suffix or none) as table ``name``.

    Columns are bound by header name and cast to the table's types, so no inference pass
    reads the data twice; a missing value or a cell that does not parse becomes null
    (``unreadable_cells`` counts the latter). Columns
    listed in ``optional`` may be absent from the file and then have the value given there.
    """
    df = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    columns = TABLE_COLUMNS[name]
    given = df.columns
    for c, value in optional.items():
        if c not in given:
            df = df.withColumn(c, F.lit(value).cast(columns[c]))
    df = df.select(*[_cell(c, columns[c]).alias(c) if c in columns and c in given else F.col(c)
                     for c in df.columns])
    return bind_columns(df, columns, name)


def read_site_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The site label file (header ``gene_id,transcript_id,transcript_position,label``)."""
    return read_csv_table(spark, path, "site_labels")


def read_reads_csv(spark: SparkSession, path: str, labelled: bool = False) -> DataFrame:
    """A per-read CSV: labelled reads for training, or reads to score.

    A file from a single run may lack ``sample_id``, and is then sample 0, and ``read_time``.
    """
    if labelled:
        return read_csv_table(spark, path, "labelled_reads")
    return read_csv_table(spark, path, "sample_reads", optional={"sample_id": 0, "read_time": None})
