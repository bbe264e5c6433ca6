"""Session helpers: a tuned local session for tests and a shared scratch folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether a query's shuffle files go as soon as it ends, not only when the driver collects garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "sitescore") -> SparkSession:
    """Create (or reuse) a session with AQE on, UTC time and no web UI.

    On a cluster pass nothing: the cluster's own settings win. The checkpoint folder is set
    only when the session has none, which is the case in local tests.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Return the session's shared checkpoint folder, setting ``default`` only if unset."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        # The setting itself is fixed once a session runs; the context keeps its own folder.
        spark.sparkContext.setCheckpointDir(default)
        current = default
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call.

    Jobs write intermediate tables and their outputs here so that lineage is cut by a
    written table that every executor can read, never by a machine-local folder.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    return f"{base.rstrip('/')}/sitescore/{name}/{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession, name: str):
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Used between expensive stages (resampling, iterative fits) so a lost executor only
    recomputes from the written table, and so later stages do not re-run earlier ones.
    The step's shuffle files are removed once the table is written, as nothing reads them again.
    """
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Executor-side code (pandas UDFs, ``mapInPandas``, grouped functions) refers to this
    package's functions, so workers need it on their path. The driver zips the package into
    its own temporary folder; ``addPyFile`` then serves the archive to every executor,
    including ones added later, whatever store the job's data is in.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="sitescore-"), "sitescore"),
                                  "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
