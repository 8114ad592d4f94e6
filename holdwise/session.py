"""Spark session settings and the shared scratch folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution (runtime
# coalescing and skew-join splitting), a fixed session time zone so dates and
# timestamps read the same everywhere, ANSI mode (parsers use try_* forms),
# Arrow for the few pandas steps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "holdwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    size_listing(spark)
    return spark


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def size_listing(spark: SparkSession) -> None:
    """Size the file-listing job to the session's cores unless configured.

    Reading a date-partitioned table lists one folder per date with a Spark
    job; its built-in size (up to 10,000 tasks) makes hundreds of one-folder
    tasks on a small session, while the session's default parallelism keeps
    every core busy on a large cluster as well.
    """
    if spark.sparkContext.getConf().contains(LISTING_PARALLELISM):
        return
    cores = max(int(spark.sparkContext.defaultParallelism), 1)
    spark.conf.set(LISTING_PARALLELISM, str(cores))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def size_batches(spark: SparkSession) -> None:
    """Hand files to Python workers a few megabytes at a time unless configured.

    Spark's own limit counts ten thousand rows or 64 MB, which each worker of a
    task holds at once, although files are read one by one.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="holdwise-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per context).

    Steps that run Python on executors (pandas UDFs, grouped pandas folds,
    streaming batch functions) import their helpers from this package. When
    the package is not installed on the executors, a zip of it is built on
    the driver and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="holdwise-pkg-")
    archive = os.path.join(folder, "holdwise.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
