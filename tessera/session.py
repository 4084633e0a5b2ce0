"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import io
import logging
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tessera.filesystem import make_folder, write_bytes

# Settings that every job relies on.  AQE re-plans joins with runtime sizes
# (so a broadcast only happens when the side is measured to be small) and
# splits skewed shuffle partitions; UTC keeps timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Decoded tiles are large rows; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local runs: the driver is the only JVM.
    "spark.driver.memory": "8g",
    # Remove checkpoint files once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only in
    local mode, when nothing is configured, a private temporary folder is
    created and registered, as tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="tessera-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/tessera/{purpose}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def write_aside(rows, purpose: str) -> str:
    """Write the rows that a job leaves out under a fresh work folder; logs and returns the path."""
    path = f"{new_work_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    logging.getLogger(__name__).info("%s: %s", purpose, path)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Zips the package into the shared work folder and registers it with
    ``addPyFile``, the usual way to ship Python code to executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(f"{package.name}/{source.relative_to(package)}", source.read_text())
    target = new_work_dir(spark, "pyfiles") + "/tessera.zip"
    write_bytes(spark, target, [packed.getvalue()])
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Cut the lineage of a small, reused intermediate table.

    Writes it once to the shared checkpoint folder (``checkpoint``, which
    survives the loss of executors), so every later use reads the stored rows
    instead of recomputing and re-planning the whole subtree.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return df.checkpoint(eager=True)


def stored(df, path: str):
    """Write a small, reused table to a new folder of this run, and read it from there.

    Unlike a checkpoint the files have a known size, so Spark sends a small table to the rows
    it is joined with, instead of shuffling chunk payloads to it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
