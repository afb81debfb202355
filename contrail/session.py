"""Spark session defaults and the shared work folder used for written tables."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session clock (all stored times are UTC
# without zone), adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "contrail") -> SparkSession:
    """A session for local runs and tests. On a cluster, pass settings via spark-submit instead."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            log.debug("could not set %s", key)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written tables, quarantines, model files and streaming checkpoints live
    under it, so they survive the loss of any executor. When the setting is
    absent on a local master (a test, a notebook) a fresh local folder is chosen
    and registered as the checkpoint folder; on a cluster that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="contrail-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system: a URI's own, or the cluster's default one."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (for Arrow-batched Python steps).

    On a cluster the package is passed with ``--py-files`` and nothing is done
    here; in local mode a zip of the package is added once per Spark context,
    so local runs and notebooks need no extra setup.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="contrail-pyfiles-")
    zip_path = os.path.join(out_dir, "contrail.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one expensive intermediate (such as parsed pages) feeds several
    outputs, so it is not recomputed for each of them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys: str):
    """``df`` dealt by ``keys`` to as many partitions as ``spark.sql.shuffle.partitions`` says.

    For CPU-heavy steps (page parsing, forest training). The number depends on that setting alone, so the same
    setting gives the same partitions on any cluster.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def at_least_one_task_each(scan, key: str):
    """A table scan, dealt out by ``key`` only if it lies in fewer partitions than the cluster has task slots.

    For CPU-heavy steps over tables stored in a few small files. Large tables are worked on where they are read.
    """
    slots = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(slots, key) if scan.rdd.getNumPartitions() < slots else scan
