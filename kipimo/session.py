"""Session helpers: building a session and locating shared storage.

Jobs never invent machine-local folders. Lineage cuts go to the checkpoint
folder the session names in ``spark.checkpoint.dir``; written tables go under
the session's warehouse folder (``spark.sql.warehouse.dir``) unless
``spark.kipimo.warehouse.dir`` names another shared location.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.kipimo.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "kipimo",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew-join splitting handles a hot provider or county. The session
    time zone is pinned to UTC because raw timestamps carry no zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (latest return per key) grows with the keyed table, so
        # it lives in RocksDB on local disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` (or the context's current directory). Only
    when the session names none does it fall back to a folder inside the
    warehouse, which on a cluster is shared storage as well.
    """
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_dir(spark), "_checkpoints")
    try:
        spark.sparkContext.setCheckpointDir(target)
        return spark.sparkContext.getCheckpointDir() or target
    except Exception:
        return target


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "kipimo")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table in the warehouse."""
    return _join(warehouse_dir(spark), name)


def state_path(spark: SparkSession, name: str) -> str:
    """Location for durable job state (stream checkpoints, batch progress).

    The SparkContext appends a per-application folder to its checkpoint
    directory, which a restarted application would not find again, so state
    that must survive a restart lives under the configured base folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    root = base or _join(warehouse_dir(spark), "_checkpoints")
    return _join(root, "kipimo_state", name)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable in the executors' Python workers.

    Jobs that run this package's code on executors (pandas UDFs, mapInPandas)
    need it there, as ``spark-submit --py-files`` would provide. The package
    folder (this package by default) is zipped on the Spark driver and added
    with ``SparkContext.addPyFile``, once per application; Spark then serves
    the archive to every executor. Harmless where the package is installed.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
