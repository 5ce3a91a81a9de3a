"""Session construction and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "persona-spark",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the library assumes (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory already given to the context). Only a
    local-mode session without one gets a fresh folder of its own. On a cluster, where all machines must see
    it, the folder then lies in the warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        local = sc.master.startswith("local") and not sc.master.startswith("local-cluster")
        root = (tempfile.mkdtemp(prefix="persona-spark-") if local
                else spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint root.

    Each call returns a different path, so reruns never need to delete earlier output.
    """
    root = checkpoint_root(spark)
    path = f"{root}/persona_spark/{name}/{uuid.uuid4().hex}"
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    return path


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job keeps its results for one source from run to run."""
    return f"{checkpoint_root(spark)}/persona_spark/{name}/{hashlib.md5(source.encode()).hexdigest()}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for a path, and the path as its own type."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def new_version(path: str) -> str:
    """A new folder below ``path``, sorted after all earlier ones. Writing there replaces nothing."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version below ``path``, if there is one."""
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()), reverse=True)
    return next((f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")), None)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``addPyFile`` of a zipped copy).

    Needed by operators that run Python on executors (batch functions, the SQLite source,
    stateful streaming). Done once per Spark application; a cluster that installs the
    package on its executors can skip it.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = tempfile.mkdtemp(prefix="persona-spark-pkg-")
    archive = os.path.join(target_dir, "persona_spark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("persona_spark", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
