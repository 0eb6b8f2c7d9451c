"""Session settings and the shared work folder.

Staging tables, exported files, run-history tables and checkpoints all live in
one shared folder: the cluster's ``spark.checkpoint.dir``.  Every run takes a
fresh sub-folder of it, so nothing a run writes can collide with another run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every tideload job relies on.  AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; legacy Java
# charsets enable EUC-KR and the extended Korean code page; timestamps in the
# control tables are wall-clock values, so the session zone is pinned.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tideload", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tideload's settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.legacy.javaCharsets"):
        spark.conf.set(key, SESSION_CONF[key])
    return spark


def accept_legacy_charsets(spark: SparkSession) -> None:
    """Let Spark read and write charsets beyond Unicode and Latin-1 in this session.

    The setting stays on, because a DataFrame is computed after the code that
    built it has returned.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a folder of its own, as in
    tests; a cluster session without it is an error, because a machine-local
    folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideload-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, inside the work folder."""
    return f"{work_dir(spark)}/tideload/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tideload`` importable by executor Python workers.

    Pandas UDFs and ``mapInPandas`` functions of the library are pickled by
    reference, so workers import the package.  It is zipped once per Spark
    application into a temporary folder of the driver's and added with
    ``addPyFile``, which copies it to every executor (what ``--py-files`` does
    at submit time), whatever store the work folder is in.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="tideload-code-")), "tideload.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
