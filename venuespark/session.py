"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "venuespark", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no web UI.

    On a cluster, pass the shared checkpoint folder as ``spark.checkpoint.dir``
    in ``extra``; when it is absent a local scratch folder is used, which is
    only suitable for a single machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    The context's checkpoint folder is used when it has one (Spark sets it
    from ``spark.checkpoint.dir`` at start-up, or the application set it).
    Only when neither is set (a single-machine run such as a test) does this
    create a scratch folder of its own and register it with the context. On a
    cluster that folder would be out of the executors' reach, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        require_single_machine(sc.master)
        path = tempfile.mkdtemp(prefix="venuespark-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def require_single_machine(master: str) -> None:
    """Raise unless driver and executors are one process, which can share a local folder."""
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share; the master is {master}")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for job output.

    Each call returns a new, not yet existing, path so that runs never clash
    and nothing outside the job's own output is ever replaced.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/work-{uuid.uuid4().hex}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Pandas UDFs are pickled by reference to their module, so workers must be
    able to import ``venuespark``. When the package was not submitted with the
    application (``--py-files``), a zip of it is added to the context once.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    if "venuespark" in sc.getConf().get("spark.submit.pyFiles", ""):
        _SHIPPED.add(key)
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="venuespark-package-")
    archive = shutil.make_archive(os.path.join(folder, "venuespark"), "zip", os.path.dirname(package),
                                  os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
