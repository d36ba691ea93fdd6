"""Spark session helpers shared by every job.

Jobs never hard-code a storage location. Anything a job writes (typed tables,
models, run logs, lineage cuts) goes below a *workspace*: the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when a session has no
checkpoint folder at all and runs on one machine is a private one created.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset (local
    runs and tests) a fresh private folder is created and registered as the
    session's checkpoint folder, so later calls agree on it.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="pitwall-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.removeprefix("file:")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the workspace, for one job's outputs."""
    return os.path.join(workspace_dir(spark), *parts)


def data_key(base_dir: str) -> str:
    """A short name for a table folder, the same from every working directory.

    A path without a scheme is local and made absolute; a URI is kept.
    """
    path = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used where a plan would otherwise re-read a path it is about to rewrite,
    or where a long lineage would be recomputed after an executor loss.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Python-side kernels (the forecast simulation, tree attributions) refer to
    functions of this package; the package is zipped once per process and
    added to the SparkContext, so executors import the same code whether or
    not it is installed on them.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="pitwall-code-")
    archive = os.path.join(folder, "pitwall.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*.py"):
            zf.write(path, os.path.join("pitwall", str(path.relative_to(root))))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
