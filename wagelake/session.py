"""Session helpers: making the package importable in Python tasks.

Operators that run Python inside Spark tasks (`mapInPandas`) pickle their
functions by reference, so executors must import `wagelake`. On a cluster,
ship it with `--py-files`; `ship_package` does the same from a running
session by zipping the installed package into the shared checkpoint folder
and adding it with `addPyFile`, once per session.
"""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_FLAG = "spark.wagelake.pyfiles"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs that write intermediate tables, checkpoints, models or catalog data
    put them here, never on one machine's disk, so work survives the loss of
    an executor. The setting is read from the session. Only when it is unset
    and Spark runs in local mode (one machine, so its disk is shared by every
    executor) is a fresh temporary folder named and set; on a cluster an
    unset folder is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for checkpoints and work tables"
            )
        value = os.path.join(tempfile.mkdtemp(prefix="wagelake-"), "shared")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def _local_path(uri: str) -> str | None:
    if uri.startswith("file://"):
        return uri[len("file://") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    if "://" in uri:
        return None
    return uri


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path on every executor."""
    if spark.conf.get(_SHIPPED_FLAG, "") == "true":
        return
    local = _local_path(shared_dir(spark))
    if local is None:
        # Not a local folder: the package is expected on the executors already.
        spark.conf.set(_SHIPPED_FLAG, "true")
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target_dir = os.path.join(local, "python-libs")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"wagelake-{uuid.uuid4().hex[:10]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")


def run_concurrently(task, items: list, workers: int = 5) -> list:
    """Submit independent Spark jobs from a few driver threads.

    Small jobs then share the executors instead of queueing one after
    another. Results keep the order of `items`; the first failure is raised
    once every submitted task has finished.
    """
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(task, items))
