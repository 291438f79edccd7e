"""Session helpers: the shared working folder and Python-side shipping of the package."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "vitrine.workspace"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required. In a local session without it, as in
    tests, a fresh folder is created and registered, so that ``DataFrame.checkpoint()`` and written
    tables have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="vitrine-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Folder for tables, image folders and stream state written by jobs.

    ``vitrine.workspace`` wins when set; otherwise a sub-folder of the shared
    checkpoint folder, created once per session.
    """
    ws = spark.conf.get(WORKSPACE_CONF, None)
    if not ws:
        ws = f"{checkpoint_root(spark)}/vitrine-{uuid.uuid4().hex[:12]}"
        spark.conf.set(WORKSPACE_CONF, ws)
    return ws.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``vitrine`` importable in Python workers (once per SparkContext).

    Python UDFs defined in this package are pickled by reference, so every
    executor needs the package on its path; ``addPyFile`` distributes a zip.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vitrine-pkg-")
    base = os.path.join(out_dir, "vitrine")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="vitrine")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
