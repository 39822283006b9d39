"""Session helpers: the shared work folder for stores, exports and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores, exports and checkpoints live below it. Without the setting, a folder
    given to ``SparkContext.setCheckpointDir`` is used; on a local master without
    either, a private temporary folder is chosen. On a cluster one of the two is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="telemetra-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`, for stores and sinks of one job."""
    return "/".join([work_root(spark), "telemetra", *parts])


def source_tag(path: str) -> str:
    """A short stable name for a source folder, so stores of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    work_root(spark)
