"""Session helpers: where jobs keep their durable intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. In local mode, when it is
    unset, a fresh folder is created and registered for the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable job tables")
        root = tempfile.mkdtemp(prefix="procura-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def path_version(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Size, number of files and modification time of ``path``, or None if it does not exist."""
    if not path_exists(spark, path):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(p)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(p).getModificationTime()


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Set runtime SQL settings for the actions inside the block, then restore the previous values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
