"""Session-level helpers: where jobs keep durable intermediate output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a local master with nothing configured a fresh folder is made and set,
    so single-machine runs work; on a cluster an unset folder is an error,
    because executors need a path they all see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="termsift-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output, below the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of input files' paths, sizes and modification times.

    Lets a job reuse an artifact (a fitted model, tuning results) made from
    exactly the same inputs, and refit when any input changes.
    """
    import hashlib

    h = hashlib.sha1()
    for p in paths:
        path, fs = _fs(spark, p)
        files, found = fs.listFiles(path, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
        h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def artifact_dir(spark: SparkSession, kind: str, fingerprint: str) -> str:
    """Stable folder below the checkpoint root for an artifact of given inputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, "artifacts", kind, fingerprint)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist), on any Hadoop file system."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_success(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    p, fs = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))
