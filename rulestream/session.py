"""Where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach. Only a local-mode session without that setting gets a
    folder of its own, so tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rulestream-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder that every run of ``job`` over the same input tables shares."""
    return f"{work_root(spark)}/{job}/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
