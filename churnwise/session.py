"""Session settings and the shared workspace the jobs write to.

Jobs write their stage outputs (clean events, rejects, user table, model
versions, run and decision logs) under one workspace folder on the cluster's
shared file system. It is taken from ``spark.churnwise.workspace`` when set,
else from a ``churnwise`` folder under the session's checkpoint directory. Only
when neither is set (a local session, as in tests) is a fresh local folder
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.churnwise.workspace"


def ensure_utc(spark: SparkSession) -> None:
    """Calendar dates and weeks are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a fresh local folder only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.churnwise.workspace) to a folder on shared storage: "
            "a machine-local folder does not survive the loss of an executor or the driver"
        )
    local = tempfile.mkdtemp(prefix="churnwise-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def written_once(df: DataFrame) -> DataFrame:
    """The same rows, written once to the checkpoint directory and read back from there by every later job."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def workspace_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # A checkpoint dir is suffixed with a per-application folder; share the parent.
    parent = root.rsplit("/", 1)[0] if re.search(r"/[0-9a-f-]{36}$", root) else root
    root = f"{parent}/churnwise"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def dataset_workspace(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder for the outputs derived from one input folder."""
    name = re.sub(r"[^A-Za-z0-9._-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{workspace_root(spark)}/{name}-{digest}"
