"""Locations for the files a job writes besides its target.

Staging chunks, quarantine tables and stream progress are written below the
shared folder that the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder, so unit tests
can run anywhere while cluster jobs never write to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="spanload-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_name(label: str) -> str:
    """A fresh catalog table name (letters, digits and underscores only)."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
