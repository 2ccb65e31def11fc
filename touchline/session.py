"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are UTC instants; weeks and dates are cut in UTC.

    Of a key repeated in a JSON document, the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). On a cluster jobs never fall back to
    a machine-local temporary folder, which would lose data when an executor
    goes away; only a local session gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local"):
        # A local session runs every task on this machine, so a local folder
        # is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a shared folder) before running jobs that write"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/touchline/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as a table under the checkpoint root.

    Meant for rows that several steps read: unlike a checkpoint, each step reads only the columns it needs.
    """
    folder = work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside this block, Spark removes the shuffle files of each query as soon as it ends.

    Meant for jobs of many steps that store what they go on with; otherwise the files of all steps pile up. A
    DataFrame that is run twice inside the block shuffles its rows again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
