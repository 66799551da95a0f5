"""Session helpers: the shared work folder, checkpoints and versioned outputs.

Stored outputs are never deleted or overwritten: every run writes a new
``version=<n>`` folder and then appends ``<n>`` to the folder's commit log;
readers take the newest committed version. A rerun therefore replaces what
readers see, while earlier versions stay until a retention policy removes
them.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import SparkSession

#: Compression of large stored tables: readings take a third less space than with Spark's default.
STORED_CODEC = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that store tables or cut lineage write below it, so every executor
    and a restarted driver can read what was written.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder if nothing else did."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return sc.getCheckpointDir()


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df):
    """``df`` computed once and written to the shared checkpoint folder.

    A reliable checkpoint writes the rows in a second pass over the plan;
    persisting first lets that pass read the cached blocks instead of
    recomputing. The cache is dropped once the files are written: the
    returned DataFrame reads the checkpoint, which survives lost executors.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def new_version(root: str) -> tuple[int, str]:
    """A fresh version folder below ``root``; nothing that exists is touched."""
    version = time.time_ns()
    return version, f"{root}/version={version}"


def commit_version(spark: SparkSession, root: str, version: int) -> None:
    """Record ``version`` as complete: one more row in the append-only commit log."""
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def latest_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest committed version below ``root``."""
    from pyspark.sql import functions as F

    newest = spark.read.parquet(f"{root}/_commits").agg(F.max("version")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"nothing committed below {root}")
    return f"{root}/version={newest}"


def read_if_present(spark: SparkSession, path: str):
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return None
        raise
