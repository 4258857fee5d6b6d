"""Where intermediate results are written to cut lineage.

The folder is the one the cluster names in ``spark.checkpoint.dir``: a
shared file system every executor can reach, so a lost executor never takes
a written intermediate with it. A local session without that setting uses a folder
under ``spark.sql.warehouse.dir``; on a cluster the setting is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Whether shuffle files go as soon as the query that wrote them has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_shelfwise_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shelfwise-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A setting of the session for as long as the block runs."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_intermediate(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage: later actions read the written files instead of
    recomputing the plan, and a lost executor loses nothing that was
    written. Unlike an RDD checkpoint, the plan runs once and the copy is
    columnar with statistics for later filters. What was shuffled for it is
    not needed again and leaves the executors' disks at once.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    with session_setting(spark, _FREE_SHUFFLES, "true"):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
