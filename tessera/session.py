"""Session-level helpers: the shared folder for checkpoints and job scratch space, and task sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and keep their per-round state there, so the folder
    must be on storage every executor can reach. The setting is read from the session; it is
    never invented here.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex}"


def checkpoint_in_place(df: DataFrame) -> DataFrame:
    """``df`` checkpointed so that later joins know how its rows are partitioned and sorted.

    Spark forgets this of a checkpoint whose plan was adaptive, so this one isn't.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def in_fewer_tasks(df: DataFrame) -> DataFrame:
    """``df`` with up to eight shuffle partitions to a task, but no fewer than two tasks a core.

    For tables that are much smaller than what they come from, such as links between documents:
    every task leaves files behind, and in a loop of small shuffles these outgrow the rows. A task
    works through its partitions in turn, so it needs no more memory.
    """
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(2 * spark.sparkContext.defaultParallelism, partitions // 8))
