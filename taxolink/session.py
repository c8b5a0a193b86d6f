"""Session-level settings the jobs read: shared work folder and partition count."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep intermediate tables write below it, so the
    data survives the loss of an executor.  The folder must be set on the
    session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "no checkpoint folder is set: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a folder shared by all executors"
        )
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/taxolink/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of job ``name`` and read again, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used for explicit partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers N of the complete sub-folders ``<name>=N`` of ``path``, ascending.

    A folder is complete when a committed write left data files in it and no
    ``_temporary`` folder of a write still in progress.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = name + "="
    found = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if not child.getName().startswith(prefix) or fs.exists(child.suffix("/_temporary")):
            continue
        if any(f.getPath().getName().startswith("part-") for f in fs.listStatus(child)):
            found.append(int(child.getName()[len(prefix):]))
    return sorted(found)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with a session setting, restoring what it was after."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def replanning(spark: SparkSession, enabled: bool):
    """Run a block with adaptive query execution on or off."""
    return setting(spark, "spark.sql.adaptive.enabled", str(enabled).lower())


@contextmanager
def fixed_layout_execution(spark: SparkSession):
    """Run a block with adaptive query execution and automatic broadcasts off.

    For loops over tables whose partitioning the job lays out itself: there
    adaptive re-planning cannot change a join or a partition count, yet it
    re-optimises the remaining plan after every stage of every round.  A
    broadcast would send a whole table through the driver in every round.
    """
    with replanning(spark, False), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
