"""Tables updated by micro-batches, one immutable version per batch.

A stream's ``foreachBatch`` function receives each micro-batch with its id.
After a failure Spark replays the last batch with the same id, so an update
must be idempotent per id.  Each update therefore writes a complete new
version under ``<path>/v=<batch_id>`` from the newest version older than
the batch; a replay rewrites the same version from the same inputs.
Readers take the newest complete version.  A table that only grows can be stored in
parts instead, where a version holds what its batch added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxolink.session import numbered_folders

#: Versions in a row of which one is whole, if a table is stored in parts.
PARTS = 16


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions stored under ``path``, ascending."""
    return numbered_folders(spark, path, "v")


def latest(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version, or the newest older than ``before``."""
    vs = [v for v in versions(spark, path) if before is None or v < before]
    return vs[-1] if vs else None


def read(spark: SparkSession, path: str, version: int | None) -> DataFrame | None:
    """Version ``version`` of the table, or None when ``version`` is None."""
    if version is None:
        return None
    return spark.read.parquet(f"{path}/v={version}")


def write(df: DataFrame, path: str, version: int) -> None:
    """Store version ``version`` unless a complete copy exists.

    A replayed batch computes the same rows, so a complete version is kept
    as it is; only a version whose write never finished is written again.
    """
    if version in versions(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(f"{path}/v={version}")


def is_whole(version: int) -> bool:
    """Whether a version of a table stored in parts holds all earlier parts too."""
    return version % PARTS == PARTS - 1


def read_parts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows of a table of which a version holds only what its batch added.

    Every ``PARTS``-th version is whole, so a reader opens few parts however many batches there were.
    """
    vs = [v for v in versions(spark, path) if before is None or v < before]
    first = max([v for v in vs if is_whole(v)], default=0)
    parts = [f"{path}/v={v}" for v in vs if v >= first]
    return spark.read.parquet(*parts) if parts else None
