"""Ordering and positions of ranked pages.

Positions over a whole ranking are numbered without a single-partition
window: the rows are range partitioned by a global sort, each row takes its
index inside its sorted partition, and a per-partition offset -- computed
from one count per partition -- turns that index into a global position.
The only data gathered in one place is the table of partition counts, whose
size is the partition count, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxolink.functions.patterns import DEFAULT_HIDDEN_TITLES

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def exclude_ids(ranks: DataFrame, ids: DataFrame | Sequence[str], col: str = "id") -> DataFrame:
    """Drop rows whose id equals a hidden title exactly.

    ``ids`` is a list of titles or a one-column DataFrame of them; a
    DataFrame is applied with an anti join, so its size is not bounded.
    """
    if isinstance(ids, DataFrame):
        hidden = ids.select(F.col(ids.columns[0]).alias(col))
        return ranks.join(hidden, col, "left_anti")
    return ranks.where(~F.col(col).isin(list(ids)))


def default_hidden_titles() -> tuple[str, ...]:
    return DEFAULT_HIDDEN_TITLES


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Number rows from 1 in ``order`` within each ``partition_by`` group.

    ``order`` must be a total order within a group, so that positions are
    deterministic.  The sorted rows are checkpointed once, so both passes
    over them see the same partitions even after a lost executor.
    """
    keys = [F.col(c) for c in partition_by]
    sorted_rows = (
        df.orderBy(*keys, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1))
        .drop("_mid")
        .checkpoint()
    )
    # Rows of one group in one partition are contiguous; count them.
    counts = sorted_rows.groupBy("_part", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = sorted_rows.join(offsets, ["_part", *partition_by])
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_idx", "_first", "_offset"
    )


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "pos",
    salt_buckets: int | None = None,
    salt_on: str = "id",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Without groups this is a distributed take-ordered.  With groups, each
    group is first cut to its top k within ``salt_buckets`` sub-groups (by a
    hash of ``salt_on``), so a group holding a large share of the rows is
    ranked by many tasks; only k rows per sub-group meet in the final
    ranking.  The top k of a group is always among the top k of its parts.
    """
    if not partition_by:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    buckets = salt_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(buckets)))
    part = Window.partitionBy(*partition_by, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(part)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*partition_by).orderBy(*order)
    return local.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)
