"""Estimates from summaries of a fixed size, all of them built-in aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that a summary of frequent items follows; its counts are off by less than 0.01 % of all rows.
TRACKED = 50_000


def approx_top(df: DataFrame, item: str, k: int, tracked: int = TRACKED) -> DataFrame:
    """(item, n) for the ``k`` most frequent non-null values of ``item``, with estimated counts.

    The estimate is off by at most about ``3.5 / tracked`` of the row count.
    """
    top = F.expr(f"approx_top_k(`{item}`, {k}, {tracked})")
    rows = df.where(F.col(item).isNotNull()).agg(top.alias("top")).select(F.inline("top"))
    return rows.toDF(item, "n")


def approx_distinct(df: DataFrame, by: str, item: str, rsd: float = 0.01) -> DataFrame:
    """(by, n) with a HyperLogLog++ estimate of distinct ``item`` values per group."""
    return df.groupBy(by).agg(F.approx_count_distinct(item, rsd).alias("n"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """(q, value) for each q, from a mergeable quantile summary of ``col``.

    With ``accuracy`` a, the value's rank is within 1/a of q times the row
    count.
    """
    summary = df.agg(F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    q_values = F.array(*[F.lit(float(q)) for q in qs])
    return summary.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(q_values, F.col("i") + 1).alias("q"), "value"
    )
