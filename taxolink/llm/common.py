"""Small helpers that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxolink.session import work_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    ``lower`` is many times faster than ``translate`` and gives the same
    string unless the text has a capital outside A-Z.
    """
    other_capitals = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def split_words(text: Column, separator: str = SPACE) -> Column:
    """The non-empty pieces of ``text`` between separators; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Inside a lambda a plain expression would be computed again per element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read again.

    Cuts the lineage: a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with dropped_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def dropped_shuffles(spark: SparkSession):
    """Let shuffle files go as soon as the query that wrote them has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Counts the rows, so ``df`` should be a stored table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
