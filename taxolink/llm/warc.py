"""Fixity audit of replicated WARC files with hash trees.

Every record of a file is hashed, then every range of offsets, then ranges of
ranges up to one root per file.  Two replicas are compared from the roots down,
and only below nodes that differ, so the records at fault are found without
comparing the others.

Null addresses and pages are written as empty ones.  A record that one replica
lacks is reported as missing there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxolink.llm.common import stored

RECORDS_PER_FILE = 1000
#: Bytes of a file under one lowest tree node, and how many nodes form the next one.
RANGE = 1 << 16
FANOUT = 256
#: Levels above the lowest; a root covers 64 KiB * 256^2 = 4 GiB, and a larger file has several.
LEVELS = 2


def warc_record(url: Column, html: Column) -> Column:
    """A WARC response record, headers and closing lines included."""
    url, html = F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, html, F.lit("\r\n\r\n"))


def file_index(pages: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Where each page's record lies: page_id, file, offset, length; repeated pages follow each other."""
    sized = pages.select(
        "page_id",
        F.floor(F.coalesce("page_id", F.lit(-1)) / records_per_file).alias("file"),
        F.octet_length(warc_record(F.col("url"), F.col("html"))).cast("long").alias("length"),
    )
    before = Window.partitionBy("file").orderBy("page_id", "length").rowsBetween(Window.unboundedPreceding, -1)
    return sized.select("page_id", "file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length")


def record_digest(record: Column) -> Column:
    """What is kept of a record to compare it by."""
    return F.sha2(record, 256)


def record_digests(records: DataFrame) -> DataFrame:
    """Digest of each record of a replica; ``records`` has file, offset and record or digest."""
    digest = F.col("digest") if "digest" in records.columns else record_digest(F.col("record"))
    return records.select("file", "offset", F.floor(F.col("offset") / RANGE).alias("node"), digest.alias("digest"))


def _tree(digests: DataFrame, name: str) -> list[DataFrame]:
    """Digest of every node by level, the lowest first: file, node, digest."""
    levels, order = [digests], "offset"
    for _ in range(LEVELS + 1):
        children = F.transform(F.array_sort(F.collect_list(F.struct(order, "digest"))), lambda c: c["digest"])
        level = levels[-1].groupBy("file", F.col("node").alias("parent")).agg(F.sha2(F.array_join(children, ""), 256).alias("digest"))
        level = level.select("file", F.col("parent").alias("id"), F.floor(F.col("parent") / FANOUT).alias("node"), "digest")
        levels.append(stored(level, name))
        order = "id"
    return levels


def damaged_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas: file, offset, status.

    ``left`` and ``right`` have file, offset and record, or digest where records
    were hashed as they were read.  Status is ``changed``,
    ``missing_left`` or ``missing_right``.
    """
    trees = [_tree(stored(record_digests(side), "warc_digests"), "warc_tree") for side in (left, right)]
    suspects = None
    for level in range(LEVELS + 1, -1, -1):
        key = "id" if level else "offset"
        sides = [tree[level] for tree in trees]
        if suspects is not None:
            sides = [side.join(suspects, ["file", "node"], "left_semi") for side in sides]
        a, b = (
            side.groupBy("file", F.col(key).alias("node")).agg(F.array_sort(F.collect_list("digest")).alias(column))
            for side, column in zip(sides, ("left", "right"))
        )
        suspects = a.join(b, ["file", "node"], "full").filter(~F.col("left").eqNullSafe(F.col("right")))
        if level:
            suspects = suspects.select("file", "node")
    status = F.when(F.col("left").isNull(), "missing_left").when(F.col("right").isNull(), "missing_right").otherwise("changed")
    return suspects.select("file", F.col("node").alias("offset"), status.alias("status"))
