"""Cutting page records out of XML dump text.

A record starts at each occurrence of the literal start tag and ends at the
first end tag after it, both included, provided no other start tag comes
first; a start tag whose record is cut off by the end of the file, or by
another start tag, yields nothing.  Text between records is skipped.  Tags
are matched as literal text, so ``<page id="1">`` opens no record while the
``<page>`` inside ``<<page>`` does.  Nothing is decoded or trimmed.

Two inputs are supported:

* dump files, read by Spark's text source split on the start tag, which
  keeps the scan splittable across tasks at any file size;
* a table of dump lines (file, line number, text), where the records are
  found with line offsets from a two-level blocked prefix sum and tag events
  paired per block, so no window ever holds a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_TAG = "<page>"
END_TAG = "</page>"


def read_tagged_records(spark, path: str, start: str = START_TAG, end: str = END_TAG) -> DataFrame:
    """Records of the dump files under ``path``: (file_name, raw).

    Each chunk the text source returns follows one start tag and runs to the
    next; it holds a record when it contains the end tag.  The first chunk
    of a file (its preamble) follows no start tag and is never a record: it
    is the first row read from the split that begins at byte 0 of the file.
    """
    if start == end:
        raise ValueError("start and end tags must differ")
    chunks = spark.read.option("lineSep", start).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") == 0).alias("_head_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    preambles = chunks.where("_head_split").groupBy("file_name").agg(F.min("_row").alias("_row"))
    body = F.substring_index("value", end, 1)
    return (
        chunks.where(F.instr("value", end) > 0)
        .join(preambles, ["file_name", "_row"], "left_anti")
        .select("file_name", F.concat(F.lit(start), body, F.lit(end)).alias("raw"))
    )


def _tag_positions(line: Column, tag: str) -> Column:
    """0-based positions of every occurrence of ``tag`` in ``line``."""
    pieces = F.split(line, re.escape(tag), -1)
    n = F.size(pieces)
    width = len(tag)
    return F.when(
        n > 1,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda k: F.aggregate(F.slice(pieces, 1, k), F.lit(0), lambda acc, p: acc + F.length(p)) + (k - 1) * width,
        ),
    ).otherwise(F.array().cast("array<int>"))


def _exclusive_prefix(df: DataFrame, order: str, value: str, name: str, fan: int) -> DataFrame:
    """Per file, the sum of ``value`` over all rows before each row in ``order``.

    Two levels: a running sum inside groups of ``fan`` consecutive ``order``
    values, plus the summed totals of the earlier groups, so no window holds
    more than ``fan`` rows of a file or one row per group.
    """
    grp = F.floor(F.col(order) / F.lit(fan)).cast("bigint")
    df = df.withColumn("_grp", grp)
    inner = Window.partitionBy("file_name", "_grp").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_in", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    totals = df.groupBy("file_name", "_grp").agg(F.sum(value).alias("_tot"))
    outer = Window.partitionBy("file_name").orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_before", F.coalesce(F.sum("_tot").over(outer), F.lit(0))).drop("_tot")
    return (
        local.join(starts, ["file_name", "_grp"])
        .withColumn(name, F.col("_before") + F.col("_in"))
        .drop("_grp", "_in", "_before", value)
    )


def _next_value(df: DataFrame, order: str, value: str, name: str, fan: int) -> DataFrame:
    """Per file, the ``value`` of the next row in ``order`` (null for the last).

    Two levels as in :func:`_exclusive_prefix`: the next row inside a group
    of ``fan`` consecutive ``order`` values, else the first row of the next
    group that has rows.
    """
    df = df.withColumn("_grp", F.floor(F.col(order) / F.lit(fan)).cast("bigint"))
    inner = Window.partitionBy("file_name", "_grp").orderBy(order)
    local = df.withColumn("_nx", F.lead(value).over(inner))
    heads = df.groupBy("file_name", "_grp").agg(F.min(F.struct(order, value)).alias("_head"))
    outer = Window.partitionBy("file_name").orderBy("_grp")
    heads = heads.withColumn("_next_head", F.lead(F.col("_head")[value]).over(outer)).drop("_head")
    return (
        local.join(heads, ["file_name", "_grp"])
        .withColumn(name, F.coalesce("_nx", "_next_head"))
        .drop("_grp", "_nx", "_next_head", value)
    )


def records_from_lines(
    lines: DataFrame,
    start: str = START_TAG,
    end: str = END_TAG,
    block_lines: int = 4096,
) -> DataFrame:
    """Records of files stored one line per row: (file_name, start, raw).

    ``lines`` has (file_name, line_no, line); a file is its lines in line_no
    order joined by newlines.  ``start`` is the 0-based character offset of
    the record's start tag in its file.  Rows repeating a (file_name,
    line_no) are copies and count once.
    """
    if start == end:
        raise ValueError("start and end tags must differ")
    blk = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint")
    base = lines.select("file_name", "line_no", "line").withColumn("blk", blk)

    # 1. Character offset of every line: running sum inside a block of
    #    lines, plus the summed length of all earlier blocks of the file.
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no")
    dedup = base.withColumn("_prev", F.lag("line_no").over(in_block)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no"))
    ).drop("_prev")
    size = F.length("line") + F.lit(1)
    in_block_after = Window.partitionBy("file_name", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = dedup.withColumn("_loff", F.coalesce(F.sum(size).over(in_block_after), F.lit(0)))
    block_sizes = local.groupBy("file_name", "blk").agg(F.sum(size).alias("_bsize"))
    block_offsets = _exclusive_prefix(block_sizes, "blk", "_bsize", "_boff", block_lines)
    offs = local.join(block_offsets, ["file_name", "blk"]).withColumn("off", F.col("_boff") + F.col("_loff")).drop(
        "_boff", "_loff"
    )

    # 2. Tag events: (file, blk, off, kind, line_no), kind 1 = start, 0 = end.
    tagged = offs.where(F.col("line").contains(start) | F.col("line").contains(end))
    starts = tagged.select(
        "file_name", "blk", "line_no", "off", F.explode(_tag_positions(F.col("line"), start)).alias("p"), F.lit(1).alias("kind")
    )
    ends = tagged.select(
        "file_name", "blk", "line_no", "off", F.explode(_tag_positions(F.col("line"), end)).alias("p"), F.lit(0).alias("kind")
    )
    events = starts.unionByName(ends).select(
        "file_name", "blk", "line_no", (F.col("off") + F.col("p")).alias("pos"), "kind"
    )

    # 3. The event after each start: inside the block, or the first event of
    #    the next block that has events.
    ev = F.struct("pos", "kind", "line_no")
    by_pos = Window.partitionBy("file_name", "blk").orderBy("pos")
    with_next = events.withColumn("_next", F.lead(ev).over(by_pos))
    firsts = events.groupBy("file_name", "blk").agg(F.min(ev).alias("_first"))
    firsts = _next_value(firsts, "blk", "_first", "_next_block", block_lines)
    paired = (
        with_next.where(F.col("kind") == 1)
        .join(firsts, ["file_name", "blk"], "left")
        .withColumn("_nx", F.coalesce("_next", "_next_block"))
        .where(F.col("_nx.kind") == 0)
        .select(
            "file_name",
            F.col("pos").alias("start"),
            (F.col("_nx.pos") + F.lit(len(end))).alias("stop"),
            F.col("line_no").alias("first_line"),
            F.col("_nx.line_no").alias("last_line"),
        )
    )

    # 4. Text of each record: its lines, cut at both ends, joined by newlines.
    spans = paired.select(
        "file_name", "start", "stop", "first_line", "last_line",
        F.explode(F.sequence("first_line", "last_line")).alias("line_no"),
    )
    pieces = spans.join(offs.select("file_name", "line_no", "line", "off"), ["file_name", "line_no"]).select(
        "file_name",
        "start",
        "line_no",
        F.substr(
            "line",
            F.greatest(F.col("start") - F.col("off"), F.lit(0)) + F.lit(1),
            F.least(F.col("stop") - F.col("off"), F.length("line")) - F.greatest(F.col("start") - F.col("off"), F.lit(0)),
        ).alias("piece"),
    )
    return pieces.groupBy("file_name", "start").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "piece"))), lambda x: x["piece"]), "\n"
        ).alias("raw")
    )
