"""Incremental jobs over tables that arrive as a stream of Parquet files.

Every job reads its source folder with Structured Streaming, keeps its
progress in ``checkpoint``; the last two update stored tables below ``out``:

* graph and in-degrees: running page and link counts in Spark's state store;
  late records count whenever they arrive;
* filter counts: running counts per (snapshot, revision day);
* matrix product: operand cells merged by greatest value; a batch builds only
  the terms that its cells bring, and the product is read from their sums;
* dump scan: per file, the text of the one record still open is kept as
  stream state, so records are emitted once their end tag arrives.

With ``trigger_available_now`` (the default) a call processes what has
arrived and returns; a later call with the same folders resumes from the
checkpoint without losing or repeating a batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taxolink.operators import graph as G
from taxolink.operators import matrix as M
from taxolink.operators import records as R
from taxolink.sources import dump as D
from taxolink.sources import matrix_io as IO
from taxolink.session import numbered_folders
from taxolink.streaming import counts as C
from taxolink.streaming import versioned as V


def _source(spark: SparkSession, source: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run_batches(stream: DataFrame, apply, checkpoint: str, available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- link graph


_EDGE = ["src", "dst"]


def stored_graph(spark: SparkSession, checkpoint: str) -> G.LinkGraph:
    """The graph as the last finished batch left it."""
    return G.LinkGraph.from_counts(C.read_counts(spark, _EDGE, checkpoint).withColumnRenamed("n", "c"))


def stream_graph(spark: SparkSession, source: str, schema: StructType, checkpoint: str, files_per_batch: int = 1) -> G.LinkGraph:
    """Build the link graph from page records arriving as files in ``source``."""
    links = G.link_rows(G.accepted_links(_source(spark, source, schema, files_per_batch)))
    return G.LinkGraph.from_counts(C.update_counts(links, _EDGE, checkpoint).withColumnRenamed("n", "c"))


# ---------------------------------------------------------------- filter counts


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_filter_counts(spark: SparkSession, source: str, schema: StructType, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving and accepted records per snapshot and UTC revision day."""
    stream = _source(spark, source, schema, files_per_batch)
    accepted = (R.rejection_reason() == "accepted").alias("accepted")
    judged = stream.select("dump_id", _utc_day(F.col("rev_ts")).alias("day"), accepted)
    counts = C.update_counts(judged, ["dump_id", "day", "accepted"], checkpoint)
    return counts.groupBy("dump_id", "day").agg(
        F.sum("n").alias("n_records"), F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("accepted")
    )


# ---------------------------------------------------------------- matrix product


_CELL = ["problem_id", "i", "j"]
_PRODUCT = (["problem_id"], "k", "i", "j")


def _operands(cells: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored cells inside their problem's shape: (problem_id, i, k, x, ...) and (problem_id, k, j, y, ...)."""
    live = M.clip_to_shape(cells, problems)
    left, right = live.where(F.col("side") == M.LEFT), live.where(F.col("side") == M.RIGHT)
    marks = ["since", "given"]
    a = left.select("problem_id", "i", F.col("j").alias("k"), F.col("v").alias("x"), *marks)
    return a, right.select("problem_id", F.col("i").alias("k"), "j", F.col("v").alias("y"), *marks)


def _merge_cells(spark: SparkSession, entries: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Operand cells with their greatest value, the batch that brought it (since) and the first with the cell (given)."""
    number = F.lit(batch_id).cast("long")
    rows = M.dedupe_cells(M.split_operands(entries)).drop("n_lines").withColumns({"since": number, "given": number})
    before = V.read(spark, path, V.latest(spark, path, before=batch_id))
    if before is not None:
        best = F.max(F.struct("v", (-F.col("since")).alias("since"))).alias("best")
        merged = before.unionByName(rows).groupBy("problem_id", "side", "i", "j").agg(best, F.min("given").alias("given"))
        rows = merged.select("problem_id", "side", "i", "j", "best.v", (-F.col("best.since")).alias("since"), "given")
    V.write(rows, path, batch_id)
    return V.read(spark, path, batch_id)


def _totals(sums: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """The sums of all terms of every output cell; where an operand's value was replaced they are added up anew."""
    merged = M.merged_sums(sums, _CELL, [F.max("stale").alias("stale")]).checkpoint()
    anew = M.term_sums(a, b, *_PRODUCT, cells=merged.where("stale").select(*_CELL))
    return merged.where("not stale").drop("stale").unionByName(anew)


def update_product(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, problems: DataFrame) -> None:
    """Merge one batch of entry lines and add the terms that it brings to the sums of the product cells."""
    if batch_id not in numbered_folders(spark, f"{out}/quarantine", "batch"):
        IO.quarantine(batch).select("problem_id", "line", "reason").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}"
        )
    cells = _merge_cells(spark, IO.read_matrix_entries(batch), batch_id, f"{out}/cells")
    a, b = _operands(cells, problems)
    fresh = F.col("since") == batch_id
    stale = (F.col("given") < batch_id).alias("stale")
    new_a, new_b = a.where(fresh).select("problem_id", "i", "k", "x", stale), b.where(fresh).select("problem_id", "k", "j", "y", stale)
    a, b = a.drop("given"), b.drop("given")
    # Every new cell meets all cells of the other side, and no two cells meet twice.
    added = lambda left, right: M.term_sums(left, right, *_PRODUCT, more=[F.max("stale").alias("stale")])
    sums = added(new_a, b.drop("since")).unionByName(added(a.where(~fresh).drop("since"), new_b))
    if V.is_whole(batch_id):
        before = V.read_parts(spark, f"{out}/sums", before=batch_id)
        sums = sums if before is None else before.unionByName(sums)
        sums = _totals(sums, a.drop("since"), b.drop("since")).withColumn("stale", F.lit(False))
    V.write(sums, f"{out}/sums", batch_id)


def stored_product(spark: SparkSession, out: str, problems: DataFrame) -> DataFrame:
    """(problem_id, i, j, v): the non-zero product cells as the last finished batch left them."""
    cells = V.read(spark, f"{out}/cells", V.latest(spark, f"{out}/sums"))
    a, b = (side.drop("since", "given") for side in _operands(cells, problems))
    totals = _totals(V.read_parts(spark, f"{out}/sums"), a, b)
    return M.settled(totals, a, b, *_PRODUCT).where(F.col("v") != 0).drop("n_terms")


def stream_matrix_multiply(
    spark: SparkSession,
    source: str,
    problems: DataFrame,
    checkpoint: str,
    out: str,
    files_per_batch: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Keep every problem's product current as entry lines arrive.

    Returns (product cells, quarantined lines).
    """
    schema = StructType([StructField("problem_id", LongType()), StructField("line", StringType())])
    stream = _source(spark, source, schema, files_per_batch)
    _run_batches(stream, lambda b, i: update_product(spark, b, i, out, problems), checkpoint)
    return stored_product(spark, out, problems), spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- dump scan

RECORD_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("start", LongType()), StructField("raw", StringType())]
)
_SCAN_STATE = StructType(
    [
        StructField("next_offset", LongType()),
        StructField("last_line", LongType()),
        StructField("open_start", LongType()),
        StructField("open_text", StringType()),
    ]
)


def _scan_file(key, chunks, state):
    """Cut the records of one file out of its newly arrived lines.

    The state holds the offset of the next line, the last line number seen
    and the text of the one record still open (from its start tag on).
    """
    (file_name,) = key
    if state.exists:
        next_offset, last_line, open_start, open_text = state.get
    else:
        next_offset, last_line, open_start, open_text = 0, 0, -1, ""
    lines = pd.concat(list(chunks), ignore_index=True)
    lines = lines[lines["line_no"] > last_line].drop_duplicates("line_no").sort_values("line_no")
    parts = [open_text] if open_start >= 0 else []
    base = open_start if open_start >= 0 else next_offset
    for text in lines["line"]:
        parts.append(text + "\n")
        next_offset += len(text) + 1
    if len(lines):
        last_line = int(lines["line_no"].iloc[-1])
    buf = "".join(parts)
    out_start, out_raw = [], []
    open_start, open_text = -1, ""
    pos = buf.find(D.START_TAG)
    while pos >= 0:
        nxt = buf.find(D.START_TAG, pos + 1)
        end = buf.find(D.END_TAG, pos + len(D.START_TAG))
        if end >= 0 and (nxt < 0 or end < nxt):
            out_start.append(base + pos)
            out_raw.append(buf[pos : end + len(D.END_TAG)])
        elif nxt < 0:
            open_start, open_text = base + pos, buf[pos:]
        pos = nxt
    state.update((next_offset, last_line, open_start, open_text))
    yield pd.DataFrame({"file_name": [file_name] * len(out_start), "start": out_start, "raw": out_raw})


def stream_dump_scan(
    spark: SparkSession, source: str, checkpoint: str, out: str, files_per_batch: int = 1
) -> DataFrame:
    """Records of dump files whose lines arrive in line order, file by file."""
    schema = StructType(
        [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
    )
    lines = _source(spark, source, schema, files_per_batch)
    records = lines.groupBy("file_name").applyInPandasWithState(
        _scan_file, RECORD_SCHEMA, _SCAN_STATE, "append", GroupStateTimeout.NoTimeout
    )
    query = (
        records.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(RECORD_SCHEMA).parquet(out)
