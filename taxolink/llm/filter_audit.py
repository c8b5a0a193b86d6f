"""How text filters interact: what each removes, alone and in every order with the others.

Filters look at whole texts (null text counts as empty; words are runs without white space,
compared with case)::

    A  fewer than 100 words
    B  fewer than 80 distinct words in a hundred
    C  more than 10 capitals A-Z in a hundred characters
    D  a character of # $ % & * |
    E  the same text as a document with a smaller id, whether or not that one is kept

A document's *mask* says which filters it fails.  All reports follow from how many documents
of each part have which mask, so the corpus is read once and never filtered in 120 orders.

Filters A to D need the text alone.  E depends on every other document, and files arrive in
any order.  Documents are therefore read as a stream of micro-batches.  Spark's state store
keeps the smallest id of every distinct text.  When a smaller one arrives, the mask that the
earlier document got as the first of its text is taken back from its part's counters.

Two things keep the state cheap.  A batch is first reduced to the first documents of each
text, so a text with very many copies adds one row a batch.  And texts share state entries
by hash, about ``TEXTS`` each, so that a task updates many at a time.

Rows with the same text and the same id are no copies of each other.  A null id counts as
greater than all others.  A null language is the part ''.  Documents without a label are
neither good nor toxic; labels of one id are taken together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from taxolink.llm.common import let, split_words, stored
from taxolink.session import work_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Micro-batches that the files are dealt into.
BATCHES = 4
#: Distinct texts per state entry.
TEXTS = 1000
_LAST_ID = 2**63 - 1
_KINDS = ["part", "mask", "good", "toxic"]


def failed_filters(text: Column) -> Column:
    """Mask of the filters A to D that a text fails; filter number n is worth 2**n."""
    letters = F.char_length(text)
    capitals = letters - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    few = lambda words: F.when(F.size(words) < 100, 1).otherwise(0)
    repetitive = lambda words: F.when(100 * F.size(F.array_distinct(words)) < 80 * F.size(words), 2).otherwise(0)
    return (
        let(split_words(text), lambda words: few(words) + repetitive(words))
        + F.when(100 * capitals > 10 * letters, 4).otherwise(0)
        + F.when(text.rlike(r"[#$%&*|]"), 8).otherwise(0)
    )


def _to_bytes(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _track_firsts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes as the documents with the smallest id of their text become known.

    Rows are (digest, doc_id, *kinds, n); the state holds those with the smallest id.
    """
    arrived = pd.concat(batches)[["digest", "doc_id", *_KINDS, "n"]]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else arrived.iloc[:0]
    rows = pd.concat([held, arrived])
    firsts = rows[rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")]
    state.update((_to_bytes(firsts),))
    changes = pd.concat([firsts, held.assign(n=-held["n"])]).groupby(_KINDS, as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def _run(stream: DataFrame, checkpoint: str, **options) -> None:
    """Process all that has arrived, in micro-batches, and stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer = writer.foreachBatch(options["each"]) if "each" in options else writer.format("parquet").option("path", options["path"])
    writer.start().awaitTermination()


def _arriving(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """The Parquet files below ``path`` as a stream of about ``batches`` micro-batches."""
    files = spark.read.option("recursiveFileLookup", True).parquet(path)
    per_batch = max(math.ceil(len(files.inputFiles()) / batches), 1)
    return spark.readStream.schema(files.schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", per_batch).parquet(path)


def _batch_reducer(labels: DataFrame, work: str) -> Callable[[DataFrame, int], None]:
    """Write how many documents of each kind a batch has, and the first ones of each of its texts."""

    def reduce(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        folder = lambda name: f"{work}/{name}/{number}"
        batch.join(labels, "doc_id", "left").na.fill(False, ["good", "toxic"]).write.mode("overwrite").parquet(folder("rows"))
        rows = spark.read.parquet(folder("rows")).withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)))
        rows.groupBy(*_KINDS).agg(F.count("*").alias("n")).coalesce(1).write.mode("overwrite").parquet(folder("seen"))
        least = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        firsts = rows.join(least, ["digest", "doc_id"], "left_semi").groupBy("digest", "doc_id", *_KINDS).agg(F.count("*").alias("n"))
        firsts.write.mode("overwrite").parquet(folder("firsts"))

    return reduce


def count_masks(spark: SparkSession, path: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(part, mask, good, toxic, n) of the documents in the Parquet files at ``path``."""
    work = work_dir(spark, "filter_audit")
    is_one = lambda c: F.coalesce(F.max(F.col(c)) == 1, F.lit(False)).alias(c)
    marks = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic")).withColumnRenamed("quality", "good")
    text = F.coalesce("text", F.lit(""))
    masked = _arriving(spark, path, batches).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    _run(masked, f"{work}/reading", each=_batch_reducer(stored(marks, "labels"), work))
    seen = spark.read.option("recursiveFileLookup", True).parquet(f"{work}/seen")

    entries = math.ceil(spark.read.parquet(path).count() / TEXTS) or 1
    firsts = _arriving(spark, f"{work}/firsts", batches).withColumn("entry", F.pmod(F.xxhash64("digest"), F.lit(entries)))
    kinds = "part string, mask int, good boolean, toxic boolean, n long"
    changes = firsts.groupBy("entry").applyInPandasWithState(_track_firsts, kinds, "firsts binary", "append", GroupStateTimeout.NoTimeout)
    _run(changes, f"{work}/tracking", path=f"{work}/changes")
    first = spark.read.schema(kinds).parquet(f"{work}/changes")

    copies = seen.union(first.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask") + COPY)
    return first.union(copies).groupBy(*_KINDS).agg(F.sum("n").alias("n")).filter("n > 0")


def _steps(spark: SparkSession) -> DataFrame:
    """What happens to every mask at every step of every order of the filters."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            for mask in range(1 << len(FILTERS)):
                rows.append((mask, order, step, letter, bool(mask & own), bool(mask & before), mask == own))
            before |= own
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, letter string, fails boolean, gone boolean, only boolean")


def filter_interactions(masks: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, per part; see the columns.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that
    fail its filter but went earlier, ``unique_fails`` those that fail no other filter.
    ``good_lost`` and ``toxic_lost`` count labelled ones among the removed.  ``shapley`` adds up
    what the filter removes over all orders, wherever it stands.
    """
    n = F.col("n")
    count = lambda condition, name: F.sum(F.when(condition, n).otherwise(0)).alias(name)
    removed = F.col("fails") & ~F.col("gone")
    steps = (
        masks.join(F.broadcast(_steps(masks.sparkSession)), "mask")
        .groupBy("part", "filter_order", "step", "letter")
        .agg(
            count(~F.col("fails") & ~F.col("gone"), "kept"),
            count(removed, "removed"),
            count(F.col("fails") & F.col("gone"), "redundant"),
            count(F.col("only"), "unique_fails"),
            count(removed & F.col("good"), "good_lost"),
            count(removed & F.col("toxic"), "toxic_lost"),
        )
    )
    filters = Window.partitionBy("part", "letter")
    return steps.withColumn("shapley", F.sum("removed").over(filters)).drop("letter")
