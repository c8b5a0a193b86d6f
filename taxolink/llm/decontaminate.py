"""Find benchmark text in documents by a prefix-filtered set join.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with fewer
words is one window.  A document can hold a window only if it holds the
window's rarest word, so that word alone (the window's prefix in order of
rarity) joins items with documents.  Neighbouring windows with the same rarest word
are one stretch of the item.  Where its word matches, the stretch is laid beside the
document's words and its windows are compared with them at once, so the texts are
neither sorted nor sent between executors.

Null text has no words.  Repeated rows of a document each get their own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxolink.llm.common import ascii_lower, broadcast_up_to, split_words, stored

WINDOW = 13
#: Words are runs of a-z, 0-9 and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest number of stretches (about 300 bytes each) or document ids that is broadcast.
BROADCAST_ROWS = 200_000


def benchmark_words(text: Column) -> Column:
    return split_words(ascii_lower(text), NOT_WORD)


def _stretches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of items by their rarest word: word, item_id, stretch (the windows' words), at (the word's place in it)."""
    placed = items.select("item", F.size("item_words").alias("length"), F.posexplode("item_words").alias("at", "word"))
    vocabulary = stored(placed.select("word").distinct(), "benchmark_words")
    counts = (
        docs.select(F.explode(benchmark_words(F.col("text"))).alias("word"))
        .join(broadcast_up_to(vocabulary, BROADCAST_ROWS), "word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    ranked = placed.join(counts, "word", "left").withColumn("rank", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at"))
    window = Window.partitionBy("item").orderBy("at").rowsBetween(0, WINDOW - 1)
    prefixes = (
        ranked.withColumn("rarest", F.min("rank").over(window))
        .filter((F.col("at") == 0) | (F.col("at") + WINDOW <= F.col("length")))
        .filter(F.col("rarest.n") > 0)
        .groupBy("item", F.col("rarest.word").alias("word"), F.col("rarest.at").alias("prefix_at"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    stretch = F.slice("item_words", F.col("first") + 1, F.col("last") - F.col("first") + WINDOW)
    return prefixes.join(items, "item").select("word", "item_id", stretch.alias("stretch"), (F.col("prefix_at") - F.col("first")).alias("at"))


def _covered(words: Column, item_words: Column, shift: Column) -> Column:
    """Places in the document that a window of the item covers when moved by ``shift``."""
    size = F.least(F.size(item_words), F.lit(WINDOW))
    starts = F.filter(
        F.sequence(F.lit(0), F.size(item_words) - size),
        lambda i: (shift + i >= 0)
        & (shift + i + size <= F.size(words))
        & (F.slice(words, F.greatest(shift + i, F.lit(0)) + 1, size) == F.slice(item_words, i + 1, size)),
    )
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(shift + i, shift + i + size - 1))))


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text with benchmark words: doc_id, copy (a hash of the text), n_words, n_hit, items."""
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark_items",
    )
    stretches = stored(_stretches(docs, items), "benchmark_stretches")
    key = ["doc_id", "copy"]
    words = docs.select("doc_id", F.xxhash64("text").alias("copy"), benchmark_words(F.col("text")).alias("words"))
    # The outer form adds no filter that would split every text once more.
    placed = words.select(*key, "words", F.posexplode_outer("words").alias("pos", "word"))
    if stretches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        met = placed.join(F.broadcast(stretches), "word")
    else:
        # Too many to send to every executor: words travel alone and meet their text again afterwards.
        met = placed.drop("words").join(stretches, "word").join(words.distinct(), key)
    shift, length = F.col("pos") - F.col("at"), F.size("stretch")
    size = F.least(length, F.lit(WINDOW))
    before, after = F.least(shift, F.lit(0)), F.greatest(shift, F.lit(0))
    beside = (
        met.filter((shift + length >= size) & (shift + size <= F.size("words")))
        .select(*key, F.size("words").cast("long").alias("n_words"), "item_id", "stretch", before.alias("before"), after.alias("after"),
                F.slice("words", after + 1, length + before).alias("facing"))
    )
    at = F.transform(_covered(F.col("facing"), F.col("stretch"), F.col("before")), lambda i: i + F.col("after"))
    return (
        beside.select(*key, "n_words", "item_id", at.alias("at"))
        .groupBy(*key, "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.size("at") > 0, F.col("item_id")))).alias("items"),
        )
        # Filtered only here: as part of the join, this test would make Spark copy the whole text for each of its words.
        .filter(F.col("n_hit") > 0)
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, items (sorted ids of the items found).

    ``n_hit`` counts the document's words inside any occurrence of a window.
    """
    found = _found(docs, benchmark).drop("n_words")
    n_words = F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words")
    return (
        docs.select("doc_id", F.xxhash64("text").alias("copy"), n_words)
        .join(found, ["doc_id", "copy"], "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def is_contaminated() -> Column:
    """At least one word in twenty lies in benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds too little benchmark text, columns unchanged."""
    bad = stored(_found(docs, benchmark).filter(is_contaminated()).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_up_to(bad, BROADCAST_ROWS), "doc_id", "left_anti")
