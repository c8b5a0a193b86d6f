"""Near-duplicate documents by a set-similarity join over fragments of the n-gram order.

A document is its set of 5-word shingles, and documents with equal sets are one
text.  All shingles are ordered by rarity and the order is cut into fragments; the
overlap of two texts is counted in every fragment on its own and summed per pair.

Only pairs that could be linked are counted:

* Under any order of the shingles, linked texts share one of their first (the prefix,
  a fifth of the set), and few shingles of a text are missing from a linked one.  A
  first screen therefore counts shingles of low hash alone.  A text with too many of
  them that no other text has is alone.  This settles most texts.
* The whole sets of the others are read again and ordered by rarity.  Their prefixes
  bring candidates together.
* Wanted are groups, not all links.  Each prefix group is first compared with its
  most typical member.  Then only pairs that still lie in different groups are
  compared, so a group of n copies costs about n comparisons, not n * n.

A text of fewer than five words is one shingle; null text and text without words has
none and is linked with nothing.  Rows that repeat a doc_id each keep their own text.
Texts found only in rows without a doc_id are not compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxolink.llm.common import ascii_lower, broadcast_up_to, let, split_words, stored
from taxolink.operators.components import connected_components

SHINGLE = 5
#: Linked from ``PERCENT * union <= 100 * intersection`` on.
PERCENT = 80
FRAGMENTS = 4
#: Hashes below this one are low: two fifths of them, twice what a prefix needs.
LOW = -(2**63) + 2 * 2**64 // 5
#: Most ids of candidate texts that are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def shingles(text: Column) -> Column:
    """Distinct hashes of the runs of ``SHINGLE`` words."""

    def runs(words: Column) -> Column:
        several = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))),
            lambda i: F.xxhash64(*(F.try_element_at(words, i + k) for k in range(1, SHINGLE + 1))),
        )
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(F.array_distinct(several))

    return let(split_words(ascii_lower(text)), runs)


def _needed(size: Column) -> Column:
    """Smallest overlap that a set of ``size`` shares with any linked set."""
    return F.ceil(size * PERCENT / 100)


def _prefix(size: Column) -> Column:
    """How many first shingles of a set of ``size`` meet those of every linked set."""
    return (size - _needed(size) + 1).cast("int")


def _enough(overlap: Column, a_size: Column, b_size: Column) -> Column:
    return 100 * overlap >= PERCENT * (a_size + b_size - overlap)


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, id (hash of the set, null if empty), size and grams (sorted)."""
    sets = docs.select("doc_id", F.sort_array(shingles(F.col("text"))).alias("grams"))
    size = F.size("grams")
    return sets.select("doc_id", F.when(size > 0, F.xxhash64("grams")).alias("id"), size.alias("size"), "grams")


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their overlap, counted per fragment and summed, and ``linked``."""
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("a_grams"), F.col("size").alias("a_size"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("b_grams"), F.col("size").alias("b_size"))
    overlap = F.sum(F.size(F.array_intersect("a_grams", "b_grams"))).alias("overlap")
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy("a", "b", "a_size", "b_size").agg(overlap)
    return counted.select("a", "b", "overlap", _enough(F.col("overlap"), F.col("a_size"), F.col("b_size")).alias("linked"))


def _not_alone(low: DataFrame) -> DataFrame:
    """Texts that may have a linked one: id and doc_id, of ``low`` (doc_id, id, size, grams of low hash)."""
    grams = low.select("id", F.explode("grams").alias("gram"))
    repeated = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), "repeated_shingles")
    found = grams.join(repeated, "gram").groupBy("id").agg(F.count("*").alias("found"))
    texts = low.groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.sum(F.size("grams")).alias("counted"), F.count("*").alias("copies")
    )
    # Each copy of a text counts its shingles once more.
    alone = F.col("counted") - F.coalesce("found", F.lit(0))
    may_link = alone < F.col("copies") * _prefix(F.col("size"))
    return texts.filter("doc_id is not null").join(found, "id", "left").filter(may_link).select("id", "doc_id")


def _links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all linked ``texts`` (id, doc_id), though not every link."""
    wanted = stored(texts.select("doc_id").distinct(), "candidate_ids")
    whole = _sets(docs.join(broadcast_up_to(wanted, BROADCAST_IDS), "doc_id", "left_semi"))
    whole = stored(whole.select("id", "size", "grams").dropDuplicates(["id"]), "whole_sets")
    grams = whole.select("id", "size", F.explode("grams").alias("gram"))
    shared = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1"), "shared_shingles")
    # What is left is few: texts that consist mostly of shingles found elsewhere.
    sets = grams.join(shared, "gram").groupBy("id", "size").agg(F.collect_list(F.struct("n", "gram")).alias("grams"))
    sets = stored(
        sets.filter(F.size("grams") >= _needed(F.col("size")))
        .withColumn("shared", F.size("grams"))
        .withColumn("weight", F.aggregate("grams", F.lit(0.0), lambda total, g: total + g["n"]) / F.col("size"))
        .withColumn("grams", F.array_sort("grams")),
        "candidate_texts",
    )
    # Fragments follow the order by rarity: shingles of one fragment are four times as frequent as those before.
    level = lambda g: F.least(F.floor(F.log2(g["n"].cast("double")) / 2), F.lit(FRAGMENTS - 1)).cast("int")
    fragments = stored(
        sets.select("id", "size", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment"), "grams")
        .withColumn("grams", F.transform(F.filter("grams", lambda g: level(g) == F.col("fragment")), lambda g: g["gram"]))
        .filter(F.size("grams") > 0),
        "fragments",
    )
    # Rarest first: shingles of this text alone come before all shared ones and take their part of the prefix.
    left = _prefix(F.col("size")) - (F.col("size") - F.col("shared"))
    entries = stored(
        sets.select("id", "weight", F.explode(F.slice("grams", F.lit(1), left)).alias("g")).select(
            "id", "weight", F.col("g.gram").alias("gram")
        ),
        "prefixes",
    )

    typical = entries.groupBy("gram").agg(F.max_by("id", F.struct("weight", "id")).alias("a"), F.count("*").alias("n"))
    stars = entries.join(typical.filter("n > 1").drop("n"), "gram").filter("a <> id").select("a", F.col("id").alias("b")).distinct()
    stars = stored(_overlaps(stars, fragments), "star_overlaps")
    links = stars.filter("linked").select("a", "b")

    groups = stored(connected_components(links), "groups")
    # Every pair that shares a prefix shingle was compared with the same typical text, which now brings it together once.
    labelled = stored(
        stars.select("a", F.col("b").alias("id"), "overlap")
        .join(sets.select("id", "size", "shared"), "id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select("a", "id", "size", "shared", "overlap", F.coalesce("component", "id").alias("group")),
        "labelled_texts",
    )
    per_group = labelled.groupBy("a", "group").agg(F.count("*").alias("n"))
    main = per_group.groupBy("a").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
    # Sizes of linked texts differ by a quarter at most, so they lie in the same class or in neighbouring ones.
    size_class = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    open_texts = stored(labelled.join(main.filter("groups > 1"), "a").withColumn("class", size_class), "open_texts")
    x = open_texts.filter("group <> main").alias("x")
    y = open_texts.withColumn("class", F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1))).alias("y")
    # Two texts share at most what both share with the typical one, and what both have besides.
    most = F.least("x.overlap", "y.overlap") + F.least(F.expr("x.shared - x.overlap"), F.expr("y.shared - y.overlap"))
    apart = (
        x.join(
            y,
            F.expr("x.a = y.a and x.class = y.class and x.group <> y.group and (y.group = y.main or x.id < y.id)")
            & _enough(most, F.col("x.size"), F.col("y.size")),
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )
    return links.union(_overlaps(apart, fragments).filter("linked").select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id of its group)."""
    docs = docs.select("doc_id", "text")
    low = stored(_sets(docs).withColumn("grams", F.filter("grams", lambda gram: gram < LOW)), "shingle_sets")
    keyed, low = low.drop("grams"), low.filter("size > 0")
    groups = stored(connected_components(_links(docs, _not_alone(low))), "text_groups")
    texts = keyed.filter("doc_id is not null and size > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
    named = stored(
        texts.join(groups, F.col("id") == F.col("node"), "left").select("id", "doc_id", F.coalesce("component", "id").alias("group")),
        "texts",
    )
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return keyed.join(named.drop("doc_id").join(smallest, "group"), "id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest doc_id stays, columns unchanged."""
    copies = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
