"""The nearest names within two edits, found by an index instead of comparing all pairs.

An edit inserts, deletes or replaces a character.  Two names within k edits become equal
when at most k characters are deleted from each.  So both sides list their variants with up
to k deletions, and only names that share a variant are compared.  Names are matched with 0,
then 1, then 2 edits, each time only those that have no match yet, as the variants for 2 edits
are many.

The variants of a long name would take too much room.  A name of more than ``LONG`` characters
is instead cut into k + 1 pieces, one of which k edits must leave whole and move by k places at
most.  The other side looks for it there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxolink.session import setting

#: Longest name that is indexed by variants.
LONG = 60


def _deletions(name: Column) -> Column:
    """``name`` and all variants with one character less."""
    shorter = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
    places = F.when(F.char_length(name) > 0, F.sequence(F.lit(1), F.char_length(name))).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(name), F.transform(places, shorter))


def _variants(name: Column, edits: int) -> Column:
    found = _deletions(name)
    for _ in range(edits - 1):
        found = F.flatten(F.transform(found, _deletions))
    return F.array_distinct(found)


def _piece(name: Column, length: Column, n: Column, pieces: int, shift: Column | int = 0) -> Column:
    """Piece ``n`` of a name of ``length`` characters, looked for ``shift`` places further on.

    The piece carries the length and its number, so that it meets only the same piece.
    """
    start = F.floor(length * n / pieces).cast("int")
    size = F.floor(length * (n + 1) / pieces).cast("int") - start
    place = start + shift + 1
    text = F.when(place >= 1, F.substring(name, place, size))
    return F.concat_ws("\n", length.cast("string"), n.cast("string"), text)


def _pieces_within(name: Column, edits: int) -> Column:
    """Pieces that names of more than ``LONG`` characters within ``edits`` of this one may have."""
    around = F.sequence(F.lit(-edits), F.lit(edits))
    numbers = F.sequence(F.lit(0), F.lit(edits))
    per_length = lambda d: F.flatten(
        F.transform(numbers, lambda n: F.transform(around, lambda shift: _piece(name, F.char_length(name) + d, n, edits + 1, shift)))
    )
    return F.array_distinct(F.flatten(F.transform(F.filter(around, lambda d: F.char_length(name) + d > LONG), per_length)))


def _keys(name: Column, edits: int, indexed: bool) -> Column:
    """What names within ``edits`` of each other share, for the side in the index or the other."""
    none = F.array().cast("array<string>")
    length = F.char_length(name)
    if indexed:
        pieces = F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda n: _piece(name, length, n, edits + 1))
        return F.when(length > LONG, pieces).otherwise(_variants(name, edits))
    short = F.when(length <= LONG + edits, _variants(name, edits)).otherwise(none)
    return F.concat(short, F.when(length > LONG - edits, _pieces_within(name, edits)).otherwise(none))


def nearest_names(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """(name, near, distance): the names in ``known`` at the least distance, if that is ``most`` or less.

    Both tables have a column ``name`` without repeats or nulls.  Equally near ones all count.

    Keys are shuffled as hashes, since the distance of every pair is checked anyway.  The variants
    take far more room than the names that they come from, from which Spark estimates their size,
    so tables are merged and never broadcast through the driver.
    """
    with setting(names.sparkSession, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        known = known.select(F.col("name").alias("near"))
        found = names.join(known, names["name"] == known["near"]).select("name", "near", F.lit(0).alias("distance")).checkpoint()
        left = names.select("name").join(found, "name", "left_anti").checkpoint()
        for edits in range(1, most + 1):
            index = known.select("near", F.explode(_keys(F.col("near"), edits, True)).alias("key")).select("near", F.xxhash64("key").alias("key"))
            sought = left.select("name", F.explode(_keys(F.col("name"), edits, False)).alias("key")).select("name", F.xxhash64("key").alias("key"))
            pairs = sought.join(index, "key").select("name", "near").distinct()
            close = pairs.where(F.levenshtein("name", "near") <= edits).withColumn("distance", F.lit(edits)).checkpoint()
            found = found.unionByName(close)
            left = left.join(close, "name", "left_anti").checkpoint()
    return found
