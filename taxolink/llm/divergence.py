"""Which sources write unlike the others of their language, and in which terms they do.

A term is a run of letters and non-ASCII characters with A-Z lower-cased.  Each
language keeps the terms that enough of its documents have.  A source and its whole
language give every kept term a share in billionths, with two occurrences added to
each count::

    p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))

N counts all kept occurrences there and V the kept terms.  Two shares p and q differ
by ``floor((p - q)**2 / (p + q))``.  All of this is whole-number arithmetic, so the
order in which Spark adds things up changes nothing.

*Pairs of sources* differ by the sum over all kept terms.  Most terms are missing in
most sources, and all terms missing in a source have the same share there.  The sum is
therefore taken as if both sources had no term at all, and corrected for the terms of
each and of both, so only terms that two sources share meet in a join.

*The top terms of a source* are those its language uses least by comparison.  The
difference rises with the count in the source and falls with the count in the language.
A term that k others beat in both counts and in name order can't be among the first k,
whatever the totals are.  Every partition keeps only the terms that fewer than k others
beat there (its skyband); these are merged per source and ranked exactly.

Null text, language and source count as empty, and an empty text still makes its source
occur.  Repeated rows count as often as they occur; other columns are ignored.  No
documents give no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxolink.llm.common import stored

#: Documents of a language that a term must be in.
MIN_DOCUMENTS = 10
#: Terms listed per source.
TOP_TERMS = 10
#: Terms that one task counts before it hands them to Spark.
HELD_TERMS = 1_000_000
#: Rows that one task gathers before it reduces them to their skybands.
HELD_ROWS = 400_000

# Every byte of a separator becomes a space, and A-Z lower case.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of (lang, source, text); the empty term stands for the source itself."""
    words: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), n in words.items():
            docs = documents[lang, source]
            terms = [b"", *n]
            yield pa.record_batch(
                {
                    "lang": pa.repeat(pa.scalar(lang), len(terms)),
                    "source": pa.repeat(pa.scalar(source), len(terms)),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "n": pa.array([0, *n.values()], pa.int64()),
                    "docs": pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
                }
            )
        words.clear()
        documents.clear()

    for batch in batches:
        lang, source, text = (batch.column(i) for i in range(3))
        for key, t in zip(zip(lang.to_pylist(), source.to_pylist()), text.cast(pa.binary())):
            found = t.as_py().translate(_LETTERS).split()
            words[key].update(found)
            documents[key].update(set(found))
        if sum(map(len, words.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows (term, n, lang_n) of one source that fewer than ``k`` others beat.

    A row beats another with at least its ``n``, at most its ``lang_n`` and an earlier term.
    """
    rows = rows.sort_values(["n", "lang_n", "term"], ascending=[False, True, True], kind="stable")
    rows = rows[rows.groupby(["n", "lang_n"]).cumcount() < k]
    lang_n = rows["lang_n"].to_numpy()
    place = rows["term"].rank(method="dense").to_numpy()
    # Rows come after all that can beat them, and a row that k others beat is beaten by k kept ones.
    kept = np.empty(0, dtype=int)
    for start in range(0, len(rows), 256):
        new = np.arange(start, min(start + 256, len(rows)))
        beaten = (lang_n[kept] <= lang_n[new, None]) & (place[kept] < place[new, None])
        before = beaten.sum(axis=1)
        new, before = new[before < k], before[before < k]
        among = (lang_n[new] <= lang_n[new, None]) & (place[new] < place[new, None]) & (new < new[:, None])
        kept = np.concatenate([kept, new[before + among.sum(axis=1) < k]])
    return rows.iloc[kept]


def _skybands(k: int):
    """Reduce the rows of a partition to the skyband of each source."""

    def reduce(rows: list[pd.DataFrame]) -> pd.DataFrame:
        groups = pd.concat(rows).groupby(["lang", "source"], sort=False)
        return pd.concat([skyband(group, k) for _, group in groups])

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > HELD_ROWS:
                held = [reduce(held)]
                if len(held[0]) > HELD_ROWS // 2:  # many sources: hand on what is reduced
                    yield held.pop()
        if any(map(len, held)):
            yield reduce(held)

    return partition


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``count`` of ``total`` occurrences in billionths; decimals, as the product can pass 2**63."""
    top = (count + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", top, (total + 2 * terms).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, lang_n, first): occurrences of kept terms per source and language.

    ``first`` marks one row per language and term.  The empty term stands for the source.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (
        read.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        # One shuffle serves the counts per source and those per language.
        .repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    term = Window.partitionBy("lang", "term")
    return (
        counts.withColumn("lang_docs", F.sum("docs").over(term))
        .withColumn("lang_n", F.sum("n").over(term))
        .withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
        .filter((F.col("term") == "") | (F.col("lang_docs") >= min_documents))
        .select("lang", "source", "term", "n", "lang_n", "first")
    )


def _sources(counts: DataFrame) -> DataFrame:
    """(lang, source, total, lang_total, terms, none): sums per source, and its share of a missing term."""
    kept = counts.filter("term <> ''")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    found = totals.join(langs, "lang", "left").na.fill(0, ["lang_total", "terms"])
    none = F.when(F.col("terms") > 0, _share(zero, F.col("total"), F.col("terms"))).otherwise(zero)
    return found.withColumn("none", none)


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""
    own = sources.select("lang", F.col("source").alias("a"), F.col("none").alias("none_a"), "terms")
    other = sources.select("lang", F.col("source").alias("b"), F.col("none").alias("none_b"))
    both_missing = _difference(F.col("none_a"), F.col("none_b"))
    pairs = own.join(other, "lang").filter("a <> b")
    nothing = pairs.filter("a < b").select("lang", "a", "b", F.when(F.col("terms") > 0, both_missing * F.col("terms")).otherwise(0).alias("value"))
    # Terms of one source against their absence in the other, once per distinct share.
    by_share = shares.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count("*").alias("n"))
    single = by_share.join(pairs, ["lang", "a"]).select(
        "lang",
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        (F.col("n") * (_difference(F.col("p"), F.col("none_b")) - both_missing)).alias("value"),
    )
    left = shares.select("lang", "term", F.col("source").alias("a"), F.col("p").alias("p_a"), F.col("none").alias("none_a"))
    right = shares.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("p_b"), F.col("none").alias("none_b"))
    p_a, p_b, none_a, none_b = map(F.col, ("p_a", "p_b", "none_a", "none_b"))
    change = _difference(p_a, p_b) - _difference(p_a, none_b) - _difference(none_a, p_b) + both_missing
    shared = left.join(right, ["lang", "term"]).filter("a < b").select("lang", "a", "b", change.alias("value"))
    sums = nothing.unionByName(single).unionByName(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sums = stored(sums, "source_pairs")
    forth = sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value")
    return forth.union(sums.select("lang", "b", "a", "value"))


def _top_terms(counts: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """(lang, source, item, value) of terms that may be among the first ``k`` of their source."""
    schema = "lang string, source string, term string, n long, lang_n long"
    rows = counts.filter("n > 0").select("lang", "source", "term", "n", "lang_n")
    local = rows.mapInPandas(_skybands(k), schema)
    merged = local.repartition("lang", "source").mapInPandas(_skybands(k), schema)
    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    found = merged.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    return found.filter("p > q").select("lang", "source", "item", _difference(F.col("p"), F.col("q")).alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How much sources differ: (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with each ``item``, another source of its language.
    Part ``term`` lists up to ``top`` terms that the source uses more than its language.
    Ranks start at 1 for the greatest value; equal values are in UTF-8 order of their items.
    """
    counts = stored(kept_terms(docs, min_documents), "kept_terms")
    sources = stored(_sources(counts), "source_totals")
    terms = counts.filter("term <> ''").join(sources, ["lang", "source"])
    shares = terms.select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "none")
    best = _ranked(_top_terms(counts.filter("term <> ''"), sources, top), "term").filter(F.col("rank") <= top)
    return _ranked(_pairs(shares, sources), "pair").unionByName(best)
