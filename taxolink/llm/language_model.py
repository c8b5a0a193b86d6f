"""Katz backoff model over word pairs, trained and evaluated as Spark jobs.

Words are classes: each word seen in training is its own, named by a 64-bit hash, and
all unseen words share one.  A caller can limit the vocabulary; the words outside it
then share that class too, within which a word has its share of the smoothed word
counts.  No table is held whole by a task, so all of them can grow with the corpus.

A seen pair has its count, discounted after Good and Turing; what the discounts
free goes to the unseen successors of the same word in proportion to their
smoothed word counts.  The backoff weight normalises that exactly.

A text is its words and one end.  The end also stands before the first word.
Null text is empty and has the end only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxolink.llm.common import ascii_lower, split_words, stored

#: Class of all words outside the vocabulary.
RARE = 0
#: White space cannot be a word.
END = "\n"
#: Added to every word's count, and to that of one unseen word.
SMOOTHING = 0.1
#: Larger counts are trusted as they are.
DISCOUNTED = 5


@dataclass(frozen=True)
class KatzModel:
    """The model's tables and totals."""

    words: DataFrame  # word, count
    vocabulary: DataFrame | None  # word, class: the words with a class of their own, if they are limited
    pairs: DataFrame | None  # before, after, share: log10 of the discounted share of each seen pair
    lower: DataFrame | None  # class, lower: log10 probability regardless of the word before
    backoff: DataFrame | None  # class, weight: log10 of the backoff weight
    tokens: int
    distinct: int
    rare: float  # log10 probability of the class of rare words

    def smoothed(self, count: Column) -> Column:
        """log10 probability of a word with this count."""
        total = self.tokens + SMOOTHING * (self.distinct + 1)
        return F.log10((count + SMOOTHING) / total)


def _tokens(text: Column) -> Column:
    return F.concat(split_words(ascii_lower(text)), F.array(F.lit(END)))


def _class(word: str) -> Column:
    return F.xxhash64(word)


def _pairs(docs: DataFrame, vocabulary: DataFrame | None) -> DataFrame:
    """Classes of every token and the one before it: doc_id, before, after."""
    tokens = docs.select("doc_id", _tokens(F.col("text")).alias("tokens"))
    steps = F.arrays_zip(F.concat(F.array(F.lit(END)), F.slice("tokens", 1, F.size("tokens") - 1)).alias("b"), F.col("tokens").alias("a"))
    rows = tokens.select("doc_id", F.explode(steps).alias("s")).select("doc_id", F.col("s.b").alias("b"), F.col("s.a").alias("a"))
    if vocabulary is None:
        return rows.select("doc_id", _class("b").alias("before"), _class("a").alias("after"))
    before = vocabulary.select(F.col("word").alias("b"), F.col("class").alias("before"))
    after = vocabulary.select(F.col("word").alias("a"), F.col("class").alias("after"))
    return (
        rows.join(before, "b", "left")
        .join(after, "a", "left")
        .select("doc_id", F.coalesce("before", F.lit(RARE)).alias("before"), F.coalesce("after", F.lit(RARE)).alias("after"))
    )


def discounts(counts_of_counts: dict[int, int]) -> dict[int, float]:
    """Factor for each count up to ``DISCOUNTED``, from how many pairs have each count.

    Counts of a small corpus can be too uneven for the estimate of Good and
    Turing; such counts lose half an occurrence instead.
    """
    n = counts_of_counts
    common = (DISCOUNTED + 1) * n.get(DISCOUNTED + 1, 0) / n[1] if n.get(1) else 1.0
    factors = {}
    for r in range(1, DISCOUNTED + 1):
        factor = 0.0
        if n.get(r) and common < 1:
            factor = ((r + 1) * n.get(r + 1, 0) / n[r] / r - common) / (1 - common)
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def train(docs: DataFrame, vocabulary: int | None = None) -> KatzModel:
    """Learn from all rows of ``docs`` (doc_id, text).

    With ``vocabulary``, only so many of the most frequent words have pairs of their own.
    """
    words = docs.select(F.explode(_tokens(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    words = stored(words, "word_counts")
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    classes = words.select("word", _class("word").alias("class"), "count")
    if vocabulary is not None:
        classes = stored(classes.orderBy(F.desc("count"), "word").limit(vocabulary), "vocabulary")
    total = tokens + SMOOTHING * (distinct + 1)
    known = classes.agg(F.coalesce(F.sum(F.col("count") + SMOOTHING), F.lit(0.0))).first()[0]
    rare = math.log10(max(total - known, SMOOTHING) / total)
    limited = None if vocabulary is None else classes.select("word", "class")
    model = KatzModel(words, limited, None, None, None, tokens, distinct, rare)
    others = docs.sparkSession.createDataFrame([(RARE, rare)], "class long, lower double")
    lower = stored(classes.select("class", model.smoothed(F.col("count")).alias("lower")).union(others), "lower_order")

    counts = stored(_pairs(docs, limited).groupBy("before", "after").agg(F.count("*").alias("n")), "pair_counts")
    small = counts.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    factor = F.lit(1.0)
    for r, value in discounts({row["n"]: row["count"] for row in small}).items():
        factor = F.when(F.col("n") == r, value).otherwise(factor)
    contexts = stored(counts.groupBy("before").agg(F.sum("n").alias("total")), "context_totals")
    # One is added to a word's total, so that something is left for unseen successors when all its counts are large.
    share = factor * F.col("n") / (F.col("total") + 1)
    shares = counts.join(contexts, "before").select("before", "after", share.alias("share"))
    weights = (
        shares.join(lower.withColumnRenamed("class", "after"), "after")
        .groupBy("before")
        .agg((1 - F.sum("share")).alias("free"), (1 - F.sum(F.pow(F.lit(10.0), "lower"))).alias("unseen"))
        .select(F.col("before").alias("class"), F.log10(F.col("free") / F.greatest("unseen", F.lit(1e-12))).alias("weight"))
    )
    pairs = stored(shares.select("before", "after", F.log10("share").alias("share")), "pair_shares")
    return replace(model, pairs=pairs, lower=lower, backoff=stored(weights, "backoff_weights"))


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """One row per doc_id: n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of
    smoothed word counts alone, and ``n_known`` the tokens seen in training.  Rows
    that repeat a doc_id are scored together.
    """
    words = docs.select("doc_id", F.explode(_tokens(F.col("text"))).alias("word"))
    none, zero = F.lit(0.0), F.lit(0).cast("long")
    counted = words.groupBy("doc_id", "word").agg(F.count("*").alias("n")).join(model.words, "word", "left")
    # Within the class of rare words a word has its part of the smoothed counts.
    within = none
    if model.vocabulary is not None:
        counted = counted.join(model.vocabulary, "word", "left")
        within = F.when(F.col("class").isNull(), model.smoothed(F.coalesce("count", zero)) - model.rare).otherwise(none)
    known = F.when(F.col("count") > 0, F.col("n")).otherwise(zero)
    terms = counted.select("doc_id", "n", known, F.col("n") * model.smoothed(F.coalesce("count", zero)), F.col("n") * within)

    # Seen pairs are summed by document at once; only unseen ones are looked up further.
    unseen = F.col("share").isNull()
    pairs = (
        _pairs(docs, model.vocabulary)
        .join(model.pairs, ["before", "after"], "left")
        .groupBy("doc_id", F.when(unseen, F.col("before")).alias("before"), F.when(unseen, F.col("after")).alias("after"))
        .agg(F.sum("share").alias("share"), F.count("*").alias("n"))
    )
    # An unseen pair backs off to the word alone, at the weight of the word before it.
    backed_off = F.col("n") * (F.coalesce("weight", none) + F.coalesce("lower", F.lit(model.rare)))
    by_pair = (
        pairs.join(model.backoff.withColumnRenamed("class", "before"), "before", "left")
        .join(model.lower.withColumnRenamed("class", "after"), "after", "left")
        .select("doc_id", zero, zero, none, F.coalesce("share", backed_off))
    )
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score")
    sums = [F.sum(c).alias(c) for c in columns[1:]]
    # Pairs are summed on their own first; only one row per document is kept of them.
    of_words = stored(terms.toDF(*columns).groupBy("doc_id").agg(*sums), "word_scores")
    of_pairs = stored(by_pair.toDF(*columns).groupBy("doc_id").agg(*sums), "pair_scores")
    return of_words.union(of_pairs).groupBy("doc_id").agg(*sums)
