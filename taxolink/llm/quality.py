"""Quality rules as a short-circuit cascade.

Each rule rejects a document by a few counts of its text.  A bounded sample
tells what share of documents each rule rejects and how long it takes; the
rules then run in the order of rejections per second, and a document that one
rule rejects is not measured for the rules behind it.  The order changes the
running time only: a document is kept when no rule rejects it.

Null text counts as empty text, which has no words and is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxolink.llm.common import let, split_words

Measures = Callable[[str], Column]


def _n_words(text: Column, words: Column) -> Column:
    return F.size(words)


def _word_chars(text: Column, words: Column) -> Column:
    return F.char_length(F.array_join(words, ""))


def _n_symbols(text: Column, words: Column) -> Column:
    return F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _n_lines(text: Column, words: Column) -> Column:
    return F.size(_lines(text))


def _n_dup_lines(text: Column, words: Column) -> Column:
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _n_repeat_words(text: Column, words: Column) -> Column:
    """Words inside a run of three words that the text holds more than once."""

    def runs(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
        )

    def covered(run: Column) -> Column:
        # Equal runs are neighbours in sorted order.
        last = F.size(run) - 1
        repeated = F.filter(
            run,
            lambda r, i: ((i > 0) & (run[F.greatest(i - 1, F.lit(0))]["run"] == r["run"]))
            | ((i < last) & (run[F.least(i + 1, last)]["run"] == r["run"])),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))))

    def repeats(run: Column) -> Column:
        placed = F.transform(run, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
        # Most texts repeat nothing, which a hash set tells without sorting.
        return F.when(F.size(F.array_distinct(run)) == F.size(run), 0).otherwise(let(F.sort_array(placed), covered))

    return let(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(let(runs(w), repeats)))


#: What the rules look at: counts over a whole, non-null text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": _n_words,
    "word_chars": _word_chars,
    "n_symbols": _n_symbols,
    "n_lines": _n_lines,
    "n_dup_lines": _n_dup_lines,
    "n_repeat_words": _n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from a measure's name to its column."""

    name: str
    rejects: Callable[[Measures], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("short_words", lambda m: m("word_chars") < 2 * m("n_words")),
    Rule("long_words", lambda m: m("word_chars") > 15 * m("n_words")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > 4 * m("n_lines")),
)


def measures_of(text: Column) -> Measures:
    """Measures computed from ``text`` where and when a rule asks for them."""
    whole = F.coalesce(text, F.lit(""))
    return lambda name: MEASURES[name](whole, split_words(text))


def rejected_by(rules: Sequence[Rule], measures: Measures) -> Column:
    """Name of the first rule that rejects, or null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measures), F.lit(rule.name)).otherwise(verdict)
    return verdict


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejections per second, best first, as measured on a sample.

    The sample has at most ``sample_rows`` rows of ``docs``.  It decides about
    the order alone, so a poor sample costs time and changes no verdict.
    """
    sample = docs.select("text").sample(0.2, seed=7).limit(sample_rows).persist(StorageLevel.MEMORY_AND_DISK)
    measures = measures_of(F.col("text"))

    def timed(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0]
        return share or 0.0, time.perf_counter() - began

    try:
        sample.count()
        timed(F.col("text").isNull())
        idle = timed(F.col("text").isNull())[1]
        found = {rule.name: timed(rule.rejects(measures)) for rule in rules}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -found[r.name][0] / max(found[r.name][1] - idle, 1e-3))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged."""
    ordered = order_rules(docs, rules)
    return docs.filter(rejected_by(ordered, measures_of(F.col("text"))).isNull())


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id, every measure, base_failed, rejected_by, kept.

    Since the report lists every measure of every document, the cascade runs
    over the finished counts here.
    """
    ordered = order_rules(docs, rules)
    whole = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", whole.alias("text"), split_words(whole).alias("words")).select(
        "doc_id", *(count(F.col("text"), F.col("words")).cast("long").alias(name) for name, count in MEASURES.items())
    )
    by_name: Measures = lambda name: F.col(name)
    return (
        counted.withColumn("base_failed", rejected_by(BASE_RULES, by_name).isNotNull())
        .withColumn("rejected_by", rejected_by(ordered, by_name))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )
