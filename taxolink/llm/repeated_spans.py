"""Remove passages that occur more than once, wherever they begin and end.

A passage is repeated if the same words in the same order come earlier, by doc_id and
place.  Two kinds of runs are compared:

* every run of ``PASSAGE`` words, whatever sentences it lies in;
* from every sentence on, the run of ``SPAN`` sentences, or of as many more as give it
  ``SPAN_CHARS`` characters, so that shorter passages of whole sentences go too.

Of equal runs the first one stays; words inside any other one are removed with the
white space behind them.  So one copy of each word always remains.

Comparing all runs of words would take a row per word of the corpus.  So each run is
first represented by the lowest hash of the shorter runs in it, which neighbouring runs
mostly share; only where that hash occurs again are the runs themselves compared.

Words are separated by white space; an ideograph or kana is a word of its own.  A
sentence ends after ``.``, ``!`` or ``?`` with white space behind it, or with its line.
Null text has no words and stays null.  Rows that repeat a doc_id count as the same place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from taxolink.llm.common import stored

PASSAGE = 50
SPAN = 3
#: Shorter spans are phrases that any text may contain.
SPAN_CHARS = 40
#: Words in the shorter runs, of which every passage holds ``PASSAGE - PART + 1``.
PART = 25
#: Bytes of text worked on at once; numbers about them take some fifty times as much.
CHUNK = 1 << 20
#: Runs are compared in so many parts, one after the other, so that little of them is on disk twice.
SLICES = 4

CUT = StructType([StructField("text", StringType()), StructField("removed", ArrayType(IntegerType()))])

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.where(_IS_SPACE, 0, np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _RunHashes:
    """Hashes of any runs of ``values``, each from two sums."""

    def __init__(self, values: np.ndarray, base: int):
        powers = lambda b: np.cumprod(np.r_[np.uint64(1), np.full(len(values), b, np.uint64)])
        self._sums = np.r_[np.uint64(0), np.cumsum(values * powers(base)[:-1])]
        self._back = powers(pow(base, -1, 2**64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._back[start])


def _lowest(x: np.ndarray, size: int) -> np.ndarray:
    """The lowest of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[: len(x) - (size - width)], x[size - width :])


class Words:
    """Places of the words and sentences of some texts, counted through all of them."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        begins = np.unique(self.offsets[:-1][np.diff(self.offsets) > 0])
        space = _IS_SPACE[self.data]
        after_space = np.r_[True, space[:-1]][: len(space)]
        after_space[begins] = True
        self.start = np.flatnonzero(~space & (after_space | (self.data >= 0xE3) & (self.data <= 0xE9)))
        self.text = self._text_at(self.start)
        self.end = np.minimum(np.r_[self.start[1:], len(self.data)][: len(self.start)], self.offsets[self.text + 1])
        self.first = np.searchsorted(self.start, self.offsets[:-1])
        # A text that ends with a sentence has an empty one behind it, at the place where the next text begins.
        ends = self.data == 0x0A
        ends[1:] |= space[1:] & np.isin(self.data[:-1], list(b".!?")) & ~np.isin(np.arange(1, len(space)), begins, assume_unique=True)
        places = np.sort(np.r_[2 * (np.flatnonzero(ends) + 1), 2 * begins + 1])
        self.sentence, begins_text = places >> 1, places & 1
        self.sentence_text = self._text_at(self.sentence - 1 + begins_text)
        self.first_sentence = np.searchsorted(places, 2 * self.offsets[:-1] + 1)

    def _text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def hashes(self) -> _RunHashes:
        return _RunHashes(_RunHashes(_BYTE_VALUES[self.data], _BASE)(self.start, self.end), _WORD_BASE)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of the span from each sentence on, and the one behind it."""
        chars = np.r_[0, np.cumsum(self.data & 0xC0 != 0x80)]
        ends = np.r_[self.sentence[1:], len(self.data)][: len(self.sentence)]
        last = np.maximum(np.arange(len(ends)) + SPAN - 1, np.searchsorted(chars[ends], chars[self.sentence] + SPAN_CHARS))
        whole = np.flatnonzero(last < len(ends))
        whole = whole[self.sentence_text[last[whole]] == self.sentence_text[whole]]
        start, end = np.searchsorted(self.start, self.sentence[whole]), np.searchsorted(self.start, ends[last[whole]])
        return start[start < end], end[start < end]

    def passages(self, hashes: _RunHashes) -> tuple[np.ndarray, np.ndarray]:
        """First word of every run of ``PASSAGE`` words, and the lowest hash of the shorter runs in it."""
        n = len(self.start) - PASSAGE + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        parts = np.arange(len(self.start) - PART + 1)
        lowest = _lowest(hashes(parts, parts + PART), PASSAGE - PART + 1)
        at = np.flatnonzero(self.text[:n] == self.text[PASSAGE - 1 :])
        return at, lowest[at]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // CHUNK)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if start < end:
                yield batch.slice(start, end - start)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes by which repeated runs are found, once for each place that has them."""
    for batch in _chunks(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        start, end = words.spans()
        at, lowest = words.passages(hashes)
        changed = np.r_[True, (lowest[1:] != lowest[:-1]) | (np.diff(at) != 1)][: len(at)]
        order = np.arange(len(at))
        # One place is in so many runs at most; where the same hash goes on, it has a further place.
        new = (order - np.maximum.accumulate(np.where(changed, order, 0))) % (PASSAGE - PART + 1) == 0
        keys = np.r_[hashes(start, end), lowest[new]].view(np.int64)
        texts = np.r_[words.text[start], words.text[at[new]]]
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("doc_id").take(pa.array(texts))], ["key", "doc_id"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that have one of the ``keys``: their hash and place, and whether their own text has them before."""
    for batch in _chunks(batches):
        words = Words(batch.column("text"))
        hashes = words.hashes()
        keys = np.unique(batch.column("keys").flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
        start, end = words.spans()
        found = np.isin(hashes(start, end), keys)
        at, lowest = words.passages(hashes)
        at = at[np.isin(lowest, keys)]
        start, end = np.r_[start[found], at], np.r_[end[found], at + PASSAGE]
        text, run = words.text[start], hashes(start, end)
        order = np.lexsort((start, text, run))
        begins = np.r_[True, (np.diff(text[order]) != 0) | (run[order][1:] != run[order][:-1])][: len(order)]
        first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
        again = np.zeros(len(order), bool)
        again[order] = start[order] != start[first]
        columns = [
            pa.array(run.view(np.int64)),
            batch.column("doc_id").take(pa.array(text)),
            pa.array(start - words.first[text]),
            pa.array(end - start),
            pa.array(again),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "at", "length", "again"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id and ``runs``: first word and length of every run that is repeated and not the first of its kind."""
    docs = docs.select("doc_id", "text")
    schema = lambda first, *rest: StructType([StructField(first, LongType()), docs.schema["doc_id"], *(StructField(c, LongType()) for c in rest)])
    keys = stored(docs.mapInArrow(_keys, schema("key")), "run_keys")
    again = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    by_doc = stored(keys.join(again, "key").groupBy(F.col("doc_id").alias("_found")).agg(F.collect_set("key").alias("keys")), "repeated_keys")
    candidates = docs.join(by_doc, docs["doc_id"].eqNullSafe(F.col("_found"))).select("doc_id", "text", "keys")
    runs = stored(candidates.mapInArrow(_runs, schema("run", "at", "length").add("again", "boolean")), "candidate_runs")
    later = [stored(_later(runs.filter(F.pmod("run", F.lit(SLICES)) == i)), "later_runs") for i in range(SLICES)]
    return stored(reduce(DataFrame.union, later).groupBy("doc_id").agg(F.collect_set(F.struct("at", "length")).alias("runs")), "repeated_runs")


def _later(runs: DataFrame) -> DataFrame:
    """doc_id, at and length of the runs that are not the first of their kind."""
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return runs.join(firsts, "run").filter(F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "at", "length")


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    words = Words(texts)
    inside, n = runs.flatten(), len(words.start)
    text = np.repeat(np.arange(len(runs)), pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False))
    # Rows with the same doc_id can have fewer words than the one that a run was found in.
    limit = np.r_[words.first, n][text + 1]
    at = inside.field("at").to_numpy(zero_copy_only=False) + words.first[text]
    start, end = np.minimum(at, limit), np.minimum(at + inside.field("length").to_numpy(zero_copy_only=False), limit)
    gone = np.flatnonzero(np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n])
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.start[gone]] += 1
    steps[words.end[gone]] -= 1
    kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
    offsets = np.r_[0, np.cumsum(kept)][words.offsets]
    cut = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept]))
    sentences = np.unique(np.searchsorted(words.sentence, words.start[gone], "right") - 1)
    of = words.sentence_text[sentences]
    removed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(of, np.arange(len(runs) + 1)).astype(np.int32)),
        pa.array((sentences - words.first_sentence[of]).astype(np.int32)),
    )
    return pa.StructArray.from_arrays([cut.cast(pa.string()), removed], ["text", "removed"])


@F.arrow_udf(returnType=CUT)
def _cut(text: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the words in their ``runs``, and the places of the sentences that lost any."""
    batch = pa.RecordBatch.from_arrays([text, runs], ["text", "runs"])
    return pa.concat_arrays([_without(*part.columns) for part in _chunks(iter([batch]))])


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their repeated passages cut out of ``text``.

    ``removed`` has the places of the sentences that lost words, counted from 0.
    """
    found = repeated_runs(docs).select(F.col("doc_id").alias("_found"), F.col("runs").alias("_runs"))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_found")), "left")
    # Only texts that change go through Python.
    cut = joined.withColumn("_cut", _cut(F.when(F.col("_runs").isNotNull(), F.col("text")), F.col("_runs")))
    columns = [F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.col("_cut.text")).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return cut.select(*columns, F.when(F.col("_runs").isNull(), F.array().cast("array<int>")).otherwise(F.col("_cut.removed")).alias("removed"))
