"""Toxicity classifier on bags of subwords.

A word is the mean of the vectors of its character n-grams, a passage the mean of
its words, and a linear softmax on the passage gives its probability.  A text is
as toxic as its worst passage, so a few words count the same in a short and in a
long text.  Vectors and softmax are trained together; a misspelt word is close to
the word it shares most n-grams with.

Text without words, and null text, has the score of an empty passage.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.llm.common import stored

BUCKETS = 1 << 17
DIMENSIONS = 4
#: Words of a passage.
PASSAGE = 24
#: Characters of a word; scripts without spaces join whole clauses.
PIECE = 40
STEPS = 60
RATE = 0.1
DECAY = 0.03
#: Texts that must agree on an n-gram before it takes full steps.
EVIDENCE = 100
#: One training text in so many is kept out of the steps and picks the best of them.
CHECKED = 5
#: Labelled rows that are used for training, at most.
TRAINING_ROWS = 8000
REMEMBERED = 500_000
_WORDS = re.compile(r"\w+")


def subwords(word: str) -> list[int]:
    """Buckets of the word and its n-grams of 3 to 5 characters, ends marked."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in sorted(grams)]


def text_words(text: str | None) -> list[str]:
    """The words of a text; longer ones than ``PIECE`` in pieces that share four characters, so that no n-gram is lost."""
    words = _WORDS.findall((text or "").lower())
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [w[i : i + PIECE] for w in words for i in range(0, max(len(w) - 4, 1), PIECE - 4)]


@dataclass
class Model:
    vectors: np.ndarray  # one row per bucket
    weights: np.ndarray  # (dimensions, 2)
    bias: np.ndarray  # (2,)


def _passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the passages of texts with ``lengths`` words, and each text's first passage."""
    counts = np.maximum(-(-lengths // PASSAGE), 1)
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    return np.repeat(np.cumsum(lengths) - lengths, counts) + within * PASSAGE, first


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to the next; equal starts give zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[np.append(starts[1:], len(values))] - total[starts]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def train(texts: Sequence[str | None], labels: Sequence[int]) -> Model:
    """Fit vectors and softmax to labelled texts by gradient steps over all of them.

    Without texts the model knows nothing and scores 0.5.
    """
    if not len(texts):
        return Model(np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    slot: dict[str, int] = {}
    # Numbers only, text by text: lists of all words would take many times the memory.
    tokens = [np.array([slot.setdefault(w, len(slot)) for w in text_words(t)], np.int32) for t in texts]
    flat = np.concatenate([np.empty(0, np.int32), *tokens])
    starts, first = _passages(np.array([len(t) for t in tokens], np.int64))
    del tokens
    sizes = np.maximum(np.diff(np.append(starts, len(flat))), 1)
    per_word = [np.array(subwords(w), np.int32) for w in slot]
    gram_counts = np.array([len(g) for g in per_word], np.int64)
    grams = np.concatenate([np.empty(0, np.int32), *per_word])
    del per_word
    word_starts = np.cumsum(gram_counts) - gram_counts

    target = np.eye(2)[np.asarray(labels, np.int64)]
    share = target.mean(axis=0).clip(1e-3)
    weight = (target / np.sqrt(share)).sum(axis=1)
    weight /= weight.sum()
    text_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(starts))))
    rng = np.random.default_rng(1)
    params = [rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.log(share)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    # N-grams of a few texts only get smaller steps, or they would learn those texts by heart.
    scale = EVIDENCE * weight.mean() * np.abs(params[1]).mean() / (PASSAGE * (gram_counts.mean() if len(slot) else 1))
    checked = np.arange(len(target)) % CHECKED == 0
    best = (np.inf, list(params))
    for step in range(1, STEPS + 1):
        vectors, weights, bias = params
        # All layers are linear, so one number per n-gram finds the worst passage of each text, which stands for it.
        margins = (vectors @ (weights[:, 1] - weights[:, 0]))[grams]
        margins = _sums(_sums(margins, word_starts)[flat] / gram_counts[flat], starts) / sizes
        worst = np.lexsort((-margins, text_of))[first]
        chosen = sizes[worst] * (starts[worst] < len(flat))
        words, back = np.unique(flat[_ranges(starts[worst], chosen)], return_inverse=True)
        counts = gram_counts[words]
        used = grams[_ranges(word_starts[words], counts)]
        word_vectors = _sums(vectors[used], np.cumsum(counts) - counts) / counts[:, None]
        bags = _sums(word_vectors[back], np.cumsum(chosen) - chosen) / sizes[worst, None]
        logits = bags @ weights + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances = odds / odds.sum(axis=1, keepdims=True)
        loss = -(np.log(chances[checked] + 1e-9) * target[checked] * weight[checked, None]).sum()
        if loss < best[0]:
            best = (loss, list(params))
        error = (chances - target) * np.where(checked, 0, weight)[:, None]
        # Back through the means: passages to words, words to n-grams.
        spread = np.repeat((error @ weights.T) / sizes[worst, None], chosen, axis=0)
        per_word = np.stack([np.bincount(back, spread[:, d], len(words)) for d in range(DIMENSIONS)], 1)
        spread = np.repeat(per_word / counts[:, None], counts, axis=0)
        gradient = np.stack([np.bincount(used, spread[:, d], BUCKETS) for d in range(DIMENSIONS)], 1)
        for i, g in enumerate((gradient, bags.T @ error, error.sum(axis=0))):
            mean, square = moments[i]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            floor = scale if i == 0 else 1e-7
            params[i] = params[i] * (1 - DECAY) - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + floor)
    return Model(*best[1])


class Scorer:
    """Scores texts with a trained model; since all layers are linear, a word is one number."""

    def __init__(self, model: Model):
        self._margins = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
        self._bias = float(model.bias[1] - model.bias[0])
        self._known: dict[str, float] = {}

    def score(self, texts: list[str | None]) -> np.ndarray:
        tokens = [text_words(t) for t in texts]
        if len(self._known) > REMEMBERED:
            self._known = {}
        flat = list(chain.from_iterable(tokens))
        if new := list(set(flat).difference(self._known)):
            grams = [subwords(word) for word in new]
            counts = np.fromiter(map(len, grams), np.int64, len(grams))
            margins = self._margins[np.fromiter(chain.from_iterable(grams), np.int64, counts.sum())]
            self._known.update(zip(new, (np.add.reduceat(margins, np.cumsum(counts) - counts) / counts).tolist()))
        values = np.fromiter(map(self._known.__getitem__, flat), np.float64, len(flat))
        starts, first = _passages(np.array([len(t) for t in tokens], np.int64))
        margins = _sums(values, starts) / np.maximum(np.diff(np.append(starts, len(flat))), 1) + self._bias
        return 1 / (1 + np.exp(-np.maximum.reduceat(margins, first))) if len(first) else np.zeros(0)


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """Train on the texts of at most ``max_rows`` labelled documents, picked by a hash of doc_id.

    ``labels`` is (doc_id, label), with 0 or 1.  Ids are picked first, so only their texts are read
    out and none is shuffled.  Without labels every text scores 0.5.
    """
    known = labels.filter(F.col("label").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
    known = stored(known.select("doc_id", "label", F.xxhash64("doc_id").alias("pick")), "toxicity_labels")
    # Hashes are spread evenly: half as many again lie below this bound, and the sort gets no more.
    share = min(1.5 * max_rows / max(known.count(), 1), 1.0)
    below = F.col("pick") <= F.lit(min(int(2**64 * share) - 2**63, 2**63 - 1))
    picked = F.broadcast(known.filter(below).orderBy("pick").limit(max_rows))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "label", "pick").collect()
    rows.sort(key=lambda r: (r["pick"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


@dataclass(frozen=True)
class Shared:
    """A broadcast model with an id that workers can tell it by."""

    id: str
    model: Broadcast


#: The worker's scorer by the id of its model, kept between tasks with the words it knows.
_scorers: dict[str, Scorer] = {}


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is more toxic)."""
    shared = Shared(uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorers.get(shared.id) or Scorer(shared.model.value)
        _scorers.clear()
        _scorers[shared.id] = scorer
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = pa.array(scorer.score(part.column(1).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
