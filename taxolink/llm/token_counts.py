"""Count a unigram tokenizer's tokens without building the tokens.

A word is cut into the pieces whose log probabilities have the largest sum.  The
best sum for a beginning of a word depends on that beginning only, so words
that begin alike share the work: distinct words go into a trie whose nodes keep
the best score and its number of pieces, and a word's last node has its count.

Null text and text without words have no tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from taxolink.llm.common import SPACE

#: Put before each word, as vocabularies mark the beginning of a word.
WORD_START = "▁"
#: Log probability of one byte of a character that no piece holds.
BYTE = -25.0
#: Nodes and words remembered per worker, about 300 bytes each; beyond it the trie starts anew.
REMEMBERED = 400_000
#: Characters of a word that are kept in the trie; longer words are finished without it.
DEPTH = 64


def piece_scores(model: str) -> dict[str, float]:
    """Log probability of every piece in a ``sentencepiece`` model file.

    Pieces are listed by rank, so their probability follows Zipf's law: 1 / rank,
    normalised over the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    plain = [
        pieces.id_to_piece(i)
        for i in range(pieces.get_piece_size())
        if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


class TokenTrie:
    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._forget()

    def _forget(self) -> None:
        self._children: dict[int, int] = {}
        self._best: list[tuple[float, int]] = [(0.0, 0)]
        self._counts: dict[str, int] = {}

    def _extend(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """Best (score, pieces) for ``word[:end]``, given those of all shorter beginnings."""
        score, pieces = path[end - 1]
        n_bytes = len(word[end - 1].encode("utf-8", "replace"))
        best = (score + BYTE * n_bytes, pieces + n_bytes)
        for start in range(max(0, end - self._longest), end):
            found = self._scores.get(word[start:end])
            if found is not None and path[start][0] + found > best[0]:
                best = (path[start][0] + found, path[start][1] + 1)
        return best

    def _insert(self, word: str) -> int:
        node, path = 0, [self._best[0]]
        for end, char in enumerate(word, 1):
            if end > DEPTH:
                path.append(self._extend(word, end, path))
                continue
            edge = node << 21 | ord(char)
            child = self._children.get(edge)
            if child is None:
                child = self._children[edge] = len(self._best)
                self._best.append(self._extend(word, end, path))
            node = child
            path.append(self._best[node])
        return path[-1][1]

    def count(self, words: list[str]) -> int:
        """Tokens of all ``words`` together."""
        for word in set(words).difference(self._counts):
            self._counts[word] = self._insert(WORD_START + word)
        total = sum(map(self._counts.__getitem__, words))
        if len(self._best) > REMEMBERED or len(self._counts) > REMEMBERED:
            self._forget()
        return total


@lru_cache(maxsize=1)
def _trie(scores: tuple[tuple[str, float], ...]) -> TokenTrie:
    """The worker's trie, kept between tasks."""
    return TokenTrie(dict(scores))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_tokens."""
    scores = tuple(piece_scores(model).items())
    breaks = re.compile(SPACE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(scores)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = [w for w in breaks.split(text.as_py() or "") if w]
                n_words.append(len(words))
                n_tokens.append(trie.count(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
