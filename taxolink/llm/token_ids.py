"""Token ids of many texts with the ``tokenizers`` library.

The pre-tokenizers used here never join text across the start of a run of white
space, so a text's ids are the ids of its pieces (a run of white space with the
characters behind it) in order.  Most pieces recur; each worker encodes a piece
once and looks it up afterwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: All characters with the Unicode property White_Space.
_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
#: Pieces remembered per worker, about 200 bytes each; beyond it the memory starts anew.
REMEMBERED = 600_000


def read_definition(path: str) -> str:
    """The tokenizer's JSON file, read where the job starts so that executors need no copy."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes batches of texts into one array of ids and a length per text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._slot: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        first = len(self._slot)
        self._slot.update(zip(pieces, range(first, first + len(pieces))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [_PIECES.findall(text) for text in texts]
        flat = list(chain.from_iterable(pieces))
        if len(self._slot) > REMEMBERED:
            self._forget()
        if new := set(flat).difference(self._slot):
            self._learn(sorted(new))
        slots = np.fromiter(map(self._slot.__getitem__, flat), np.int64, len(flat))
        starts = self._ends[slots]
        lengths = self._ends[slots + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]
        piece_ends = np.cumsum([len(p) for p in pieces])
        text_ends = np.concatenate([[0], ends])[piece_ends] if texts else np.zeros(0, np.int64)
        return ids, np.diff(text_ends, prepend=0)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(definition)


def text_slices(texts: list[str | None], chars: int = 2_000_000):
    """Split a batch into runs of ``(first, texts)`` of about ``chars`` characters; null becomes empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held
