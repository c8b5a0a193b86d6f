"""Pack documents into training windows by multiway differencing.

A document is its token ids and an end id.  Whole windows are cut from it
directly; the rests of many documents share windows.  To divide rests over k
windows, every rest starts as a partial division of its own.  The two partial
divisions with the largest imbalance are merged, the fullest windows of one onto
the emptiest of the other, until one division with nearly equal windows is left.
If a window exceeds the capacity, the rests are divided again over more windows.

Null text is empty and gives a document of one id.  Every partition packs its own
rows, in batches, so no row is shuffled and memory does not grow with the input.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taxolink.llm.token_ids import encoder, read_definition, text_slices

WINDOW = 1024
END = 0
#: Rests that are divided together.
BATCH = 2048
#: Longest rest that stays in one piece.
PIECE = 512
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def divide(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of every size, by merging partial divisions."""
    parent = np.arange(len(sizes))
    # A division: loads, fullest first, and one member of each window; empty windows are left out.
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, loads, members = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        shared = max(0, len(loads) + len(more) - windows)
        if shared:
            # The emptiest windows meet: lightest of one onto heaviest of the other.
            meet = len(loads) - shared
            other_end = len(more) - shared
            parent[others[other_end:][::-1]] = members[meet:]
            loads = np.concatenate([loads[:meet], loads[meet:] + more[other_end:][::-1], more[:other_end]])
            members = np.concatenate([members, others[:other_end]])
        else:
            loads, members = np.concatenate([loads, more]), np.concatenate([members, others])
        order = np.argsort(-loads, kind="stable")
        loads, members = loads[order], members[order]
        if len(loads) == windows:
            loads = loads - loads[-1]
        heapq.heappush(heap, (-int(loads[0]), count, loads, members))
        count += 1
    while not np.array_equal(parent, parent[parent]):
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def divide_within(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Like ``divide``, over as few windows as keep every load within ``capacity``."""
    total = int(sizes.sum())
    windows = -(-total // capacity)
    while True:
        window = divide(sizes, windows)
        largest = int(np.bincount(window, weights=sizes).max())
        if largest <= capacity:
            return window
        room = capacity - (largest - total / windows)
        windows = max(windows + 1, int(total / room) if room > capacity / 2 else 0)


class _Packer:
    """Collects one partition's pieces and yields them with their places."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.rests: list[tuple] = []
        self.placed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self.placed.append((doc_id, start, ids[start : start + self.window].tobytes(), len(ids), self.sequence, 0))
            self.sequence += 1
        for start in range(whole, len(ids), PIECE):
            end = min(start + PIECE, len(ids))
            self.rests.append((doc_id, start, ids[start:end].tobytes(), len(ids)))
        if len(self.rests) >= BATCH:
            self.flush()

    def flush(self) -> None:
        if not self.rests:
            return
        sizes = np.array([len(r[2]) // 4 for r in self.rests])
        window = divide_within(sizes, self.window)
        order = np.argsort(window, kind="stable")
        filled = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(window[order], window[order])
        for i, offset in zip(order, filled - filled[first]):
            self.placed.append((*self.rests[i], self.sequence + int(window[i]), int(offset)))
        self.sequence += int(window.max()) + 1
        self.rests = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.placed)) or [()] * 6
        self.placed = []
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """One row per piece: doc_id, start (in its document), ids (little-endian unsigned
    32-bit), doc_tokens (with the end id), sequence_id, offset (in its sequence).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file.  Sequences have at
    most ``window`` ids; padding is left to the reader.
    """
    definition = read_definition(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1).to_pylist()):
                ids, lengths = encode(texts)
                at = 0
                for doc_id, n in zip(doc_ids[first:], lengths.tolist()):
                    packer.add(doc_id, np.append(ids[at : at + n], np.uint32(end)).astype("<u4"))
                    at += n
                if packer.placed:
                    yield packer.take()
        packer.flush()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack_partition, SCHEMA)
