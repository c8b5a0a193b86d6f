"""Token files compressed by a pair grammar, with random access.

Documents are encoded in ascending order of doc_id and cut into blocks of about
``BLOCK`` ids.  Within a block the most frequent pairs of neighbouring symbols are
replaced by new symbols, round after round until no pair is frequent.  A block stores its rules, how many
ids each rule stands for, and the remaining symbols, so any range of ids is read
by expanding only the symbols that cover it.

The files are Parquet with one row per block, written and committed by Spark, so
they work on any file system of the cluster and a lost executor only repeats its
tasks.  Null text is empty and is stored as its end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxolink.llm.common import dropped_shuffles
from taxolink.llm.token_ids import encoder, read_definition, text_slices

END = 2
BLOCK = 1_000_000
RULES_PER_ROUND = 512
#: A pair is worth a rule from this many occurrences in its block.
FREQUENT = 32
_SLOTS = 1 << 20

FILE_SCHEMA = (
    "shard long, block long, doc_ids array<long>, lengths array<long>, terminals long, "
    "rules binary, rule_lengths binary, symbols binary"
)


def _frequent_pairs(keys: np.ndarray) -> np.ndarray:
    """The most frequent pair keys, best first; a table of hashed counts sorts out rare ones first."""
    slot = (keys * np.int64(0x9E3779B1) >> 7) & (_SLOTS - 1)
    often = np.bincount(slot, minlength=_SLOTS) >= FREQUENT
    found, counts = np.unique(keys[often[slot]], return_counts=True)
    best = np.argsort(-counts, kind="stable")[:RULES_PER_ROUND]
    return found[best[counts[best] >= FREQUENT]]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(terminals, rules, rule_lengths, symbols)``: symbol ``terminals + r`` stands for the pair ``rules[r]``."""
    symbols = ids.astype(np.int64)
    terminals = int(symbols.max(initial=0)) + 1
    rules, lengths = np.empty((0, 2), np.int64), np.ones(terminals, np.int64)
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        pairs = np.sort(_frequent_pairs(keys))
        if not len(pairs):
            break
        rule = np.searchsorted(pairs, keys).clip(max=len(pairs) - 1)
        at = np.flatnonzero(pairs[rule] == keys)
        # Of overlapping pairs every second one is replaced, counted from the left of each run.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        at = at[(order - run) % 2 == 0]
        first_new = terminals + len(rules)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        rules = np.concatenate([rules, np.stack([left, right], 1)])
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
        symbols[at] = first_new + rule[at]
        symbols = np.delete(symbols, at + 1)
    return terminals, rules.astype("<u4"), lengths[terminals:].astype("<u4"), symbols.astype("<u4")


def expand(terminals: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = symbols.astype(np.int64)
    while (new := symbols >= terminals).any():
        width = np.where(new, 2, 1)
        ends = np.cumsum(width)
        out = np.repeat(symbols, width)
        pairs = rules[symbols[new] - terminals]
        out[ends[new] - 2], out[ends[new] - 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols.astype("<u4")


def read_range(
    terminals: int, rules: np.ndarray, rule_lengths: np.ndarray, symbols: np.ndarray, start: int, length: int
) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of a block, expanding only the symbols that cover them."""
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= terminals
    sizes[new] = rule_lengths[symbols[new].astype(np.int64) - terminals]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, [start, start + length - 1], side="right")
    skip = start - int(ends[first] - sizes[first]) if length else 0
    return expand(terminals, rules, symbols[first : last + 1])[skip : skip + length]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Encode ``docs`` and write them to ``path``, which must not exist."""
    definition = read_definition(tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            terminals, rules, rule_lengths, symbols = compress(np.concatenate(held))
            values = (shard, block, doc_ids, lengths, terminals, rules.tobytes(), rule_lengths.tobytes(), symbols.tobytes())
            longs = pa.list_(pa.int64())
            kinds = (pa.int64(), pa.int64(), longs, longs, pa.int64(), pa.binary(), pa.binary(), pa.binary())
            names = [part.split()[0] for part in FILE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            ids_of_batch = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1).to_pylist()):
                ids, n_ids = encode(texts)
                ends = np.cumsum(n_ids)
                held.append(np.insert(ids, ends, end))
                doc_ids += ids_of_batch[first : first + len(texts)]
                lengths += (n_ids + 1).tolist()
                size += len(held[-1])
                if size >= BLOCK:
                    yield row()
                    block += 1
                    doc_ids, lengths, held, size = [], [], [], 0
        if held:
            yield row()

    with dropped_shuffles(docs.sparkSession):
        (
            docs.select("doc_id", "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(encode_shard, FILE_SCHEMA)
            .write.parquet(path)
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), ids (little-endian unsigned 32-bit)."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # Prefix sums in two steps: one row per shard, then the blocks within each shard.
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = shards.select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start")
    )
    starts = (
        sizes.withColumn("in_shard", F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n"))
        .join(before, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("start"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(row["terminals"], rules, np.frombuffer(row["symbols"], "<u4"))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return files.join(starts, ["shard", "block"]).drop("shard", "block").mapInArrow(decode, "doc_id long, start long, ids binary")
