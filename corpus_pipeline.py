"""From raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, folder)``.  Its result is written as Parquet and
read again as the next stage's documents, so a restart after a failure repeats one
stage only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxolink.llm import decontaminate, packing, quality, repeated_spans, similar
from taxolink.llm.common import stored
from taxolink.sources.tables import table


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return similar.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; documents left without text go."""
    cut = repeated_spans.without_repeats(docs)
    changed = F.size("removed") > 0
    n_chars = F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.filter(~changed | (F.btrim("text") != "")).withColumn("n_chars", n_chars).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold too little benchmark text to spoil an evaluation."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents with their ids and places in training windows."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
