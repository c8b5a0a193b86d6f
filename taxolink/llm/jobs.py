"""One function of ``(spark, folder)`` per corpus job, over the tables in that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxolink.llm import (
    decontaminate,
    divergence,
    filter_audit,
    language_model,
    main_text,
    packing,
    quality,
    repeated_spans,
    similar,
    token_counts,
    token_files,
    toxicity,
)
from taxolink.session import work_dir
from taxolink.sources.tables import table


def _tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed fold (0 to ``folds`` - 1) of every document, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training windows."""
    packed = packing.pack(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar.near_duplicates(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model trained on nine tenths of them."""
    docs = table(spark, folder, "documents")
    model = language_model.train(docs.filter(_fold(10) != 0))
    return language_model.score(docs, model).select(
        "doc_id",
        (_fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and how much was cut."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.char_length("text").alias("chars"))
    return repeated_spans.without_repeats(docs).select(
        "doc_id", "text", "removed", (F.col("chars") - F.char_length("text")).cast("long").alias("removed_chars")
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to compressed token files and report each document as read back."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_token_files(spark, path).select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train_on(docs, labels.filter(_fold(5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.quality_report(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and of how many items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that mark each of them."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order."""
    path = f"{folder.rstrip('/')}/documents.parquet"
    return filter_audit.filter_interactions(filter_audit.count_masks(spark, path, table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")
