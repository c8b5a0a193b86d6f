"""Readers for the Parquet tables the jobs start from.

Each reader selects only the columns the jobs use, so the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def wiki_records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Page records of the dumps: rec_id, dump_id, raw and any other columns asked for."""
    wanted = list(dict.fromkeys(("rec_id", "dump_id", "raw") + cols))
    return table(spark, folder, "wiki_records").select(*wanted)


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "dump_lines").select("file_name", "line_no", "line")


def rank_state(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "rank_state").select("run_id", "round", "line")


def matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "matrix_lines").select("problem_id", "line")


def matrix_problems(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "matrix_problems").select("problem_id", "m", "n", "p")


def hidden_titles(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hidden_titles").select("title")


def chain_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "chain_lines").select("chain_id", "operand", "line")


def redirect_records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "redirect_records").select("rec_id", "dump_id", "raw")
