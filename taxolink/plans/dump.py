"""Jobs over raw dump files stored one line per row (``dump_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxolink.plans import wiki
from taxolink.session import work_dir
from taxolink.sources import dump, rank_state, tables


def read_tagged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Page records cut out of every dump file: (file_name, start, raw)."""
    return dump.records_from_lines(tables.dump_lines(spark, folder))


def dump_to_ranking(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All pages of the dump files by popularity: (pos, id, rank), also written as ranking text."""
    out = out or work_dir(spark, "dump_to_ranking") + "/ranking"
    ranked = wiki.rank_pages(read_tagged_records(spark, folder).select("raw").checkpoint()).checkpoint()
    rank_state.write_ranking(ranked, out)
    return ranked
