"""Rank-state text: the line format scores are saved in between runs.

A page line is ``id<TAB>score:<spaces>link link …``; a link-only target is
written as ``target<TAB>score`` with no colon.  Reading splits a line at its
first colon: before it, the first tab field (trimmed) is the id and the last
one (trimmed) the score; after it, the space-separated pieces are the links.
Lines without a colon carry no page and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxolink.functions import text as T

ITERATION_DEFAULT = 0.5  # score of an unreadable score text when iterating
RANKING_DEFAULT = 0.0  # score of an unreadable score text when ranking

# Characters that cannot appear in an id or a link of an encodable line.
_ID_FORBIDDEN = r"[\t\n\r:]"
_LINK_FORBIDDEN = r"[\t\n\r ]"


def _prefix(line: Column) -> Column:
    return F.substring_index(line, ":", 1)


def _suffix(line: Column) -> Column:
    return F.substr(line, F.instr(line, ":") + F.lit(1))


def _tab_fields(line: Column) -> Column:
    return F.split(_prefix(line), "\t", -1)


def parse_rank_state(df: DataFrame, default: float = ITERATION_DEFAULT, line: str = "line") -> DataFrame:
    """Parse rank-state lines into (…, id, rank, links); keeps the other columns.

    Lines without a colon give no row; every other line gives one, repeats
    included.  A score that is not a finite decimal number becomes
    ``default``.
    """
    ln = F.col(line)
    fields = _tab_fields(ln)
    score = T.parse_decimal(T.trim_white(F.element_at(fields, -1)))
    return (
        df.where(F.instr(ln, ":") > 0)
        .withColumn("id", T.trim_white(F.element_at(fields, 1)))
        .withColumn("rank", F.coalesce(score, F.lit(float(default))))
        .withColumn("links", F.filter(F.split(_suffix(ln), " ", -1), lambda x: x != F.lit("")))
    )


def quarantine_reason(line: str = "line") -> Column:
    """First reason a rank-state line cannot be read as intended, else null.

    ``blank``: empty after trimming white space.  ``no_colon``: no colon and
    not a link-only line ``text<TAB>number``.  ``no_tab``: a colon with no
    tab before it.  ``bad_score``: the score before the colon is not a finite
    decimal number.
    """
    ln = F.col(line)
    has_colon = F.instr(ln, ":") > 0
    tabs = F.split(ln, "\t", -1)
    link_only = (
        (F.size(tabs) >= 2)
        & (F.length(T.trim_white(F.element_at(tabs, 1))) > 0)
        & T.parse_decimal(T.trim_white(F.element_at(tabs, -1))).isNotNull()
    )
    score = T.parse_decimal(T.trim_white(F.element_at(_tab_fields(ln), -1)))
    return (
        F.when(F.length(T.trim_white(ln)) == 0, F.lit("blank"))
        .when(~has_colon & ~link_only, F.lit("no_colon"))
        .when(has_colon & (F.instr(_prefix(ln), "\t") == 0), F.lit("no_tab"))
        .when(has_colon & score.isNull(), F.lit("bad_score"))
    )


def quarantine(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that cannot be read as intended, each with its first reason."""
    return df.withColumn("reason", quarantine_reason(line)).where(F.col("reason").isNotNull())


def dedupe_pages(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One line per id within ``keys``: greatest score, ties to the greatest line text.

    Identical lines collapse first, so a repeated line counts once.
    """
    best = F.max(F.struct("rank", "line", "links")).alias("best")
    return parsed.groupBy(*keys, "id").agg(best).select(*keys, "id", "best.rank", "best.links", "best.line")


def encodable(id_col: str = "id", links_col: str = "links") -> Column:
    """True when the id and every link survive the text form unchanged."""
    bad_link = F.exists(F.col(links_col), lambda x: x.rlike(_LINK_FORBIDDEN) | (x == F.lit("")))
    return (
        ~F.col(id_col).rlike(_ID_FORBIDDEN)
        & (F.length(F.col(id_col)) > 0)
        & (F.col(id_col) == T.trim_white(F.col(id_col)))
        & ~F.coalesce(bad_link, F.lit(False))
    )


def encode_line(id_col: str = "id", rank_col: str = "rank", links_col: str = "links") -> Column:
    """``id<TAB>score:`` plus `` link`` per link; ``id<TAB>score`` when links is null."""
    head = F.concat(F.col(id_col), F.lit("\t"), F.col(rank_col).cast("string"))
    tail = F.concat(F.lit(":"), F.array_join(F.transform(F.col(links_col), lambda x: F.concat(F.lit(" "), x)), ""))
    return F.when(F.col(links_col).isNull(), head).otherwise(F.concat(head, tail))


def split_encodable(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(encodable rows with ``line``, rows set aside because they cannot be encoded)."""
    flagged = state.withColumn("_ok", encodable())
    good = flagged.where("_ok").drop("_ok").withColumn("line", encode_line())
    bad = flagged.where(~F.col("_ok")).drop("_ok")
    return good, bad


def write_rank_state(
    state: DataFrame, path: str, rejected_path: str | None = None, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write (id, rank, links) as rank-state text files in ``path``.

    Rows that cannot be encoded are written as Parquet to ``rejected_path``
    (default ``path + "_rejected"``) instead.  Returns both parts as written.
    An existing folder is an error unless ``mode`` says otherwise.
    """
    good, bad = split_encodable(state)
    good.select("line").write.mode(mode).text(path)
    bad.write.mode(mode).parquet(rejected_path or path.rstrip("/") + "_rejected")
    return good, bad


def read_rank_state_files(spark, path: str, default: float = ITERATION_DEFAULT) -> DataFrame:
    """Read rank-state text files into (id, rank, links, line)."""
    return parse_rank_state(spark.read.text(path).withColumnRenamed("value", "line"), default)


def ranking_line(rank_col: str = "rank", id_col: str = "id") -> Column:
    """``-score<TAB>id`` with the negated score as single precision."""
    return F.concat((-F.col(rank_col)).cast("float").cast("string"), F.lit("\t"), F.col(id_col))


def write_ranking(ranking: DataFrame, path: str, order_col: str = "pos", mode: str = "errorifexists") -> DataFrame:
    """Write ranking lines best first; the files are ordered by ``order_col``.

    A global sort range-partitions the lines, so the part files read in name
    order give the ranking in order.
    """
    lines = ranking.select(order_col, ranking_line().alias("line"))
    lines.orderBy(order_col).select("line").write.mode(mode).text(path)
    return lines
