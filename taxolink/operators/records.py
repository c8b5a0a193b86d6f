"""Table jobs over raw page records: acceptance filters and text extraction.

A record is *accepted* into the link graph when its whole text is ASCII,
it mentions the navigation keyword, and its trimmed title is non-empty and
outside the Category/Template namespaces.  The filters run in that order,
before any shuffle, so rejected records never leave their scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.functions import patterns as P
from taxolink.functions import text as T


def filter_ascii(df: DataFrame, col: str = "raw") -> DataFrame:
    """Keep records whose text has no character above U+007F."""
    return df.where(~T.has_non_ascii(col))


def filter_keyword(df: DataFrame, col: str = "raw", keyword: str = P.KEYWORD) -> DataFrame:
    """Keep records that contain ``keyword``, ASCII case ignored."""
    return df.where(T.has_keyword(col, keyword))


def with_title(df: DataFrame, col: str = "raw", name: str = "title") -> DataFrame:
    """Add the text of the record's last complete title element."""
    return df.withColumn(name, T.last_title(col))


def exclude_namespaces(df: DataFrame, col: str = "title", markers=P.NAMESPACE_MARKERS) -> DataFrame:
    """Drop rows whose title contains a namespace marker anywhere."""
    return df.where(~T.has_namespace_marker(col, markers))


def drop_untitled(df: DataFrame, col: str = "title") -> DataFrame:
    """Drop rows whose title is missing or empty."""
    return df.where(F.coalesce(F.length(col), F.lit(0)) > 0)


def rejection_reason(raw: str = "raw", keyword: str = P.KEYWORD) -> F.Column:
    """First acceptance filter a record fails, or 'accepted'."""
    title = T.trim_spaces(T.last_title(raw))
    return (
        F.when(T.has_non_ascii(raw), F.lit("non_ascii"))
        .when(~T.has_keyword(raw, keyword), F.lit("no_keyword"))
        .when(T.has_namespace_marker(title), F.lit("namespace"))
        .when(F.length(title) == 0, F.lit("untitled"))
        .otherwise(F.lit("accepted"))
    )


def accepted_records(records: DataFrame, keyword: str = P.KEYWORD, normalize_titles: bool = False) -> DataFrame:
    """Records that enter the graph, with ``title`` trimmed of spaces.

    With ``normalize_titles`` the title also has spaces and colons replaced
    by '_', like link targets, so that both spellings of a page meet.
    """
    df = filter_keyword(filter_ascii(records), "raw", keyword)
    kept = lambda t: F.when(~T.has_namespace_marker(t) & (F.length(t) > 0), t)
    df = df.withColumn("title", T.once(T.trim_spaces(T.last_title("raw")), kept)).where(F.col("title").isNotNull())
    if normalize_titles:
        df = df.withColumn("title", T.normalize_link("title"))
    return df


def filter_funnel(records: DataFrame, by: str = "dump_id") -> DataFrame:
    """Per group, how many records each filter removes in turn, and how many pass."""
    reason = rejection_reason()
    counts = [F.count_if(reason == F.lit(r)).alias(r) for r in ("non_ascii", "no_keyword", "namespace", "untitled", "accepted")]
    return records.groupBy(by).agg(F.count(F.lit(1)).alias("n_records"), *counts)


def extract_sections(records: DataFrame, heading: str = P.NAVIGATION_HEADING, full: bool = False) -> DataFrame:
    """One row per section: rec_id, pos (0-based), section with its heading."""
    return records.select(
        "rec_id", F.posexplode(T.sections("raw", heading, full)).alias("pos", "section")
    )


def extract_links(records: DataFrame, col: str = "raw") -> DataFrame:
    """One row per link body: rec_id, pos (0-based), link, as written."""
    return records.select("rec_id", F.posexplode(T.links(col)).alias("pos", "link"))


def extract_section_links(records: DataFrame, heading: str = P.NAVIGATION_HEADING) -> DataFrame:
    """Per record, the link bodies found inside its navigation sections."""
    return records.select("rec_id", T.links_of_sections(T.sections("raw", heading)).alias("links"))


def append_fallback_links(records: DataFrame) -> DataFrame:
    """Per record, section links plus the fallback links once per Name section."""
    return records.select("rec_id", T.record_links("raw").alias("links"))


def normalize_links(records: DataFrame) -> DataFrame:
    """One row per link body with its page id: rec_id, pos, target."""
    return extract_links(records).select("rec_id", "pos", T.normalize_link("link").alias("target"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of two or more rows with byte-identical text.

    The SHA-256 digest and length of a text stand for it, so no text is shuffled.
    """
    keyed = records.select("rec_id", "dump_id", F.sha2("raw", 256).alias("digest"), F.octet_length("raw").alias("n"))
    return (
        keyed.groupBy("digest", "n")
        .agg(
            F.min("rec_id").alias("first_rec_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("rec_id")).alias("rec_ids"),
            F.array_size(F.collect_set("dump_id")).cast("bigint").alias("n_dumps"),
        )
        .where("n_rows > 1")
        .select("first_rec_id", "n_rows", "rec_ids", "n_dumps")
    )
