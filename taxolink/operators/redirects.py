"""Redirect pages: where each of them finally leads, and the link graph without them.

Redirects form chains.  Every round joins the open ones with all of them and so doubles
the steps each has taken: a chain of a thousand redirects takes ten rounds.  A redirect is
open while its target is a redirect too.  As every chain holds a shorter one, some redirects
come to an end in every round until only those are open that lead into a circle; these
lead nowhere and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.functions import patterns as P
from taxolink.functions import text as T
from taxolink.operators.graph import LinkGraph
from taxolink.session import stored


def read_redirects(records: DataFrame) -> DataFrame:
    """(id, target): one redirect per title, from records (rec_id, dump_id, raw).

    Both are page ids, spelt like link targets.  Records without a redirect element, a title
    or a target are ignored.  The newest snapshot counts, and its greatest rec_id.
    """
    title = T.normalize_link(T.trim_spaces(T.last_title("raw")))
    target = T.normalize_link(F.regexp_extract("raw", P.REDIRECT, 1))
    named = records.select(title.alias("id"), target.alias("target"), "dump_id", "rec_id").where("id <> '' and target <> ''")
    return named.groupBy("id").agg(F.max_by("target", F.struct("dump_id", "rec_id")).alias("target"))


def final_targets(redirects: DataFrame) -> DataFrame:
    """(id, target) with the page that each redirect finally leads to; none for circles."""
    start = stored(redirects.select("id", "target"), "redirects")
    ids = start.select(F.col("id").alias("target"))
    ended = stored(start.join(ids, "target", "left_anti").select("id", "target"), "redirects")
    done = [ended]
    open_ = stored(start.join(ids, "target", "left_semi").select("id", "target"), "redirects")
    left = open_.count()
    while left:
        # Every redirect's target so far, the ended ones included, is one jump.
        jumps = open_.unionByName(_union(done)).select(F.col("id").alias("target"), F.col("target").alias("next"))
        moved = stored(open_.join(jumps, "target").select("id", F.col("next").alias("target")), "redirects")
        done.append(stored(moved.join(ids, "target", "left_anti").select("id", "target"), "redirects"))
        open_ = stored(moved.join(ids, "target", "left_semi").select("id", "target"), "redirects")
        before, left = left, open_.count()
        if left == before:
            break
    return _union(done)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def resolve_links(graph: LinkGraph, redirects: DataFrame) -> LinkGraph:
    """``graph`` with every link to a redirect replaced by one to its final target.

    Links are counted per source and old target before they move, so a redirect that very
    many pages link to costs one row per page.
    """
    new = final_targets(redirects).select(F.col("id").alias("dst"), "target")
    keys = [*graph.by, "src"]
    moved = graph.link_counts.join(new, "dst", "left").select(*keys, F.coalesce("target", "dst").alias("dst"), "c")
    return LinkGraph(graph.pages, moved.groupBy(*keys, "dst").agg(F.sum("c").alias("c")), graph.by)
