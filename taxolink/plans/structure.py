"""Jobs on how the pages of the wiki hang together: what leads where, what goes in circles
and what leads nowhere.

Every function takes a session and the folder holding ``wiki_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxolink.operators import reach
from taxolink.operators.near_names import nearest_names
from taxolink.plans.wiki import link_graph
from taxolink.session import setting


def link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the most linked page and every other page, both ways; null where no path exists."""
    g = link_graph(spark, folder)
    incoming = g.link_counts.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("n"))
    linked = g.pages.select("id").join(incoming, "id", "left").select("id", F.coalesce("n", F.lit(0)).alias("n"))
    root = linked.orderBy(F.desc("n"), "id").limit(1).select("id")
    steps = reach.distances(g.page_links(), root)
    way = lambda name, column: steps.where(F.col("way") == name).select(F.col("node").alias("id"), F.col("steps").alias(column))
    pages = g.pages.select("id")
    return pages.join(way("from", "steps_from_root"), "id", "left").join(way("to", "steps_to_root"), "id", "left")


def circular_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that links lead back to, with the circle each is on and its size."""
    found = reach.circles(link_graph(spark, folder).page_links())
    sizes = found.groupBy("circle").agg(F.count("*").alias("n_pages"))
    return found.join(sizes, "circle").select(F.col("node").alias("id"), "circle", "n_pages")


def link_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How densely interlinked the surroundings of each page are, as its core number.

    No table is broadcast, as all of it would pass through the driver.
    """
    zero = F.lit(0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        g = link_graph(spark, folder)
        cores = reach.core_numbers(g.page_links()).withColumnRenamed("node", "id")
        return g.pages.select("id").join(cores, "id", "left").select(
            "id", F.coalesce("n_neighbours", zero.cast("long")).alias("n_neighbours"), F.coalesce("core", zero).alias("core")
        ).checkpoint()


def _plain(name: Column) -> Column:
    """A name without the differences that don't matter: case, and what stands for a space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s:_]", " "))


def dead_link_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Existing pages that a link target without a page probably means, by their names."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        g = link_graph(spark, folder)
        titles = g.pages.select(F.col("id").alias("suggestion"), _plain(F.col("id")).alias("near"))
        targets = g.link_counts.select(F.col("dst").alias("id")).distinct().join(g.pages, "id", "left_anti")
        name = _plain(F.regexp_extract("id", r"(?s)^[^|#]*", 0))
        dead = targets.select(F.col("id").alias("target"), name.alias("name")).where("name <> ''").checkpoint()
        found = nearest_names(dead.select("name").distinct(), titles.select(F.col("near").alias("name")).distinct())
        return dead.join(found, "name").join(titles, "near").select("target", "suggestion", "distance").checkpoint()
