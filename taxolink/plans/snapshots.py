"""Jobs that compare the wiki between its dump snapshots.

A snapshot is compared with the next one in ``wiki_records``.  Every function takes a
session and the folder holding that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxolink.operators import graph as G
from taxolink.operators import pagerank as PR
from taxolink.operators import ranking as RK
from taxolink.plans.wiki import link_graph, records, scores
from taxolink.session import work_dir


def _side_by_side(spark: SparkSession, folder: str, rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """(dump_before, dump_after, *keys, <value>_before, <value>_after) from rows per ``dump_id``.

    Each row takes part in two comparisons, as the later and as the earlier one, and rows of one
    comparison meet in an aggregate.  ``values`` maps names to columns; missing rows give null.
    """
    # One row per snapshot.
    dumps = records(spark, folder).select("dump_id").distinct()
    pairs = dumps.select(F.col("dump_id").alias("dump_before"), F.lead("dump_id").over(Window.orderBy("dump_id")).alias("dump_after"))
    pairs = pairs.where(F.col("dump_after").isNotNull())
    sides = pairs.select("*", F.explode(F.array("dump_before", "dump_after")).alias("dump_id"))
    met = rows.join(F.broadcast(sides), "dump_id")
    pick = lambda side, column: F.max(F.when(F.col("dump_id") == F.col(f"dump_{side}"), column))
    both = [pick(side, column).alias(f"{name}_{side}") for name, column in values.items() for side in ("before", "after")]
    return met.groupBy("dump_before", "dump_after", *keys).agg(*both)


def link_changes_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Links that pages gained or lost from one snapshot to the next."""
    counts = link_graph(spark, folder, by=("dump_id",)).link_counts
    compared = _side_by_side(spark, folder, counts, ["src", "dst"], {"n": F.col("c")}).na.fill(0, ["n_before", "n_after"])
    return compared.where("n_before <> n_after")


def page_rank_delta_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Score and place of every page in successive snapshots; scores equal in single precision share a place."""
    final = scores(link_graph(spark, folder, by=("dump_id",)))
    shown = RK.exclude_ids(final, RK.default_hidden_titles()).withColumn("rounded", F.col("rank").cast("float"))
    placed = RK.with_positions(shown, [F.desc("rounded"), F.col("id").asc()], ["dump_id"])
    first = placed.groupBy("dump_id", "rounded").agg(F.min("pos").alias("place"))
    rows = placed.join(first, ["dump_id", "rounded"]).select("dump_id", "id", "rank", "place")
    compared = _side_by_side(spark, folder, rows, ["id"], {"rank": F.col("rank"), "place": F.col("place")})
    return compared.withColumn("place_change", F.col("place_before") - F.col("place_after"))


def scores_after_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Limit scores before and after the newest snapshot arrived, the new ones derived from the old.

    Both are stored, so that the next update can start from them.
    """
    out = out or work_dir(spark, "scores_after_update")
    recs = records(spark, folder)
    newest = recs.agg(F.max("dump_id")).first()[0]  # one number
    old = G.build_link_graph(recs.where(F.col("dump_id") < F.lit(newest))).checkpoint()
    limits, _ = PR.iterate_to_fixed_point(old.initial_ranks().select("id", "rank"), old.weighted_edges())
    limits.select("id", "rank").write.parquet(f"{out}/before")
    stored = spark.read.parquet(f"{out}/before")

    new = link_graph(spark, folder)
    updated, _ = PR.update_to_fixed_point(new.pages, new.weighted_edges(), stored)
    updated.select("id", "rank").write.parquet(f"{out}/after")
    after = spark.read.parquet(f"{out}/after")
    return after.join(stored.withColumnRenamed("rank", "rank_before"), "id", "left").select("id", "rank_before", "rank")
