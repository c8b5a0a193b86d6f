"""Jobs over saved rank-state lines: reading, validation, one more round,
resuming a run, rankings and score changes between rounds.

The ``rank_state`` table holds the text lines earlier runs left, tagged with
their run and the round after which they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxolink.operators import graph as G
from taxolink.operators import pagerank as PR
from taxolink.operators import ranking as RK
from taxolink.session import work_dir
from taxolink.sources import rank_state as RS
from taxolink.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.rank_state(spark, folder)


def read_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with a colon as (run_id, round, id, rank, links); bad scores read 0.5."""
    return RS.parse_rank_state(_lines(spark, folder)).select("run_id", "round", "id", "rank", "links")


def rank_state_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be read as intended, each with its first reason."""
    return RS.quarantine(_lines(spark, folder)).select("run_id", "round", "line", "reason")


def _state_graph(pages: DataFrame, keys: list[str]) -> G.LinkGraph:
    """Link graph of parsed pages (keys…, id, rank, links); the ids are the pages."""
    links = pages.select(*keys, F.col("id").alias("title"), "links")
    link_counts = (
        links.select(*keys, F.col("title").alias("src"), F.explode("links").alias("dst"))
        .groupBy(*keys, "src", "dst")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    counted = pages.select(*keys, "id", F.lit(1).cast("bigint").alias("n_records"))
    return G.LinkGraph(counted, link_counts, tuple(keys))


def _latest_round(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Pages of each run's greatest round; a round counts even if none of its lines is a page."""
    latest = lines.groupBy("run_id").agg(F.max("round").alias("round"))
    return parsed.join(latest, ["run_id", "round"], "left_semi")


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved (run, round) state advanced by exactly one round.

    Pages are the de-duplicated ids of the state; targets without a page
    get the damped sum alone and null links.
    """
    keys = ["run_id", "round"]
    pages = RS.dedupe_pages(RS.parse_rank_state(_lines(spark, folder)), keys).checkpoint()
    g = _state_graph(pages, keys)
    nxt = PR.step_with_targets(
        pages.select(*keys, "id"), g.weighted_edges(), pages.select(*keys, "id", "rank"), by=tuple(keys)
    )
    return nxt.join(pages.select(*keys, "id", "links"), [*keys, "id"], "left").select(
        "run_id", "round", "id", "rank", "links"
    )


def pagerank_resume(spark: SparkSession, folder: str, rounds: int = PR.ROUNDS, out: str | None = None) -> DataFrame:
    """Each run restarted from its latest saved round and continued to ``rounds``.

    All runs iterate in one loop keyed by run, each joining at the round
    from which its remaining rounds start; a run already at or past
    ``rounds`` runs zero rounds.  The
    final state of every run is written as rank-state text, one folder per run.
    """
    out = out or work_dir(spark, "pagerank_resume")
    lines = _lines(spark, folder)
    latest = _latest_round(RS.parse_rank_state(lines), lines)
    pages = RS.dedupe_pages(latest, ["run_id", "round"]).checkpoint()
    todo = F.greatest(F.lit(rounds) - F.col("round"), F.lit(0)).cast("int")
    g = _state_graph(pages, ["run_id"])
    nodes = pages.select("run_id", "id", "rank", todo.alias("todo"))
    out_df = PR.iterate_staggered(nodes, g.weighted_edges(), by=("run_id",)).withColumnRenamed("todo", "rounds_run")
    out_df = out_df.checkpoint()
    state = out_df.join(pages.select("run_id", "id", "links"), ["run_id", "id"])
    good, bad = RS.split_encodable(state)
    good.select("run_id", "line").write.mode("errorifexists").partitionBy("run_id").text(f"{out}/state")
    bad.write.mode("errorifexists").parquet(f"{out}/rejected")
    return out_df.select("run_id", "id", "rank", "rounds_run")


def ranking_view(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run and round, the parsed page lines by descending score, blocklist removed.

    Unreadable scores read 0.0.  Each ranking is also written as
    '-score<TAB>id' text, one folder per run and round, best first.
    """
    out = out or work_dir(spark, "ranking_view")
    parsed = RS.parse_rank_state(_lines(spark, folder), RS.RANKING_DEFAULT)
    shown = RK.exclude_ids(parsed, RK.default_hidden_titles())
    ranked = RK.with_positions(
        shown, [F.col("rank").desc(), F.col("id").asc(), F.col("line").asc()], partition_by=["run_id", "round"]
    ).select("run_id", "round", "pos", "id", "rank")
    ranked = ranked.checkpoint()
    # Range partitioning keeps each ranking in order across part files, so a
    # large ranking is written by many tasks and reads back in file-name order.
    (
        ranked.select("run_id", "round", "pos", RS.ranking_line().alias("line"))
        .repartitionByRange("run_id", "round", "pos")
        .sortWithinPartitions("run_id", "round", "pos")
        .select("run_id", "round", "line")
        .write.mode("errorifexists")
        .partitionBy("run_id", "round")
        .text(f"{out}/rankings")
    )
    return ranked


def rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's two latest saved rounds compared page by page."""
    lines = _lines(spark, folder)
    pages = RS.dedupe_pages(RS.parse_rank_state(lines, RS.RANKING_DEFAULT), ["run_id", "round"])
    rounds = lines.select("run_id", "round").distinct()
    newest = Window.partitionBy("run_id").orderBy(F.col("round").desc())
    pick = rounds.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= 2)
    pair = pick.groupBy("run_id").agg(
        F.max("round").alias("round_after"), F.min("round").alias("round_before"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") == 2).drop("_n")
    before = pages.join(pair, (pages.run_id == pair.run_id) & (pages["round"] == pair.round_before)).select(
        pages.run_id, "id", F.col("rank").alias("rank_before")
    )
    after = pages.join(pair, (pages.run_id == pair.run_id) & (pages["round"] == pair.round_after)).select(
        pages.run_id, "id", F.col("rank").alias("rank_after")
    )
    both = before.join(after, ["run_id", "id"], "full").join(pair, "run_id")
    return both.select(
        "run_id",
        "id",
        F.col("round_before").cast("int"),
        F.col("round_after").cast("int"),
        "rank_before",
        "rank_after",
        (F.col("rank_after") - F.col("rank_before")).alias("delta"),
    )
