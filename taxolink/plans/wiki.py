"""Jobs over the page records of wiki dumps: filters, extraction, the link
graph, its scores and the popularity ranking.

Every public function takes a session and the folder holding the tables
(``wiki_records``, ``hidden_titles``) and returns a DataFrame.  Jobs that
produce files write them below the session's checkpoint folder, in a fresh
folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxolink.functions import text as T
from taxolink.operators import graph as G
from taxolink.operators import pagerank as PR
from taxolink.operators import records as R
from taxolink.operators import redirects as RD
from taxolink.operators import ranking as RK
from taxolink.operators import sketches as SK
from taxolink.operators.components import connected_components
from taxolink.session import work_dir
from taxolink.sources import rank_state as RS
from taxolink.sources import tables

ROUNDS = PR.ROUNDS
TOP = 20
QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


# ---------------------------------------------------------------- helpers


def records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return tables.wiki_records(spark, folder, *cols)


def link_graph(spark: SparkSession, folder: str, by: tuple[str, ...] = (), **options) -> G.LinkGraph:
    """The dump graph, checkpointed once so each later use skips the parsing."""
    return G.build_link_graph(records(spark, folder), by=by, **options).checkpoint()


def scores(
    graph: G.LinkGraph,
    rounds: int = ROUNDS,
    state_dir: str | None = None,
    keep_round_zero: bool = False,
    store_every: int = 1,
    resume: bool = False,
) -> DataFrame:
    """(*by, id, rank) after ``rounds`` rounds from the initial ranks."""
    nodes = graph.initial_ranks().select(*graph.by, "id", "rank")
    return PR.iterate(
        nodes,
        graph.weighted_edges(),
        rounds,
        by=graph.by,
        state_dir=state_dir,
        keep_round_zero=keep_round_zero,
        store_every=store_every,
        resume=resume,
    )


def _by_rank():
    return [F.col("rank").desc(), F.col("id").asc()]


def rank_pages(page_records: DataFrame, hidden=None, limit: int | None = None, rounds: int = ROUNDS) -> DataFrame:
    """The popularity job on any DataFrame of page records (rec_id, dump_id, raw).

    Builds the graph, runs ``rounds`` rounds, hides ``hidden`` titles (a list
    or a one-column DataFrame; the fixed blocklist by default) after scoring
    and returns (pos, id, rank), only the first ``limit`` rows when given.
    """
    final = scores(G.build_link_graph(page_records), rounds)
    shown = RK.exclude_ids(final, RK.default_hidden_titles() if hidden is None else hidden)
    if limit is not None:
        return RK.top_k(shown, limit, _by_rank())
    return RK.with_positions(shown, _by_rank()).select("pos", "id", "rank")


# ---------------------------------------------------------------- record filters


def filter_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose whole text is ASCII."""
    return R.filter_ascii(records(spark, folder)).select("rec_id")


def filter_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Records that mention the navigation keyword, ASCII case ignored."""
    return R.filter_keyword(records(spark, folder)).select("rec_id")


def extract_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's title from its last complete title element."""
    return R.with_title(records(spark, folder)).select("rec_id", "title")


def exclude_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose title carries no Category:/Template: marker."""
    return R.exclude_namespaces(R.with_title(records(spark, folder))).select("rec_id", "title")


def drop_untitled(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a non-empty title."""
    return R.drop_untitled(R.with_title(records(spark, folder))).select("rec_id", "title")


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, how many records each acceptance filter removes in turn."""
    return R.filter_funnel(records(spark, folder)).select(
        "dump_id", "n_records", "non_ascii", "no_keyword", "namespace", "untitled", "accepted"
    )


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of rows carrying byte-identical page text."""
    return R.duplicate_records(records(spark, folder))


# ---------------------------------------------------------------- extraction


def extract_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Every navigation section of each record, in order."""
    return R.extract_sections(records(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link body of each record, in order, repeats kept."""
    return R.extract_links(records(spark, folder))


def extract_section_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the link bodies inside its navigation sections."""
    return R.extract_section_links(records(spark, folder))


def append_fallback_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the link list the graph takes from it, before normalisation."""
    return R.append_fallback_links(records(spark, folder))


def normalize_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link body with its page id."""
    return R.normalize_links(records(spark, folder))


# ---------------------------------------------------------------- graph


def _graph_rows(graph: G.LinkGraph) -> DataFrame:
    return graph.graph().select("id", "rank", "links")


def graph_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The link graph with initial scores, written as rank-state text.

    Pages whose id or links cannot be written in the text form are set
    aside in a second folder instead of being written wrongly.
    """
    out = out or work_dir(spark, "graph_build") + "/state"
    state = _graph_rows(link_graph(spark, folder)).checkpoint()
    RS.write_rank_state(state, out)
    return state


def graph_build_normalized_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The graph with titles normalised like link targets."""
    return _graph_rows(link_graph(spark, folder, normalize_titles=True))


def graph_build_full_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The graph with sections read up to the next heading line."""
    return _graph_rows(link_graph(spark, folder, full_sections=True))


def graph_build_own_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """The graph taking each Name section's own links."""
    return _graph_rows(link_graph(spark, folder, name_links="own"))


def redirect_resolved_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph with every link to a redirect page followed to the page it finally points to."""
    redirects = RD.read_redirects(tables.redirect_records(spark, folder))
    return _graph_rows(RD.resolve_links(link_graph(spark, folder), redirects))


def build_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted link list per accepted title, repeats kept."""
    return link_graph(spark, folder).graph().select("id", "links")


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Starting score per accepted title: 0.1 per accepted record."""
    return link_graph(spark, folder).initial_ranks()


def to_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per link occurrence."""
    return link_graph(spark, folder).edges()


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing link count of every page."""
    return link_graph(spark, folder).out_degrees()


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming link counts of every link target."""
    return link_graph(spark, folder).in_degrees()


def pages_without_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with no links: their score is lost every round."""
    g = link_graph(spark, folder)
    linked = g.link_counts.select(F.col("src").alias("id")).distinct()
    return g.initial_ranks().join(linked, "id", "left_anti").select("id", "n_records", "rank")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by more than one accepted record."""
    return G.duplicate_titles(records(spark, folder, "rev_ts"))


def self_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pages linking to themselves, with how many of their links do so."""
    g = link_graph(spark, folder)
    own = g.link_counts.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"), F.col("c").alias("n_self"))
    return own.join(g.out_degrees(), "id").select("id", "n_self", "out_degree")


def write_rank_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The graph as rank-state lines (id, line); unencodable pages go to a side folder."""
    out = out or work_dir(spark, "write_rank_state") + "/state"
    state = _graph_rows(link_graph(spark, folder)).checkpoint()
    good, _ = RS.write_rank_state(state, out)
    return good.select("id", "line")


def graph_snapshot_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the newest snapshot into the graph stored from the older ones.

    The stored graph has every title as the newest older snapshot with an
    accepted record of it gave it, and is written as a table; the newest
    snapshot's graph then replaces the links and scores of every title it
    carries, and titles it does not carry keep their stored rows.  Returns
    (id, rank, links, dump_id) where dump_id is that snapshot.
    """
    out = out or work_dir(spark, "graph_snapshot_upsert")
    recs = records(spark, folder)
    # One scalar, the newest snapshot id; the filters below then reach the scan.
    newest = recs.agg(F.max("dump_id").alias("d")).collect()[0]["d"]
    older = recs.where(F.col("dump_id") < F.lit(newest))
    latest = recs.where(F.col("dump_id") == F.lit(newest))

    def snapshot_graph(df: DataFrame) -> DataFrame:
        accepted = R.accepted_records(df)
        stamp = accepted.groupBy("title").agg(F.max("dump_id").alias("dump_id"))
        g = G.build_link_graph(accepted.join(stamp, ["title", "dump_id"], "left_semi").drop("title"))
        return _graph_rows(g).join(stamp.withColumnRenamed("title", "id"), "id", "left")

    stored_path, merged_path = f"{out}/stored", f"{out}/merged"
    snapshot_graph(older).write.mode("errorifexists").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    update = snapshot_graph(latest)
    merged = update.unionByName(stored.join(update.select("id"), "id", "left_anti"))
    merged.write.mode("errorifexists").parquet(merged_path)
    return spark.read.parquet(merged_path)


# ---------------------------------------------------------------- scores


def pagerank_rounds(spark: SparkSession, folder: str, out: str | None = None, resume: bool = False) -> DataFrame:
    """50 rounds over the dump graph, every round stored, and the final state
    written as rank-state text.

    With ``resume`` a run stopped at any point, the text included, continues
    from its last finished round in ``out``; rounds of another graph raise."""
    out = out or work_dir(spark, "pagerank_rounds")
    g = link_graph(spark, folder)
    final = scores(g, state_dir=f"{out}/rounds", resume=resume)
    state = final.join(g.graph().select("id", "links"), "id").select("id", "rank", "links").checkpoint()
    RS.write_rank_state(state, f"{out}/state", mode="overwrite" if resume else "errorifexists")
    return state


def pagerank_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every round's score of every page, stored partitioned by round; a rerun replaces them."""
    out = out or work_dir(spark, "pagerank_history")
    scores(link_graph(spark, folder), state_dir=out, store_every=10)
    return spark.read.parquet(out).where(F.col("round").between(1, ROUNDS)).select(F.col("round").cast("int"), "id", "rank")


def _ranked(spark: SparkSession, folder: str, hidden) -> DataFrame:
    final = scores(link_graph(spark, folder))
    return RK.with_positions(RK.exclude_ids(final, hidden), _by_rank()).select("pos", "id", "rank")


def popular_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All pages by descending score after 50 rounds, blocklist removed,
    written as ranking text best first."""
    out = out or work_dir(spark, "popular_pages") + "/ranking"
    ranked = _ranked(spark, folder, RK.default_hidden_titles()).checkpoint()
    RS.write_ranking(ranked, out)
    return ranked


def exclude_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking with the titles of the hidden-titles table removed after scoring."""
    return _ranked(spark, folder, tables.hidden_titles(spark, folder))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best pages after 50 rounds and the blocklist."""
    final = RK.exclude_ids(scores(link_graph(spark, folder)), RK.default_hidden_titles())
    return RK.top_k(final, TOP, _by_rank()).select(F.col("pos").cast("int"), "id", "rank")


def top_pages_per_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity job run separately per snapshot: 20 best pages each."""
    g = link_graph(spark, folder, by=("dump_id",))
    final = RK.exclude_ids(scores(g), RK.default_hidden_titles())
    top = RK.top_k(final, TOP, _by_rank(), partition_by=["dump_id"])
    return top.select("dump_id", F.col("pos").cast("int"), "id", "rank")


def top_score_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages whose links give each page the most score in the last round."""
    g = link_graph(spark, folder)
    before = scores(g, ROUNDS - 1).withColumnRenamed("id", "src")
    pages = g.pages.select(F.col("id").alias("dst"))
    sent = g.weighted_edges().join(pages, "dst", "left_semi").join(before, "src").select(
        F.col("dst").alias("id"), F.col("src").alias("source"), (F.lit(PR.DAMPING) * F.col("rank") * F.col("w")).alias("score")
    ).checkpoint()
    whole = sent.groupBy("id").agg((F.lit(PR.BASE) + F.sum("score")).alias("rank"))
    order = [F.col("score").cast("float").desc(), F.col("source").asc()]
    top = RK.top_k(sent, 10, order, partition_by=["id"], salt_on="source")
    return top.join(whole, "id").select("id", F.col("pos").cast("int"), "source", "score", (F.col("score") / F.col("rank")).alias("share"))


def write_ranking(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The popularity ranking as '-score<TAB>id' lines in rank order."""
    out = out or work_dir(spark, "write_ranking") + "/ranking"
    ranked = _ranked(spark, folder, RK.default_hidden_titles()).checkpoint()
    return RS.write_ranking(ranked, out)


def hidden_titles_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every hidden title: page or not, incoming links and would-be score."""
    g = link_graph(spark, folder)
    hidden = tables.hidden_titles(spark, folder)
    final = scores(g)
    incoming = g.link_counts.groupBy(F.col("dst").alias("title")).agg(F.sum("c").alias("n_links"))
    pages = g.pages.select(F.col("id").alias("title"), F.lit(True).alias("is_page"))
    return (
        hidden.join(pages, "title", "left")
        .join(incoming, "title", "left")
        .join(final.withColumnRenamed("id", "title"), "title", "left")
        .select(
            "title",
            F.coalesce("is_page", F.lit(False)).alias("is_page"),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            "rank",
        )
    )


def _last_round(g: G.LinkGraph) -> DataFrame:
    """Pages and link-only targets after the final round, from round 49."""
    r49 = scores(g, ROUNDS - 1)
    pages = g.pages.select("id")
    return PR.step_with_targets(pages, g.weighted_edges(), r49)


def attach_links(spark: SparkSession, folder: str) -> DataFrame:
    """Final state: pages with score and links, link-only targets with score and null links."""
    g = link_graph(spark, folder)
    last = _last_round(g)
    return last.join(g.graph().select("id", "links"), "id", "left").select("id", "rank", "links")


def link_only_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets without a page: how often linked and the score they swallow."""
    g = link_graph(spark, folder)
    lost = _last_round(g).where(~F.col("is_page")).select("id", F.col("rank").alias("lost"))
    counts = g.in_degrees().where(~F.col("is_page")).select("id", "n_links", "n_sources")
    return counts.join(lost, "id", "left").select(
        "id", "n_links", "n_sources", F.coalesce("lost", F.lit(0.0)).alias("lost")
    )


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each link carries in round 1: 0.85 * r0(src) / out-degree(src)."""
    g = link_graph(spark, folder)
    per_link = g.initial_ranks().join(g.out_degrees(), "id").where(F.col("out_degree") > 0).select(
        F.col("id").alias("src"), (F.lit(PR.DAMPING) * F.col("rank") / F.col("out_degree")).alias("contrib")
    )
    return G.per_occurrence(g.link_counts.join(per_link, "src")).select("src", "dst", "contrib")


def sum_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Round-1 incoming score per id, plus the base score once per page."""
    g = link_graph(spark, folder)
    r0 = g.initial_ranks().select("id", "rank")
    return PR.step_with_targets(g.pages.select("id"), g.weighted_edges(), r0).select("id", "rank", "is_page")


def pagerank_to_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    """Scores iterated until they stop changing (limit of the recurrence)."""
    g = link_graph(spark, folder)
    nodes = g.initial_ranks().select("id", "rank")
    final, rounds = PR.iterate_to_fixed_point(nodes, g.weighted_edges())
    return final.select("id", "rank", F.lit(rounds).cast("int").alias("rounds"))


def score_mass_by_round(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Total score per round and where it leaks: to missing targets and on
    pages without links.  Computed in one pass over the stored rounds."""
    out = out or work_dir(spark, "score_mass_by_round")
    g = link_graph(spark, folder)
    scores(g, state_dir=out, keep_round_zero=True, store_every=10)
    history = spark.read.parquet(out).select(F.col("round").cast("int").alias("round"), "id", "rank")
    pages = g.pages.select(F.col("id").alias("dst"), F.lit(True).alias("_is_page"))
    leak = (
        g.link_counts.join(pages, "dst", "left")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("c").alias("deg"), F.sum(F.when(F.col("_is_page").isNull(), F.col("c")).otherwise(0)).alias("miss"))
    )
    per_page = g.pages.select("id").join(leak, "id", "left").select(
        "id",
        F.coalesce(F.col("miss") / F.col("deg"), F.lit(0.0)).alias("miss_share"),
        F.col("deg").isNull().alias("dangling"),
    )
    per_round = (
        history.join(per_page, "id")
        .groupBy("round")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("rank").alias("total"),
            F.sum(F.col("rank") * F.col("miss_share")).alias("_miss"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("_dangling"),
        )
    )
    prev = per_round.select((F.col("round") + 1).alias("round"), "_miss", "_dangling")
    return (
        per_round.select("round", "pages", "total")
        .join(prev, "round", "left")
        .select(
            "round",
            "pages",
            "total",
            (F.lit(PR.DAMPING) * F.col("_miss")).alias("to_missing"),
            F.col("_dangling").alias("on_dangling"),
        )
    )


def pagerank_convergence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per round 1..50, how much the scores still move: total and largest change.

    ``l1_change`` is the sum over pages of |r[t] - r[t-1]| and ``max_change``
    the largest single |r[t] - r[t-1]|; both shrink by about the damping factor
    per round once the ranking settles, showing how far round 50 is from the
    limit.  Computed in one pass over the stored rounds.
    """
    out = out or work_dir(spark, "pagerank_convergence")
    scores(link_graph(spark, folder), state_dir=out, keep_round_zero=True, store_every=10)
    history = spark.read.parquet(out).select(F.col("round").cast("int").alias("round"), "id", "rank")
    before = history.select((F.col("round") + 1).alias("round"), "id", F.col("rank").alias("prev"))
    change = F.abs(F.col("rank") - F.col("prev"))
    return (
        history.join(before, ["round", "id"])
        .groupBy("round")
        .agg(F.sum(change).alias("l1_change"), F.max(change).alias("max_change"))
    )


# ---------------------------------------------------------------- estimates


def _accepted_targets(spark: SparkSession, folder: str) -> DataFrame:
    return G.accepted_links(records(spark, folder)).select("dump_id", F.col("title").alias("src"), F.explode("links").alias("dst"))


def approx_distinct_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, an estimate of its distinct link targets (HyperLogLog++)."""
    return SK.approx_distinct(_accepted_targets(spark, folder), "dump_id", "dst").select(
        "dump_id", F.col("n").cast("bigint").alias("n_targets")
    )


def approx_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming link count of every target, at most 0.1 % of all links too high.

    Listing every target shuffles one partial count per target and task anyway, so
    the estimate is that count itself: a sketch would add work and only lose accuracy.
    """
    return _accepted_targets(spark, folder).groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_links_est"))


def approx_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most linked targets, estimated in one pass that keeps no list of targets."""
    return SK.approx_top(_accepted_targets(spark, folder), "dst", TOP).select(F.col("dst").alias("id"), F.col("n").alias("n_links"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the final 50-round page scores."""
    final = scores(link_graph(spark, folder))
    return SK.approx_quantiles(final, "rank", QUANTILES).select("q", F.col("value").alias("rank"))


def link_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that links between pages join: (id, island, n_pages).

    An island is named by its least id; a page without links to or from other
    pages is an island of its own.
    """
    g = link_graph(spark, folder)
    pages = g.pages.select("id").distinct()
    links = (
        g.link_counts.select("src", "dst")
        .join(pages.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .join(pages.withColumnRenamed("id", "src"), "src", "left_semi")
    )
    islands = connected_components(links.select("src", "dst"))
    named = pages.join(islands.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("id", F.coalesce("component", "id").alias("island")).checkpoint()
    sizes = named.groupBy("island").agg(F.count(F.lit(1)).alias("n_pages"))
    return named.join(sizes, "island").select("id", "island", "n_pages")
