"""Graph build and scores on a hand-written dump."""

import math

import pytest
from fixtures import (
    EXPECTED_GRAPH,
    EXPECTED_LINK_ONLY_ROUND_1,
    EXPECTED_LINK_ONLY_ROUND_50,
    EXPECTED_SCORES,
    TWO_PAGE_CYCLE_ROUND_50,
    WIKI_PAGES,
)
from pyspark.sql import functions as F

from taxolink.functions import text as T
from taxolink.operators import graph as G
from taxolink.operators import pagerank as PR
from taxolink.operators import ranking as RK
from taxolink.operators import records as R


@pytest.fixture(scope="module")
def records(spark):
    rows = [(i + 1, 20240101, raw) for i, raw in enumerate(WIKI_PAGES)]
    return spark.createDataFrame(rows, "rec_id bigint, dump_id bigint, raw string")


@pytest.fixture(scope="module")
def graph(records):
    return G.build_link_graph(records)


def test_graph_matches_hand_derivation(graph):
    got = {r["id"]: (r["rank"], r["links"]) for r in graph.graph().collect()}
    assert set(got) == set(EXPECTED_GRAPH)
    for k, (rank, links) in EXPECTED_GRAPH.items():
        assert math.isclose(got[k][0], rank)
        assert got[k][1] == links


def test_funnel_counts_each_filter_once(records):
    row = R.filter_funnel(records).collect()[0]
    assert (row.non_ascii, row.no_keyword, row.namespace, row.untitled, row.accepted) == (1, 1, 2, 1, 7)
    assert row.n_records == 12


def test_degrees_and_edges_agree(graph):
    degs = {r["id"]: r["out_degree"] for r in graph.out_degrees().collect()}
    assert degs == {k: len(v[1]) for k, v in EXPECTED_GRAPH.items()}
    assert graph.edges().count() == sum(degs.values())
    ind = {r["id"]: (r["n_links"], r["is_page"]) for r in graph.in_degrees().collect()}
    assert ind["Arthropoda"] == (2, False)
    assert ind["Chordata"] == (4, True)
    assert sum(v[0] for v in ind.values()) == sum(degs.values())


def _scores(graph, rounds):
    nodes = graph.initial_ranks().select("id", "rank")
    return {r["id"]: r["rank"] for r in PR.iterate(nodes, graph.weighted_edges(), rounds).collect()}


@pytest.mark.parametrize("col,rounds", [(0, 1), (1, 2), (2, 50)])
def test_scores_after_rounds(graph, col, rounds):
    got = _scores(graph, rounds)
    assert set(got) == set(EXPECTED_SCORES)
    for k, v in EXPECTED_SCORES.items():
        assert math.isclose(got[k], v[col], rel_tol=1e-9), (k, got[k], v[col])


def test_link_only_targets_get_damped_sum_without_base(graph):
    pages = graph.pages.select("id")
    r0 = graph.initial_ranks().select("id", "rank")
    first = {r["id"]: r for r in PR.step_with_targets(pages, graph.weighted_edges(), r0).collect()}
    for k, v in EXPECTED_LINK_ONLY_ROUND_1.items():
        assert not first[k]["is_page"] and math.isclose(first[k]["rank"], v, rel_tol=1e-9)
    r49 = PR.iterate(graph.initial_ranks().select("id", "rank"), graph.weighted_edges(), 49)
    last = {r["id"]: r["rank"] for r in PR.step_with_targets(pages, graph.weighted_edges(), r49).collect()}
    for k, v in EXPECTED_LINK_ONLY_ROUND_50.items():
        assert math.isclose(last[k], v, rel_tol=1e-9)


def test_two_page_cycle(spark):
    nodes = spark.createDataFrame([("a", 0.1), ("b", 0.1)], "id string, rank double")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    got = {r["id"]: r["rank"] for r in PR.iterate(nodes, edges, 50).collect()}
    assert all(math.isclose(v, TWO_PAGE_CYCLE_ROUND_50, rel_tol=1e-9) for v in got.values())
    fixed, rounds = PR.iterate_to_fixed_point(nodes, edges)
    assert all(math.isclose(r["rank"], 5e-6, rel_tol=1e-6) for r in fixed.collect())
    assert rounds > 50


def test_ranking_hides_blocklist_after_scoring(graph):
    final = PR.iterate(graph.initial_ranks().select("id", "rank"), graph.weighted_edges(), 50)
    ranked = RK.with_positions(RK.exclude_ids(final, RK.default_hidden_titles()), [F.col("rank").desc(), F.col("id")])
    order = [r["id"] for r in ranked.orderBy("pos").collect()]
    assert order == ["Chordata", "Animalia", "Fungi", "Homo sapiens", "Plantae"]
    assert [r["pos"] for r in ranked.orderBy("pos").collect()] == [1, 2, 3, 4, 5]


def test_resumed_run_equals_uninterrupted(graph, scratch):
    nodes = graph.initial_ranks().select("id", "rank")
    state = f"{scratch}/rounds"
    PR.iterate(nodes, graph.weighted_edges(), 20, state_dir=state)
    resumed = {r["id"]: r["rank"] for r in PR.iterate(nodes, graph.weighted_edges(), 50, state_dir=state, resume=True).collect()}
    straight = _scores(graph, 50)
    assert resumed.keys() == straight.keys()
    assert all(math.isclose(resumed[k], straight[k], rel_tol=1e-12) for k in straight)
    stored = [r["round"] for r in graph.pages.sparkSession.read.parquet(state).select("round").distinct().collect()]
    assert sorted(stored) == list(range(1, 51))


def test_mass_law_on_closed_graph(spark):
    # every page has links and every target is a page: S' = 0.85 S + N base
    nodes = spark.createDataFrame([("a", 0.1), ("b", 0.3), ("c", 0.2)], "id string, rank double")
    edges = spark.createDataFrame(
        [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "a", 0.25), ("c", "c", 0.75)],
        "src string, dst string, w double",
    )
    s0 = 0.6
    s1 = sum(r["rank"] for r in PR.iterate(nodes, edges, 1).collect())
    assert math.isclose(s1, 0.85 * s0 + 3 * 7.5e-7, rel_tol=1e-12)


def test_graph_options(records):
    own = {r["id"]: r["links"] for r in G.build_link_graph(records, name_links="own").graph().collect()}
    assert own["Animalia"] == ["Arthropoda", "Chordata", "Linnaeus"]
    full = {r["id"]: r["links"] for r in G.build_link_graph(records, full_sections=True).graph().collect()}
    assert full["Chordata"] == ["Animalia", "Aves", "Chordata", "Homo_sapiens"]
    norm = {r["id"] for r in G.build_link_graph(records, normalize_titles=True).graph().collect()}
    assert "Homo_sapiens" in norm and "Homo sapiens" not in norm


def test_snapshot_upsert_replaces_titles_of_newest_snapshot(spark, scratch):
    from taxolink.plans import wiki

    # two made-up snapshots: the newer one carries "B" again with other links
    old = [
        (1, 20240101, "<page><title>A</title><text>==Taxonavigation== [[B]]</text></page>"),
        (2, 20240101, "<page><title>B</title><text>==Taxonavigation== [[A]] [[C]]</text></page>"),
    ]
    new = [(3, 20250101, "<page><title>B</title><text>==Taxonavigation== [[D]]</text></page>")]
    folder = f"{scratch}/tables"
    spark.createDataFrame(old + new, "rec_id bigint, dump_id bigint, raw string").write.parquet(
        f"{folder}/wiki_records.parquet"
    )
    got = {r["id"]: (r["rank"], r["links"], r["dump_id"]) for r in wiki.graph_snapshot_upsert(spark, folder, f"{scratch}/out").collect()}
    assert got == {"A": (0.1, ["B"], 20240101), "B": (0.1, ["D"], 20250101)}


def test_rank_pages_on_a_dataframe(records):
    from taxolink.plans import wiki

    top = [r["id"] for r in wiki.rank_pages(records, limit=3).orderBy("pos").collect()]
    assert top == ["Chordata", "Animalia", "Fungi"]
    everyone = wiki.rank_pages(records, hidden=[]).orderBy("pos").collect()
    assert [r["pos"] for r in everyone] == list(range(1, 7))
    assert "section" in {r["id"] for r in everyone}


def test_a_value_used_twice_is_computed_once(spark):
    same = T.once(F.rand(), lambda x: x == x + 0)
    assert spark.range(100).where(same).count() == 100
