"""Stored rounds, cancelling products and components, on small tables made up for the tests."""

import random

import pytest
from taxolink.operators import pagerank as PR
from taxolink.operators.components import connected_components
from taxolink.plans import wiki


def record(rec_id, dump_id, title, *targets):
    links = "".join(f"[[{t}]] " for t in targets)
    raw = f"<page><title>{title}</title><text>== Taxonavigation ==\n{links}\n== Name ==\n</text></page>"
    return rec_id, dump_id, raw


def write_dump(spark, folder, rows):
    spark.createDataFrame(rows, "rec_id long, dump_id long, raw string").write.parquet(f"{folder}/wiki_records.parquet")
    return str(folder)


@pytest.fixture()
def two_dumps(spark, scratch):
    first = write_dump(spark, f"{scratch}/a", [record(1, 1, "A", "B"), record(2, 1, "B", "A")])
    other = write_dump(spark, f"{scratch}/b", [record(1, 1, "X", "Y"), record(2, 1, "Y", "Z"), record(3, 1, "Z", "X")])
    return first, other


def test_history_of_another_dump_replaces_the_stored_rounds(spark, scratch, two_dumps):
    first, other = two_dumps
    wiki.pagerank_history(spark, first, f"{scratch}/out").count()
    again = wiki.pagerank_history(spark, other, f"{scratch}/out")
    assert {r["id"] for r in again.select("id").distinct().collect()} == {"X", "Y", "Z"}
    assert again.count() == 50 * 3


def test_resuming_refuses_other_graphs_and_gaps(spark, scratch):
    nodes = spark.createDataFrame([("a", 0.1), ("b", 0.1)], "id string, rank double")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    state = f"{scratch}/rounds"
    PR.iterate(nodes, edges, 4, state_dir=state)
    with pytest.raises(ValueError, match="another graph"):
        PR.iterate(nodes, edges.limit(1), 6, state_dir=state, resume=True)
    PR.iterate(nodes, edges, 6, state_dir=state, resume=True)
    kept = f"{scratch}/gap"
    PR.iterate(nodes, edges, 2, state_dir=kept)
    PR.read_round(spark, kept, 2).write.parquet(f"{kept}/round=4")
    with pytest.raises(ValueError, match="missing"):
        PR.iterate(nodes, edges, 6, state_dir=kept, resume=True)


def test_resuming_skips_rounds_that_another_graph_left(spark, scratch):
    def graph(*ids):
        nodes = spark.createDataFrame([(i, 0.1) for i in ids], "id string, rank double")
        ring = [(a, b, 1.0) for a, b in zip(ids, ids[1:] + ids[:1])]
        return nodes, spark.createDataFrame(ring, "src string, dst string, w double")

    state = f"{scratch}/rounds"
    PR.iterate(*graph("a", "b"), 5, state_dir=state)
    PR.iterate(*graph("x", "y", "z"), 2, state_dir=state)  # a rerun on another graph that stopped early
    resumed = PR.iterate(*graph("x", "y", "z"), 5, state_dir=state, resume=True)
    expected = {r["id"]: r["rank"] for r in PR.iterate(*graph("x", "y", "z"), 5).collect()}
    assert {r["id"]: r["rank"] for r in resumed.collect()} == pytest.approx(expected)
    assert {r["id"] for r in PR.read_round(spark, state, 3).collect()} == {"x", "y", "z"}


def test_hub_edges_are_spread_and_scores_unchanged(spark):
    rng = random.Random(4)
    pages = [f"p{i}" for i in range(400)]
    edges = [("p0", p, 1 / 400) for p in pages] + [(rng.choice(pages[1:]), rng.choice(pages), 0.5) for _ in range(400)]
    nodes = spark.createDataFrame([(p, 0.1) for p in pages], "id string, rank double")
    table = spark.createDataFrame(sorted(set(edges)), "src string, dst string, w double")
    split = PR.prepare(nodes, table, hub_edges=10)
    assert [r["src"] for r in split.hubs.collect()] == ["p0"]
    sizes = [len(rows) for rows in split.edges.rdd.glom().collect()]
    assert max(sizes) < 0.4 * sum(sizes)
    whole = PR.prepare(nodes, table)
    assert whole.hubs is None
    after = [{r["id"]: r["rank"] for r in PR.iterate(nodes, table, 7, layout=lay).collect()} for lay in (split, whole)]
    assert after[0] == pytest.approx(after[1]) and len(after[0]) == 400


def test_stopped_text_write_can_be_continued(spark, scratch, two_dumps):
    out = f"{scratch}/rounds"
    expected = {r["id"]: r["rank"] for r in wiki.pagerank_rounds(spark, two_dumps[0], out).collect()}
    again = wiki.pagerank_rounds(spark, two_dumps[0], out, resume=True).collect()
    assert {r["id"]: r["rank"] for r in again} == pytest.approx(expected)


def test_snapshots_replace_each_other_in_turn(spark, scratch):
    rows = [record(1, 1, "A", "B"), record(2, 2, "A", "C"), record(3, 2, "B", "A"), record(4, 3, "B", "C"), (5, 3, "<page>é Taxonavigation<title>A</title></page>")]
    found = {r["id"]: r for r in wiki.graph_snapshot_upsert(spark, write_dump(spark, f"{scratch}/t", rows)).collect()}
    assert {i: r["dump_id"] for i, r in found.items()} == {"A": 2, "B": 3}
    assert found["A"]["rank"] == pytest.approx(0.1)
    assert "C" in found["A"]["links"] and "B" not in found["A"]["links"]


def test_components_match_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {n: n for pair in links for n in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: group[n] for n in linked}
