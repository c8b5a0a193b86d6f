"""Distances, circles, cores and near names against plain searches, on small tables made up for the tests."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taxolink.operators import near_names as N
from taxolink.operators import pagerank as PR
from taxolink.operators import reach as RE
from taxolink.plans import snapshots, structure, wiki
from taxolink.session import checkpoint_dir


def reachable(links):
    """For every node, the nodes that it reaches over one or more links."""
    out = {}
    for a, b in links:
        out.setdefault(a, set()).add(b)
    found = {}
    for start in {n for link in links for n in link}:
        seen, todo = set(), [start]
        while todo:
            for n in out.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        found[start] = seen
    return found


@pytest.fixture(scope="module")
def links():
    """Random links, circles that lead into each other, a long line and links to oneself."""
    rng = random.Random(6)
    made = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    made += [(100, 101), (101, 102), (102, 100), (102, 103), (103, 104), (104, 103), (104, 105), (105, 105)]
    made += [(i, i + 1) for i in range(200, 206)] + [(300, 300), (12, 12), (100, 101)]
    return made


@pytest.fixture(scope="module")
def table(spark, links):
    return spark.createDataFrame(links, "src long, dst long").repartition(3).cache()


def test_circles_match_plain_search(table, links):
    reach = reachable(links)
    expected = {n: min(m for m in reach[n] if n in reach[m]) for n in reach if n in reach[n]}
    rows = RE.circles(table).collect()
    assert len(rows) == len(expected)
    assert {r["node"]: r["circle"] for r in rows} == expected
    assert RE.circles(table.limit(0)).count() == 0


def test_distances_match_plain_search(spark, table, links):
    root = 100
    found = {(r["way"], r["node"]): r["steps"] for r in RE.distances(table, spark.createDataFrame([(root,)], "node long")).collect()}
    expected = {}
    for way, ahead in (("from", links), ("to", [(b, a) for a, b in links])):
        steps, now = 0, {root}
        while now:
            expected |= {(way, n): steps for n in now}
            now, steps = {b for a, b in ahead if a in now and (way, b) not in expected}, steps + 1
    assert found == expected


def test_core_numbers_match_peeling(table, links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, left, k = {}, {n: set(m) for n, m in near.items()}, 0
    while left:
        k += 1
        while weak := [n for n, m in left.items() if len(m) < k]:
            for n in weak:
                expected[n] = (len(near[n]), k - 1)
                for m in left.pop(n):
                    left.get(m, set()).discard(n)
    assert {r["node"]: (r["n_neighbours"], r["core"]) for r in RE.core_numbers(table).collect()} == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, name, n):
    for _ in range(n):
        i = rng.randrange(len(name) + 1)
        name = rng.choice([name[:i] + "x" + name[i:], name[:i] + name[i + 1 :], name[:i] + "y" + name[i + 1 :]])
    return name


def test_nearest_names_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "LONG", 12)
    rng = random.Random(7)
    known = {"".join(rng.choice("abc ") for _ in range(rng.randint(0, 22))) for _ in range(120)}
    names = {changed(rng, n, rng.randint(0, 3)) for n in known for _ in range(2)} | {"", "a"}
    expected = set()
    for name in names:
        near = {k: edits(name, k) for k in known}
        least = min(near.values())
        expected |= {(name, k, least) for k, d in near.items() if d == least <= 2}
    table = lambda rows: spark.createDataFrame([(r,) for r in rows], "name string")
    found = [tuple(r) for r in N.nearest_names(table(names), table(known)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_name_variants_are_not_broadcast(spark, monkeypatch):
    known = spark.range(100).select((F.col("id") * 7919 + 10**9).cast("string").alias("name"))
    plans, checkpoint = [], type(known).checkpoint
    monkeypatch.setattr(type(known), "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df))
    N.nearest_names(known.select(F.concat("name", F.lit("x")).alias("name")), known)
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_core_values_are_not_broadcast(table, monkeypatch):
    plans, stored = [], RE.stored
    monkeypatch.setattr(RE, "stored", lambda df, name: plans.append(plan_of(df)) or stored(df, name))
    RE.core_numbers(table)
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def graph(spark, folder):
    """Links of every page of the smallest dump."""
    return {r["id"]: r["links"] for r in wiki.build_adjacency(spark, folder).collect()}


def test_link_distance(spark, folder, graph):
    found = {r["id"]: (r["steps_from_root"], r["steps_to_root"]) for r in structure.link_distance(spark, folder).collect()}
    incoming = Counter(t for targets in graph.values() for t in targets)
    root = min(graph, key=lambda p: (-incoming[p], p))
    links = [(a, b) for a, targets in graph.items() for b in targets if b in graph]

    def steps(ahead):
        known, now, n = {}, {root}, 0
        while now:
            known |= dict.fromkeys(now, n)
            now, n = {b for a, b in ahead if a in now and b not in known}, n + 1
        return known

    there, back = steps(links), steps([(b, a) for a, b in links])
    assert found == {p: (there.get(p), back.get(p)) for p in graph}


def test_circular_taxa(spark, folder, graph):
    reach = reachable([(a, b) for a, targets in graph.items() for b in targets if b in graph])
    circle = {p: {q for q in reach[p] if p in reach[q]} for p in reach if p in reach[p]}
    rows = structure.circular_taxa(spark, folder).collect()
    assert {r["id"]: (r["circle"], r["n_pages"]) for r in rows} == {p: (min(c), len(c)) for p, c in circle.items()}
    assert len(rows) == len(circle)


def test_link_cores(spark, folder, graph):
    rows = {r["id"]: (r["n_neighbours"], r["core"]) for r in structure.link_cores(spark, folder).collect()}
    near = {p: {q for q in graph if q != p and (q in graph[p] or p in graph[q])} for p in graph}
    assert {p: n for p, (n, _) in rows.items()} == {p: len(m) for p, m in near.items()}
    for p, (_, core) in rows.items():
        assert sum(rows[q][1] >= core for q in near[p]) >= core
        assert sum(rows[q][1] > core for q in near[p]) <= core


def test_link_cores_broadcast_no_table(spark, folder):
    assert "Broadcast" not in structure.link_cores(spark, folder)._jdf.queryExecution().toString()


def test_dead_link_suggestions(spark, folder, graph):
    plain = lambda name: re.sub(r"[\s:_]", " ", name.lower()).strip(" ")
    titles = {t: plain(t) for t in graph}
    expected = set()
    for target in {t for targets in graph.values() for t in targets} - set(graph):
        name = plain(re.match(r"[^|#]*", target)[0])
        near = {t: edits(name, n) for t, n in titles.items() if abs(len(name) - len(n)) <= 2} if name else {}
        expected |= {(target, t, d) for t, d in near.items() if d == min(near.values()) <= 2}
    found = [tuple(r) for r in structure.dead_link_suggestions(spark, folder).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_updated_scores_equal_those_from_scratch(spark, folder, scratch):
    rows = {r["id"]: r for r in snapshots.scores_after_update(spark, folder, f"{scratch}/out").collect()}
    limits = {r["id"]: r["rank"] for r in wiki.pagerank_to_fixed_point(spark, folder).collect()}
    assert {i: r["rank"] for i, r in rows.items()} == pytest.approx(limits, rel=1e-6)
    assert any(r["rank_before"] is None for r in rows.values()) or len({r["rank_before"] for r in rows.values()}) > 1


def test_an_update_without_changes_takes_one_round(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    before, full = PR.iterate_to_fixed_point(nodes, edges, tolerance=1e-12)
    after, rounds = PR.update_to_fixed_point(nodes, edges, before)
    assert rounds == 1 < full
    assert {r["id"]: r["rank"] for r in after.collect()} == pytest.approx({"a": 5e-6, "b": 5e-6}, rel=1e-9)


def test_rounds_to_the_limit_do_not_grow_with_the_pages(spark):
    def limits(pairs):
        links = spark.range(pairs).select(F.concat(F.lit("a"), "id").alias("src"), F.concat(F.lit("b"), "id").alias("dst"), F.lit(1.0).alias("w"))
        return PR.iterate_to_fixed_point(links.select(F.explode(F.array("src", "dst")).alias("id")), links)

    few, many = limits(2), limits(5000)
    assert few[1] == many[1]
    assert {round(r["rank"] * 1e9, 6) for r in many[0].select("rank").distinct().collect()} == {750.0, 1387.5}


def test_rounds_join_page_numbers(spark):
    nodes = spark.createDataFrame([(1, "a", 0.1), (1, "b", 0.1), (2, "a", 0.3)], "run int, id string, rank double")
    edges = spark.createDataFrame([(1, "a", "b", 1.0), (1, "b", "c", 1.0), (2, "a", "a", 1.0)], "run int, src string, dst string, w double")
    lay = PR._numbered(nodes, edges, ("run",))
    assert dict(lay.edges.dtypes) == {"src": "bigint", "dst": "bigint", "w": "double"} and lay.edges.count() == 2
    lay.release()
    found = {(r["run"], r["id"]): r["rank"] for r in PR.iterate(nodes, edges, 1, by=("run",)).collect()}
    assert found == pytest.approx({(1, "a"): PR.BASE, (1, "b"): PR.BASE + 0.085, (2, "a"): PR.BASE + 0.255})


def test_stored_rounds_need_no_checkpoints(spark, scratch):
    nodes = spark.createDataFrame([("a", 0.1), ("b", 0.2)], "id string, rank double")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))

    def checkpoints(rounds):
        before = len(list(folder.glob("rdd-*")))
        PR.iterate(nodes, edges, rounds, state_dir=f"{scratch}/{rounds}")
        return len(list(folder.glob("rdd-*"))) - before

    assert 0 < checkpoints(2) == checkpoints(6)
