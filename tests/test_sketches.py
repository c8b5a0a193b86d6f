"""Estimates stay within their stated bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from taxolink.plans import wiki


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_in_degree_estimates_bound(spark, folder):
    exact = {r["id"]: r["n_links"] for r in wiki.in_degrees(spark, folder).collect()}
    est = {r["id"]: r["n_links_est"] for r in wiki.approx_in_degrees(spark, folder).collect()}
    n = sum(exact.values())
    assert est.keys() == exact.keys()
    assert all(exact[k] <= est[k] <= exact[k] + 0.001 * n for k in exact)


def test_top_targets(spark, folder):
    exact = sorted((r["n_links"] for r in wiki.in_degrees(spark, folder).collect()), reverse=True)
    n = sum(exact)
    twentieth = exact[19]
    counts = {r["id"]: r["n_links"] for r in wiki.in_degrees(spark, folder).collect()}
    top = {r["id"]: r["n_links"] for r in wiki.approx_top_targets(spark, folder).collect()}
    assert len(top) == 20
    assert all(abs(top[k] - counts[k]) <= 0.001 * n for k in top)
    must = {k for k, c in counts.items() if c > twentieth + 0.002 * n}
    assert must <= set(top)


def test_distinct_targets(spark, folder):
    from taxolink.operators import graph as G

    links = G.accepted_links(wiki.records(spark, folder)).select("dump_id", F.explode("links").alias("dst"))
    exact = {r["dump_id"]: r["n"] for r in links.groupBy("dump_id").agg(F.count_distinct("dst").alias("n")).collect()}
    est = {r["dump_id"]: r["n_targets"] for r in wiki.approx_distinct_targets(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_score_quantiles(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    scores = sorted(r["rank"] for r in wiki.scores(wiki.link_graph(spark, folder)).collect())
    n = len(scores)
    for r in wiki.approx_score_quantiles(spark, folder).collect():
        positions = [i for i, s in enumerate(scores) if s == r["rank"]]
        assert positions
        target = r["q"] * n
        assert min(abs(p - target) for p in positions) <= max(0.005 * n, 1) or positions[0] <= target <= positions[-1] + 1
