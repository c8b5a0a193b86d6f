"""Plan shape: no Python evaluation, no cartesian product, pushed-down scans."""

from taxolink.operators import pagerank as PR
from taxolink.plans import wiki


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_build_stays_in_the_jvm(spark, data_dir):
    from taxolink.operators import graph as G

    recs = wiki.records(spark, str(data_dir / "sf0.001"))
    plan = _plan(G.build_link_graph(recs, full_sections=True).graph())
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "ReadSchema: struct<raw:string>" in plan


def test_round_plan_has_one_exchange_of_partial_sums(spark, data_dir):
    g = wiki.link_graph(spark, str(data_dir / "sf0.001"))
    nodes = g.initial_ranks().select("id", "rank")
    lay = PR.prepare(nodes, g.weighted_edges())
    ranks = PR.step(lay.pages, lay.edges, nodes)
    plan = _plan(PR.step(lay.pages, lay.edges, ranks))
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "EvalPython" not in plan
    lay.release()
