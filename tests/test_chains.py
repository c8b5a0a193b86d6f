"""Chains: of redirects and of matrix products, on small tables made up for the tests."""

import random

import numpy as np
import pytest

from taxolink.operators import matrix_chain as C
from taxolink.operators import redirects as RD
from taxolink.operators.graph import LinkGraph


def test_redirects_lead_to_their_ends(spark):
    long_chain = [(f"r{i}", f"r{i + 1}") for i in range(100)]
    circle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("into", "c1"), ("self", "self")]
    table = spark.createDataFrame(long_chain + circle + [("one", "r98"), ("page", "other")], "id string, target string")
    found = {r["id"]: r["target"] for r in RD.final_targets(table).collect()}
    assert found == {**{f"r{i}": "r100" for i in range(100)}, "one": "r100", "page": "other"}


def test_links_follow_redirects_and_keep_their_number(spark):
    links = [("a", ["r0", "r0", "b", "c1"]), ("b", ["gone", "r1"]), ("c", [])]
    graph = LinkGraph.from_links(spark.createDataFrame(links, "title string, links array<string>"))
    table = spark.createDataFrame([("r0", "r1"), ("r1", "b"), ("c1", "c1")], "id string, target string")
    rows = {r["id"]: r["links"] for r in RD.resolve_links(graph, table).graph().collect()}
    assert rows == {"a": ["b", "b", "b", "c1"], "b": ["b", "gone"], "c": []}
    assert RD.final_targets(table.limit(0)).count() == 0


def test_newest_redirect_counts(spark):
    raw = lambda title, target: f'<page><title> {title} </title><redirect title="{target}" /></page>'
    rows = [
        (1, 2, raw("Old name", "New: name")),
        (5, 1, raw("Old name", "Older")),
        (3, 9, raw("Old name", "")),
        (4, 1, raw("", "x")),
        (6, 1, "<page><title>No element</title></page>"),
    ]
    found = RD.read_redirects(spark.createDataFrame(rows, "rec_id long, dump_id long, raw string"))
    assert [tuple(r) for r in found.collect()] == [("Old_name", "New__name")]


def matrix(rng, rows, columns, cells):
    return {(rng.randrange(rows), rng.randrange(columns)): float(rng.choice([-3, -1, 0.5, 1, 2])) for _ in range(cells)}


def test_skewed_chain_takes_the_cheap_grouping():
    wide = {"cells": 10_000, "n_rows": 1_000, "n_columns": 1_000, "terms": 100_000}
    narrow = {"cells": 1_000, "n_rows": 1_000, "n_columns": 1, "terms": 0}
    steps = C.cheapest_grouping([wide, {**wide, "terms": 10_000}, narrow])
    assert [(s["first"], s["middle"], s["last"]) for s in steps] == [(1, 1, 2), (0, 0, 2)]
    column, row = {"cells": 1_000, "n_rows": 1_000, "n_columns": 1}, {"cells": 1_000, "n_rows": 1, "n_columns": 1_000}
    steps = C.cheapest_grouping([{**row, "terms": 1_000}, {**column, "terms": 1_000_000}, {**row, "terms": 0}])
    assert [(s["first"], s["middle"], s["last"]) for s in steps] == [(0, 0, 1), (0, 1, 2)]
    assert C.cheapest_grouping([narrow]) == []


def test_products_match_dense_ones(spark):
    rng = random.Random(8)
    sides = {1: [7, 5, 9, 2, 6, 4], 2: [3, 3], 3: [40, 2, 40, 40], 4: [5, 5, 5], 5: [4, 4, 4]}
    cells, operands, expected = [], [], {}
    for chain, n in sides.items():
        dense = np.eye(n[0])
        for place, (rows, columns) in enumerate(zip(n, n[1:])):
            values = {} if (chain, place) == (4, 1) else matrix(rng, rows, columns, 3 * max(rows, columns))
            operands.append((chain, 10 * place + 1))
            cells += [(chain, 10 * place + 1, i, j, v) for (i, j), v in values.items()]
            own = np.zeros((rows, columns))
            for (i, j), v in values.items():
                own[i, j] = v
            dense = dense @ own
        expected |= {(chain, i, j): dense[i, j] for i, j in zip(*np.nonzero(dense))}
    table = spark.createDataFrame(cells, "chain_id long, operand int, i long, j long, v double").repartition(4)
    found = C.multiply_chains(spark.createDataFrame(operands + operands[:2], "chain_id long, operand int"), table)
    assert {(r["chain_id"], r["i"], r["j"]): r["v"] for r in found.collect()} == pytest.approx(expected)


def test_cancelling_products_leave_no_cell(spark):
    """0.1 * 3 - 0.3 * 1 isn't zero in doubles, 0.1 * 0.7 * 3 - 0.7 * 0.1 * 3 is, in any grouping."""
    rows = [(1, 1, 0, 0, 0.1), (1, 1, 0, 1, -0.7), (1, 2, 0, 0, 0.7), (1, 2, 1, 0, 0.1), (1, 3, 0, 0, 3.0)]
    rows += [(2, 1, 0, 0, 0.1), (2, 1, 0, 1, -0.3), (2, 2, 0, 0, 3.0), (2, 2, 1, 0, 1.0), (2, 3, 0, 0, 1.0)]
    cells = spark.createDataFrame(rows, "chain_id long, operand int, i long, j long, v double")
    found = C.multiply_chains(cells.select("chain_id", "operand"), cells).collect()
    assert [r["chain_id"] for r in found] == [2]


def test_no_chains(spark):
    cells = spark.createDataFrame([], "chain_id long, operand int, i long, j long, v double")
    assert C.multiply_chains(cells.select("chain_id", "operand"), cells).count() == 0
