"""Rank-state text: parsing, validation and an exact round trip."""

import math

import pytest

from taxolink.operators import graph as G
from taxolink.sources import rank_state as RS

# Made-up saved lines, including malformed ones.
LINES = [
    ("A\t0.1:  B C", "A", 0.1, ["B", "C"]),
    ("B\t0.1: ", "B", 0.1, []),
    ("C\t0.0425", None, None, None),
    ("D\toops:  A", "D", 0.5, ["A"]),
    ("E 0.3: A", "E 0.3", 0.5, ["A"]),
    ("Help:Foo\t0.1:  A", "Help", 0.5, ["Foo\t0.1:", "A"]),
    (" F \t 1e-05 :   A  A ", "F", 1e-05, ["A", "A"]),
    ("G\tNaN: A", "G", 0.5, ["A"]),
    ("H\t-inf: A", "H", 0.5, ["A"]),
    ("I\t0,5: A", "I", 0.5, ["A"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(1, 0, ln) for ln, *_ in LINES] + [(1, 0, "   ")], "run_id bigint, round int, line string")


def test_parse(lines):
    got = {r["line"]: r for r in RS.parse_rank_state(lines).collect()}
    for line, id_, rank, links in LINES:
        if id_ is None:
            assert line not in got
            continue
        r = got[line]
        assert (r["id"], r["links"]) == (id_, links)
        assert math.isclose(r["rank"], rank)


def test_ranking_default_is_zero(lines):
    got = {r["line"]: r["rank"] for r in RS.parse_rank_state(lines, RS.RANKING_DEFAULT).collect()}
    assert got["D\toops:  A"] == 0.0


def test_quarantine_reasons(lines):
    got = {r["line"]: r["reason"] for r in RS.quarantine(lines).collect()}
    assert got == {
        "   ": "blank",
        "D\toops:  A": "bad_score",
        "E 0.3: A": "no_tab",
        "Help:Foo\t0.1:  A": "no_tab",
        "G\tNaN: A": "bad_score",
        "H\t-inf: A": "bad_score",
        "I\t0,5: A": "bad_score",
    }


def test_round_trip_is_exact(spark, scratch):
    # ids and links made up for the test; the last two rows cannot be encoded
    state = spark.createDataFrame(
        [
            ("Genus", 0.30000000000000004, ["A", "B", "B"]),
            ("Lone page", 7.5e-07, []),
            ("Tiny", 1.2345678901234567e-300, ["x#y|z"]),
            ("Help:Foo", 0.1, ["A"]),
            ("Broken", 0.1, ["a\nb"]),
        ],
        "id string, rank double, links array<string>",
    )
    good, bad = RS.write_rank_state(state, f"{scratch}/state")
    back = {r["id"]: (r["rank"], r["links"]) for r in RS.read_rank_state_files(spark, f"{scratch}/state").collect()}
    assert back == {
        "Genus": (0.30000000000000004, ["A", "B", "B"]),
        "Lone page": (7.5e-07, []),
        "Tiny": (1.2345678901234567e-300, ["x#y|z"]),
    }
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/state_rejected").collect()) == ["Broken", "Help:Foo"]


def test_graph_state_round_trip(spark, scratch, data_dir):
    recs = spark.read.parquet(str(data_dir / "sf0.001" / "wiki_records.parquet"))
    graph = G.build_link_graph(recs).graph().select("id", "rank", "links")
    good, bad = RS.write_rank_state(graph, f"{scratch}/g")
    back = RS.read_rank_state_files(spark, f"{scratch}/g").select("id", "rank", "links")
    assert back.exceptAll(good.select("id", "rank", "links")).count() == 0
    assert good.count() + bad.count() == graph.count()


def test_ranking_lines_parse_to_float32(spark, scratch):
    ranking = spark.createDataFrame([(1, "a", 3.316037738e-06), (2, "b", 7.5e-07)], "pos bigint, id string, rank double")
    lines = RS.write_ranking(ranking, f"{scratch}/r").orderBy("pos").collect()
    import numpy as np

    firsts = [np.float32(r["line"].split("\t")[0]) for r in lines]
    assert firsts == [np.float32(-3.316037738e-06), np.float32(-7.5e-07)]
    assert firsts == sorted(firsts)


def test_ranking_files_read_in_name_order_are_best_first(spark, scratch):
    import glob

    # made-up ranking of 500 pages spread over several partitions
    rows = [(i + 1, f"p{i:04d}", 1.0 / (i + 1)) for i in range(500)]
    ranking = spark.createDataFrame(rows, "pos bigint, id string, rank double").repartition(7)
    RS.write_ranking(ranking, f"{scratch}/ranked")
    lines = []
    for f in sorted(glob.glob(f"{scratch}/ranked/part-*")):
        with open(f) as fh:
            lines += fh.read().splitlines()
    assert [ln.split("\t")[1] for ln in lines] == [r[1] for r in rows]
