"""Streams end equal to the batch jobs and survive a restart."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from taxolink.operators import graph as G
from taxolink.streaming import jobs as S


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` ordered files into ``folder`` (test arrival)."""
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(folder)
    for n, p in enumerate(sorted(Path(folder).glob("part-*.parquet"))):
        os.utime(p, (1_700_000_000 + n, 1_700_000_000 + n))


def _move_half(src_folder, dst_folder, first):
    files = sorted(Path(src_folder).glob("part-*.parquet"))
    half = files[: len(files) // 2] if first else files[len(files) // 2 :]
    os.makedirs(dst_folder, exist_ok=True)
    for p in half:
        os.link(p, Path(dst_folder) / p.name)


def test_graph_stream_with_restart_equals_batch(spark, scratch, data_dir):
    recs = spark.read.parquet(str(data_dir / "sf0.001" / "wiki_records.parquet"))
    _land(recs, f"{scratch}/all", 6, [F.col("ingest_ts"), F.col("rec_id")])
    src = f"{scratch}/arriving"
    _move_half(f"{scratch}/all", src, True)
    S.stream_graph(spark, src, recs.schema, f"{scratch}/ck")
    _move_half(f"{scratch}/all", src, False)
    g = S.stream_graph(spark, src, recs.schema, f"{scratch}/ck")
    batch = G.build_link_graph(recs).graph()
    got = g.graph()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_replayed_batch_is_not_counted_twice(spark, scratch, data_dir):
    recs = spark.read.parquet(str(data_dir / "sf0.001" / "wiki_records.parquet"))
    _land(recs, f"{scratch}/all", 3, [F.col("rec_id")])
    S.stream_graph(spark, f"{scratch}/all", recs.schema, f"{scratch}/ck")
    # As if the run had stopped after the last batch was processed and before it was marked as done.
    last = max(Path(f"{scratch}/ck/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    got = S.stream_graph(spark, f"{scratch}/all", recs.schema, f"{scratch}/ck").graph()
    batch = G.build_link_graph(recs).graph()
    assert last.exists()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_counts_go_on_from_the_state(spark, scratch):
    from taxolink.streaming import counts as C

    keys = lambda n: spark.range(n).selectExpr("id % 5000 as k")
    keys(20_000).coalesce(1).write.parquet(f"{scratch}/in")
    stream = lambda: spark.readStream.schema("k long").parquet(f"{scratch}/in")
    C.update_counts(stream(), ["k"], f"{scratch}/ck")
    keys(3).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    found = C.update_counts(stream(), ["k"], f"{scratch}/ck")
    assert {r["k"]: r["n"] for r in found.where("k < 5").collect()} == {0: 5, 1: 5, 2: 5, 3: 4, 4: 4}
    assert found.count() == 5000


def test_dump_stream_equals_table_scan(spark, scratch, data_dir):
    from taxolink.sources import dump as D

    lines = spark.read.parquet(str(data_dir / "sf0.001" / "dump_lines.parquet"))
    _land(lines, f"{scratch}/all", 5, [F.col("file_name"), F.col("line_no")])
    src = f"{scratch}/arriving"
    _move_half(f"{scratch}/all", src, True)
    S.stream_dump_scan(spark, src, f"{scratch}/ck", f"{scratch}/rec")
    _move_half(f"{scratch}/all", src, False)
    got = S.stream_dump_scan(spark, src, f"{scratch}/ck", f"{scratch}/rec")
    want = D.records_from_lines(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_a_batch_adds_only_its_own_terms_to_the_product(spark, scratch, monkeypatch):
    from taxolink.streaming import versioned as V

    monkeypatch.setattr(V, "PARTS", 3)
    problems = spark.createDataFrame([(1, None, None, None)], "problem_id long, m long, n long, p long")
    # Made-up entries: 2 x 2 left cells, then the right ones; later values replace smaller ones or bring new cells.
    batches = [
        ["A,0,0,1", "A,0,1,2", "A,1,0,3", "A,1,1,0.1", "B,0,0,5", "B,1,0,0.7"],
        ["B,0,7,1"],
        ["A,1,1,0.3", "A,0,1,1"],
        ["B,1,0,0.9", "A,5,1,-1"],
    ]
    want = [
        {(0, 0): 1 * 5 + 2 * 0.7, (1, 0): 3 * 5 + 0.1 * 0.7},
        {(0, 0): 1 * 5 + 2 * 0.7, (1, 0): 3 * 5 + 0.1 * 0.7, (0, 7): 1.0, (1, 7): 3.0},
        {(0, 0): 1 * 5 + 2 * 0.7, (1, 0): 3 * 5 + 0.3 * 0.7, (0, 7): 1.0, (1, 7): 3.0},
        {(0, 0): 1 * 5 + 2 * 0.9, (1, 0): 3 * 5 + 0.3 * 0.9, (0, 7): 1.0, (1, 7): 3.0, (5, 0): -0.9},
    ]
    for n, (lines, cells) in enumerate(zip(batches, want)):
        S.update_product(spark, spark.createDataFrame([(1, x) for x in lines], "problem_id long, line string"), n, scratch, problems)
        assert {(r["i"], r["j"]): r["v"] for r in S.stored_product(spark, scratch, problems).collect()} == cells
    # The new column has one term per row; neither the old cells nor their terms are built again.
    assert spark.read.parquet(f"{scratch}/sums/v=1").agg(F.sum("n_terms")).first()[0] == 2
