"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of nodes; direction, repeats and loops do not
    matter.  Alternating star steps hang every node below the smallest one it
    knows, first with its larger neighbours, then with its smaller ones, until
    only stars are left.  The number of rounds grows with the logarithm of a
    component's size, and every round is a minimum per node and a join.
    """
    a, b = links.columns[:2]
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high <> low").distinct(), "links"
    )
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("found")).select("node", F.least("node", "found").alias("root"))
        large = both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        lower = large.groupBy("high").agg(F.min("low").alias("root"))
        joined = large.join(lower, "high")
        small = (
            joined.filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(lower.select("high", F.col("root").alias("low")))
            .distinct()
        )
        after = stored(small, "links")
        mark = [F.count("*"), F.bit_xor(F.xxhash64("high", "low"))]
        done = edges.agg(*mark).first() == after.agg(*mark).first()
        edges = after
        if done:
            break
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("node", "node"))
