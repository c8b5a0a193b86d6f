"""Which pages reach which over links: distances, circles and cores.

Links are (src, dst) rows of any orderable id.  Repeated links change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxolink.session import fixed_layout_execution, setting, shuffle_partitions, stored, work_dir

#: Pairs of neighbours that a partition holds, if that leaves no core idle.
PARTITION_PAIRS = 500_000


def distances(links: DataFrame, start: DataFrame) -> DataFrame:
    """(way, node, steps): fewest links from the nodes in ``start``, ``way`` 'from' or 'to' them.

    Breadth-first search, both ways at once.  Each round follows the links of the nodes found
    in the last one and stores those not seen before, so a round costs one join with the
    links and one with the nodes found.  Nodes out of reach have no row.
    """
    spark = links.sparkSession
    forward = links.select(F.lit("from").alias("way"), F.col("src").alias("node"), F.col("dst").alias("next"))
    arcs = stored(forward.union(links.select(F.lit("to"), "dst", "src")).where("node <> next").distinct(), "arcs")
    path = work_dir(spark, "distances")
    found = start.select(F.explode(F.array(F.lit("from"), F.lit("to"))).alias("way"), F.col(start.columns[0]).alias("node"))
    schema = T.StructType([*found.schema.fields, T.StructField("steps", T.IntegerType())])
    n = 0
    while True:
        found.write.parquet(f"{path}/steps={n}")
        known = spark.read.schema(schema).parquet(path)
        last = known.where(F.col("steps") == n)
        if last.isEmpty():
            return known
        ahead = last.join(arcs, ["way", "node"]).select("way", F.col("next").alias("node")).distinct()
        found = ahead.join(known, ["way", "node"], "left_anti")
        n += 1


def least_source(links: DataFrame) -> DataFrame:
    """(node, least) for every node with a link: the least node that reaches it, maybe itself.

    Each round takes over the least source of every node that links here, and then that
    source's own least source, which doubles the length of the paths known.
    """
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = stored(nodes.withColumn("least", F.col("node")), "least_source")
    while True:
        sent = links.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("least").alias("sent"))
        taken = stored(labels.join(sent, "node", "left").select("node", "least", F.least("least", "sent").alias("new")), "least_source")
        jump = taken.select(F.col("node").alias("new"), F.col("new").alias("next"))
        after = stored(taken.join(jump, "new").select("node", F.col("next").alias("least"), (F.col("next") < F.col("least")).alias("moved")), "least_source")
        labels = after.select("node", "least")
        if after.where("moved").isEmpty():
            return labels


def _trimmed(links: DataFrame) -> DataFrame:
    """Links whose two nodes have links both in and out, again and again until all have."""
    before = links.count()
    while before:
        starts, ends = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        links = stored(links.join(starts, "dst", "left_semi").join(ends, "src", "left_semi").select("src", "dst"), "trimmed_links")
        left = links.count()
        if left == before:
            break
        before = left
    return links


def circles(links: DataFrame) -> DataFrame:
    """(node, circle) for nodes that reach themselves; a circle is named by its least node.

    Nodes without a link in or out are on no circle and go first.  Then each node is labelled
    with the least node that reaches it.  A circle has one label throughout, so links between
    labels go too.  Nodes that also reach their label's node form its circle.  The rest,
    which a label reaches but that don't lead back, are searched again.
    """
    distinct = stored(links.select("src", "dst").distinct(), "links")
    alone = distinct.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("circle"))
    left = _trimmed(stored(distinct.where("src <> dst"), "links"))
    found = []
    while not left.isEmpty():
        label = least_source(left)
        same = left.join(label.toDF("src", "a"), "src").join(label.toDF("dst", "b"), "dst").where("a = b")
        same = stored(same.select("src", "dst"), "links")
        back = least_source(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        members = stored(back.join(label.withColumnRenamed("least", "circle"), "node").where("least = circle").select("node", "circle"), "circles")
        found.append(members)
        others = same.join(members.toDF("src", "_"), "src", "left_anti").join(members.toDF("dst", "_"), "dst", "left_anti")
        left = _trimmed(stored(others.select("src", "dst"), "links"))
    if not found:
        return alone
    larger = found[0]
    for members in found[1:]:
        larger = larger.unionByName(members)
    sizes = larger.groupBy("circle").agg(F.count("*").alias("n")).where("n > 1")
    larger = stored(larger.join(sizes, "circle", "left_semi").select("node", "circle"), "circles")
    return larger.unionByName(alone.join(larger, "node", "left_anti"))


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, n_neighbours, core) for nodes that a link joins to another; direction doesn't matter.

    Starts from the number of neighbours.  Each round lowers a node to the greatest k for
    which k neighbours have k or more; what stays is the core number.  Neighbours are
    counted by value before they meet, so a node with very many sends few rows.

    The rounds join numbers instead of ids.  The neighbours stay where they are and only the
    values move, between the executors: a broadcast would pass through the driver every round.
    """
    spark = links.sparkSession
    pairs = links.where("src <> dst").select("src", "dst")
    pairs = stored(pairs.union(pairs.select("dst", "src")).distinct().toDF("node", "other"), "neighbours")
    degree = pairs.groupBy("node").agg(F.count("*").alias("n_neighbours")).withColumn("number", F.monotonically_increasing_id())
    degree = stored(degree, "degrees")
    n = min(shuffle_partitions(spark), max(spark.sparkContext.defaultParallelism, pairs.count() // PARTITION_PAIRS))
    downwards = Window.partitionBy("node").orderBy(F.desc("value"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ends = [degree.select(F.col("node").alias(c), F.col("number").alias(f"_{c}")) for c in ("node", "other")]
        numbered = stored(pairs.join(ends[0], "node").join(ends[1], "other").select("_node", "_other").toDF("node", "other"), "neighbours")
        with fixed_layout_execution(spark), setting(spark, "spark.sql.shuffle.partitions", str(n)):
            near = numbered.repartition(n, "other").sortWithinPartitions("other").cache()
            cores = degree.select(F.col("number").alias("node"), F.col("n_neighbours").alias("core"))
            moved = True
            while moved:
                of_others = near.join(cores.toDF("other", "value"), "other")
                counted = of_others.groupBy("node", "value").agg(F.count("*").alias("n"))
                at_least = counted.select("node", F.least("value", F.sum("n").over(downwards)).alias("k"))
                lower = at_least.groupBy("node").agg(F.max("k").alias("k"))
                after = stored(cores.join(lower, "node").select("node", F.least("core", "k").alias("core"), (F.col("k") < F.col("core")).alias("moved")), "cores")
                cores = after.select("node", "core")
                moved = not after.where("moved").isEmpty()
            near.unpersist()
    found = degree.join(cores.toDF("number", "core"), "number")
    return found.select("node", "n_neighbours", F.col("core").cast("int").alias("core"))
