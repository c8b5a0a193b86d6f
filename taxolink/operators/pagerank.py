"""Fixed-round link score iteration.

Recurrence, for every page v of the page set P::

    r[t+1](v) = base + damping * sum over u in P with deg(u) > 0 of r[t](u) * c(u, v) / deg(u)

where c(u, v) counts the links from u to v and deg(u) counts all of u's
non-empty links, including those to targets outside P.  Score sent to a
target outside P is lost; a page without links keeps nothing.  Scores do not
sum to one and the base term does not depend on the graph size.

Plan per round
--------------
Pages are numbered once, and the rounds join, sort and shuffle these numbers instead of titles.
The number of partitions follows the number of edges, so that a small graph costs few tasks a
round.  The weighted edge table ``(src, dst, w)`` is loop-invariant.  It is pruned
once to targets in P and saved as a reliable checkpoint, then hash
partitioned by source, sorted and cached; the page table is laid out the
same way by id.  A cached plan keeps its partitioning under adaptive
execution, so the join of edges with the scores moves no edge rows: only
the scores (one row per page) are exchanged when they come from a
checkpoint, and within a chain of rounds they arrive partitioned by id.
Contributions are summed per target with a map-side partial aggregate, which
absorbs heavily linked targets, and that exchange of partial sums is the one
shuffle of a round.  The sums are joined to the page table, which adds the
base term once per page and drops targets outside P.

A page whose edges would fill more than an even share of a partition is a hub.
There are at most as many hubs as partitions.  Their edges are dealt into parts
that lie in different partitions, and a hub's score is sent to each of its
parts.  Graphs without hubs keep the plan above.

Lineage is cut every ``checkpoint_every`` rounds with a reliable checkpoint in
the session's checkpoint folder, so a lost executor costs at most that many
rounds of recomputation and the plan stays small.  With ``state_dir`` every
round is also written out as ``round=t``, replacing what an earlier run left
there, and the next one reads it.  Each stored round carries a mark of its graph and parameters.  A later
call with ``resume`` continues from the last round in a row that has the mark of
the graph at hand, so it never picks up rounds that an earlier run over another
graph left behind.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.session import checkpoint_dir, fixed_layout_execution, numbered_folders, replanning, setting, shuffle_partitions

DAMPING = 0.85
BASE = 7.5e-7
ROUNDS = 50
#: Edges that a page may have before it can be a hub.
HUB_EDGES = 10_000
#: Edges that a partition of the rounds holds, if that leaves no core idle.
PARTITION_EDGES = 500_000


def contributions(edges: DataFrame, ranks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, id, s): per target, the sum of rank(src) * w over its incoming edges."""
    r = ranks.withColumnRenamed("id", "src")
    return (
        edges.join(r, [*by, "src"])
        .groupBy(*by, F.col("dst").alias("id"))
        .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
    )


def step(
    pages: DataFrame,
    edges: DataFrame,
    ranks: DataFrame,
    damping: float = DAMPING,
    base: float = BASE,
    by: tuple[str, ...] = (),
    hubs: DataFrame | None = None,
) -> DataFrame:
    """One round for the pages of ``pages``: (*by, id, rank).

    ``ranks`` is (*by, id, rank).  With ``hubs``, (*by, src, parts), edges have
    the ``part`` they lie in.  Written with few DataFrame calls, as the
    driver builds one round per call and each call analyses the plan.
    """
    keys = [*by, "id"]
    sent, meet = ranks.withColumnRenamed("id", "src"), [*by, "src"]
    if hubs is not None:
        last = F.coalesce(F.col("parts"), F.lit(1)) - 1
        sent = sent.join(F.broadcast(hubs), meet, "left").select(*meet, "rank", F.explode(F.sequence(F.lit(0), last)).alias("part"))
        meet = [*meet, "part"]
    s = (
        edges.join(sent, meet)
        .groupBy(*by, F.col("dst").alias("id"))
        .agg((F.lit(damping) * F.sum(F.col("rank") * F.col("w"))).alias("s"))
    )
    return pages.join(s, keys, "left").select(
        *keys, (F.lit(base) + F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
    )


def step_with_targets(
    pages: DataFrame,
    edges: DataFrame,
    ranks: DataFrame,
    damping: float = DAMPING,
    base: float = BASE,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One round over pages and link-only targets: (*by, id, rank, is_page).

    A page gets the base term plus its damped sum; a target that is no page
    gets the damped sum alone, which is the score the round loses to it.
    """
    keys = [*by, "id"]
    s = contributions(edges, ranks, by)
    flagged = pages.select(*keys, F.lit(True).alias("is_page"))
    joined = flagged.join(s, keys, "full")
    is_page = F.coalesce(F.col("is_page"), F.lit(False))
    damped = F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))
    return joined.select(*keys, (F.when(is_page, F.lit(base) + damped).otherwise(damped)).alias("rank"), is_page.alias("is_page"))


def _partitioned(df: DataFrame, n: int, keys: list[str]) -> DataFrame:
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


@dataclass
class Layout:
    """Loop-invariant tables of an iteration, co-partitioned on the page id.

    Both are saved once as reliable checkpoints and then hash partitioned
    into ``n`` partitions and cached; a lost cache block is rebuilt from the
    checkpoint with one shuffle, not from the original input.
    """

    pages: DataFrame  # (*by, id)
    edges: DataFrame  # (*by, src, dst, w), targets in pages only
    n: int
    by: tuple[str, ...]
    hubs: DataFrame | None = None  # (*by, src, parts), at most n rows
    names: DataFrame | None = None  # (page, and the columns of the nodes), laid out by page, if ids are page numbers

    def named(self, ranks: DataFrame, *cols: str) -> DataFrame:
        """``ranks`` with the names of numbered pages and their columns ``cols``."""
        if self.names is None:
            return ranks
        return ranks.withColumnRenamed("id", "page").join(self.names.select("page", "id", *cols), "page")

    def step(self, ranks: DataFrame, damping: float, base: float) -> DataFrame:
        return step(self.pages, self.edges, ranks, damping, base, self.by, self.hubs)

    def release(self) -> None:
        for table in (self.pages, self.edges, self.names):
            if table is not None:
                table.unpersist()


def _hubs(edges: DataFrame, n: int, by: tuple[str, ...], hub_edges: int) -> DataFrame | None:
    """(*by, src, parts) of the pages with more edges than an even share of ``n`` partitions."""
    share = max(edges.count() // n, hub_edges)
    per_page = edges.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("n"))
    hubs = per_page.where(F.col("n") > share).select(*by, "src", F.ceil(F.col("n") / share).cast("int").alias("parts")).checkpoint()
    return None if hubs.isEmpty() else hubs


def prepare(
    pages: DataFrame,
    edges: DataFrame,
    by: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
    hub_edges: int = HUB_EDGES,
) -> Layout:
    """Prune edges to targets in P, checkpoint both tables and lay them out by id.

    Columns named in ``carry`` are kept on both tables.  Pruning is planned
    adaptively, so that a join on a very popular target can be split.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    keys = [*by, "id"]
    n = shuffle_partitions(spark)
    with replanning(spark, True):
        page_ids = pages.select(*keys, *carry).checkpoint()
        targets = page_ids.select(*by, F.col("id").alias("dst"))
        kept = edges.select(*by, "src", "dst", "w", *carry).join(targets, [*by, "dst"], "left_semi").checkpoint()
    return _laid_out(page_ids, kept, n, by, hub_edges)


def _numbered(nodes: DataFrame, edges: DataFrame, by: tuple[str, ...] = (), carry: tuple[str, ...] = ()) -> Layout:
    """The layout of :func:`prepare` with a number for each page of each ``by`` group as its id.

    Columns of ``nodes`` named in ``carry`` are kept on both tables.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    with replanning(spark, True):
        names = nodes.withColumn("page", F.monotonically_increasing_id()).checkpoint()
        sources = names.select(*by, F.col("id").alias("src"), F.col("page").alias("_from"), *carry)
        targets = names.select(*by, F.col("id").alias("dst"), F.col("page").alias("_to"))
        met = edges.select(*by, "src", "dst", "w").join(targets, [*by, "dst"]).join(sources, [*by, "src"])
        kept = met.select(F.col("_from").alias("src"), F.col("_to").alias("dst"), "w", *carry).checkpoint()
        n = min(shuffle_partitions(spark), max(spark.sparkContext.defaultParallelism, kept.count() // PARTITION_EDGES))
    lay = _laid_out(names.select(F.col("page").alias("id"), *carry), kept, n, (), HUB_EDGES)
    lay.names = _partitioned(names, n, ["page"]).cache()
    return lay


def _laid_out(page_ids: DataFrame, kept: DataFrame, n: int, by: tuple[str, ...], hub_edges: int) -> Layout:
    """Both tables in ``n`` partitions by page id, the edges of hubs dealt over several."""
    keys = [*by, "id"]
    with replanning(kept.sparkSession, True):
        hubs = _hubs(kept, n, by, hub_edges)
    laid_pages = _partitioned(page_ids, n, keys).cache()
    meet = [*by, "src"]
    if hubs is not None:
        part = F.pmod(F.xxhash64("dst"), F.coalesce(F.col("parts"), F.lit(1))).cast("int")
        kept = kept.join(F.broadcast(hubs), meet, "left").withColumn("part", part).drop("parts")
        meet = [*meet, "part"]
    return Layout(laid_pages, _partitioned(kept, n, meet).cache(), n, tuple(by), hubs)


def _graph_mark(nodes: DataFrame, edges: DataFrame, by: tuple[str, ...], damping: float, base: float) -> int:
    """A number that tells runs apart: a checksum of start scores, edges and parameters."""
    marks = [F.count(F.lit(1)), F.bit_xor("h")]
    start = nodes.select(F.xxhash64(*by, "id", "rank").alias("h")).agg(*marks).first()
    links = edges.select(F.xxhash64(*by, "src", "dst", "w").alias("h")).agg(*marks).first()
    text = repr((*start, *links, damping, base))
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big", signed=True)


def _finished_rounds(spark, state_dir: str, mark: int) -> int:
    """Rounds in a row that a run with this mark has stored; raises if rounds are missing.

    Also raises if the folder belongs to another graph and has no round of this one.
    """
    done = [t for t in numbered_folders(spark, state_dir, "round") if t > 0]
    if not done:
        return 0
    if done != list(range(1, len(done) + 1)):
        raise ValueError(f"rounds are missing in {state_dir}: found {done}")
    if spark.read.parquet(f"{state_dir}/_graph").first()["graph"] != mark:
        raise ValueError(f"the rounds in {state_dir} were stored from another graph")
    rounds = spark.read.schema("graph long, round int").parquet(state_dir).where(F.col("round") > 0)
    other = rounds.where(~F.col("graph").eqNullSafe(F.lit(mark))).agg(F.min("round").alias("t")).first()["t"]
    return done[-1] if other is None else other - 1


def _write_round(ranks: DataFrame, state_dir: str, t: int, by: tuple[str, ...], mark: int) -> None:
    """Store round ``t`` as its own partition folder, replacing only that round."""
    number = [c for c in ranks.columns if c == "page"]
    marked = ranks.select(*by, "id", "rank", F.lit(mark).cast("long").alias("graph"), *number)
    marked.write.mode("overwrite").parquet(f"{state_dir}/round={t}")


def _write_rounds(rounds: list[tuple[int, DataFrame]], state_dir: str, by: tuple[str, ...], mark: int, lay: Layout) -> None:
    """Store several rounds in one job, replacing only those rounds' folders."""
    parts = [r.withColumn("round", F.lit(t).cast("int")) for t, r in rounds]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    (
        lay.named(rows, *by).select(*by, "id", "rank", F.lit(mark).cast("long").alias("graph"), "round").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("round")
        .parquet(state_dir)
    )


def read_round(spark, state_dir: str, t: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Scores stored for round ``t`` under ``state_dir``."""
    return spark.read.parquet(f"{state_dir}/round={t}").select(*by, "id", "rank")


def _iterate(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = ROUNDS,
    damping: float = DAMPING,
    base: float = BASE,
    by: tuple[str, ...] = (),
    checkpoint_every: int = 10,
    state_dir: str | None = None,
    keep_round_zero: bool = False,
    layout: Layout | None = None,
    store_every: int = 1,
    resume: bool = False,
) -> DataFrame:
    """Run ``iterations`` rounds from the scores in ``nodes``.

    ``nodes`` is (*by, id, rank) with the starting scores of every page;
    ``edges`` is (*by, src, dst, w).  Returns (*by, id, rank) for the pages,
    as a checkpointed table.  With ``state_dir``, round t is stored under
    ``round=t``, replacing a round stored there before; rounds beyond
    ``iterations`` stay and are for the reader to leave out.  With ``resume``
    the run continues from the last round stored from this graph, and raises
    if rounds are missing or all come from another graph.  ``store_every`` > 1 stores that
    many rounds per write, trading restart granularity for fewer jobs.
    Any failed round raises.
    """
    spark = nodes.sparkSession
    by = tuple(by)
    keys = [*by, "id"]
    lay = layout or _numbered(nodes.select(*keys, "rank"), edges, by)
    start = 0
    ranks = nodes.select(*keys, "rank") if lay.names is None else lay.names.select(F.col("page").alias("id"), "rank")
    if state_dir is not None:
        mark = _graph_mark(nodes, edges, by, damping, base)
        start = min(_finished_rounds(spark, state_dir, mark), iterations) if resume else 0
        if start:
            ranks = read_round(spark, state_dir, start, by)
            if lay.names is not None:
                ranks = ranks.join(lay.names.select(*keys, "page"), keys).select(F.col("page").alias("id"), "rank")
        else:
            owner = spark.range(1).select(F.lit(mark).cast("long").alias("graph"))
            owner.write.mode("overwrite").parquet(f"{state_dir}/_graph")
            if keep_round_zero:
                _write_round(nodes, state_dir, 0, by, mark)
    pending: list[tuple[int, DataFrame]] = []
    with setting(spark, "spark.sql.shuffle.partitions", str(lay.n)):
        for t in range(start + 1, iterations + 1):
            ranks = lay.step(ranks, damping, base)
            if state_dir is None:
                if t % checkpoint_every == 0 and t < iterations:
                    ranks = ranks.checkpoint()
                continue
            if store_every == 1:
                # The next round reads the stored one, so each is written once.
                named = lay.named(ranks, *by)
                _write_round(named, state_dir, t, by, mark)
                number = "id" if lay.names is None else "page"
                kept = spark.read.schema(named.schema).parquet(f"{state_dir}/round={t}")
                ranks = kept.select(*lay.by, F.col(number).alias("id"), "rank")
                continue
            # Rounds stored together are checkpoints first, so storing reads files.
            ranks = ranks.checkpoint()
            pending.append((t, ranks))
            if len(pending) >= store_every or t == iterations:
                _write_rounds(pending, state_dir, by, mark, lay)
                pending = []
        result = lay.named(ranks, *by).select(*keys, "rank").checkpoint()
    if layout is None:
        lay.release()
    return result


def _iterate_staggered(
    nodes: DataFrame,
    edges: DataFrame,
    by: tuple[str, ...],
    damping: float = DAMPING,
    base: float = BASE,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Run each ``by`` group for its own number of rounds in one loop.

    ``nodes`` is (*by, id, rank, todo) with ``todo`` constant within a group.
    With T the greatest ``todo``, a group joins the loop at round
    T - todo + 1, entering with its starting scores, so all groups finish
    together and the loop runs T rounds rather than the sum of the counts.
    Returns (*by, id, rank, todo).
    """
    by = tuple(by)
    keys = [*by, "id"]
    total = nodes.agg(F.max("todo").alias("t")).collect()[0]["t"] or 0
    init = nodes.select(*keys, "rank", (F.lit(total) - F.col("todo")).alias("_start")).checkpoint()
    # The distinct start rounds: at most one per possible round count.
    starts = sorted({r["_start"] for r in init.select("_start").distinct().collect()})
    lay = _numbered(init, edges, by, carry=("_start",))
    entering = lambda t: lay.names.where(F.col("_start") == t).select(F.col("page").alias("id"), "rank")
    ranks = None
    with setting(nodes.sparkSession, "spark.sql.shuffle.partitions", str(lay.n)):
        for t in range(1, total + 1):
            if (t - 1) in starts:
                ranks = entering(t - 1) if ranks is None else ranks.unionByName(entering(t - 1))
            active = F.col("_start") < t
            ranks = step(lay.pages.where(active), lay.edges.where(active), ranks, damping, base, hubs=lay.hubs)
            if t % checkpoint_every == 0 or t == total:
                ranks = ranks.checkpoint()
        out = entering(total) if ranks is None else ranks.unionByName(entering(total))
        todo = (F.lit(total) - F.col("_start")).cast("int").alias("todo")
        result = lay.named(out, *by, "_start").select(*keys, "rank", todo).checkpoint()
    lay.release()
    return result


def _iterate_to_fixed_point(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    base: float = BASE,
    tolerance: float = 1e-6,
    checkpoint_every: int = 10,
    by: tuple[str, ...] = (),
) -> tuple[DataFrame, int]:
    """Iterate to the limit of the recurrence; returns (scores, rounds run).

    Every score ends within ``tolerance`` of its limit, relative to it; see ``_settle``.
    A round shrinks the distance to the limit by ``damping`` in the L1 norm.
    Starting from ``base`` everywhere, N pages are at most N * base /
    (1 - damping) away from it, which bounds the number of rounds beforehand.
    """
    by = tuple(by)
    lay = _numbered(nodes.select(*by, "id"), edges, by)
    ranks = lay.pages.withColumn("rank", F.lit(base)).checkpoint()
    n = max(lay.pages.count(), 1)
    most = math.ceil(math.log(n / ((1.0 - damping) * tolerance)) / -math.log(damping))
    return _settle(lay, ranks, most, damping, base, tolerance, checkpoint_every, by)


def _moved(before: DataFrame, after: DataFrame) -> tuple[float, float]:
    """The sum and the greatest of the changes of the pages' scores."""
    change = F.abs(F.col("new") - F.col("rank"))
    total, most = before.join(after.withColumnRenamed("rank", "new"), "id").agg(F.sum(change), F.max(change)).first()
    return total or 0.0, most or 0.0


def _settle(
    lay: Layout, ranks: DataFrame, most: int, damping: float, base: float, tolerance: float, every: int, by: tuple[str, ...] = ()
) -> tuple[DataFrame, int]:
    """Rounds from ``ranks`` until every score is within ``tolerance`` of its limit, relative to it, ``most`` at most.

    The limit is the sum of the base terms that all rounds pass on.  If no score changed by more
    than ``tolerance * base`` over the last rounds, then all later rounds together change a score
    by no more than ``tolerance`` times what they pass on of the base terms, a part of its limit.
    So the rounds needed don't grow with the number of pages.
    """
    t = 0
    with setting(lay.pages.sparkSession, "spark.sql.shuffle.partitions", str(lay.n)):
        while t < most:
            before = ranks
            for _ in range(min(every, most - t)):
                ranks = lay.step(ranks, damping, base)
                t += 1
            ranks = ranks.checkpoint()
            if t < most and _moved(before, ranks)[1] <= tolerance * base:
                break
        result = lay.named(ranks, *by).select(*by, "id", "rank").checkpoint()
    lay.release()
    return result, t


def _rounds_within(distance: float, damping: float, tolerance: float) -> int:
    """Rounds that shrink an L1 distance to the limit to ``tolerance``."""
    return max(math.ceil(math.log(distance / tolerance) / -math.log(damping)), 0) if distance > 0 else 0


def _update_to_fixed_point(
    pages: DataFrame,
    edges: DataFrame,
    before: DataFrame,
    damping: float = DAMPING,
    base: float = BASE,
    tolerance: float = 1e-6,
    checkpoint_every: int = 10,
) -> tuple[DataFrame, int]:
    """Limit scores of a changed graph from the limit scores (id, rank) of an earlier one.

    The first round shows how far the old scores are from solving the new graph.  That
    distance, not the number of pages, bounds the rounds needed: none if nothing
    changed, and fewer the less did.
    """
    known = pages.select("id").join(before, "id", "left").select("id", F.coalesce("rank", F.lit(base)).alias("rank"))
    lay = _numbered(known, edges)
    ranks = lay.names.select(F.col("page").alias("id"), "rank")
    with setting(pages.sparkSession, "spark.sql.shuffle.partitions", str(lay.n)):
        after = lay.step(ranks, damping, base).checkpoint()
        moved, greatest = _moved(ranks, after)
    most = 0 if greatest <= tolerance * base else _rounds_within(damping * moved / (1.0 - damping), damping, tolerance * base)
    result, rounds = _settle(lay, after, most, damping, base, tolerance, checkpoint_every)
    return result, rounds + 1


def update_to_fixed_point(pages: DataFrame, edges: DataFrame, before: DataFrame, *args, **kwargs) -> tuple[DataFrame, int]:
    """Limit scores after a change, and the rounds it took; see ``_update_to_fixed_point``."""
    with fixed_layout_execution(pages.sparkSession):
        return _update_to_fixed_point(pages, edges, before, *args, **kwargs)


def iterate(nodes: DataFrame, edges: DataFrame, *args, **kwargs) -> DataFrame:
    """Run ``iterations`` rounds from the scores in ``nodes``; see ``_iterate``.

    ``nodes`` is (*by, id, rank) with the starting scores of every page and
    ``edges`` is (*by, src, dst, w).  The loop runs with the fixed layout of
    :func:`prepare`, so adaptive re-planning is switched off for its duration.
    """
    with fixed_layout_execution(nodes.sparkSession):
        return _iterate(nodes, edges, *args, **kwargs)


def iterate_staggered(nodes: DataFrame, edges: DataFrame, *args, **kwargs) -> DataFrame:
    """Each group for its own number of rounds in one loop; see ``_iterate_staggered``."""
    with fixed_layout_execution(nodes.sparkSession):
        return _iterate_staggered(nodes, edges, *args, **kwargs)


def iterate_to_fixed_point(nodes: DataFrame, edges: DataFrame, *args, **kwargs) -> tuple[DataFrame, int]:
    """Iterate to the limit of the recurrence; see ``_iterate_to_fixed_point``."""
    with fixed_layout_execution(nodes.sparkSession):
        return _iterate_to_fixed_point(nodes, edges, *args, **kwargs)
