"""Products of three or more sparse matrices, grouped so that little is computed on the way.

A product can be grouped in many ways with the same result and very different work: a wide
matrix times a narrow one first can save nearly all of it.  The work of a grouping is the
number of terms of its products.  For two given matrices that number is exact: per inner
index, the cells of the left column times those of the right row.  For products it is
scaled by their estimated numbers of cells.  Dynamic programming over all spans of a
chain picks the grouping with the fewest terms.  A chain's plan needs a few numbers per
matrix, so Spark plans all chains in parallel.

All chains are then multiplied together.  One round multiplies every pair whose two sides are
ready, whatever chain it belongs to, so there are as many rounds as the deepest grouping has.

Cells carry the sum of the magnitudes added and the residues of their exact value (see
``residues``).  So a cell whose terms cancel is left out however the product is grouped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.operators import residues as R
from taxolink.operators.matrix import meet
from taxolink.session import stored

#: One product of a plan: cells of matrices first..middle times those of middle + 1..last.
STEP = "array<struct<first:int,middle:int,last:int,round:int>>"


def cheapest_grouping(sizes: Sequence[dict]) -> list[dict]:
    """Products that multiply one chain, innermost first.

    ``sizes`` has one entry per matrix, in order: its ``cells``, how many of its ``n_rows`` and
    ``n_columns`` have any, and the number of ``terms`` of its product with the next matrix.
    """
    n = len(sizes)
    cells = {(a, a): float(m["cells"]) for a, m in enumerate(sizes)}
    cost = {(a, a): 0.0 for a in range(n)}
    rounds = {(a, a): 0 for a in range(n)}
    cut: dict[tuple[int, int], int] = {}
    for length in range(2, n + 1):
        for a in range(n - length + 1):
            b = a + length - 1
            options = []
            for m in range(a, b):
                # A product has its last matrix's columns, filled more or less densely.
                scale = cells[a, m] / max(cells[m, m], 1.0) * cells[m + 1, b] / max(cells[m + 1, m + 1], 1.0)
                terms = sizes[m]["terms"] * scale
                depth = 1 + max(rounds[a, m], rounds[m + 1, b])
                options.append((cost[a, m] + cost[m + 1, b] + terms, depth, m, terms))
            cost[a, b], rounds[a, b], cut[a, b], terms = min(options)
            area = float(sizes[a]["n_rows"]) * float(sizes[b]["n_columns"])
            cells[a, b] = area * -math.expm1(-terms / area) if area else 0.0
    steps, spans = [], [(0, n - 1)]
    while spans:
        a, b = spans.pop()
        if a < b:
            m = cut[a, b]
            steps.append({"first": a, "middle": m, "last": b, "round": rounds[a, b]})
            spans += [(a, m), (m + 1, b)]
    return steps[::-1]


def plan_chains(operands: DataFrame, cells: DataFrame) -> DataFrame:
    """(chain_id, first, middle, last, round): the products to compute, for chains without an empty matrix.

    ``operands`` is (chain_id, operand), one row per matrix, numbered from 0 without gaps;
    ``cells`` is (chain_id, operand, i, j, ...).
    """
    matrix = ["chain_id", "operand"]
    by_row = cells.groupBy(*matrix, F.col("i").alias("k")).agg(F.count("*").alias("in_row"))
    by_column = cells.groupBy(*matrix, F.col("j").alias("k")).agg(F.count("*").alias("in_column"))
    rows = by_row.groupBy(*matrix).agg(F.sum("in_row").alias("cells"), F.count("*").alias("n_rows"))
    columns = by_column.groupBy(*matrix).agg(F.count("*").alias("n_columns"))
    next_rows = by_row.withColumn("operand", F.col("operand") - 1)
    terms = by_column.join(next_rows, [*matrix, "k"]).groupBy(*matrix).agg(F.sum(F.col("in_column").cast("double") * F.col("in_row")).alias("terms"))
    sizes = operands.join(rows, matrix, "left").join(columns, matrix, "left").join(terms, matrix, "left").na.fill(0)
    entry = F.struct("operand", "cells", "n_rows", "n_columns", "terms")
    # A chain's list has one entry per matrix.
    chains = sizes.groupBy("chain_id").agg(F.sort_array(F.collect_list(entry)).alias("sizes"), F.min("cells").alias("least")).where("least > 0")

    def plan(batch: pd.Series) -> pd.Series:
        return batch.map(cheapest_grouping)

    steps = chains.select("chain_id", F.explode(F.pandas_udf(plan, STEP)("sizes")).alias("step"))
    return steps.select("chain_id", "step.*")


def multiply_chains(operands: DataFrame, cells: DataFrame) -> DataFrame:
    """(chain_id, i, j, v): cells of each chain's product that aren't exactly zero.

    ``operands`` is (chain_id, operand) with every matrix, also those without cells, which make
    the product zero.  ``cells`` is (chain_id, operand, i, j, v), each cell once, without zeros.
    A chain of one matrix gives its cells.  Values beyond the range of doubles become infinite.
    """
    chain = ["chain_id"]
    numbered = operands.select("chain_id", "operand").distinct()
    order = numbered.groupBy("chain_id").agg(F.sort_array(F.collect_list("operand")).alias("all"))
    numbered = stored(order.select("chain_id", F.posexplode("all").alias("place", "operand"), F.size("all").alias("n")), "chain_operands")
    values = ["i", "j", "v", "size", *R.names("r")]
    placed = cells.join(numbered, ["chain_id", "operand"]).withColumn("size", F.abs("v"))
    placed = R.with_residues(placed, "v", "r").select("chain_id", F.col("place").alias("first"), F.col("place").alias("last"), *values)
    placed = stored(placed, "chain_cells")

    matrices = numbered.select("chain_id", F.col("place").alias("operand"))
    plan = stored(plan_chains(matrices, placed.withColumnRenamed("first", "operand")), "chain_plan")
    parts = [placed]
    for n in range(1, (plan.agg(F.max("round")).first()[0] or 0) + 1):
        now = plan.where(F.col("round") == n).drop("round")
        ready = parts[0]
        for part in parts[1:]:
            ready = ready.unionByName(part)
        rename = lambda df, side: df.select(*chain, "first", "last", *[F.col(c).alias(f"{side}_{c}") for c in values])
        left = rename(ready, "x").withColumnRenamed("last", "middle").join(now, [*chain, "first", "middle"])
        right = rename(ready, "y").withColumn("middle", F.col("first") - 1).drop("first").join(now, [*chain, "middle", "last"])
        keys = [*chain, "first", "last", "k"]
        pairs = meet(
            left.withColumnRenamed("x_j", "k").drop("middle"),
            right.withColumnRenamed("y_i", "k").drop("middle"),
            keys,
        )
        summed = pairs.groupBy(*chain, "first", "last", F.col("x_i").alias("i"), F.col("y_j").alias("j")).agg(
            F.sum(F.col("x_v") * F.col("y_v")).alias("v"),
            F.sum(F.col("x_size") * F.col("y_size")).alias("size"),
            *R.sums_of_products("x_r", "y_r", "r"),
        )
        parts.append(stored(summed.where(~R.is_zero(F.col("v"), F.col("size"), "r")), "chain_products"))
    whole = numbered.where("place = 0").select("chain_id", F.lit(0).alias("first"), (F.col("n") - 1).alias("last"))
    found = [part.join(whole, ["chain_id", "first", "last"], "left_semi").select("chain_id", "i", "j", "v") for part in parts]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
