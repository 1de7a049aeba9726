"""Connected groups of occupied grid cells under 8-neighbour adjacency, in two levels.

First, cells are grouped by fixed square blocks of the grid (``block`` cells a side) and each block's
components are found locally with a small union-find over its cells (a block holds at most
``block * block`` cells, whatever the data volume, so no group can grow with the data). Then only the
links that cross a block border remain, between block-local components; the global components come
from label propagation on that much smaller graph, which settles in a few rounds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.clusters import connected_components


def _local_components():
    """Union-find over one block's cells; returned as a closure so tasks receive it by value."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parent = {c: c for c in pdf["cell"]}

        def find(c):
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        at = {(x, y): c for c, x, y in zip(pdf["cell"], pdf["x"], pdf["y"])}
        for c, x, y in zip(pdf["cell"], pdf["x"], pdf["y"]):
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    other = at.get((x + dx, y + dy))
                    if other is not None:
                        a, b = find(c), find(other)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
        return pd.DataFrame({"cell": pdf["cell"], "local": [find(c) for c in pdf["cell"]]})

    return run


def grid_components(cells: DataFrame, x_bits: int, y_bits: int, block: int = 32) -> DataFrame:
    """``cell, label`` for cells with integer grid indexes ``x, y``: label is the smallest cell string of
    the cell's group, where cells are linked when their indexes differ by at most one on both axes
    (no wrap at the grid's edges)."""
    keyed = cells.select("cell", "x", "y").withColumns(
        {"bx": (F.col("x") / F.lit(block)).cast("long"), "by": (F.col("y") / F.lit(block)).cast("long")}
    )
    local = keyed.groupBy("bx", "by").applyInPandas(_local_components(), "cell string, local string")
    placed = keyed.join(local, "cell")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    reach = placed.select("local", "x", "y", "bx", "by", F.inline(offsets)).select(
        "local", "bx", "by", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")
    )
    targets = placed.select(F.col("x"), F.col("y"), F.col("local").alias("other"), F.col("bx").alias("obx"), F.col("by").alias("oby"))
    crossing = reach.join(targets, ["x", "y"]).where((F.col("bx") != F.col("obx")) | (F.col("by") != F.col("oby")))
    edges = crossing.select(F.col("local").alias("src"), F.col("other").alias("dst")).distinct()
    nodes = placed.select(F.col("local").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    return placed.join(labels.select(F.col("node").alias("local"), "label"), "local").select("cell", "label")
