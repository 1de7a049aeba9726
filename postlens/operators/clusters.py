"""Connected components of a graph held as DataFrames of nodes and edges.

Min-label propagation with pointer jumping: every node starts labelled with itself; each round a node
takes the smallest label among itself and its neighbours, then the label of that label (the label is
itself a node of the same component), ``jumps`` times. Each jump doubles how far a label travels, so
a component of diameter d settles in a few rounds instead of d. Each round is a few joins and a
``groupBy``; labels are checkpointed to the shared checkpoint folder every round, so the lineage stays
one round long and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_root


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000, jumps: int = 1) -> DataFrame:
    """``node, label`` where label is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` and is made symmetric here.
    """
    spark = nodes.sparkSession
    scratch_root(spark)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        offered = links.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        jumped = labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))
        for _ in range(jumps):
            hop = jumped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
            jumped = jumped.join(hop, "label", "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
            )
        # Compare with the previous labels in the same pass, so each round is one job; the check below
        # then only reads the checkpointed round.
        compared = jumped.join(labels.select("node", F.col("label").alias("old")), "node").checkpoint()
        labels = compared.select("node", "label")
        if not compared.where(F.col("label") != F.col("old")).take(1):
            return labels
    raise RuntimeError(f"labels did not settle within {max_rounds} rounds")
