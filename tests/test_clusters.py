"""Grid components against plain label propagation over explicit neighbour links."""

import random

from pyspark.sql import functions as F

from postlens.operators.clusters import connected_components
from postlens.operators.grid_clusters import grid_components


def test_grid_components_match_label_propagation(spark):
    rng = random.Random(9)
    # Cells straddling block borders (multiples of 4 here), plus the grid's corner.
    points = {(rng.randrange(0, 24), rng.randrange(0, 24)) for _ in range(180)} | {(0, 0), (1, 1), (23, 23)}
    rows = [(f"c{x:02d}{y:02d}", x, y) for x, y in sorted(points)]
    cells = spark.createDataFrame(rows, "cell string, x bigint, y bigint")
    got = {r.cell: r.label for r in grid_components(cells, 5, 5, block=4).collect()}
    links = [
        (a, b)
        for a, xa, ya in rows
        for b, xb, yb in rows
        if a != b and abs(xa - xb) <= 1 and abs(ya - yb) <= 1
    ]
    edges = spark.createDataFrame(links, "src string, dst string")
    nodes = cells.select(F.col("cell").alias("node"))
    expected = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == expected
