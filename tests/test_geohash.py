"""Geohash cells: known keys, bounds, neighbours, covers and the point-in-cell law."""

import random

from pyspark.sql import functions as F

from postlens.functions import geohash as G
from postlens.operators import cells as C


def encode(spark, points, chars):
    df = spark.createDataFrame(points, "lat double, lon double")
    df = G.with_geohash(df, "lat", "lon", chars, "cell")
    return [r.cell for r in df.collect()]


def test_known_cells(spark):
    assert encode(spark, [(57.64911, 10.40744)], 11) == ["u4pruydqqvj"]
    assert encode(spark, [(42.605, -5.603)], 5) == ["ezs42"]
    assert encode(spark, [(51.5074, -0.1278)], 3) == ["gcp"]
    # Edges belong to the lower cell; values beyond the range fall into the outermost cell.
    assert encode(spark, [(0.0, 0.0), (-90.0, -180.0), (90.0, 180.0), (95.0, 200.0)], 3) == ["7zz", "000", "zzz", "zzz"]
    assert encode(spark, [(1e-20, 1e-20)], 3) == ["s00"]


def test_null_point_has_no_cell(spark):
    assert encode(spark, [(None, 1.0)], 3) == [None]


def test_integer_key_and_bounds(spark):
    df = spark.createDataFrame([(42.605, -5.603)], "lat double, lon double")
    df = G.with_cell_int(df, "lat", "lon", 25, "code")
    row = G.with_cell_bounds(df, "code", 25).first()
    assert row.code == 14672002
    assert (row.min_lat, row.min_lon, row.max_lat, row.max_lon) == (42.5830078125, -5.625, 42.626953125, -5.5810546875)


def test_points_lie_in_their_cells(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for chars in (1, 3, 5, 8):
        keyed = G.with_cell_bounds(G.with_cell_int(df, "lat", "lon", 5 * chars, "code"), "code", 5 * chars)
        outside = keyed.where(
            ~((F.col("lat") > F.col("min_lat")) & (F.col("lat") <= F.col("max_lat")))
            | ~((F.col("lon") > F.col("min_lon")) & (F.col("lon") <= F.col("max_lon")))
        )
        assert outside.count() == 0


def test_interval_halving_agrees(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)] + [(0.0, 0.0), (45.0, 90.0), (-45.0, -90.0)]

    def halving(lat, lon, bits):
        lo = [-180.0, -90.0]
        hi = [180.0, 90.0]
        code = 0
        for i in range(bits):
            axis = 0 if i % 2 == 0 else 1
            v = lon if axis == 0 else lat
            mid = (lo[axis] + hi[axis]) / 2
            if v > mid:
                code = code * 2 + 1
                lo[axis] = mid
            else:
                code = code * 2
                hi[axis] = mid
        return code

    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.code for r in G.with_cell_int(df, "lat", "lon", 52, "code").collect()]
    assert got == [halving(lat, lon, 52) for lat, lon in pts]


def test_neighbours(spark):
    cells = spark.createDataFrame([(14672002, "ezs42")], "code bigint, cell string")
    got = {r.direction: r.neighbour for r in C.adjacency(cells, 5).collect()}
    assert [got[d] for d, _, _ in G.DIRECTIONS] == ["ezs48", "ezs49", "ezs43", "ezs41", "ezs40", "ezefp", "ezefr", "ezefx"]
    corner = spark.createDataFrame([(31, "z")], "code bigint, cell string")
    got = {r.direction: r.neighbour for r in C.adjacency(corner, 1).collect()}
    assert [got[d] for d, _, _ in G.DIRECTIONS] == ["z", "z", "z", "x", "x", "w", "y", "y"]


def test_cover_rules(spark):
    boxes = spark.createDataFrame(
        [
            (1, 42.5830078125, -5.625, 42.626953125, -5.5810546875),  # exactly one cell's edges
            (2, 10.0, 20.0, 9.0, 19.0),  # inverted
            (3, -18.5, 178.5, -16.0, -179.2),  # across the 180 meridian
            (4, 0.0, 0.0, 0.0, 0.0),  # a point
        ],
        "area_id bigint, min_lat double, min_lon double, max_lat double, max_lon double",
    )
    counts = {r.area_id: r["count"] for r in C.cover(boxes, 25).groupBy("area_id").count().collect()}
    assert counts == {1: 4, 4: 1}


def test_points_in_boxes_equals_plain_filter(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(40, 45), rng.uniform(-8, -3)) for i in range(300)]
    points = spark.createDataFrame(pts, "status_id bigint, lat double, lon double")
    boxes = spark.createDataFrame([(1, 41.0, -7.0, 43.0, -5.0), (2, 42.5, -6.0, 44.0, -4.0)],
                                  "area_id bigint, min_lat double, min_lon double, max_lat double, max_lon double")
    joined = {(r.status_id, r.area_id) for r in C.points_in_boxes(points, boxes).collect()}
    plain = {
        (i, a) for i, lat, lon in pts for a, b in ((1, (41.0, -7.0, 43.0, -5.0)), (2, (42.5, -6.0, 44.0, -4.0)))
        if b[0] <= lat <= b[2] and b[1] <= lon <= b[3]
    }
    assert joined == plain


def test_hierarchy_counts_add_up(spark):
    rng = random.Random(5)
    pts = [(rng.gauss(51.5, 0.5), rng.gauss(-0.1, 0.5)) for _ in range(400)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    levels = C.hierarchy_counts(df, 4).collect()
    per_level = {}
    for r in levels:
        per_level[r.precision] = per_level.get(r.precision, 0) + r.posts
        assert len(r.cell) == r.precision
    assert per_level == {1: 400, 2: 400, 3: 400, 4: 400}


def test_polygon_ring_orders(spark):
    import json

    df = spark.createDataFrame([(50.625, -1.40625, 52.03125, 0.0)], "min_lat double, min_lon double, max_lat double, max_lon double")
    props = F.struct(F.lit("gcp").alias("cell"))
    cw = json.loads(C.polygon_features(df, props).first().feature)
    ccw = json.loads(C.polygon_features(df, props, counter_clockwise=True).first().feature)
    ring = cw["geometry"]["coordinates"][0]
    assert ring[0] == ring[-1] == [-1.40625, 50.625] and ring[1] == [-1.40625, 52.03125]
    assert ccw["geometry"]["coordinates"][0] == ring[::-1]
    assert cw["type"] == "Feature" and cw["properties"] == {"cell": "gcp"}
