"""Spatial jobs on geohash cells: binning, bounds, centres, adjacency, covers and exports.

Points are binned to integer cell keys first and grouped on the key, so the string spelling, bounds and
centres are computed once per occupied cell instead of once per post. Partial aggregation absorbs hot
cells (a dominant city centre) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import geohash as G


def cell_counts(points: DataFrame, chars: int) -> DataFrame:
    """Posts per occupied ``chars``-character cell: ``code, cell, posts``."""
    keyed = G.with_cell_int(points.select("lat", "lon"), "lat", "lon", 5 * chars, "code")
    counts = keyed.groupBy("code").agg(F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("cell", G.int_to_geohash("code", chars)).select("code", "cell", "posts")


def cells_with_bounds(cells: DataFrame, chars: int) -> DataFrame:
    """Add the four edges of each ``chars``-character cell key (column ``code``)."""
    return G.with_cell_bounds(cells, "code", 5 * chars)


def cells_with_centres(cells: DataFrame, chars: int) -> DataFrame:
    return G.with_centre(cells_with_bounds(cells, chars))


def adjacency(cells: DataFrame, chars: int) -> DataFrame:
    """The eight neighbours of every cell: ``cell, direction, neighbour``.

    A neighbour is the cell holding the centre shifted by one cell height and width. Those centres are
    exact binary fractions, so the shift is the same as moving the cell's axis indexes by one, and a
    shift past a pole or the 180 meridian clamps to the outermost index (no wrap; an edge cell may be
    its own neighbour). Working on the integer indexes avoids decoding and re-encoding coordinates.
    """
    bits = 5 * chars
    lon_bits, lat_bits = G.axis_bits(bits)
    offsets = F.array(
        *[
            F.struct(F.lit(name).alias("direction"), F.lit(dlat).alias("dlat"), F.lit(dlon).alias("dlon"))
            for name, dlat, dlon in G.DIRECTIONS
        ]
    )
    indexed = axis_indexes(cells.select("code", "cell"), bits)
    moved = indexed.select("cell", "x", "y", F.inline(offsets)).select(
        "cell",
        "direction",
        F.least(F.greatest(F.col("x") + F.col("dlon"), F.lit(0)), F.lit((1 << lon_bits) - 1)).cast("long").alias("x"),
        F.least(F.greatest(F.col("y") + F.col("dlat"), F.lit(0)), F.lit((1 << lat_bits) - 1)).cast("long").alias("y"),
    )
    keyed = _interleave(moved, bits)
    return keyed.select("cell", "direction", G.int_to_geohash("code", chars).alias("neighbour"))


def axis_indexes(cells: DataFrame, bits: int) -> DataFrame:
    """Add the longitude and latitude indexes ``x, y`` of the cell key in column ``code``."""
    lon_bits, lat_bits = G.axis_bits(bits)
    return cells.withColumns(
        {
            "x": G.gather_expr(F.col("code") if bits % 2 else F.shiftright("code", 1), lon_bits),
            "y": G.gather_expr(F.shiftright("code", 1) if bits % 2 else F.col("code"), max(lat_bits, 1)),
        }
    )


def _shifted(bits: int, dlat: int, dlon: int):
    """Axis indexes ``(tx, ty)`` one step away (clamped at the edges) from the cell in columns ``x, y``."""
    lon_bits, lat_bits = G.axis_bits(bits)
    x = F.least(F.greatest(F.col("x") + F.lit(dlon), F.lit(0)), F.lit((1 << lon_bits) - 1)).cast("long")
    y = F.least(F.greatest(F.col("y") + F.lit(dlat), F.lit(0)), F.lit((1 << lat_bits) - 1)).cast("long")
    return F.struct(x.alias("tx"), y.alias("ty"))


def neighbourhood_counts(counts: DataFrame, chars: int) -> DataFrame:
    """Per occupied cell: own posts, posts of the distinct cells among itself and its neighbours, and
    how many of those cells are occupied.

    Between distinct cells the neighbour relation is symmetric (clamping only ever yields the cell
    itself), so instead of looking up each cell's neighbours, every occupied cell sends its posts to the
    distinct cells of its own neighbourhood and each target sums what it receives: one shuffle on the
    target key and no joins. Targets that hold no posts themselves are dropped.
    """
    bits = 5 * chars
    indexed = axis_indexes(counts.select("code", "posts"), bits)
    block = [(0, 0)] + [(dlat, dlon) for _, dlat, dlon in G.DIRECTIONS]
    # Targets are kept as axis-index pairs; only the occupied ones are interleaved back into keys.
    targets = F.array_distinct(F.array(*[_shifted(bits, dlat, dlon) for dlat, dlon in block]))
    sent = indexed.select("x", "y", "posts", F.inline(targets))
    own = (F.col("tx") == F.col("x")) & (F.col("ty") == F.col("y"))
    received = sent.groupBy("tx", "ty").agg(
        F.sum(F.when(own, F.col("posts"))).cast("long").alias("own_posts"),
        F.sum("posts").cast("long").alias("posts"),
        F.count(F.lit(1)).cast("int").alias("cells"),
    )
    occupied = received.where(F.col("own_posts").isNotNull()).select(
        F.col("tx").alias("x"), F.col("ty").alias("y"), "own_posts", "posts", "cells"
    )
    keyed = _interleave(occupied, bits)
    return keyed.select(G.int_to_geohash("code", chars).alias("cell"), "own_posts", "posts", "cells")


def cover(boxes: DataFrame, bits: int, key: str = "area_id") -> DataFrame:
    """Expand boxes into the ``bits``-bit cells between their corner cells: ``key, code``.

    Corners are binned like points (lower cell on an edge). A box whose corner indexes are inverted on
    either axis (min above max, or across the 180 meridian) covers nothing. Rows are exploded one axis
    at a time with a repartition between, so a large box spreads over many tasks.
    """
    lon_bits, lat_bits = G.axis_bits(bits)
    corners = boxes.where(
        F.col("min_lat").isNotNull() & F.col("min_lon").isNotNull() & F.col("max_lat").isNotNull() & F.col("max_lon").isNotNull()
    ).select(key, "min_lat", "min_lon", "max_lat", "max_lon")
    corners = G.with_axis_index(corners, "min_lon", *G.LON_RANGE, lon_bits, "x0")
    corners = G.with_axis_index(corners, "max_lon", *G.LON_RANGE, lon_bits, "x1")
    corners = G.with_axis_index(corners, "min_lat", *G.LAT_RANGE, lat_bits, "y0")
    corners = G.with_axis_index(corners, "max_lat", *G.LAT_RANGE, lat_bits, "y1")
    valid = corners.where((F.col("x0") <= F.col("x1")) & (F.col("y0") <= F.col("y1")))
    rows = valid.select(key, "x0", "x1", F.explode(F.sequence("y0", "y1")).alias("y"))
    rows = rows.repartition(key, "y")
    cells = rows.select(key, "y", F.explode(F.sequence("x0", "x1")).alias("x"))
    return _interleave(cells, bits).select(key, "code")


def _interleave(df: DataFrame, bits: int) -> DataFrame:
    lon_bits, lat_bits = G.axis_bits(bits)
    df = df.withColumns({"__x": G.spread_expr(F.col("x"), lon_bits), "__y": G.spread_expr(F.col("y"), lat_bits)})
    if bits % 2:
        code = F.col("__x").bitwiseOR(F.shiftleft(F.col("__y"), 1))
    else:
        code = F.shiftleft(F.col("__x"), 1).bitwiseOR(F.col("__y"))
    return df.withColumn("code", code).drop("__x", "__y")


def in_box(lat: str = "lat", lon: str = "lon"):
    """Closed-box test with no wrap: min <= value <= max on both axes."""
    return (
        (F.col(lat) >= F.col("min_lat"))
        & (F.col(lat) <= F.col("max_lat"))
        & (F.col(lon) >= F.col("min_lon"))
        & (F.col(lon) <= F.col("max_lon"))
    )


def points_in_boxes(points: DataFrame, boxes: DataFrame, chars: int = 5, key: str = "area_id") -> DataFrame:
    """Pairs of (point, box) with the point inside the box: an equi-join on the cell key, then the exact
    box test. Only the cover, which grows with box area and not with the posts, is joined against."""
    covered = cover(boxes, 5 * chars, key).join(
        boxes.select(key, "min_lat", "min_lon", "max_lat", "max_lon"), key
    )
    keyed = G.with_cell_int(points, "lat", "lon", 5 * chars, "code")
    return keyed.join(covered, "code").where(in_box()).drop("code")


def polygon_features(cells: DataFrame, properties, counter_clockwise: bool = False) -> DataFrame:
    """Add ``feature``: the cell's box as a GeoJSON polygon feature (needs the bounds columns)."""
    feature = G.polygon_feature("min_lat", "min_lon", "max_lat", "max_lon", properties, counter_clockwise)
    return cells.withColumn("feature", feature)


def hierarchy_counts(points: DataFrame, max_chars: int, min_chars: int = 1) -> DataFrame:
    """Posts per cell at every precision from ``min_chars`` to ``max_chars``: ``precision, code, cell, posts``.

    Points are counted once at the finest precision; coarser cells are sums over the (far fewer)
    occupied fine cells, so the posts are scanned and shuffled once.
    """
    finest = cell_counts(points, max_chars)
    levels = F.sequence(F.lit(min_chars), F.lit(max_chars))
    per_level = finest.select(F.explode(levels).alias("precision"), "code", "posts").select(
        F.col("precision").cast("int").alias("precision"),
        F.expr(f"shiftright(code, 5 * ({max_chars} - precision))").alias("code"),
        "posts",
    )
    summed = per_level.groupBy("precision", "code").agg(F.sum("posts").cast("long").alias("posts"))
    # Spell the cell at full length (padded with zero bits) and keep its first ``precision`` characters.
    padded = F.expr(f"shiftleft(code, 5 * ({max_chars} - precision))")
    with_full = summed.withColumn("__full", G.int_to_geohash(padded, max_chars))
    spelled = F.expr("substring(__full, 1, precision)")
    return with_full.withColumn("cell", spelled).drop("__full").select("precision", "code", "cell", "posts")


def activity_in_cells(points: DataFrame, watched: DataFrame) -> DataFrame:
    """``posts, users, last_at`` of every watched cell (``bits``, 1 to 60, and ``cell``), whatever its size.

    ``points`` has ``lat, lon, user_id, created_at``. A cell is a beginning of a point's bits, so a point is looked up
    once for every depth that is watched, 60 at most. Repeated cells are counted once; empty ones give 0, 0 and null.
    """
    cells = watched.select("bits", "cell").distinct()
    depths = [row.bits for row in cells.select("bits").distinct().collect()]
    if not depths:
        return cells.selectExpr("*", "0L AS posts", "0L AS users", "CAST(null AS timestamp) AS last_at")
    placed = G.with_cell_int(points, "lat", "lon", G.MAX_BITS, "code").select("code", "user_id", "created_at")
    prefixes = F.array(*[F.struct(F.lit(b).alias("bits"), F.shiftright("code", G.MAX_BITS - b).alias("cell")) for b in depths])
    inside = placed.select("user_id", "created_at", F.inline(prefixes)).join(cells, ["bits", "cell"])
    # A busy cell is first counted by user, so no task has to hold all of its users.
    by_user = inside.groupBy("bits", "cell", "user_id").agg(F.count("*").alias("posts"), F.max("created_at").alias("last_at"))
    counts = by_user.groupBy("bits", "cell").agg(F.sum("posts").alias("posts"), F.count("*").alias("users"), F.max("last_at").alias("last_at"))
    return cells.join(counts, ["bits", "cell"], "left").select(
        "bits", "cell", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("users", F.lit(0)).alias("users"), "last_at"
    )
