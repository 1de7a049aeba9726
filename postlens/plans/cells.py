"""Queries that place geotagged posts in geohash cells and export the map's cells and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import geohash as G
from postlens.functions.text import distinct_emoji, tokens
from postlens.operators import cells as C
from postlens.operators.grid_clusters import grid_components
from postlens.plans.common import geo_posts
from postlens.session import scratch_dir, scratch_root
from postlens.sources import tables

MAP_CHARS = 3
DETAIL_CHARS = 5


def cell_counts(spark: SparkSession, folder: str, chars: int = MAP_CHARS) -> DataFrame:
    """Geotagged posts per occupied 3-character cell, the map's cell size."""
    return C.cell_counts(geo_posts(spark, folder), chars).select("cell", "posts")


def cell_index_int(spark: SparkSession, folder: str, bits: int = 52, output: str | None = None) -> DataFrame:
    """Every geotagged post with its 52-bit integer cell key, written clustered and sorted by the key.

    Range partitioning on the key keeps neighbouring cells in the same files, so a later range scan on
    ``cell_int`` reads few row groups. Returns the written table. ``output`` must not exist yet; by
    default a new folder under the checkpoint root is used.
    """
    keyed = G.with_cell_int(geo_posts(spark, folder), "lat", "lon", bits, "cell_int").select(
        "status_id", "lat", "lon", "cell_int"
    )
    path = output or scratch_dir(spark, "cell_index")
    # The id keeps posts of one crowded point from meeting in one task.
    keyed.repartitionByRange("cell_int", "status_id").sortWithinPartitions("cell_int").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cell_bounds(spark: SparkSession, folder: str, chars: int = DETAIL_CHARS) -> DataFrame:
    """The box of every distinct occupied 5-character cell."""
    counted = C.cell_counts(geo_posts(spark, folder), chars)
    return C.cells_with_bounds(counted, chars).select("cell", "min_lat", "min_lon", "max_lat", "max_lon")


def cell_centres(spark: SparkSession, folder: str, chars: int = DETAIL_CHARS) -> DataFrame:
    """Each occupied 5-character cell's centre, half-sizes and post count."""
    counted = C.cell_counts(geo_posts(spark, folder), chars)
    return C.cells_with_centres(counted, chars).select("cell", "lat", "lon", "lat_err", "lon_err", "posts")


def cell_adjacency(spark: SparkSession, folder: str, chars: int = DETAIL_CHARS) -> DataFrame:
    """The eight neighbours of every occupied 5-character cell, clamped at the poles and the date line."""
    return C.adjacency(C.cell_counts(geo_posts(spark, folder), chars), chars)


def neighbourhood_counts(spark: SparkSession, folder: str, chars: int = DETAIL_CHARS) -> DataFrame:
    """Posts in each occupied cell and in its distinct neighbours together."""
    return C.neighbourhood_counts(C.cell_counts(geo_posts(spark, folder), chars), chars)


def cell_bounds_int(spark: SparkSession, folder: str) -> DataFrame:
    """Box of each watched integer cell key at its own even bit depth; odd or invalid keys give no row."""
    watched = tables.tracked_cells(spark, folder).where(
        F.col("cell_int").isNotNull()
        & F.col("bits").isNotNull()
        & (F.col("bits") % 2 == 0)
        & F.col("bits").between(2, 52)
        & (F.col("cell_int") >= 0)
        & F.expr("cell_int < shiftleft(cast(1 as bigint), bits)")
    )
    bounded = G.with_variable_depth_bounds(watched.select("tracked_id", "bits", "cell_int"), "cell_int", "bits")
    return bounded.select("tracked_id", "bits", "cell_int", "min_lat", "min_lon", "max_lat", "max_lon")


def tracked_cell_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every watched geohash string (case ignored) into its box, centre and half-size.

    Invalid keys (null, empty, longer than 12, or with letters outside the alphabet) give nulls.
    """
    watched = tables.tracked_cells(spark, folder).select("tracked_id", F.lower("geohash").alias("key"))
    valid = F.col("key").rlike(G.VALID_KEY)
    keyed = watched.withColumns(
        {
            "cell": F.when(valid, F.col("key")),
            "code": F.when(valid, G.geohash_to_int("key")),
            "bits": F.when(valid, F.char_length("key") * F.lit(5)),
        }
    )
    # Bounds for a per-row depth: the first ceil(b/2) interleaved bits are longitude.
    x, y = "__x", "__y"
    keyed = keyed.withColumns(
        {
            x: F.when(F.col("bits") % 2 == 1, F.col("code")).otherwise(F.shiftright(F.col("code"), 1)),
            y: F.when(F.col("bits") % 2 == 1, F.shiftright(F.col("code"), 1)).otherwise(F.col("code")),
        }
    )
    keyed = G.compact_bits(G.compact_bits(keyed, x, 30), y, 30)
    lon_cells = F.pow(F.lit(2.0), ((F.col("bits") + F.lit(1)) / F.lit(2)).cast("int"))
    lat_cells = F.pow(F.lit(2.0), (F.col("bits") / F.lit(2)).cast("int"))
    bounded = keyed.withColumns(
        {
            "min_lat": F.lit(-90.0) + F.col(y).cast("double") * (F.lit(180.0) / lat_cells),
            "max_lat": F.lit(-90.0) + (F.col(y) + F.lit(1)).cast("double") * (F.lit(180.0) / lat_cells),
            "min_lon": F.lit(-180.0) + F.col(x).cast("double") * (F.lit(360.0) / lon_cells),
            "max_lon": F.lit(-180.0) + (F.col(x) + F.lit(1)).cast("double") * (F.lit(360.0) / lon_cells),
        }
    )
    return G.with_centre(bounded).select(
        "tracked_id", "cell", "min_lat", "min_lon", "max_lat", "max_lon", "lat", "lon", "lat_err", "lon_err"
    )


def area_cover(spark: SparkSession, folder: str, chars: int = DETAIL_CHARS) -> DataFrame:
    """The 5-character cells covering each map area."""
    covered = C.cover(tables.areas(spark, folder), 5 * chars)
    return covered.select("area_id", G.int_to_geohash("code", chars).alias("cell"))


def area_cover_int(spark: SparkSession, folder: str, bits: int = 20) -> DataFrame:
    """The 20-bit integer cell keys covering each map area."""
    return C.cover(tables.areas(spark, folder), bits).select("area_id", F.col("code").alias("cell_int"))


def statuses_in_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Geotagged posts inside each map area (closed box, no wrap); areas with none give 0."""
    boxes = tables.areas(spark, folder).where(
        F.col("min_lat").isNotNull() & F.col("min_lon").isNotNull() & F.col("max_lat").isNotNull() & F.col("max_lon").isNotNull()
    )
    inside = C.points_in_boxes(geo_posts(spark, folder), boxes)
    # A status lies in one cell and an area's cover lists each cell once, so (area, status) pairs are
    # already distinct: a plain count needs no second shuffle.
    counts = inside.groupBy("area_id").agg(F.count(F.lit(1)).alias("posts"))
    return boxes.select("area_id").join(counts, "area_id", "left").select(
        "area_id", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")
    )


def cell_polygons(spark: SparkSession, folder: str, chars: int = MAP_CHARS, output: str | None = None) -> DataFrame:
    """Each occupied 3-character cell as a GeoJSON polygon feature with its post count, written as JSON lines.

    Returns the written features, each with its cell.
    """
    counted = C.cells_with_bounds(C.cell_counts(geo_posts(spark, folder), chars), chars)
    props = F.struct(F.col("cell").alias("cell"), F.col("posts").alias("posts"))
    path = output or scratch_dir(spark, "cell_polygons")
    C.polygon_features(counted, props).select("feature").write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.get_json_object("value", "$.properties.cell").alias("cell"), F.col("value").alias("feature"))


def cell_word_counts(spark: SparkSession, folder: str, chars: int = MAP_CHARS) -> DataFrame:
    """Word occurrences per 3-character cell."""
    placed = G.with_geohash(geo_posts(spark, folder, "text"), "lat", "lon", chars, "cell")
    words = placed.select("cell", F.explode(tokens("text")).alias("word"))
    return words.groupBy("cell", "word").agg(F.count(F.lit(1)).alias("count"))


def emoji_by_cell(spark: SparkSession, folder: str, chars: int = MAP_CHARS) -> DataFrame:
    """Posts using each emoji per 3-character cell, ranked within the cell (no gaps or ties)."""
    placed = G.with_geohash(geo_posts(spark, folder, "text"), "lat", "lon", chars, "cell")
    used = placed.select("cell", F.explode(distinct_emoji("text")).alias("emoji"))
    counts = used.groupBy("cell", "emoji").agg(F.count(F.lit(1)).alias("posts"))
    # A cell has at most one row per distinct emoji, so each ranking partition stays small.
    w = Window.partitionBy("cell").orderBy(F.desc("posts"), F.asc("emoji"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def cell_hierarchy_counts(spark: SparkSession, folder: str, max_chars: int = 6) -> DataFrame:
    """Geotagged post counts per cell at every precision from 1 to 6 characters."""
    return C.hierarchy_counts(geo_posts(spark, folder), max_chars).select("precision", "cell", "posts")


def adaptive_cell_split(spark: SparkSession, folder: str, threshold: int = 200, max_chars: int = 8) -> DataFrame:
    """Split every cell holding more than ``threshold`` posts into its occupied children, down to
    ``max_chars`` characters, and return the final cells.

    A cell is final when it is occupied, its parent (if any) was split, and it is small enough or at the
    depth limit. Since a parent's count bounds its children's, that is a single pass over the
    per-precision counts instead of a loop.
    """
    scratch_root(spark)
    # Read as children and as parents; one row per occupied cell and precision.
    levels = C.hierarchy_counts(geo_posts(spark, folder), max_chars).checkpoint()
    parents = levels.select(
        (F.col("precision") + F.lit(1)).alias("precision"),
        F.col("code").alias("parent_code"),
        F.col("posts").alias("parent_posts"),
    )
    child = levels.withColumn("parent_code", F.shiftright(F.col("code"), 5))
    joined = child.join(parents, ["precision", "parent_code"], "left")
    split_parent = (F.col("precision") == 1) | (F.col("parent_posts") > threshold)
    final = (F.col("posts") <= threshold) | (F.col("precision") == max_chars)
    return joined.where(split_parent & final).select(
        "cell", F.col("precision").cast("int").alias("depth"), F.col("posts").cast("long").alias("posts")
    )


def hotspot_clusters(spark: SparkSession, folder: str, chars: int = 6, min_posts: int = 3) -> DataFrame:
    """Connected groups of busy 6-character cells under neighbour adjacency.

    Two hot cells are linked when one is among the other's eight neighbours (no wrap at the poles or
    the 180 meridian). Each hot cell is labelled with the smallest cell string of its group, with the
    group's size and posts. Groups are found block by block on the grid first, then merged across
    block borders.
    """
    bits = 5 * chars
    lon_bits, lat_bits = G.axis_bits(bits)
    counted = C.cell_counts(geo_posts(spark, folder), chars)
    # The hot cells feed the grouping and the final join: compute them once. They are one row per busy
    # cell, so the checkpoint is small.
    scratch_root(spark)
    hot = counted.where(F.col("posts") >= min_posts).select("code", "cell", "posts").checkpoint()
    labels = grid_components(C.axis_indexes(hot, bits), lon_bits, lat_bits)
    grouped = hot.join(labels.withColumnRenamed("label", "cluster"), "cell")
    sizes = grouped.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("posts").cast("long").alias("cluster_posts")
    )
    return grouped.join(sizes, "cluster").select("cell", "posts", "cluster", "cluster_cells", "cluster_posts")


def watched_cell_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, authors and latest post of every watched cell, for geohash keys (``text``) and integer keys (``int``) of any size."""
    rows = tables.tracked_cells(spark, folder).select("tracked_id", F.lower("geohash").alias("key"), "cell_int", "bits")
    text = rows.where(F.col("key").rlike(G.VALID_KEY)).select(
        "tracked_id", F.lit("text").alias("kind"), (F.length("key") * 5).alias("bits"), G.geohash_to_int("key").alias("cell")
    )
    fits = F.col("bits").between(1, 52) & (F.col("cell_int") >= 0) & F.expr("cell_int < shiftleft(1L, bits)")
    integer = rows.where(fits).select("tracked_id", F.lit("int").alias("kind"), "bits", F.col("cell_int").alias("cell"))
    watched = text.unionByName(integer)
    activity = C.activity_in_cells(geo_posts(spark, folder, "user_id", "created_at"), watched)
    return watched.join(activity, ["bits", "cell"]).select("tracked_id", "kind", "posts", "users", "last_at")
