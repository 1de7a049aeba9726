"""Geotagged posts, their time windows, reproducible samples and the map's location feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import geohash as G
from postlens.functions.sampling import DEFAULT_SEED
from postlens.functions.time import window_end, window_start
from postlens.operators.sampling import draws_per_group
from postlens.sources import tables

AS_OF = dt.datetime(2025, 3, 14, 18, 0, tzinfo=dt.timezone.utc)


def geotagged_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that carry a geotag, whatever its values (no range check)."""
    unique = tables.unique_statuses(tables.statuses(spark, folder), "created_at", "geo")
    geo = unique.where(F.col("geo").isNotNull())
    return geo.select("status_id", "created_at", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"))


def window_buckets(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Each geotagged post with the start and end of its 60-second event-time window."""
    geo = geotagged_statuses(spark, folder)
    start = window_start("created_at", seconds)
    return geo.select("status_id", start.alias("window_start")).withColumn(
        "window_end", window_end("window_start", seconds)
    )


def window_sample(spark: SparkSession, folder: str, seconds: int = 60, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten independent draws with replacement from the geotagged posts of each 60-second window."""
    buckets = window_buckets(spark, folder, seconds)
    return draws_per_group(buckets, ["window_start"], "status_id", [], k, seed)


def _located(deliveries: DataFrame) -> DataFrame:
    """Each status once whose geotag has both coordinates."""
    unique = tables.unique_statuses(deliveries, "created_at", "geo")
    located = unique.where(F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull())
    picked = located.select("status_id", "created_at", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"))
    return tables.declare_located(picked)


def featured_post(spark: SparkSession, folder: str, seconds: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """One geotagged post chosen uniformly per 10-second window, for the globe to show."""
    located = _located(tables.statuses(spark, folder)).withColumn("window_start", window_start("created_at", seconds))
    picked = draws_per_group(located, ["window_start"], "status_id", ["lat", "lon"], 1, seed)
    return picked.select("window_start", "status_id", "lat", "lon")


def featured_cell_polygon(spark: SparkSession, folder: str, chars: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per 10-second window, the featured post's 3-character cell as a polygon feature."""
    featured = featured_post(spark, folder, 10, seed)
    keyed = G.with_cell_int(featured, "lat", "lon", 5 * chars, "code")
    bounded = G.with_cell_bounds(keyed, "code", 5 * chars).withColumn("cell", G.int_to_geohash("code", chars))
    props = F.struct(F.col("status_id").cast("string").alias("id"))
    feature = G.polygon_feature("min_lat", "min_lon", "max_lat", "max_lon", props)
    return bounded.select("window_start", "status_id", "cell", feature.alias("feature"))


def latest_sample(
    spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, seconds: int = 10, k: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The draws of the latest 10-second window closed by ``as_of``; nothing if it had no geotagged post.

    A pushed-down time filter finds the statuses with a delivery in that window, and only their deliveries are
    compared. An earlier window is never shown in its place.
    """
    end_micros = int(as_of.timestamp() * 1_000_000) // (seconds * 1_000_000) * (seconds * 1_000_000)
    start = F.timestamp_micros(F.lit(end_micros - seconds * 1_000_000))
    end = F.timestamp_micros(F.lit(end_micros))
    inside = (F.col("created_at") >= start) & (F.col("created_at") < end)
    feed = tables.statuses(spark, folder)
    # Copies may disagree on the time, so the first delivery is chosen before the filter decides.
    located = _located(feed.join(feed.where(inside).select("status_id"), "status_id", "left_semi")).where(inside)
    draws = draws_per_group(located.withColumn("window_start", start), ["window_start"], "status_id", ["lat", "lon"], k, seed)
    return draws.select("window_start", "draw", F.col("status_id").cast("string").alias("id"), "lat", "lon")


def location_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each located post as the JSON record the map feed serves: id as text, location as numbers."""
    located = _located(tables.statuses(spark, folder))
    record = F.struct(
        F.col("status_id").cast("string").alias("id"), F.struct("lat", "lon").alias("location")
    )
    return located.select("status_id", F.to_json(record).alias("json"))
