"""Approximate feed statistics: distinct words and authors, quantiles, and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import geohash as G
from postlens.functions.text import tokens
from postlens.functions.time import window_start
from postlens.operators import approx
from postlens.plans.common import geo_posts, posts


def approx_distinct_words_by_window(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Estimated distinct words per 60-second window."""
    stamped = posts(spark, folder, "created_at", "text").select(
        window_start("created_at", seconds).alias("window_start"), F.explode(tokens("text")).alias("word")
    )
    return approx.approx_distinct(stamped, ["window_start"], "word", "distinct_words")


def approx_distinct_users_by_cell(spark: SparkSession, folder: str, chars: int = 3) -> DataFrame:
    """Estimated distinct authors per occupied 3-character cell."""
    placed = G.with_geohash(geo_posts(spark, folder, "user_id"), "lat", "lon", chars, "cell")
    return approx.approx_distinct(placed, ["cell"], "user_id", "users")


def approx_window_word_quantiles(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Approximate median and 95th percentile of tokens per post in each 60-second window."""
    sized = posts(spark, folder, "created_at", "text").select(
        window_start("created_at", seconds).alias("window_start"),
        F.coalesce(F.size(tokens("text")), F.lit(0)).cast("int").alias("size"),
    )
    q = approx.approx_quantiles(sized, ["window_start"], "size", [0.5, 0.95])
    return q.select(
        "window_start",
        F.col("posts").cast("long").alias("posts"),
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
    )


def approx_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words over the whole feed, from bounded-memory summaries."""
    words = posts(spark, folder, "text").select(F.explode(tokens("text")).alias("word"))
    top = approx.heavy_hitters(words, k)
    return top.select("rank", "word", F.col("est_count").cast("double").alias("est_count"))
