"""Queries on the words and emoji of the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import has_emoji, tokens
from postlens.functions.time import window_end, window_start
from postlens.operators import quality, reposts, text
from postlens.plans.common import posts
from postlens.sources import tables


def status_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence of each post: status_id, pos, word."""
    return text.status_tokens(posts(spark, folder, "text"))


def status_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post and distinct emoji, with its first position and occurrences."""
    return text.status_emoji(posts(spark, folder, "text"))


def word_emoji_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct word of an emoji-bearing post with the post's latest-first-seen emoji."""
    return text.word_emoji_pairs(posts(spark, folder, "text"), pairing="last")


def word_emoji_pairs_all(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct word of an emoji-bearing post with every distinct emoji of the post."""
    return text.word_emoji_pairs(posts(spark, folder, "text"), pairing="all")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all posts."""
    return text.word_counts(text.status_tokens(posts(spark, folder, "text")))


def windowed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per 60-second event-time window, every post counted (batch backfill form)."""
    return text.windowed_word_counts(posts(spark, folder, "created_at", "text"), 60)


def windowed_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per word-emoji pair per 60-second event-time window (batch backfill form)."""
    return text.windowed_pair_counts(posts(spark, folder, "created_at", "text"), 60)


def emoji_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Posts using each emoji, and its occurrences, per 60-second window."""
    return text.emoji_counts_by_window(posts(spark, folder, "created_at", "text"), 60)


def top_emoji_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three emoji used by most posts in each 60-second window."""
    return text.top_emoji_by_window(emoji_counts_by_window(spark, folder), 3)


def _flagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each status once, with ``is_geo`` and ``is_emoji`` in place of its geotag and text, which need no shuffle then."""
    flags = F.col("geo").isNotNull().alias("is_geo"), has_emoji("text").alias("is_emoji")
    narrow = tables.statuses(spark, folder).select("status_id", "received_at", "created_at", "user_id", *flags)
    return tables.unique_statuses(narrow, "created_at", "user_id", "is_geo", "is_emoji")


def user_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per author per 60-second window, to spot accounts that flood the feed."""
    return quality.user_window_activity(_flagged_posts(spark, folder), 60)


def window_geotag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per 60-second window: posts, geotagged and emoji-bearing posts, and the geotagged share."""
    return quality.window_geotag_share(_flagged_posts(spark, folder), 60)


def arrival_window_word_counts(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Word counts per window of *arrival* time over every delivery, as the original feed job counted.

    ``emitted_at`` is the window's close, standing in for the time the original job wrote it.
    """
    rows = tables.statuses(spark, folder).select(window_start("received_at", seconds).alias("window_start"), "text")
    toks = rows.select("window_start", F.explode(tokens("text")).alias("word"))
    counts = toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "window_start",
        F.lit(seconds * 1000).cast("long").alias("window_ms"),
        window_end("window_start", seconds).alias("emitted_at"),
        "word",
        "count",
    )


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's share of a minute's tokens beside its share in the hour before: what is on the rise."""
    return text.word_trends(text.windowed_word_counts(posts(spark, folder, "created_at", "text"), 60))


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """How far and how long every reposted post spread."""
    return reposts.cascades(reposts.repost_sources(posts(spark, folder, "created_at", "text")))
