"""Token, emoji and word-emoji pair tables, and the counts built on them.

Per-post work (splitting, regex matching, pairing) is a narrow projection with ``explode``; counting is a
``groupBy`` whose partial aggregation runs map-side, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import EMOJI_PATTERN, distinct_emoji, emoji_occurrences, paired_emoji, tokens
from postlens.functions.time import window_start


def status_tokens(posts: DataFrame, text: str = "text", key: str = "status_id") -> DataFrame:
    """One row per token occurrence: ``key, pos`` (1-based among kept tokens), ``word``."""
    exploded = posts.select(key, F.posexplode(tokens(text)).alias("p", "word"))
    return exploded.select(key, (F.col("p") + F.lit(1)).cast("int").alias("pos"), "word")


def status_emoji(posts: DataFrame, text: str = "text", pattern: str = EMOJI_PATTERN) -> DataFrame:
    """One row per post and distinct emoji: first_pos (rank of first appearance) and occurrences."""
    found = posts.select("status_id", text, distinct_emoji(text, pattern).alias("em")).where(F.size("em") > 0)
    exploded = found.select("status_id", text, F.posexplode("em").alias("p", "emoji"))
    # An emoji is a single code point, so the number of its occurrences is the drop in length when removed.
    occurrences = F.char_length(text) - F.char_length(F.replace(F.col(text), F.col("emoji"), F.lit("")))
    return exploded.select(
        "status_id",
        "emoji",
        (F.col("p") + F.lit(1)).cast("int").alias("first_pos"),
        occurrences.cast("int").alias("occurrences"),
    )


def word_emoji_pairs(posts: DataFrame, text: str = "text", pairing: str = "last", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each distinct word of an emoji-bearing post with an emoji.

    ``pairing="last"`` keeps one emoji per word: the one whose first appearance is latest.
    ``pairing="all"`` pairs every distinct word with every distinct emoji of the post.
    ``keep`` names extra input columns carried to the output (such as a window or an area).
    """
    if pairing not in ("last", "all"):
        raise ValueError("pairing must be 'last' or 'all'")
    carried = ["status_id", *keep]
    found = posts.select(*carried, text, distinct_emoji(text).alias("em")).where(F.size("em") > 0)
    words = F.explode(F.array_distinct(tokens(text))).alias("word")
    if pairing == "last":
        return found.select(*carried, words, paired_emoji("em").alias("emoji"))
    return found.select(*carried, words, "em").select(*carried, "word", F.explode("em").alias("emoji"))


def word_counts(tokens_df: DataFrame) -> DataFrame:
    """Occurrences per word over a token table."""
    return tokens_df.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_word_counts(posts: DataFrame, seconds: int = 60, ts: str = "created_at") -> DataFrame:
    """Token occurrences per word per tumbling event-time window (batch form)."""
    stamped = posts.select(window_start(ts, seconds).alias("window_start"), "status_id", "text")
    toks = stamped.select("window_start", F.explode(tokens("text")).alias("word"))
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count")).select(
        "window_start", F.lit(seconds * 1000).cast("long").alias("window_ms"), "word", "count"
    )


def windowed_pair_counts(posts: DataFrame, seconds: int = 60, ts: str = "created_at", pairing: str = "last") -> DataFrame:
    """Posts per word-emoji pair per tumbling event-time window (batch form)."""
    stamped = posts.select("status_id", window_start(ts, seconds).alias("window_start"), "text")
    pairs = word_emoji_pairs(stamped, pairing=pairing, keep=("window_start",))
    return pairs.groupBy("window_start", "word", "emoji").agg(F.count(F.lit(1)).alias("count")).select(
        "window_start", F.lit(seconds * 1000).cast("long").alias("window_ms"), "word", "emoji", "count"
    )


def emoji_counts_by_window(posts: DataFrame, seconds: int = 60) -> DataFrame:
    """Per window and emoji: posts containing it and its total occurrences."""
    stamped = posts.select(window_start("created_at", seconds).alias("window_start"), "text")
    found = stamped.select("window_start", "text", distinct_emoji("text").alias("em")).where(F.size("em") > 0)
    exploded = found.select("window_start", "text", F.explode("em").alias("emoji"))
    occurrences = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.col("emoji"), F.lit("")))
    per_post = exploded.select("window_start", "emoji", occurrences.alias("occurrences"))
    return per_post.groupBy("window_start", "emoji").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("occurrences").cast("long").alias("occurrences")
    )


def top_emoji_by_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` emoji with most posts per window, ties by code point; a per-window top-k report.

    Each window holds at most one row per distinct emoji, so the ranking window stays small.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("posts"), F.asc("emoji"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("window_start", "rank", "emoji", "posts")


def word_trends(counts: DataFrame, seconds: int = 60, before: int = 3600) -> DataFrame:
    """Each word's share of a window's tokens beside its share in the ``before`` seconds that precede the window.

    ``counts`` has ``window_start, word, count``. A word's earlier counts are summed over the windows in which it
    occurs, so no rows are made up for the others. ``lift`` is null for words that are new.
    """
    start = F.unix_seconds("window_start")
    totals = counts.groupBy(start.alias("at")).agg(F.sum("count").alias("tokens"))
    # A window's tokens belong to the hour before each of the windows that follow it.
    later = totals.select(F.explode(F.sequence(F.col("at") + seconds, F.col("at") + before, F.lit(seconds))).alias("at"), "tokens")
    totals = totals.join(later.groupBy("at").agg(F.sum("tokens").alias("hour_tokens")), "at", "left")
    earlier = Window.partitionBy("word").orderBy("at").rangeBetween(-before, -1)
    rows = counts.select("window_start", start.alias("at"), "word", "count").withColumn("hour_count", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    shares = rows.join(totals, "at").select(
        "window_start", "word", "count", (F.col("count") / F.col("tokens")).alias("share"), "hour_count",
        (F.col("hour_count") / F.col("hour_tokens")).alias("hour_share"),
    )
    return shares.withColumn("lift", F.try_divide("share", "hour_share"))
