"""Word-to-emoji affinity: which words best predict an emoji.

``emoji_count`` is a pair's total; ``overall_count`` is the word's total over all its pairs (the number of
emoji-bearing pair observations of the word, not its corpus frequency), taken before any support filter.
``ratio`` is the emoji's share of the word's total. The word total is a window sum partitioned by word:
a word has at most one row per distinct emoji, so no partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import EMOJI_PATTERN

MIN_SUPPORT = 10


def pair_totals(pairs: DataFrame, count: str | None = "count") -> DataFrame:
    """Sum pair counts per (word, emoji); rows with a null word or emoji are ignored.

    With ``count=None`` every row counts once (a table of pair observations rather than stored counts).
    """
    valid = pairs.where(F.col("word").isNotNull() & F.col("emoji").isNotNull())
    total = F.count(F.lit(1)) if count is None else F.sum(count)
    return valid.groupBy("word", "emoji").agg(total.cast("long").alias("emoji_count"))


def word_pair_totals(totals: DataFrame) -> DataFrame:
    """Per word, the sum of its pair totals over all emoji."""
    return totals.groupBy("word").agg(F.sum("emoji_count").cast("long").alias("overall_count"))


def pairs_in_context(totals: DataFrame, partition: tuple[str, ...] = ()) -> DataFrame:
    """Attach each word's overall total to every one of its pair totals."""
    w = Window.partitionBy(*partition, "word")
    return totals.withColumn("overall_count", F.sum("emoji_count").over(w).cast("long"))


def affinity_scores(in_context: DataFrame) -> DataFrame:
    """Add ``ratio = emoji_count / overall_count`` as a double."""
    return in_context.withColumn("ratio", F.try_divide(F.col("emoji_count").cast("double"), F.col("overall_count")))


def supported(scores: DataFrame, min_pair: int = MIN_SUPPORT, min_word: int = MIN_SUPPORT) -> DataFrame:
    """Rows whose pair total and word total are both strictly above the thresholds."""
    return scores.where((F.col("emoji_count") > min_pair) & (F.col("overall_count") > min_word))


def plain_words(scores: DataFrame, pattern: str = EMOJI_PATTERN) -> DataFrame:
    """Rows whose word contains no emoji code point anywhere."""
    return scores.where(~F.col("word").rlike(pattern))


def affinity(totals: DataFrame) -> DataFrame:
    """Pair totals -> scored rows: word, emoji, emoji_count, overall_count, ratio."""
    return affinity_scores(pairs_in_context(totals)).select("word", "emoji", "emoji_count", "overall_count", "ratio")


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows under a total order, with their 1-based ``rank``.

    Plans as a per-partition top-k merged on one node (``TakeOrderedAndProject``), never a global sort;
    only the ``k`` survivors are ranked.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def affinity_order() -> list[Column]:
    """Highest share first, ties by word then emoji (both by code point)."""
    return [F.desc("ratio"), F.asc("word"), F.asc("emoji")]


def top_pairs(totals: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(totals, [F.desc("emoji_count"), F.asc("word"), F.asc("emoji")], k)
    return ranked.select("rank", "word", "emoji", "emoji_count")


def top_words(word_totals: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(word_totals, [F.desc("overall_count"), F.asc("word")], k)
    return ranked.select("rank", "word", "overall_count")


def top_affinity(scores: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(scores, affinity_order(), k)
    return ranked.select("rank", "word", "emoji", "emoji_count", "overall_count", "ratio")
