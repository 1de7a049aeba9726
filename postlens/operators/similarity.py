"""How alike the columns of a sparse count table are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of a row that meet the whole row in one task.
TOGETHER = 64


def emoji_similarity(totals: DataFrame) -> DataFrame:
    """Cosine of the word totals (``word, emoji, emoji_count``) of every two emoji that share a word.

    Returns ``emoji_a, emoji_b, shared_words, similarity``, the smaller emoji first. A word that goes with many emoji is
    cut into parts of some ``TOGETHER`` emoji; each part meets all emoji of the word in a task of its own, and products
    are summed per pair of emoji before they are shuffled.
    """
    entries = totals.where("emoji_count != 0").select("word", "emoji", F.col("emoji_count").cast("double").alias("n"))
    parts = entries.groupBy("word").agg(F.ceil(F.count("*") / F.lit(TOGETHER)).cast("int").alias("parts"))
    entries = entries.join(parts, "word")
    one = entries.select("word", F.col("emoji").alias("emoji_a"), F.col("n").alias("a"), F.pmod(F.hash("emoji"), "parts").alias("part"))
    other = entries.select("word", F.col("emoji").alias("emoji_b"), F.col("n").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    shared = one.join(other, ["word", "part"]).where("emoji_a < emoji_b").groupBy("emoji_a", "emoji_b").agg(
        F.count("*").alias("shared_words"), F.sum(F.col("a") * F.col("b")).alias("product")
    )
    sizes = entries.groupBy("emoji").agg(F.sum(F.col("n") * F.col("n")).alias("size"))
    size_of = lambda side: sizes.select(F.col("emoji").alias(f"emoji_{side}"), F.col("size").alias(f"size_{side}"))
    cosine = F.col("product") / F.sqrt(F.col("size_a") * F.col("size_b"))
    # Rounding may lift the cosine of proportional totals a little above one.
    return shared.join(size_of("a"), "emoji_a").join(size_of("b"), "emoji_b").select(
        "emoji_a", "emoji_b", "shared_words", F.least(cosine, F.lit(1.0)).alias("similarity")
    )
