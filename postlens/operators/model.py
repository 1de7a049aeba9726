"""Predict the emoji a post's words are paired with, from its words: a model form of the affinity reports.

Features are the post's tokens with every emoji code point removed (exact strings, empty leftovers dropped); the label
is the emoji the pairing rule gives the post. The model is a multinomial naive Bayes, which is the affinity table in
probabilistic form, and is kept as tables: how often each word occurs with each emoji, and one row per emoji. Posts are
scored in blocks, and each block fetches the emoji of a word from the first table once, however many of its posts have
the word. Only the second table reaches the driver; an emoji is one of 4,096 code points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import EMOJI_PATTERN, distinct_emoji, paired_emoji, tokens

#: What is added to every word count, so that no word rules an emoji out.
SMOOTHING = 1.0
#: Posts that are scored in one block, more or less, and sums (of a post and an emoji) held at a time.
BLOCK_POSTS, HELD_SUMS = 50_000, 1 << 19


def labelled_posts(posts: DataFrame) -> DataFrame:
    """``status_id, words, label`` for every post with at least one emoji."""
    found = posts.select("status_id", "text", distinct_emoji("text").alias("em")).where(F.size("em") > 0)
    stripped = F.transform(tokens("text"), lambda w: F.regexp_replace(w, EMOJI_PATTERN, ""))
    words = F.filter(stripped, lambda w: w != F.lit(""))
    return found.select("status_id", words.alias("words"), paired_emoji("em").alias("label"))


def split_holdout(rows: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, held out): ``status_id mod modulus = 0`` is held out."""
    held = F.pmod(F.col("status_id"), F.lit(modulus)) == 0
    return rows.where(~held), rows.where(held)


def fit(train: DataFrame, path: str, smoothing: float = SMOOTHING) -> None:
    """Count the words of ``train`` (``words, label``) per emoji, and save the model under ``path``."""
    words = train.select("label", F.explode("words").alias("word")).groupBy("word", "label").count()
    # A word seen n times with an emoji speaks for it by log((n + s) / s) more than a word never seen with it.
    weights = words.select("word", "label", F.log((F.col("count") + smoothing) / smoothing).alias("weight"), "count")
    weights.write.mode("overwrite").parquet(f"{path}/words")
    written = train.sparkSession.read.parquet(f"{path}/words")
    known = written.select("word").distinct().count()
    of_label = written.groupBy("label").agg(F.sum("count").alias("n"))
    labels = train.groupBy("label").agg(F.count("*").alias("posts")).join(of_label, "label", "left").select(
        "label", F.log("posts").alias("prior"), F.log(F.coalesce("n", F.lit(0)) + smoothing * (known + 1)).alias("per_word")
    )
    labels.coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")


def in_blocks(posts: DataFrame) -> DataFrame:
    """``posts`` with the ``block`` of each."""
    return posts.withColumn("block", F.pmod(F.xxhash64("status_id"), F.lit(posts.count() // BLOCK_POSTS + 1)))


def block_words(blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """``block, word, emoji, weight``: one row for every known word of a block, with a list of all its emoji.

    ``weights`` has ``word, emoji, weight``.
    """
    listed = weights.groupBy("word").agg(F.collect_list(F.struct("emoji", "weight")).alias("all"))
    asked = blocks.select("block", F.explode("words").alias("word")).distinct()
    return asked.join(listed, "word").select("block", "word", F.col("all.emoji").alias("emoji"), F.col("all.weight").alias("weight"))


def predict(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``status_id, label, predicted, score`` (the predicted emoji's posterior probability) for ``status_id, words, label``."""
    labels = spark.read.parquet(f"{path}/labels").orderBy("label").collect()
    if not labels:
        return rows.select("status_id", "label", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("score"))
    names, prior, per_word = [r.label for r in labels], np.array([r.prior for r in labels]), np.array([r.per_word for r in labels])

    def score(posts: pa.Table, known: pa.Table) -> pa.Table:
        words = posts["words"].combine_chunks()
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        place = pc.fill_null(pc.index_in(words.flatten(), value_set=known["word"].combine_chunks()), -1).to_numpy(zero_copy_only=False)
        owner, place = np.repeat(np.arange(len(sizes)), sizes)[place >= 0], place[place >= 0]
        emoji, weight = known["emoji"].combine_chunks(), known["weight"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        lengths, emoji = pc.list_value_length(emoji).to_numpy(zero_copy_only=False), emoji.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        best, chance = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        step = HELD_SUMS // len(names) + 1
        for first in range(0, len(sizes), step):
            own = sizes[first : first + step]
            low, high = np.searchsorted(owner, [first, first + len(own)])
            n = lengths[place[low:high]]
            at = np.arange(n.sum()) + np.repeat(starts[place[low:high]] - (np.cumsum(n) - n), n)
            cell = np.repeat(owner[low:high] - first, n) * len(names) + emoji[at]
            logs = prior - own[:, None] * per_word + np.bincount(cell, weight[at], len(own) * len(names)).reshape(len(own), -1)
            # Of equals the last by code point wins.
            best[first : first + step] = len(names) - 1 - logs[:, ::-1].argmax(axis=1)
            chance[first : first + step] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.table({"status_id": posts["status_id"], "label": posts["label"], "predicted": pa.array(names, pa.string()).take(pa.array(best)), "score": chance})

    blocks = in_blocks(rows.select("status_id", "words", "label"))
    numbers = spark.createDataFrame(list(enumerate(names)), "emoji int, label string")
    weights = spark.read.parquet(f"{path}/words").join(F.broadcast(numbers), "label").select("word", "emoji", "weight")
    known = block_words(blocks, weights).withColumnRenamed("block", "asked_by")
    return blocks.groupBy("block").cogroup(known.groupBy("asked_by")).applyInArrow(score, "status_id long, label string, predicted string, score double")


def accuracy(predictions: DataFrame, train: DataFrame) -> tuple[float, float]:
    """(held-out accuracy, accuracy of always predicting the most frequent training label)."""
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    stats = predictions.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc"),
        F.avg((F.col("label") == F.lit(top["label"] if top else None)).cast("double")).alias("base"),
    ).first()
    return float(stats["acc"] or 0.0), float(stats["base"] or 0.0)
