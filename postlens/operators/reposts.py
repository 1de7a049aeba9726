"""Reposts traced back, source by source, to the post they began with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import scratch_root

#: ``RT @handle: `` and the text that is passed on.
REPOST = r"(?s)^RT @[^ :]+: (.+)\z"
#: Pieces into which the range of ids is cut, so that one text that everybody posts is spread over many tasks.
PIECES = 4096


def repost_sources(posts: DataFrame) -> DataFrame:
    """``status_id, source, created_at`` of every repost whose source is among ``posts`` (``status_id, created_at, text``).

    The source is the latest post before it, by id, with exactly the text that is passed on. Texts meet by digest, so
    only fixed-width rows are shuffled. The latest earlier post is looked up within a piece of the range of ids, and
    where that has none, among the last posts of the pieces before it: at most ``PIECES`` for a text.
    """
    scratch_root(posts.sparkSession)
    span = posts.agg(F.min("status_id").alias("low"), F.max("status_id").alias("high")).first()
    width = ((span.high or 0) - (span.low or 0)) // PIECES + 1
    rest = F.regexp_extract("text", REPOST, 1)
    roles = F.array(
        F.struct(F.md5("text").alias("said"), F.lit(False).alias("asks")), F.struct(F.when(rest != "", F.md5(rest)).alias("said"), F.lit(True).alias("asks"))
    )
    piece = F.floor((F.col("status_id") - F.lit(span.low)) / F.lit(width))
    rows = posts.where("text IS NOT NULL").select("status_id", "created_at", piece.alias("piece"), F.inline(roles)).where("said IS NOT NULL")
    # Both look-ups read these narrow rows.
    rows = rows.checkpoint()
    said = F.when(~F.col("asks"), F.col("status_id"))
    earlier = Window.partitionBy("said", "piece").orderBy("status_id").rowsBetween(Window.unboundedPreceding, -1)
    asked = rows.withColumn("near", F.max(said).over(earlier)).where("asks")
    lasts = rows.groupBy("said", "piece").agg(F.max(said).alias("last"))
    before = Window.partitionBy("said").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    far = lasts.select("said", "piece", F.max("last").over(before).alias("far"))
    found = asked.join(far, ["said", "piece"]).select("status_id", F.coalesce("near", "far").alias("source"), "created_at")
    return found.where("source IS NOT NULL")


def cascades(sources: DataFrame) -> DataFrame:
    """One row per origin: ``status_id, reposts, direct, depth, last_at``.

    Every repost knows the post a number of steps up its chain. In each round it takes over what that post knows, which
    doubles the steps, so a chain of a thousand reposts is settled in ten rounds.
    """
    scratch_root(sources.sparkSession)
    known = sources.select("status_id", "created_at", F.col("source").alias("top"), F.lit(1).alias("steps")).checkpoint()
    while True:
        above = known.select(F.col("status_id").alias("top"), F.col("top").alias("higher"), F.col("steps").alias("more"))
        if known.join(above, "top", "left_semi").isEmpty():
            break
        known = known.join(above, "top", "left").select(
            "status_id", "created_at", F.coalesce("higher", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        ).checkpoint()
    return known.groupBy(F.col("top").alias("status_id")).agg(
        F.count("*").alias("reposts"), F.count_if(F.col("steps") == 1).alias("direct"), F.max("steps").alias("depth"), F.max("created_at").alias("last_at")
    )
