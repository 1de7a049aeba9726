"""Approximate counts with bounded memory: sketch-based distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's Theta sketches: a sketch keeps every hashed value exactly until it holds
its nominal number of entries (16,384 here), so groups below that are counted exactly, and beyond it
the estimate's relative standard error is about 0.8%. Sketches are small, mergeable aggregation
buffers, so partial aggregation sends one sketch per group and task through the shuffle. Heavy hitters come
from a frequent-items sketch that merges the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.types import StringType
from pyspark.sql import functions as F

SKETCH_LG_ENTRIES = 14


def approx_distinct(df: DataFrame, group: list[str], value: str, out: str, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct ``value`` per group, as a double (exact below ``2 ** lg_entries``)."""
    item = F.col(value)
    if isinstance(df.schema[value].dataType, StringType):
        # Sketches skip empty strings; a fixed one-character prefix keeps values distinct and counts ''.
        item = F.concat(F.lit(":"), item)
    sketch = F.theta_sketch_agg(item, lg_entries)
    return df.groupBy(*group).agg(F.theta_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: list[str], value: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of ``value`` per group; rank error at most ``n / accuracy``."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx(value, probabilities, accuracy).alias("q"),
    )


def heavy_hitters(words: DataFrame, k: int, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent values of ``word`` with estimated counts, by Spark's frequent-items sketch.

    The sketch follows up to ``tracked`` words at a time; a count is exact until more distinct words have
    come than that, and then off by a small share of all words at most.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    # At most k rows from here on.
    ranked = top.select(F.col("t.item").alias("word"), F.col("t.count").alias("est_count"))
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("est_count"), "word")).alias("rank"), "word", "est_count")
