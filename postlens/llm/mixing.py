"""Mix sources to target weights with pivotal dependent rounding.

A source's target divided by its size says how often each of its documents should be taken, a whole number
of times plus a fraction. The fraction is rounded pair by pair: two documents pass the probability of one
more copy between them, at random but fairly, until one of the two is decided; the other goes on to meet
the next. What a pair passes on is measured in words, so the words taken stay at their target all along,
and only the last undecided document of a source can move it. Pairs are formed inside small
buckets, and what each bucket leaves undecided meets in the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import scratch_root

WORD = r"[^\x20\x09-\x0D]+"
#: Undecided documents that meet in one task, and buckets that meet in the next level.
BUCKET_DOCS, FAN_IN = 20_000, 256
#: Roundings of a source's last documents, of which the one nearest to its target counts.
TRIES = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows: all words are dealt out by weight.

    Sources take the weights in turn, in code point order, null last. No target exceeds ``most_repeats``
    times its source's size; what that cuts off is dealt out again among the rest. Written as a level
    ``r`` of words per weight at which the dealt words add up, so no repeated dealing is needed.
    """
    # One row per source from here on, so windows over all of them stay small.
    everything = Window.orderBy(F.asc_nulls_last("source"))
    which = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), which + 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("weight", weight).withColumn("full_at", most_repeats * F.col("source_size") / F.col("weight"))
    filled = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    # Were the sources before this one full and the others level, this is how high the level would be.
    level = (F.sum("source_size").over(whole) - F.coalesce(most_repeats * F.sum("source_size").over(filled), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    )
    levels = ranked.withColumn("level", level)
    # The right one is that of the first source that it does not fill.
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(whole)["level"]
    target = F.least(most_repeats * F.col("source_size"), F.coalesce(final * F.col("weight"), most_repeats * F.col("source_size")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def round_pairs(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move mass between pairs until all but at most one chance is 0 or 1; chance x size keeps its sum."""
    chance, draws = chance.copy(), rng.random(len(chance))
    open_one = -1
    for k in range(len(chance)):
        if not 0 < chance[k] < 1:
            continue
        if open_one < 0:
            open_one = k
            continue
        i, j, ratio = open_one, k, size[open_one] / size[k]
        up = min(1 - chance[i], chance[j] / ratio)
        down = min(chance[i], (1 - chance[j]) / ratio)
        step = up if draws[k] * (up + down) < down else -down
        chance[i] += step
        chance[j] -= step * ratio
        for x in (i, j):
            if abs(chance[x] - round(chance[x])) < 1e-9:
                chance[x] = round(chance[x])
        open_one = next((x for x in (i, j) if 0 < chance[x] < 1), -1)
    return chance


def _round_level(rows: DataFrame, seed: int, level: int, last: bool) -> DataFrame:
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: the one that stays open is then short.
        group = group.sort_values(["size", "draw", "row_id"], ascending=[False, True, True], kind="stable")
        wanted, size = group["chance"].to_numpy(), group["size"].to_numpy(float)
        rounded = []
        for k in range(TRIES if last else 1):
            rng = np.random.default_rng([seed, level, int(group["bucket"].iloc[0]), int(group["draw"].iloc[0]) & 0xFFFFFFFF, k])
            chance = round_pairs(wanted, size, rng)
            if last:
                # One document may be left between 0 and 1. In a small source it can weigh much.
                chance = np.where((chance > 0) & (chance < 1), rng.random(len(chance)) < chance, chance)
            rounded.append(chance)
        return group.assign(chance=min(rounded, key=lambda chance: abs(((chance - wanted) * size).sum())))

    return rows.groupBy("source", "bucket").applyInPandas(settle, rows.schema)


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3, seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: ``<id_col>, size, source_size, target, copies, taken``.

    ``size`` is the number of words between ASCII white space; null and empty texts have none, and are
    taken as often as their source's whole number of times, which adds no words. Null is a source of its own.
    Equal input gives an equal mix, however it is partitioned. Rows that repeat an identifier are drawn one
    by one. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))
    sizes = docs.select(F.col(id_col).alias("row_id"), F.col(source_col).cast("string").alias("source"), size.alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", F.round(rate, 12))
    buckets = max(1, -(-sizes.count() // BUCKET_DOCS))
    rows = rated.select(
        "*", F.floor("rate").alias("whole"), F.xxhash64("row_id", F.lit(seed)).alias("draw"),
    ).select("*", F.when(F.col("size") > 0, F.col("rate") - F.col("whole")).otherwise(0.0).alias("chance"), F.pmod("draw", F.lit(buckets)).alias("bucket"))
    settled, level = None, 0
    while True:
        rows = _round_level(rows, seed, level, buckets == 1).checkpoint()
        if buckets == 1:
            settled = rows if settled is None else settled.unionByName(rows)
            break
        done = rows.where("chance IN (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.where("chance NOT IN (0, 1)").withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
        buckets, level = -(-buckets // FAN_IN), level + 1
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return settled.select(
        F.col("row_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as the mix takes it, all columns as they were.

    Rows that repeat an identifier are taken equally often, as often as the one taken most.
    """
    copies = mix_sources(docs, id_col, **options).groupBy(F.col(id_col).alias("mixed_id")).agg(F.max("copies").alias("n")).where("n > 0")
    row = F.struct(*[docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)])
    rows = docs.select(docs[id_col].alias("own_id"), row.alias("row"))
    taken = rows.join(copies, F.col("own_id").eqNullSafe(F.col("mixed_id"))).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    return taken.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)])
