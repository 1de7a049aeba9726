"""The history of the running word-emoji totals: what every batch added, compacted to one version per hour.

``changes/<batch>`` holds what a batch added. Compaction sums the changes of finished batches into the hours they
belong to and writes these hours only, under ``hours/upto=<batch>``; a manifest then names the valid folder of every
hour. A reader takes the newest complete manifest and the changes after it, so it sees each change once whether or
not a compaction is under way, and a compaction that fails half-way leaves nothing behind that is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.time import window_start
from postlens.operators.text import word_emoji_pairs
from postlens.sources.files import child_names, delete_folder, path_exists
from postlens.streaming.arrivals import first_deliveries
from postlens.streaming.feed import run, wait

CHANGES = "hour_start timestamp, word string, emoji string, added long"
KEY = ["hour_start", "word", "emoji"]


def _valid_hours(spark: SparkSession, table: str) -> tuple[int, dict[int, int]]:
    """The last batch that is compacted (-1 if none), and the folder of every hour."""
    whole = [int(n) for n in child_names(spark, f"{table}/manifests") if path_exists(spark, f"{table}/manifests/{n}/_SUCCESS")]
    if not whole:
        return -1, {}
    rows = spark.read.schema("hour long, upto long").parquet(f"{table}/manifests/{max(whole)}").collect()
    return max(whole), {r.hour: r.upto for r in rows}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(*paths) if paths else spark.createDataFrame([], CHANGES)


def _changes_after(spark: SparkSession, table: str, batch_id: int) -> list[int]:
    """Batches after ``batch_id`` whose changes are complete."""
    later = (int(n) for n in child_names(spark, f"{table}/changes") if int(n) > batch_id)
    return sorted(n for n in later if path_exists(spark, f"{table}/changes/{n}/_SUCCESS"))


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """All that was ever added: ``hour_start, word, emoji, added``; recent hours may have several rows for a pair."""
    last, hours = _valid_hours(spark, table)
    compacted = [f"{table}/hours/upto={upto}/hour={hour}" for hour, upto in hours.items()]
    return _read(spark, compacted + [f"{table}/changes/{n}" for n in _changes_after(spark, table, last)])


def compact(spark: SparkSession, table: str, upto: int) -> None:
    """Sum the changes up to batch ``upto``, which must be finished, into their hours. Other hours are left alone."""
    last, hours = _valid_hours(spark, table)
    batches = [n for n in _changes_after(spark, table, last) if n <= upto]
    if not batches:
        return
    new = _read(spark, [f"{table}/changes/{n}" for n in batches])
    hour = F.unix_seconds("hour_start")
    touched = [row[0] for row in new.select(hour).distinct().toLocalIterator()]
    old = _read(spark, [f"{table}/hours/upto={hours[h]}/hour={h}" for h in touched if h in hours])
    rows = old.unionByName(new).groupBy(KEY).agg(F.sum("added").alias("added")).withColumn("hour", hour)
    rows.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{table}/hours/upto={batches[-1]}")
    manifest = list((hours | dict.fromkeys(touched, batches[-1])).items())
    spark.createDataFrame(manifest, "hour long, upto long").coalesce(1).write.mode("overwrite").parquet(f"{table}/manifests/{batches[-1]}")


def add_affinity_changes(
    spark: SparkSession, feed: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 60
) -> DataFrame:
    """Add the word-emoji pairs of new posts to the history after each batch, and compact it after every ``compact_every``
    batches and at the end of the run. Nothing is late, and each post counts once. Returns ``read_changes``."""
    made: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch starts when the one before it is committed, so that one never runs again.
        if batch_id and batch_id % compact_every == 0:
            settled, _ = _valid_hours(spark, table)
            compact(spark, table, batch_id - 1)
            # Readers may still hold the latest changes; those of the compaction before, if made in this run, can go.
            while made and made[0] <= settled:
                delete_folder(spark, f"{table}/changes/{made.pop(0)}")
        with first_deliveries(spark, batch, batch_id, f"{table}/statuses") as new:
            pairs = word_emoji_pairs(new.withColumn("hour_start", window_start("received_at", 3600)), keep=("hour_start",))
            pairs.groupBy(KEY).agg(F.count("*").alias("added")).write.mode("overwrite").parquet(f"{table}/changes/{batch_id}")
        made.append(batch_id)

    posts = feed.select("status_id", "created_at", "received_at", "text")
    wait(run(posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger))
    compact(spark, table, max(_changes_after(spark, table, -1), default=-1))
    return read_changes(spark, table)


def affinity_history(changes: DataFrame) -> DataFrame:
    """One version per pair and hour that adds to it: ``hour_start, word, emoji, added, emoji_count``, the total so far."""
    hourly = changes.groupBy(KEY).agg(F.sum("added").alias("added"))
    so_far = Window.partitionBy("word", "emoji").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("emoji_count", F.sum("added").over(so_far))
