"""Stored per-window count datasets: scans, samples, migration to a named table, and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from postlens.functions.sampling import DEFAULT_SEED, draw_key
from postlens.functions.time import utc_date, window_start
from postlens.operators import text
from postlens.plans.common import posts
from postlens.session import scratch_dir
from postlens.sources import datasets, tables
from postlens.sources.files import path_exists

EARLY_AFTERNOON = r"start2025-03-13T1[45].*_window60000ms\.parquet"


def scan_stored_datasets(spark: SparkSession, folder: str, pattern: str = datasets.ANY_DATASET) -> DataFrame:
    """Every stored pair-count dataset whose whole name matches, as one flat table (copies kept)."""
    raw = datasets.stored_pair_counts(spark, folder, pattern)
    return datasets.pair_count_rows(raw)


def scan_datasets_by_pattern(spark: SparkSession, folder: str, pattern: str = EARLY_AFTERNOON) -> DataFrame:
    """Only the stored word-count datasets whose whole name matches ``pattern``; fails on no match."""
    raw = datasets.stored_word_counts(spark, folder, pattern)
    return datasets.word_count_rows(raw)


def flatten_stored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pair counts unpacked to word, emoji and count, both time columns dropped."""
    return scan_stored_datasets(spark, folder).select("word", "emoji", "count")


def sample_stored_word_counts(spark: SparkSession, folder: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten stored word-count rows drawn uniformly without replacement among row positions.

    A row's position (its file and row index) identifies it, so identical rows are separate
    candidates and the draw does not depend on how the scan is split.
    """
    if path_exists(spark, tables.table_path(folder, "stored_word_counts")):
        scanned = tables.read_table(spark, folder, "stored_word_counts").select("*", *datasets.place())
        chosen = datasets.select_datasets(scanned, datasets.ANY_DATASET)
    else:
        chosen = datasets.read_dataset_folder(spark, f"{folder}/stored_word_counts", places=True)
    keyed = chosen.withColumn("__key", draw_key(seed, "__file", "__row"))
    picked = keyed.orderBy("__key", "__file", "__row").limit(k)
    return datasets.word_count_rows(picked)


def _replace_dates(spark: SparkSession, rows: DataFrame, path: str, date: str) -> None:
    """Write ``rows`` over the dates they have. Large dates are spread over many tasks and files."""
    rows.hint("rebalance", date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)


def _write_datasets(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write datasets partitioned by the UTC date they were emitted; each replaces its earlier version only."""
    rows = df.withColumn("emitted_date", utc_date("emitted_at"))
    if path_exists(spark, path):
        old = spark.read.schema(rows.schema).parquet(path)
        replaced = rows.select("dataset").distinct()
        dates = rows.select("emitted_date").distinct()
        kept = old.join(dates, "emitted_date", "left_semi").join(replaced, "dataset", "left_anti")
        # Kept rows are read from partitions that are about to be replaced, so they are written down first.
        scratch_dir(spark, "merge")
        rows = rows.unionByName(kept).checkpoint()
    _replace_dates(spark, rows, path, "emitted_date")


def migrate_stored_word_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Convert the per-window word-count datasets into one named table partitioned by emitted date.

    Only finished window datasets are taken (copies and unfinished folders are left out by name); a
    re-run replaces the datasets it writes instead of adding the rows twice, and leaves others alone.
    """
    raw = datasets.stored_word_counts(spark, folder, datasets.WINDOW_DATASET)
    path = output or scratch_dir(spark, "word_counts_table")
    _write_datasets(spark, datasets.word_count_rows(raw), path)
    return spark.read.parquet(path).select("dataset", "emitted_at", "window_ms", "word", "count", "emitted_date")


def migrate_stored_pair_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Convert the per-window pair-count datasets into one flat named table partitioned by emitted date."""
    raw = datasets.stored_pair_counts(spark, folder, datasets.WINDOW_DATASET)
    path = output or scratch_dir(spark, "pair_counts_table")
    _write_datasets(spark, datasets.pair_count_rows(raw), path)
    return spark.read.parquet(path).select(
        "dataset", "emitted_at", "window_ms", "word", "emoji", "count", "emitted_date"
    )


WINDOW_PAIR_COUNTS = "window_start timestamp, window_ms long, word string, emoji string, count long, window_date date"


def merge_window_counts(spark: SparkSession, counts: DataFrame, target: str, low, high) -> None:
    """Merge recomputed window counts into a table partitioned by ``window_date``.

    Every window from ``low`` to ``high`` (window starts) is replaced: rows that were not recomputed go, the
    rest are inserted or updated; other windows are untouched. Only the dates of that range are rewritten,
    those that have no rows left included, so running it again leaves the same table.
    """
    rows = counts.withColumn("window_date", utc_date("window_start"))
    if path_exists(spark, target):
        old = spark.read.schema(rows.schema).parquet(target).where(F.col("window_date").between(utc_date(F.lit(low)), utc_date(F.lit(high))))
        kept = old.where(~F.col("window_start").between(F.lit(low), F.lit(high)))
        # Kept rows are read from partitions that are about to be replaced, so they are written down first.
        scratch_dir(spark, "merge")
        rows = rows.unionByName(kept).checkpoint()
        emptied = old.select("window_date").distinct().join(rows.select("window_date").distinct(), "window_date", "left_anti")
        for date in emptied.toLocalIterator():
            # Overwriting by partition leaves a date alone that gets no rows, so it is named here.
            rows.where("false").drop("window_date").write.mode("overwrite").parquet(f"{target}/window_date={date[0]}")
    _replace_dates(spark, rows, target, "window_date")


def backfill_pair_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Recompute windowed pair counts in batch from stored posts and merge them into the pair-count table.

    The range is the whole span of the posts, with or without emoji.
    """
    path = target or scratch_dir(spark, "pair_counts_backfill")
    stored = tables.statuses(spark, folder)
    span = stored.agg(F.min("created_at").alias("low"), F.max("created_at").alias("high")).select(
        window_start("low", 60).alias("low"), window_start("high", 60).alias("high")).first()
    if span.low is not None:
        counts = text.windowed_pair_counts(posts(spark, folder, "created_at", "text"), 60)
        merge_window_counts(spark, counts, path, span.low, span.high)
    if not path_exists(spark, path):
        return spark.createDataFrame([], WINDOW_PAIR_COUNTS).drop("window_date")
    return spark.read.schema(WINDOW_PAIR_COUNTS).parquet(path).select("window_start", "window_ms", "word", "emoji", "count")
