"""Word-to-emoji affinity reports over stored pair counts and straight from the post feed."""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.sampling import DEFAULT_SEED
from postlens.operators import affinity as A
from postlens.operators import similarity, text
from postlens.operators.cells import points_in_boxes
from postlens.operators.sampling import sample_without_replacement
from postlens.plans.common import geo_posts, posts
from postlens.session import scratch_dir, scratch_root
from postlens.sources import datasets, tables


def stored_pairs(spark: SparkSession, folder: str, pattern: str = datasets.ANY_DATASET) -> DataFrame:
    """Flat stored pair counts of the datasets whose whole name matches ``pattern``, copies included."""
    raw = datasets.stored_pair_counts(spark, folder, pattern)
    return datasets.pair_count_rows(raw)


def pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pair counts summed over all windows and datasets."""
    return A.pair_totals(stored_pairs(spark, folder))


def word_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the sum of its pair totals over all emoji."""
    return A.word_pair_totals(pair_totals(spark, folder))


def pairs_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair total with its word's overall total."""
    return A.pairs_in_context(pair_totals(spark, folder)).select("word", "emoji", "emoji_count", "overall_count")


def affinity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair total scored by its share of the word's total."""
    return A.affinity(pair_totals(spark, folder))


def affinity_supported(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pairs whose pair and word totals are both above ten."""
    return A.supported(affinity_scores(spark, folder))


def affinity_plain_words(spark: SparkSession, folder: str) -> DataFrame:
    """Supported scored pairs whose word holds no emoji."""
    return A.plain_words(affinity_supported(spark, folder))


def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent stored word-emoji pairs."""
    return A.top_pairs(pair_totals(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words with the largest stored pair totals."""
    return A.top_words(word_pair_totals(spark, folder))


def top_affinity_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest affinity scores, unfiltered."""
    return A.top_affinity(affinity_scores(spark, folder))


def top_affinity_supported(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest affinity scores among supported pairs."""
    return A.top_affinity(affinity_supported(spark, folder))


def top_affinity_plain(spark: SparkSession, folder: str) -> DataFrame:
    """The ten plain words that best predict an emoji: the flagship report."""
    return A.top_affinity(affinity_plain_words(spark, folder))


def sample_pairs_in_context(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten pairs-in-context rows drawn uniformly without replacement, reproducible for a seed."""
    return sample_without_replacement(pairs_in_context(spark, folder), ["word", "emoji"], 10, seed)


def emoji_affinity_reports(
    spark: SparkSession,
    folder: str,
    pattern: str = datasets.ANY_DATASET,
    seed: int = DEFAULT_SEED,
    show: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """The six stored-pair reports: top pairs, top words, a sample of pairs in context, and the top
    affinity rows raw, supported and for plain words. Prints the stored schema and each report through
    ``show`` (default: ``DataFrame.show``) and returns the flagship plain-word report.

    The pair totals feed every report, so they are computed once and checkpointed to the shared
    checkpoint folder (one row per distinct pair), which also cuts the lineage the reports share.
    """
    return print_reports(datasets.stored_pair_counts(spark, folder, pattern), seed, show)["top_affinity_plain"]


def print_reports(raw: DataFrame, seed: int = DEFAULT_SEED, show: Callable[[str, DataFrame], None] | None = None) -> dict[str, DataFrame]:
    """Print the schema of stored pair counts and the six reports on them; returns the reports by name."""
    raw.printSchema()
    scratch_root(raw.sparkSession)
    totals = A.pair_totals(datasets.pair_count_rows(raw)).checkpoint()
    scores = A.affinity(totals)
    reports = {
        "top_pairs": A.top_pairs(totals),
        "top_words": A.top_words(A.word_pair_totals(totals)),
        "sample_pairs_in_context": sample_without_replacement(
            scores.select("word", "emoji", "emoji_count", "overall_count"), ["word", "emoji"], 10, seed
        ),
        "top_affinity_raw": A.top_affinity(scores),
        "top_affinity_supported": A.top_affinity(A.supported(scores)),
        "top_affinity_plain": A.top_affinity(A.plain_words(A.supported(scores))),
    }
    printer = show or (lambda title, df: (print(title), df.show(truncate=False)))
    for title, report in reports.items():
        printer(title.replace("_", " "), report)
    return reports


def feed_folder_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The project end to end: store the feed's pair counts as one dataset per window, read the folder back, report on it.

    Returns all reports but the sample as rows of ``report, rank`` and the reports' own columns. ``output`` is replaced.
    """
    stored = output or scratch_dir(spark, "pair_count_datasets")
    counts = text.windowed_pair_counts(posts(spark, folder, "created_at", "text"), 60)
    datasets.write_dataset_folder(counts, stored)
    reports = print_reports(datasets.read_dataset_folder(spark, stored, pairs=True))
    rows = [report.withColumn("report", F.lit(name)) for name, report in reports.items() if name != "sample_pairs_in_context"]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return every.select("report", "rank", "word", "emoji", "emoji_count", "overall_count", "ratio")


def affinity_from_statuses(spark: SparkSession, folder: str, pairing: str = "last") -> DataFrame:
    """Supported plain-word affinity computed straight from the post feed (each status once)."""
    pairs = text.word_emoji_pairs(posts(spark, folder, "text"), pairing=pairing)
    totals = A.pair_totals(pairs, count=None)
    return A.plain_words(A.supported(A.affinity(totals)))


def area_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Word-to-emoji affinity within each map area, from the posts geotagged inside it (no threshold)."""
    inside = points_in_boxes(geo_posts(spark, folder, "text"), tables.areas(spark, folder))
    pairs = text.word_emoji_pairs(inside.select("status_id", "area_id", "text"), keep=("area_id",))
    totals = pairs.groupBy("area_id", "word", "emoji").agg(F.count(F.lit(1)).alias("emoji_count"))
    scored = A.affinity_scores(A.pairs_in_context(totals, partition=("area_id",)))
    return scored.select("area_id", "word", "emoji", "emoji_count", "overall_count", "ratio")


def emoji_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every two emoji that share a plain word in the stored pair counts, by the words they go with."""
    return similarity.emoji_similarity(A.plain_words(pair_totals(spark, folder)))
