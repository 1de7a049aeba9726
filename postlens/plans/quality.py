"""Reports on the feed itself: repeated deliveries and rows the windowed jobs drop as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import quality
from postlens.session import scratch_dir
from postlens.sources import tables


def duplicate_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every post delivered more than once, with its delivery times and whether the copies disagree."""
    return quality.duplicate_deliveries(tables.statuses(spark, folder))


def late_status_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Posts whose first arrival the 60-second windowed stream jobs drop as late, written to a table."""
    late = quality.late_first_arrivals(tables.statuses(spark, folder), 60, 60)
    path = output or scratch_dir(spark, "late_statuses")
    late.write.mode("errorifexists").parquet(path)
    return late.sparkSession.read.parquet(path)
