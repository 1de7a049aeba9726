"""Batch readers for the tables of one data folder, and the first-arrival rule for the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` (one Parquet dataset per table)."""
    return spark.read.parquet(table_path(folder, name))


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """The post feed as delivered: one row per delivery, repeated deliveries included."""
    return read_table(spark, folder, "statuses")


def unique_statuses(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``status_id``, taken from its first delivery (earliest ``received_at``).

    Copies of a post agree in every column but ``received_at``; ties and any disagreeing copies are
    resolved deterministically by the remaining columns. Only ``columns`` (plus ``status_id``) are
    carried through the shuffle, so callers keep the exchanged bytes small.
    """
    cols = [c for c in columns if c not in ("status_id", "received_at")]
    keep_received = "received_at" in columns
    first = F.min(F.struct("received_at", *cols)).alias("first")
    # Shuffle on the key first: the aggregate then needs no further exchange, and its sort-based work
    # runs in every shuffle partition instead of in the scan tasks (repeats are ~1% of rows, so a
    # map-side partial aggregate would save almost nothing).
    out = df.repartition("status_id").groupBy("status_id").agg(first)
    picked = [F.col("first.received_at").alias("received_at")] if keep_received else []
    picked += [F.col(f"first.{c}").alias(c) for c in cols]
    return out.select("status_id", *picked)


def socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "socket_lines")


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "areas")


def tracked_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracked_cells")


def declare_located(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Mark already-filtered coordinates as non-null (the values are unchanged).

    Cell keys are built by a chain of projections; if the coordinates may be null, every join on a key
    makes Catalyst infer a null filter and push it down through the chain, inlining it many times over.
    """
    return df.withColumns({lat: F.coalesce(F.col(lat), F.lit(0.0)), lon: F.coalesce(F.col(lon), F.lit(0.0))})
