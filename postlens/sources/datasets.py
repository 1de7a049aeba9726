"""Stored per-window count datasets.

The earlier per-window jobs wrote one Parquet dataset per window into a folder, named
``start<ISO time>_window<ms>ms.parquet``, with positional columns ``_1`` (write time in epoch ms),
``_2`` (window length in ms), ``_3`` (word, or a struct of word and emoji) and ``_4`` (count).
A dataset is selected when its *whole* name matches a pattern; unfinished folders (``.tmp``,
``_temporary_...``) and copies are told apart by name alone.

Two layouts are supported: a folder of such datasets (listed through the Hadoop file system, so it
works on any cluster store), and a single table that carries the dataset name in a ``dataset`` column.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.sources.files import child_names, path_exists
from postlens.sources.tables import read_table, table_path

ANY_DATASET = r".+\.parquet"
WINDOW_DATASET = r"start.+_window\d+ms\.parquet"


class NoDatasetsError(ValueError):
    """Raised when no stored dataset matches the requested name pattern."""


def place() -> list[Column]:
    """Where a row is stored: ``__file`` and ``__row``."""
    return [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]


def _full_match(pattern: str) -> str:
    return rf"^(?:{pattern})\z"


def select_datasets(df: DataFrame, pattern: str = ANY_DATASET, check: bool = True) -> DataFrame:
    """Rows of a ``dataset``-column table whose dataset name fully matches ``pattern``.

    With ``check`` the job fails clearly when no dataset matches, instead of returning nothing.
    """
    out = df.where(F.col("dataset").rlike(_full_match(pattern)))
    if check and not out.select("dataset").take(1):
        raise NoDatasetsError(f"no stored dataset matches the pattern {pattern!r}")
    return out


def list_datasets(spark: SparkSession, folder: str, pattern: str = ANY_DATASET) -> list[str]:
    """Paths of the immediate children of ``folder`` whose whole name matches ``pattern``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise NoDatasetsError(f"dataset folder {folder!r} does not exist")
    found = sorted(
        st.getPath().toString() for st in fs.listStatus(path) if re.fullmatch(pattern, st.getPath().getName())
    )
    if not found:
        raise NoDatasetsError(f"no dataset in {folder!r} matches the pattern {pattern!r}")
    return found


def write_dataset_folder(counts: DataFrame, folder: str) -> None:
    """Write window counts as one dataset per window, in the layout and under the names of the earlier jobs.

    ``counts`` has ``window_start, window_ms, word, count`` and perhaps ``emoji``. All windows are written by one job,
    and each folder then gets its name. ``folder`` belongs to these datasets: whatever it held before is replaced.
    """
    end = F.unix_millis("window_start") + F.col("window_ms")
    # A time without zone is written as it is, so names are in UTC whatever the session's time zone.
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=end / 1000)
    name = F.concat(F.lit("start"), F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z_window'"), F.col("window_ms"), F.lit("ms.parquet"))
    word = F.col("word")
    if "emoji" in counts.columns:
        word = F.struct(F.col("word").alias("_1"), F.struct(F.col("emoji").alias("chars")).alias("_2"))
    rows = counts.select(name.alias("dataset"), end.alias("_1"), F.col("window_ms").alias("_2"), word.alias("_3"), F.col("count").alias("_4"))
    rows.hint("rebalance", "dataset").write.mode("overwrite").partitionBy("dataset").parquet(folder)
    path = counts.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(counts.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for written in child_names(counts.sparkSession, folder):
        if written.startswith("dataset="):
            fs.rename(path(f"{folder}/{written}"), path(f"{folder}/{unquote(written[len('dataset='):])}"))


def read_dataset_folder(
    spark: SparkSession, folder: str, pattern: str = ANY_DATASET, pairs: bool = False, places: bool = False
) -> DataFrame:
    """Read the matching datasets of a folder as one table with a ``dataset`` column, keeping repeats.

    With ``places``, ``__file`` and ``__row`` tell where each row is stored.
    """
    paths = list_datasets(spark, folder, pattern)
    schema = schemas.STORED_PAIR_COUNTS if pairs else schemas.STORED_WORD_COUNTS
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+\.parquet[^/]*)/[^/]+$", 1)
    # File paths come encoded, so that a space is %20; a plus stands for itself.
    named = df.withColumn("dataset", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    return named.select("dataset", "_1", "_2", "_3", "_4", *(place() if places else []))


def _stored(spark: SparkSession, folder: str, name: str, pattern: str, pairs: bool) -> DataFrame:
    if path_exists(spark, table_path(folder, name)):
        return select_datasets(read_table(spark, folder, name), pattern)
    return read_dataset_folder(spark, f"{folder.rstrip('/')}/{name}", pattern, pairs)


def stored_word_counts(spark: SparkSession, folder: str, pattern: str = ANY_DATASET) -> DataFrame:
    """Matching word-count datasets: from the table ``stored_word_counts.parquet`` or, without one, the folder ``stored_word_counts``."""
    return _stored(spark, folder, "stored_word_counts", pattern, pairs=False)


def stored_pair_counts(spark: SparkSession, folder: str, pattern: str = ANY_DATASET) -> DataFrame:
    """Matching pair-count datasets: from the table ``stored_pair_counts.parquet`` or, without one, the folder ``stored_pair_counts``."""
    return _stored(spark, folder, "stored_pair_counts", pattern, pairs=True)


def word_count_rows(df: DataFrame) -> DataFrame:
    """Name the positional word-count columns: dataset, emitted_at, window_ms, word, count.

    ``_1`` is when the window was written, near its end; it is not a window start.
    """
    return df.select(
        "dataset",
        F.timestamp_millis("_1").alias("emitted_at"),
        F.col("_2").alias("window_ms"),
        F.col("_3").alias("word"),
        F.col("_4").alias("count"),
    )


def pair_count_rows(df: DataFrame) -> DataFrame:
    """Name and flatten the positional pair-count columns: word = _3._1, emoji = _3._2.chars."""
    return df.select(
        "dataset",
        F.timestamp_millis("_1").alias("emitted_at"),
        F.col("_2").alias("window_ms"),
        F.col("_3._1").alias("word"),
        F.col("_3._2.chars").alias("emoji"),
        F.col("_4").alias("count"),
    )
