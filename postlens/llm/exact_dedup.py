"""Exact duplicates by content sort.

Rows are ordered by their text: by its first characters, then by the digest of the whole text, so that
the sampled splitters of the range partitioning stay small however long texts are. Spark sorts each range
with its spilling sort, which places equal texts side by side, and one pass compares every text in full
with its neighbour. The row's identifier is the last part of the order, so even one text that fills a
third of the corpus is spread over many ranges; the pieces of such a run meet again in a count per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import scratch_root

HEAD_CHARS = 24


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each row's run of equal texts after the digest of the run's first row; drop the text."""
    text, run = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts, digests = batch.column("text"), batch.column("digest").to_pylist()
        same = [texts[0].as_py() == text, *pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_pylist()]
        for k, equal in enumerate(same):
            run = run if equal else digests[k]
            digests[k] = run
        text = texts[len(texts) - 1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(same), pa.array(digests, pa.string())], names=["row", "same", "run"]
        )


def _sorted_runs(docs: DataFrame, row: Column, id_col: str, text_col: str, largest: bool) -> DataFrame:
    scratch_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), text.alias("text")).select(
        "*", F.substring("text", 1, HEAD_CHARS).alias("head"), F.sha2("text", 256).alias("digest")
    )
    order = ["head", "digest", F.desc_nulls_last("id") if largest else F.asc_nulls_last("id")]
    schema = T.StructType(
        [T.StructField("row", rows.schema["row"].dataType), T.StructField("same", T.BooleanType()), T.StructField("run", T.StringType())]
    )
    # Splitters are sampled anew whenever a plan runs again, so what two later steps read is written once.
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "text", "digest").mapInArrow(_runs, schema).checkpoint()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """Every row's group of equal texts: ``<id_col>, keep_id, group_size, kept, text_sha256``.

    The smallest identifier of a group stays, or the largest with ``keep_largest``. A null text counts as
    empty, so null and empty texts form one group. Of rows that repeat both identifier and text, all carry
    the group's answer. A null identifier stays only where its group has no other. An empty table gives none.
    """
    rows = _sorted_runs(docs, F.col(id_col), id_col, text_col, keep_largest)
    best = F.max("row") if keep_largest else F.min("row")
    groups = rows.groupBy("run").agg(best.alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return rows.join(groups, "run", "left").select(
        F.col("row").alias(id_col),
        F.coalesce("keep_id", "row").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row").eqNullSafe(F.coalesce("keep_id", "row")), F.lit(False)).alias("kept"),
        F.col("run").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    Exactly one row of a group stays, also where rows repeat in every column.
    """
    rows = _sorted_runs(docs, F.struct(*[docs[c].alias(f"c{k}") for k, c in enumerate(docs.columns)]), id_col, text_col, keep_largest)
    # A run starts once in every range it reaches; only the start that comes first in the whole order stays.
    starts = rows.where(~F.col("same")).select("row", "run", F.spark_partition_id().alias("part"))
    split = starts.groupBy("run").agg(F.min("part").alias("first_part"), F.count("*").alias("n")).where("n > 1").drop("n")
    kept = starts.join(split, "run", "left").where("first_part IS NULL OR part = first_part")
    return kept.select(*[F.col(f"row.c{k}").alias(c) for k, c in enumerate(docs.columns)])
