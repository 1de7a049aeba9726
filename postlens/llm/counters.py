"""Corpus-wide counts in a fixed number of hashed counters.

Each task counts all its rows in one array and passes it on in chunks; chunks are added up in two steps, so no
task has to add what all tasks of a large corpus have counted. The result has one size, however large the
corpus is, and can be sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 14


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpacked(part: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(part, f"u{len(part) // CHUNK}").astype(np.int64)


def chunks(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """``chunk`` and ``counts`` columns of one task's counters; their number is a multiple of ``CHUNK``."""
    parts = counts.reshape(-1, CHUNK)
    return pa.array(range(len(parts)), pa.int32()), pa.array([_packed(p) for p in parts], pa.binary())


def total(parts: DataFrame, length: int) -> np.ndarray:
    """Sum of all tasks' ``chunk, counts`` rows."""

    def add(table: pa.Table) -> pa.Table:
        added = np.zeros(CHUNK, np.int64)
        for part in table.column("counts"):
            added += _unpacked(part.as_buffer())
        return pa.table({"chunk": table.column("chunk")[:1], "counts": pa.array([_packed(added)])})

    rows = parts.select("chunk", "counts", F.pmod(F.spark_partition_id(), F.lit(256)).alias("part"))
    schema, counts = "chunk int, counts binary", np.zeros(length, np.int64)
    for row in rows.groupBy("chunk", "part").applyInArrow(add, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        counts[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = _unpacked(row.counts)
    return counts
