"""Samples: without replacement over a table, and with replacement per time window.

Without replacement: order by the draw key and keep ``k`` rows (a per-partition top-k, merged once).
With replacement: for each window, draw ``d`` keeps the row with the smallest key for ``d``; all ``k``
draws are ``min_by`` aggregates of one ``groupBy``, so rows are never multiplied and partial aggregation
collapses every partition to one row per window before the shuffle, however hot a window is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.sampling import DEFAULT_SEED, draw_key


def sample_without_replacement(df: DataFrame, identity: list[str], k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(k, n)`` distinct rows chosen uniformly; ``identity`` must tell rows apart."""
    key = draw_key(seed, *identity)
    return df.withColumn("__key", key).orderBy("__key", *identity).limit(k).drop("__key")


def draws_per_group(
    df: DataFrame,
    group: list[str],
    identity: str,
    values: list[str],
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``k`` independent uniform draws with replacement per group: ``group..., draw, identity, values...``.

    Each draw picks the row whose key ``hash(seed, draw, identity)`` is smallest in the group.
    """
    aggs = []
    for d in range(1, k + 1):
        key = draw_key(seed, identity, draw=d)
        aggs.append(F.min_by(F.col(identity), key).alias(f"__{d}_{identity}"))
        aggs += [F.min_by(F.col(v), key).alias(f"__{d}_{v}") for v in values]
    wide = df.groupBy(*group).agg(*aggs)
    cols = [identity, *values]
    rows = F.array(
        *[
            F.struct(F.lit(d).cast("int").alias("draw"), *[F.col(f"__{d}_{c}").alias(c) for c in cols])
            for d in range(1, k + 1)
        ]
    )
    return wide.select(*group, F.inline(rows))
