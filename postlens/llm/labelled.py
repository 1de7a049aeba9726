"""Bounded training samples and measures of fit for the classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_root


def in_fold(id_col: str | Column, folds: int, fold: int) -> Column:
    """Whether a row falls in fold ``fold``, by CRC-32 of its identifier written as text. False for null."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def sample_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows of each class with their whole texts: ``order, id, text, label``.

    Rows are taken in the order of a hash of the identifier, so a sample is random but the same each time.
    Rows without a text or a label are left out.
    """
    scratch_root(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64("id", F.lit(7))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(order, "id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 x most small rows, so they can go to every task.
    rows = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.join(F.broadcast(chosen), "id").select(order.alias("order"), "id", "text", "label")


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> pd.DataFrame:
    """``text, label`` of ``sample_rows`` on the driver, in their order."""
    return sample_rows(docs, labels, id_col, text_col, label_col, most).orderBy("order", "id", "text").select("text", "label").toPandas()


def fit_in_task(sample: DataFrame, fit: Callable[[list[str], np.ndarray], object]) -> object:
    """What ``fit(texts, labels)`` makes of ``sample_rows``, worked out in one task, so that only the model reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        rows = pd.concat(parts).sort_values(["order", "id", "text"]) if parts else pd.DataFrame({"text": [], "label": []})
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["label"].to_numpy()))]})

    return pickle.loads(sample.repartition(1).mapInPandas(run, "model binary").first()["model"])


def log_loss(score: np.ndarray, label: np.ndarray) -> float:
    p = np.clip(np.where(label == 1, score, 1 - score), 1e-9, 1)
    return float(-np.log(p).mean())


class Adam:
    """Adaptive gradient steps for a dictionary of arrays, changed in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.t = values, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in values.items()}
        self.v = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            self.values[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.99**self.t)) + 1e-6)
