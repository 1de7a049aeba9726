"""Text quality: a byte-level convolutional network.

Filters slide over the bytes of the whole document. Each keeps its strongest response in every chunk of 512
bytes; chunks overlap by half. A small layer turns a chunk's responses into the log-odds that it is junk, and
the document's probability follows its worst chunks, so junk in any part of a long text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.labelled import Adam, training_sample

WIDTH, STRIDE, HALF_CHUNK = 8, 2, 256
BYTE_DIMENSIONS, FILTERS, HIDDEN = 4, 24, 16
#: Bytes that go through the filters at a time.
BLOCK_BYTES = 1 << 20


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, each filled with zeros to whole half chunks; half chunks of each text."""
    halves = np.array([max(2, -(-(len(t) + WIDTH) // HALF_CHUNK)) for t in texts])
    joined = b"".join(t.ljust(n * HALF_CHUNK, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(joined + b"\0" * WIDTH, np.uint8), halves


@dataclass
class QualityModel:
    values: dict[str, np.ndarray]

    def respond(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filters' inputs, and each filter's output at every second byte."""
        embedded = self.values["bytes"][data]
        places = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH, axis=0)[: len(data) - WIDTH : STRIDE]
        inputs = places.reshape(len(places), -1)
        return inputs, inputs @ self.values["filters"]

    def judge(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pooled chunks, hidden layer and junk log-odds for each pair of neighbouring half chunks."""
        v = self.values
        chunks = np.maximum(halves[:-1], halves[1:])
        hidden = np.maximum(np.tanh(chunks + v["filter_bias"]) @ v["mix"] + v["mix_bias"], 0)
        return chunks, hidden, hidden @ v["out"] + v["out_bias"][0]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        data, halves = _padded(texts)
        pooled = np.concatenate([
            self.respond(data[k : k + BLOCK_BYTES + WIDTH])[1].reshape(-1, HALF_CHUNK // STRIDE, FILTERS).max(axis=1)
            for k in range(0, len(data) - WIDTH, BLOCK_BYTES)
        ])
        junk, ends = self.judge(pooled)[2], np.cumsum(halves)
        return 1 / (1 + np.exp([float(junk[end - n : end - 1].max()) for n, end in zip(halves, ends)]))


def fit(texts: list[str], labels: np.ndarray, steps: int = 800, batch: int = 64, rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Train on whole texts; label 1 is good quality. The gradient reaches a text's two worst chunks."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = QualityModel({
        "bytes": normal(256, BYTE_DIMENSIONS, scale=0.5), "filters": normal(BYTE_DIMENSIONS * WIDTH, FILTERS, scale=0.25),
        "filter_bias": np.full(FILTERS, -1.5, np.float32), "mix": normal(FILTERS, HIDDEN, scale=0.3),
        "mix_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, scale=0.3), "out_bias": np.zeros(1, np.float32),
    })
    data, labels = [as_bytes(t) for t in texts], np.asarray(labels)
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, classes)):
        return model
    v, adam = model.values, Adam(model.values, rate)
    for step in range(steps):
        adam.rate = rate * (1 - step / steps) + 1e-4
        chosen = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        # A quarter of the good texts are cut short: little text is no junk by itself.
        cut = [int(rng.integers(15, 300)) if labels[k] and rng.random() < 0.25 else None for k in chosen]
        raw, halves = _padded([data[k][:most] for k, most in zip(chosen, cut)])
        inputs, outputs = model.respond(raw)
        shaped = outputs.reshape(-1, HALF_CHUNK // STRIDE, FILTERS)
        best = shaped.argmax(axis=1)
        pooled = np.take_along_axis(shaped, best[:, None], 1)[:, 0]
        chunks, hidden, junk = model.judge(pooled)
        error, ends = np.zeros(len(junk), np.float32), np.cumsum(halves)
        for k, n, end in zip(chosen, halves, ends):
            own = junk[end - n : end - 1]
            for place in np.argsort(own)[-2:]:
                error[end - n + place] = (1 / (1 + np.exp(-own[place])) - (1 - labels[k])) / len(chosen) / min(2, len(own))
        at_hidden = error[:, None] * v["out"] * (hidden > 0)
        active = np.tanh(chunks + v["filter_bias"])
        at_chunk = (at_hidden @ v["mix"].T) * (1 - active * active)
        left = pooled[:-1] >= pooled[1:]
        at_half = np.zeros_like(pooled)
        at_half[:-1] += at_chunk * left
        at_half[1:] += at_chunk * ~left
        used = np.flatnonzero(np.abs(at_half).sum(axis=1))
        rows = used[:, None] * (HALF_CHUNK // STRIDE) + best[used]
        pull = at_half[used]
        back = (pull[:, :, None] * v["filters"].T[None]).reshape(len(used), FILTERS, BYTE_DIMENSIONS, WIDTH)
        seen = raw[rows[:, :, None] * STRIDE + np.arange(WIDTH)].ravel()
        adam.step({
            "bytes": np.stack([np.bincount(seen, back[:, :, d].ravel(), 256) for d in range(BYTE_DIMENSIONS)], axis=1).astype(np.float32),
            "filters": np.einsum("hf,hfi->if", pull, inputs[rows]), "filter_bias": at_chunk.sum(axis=0),
            "mix": active.T @ at_hidden, "mix_bias": at_hidden.sum(axis=0), "out": hidden.T @ error, "out_bias": error.sum(keepdims=True),
        })
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that ``text`` is of good quality. Null and empty texts get the network's answer to no bytes."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            data, out, part, size = [as_bytes(t) for t in texts], [], [], 0
            for k, t in enumerate(data):
                part.append(t)
                size += len(t)
                if size >= 4 * BLOCK_BYTES or k == len(data) - 1:
                    out.append(shared.value.scores(part))
                    part, size = [], 0
            yield pd.Series(np.concatenate(out) if out else np.array([], float))

    return F.pandas_udf(score, "double")(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_per_class: int = 1500
) -> QualityModel:
    """Fit on at most ``most_per_class`` labelled texts of each class."""
    sample = training_sample(docs, labels, id_col, text_col, label_col, most_per_class)
    return fit(sample["text"].tolist(), sample["label"].to_numpy())
